"""Queries that ingest, extract and export raw downloads, and return the stored results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit

from uptally.downloads import extracts, landing, refresh
from uptally.downloads.watchlist import Packages
from uptally.functions.calendar import instant, utc_date
from uptally.operators.schemas import flatten
from uptally.plans.defaults import (
    FEATURED_PROJECT,
    FIRST_DAY,
    RUN_TIMES,
    resolve_packages,
    resolve_store_dir,
)
from uptally.session import materialize
from uptally.sinks.table import Table
from uptally.sources.tables import read_table


def downloads_end_to_end(
    spark: SparkSession,
    data_dir: str,
    start: str = FIRST_DAY,
    ends: Sequence[str | None] = RUN_TIMES[1:],
    packages: Packages | None = None,
    overwrite: bool = False,
    store: str | None = None,
) -> DataFrame:
    """Run the full downloads pipeline up to each of ``ends`` and return the weekly dashboard table."""
    downloads_df, packages = _read_downloads_and_packages(spark, data_dir, packages)
    store_dir = resolve_store_dir(spark, store)
    tables = refresh.DownloadStore(
        spark, f"{store_dir}/working", Table(spark, f"{store_dir}/serving")
    )
    for end in ends:
        refresh.refresh(downloads_df, tables, packages, start, end, overwrite)
    return tables.weekly.read()


def ingest_incremental(
    spark: SparkSession,
    data_dir: str,
    start: str = FIRST_DAY,
    run_times: Sequence[str] = RUN_TIMES,
    store: str | None = None,
) -> DataFrame:
    """Incrementally ingest the tracked packages' downloads available at each run time and return them."""
    downloads_df, packages_df = _read_downloads_and_packages(spark, data_dir)
    table = landing.landing_table(spark, resolve_store_dir(spark, store))
    for run_time in run_times:
        landing.ingest(
            downloads_df.filter(col("arrived_at") <= instant(run_time)),
            table,
            packages_df,
            start,
            run_time,
        )
    return table.read().select(
        "package", "run_no", "timestamp", "url", "country_code", "file.version"
    )


def ingest_overwrite(
    spark: SparkSession,
    data_dir: str,
    landed: Sequence[str] = (FIRST_DAY, "2024-12-01"),
    reload_packages: str = "quorlframe, halvorux, fenquilo",
    reloaded: Sequence[str] = ("2024-11-01", "2025-02-01"),
    store: str | None = None,
) -> DataFrame:
    """Ingest one period, overwrite ``reload_packages`` with another, and aggregate by package and day."""
    downloads_df, packages_df = _read_downloads_and_packages(spark, data_dir)
    table = landing.landing_table(spark, resolve_store_dir(spark, store))
    landing.ingest(downloads_df, table, packages_df, *landed)
    landing.ingest(downloads_df, table, reload_packages, *reloaded, overwrite=True)
    return (
        table.read()
        .groupBy("package", utc_date("timestamp").alias("download_date"))
        .agg(
            count("*").alias("downloads"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
    )


def repair_late_downloads(
    spark: SparkSession,
    data_dir: str,
    start: str = FIRST_DAY,
    run_times: Sequence[str] = RUN_TIMES,
    store: str | None = None,
) -> DataFrame:
    """Ingest incrementally, reload days missing late-arriving rows, and count recovered rows per package and day."""
    downloads_df, packages_df = _read_downloads_and_packages(spark, data_dir)
    store_dir = resolve_store_dir(spark, store)
    table = landing.landing_table(spark, f"{store_dir}/landing", by_month=True)
    repairs_table = Table(spark, f"{store_dir}/repairs")
    for run_time in run_times:
        arrived_df = downloads_df.filter(col("arrived_at") <= instant(run_time))
        source_days_df = materialize(
            landing.logged_days(arrived_df, packages_df, start, run_time), "days"
        )
        landing.ingest(
            arrived_df, table, packages_df, start, run_time, logged=source_days_df
        )
        landing.repair(
            arrived_df,
            table,
            repairs_table,
            packages_df,
            start,
            run_time,
            logged=source_days_df,
        )
    join_keys = ["package", "download_date"]
    run_no = array_position(lit([*map(instant, run_times)]), col("repaired_at"))
    repair_stats_df = (
        repairs_table.read()
        .groupBy(join_keys)
        .agg(
            F.sum(col("after") - col("before")).alias("recovered"),
            F.max(run_no).cast("int").alias("repaired_in"),
        )
    )
    daily_groups = table.read().groupBy(
        "package", utc_date("timestamp").alias("download_date")
    )
    return (
        daily_groups.agg(count("*").alias("downloads"))
        .join(repair_stats_df, join_keys, "left")
        .fillna(0, "recovered")
    )


def backfill_daily_slices(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-08-13",
    run_times: Sequence[str] = ("2024-10-01 06:00", RUN_TIMES[-1]),
    store: str | None = None,
) -> DataFrame:
    """Backfill the tracked packages up to each run time and count downloads per 24-hour slice."""
    downloads_df, packages_df = _read_downloads_and_packages(spark, data_dir)
    table = Table(spark, resolve_store_dir(spark, store))
    for run_time in run_times:
        extracts.backfill(downloads_df, table, packages_df, start, run_time)
    slice_groups = table.read().groupBy("run_no", "slice_no", "project", "slice_start")
    return slice_groups.agg(count("*").alias("downloads"))


def export_daily_parquet(
    spark: SparkSession,
    data_dir: str,
    first: str = "2024-12-01",
    last: str = "2024-12-31",
    store: str | None = None,
) -> DataFrame:
    """Export the tracked packages' downloads to Parquet by day and report which days have rows."""
    downloads_df, packages_df = _read_downloads_and_packages(spark, data_dir)
    return extracts.export_days(
        downloads_df, resolve_store_dir(spark, store), packages_df, first, last
    )


def extract_project_range(
    spark: SparkSession,
    data_dir: str,
    project: str = FEATURED_PROJECT,
    periods: Sequence[Sequence[str]] = (
        (FIRST_DAY, "2025-02-01"),
        ("2025-01-01", "2025-02-14"),
    ),
    time_column: str = "timestamp",
    table_name: str = "downloads",
    store: str | None = None,
) -> DataFrame:
    """Append a project's downloads for each period to a table. Overlapping periods produce duplicate rows."""
    downloads_df = read_table(spark, data_dir, "file_downloads")
    table = Table(spark, f"{resolve_store_dir(spark, store)}/{table_name}")
    for start, end in periods:
        extracts.extract_range(downloads_df, table, [project], start, end, time_column)
    installer = col("details.installer.name").alias("installer")
    return table.read().select(
        "timestamp", "country_code", "url", "file.filename", installer, "details.python"
    )


def extract_day_flattened(
    spark: SparkSession,
    data_dir: str,
    project: str = FEATURED_PROJECT,
    start: str = "2024-10-01",
    max_nesting: int = 2,
    store: str | None = None,
) -> DataFrame:
    """Append one day of a project's downloads to a flat table, and return that table."""
    downloads_df = read_table(spark, data_dir, "file_downloads")
    table = Table(spark, resolve_store_dir(spark, store))
    extracts.extract_range(
        downloads_df, table, [project], start, max_nesting=max_nesting
    )
    return table.read()


def serialize_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each download's nested columns to JSON for sinks that only support flat schemas."""
    downloads_df = read_table(spark, data_dir, "file_downloads")
    flattened_df = flatten(
        downloads_df.select("timestamp", "project", "file", "details"), max_nesting=0
    )
    return flattened_df.withColumnsRenamed(
        {"file": "file_json", "details": "details_json"}
    )


def _read_downloads_and_packages(
    spark: SparkSession, data_dir: str, packages: Packages | None = None
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "file_downloads"), resolve_packages(
        spark, data_dir, packages
    )
