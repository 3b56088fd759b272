"""Extracts of the raw log by project and period: one-off loads, backfills and daily exports."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from uptally.downloads.watchlist import Packages, PackageTable, watch_list
from uptally.functions.calendar import (
    MICROS_PER_DAY,
    Moment,
    dates_between,
    day,
    floor_div,
    instant,
    instant_or_now,
    utc_date,
    within,
)
from uptally.operators.cursors import Cursor
from uptally.operators.joins import filter_by_values
from uptally.operators.schemas import flatten
from uptally.sinks.table import Table
from uptally.sources.tables import get_download_schema


def downloads_between(
    log_df: DataFrame,
    projects: Packages,
    start: Moment,
    end: Moment | None = None,
    time_column: str = "timestamp",
) -> DataFrame:
    """Return the projects' downloads with ``start <= time < end``. ``end`` defaults to one day after ``start``."""
    end = instant(start) + timedelta(days=1) if end is None else end
    return _filter_projects(log_df, projects).filter(within(time_column, start, end))


def extract_range(
    log_df: DataFrame,
    target: Table,
    projects: Packages,
    start: Moment,
    end: Moment | None = None,
    time_column: str = "timestamp",
    max_nesting: int | None = None,
) -> None:
    """Append an extract to ``target``, as flattened download records if ``max_nesting`` is set."""
    downloads_df = downloads_between(log_df, projects, start, end, time_column)
    if max_nesting is not None:
        downloads_df = flatten(
            downloads_df.select(get_download_schema().names), max_nesting
        )
    target.append(downloads_df)


def backfill(
    log_df: DataFrame,
    target: Table,
    projects: Packages,
    start: Moment,
    now: Moment | None = None,
) -> None:
    """Append the projects' downloads from the high-water mark, or ``start`` if there is none, up to now.

    Rows are labelled with ``run_no`` and with their 24-hour slice, counted from the cursor. All
    slices are read in a single scan, so a long backfill keeps the parallelism of the source log.
    """
    cursor = Cursor("timestamp")
    high_water_mark = cursor.mark(target.read_newest()) if target.exists else None
    lower_bound = lit(instant(start)) if high_water_mark is None else high_water_mark
    downloads_df = cursor.window(
        _filter_projects(log_df, projects), lower_bound, instant_or_now(now)
    )
    if high_water_mark is not None:
        downloads_df = cursor.unseen(
            downloads_df, target.read(), high_water_mark, key=()
        )

    slice_no = floor_div(
        unix_micros("timestamp") - unix_micros(lower_bound), MICROS_PER_DAY
    )
    metadata_columns = {
        "run_no": lit(target.next_run),
        "slice_no": slice_no.cast("int"),
        "slice_start": timestamp_micros(
            unix_micros(lower_bound) + slice_no * MICROS_PER_DAY
        ),
    }
    target.append(downloads_df.withColumns(metadata_columns))
    target.compact()


def export_days(
    log_df: DataFrame,
    folder: str,
    packages: Packages,
    first_day: Moment,
    last_day: Moment,
) -> DataFrame:
    """Export gzip Parquet partitioned by package and day, and return the row count of each partition.

    The date range is inclusive, and previously exported partitions in it are overwritten. Counts
    come from the written files, and days with no rows are reported with ``landed`` set to false.
    """
    partition_key = ["package", "download_date"]
    packages_df = watch_list(log_df.sparkSession, packages)
    expected_df = packages_df.withColumn(
        "download_date", explode(dates_between(first_day, last_day))
    )
    downloads_df = downloads_between(
        log_df, packages, day(first_day), day(last_day) + timedelta(days=1)
    )
    downloads_df = downloads_df.withColumns(
        {"package": col("project"), "download_date": utc_date("timestamp")}
    )
    export_table = PackageTable(
        log_df.sparkSession, folder, partition_key, compression="gzip"
    )
    export_table.replace_keys(expected_df, downloads_df)

    counts_df = (
        export_table.read_since(export_table.version - 1).groupBy(partition_key).count()
    )
    return expected_df.join(counts_df, partition_key, "left").select(
        *partition_key,
        zeroifnull("count").alias("row_count"),
        isnotnull("count").alias("landed")
    )


def _filter_projects(log_df: DataFrame, projects: Packages) -> DataFrame:
    return filter_by_values(
        log_df, "project", watch_list(log_df.sparkSession, projects)
    )
