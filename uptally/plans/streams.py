"""Streaming queries that process all available files of a raw table and return the stored output.

When rerun with the same ``store``, each query resumes from its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from uptally.community.entries import REPOSITORY_KEY
from uptally.community.events import event_tables
from uptally.downloads.landing import landing_table
from uptally.downloads.rollups import daily_table
from uptally.downloads.watchlist import Packages
from uptally.functions.calendar import utc_date
from uptally.plans.defaults import resolve_packages, resolve_store_dir
from uptally.sinks.keyed import KeyedTable
from uptally.sinks.table import Table
from uptally.sources.tables import stream_table
from uptally.streaming import downloads, feeds


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    packages: Packages | None = None,
    store: str | None = None,
) -> DataFrame:
    """Stream the packages' downloads into the landing table, and return daily totals per package."""
    root = resolve_store_dir(spark, store)
    log = stream_table(spark, data_dir, "file_downloads")
    landing = landing_table(spark, f"{root}/landing")
    package_names = resolve_packages(spark, data_dir, packages)
    downloads.ingest(
        log, landing, package_names, f"{root}/checkpoint"
    ).awaitTermination()
    by_package_day = landing.read().groupBy(
        "package", utc_date("timestamp").alias("download_date")
    )
    return by_package_day.agg(
        count("*").alias("downloads"), F.max("timestamp").alias("last_timestamp")
    )


def stream_daily_stats(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Update the daily rollup as log files arrive, applying late rows to their event date."""
    root = resolve_store_dir(spark, store)
    log = stream_table(spark, data_dir, "file_downloads")
    daily = daily_table(spark, f"{root}/daily_stats")
    downloads.daily_stats(log, daily, f"{root}/checkpoint").awaitTermination()
    return daily.read().drop("last_run")


def stream_daily_counts_with_cutoff(
    spark: SparkSession, data_dir: str, grace_days: int = 1, store: str | None = None
) -> DataFrame:
    """Maintain daily counts per project, finalized after a grace period; count later arrivals separately."""
    root = resolve_store_dir(spark, store)
    log = stream_table(spark, data_dir, "file_downloads")
    counts = downloads.get_counts_table(spark, f"{root}/counts")
    late_rows = Table(spark, f"{root}/set_aside")
    downloads.daily_counts(
        log, counts, late_rows, f"{root}/checkpoint", grace_days
    ).awaitTermination()
    return counts.read().drop("month")


def stream_hourly_downloads(
    spark: SparkSession,
    data_dir: str,
    grace_hours: int = 14 * 24,
    store: str | None = None,
) -> DataFrame:
    """Maintain hourly counts per project for a live view, storing rows past the grace period separately."""
    root = resolve_store_dir(spark, store)
    log = stream_table(spark, data_dir, "file_downloads")
    counts = downloads.get_counts_table(spark, f"{root}/hourly")
    late_rows = Table(spark, f"{root}/set_aside")
    downloads.hourly_counts(
        log, counts, late_rows, f"{root}/checkpoint", grace_hours
    ).awaitTermination()
    return counts.read().drop("month")


def stream_download_lines(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Parse incoming JSON lines into a typed table, quarantine invalid ones, and return each line's outcome."""
    root = resolve_store_dir(spark, store)
    raw_lines = stream_table(spark, data_dir, "download_lines")
    parsed = Table(spark, f"{root}/downloads")
    quarantine = Table(spark, f"{root}/quarantine")
    downloads.parse_lines(
        raw_lines, parsed, quarantine, f"{root}/checkpoint"
    ).awaitTermination()
    loaded = parsed.read().select(
        "line_id", lit("loaded").alias("outcome"), "timestamp", "project"
    )
    rejected = quarantine.read().select("line_id", col("reason").alias("outcome"))
    return loaded.unionByName(rejected, allowMissingColumns=True)


def stream_repo_events(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Deduplicate events from overlapping polls, route them to one table per event type, and return them."""
    root = resolve_store_dir(spark, store)
    polls = stream_table(spark, data_dir, "repo_events")
    events = event_tables(spark, f"{root}/events")
    feeds.route_events(polls, events, f"{root}/checkpoint").awaitTermination()
    return events.read().select(
        "id", "table_name", *REPOSITORY_KEY, "actor_login", "created_at", "polled_at"
    )


def stream_replica_merge(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Merge account versions, which may arrive out of order, into a replica table and return it."""
    root = resolve_store_dir(spark, store)
    versions = stream_table(spark, data_dir, "account_versions")
    replica = KeyedTable(spark, f"{root}/accounts", ["id"])
    feeds.merge_versions(versions, replica, f"{root}/checkpoint").awaitTermination()
    return replica.read().select(
        "id", "name", "amount", "flag", "updated", "committed_at"
    )
