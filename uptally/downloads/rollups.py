"""Daily and weekly rollups of the download log.

Each rollup also has an unaggregated form with the same columns, its *facts*. Reports accept either.
Using facts lets a report on the raw log aggregate once and read only the columns it needs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, year

from uptally.functions.calendar import Moment, instant, utc_date, week_start
from uptally.functions.names import surrogate_id
from uptally.functions.versions import minor_version
from uptally.session import cached
from uptally.sinks.table import State, Table

DAILY_KEY = (
    "download_date",
    "system_name",
    "system_release",
    "version",
    "project",
    "country_code",
    "cpu",
    "python_version",
)
WEEKLY_KEY = (
    "project",
    "week_start_date",
    "year",
    "version",
    "country_code",
    "python_version",
)


def daily_facts(log_df: DataFrame) -> DataFrame:
    """Select the reporting dimensions of each download, with a count of one."""
    return log_df.select(
        utc_date("timestamp").alias("download_date"),
        col("details.system.name").alias("system_name"),
        col("details.system.release").alias("system_release"),
        "file.version",
        "project",
        "country_code",
        "details.cpu",
        minor_version(col("details.python")).alias("python_version"),
        lit(1).cast("bigint").alias("daily_download_sum"),
    )


def daily_stats(log_df: DataFrame) -> DataFrame:
    """Count downloads per day and dimension. Duplicate log rows count separately; nulls form their own groups."""
    return _with_surrogate_id(_daily_counts(log_df))


def weekly_facts(daily: DataFrame) -> DataFrame:
    """Map daily rows to their week's Monday. ``year`` is that of the download date, so a week spanning years is split."""
    return daily.withColumns(
        {
            "week_start_date": week_start("download_date"),
            "year": year("download_date").cast("bigint"),
        }
    ).select(*WEEKLY_KEY, col("daily_download_sum").alias("weekly_download_sum"))


def weekly_stats(daily: DataFrame) -> DataFrame:
    """Sum downloads per project, week, release, country and Python version."""
    total = F.sum("weekly_download_sum").alias("weekly_download_sum")
    return weekly_facts(daily).groupBy(*WEEKLY_KEY).agg(total)


def project_days(log_df: DataFrame) -> DataFrame:
    """Count ``downloads`` per ``project`` and ``download_date``, excluding rows where either is null."""
    by_day = filter_valid_downloads(log_df).groupBy(
        "project", utc_date("timestamp").alias("download_date")
    )
    return by_day.agg(count("*").alias("downloads"))


def filter_valid_downloads(log_df: DataFrame) -> DataFrame:
    """Keep the downloads that have both a project and a timestamp."""
    return log_df.filter(col("project").isNotNull() & col("timestamp").isNotNull())


def daily_table(spark: SparkSession, path: str) -> Table:
    """Return the daily rollup table, partitioned by date for incremental updates."""
    return Table(spark, path, ["download_date"])


def update_daily(log_df: DataFrame, table: Table, arrived_through: Moment) -> None:
    """Update the stored rollup with all rows that arrived by ``arrived_through``, including late arrivals.

    The checkpoint tracks arrival time rather than ``timestamp``, so each row is read and added once.
    """
    end = instant(arrived_through)
    checkpoint = table.state.get("arrived_through")
    arrivals_df = log_df.filter(col("arrived_at") <= end)
    if checkpoint is not None:
        if end <= instant(checkpoint):
            return
        arrivals_df = arrivals_df.filter(col("arrived_at") > instant(checkpoint))
    add_to_daily(arrivals_df, table, {"arrived_through": end.isoformat()})


def add_to_daily(downloads_df: DataFrame, table: Table, state: State) -> None:
    """Merge downloads into the daily rollup and set ``last_run`` on the affected groups."""
    with cached(_daily_counts(downloads_df)) as new_counts_df:
        counts, partitions = new_counts_df.withColumn(
            "last_run", lit(table.next_run)
        ), table.partitions_of(new_counts_df)
        if partitions:
            combined_df = table.read(partitions).drop("id").unionByName(counts)
            counts = combined_df.groupBy(*DAILY_KEY).agg(
                F.sum("daily_download_sum").alias("daily_download_sum"),
                F.max("last_run").alias("last_run"),
            )
        table.replace(_with_surrogate_id(counts), partitions, state)


def _daily_counts(log_df: DataFrame) -> DataFrame:
    return (
        daily_facts(log_df)
        .groupBy(*DAILY_KEY)
        .agg(count("*").alias("daily_download_sum"))
    )


def _with_surrogate_id(counts: DataFrame) -> DataFrame:
    return counts.select(surrogate_id(*DAILY_KEY).alias("id"), "*")
