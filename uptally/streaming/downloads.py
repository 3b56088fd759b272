"""Streaming jobs for downloads. Each takes a streaming DataFrame, target tables and a checkpoint location."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    isnotnull,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from uptally.downloads import lines
from uptally.downloads.landing import LATE_ROWS, of_packages
from uptally.downloads.rollups import add_to_daily
from uptally.downloads.watchlist import Packages
from uptally.functions.calendar import MICROS_PER_HOUR, floor_div, month_start, utc_date
from uptally.sinks.table import State, Table
from uptally.sources.tables import get_download_schema
from uptally.streaming.batches import BatchWriter, start


def ingest(
    log: DataFrame,
    landing: Table,
    packages: Packages,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append all downloads of ``packages`` to ``landing``, including late rows and those without a timestamp."""

    def append_batch(batch_df: DataFrame, state: State) -> None:
        landing.append(batch_df, {**state, LATE_ROWS: True})

    return start(of_packages(log, packages), checkpoint, {landing: append_batch}, every)


def daily_stats(
    log: DataFrame, daily: Table, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Update a ``rollups.daily_table`` incrementally; each batch rewrites only the dates it contains."""

    def merge_batch(batch_df: DataFrame, state: State) -> None:
        add_to_daily(batch_df, daily, state)

    return start(log, checkpoint, {daily: merge_batch}, every)


def get_counts_table(spark: SparkSession, path: str) -> Table:
    """Return a counts table, partitioned by month because daily counts have only one row per project and day."""
    return Table(spark, path, ["month"])


def daily_counts(
    log: DataFrame,
    counts: Table,
    set_aside: Table,
    checkpoint: str,
    grace_days: int = 1,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain daily counts in a :func:`get_counts_table` table.

    ``downloads`` is final ``grace_days`` after a day ends. Later arrivals count only as ``too_late``
    and are quarantined in ``set_aside`` along with rows without a timestamp. Lateness depends on each
    row's event time and arrival time, not a watermark, so the result is independent of batching.
    """
    download_date = utc_date("timestamp")
    is_late = datediff(utc_date("arrived_at"), download_date) > grace_days
    reason = when(isnull("timestamp"), "undated").when(is_late, "too_late")
    keys = {
        "project": col("project"),
        "download_date": download_date,
        "month": month_start(download_date),
    }
    counts_writer = _make_counts_writer(
        counts,
        isnotnull("timestamp"),
        keys,
        {"downloads": ~is_late, "too_late": is_late},
    )
    return start(
        log,
        checkpoint,
        {counts: counts_writer, set_aside: _make_quarantine_writer(set_aside, reason)},
        every,
    )


def hourly_counts(
    log: DataFrame,
    hours: Table,
    set_aside: Table,
    checkpoint: str,
    grace_hours: int = 14 * 24,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain download counts per project and hour in a :func:`get_counts_table` table.

    Counts are final ``grace_hours`` after the hour ends. Every row is either counted or quarantined in
    ``set_aside`` with a reason. As in :func:`daily_counts`, lateness depends only on the row's event
    time and arrival time, so one bad timestamp cannot close a window early.
    """
    epoch_hour = floor_div(unix_micros("timestamp"), MICROS_PER_HOUR)
    is_late = (
        floor_div(unix_micros("arrived_at"), MICROS_PER_HOUR) - epoch_hour > grace_hours
    )
    reason = (
        when(isnull("timestamp"), "undated")
        .when(isnull("project"), "no_project")
        .when(is_late, "too_late")
    )
    hour = timestamp_micros(epoch_hour * MICROS_PER_HOUR)
    month = month_start(utc_date("timestamp"))
    keys = {"project": col("project"), "hour": hour, "month": month}
    counts_writer = _make_counts_writer(
        hours, reason.isNull(), keys, {"downloads": lit(True)}
    )
    return start(
        log,
        checkpoint,
        {hours: counts_writer, set_aside: _make_quarantine_writer(set_aside, reason)},
        every,
    )


def parse_lines(
    raw: DataFrame,
    typed: Table,
    quarantine: Table,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Parse JSON lines, appending valid downloads to ``typed`` and the rest to ``quarantine`` with a reason."""
    is_valid = col("outcome") == "loaded"

    def write_valid(batch_df: DataFrame, state: State) -> None:
        typed.append(
            batch_df.filter(is_valid).select(
                "line_id", *get_download_schema().names, "arrived_at"
            ),
            state,
        )

    def write_rejected(batch_df: DataFrame, state: State) -> None:
        quarantine.append(
            batch_df.filter(~is_valid).select(
                *raw.columns, col("outcome").alias("reason")
            ),
            state,
        )

    return start(
        lines.classify(raw),
        checkpoint,
        {typed: write_valid, quarantine: write_rejected},
        every,
        once=True,
    )


def _make_counts_writer(
    counts: Table,
    row_filter: Column,
    keys: Mapping[str, Column],
    measures: Mapping[str, Column],
) -> BatchWriter:
    """Return a writer that accumulates per-key counts of the filtered rows matching each measure's condition."""

    def write(batch_df: DataFrame, state: State) -> None:
        indicators = {
            name: condition.cast("bigint") for name, condition in measures.items()
        }
        df = batch_df.filter(row_filter).select(
            [value.alias(name) for name, value in (keys | indicators).items()]
        )
        affected_partitions = counts.partitions_of(df)
        if affected_partitions:
            df = df.unionByName(counts.read(affected_partitions))
        counts.replace(
            df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in measures]),
            affected_partitions,
            state,
        )

    return write


def _make_quarantine_writer(set_aside: Table, reason: Column) -> BatchWriter:
    def write(batch_df: DataFrame, state: State) -> None:
        set_aside.append(
            batch_df.withColumn("reason", reason).filter(isnotnull("reason")), state
        )

    return write
