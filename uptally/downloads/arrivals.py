"""Metrics on late-arriving downloads and their impact on incremental loads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx, unix_micros, when

from uptally.functions.calendar import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    floor_div,
    utc_date,
    week_start,
)
from uptally.operators.running import max_before


def late_arrival_audit(log_df: DataFrame) -> DataFrame:
    """Report each package's high-water mark and how many rows a timestamp cursor would have missed.

    A row is ``behind_mark`` if its timestamp is at or before the high-water mark of earlier arrivals.
    """
    timestamp = col("timestamp")
    order_columns = ["arrived_at", "timestamp"]
    valid_df = log_df.filter(col("file.project").isNotNull() & timestamp.isNotNull())
    counts_df = valid_df.groupBy(
        col("file.project").alias("package"), *order_columns
    ).count()
    # Timestamps strictly increase within an arrival, so rows that arrive together never make each other late.
    with_mark_df = max_before(
        counts_df, ["package"], order_columns, "timestamp", "mark"
    )

    def count_downloads_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return with_mark_df.groupBy("package").agg(
        F.sum("count").alias("downloads"),
        F.max(timestamp).alias("high_water_mark"),
        count_downloads_if(timestamp <= col("mark")).alias("behind_mark"),
        count_downloads_if(_delay_micros() > MICROS_PER_DAY).alias("over_a_day_late"),
    )


def arrival_delay(
    log_df: DataFrame,
    percentiles: tuple[int, ...] = (50, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute weekly arrival delay percentiles in whole seconds, with a rank error of at most ``1 / accuracy``."""
    delay_seconds = floor_div(_delay_micros(), MICROS_PER_SECOND)
    quantiles = percentile_approx(
        delay_seconds, [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        log_df.filter(col("timestamp").isNotNull())
        .groupBy(week_start(utc_date("timestamp")).alias("week_start_date"))
        .agg(
            count("*").alias("downloads"),
            *[
                quantiles[i].alias(f"p{percentile}_seconds")
                for i, percentile in enumerate(percentiles)
            ],
        )
    )


def _delay_micros() -> Column:
    return unix_micros("arrived_at") - unix_micros("timestamp")
