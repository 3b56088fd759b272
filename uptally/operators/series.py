"""Time series operators. Window partitions hold one row per period, regardless of the raw data size."""

from collections.abc import Sequence
from datetime import date, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    months_between,
    sequence,
    when,
)

from uptally.functions.calendar import Moment, instant, month_start, utc_date, within

Step = Literal["day", "week", "month"]

_DAYS_PER_STEP = {"day": 1, "week": 7}


def fill_gaps(
    counts: DataFrame,
    keys: Sequence[str],
    period_col: str,
    step: Step,
    first: Column | date | None = None,
    last: Column | date | None = None,
) -> DataFrame:
    """Add zero-filled rows for the missing periods of each series.

    ``counts`` has one row per key and period, and all its other columns are measures. Each series
    spans its own date range, extended to ``first`` and ``last`` if they fall outside it.
    """
    window = Window.partitionBy(*keys).orderBy(period_col)
    current_period = col(period_col)
    next_period = lead(period_col).over(window)
    fill_start = when(lag(period_col).over(window).isNull(), lit(first).cast("date"))
    fill_end = coalesce(
        _add_periods(next_period, lit(-1), step), lit(last).cast("date")
    )
    offsets = sequence(
        least(_periods_between(current_period, fill_start, step), lit(0)),
        greatest(_periods_between(current_period, fill_end, step), lit(0)),
    )
    exploded = counts.withColumn("_offset", offsets).withColumn(
        "_offset", explode("_offset")
    )
    offset = col("_offset")
    measures = [name for name in counts.columns if name not in (*keys, period_col)]
    return exploded.select(
        *keys,
        _add_periods(current_period, offset, step).alias(period_col),
        *[when(offset == 0, col(name)).otherwise(0).alias(name) for name in measures],
    )


def split_by_month(df: DataFrame, timestamp_col: str) -> list[DataFrame]:
    """Split rows into one batch per UTC calendar month, oldest first. Empty input yields one empty batch."""
    months = (
        df.select(month_start(utc_date(timestamp_col))).distinct().dropna().collect()
    )
    batches = [
        df.filter(
            within(timestamp_col, month, (month + timedelta(days=31)).replace(day=1))
        )
        for (month,) in sorted(months)
    ]
    return batches or [df.limit(0)]


def split_at_timestamps(
    df: DataFrame, timestamp_col: str, cutoffs: Sequence[Moment]
) -> list[DataFrame]:
    """Split rows into batches before, between and after the given cutoffs, oldest first."""
    batches = []
    for cutoff in sorted(map(instant, cutoffs)):
        batches.append(df.filter(col(timestamp_col) <= cutoff))
        df = df.filter(col(timestamp_col) > cutoff)
    return [*batches, df]


def _add_periods(start: Column, periods: Column, step: Step) -> Column:
    return (
        add_months(start, periods)
        if step == "month"
        else date_add(start, periods * _DAYS_PER_STEP[step])
    )


def _periods_between(start: Column, end: Column, step: Step) -> Column:
    if step == "month":
        return months_between(end, start).cast("int")
    return (datediff(end, start) / _DAYS_PER_STEP[step]).cast("int")
