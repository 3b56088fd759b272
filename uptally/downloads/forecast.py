"""Short-term download forecasts for all projects."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    datediff,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from uptally.downloads.rollups import project_days
from uptally.functions.calendar import Moment, dates_between, day, instant
from uptally.operators.series import fill_gaps
from uptally.session import materialize

BASELINE_DAYS = 28
HISTORY_DAYS = 84
HALF_LIFE_DAYS = 21
# Downloads per weekday at which a project's own weekday factor and the global one have equal weight.
WEEKDAY_PRIOR_WEIGHT = 200


def forecast_downloads(log_df: DataFrame, start: Moment, days: int = 14) -> DataFrame:
    """Predict each project's daily downloads from ``start`` on, using only earlier rows.

    A forecast is a level times a weekday factor. The level is a recency-weighted mean in which
    release spikes and holiday dips are clipped. The weekday factors of small projects are shrunk
    towards the global factors. ``baseline``, the simple 28-day mean, is included for comparison.
    """
    weekday_totals_df = materialize(_weekday_totals(log_df, start), "weekdays")
    global_factors = lit(_compute_global_weekday_factors(weekday_totals_df))
    exposure = (col("weight") * global_factors[col("weekday")]).alias("exposure")
    weekday_entries = collect_list(struct("weekday", struct("total", exposure)))
    projects_df = weekday_totals_df.groupBy("project").agg(
        (F.sum("recent") / BASELINE_DAYS).alias("baseline"),
        zeroifnull(try_divide(F.sum("total"), F.sum(exposure))).alias("level"),
        map_from_entries(weekday_entries).alias("own"),
    )

    horizon = dates_between(start, day(start) + timedelta(days=days - 1))
    weekday = F.weekday("forecast_date")
    level = col("level")
    weekday_stats = col("own")[weekday]
    correction = (weekday_stats.total + WEEKDAY_PRIOR_WEIGHT) / (
        level * weekday_stats.exposure + WEEKDAY_PRIOR_WEIGHT
    )
    forecast = level * global_factors[weekday] * coalesce(correction, lit(1.0))
    horizon_df = projects_df.withColumn("forecast_date", explode(horizon))
    return horizon_df.select(
        "project", "forecast_date", "baseline", forecast.alias("forecast")
    )


def _compute_global_weekday_factors(weekday_totals_df: DataFrame) -> list[float]:
    """Compute the seven weekday factors across all projects, using decimals so sums are order-independent."""
    total, weight = (
        F.sum(col(name).cast("decimal(28, 9)")) for name in ("total", "weight")
    )
    rates = dict(weekday_totals_df.groupBy("weekday").agg(total / weight).collect())
    rate_sum = sum(rates.values())
    factors = {
        weekday: float(rate * len(rates) / rate_sum)
        for weekday, rate in rates.items()
        if rate_sum
    }
    return [factors.get(weekday, 1.0) for weekday in range(7)]


def _weekday_totals(log_df: DataFrame, start: Moment) -> DataFrame:
    """Sum the clipped and weighted downloads, their weights, and recent downloads per project and weekday."""
    # Clamp rows older than the history window to a single day, which only records that the project exists.
    timestamp_floor = lit(instant(day(start) - timedelta(days=HISTORY_DAYS + 1)))
    before_start_df = log_df.filter(col("timestamp") < instant(day(start)))
    counts_df = project_days(
        before_start_df.withColumn("timestamp", greatest("timestamp", timestamp_floor))
    )
    series_df = fill_gaps(
        counts_df,
        ["project"],
        "download_date",
        "day",
        last=day(start) - timedelta(days=1),
    )

    age_days = datediff(lit(day(start)), "download_date")
    downloads = col("downloads")
    median = col("usual")
    history_df = (
        series_df.filter(age_days <= HISTORY_DAYS)
        .withColumn("weekday", F.weekday("download_date"))
        .withColumn(
            "usual", F.median(downloads).over(Window.partitionBy("project", "weekday"))
        )
    )
    # Allow two standard deviations of Poisson noise, plus 10% for normal variation.
    tolerance = 2 * sqrt(median + 1) + 0.1 * median
    clipped = least(greatest(downloads, median - tolerance), median + tolerance)
    weight = F.pow(0.5, age_days / HALF_LIFE_DAYS)
    return history_df.groupBy("project", "weekday").agg(
        F.sum(weight * clipped).alias("total"),
        F.sum(weight).alias("weight"),
        F.sum(when(age_days <= BASELINE_DAYS, downloads).otherwise(0)).alias("recent"),
    )
