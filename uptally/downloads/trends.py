"""Download trends over time. Each analysis first aggregates the log to counts per period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    datediff,
    explode,
    lag,
    min_by,
    sort_array,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)
from pyspark.sql.window import WindowSpec

from uptally.downloads.rollups import filter_valid_downloads, project_days
from uptally.functions.calendar import month_start, utc_date, week_start
from uptally.operators.joins import null_safe_join, filter_by_values
from uptally.operators.series import fill_gaps
from uptally.session import materialize


def weekly_growth(log: DataFrame) -> DataFrame:
    """Compute week-over-week growth from each project's first week to the log's last, filling gaps with 0."""
    week = col("week_start_date")
    downloads = col("downloads")
    by_week = filter_valid_downloads(log).groupBy(
        "project", week_start(utc_date("timestamp")).alias("week_start_date")
    )
    counts = by_week.agg(F.count("*").alias("downloads"))
    # Referencing the counts lets Spark reuse their shuffle; a plain max would rescan the log.
    last_week = counts.agg(F.max(when(downloads > 0, week))).scalar()
    series = fill_gaps(counts, ["project"], "week_start_date", "week", last=last_week)
    previous_downloads = lag(downloads).over(
        Window.partitionBy("project").orderBy(week)
    )
    return series.withColumn("previous_downloads", previous_downloads).withColumn(
        "growth",
        try_divide(downloads - col("previous_downloads"), "previous_downloads"),
    )


def rolling_downloads(log: DataFrame, spans: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Compute trailing totals over each span of calendar days, for each day a project has downloads."""
    totals = {f"last_{n}_days": F.sum("downloads").over(_days(1 - n, 0)) for n in spans}
    return project_days(log).withColumns(totals)


def download_spikes(
    log: DataFrame, factor: float = 3, min_downloads: int = 10
) -> DataFrame:
    """Find days with at least ``factor`` times the median downloads of that weekday in the previous four weeks."""
    weekly_lags = [
        zeroifnull(F.sum("downloads").over(_days(-n, -n))) for n in (7, 14, 21, 28)
    ]
    first_date = F.min("download_date").over(_days(Window.unboundedPreceding, 0))
    with_history = project_days(log).withColumns(
        {"usual": array(*weekly_lags), "first_date": first_date}
    )
    sorted_lags = sort_array("usual")
    downloads = col("downloads")
    return (
        with_history.filter(datediff("download_date", "first_date") >= 28)
        .select(
            "project",
            "download_date",
            downloads,
            ((sorted_lags[1] + sorted_lags[2]) / 2).alias("baseline"),
        )
        .filter((downloads >= min_downloads) & (downloads >= factor * col("baseline")))
    )


def market_share(log: DataFrame, tracked: DataFrame) -> DataFrame:
    """Compute the monthly download share and rank of each ``package`` among the tracked packages."""
    packages = tracked.select("package")
    month = month_start(utc_date("timestamp")).alias("month")
    by_month = filter_by_values(
        filter_valid_downloads(log), "project", packages
    ).groupBy(month, col("project").alias("package"))
    counts = materialize(by_month.count(), "months")
    months = counts.agg(collect_set("month")).scalar()
    month_spine = packages.withColumn("months", months).select(
        "package", explode("months").alias("month")
    )
    monthly = month_spine.join(counts, ["month", "package"], "left")
    monthly = monthly.select("month", "package", zeroifnull("count").alias("downloads"))

    # Rank only each month's distinct counts: n downloads produce at most about sqrt(2n) of them.
    downloads = col("downloads")
    month_window = Window.partitionBy("month")
    preceding_window = month_window.orderBy(downloads.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = (
        monthly.groupBy("month", downloads)
        .count()
        .select(
            "month",
            downloads,
            (downloads / F.sum(downloads * col("count")).over(month_window)).alias(
                "share"
            ),
            (zeroifnull(F.sum("count").over(preceding_window)) + 1)
            .cast("int")
            .alias("month_rank"),
        )
    )
    return null_safe_join(monthly, ranks, ["month", "downloads"])


def release_adoption(log: DataFrame, early_days: int = 14) -> DataFrame:
    """Compute each release's early download share and the days until it has a majority of daily downloads.

    The date of a release's first download is used as a proxy for its release date.
    """
    date = col("download_date")
    count = col("count")
    daily = (
        filter_valid_downloads(log)
        .filter(col("file.version").isNotNull())
        .groupBy(
            "project", "file.version", utc_date("timestamp").alias("download_date")
        )
        .count()
    )
    project_totals = (
        daily.groupBy("project", date)
        .agg(F.sum(count).alias("that_day"))
        .withColumn("from_that_day", F.sum("that_day").over(_days(0, early_days - 1)))
    )
    first_date = F.min(date).over(Window.partitionBy("project", "version"))
    age_days = datediff(date, "first_date")
    return (
        null_safe_join(daily, project_totals, ["project", "download_date"])
        .withColumn("first_date", first_date)
        .groupBy("project", "version", "first_date")
        .agg(
            F.sum(count).alias("downloads"),
            (
                F.sum(when(age_days < early_days, count))
                / min_by("from_that_day", date)
            ).alias("early_share"),
            F.min(when(2 * count > col("that_day"), age_days)).alias(
                "days_to_majority"
            ),
        )
    )


def _days(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-project range window, with offsets in calendar days from the current row."""
    by_date = Window.partitionBy("project").orderBy(unix_date("download_date"))
    return by_date.rangeBetween(start_offset, end_offset)
