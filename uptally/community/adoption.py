"""Download and community metrics for tracked packages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    covar_pop,
    date_add,
    explode,
    isnotnull,
    lit,
    posexplode,
    sequence,
    stddev_pop,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from uptally.community.entries import REPOSITORY_KEY
from uptally.community.events import first_sightings
from uptally.community.interest import readings
from uptally.downloads.rollups import filter_valid_downloads, project_days
from uptally.functions.calendar import (
    MICROS_PER_HOUR,
    Moment,
    dates_between,
    day,
    floor_div,
    monday_on_or_before,
    utc_date,
    week_start,
    within,
)
from uptally.operators.joins import null_safe_join, filter_by_values
from uptally.operators.running import sum_before
from uptally.session import materialize


def adoption_scorecard(
    tracked_packages: DataFrame,
    download_log: DataFrame,
    repo_events: DataFrame,
    story_hits: DataFrame,
    interest_pulls: DataFrame,
    first_week: Moment,
    last_week: Moment,
) -> DataFrame:
    """Compute downloads, stars, forks, news stories and mean search interest per package and week.

    Each metric is aggregated by week before it is joined to the tracked packages, so packages that
    share a repository or a keyword each get its full values.
    """
    start = monday_on_or_before(first_week)
    end = monday_on_or_before(last_week) + timedelta(weeks=1)

    def to_week_start(calendar_date: Column | str) -> Column:
        return week_start(calendar_date).alias("week_start_date")

    downloads = (
        _filter_tracked_downloads(download_log, tracked_packages)
        .filter(within("timestamp", start, end))
        .groupBy(col("project").alias("package"), to_week_start(utc_date("timestamp")))
        .agg(count("*").alias("downloads"))
    )
    is_star = col("type") == "WatchEvent"
    is_fork = col("type") == "ForkEvent"
    activity = (
        first_sightings(repo_events)
        .filter((is_star | is_fork) & within("created_at", start, end))
        .groupBy(*REPOSITORY_KEY, to_week_start(utc_date("created_at")))
        .agg(count_if(is_star).alias("stars"), count_if(is_fork).alias("forks"))
    )
    stories = (
        filter_by_values(story_hits, "tool_name", tracked_packages.select("keyword"))
        .filter(within("created_at", start, end))
        .groupBy(
            col("tool_name").alias("keyword"), to_week_start(utc_date("created_at"))
        )
        .agg(count_distinct("story_id").alias("stories"))
    )
    interest = (
        _get_tracked_interest_scores(
            interest_pulls, tracked_packages, start, end - timedelta(days=1)
        )
        .distinct()
        .groupBy("keyword", to_week_start("date"))
        .agg(avg("popularity").alias("interest"))
    )

    weeks = explode(dates_between(start, monday_on_or_before(last_week), step_days=7))
    count_columns = [
        zeroifnull(name).alias(name)
        for name in ("downloads", "stars", "forks", "stories")
    ]
    return (
        tracked_packages.withColumn("week_start_date", weeks)
        .join(downloads, ["package", "week_start_date"], "left")
        .join(activity, [*REPOSITORY_KEY, "week_start_date"], "left")
        .join(stories, ["keyword", "week_start_date"], "left")
        .join(interest, ["keyword", "week_start_date"], "left")
        .select("package", "week_start_date", *count_columns, "interest")
    )


def news_download_lift(
    tracked_packages: DataFrame,
    story_hits: DataFrame,
    download_log: DataFrame,
    hours: int = 168,
) -> DataFrame:
    """Compare a package's downloads in the ``hours`` before and after each story about it.

    A range join would duplicate a download for every nearby story. Instead, both window counts are
    differences of the package's running total at the story's three window boundaries. Only a
    download's position relative to those boundaries matters, so it is bucketed to the latest boundary
    at or before it within its hour, or to the start of the hour if there is none.
    """
    tracked_hits = story_hits.filter(isnotnull("created_at")).join(
        tracked_packages, col("tool_name") == col("keyword")
    )
    stories = tracked_hits.groupBy("package", "story_id").agg(
        F.min("created_at").alias("posted_at")
    )
    offsets = [sign * hours * MICROS_PER_HOUR for sign in (-1, 0, 1)]
    boundary_times = array(
        *[timestamp_micros(unix_micros("posted_at") + offset) for offset in offsets]
    )
    boundaries = stories.select(
        "*", posexplode(boundary_times).alias("edge", "timestamp")
    )

    timeline_key = ["package", "timestamp"]
    hour = floor_div(unix_micros("timestamp"), MICROS_PER_HOUR)
    boundaries_by_hour = materialize(
        boundaries.groupBy("package", hour.alias("hour")).agg(
            collect_set("timestamp").alias("marks")
        )
    )
    previous_boundary = array_max(
        F.filter("marks", lambda boundary: boundary <= col("timestamp"))
    )
    bucket_start = coalesce(
        previous_boundary, timestamp_micros(col("hour") * MICROS_PER_HOUR)
    )
    downloads = filter_valid_downloads(
        _filter_tracked_downloads(download_log, tracked_packages)
    ).withColumnRenamed("project", "package")
    timeline = (
        null_safe_join(
            downloads.withColumn("hour", hour),
            boundaries_by_hour,
            ["package", "hour"],
            "left",
        )
        .select("package", bucket_start.alias("timestamp"), lit(1).alias("count"))
        .unionByName(boundaries.select(*timeline_key, lit(0).alias("count")))
        .groupBy(timeline_key)
        .agg(F.sum("count").alias("count"))
    )
    running_totals = sum_before(timeline, ["package"], ["timestamp"], "count", "so_far")

    total_at_start, total_at_post, total_at_end = (
        F.max(when(col("edge") == i, col("so_far"))) for i in range(3)
    )
    return (
        null_safe_join(boundaries, running_totals, timeline_key)
        .groupBy("package", "story_id", "posted_at")
        .agg(
            (total_at_post - total_at_start).alias("downloads_before"),
            (total_at_end - total_at_post).alias("downloads_after"),
        )
        .withColumn("lift", try_divide("downloads_after", "downloads_before"))
    )


def interest_download_correlation(
    tracked_packages: DataFrame,
    interest_pulls: DataFrame,
    download_log: DataFrame,
    start_date: Moment,
    end_date: Moment,
    max_lag: int = 7,
) -> DataFrame:
    """Compute the Pearson correlation of daily search interest with downloads 0 to ``max_lag`` days later."""
    interest = (
        _get_tracked_interest_scores(
            interest_pulls, tracked_packages, start_date, end_date
        )
        .groupBy("keyword", "date")
        .agg(F.max("popularity").alias("interest"))
    )
    in_period = within(
        "timestamp", day(start_date), day(end_date) + timedelta(days=max_lag + 1)
    )
    downloads = project_days(
        _filter_tracked_downloads(download_log, tracked_packages).filter(in_period)
    )
    lags = explode(sequence(lit(0), lit(max_lag))).alias("lag_days")
    pairs = (
        tracked_packages.filter(isnotnull("keyword"))
        .select("package", "keyword", lags)
        .join(interest, "keyword", "left")
        .withColumn("download_date", date_add("date", "lag_days"))
        .join(
            downloads.withColumnRenamed("project", "package"),
            ["package", "download_date"],
            "left",
        )
    )
    x = col("interest")
    y = zeroifnull("downloads")
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return pairs.groupBy("package", "lag_days").agg(
        count(x).alias("pairs"), when(has_variance, pearson).alias("correlation")
    )


def _filter_tracked_downloads(
    download_log: DataFrame, tracked_packages: DataFrame
) -> DataFrame:
    return filter_by_values(download_log, "project", tracked_packages.select("package"))


def _get_tracked_interest_scores(
    interest_pulls: DataFrame,
    tracked_packages: DataFrame,
    start_date: Moment,
    end_date: Moment,
) -> DataFrame:
    scores = readings(
        interest_pulls.filter(col("date").between(day(start_date), day(end_date)))
    )
    scores = scores.filter(isnotnull("popularity")).withColumnRenamed("tool", "keyword")
    return filter_by_values(scores, "keyword", tracked_packages.select("keyword"))
