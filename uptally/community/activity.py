"""Repository health metrics: star history, responsiveness, issue backlog and contributor retention."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    count_if,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    months_between,
    transform,
    unix_micros,
    when,
)

from uptally.community.entries import REPOSITORY_KEY
from uptally.community.events import first_sightings
from uptally.functions.calendar import (
    MICROS_PER_SECOND,
    Moment,
    monday_on_or_before,
    month_start,
    utc_date,
    week_start,
)
from uptally.operators.running import exact_median
from uptally.operators.series import fill_gaps
from uptally.session import materialize

CONTRIBUTION_TYPES = (
    "PushEvent",
    "PullRequestEvent",
    "IssuesEvent",
    "IssueCommentEvent",
)


def is_person(login: Column) -> Column:
    """Return whether the login lacks the hosting platform's ``[bot]`` suffix, or null for a null login."""
    return ~login.endswith("[bot]")


def star_history(stargazers_df: DataFrame) -> DataFrame:
    """Return new and cumulative star counts for every month from a repository's first star to its last."""
    month = month_start(utc_date("starred_at")).alias("month")
    dated_df = stargazers_df.filter(isnotnull("starred_at"))
    counts_df = dated_df.groupBy(*REPOSITORY_KEY, month).agg(
        count("*").alias("new_stars")
    )
    running_total = F.sum("new_stars").over(
        Window.partitionBy(*REPOSITORY_KEY).orderBy("month")
    )
    return fill_gaps(counts_df, REPOSITORY_KEY, "month", "month").withColumn(
        "total_stars", running_total
    )


def responsiveness(threads_df: DataFrame) -> DataFrame:
    """Count total, answered and merged issues and pull requests, with median response and close times.

    Response time is measured to the earliest listed comment by a non-bot user other than the thread's author.
    """
    group_cols = [*REPOSITORY_KEY, "node_type"]
    created_at = col("created_at")

    def get_response_timestamp(comment: Column) -> Column:
        login = comment.author_login
        is_other_person = is_person(login) & ~login.eqNullSafe(col("author_login"))
        return when(
            is_other_person & (comment.created_at >= created_at), comment.created_at
        )

    end_times = {
        "response": array_min(transform("comments", get_response_timestamp)),
        "close": col("closed_at"),
    }
    duration_cols = [
        (unix_micros(end) - unix_micros(created_at)).alias(name)
        for name, end in end_times.items()
    ]
    durations_df = materialize(
        threads_df.select(*group_cols, "state", *duration_cols), "timings"
    )

    counts_df = durations_df.groupBy(group_cols).agg(
        count("*").alias("threads"),
        count("response").alias("answered"),
        count_if(col("state") == "MERGED").alias("merged"),
    )
    unpivoted_df = durations_df.unpivot(group_cols, list(end_times), "wait", "micros")
    medians_df = exact_median(unpivoted_df, [*group_cols, "wait"], "micros")
    median_seconds = col("median") / MICROS_PER_SECOND
    pivot_cols = [
        F.max(when(col("wait") == name, median_seconds)).alias(f"median_{name}_seconds")
        for name in end_times
    ]
    return counts_df.join(
        medians_df.groupBy(group_cols).agg(*pivot_cols), group_cols, "left"
    )


def issue_backlog(
    issues_df: DataFrame, first_week: Moment, last_week: Moment
) -> DataFrame:
    """Count the issues opened and closed each week, and those still open at the end of the week."""
    first_monday = monday_on_or_before(first_week)
    last_monday = monday_on_or_before(last_week)
    week = col("week_start_date")
    event_time = col("moment")
    valid_df = issues_df.filter(
        coalesce("closed_at", "created_at") >= col("created_at")
    )
    changes_df = valid_df.unpivot(
        list(REPOSITORY_KEY), ["created_at", "closed_at"], "change", "moment"
    )
    # Clamp events outside the reporting period to the week immediately before or after it.
    week_before = lit(first_monday - timedelta(weeks=1))
    week_after = lit(last_monday + timedelta(weeks=1))
    clamped_week = least(
        greatest(week_start(utc_date(event_time)), week_before), week_after
    )
    counts_df = (
        changes_df.filter(event_time.isNotNull())
        .groupBy(*REPOSITORY_KEY, clamped_week.alias("week_start_date"))
        .agg(
            count_if(col("change") == "created_at").alias("opened"),
            count_if(col("change") == "closed_at").alias("closed"),
        )
    )
    cumulative_window = Window.partitionBy(*REPOSITORY_KEY).orderBy(week)
    return (
        fill_gaps(
            counts_df,
            REPOSITORY_KEY,
            "week_start_date",
            "week",
            first_monday,
            last_monday,
        )
        .withColumn(
            "open_at_end", F.sum(col("opened") - col("closed")).over(cumulative_window)
        )
        .filter(week.between(first_monday, last_monday))
    )


def contributions(polls_df: DataFrame) -> DataFrame:
    """Return deduplicated push, pull request, issue and comment events, excluding bots and null timestamps."""
    is_contribution = col("type").isin(*CONTRIBUTION_TYPES) & is_person(
        col("actor_login")
    )
    return first_sightings(polls_df).filter(is_contribution & isnotnull("created_at"))


def contributor_retention(polls_df: DataFrame) -> DataFrame:
    """Compute monthly contributor retention, with cohorts defined by month of first contribution."""
    month = month_start(utc_date("created_at")).alias("month")
    monthly_active_df = (
        contributions(polls_df).select(*REPOSITORY_KEY, "actor_login", month).distinct()
    )
    cohort_month = F.min("month").over(
        Window.partitionBy(*REPOSITORY_KEY, "actor_login")
    )
    month_offset = (
        months_between("month", "cohort_month").cast("int").alias("months_later")
    )
    cohort_window = Window.partitionBy(*REPOSITORY_KEY, "cohort_month").orderBy(
        "months_later"
    )
    return (
        monthly_active_df.withColumn("cohort_month", cohort_month)
        .groupBy(*REPOSITORY_KEY, "cohort_month", month_offset)
        .agg(count("*").alias("active_actors"))
        .withColumn("cohort_size", first("active_actors").over(cohort_window))
        .withColumn("retention", col("active_actors") / col("cohort_size"))
    )
