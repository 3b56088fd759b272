"""Web search interest, fetched in batches of five keywords."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    log,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from uptally.functions.calendar import Moment, day, utc_date
from uptally.operators.joins import null_safe_join, with_group_aggregates
from uptally.operators.running import max_before
from uptally.session import materialize
from uptally.sinks.table import Table

DEFAULT_START_DATE = "2021-01-01"
SCORE_COLUMNS = ("score_1", "score_2", "score_3", "score_4", "score_5")
PULL_KEY = ["comparison_id", "pulled_at"]
INTEREST_COLUMNS = ["comparison_id", "date", "tool", "popularity"]


def readings(interest_pulls: DataFrame) -> DataFrame:
    """Unpivot each wide row to one row per keyword, with ``slot``, ``tool`` (the keyword) and ``popularity``."""
    keyword_scores = arrays_zip(
        F.slice("keywords", 1, len(SCORE_COLUMNS)).alias("tool"),
        array(*SCORE_COLUMNS).alias("popularity"),
    )
    unpivoted_df = interest_pulls.select(
        *PULL_KEY, "date", posexplode(keyword_scores).alias("slot", "pair")
    )
    return unpivoted_df.select(*PULL_KEY, "date", "slot", "pair.*").filter(
        col("tool").isNotNull()
    )


def load_interest(
    interest_pulls: DataFrame, target: Table, start_date: Moment = DEFAULT_START_DATE
) -> None:
    """Incrementally append each pull's scores, from its comparison's cursor through the pull date.

    The cursor is the latest date loaded by earlier pulls, and a pull made on that date is skipped.
    The cursor is therefore a running maximum, so any number of pulls load in one pass. The score for
    the cursor date may have been partial, so it is appended again if it has changed.
    """
    pull_date = utc_date("pulled_at")
    in_range_df = interest_pulls.filter(col("date").between(day(start_date), pull_date))
    pull_summaries = in_range_df.groupBy(PULL_KEY).agg(F.max("date").alias("reach"))
    initial_cursor = lit(day(start_date))
    if target.exists:
        stored_cursors = (
            target.read()
            .groupBy("comparison_id")
            .agg(
                F.max("date").alias("stored_cursor"),
                F.max("pulled_at").alias("last_pull"),
            )
        )
        pull_summaries = pull_summaries.join(stored_cursors, "comparison_id", "left")
        pull_summaries = pull_summaries.filter(
            isnull("last_pull") | (col("pulled_at") > col("last_pull"))
        )
        initial_cursor = coalesce("stored_cursor", initial_cursor)

    pull_summaries = max_before(
        pull_summaries, ["comparison_id"], ["pulled_at"], "reach", "reached"
    )
    cursors = pull_summaries.select(
        *PULL_KEY, greatest(initial_cursor, "reached").alias("cursor")
    )
    eligible_df = in_range_df.join(cursors.filter(col("cursor") != pull_date), PULL_KEY)
    new_scores = readings(eligible_df.filter(col("date") >= col("cursor")))
    target.append_new(
        new_scores.groupBy(INTEREST_COLUMNS).agg(F.max("pulled_at").alias("pulled_at")),
        INTEREST_COLUMNS,
    )


def stitch(interest_pulls: DataFrame) -> DataFrame:
    """Combine pulls, each normalized to its own peak, into one time series per comparison and keyword.

    Each pull is rescaled so that it has the same sum as the previous pull over their overlapping data
    points. If either sum is not positive, there is no scale factor and a new ``segment`` begins. Each
    date uses its latest pull, and each segment is normalized to a peak of 100. Window partitions hold
    one row per pull.
    """
    point_key = ["comparison_id", "tool", "date"]
    scores = readings(interest_pulls).dropna(subset=["popularity"])
    points = scores.groupBy(*point_key, "pulled_at").agg(
        F.max("popularity").alias("score")
    )
    point_window = Window.partitionBy(point_key).orderBy("pulled_at")
    previous_point = lag(struct("pulled_at", "score")).over(point_window)
    is_latest = lead("score").over(point_window).isNull()
    points = materialize(
        points.withColumns({"before": previous_point, "is_latest": is_latest}), "cells"
    )

    # Sum each pull's points by the pull that last reported them; only the immediately preceding pull is used.
    score_sums = F.sum(col("score").cast("double")).alias("own"), F.sum(
        col("before.score").cast("double")
    ).alias("other")
    overlaps = points.groupBy(
        *PULL_KEY, col("before.pulled_at").alias("shared_with")
    ).agg(*score_sums)
    latest_overlaps = overlaps.groupBy(PULL_KEY).agg(
        F.max(struct("shared_with", "own", "other")).alias("link")
    )
    overlap = col("link")
    comparison_window = Window.partitionBy("comparison_id").orderBy("pulled_at")
    can_rescale = (
        (overlap.shared_with == lag("pulled_at").over(comparison_window))
        & (overlap.own > 0)
        & (overlap.other > 0)
    )
    log_ratios = latest_overlaps.withColumn(
        "step", when(can_rescale, log(overlap.other / overlap.own))
    )
    log_ratios = log_ratios.withColumn(
        "segment", count_if(isnull("step")).over(comparison_window).cast("int")
    )
    segment_window = Window.partitionBy("comparison_id", "segment").orderBy("pulled_at")
    scale_factors = log_ratios.select(
        *PULL_KEY,
        "segment",
        exp(F.sum(zeroifnull("step")).over(segment_window)).alias("factor")
    )

    scaled_points = null_safe_join(
        points.filter("is_latest"), scale_factors, PULL_KEY
    ).withColumn("value", col("score") * col("factor"))
    points_with_peak = with_group_aggregates(
        scaled_points, ["comparison_id", "segment"], peak=F.max("value")
    )
    popularity = when(col("peak") > 0, col("value") / col("peak") * 100).otherwise(0.0)
    return points_with_peak.select(
        *point_key, "pulled_at", "segment", popularity.alias("popularity")
    )
