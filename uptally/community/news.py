"""News stories found by keyword searches, and their comment threads."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    sequence,
    struct,
    try_divide,
)

from uptally.community.sentiment import Scorer, WordListScorer
from uptally.functions.calendar import utc_date, week_start
from uptally.functions.urls import join_url, with_params
from uptally.operators.chains import find_roots
from uptally.operators.ranking import latest_per_key, top_k_per_group
from uptally.rest.requests import fill_template
from uptally.session import cached, materialize, run_together
from uptally.sinks.table import Table

STORIES_PER_SEARCH = 5
COMMENTS_PER_PAGE = 20
COMMENTS_PATH = "search?tags=comment,story_{story_id}"


def top_stories(
    story_hits: DataFrame,
    keywords: Collection[str] | None = None,
    stories_per_search: int = STORIES_PER_SEARCH,
    min_comments: int = 1,
) -> DataFrame:
    """Return each search's top-ranked hits with at least ``min_comments``, optionally filtered by keyword."""
    if keywords is not None:
        story_hits = story_hits.filter(col("tool_name").isin(list(keywords)))
    eligible_hits = story_hits.filter(col("num_comments") >= min_comments).distinct()
    top_hits = top_k_per_group(
        eligible_hits, ["tool_name", "fetched_at"], ["hit_rank"], stories_per_search
    )
    return top_hits.drop("position")


def current_comments(comment_hits: DataFrame) -> DataFrame:
    """Deduplicate comments, keeping the most recently fetched version of each."""
    return latest_per_key(comment_hits, ["comment_id"], ["fetched_at"])


def story_comments(
    stories: DataFrame, comment_hits: DataFrame, scorer: Scorer
) -> DataFrame:
    """Score comments and join them to each story hit, keeping those within the hit's expected page range.

    Each comment is scored once, before the join repeats it for every search that found its story.
    """
    matched_comments = current_comments(comment_hits).join(
        stories, "story_id", "left_semi"
    )
    search_hits = stories.select(
        "story_id",
        "tool_name",
        col("fetched_at").alias("searched_at"),
        "hit_rank",
        struct("title", "url", _page_count(col("num_comments")).alias("pages")).alias(
            "hit"
        ),
    )
    story_columns = {
        f"story_{field}": coalesce(f"story_{field}", f"hit.{field}")
        for field in ("title", "url")
    }
    return (
        scorer(matched_comments, "comment_text")
        .join(search_hits, "story_id")
        .filter((col("page_no") >= 0) & (col("page_no") < col("hit.pages")))
        .withColumns(story_columns)
        .drop("hit")
    )


def load_discussions(
    story_hits: DataFrame,
    comment_hits: DataFrame,
    stories_table: Table,
    comments_table: Table,
    keywords: Collection[str] | None = None,
    scorer: Scorer | None = None,
) -> None:
    """Append each search's top stories and their scored comments."""
    with cached(top_stories(story_hits, keywords)) as top_hits:
        scored_comments = story_comments(
            top_hits, comment_hits, scorer or WordListScorer()
        )
        run_together(
            story_hits.sparkSession,
            partial(stories_table.append, top_hits),
            partial(comments_table.append, scored_comments),
        )


def keyword_sentiment(
    story_hits: DataFrame, comment_hits: DataFrame, scorer: Scorer | None = None
) -> DataFrame:
    """Aggregate comment counts and sentiment per keyword and week. Only comments with text are scored."""
    comments = current_comments(comment_hits).dropna(subset=["created_at"])
    score = col("sentiment")
    week = week_start(utc_date("created_at")).alias("week_start_date")
    story_stats = (
        (scorer or WordListScorer())(comments, "comment_text")
        .groupBy("story_id", week)
        .agg(
            count("*").alias("comments"),
            count_if(score > 0).alias("positive"),
            count_if(score < 0).alias("negative"),
            F.sum(score).alias("total"),
            count(score).alias("scored"),
        )
    )
    stats_with_keyword = story_stats.join(
        story_hits.select("tool_name", "story_id").distinct(), "story_id"
    )
    return stats_with_keyword.groupBy("tool_name", "week_start_date").agg(
        *[F.sum(name).alias(name) for name in ("comments", "positive", "negative")],
        try_divide(F.sum("total"), F.sum("scored")).alias("mean_sentiment"),
    )


def comment_page_requests(story_hits: DataFrame, base_url: str) -> DataFrame:
    """Build the comment page requests for each story, based on its highest observed comment count."""
    hits_by_story = story_hits.filter(col("num_comments") > 0).groupBy("story_id")
    page_counts = hits_by_story.agg(
        _page_count(F.max("num_comments")).cast("int").alias("pages")
    )
    pages = page_counts.select(
        "story_id", explode(sequence(lit(0), col("pages") - 1)).alias("page_no")
    )
    comments_url = join_url(lit(base_url), fill_template(COMMENTS_PATH))
    return pages.withColumn("url", with_params(comments_url, {"page": col("page_no")}))


def thread_depth(comment_hits: DataFrame) -> DataFrame:
    """Return each comment's root comment, its depth, and whether the root is a direct reply to the story."""
    edges = current_comments(comment_hits).select("comment_id", "parent_id", "story_id")
    edges = materialize(edges, "comments")
    roots = find_roots(
        edges.select(col("comment_id").alias("node"), col("parent_id").alias("parent"))
    )
    top_level_comments = edges.filter(col("parent_id") == col("story_id"))
    return roots.join(
        top_level_comments, col("root") == col("comment_id"), "left"
    ).select(
        col("node").alias("comment_id"),
        col("root").alias("root_comment_id"),
        col("depth").cast("int"),
        isnotnull("story_id").alias("attached"),
    )


def _page_count(comment_count: Column) -> Column:
    return ceil(comment_count / COMMENTS_PER_PAGE)
