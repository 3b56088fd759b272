"""Queries over news discussions and search interest, and their relation to downloads."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from uptally.community import adoption, interest, news, sentiment
from uptally.operators.series import split_by_month
from uptally.plans.defaults import AS_OF, FIRST_DAY, NEWS_API, resolve_store_dir
from uptally.sinks.keyed import KeyedTable
from uptally.sinks.table import Table
from uptally.sources.tables import read_table

_HIT = ("tool_name", "fetched_at", "hit_rank", "story_id", "title")


def load_news_stories(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Append each search's top-ranked stories that have comments, and return the table."""
    stories = Table(spark, resolve_store_dir(spark, store))
    stories.append(news.top_stories(read_table(spark, data_dir, "story_hits")))
    return stories.read().select(*_HIT, "url", "num_comments")


def load_story_comments(
    spark: SparkSession,
    data_dir: str,
    keywords: Sequence[str] | None = None,
    scorer: sentiment.Scorer | None = None,
    store: str | None = None,
) -> DataFrame:
    """Append each search's top stories and their scored comments, and return the comments."""
    story_hits, comment_hits = _read_tables(
        spark, data_dir, "story_hits", "comment_hits"
    )
    root = resolve_store_dir(spark, store)
    stories = Table(spark, f"{root}/stories")
    comments = Table(spark, f"{root}/comments")
    news.load_discussions(story_hits, comment_hits, stories, comments, keywords, scorer)
    search_cols = ["tool_name", "searched_at", "hit_rank"]
    story_cols = ["story_id", "story_title", "story_url"]
    return comments.read().select(
        *search_cols, "comment_id", *story_cols, "comment_text", "sentiment"
    )


def replace_by_merge_key(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load story hits in monthly batches, replacing all stored hits for the keywords in each batch."""
    table = KeyedTable(spark, resolve_store_dir(spark, store), ["tool_name"])
    for batch in split_by_month(
        read_table(spark, data_dir, "story_hits"), "fetched_at"
    ):
        table.replace_groups(batch)
    return table.read().select(*_HIT, "points")


def comment_page_requests(
    spark: SparkSession, data_dir: str, base_url: str = NEWS_API
) -> DataFrame:
    """Return the comment pages to request for each story."""
    return news.comment_page_requests(
        read_table(spark, data_dir, "story_hits"), base_url
    )


def comment_thread_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's root comment and depth in its reply tree."""
    return news.thread_depth(read_table(spark, data_dir, "comment_hits"))


def score_comment_text(
    spark: SparkSession, data_dir: str, scorer: sentiment.Scorer | None = None
) -> DataFrame:
    """Score the sentiment of each comment, using the word-list scorer by default."""
    comments = news.current_comments(read_table(spark, data_dir, "comment_hits"))
    texts = comments.select("comment_id", "story_id", "comment_text")
    return (scorer or sentiment.WordListScorer())(texts, "comment_text").drop(
        "comment_text"
    )


def keyword_sentiment(
    spark: SparkSession, data_dir: str, scorer: sentiment.Scorer | None = None
) -> DataFrame:
    """Aggregate comment sentiment by keyword and week."""
    return news.keyword_sentiment(
        *_read_tables(spark, data_dir, "story_hits", "comment_hits"), scorer
    )


def learn_comment_sentiment(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Train a sentiment model on the labelled comments, save it, and score all comments."""
    comment_hits, labels = _read_tables(
        spark, data_dir, "comment_hits", "comment_labels"
    )
    model_path = f"{resolve_store_dir(spark, store)}/sentiment_model-{datetime.now(UTC):%Y%m%dT%H%M%S}"
    return sentiment.train_and_predict(
        news.current_comments(comment_hits), labels, model_path
    )


def load_search_interest(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Incrementally load search interest into a long-format table (date, tool, popularity) and return it."""
    table = Table(spark, resolve_store_dir(spark, store))
    interest.load_interest(read_table(spark, data_dir, "interest_pulls"), table)
    return table.read().select(interest.INTEREST_COLUMNS)


def stitch_search_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale overlapping pulls and combine them into one search-interest time series per keyword."""
    return interest.stitch(read_table(spark, data_dir, "interest_pulls"))


def adoption_scorecard(
    spark: SparkSession,
    data_dir: str,
    first_week: str = FIRST_DAY,
    last_week: str = AS_OF,
) -> DataFrame:
    """Return all adoption metrics per tracked package and week."""
    table_names = (
        "tracked_packages",
        "file_downloads",
        "repo_events",
        "story_hits",
        "interest_pulls",
    )
    return adoption.adoption_scorecard(
        *_read_tables(spark, data_dir, *table_names), first_week, last_week
    )


def news_download_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare downloads in the week before and the week after each story about a tracked package."""
    table_names = ("tracked_packages", "story_hits", "file_downloads")
    return adoption.news_download_lift(*_read_tables(spark, data_dir, *table_names))


def interest_download_correlation(
    spark: SparkSession,
    data_dir: str,
    first: str = "2024-10-01",
    last: str = "2025-02-06",
) -> DataFrame:
    """Correlate search interest with subsequent downloads, at lags of up to a week."""
    table_names = ("tracked_packages", "interest_pulls", "file_downloads")
    return adoption.interest_download_correlation(
        *_read_tables(spark, data_dir, *table_names), first, last
    )


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
