"""Tests for news discussions and search interest. All comment data is synthetic."""

from datetime import date

from pyspark.sql.functions import lit

from tests.samples import download
from tests.support import at, collect_column, create_df, collect_rows
from uptally.community import adoption, interest, news
from uptally.community.sentiment import WordListScorer
from uptally.operators.series import split_at_timestamps
from uptally.sources.tables import read_table

SEEN_AT = at("2025-01-15")


def hit(story_id, num_comments=1, keyword="Tool", **overrides):
    search_metadata = {
        "tool_name": keyword,
        "hit_rank": story_id,
        "fetched_at": SEEN_AT,
    }
    return {
        "story_id": story_id,
        "num_comments": num_comments,
        **search_metadata,
        **overrides,
    }


def test_word_list_counts_whole_ascii_words(spark):
    texts = [None, "", "GOOD,good_bad éfast9", "breakfast slowly bro\N{KELVIN SIGN}en"]
    scored_df = WordListScorer()(
        create_df(spark, "n INT, text STRING", list(enumerate(texts))), "text"
    ).drop("text")
    assert collect_rows(scored_df) == [
        (0, None, None, None),
        (1, 0, 0, 0),
        (2, 3, 1, 0.5),
        (3, 0, 0, 0),
    ]


def test_comment_page_requests_match_comment_count(spark):
    hits_df = create_df(
        spark,
        "story_hits",
        [
            hit(story_id, count)
            for story_id, count in enumerate([None, -1, 0, 1, 20, 21])
        ],
    )
    requests_df = news.comment_page_requests(hits_df, "https://news.example")
    assert collect_rows(requests_df, "story_id", "page_no") == [
        (3, 0),
        (4, 0),
        (5, 0),
        (5, 1),
    ]


def test_load_discussions_uses_custom_keywords_and_scorer(spark, table):
    hits_df = create_df(
        spark,
        "story_hits",
        [hit(1, title="story"), hit(1, title="story"), hit(1, keyword="Other")],
    )
    comments = [(1, 0, None), (2, 0, "own"), (3, 1, None), (4, -1, None)]
    rows = [
        {
            "comment_id": comment_id,
            "story_id": 1,
            "page_no": page,
            "story_title": title,
            "fetched_at": SEEN_AT,
        }
        for comment_id, page, title in comments
    ]

    def stub_scorer(df, _text_col):
        return df.withColumn("sentiment", lit(0.25))

    news.load_discussions(
        hits_df,
        create_df(spark, "comment_hits", rows),
        table("s"),
        table("c"),
        ["Tool"],
        stub_scorer,
    )
    assert collect_column(table("s").read(), "tool_name") == ["Tool"]
    assert collect_rows(table("c").read(), "story_title", "sentiment") == [
        ("own", 0.25),
        ("story", 0.25),
    ]


def test_cursor_date_is_reloaded_only_when_value_changes(spark, table):
    def make_pull(pulled_at, day, score):
        metadata = {
            "comparison_id": 1,
            "pulled_at": at(pulled_at),
            "keywords": [None, "tool"],
        }
        return {**metadata, "date": date(2025, 1, day), "score_1": 99, "score_2": score}

    pulls = [
        *(
            make_pull("2025-01-02 08:00", *day_score)
            for day_score in [(1, None), (2, 10), (3, 77)]
        ),
        make_pull("2025-01-02 20:00", 2, 15),
        *(
            make_pull("2025-01-04", *day_score)
            for day_score in [(1, 5), (2, 20), (3, 30)]
        ),
        make_pull("2025-01-05", 3, 30),
    ]
    interest.load_interest(create_df(spark, "interest_pulls", pulls), table())
    loaded_scores = [
        (day.day, score)
        for day, score in collect_rows(table().read(), "date", "popularity")
    ]
    assert loaded_scores == [(1, None), (2, 10), (2, 20), (3, 30)]


def test_incremental_interest_load_matches_full_load_and_is_idempotent(
    spark, data_dir, table
):
    pulls_df = read_table(spark, data_dir, "interest_pulls")
    interest.load_interest(pulls_df, table("once"))
    for batch_df in [
        *split_at_timestamps(pulls_df, "pulled_at", ["2024-10-01", "2024-12-01"]),
        pulls_df,
    ]:
        interest.load_interest(batch_df, table("often"))
    assert collect_rows(
        table("often").read(), *interest.INTEREST_COLUMNS
    ) == collect_rows(table("once").read(), *interest.INTEREST_COLUMNS)


def test_lift_windows_include_start_and_exclude_end(spark):
    tracked_df = create_df(
        spark,
        "tracked_packages",
        [(name, None, None, "Tool") for name in ("alpha", "silent")],
    )
    hits_df = create_df(
        spark,
        "story_hits",
        [hit(1, created_at=SEEN_AT), hit(1, created_at=at("2025-02-01")), hit(2)],
    )
    timestamps = [
        "2025-01-07 23:59:59.999999",
        "2025-01-08",
        "2025-01-15",
        "2025-01-15",
        "2025-01-22",
        None,
    ]
    lift_df = adoption.news_download_lift(
        tracked_df,
        hits_df,
        create_df(spark, "file_downloads", map(download, timestamps)),
    )
    assert collect_rows(lift_df) == [
        ("alpha", 1, SEEN_AT, 1, 2, 2.0),
        ("silent", 1, SEEN_AT, 0, 0, None),
    ]
