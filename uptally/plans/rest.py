"""Queries over recorded responses from paginated REST APIs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower, substring_index, to_json, trim, when

from uptally.functions.calendar import instant, parse_instant, parse_utc_seconds
from uptally.functions.urls import with_params
from uptally.operators.steps import Step, apply_steps
from uptally.plans.defaults import FORGE_API, NEWS_API, RUN_TIMES, resolve_store_dir
from uptally.rest import crawl, paging, records, requests
from uptally.rest.config import Resource, RestSource
from uptally.rest.loader import RestLoad
from uptally.rest.records import record
from uptally.rest.rules import RemoveField, ResponseRule, apply_rules
from uptally.sinks.table import Table
from uptally.sources.tables import read_table

# JSON path to the records for each resource that does not use the default, "data".
DATA_PATHS = {
    "story": "hits",
    "story_comments": "hits",
    "releases": "$",
    "profile": "$",
}

RESPONSE_RULES = (
    ResponseRule(status=404, ignore=True),
    ResponseRule(content="Not found", ignore=True),
    ResponseRule(status=200, rewrite=RemoveField("email")),
)

SEARCH_RESULTS = crawl.EndpointConfig(
    ["hits"], paging.PageNumberPaginator(total_path="nbPages")
)
STORIES = Resource(
    name="story",
    path="search?tags=story",
    listing=SEARCH_RESULTS,
    hints={"story_id": "bigint", "title": "text", "updated_at": "timestamp"},
)
STORY_COMMENTS = Resource(
    name="story_comments",
    path="/search?tags=comment,story_{story_id}",
    listing=SEARCH_RESULTS,
    parent="story",
    carried=["story_id", "title"],
    hints={"id": "bigint", "comment_text": "text", "updated_at": "timestamp"},
)
NEWS_SEARCH = RestSource(NEWS_API, [STORIES, STORY_COMMENTS])

RELEASES = Resource(
    name="releases",
    path="releases",
    listing=crawl.EndpointConfig(["$"], paging.HeaderLinkPaginator()),
    hints={
        "id": "bigint",
        "tag": "text",
        "updated_at": "timestamp",
        "assets[].name": "text",
    },
    write="merge",
    key=["_endpoint", "id"],
)


def select_records(
    spark: SparkSession, data_dir: str, data_paths: Mapping[str, str] = DATA_PATHS
) -> DataFrame:
    """Return each record from the successful responses with its ID, update timestamp and JSON text."""
    is_story = col("resource") == "story"
    record_id = when(is_story, record()["story_id"].integer()).otherwise(
        record()["id"].integer()
    )
    records_df = records.select_records(
        _read_responses(spark, data_dir),
        "data",
        by_resource=data_paths,
        single_record=True,
    )
    return records_df.select(
        "response_id",
        "position",
        "resource",
        record_id.alias("record_id"),
        parse_instant(record()["updated_at"].cast("string")).alias("updated_at"),
        to_json(record().value()).alias("record"),
    )


def next_page_requests(
    spark: SparkSession,
    data_dir: str,
    page_size: int = 20,
    maximum_page: int | None = None,
    maximum_offset: int | None = None,
) -> DataFrame:
    """Return the next-page request for each recorded page and whether it has already been made."""
    paginators = paging.build_paginator_registry(
        page_size, maximum_page, maximum_offset
    )
    return requests.build_next_requests(
        _read_responses(spark, data_dir), paginators, ["$", "hits", "data"]
    )


def apply_response_rules(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[ResponseRule] = RESPONSE_RULES,
    strict: bool = False,
) -> DataFrame:
    """Apply ``rules`` and report each response's outcome, including unhandled errors.

    The default rules ignore not-found responses and remove email fields from successful ones.
    """
    outcomes_df = apply_rules(_read_responses(spark, data_dir), rules, strict)
    return outcomes_df.select(
        "response_id", "rule_no", "outcome", "removed_fields", "body"
    )


def child_requests(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the comments request for each recorded story, along with the story's title."""
    stories_df = records.select_records(
        _read_responses(spark, data_dir, "story"), "hits"
    )
    requests_df = requests.build_child_requests(
        stories_df, NEWS_API, STORY_COMMENTS.path, "story", ["title"], strict
    )
    return requests_df.select(
        "response_id", "position", "url", "_story_title", "problem"
    )


def process_member_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active members with normalized usernames and email addresses reduced to their domain."""
    members_df = records.select_records(
        _read_responses(spark, data_dir, "members"), "data"
    ).select(
        "response_id",
        "position",
        record()["id"].integer().alias("member_id"),
        record()["username"].text().alias("username"),
        record()["email"].text().alias("email"),
        record()["active"].boolean().alias("active"),
    )
    domain = when(col("email").contains("@"), substring_index("email", "@", -1))
    steps = [
        Step(
            keep=col("active"),
            assign={"username": lower(trim("username"))},
            drop=["active"],
        ),
        Step(
            keep=col("username") != "", assign={"email_domain": domain}, drop=["email"]
        ),
    ]
    return apply_steps(members_df, steps)


def crawl_rest_endpoints(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Crawl every endpoint that uses link or cursor pagination and report each crawl's outcome."""
    responses_df = _read_responses(spark, data_dir)
    crawlable_df = responses_df.filter(
        col("paginator").isin("json_link", "header_link", "cursor", "auto")
    )
    paginator = paging.FallbackPaginator(
        paging.HeaderLinkPaginator(),
        paging.JsonLinkPaginator(),
        paging.CursorPaginator(),
    )
    pages_table = Table(spark, resolve_store_dir(spark, store))
    crawl.crawl(
        crawlable_df,
        crawl.EndpointConfig(["$", "data"], paginator),
        crawl.ReplayFetcher(responses_df),
        pages_table,
    )
    return crawl.build_crawl_report(pages_table.read())


def load_rest_news_search(
    spark: SparkSession, data_dir: str, load_id: str = "first", store: str | None = None
) -> DataFrame:
    """Load every story search, then each story's comments, and return the stored comments."""
    fetcher = crawl.ReplayFetcher(_read_responses(spark, data_dir))
    loader = RestLoad(
        spark, NEWS_SEARCH, fetcher, resolve_store_dir(spark, store), load_id
    )
    loader.run(endpoints={"story": _read_responses(spark, data_dir, "story")})
    story_endpoints_df = loader.table(STORIES).read().select("_row_id", "_endpoint")
    comments_df = loader.table(STORY_COMMENTS).read()
    return comments_df.join(
        story_endpoints_df.toDF("_parent_id", "_search"), "_parent_id"
    ).select(
        col("_search").alias("story_endpoint"),
        col("_story_story_id").alias("story_id"),
        col("id").alias("comment_id"),
        "comment_text",
        "_story_title",
    )


def load_rest_release_assets(
    spark: SparkSession, data_dir: str, load_id: str = "first", store: str | None = None
) -> DataFrame:
    """Upsert releases by endpoint and ID, and return their assets from the child table."""
    fetcher = crawl.ReplayFetcher(_read_responses(spark, data_dir))
    loader = RestLoad(
        spark,
        RestSource(FORGE_API, [RELEASES]),
        fetcher,
        resolve_store_dir(spark, store),
        load_id,
    )
    loader.run(endpoints={"releases": _read_responses(spark, data_dir, "releases")})
    releases_df = (
        loader.table(RELEASES).read().select("_row_id", "_endpoint", "id", "tag")
    )
    assets_df = (
        loader.table(RELEASES, "releases__assets")
        .read()
        .withColumnRenamed("_position", "position")
    )
    release_assets_df = assets_df.join(
        releases_df.toDF("_parent_id", "endpoint", "release_id", "tag"), "_parent_id"
    )
    return release_assets_df.select("endpoint", "release_id", "tag", "position", "name")


def load_rest_incremental(
    spark: SparkSession,
    data_dir: str,
    initial: str = "2024-01-25T11:21:28Z",
    run_times: Sequence[str] = RUN_TIMES,
    store: str | None = None,
) -> DataFrame:
    """At each run time, fetch and upsert the tickets updated since each endpoint's cursor."""
    polls_df = read_table(spark, data_dir, "rest_polls")
    store_dir = resolve_store_dir(spark, store)
    request_url = with_params(col("endpoint"), {"since": col("since")})
    responses_df = polls_df.withColumns(
        {"endpoint": request_url, "link_header": lit(None).cast("string")}
    )
    for run_no, run_time in enumerate(run_times, start=1):
        tickets = Resource(
            name="tickets",
            path="tickets",
            listing=crawl.EndpointConfig(
                ["results[*].item"], paging.CursorPaginator("next")
            ),
            hints={
                "id": "bigint",
                "title": "text",
                "state": "text",
                "updated_at": "text",
            },
            steps=[
                Step(
                    assign={
                        "updated_at": parse_utc_seconds(col("updated_at")),
                        "run_no": lit(run_no),
                    }
                )
            ],
            write="merge",
            key=["_listing", "id"],
            cursor=requests.CursorParams(
                "updated_at", "since", instant(initial), direction="rising"
            ),
        )
        fetcher = crawl.ReplayFetcher(
            responses_df.filter(col("fetched_at") <= instant(run_time))
        )
        loader = RestLoad(
            spark, RestSource(FORGE_API, [tickets]), fetcher, store_dir, f"run-{run_no}"
        )
        loader.run(endpoints={"tickets": polls_df.filter(col("resource") == "tickets")})
    endpoint = col("_listing").alias("endpoint")
    since = col("_since").alias("since")
    return (
        loader.table(tickets)
        .read()
        .select(endpoint, "id", "updated_at", "title", "state", "run_no", since)
    )


def _read_responses(
    spark: SparkSession, data_dir: str, resource: str | None = None
) -> DataFrame:
    responses_df = read_table(spark, data_dir, "rest_pages")
    return (
        responses_df.filter(col("resource") == resource) if resource else responses_df
    )
