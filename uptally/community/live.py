"""Ingest community data for tracked packages from live services.

Each ``fetch_`` function stores its responses under ``root`` and returns them with the schema of the raw
table that the loaders read. Use a new ``root`` for each run; reusing one resumes an interrupted run.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    lit,
    to_json,
    transform,
    xxhash64,
)

from uptally.community import forge_api, news, reactions
from uptally.community.entries import REPOSITORY_KEY, RESOURCES
from uptally.community.events import events_url
from uptally.community.interest import DEFAULT_START_DATE, SCORE_COLUMNS
from uptally.functions.calendar import Moment, day, instant, parse_instant
from uptally.functions.json import Json
from uptally.functions.urls import join_url, with_params
from uptally.operators.joins import union_by_name
from uptally.rest.crawl import Fetcher, EndpointConfig, crawl
from uptally.rest.paging import HeaderLinkPaginator, StopConditionPaginator
from uptally.rest.records import record, select_records
from uptally.session import run_together
from uptally.sinks.table import Table
from uptally.sources.http import HttpClient


@dataclass(frozen=True)
class InterestService:
    """Configuration for a search interest provider, supplied by the caller as there is no standard API.

    ``request`` builds the URL for a keyword, start date and end date. ``read`` extracts the date,
    score and is-partial flag from each record that ``listing`` locates in the responses.
    """

    fetcher: Fetcher
    request: Callable[[Column, date, date], Column]
    read: Callable[[Json], tuple[Column, Column, Column]]
    listing: EndpointConfig = field(default_factory=EndpointConfig)


def ingest_live_pages(
    tracked_packages: DataFrame,
    forge_client: HttpClient,
    news_client: HttpClient,
    interest_service: InterestService,
    root: str,
    data_dir: str,
    since: Moment = DEFAULT_START_DATE,
    max_items: int | None = None,
) -> None:
    """Fetch from the three services concurrently and append the results to the raw tables.

    Events and search interest are fetched from ``since`` onward, and forge resources up to ``max_items``.
    Repeating a run appends exact duplicates of its rows, which every loader deduplicates.
    """

    def append_raw(table_name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(f"{data_dir}/{table_name}.parquet")

    def ingest_forge() -> None:
        pages = fetch_forge_pages(
            tracked_packages,
            forge_client.base_url,
            forge_client,
            f"{root}/lists",
            max_items,
        )
        append_raw("graphql_pages", pages)
        append_raw(
            "reaction_pages",
            fetch_reaction_pages(
                pages, forge_client.base_url, forge_client, f"{root}/reactions"
            ),
        )
        append_raw(
            "repo_events",
            fetch_repo_events(
                tracked_packages,
                forge_client.base_url,
                forge_client,
                f"{root}/events",
                since,
            ),
        )

    def ingest_news() -> None:
        story_hits = fetch_story_hits(
            tracked_packages, news_client.base_url, news_client, f"{root}/stories"
        )
        append_raw("story_hits", story_hits)
        append_raw(
            "comment_hits",
            fetch_comment_hits(
                story_hits, news_client.base_url, news_client, f"{root}/comments"
            ),
        )

    def ingest_interest() -> None:
        append_raw(
            "interest_pulls",
            fetch_interest_pulls(
                tracked_packages,
                interest_service,
                f"{root}/interest",
                since,
                datetime.now(UTC),
            ),
        )

    run_together(
        tracked_packages.sparkSession, ingest_forge, ingest_news, ingest_interest
    )


def fetch_forge_pages(
    tracked_packages: DataFrame,
    api_url: str,
    fetcher: Fetcher,
    root: str,
    max_items: int | None = None,
) -> DataFrame:
    """Fetch all four resources of each tracked repository, or their newest ``max_items``, as ``graphql_pages``."""
    repositories = tracked_packages.select(*REPOSITORY_KEY).dropna().distinct()
    endpoints = repositories.withColumn(
        "endpoint", forge_api.build_endpoint(api_url, *REPOSITORY_KEY)
    )
    resource_dfs = []
    for name, spec in RESOURCES.items():
        paginator = forge_api.ListPages(*spec.node_types, spec.schema)
        max_rounds = math.ceil(max_items / paginator.page_size) if max_items else None
        pages = _fetch_pages(
            endpoints,
            EndpointConfig([paginator.data_path], paginator),
            fetcher,
            f"{root}/{name}",
            max_rounds,
        )
        resource_dfs.append(pages.withColumn("node_type", lit(paginator.node_type)))
    crawl_key = [lit(root), "endpoint", "node_type"]
    return union_by_name(resource_dfs).select(
        xxhash64(*crawl_key, "page_token", "fetched_at").alias("page_id"),
        xxhash64(*crawl_key).alias("crawl_id"),
        *REPOSITORY_KEY,
        "node_type",
        col("page_token").alias("page_after"),
        "fetched_at",
        "status",
        "body",
    )


def fetch_reaction_pages(
    pages: DataFrame, api_url: str, fetcher: Fetcher, root: str
) -> DataFrame:
    """Fetch reactions for the comments in ``pages`` that have any, as ``reaction_pages``."""
    endpoint = forge_api.build_endpoint(api_url, "page_id", "comment_ids")
    lookups = reactions.lookup_requests(pages).withColumn("endpoint", endpoint)
    responses = _fetch_pages(
        lookups,
        EndpointConfig(["data"], forge_api.ReactionLookup(), single_record=True),
        fetcher,
        root,
    )
    return responses.select(
        xxhash64("endpoint").alias("lookup_id"),
        "page_id",
        "fetched_at",
        "status",
        "body",
    )


def fetch_repo_events(
    tracked_packages: DataFrame,
    api_url: str,
    fetcher: Fetcher,
    root: str,
    since: Moment,
) -> DataFrame:
    """Fetch each tracked repository's events as ``repo_events``, paginating until an event predates ``since``."""

    def has_event_before_cutoff(body: Json) -> Column:
        event_times = transform(
            body.elements(),
            lambda event: parse_instant(Json(event)["created_at"].text()),
        )
        return array_min(event_times) < instant(since)

    endpoints = (
        tracked_packages.select(*REPOSITORY_KEY)
        .dropna()
        .distinct()
        .withColumn("endpoint", events_url(api_url))
    )
    pages = _fetch_pages(
        endpoints,
        EndpointConfig(
            paging=StopConditionPaginator(
                HeaderLinkPaginator(), has_event_before_cutoff
            )
        ),
        fetcher,
        root,
    )
    event = record()
    return select_records(pages, "$").select(
        event["id"].token().alias("id"),
        event["type"].text().alias("type"),
        parse_instant(event["created_at"].text()).alias("created_at"),
        *REPOSITORY_KEY,
        event.at("actor.login").text().alias("actor_login"),
        to_json(event["payload"].value()).alias("payload"),
        col("fetched_at").alias("polled_at"),
    )


def fetch_story_hits(
    tracked_packages: DataFrame, api_url: str, fetcher: Fetcher, root: str
) -> DataFrame:
    """Fetch the top-ranked stories with comments for each tracked keyword, as ``story_hits``."""
    # Query parameters for the news site's search API.
    params = {
        "tags": "story",
        "numericFilters": "num_comments>=1",
        "hitsPerPage": news.STORIES_PER_SEARCH,
    }
    params = {"query": col("keyword")} | {
        name: lit(value) for name, value in params.items()
    }
    endpoints = _build_keyword_endpoints(
        tracked_packages, with_params(join_url(lit(api_url), lit("search")), params)
    )
    hit = record()
    return select_records(
        _fetch_pages(endpoints, EndpointConfig(["hits"]), fetcher, root), "hits"
    ).select(
        hit["story_id"].integer().alias("story_id"),
        col("keyword").alias("tool_name"),
        (col("position") + 1).alias("hit_rank"),
        *[hit[name].text().alias(name) for name in ("title", "url", "author")],
        *[hit[name].integer().alias(name) for name in ("points", "num_comments")],
        parse_instant(hit["created_at"].text()).alias("created_at"),
        "fetched_at",
    )


def fetch_comment_hits(
    story_hits: DataFrame, api_url: str, fetcher: Fetcher, root: str
) -> DataFrame:
    """Fetch the comments on the stories in ``story_hits``, as ``comment_hits``. All pages are requested at once."""
    endpoints = news.comment_page_requests(story_hits, api_url).withColumnRenamed(
        "url", "endpoint"
    )
    hit = record()
    return select_records(
        _fetch_pages(endpoints, EndpointConfig(["hits"]), fetcher, root), "hits"
    ).select(
        coalesce(hit["id"].integer(), hit["objectID"].cast("bigint")).alias(
            "comment_id"
        ),
        "story_id",
        hit["parent_id"].integer().alias("parent_id"),
        "page_no",
        *[
            hit[name].text().alias(name)
            for name in ("author", "comment_text", "story_title", "story_url")
        ],
        parse_instant(hit["created_at"].text()).alias("created_at"),
        "fetched_at",
    )


def fetch_interest_pulls(
    tracked_packages: DataFrame,
    service: InterestService,
    root: str,
    start_date: Moment,
    end_date: Moment,
) -> DataFrame:
    """Fetch each tracked keyword's search interest over a date range, as ``interest_pulls``."""
    endpoints = _build_keyword_endpoints(
        tracked_packages,
        service.request(col("keyword"), day(start_date), day(end_date)),
    )
    calendar_date, score, is_partial = service.read(record())
    return select_records(
        _fetch_pages(endpoints, service.listing, service.fetcher, root),
        *service.listing.data_paths,
    ).select(
        xxhash64("keyword").alias("comparison_id"),
        col("fetched_at").alias("pulled_at"),
        calendar_date.alias("date"),
        array("keyword").alias("keywords"),
        score.cast("bigint").alias(SCORE_COLUMNS[0]),
        *[lit(None).cast("bigint").alias(name) for name in SCORE_COLUMNS[1:]],
        is_partial.alias("is_partial"),
    )


def _build_keyword_endpoints(
    tracked_packages: DataFrame, endpoint: Column
) -> DataFrame:
    return (
        tracked_packages.select("keyword")
        .dropna()
        .distinct()
        .withColumn("endpoint", endpoint)
    )


def _fetch_pages(
    endpoints: DataFrame,
    config: EndpointConfig,
    fetcher: Fetcher,
    path: str,
    max_rounds: int | None = None,
) -> DataFrame:
    """Crawl the endpoints and return the pages that received a response, joined to their endpoint's columns."""
    landing_table = Table(endpoints.sparkSession, path)
    crawl(endpoints, config, fetcher, landing_table, max_rounds)
    return (
        landing_table.read()
        .filter(col("state") != "missing")
        .join(endpoints, "endpoint")
    )
