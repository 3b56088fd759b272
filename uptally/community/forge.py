"""Load raw API pages into tables of issues, pull requests, comments, stargazers and forks."""

from collections.abc import Collection
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull

from uptally.community import reactions
from uptally.community.entries import (
    REPOSITORY_KEY,
    RESOURCES,
    THREAD_KEY,
    THREADS,
    VERSION_COLUMNS,
    read_pages,
)
from uptally.operators.joins import null_safe_join
from uptally.operators.ranking import latest_per_key
from uptally.session import cached, warm_cache, run_together
from uptally.sinks.keyed import KeyedTable
from uptally.sinks.table import Table
from uptally.sources import graphql


class ForgeStore:
    """The repository tables stored under one root path."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.comments = KeyedTable(spark, f"{root}/comments", THREAD_KEY)
        self.rejected_pages = Table(spark, f"{root}/rejected_pages")
        self.rejected_lookups = Table(spark, f"{root}/rejected_lookups")

    def table(self, resource: str) -> KeyedTable:
        key_columns = [*REPOSITORY_KEY, RESOURCES[resource].key]
        return KeyedTable(self.spark, f"{self.root}/{resource}", key_columns)


def sync(
    raw_pages: DataFrame,
    store: ForgeStore,
    resources: Collection[str] = tuple(RESOURCES),
    repositories: DataFrame | None = None,
    max_items: int | None = None,
) -> None:
    """Upsert entries from raw pages into the tables of ``resources``, and quarantine failed pages.

    The most recently fetched version of an entry is kept and nothing is deleted, so pages may be
    replayed or synced out of order. ``repositories`` lists the owners and names to sync (default: all).
    ``max_items`` truncates each crawl after the page on which it reaches that many entries.
    """
    if repositories is not None:
        raw_pages = raw_pages.join(repositories, list(REPOSITORY_KEY), "left_semi")
    # Drop unused columns first, because caching materializes every column.
    parsed_pages = read_pages(raw_pages, [RESOURCES[name] for name in resources]).drop(
        "end_cursor", "cost", "remaining"
    )
    with (
        cached(parsed_pages) as pages,
        (
            cached(graphql.limit_pages(pages, max_items))
            if max_items
            else nullcontext(pages)
        ) as limited_pages,
    ):
        warm_cache(pages)
        if max_items:
            warm_cache(limited_pages)
        upserts = [
            partial(
                store.table(name).upsert,
                RESOURCES[name].rows(limited_pages),
                VERSION_COLUMNS,
            )
            for name in resources
        ]
        run_together(
            store.spark, *upserts, partial(_quarantine_failed_pages, pages, store)
        )


def sync_comments(
    raw_pages: DataFrame, raw_lookups: DataFrame, store: ForgeStore
) -> None:
    """Replace the stored comments of every thread in ``raw_pages``, with their reactions attached.

    ``raw_lookups`` holds the raw responses to ``reactions.lookup_requests``. A thread's comments are
    replaced as a whole, which removes deleted comments, so load pages in the order they were fetched.
    """
    parsed_lookups = reactions.parse_lookups(
        raw_lookups.join(raw_pages, "page_id", "left_semi")
    )
    lookup_statuses = parsed_lookups.select(
        "lookup_id", "page_id", "fetched_at", "status", "failure"
    )
    with cached(read_pages(raw_pages, [THREADS])) as pages:
        threads = THREADS.rows(pages)
        comments = reactions.comments_with_reactions(
            THREADS.latest(threads), parsed_lookups
        )
        run_together(
            store.spark,
            partial(store.comments.replace_groups, comments, keys=threads),
            partial(_quarantine_failed_pages, pages, store),
            partial(
                _quarantine_failed_responses,
                lookup_statuses,
                store.rejected_lookups,
                "lookup_id",
            ),
        )


def export_latest_entries(
    raw_pages: DataFrame,
    target: Table,
    resource: str = "issues",
    max_items: int | None = 100,
) -> None:
    """Overwrite ``target`` with the newest entries of each repository's latest crawl.

    ``max_items`` is rounded up to whole pages; 0 or None exports the whole crawl.
    """
    spec = RESOURCES[resource]
    crawl_key = [*REPOSITORY_KEY, "crawl_id"]
    with cached(read_pages(raw_pages, [spec]).filter(isnull("failure"))) as pages:
        last_pages = latest_per_key(pages, REPOSITORY_KEY, ["fetched_at", "page_id"])
        latest_crawl_pages = pages.join(
            last_pages.select(crawl_key), crawl_key, "left_semi"
        )
        target.replace(
            spec.latest(
                spec.rows(graphql.limit_pages(latest_crawl_pages, max_items, crawl_key))
            )
        )


def vanished_entries(raw_pages: DataFrame, resource: str) -> DataFrame:
    """Return entries missing from a repository's latest complete crawl, such as removed stars.

    Upserts never delete, so these are the stale rows in the synced tables. ``gone_by`` is the start
    time of that crawl. Incomplete crawls cannot confirm a deletion, and entries that were fetched
    again later are excluded.
    """
    spec = RESOURCES[resource]
    pages = raw_pages.filter(col("node_type").isin(*spec.node_types))
    complete_crawls = graphql.audit_crawls(pages).filter("complete")
    crawl_starts = pages.groupBy(*REPOSITORY_KEY, "crawl_id").agg(
        F.min("fetched_at").alias("started")
    )
    crawls_by_repository = crawl_starts.join(
        complete_crawls, "crawl_id", "left_semi"
    ).groupBy(*REPOSITORY_KEY)
    entries_with_cutoff = null_safe_join(
        spec.current(pages),
        crawls_by_repository.agg(F.max("started").alias("gone_by")),
        REPOSITORY_KEY,
    )
    return entries_with_cutoff.filter(col("fetched_at") < col("gone_by"))


def _quarantine_failed_pages(pages: DataFrame, store: ForgeStore) -> None:
    metadata_columns = [
        "page_id",
        "crawl_id",
        *REPOSITORY_KEY,
        "node_type",
        "page_after",
        "fetched_at",
        "status",
    ]
    _quarantine_failed_responses(
        pages.select(*metadata_columns, "failure"), store.rejected_pages, "page_id"
    )


def _quarantine_failed_responses(
    responses: DataFrame, rejects: Table, key: str
) -> None:
    failed_responses = responses.filter(isnotnull("failure")).withColumnRenamed(
        "failure", "reason"
    )
    rejects.append_new(failed_responses.distinct(), [key])
