"""Queries over raw API pages and events ingested from a code forge."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from uptally.community import (
    activity,
    ecosystems,
    events,
    forge,
    reactions,
    typed_events,
)
from uptally.community.entries import REPOSITORY_KEY, RESOURCES, THREAD_KEY, THREADS
from uptally.functions.calendar import instant
from uptally.operators.joins import union_by_name
from uptally.operators.series import split_at_timestamps
from uptally.plans.defaults import (
    AS_OF,
    FIRST_DAY,
    FORGE_API,
    RUN_TIMES,
    resolve_store_dir,
)
from uptally.rest.requests import CursorParams
from uptally.sinks.table import Table
from uptally.sources import graphql
from uptally.sources.tables import read_table

_TOTALS = ("reactions_total_count", "comments_total_count")


def sync_repositories(
    spark: SparkSession,
    data_dir: str,
    resources: Sequence[str] = tuple(RESOURCES),
    max_items: int = 1_000,
    store: str | None = None,
) -> DataFrame:
    """Sync the latest entries of each resource and return row counts per table and repository."""
    forge_store = forge.ForgeStore(spark, resolve_store_dir(spark, store))
    forge.sync(
        _read_pages(spark, data_dir), forge_store, resources, max_items=max_items
    )
    stored_df = union_by_name(
        forge_store.table(name)
        .read()
        .select(lit(name).alias("table_name"), *REPOSITORY_KEY)
        for name in resources
    )
    return stored_df.groupBy("table_name", *REPOSITORY_KEY).agg(
        count("*").alias("row_count")
    )


def load_issues(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Incrementally merge raw pages into the issues table and return its main columns."""
    detail_columns = ["number", "title", "body", "state", "author_login"]
    timestamp_columns = ["created_at", "updated_at", "closed_at"]
    return _sync_resource(spark, data_dir, "issues", store).select(
        *REPOSITORY_KEY,
        *detail_columns,
        *timestamp_columns,
        *_TOTALS,
        col("comments.comment_id").alias("comment_ids"),
    )


def load_pull_requests(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Incrementally merge raw pages into the pull requests table and return its main columns."""
    detail_columns = [
        "number",
        "url",
        "title",
        "state",
        "closed",
        "author_login",
        "author_association",
    ]
    reaction_contents = col("reactions.content").alias("reaction_contents")
    return _sync_resource(spark, data_dir, "pull_requests", store).select(
        *REPOSITORY_KEY,
        *detail_columns,
        "created_at",
        "closed_at",
        *_TOTALS,
        reaction_contents,
    )


def load_stargazers(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Incrementally merge raw pages into the stargazers table and return it."""
    stargazers_df = _sync_resource(spark, data_dir, "stargazers", store)
    return stargazers_df.select(*REPOSITORY_KEY, "id", "login", "name", "starred_at")


def load_forks(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Incrementally merge raw pages into the forks table and return it."""
    forks_df = _sync_resource(spark, data_dir, "forks", store)
    return forks_df.select(
        *REPOSITORY_KEY, "id", "created_at", "owner_id", "owner_login"
    )


def load_issue_comments(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Incrementally sync issue and pull request comments and return them with their reactions."""
    forge_store = forge.ForgeStore(spark, resolve_store_dir(spark, store))
    reaction_pages_df = read_table(spark, data_dir, "reaction_pages")
    for pages_df in _split_pages_by_run(spark, data_dir):
        forge.sync_comments(pages_df, reaction_pages_df, forge_store)
    detail_columns = [
        "position",
        "comment_id",
        "author_login",
        "created_at",
        "body",
        "reactions_total_count",
    ]
    reaction_contents = col("reactions.content").alias("reaction_contents")
    return forge_store.comments.read().select(
        *THREAD_KEY, *detail_columns, reaction_contents
    )


def export_newest_issues(
    spark: SparkSession,
    data_dir: str,
    max_items: int | None = 100,
    store: str | None = None,
) -> DataFrame:
    """Export each repository's newest issues as a full refresh and return the exported rows."""
    export_table = Table(spark, resolve_store_dir(spark, store))
    forge.export_latest_entries(
        _read_pages(spark, data_dir), export_table, "issues", max_items
    )
    return export_table.read().select(
        *REPOSITORY_KEY, "number", "title", "state", "created_at"
    )


def comment_reaction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batches of comments whose reactions need to be fetched."""
    return reactions.lookup_requests(_read_pages(spark, data_dir))


def graphql_page_report(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report each raw page's outcome, size, cursor and rate-limit cost."""
    return graphql.build_page_report(_read_pages(spark, data_dir), strict)


def audit_cursor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which crawls are complete and where incomplete crawls should resume."""
    return graphql.audit_crawls(_read_pages(spark, data_dir))


def rate_limit_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily API calls and rate-limit cost per repository and resource."""
    return graphql.summarize_rate_limit_usage(
        _read_pages(spark, data_dir), [*REPOSITORY_KEY, "node_type"]
    )


def withdrawn_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stars missing from a later complete crawl, with their last-seen timestamps."""
    removed_df = forge.vanished_entries(_read_pages(spark, data_dir), "stargazers")
    return removed_df.select(
        *REPOSITORY_KEY,
        "id",
        "login",
        col("fetched_at").alias("last_seen_at"),
        "gone_by",
    )


def load_repo_events(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[str] = RUN_TIMES,
    store: str | None = None,
) -> DataFrame:
    """Load the events polled up to each run time into one table per event type and return them."""
    polls_df = read_table(spark, data_dir, "repo_events")
    event_store = events.EventStore(spark, resolve_store_dir(spark, store))
    for run_time in run_times:
        events.load_events(
            polls_df.filter(col("polled_at") <= instant(run_time)), event_store
        )
    loaded_df = event_store.events.read()
    return loaded_df.select(
        "id", "table_name", *REPOSITORY_KEY, "created_at", "actor_login", "run_no"
    )


def load_typed_event_tables(
    spark: SparkSession, data_dir: str, max_nesting: int = 2, store: str | None = None
) -> DataFrame:
    """Incrementally load polled events into typed tables per event type and describe their payload columns."""
    event_store = typed_events.TypedEventStore(spark, resolve_store_dir(spark, store))
    for polls_df in split_at_timestamps(
        read_table(spark, data_dir, "repo_events"), "polled_at", RUN_TIMES[:-1]
    ):
        typed_events.load_typed_events(polls_df, event_store, max_nesting)
    return typed_events.payload_columns(event_store)


def normalize_event_commits(
    spark: SparkSession, data_dir: str, max_nesting: int = 2, store: str | None = None
) -> DataFrame:
    """Write the events to normalized parent and child tables and return the commits table."""
    polls_df = read_table(spark, data_dir, "repo_events")
    store_dir = resolve_store_dir(spark, store)
    tables = events.normalize_events(
        polls_df, store_dir, max_nesting, events.COMMIT_HINTS
    )
    return (
        tables["events__commits"]
        .read()
        .select(
            col("_root_id").alias("event_id"),
            col("_position").alias("position"),
            "sha",
            "message",
            col("distinct").alias("is_distinct"),
            "author__name",
            "author__contact",
        )
    )


def bind_cursor_params(
    spark: SparkSession, data_dir: str, end: str = RUN_TIMES[-1]
) -> DataFrame:
    """Build the next events request for each tracked or previously polled repository."""
    requests_df = events.next_event_requests(
        read_table(spark, data_dir, "repo_events"),
        read_table(spark, data_dir, "tracked_packages"),
        FORGE_API,
        CursorParams(
            "created_at", start_param="since", end_param="until", end=instant(end)
        ),
        {"per_page": "100"},
    )
    param_aliases = {
        "since": "since_param",
        "until": "until_param",
        "per_page": "per_page",
    }
    param_columns = [
        col("params")[param].alias(name) for param, name in param_aliases.items()
    ]
    return requests_df.select(*REPOSITORY_KEY, "url", *param_columns)


def star_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and cumulative stars per repository and month."""
    return activity.star_history(
        RESOURCES["stargazers"].current(_read_pages(spark, data_dir))
    )


def issue_first_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure time to first response and time to close for each repository's issues and pull requests."""
    return activity.responsiveness(THREADS.current(_read_pages(spark, data_dir)))


def issue_backlog(
    spark: SparkSession,
    data_dir: str,
    first_week: str = FIRST_DAY,
    last_week: str = AS_OF,
) -> DataFrame:
    """Compute each repository's weekly backlog of open issues."""
    issues_df = RESOURCES["issues"].current(_read_pages(spark, data_dir))
    return activity.issue_backlog(issues_df, first_week, last_week)


def contributor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new contributors."""
    return activity.contributor_retention(read_table(spark, data_dir, "repo_events"))


def similar_repositories(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each repository, return the ``k`` most similar repositories by stargazer overlap."""
    return ecosystems.similar_repositories(_read_stargazers(spark, data_dir), k)


def repository_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of repositories linked by overlapping stargazers."""
    return ecosystems.repository_communities(_read_stargazers(spark, data_dir))


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "graphql_pages")


def _read_stargazers(spark: SparkSession, data_dir: str) -> DataFrame:
    return RESOURCES["stargazers"].versions(_read_pages(spark, data_dir))


def _split_pages_by_run(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Split the pages into one batch per run. The last batch contains all remaining pages."""
    return split_at_timestamps(
        _read_pages(spark, data_dir), "fetched_at", RUN_TIMES[:-1]
    )


def _sync_resource(
    spark: SparkSession, data_dir: str, resource: str, store: str | None
) -> DataFrame:
    forge_store = forge.ForgeStore(spark, resolve_store_dir(spark, store))
    for pages_df in _split_pages_by_run(spark, data_dir):
        forge.sync(pages_df, forge_store, [resource])
    return forge_store.table(resource).read()
