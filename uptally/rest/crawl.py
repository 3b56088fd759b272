"""Paginate through many endpoints at once, writing every page to a landing table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from uptally.functions.json import WILDCARD, document, parse_documents
from uptally.operators.chains import follow_chains
from uptally.operators.joins import null_safe_join, exclude_existing_keys
from uptally.operators.ranking import latest_per_key
from uptally.rest.paging import Paginator
from uptally.rest.rules import ResponseRule, outcome
from uptally.session import materialize, materialize_and_count
from uptally.sinks.table import Table

REQUEST = ["endpoint", "page_token"]
RESPONSE = [*REQUEST, "fetched_at", "status", "link_header", "body"]
UNANSWERED_OUTCOMES = ("missing", "failed")


@dataclass(frozen=True)
class EndpointConfig:
    """Settings for requesting and parsing an endpoint's pages.

    Records are read from the first array found at one of ``data_paths``; with ``single_record``, an
    object there is treated as one record. A path may contain indexes and wildcards; the array at its
    first wildcard determines whether a page is empty. With a JSON ``payload``, requests use POST.
    """

    data_paths: Sequence[str] = ("$",)
    paging: Paginator = field(default_factory=Paginator)
    rules: Sequence[ResponseRule] = ()
    single_record: bool = False
    payload: str | None = None

    def address(self, requests: DataFrame) -> DataFrame:
        """Add the request ``url`` and ``payload`` for each ``endpoint`` and ``page_token``."""
        return requests.withColumns(
            {"payload": lit(self.payload).cast("string"), **self.paging.request()}
        )

    def inspect(self, responses: DataFrame) -> DataFrame:
        """Add each page's record count (``records``), ``next_token`` and ``state``.

        The state is ``good``, ``ignored`` (by a rule), ``missing`` (no response) or ``failed``.
        """
        data_nodes = [
            document().at(path.partition(WILDCARD)[0]) for path in self.data_paths
        ]
        sizes = [node.length() for node in data_nodes]
        if self.single_record:
            sizes += [when(node.is_object(), 1) for node in data_nodes]
        is_ignored = outcome(self.rules) == "ignored"
        record_count = col("records")
        state = (
            when(record_count.isNotNull(), "good")
            .when(isnull("fetched_at"), "missing")
            .when(is_ignored, "ignored")
            .otherwise("failed")
        )
        next_token = when(record_count > 0, self.paging.next_token(document()))
        return (
            parse_documents(responses.select(RESPONSE), "body")
            .withColumn(
                "records", when((col("status") == 200) & ~is_ignored, coalesce(*sizes))
            )
            .select(
                *RESPONSE,
                record_count,
                next_token.alias("next_token"),
                state.alias("state")
            )
        )


# Maps requests (at most one per endpoint) to rows with the RESPONSE columns. A request with no response
# has nulls in every column except its endpoint and token. A fetcher may also prefetch subsequent pages.
Fetcher = Callable[[DataFrame, EndpointConfig], DataFrame]


@dataclass(frozen=True)
class ReplayFetcher:
    """A fetcher that replays recorded responses, using the latest response for each request.

    Recorded responses can be queried in bulk, so by default it reads ahead to each endpoint's last page.
    """

    responses: DataFrame
    read_ahead: bool = True

    def __call__(self, requests: DataFrame, listing: EndpointConfig) -> DataFrame:
        request_keys = requests.select(REQUEST)
        matched = null_safe_join(
            self.responses,
            request_keys,
            REQUEST[:1] if self.read_ahead else REQUEST,
            "left_semi",
        )
        latest_responses = latest_per_key(matched, REQUEST, ["response_id"])
        if self.read_ahead:
            start_tokens = request_keys.toDF("endpoint", "start")
            latest_responses = materialize(
                listing.inspect(latest_responses).join(start_tokens, "endpoint"),
                "archive",
            )
            is_start = col("page_token").eqNullSafe(col("start"))
            reachable_pages = follow_chains(
                latest_responses, ["endpoint"], "page_token", "next_token", is_start
            )
            request_keys = request_keys.unionByName(
                _get_next_page_requests(reachable_pages)
            ).distinct()
        return null_safe_join(
            request_keys, latest_responses.select(RESPONSE), REQUEST, "left"
        )


def crawl(
    endpoints: DataFrame,
    listing: EndpointConfig,
    fetcher: Fetcher,
    landing: Table,
    max_waves: int | None = None,
) -> None:
    """Fetch all pages of every ``endpoint`` and append them to the ``landing`` table.

    All endpoints advance together, and each batch of requests is committed before the next is derived
    from it. The stored pages are the only state, so an interrupted crawl resumes where it left off, and
    a link back to a stored page ends pagination for that endpoint. ``max_waves`` pauses the crawl after
    that many batches, for when only the first pages are needed.
    """
    pending = endpoints.select("endpoint", lit(None).cast("string").alias("page_token"))
    visited = pending.limit(0)
    if landing.exists:
        pending = pending.unionByName(_get_next_page_requests(landing.read()))
        visited = landing.read().select(REQUEST)
    while max_waves is None or landing.version < max_waves:
        previous_version = landing.version
        pending = exclude_existing_keys(pending, visited, REQUEST)
        requests, request_count = materialize_and_count(
            pending.distinct(), lit(True), "requests"
        )
        if previous_version and not request_count:
            return
        if previous_version:
            # Only active endpoints can loop, so materialize just their tokens to avoid rereading older pages.
            visited = materialize(
                visited.join(requests, "endpoint", "left_semi"), "visited"
            )
        responses = fetcher(listing.address(requests), listing)
        landing.append(
            listing.inspect(null_safe_join(responses, visited, REQUEST, "left_anti"))
        )
        new_pages = landing.read_since(previous_version)
        pending = _get_next_page_requests(new_pages)
        visited = visited.unionByName(new_pages.select(REQUEST))


def drop_failed_pages(landing: Table) -> None:
    """Drop failed and missing pages so that a resumed crawl retries them."""
    landing.replace(landing.read().filter(~col("state").isin(*UNANSWERED_OUTCOMES)))


def build_crawl_report(pages: DataFrame) -> DataFrame:
    """Return the successful page count, record count and ``stop_reason`` per endpoint of a finished crawl."""
    stop_reason = (
        when(col("state") != "good", col("state"))
        .when(col("records") == 0, "empty")
        .when(isnull("next_token"), "finished")
    )
    return pages.groupBy("endpoint").agg(
        count("records").cast("int").alias("pages"),
        zeroifnull(F.sum("records")).alias("records"),
        coalesce(F.max(stop_reason), lit("loop")).alias("stop_reason"),
    )


def _get_next_page_requests(pages: DataFrame) -> DataFrame:
    return (
        pages.filter(isnotnull("next_token"))
        .select("endpoint", "next_token")
        .toDF(*REQUEST)
    )
