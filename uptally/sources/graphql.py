"""Parsing and validation of landed GraphQL responses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnull,
    lit,
    max_by,
    try_variant_get,
    when,
    zeroifnull,
)

from uptally.errors import raise_if_not_empty
from uptally.functions.calendar import utc_date
from uptally.functions.json import document, parse_documents
from uptally.operators.chains import follow_chains
from uptally.operators.ranking import latest_per_key, top_k_per_group
from uptally.session import materialize


def failure() -> Column:
    """Return a parsed response's failure reason: ``http_error``, ``malformed``, ``api_error`` or null."""
    return (
        when(~col("status").eqNullSafe(200), "http_error")
        .when(~document().is_object(), "malformed")
        .when(document()["errors"].exists(), "api_error")
    )


def parse_pages(pages_df: DataFrame, entry_schema: str = "struct<>") -> DataFrame:
    """Replace each page's body with a ``failure`` column and, for valid pages, the parsed fields.

    ``entries`` is the list under ``data.repository.<node_type>``, or null if absent. Missing or
    unparseable fields of ``entry_schema`` are null. ``cost`` and ``remaining`` are also read from
    failed calls, which count against the rate limit. Unused columns are pruned and add no overhead.
    """
    body, node_type = document(), col("node_type")
    connection_path = when(
        node_type.rlike(r"\A\w+\z"),
        concat(lit(f"{body.path}.data.repository."), node_type),
    )

    def get_connection_field(path: Column, data_type: str) -> Column:
        return try_variant_get(body.variant, concat(connection_path, path), data_type)

    entries_path = when(node_type == "stargazers", ".edges").otherwise(".nodes")
    parsed_columns = {
        "entries": get_connection_field(entries_path, f"array<{entry_schema}>"),
        "end_cursor": get_connection_field(lit(".pageInfo.endCursor"), "string"),
    }
    is_valid = col("failure").isNull()
    return (
        parse_documents(pages_df, "body")
        .withColumn("failure", failure())
        .select(
            *[name for name in pages_df.columns if name != "body"],
            "failure",
            *[
                when(is_valid, value).alias(name)
                for name, value in parsed_columns.items()
            ],
            *[
                body.at(f"data.rateLimit.{name}").integer().alias(name)
                for name in ("cost", "remaining")
            ],
        )
    )


def limit_pages(
    pages_df: DataFrame,
    max_items: int | None,
    crawl_keys: Sequence[str] = ("crawl_id",),
) -> DataFrame:
    """Return the pages that contain each crawl's first ``max_items`` entries; 0 or None means all.

    ``pages_df`` comes from :func:`parse_pages`. Entries are ordered newest first and pages are never split.
    """
    page_size = array_size("entries")
    order_by = ["fetched_at", "page_id"]
    non_empty_df = pages_df.filter(page_size > 0)
    if not max_items:
        return non_empty_df
    sizes_df = non_empty_df.select(
        *crawl_keys, *order_by, page_size.alias("size")
    ).distinct()
    # Every page has at least one entry, so only a crawl's first max_items pages can qualify.
    first_pages_df = top_k_per_group(sizes_df, crawl_keys, order_by, max_items)
    offset = F.sum("size").over(
        Window.partitionBy(*crawl_keys).orderBy(order_by)
    ) - col("size")
    selected_df = first_pages_df.withColumn("before", offset).filter(
        col("before") < max_items
    )
    return non_empty_df.join(selected_df, "page_id", "left_semi")


def build_page_report(pages_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return each page's ``outcome`` and, for ``ok`` pages, the size, cursor and rate-limit metrics.

    With ``strict``, raise if the API reported an error on any page.
    """
    has_entry_list = col("entries").isNotNull()
    report_df = parse_pages(pages_df).select(
        "page_id",
        coalesce("failure", when(has_entry_list, "ok").otherwise("malformed")).alias(
            "outcome"
        ),
        array_size("entries").alias("entries"),
        when(has_entry_list, col("end_cursor")).alias("end_cursor"),
        when(has_entry_list, zeroifnull("cost")).alias("cost"),
        when(has_entry_list, zeroifnull("remaining")).alias("remaining"),
    )
    report_df = report_df.distinct()
    if strict:
        errors_df = report_df.filter(col("outcome") == "api_error").select("page_id")
        raise_if_not_empty(errors_df, "pages with API errors")
    return report_df


def summarize_rate_limit_usage(
    pages_df: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Aggregate calls, failed calls and API quota usage per UTC day and group."""
    calls_df = (
        parse_pages(pages_df)
        .select("page_id", "fetched_at", *group_by, "failure", "cost", "remaining")
        .distinct()
    )
    return calls_df.groupBy(utc_date("fetched_at").alias("fetch_date"), *group_by).agg(
        count("*").alias("calls"),
        count("failure").alias("failed_calls"),
        zeroifnull(F.sum("cost")).alias("cost"),
        F.min("remaining").alias("lowest_remaining"),
    )


def audit_crawls(pages_df: DataFrame) -> DataFrame:
    """Follow each crawl's cursors from its first page to check that it reached the final, empty page.

    Returns the number of ``pages`` and ``entries`` visited, a ``complete`` flag, and the ``resume_after``
    cursor for incomplete crawls. If a request has several responses, the latest valid one is used.
    """
    page_size = array_size("entries").alias("size")
    links_df = parse_pages(pages_df).select(
        "crawl_id", "page_after", "page_id", "end_cursor", page_size
    )
    has_entry_list = col("size").isNotNull()
    links_df = materialize(
        latest_per_key(
            links_df, ["crawl_id", "page_after"], [has_entry_list, "page_id"]
        )
    )
    valid_df = links_df.filter(has_entry_list).withColumn(
        "next", when(col("size") > 0, col("end_cursor"))
    )
    visited_df = follow_chains(
        valid_df, ["crawl_id"], "page_after", "next", isnull("page_after")
    )

    is_complete = count_if(col("size") == 0) > 0
    all_crawls_df = visited_df.unionByName(
        links_df.select("crawl_id"), allowMissingColumns=True
    )
    return all_crawls_df.groupBy("crawl_id").agg(
        count("step").cast("int").alias("pages"),
        zeroifnull(F.sum("size")).alias("entries"),
        is_complete.alias("complete"),
        when(~is_complete, max_by("end_cursor", "step")).alias("resume_after"),
    )
