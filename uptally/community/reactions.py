"""Comment reactions, which the GraphQL API only returns through separate lookup requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    explode,
    flatten,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    substring_index,
    transform,
    when,
)

from uptally.community.entries import (
    REACTIONS_SCHEMA,
    THREAD_KEY,
    THREADS,
    comment_fields,
    reaction_columns,
    read_pages,
)
from uptally.functions.json import Json, document, parse_documents
from uptally.operators.ranking import latest_per_key
from uptally.sources import graphql

# Schema of one comment in a lookup response, found under the keys node_0, node_1 and so on.
LOOKUP_RESPONSE_SCHEMA = f"STRUCT<id STRING, reactions {REACTIONS_SCHEMA}>"


def lookup_requests(raw_df: DataFrame, batch_size: int = 50) -> DataFrame:
    """Batch the ids of comments that have reactions into lookup requests for each page.

    Lookups count against the rate limit, so the many comments without reactions are skipped.
    """
    comment_nodes = flatten(
        array_compact(transform("entries", lambda thread: thread.comments.nodes))
    )
    with_reactions = F.filter(
        transform(comment_nodes, comment_fields), lambda comment: comment.has_reactions
    )
    distinct_ids = array_distinct(array_compact(with_reactions.comment_id))
    pages_df = read_pages(raw_df, [THREADS]).select(
        "page_id", distinct_ids.alias("ids")
    )

    batch_starts = when(size("ids") > 0, sequence(lit(1), size("ids"), lit(batch_size)))
    batches = transform(batch_starts, lambda start: F.slice("ids", start, batch_size))
    return pages_df.select(
        "page_id", posexplode(batches).alias("batch_no", "comment_ids")
    ).distinct()


def parse_lookups(lookups_df: DataFrame) -> DataFrame:
    """Parse raw lookup responses and add a ``failure`` column that is set for unusable ones."""
    return parse_documents(lookups_df, "body").withColumn("failure", graphql.failure())


def comments_with_reactions(
    threads_df: DataFrame, parsed_lookups_df: DataFrame
) -> DataFrame:
    """Return one row per comment, joining those with reactions to their latest lookup response for that page."""
    exploded_df = threads_df.select(
        *THREAD_KEY, "page_id", posexplode("comments").alias("position", "comment")
    )
    comments_df = exploded_df.select(*THREAD_KEY, "page_id", "position", "comment.*")
    responses_df = _get_latest_responses(parsed_lookups_df).withColumn(
        "has_reactions", lit(True)
    )
    return comments_df.join(
        responses_df, ["page_id", "comment_id", "has_reactions"], "left"
    )


def _get_latest_responses(parsed_lookups_df: DataFrame) -> DataFrame:
    responses_df = (
        parsed_lookups_df.filter(isnull("failure"))
        .select("page_id", "lookup_id", explode(document()["data"].fields()))
        .filter(col("key").rlike(r"\Anode_\d+\z"))
        .withColumn("answer", Json(col("value")).cast(LOOKUP_RESPONSE_SCHEMA))
        .withColumns(
            {
                "comment_id": col("answer.id"),
                **reaction_columns(col("answer.reactions")),
            }
        )
    )
    node_index = substring_index("key", "_", -1).try_cast("bigint")
    latest_df = latest_per_key(
        responses_df, ["page_id", "comment_id"], ["lookup_id", node_index]
    )
    return latest_df.select(
        "page_id", "comment_id", "reactions_total_count", "reactions"
    )
