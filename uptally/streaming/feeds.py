"""Streaming jobs for keyed records: repository events and row versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from uptally.community.events import first_sightings, within_ids
from uptally.session import cached
from uptally.sinks.keyed import KeyedTable
from uptally.sinks.routed import RoutedTables
from uptally.sinks.table import State
from uptally.streaming.batches import start


def route_events(
    polls_df: DataFrame,
    event_tables: RoutedTables,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate events, keeping the earliest poll of each, and route them to tables by type.

    Duplicates are detected against the stored IDs, so deduplication has no time limit. Polls may arrive
    out of order: an earlier poll replaces the stored one, even if that moves the event to another table.
    """

    def merge_batch(batch_df: DataFrame, state: State) -> None:
        deduplicated_df = first_sightings(batch_df)
        if not event_tables.exists:
            event_tables.append(deduplicated_df, state)
            return
        existing_df = (
            event_tables.read()
            .filter(within_ids(batch_df))
            .join(batch_df, "id", "left_semi")
        )
        joined_df = deduplicated_df.join(
            existing_df.select("id", col("polled_at").alias("_stored_poll")),
            "id",
            "left",
        )
        with cached(
            joined_df.filter(
                coalesce(col("polled_at") < col("_stored_poll"), lit(True))
            )
        ) as upserts_df:
            superseded_ids_df = upserts_df.filter(isnotnull("_stored_poll")).select(
                "id"
            )
            if superseded_ids_df.isEmpty():
                event_tables.append(upserts_df.select(deduplicated_df.columns), state)
            else:
                event_tables.replace_keys(
                    superseded_ids_df, upserts_df.select(deduplicated_df.columns), state
                )

    return start(polls_df, checkpoint, {event_tables: merge_batch}, every)


def merge_versions(
    versions: DataFrame,
    replica: KeyedTable,
    checkpoint: str,
    order_by: Sequence[str] = ("committed_at",),
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the latest version of each row into ``replica``, regardless of arrival order."""

    def upsert_batch(batch_df: DataFrame, state: State) -> None:
        replica.upsert(batch_df, order_by, state)

    return start(versions, checkpoint, {replica: upsert_batch}, every)
