"""Exactly-once streaming writes to tables.

Spark replays any micro-batch that it has not recorded as complete. Each table's commit therefore
stores the last batch ID written by each stream, and a replay skips tables that already committed
the batch. Jobs that must never drop late rows use these tables as their only state.
"""

from collections.abc import Callable, Mapping
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from uptally.session import cached, run_together
from uptally.sinks.table import State, Table

# Writes a batch and the given state to one table in a single commit.
BatchWriter = Callable[[DataFrame, State], None]

BATCHES_PER_COMPACTION = 100


def start(
    stream_df: DataFrame,
    checkpoint: str,
    writes: Mapping[Table, BatchWriter],
    every: str | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Start a query that applies ``writes`` to each micro-batch.

    ``every`` is the trigger interval. Without it, the query processes the available input and stops.
    With ``once``, the batch is cached and shared by the writers instead of each running its own scan.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(
        partial(_write_batch, writes, once)
    ).trigger(**trigger)
    return writer.outputMode("update").option("checkpointLocation", checkpoint).start()


def _write_batch(
    writes: Mapping[Table, BatchWriter], once: bool, batch: DataFrame, batch_id: int
) -> None:
    spark = batch.sparkSession
    # The query ID is stored in the checkpoint, so it is stable across restarts.
    state_key = "stream " + spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    pending_writes = [
        write
        for table, write in writes.items()
        if table.state.get(state_key, -1) < batch_id
    ]
    with cached(batch) if once else nullcontext():
        run_together(
            spark,
            *[partial(write, batch, {state_key: batch_id}) for write in pending_writes]
        )
    for table in writes:
        table.compact(BATCHES_PER_COMPACTION)
