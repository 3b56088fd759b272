"""Traverse trees and linked chains of any length in a logarithmic number of iterations.

Both operators use pointer jumping: each iteration advances every pointer by ``HOPS_PER_ITERATION``
hops, so a chain of a million links takes ten iterations. No chain or tree has to fit in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_position,
    col,
    collect_list,
    element_at,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
    transform,
    when,
    zeroifnull,
)

from uptally.operators.joins import null_safe_join, union_by_name
from uptally.session import materialize_and_count

HOPS_PER_ITERATION = 4
SHORT_CHAIN_THRESHOLD = 500


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each node, given ``(node, parent)`` rows.

    A root is a node whose parent is null or missing from ``nodes``. Root and depth are null for
    nodes that are part of a cycle or lead into one.
    """
    parent_lookup = nodes.select(col("node").alias("parent"), lit(True).alias("found"))
    is_root = col("found").isNull()
    is_resolved = col("done")
    state = nodes.join(parent_lookup, "parent", "left").select(
        "node",
        when(is_root, col("node")).otherwise(col("parent")).alias("root"),
        (~is_root).cast("bigint").alias("depth"),
        is_root.alias("done"),
    )
    resolved_dfs, prev_pending_count = [], None
    while True:
        state, pending_count = materialize_and_count(state, ~is_resolved, "roots")
        resolved_dfs.append(state.filter(is_resolved))
        pending = state.filter(~is_resolved)
        if pending_count == 0:
            return union_by_name(resolved_dfs).drop("done")
        # Every iteration resolves the shallowest pending nodes, so no progress means only cycles remain.
        if pending_count == prev_pending_count:
            return union_by_name([*resolved_dfs, pending.select("node")]).drop("done")
        state = _advance_to_ancestors(
            pending, union_by_name([*resolved_dfs[:-1], state])
        )
        prev_pending_count = pending_count


def _advance_to_ancestors(pending: DataFrame, all_nodes: DataFrame) -> DataFrame:
    ancestors = all_nodes.select(
        col("node").alias("root"), struct("root", "depth", "done").alias("above")
    )
    depth = (col("depth") + col("above.depth")).alias("depth")
    for _ in range(HOPS_PER_ITERATION - 1):
        pending = pending.join(ancestors, "root").select(
            "node", "above.root", depth, "above.done"
        )
    return pending


def follow_chains(
    links: DataFrame,
    keys: Sequence[str],
    token_col: str,
    next_token_col: str,
    is_start: Column,
    short_chain_threshold: int = SHORT_CHAIN_THRESHOLD,
) -> DataFrame:
    """Return the rows on each group's chain, with their 0-based position in ``step``.

    A group must have at most one start row and one row per token. Traversal moves to the row whose
    ``token_col`` equals the current ``next_token_col``, and stops if that row is missing or already visited.

    Most groups are small, and those with at most ``short_chain_threshold`` rows are traversed in a
    single shuffle. ``links`` is read several times, so materialize it first.
    """
    pointers = links.select(*keys, token_col, next_token_col, is_start).toDF(
        *keys, "token", "jump", "is_start"
    )
    long_groups = (
        pointers.groupBy(*keys)
        .count()
        .filter(col("count") > short_chain_threshold)
        .select(*keys)
    )
    if long_groups.isEmpty():
        steps = _traverse_short_chains(pointers, keys)
    else:
        short_df, long_df = (
            null_safe_join(pointers, long_groups, keys, how)
            for how in ("left_anti", "left_semi")
        )
        steps = _traverse_short_chains(short_df, keys).unionByName(
            _traverse_by_pointer_jumping(long_df, keys)
        )
    return null_safe_join(
        links, steps.withColumnRenamed("token", token_col), [*keys, token_col]
    )


def _traverse_short_chains(pointers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each small group into an array and traverse it. Positions are 1-based; 0 means not found."""
    groups = pointers.groupBy(*keys).agg(
        collect_list(struct("token", "jump", "is_start")).alias("rows")
    )
    tokens = col("tokens")
    indexed = groups.withColumn("tokens", col("rows.token")).withColumns(
        {
            "first": array_position("rows.is_start", True),
            "onward": transform(
                "rows.jump",
                lambda next_token: zeroifnull(array_position(tokens, next_token)),
            ),
        }
    )

    def extend_path(path: Column, _: Column) -> Column:
        next_position = col("onward")[element_at(path, -1) - 1]
        is_unvisited = (next_position > 0) & ~array_contains(path, next_position)
        return when(is_unvisited, array_append(path, next_position)).otherwise(path)

    path = aggregate("onward", array("first"), extend_path)
    visited = posexplode(transform(path, lambda position: tokens[position - 1]))
    return indexed.filter(col("first") > 0).select(
        *keys, visited.alias("step", "token")
    )


def _traverse_by_pointer_jumping(pointers: DataFrame, keys: Sequence[str]) -> DataFrame:
    step = col("step")
    state = pointers.withColumn("step", when(col("is_start"), 0).cast("bigint")).drop(
        "is_start"
    )
    visited_dfs, stride = [state.filter(step == 0)], 1
    while True:
        is_frontier = step == stride * HOPS_PER_ITERATION - 1
        state, frontier_count = materialize_and_count(
            _extend_jumps(state, keys, stride), is_frontier, "chains"
        )
        visited_dfs.append(state.filter(step >= stride))
        if not frontier_count:
            return union_by_name(visited_dfs).drop("jump")
        state = null_safe_join(
            state, state.filter(is_frontier).select(*keys), keys, "left_semi"
        )
        stride *= HOPS_PER_ITERATION


def _extend_jumps(state: DataFrame, keys: Sequence[str], stride: int) -> DataFrame:
    """Multiply the jump length and the range of known steps by ``HOPS_PER_ITERATION``.

    In ``state``, the steps below ``stride`` are known and each jump spans ``stride`` links.
    """
    jumps = state.filter(isnotnull("token")).select(*keys, "token", "jump")
    hops = state.withColumnRenamed("jump", "hop1")
    reached_entries = []
    for hop in range(1, HOPS_PER_ITERATION):
        target_col = f"hop{hop}"
        step = col("step") + hop * stride
        hops = null_safe_join(
            hops,
            jumps.toDF(*keys, target_col, f"hop{hop + 1}"),
            [*keys, target_col],
            "left",
        )
        target_entry = struct(
            col(target_col).alias("token"), lit(None).alias("jump"), step.alias("step")
        )
        reached_entries.append(
            when(isnotnull(target_col) & step.isNotNull(), target_entry)
        )
    source_entry = struct(
        "token", col(f"hop{HOPS_PER_ITERATION}").alias("jump"), "step"
    )
    updates = hops.select(
        *keys, inline(array_compact(array(source_entry, *reached_entries)))
    )
    return updates.groupBy(*keys, "token").agg(
        F.max("jump").alias("jump"), F.min("step").alias("step")
    )
