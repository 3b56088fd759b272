"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count never
grows, and the number of iterations scales with the logarithm of the graph size, not its diameter.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from uptally.operators.joins import null_safe_join
from uptally.session import IterationCheckpointer


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``: the smallest node reachable via ``(node, other)`` edges."""
    endpoints = greatest("node", "other").alias("high"), least("node", "other").alias(
        "low"
    )
    edges = edges.select(*endpoints).filter(col("high") != col("low")).distinct()
    checkpointer = IterationCheckpointer(edges.sparkSession, "edges")
    edges, changed_count = checkpointer.store(edges, lit(True))
    # Converged once neither step changes an edge: each node then points to its component's smallest node.
    unchanged_steps = 0 if changed_count else 2
    for step in cycle([_large_star, _small_star]):
        if unchanged_steps == 2:
            break
        updated_edges = (
            step(edges).groupBy("high", "low").agg(bool_or("moved").alias("moved"))
        )
        edges, changed_count = checkpointer.store(updated_edges, col("moved"))
        unchanged_steps = 0 if changed_count else unchanged_steps + 1
    labelled = nodes.join(edges, col("node") == col("high"), "left")
    return labelled.select("node", coalesce("low", "node").alias("component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's smallest neighbour, if it has a smaller one."""
    joined = null_safe_join(
        edges, _min_neighbours(edges).toDF("low", "smallest"), ["low"], "left"
    )
    low = coalesce("smallest", "low")
    is_changed = isnotnull("smallest")
    return joined.select("high", low.alias("low"), is_changed.alias("moved"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    is_changed = col("low") != col("smallest")
    high = when(is_changed, col("low")).otherwise(col("high"))
    joined = null_safe_join(edges, _min_neighbours(edges), ["high"])
    return joined.select(
        high.alias("high"), col("smallest").alias("low"), is_changed.alias("moved")
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))
