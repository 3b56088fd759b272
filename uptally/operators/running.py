"""Running aggregates and exact medians over groups too large for one task.

A window shuffles each whole group into one task. Here the rows are first range-partitioned by key
and sort order into evenly sized blocks, so a skewed group spans as many blocks as it needs. A prefix
scan runs within each block, and only one total per block is scanned across the group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    isnotnull,
    spark_partition_id,
    zeroifnull,
)

from uptally.operators.joins import null_safe_join
from uptally.session import materialize


def sum_before(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value_col`` over the group's preceding rows, or 0. ``order_by`` must have no ties."""
    return _scan(df, keys, order_by, F.sum, value_col).select(
        *df.columns, _preceding_sum().alias(output_col)
    )


def max_before(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Like :func:`sum_before`, but add the maximum preceding value, which is null for the first row."""
    preceding_max = greatest("_earlier_blocks", "_own_block")
    return _scan(df, keys, order_by, F.max, value_col).select(
        *df.columns, preceding_max.alias(output_col)
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the exact ``median`` of each group that has a non-null value.

    Spark's built-in ``median`` holds all distinct values of a group in one task's memory. This uses a
    cumulative histogram instead, and averages the one or two middle values.
    """
    histogram = df.filter(isnotnull(value_col)).groupBy(*keys, value_col).count()
    preceding_count = _preceding_sum()
    total_count = col("_whole_group")
    is_middle = (2 * preceding_count <= total_count) & (
        2 * (preceding_count + col("count")) >= total_count
    )
    middle_values = _scan(histogram, keys, [value_col], F.sum, "count").filter(
        is_middle
    )
    return middle_values.groupBy(*keys).agg(avg(value_col).alias("median"))


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[str], Column],
    value_col: str,
) -> DataFrame:
    """Add the aggregate over the preceding blocks, the preceding rows in the same block, and the whole group."""
    # Range boundaries are sampled, so materialize to keep block IDs consistent across downstream reads.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_block", spark_partition_id()
        ),
        "blocks",
    )
    block_keys = [*keys, "_block"]
    preceding_frame = (Window.unboundedPreceding, -1)
    group_window = Window.partitionBy(*keys)
    agg_expr = agg_func(value_col)
    block_aggregates = (
        partitioned.groupBy(block_keys)
        .agg(agg_expr.alias(value_col))
        .select(
            *block_keys,
            agg_expr.over(
                group_window.orderBy("_block").rowsBetween(*preceding_frame)
            ).alias("_earlier_blocks"),
            agg_expr.over(group_window).alias("_whole_group"),
        )
    )
    block_window = (
        Window.partitionBy(block_keys).orderBy(*order_by).rowsBetween(*preceding_frame)
    )
    return null_safe_join(partitioned, block_aggregates, block_keys).withColumn(
        "_own_block", agg_expr.over(block_window)
    )


def _preceding_sum() -> Column:
    return zeroifnull("_earlier_blocks") + zeroifnull("_own_block")
