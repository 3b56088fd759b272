"""Null-safe join helpers: null keys match each other, as they do in ``groupBy``."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

MAX_LITERALS = 1_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping the left side's join keys.

    Each side gets its own shuffle, even if it was just grouped by the same keys. Adaptive query
    execution (AQE) needs that to split a skewed key, which it cannot do in a plain join to an aggregate.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def exclude_existing_keys(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``existing_df``, which may be far larger.

    The existing keys are first filtered to those in ``df``. When ``df`` is small enough for
    Spark to broadcast, the large side is scanned but never shuffled.
    """
    matched_keys = null_safe_join(
        existing_df.select(*keys), df.select(*keys), keys, "left_semi"
    )
    return null_safe_join(df, matched_keys, keys, "left_anti")


def filter_by_values(df: DataFrame, column: str, values_df: DataFrame) -> DataFrame:
    """Return the rows whose ``column`` value is in the single-column ``values_df``. Null never matches.

    A short list becomes an ``isin`` filter, which is pushed down to the scan; a long one becomes a semi join.
    """
    values = [value for (value,) in values_df.take(MAX_LITERALS + 1)]
    if len(values) <= MAX_LITERALS:
        return df.filter(
            col(column).isin([value for value in values if value is not None])
        )
    return df.join(
        values_df.toDF("_listed"), col(column) == col("_listed"), "left_semi"
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add each group's aggregates as columns on all of its rows.

    A window would shuffle a whole group into one task. Aggregating and joining back uses map-side
    aggregation and lets AQE split a skewed key.
    """
    aggregated = df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return null_safe_join(df, aggregated, keys)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns and nested fields with null."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        (df,) = dfs
        return df
    midpoint = len(dfs) // 2
    left = union_by_name(dfs[:midpoint])
    right = union_by_name(dfs[midpoint:])
    return left.unionByName(right, allowMissingColumns=True)
