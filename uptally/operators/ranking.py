"""Top-k rows per group.

Spark applies a filter on ``row_number`` both before and after the shuffle, so each map task
emits at most ``k`` rows per group and a skewed group is never shuffled whole into one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc

Order = Sequence[Column | str]


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    k: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based row number in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row for each key, sorted by ``order_by``."""
    return top_k_per_group(df, keys, order_by, 1, "_position").drop("_position")


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls rank lowest."""
    return earliest_per_key(df, keys, [desc(column) for column in order_by])


def top_values(df: DataFrame, dimension: str, measure: str, k: int) -> DataFrame:
    """Return the top ``k`` dimension values by total ``measure``. Ties sort by value ascending, nulls last."""
    totals = df.groupBy(dimension).agg(F.sum(measure).alias(measure))
    return totals.orderBy(desc(measure), asc_nulls_last(dimension)).limit(k)
