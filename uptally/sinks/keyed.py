"""Merge writes: upsert by primary key, or delete and insert by merge key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import first, lit, xxhash64

from uptally.functions.names import quoted_col
from uptally.operators.joins import null_safe_join, union_by_name
from uptally.operators.ranking import latest_per_key
from uptally.session import cached
from uptally.sinks.table import PartitionFilter, State, Table


class KeyedTable(Table):
    """A table whose merges append new keys and rewrite only the files containing matched keys.

    Key comparison is null-safe. Existing rows are joined to the batch's keys, which avoids shuffling
    them as long as the keys can be broadcast. Each load is range-partitioned by key, so updates to
    recent or adjacent keys touch few files. Small loads are compacted as they accumulate.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        super().__init__(spark, path)
        self.key = list(key)
        if self.exists and self.state.get("key") != self.key:
            raise ValueError(f"{self.path} is not keyed by {self.key}")

    def upsert(
        self,
        batch: DataFrame,
        order_by: Sequence[str] = (),
        state: State | None = None,
        insert_only_columns: Sequence[str] = (),
    ) -> None:
        """Upsert a batch, keeping the latest row per key by ``order_by``. Incoming rows win ties.

        With ``order_by``, batches can be replayed or arrive out of order. Ties within a batch are
        broken by row hash, so task retries are deterministic. ``insert_only_columns`` retain
        the values they had when the key was first inserted.
        """
        latest_df = latest_per_key(
            batch, self.key, [*order_by, _compute_row_hash(batch)]
        )
        if not self._head().folders:
            self.replace(latest_df.repartitionByRange(*self.key), state=state)
            return
        with cached(latest_df) as updates:
            matched_files = self._files_holding(updates.select(self.key), {})
            merged_df = (
                self._merged(
                    self._scan(matched_files), updates, order_by, insert_only_columns
                )
                if matched_files
                else updates.repartitionByRange(*self.key)
            )
            self._load(merged_df, self._without(matched_files), None, state)
        self.compact()

    def replace_groups(
        self,
        batch: DataFrame,
        keys: DataFrame | None = None,
        state: State | None = None,
    ) -> None:
        """Delete all existing rows that match the batch's keys and insert the batch.

        For a child table, pass the reloaded parents as ``keys`` so that stale rows are also
        deleted for parents that no longer have any children.
        """
        with cached(
            (batch if keys is None else keys).select(self.key).distinct()
        ) as keys_to_replace:
            self.replace_keys(keys_to_replace, batch, state)
        self.compact()

    def _merged(
        self,
        existing_df: DataFrame,
        updates: DataFrame,
        order_by: Sequence[str],
        insert_only_columns: Sequence[str],
    ) -> DataFrame:
        keys = updates.select(self.key)
        if order_by or insert_only_columns:
            matched_df = null_safe_join(existing_df, keys, self.key, "left_semi")
            candidates = union_by_name(
                [matched_df, updates.withColumn("_incoming", lit(True))]
            )
            existing_first = Window.partitionBy(self.key).orderBy("_incoming")
            candidates = candidates.withColumns(
                {name: first(name).over(existing_first) for name in insert_only_columns}
            )
            updates = latest_per_key(
                candidates, self.key, [*order_by, "_incoming"]
            ).drop("_incoming")
        return union_by_name(
            [
                null_safe_join(existing_df, keys, self.key, "left_anti"),
                updates.repartitionByRange(*self.key),
            ]
        )

    def _load(
        self,
        df: DataFrame,
        retained_paths: Sequence[str],
        partition_filter: PartitionFilter | None,
        state: State | None,
    ) -> None:
        super()._load(
            df, retained_paths, partition_filter, {**(state or {}), "key": self.key}
        )


def _compute_row_hash(df: DataFrame) -> Column:
    """Hash all columns, casting those that contain maps to strings because Spark cannot hash maps."""
    columns = [
        quoted_col(name).cast("string") if "map<" in dtype else quoted_col(name)
        for name, dtype in df.dtypes
    ]
    return xxhash64(*columns)
