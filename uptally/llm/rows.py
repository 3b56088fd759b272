"""Helpers for document keys, deterministic sampling, and range partitioning by id."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)

from uptally.llm.tasks import apply_arrow_udf

MIN_ID = -(2**63)


def text_of(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def document_key() -> Column:
    """Return a composite key of id and text hash that identifies documents with null or duplicate ids."""
    return F.struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def unused_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_by_document(docs: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
    """Join documents to a DataFrame whose ``document`` column holds their :func:`document_key`."""
    join_key = unused_column_name(docs, "document")
    return docs.join(
        other_df.withColumnRenamed("document", join_key),
        document_key() == col(join_key),
        how,
    ).drop(join_key)


def with_struct_fields(df: DataFrame, struct: Column, *field_names: str) -> DataFrame:
    """Add fields of a struct as columns. Spark evaluates the struct's Python UDF only once."""
    return df.withColumns({name: struct[name] for name in field_names})


def draw(key: Column | str) -> Column:
    """Hash the key to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(key, lit("draw")), 11) / float(2**53)


def sample_keys(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Sample at most ``sample_size`` distinct non-null values of ``key``, independent of partitioning."""
    keys_df = df.select(key).filter(isnotnull(key))
    # Downsample first so that each task does not send ``sample_size`` rows to the global limit.
    candidates_df = keys_df.filter(
        draw(key) < 2 * sample_size / max(keys_df.count(), 1)
    ).distinct()
    return candidates_df.orderBy(draw(key), key).limit(sample_size)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_column: str, sample_size: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a boolean ``label`` for at most ``sample_size`` labelled documents.

    Null ids and labels are skipped. Rows are deduplicated by id, keeping the minimum text and the
    maximum label. Ids are sampled from the labels, so the corpus is scanned but not shuffled.
    """
    valid_labels = labels.filter(isnotnull(label_column)).select(
        "doc_id", col(label_column).cast("boolean").alias("label")
    )
    sampled_labels = valid_labels.join(
        broadcast(sample_keys(valid_labels, "doc_id", sample_size)), "doc_id"
    )
    sampled_labels = sampled_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy("doc_id", "label").agg(F.min(text_of()).alias("text"))


def collect_features(df: DataFrame, num_features: int) -> tuple[np.ndarray, pa.Table]:
    """Collect a bounded sample to the driver as a ``features`` matrix and an Arrow table, sorted by ``doc_id``."""
    table = df.toArrow().sort_by("doc_id")
    return (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features),
        table,
    )


def sortable_id(column: str) -> Column:
    """Cast an id to long, replacing nulls with ``MIN_ID`` so that they sort first."""
    return coalesce(col(column).cast("long"), lit(MIN_ID))


def compute_range_bounds(
    df: DataFrame, key: Column, weight: Column, samples_per_range: int = 16
) -> list[int]:
    """Compute range partition bounds on an integer key so that ``weight`` sums to about 1 per range.

    Spark's range partitioner resamples on every run. Here keys are sampled by hash, so the same rows
    always give the same bounds. Only ``samples_per_range`` keys per range are collected.
    """
    sampled_keys = (
        df.filter(draw(key) < weight * samples_per_range)
        .select(key.alias("mark"))
        .distinct()
    )
    return sorted(sampled_keys.toArrow()["mark"].to_pylist())[
        samples_per_range - 1 :: samples_per_range
    ]


def range_partition_id(key: Column, bounds: Sequence[int]) -> Column:
    """Return the index of the first bound that is greater than or equal to the key."""
    bounds = np.array(bounds, np.int64)
    return apply_arrow_udf(
        lambda keys: pa.array(np.searchsorted(bounds, keys.to_numpy()), pa.int32()),
        "int",
        key,
    )
