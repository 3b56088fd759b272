"""Helpers for running NumPy and Arrow code in Spark tasks and materializing intermediate results."""

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from uptally.folders import Folder
from uptally.session import create_scratch_dir

SLICE_BYTES = 1 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shipped, _shipping = WeakSet(), Lock()


def apply_arrow_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a function to columns as an Arrow UDF.

    If the first column is text, each call receives about ``slice_bytes`` of it, split on row boundaries.
    Worker memory then scales with the longest text rather than with the partition size.
    """

    def run(*arrays: pa.Array) -> pa.Array:
        slice_ranges = pairwise(_slice_boundaries(arrays[0], slice_bytes))
        return pa.concat_arrays(
            [
                func(*(array[start:end] for array in arrays))
                for start, end in slice_ranges
            ]
        )

    _prepare_session(SparkSession.active())
    return arrow_udf(run, return_type)(*columns)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``mapInArrow`` after making this package available on the executors."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared scratch space and clean up its shuffle files.

    Later steps read the stored table, so executor loss does not force its recomputation, and local
    disks hold shuffle files for only one step at a time.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, label)}/rows"
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def to_list_array(lengths: np.ndarray | list[int], values: pa.Array) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(
        np.full(len(matrix), matrix.shape[1]), pa.array(matrix.ravel())
    )


def to_raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and ``len(texts) + 1`` offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow array from bytes and offsets. The inverse of :func:`to_raw_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def _slice_boundaries(array: pa.Array, slice_bytes: int) -> list[int]:
    if not (pa.types.is_string(array.type) or pa.types.is_large_string(array.type)):
        return [0, len(array)]
    sizes = pc.binary_length(array).fill_null(0).to_numpy()
    return [
        0,
        *(np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // slice_bytes)) + 1),
        len(array),
    ]


def _prepare_session(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is configured, and ship the package to executors once per context."""
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, "8m")
    package_dir = Path(__file__).parents[1]
    with _shipping:
        if spark.sparkContext in _shipped or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        folder = Folder(spark, create_scratch_dir(spark, "code"))
        zip_name = f"{folder.path.rpartition('/')[2]}.zip"
        folder.write_bytes(zip_name, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/{zip_name}")
        _shipped.add(spark.sparkContext)
