"""Spark session configuration, shared scratch space, and caching and checkpointing helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit
from pyspark.sql.types import StructType

from uptally.folders import Folder

Result = TypeVar("Result")

CONCURRENT_JOBS = 8

STARTUP_SETTINGS = {
    # Recording the Python call site of every expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs run the same plans for every batch, so cache more of the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Unattended jobs don't need the Spark UI. The event log has the same metrics.
    "spark.ui.enabled": "false",
}
SQL_SETTINGS = {
    # The default, INT96, has no statistics, which prevents row group pruning on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # JSON may contain duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE choose the partition count of cached batches based on their size.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def get_spark(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("uptally").config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the project's default SQL settings without overriding any set by the user."""
    defaults = dict(SQL_SETTINGS)
    if is_local(spark):
        # Spark's defaults are tuned for clusters. Local mode performs best with about one task per core.
        defaults |= {
            "spark.sql.shuffle.partitions": str(parallelism(spark)),
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                parallelism(spark)
            ),
            "spark.sql.files.openCostInBytes": "1m",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
        }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def parallelism(spark: SparkSession) -> int:
    """Return the target task count, allowing for a temporarily low core count under dynamic allocation."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that is removed when the application ends."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    return Folder(spark, base_dir).create_temporary(
        f"uptally-{label}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, label: str = "step") -> DataFrame:
    """Write ``df`` to shared scratch space and read it back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size
    statistics, so the result is broadcast only when it is actually small.
    """
    return _write_and_read(df, create_scratch_dir(df.sparkSession, label))


def materialize_and_count(
    df: DataFrame, condition: Column, label: str
) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also count the rows matching ``condition`` during the write."""
    return IterationCheckpointer(df.sparkSession, label).store(df, condition)


class IterationCheckpointer:
    """Checkpoints an iterative job in which each iteration depends only on the previous one."""

    def __init__(self, spark: SparkSession, label: str):
        self._folder = Folder(spark, create_scratch_dir(spark, label))

    def store(self, df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
        """Replace the previous checkpoint with ``df`` and count the rows matching ``condition``."""
        observation = Observation()
        folder = self._folder.create_temporary(uuid.uuid4().hex)
        checkpointed_df = _write_and_read(
            df.observe(observation, count_if(condition).alias("rows")), folder
        )
        self._folder.release_older_temporaries()
        return checkpointed_df, observation.get["rows"]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for reuse across actions and unpersist it on exit. Lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def warm_cache(df: DataFrame) -> None:
    """Eagerly populate a DataFrame's cache so concurrent jobs don't recompute it on multiple executors."""
    df.select().write.format("noop").mode("append").save()


def run_together(spark: SparkSession, *actions: Callable[[], Result]) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs can share the cluster."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that, unlike one built from an empty list, needs no Python worker."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(columns).limit(0)


def create_local_df(spark: SparkSession, **columns: list) -> DataFrame:
    """Create a DataFrame of job parameters. Its size is known, so Spark can broadcast it automatically."""
    return spark.createDataFrame(pyarrow.table(columns))


def _write_and_read(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")
