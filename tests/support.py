"""Helpers for building small DataFrames and comparing results."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path
from threading import Event

import duckdb
import pyarrow
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from uptally.sources.tables import SCHEMAS


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts, with missing keys as null. ``schema`` is DDL or a raw table name."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first, with timestamps in UTC."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def collect_column(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def assert_same_table(actual: pyarrow.Table, expected: pyarrow.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and with a floating-point tolerance."""
    assert [_field_signature(f) for f in actual.schema] == [
        _field_signature(f) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan, omitting the initial AQE plans."""
    df.collect()
    plan_lines, skipped_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if skipped_depth is None or depth < skipped_depth:
            skipped_depth = depth if "== Initial Plan ==" in line else None
            plan_lines.append(line)
    return "\n".join(plan_lines)


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that is incremented each time Spark reads a row."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def is_cache_filled(df: DataFrame) -> bool:
    """Return whether all partitions of a cached DataFrame have been materialized."""
    entry = (
        df.sparkSession._jsparkSession.sharedState()
        .cacheManager()
        .lookupCachedData(df._jdf)
        .get()
    )
    return entry.cachedRepresentation().cacheBuilder().isCachedColumnBuffersLoaded()


def run_with_shuffle_loss(spark: SparkSession, job: Callable[[], list]) -> list:
    """Run a job, simulating worker loss as soon as any new shuffle has output.

    Spark then unregisters all shuffle outputs, as it does for a lost executor, and has to recompute them.
    """
    context = spark.sparkContext._jsc.sc()
    done = Event()
    tracker = context.env().mapOutputTracker()
    host = context.env().blockManager().blockManagerId().host()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    def inject_worker_failures(seen_ids: set[int]) -> int:
        failure_count = 0
        while not done.wait(0.02):
            if written_ids := {
                shuffle_id
                for shuffle_id in get_shuffle_ids() - seen_ids
                if tracker.getNumAvailableOutputs(shuffle_id)
            }:
                context.dagScheduler().workerRemoved("worker", host, "lost for a test")
                seen_ids, failure_count = seen_ids | written_ids, failure_count + 1
        return failure_count

    with ThreadPoolExecutor(1) as pool:
        failure_count_future = pool.submit(inject_worker_failures, get_shuffle_ids())
        try:
            result = job()
        finally:
            done.set()
    assert failure_count_future.result() > 0
    return result


def _field_signature(field: pyarrow.Field) -> tuple[str, str]:
    if pyarrow.types.is_list(field.type):
        return field.name, f"list of {field.type.value_type}"
    return field.name, (
        "timestamp" if pyarrow.types.is_timestamp(field.type) else str(field.type)
    )


def _sorted_rows(table: pyarrow.Table) -> list[tuple]:
    utc = pyarrow.timestamp("us", "UTC")
    columns = [
        c.cast(utc) if pyarrow.types.is_timestamp(c.type) else c for c in table.columns
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def _sort_key(row: tuple) -> list:
    return [(v is not None, repr(v) if isinstance(v, (list, dict)) else v) for v in row]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
