"""Queries that validate, infer types for and load downloads from raw JSON lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, lit

from uptally.downloads import lines
from uptally.operators.validate import DriftMode
from uptally.plans.defaults import resolve_store_dir
from uptally.sinks.table import Table
from uptally.sources.tables import read_table

LINE_HINTS = {
    "project": "text",
    "http_status": "bigint",
    "cache_hit": "bool",
    "elapsed": "double",
}


def validate_downloads(
    spark: SparkSession, data_dir: str, strict: bool = False, store: str | None = None
) -> DataFrame:
    """Validate the lines against the download schema, then store and return all violations."""
    violations_table = Table(spark, resolve_store_dir(spark, store))
    lines.validate(
        read_table(spark, data_dir, "download_lines"), violations_table, strict
    )
    return violations_table.read()


def load_evolving_schema(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load the lines in monthly batches with schema evolution and return the columns that have type hints."""
    store_dir = resolve_store_dir(spark, store)
    raw_df = read_table(spark, data_dir, "download_lines")
    table = Table(spark, f"{store_dir}/downloads")
    malformed_table = Table(spark, f"{store_dir}/malformed")
    lines.load_by_month(raw_df, table, malformed_table, LINE_HINTS)
    return table.read().select("line_id", *LINE_HINTS)


def enforce_schema_contract(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load the lines in the ``discard_row`` and ``discard_value`` schema drift modes and union the results."""
    store_dir = resolve_store_dir(spark, store)
    raw_df = read_table(spark, data_dir, "download_lines")

    def load_with_mode(mode: DriftMode) -> DataFrame:
        table, drift_table, malformed_table = (
            Table(spark, f"{store_dir}/{mode}/{name}")
            for name in ("downloads", "drift", "malformed")
        )
        lines.load_fixed_columns(raw_df, mode, table, drift_table, malformed_table)
        dropped_keys = coalesce("dropped_keys", array()).alias("dropped_keys")
        loaded_df = (
            table.read()
            .join(drift_table.read(), "line_id", "left")
            .withColumn("mode", lit(mode))
        )
        return loaded_df.select(
            "mode", "line_id", "project", "country_code", dropped_keys
        )

    return load_with_mode("discard_row").unionByName(load_with_mode("discard_value"))


def infer_column_types(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load the lines with an inferred schema and report the inferred type of each key."""
    raw_df = read_table(spark, data_dir, "download_lines")
    return lines.load_inferred(raw_df, Table(spark, resolve_store_dir(spark, store)))
