"""Queries that replicate, extract and convert the rows of a versioned database table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, StringType

from uptally.functions.calendar import instant
from uptally.functions.json import unwrap_quoted
from uptally.functions.masking import mask_columns
from uptally.functions.versions import revision_order
from uptally.operators import types
from uptally.operators.cursors import Cursor
from uptally.operators.joins import union_by_name
from uptally.plans.defaults import RUN_TIMES, resolve_store_dir
from uptally.replication.full import copy_table
from uptally.replication.history import apply_extract, history_table, table_as_of
from uptally.replication.incremental import append_changes, merge_changes
from uptally.replication.reconcile import differences
from uptally.sinks.keyed import KeyedTable
from uptally.sinks.load_files import FileFormat, upload
from uptally.sinks.table import Table
from uptally.sources.tables import read_table

NOT_COPIED = ("updated", "amount_text", "revision", "username", "api_key")


def replicate_typed_table(
    spark: SparkSession,
    data_dir: str,
    level: types.Level = "full_with_precision",
    exclude: Sequence[str] = NOT_COPIED,
    store: str | None = None,
) -> DataFrame:
    """Replicate accounts with doubles as decimals and arrays as JSON strings, and return the replica."""
    type_overrides = {DoubleType: DecimalType(38, 9), ArrayType: StringType()}
    store_dir = resolve_store_dir(spark, store)
    replica = Table(spark, f"{store_dir}/accounts")
    copy_table(
        table_as_of(_read_account_versions(spark, data_dir)),
        replica,
        key=["id"],
        level=level,
        exclude=exclude,
        override=lambda field: type_overrides.get(type(field.dataType)),
        misfits=Table(spark, f"{store_dir}/misfits"),
    )
    return replica.read()


def replicate_custom_cursor(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[str] = RUN_TIMES,
    store: str | None = None,
) -> DataFrame:
    """At each run time, append the accounts whose revision is at or above the high-water mark."""
    versions_df = _read_account_versions(spark, data_dir)
    table = Table(spark, resolve_store_dir(spark, store))
    cursor = Cursor("revision", order=revision_order)
    for run_time in run_times:
        accounts_df = table_as_of(versions_df, run_time)
        append_changes(
            accounts_df.filter(cursor.position(accounts_df).isNotNull()),
            table,
            cursor,
            ["id"],
        )
    return table.read().select("id", "run_no", "revision", "amount")


def audit_replica_gaps(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[str] = RUN_TIMES,
    store: str | None = None,
) -> DataFrame:
    """Replicate incrementally on the ``updated`` cursor, then return the changes the cursor missed."""
    versions_df = _read_account_versions(spark, data_dir).select(
        "id", "name", "amount", "flag", "updated", "committed_at"
    )
    replica = KeyedTable(spark, resolve_store_dir(spark, store), ["id"])
    for run_time in run_times:
        merge_changes(table_as_of(versions_df, run_time), replica, Cursor("updated"))
    return differences(table_as_of(versions_df, run_times[-1]), replica.read(), ["id"])


def keep_row_history(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[str] = RUN_TIMES,
    store: str | None = None,
) -> DataFrame:
    """Build an SCD Type 2 history from full extracts of the flagged accounts."""
    versions_df = _read_account_versions(spark, data_dir)
    history = history_table(spark, resolve_store_dir(spark, store), ["id"])
    for run_time in run_times:
        apply_extract(
            table_as_of(versions_df, run_time).filter("flag"),
            history,
            ["username", "small", "doc"],
            run_time,
        )
    return history.read().select(
        "id", "valid_from", "valid_to", "username", col("small").cast("int"), "doc"
    )


def extract_newest_chunk(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-02-01",
    end: str = "2025-02-01",
    row_order: str = "desc",
    chunk_size: int = 10,
    chunks: int = 1,
    store: str | None = None,
) -> DataFrame:
    """Store and return the first chunks of the accounts updated between ``start`` and ``end``."""
    cursor = Cursor("updated")
    table = Table(spark, resolve_store_dir(spark, store))
    changed_df = cursor.window(
        table_as_of(_read_account_versions(spark, data_dir)),
        instant(start),
        instant(end),
    )
    table.replace(
        cursor.first_chunks(changed_df, ["id"], row_order, chunk_size, chunks)
    )
    return table.read().select("id", "position", "updated", "name", "amount")


def extract_cursor_window(
    spark: SparkSession,
    data_dir: str,
    low: str = "2024-09-30 23:59:59",
    high: str = "2024-11-30 23:59:59",
) -> DataFrame:
    """Return the accounts extracted by ascending and descending cursor windows and by an initial load."""
    accounts_df = table_as_of(_read_account_versions(spark, data_dir))
    low = instant(low)
    high = instant(high)
    extracts = {
        "rising": Cursor("updated", "rising").window(accounts_df, last=low, end=high),
        "falling": Cursor("updated", "falling").window(accounts_df, last=high, end=low),
        "first_load": Cursor("updated", "rising").window(accounts_df, end=high),
    }
    return union_by_name(
        extract_df.select(
            lit(name).alias("extract_name"), "id", "updated", "name", "amount"
        )
        for name, extract_df in extracts.items()
    )


def upload_via_csv(
    spark: SparkSession,
    data_dir: str,
    file_format: FileFormat = "csv",
    store: str | None = None,
) -> DataFrame:
    """Bulk-load all account versions through staging files and return the loaded table."""
    value_columns = [
        "small",
        "amount",
        "ratio",
        "name",
        "raw",
        "updated",
        "due_date",
        "doc",
        "flag",
    ]
    table = Table(spark, resolve_store_dir(spark, store))
    upload(
        _read_account_versions(spark, data_dir).select(
            "id", "committed_at", *value_columns
        ),
        table,
        file_format,
    )
    return table.read()


def coerce_decimals(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Cast ``amount_text`` and ``ratio`` to ``DECIMAL(12, 2)``, with a conversion status for each."""
    source_columns = {"text": "amount_text", "ratio": "ratio"}
    coerced_df = types.coerce_decimals(
        _read_account_versions(spark, data_dir),
        source_columns,
        DecimalType(12, 2),
        strict,
    )
    output_columns = [
        f"{name}_{suffix}" for name in source_columns for suffix in ("value", "status")
    ]
    return coerced_df.select("id", "committed_at", *output_columns)


def unwrap_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the enclosing quotes that the connector added to each account version's JSON document."""
    unwrapped_doc = unwrap_quoted(col("doc")).alias("doc_unwrapped")
    return _read_account_versions(spark, data_dir).select(
        "id", "committed_at", unwrapped_doc
    )


def mask_sensitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account version with its credentials masked."""
    masked_df = mask_columns(_read_account_versions(spark, data_dir))
    return masked_df.select("id", "committed_at", "username", "api_key", "name")


def _read_account_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_versions")
