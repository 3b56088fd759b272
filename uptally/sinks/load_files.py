"""CSV and Parquet bulk-load files that round-trip all values losslessly.

In CSV, line breaks in strings are percent-encoded, so each row is one line and large files can be
split across tasks. Nulls use a sentinel that cannot collide with an encoded string, binary values are
hex-encoded, and nested values are serialized as JSON.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, lit, replace, unhex
from pyspark.sql.types import StringType, StructField, StructType

from uptally.functions.json import to_json_text
from uptally.functions.names import quoted_col
from uptally.operators.types import type_family
from uptally.session import create_scratch_dir
from uptally.sinks.table import Table

FileFormat = Literal["csv", "parquet"]

_ESCAPES = {"%": "%25", "\n": "%0A", "\r": "%0D", "\0": "%00"}
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "%NULL",
    "quoteAll": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_load_files(
    df: DataFrame, folder: str, file_format: FileFormat = "csv"
) -> None:
    """Write load files to ``folder``, which must not already exist."""
    if file_format == "parquet":
        df.write.parquet(folder)
    elif file_format == "csv":
        encoded_df = df.select(
            [_encode_column(field).alias(field.name) for field in df.schema]
        )
        encoded_df.write.options(**_CSV_OPTIONS).csv(folder)
    else:
        raise ValueError(f"load files are csv or parquet, not {file_format!r}")


def read_load_files(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_format: FileFormat = "csv",
) -> DataFrame:
    """Read load files with the given schema, failing on any row that does not conform to it."""
    if file_format == "parquet":
        return spark.read.schema(schema).parquet(folder)
    csv_schema = StructType()
    for field in schema:
        read_as_string = type_family(field.dataType) in ("binary", "complex")
        csv_schema.add(field.name, StringType() if read_as_string else field.dataType)
    encoded_df = (
        spark.read.schema(csv_schema)
        .options(**_CSV_OPTIONS, mode="FAILFAST")
        .csv(folder)
    )
    return encoded_df.select(
        [_decode_column(field).alias(field.name) for field in schema]
    )


def upload(df: DataFrame, target: Table, file_format: FileFormat = "csv") -> None:
    """Overwrite ``target`` with ``df``, staging it as load files in shared scratch space."""
    folder = f"{create_scratch_dir(df.sparkSession, 'upload')}/files"
    write_load_files(df, folder, file_format)
    target.replace(read_load_files(df.sparkSession, folder, df.schema, file_format))


def _encode_column(field: StructField) -> Column:
    value = quoted_col(field.name)
    family = type_family(field.dataType)
    if family == "binary":
        return F.hex(value)
    if family == "complex":
        value = to_json_text(value)
    if family in ("text", "complex"):
        for char, escaped in _ESCAPES.items():
            value = replace(value, lit(char), lit(escaped))
    return value


def _decode_column(field: StructField) -> Column:
    value = quoted_col(field.name)
    family = type_family(field.dataType)
    if family == "binary":
        return unhex(value)
    if family in ("text", "complex"):
        for char, escaped in reversed(_ESCAPES.items()):
            value = replace(value, lit(escaped), lit(char))
    return from_json(value, field.dataType) if family == "complex" else value
