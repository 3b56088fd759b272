"""Extract records from response bodies."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, posexplode, when

from uptally.functions.json import (
    PARSED_COLUMN,
    WILDCARD,
    Json,
    document,
    parse_documents,
)

RECORD_COLUMN = "_record"


def select_records(
    responses: DataFrame,
    *data_paths: str,
    by_resource: Mapping[str, str] | None = None,
    single_record: bool = False,
) -> DataFrame:
    """Explode each successful response into one row per record, with its ``position``.

    Records are the objects in the first array found at ``data_paths``, or those matched by a wildcard
    path. With ``single_record``, an object at a non-wildcard path is treated as one record.
    ``by_resource`` overrides the paths for specific values of the ``resource`` column. Use
    :func:`record` to access a record's fields.
    """

    def extract_records(*paths: str) -> Column:
        nodes = [document().at(path) for path in paths if WILDCARD not in path]
        singleton_arrays = [
            when(node.is_object(), array(node.value()))
            for node in nodes
            if single_record
        ]
        return coalesce(
            *[document().matches(path) for path in paths], *singleton_arrays
        )

    records = extract_records(*data_paths)
    for resource, path in (by_resource or {}).items():
        records = when(col("resource") == resource, extract_records(path)).otherwise(
            records
        )
    parsed_df = parse_documents(responses.filter(col("status") == 200), "body")
    exploded_df = parsed_df.select(
        "*", posexplode(records).alias("position", RECORD_COLUMN)
    )
    return exploded_df.drop("body", PARSED_COLUMN).filter(record().is_object())


def record() -> Json:
    """Return a JSON accessor for the record column produced by :func:`select_records`."""
    return Json(col(RECORD_COLUMN))
