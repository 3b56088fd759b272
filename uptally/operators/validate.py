"""Schema validation and enforcement for parsed JSON records."""

from collections.abc import Iterator, Sequence
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_sort,
    explode,
    is_variant_null,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    size,
    when,
)
from pyspark.sql.types import StringType, StructType

from uptally.errors import raise_if_not_empty
from uptally.functions.json import Json, document

DriftMode = Literal["freeze", "discard_row", "discard_value"]


def violations(
    parsed_df: DataFrame, model: StructType, key: Sequence[str]
) -> DataFrame:
    """Return one row per schema violation, with its dotted ``path`` and ``problem`` type.

    A record that is not an object is reported as ``malformed``. Nulls are always valid, and
    top-level keys are optional. A key absent from a nested object is reported as ``missing``, and
    a value incompatible with the field's type as ``wrong_type``.
    """
    record = document()
    checks = {
        "$": when(~record.is_object(), "malformed"),
        **dict(_field_violations(record, model, "")),
    }
    checked_df = parsed_df.select(*key, array(*checks.values()).alias("problems"))
    problems_by_path = map_from_arrays(lit(list(checks)), "problems")
    has_violations = array_max("problems").isNotNull()
    failed_checks = when(
        has_violations,
        map_filter(problems_by_path, lambda _, problem: problem.isNotNull()),
    )
    return checked_df.select(*key, explode(failed_checks).alias("path", "problem"))


def typed_columns(model: StructType) -> list[Column]:
    """Extract each model field from a parsed record as a typed column; incompatible values become null."""
    return [
        document()[field.name].typed(field.dataType).alias(field.name)
        for field in model
    ]


def enforce_model_columns(
    parsed_df: DataFrame, model: StructType, mode: DriftMode, key: Sequence[str]
) -> DataFrame:
    """Project records onto the model's columns, listing unknown non-null keys in ``dropped_keys``.

    ``mode`` controls how schema drift is handled: ``discard_row`` drops records with such keys,
    ``discard_value`` drops only the unknown values, and ``freeze`` raises an error.
    """
    if mode not in get_args(DriftMode):
        raise ValueError(f"unknown drift mode {mode!r}")
    unknown_fields = map_filter(
        document().fields(),
        lambda name, value: ~name.isin(model.names) & ~is_variant_null(value),
    )
    dropped_keys = array_sort(map_keys(unknown_fields)).alias("dropped_keys")
    typed_df = parsed_df.select(*key, *typed_columns(model), dropped_keys)
    has_drift = size("dropped_keys") > 0
    if mode == "freeze":
        raise_if_not_empty(
            typed_df.filter(has_drift).select(*key, "dropped_keys"),
            "records with unknown columns",
        )
    return typed_df.filter(~has_drift) if mode == "discard_row" else typed_df


def _field_violations(
    record: Json, model: StructType, prefix: str
) -> Iterator[tuple[str, Column]]:
    """Recursively yield each field's path and a column holding its violation type, or null if valid."""
    keys_required = record.is_object() if prefix else lit(False)
    for field in model:
        value = record[field.name]
        path = prefix + field.name
        match field.dataType:
            case StructType():
                matches_type = value.is_object()
                yield from _field_violations(value, field.dataType, f"{path}.")
            case StringType():
                matches_type = value.is_text()
            case data_type:
                matches_type = value.typed(data_type).isNotNull()
        problem = when(matches_type, None).when(value.is_filled(), "wrong_type")
        yield path, problem.when(~value.exists() & keys_required, "missing")
