"""Normalize nested JSON records into a flat parent table and one child table per array."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    col,
    concat_ws,
    exists,
    from_json,
    lit,
    map_filter,
    nullif,
    posexplode,
    size,
    to_json,
    when,
)

from uptally.functions.json import (
    PARSED_COLUMN,
    Json,
    document,
    member_text,
    object_text,
    unescape_astral,
)
from uptally.operators.layout import SCALARS, Field, Path, get_table_path
from uptally.operators.schemas import PATH_SEPARATOR


def normalize(
    parsed: DataFrame,
    json_col: str,
    layout: Sequence[Field],
    table_name: str,
    max_nesting: int = 0,
) -> dict[str, DataFrame]:
    """Return the tables defined by ``layout``, keyed by name. ``json_col`` holds the raw JSON text.

    The parent table keeps the other columns of ``parsed``. Child tables require one of those to be a
    unique string ``_row_id``. Child rows get their own, plus ``_parent_id``, ``_root_id`` and ``_position``.
    Overflow columns preserve numeric types when parsed down to ``max_nesting`` levels.
    """
    return _build_tables(
        parsed,
        document(),
        col(json_col),
        [json_col, PARSED_COLUMN],
        layout,
        (),
        table_name,
        max_nesting,
    )


def has_any_value(fields: Sequence[Field], layout: Sequence[Field]) -> Column:
    """Return whether a parsed record has a value for any of ``fields``, a subset of ``layout``."""
    readers = {
        field.path: SCALARS[field.type].read
        for field in layout
        if field.type in SCALARS
    }

    def has_value(field: Field, value: Json, subpath: Path) -> Column:
        if subpath and subpath[0] is None:
            return exists(
                value.elements(),
                lambda element: has_value(field, Json(element), subpath[1:]),
            )
        if subpath:
            return has_value(field, value[subpath[0]], subpath[1:])
        if field.type == "table":
            return value.length() > 0
        if field.type == "overflow":
            return size(_unmapped_members(value, field.path, layout)) > 0
        if field.type == "misfit":
            return value.is_filled() & readers[field.path](value).isNull()
        return (
            value.is_filled()
            if field.type == "json"
            else readers[field.path](value).isNotNull()
        )

    return array_contains(
        array(*[has_value(f, document(), f.path) for f in fields]), True
    ).eqNullSafe(True)


def _build_tables(
    df: DataFrame,
    row_value: Json,
    row_text: Column,
    drop_cols: Sequence[str],
    layout: Sequence[Field],
    table_path: Path,
    table_name: str,
    max_nesting: int,
) -> dict[str, DataFrame]:
    """Build a table and, recursively, its child tables.

    ``row_value`` and ``row_text`` are the parsed value and the raw JSON text of each row of ``df``.
    """
    table_fields = [
        field for field in layout if get_table_path(field.path) == table_path
    ]
    tables = {
        table_name: df.select(
            "*", *_build_columns(table_fields, row_value, row_text, max_nesting)
        ).drop(*drop_cols)
    }
    for array_field in (field for field in table_fields if field.type == "table"):
        child_path = (*array_field.path, None)
        child_layout = [
            field for field in layout if field.path[: len(child_path)] == child_path
        ]
        array_value, array_text = _resolve_path(array_field.path, row_value, row_text)
        needs_text = any(field.type in ("json", "misfit") for field in child_layout)
        element_texts = from_json(
            array_text if needs_text else lit("[]"), "array<string>"
        )
        elements = arrays_zip(
            array_value.elements().alias("value"), element_texts.alias("text")
        )
        exploded = df.select(
            col("_root_id" if table_path else "_row_id").alias("_root_id"),
            col("_row_id").alias("_parent_id"),
            posexplode(elements).alias("_position", "_element"),
        ).withColumn(
            "_row_id", concat_ws("/", "_parent_id", lit(array_field.name), "_position")
        )
        element = col("_element")
        child_name = f"{table_name}{PATH_SEPARATOR}{array_field.name}"
        tables |= _build_tables(
            exploded,
            Json(element.value),
            element.text,
            ["_element"],
            child_layout,
            child_path,
            child_name,
            max_nesting,
        )
    return tables


def _build_columns(
    fields: Sequence[Field], row_value: Json, row_text: Column, max_nesting: int
) -> list[Column]:
    scalars_by_path, columns = {}, []
    for path, name, field_type in fields:
        value, text = _resolve_path(path, row_value, row_text)
        if field_type in SCALARS:
            scalars_by_path[path] = SCALARS[field_type].read(value)
            columns.append(scalars_by_path[path].alias(name))
        elif field_type == "json":
            columns.append(_to_json_text(value, text).alias(name))
        elif field_type == "misfit":
            columns.append(
                when(scalars_by_path[path].isNull(), _to_json_text(value, text)).alias(
                    name
                )
            )
        elif field_type == "overflow":
            unmapped = _unmapped_members(value, path, fields)
            columns.append(
                when(size(unmapped) > 0, object_text(unmapped, 2 * max_nesting)).alias(
                    name
                )
            )
    return columns


def _unmapped_members(record: Json, path: Path, fields: Sequence[Field]) -> Column:
    """Return the non-null members of the object at ``path`` that are not mapped to any of ``fields``."""
    subpaths = [
        field.path[len(path) :] for field in fields if field.path[: len(path)] == path
    ]
    mapped_keys = sorted({subpath[0] for subpath in subpaths if subpath} - {None})
    return map_filter(
        record.fields(),
        lambda key, value: ~key.isin(mapped_keys) & Json(value).is_filled(),
    )


def _to_json_text(value: Json, text: Column) -> Column:
    is_container = value.is_object() | value.is_array()
    scalar_text = nullif(to_json(value.value()), lit("null"))
    return when(is_container, unescape_astral(text)).otherwise(scalar_text)


def _resolve_path(path: Path, row_value: Json, row_text: Column) -> tuple[Json, Column]:
    """Extract the parsed value and raw JSON text at ``path`` from a row of the table it belongs to."""
    keys = path[len(get_table_path(path)) :]
    return reduce(Json.__getitem__, keys, row_value), reduce(
        member_text, keys, row_text
    )
