"""Column selection, struct flattening and schema merging for typed tables."""

from collections.abc import Collection, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from uptally.functions.json import to_json_text
from uptally.functions.names import quoted_col

NESTED_TYPES = (StructType, ArrayType, MapType, VariantType)
PATH_SEPARATOR = "__"


def select_columns(
    df: DataFrame, include: Collection[str] | None = None, exclude: Collection[str] = ()
) -> DataFrame:
    """Include or exclude columns, preserving their order.

    Unknown names raise ``ValueError``, so a typo cannot silently leak a column.
    """
    if unknown_cols := {*(include or ()), *exclude} - set(df.columns):
        raise ValueError(f"unknown columns {sorted(unknown_cols)}")
    included_cols = [name for name in df.columns if include is None or name in include]
    return df.select(
        [quoted_col(name) for name in included_cols if name not in exclude]
    )


def flatten(df: DataFrame, max_nesting: int) -> DataFrame:
    """Flatten struct fields into ``a__b`` columns, up to ``max_nesting`` levels deep.

    Deeper structs, and all arrays and maps, become JSON text; a limit of 0 only serializes.
    """

    def flatten_column(
        column: Column, data_type: DataType, path: list[str]
    ) -> Iterator[Column]:
        if isinstance(data_type, StructType) and len(path) <= max_nesting:
            for field in data_type:
                yield from flatten_column(
                    column[field.name], field.dataType, [*path, field.name]
                )
        else:
            leaf = (
                to_json_text(column) if isinstance(data_type, NESTED_TYPES) else column
            )
            yield leaf.alias(PATH_SEPARATOR.join(path))

    return df.select(
        [
            c
            for f in df.schema
            for c in flatten_column(quoted_col(f.name), f.dataType, [f.name])
        ]
    )


def widen(stored: DataType, incoming: DataType, path: str = "") -> DataType:
    """Merge two schemas into one that can read both stored and incoming files. New fields are appended."""
    if isinstance(stored, StructType) and isinstance(incoming, StructType):
        fields = {field.name: field for field in stored}
        for field in incoming:
            existing_field = fields.get(field.name, field)
            data_type = widen(
                existing_field.dataType,
                field.dataType,
                f"{path}.{field.name}".lstrip("."),
            )
            fields[field.name] = StructField(
                field.name, data_type, True, existing_field.metadata
            )
        return StructType(list(fields.values()))
    if isinstance(stored, ArrayType) and isinstance(incoming, ArrayType):
        return ArrayType(widen(stored.elementType, incoming.elementType, path))
    if stored.simpleString() != incoming.simpleString():
        raise TypeError(
            f"{path} changes from {stored.simpleString()} to {incoming.simpleString()}"
        )
    return stored
