"""Profile the structure and types of untyped JSON records from all of their values."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_sort,
    coalesce,
    col,
    collect_set,
    element_at,
    explode,
    inline,
    lit,
    map_entries,
    size,
    struct,
    transform,
    when,
)

from uptally.functions.json import Json, document

# The column type for each set of non-null JSON kinds. Any other set is "mixed".
TYPE_BY_KINDS = {
    (): "all_null",
    ("bool",): "bool",
    ("bigint",): "bigint",
    ("double",): "double",
    ("bigint", "double"): "double",
    ("text",): "text",
    ("object",): "complex",
    ("array",): "complex",
}


def value_kinds(
    parsed: DataFrame, max_nesting: int, by: Sequence[str] = ()
) -> DataFrame:
    """Count the values of parsed objects by ``path``, ``kind`` and the columns in ``by``, in a single scan.

    A path is an array of keys in which null denotes an array element. Objects and arrays are
    expanded while their path has at most ``max_nesting`` keys.
    """
    members = parsed.select(*by, explode(document().fields())).withColumn(
        "path", array("key")
    )
    return (
        explode_nested_values(members, max_nesting, by)
        .groupBy(*by, "path", "kind")
        .count()
    )


def explode_nested_values(
    members: DataFrame,
    max_nesting: int,
    passthrough_cols: Sequence[str] = (),
    **readers: Callable[[Json], Column]
) -> DataFrame:
    """Return one row per Variant ``value`` in ``members`` and per nested value within the nesting limit.

    Each row has its ``path`` and ``kind``, its source row's ``passthrough_cols``, and one column per reader.
    """
    readers = {"kind": Json.kind, **readers}
    values = members.select(
        *passthrough_cols, "path", "value", *_apply_readers(col("value"), readers)
    )
    for _ in range(2 * max_nesting):
        values = values.select(
            *passthrough_cols, inline(_expand_value(max_nesting, readers))
        )
    return values.drop("value")


def profile_column_types(parsed: DataFrame) -> DataFrame:
    """Report each top-level key's present and non-null row counts, inferred type, and whether to keep it."""
    is_non_null = col("kind") != "null"
    kinds = array_join(array_sort(collect_set(when(is_non_null, col("kind")))), ",")
    type_cases = [
        when(kinds == ",".join(key), type_name)
        for key, type_name in TYPE_BY_KINDS.items()
    ]
    report = (
        value_kinds(parsed, 0)
        .groupBy(col("path")[0].alias("column_name"))
        .agg(
            F.sum("count").alias("present_rows"),
            F.sum(when(is_non_null, col("count")).otherwise(0)).alias("non_null_rows"),
            coalesce(*type_cases, lit("mixed")).alias("inferred_type"),
        )
    )
    return report.withColumn("kept", ~col("inferred_type").isin("all_null", "mixed"))


def _apply_readers(
    value: Column, readers: Mapping[str, Callable[[Json], Column]]
) -> list[Column]:
    return [read(Json(value)).alias(name) for name, read in readers.items()]


def _expand_value(
    max_nesting: int, readers: Mapping[str, Callable[[Json], Column]]
) -> Column:
    """Return an array of structs for the current value followed by its direct children.

    The first struct's ``value`` is set to null so that it is not expanded again.
    """
    path = col("path")
    kind = col("kind")
    value = Json(col("value"))

    def build_child(key: Column, child_value: Column) -> Column:
        return struct(
            array_append(path, key).alias("path"),
            child_value.alias("value"),
            *_apply_readers(child_value, readers),
        )

    members = transform(
        map_entries(value.fields()), lambda entry: build_child(entry.key, entry.value)
    )
    elements = transform(
        value.elements(), lambda item: build_child(lit(None).cast("string"), item)
    )
    children = (
        when(~value.exists() | (size(array_compact(path)) > max_nesting), array())
        .when(kind == "object", members)
        .when((kind == "array") & element_at(path, -1).isNotNull(), elements)
        .otherwise(array())
    )
    return array_prepend(
        children, struct(path, lit(None).cast("variant").alias("value"), *readers)
    )
