"""Infer a relational layout (columns, child tables and their names) from untyped JSON records."""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from itertools import count
from typing import NamedTuple

import pyarrow
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, explode, size, transform

from uptally.functions.calendar import parse_instant
from uptally.functions.json import Json
from uptally.functions.names import snake_case
from uptally.operators.profile import TYPE_BY_KINDS, value_kinds
from uptally.operators.ranking import top_k_per_group
from uptally.operators.schemas import PATH_SEPARATOR
from uptally.session import cached, create_local_df

# A JSON path as a tuple of keys. None is a wildcard for every element of an array.
Path = tuple[str | None, ...]

# Soft limit on the field count. Beyond it, the least frequent paths are stored as JSON instead of separate fields.
FIELD_BUDGET = 1_000


class ScalarType(NamedTuple):
    """A scalar column type, defined by its reader function and the JSON kinds that are always compatible with it."""

    read: Callable[[Json], Column]
    fitting_kinds: Collection[str]


SCALARS = {
    "text": ScalarType(Json.text, ["text"]),
    "bigint": ScalarType(Json.integer, ["bigint"]),
    "double": ScalarType(Json.number, ["bigint", "double"]),
    "bool": ScalarType(Json.boolean, ["bool"]),
    "timestamp": ScalarType(lambda value: parse_instant(value.cast("string")), []),
}


class Field(NamedTuple):
    """A column or child table and its source JSON path.

    In addition to the scalar types, ``type`` can be ``json`` for JSON text, ``table`` for a child table,
    ``misfit`` for the JSON text of values incompatible with a scalar column's type, or ``overflow`` for
    a JSON object holding the members of the object at ``path`` that are not mapped to a field.
    """

    path: Path
    name: str
    type: str


def infer_layout(
    parsed_df: DataFrame,
    max_nesting: int,
    hints: Mapping[str, str] | None = None,
    earlier: Sequence[Sequence] = (),
    paths: Sequence[Row] | None = None,
) -> list[Field]:
    """Infer the fields needed to store all values in the parsed records.

    ``hints`` overrides the types of dotted paths such as ``commits[].author.name``. Layouts are JSON-serializable;
    a stored layout passed as ``earlier`` is only extended, so existing files stay readable.
    ``paths`` is the precomputed :func:`collect_paths_by_group` result for these records. When it is provided,
    the records are scanned only if the field budget is reached.
    """
    existing_fields = [
        Field(tuple(path), name, field_type) for path, name, field_type in earlier
    ]
    hinted_types = {
        _parse_path(dotted_path): field_type
        for dotted_path, field_type in (hints or {}).items()
    }
    if unknown_types := set(hinted_types.values()) - {*SCALARS, "json"}:
        raise ValueError(f"unknown column types {sorted(unknown_types)}")
    fixed_types = hinted_types | {
        f.path: f.type for f in existing_fields if f.type not in ("table", "misfit")
    }

    field_specs = [
        (path[:i], "table")
        for path in hinted_types
        for i, key in enumerate(path)
        if key is None
    ]
    field_specs += fixed_types.items()
    kinds_by_path, overflow_paths = _collect_path_kinds(
        parsed_df,
        max_nesting,
        {*hinted_types, *(field.path for field in existing_fields)},
        paths,
    )
    inferred_specs = [
        (path, field_type)
        for path in sorted(kinds_by_path, key=_naming_sort_key)
        for field_type in _required_field_types(
            path, kinds_by_path[path], max_nesting, fixed_types
        )
    ]
    inferred_specs += [
        (path, "overflow") for path in sorted(overflow_paths, key=_naming_sort_key)
    ]
    field_specs += [
        (path, field_type)
        for path, field_type in inferred_specs
        if "json" not in map(hinted_types.get, _prefixes(path))
    ]
    return _extend_layout(existing_fields, field_specs, reserved=parsed_df.columns)


def collect_paths_by_group(
    parsed_df: DataFrame, group_col: str, max_nesting: int
) -> dict[str, list[Row]]:
    """Collect the non-null paths for each value of ``group_col`` in a single scan, omitting groups with none.

    Each list is capped at the field budget. A full list tells :func:`infer_layout` to select that group's
    paths in Spark.
    """
    paths_df = _aggregate_non_null_paths(parsed_df, max_nesting, [group_col])
    paths_by_group = defaultdict(list)
    for row in top_k_per_group(paths_df, [group_col], ["path"], FIELD_BUDGET).collect():
        paths_by_group[row[group_col]].append(row)
    return dict(paths_by_group)


def layout_from_column_types(
    column_types_df: DataFrame, reserved: Collection[str]
) -> list[Field]:
    """Build a flat layout from the keys marked ``kept`` in a ``profile.profile_column_types`` report."""
    ranked_df = column_types_df.filter("kept").orderBy(
        desc("non_null_rows"), "column_name"
    )
    top_columns = ranked_df.select("column_name", "inferred_type").take(
        FIELD_BUDGET + 1
    )
    types_by_path = {
        (key,): dtype if dtype in SCALARS else "json"
        for key, dtype in top_columns[:FIELD_BUDGET]
    }
    field_specs = [
        (path, types_by_path[path])
        for path in sorted(types_by_path, key=_naming_sort_key)
    ]
    return _extend_layout(
        [],
        field_specs + [((), "overflow")] * (len(top_columns) > FIELD_BUDGET),
        reserved,
    )


def get_table_path(path: Path) -> Path:
    """Return the prefix of ``path`` that identifies its table's rows, or an empty path for the root table."""
    return path[: max((i + 1 for i, key in enumerate(path) if key is None), default=0)]


def _required_field_types(
    path: Path, kinds: set[str], max_nesting: int, fixed_types: Mapping[Path, str]
) -> Iterator[str]:
    """Yield the field types a path requires. Within the nesting limit, objects need none and arrays need a table."""
    if sum(key is not None for key in path) <= max_nesting:
        kinds = kinds - {"object"}
        if "array" in kinds and path[-1] is not None:
            kinds = kinds - {"array"}
            yield "table"
    if kinds:
        inferred_type = TYPE_BY_KINDS.get(tuple(sorted(kinds)))
        column_type = fixed_types.get(
            path, inferred_type if inferred_type in SCALARS else "json"
        )
        yield column_type
        if column_type in SCALARS and not kinds.issubset(
            SCALARS[column_type].fitting_kinds
        ):
            yield "misfit"


def _parse_path(dotted_path: str) -> Path:
    return tuple(
        None if key == "[]" else key
        for key in dotted_path.replace("[]", ".[]").split(".")
    )


def _naming_sort_key(path: Path) -> tuple[bool, str]:
    """Sort paths that are already snake_case first, so they keep their names in a collision."""
    return any(key != snake_case(key) for key in path if key is not None), repr(path)


def _prefixes(path: Path) -> set[Path]:
    return {path[: i + 1] for i in range(len(path))}


def _aggregate_non_null_paths(
    parsed_df: DataFrame, max_nesting: int, by: Sequence[str] = ()
) -> DataFrame:
    non_null_df = value_kinds(parsed_df, max_nesting, by).filter(col("kind") != "null")
    return non_null_df.groupBy(*by, "path").agg(
        collect_set("kind").alias("kinds"), F.sum("count").alias("uses")
    )


def _collect_path_kinds(
    parsed_df: DataFrame,
    max_nesting: int,
    known_paths: set[Path],
    path_rows: Sequence[Row] | None,
) -> tuple[dict[Path, set[str]], list[Path]]:
    """Return the non-null JSON kinds of each selected path, and the paths of objects with overflow members."""
    if path_rows is None:
        path_rows = _aggregate_non_null_paths(parsed_df, max_nesting).take(FIELD_BUDGET)
    required_paths, overflow_rows = {
        prefix for path in known_paths for prefix in _prefixes(path)
    }, []
    if (
        len(path_rows) == FIELD_BUDGET
        or len(required_paths | {tuple(row.path) for row in path_rows}) > FIELD_BUDGET
    ):
        paths_df = _aggregate_non_null_paths(parsed_df, max_nesting)
        with cached(
            paths_df.withColumn("parent", F.slice("path", 1, size("path") - 1))
        ) as paths_df:
            selected_paths = _select_paths_within_budget(paths_df, required_paths)
            # Only object members can overflow, so selecting an array also selects its elements.
            selected_paths |= {(*path, None) for path in selected_paths}
            path_rows = _join_on_paths(paths_df, selected_paths, "left_semi").collect()
            parents_df = _join_on_paths(paths_df, selected_paths, "left_anti").select(
                col("parent").alias("path")
            )
            overflow_rows = (
                _join_on_paths(parents_df, {(), *selected_paths}, "left_semi")
                .distinct()
                .collect()
            )
    return {tuple(row.path): set(row.kinds) for row in path_rows}, [
        tuple(row.path) for row in overflow_rows
    ]


def _select_paths_within_budget(
    paths: DataFrame, required_paths: set[Path]
) -> set[Path]:
    """Return the required paths plus the most frequent others that fit the budget, each with its ancestors."""
    remaining_budget = FIELD_BUDGET - len(required_paths)
    selected_paths = set(required_paths)
    if remaining_budget > 0:
        candidates_df = _drop_oversized_objects(
            _join_on_paths(paths, {(), *required_paths}, "left_anti"), remaining_budget
        )
        for row in candidates_df.orderBy(desc("uses"), size("path"), "path").take(
            remaining_budget
        ):
            missing_paths = _prefixes(tuple(row.path)) - selected_paths
            if len(selected_paths) + len(missing_paths) <= FIELD_BUDGET:
                selected_paths |= missing_paths
    return selected_paths


def _drop_oversized_objects(paths: DataFrame, remaining_budget: int) -> DataFrame:
    """Drop a nested object's equally frequent members, with their descendants, if they exceed the remaining budget.

    This makes an object keyed by IDs overflow as a whole, which preserves the budget for later batches.
    """
    oversized_groups_df = (
        paths.filter(size("parent") > 0)
        .groupBy("parent", "uses")
        .count()
        .filter(col("count") > remaining_budget)
    )
    members_df = paths.join(
        oversized_groups_df, ["parent", "uses"], "left_semi"
    ).select(col("path").alias("prefix"))
    prefixes = transform("path", lambda _, i: F.slice("path", 1, i + 1))
    excluded_df = paths.select("path", explode(prefixes).alias("prefix")).join(
        members_df, "prefix", "left_semi"
    )
    return paths.join(excluded_df, "path", "left_anti")


def _join_on_paths(rows: DataFrame, paths: Collection[Path], how: str) -> DataFrame:
    path_array = pyarrow.array(
        [list(path) for path in paths], pyarrow.list_(pyarrow.string())
    )
    return rows.join(create_local_df(rows.sparkSession, path=path_array), "path", how)


def _extend_layout(
    layout: Sequence[Field],
    field_specs: Sequence[tuple[Path, str]],
    reserved: Collection[str],
) -> list[Field]:
    """Return the layout extended with any missing ``field_specs``, each named uniquely within its table."""
    fields = {(field.path, field.type): field for field in layout}
    used_names = {((), False, name.lower()) for name in reserved}
    used_names |= {(get_table_path(f.path), f.type == "table", f.name) for f in layout}
    for path, field_type in field_specs:
        if (path, field_type) in fields:
            continue
        scope = get_table_path(path), field_type == "table"
        name_parts = [snake_case(key) for key in path[len(scope[0]) :]] or [
            "overflow" if field_type == "overflow" else "value"
        ]
        base_name = PATH_SEPARATOR.join(
            [*name_parts, "misfit"] if field_type == "misfit" else name_parts
        )
        candidate_names = (
            base_name if suffix == 1 else f"{base_name}_{suffix}" for suffix in count(1)
        )
        name = next(
            name for name in candidate_names if (*scope, name) not in used_names
        )
        used_names.add((*scope, name))
        fields[path, field_type] = Field(path, name, field_type)
    return list(fields.values())
