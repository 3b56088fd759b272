"""A typed table for each repository event type, with a child table for each array in its payloads."""

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    element_at,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    parse_json,
    replace,
    size,
    struct,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import StructType

from uptally.community.events import event_tables, first_sightings, within_ids
from uptally.folders import Folder
from uptally.functions.json import PARSED_COLUMN, Json, document, parse_documents
from uptally.operators.joins import union_by_name, exclude_existing_keys
from uptally.operators.layout import (
    SCALARS,
    Field,
    Path,
    infer_layout,
    collect_paths_by_group,
    get_table_path,
)
from uptally.operators.normalize import normalize
from uptally.operators.profile import TYPE_BY_KINDS, explode_nested_values
from uptally.operators.schemas import PATH_SEPARATOR
from uptally.session import cached, create_empty_df, materialize, run_together
from uptally.sinks.routed import ROUTE_COLUMN
from uptally.sinks.table import Table

_CELL_SCHEMA = "table_name STRING, column_name STRING, kind STRING, value STRING"


class TypedEventStore:
    """Stores raw events by type, their typed tables, and the ``malformed`` payloads.

    A batch is first committed to ``raw``. Each typed table then checkpoints the ``raw`` version it has
    processed. ``malformed`` is written last and marks the batch as complete.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.raw = event_tables(spark, f"{root}/raw_events")
        self.malformed = Table(spark, f"{root}/malformed_payloads")
        self._typed = Folder(spark, f"{root}/typed")

    def routes(self) -> list[str]:
        """Return the folder names of the event types that have a table."""
        return sorted(
            name for name, _ in self._typed.entries() if self.table(name).exists
        )

    def table(self, route: str, name: str | None = None) -> Table:
        """Return an event type's table, or a child table given a name such as ``PushEvent__commits``."""
        return Table(self.spark, f"{self._typed.path}/{route}/{name or route}")


def load_typed_events(
    polls_df: DataFrame, store: TypedEventStore, max_nesting: int = 2
) -> None:
    """Route new events by type and flatten their payloads using a layout inferred for each type.

    Polls must be loaded in order. The schema evolves, adding columns and child tables as new payload
    fields appear. An event whose payload is not a JSON object still gets a row.
    """
    _flatten_pending(store, max_nesting)
    deduplicated_df = first_sightings(polls_df)
    if store.raw.exists:
        with cached(deduplicated_df):
            store.raw.append(
                exclude_existing_keys(
                    deduplicated_df,
                    store.raw.read().filter(within_ids(deduplicated_df)),
                    ["id"],
                )
            )
    else:
        store.raw.append(deduplicated_df)
    _flatten_pending(store, max_nesting)


def payload_columns(store: TypedEventStore) -> DataFrame:
    """Report the type and counts of each populated payload column, named by its original JSON keys.

    The reported type covers both a column's values and those that did not match its stored type. Values
    in overflow columns count towards the columns and child tables they would otherwise have populated.
    """
    empty_df = create_empty_df(store.spark, StructType.fromDDL(_CELL_SCHEMA))
    cells_df = union_by_name(
        [
            empty_df,
            *(df for route in store.routes() for df in _iter_cell_dfs(store, route)),
        ]
    )
    kinds = array_join(array_sort(collect_set("kind")), ",")
    scalar_types = [
        when(kinds == ",".join(key), name)
        for key, name in TYPE_BY_KINDS.items()
        if name in SCALARS
    ]
    data_type = coalesce(*scalar_types, lit("complex"))
    value = col("value")
    distinct_numbers = count_distinct(
        when(col("kind").isin("bigint", "double"), value.try_cast("double"))
    )
    report_df = (
        cells_df.groupBy(cells_df.columns)
        .count()
        .groupBy("table_name", "column_name")
        .agg(
            data_type.alias("data_type"),
            F.sum(when(value.isNotNull(), col("count"))).alias("value_count"),
            when(data_type == "double", distinct_numbers)
            .when(data_type != "complex", count(value))
            .alias("distinct_count"),
        )
    )
    report_df = materialize(report_df, "columns")
    is_row_count = isnull("column_name")
    row_counts_df = report_df.filter(is_row_count).select(
        "table_name", col("value_count").alias("row_count")
    )
    populated_df = report_df.filter(~is_row_count & (col("value_count") > 0)).join(
        row_counts_df, "table_name"
    )
    return populated_df.select(
        "table_name",
        "column_name",
        "data_type",
        "row_count",
        "value_count",
        "distinct_count",
    )


def _flatten_pending(store: TypedEventStore, max_nesting: int) -> None:
    processed_version = store.malformed.state.get("raw_version", 0)
    raw_version = store.raw.version
    if processed_version == raw_version:
        return
    batch_df = store.raw.read_since(processed_version)
    with cached(
        parse_documents(batch_df.withColumn("_row_id", col("id")), "payload")
    ) as parsed:
        # This also warms the cache. Concurrent jobs starting on a cold cache would each parse the payloads.
        event_types = parsed.select(ROUTE_COLUMN, "table_name").distinct().collect()
        paths_by_route = collect_paths_by_group(parsed, ROUTE_COLUMN, max_nesting)
        load_tasks = [
            partial(
                _flatten_type,
                parsed,
                store,
                route,
                event_type,
                paths_by_route.get(route, ()),
                max_nesting,
            )
            for route, event_type in event_types
        ]
        run_together(store.spark, *load_tasks)
        malformed_df = parsed.filter(isnotnull("payload") & ~document().is_object())
        store.malformed.append(
            malformed_df.drop(PARSED_COLUMN, "_row_id", ROUTE_COLUMN),
            {"raw_version": raw_version},
        )


def _flatten_type(
    parsed: DataFrame,
    store: TypedEventStore,
    route: str,
    event_type: str,
    paths: Sequence[Row],
    max_nesting: int,
) -> None:
    """Flatten one event type into its tables. The parent table stores the layout, so it is written last."""
    checkpoint = {"raw_version": store.raw.version}
    parent_table = store.table(route)
    if parent_table.state.get("raw_version") == checkpoint["raw_version"]:
        return
    events_df = parsed.filter(col(ROUTE_COLUMN) == route).drop(
        ROUTE_COLUMN, "table_name"
    )
    layout = infer_layout(
        events_df,
        max_nesting,
        earlier=parent_table.state.get("layout", ()),
        paths=paths,
    )
    dfs_by_table = normalize(events_df, "payload", layout, route, max_nesting)
    parent_df = dfs_by_table.pop(route)
    for name, child_df in dfs_by_table.items():
        if (child_table := store.table(route, name)).state != checkpoint:
            child_table.append(child_df, checkpoint)
    parent_table.append(
        parent_df,
        checkpoint
        | {"layout": layout, "event_type": event_type, "max_nesting": max_nesting},
    )


def _iter_cell_dfs(store: TypedEventStore, route: str) -> Iterator[DataFrame]:
    """Yield DataFrames of payload cells and row markers for an event type's tables and overflow columns."""
    state = store.table(route).state
    layout = [Field(tuple(path), name, kind) for path, name, kind in state["layout"]]
    stored_names = {(): route}
    array_fields = [field for field in layout if field.type == "table"]
    for path, name, _ in sorted(array_fields, key=lambda field: len(field.path)):
        stored_names[*path, None] = PATH_SEPARATOR.join(
            [stored_names[get_table_path(path)], name]
        )
    for table_path, stored_name in stored_names.items():
        value_fields = [
            f
            for f in layout
            if get_table_path(f.path) == table_path
            and f.type not in ("table", "overflow")
        ]
        fields_by_path = {
            field.path: [f for f in value_fields if f.path == field.path]
            for field in value_fields
        }
        table_df = store.table(route, stored_name).read()
        name = lit(
            PATH_SEPARATOR.join([state["event_type"], *_object_keys(table_path)])
        ).alias("table_name")
        cells = [
            _build_cell(path, fields, state["max_nesting"])
            for path, fields in fields_by_path.items()
        ]
        yield table_df.select(name, inline(array(_row_marker(), *cells)))
        if overflow_fields := [
            f
            for f in layout
            if get_table_path(f.path) == table_path and f.type == "overflow"
        ]:
            yield _flatten_overflow(
                table_df, overflow_fields, state["event_type"], state["max_nesting"]
            )


def _flatten_overflow(
    table_df: DataFrame, fields: list[Field], event_type: str, max_nesting: int
) -> DataFrame:
    """Flatten a table's overflow columns into cells, with a row marker for each child row they contain."""
    overflow_structs = [
        struct(
            array(*map(lit, field.path)).cast("array<string>").alias("path"),
            col(field.name).alias("text"),
        )
        for field in fields
    ]
    entries_df = table_df.select(inline(array(*overflow_structs))).select(
        "path", explode(Json(parse_json("text")).fields())
    )
    entries_df = entries_df.withColumn("path", array_append("path", col("key")))
    values_df = explode_nested_values(
        entries_df, max_nesting, text=lambda value: value.cast("string")
    )

    path, kind = col("path"), col("kind")
    prefix_len = array_max(
        transform(path, lambda key, i: when(key.isNull(), i + 1).otherwise(0))
    )
    is_element = element_at(path, -1).isNull()
    table_name = concat_ws(
        PATH_SEPARATOR, lit(event_type), F.slice(path, 1, prefix_len)
    ).alias("table_name")
    column_name = when(is_element, "value").otherwise(
        array_join(F.slice(path, prefix_len + 1, size(path)), PATH_SEPARATOR)
    )
    is_flattened = (size(array_compact(path)) <= max_nesting) & (
        (kind == "object") | ((kind == "array") & ~is_element)
    )
    cell = struct(column_name.alias("column_name"), kind, col("text").alias("value"))
    cells = array(
        when(is_element, _row_marker()), when(~is_flattened & (kind != "null"), cell)
    )
    return values_df.select(table_name, inline(array_compact(cells)))


def _row_marker() -> Column:
    """Build a sentinel cell with a null column name. Emitting one per row lets one pass count rows and values."""
    null_name = lit(None).cast("string")
    return struct(
        null_name.alias("column_name"),
        lit("text").alias("kind"),
        lit("").alias("value"),
    )


def _build_cell(path: Path, fields: list[Field], max_nesting: int) -> Column:
    """Coalesce a path's columns into one cell. Flattened objects and arrays do not count as values."""
    flattened_kinds = (
        ["object", "array"][: 1 + (path[-1] is not None)]
        if len(_object_keys(path)) <= max_nesting
        else []
    )
    kinds, values = [], []
    for field in fields:
        column = col(field.name)
        kind = when(column.isNotNull(), field.type)
        if field.type not in SCALARS:
            # A number rejected by an integer column was floating-point, even if its text omits the ".0".
            kind = replace(
                Json(try_parse_json(column)).kind(), lit("bigint"), lit("double")
            )
        kinds.append(when(~kind.isin(flattened_kinds), kind))
        values.append(when(kinds[-1].isNotNull(), column.cast("string")))
    name = lit(PATH_SEPARATOR.join(path[len(get_table_path(path)) :] or ["value"]))
    return struct(
        name.alias("column_name"),
        coalesce(*kinds).alias("kind"),
        coalesce(*values).alias("value"),
    )


def _object_keys(path: Path) -> list[str]:
    return [key for key in path if key is not None]
