"""Load a configured REST source: fetch pages, extract and flatten records, and write them to tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    concat_ws,
    desc,
    isnull,
    lit,
    md5,
    struct,
    to_json,
    when,
)

from uptally.errors import DataValidationError, raise_if_not_empty
from uptally.functions.json import parse_documents
from uptally.functions.urls import join_url, with_params
from uptally.operators.chains import follow_chains
from uptally.operators.joins import null_safe_join, union_by_name, exclude_existing_keys
from uptally.operators.layout import Field, infer_layout
from uptally.operators.normalize import has_any_value, normalize
from uptally.operators.ranking import earliest_per_key
from uptally.operators.steps import apply_steps
from uptally.rest.config import Resource, RestSource, WriteMode
from uptally.rest.crawl import (
    REQUEST,
    UNANSWERED_OUTCOMES,
    Fetcher,
    crawl,
    drop_failed_pages,
)
from uptally.rest.records import RECORD_COLUMN, select_records
from uptally.rest.requests import (
    fill_template,
    get_parent_column_name,
    extract_placeholders,
)
from uptally.rest.rules import apply_rules
from uptally.session import materialize, run_together
from uptally.sinks.keyed import KeyedTable
from uptally.sinks.routed import RoutedTables
from uptally.sinks.table import State, Table

# Columns that identify a record's source, mapped to their output names.
LINEAGE_COLUMNS = {
    "endpoint": "_endpoint",
    "page_token": "_page_token",
    "position": "_position",
}


@dataclass(frozen=True)
class RestLoad:
    """A single load of a REST source into the tables under ``root``.

    Each table commit records the ``load_id``, so rerunning an interrupted load fetches only
    missing or failed pages and writes only the tables it has not yet committed.
    """

    spark: SparkSession
    source: RestSource
    fetcher: Fetcher
    root: str
    load_id: str

    def run(
        self, endpoints: Mapping[str, DataFrame] | None = None, strict: bool = False
    ) -> None:
        """Load all resources. ``endpoints`` can override a resource's URL with a DataFrame of URLs.

        With ``strict``, raise if a resource has :meth:`problems`, before writing its records. Without
        schema hints, a resource's table is created only once there is a record to infer its schema from.
        """
        for resource in self.source.parents_first():
            has_input = (
                not resource.parent or self._working(resource.parent, "records").exists
            )
            if has_input and not self._has_reached(self.table(resource)):
                self._load(resource, (endpoints or {}).get(resource.name), strict)

    def table(self, resource: Resource, child_name: str | None = None) -> Table:
        """Return the resource's table, or the child table whose full name is ``child_name``."""
        path = f"{self.root}/tables/{child_name or resource.name}"
        if resource.is_merged:
            return KeyedTable(
                self.spark,
                path,
                _get_root_key_columns(resource) if child_name else resource.key,
            )
        if resource.table_name is not None and not child_name:
            return RoutedTables(self.spark, path, resource.table_name)
        return Table(self.spark, path)

    def problems(self, resource: Resource) -> DataFrame:
        """Return this load's failed requests, parents missing a path field, and records missing a key or cursor."""
        return self._working(resource.name, "problems").read()

    def _load(
        self, resource: Resource, endpoints: DataFrame | None, strict: bool
    ) -> None:
        target = self.table(resource)
        pages_table = self._working(resource.name, "pages")
        requests = self._requests(resource, endpoints)
        if resource.cursor:
            requests = materialize(
                _add_request_watermarks(resource, requests, target), "requests"
            )
        if pages_table.exists:
            drop_failed_pages(pages_table)
        crawl(requests, resource.listing, self.fetcher, pages_table)

        pages = (
            _filter_complete_listings(pages_table.read())
            if resource.cursor
            else pages_table.read()
        )
        records, layout = _apply_schema_drift_policy(
            resource, self._records(resource, pages, requests), target
        )
        self._note_problems(
            resource, self._request_problems(resource, pages_table.read()), strict
        )
        if not layout:
            return

        children = normalize(records, "_text", layout, resource.name)
        root_df = apply_steps(children.pop(resource.name), resource.steps)
        staging_table = self._working(resource.name, "records")
        staging_table.replace(
            _filter_by_watermarks(resource, root_df, target)
            if resource.cursor
            else root_df
        )
        if resource.key:
            invalid_df = _locate_rows_with_nulls(
                staging_table.read(), _get_required_columns(resource)
            )
            self._note_problems(resource, [self.problems(resource), invalid_df], strict)
        self._write(resource, staging_table.read(), children, {"layout": layout})

    def _requests(self, resource: Resource, endpoints: DataFrame | None) -> DataFrame:
        """Return each ``endpoint`` to fetch, with the parent columns its records inherit."""
        params = {name: lit(value) for name, value in resource.params.items()}
        if endpoints is not None:
            return endpoints.select(
                with_params(col("endpoint"), params).alias("endpoint")
            ).distinct()

        url = join_url(lit(self.source.base_url), fill_template(resource.path))
        endpoint = with_params(url, params).alias("endpoint")
        if not resource.parent:
            return self.spark.range(1).select(endpoint)
        inherited = [
            col(name).alias(get_parent_column_name(resource.parent, name))
            for name in resource.carried
        ]
        parents = (
            self._working(resource.parent, "records").read().filter(url.isNotNull())
        )
        return parents.select(endpoint, col("_row_id").alias("_parent_id"), *inherited)

    def _records(
        self, resource: Resource, pages: DataFrame, requests: DataFrame
    ) -> DataFrame:
        """Parse records from successful pages, emitting each once per parent that requested its endpoint."""
        listing = resource.listing
        valid_pages = apply_rules(pages.filter(col("state") == "good"), listing.rules)
        records = select_records(
            valid_pages, *listing.data_paths, single_record=listing.single_record
        ).select(
            *LINEAGE_COLUMNS,
            col("fetched_at").alias("_fetched_at"),
            *([col("step").alias("_page_no")] if resource.cursor else []),
            to_json(RECORD_COLUMN).alias("_text"),
        )
        row_key = struct(lit(self.load_id), "page_token", "position", *requests.columns)
        joined_df = null_safe_join(records, requests, ["endpoint"]).withColumn(
            "_row_id", md5(to_json(row_key))
        )
        return parse_documents(joined_df.withColumnsRenamed(LINEAGE_COLUMNS), "_text")

    def _request_problems(
        self, resource: Resource, pages: DataFrame
    ) -> list[DataFrame]:
        failed_pages = pages.filter(col("state").isin(*UNANSWERED_OUTCOMES))
        problems = [
            failed_pages.select(*REQUEST, "status", col("state").alias("problem"))
        ]
        if resource.parent:
            parents = self._working(resource.parent, "records").read()
            problems.append(
                _locate_rows_with_nulls(parents, extract_placeholders(resource.path))
            )
        return problems

    def _note_problems(
        self, resource: Resource, problems: Sequence[DataFrame], strict: bool
    ) -> None:
        self._working(resource.name, "problems").replace(union_by_name(problems))
        if strict:
            raise_if_not_empty(
                self.problems(resource), f"problems with {resource.name}"
            )

    def _write(
        self,
        resource: Resource,
        df: DataFrame,
        children: Mapping[str, DataFrame],
        state: State,
    ) -> None:
        """Write the child tables, then the root table, whose commit marks the resource as fully loaded."""
        if resource.key:
            df = df.dropna(subset=_get_required_columns(resource))
        if resource.write == "merge":
            df = earliest_per_key(df, resource.key, _get_dedup_ordering(resource))
        root_keys = df.select("_row_id", *resource.key).toDF(
            "_root_id", *_get_root_key_columns(resource)
        )
        writes = [
            partial(self._write_child, resource, *child, root_keys)
            for child in children.items()
        ]
        run_together(self.spark, *writes)
        _write_table(
            self.table(resource), resource.write, df, {**state, "load_id": self.load_id}
        )

    def _write_child(
        self, resource: Resource, name: str, df: DataFrame, root_keys: DataFrame
    ) -> None:
        table = self.table(resource, name)
        state = {"load_id": self.load_id}
        if self._has_reached(table):
            return
        if resource.is_merged:
            table.replace_groups(df.join(root_keys, "_root_id"), root_keys, state)
        else:
            _write_table(table, resource.write, df.join(root_keys, "_root_id"), state)

    def _has_reached(self, table: Table) -> bool:
        return table.state.get("load_id") == self.load_id

    def _working(self, resource_name: str, table_name: str) -> Table:
        return Table(
            self.spark, f"{self.root}/loads/{self.load_id}/{resource_name}/{table_name}"
        )


def _get_root_key_columns(resource: Resource) -> list[str]:
    return [f"_root_key_{column}" for column in resource.key]


def _apply_schema_drift_policy(
    resource: Resource, records: DataFrame, target: Table
) -> tuple[DataFrame, list[Field]]:
    """Apply the resource's schema drift policy and return the records to load and their layout."""
    stored_layout = target.state.get("layout", ())
    layout = infer_layout(records, resource.max_nesting, resource.hints, stored_layout)
    existing_fields = layout[: len(stored_layout)]
    new_fields = layout[len(stored_layout) :]
    if resource.on_drift == "evolve" or not existing_fields or not new_fields:
        return records, layout
    if resource.on_drift == "freeze":
        raise DataValidationError(
            f"{resource.name} is frozen but would gain {[field.name for field in new_fields]}"
        )
    if resource.on_drift == "discard_row":
        records = records.filter(~has_any_value(new_fields, layout))
    return records, existing_fields


def _get_required_columns(resource: Resource) -> list[str]:
    return list(
        dict.fromkeys(
            [*resource.key, *([resource.cursor.column] if resource.cursor else [])]
        )
    )


def _get_dedup_ordering(resource: Resource) -> list[Column]:
    """Return the deduplication sort order: most advanced cursor value first, then most recently read."""
    tie_breakers = [
        desc("_page_no" if resource.cursor else "_fetched_at"),
        desc("_position"),
        desc("_row_id"),
    ]
    if not resource.cursor:
        return tie_breakers
    return [
        (desc if resource.cursor.direction == "rising" else asc)(
            resource.cursor.column
        ),
        *tie_breakers,
    ]


def _add_request_watermarks(
    resource: Resource, requests: DataFrame, target: Table
) -> DataFrame:
    """Add cursor parameters so each request starts from its listing's watermark (``_mark``)."""
    cursor = resource.cursor
    watermark = lit(resource.cursor.initial)
    requests = requests.withColumn("_listing", col("endpoint"))
    if target.exists:
        watermark_agg = (F.max if cursor.direction == "rising" else F.min)(
            cursor.column
        ).alias("_mark")
        requests = requests.join(
            target.read().groupBy("_listing").agg(watermark_agg), "_listing", "left"
        )
        watermark = coalesce("_mark", watermark)
    params = cursor.bind(watermark)
    columns = {
        "endpoint": with_params(col("_listing"), params),
        "_since": params[cursor.start_param].cast("string"),
    }
    return requests.withColumns(
        columns
        | ({"_mark": watermark} if target.exists or cursor.initial is not None else {})
    )


def _filter_complete_listings(pages: DataFrame) -> DataFrame:
    """Return the pages of listings with no failed requests, with the page number in ``step``."""
    links = pages.select(*REQUEST, "next_token")
    ordered_pages = follow_chains(
        links, ["endpoint"], "page_token", "next_token", isnull("page_token")
    )
    complete_df = ordered_pages.join(
        pages.filter(col("state").isin(*UNANSWERED_OUTCOMES)), "endpoint", "left_anti"
    )
    return null_safe_join(pages, complete_df.select(*REQUEST, "step"), REQUEST)


def _filter_by_watermarks(
    resource: Resource, df: DataFrame, target: Table
) -> DataFrame:
    """Keep only new records within the cursor range, since the API may ignore the cursor parameters."""
    cursor = resource.cursor
    value = col(resource.cursor.column)
    watermark = col("_mark") if "_mark" in df.columns else lit(None)
    end = lit(cursor.end)
    out_of_range = {
        "rising": (value < watermark) | (value >= end),
        "falling": (value > watermark) | (value <= end),
    }
    df = df.filter(~out_of_range[cursor.direction].eqNullSafe(True)).drop("_mark")
    # No stored row is past its listing's watermark, so only records at the watermark can be duplicates.
    return (
        exclude_existing_keys(
            df, target.read(), list({"_listing", *_get_required_columns(resource)})
        )
        if target.exists
        else df
    )


def _locate_rows_with_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the lineage and a ``problem`` label for each row with a null in any of ``columns``."""
    problem = concat_ws(
        ",", *[when(isnull(name), f"missing_{name}") for name in columns]
    )
    lineage = [
        col(stored_name).alias(name) for name, stored_name in LINEAGE_COLUMNS.items()
    ]
    return df.filter(problem != "").select(*lineage, problem.alias("problem"))


def _write_table(table: Table, mode: WriteMode, df: DataFrame, state: State) -> None:
    match mode:
        case "append":
            table.append(df, state)
        case "replace":
            table.replace(df, state=state)
        case "merge":
            table.upsert(df, state=state)
        case "replace_groups":
            table.replace_groups(df, state=state)
