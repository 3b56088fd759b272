"""Declarative configuration for REST API sources."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from graphlib import TopologicalSorter
from typing import Literal, get_args

from pyspark.sql import Column

from uptally.operators.steps import Step
from uptally.operators.validate import DriftMode
from uptally.rest.crawl import EndpointConfig
from uptally.rest.requests import CursorParams, extract_placeholders

WriteMode = Literal["append", "replace", "merge", "replace_groups"]


@dataclass(frozen=True, eq=False)
class Resource:
    """Endpoint, transformation and write settings for one record type.

    Attributes:
        path: Path relative to the base URL. Each ``{column}`` placeholder is filled from a row of ``parent``.
        carried: Parent columns added to each record as ``_<parent>_<column>``.
        hints: Column types by JSON path; all other types are inferred. A hinted column is created
            even if no record has a value for it.
        max_nesting: Maximum depth to which objects are flattened into columns and arrays into child tables.
        on_drift: How to handle schema drift (a new column or child table) after the first load:
            ``evolve`` the schema, fail the load (``freeze``), or discard the affected rows or values.
        write: ``merge`` upserts the last record per ``key``; ``replace_groups`` replaces all stored
            rows matching a non-unique ``key``. Both also replace the child rows.
        cursor: Loads each endpoint incrementally from its stored high-water mark (inclusive), dropping
            records at that value whose ``key`` is already stored. Records include their endpoint,
            ``_listing``, and the cursor value sent, ``_since``. An endpoint with a failed page loads
            nothing, so that its cursor cannot advance past records that were never fetched.
        table_name: Routes the records to one table per value of this expression.
    """

    name: str
    path: str
    params: Mapping[str, str] = field(default_factory=dict)
    listing: EndpointConfig = field(default_factory=EndpointConfig)
    parent: str | None = None
    carried: Sequence[str] = ()
    hints: Mapping[str, str] = field(default_factory=dict)
    max_nesting: int = 2
    on_drift: Literal["evolve"] | DriftMode = "evolve"
    steps: Sequence[Step] = ()
    write: WriteMode = "append"
    key: Sequence[str] = ()
    cursor: CursorParams | None = None
    table_name: Column | None = None

    def __post_init__(self):
        if self.write not in get_args(WriteMode):
            raise ValueError(f"{self.name} has the unknown write mode {self.write!r}")
        if self.on_drift not in ("evolve", *get_args(DriftMode)):
            raise ValueError(
                f"{self.name} has the unknown drift mode {self.on_drift!r}"
            )
        if (self.is_merged or self.cursor) and not self.key:
            raise ValueError(f"{self.name} needs a key")
        if self.is_merged and self.table_name is not None:
            raise ValueError(f"{self.name} cannot be both merged and routed")
        if (extract_placeholders(self.path) or self.carried) and not self.parent:
            raise ValueError(f"{self.name} refers to a parent but has none")

    @property
    def is_merged(self) -> bool:
        return self.write in ("merge", "replace_groups")


@dataclass(frozen=True)
class RestSource:
    """A REST API's base URL and the resources to load from it."""

    base_url: str
    resources: Sequence[Resource]

    def parents_first(self) -> list[Resource]:
        by_name = {resource.name: resource for resource in self.resources}
        dependencies = {
            name: {resource.parent} - {None} for name, resource in by_name.items()
        }
        if unknown := set().union(*dependencies.values()) - set(by_name):
            raise ValueError(f"unknown parent resources {sorted(unknown)}")
        return [
            by_name[name] for name in TopologicalSorter(dependencies).static_order()
        ]
