"""Build requests for next pages, child resources and incremental loads."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from string import Formatter
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, greatest, isnotnull, lit, when

from uptally.errors import raise_if_not_empty
from uptally.functions.calendar import EPOCH, format_instant
from uptally.functions.json import document, parse_documents
from uptally.functions.urls import join_url
from uptally.operators.joins import null_safe_join
from uptally.rest.paging import Paginator
from uptally.rest.records import RECORD_COLUMN, record


@dataclass(frozen=True)
class CursorParams:
    """Maps a cursor column to request parameters. ``convert`` formats a value for the API."""

    column: str
    start_param: str = "since"
    initial: Any = EPOCH
    end_param: str = "until"
    end: Any = None
    convert: Callable[[Column], Column] = format_instant
    direction: Literal["rising", "falling"] = "rising"

    def bind(self, watermark: Column) -> dict[str, Column]:
        """Return the request parameters for ``watermark``, which is null before the first load."""
        params = {
            self.start_param: self.convert(coalesce(watermark, lit(self.initial)))
        }
        if self.end is not None:
            params[self.end_param] = self.convert(lit(self.end))
        return params


def extract_placeholders(template: str) -> list[str]:
    """Return the names of the ``{name}`` placeholders in a template."""
    return [name for _, name, _, _ in Formatter().parse(template) if name]


def fill_template(template: str, get_value: Callable[[str], Column] = col) -> Column:
    """Substitute each ``{name}`` placeholder in a template. The result is null if any value is null."""
    parts = [lit("")]
    for text, name, _, _ in Formatter().parse(template):
        parts += [lit(text), get_value(name).cast("string")] if name else [lit(text)]
    return concat(*parts)


def get_parent_column_name(parent: str, field: str) -> str:
    """Return the column name for a field that a child record inherits from its parent."""
    return f"_{parent}_{field}"


def build_next_requests(
    responses: DataFrame, paginators: Mapping[str, Paginator], data_paths: Sequence[str]
) -> DataFrame:
    """Return the ``next_token`` of each non-empty page that has one, and whether it was already ``fetched``.

    ``paginators`` maps each value of the ``paginator`` column to its :class:`Paginator`.
    """
    body = document()
    has_records = greatest(lit(0), *[body.at(path).length() for path in data_paths]) > 0
    tokens = [
        when(col("paginator") == name, paginator.next_token(body))
        for name, paginator in paginators.items()
    ]
    next_requests = (
        parse_documents(responses.filter(col("status") == 200), "body")
        .filter(has_records)
        .select("response_id", "endpoint", coalesce(*tokens).alias("next_token"))
        .filter(isnotnull("next_token"))
    )
    join_keys = ["endpoint", "next_token"]
    fetched_pages = responses.select("endpoint", "page_token", lit(True)).toDF(
        *join_keys, "fetched"
    )
    return null_safe_join(
        next_requests, fetched_pages.distinct(), join_keys, "left"
    ).select("response_id", *join_keys, isnotnull("fetched").alias("fetched"))


def build_child_requests(
    records: DataFrame,
    base_url: str,
    path: str,
    parent: str,
    inherited_fields: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Build a ``url`` for each record from ``select_records``, adding ``inherited_fields`` as strings.

    Fields in ``path`` must have a value; inherited fields must exist but may be null. Invalid rows get
    null outputs and report the first missing field in ``problem``. With ``strict``, they raise an error.
    """
    checks = [
        (name, record().at(name).is_filled()) for name in extract_placeholders(path)
    ]
    checks += [(name, record().at(name).exists()) for name in inherited_fields]
    problems = [when(~is_valid, f"missing_{name}") for name, is_valid in checks]
    problem = coalesce(*problems, lit(None).cast("string"))

    def get_field_as_string(name: str) -> Column:
        return record().at(name).cast("string")

    values = {"url": join_url(lit(base_url), fill_template(path, get_field_as_string))}
    values |= {
        get_parent_column_name(parent, name): get_field_as_string(name)
        for name in inherited_fields
    }
    valid_values = {
        name: when(problem.isNull(), value) for name, value in values.items()
    }
    requests = records.withColumns({**valid_values, "problem": problem}).drop(
        RECORD_COLUMN
    )
    if strict:
        raise_if_not_empty(
            requests.filter(isnotnull("problem")), f"{parent} records that lack a field"
        )
    return requests
