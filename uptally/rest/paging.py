"""Pagination strategies that extract the next page token from a response and build the next request.

A page is identified by its ``endpoint`` and a ``page_token``, which is null for the first page. Any
object that implements the two methods of :class:`Paginator` can be used as a custom paginator.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from uptally.functions.json import Json
from uptally.functions.urls import header_link, with_params


class Paginator:
    """Single-page paginator and base class. By default, a token is treated as the next page's URL."""

    def next_token(self, body: Json) -> Column:
        """Return the next page token, or null, for a response with ``page_token`` and ``link_header``."""
        return lit(None).cast("string")

    def request(self) -> dict[str, Column]:
        """Build the ``url`` (and ``payload`` for a POST) from ``endpoint`` and ``page_token``."""
        return {"url": coalesce("page_token", "endpoint")}


@dataclass(frozen=True)
class JsonLinkPaginator(Paginator):
    """Reads the next page's URL from the response body."""

    path: str = "next"

    def next_token(self, body: Json) -> Column:
        return body.at(self.path).token()


@dataclass(frozen=True)
class HeaderLinkPaginator(Paginator):
    """Reads the next page's URL from the ``Link`` header."""

    relation: str = "next"

    def next_token(self, body: Json) -> Column:
        return header_link(col("link_header"), self.relation)


@dataclass(frozen=True)
class CursorPaginator(Paginator):
    """Reads a cursor from the response body and sends it as a query parameter."""

    path: str = "cursors.next"
    param: str = "cursor"

    def next_token(self, body: Json) -> Column:
        return body.at(self.path).token()

    def request(self) -> dict[str, Column]:
        return _build_page_request(self.param)


@dataclass(frozen=True)
class PageNumberPaginator(Paginator):
    """Paginates by page number from ``first``, bounded by the reported page count and ``maximum`` (exclusive)."""

    total_path: str | None = "nbPages"
    param: str = "page"
    first: int = 0
    maximum: int | None = None

    def next_token(self, body: Json) -> Column:
        return _get_next_numeric_token(
            body, self.first, 1, self.total_path, self.maximum
        )

    def request(self) -> dict[str, Column]:
        return _build_page_request(self.param)


@dataclass(frozen=True)
class OffsetPaginator(Paginator):
    """Paginates by record offset while it is below both the reported total and ``maximum``."""

    page_size: int = 20
    total_path: str | None = "total"
    param: str = "offset"
    size_param: str = "limit"
    maximum: int | None = None

    def next_token(self, body: Json) -> Column:
        return _get_next_numeric_token(
            body, 0, self.page_size, self.total_path, self.maximum
        )

    def request(self) -> dict[str, Column]:
        return _build_page_request(self.param, {self.size_param: lit(self.page_size)})


class FallbackPaginator(Paginator):
    """Uses the first paginator that returns a token. The last one builds requests for non-URL tokens."""

    def __init__(self, *paginators: Paginator):
        self.styles = paginators

    def next_token(self, body: Json) -> Column:
        return coalesce(*[paginator.next_token(body) for paginator in self.styles])

    def request(self) -> dict[str, Column]:
        link = when(col("page_token").rlike("^https?://"), col("page_token"))
        return {"url": coalesce(link, self.styles[-1].request()["url"])}


@dataclass(frozen=True)
class StopConditionPaginator(Paginator):
    """Wraps a paginator and stops once a page meets a condition, such as containing already loaded records."""

    style: Paginator
    is_last: Callable[[Json], Column]

    def next_token(self, body: Json) -> Column:
        return when(self.is_last(body), None).otherwise(self.style.next_token(body))

    def request(self) -> dict[str, Column]:
        return self.style.request()


def build_paginator_registry(
    page_size: int = 20,
    maximum_page: int | None = None,
    maximum_offset: int | None = None,
) -> dict[str, Paginator]:
    """Return paginators keyed by the names used in the ``paginator`` column of landed responses."""
    return {
        "json_link": JsonLinkPaginator(),
        "json_response": JsonLinkPaginator(),
        "header_link": HeaderLinkPaginator(),
        "auto": FallbackPaginator(HeaderLinkPaginator(), JsonLinkPaginator()),
        "single_page": Paginator(),
        "cursor": CursorPaginator(),
        "offset": OffsetPaginator(page_size, maximum=maximum_offset),
        "page_number": PageNumberPaginator(maximum=maximum_page),
    }


def _build_page_request(
    token_param: str, extra_params: Mapping[str, Column] | None = None
) -> dict[str, Column]:
    return {
        "url": with_params(
            col("endpoint"), {token_param: col("page_token"), **(extra_params or {})}
        )
    }


def _get_next_numeric_token(
    body: Json, start: int, step: int, total_path: str | None, maximum: int | None
) -> Column:
    token = col("page_token")
    current_value = when(token.isNull(), start).when(
        token.rlike(r"\A\d{1,9}\z"), token.try_cast("bigint")
    )
    next_value = current_value + step
    in_range = lit(True)
    if total_path is not None:
        in_range &= next_value - start < body.at(total_path).cast("double")
    if maximum is not None:
        in_range &= next_value < maximum
    return when(in_range, next_value.cast("string"))
