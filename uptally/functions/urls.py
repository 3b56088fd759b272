"""URL building and parsing."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    ltrim,
    nullif,
    regexp_extract,
    replace,
    rtrim,
    url_encode,
    when,
)

# Replacements that convert HTML form encoding to RFC 3986 percent-encoding.
_FORM_TO_PERCENT = {"+": "%20", "*": "%2A", "%7E": "~"}


def percent_encode(text: Column, keep_slashes: bool = False) -> Column:
    """Percent-encode every UTF-8 byte except ASCII letters, digits and ``_ . - ~``."""
    encoded = url_encode(text)
    for search, replacement in _FORM_TO_PERCENT.items():
        encoded = replace(encoded, lit(search), lit(replacement))
    return replace(encoded, lit("%2F"), lit("/")) if keep_slashes else encoded


def join_url(base_url: Column, path: Column) -> Column:
    """Join a base URL and a path with exactly one slash."""
    slash = lit("/")
    return concat(rtrim(base_url, slash), slash, ltrim(path, slash))


def with_params(url: Column, params: Mapping[str, Column]) -> Column:
    """Append query parameters to a URL, omitting those with null values."""
    if not params:
        return url
    pairs = [
        concat(
            percent_encode(lit(name)), lit("="), percent_encode(value.cast("string"))
        )
        for name, value in params.items()
    ]
    query = concat_ws("&", *pairs)
    separator = when(query == "", "").when(url.contains("?"), "&").otherwise("?")
    return concat(url, separator, query)


def header_link(header: Column, relation: str = "next") -> Column:
    """Extract the first URL with the given relation from a ``Link`` header, or null if there is none."""
    url = regexp_extract(header, rf'<([^>]*)>[^<]*?\brel="\Q{relation}\E"', 1)
    return nullif(url, lit(""))
