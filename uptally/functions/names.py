"""Identifiers derived from data."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    md5,
    regexp_replace,
    substring,
    when,
)

_READABLE_LENGTH = 64
_DIGEST_LENGTH = 12


def surrogate_id(*columns: Column | str) -> Column:
    """Return the MD5 of the values joined by ``|``. Nulls are skipped, so it is not safe as a unique key."""
    return md5(concat_ws("|", *columns))


def folder_name(value: Column) -> Column:
    """Return the value if it is a portable directory name; otherwise sanitize it and append a digest."""
    sanitized = substring(regexp_replace(value, r"[^\w-]", "_"), 1, _READABLE_LENGTH)
    digest = substring(md5(value), 1, _DIGEST_LENGTH)
    is_portable = (sanitized == value) & value.rlike(r"\A[A-Za-z0-9]")
    return when(is_portable, value).otherwise(concat(sanitized, lit("_"), digest))


def snake_case(key: str) -> str:
    """Convert a JSON key to a snake_case column name: ``nbPages`` becomes ``nb_pages``."""
    underscored = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", key).lower()
    return (
        re.sub(r"[^a-z0-9]+", "_", underscored)[:_READABLE_LENGTH].strip("_") or "key"
    )


def quoted_name(name: str) -> str:
    """Quote a column name with backticks so that ``select`` treats it literally."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return col(quoted_name(name))
