"""Version string parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_substr, split, substring_index


def minor_version(version: Column) -> Column:
    """Return the first two version components: ``3.11.4`` becomes ``3.11`` and ``3`` becomes ``3.``."""
    return substring_index(concat(version, lit(".")), ".", 2)


def release_numbers(version: Column) -> Column:
    """Parse the leading ``[major, minor]`` of a version such as ``3.13.0rc1``, or return null if absent."""
    return _parse_major_minor(version, r"\A\d{1,4}\.\d{1,4}(?!\d)")


def revision_order(revision: Column) -> Column:
    """Return a numeric sort key that orders ``99.310`` before ``100.7``, or null for any other format."""
    return _parse_major_minor(revision, r"\A\d{1,9}\.\d{1,9}\z")


def _parse_major_minor(text: Column, pattern: str) -> Column:
    major_minor = regexp_substr(text, lit(pattern))
    return split(major_minor, r"\.").cast("array<int>")
