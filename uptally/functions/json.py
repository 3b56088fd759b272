"""Strict JSON parsing and type-preserving serialization.

``from_json`` cannot distinguish a missing key from a null value, silently coerces numbers to strings
and accepts trailing text. Loads need to detect these cases, so documents are parsed once into
a Variant and accessed through :class:`Json`.
"""

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    explode_outer,
    flatten,
    from_json,
    get_json_object,
    lit,
    map_entries,
    map_from_arrays,
    nullif,
    overlay,
    parse_json,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
    TimestampType,
)

from uptally.functions.calendar import parse_utc_seconds

PARSED_COLUMN = "_parsed"
WILDCARD = "[*]"

_PLAIN_KEY = re.compile(r"\w+", re.ASCII)
_SCALAR_KINDS = {
    "STRING": "text",
    "BOOLEAN": "bool",
    "BIGINT": "bigint",
    "DECIMAL": "double",
    "DOUBLE": "double",
    "VOID": "null",
}
_SURROGATE_PAIR = r"\\uD[89AB]\p{XDigit}{2}\\uD[C-F]\p{XDigit}{2}"
_INFINITY = '"?(?<sign>-?)Infinity"?'
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True, eq=False)
class Json:
    """Accessor for a path in a Variant column. Getters return null for missing or incompatible values."""

    variant: Column
    path: str = "$"

    def __getitem__(self, key: str | int) -> "Json":
        if isinstance(key, int):
            return Json(
                try_element_at(self.elements(), lit(key + 1 if key >= 0 else key))
            )
        if _PLAIN_KEY.fullmatch(key):
            return Json(self.variant, f"{self.path}.{key}")
        return Json(self.fields()[key])

    def at(self, json_path: str) -> "Json":
        """Resolve a path of keys and indexes such as ``links[0].next``; ``$`` is the current node."""
        return reduce(Json.__getitem__, _parse_path(json_path), self)

    def matches(self, json_path: str) -> Column:
        """Return the values matching a wildcard path, such as ``results[*].item``, in document order.

        The result is null if there is no array at the first wildcard. An element missing the rest of
        the path yields null, or is skipped if another wildcard follows.
        """
        head, _, rest = json_path.partition(WILDCARD)
        elements, rest = self.at(head).elements(), f"${rest}"
        if WILDCARD in rest:
            return flatten(
                array_compact(
                    transform(elements, lambda element: Json(element).matches(rest))
                )
            )
        return (
            elements
            if rest == "$"
            else transform(elements, lambda element: Json(element).at(rest).value())
        )

    def cast(self, data_type: str) -> Column:
        """Cast leniently: any value, field or element that cannot be cast becomes null."""
        return try_variant_get(self.variant, self.path, data_type)

    def value(self) -> Column:
        return self.variant if self.path == "$" else self.cast("variant")

    def exists(self) -> Column:
        """Check whether the path exists, even if its value is JSON null."""
        return self.value().isNotNull()

    def is_filled(self) -> Column:
        """Check whether the path exists and its value is not JSON null."""
        return self.cast("string").isNotNull()

    def is_object(self) -> Column:
        return self.cast("struct<>").isNotNull()

    def is_array(self) -> Column:
        return self.cast("array<struct<>>").isNotNull()

    def length(self) -> Column:
        """Return the length of an array without copying its elements."""
        return array_size(self.cast("array<struct<>>"))

    def elements(self) -> Column:
        return self.cast("array<variant>")

    def fields(self) -> Column:
        return self.cast("map<string,variant>")

    def kind(self) -> Column:
        """Return the value's type: ``object``, ``array``, ``text``, ``bool``, ``bigint``, ``double`` or ``null``."""
        kind_by_type = map_from_arrays(
            lit(list(_SCALAR_KINDS)), lit(list(_SCALAR_KINDS.values()))
        )
        scalar_kind = kind_by_type[substring_index(self._type_name(), "(", 1)]
        return (
            when(self.is_object(), "object")
            .when(self.is_array(), "array")
            .otherwise(scalar_kind)
        )

    def is_text(self) -> Column:
        return self._type_name().eqNullSafe("STRING")

    def text(self) -> Column:
        return when(self.is_text(), self.cast("string"))

    def integer(self) -> Column:
        """Return the value if it is a number with no fraction or exponent that fits in 64 bits."""
        return when(self._type_name() == "BIGINT", self.cast("bigint"))

    def number(self) -> Column:
        return when(
            self._type_name().rlike("^(BIGINT|DECIMAL|DOUBLE)"), self.cast("double")
        )

    def boolean(self) -> Column:
        return when(self._type_name() == "BOOLEAN", self.cast("boolean"))

    def token(self) -> Column:
        """Return the value as a string if it is a non-empty string or an integer."""
        return coalesce(nullif(self.text(), lit("")), self.integer().cast("string"))

    def typed(self, data_type: DataType) -> Column:
        """Cast strictly: any value, field or element whose JSON type does not match the schema becomes null."""
        match data_type:
            case StructType():
                field_cols = [
                    self[f.name].typed(f.dataType).alias(f.name) for f in data_type
                ]
                return when(self.is_object(), struct(*field_cols))
            case ArrayType(elementType=element_type):
                return transform(
                    self.elements(), lambda item: Json(item).typed(element_type)
                )
            case StringType():
                return self.text()
            case BooleanType():
                return self.boolean()
            case IntegralType():
                return self.integer().try_cast(data_type)
            case FractionalType():
                return when(
                    self.number().isNotNull(), self.cast(data_type.simpleString())
                )
            case TimestampType():
                return parse_utc_seconds(self.cast("string"))
        raise TypeError(f"JSON has no counterpart of {data_type.simpleString()}")

    def _type_name(self) -> Column:
        return schema_of_variant(self.value())


def path_keys(json_path: str) -> list[str]:
    """Split a path like ``$.data.items`` into keys. Wildcards and indexes are not allowed."""
    if re.search(r"[*\[\]]|\.\.", json_path):
        raise ValueError(f"{json_path!r} is not a plain path of keys")
    return [] if json_path in ("", "$") else json_path.removeprefix("$.").split(".")


def _parse_path(json_path: str) -> list[str | int]:
    head, *tokens = re.split(r"\[(-?\d+)\]", json_path)
    segments: list[str | int] = [*path_keys(head)]
    for index, keys in zip(tokens[::2], tokens[1::2]):
        segments += [int(index), *path_keys(keys.removeprefix("."))]
    return segments


def parse_documents(df: DataFrame, column: str) -> DataFrame:
    """Parse a JSON string column once per row, for access through :func:`document`.

    Spark's parser stops after the first value, so the text is parsed as ``[text, checksum]``: the
    checksum is the second element only if the text was exactly one value. The result goes through a
    generator, which prevents the optimizer from repeating the parse in every filter that uses it.
    """
    checksum = xxhash64(column)
    wrapped = concat(lit("["), column, lit(","), checksum.cast("string"), lit("]"))
    validated = F.filter(
        array(try_parse_json(wrapped)),
        lambda parsed: try_variant_get(parsed, "$[1]", "bigint") == checksum,
    )
    return df.drop(PARSED_COLUMN).select(
        "*", explode_outer(validated).alias(PARSED_COLUMN)
    )


def document() -> Json:
    """Return the document parsed by :func:`parse_documents`. Its value is missing for malformed JSON."""
    return Json(col(PARSED_COLUMN), "$[0]")


def member_text(text: Column, key: str) -> Column:
    """Extract an object member as compact text, preserving key order (which a Variant does not)."""
    if _PLAIN_KEY.fullmatch(key):
        return get_json_object(text, f"$.{key}")
    return from_json(text, "map<string,string>")[key]


def to_json_text(column: Column) -> Column:
    """Serialize a struct, array or map to compact JSON, including null fields. Null input returns null."""
    return to_json(column, _WRITE_OPTIONS)


def object_text(members: Column, depth: int) -> Column:
    """Serialize a map of Variants to compact JSON, preserving numeric types up to ``depth`` levels below a member.

    ``to_json`` alone writes ``1.0`` as ``1``, which would be read back as an integer.
    """

    def serialize_entries(entries: Column, remaining_depth: int) -> Column:
        def serialize_entry(entry: Column) -> Column:
            return concat_ws(
                ":",
                to_json(entry.key.cast("variant")),
                serialize_value(Json(entry.value), remaining_depth),
            )

        return array_join(transform(entries, serialize_entry), ",")

    def to_keyless_entry(element: Column) -> Column:
        return struct(lit(None).cast("string").alias("key"), element.alias("value"))

    def serialize_value(value: Json, remaining_depth: int) -> Column:
        raw_json = to_json(value.value())
        float_text = when(
            raw_json.try_cast("bigint").isNotNull(), concat(raw_json, lit(".0"))
        )
        text = when(
            value.kind() == "double",
            float_text.otherwise(regexp_replace(raw_json, _INFINITY, "${sign}1e999")),
        )
        if remaining_depth:
            entries = coalesce(
                map_entries(value.fields()),
                transform(value.elements(), to_keyless_entry),
            )
            brackets = when(value.is_object(), "{}").when(value.is_array(), "[]")
            text = text.when(
                brackets.isNotNull(),
                overlay(
                    brackets, serialize_entries(entries, remaining_depth - 1), 2, 0
                ),
            )
        return text.otherwise(raw_json)

    return concat(lit("{"), serialize_entries(map_entries(members), depth), lit("}"))


def unescape_astral(text: Column) -> Column:
    """Decode escaped surrogate pairs in JSON text, such as emoji, into literal characters."""

    def decode_token(token: Column) -> Column:
        decoded = parse_json(concat(lit('"'), token, lit('"'))).cast("string")
        return when(token.rlike(rf"\A{_SURROGATE_PAIR}"), decoded).otherwise(token)

    tokens = regexp_extract_all(text, lit(rf"{_SURROGATE_PAIR}|\\.|[^\\]+"), 0)
    unescaped = array_join(transform(tokens, decode_token), "")
    return when(text.contains("\\uD"), unescaped).otherwise(text)


def unwrap_quoted(text: Column) -> Column:
    """Strip the quotes that some database connectors add around JSON values.

    Removes the first and last double quote of each line and converts the text ``null`` to null. Nothing
    is unescaped, and JSON that was never wrapped is corrupted, so use this only on wrapped columns.
    """
    return nullif(regexp_replace(text, r'"([^\n]*)"', "$1"), lit("null"))
