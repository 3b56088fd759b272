import json
from datetime import date
from urllib.parse import quote

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DecimalType

from tests.support import at, create_df, collect_rows
from uptally.functions import calendar, masking, names, urls, versions
from uptally.functions.json import (
    document,
    member_text,
    parse_documents,
    path_keys,
    unescape_astral,
    unwrap_quoted,
)


@pytest.fixture
def maps(spark):
    """Return a helper that asserts an expression maps each key of ``cases`` to its value."""

    def check(expression, cases, data_type="STRING", prepare=lambda df: df):
        df = prepare(
            create_df(spark, f"n INT, value {data_type}", list(enumerate(cases)))
        )
        results = collect_rows(df.select("n", expression(col("value"))))
        assert {
            value: result for value, (_, result) in zip(cases, results, strict=True)
        } == cases

    return check


def test_minor_version(maps):
    cases = {
        "3.11.4": "3.11",
        "3.11": "3.11",
        "3": "3.",
        "3.": "3.",
        "": ".",
        "..": ".",
        " 3.9": " 3.9",
    }
    maps(versions.minor_version, cases | {None: None})


def test_release_numbers(maps):
    cases = {
        "3.13.0rc1": [3, 13],
        "03.010": [3, 10],
        "3": None,
        " 3.10.4": None,
        "3.12345": None,
    }
    maps(versions.release_numbers, cases)


def test_revision_order(maps):
    invalid = dict.fromkeys(["1.2.3", "1.2\n", "1234567890.1", "١.٢", "", None])
    maps(versions.revision_order, {"99.310": [99, 310], "5.01": [5, 1], **invalid})


def test_dates_are_extracted_in_utc(maps):
    cases = {
        at("2024-12-31 23:59:59.999999"): date(2024, 12, 31),
        at("2025-01-01"): date(2025, 1, 1),
        at("1969-12-31 23:59:59.5"): date(1969, 12, 31),
    }
    maps(calendar.utc_date, cases, "TIMESTAMP")


def test_timestamps_are_formatted_in_utc_without_fractional_seconds(maps):
    cases = {at("2024-09-29 02:30:59.999999"): "2024-09-29T02:30:59Z", None: None}
    maps(calendar.format_instant, cases, "TIMESTAMP")


def test_timestamp_parsing_rejects_invalid_values_and_formats(maps):
    invalid = [
        "2025-02-30T08:00:00Z",
        "2024-10-01T24:00:00Z",
        "2024-10-01T08:00:00.5Z",
        "2024-10-01",
        "now",
    ]
    maps(
        calendar.parse_utc_seconds,
        {"2024-02-29T08:00:00Z": at("2024-02-29 08:00")} | dict.fromkeys(invalid),
    )
    maps(
        calendar.parse_instant,
        {"2024-10-01T10:00:00.5+02:00": at("2024-10-01 08:00:00.5"), "2024": None},
    )


def test_floor_division_is_exact(maps):
    maps(
        lambda n: calendar.floor_div(n, 10),
        {n: n // 10 for n in (-11, -10, -1, 9, 2**62 + 5)},
        "BIGINT",
    )


def test_percent_encoding_matches_standard_library(maps):
    texts = ["a b+c", "~*._-", "é/🌱", "%7E %2F", ""]
    maps(
        lambda text: urls.percent_encode(text, keep_slashes=True),
        {text: quote(text) for text in texts},
    )


def test_url_helpers_join_paths_and_append_query_params(maps):
    maps(
        lambda base: urls.join_url(base, lit("//x/")),
        {"http://h/a": "http://h/a/x/", "h//": "h/x/"},
    )
    params = {"q": lit("a&b"), "skipped": lit(None)}
    maps(
        lambda url: urls.with_params(url, params),
        {"h": "h?q=a%26b", "h?x=1": "h?x=1&q=a%26b"},
    )


def test_header_link(maps):
    cases = {
        '<p>; rel="prev", <n?a=1,2>; title="t"; rel="next", <m>; rel="next"': "n?a=1,2",
        '<p>; rel="prev"': None,
        '<>; rel="next"': None,
    }
    maps(urls.header_link, cases)


def test_masking_counts_code_points(maps):
    maps(
        masking.mask,
        {
            "abc": "a*****c",
            "🌱a": "*****",
            "🌱a🌱": "🌱*****🌱",
            "": "*****",
            None: "None",
        },
    )


def test_folder_names_are_safe_and_distinct(spark):
    values = [
        ("PushEvent",),
        ("",),
        ("a/b",),
        ("a b",),
        ("__HIVE_DEFAULT_PARTITION__",),
        ("é" * 500,),
    ]
    actual = collect_rows(
        create_df(spark, "v STRING", values).select(names.folder_name(col("v")))
    )
    assert ("PushEvent",) in actual and len(set(actual)) == len(values)
    assert all(
        name.isascii() and "/" not in name and 0 < len(name) < 100 for (name,) in actual
    )


def test_document_must_be_exactly_one_json_value(maps):
    # The malformed strings are synthetic test data.
    malformed = [
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        "{}]",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":',
        "",
        None,
    ]
    type_cases = {
        ' {"a":1,"a":2} ': "object",
        "[]": "array",
        '"1"': "text",
        "null": "null",
        "true": "bool",
    }
    numeric_cases = {
        "-0": "bigint",
        "1.0": "double",
        "1e3": "double",
        str(2**63): "double",
    }
    cases = type_cases | numeric_cases | dict.fromkeys(malformed)
    maps(
        lambda _: document().kind(),
        cases,
        prepare=lambda df: parse_documents(df, "value"),
    )


def test_reads_json_keys_with_special_characters(maps):
    key = "a.'b\" [0]"
    cases = {json.dumps({key: 7}): 7, json.dumps({key: "7"}): None}
    maps(
        lambda _: document()[key].integer(),
        cases,
        prepare=lambda df: parse_documents(df, "value"),
    )


def test_member_text_preserves_key_order_and_characters(maps):
    inner = {"z": "é🌱", "a": "\\uD83C\\uDF31", "n": None}
    cases = {
        json.dumps({"k": inner}, indent=1): json.dumps(
            inner, separators=",:", ensure_ascii=False
        )
    }
    maps(lambda text: unescape_astral(member_text(text, "k")), cases)


def test_unwrap_quoted(maps):
    cases = {
        '"{"a":1}"': '{"a":1}',
        '"null"': None,
        '""': "",
        '"a\r"\n"b"\n"': 'a\r\nb\n"',
        "NULL": "NULL",
    }
    maps(unwrap_quoted, cases)


def test_paths_with_wildcards_are_rejected():
    assert path_keys("$.a.b") == path_keys("a.b") == ["a", "b"]
    with pytest.raises(ValueError, match="plain path"):
        path_keys("hits[*]")
