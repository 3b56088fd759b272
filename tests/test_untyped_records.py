"""Tests for validation, schema drift, type inference and normalization. All lines, valid or not, are synthetic."""

import json

import pytest
from pyspark.sql.functions import col

from tests.samples import lines as raw_lines
from tests.support import at, collect_column, create_df, collect_rows
from uptally.downloads import lines
from uptally.errors import DataValidationError
from uptally.functions.json import parse_documents
from uptally.operators.layout import infer_layout
from uptally.operators.normalize import normalize


@pytest.fixture
def raw(spark):
    def make_raw_df(*records):
        texts = [
            json.dumps(record) if isinstance(record, dict) else record
            for record in records
        ]
        return create_df(spark, "download_lines", raw_lines(*texts))

    return make_raw_df


def test_strict_validation_stores_all_violations_before_raising(raw, table):
    file = {"filename": None, "project": "p", "version": "1", "type": "sdist"}
    raw_df = raw(
        {"file": file, "details": None, "Project": 5},
        {"timestamp": "2025-02-30T08:00:00Z", "url": 5, "details": []},
        {"file": {"filename": {}, "Project": "p", "version": 1.0, "type": None}},
        "{} {}",
        None,
    )
    with pytest.raises(DataValidationError, match="^8 violations"):
        lines.validate(raw_df, table(), strict=True)
    assert collect_rows(table().read()) == [
        (1, "details", "wrong_type"),
        (1, "timestamp", "wrong_type"),
        (1, "url", "wrong_type"),
        (2, "file.filename", "wrong_type"),
        (2, "file.project", "missing"),
        (2, "file.version", "wrong_type"),
        (3, "$", "malformed"),
        (4, "$", "malformed"),
    ]


def test_schema_evolution_adds_columns_without_data_loss(raw, table):
    batches = [
        raw({"size": 1, "never": None, "flag": "yes"}, "[]"),
        raw(
            {
                "size": "big",
                "Size": True,
                "line_id": "own",
                "a.b": {"z": 1, "a": 2},
                "flag": True,
            }
        ),
    ]
    for batch_df in batches:
        lines.append_evolving(batch_df, table(), table("malformed"), {"flag": "bool"})
    stored_rows = table().read().drop("arrived_at").toArrow().to_pylist()
    non_null_fields = [
        {name: value for name, value in row.items() if value is not None}
        for row in stored_rows
    ]
    assert sorted(non_null_fields, key=len) == [
        {"line_id": 0, "size": 1, "flag__misfit": '"yes"'},
        {"line_id": 0, "flag": True, "size__misfit": '"big"', "size_2": True}
        | {"line_id_2": "own", "a_b": '{"z":1,"a":2}'},
    ]
    assert "never" not in stored_rows[0]
    assert collect_column(table("malformed").read(), "line") == ["[]"]


def test_monthly_load_resumes_each_table_from_its_last_commit(spark, table, stopped):
    rows = [
        (n, at(f"2024-{10 + n // 2}-01"), "{" if n % 2 else '{"a": 1}')
        for n in range(4)
    ]
    target = table()
    malformed_table = table("malformed")

    def run_load():
        lines.load_by_month(
            create_df(spark, "download_lines", rows), target, malformed_table
        )

    stopped(run_load, before_commit_of=malformed_table)
    run_load()
    run_load()
    assert (
        collect_column(target.read(), "line_id"),
        collect_column(malformed_table.read(), "line_id"),
    ) == ([0, 2], [1, 3])


def test_all_null_keys_do_not_count_toward_field_limit(raw):
    parsed_df = parse_documents(
        raw({"a": 1, **{f"k{n}": None for n in range(10_001)}}), "line"
    )
    assert [field.name for field in infer_layout(parsed_df, max_nesting=2)] == ["a"]


def test_object_keyed_by_ids_remains_single_json_column(raw):
    by_id = {f"k{n}": n for n in range(10_001)}
    parsed_df = parse_documents(raw({"meta": {"n": 1}, "by_id": by_id}), "line")
    ((meta_n, by_id_json),) = collect_rows(
        normalize(parsed_df, "line", infer_layout(parsed_df, 2), "root")["root"],
        "meta__n",
        "by_id",
    )
    assert (meta_n, json.loads(by_id_json)) == (1, by_id)


def test_keys_beyond_field_limit_are_preserved_in_overflow_column(
    raw, table, monkeypatch
):
    monkeypatch.setattr("uptally.operators.layout.FIELD_BUDGET", 5)
    records = [
        {"usual": 1, **{f"k{n}": n for n in range(10_001)}},
        {"usual": 2},
        {"usual": 3, "late": 4},
    ]
    lines.append_evolving(raw(*records[:2]), table(), table("malformed"))
    lines.append_evolving(raw(records[2]), table(), table("malformed"))
    lines.load_inferred(raw(*records), table("inferred"))
    for target in (table(), table("inferred")):
        rows = (
            target.read()
            .drop("line_id", "arrived_at")
            .orderBy("usual")
            .toArrow()
            .to_pylist()
        )
        merged_records = [
            json.loads(row.pop("overflow") or "{}")
            | {k: v for k, v in row.items() if v is not None}
            for row in rows
        ]
        assert merged_records == records and len(rows[0]) == 5


def test_schema_drift_modes(raw, table):
    raw_df = raw(
        {"project": 5, "extra": None}, {"project": "p", "é": 1, "Url": "u", "b": {}}
    )
    tables = [table(name) for name in ("rows", "drift", "malformed")]
    with pytest.raises(DataValidationError, match="unknown columns"):
        lines.load_fixed_columns(raw_df, "freeze", *tables)
    assert not any(target.exists for target in tables)

    lines.load_fixed_columns(raw_df, "discard_row", *tables)
    assert collect_rows(tables[0].read(), "line_id", "project") == [(0, None)]
    lines.load_fixed_columns(raw_df, "discard_value", *tables)
    assert collect_rows(tables[1].read()) == [(1, ["Url", "b", "é"])]


def test_single_outlier_changes_inferred_type(raw, table):
    raw_df = raw(
        '{"int": 1, "whole": 1, "huge": 1, "digits": "1", "nested": [], "odd": [], "none": null}',
        f'{{"int": null, "whole": 2.0, "huge": {2**63}, "nested": [1], "odd": {{}}}}',
    )
    report_df = lines.load_inferred(raw_df, table())
    assert dict(collect_rows(report_df, "column_name", "inferred_type")) == {
        "int": "bigint",
        "whole": "double",
        "huge": "double",
        "digits": "text",
        "nested": "complex",
        "odd": "mixed",
        "none": "all_null",
    }
    stored_df = table().read().drop("line_id", "arrived_at")
    assert stored_df.columns == ["digits", "huge", "int", "nested", "whole"]
    assert collect_rows(stored_df) == [
        (None, 2.0**63, None, "[1]", 2.0),
        ("1", 1.0, 1, "[]", 1.0),
    ]


def test_normalizes_arrays_into_child_tables_up_to_max_nesting(raw):
    items = [
        {"tags": ["x", "y"], "who": {"name": "n", "deep": {"b": 1, "a": "🌱"}}},
        None,
        {"who": "text"},
    ]
    parsed_df = parse_documents(
        raw({"items": items, "meta": {"n": 1}}, {"items": []}, "{"), "line"
    )
    parsed_df = parsed_df.withColumn("_row_id", col("line_id").cast("string"))
    tables = normalize(
        parsed_df, "line", infer_layout(parsed_df, max_nesting=2), "root"
    )

    assert list(tables) == ["root", "root__items", "root__items__tags"]
    assert collect_rows(tables["root"], "line_id", "meta__n") == [
        (0, 1),
        (1, None),
        (2, None),
    ]
    assert collect_rows(
        tables["root__items"], "_position", "who__name", "who__deep", "who"
    ) == [
        (0, "n", '{"b":1,"a":"🌱"}', None),
        (1, None, None, None),
        (2, None, None, "text"),
    ]
    assert collect_rows(
        tables["root__items__tags"], "_root_id", "_parent_id", "_position", "value"
    ) == [
        ("0", "0/items/0", 0, "x"),
        ("0", "0/items/0", 1, "y"),
    ]
