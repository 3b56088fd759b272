from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, create_map, lit

from tests.support import assert_same_table, at, collect_column, create_df, collect_rows
from uptally.sinks.keyed import KeyedTable
from uptally.sinks.load_files import upload
from uptally.sinks.routed import RoutedTables
from uptally.sinks.table import Table

KEY_VALUE_SCHEMA = "k STRING, v INT"


def test_uncommitted_load_is_invisible_and_can_be_retried(spark, table, stopped):
    target = table()
    target.append(spark.range(2), {"mark": 1})
    stopped(
        lambda: target.append(spark.range(2, 4), {"mark": 3}), before_commit_of=target
    )
    assert (collect_column(table().read(), "id"), table().state) == (
        [0, 1],
        {"mark": 1},
    )

    table().append(spark.range(2, 4), {"mark": 3})
    assert (collect_column(target.read(), "id"), target.state) == (
        [0, 1, 2, 3],
        {"mark": 3},
    )
    assert len(target.unused_folders()) == 1


def test_concurrent_writer_cannot_overwrite_commit(spark, table, monkeypatch):
    slow_writer, fast_writer = table(), table()
    monkeypatch.setattr(
        slow_writer, "_arrange", lambda df: fast_writer.append(spark.range(1)) or df
    )
    with pytest.raises(FileExistsError):
        slow_writer.append(spark.range(5))
    assert collect_column(slow_writer.read(), "id") == [0]


def test_partition_overwrite_clears_selected_partitions_without_new_rows(spark, table):
    target = table("odd [name] *", "k")
    target.append(
        create_df(
            spark,
            KEY_VALUE_SCHEMA,
            [("007", 1), ("a/b c=%41+", 2), (None, 3), ("kept", 4)],
        )
    )
    target.replace(
        create_df(spark, KEY_VALUE_SCHEMA, [("007", 5)]),
        only={"k": ["007", "a/b c=%41+", None]},
    )
    assert collect_rows(target.read()) == [("007", 5), ("kept", 4)]


def test_partition_overwrite_rejects_rows_outside_selected_partitions(spark, table):
    with pytest.raises(ValueError, match="outside"):
        table("t", "k").replace(
            create_df(spark, KEY_VALUE_SCHEMA, [("b", 1)]), only={"k": ["a"]}
        )
    assert not table("t").exists


def test_append_evolves_schema_but_rejects_type_changes(spark, table):
    target = table()
    target.append(create_df(spark, "id INT, s STRUCT<a INT>", [(1, {"a": 1})]))
    target.append(
        create_df(
            spark,
            "s STRUCT<b INT, a INT>, id INT, extra INT",
            [({"a": 2, "b": 3}, 2, 4)],
        )
    )
    assert collect_rows(target.read()) == [
        (1, {"a": 1, "b": None}, None),
        (2, {"a": 2, "b": 3}, 4),
    ]
    with pytest.raises(TypeError, match="s.a changes"):
        target.append(create_df(spark, "s STRUCT<a STRING>", []))


def test_compaction_merges_recent_loads_and_preserves_state(spark, table):
    target = table()
    folder_counts = []
    for start in range(6):
        target.append(spark.range(start, start + 1), {"mark": start})
        target.compact(min_loads=3)
        folder_counts.append(len(target.folders()))
    assert folder_counts == [1, 2, 1, 2, 3, 2]
    assert (
        collect_column(target.read(), "id"),
        target.state["mark"],
        target.next_run,
    ) == (list(range(6)), 5, 7)


def test_column_named_load_does_not_conflict_with_load_directories(spark, table):
    table().append(create_df(spark, "load INT", [(7,)]))
    assert collect_rows(table().read()) == [(7,)]


def test_read_before_first_load_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, f"{tmp_path}/none").read()


def test_upsert_replaces_matching_row_and_rewrites_only_its_file(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxRecordsPerFile": 10})
    target = KeyedTable(spark, f"{tmp_path}/odd [name] %41", ["k"])
    initial_rows = [(None, 0), *((f"key {n}", n) for n in range(40))]
    target.upsert(create_df(spark, KEY_VALUE_SCHEMA, initial_rows))
    files_before = set(target.read().inputFiles())
    KeyedTable(spark, target.path, ["k"]).upsert(
        create_df(spark, KEY_VALUE_SCHEMA, [(None, None)] * 2)
    )
    assert (
        set(collect_rows(target.read())) == {(None, None), *initial_rows[1:]}
        and target.read().count() == 41
    )
    assert (
        len(files_before - set(target.read().inputFiles()))
        == len(target.unused_folders())
        == 1
    )


def test_merge_writes_only_incoming_rows_and_matched_files(spark, tmp_path, settings):
    settings({"spark.sql.files.maxRecordsPerFile": 10_000})
    target = KeyedTable(spark, str(tmp_path), ["id"])

    def merge_and_count_written(merge_fn, start: int, end: int, **options) -> int:
        merge_fn(
            spark.range(start, end).withColumn("v", lit(target.next_run)), **options
        )
        return target.read_since(target.version - 1).count()

    assert merge_and_count_written(target.upsert, 0, 200_000) == 200_000
    assert merge_and_count_written(target.upsert, 200_000, 200_020) == 20
    assert (
        merge_and_count_written(target.upsert, 200_010, 200_030, order_by=["v"]) == 30
    )
    assert (
        merge_and_count_written(target.upsert, 5, 25)
        == merge_and_count_written(target.replace_groups, 5_000, 5_001) + 20
        == 10_000
    )
    assert collect_rows(target.read().groupBy("v").count()) == [
        (1, 199_979),
        (2, 10),
        (3, 20),
        (4, 20),
        (5, 1),
    ]


def test_replace_keys_handles_special_characters_in_partition_values(spark, table):
    target = table("t", "k")
    target.append(
        create_df(
            spark,
            KEY_VALUE_SCHEMA,
            [("a/b c=%41+[x]", 1), ("a/b c=%41+[x]", 2), (None, 1), ("kept", 3)],
        )
    )
    target.replace_keys(
        create_df(spark, "v INT", [(1,)]),
        create_df(spark, KEY_VALUE_SCHEMA, [("new", 1)]),
    )
    assert collect_rows(target.read()) == [
        ("a/b c=%41+[x]", 2),
        ("kept", 3),
        ("new", 1),
    ]


def test_upsert_with_order_by_handles_out_of_order_batches(spark, tmp_path):
    target = KeyedTable(spark, str(tmp_path), ["k"])
    for batch in ([("a", 2), ("a", 3), ("b", 1)], [], [("a", 1), ("b", 2)]):
        target.upsert(create_df(spark, KEY_VALUE_SCHEMA, batch), order_by=["v"])
    assert collect_rows(target.read()) == [("a", 3), ("b", 2)]
    with pytest.raises(ValueError, match="not keyed"):
        KeyedTable(spark, str(tmp_path), ["v"])


def test_upsert_supports_map_columns(spark, tmp_path):
    target = KeyedTable(spark, str(tmp_path), ["id"])
    target.upsert(spark.range(1).withColumn("tags", create_map(lit("a"), lit(1))))
    assert collect_rows(target.read()) == [(0, [("a", 1)])]


def test_replace_groups_deletes_stale_rows_when_parent_has_no_children(spark, tmp_path):
    child_table = KeyedTable(spark, str(tmp_path), ["k"])
    child_table.replace_groups(
        create_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 2), ("c", 3)])
    )
    child_table.replace_groups(
        create_df(spark, KEY_VALUE_SCHEMA, [("a", 4)] * 2),
        create_df(spark, "k STRING", [("a",), ("b",)]),
    )
    assert collect_rows(child_table.read()) == [("a", 4), ("a", 4), ("c", 3)]


def test_routing_preserves_arbitrary_table_names(spark, tmp_path):
    routed_tables = RoutedTables(spark, str(tmp_path), col("k"))
    routed_tables.append(
        create_df(
            spark, KEY_VALUE_SCHEMA, [("Push", 1), ("", 2), (None, 3), ("../é", 4)]
        )
    )
    assert collect_rows(routed_tables.read(), "v", "table_name") == [
        (1, "Push"),
        (2, ""),
        (3, "unknown"),
        (4, "../é"),
    ]
    assert collect_column(routed_tables.read_one("../é"), "v") == [4]


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_load_files_round_trip_all_values(spark, table, file_format):
    texts = [
        None,
        "",
        "NULL",
        "%NULL",
        "\\N",
        ' "q", \\" ',
        "a\r\nb\rc\t",
        "%0A\0",
        "﻿#🌱 ",
        "x" * 9000,
    ]
    typed_rows = [
        {
            "ratio": 0.1 + 0.2,
            "raw": b"",
            "amount": Decimal("-0.10"),
            "tags": ["a\n", None],
        },
        {
            "ratio": float("inf"),
            "raw": b"\0\n\xff",
            "moment": at("1500-03-01 02:30:00.000001"),
        },
        {
            "ratio": 5e-324,
            "moment": at("2024-09-29 02:30"),
            "day": date(9999, 12, 31),
            "tags": [],
        },
    ]
    schema = """text STRING, ratio DOUBLE, raw BINARY, amount DECIMAL(12, 2), moment TIMESTAMP, day DATE,
                tags ARRAY<STRING>"""
    source_df = create_df(
        spark, schema, [{"text": text} for text in texts] + typed_rows
    )
    for columns in (source_df.columns, ["text"]):
        upload(source_df.select(columns), table(), file_format)
        assert_same_table(table().read().toArrow(), source_df.select(columns).toArrow())
