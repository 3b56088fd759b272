"""Tests for the pipeline stages on a small dataset. The insults and benchmark are synthetic."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import collect_column, create_df, collect_rows

SHARED = generate_text(-10, 60)
LEAK = generate_text(-11, 20)


@pytest.fixture
def folder(spark, tmp_path):
    def write_tables(docs: list, labels: list, items: list) -> str:
        tables = {
            "documents": documents(spark, docs).withColumn(
                "n_chars", length("text").cast("long")
            ),
            "labels": create_df(spark, "doc_id BIGINT, toxic INT", labels),
            "benchmark": create_df(spark, "item_id BIGINT, text STRING", items),
        }
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_tables


def test_each_stage_removes_only_expected_documents(spark, folder):
    rows = [
        (n, generate_text(n, 50) + " you stupid idiot" * (n < 30)) for n in range(200)
    ]
    rows += [
        (200, generate_text(-12, 2_000)),
        (201, generate_text(-12, 2_000) + " more"),
        (202, f"{generate_text(202, 300)}\n{SHARED}"),
        (203, SHARED),
    ]
    rows += [(204, f"{generate_text(204, 40)} {LEAK}"), *edge_case_rows()]
    data_dir = folder(rows, [(n, int(n < 30)) for n in range(5, 190)], [(1, LEAK)])
    docs = original_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    remaining_ids = collect_column(docs, "doc_id")
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [range(30), [201, 1001, 1002, 1005], [203], [204]]
    ):
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        assert (docs.dtypes, collect_column(docs, "doc_id")) == (
            original_df.dtypes,
            remaining_ids,
        ), name
    assert collect_rows(docs.exceptAll(original_df), "doc_id", "text", "n_chars") == [
        (202, generate_text(202, 300), len(generate_text(202, 300)))
    ]
    sequences_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert {
        doc_id
        for doc_ids in collect_column(sequences_df, "doc_ids")
        for doc_id in doc_ids
    } == set(remaining_ids)


def test_empty_tables_pass_through_every_stage(spark, folder):
    assert (
        corpus_pipeline.run(spark, folder([], [], []))
        .select("sequence_id", "ids")
        .collect()
        == []
    )
