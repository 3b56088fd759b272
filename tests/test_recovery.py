"""Check that loads and iterative jobs stay correct after repeated loss of shuffle files."""

from pyspark.sql.functions import col, lit

from tests.support import collect_rows, run_with_shuffle_loss
from uptally.operators.components import connected_components
from uptally.sinks.keyed import KeyedTable


def test_upsert_does_not_drop_or_duplicate_rows(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/table", key=["id"])

    def upsert_twice() -> list:
        for load_id, start in enumerate((0, 60)):
            table.upsert(
                spark.range(start, start + 100).withColumn("load", lit(load_id)),
                ["load"],
            )
        return collect_rows(table.read(), "id", "load")

    assert run_with_shuffle_loss(spark, upsert_twice) == [
        (n, int(n >= 60)) for n in range(160)
    ]


def test_connected_components_converge_after_shuffle_loss(spark):
    nodes_df = spark.range(24).toDF("node")
    edges_df = nodes_df.filter("node % 8 > 0").withColumn("other", col("node") - 1)
    actual = run_with_shuffle_loss(
        spark, lambda: collect_rows(connected_components(nodes_df, edges_df))
    )
    assert actual == [(n, n - n % 8) for n in range(24)]
