"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.samples import download
from tests.support import at, collect_column, final_plan, create_df
from uptally.operators import running
from uptally.operators.joins import with_group_aggregates
from uptally.plans import analyses, forge, signals
from uptally.plans.landing import repair_late_downloads
from uptally.session import materialize


@pytest.fixture(autouse=True)
def full_plan_text(settings):
    settings({"spark.sql.maxMetadataStringLength": 100_000})


@pytest.fixture
def skewed(spark, settings):
    """Return a DataFrame where a third of the rows share one key, and lower Spark's size thresholds to match."""
    settings(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        }
    )
    return spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, NULL, id % 997) AS key", "id"
    )


@pytest.fixture
def written(monkeypatch):
    """Capture the intermediate DataFrames that a query writes to Parquet."""
    dfs, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: dfs.append(self._df) or write(self, path),
    )
    return dfs


def find_download_scans(plan: str) -> list[str]:
    return re.findall(r"FileScan parquet .*file_downloads.*", plan)


@pytest.mark.parametrize(
    "query",
    [
        analyses.weekly_growth,
        analyses.release_adoption,
        analyses.platform_breakdown,
        analyses.top_dimension_values,
        analyses.tracked_market_share,
        analyses.approx_distinct_environments,
        analyses.late_arrival_audit,
        signals.news_download_lift,
        signals.adoption_scorecard,
    ],
)
def test_downloads_are_scanned_once_without_python_udfs_or_nested_loop_joins(
    spark, data_dir, written, query
):
    result_df = query(spark, data_dir)
    plan = "\n".join(map(final_plan, [*written, result_df]))
    assert len(find_download_scans(plan)) == 1
    assert not re.search("EvalPython|CartesianProduct|NestedLoop", plan)


@pytest.fixture
def late_log(spark, tmp_path):
    """Return a data directory with one late-arriving download and one package with no downloads."""
    rows = [
        download(day)
        for day in ("2024-08-20", "2024-09-10", "2024-09-20", "2024-10-20")
    ]
    rows.append(download("2024-09-10", arrived="2024-10-02"))
    create_df(spark, "file_downloads", rows).write.parquet(
        f"{tmp_path}/file_downloads.parquet"
    )
    tracked_df = create_df(
        spark, "tracked_packages", [{"package": "alpha"}, {"package": "silent"}]
    )
    tracked_df.write.parquet(f"{tmp_path}/tracked_packages.parquet")
    return str(tmp_path)


def test_repair_reads_full_rows_only_for_days_with_new_or_late_data(
    spark, late_log, written
):
    report_df = repair_late_downloads(
        spark, late_log, "2024-09-01", ["2024-10-01", "2024-11-01"]
    )
    assert collect_column(report_df, "recovered") == [0, 0, 1]

    _, append_plan, reload_plan = (
        final_plan(df) for df in written if "run_no" in df.columns
    )
    assert (
        "GreaterThan(timestamp,2024-10-19" in append_plan
        and "GreaterThan(timestamp,2024-0" not in append_plan
    )
    assert (
        "GreaterThanOrEqual(timestamp,2024-09-10" in reload_plan
        and "LessThanOrEqual(timestamp,2024-09-10" in reload_plan
    )


def test_pages_are_parsed_once_and_versions_are_deduplicated_before_shuffle(
    spark, data_dir
):
    plan = final_plan(forge.star_history(spark, data_dir))
    assert plan.count("parseJson") == 1
    assert re.search("WindowGroupLimit .* Partial", plan)
    assert "EqualTo(node_type,stargazers)" in plan


def test_group_aggregates_use_skew_join_for_hot_key(skewed):
    assert "skew=true" in final_plan(
        with_group_aggregates(skewed, ["key"], total=F.sum("id"))
    )


def test_skewed_partition_is_written_by_multiple_tasks(skewed, table):
    target = table("landing", "key")
    target.append(skewed.withColumn("key", col("key") % 4))
    assert len(target.read({"key": [None]}).inputFiles()) > 1


def test_running_sum_splits_skewed_group_into_balanced_blocks(skewed, written):
    running.sum_before(skewed, ["key"], ["id"], "id", "total")
    assert (
        max(collect_column(materialize(written[0]).groupBy("_block").count(), "count"))
        < 9_000
    )
