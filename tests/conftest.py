import os
from pathlib import Path

import pytest

from tests.support import connect_duckdb
from uptally.folders import Folder
from uptally.session import get_spark
from uptally.sinks.table import Table


class Stopped(Exception):
    """Raised to simulate a killed job."""


@pytest.fixture(scope="session")
def spark():
    project_root = str(Path(__file__).parents[1])
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [project_root, os.environ.get("PYTHONPATH")])
    )
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Thousands of tiny jobs gain nothing from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.driver.memory": "4g",
        # The recovery tests lose all shuffle files many times within one job.
        "spark.stage.maxConsecutiveAttempts": "100",
        # Use a zone far from UTC with daylight saving to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    return get_spark("local[4]", spark_conf)


@pytest.fixture(scope="session")
def data_dir():
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def larger_data_dir():
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture
def settings(spark):
    """Override Spark session settings for the duration of the test."""
    original_conf = {}

    def set_conf(values):
        for key, value in values.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    set_conf(dict(original_conf))


@pytest.fixture
def table(spark, tmp_path):
    """Return a factory that opens a table by name in the test's temporary directory."""
    return lambda name="table", *partition_by: Table(
        spark, f"{tmp_path}/{name}", partition_by
    )


@pytest.fixture
def stopped(monkeypatch):
    """Run a job and simulate a crash once a table's files are written, just before or after the commit."""

    def run_with_crash(job, before_commit_of=None, after_commit_of=None):
        original_rename = Folder.rename

        def failing_rename(folder, name, new_name):
            if before_commit_of and folder.path == before_commit_of.path:
                raise Stopped("Stopped")
            original_rename(folder, name, new_name)
            if after_commit_of and folder.path == after_commit_of.path:
                raise Stopped("Stopped")

        with monkeypatch.context() as patch, pytest.raises(Exception, match="Stopped"):
            patch.setattr(Folder, "rename", failing_rename)
            job()

    return run_with_crash


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)
