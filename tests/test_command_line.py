import pytest

from tests.support import collect_column
from uptally import session
from uptally.__main__ import main


def test_query_accepts_parameters_as_cli_options(spark, data_dir, tmp_path):
    options = ["--store", f"{tmp_path}/store", "--start", "2024-09-01"]
    main(["ingest_incremental", data_dir, *options, "--run-times", '["2024-09-03"]'])
    main(
        [
            "ingest_incremental",
            data_dir,
            *options,
            "--run-times",
            '["2024-09-09"]',
            f"--output={tmp_path}/out",
        ]
    )
    assert set(collect_column(spark.read.parquet(f"{tmp_path}/out"), "run_no")) == {
        1,
        2,
    }


@pytest.mark.parametrize("arguments", [["--help"]])
def test_help_describes_queries(capsys, arguments):
    with pytest.raises(SystemExit, match="0"):
        main(arguments)
    assert "Downloads per project and month" in capsys.readouterr().out


def test_scratch_dir_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.create_scratch_dir(spark, "test")
