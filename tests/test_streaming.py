"""Tests that streaming results match batch results regardless of micro-batch boundaries or restarts."""

from functools import partial

import pytest
from pyspark.sql.functions import day

from tests.samples import download, lines
from tests.support import at, collect_column, final_plan, create_df, collect_rows
from uptally.downloads import rollups
from uptally.sinks.keyed import KeyedTable
from uptally.sources.tables import stream_table
from uptally.streaming import batches, downloads, feeds

LOG_FILES = [
    [
        download("2024-09-30", arrived="2024-10-01 23:59:59"),
        download(None),
        download("2024-10-05"),
    ],
    [
        download("2024-09-30", arrived="2024-10-02"),
        download(None),
        download("2024-09-30", None),
    ],
    [download("2024-09-30", arrived="2024-09-01")],
]


@pytest.fixture
def deliver(spark, tmp_path, stopped, monkeypatch):
    """Return a runner that streams files in micro-batches, injecting failures before and right after a commit."""
    monkeypatch.setattr(batches, "BATCHES_PER_COMPACTION", 2)

    def run_stream(schema, files, job, target, files_per_batch=1):
        input_dir = f"{tmp_path}/inbox.parquet"
        checkpoint = tmp_path / "checkpoint"

        def process_available():
            stream_df = stream_table(spark, str(tmp_path), "inbox", files_per_batch)
            job(stream_df, checkpoint=str(checkpoint)).awaitTermination()

        for file_index, rows in enumerate(files):
            create_df(spark, schema, rows).coalesce(1).write.parquet(
                f"{input_dir}/{file_index}"
            )
            if file_index + 1 == files_per_batch:
                stopped(process_available, before_commit_of=target)
                stopped(process_available, after_commit_of=target)
        process_available()

    return run_stream


def test_streaming_daily_stats_match_batch_rebuild(spark, deliver, tmp_path):
    daily_table = rollups.daily_table(spark, f"{tmp_path}/daily")
    deliver(
        "file_downloads",
        LOG_FILES,
        partial(downloads.daily_stats, daily=daily_table),
        daily_table,
    )
    expected_df = rollups.daily_stats(
        create_df(spark, "file_downloads", sum(LOG_FILES, []))
    )
    assert collect_rows(daily_table.read().drop("last_run")) == collect_rows(
        expected_df
    )


def test_daily_count_windows_close_after_one_day_grace_period(
    spark, deliver, table, tmp_path
):
    counts_table = downloads.get_counts_table(spark, f"{tmp_path}/counts")
    job = partial(downloads.daily_counts, counts=counts_table, set_aside=table())
    deliver("file_downloads", LOG_FILES, job, counts_table)
    actual = collect_rows(
        counts_table.read().select(
            "project", day("download_date"), "downloads", "too_late"
        )
    )
    assert actual == [(None, 30, 1, 0), ("alpha", 5, 1, 0), ("alpha", 30, 2, 1)]
    assert collect_column(table().read(), "reason") == [
        "too_late",
        "undated",
        "undated",
    ]


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_hourly_counts_accept_out_of_order_rows_and_quarantine_late_or_invalid_rows(
    spark, deliver, table, tmp_path, files_per_batch
):
    files = [
        [
            download("2099-01-01", arrived="2024-09-09"),
            download("2024-09-09"),
            download(None),
        ],
        [
            download("2024-09-09 00:59"),
            download("2024-09-01 10:05", arrived="2024-09-02 11:00"),
        ],
        [
            download("2024-09-01 10:10", arrived="2024-09-02 10:59:59"),
            download("2024-09-01", None),
        ],
    ]
    hourly_table = downloads.get_counts_table(spark, f"{tmp_path}/hours")
    job = partial(
        downloads.hourly_counts, hours=hourly_table, set_aside=table(), grace_hours=24
    )
    deliver("file_downloads", files, job, hourly_table, files_per_batch)
    expected = [
        (at("2024-09-01 10:00"), 1),
        (at("2024-09-09"), 2),
        (at("2099-01-01"), 1),
    ]
    assert collect_rows(hourly_table.read(), "hour", "downloads") == expected
    assert collect_column(table().read(), "reason") == [
        "no_project",
        "too_late",
        "undated",
    ]


def test_loads_valid_lines_and_quarantines_invalid_lines_with_raw_text(deliver, table):
    # The invalid lines are synthetic test data.
    timestamp_prefix = '{"timestamp": "2024-10-01T08:00:00Z", '
    raw_rows = lines(
        timestamp_prefix + '"project": "p", "details": {"ci": true, "cpu": 5}}',
        timestamp_prefix + '"project": 5}',
        "{}",
        "{",
    )
    job = partial(
        downloads.parse_lines, typed=table("typed"), quarantine=table("quarantine")
    )
    deliver("download_lines", [raw_rows[:2], raw_rows[2:]], job, table("quarantine"))
    assert collect_rows(
        table("typed").read(), "project", "details.ci", "details.cpu"
    ) == [("p", True, None)]
    expected = [
        ("bad_project", raw_rows[1][2]),
        ("bad_timestamp", "{}"),
        ("malformed", "{"),
    ]
    assert collect_rows(table("quarantine").read(), "reason", "line") == expected


def test_both_sinks_reuse_cached_parsed_batch(spark, table, tmp_path, monkeypatch):
    create_df(spark, "download_lines", lines("{}")).write.parquet(
        f"{tmp_path}/download_lines.parquet"
    )
    tables = [table("typed"), table("quarantine")]
    plans = []
    for target in tables:
        monkeypatch.setattr(
            target, "append", lambda df, _: plans.append(final_plan(df))
        )
    raw_df = stream_table(spark, str(tmp_path), "download_lines")
    downloads.parse_lines(raw_df, *tables, f"{tmp_path}/checkpoint").awaitTermination()
    assert [("InMemoryTableScan" in plan, "parseJson" in plan) for plan in plans] == [
        (True, False)
    ] * 2


def test_merge_ignores_late_arriving_older_version(spark, deliver, tmp_path):
    replica = KeyedTable(spark, f"{tmp_path}/replica", ["id"])
    files = [[(1, 5, None), (2, 1, "old")], [(1, 4, "old"), (2, 2, "new")]]
    deliver(
        "id INT, committed_at INT, name STRING",
        files,
        partial(feeds.merge_versions, replica=replica),
        replica,
    )
    assert collect_rows(replica.read()) == [(1, 5, None), (2, 2, "new")]
