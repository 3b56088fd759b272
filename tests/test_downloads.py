"""Tests for download ingestion, rollups and dashboard reports, with hand-computed expected results."""

from datetime import date

import pyarrow.parquet
import pytest

from tests.samples import download
from tests.support import at, collect_column, create_df, collect_rows
from uptally.downloads import arrivals, dashboard, extracts, rollups


@pytest.fixture
def log(spark):
    return lambda *rows: create_df(spark, "file_downloads", list(rows))


@pytest.fixture
def new_year(log):
    linux = {
        "country_code": "US",
        "details": {"system": {"name": "Linux", "release": "6.1"}, "cpu": "x86_64"},
    }
    beta = {"project": "beta", "version": "2.0.0", "country_code": "DE", "python": "3"}
    return log(
        download("2024-12-31 10:00", version="1.0.0", **linux),
        download(
            "2024-12-31 23:59:59.999999", version="1.0.0", python="3.11.9", **linux
        ),
        download("2025-01-01 00:00", version="1.0.0", **linux),
        download("2025-01-01 08:00", version="1.0.0") | {"details": None},
        download("2025-01-01 09:00", details={"system": {"name": "X"}}, **beta),
        download("2025-01-01 09:00", details={"system": {"release": "X"}}, **beta),
    )


def test_daily_rows_with_colliding_ids_are_not_merged(new_year):
    assert collect_rows(
        rollups.daily_stats(new_year), "python_version", "daily_download_sum", "id"
    ) == [
        (None, 1, "fe72c6a1fa470952e9b2d7ad2e537b74"),
        ("3.", 1, "21e4c773720455c1c65caabeea1eca96"),
        ("3.", 1, "21e4c773720455c1c65caabeea1eca96"),
        ("3.11", 1, "fa0e9572bcf78821d21e99361e5b677c"),
        ("3.11", 2, "f084f0f75f666faca917a9db434a47b1"),
    ]


def test_week_is_split_at_year_boundary_but_reported_under_december(new_year):
    weekly_df = rollups.weekly_stats(rollups.daily_stats(new_year))
    assert collect_rows(dashboard.project_years(weekly_df)) == [
        ("alpha", 2024),
        ("alpha", 2025),
        ("beta", 2025),
    ]
    december = date(2024, 12, 1)
    assert collect_rows(dashboard.monthly_downloads(weekly_df)) == [
        (december, "alpha", 4),
        (december, "beta", 2),
    ]
    assert dashboard.monthly_downloads(weekly_df, year="2025").isEmpty()


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [("a_b", ["a-b", "a\\b"]), ("a\\b", ["a\\b"]), ("x' OR '1'='1", [])],
)
def test_project_patterns_are_literal_except_for_like_wildcards(log, pattern, expected):
    downloads_df = log(
        *(download("2024-06-05", project) for project in ("a-b", "A-b", "a\\b", None))
    )
    weekly_df = rollups.weekly_stats(rollups.daily_stats(downloads_df))
    assert (
        collect_column(dashboard.monthly_downloads(weekly_df, pattern), "project")
        == expected
    )


def test_null_country_counts_toward_top_k_but_is_excluded_from_output(log):
    downloads_df = log(
        *(
            download("2025-01-13", country_code=code)
            for code in (None, None, "US", "DE")
        )
    )
    weekly_df = rollups.weekly_stats(rollups.daily_stats(downloads_df))
    assert collect_column(
        dashboard.top_countries(weekly_df, "2025-02-16", k=2), "country_code"
    ) == ["DE"]
    assert dashboard.top_countries(weekly_df, "2025-02-17").isEmpty()
    assert dashboard.top_python_versions(weekly_df, "2025-02-16", min_total=4).isEmpty()


def test_late_arriving_rows_rewrite_only_affected_partitions(
    spark, log, tmp_path, stopped
):
    downloads_df = log(
        *(
            download(timestamp, arrived="2024-09-03")
            for timestamp in ("2024-09-01", "2024-09-02", None)
        ),
        *(
            download(timestamp, arrived="2024-09-20")
            for timestamp in ("2024-09-01", None)
        ),
    )
    daily_table = rollups.daily_table(spark, str(tmp_path))
    rollups.update_daily(downloads_df, daily_table, "2024-09-03")
    initial_paths = set(daily_table.folders())
    stopped(
        lambda: rollups.update_daily(downloads_df, daily_table, "2024-10-01"),
        before_commit_of=daily_table,
    )
    for run_time in ("2024-10-01", "2024-10-01", "2024-09-03", "2024-11-01"):
        rollups.update_daily(downloads_df, daily_table, run_time)
    expected = [(None, 2, 2), (date(2024, 9, 1), 2, 2), (date(2024, 9, 2), 1, 1)]
    assert (
        collect_rows(
            daily_table.read(), "download_date", "daily_download_sum", "last_run"
        )
        == expected
    )
    assert [path[-10:] for path in initial_paths & set(daily_table.folders())] == [
        "2024-09-02"
    ]


def test_backfill_loads_new_duplicate_at_cursor_and_aligns_slices_to_cursor(log, table):
    boundary_row = download("2024-09-02 06:00:00.25")
    extracts.backfill(log(boundary_row), table(), "alpha", "2024-09-01", "2024-09-03")
    updated_df = log(
        boundary_row,
        boundary_row,
        download("2024-09-03 06:00:00.24"),
        download("2024-09-03 06:00:00.25"),
    )
    for _ in range(2):
        extracts.backfill(updated_df, table(), "alpha", "2024-09-01", "2024-09-09")
    assert collect_rows(table().read(), "run_no", "slice_no", "slice_start") == [
        (1, 1, at("2024-09-02")),
        *[(2, 0, at("2024-09-02 06:00:00.25"))] * 2,
        (2, 1, at("2024-09-03 06:00:00.25")),
    ]


def test_export_overwrites_only_requested_days(log, table):
    export_table = table("export")
    downloads_df = log(download("2024-12-01"), download("2024-12-02 23:59:59"))
    extracts.export_days(
        downloads_df, export_table.path, "alpha", "2024-12-01", "2024-12-02"
    )
    report_df = extracts.export_days(
        log(download("2024-12-03")),
        export_table.path,
        "alpha",
        "2024-12-02",
        "2024-12-03",
    )
    assert collect_rows(report_df) == [
        ("alpha", date(2024, 12, 2), 0, False),
        ("alpha", date(2024, 12, 3), 1, True),
    ]
    assert collect_column(export_table.read(), "download_date") == [
        date(2024, 12, 1),
        date(2024, 12, 3),
    ]
    parquet_file = pyarrow.parquet.ParquetFile(
        export_table.read().inputFiles()[0].removeprefix("file:")
    )
    assert parquet_file.metadata.row_group(0).column(0).compression == "GZIP"


def test_rows_with_same_arrival_time_do_not_mark_each_other_late(log):
    downloads_df = log(
        download("2024-09-01", arrived="2024-09-02"),
        download("2024-09-02", arrived="2024-09-02"),
        download("2024-09-02", arrived="2024-09-03 00:00:01"),
    )
    assert collect_rows(arrivals.late_arrival_audit(downloads_df)) == [
        ("alpha", 3, at("2024-09-02"), 1, 1)
    ]
