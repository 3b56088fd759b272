"""Boundary-case tests for the built-in analyses, with hand-computed expected results. All test data is synthetic."""

import json
from datetime import date, timedelta

import pytest

from tests.samples import download, event, graphql_page
from tests.support import at, create_df, collect_rows
from uptally.plans import analyses, forge, signals

TRACKED_PACKAGE = {
    "package": "alpha",
    "repository_owner": "org",
    "repository_name": "tool",
    "keyword": "Tool",
}


@pytest.fixture
def run(spark, monkeypatch):
    """Return a function that runs a query on the given tables, treating all other tables as empty."""

    def run_query(query, *columns: str, **tables: list) -> list[tuple]:
        monkeypatch.setattr(
            f"{query.__module__}.read_table",
            lambda _, __, name: create_df(spark, name, tables.get(name, [])),
        )
        return collect_rows(query(spark, "unused"), *columns)

    return run_query


def january_date(day: int) -> date:
    return date(2025, 1, 1) + timedelta(days=day - 1)


def downloads(
    counts: dict[int, int], project: str = "alpha", **overrides
) -> list[dict]:
    """Build download rows from a mapping of day number to count, where day 1 is 1 January 2025."""
    return [
        download(str(january_date(day)), project, **overrides)
        for day, count in counts.items()
        for _ in range(count)
    ]


def interest_pull(day: date, score: int | None, comparison_id: int = 1) -> dict:
    return {
        "comparison_id": comparison_id,
        "pulled_at": at("2025-02-01"),
        "date": day,
        "keywords": ["x", "Tool"],
        "score_2": score,
    }


def test_weekly_growth_zero_fills_gaps_and_does_not_split_week_at_year_boundary(run):
    rows = [*downloads({0: 1, 5: 1, 13: 3}), *downloads({26: 1}, "beta")]
    assert run(analyses.weekly_growth, file_downloads=rows) == [
        ("alpha", january_date(-1), 2, None, None),
        ("alpha", january_date(6), 0, 2, -1.0),
        ("alpha", january_date(13), 3, 0, None),
        ("alpha", january_date(20), 0, 3, -1.0),
        ("beta", january_date(20), 1, None, None),
    ]


def test_rolling_windows_span_exactly_7_and_30_days(run):
    result = run(
        analyses.rolling_downloads,
        file_downloads=downloads({1: 1, 7: 2, 8: 4, 30: 8, 31: 16}),
    )
    assert [row[2:] for row in result] == [
        (1, 1, 1),
        (2, 3, 3),
        (4, 6, 7),
        (8, 8, 15),
        (16, 24, 30),
    ]


def test_spike_requires_28_days_of_history_10_downloads_and_3x_median(run):
    baseline = {1: 9, 8: 3, 15: 5}
    series = {
        "exact": baseline | {29: 12},
        "below": baseline | {29: 11},
        "early": {1: 1, 28: 50},
        "small": {1: 1, 30: 9, 31: 10},
    }
    rows = [
        row for project, counts in series.items() for row in downloads(counts, project)
    ]
    assert run(analyses.download_spikes, file_downloads=rows) == [
        ("exact", january_date(29), 12, 4.0),
        ("small", january_date(31), 10, 0.0),
    ]


def test_market_share_ranks_ties_equally_and_includes_packages_without_downloads(run):
    rows = [
        *downloads({1: 2}, "a"),
        *downloads({31: 2}, "b"),
        *downloads({9: 1}, "c"),
        *downloads({32: 9}, "A"),
    ]
    result = run(
        analyses.tracked_market_share,
        file_downloads=rows,
        tracked_packages=[{"package": name} for name in "abcd"],
    )
    assert result == [
        (january_date(1), *row)
        for row in [
            ("a", 2, 0.4, 1),
            ("b", 2, 0.4, 1),
            ("c", 1, 0.2, 3),
            ("d", 0, 0.0, 4),
        ]
    ]


def test_release_adoption_requires_strict_majority_and_limits_early_share_to_14_days(
    run,
):
    rows = [
        *downloads({1: 1, 14: 2}, version="old"),
        *downloads({1: 1, 14: 1, 15: 1}, version="new"),
        *downloads({20: 1}, version=None),
    ]
    expected = [
        ("alpha", "new", january_date(1), 3, 0.4, 14),
        ("alpha", "old", january_date(1), 3, 0.6, 13),
    ]
    assert run(analyses.release_adoption, file_downloads=rows) == expected


def test_top_values_break_ties_by_code_point_with_null_last(run):
    rows = [
        download("2025-01-01", country_code=code, details={"cpu": code and "x"})
        for code in [None, *"zzabcdefghZ"]
    ]
    result = run(analyses.top_dimension_values, file_downloads=rows)
    assert (
        "".join(
            value for dimension, _, value, _ in result if dimension == "country_code"
        )
        == "zZabcdefgh"
    )
    assert [row[1:] for row in result if row[0] == "cpu"] == [
        (1, "x", 11),
        (2, None, 1),
    ]


def test_python_support_floor_accepts_exactly_95_percent_coverage(run):
    versions_by_project = {
        "exact": ["3.9.1", "3", " 3.8.1", *["3.10.0rc1"] * 19],
        "short": ["3.09", *["3.10"] * 18],
    }
    rows = [
        download("2025-01-05", project, python=python)
        for project, versions in versions_by_project.items()
        for python in versions
    ]
    expected = [
        ("exact", january_date(1), 20, "3.10", 19),
        ("short", january_date(1), 19, "3.9", 19),
    ]
    assert run(analyses.python_support_floor, file_downloads=rows) == expected


def test_rollup_depth_distinguishes_null_platform_from_subtotal(run):
    rows = [
        *downloads({1: 3}, details={"system": {"name": "Linux"}, "cpu": "arm64"}),
        *downloads({1: 1}),
    ]
    assert run(analyses.platform_breakdown, file_downloads=rows) == [
        (0, None, None, None, 4, None),
        (1, "alpha", None, None, 4, 1.0),
        *[(2, "alpha", None, None, 1, 0.25), (2, "alpha", "Linux", None, 3, 0.75)],
        *[(3, "alpha", None, None, 1, 1.0), (3, "alpha", "Linux", "arm64", 3, 1.0)],
    ]


def test_installer_mix_groups_null_installers_and_treats_null_ci_flag_as_false(run):
    rows = [
        download(None, None, details={"installer": {"name": "pip"}, "ci": ci})
        for ci in (True, False, None)
    ]
    rows.append(download(None, None, file={"type": "bdist_wheel"}))
    assert run(analyses.installer_ci_mix, file_downloads=rows) == [
        (None, None, 1, 0, 1, 0.25),
        (None, "pip", 3, 1, 0, 0.75),
    ]


def star(user: str, moment: str | None = None) -> dict:
    return {"starredAt": moment, "node": {"id": user}}


def test_star_history_fills_missing_months_and_uses_latest_fetch(run):
    initial_stars = [
        star("a", "2024-11-30T23:59:59Z"),
        star("b", "2024-12-01T00:00:00Z"),
        star("c", "2024-12-01T00:00:00Z"),
    ]
    pages = [
        graphql_page(1, initial_stars, "stargazers"),
        graphql_page(2, [star("b", "2025-01-01T00:00:00Z"), star("c")], "stargazers"),
    ]
    expected = [
        (date(2024, 11, 1), 1, 1),
        (date(2024, 12, 1), 0, 1),
        (january_date(1), 1, 2),
    ]
    assert (
        run(
            forge.star_history, "month", "new_stars", "total_stars", graphql_pages=pages
        )
        == expected
    )


def test_withdrawn_stars_are_detected_only_by_later_complete_crawl(run):
    def build_crawl(crawl_id: int, users: str) -> list[dict]:
        first_page = graphql_page(
            2 * crawl_id, list(map(star, users)), "stargazers", "end", crawl_id=crawl_id
        )
        return [
            first_page,
            graphql_page(
                2 * crawl_id + 1, [], "stargazers", crawl_id=crawl_id, page_after="end"
            ),
        ]

    assert run(
        forge.withdrawn_stars,
        "id",
        graphql_pages=[
            *build_crawl(1, "abc"),
            *build_crawl(2, "a"),
            build_crawl(3, "c")[0],
        ],
    ) == [("b",)]


def test_first_response_excludes_bot_author_and_earlier_comments_and_interpolates_median(
    run,
):
    def build_post(
        login: str | None, second: int, *comments: dict, **overrides
    ) -> dict:
        return {
            "author": {"login": login},
            "createdAt": f"2025-01-01T00:00:{second}Z",
            "comments": {"nodes": comments},
            **overrides,
        }

    issues = [
        build_post(
            "me",
            20,
            build_post("x", 19),
            build_post("me", 21),
            build_post("ci[bot]", 22),
            build_post(None, 23),
            build_post("x", 25),
            number=1,
        ),
        build_post(
            None,
            20,
            build_post("x", 20),
            number=2,
            state="MERGED",
            closedAt="2025-01-01T00:01:20Z",
        ),
        build_post("me", 20, number=3),
    ]
    assert run(forge.issue_first_response, graphql_pages=[graphql_page(1, issues)]) == [
        ("org", "tool", "issues", 3, 2, 1, 2.5, 60.0)
    ]


def test_issue_closed_at_monday_midnight_is_open_at_end_of_previous_week(run):
    timestamps = [
        ("2023-01-01T00:00:00Z", None),
        ("2025-01-05T23:59:59Z", "2025-01-06T00:00:00Z"),
        ("2025-01-02T00:00:00Z", "2025-01-01T00:00:00Z"),
    ]
    issues = [
        {"number": n, "createdAt": created, "closedAt": closed}
        for n, (created, closed) in enumerate(timestamps)
    ]
    result = run(
        forge.issue_backlog,
        "week_start_date",
        "opened",
        "closed",
        "open_at_end",
        graphql_pages=[graphql_page(1, issues)],
    )
    assert len(result) == 28
    assert [row for row in result if row[1:] != (0, 0, 1)] == [
        (january_date(-1), 1, 0, 2),
        (january_date(6), 0, 1, 1),
    ]


def test_retention_uses_calendar_months_and_excludes_bots_and_stars(run):
    activity = [
        ("a", "2024-12-31 23:59"),
        ("a", "2025-01-01"),
        ("a", "2025-01-02"),
        ("b", "2024-12-01"),
        ("c[bot]", "2024-12-01"),
    ]
    events = [
        event(n, created_at, actor_login=actor)
        for n, (actor, created_at) in enumerate(activity)
    ]
    events += [
        event(8, "2025-01-01", actor_login="b", type="WatchEvent"),
        event(3, "2025-01-01", "2025-02-02", actor_login="b"),
    ]
    result = run(forge.contributor_retention, repo_events=events)
    assert [row[2:] for row in result] == [
        (date(2024, 12, 1), 0, 2, 2, 1.0),
        (date(2024, 12, 1), 1, 1, 2, 0.5),
    ]


def test_rate_limit_usage_includes_cost_of_failed_calls(run):
    def build_page_with_cost(page_id: int, cost: int, **extra_fields) -> dict:
        return graphql_page(
            page_id,
            [],
            body=json.dumps(
                {
                    "data": {"rateLimit": {"cost": cost, "remaining": 90 - cost}},
                    **extra_fields,
                }
            ),
        )

    pages = [
        build_page_with_cost(1, 1),
        build_page_with_cost(1, 1),
        build_page_with_cost(2, 5, errors=[]),
        graphql_page(3, [], status=502, body="<html>"),
    ]
    assert run(
        forge.rate_limit_usage,
        "calls",
        "failed_calls",
        "cost",
        "lowest_remaining",
        graphql_pages=pages,
    ) == [(3, 2, 6, 85)]


def test_null_text_comments_are_counted_but_excluded_from_mean_sentiment(run):
    samples = [
        ("2025-01-06", "good"),
        ("2025-01-12", "so-so"),
        ("2025-01-12", None),
        ("2025-01-13", None),
    ]
    comments = [
        {"comment_id": n, "story_id": 1, "created_at": at(day), "comment_text": text}
        for n, (day, text) in enumerate(samples)
    ]
    result = run(
        signals.keyword_sentiment,
        story_hits=[{"story_id": 1, "tool_name": "Tool"}] * 2,
        comment_hits=comments,
    )
    assert result == [
        ("Tool", january_date(6), 3, 1, 0, 0.5),
        ("Tool", january_date(13), 1, 0, 0, None),
    ]


def test_scorecard_reports_shared_repository_and_keyword_metrics_for_each_package(run):
    result = run(
        signals.adoption_scorecard,
        tracked_packages=[
            TRACKED_PACKAGE,
            TRACKED_PACKAGE | {"package": "beta"},
            {"package": "bare"},
        ],
        file_downloads=downloads({6: 1, 12: 1}),
        repo_events=[
            *[event(1, "2025-01-06", type="WatchEvent")] * 2,
            event(2, "2025-01-12 23:59", type="ForkEvent"),
        ],
        story_hits=[
            {"story_id": 1, "tool_name": name, "created_at": at("2025-01-07")}
            for name in ("Tool", "Tool", None)
        ],
        interest_pulls=[
            interest_pull(january_date(6), 10),
            interest_pull(january_date(6), 10),
            interest_pull(january_date(7), 40),
            interest_pull(january_date(8), None),
        ],
    )
    assert len(result) == 3 * 28
    expected = [
        ("alpha", january_date(6), 2, 1, 1, 1, 25.0),
        ("beta", january_date(6), 0, 1, 1, 1, 25.0),
    ]
    assert [row for row in result if row[2:] != (0, 0, 0, 0, None)] == expected


def test_interest_download_correlation_detects_two_day_lag(run):
    pulls = [
        interest_pull(january_date(1), 10),
        interest_pull(january_date(2), 5),
        interest_pull(january_date(2), 30, 2),
        interest_pull(january_date(3), 20),
        interest_pull(january_date(4), None),
    ]
    tables = {
        "tracked_packages": [TRACKED_PACKAGE, {"package": "bare"}],
        "file_downloads": downloads({3: 1, 4: 3, 5: 2}),
    }
    result = run(
        signals.interest_download_correlation,
        "lag_days",
        "pairs",
        "correlation",
        interest_pulls=pulls,
        **tables,
    )
    assert (result[2], result[5], len(result)) == (
        (2, 3, pytest.approx(1)),
        (5, 3, None),
        8,
    )


def test_pulls_are_rescaled_using_overlap_with_previous_pull(run):
    scores = [
        {1: 100, 2: 50},
        {2: 25, 3: 100},
        {},
        {3: 50, 4: 25},
        {1: None, 2: 0, 5: 0},
        {5: 9, 6: 3},
    ]
    pulls = [
        interest_pull(january_date(day), score) | {"pulled_at": at(f"2025-02-0{n}")}
        for n, scores_by_day in enumerate(scores, 1)
        for day, score in scores_by_day.items()
    ]
    result = run(
        signals.stitch_search_interest,
        "date",
        "segment",
        "popularity",
        interest_pulls=pulls,
    )
    assert [row[1] for row in result] == [1, 2, 1, 1, 3, 3]
    assert [row[2] for row in result] == pytest.approx([50, 0, 100, 50, 100, 100 / 3])
