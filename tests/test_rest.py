"""Tests for pagination, response rules, crawling and declarative loads. All responses are synthetic."""

import json
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from tests.samples import rest_page
from tests.support import collect_column, create_df, collect_rows
from uptally.errors import DataValidationError
from uptally.operators.steps import Step
from uptally.rest import paging, requests
from uptally.rest.config import Resource, RestSource
from uptally.rest.crawl import EndpointConfig, ReplayFetcher, crawl, build_crawl_report
from uptally.rest.loader import RestLoad
from uptally.rest.records import record, select_records
from uptally.rest.rules import RemoveField, ResponseRule, apply_rules

API = "https://api.example"


@pytest.fixture
def responses(spark):
    """Return a response factory taking ``(endpoint, body[, token[, overrides]])`` tuples."""

    def make_page(response_id, endpoint, body, token=None, overrides=None):
        return rest_page(response_id, endpoint, body, token, **(overrides or {}))

    return lambda *pages: create_df(
        spark, "rest_pages", [make_page(i, *args) for i, args in enumerate(pages)]
    )


@pytest.fixture
def load(spark, responses, tmp_path):
    def make_load(load_id, resources, *pages):
        return RestLoad(
            spark,
            RestSource(API, resources),
            ReplayFetcher(responses(*pages)),
            tmp_path,
            load_id,
        )

    return make_load


def test_pagination_stops_at_total_max_page_or_invalid_token(responses):
    body = {"data": [0], "nbPages": 9, "total": 40}
    page_number_overrides = {"paginator": "page_number"}
    responses_df = responses(
        *(
            ("n", body, token, page_number_overrides)
            for token in (None, "01", "4", "-1", "1\n", "x")
        ),
        *(("o", body, token, {"paginator": "offset"}) for token in (None, "20")),
        ("empty", {"data": [], "next": "more"}),
        ("blank", {"data": [0], "next": ""}),
    )
    requests_df = requests.build_next_requests(
        responses_df, paging.build_paginator_registry(maximum_page=5), ["data"]
    )
    expected = [("n", "1", False), ("n", "2", False), ("o", "20", True)]
    assert collect_rows(requests_df, "endpoint", "next_token", "fetched") == expected


@pytest.mark.parametrize(
    ("style", "token", "url"),
    [
        (paging.OffsetPaginator(50), None, "e?limit=50"),
        (paging.PageNumberPaginator(), "2", "e?page=2"),
        (paging.JsonLinkPaginator(), "https://next", "https://next"),
        (
            paging.FallbackPaginator(
                paging.JsonLinkPaginator(), paging.CursorPaginator()
            ),
            "https://next",
            "https://next",
        ),
        (
            paging.FallbackPaginator(
                paging.JsonLinkPaginator(), paging.CursorPaginator()
            ),
            "a=",
            "e?cursor=a%3D",
        ),
    ],
)
def test_builds_url_from_page_token(spark, style, token, url):
    requests_df = EndpointConfig(paging=style).address(
        create_df(spark, "endpoint STRING, page_token STRING", [("e", token)])
    )
    assert collect_column(requests_df, "url") == [url]


def test_any_rule_can_ignore_errors_and_rewrites_preserve_other_fields(responses):
    body = {
        "out": {
            "rows": [{"email": None, "id": None}, 5, None, {"in": {"email": "x"}}],
            "n": 1.5,
        }
    }
    responses_df = responses(
        ("e", body),
        *(("e", None, None, {"status": status}) for status in (500, 403, None, 302)),
    )
    rules = [
        ResponseRule(404, ignore=True),
        ResponseRule(500, ignore=True),
        ResponseRule(200, rewrite=RemoveField("email", "out.rows")),
    ]
    results = collect_rows(
        apply_rules(responses_df, rules),
        "response_id",
        "outcome",
        "removed_fields",
        "body",
    )
    assert [row[1:3] for row in results] == [
        ("kept", 1),
        ("ignored", 0),
        *[("failed", 0)] * 2,
        ("kept", 0),
    ]
    del body["out"]["rows"][0]["email"]
    assert json.loads(results[0][3]) == body
    with pytest.raises(DataValidationError, match="^2 failed"):
        apply_rules(responses_df, rules, strict=True)


def test_child_requests_allow_null_title_but_flag_missing_title(responses):
    hits = [{"id": 1, "title": None}, "no object", {"id": 2}, {"id": None}]
    parents_df = select_records(responses(("e", {"hits": hits})), "hits")
    requests_df = requests.build_child_requests(
        parents_df, f"{API}/", "/of/{id}", "story", ["title"]
    )
    expected = [
        (0, f"{API}/of/1", None),
        (2, None, "missing_title"),
        (3, None, "missing_id"),
    ]
    assert collect_rows(requests_df, "position", "url", "problem") == expected
    with pytest.raises(DataValidationError):
        requests.build_child_requests(parents_df, API, "/of/{id}", "story", strict=True)


@pytest.fixture
def service(responses):
    def make_page(endpoint, token, next_token, size=1):
        return endpoint, {"data": [0] * size, "next": next_token}, token

    return responses(
        ("finished", "cut off {"),
        make_page("finished", None, "2"),
        make_page("finished", "2", None),
        *(make_page("loop", *link) for link in [(None, "2"), ("2", "3"), ("3", "2")]),
        make_page("empty", None, "2", size=0),
        make_page("empty", "2", None),
        make_page("missing", None, "2"),
        make_page("failed", None, "2"),
        ("failed", "Not found", "2"),
    )


JSON_LINK_LISTING = EndpointConfig(["data"], paging.JsonLinkPaginator())
PAGINATION_OUTCOMES = [
    ("empty", 1, 0),
    ("failed", 1, 1),
    ("finished", 2, 2),
    ("loop", 3, 3),
    ("missing", 1, 1),
]


def test_crawl_reports_stop_reason_per_endpoint(service, table):
    crawl(service, JSON_LINK_LISTING, ReplayFetcher(service), table())
    assert collect_rows(build_crawl_report(table().read())) == [
        (*outcome, outcome[0]) for outcome in PAGINATION_OUTCOMES
    ]


@pytest.mark.parametrize("read_ahead", [False, True])
def test_interrupted_crawl_resumes_without_refetching(service, table, read_ahead):
    requested_pages = []

    def fetch(requests_df, endpoint_config, stop_after=None):
        if table().version == stop_after:
            raise ConnectionError
        requested_pages.extend(collect_rows(requests_df, "endpoint", "page_token"))
        return ReplayFetcher(service, read_ahead and not stop_after)(
            requests_df, endpoint_config
        )

    with pytest.raises(ConnectionError):
        crawl(
            service,
            JSON_LINK_LISTING,
            lambda *args: fetch(*args, stop_after=2),
            table(),
        )
    crawl(service, JSON_LINK_LISTING, fetch, table())
    assert (
        len(requested_pages)
        == len(set(requested_pages))
        == table().read().count()
        == 10
    )
    assert collect_rows(build_crawl_report(table().read())) == [
        (*outcome, outcome[0]) for outcome in PAGINATION_OUTCOMES
    ]


def test_crawl_iteration_reads_only_pages_from_previous_iteration(
    service, table, monkeypatch
):
    landing_table = table()
    monkeypatch.setattr(landing_table, "read", None)
    crawl(
        service,
        JSON_LINK_LISTING,
        ReplayFetcher(service, read_ahead=False),
        landing_table,
    )
    assert collect_rows(build_crawl_report(table().read())) == [
        (*outcome, outcome[0]) for outcome in PAGINATION_OUTCOMES
    ]


def test_single_iteration_crawl_fetches_only_first_pages(service, table):
    crawl(
        service,
        JSON_LINK_LISTING,
        ReplayFetcher(service, read_ahead=False),
        table(),
        max_waves=1,
    )
    assert collect_column(table().read(), "page_token") == [None] * len(
        PAGINATION_OUTCOMES
    )


def test_failed_load_retries_only_failed_pages(load):
    items = Resource("items", "items", listing=JSON_LINK_LISTING)
    first_page = f"{API}/items", {"data": [{"id": 1}], "next": "2"}
    with pytest.raises(DataValidationError):
        load(
            "only", [items], first_page, (f"{API}/items", None, "2", {"status": 503})
        ).run(strict=True)
    retry_load = load("only", [items], (f"{API}/items", {"data": [{"id": 2}]}, "2"))
    retry_load.run(strict=True)
    assert collect_column(retry_load.table(items).read(), "id") == [1, 2]


def test_parent_child_load_reports_errors_and_resumes_after_interruption(load, stopped):
    teams = Resource(
        "teams", "teams", {"state": "open"}, steps=[Step(keep=col("name") != "skipped")]
    )
    lead_config = EndpointConfig(
        single_record=True, rules=[ResponseRule(404, ignore=True)]
    )
    leads = Resource(
        "leads",
        "teams/{id}/lead",
        listing=lead_config,
        parent="teams",
        carried=["name"],
    )
    team_names = {1: "one", 2: "gone", 3: "broken", 4: "skipped", None: "no id"}
    job = load(
        "first",
        [leads, teams],
        (
            f"{API}/teams?state=open",
            [{"id": team_id, "name": name} for team_id, name in team_names.items()],
        ),
        (f"{API}/teams/1/lead", {"login": "a", "_teams_name": "own", "roles": ["x"]}),
        (f"{API}/teams/2/lead", None, None, {"status": 404}),
        (f"{API}/teams/3/lead", None, None, {"status": 500}),
    )
    with pytest.raises(DataValidationError, match="^2 problems with leads"):
        job.run(strict=True)
    stopped(job.run, before_commit_of=job.table(leads))
    job.run()
    job.run()
    assert job.table(teams).read().count() == 4
    assert collect_rows(job.table(leads).read(), "login", "_teams_name") == [
        ("a", "one")
    ]
    assert collect_column(job.table(leads, "leads__roles").read(), "value") == ["x"]
    assert collect_rows(job.problems(leads), "status", "problem") == [
        (None, "missing_id"),
        (500, "failed"),
    ]


def test_incremental_merge_binds_cursor_and_replaces_child_rows(load):
    cursor = requests.CursorParams(
        "seq", "from", initial=0, convert=lambda value: value
    )
    items = Resource("items", "items", write="merge", key=["id"], cursor=cursor)
    initial_records = [
        {"id": 1, "seq": 1, "tags": ["old"]},
        {"id": 2, "seq": 5, "tags": ["kept"]},
        {"seq": 9},
    ]
    first_load = load("first", [items], (f"{API}/items?from=0", initial_records))
    first_load.run()
    assert collect_rows(first_load.problems(items), "position", "problem") == [
        (2, "missing_id")
    ]

    boundary_records = [
        {"id": 2, "seq": 5, "tags": []},
        {"id": 3, "seq": 5},
        {"id": 4, "seq": 4},
    ]
    updated_records = [
        {"id": 1, "seq": 6, "tags": ["passing"]},
        {"id": 1, "seq": 7, "tags": [], "note": "new"},
    ]
    second_load = load(
        "second", [items], (f"{API}/items?from=5", boundary_records + updated_records)
    )
    second_load.run()
    assert collect_rows(second_load.table(items).read(), "id", "seq", "note") == [
        (1, 7, "new"),
        (2, 5, None),
        (3, 5, None),
    ]
    assert collect_column(second_load.table(items, "items__tags").read(), "value") == [
        "kept"
    ]


@pytest.mark.parametrize(
    ("path", "expected"),
    [
        ("groups[*].item", [(0, 1), (2, 2)]),
        ("$.groups[*].parts[*]", [(0, 3), (1, 4), (2, 5)]),
        ("groups[*].parts[0]", [(0, 3), (2, 5)]),
        ("groups[-1].parts", [(0, 5)]),
        ("groups[7].parts", []),
    ],
)
def test_data_paths_support_wildcards_and_indexes(responses, path, expected):
    groups = [
        {"item": {"id": 1}, "parts": [{"id": 3}, {"id": 4}]},
        None,
        {"item": {"id": 2}, "parts": [{"id": 5}]},
    ]
    records_df = select_records(responses(("e", {"groups": groups})), path)
    assert (
        collect_rows(records_df.select("position", record()["id"].integer()))
        == expected
    )


def test_tracks_descending_cursor_per_endpoint_and_skips_incomplete_endpoints(
    spark, load
):
    cursor = requests.CursorParams(
        "seq", "to", initial=9, convert=lambda value: value, direction="falling"
    )
    items = Resource(
        "items",
        "items",
        listing=JSON_LINK_LISTING,
        write="merge",
        key=["_listing", "id"],
        cursor=cursor,
    )
    endpoints = {"items": create_df(spark, "endpoint STRING", [("a",), ("b",)])}

    def make_page(endpoint, *records, token=None, next_token=None):
        return (
            endpoint,
            {
                "data": [
                    dict(zip(("id", "seq", "note"), values)) for values in records
                ],
                "next": next_token,
            },
            token,
        )

    pages = make_page("a?to=9", (1, 5, "last"), (3, 10), (4,), token="2"), make_page(
        "a?to=9", (2, 6), (1, 5), next_token="2"
    )
    first_load = load(
        "first", [items], *pages, make_page("b?to=9", (1, 1), next_token="lost")
    )
    first_load.run(endpoints)
    assert collect_column(first_load.problems(items), "problem") == [
        "missing",
        "missing_seq",
    ]
    load(
        "second",
        [items],
        make_page("a?to=5", (1, 5, "again"), (2, 3), (2, 4)),
        make_page("b?to=9", (1, 8)),
    ).run(endpoints)
    stored_rows = collect_rows(
        first_load.table(items).read(), "_listing", "id", "seq", "note", "_since"
    )
    assert stored_rows == [
        ("a", 1, 5, "last", "9"),
        ("a", 2, 3, None, "5"),
        ("b", 1, 8, None, "9"),
    ]


def test_empty_source_creates_no_tables(load):
    teams = Resource("teams", "teams", write="merge", key=["id"])
    job = load(
        "first",
        [teams, Resource("members", "teams/{id}", parent="teams")],
        (f"{API}/teams", []),
    )
    job.run(strict=True)
    assert not job.table(teams).exists and job.problems(teams).isEmpty()


def test_replace_mode_overwrites_routed_tables(load):
    items = Resource("items", "items", write="replace", table_name=col("kind"))
    load("first", [items], (f"{API}/items", [{"kind": "old"}])).run()
    second_load = load("second", [items], (f"{API}/items", [{"kind": "a"}, {}]))
    second_load.run()
    assert collect_column(second_load.table(items).read(), "table_name") == [
        "a",
        "unknown",
    ]


@pytest.mark.parametrize(
    ("mode", "expected"),
    [("discard_row", [0, 1]), ("discard_value", [0, 1, 2, 3, 4, 5])],
)
def test_schema_drift_modes_apply_after_first_load(load, mode, expected):
    items = Resource("items", "items", on_drift=mode)
    load(
        "first", [items], (f"{API}/items", [{"id": 0, "n": 1, "parts": [{"a": 1}]}])
    ).run()
    drift_cases = [
        {"extra": None, "more": []},
        {"extra": 1},
        {"n": "text"},
        {"parts": [{"b": 1}]},
        {"more": [1]},
    ]
    page = f"{API}/items", [
        {"id": item_id, **fields} for item_id, fields in enumerate(drift_cases, start=1)
    ]
    with pytest.raises(DataValidationError, match="frozen"):
        load("second", [replace(items, on_drift="freeze")], page).run()
    second_load = load("second", [items], page)
    second_load.run()
    stored_df = second_load.table(items).read()
    assert collect_column(stored_df, "id") == expected
    assert [name for name in stored_df.columns if name[0] != "_"] == ["id", "n"]


def test_rejects_invalid_configuration():
    child = Resource("child", "of/{id}", parent="absent")
    with pytest.raises(ValueError, match="unknown parent"):
        RestSource(API, [child]).parents_first()
    with pytest.raises(ValueError, match="has none"):
        replace(child, parent=None)
    with pytest.raises(ValueError, match="needs a key"):
        replace(child, write="merge")
