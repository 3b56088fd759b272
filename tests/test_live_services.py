"""Tests for external API clients, using fake transports and dummy credentials."""

import io
import json
from datetime import date
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark.sql.functions import get_json_object, lit, struct, to_json

from tests.support import collect_column, create_df, collect_rows
from uptally.community import entries, interest, live, reactions
from uptally.community.hosted import HostedScorer
from uptally.errors import DataValidationError
from uptally.functions.urls import with_params
from uptally.sources import graphql, http
from uptally.sources.http import HttpClient, HttpResponse

API = "https://api.example"


def make_client(transport, **options) -> HttpClient:
    return HttpClient(
        API,
        workers=2,
        requests_per_second=10_000,
        backoff_seconds=0,
        transport=transport,
        **options,
    )


def ok(body) -> HttpResponse:
    return HttpResponse(200, {}, json.dumps(body))


@pytest.fixture
def tracked(spark):
    rows = [
        ("a", "org", "to#ol", "Tö ol"),
        ("b", "org", "to#ol", "Tö ol"),
        ("c", None, None, None),
    ]
    return create_df(spark, "tracked_packages", rows)


@pytest.fixture
def clock(monkeypatch):
    """Patch the HTTP module with a fake clock that advances only on sleep, for checking request timing."""

    class FakeClock:
        now = 0.0

        def sleep(self, seconds):
            self.now += seconds

        def time(self):
            return self.now

        monotonic = time

    monkeypatch.setattr(http, "time", FakeClock())
    return http.time


def test_retries_respect_throttling_backoff_and_rate_limit_headers(clock):
    limit_headers = {"x-ratelimit-remaining": "0", "x-ratelimit-reset": "500"}
    responses = [
        None,
        HttpResponse(503, {}, ""),
        HttpResponse(429, {"retry-after": "60"}, ""),
        HttpResponse(403, limit_headers, ""),
        ok(1),
    ]
    call_times = []

    def transport(*_):
        call_times.append(clock.now)
        if response := responses.pop(0):
            return response
        raise TimeoutError

    client = HttpClient(API, workers=4, requests_per_second=8, transport=transport)
    assert client.answer(f"{API}/x") == ok(1)
    assert call_times == [0, 1.5, 4, 64.5, 500]


@pytest.mark.parametrize(("status", "calls"), [(404, 1), (500, 5)])
def test_only_transient_failures_are_retried(status, calls):
    requests = []
    response = make_client(
        lambda *request: requests.append(request) or HttpResponse(status, {}, "")
    ).answer(API)
    assert (response.status, len(requests)) == (status, calls)


def test_credentials_are_sent_only_to_same_origin():
    # The username and password are dummy values.
    client = make_client(
        lambda _url, _payload, headers: ok(headers),
        headers=http.basic_auth("user", "secret"),
    )
    assert client.answer(f"{API}/x") == ok({"Authorization": "Basic dXNlcjpzZWNyZXQ="})
    for untrusted_url in (
        f"{API}.other.example/x",
        "http://api.example/x",
        "file:///x",
        "https://[x",
    ):
        assert client.answer(untrusted_url) is None


def test_http_error_returns_response_and_credentials_do_not_follow_redirects(
    monkeypatch,
):
    def fake_urlopen(request, timeout):
        assert (request.get_method(), request.unredirected_hdrs, timeout) == (
            "POST",
            {"Key": "made-up"},
            60,
        )
        raise HTTPError(
            request.full_url,
            429,
            "busy",
            {"Retry-After": "3"},
            io.BytesIO(request.data),
        )

    monkeypatch.setattr(http, "urlopen", fake_urlopen)
    assert http.send(API, '"é"', {"Key": "made-up"}) == HttpResponse(
        429, {"retry-after": "3"}, '"é"'
    )


def test_live_ingestion_populates_raw_tables(spark, tracked, tmp_path):
    def fake_events_api(url):
        page = int(urlsplit(url).query or 0)
        events = [
            {
                "id": page,
                "created_at": f"{2025 - page}-06-01T00:00:00Z",
                "payload": {"size": 1},
            }
        ]
        return HttpResponse(
            200, {"link": f'<{API}/more?{page + 1}>; rel="next"'}, json.dumps(events)
        )

    def fake_forge_api(url, payload, headers):
        assert headers == {"Authorization": "Bearer made-up"}
        if url != f"{API}/graphql":
            return fake_events_api(url)
        request = json.loads(payload)
        if (
            'node_0: node(id: "c\\"1") { ... on IssueComment { id reactions(first: 100)'
            in request["query"]
        ):
            return ok(
                {"data": {"node_0": {"id": 'c"1', "reactions": {"totalCount": 3}}}}
            )
        assert request["variables"]["repository_name"] == "to#ol"
        if "issues(first: 100" not in request["query"]:
            return ok({"errors": ["only issues here"]})
        page = int(request["variables"]["after"] or 0)
        issue = {
            "number": page,
            "comments": {
                "nodes": [{"id": 'c"1', "reactionGroups": [{"createdAt": ""}]}]
            },
        }
        connection = {
            "pageInfo": {"endCursor": str(page + 1)},
            "nodes": [issue] if page < 2 else [],
        }
        return ok({"data": {"repository": {"issues": connection}}})

    def fake_search_api(url, *_):
        params = dict(parse_qsl(urlsplit(url).query))
        if "keyword" in params:
            return ok([{"date": params["start"], "score": 7, "isPartial": True}])
        if "query" in params:
            return ok(
                {
                    "hits": [
                        {"story_id": 1, "title": params["query"], "num_comments": 21}
                    ]
                }
            )
        return ok(
            {
                "hits": [
                    {"objectID": f"1{params['page']}", "comment_text": params["tags"]}
                ]
            }
        )

    trends = live.InterestService(
        make_client(fake_search_api),
        request=lambda keyword, start, _: with_params(
            lit(API), {"keyword": keyword, "start": lit(start)}
        ),
        read=lambda row: (
            row["date"].cast("date"),
            row["score"].integer(),
            row["isPartial"].boolean(),
        ),
    )
    clients = (
        make_client(fake_forge_api, headers=http.bearer_token("made-up")),
        make_client(fake_search_api),
        trends,
    )
    live.ingest_live_pages(
        tracked, *clients, f"{tmp_path}/pass", str(tmp_path), since="2025-01-01"
    )
    table_names = (
        "graphql_pages",
        "reaction_pages",
        "repo_events",
        "story_hits",
        "comment_hits",
        "interest_pulls",
    )
    raw_dfs = [spark.read.parquet(f"{tmp_path}/{name}.parquet") for name in table_names]
    pages_df, lookups_df, events_df, hits_df, comments_df, interest_df = raw_dfs

    assert [df.dtypes for df in raw_dfs] == [
        create_df(spark, name, []).dtypes for name in table_names
    ]
    reactions_df = reactions.comments_with_reactions(
        entries.THREADS.current(pages_df), reactions.parse_lookups(lookups_df)
    )
    assert collect_rows(reactions_df, "number", "reactions_total_count") == [
        (0, 3),
        (1, 3),
    ]
    assert collect_column(graphql.audit_crawls(pages_df), "complete") == [
        False,
        False,
        False,
        True,
    ]
    assert collect_rows(events_df, "id", "payload") == [
        ("0", '{"size":1}'),
        ("1", '{"size":1}'),
    ]
    assert collect_rows(hits_df, "hit_rank", "title") == [(1, "Tö ol")]
    assert collect_rows(comments_df, "comment_id", "comment_text") == [
        (10, "comment,story_1"),
        (11, "comment,story_1"),
    ]
    assert collect_rows(
        interest.readings(interest_df), "date", "tool", "popularity"
    ) == [(date(2025, 1, 1), "Tö ol", 7)]


def test_hosted_scorer_requests_each_text_once_and_retries_only_failures(spark, table):
    def make_scorer(scores):
        return HostedScorer(
            make_client(
                lambda _url, payload, _headers: ok(
                    {"score": scores[json.loads(payload)["input"]]}
                )
            ),
            request_body=lambda text: to_json(struct(text.alias("input"))),
            read_score=lambda body: get_json_object(body, "$.score"),
            answers=table(),
        )

    comments_df = create_df(
        spark, "text STRING", [("fine",), ("fine",), ("poor",), (None,)]
    )
    with pytest.raises(DataValidationError, match="^1 texts"):
        make_scorer({"fine": 0.5, "poor": "no idea"})(comments_df, "text")
    scored_df = make_scorer({"poor": -1})(comments_df, "text")
    assert collect_rows(scored_df) == [
        (None, None),
        ("fine", 0.5),
        ("fine", 0.5),
        ("poor", -1),
    ]
    assert table().read().count() == 2
