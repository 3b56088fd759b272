"""Repository tables, events and the analyses built on them."""

import json
import random
from itertools import combinations, count

import pytest

from tests.samples import event, graphql_page
from tests.support import (
    at,
    collect_column,
    with_read_counter,
    create_df,
    is_cache_filled,
    collect_rows,
)
from uptally.community import ecosystems, forge, reactions, typed_events
from uptally.community.entries import RESOURCES
from uptally.errors import DataValidationError
from uptally.operators import layout, overlap
from uptally.operators.overlap import find_overlapping_sets
from uptally.sinks.table import Table
from uptally.sources import graphql

REACTION_NODES = [None, {"createdAt": None}, {"createdAt": "2025-01-01T00:00:00Z"}]


@pytest.fixture
def pages(spark):
    return lambda *rows: create_df(spark, "graphql_pages", list(rows))


@pytest.fixture
def store(spark, tmp_path):
    return forge.ForgeStore(spark, str(tmp_path))


def thread(number, *comments, **fields):
    return {"number": number, "comments": {"nodes": list(comments)}, **fields}


def test_pages_are_classified_by_first_error(pages):
    # The failed responses are synthetic test data.
    pages_df = pages(
        graphql_page(1, [], status=None),
        graphql_page(2, [], body="<html>"),
        graphql_page(
            3,
            [],
            body='{"errors": null, "data": {"repository": {"issues": {"nodes": []}}}}',
        ),
        graphql_page(4, {}),
        graphql_page(5, [], node_type="odd.[type"),
        *[graphql_page(6, [None, {"title": '"errors":'}])] * 2,
    )
    outcomes = ["http_error", "malformed", "api_error", "malformed", "malformed"]
    expected = [(n, outcome, None) for n, outcome in enumerate(outcomes, start=1)] + [
        (6, "ok", 2)
    ]
    assert (
        collect_rows(
            graphql.build_page_report(pages_df), "page_id", "outcome", "entries"
        )
        == expected
    )
    with pytest.raises(DataValidationError, match="^1 pages"):
        graphql.build_page_report(pages_df, strict=True)


def test_sync_keeps_latest_fetch_regardless_of_run_order(pages, store):
    older_df = pages(
        graphql_page(1, [thread(1, title="old"), thread(2)]),
        graphql_page(2, [], status=502),
    )
    issue_with_count = {"number": 1, "comments": {"totalCount": 130, "nodes": [None]}}
    newer_df = pages(
        graphql_page(
            3,
            [
                thread(1, title="first place"),
                issue_with_count,
                None,
                {"title": "no number"},
            ],
        )
    )
    for batch_df in (older_df, newer_df, older_df):
        forge.sync(batch_df, store, ["issues"])
    stored_rows = collect_rows(
        store.table("issues").read(),
        "number",
        "title",
        "comments_total_count",
        "comments.body",
    )
    assert stored_rows == [(1, None, 130, [None]), (2, None, 0, [])]
    assert collect_rows(store.rejected_pages.read(), "page_id", "reason") == [
        (2, "http_error")
    ]


def test_sync_filters_to_listed_repositories(spark, pages, store):
    pages_df = pages(
        *(
            graphql_page(n, [{"id": "f"}], "forks", repository_name=str(n))
            for n in (1, 2)
        )
    )
    repositories_df = create_df(
        spark, "repository_owner STRING, repository_name STRING", [("org", "2")]
    )
    forge.sync(pages_df, store, ["forks"], repositories_df)
    assert collect_column(store.table("forks").read(), "repository_name") == ["2"]


@pytest.mark.parametrize("max_items", [None, 1])
def test_sync_parses_pages_once_before_merging(pages, store, monkeypatch, max_items):
    cached_dfs = []
    cache_filled = []
    cached = forge.cached
    run_together = forge.run_together
    monkeypatch.setattr(forge, "cached", lambda df: cached_dfs.append(df) or cached(df))
    monkeypatch.setattr(
        forge,
        "run_together",
        lambda *args: cache_filled.extend(map(is_cache_filled, cached_dfs))
        or run_together(*args),
    )
    pages_df, reads = with_read_counter(
        pages(graphql_page(1, [{"id": "f"}], "forks"), graphql_page(2, [], "forks"))
    )
    forge.sync(pages_df, store, ["forks"], max_items=max_items)
    assert (set(cache_filled), reads.value) == ({True}, 2)
    assert not {"end_cursor", "cost", "remaining"} & {
        name for df in cached_dfs for name in df.columns
    }


def test_sync_with_max_items_counts_null_entries_and_deduplicates_pages(pages, store):
    # The responses without a status or a body are synthetic test data.
    rows = [
        graphql_page(1, [{"id": "a"}, None, {"id": None}], "forks"),
        graphql_page(2, [], "forks"),
        graphql_page(3, [], "forks", body=None),
        graphql_page(4, [{"id": "failed"}], "forks", status=None),
        graphql_page(5, [{"id": "a"}, {"id": "b"}], "forks"),
        graphql_page(6, [{"id": "past the cap"}], "forks"),
        graphql_page(7, [{"id": "a"}], "forks", crawl_id=None, repository_name=None),
    ]
    for pages_df in (pages(), pages(*rows, *rows)):
        forge.sync(pages_df, store, ["forks"], max_items=4)
    stored_rows = collect_rows(
        store.table("forks").read(), "repository_name", "id", "page_id"
    )
    assert stored_rows == [(None, "a", 7), ("tool", "a", 5), ("tool", "b", 5)]
    assert collect_rows(store.rejected_pages.read(), "page_id", "reason") == [
        (3, "malformed"),
        (4, "http_error"),
    ]


@pytest.mark.parametrize(("max_items", "expected"), [(100, 120), (90, 90), (0, 150)])
def test_max_items_keeps_whole_pages_from_latest_crawl(
    pages, table, max_items, expected
):
    crawl = [
        graphql_page(n, [thread(30 * n + i) for i in range(30)], crawl_id=7)
        for n in range(1, 6)
    ]
    pages_df = pages(
        graphql_page(0, [thread(0)]), *crawl, crawl[0], graphql_page(9, [], status=500)
    )
    forge.export_latest_entries(pages_df, table(), max_items=max_items)
    assert collect_column(table().read(), "number") == list(range(30, 30 + expected))


def test_sync_comments_uses_latest_lookup_per_page_and_deletes_removed_comments(
    spark, pages, store
):
    def make_lookup(lookup_id, page_id, status=200, **counts):
        data = {
            alias: {"id": "a", "reactions": {"totalCount": count}}
            for alias, count in counts.items()
        }
        data |= {"node_0": {"id": "b", "reactions": {"totalCount": 1}}, "node_1": None}
        return lookup_id, page_id, at("2025-01-01"), status, json.dumps({"data": data})

    responses = [
        make_lookup(1, 1, node_50=1),
        make_lookup(2, 1, node_9=2, node_10=3),
        make_lookup(3, 1, 500, node_2=4),
    ]
    lookups_df = create_df(
        spark, "reaction_pages", [*responses, make_lookup(4, 2, node_2=5)]
    )
    issue = thread(
        1,
        {"id": "a", "reactionGroups": REACTION_NODES},
        {"id": "b", "reactionGroups": REACTION_NODES[:2]},
    )
    for page in (
        graphql_page(1, [issue, thread(2, {"id": "c"})]),
        graphql_page(2, [thread(2)]),
    ):
        forge.sync_comments(pages(page), lookups_df, store)
    assert collect_rows(
        store.comments.read(), "comment_id", "reactions_total_count"
    ) == [("a", 3), ("b", None)]
    assert collect_column(store.rejected_lookups.read(), "lookup_id") == [3]


def test_reaction_requests_deduplicate_ids_in_first_seen_order(pages):
    a, b, c = (
        {"id": comment_id, "reactionGroups": REACTION_NODES} for comment_id in "abc"
    )
    entries = [
        thread(1, c, None, {"id": "b"}, a),
        None,
        {},
        thread(2, c, b, {"reactionGroups": REACTION_NODES}),
    ]
    requests_df = reactions.lookup_requests(
        pages(graphql_page(1, entries), graphql_page(2, [])), batch_size=2
    )
    assert collect_rows(requests_df) == [(1, 0, ["c", "a"]), (1, 1, ["b"])]


def test_crawl_audit_stops_at_empty_pages_cycles_and_gaps(pages):
    pages_df = pages(
        graphql_page(1, [None], end_cursor="a"),
        graphql_page(2, [], end_cursor="b", page_after="a"),
        graphql_page(3, [], page_after="a", status=500),
        graphql_page(4, [{}], page_after="b"),
        graphql_page(5, [{}], end_cursor="a", crawl_id=2),
        graphql_page(6, [{}], end_cursor="a", page_after="a", crawl_id=2),
        graphql_page(7, [{}], end_cursor="b", page_after="a", crawl_id=3),
    )
    expected = [(1, 2, 1, True, None), (2, 2, 2, False, "a"), (3, 0, 0, False, None)]
    assert collect_rows(graphql.audit_crawls(pages_df)) == expected


def test_each_event_type_gets_own_columns_and_child_tables_without_duplicates(
    spark, tmp_path, stopped
):
    store = typed_events.TypedEventStore(spark, str(tmp_path))

    def load(*rows: tuple) -> None:
        events = [
            event(n, None, type=event_type, payload=json.dumps(payload))
            for n, event_type, payload in rows
        ]
        typed_events.load_typed_events(create_df(spark, "repo_events", events), store)

    batch = (
        1,
        "Push",
        {"pushSize": 1, "commits": [{"by": {"name": "n", "more": {}}}, "x", None]},
    ), (2, None, [1])
    stopped(lambda: load(*batch), before_commit_of=store.table("Push"))
    load(
        (1, "Push", {"again": 1}),
        (3, "Push", {"pushSize": 1.0, "new": True, "commits": []}),
        (4, None, {"pushSize": "a"}),
    )
    assert collect_rows(typed_events.payload_columns(store)) == [
        ("Push", "new", "bool", 2, 1, 1),
        ("Push", "pushSize", "double", 2, 2, 1),
        ("Push__commits", "by__more", "complex", 3, 1, None),
        ("Push__commits", "by__name", "text", 3, 1, 1),
        ("Push__commits", "value", "text", 3, 1, 1),
        ("unknown", "pushSize", "text", 2, 1, 1),
    ]
    commits_df = store.table("Push", "Push__commits").read()
    assert collect_rows(commits_df, "_root_id", "_position", "by__name") == [
        ("1", 0, "n"),
        ("1", 1, None),
        ("1", 2, None),
    ]
    assert collect_column(store.malformed.read(), "id") == ["2"]


def load_issue_events(spark, root, *batches: list[str]) -> typed_events.TypedEventStore:
    store = typed_events.TypedEventStore(spark, str(root))
    ids = count(1)
    for payloads in batches:
        events = [
            event(next(ids), None, type="Issues", payload=payload)
            for payload in payloads
        ]
        typed_events.load_typed_events(create_df(spark, "repo_events", events), store)
    return store


def test_typed_load_reads_input_once_and_profiles_all_types_in_one_pass(
    spark, tmp_path, monkeypatch
):
    store = load_issue_events(spark, tmp_path, ["{}"])
    profile_calls = []
    value_kinds = layout.value_kinds
    monkeypatch.setattr(
        layout,
        "value_kinds",
        lambda *args: profile_calls.append(args) or value_kinds(*args),
    )
    rows = [
        event(2, None, type="A", payload='{"v": 1}'),
        event(3, None, type="B", payload='{"v": "x"}'),
    ]
    events_df, reads = with_read_counter(create_df(spark, "repo_events", rows))
    typed_events.load_typed_events(events_df, store)
    assert [
        collect_column(store.table(event_type).read(), "v") for event_type in "AB"
    ] == [[1], ["x"]]
    assert (reads.value, len(profile_calls)) == (2, 1)


def test_payload_report_reads_each_typed_table_once(spark, tmp_path, monkeypatch):
    store = load_issue_events(spark, tmp_path, ['{"v": 1}', "{}"])
    stored_df, reads = with_read_counter(store.table("Issues").read())
    monkeypatch.setattr(Table, "read", lambda _: stored_df)
    assert collect_rows(typed_events.payload_columns(store)) == [
        ("Issues", "v", "bigint", 2, 1, 1)
    ]
    assert reads.value == 2


def test_typed_tables_account_for_irregular_rows_and_deduplicate_by_id(spark, tmp_path):
    # The malformed payload and the event without an id are synthetic test data.
    store = typed_events.TypedEventStore(spark, str(tmp_path))
    no_id = event(0, None, id=None, payload='{"": ""}')
    first_batch = [
        no_id,
        no_id,
        event(1, None),
        event(1, None),
        event(2, None, payload="{"),
        event(3, None, type=None),
    ]
    for batch in (
        first_batch,
        [],
        [event(1, None, payload='{"again": 1}'), event(4, None, payload='{"": null}')],
    ):
        typed_events.load_typed_events(create_df(spark, "repo_events", batch), store)
    assert collect_rows(typed_events.payload_columns(store)) == [
        ("PushEvent", "", "text", 4, 1, 1)
    ]
    assert (
        collect_column(store.table("unknown").read(), "id"),
        collect_column(store.malformed.read(), "id"),
    ) == (["3"], ["2"])


def test_wide_payload_is_reported_without_displacing_common_columns(spark, tmp_path):
    # The issues are synthetic test data.
    issues = [
        {"number": n, "title": "t", "labels": [{"name": "a"}, {"name": f"b{n}"}]}
        for n in range(3)
    ]
    issues.append({"number": 3, "by_id": {f"k{n}": n for n in range(1_001)}})
    store = load_issue_events(
        spark, tmp_path, [json.dumps({"issue": issue}) for issue in issues]
    )
    expected = [
        ("Issues", "issue__number", "bigint", 4, 4, 4),
        ("Issues", "issue__title", "text", 4, 3, 1),
        ("Issues__issue__labels", "name", "text", 6, 6, 4),
        *(("Issues", f"issue__by_id__k{n}", "bigint", 4, 1, 1) for n in range(1_001)),
    ]
    assert sorted(collect_rows(typed_events.payload_columns(store))) == sorted(expected)
    assert collect_column(store.table("Issues").read(), "issue__number") == [0, 1, 2, 3]
    assert store.table("Issues", "Issues__issue__labels").read().count() == 6


@pytest.mark.parametrize("budget", [1, 7])
def test_payload_report_is_independent_of_field_budget(
    spark, tmp_path, monkeypatch, budget
):
    # The payloads are synthetic. If the budget allows, "a.late" overflows at first and gets a child table later.
    ids = {f"k{n}": {"n": n} for n in range(9)}
    first_batch = [
        json.dumps(
            {
                "a": {**ids, "late": [1.0, None, [2], {"x": [{}]}]},
                "list": [{"v": 1, **ids}, {"v": 2}, "s"],
            }
        ),
        json.dumps(
            {
                "a": 5,
                "list": [],
                'q".é': "1",
                "whole": 2.0,
                "deep": [{"in": [{"w": 3.0, "huge": 2**63}]}],
            }
        ),
        '{"a": "text", "twice": 1, "twice": {"b": true}, "far": -1e999, "empty": {}, "none": null}',
    ]
    second_batch = [
        json.dumps({"a": {"late": [n, 1]}, "whole": n, "list": {"v": "x"}})
        for n in range(3)
    ]
    expected = collect_rows(
        typed_events.payload_columns(
            load_issue_events(spark, tmp_path / "all", first_batch, second_batch)
        )
    )
    monkeypatch.setattr("uptally.operators.layout.FIELD_BUDGET", budget)
    store = load_issue_events(spark, tmp_path / "some", first_batch, second_batch)
    assert collect_rows(typed_events.payload_columns(store)) == expected


def test_keys_counts_and_flags_with_wrong_type_are_not_coerced(pages):
    entries = [
        {"number": 1, "title": "real", "closed": 7, "comments": {"totalCount": "3"}},
        {"number": 1.9},
        {"number": "2"},
    ]
    issues_df = RESOURCES["issues"].current(pages(graphql_page(1, entries)))
    assert collect_rows(
        issues_df, "number", "title", "closed", "comments_total_count"
    ) == [(1, "real", None, 0)]


@pytest.fixture(scope="module")
def audiences():
    """Return stargazer sets for 40 repositories. A few users star most of them, and many star one or two."""
    rng = random.Random(7)
    star_probs = [0.95, 0.8, 0.5, 0.3, 0.2] + [0.04] * 60
    shared_users = {
        f"r{n:02}": {f"u{i}" for i, p in enumerate(star_probs) if rng.random() < p}
        for n in range(40)
    }
    exclusive_users = {
        name: {f"{name}-{i}" for i in range(rng.choice([1, 1, 4, 12]))}
        for name in shared_users
    }
    return {name: users | exclusive_users[name] for name, users in shared_users.items()}


@pytest.fixture
def stars(spark, audiences):
    rows = [("org", name, user) for name, users in audiences.items() for user in users]
    return create_df(
        spark, "repository_owner STRING, repository_name STRING, id STRING", rows * 2
    )


@pytest.mark.parametrize("hub_degree", [1, 15, 100])
def test_similar_repositories_are_exact_for_any_hub_degree(
    stars, audiences, hub_degree
):
    expected = []
    for name, users_a in audiences.items():
        others = [
            (other, users_b) for other, users_b in audiences.items() if other != name
        ]
        scored = [
            (
                -len(users_a & users_b) / len(users_a | users_b),
                other,
                len(users_a & users_b),
            )
            for other, users_b in others
        ]
        top_matches = sorted(entry for entry in scored if entry[2] >= 2)[:3]
        expected += [
            (name, rank, other, shared)
            for rank, (_, other, shared) in enumerate(top_matches, start=1)
        ]
    similar_df = ecosystems.similar_repositories(stars, 3, hub_degree)
    assert (
        collect_rows(
            similar_df, "repository_name", "position", "other_name", "shared_users"
        )
        == expected
    )


@pytest.mark.parametrize("hub_degree", [5, 100])
def test_communities_are_exact_for_any_hub_degree(stars, audiences, hub_degree):
    groups = {name: {name} for name in audiences}
    for (repo_a, users_a), (repo_b, users_b) in combinations(audiences.items(), 2):
        if len(users_a & users_b) >= 2 and 100 * len(users_a & users_b) >= 35 * len(
            users_a | users_b
        ):
            groups |= dict.fromkeys(
                groups[repo_a] | groups[repo_b], groups[repo_a] | groups[repo_b]
            )
    assert 1 < max(map(len, groups.values())) < len(groups)
    communities_df = ecosystems.repository_communities(stars, 35, hub_degree)
    expected = [(name, min(group), len(group)) for name, group in groups.items()]
    assert (
        collect_rows(
            communities_df, "repository_name", "community_name", "community_size"
        )
        == expected
    )


def test_users_who_star_everything_do_not_cause_pair_explosion(spark):
    stars_df = spark.range(3 * 2_000).selectExpr("id div 3 AS set", "id % 3 AS item")
    assert find_overlapping_sets(stars_df, nearest=5).count() <= 6 * 2_000


def test_many_distinct_hub_users_yield_few_candidates_and_exact_communities(
    spark, monkeypatch
):
    rng = random.Random(3)
    candidates = []
    find_pairs = overlap._groups_meeting
    hub_users = [f"heavy {n}" for n in range(12)]
    audiences = {
        f"r{n:03}": {*rng.sample(hub_users, 4), *(f"{n}-{i}" for i in range(100))}
        for n in range(150)
    }
    audiences |= {f"s{n}": set(rng.sample(hub_users, 3)) for n in range(8)}
    audiences["r001"] |= {f"0-{i}" for i in range(10)}
    groups = {name: {name} for name in audiences}
    for (repo_a, users_a), (repo_b, users_b) in combinations(audiences.items(), 2):
        if len(users_a & users_b) >= 2 and 100 * len(users_a & users_b) >= 5 * len(
            users_a | users_b
        ):
            groups |= dict.fromkeys(
                groups[repo_a] | groups[repo_b], groups[repo_a] | groups[repo_b]
            )

    monkeypatch.setattr(
        overlap,
        "_groups_meeting",
        lambda hubs: candidates.append(find_pairs(hubs)) or candidates[0],
    )
    rows = [("org", name, user) for name, users in audiences.items() for user in users]
    communities_df = ecosystems.repository_communities(
        create_df(
            spark, "repository_owner STRING, repository_name STRING, id STRING", rows
        ),
        5,
        10,
    )
    assert collect_rows(communities_df, "repository_name", "community_name") == [
        (name, min(group)) for name, group in groups.items()
    ]
    naive_pair_count = sum(
        sum(user in users for users in audiences.values()) ** 2 for user in hub_users
    )
    assert (
        max(map(len, groups.values())) > 1
        and candidates[0].count() < naive_pair_count / 100
    )
