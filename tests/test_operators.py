"""Tests for the generic operators, mostly checked against brute-force results on random data."""

import random
import statistics
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, isnull, lit

from tests.support import at, collect_column, create_df, collect_rows
from uptally.operators import joins, running, series
from uptally.operators.chains import find_roots, follow_chains
from uptally.operators.components import connected_components
from uptally.operators.steps import Step, apply_steps
from uptally.session import IterationCheckpointer


@pytest.fixture
def many_blocks(settings):
    settings(
        {
            "spark.sql.shuffle.partitions": 13,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


def test_running_aggregates_carry_across_blocks(spark, many_blocks):
    rng = random.Random(1)
    rows = [
        (rng.choice(["a", None]), position, rng.randint(-9, 9))
        for position in range(-30, 60)
    ]
    df = create_df(spark, "k STRING, place INT, v INT", rows)
    df = running.sum_before(df, ["k"], ["place"], "v", "total")
    df = running.max_before(df, ["k"], ["place"], "v", "peak")
    preceding = {
        position: [v for k, p, v in rows if k == key and p < position]
        for key, position, _ in rows
    }
    expected = [
        (position, sum(values), max(values, default=None))
        for position, values in preceding.items()
    ]
    assert collect_rows(df, "place", "total", "peak") == expected


def test_exact_median(spark, many_blocks):
    rng = random.Random(2)
    groups = {
        size: [rng.randint(-12, 12) for _ in range(size)] for size in range(1, 40)
    }
    rows = [
        (0, None),
        *((key, value) for key, values in groups.items() for value in [*values, None]),
    ]
    medians_df = running.exact_median(
        create_df(spark, "k INT, v BIGINT", rows), ["k"], "v"
    )
    assert collect_rows(medians_df) == [
        (key, statistics.median(values)) for key, values in groups.items()
    ]


def test_find_roots_in_deep_chains_and_cycles(spark):
    rng = random.Random(3)
    parents = {node: node - 1 for node in range(300)} | {
        400: None,
        401: 401,
        402: 403,
        403: 402,
    }
    parents |= {
        node: rng.choice([*range(400, 404), *range(500, 620)])
        for node in range(500, 600)
    }

    def find_expected_root(node):
        for depth in range(len(parents)):
            if parents[node] not in parents:
                return node, depth
            node = parents[node]
        return None, None

    roots_df = find_roots(
        create_df(spark, "node INT, parent INT", list(parents.items()))
    )
    assert collect_rows(roots_df, "node", "root", "depth") == [
        (node, *find_expected_root(node)) for node in parents
    ]


@pytest.mark.parametrize("short_chain", [0, 6, 500])
def test_follow_chains_stops_at_gaps_and_cycles(spark, short_chain):
    rng = random.Random(4)
    chains = {
        0: {None: "1"} | {str(n): str(n + 1) for n in range(1, 64)},
        1: {"no start": "no start"},
    }
    for group in range(2, 60):
        tokens = [None, *map(str, range(rng.randint(0, 12)))]
        chains[group] = {token: rng.choice([*tokens, "dangling"]) for token in tokens}

    def traverse(links):
        path = [None] if None in links else []
        while path and links[path[-1]] in links and links[path[-1]] not in path:
            path.append(links[path[-1]])
        return path

    rows = [(group, *link) for group, links in chains.items() for link in links.items()]
    links_df = create_df(spark, "g INT, here STRING, there STRING", rows)
    visited_df = follow_chains(
        links_df, ["g"], "here", "there", isnull("here"), short_chain
    )
    expected = [
        (group, *step)
        for group in chains
        for step in enumerate(traverse(chains[group]))
    ]
    assert collect_rows(visited_df, "g", "step", "here") == expected


def test_connected_components(spark):
    rng = random.Random(5)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((rng.randint(60, 159), rng.randint(60, 159)) for _ in range(60)),
    ]
    components = {node: {node} for node in range(160)}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    components_df = connected_components(
        spark.range(160).toDF("node"), create_df(spark, "node LONG, other LONG", edges)
    )
    assert collect_rows(components_df) == [
        (node, min(component)) for node, component in components.items()
    ]


def test_fill_gaps_extends_series_without_truncating(spark):
    rows = [("a", date(2024, 12, 1), 5), ("a", date(2025, 3, 1), 7)]
    counts_df = create_df(spark, "k STRING, month DATE, n INT", rows)
    filled_df = series.fill_gaps(
        counts_df, ["k"], "month", "month", date(2024, 11, 1), date(2025, 1, 1)
    )
    monthly_counts = [(month.month, n) for _, month, n in collect_rows(filled_df)]
    assert monthly_counts == [(11, 0), (12, 5), (1, 0), (2, 0), (3, 7)]


def test_monthly_batches_use_utc_month_boundaries(spark):
    timestamps = [
        (at("2025-02-01"),),
        (at("2025-01-31 23:59:59"),),
        (at("2025-02-28 23:00"),),
    ]
    batches = series.split_by_month(create_df(spark, "t TIMESTAMP", timestamps), "t")
    assert [batch.count() for batch in batches] == [1, 2]


@pytest.mark.parametrize("listed", [0, 3, joins.MAX_LITERALS + 5])
def test_filter_by_values_with_short_and_long_lists(spark, listed):
    assert (
        joins.filter_by_values(spark.range(2_000), "id", spark.range(listed)).count()
        == listed
    )


def test_steps_filter_before_mapping(spark):
    def negate(batches):
        return (-batch for batch in batches)

    steps = [
        Step(keep=col("id") < 3, assign={"id": col("id") * 10}),
        Step(
            keep=col("id") > 5, transform=lambda df: df.mapInPandas(negate, "id LONG")
        ),
    ]
    assert collect_column(apply_steps(spark.range(9), steps), "id") == [-20, -10]


def test_iterative_job_keeps_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer(spark, "test")
    first_df, _ = checkpointer.store(spark.range(3), lit(True))
    stale_file = Path(urlparse(first_df.inputFiles()[0]).path)
    second_df, count = checkpointer.store(
        first_df.select((col("id") + 1).alias("id")), col("id") > 1
    )
    assert (collect_column(second_df, "id"), count, stale_file.exists()) == (
        [1, 2, 3],
        2,
        False,
    )
