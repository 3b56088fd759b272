import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import final_plan, create_df, collect_rows
from uptally.llm import queries
from uptally.llm.simhash import (
    Grids,
    _flood_fill,
    keep_one_per_group,
    near_duplicates,
    find_spanning_edges,
)


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def merged(num_nodes: int, edges) -> list[int]:
    """Label each node with the smallest index in its connected component."""
    labels = np.arange(num_nodes)
    for edge in edges:
        low, high = sorted(labels[list(edge)])
        labels[labels == high] = low
    return labels.tolist()


def groups_by_brute_force(fingerprints: list[int], distance: int = 3) -> list[int]:
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return merged(
        len(bits),
        np.argwhere(np.triu(np.bitwise_count(bits[:, None] ^ bits) <= distance, 1)),
    )


@pytest.mark.parametrize(
    ("distance", "choice", "tile_rows"),
    [(3, 0, 512), (3, 0, 4), (3, 2, 16), (4, 0, 512), (0, 0, 512)],
)
def test_components_match_brute_force_across_grid_configs(
    spark, settings, distance, choice, tile_rows
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 97})
    rng, values = random.Random(1), {0, 1, 2**63, 2**64 - 1, 2**64 - 2}
    for _ in range(150):
        value, size = rng.getrandbits(64), rng.choice([2, 2, 2, 12])
        for _ in range(size):
            values.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            )
    values = [(value + 2**63) % 2**64 - 2**63 for value in values]
    fingerprints_df = create_df(
        spark, "fingerprint BIGINT", [(value,) for value in values]
    )
    edges = set(
        collect_rows(
            find_spanning_edges(
                fingerprints_df, distance, Grids.choices(distance)[choice], tile_rows
            )
        )
    )
    assert merged(
        len(values), (map(values.index, edge) for edge in edges)
    ) == groups_by_brute_force(values, distance)


def test_dense_component_yields_sparse_edge_set(spark):
    edge_count = find_spanning_edges(spark.range(2**12).toDF("fingerprint")).count()
    assert 2**12 - 1 <= edge_count < 2**12 * 298 / 2 / 10


@pytest.mark.parametrize("tile_rows", [300, 32_768])
def test_components_match_brute_force_with_skewed_cells(spark, tile_rows):
    rng = np.random.default_rng(0)
    # The first grid's key bits rarely vary, so its cells hold hundreds of indexed and probe fingerprints.
    flip_probs = np.where(np.arange(64) // 2 % 2, 0.2, 0.03)
    flip_masks = np.packbits(
        rng.random((2_500, 64)) < flip_probs, bitorder="little"
    ).view("<i8")
    values = np.unique(flip_masks ^ 0x1234_5678_9ABC_DEF1).tolist()
    index_by_value = {value: n for n, value in enumerate(values)}
    df = create_df(spark, "fingerprint BIGINT", list(zip(values)))
    edges = {
        (index_by_value[src], index_by_value[dst])
        for src, dst in collect_rows(find_spanning_edges(df, tile_rows=tile_rows))
    }
    expected = groups_by_brute_force(values)
    assert (
        merged(len(values), edges) == expected
        and 100 < len(set(expected)) < len(values) - 500
    )


def test_flood_fill_skips_most_comparisons_in_dense_tile(monkeypatch):
    bits = np.arange(2**14, dtype=np.uint64)
    comparison_counts = []
    count_bits = np.bitwise_count
    monkeypatch.setattr(
        np,
        "bitwise_count",
        lambda values: comparison_counts.append(values.size) or count_bits(values),
    )
    assert not _flood_fill(bits, bits, len(bits), 3).any()
    assert sum(comparison_counts) < len(bits) ** 2 / 2 / 10


def test_cost_model_prefers_finer_grids_for_more_fingerprints():
    chosen = [
        min(Grids.choices(3), key=lambda grids: grids.cost(count))
        for count in (10**5, 10**10)
    ]
    assert chosen[0].kept / chosen[0].blocks < chosen[1].kept / chosen[1].blocks


def test_edge_case_rows_are_grouped_by_text_and_deduplicated(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    long_text = generate_text(7, 3_000)
    docs = documents(
        spark,
        [
            (5, long_text),
            (3, long_text.upper() + " more"),
            (None, long_text),
            (8, "Two Words"),
            (9, "two\twords"),
            *edge_case_rows(),
        ],
    )
    assert collect_rows(near_duplicates(docs), "doc_id", "component_id") == [
        *[(None, None), (None, None), (None, 3), (3, 3), (5, 3), (8, 8), (9, 8)],
        *[
            (1000, 1000),
            (1001, 1000),
            (1002, 1000),
            (1003, 1003),
            (1004, 1004),
            *[(1005, 1005)] * 3,
        ],
    ]
    deduplicated_df = keep_one_per_group(docs)
    assert (
        deduplicated_df.columns == docs.columns
        and "hashpartitioning(cast(" not in final_plan(deduplicated_df)
    )
    assert collect_rows(deduplicated_df, "doc_id", "copy") == [
        (n, "extra") for n in (None, None, 3, 8, 1000, 1003, 1004, 1005, 1005)
    ]


def test_near_duplicate_groups_query_matches_brute_force(spark, data_dir, duck):
    ids, texts = zip(
        *duck.sql("SELECT doc_id, text FROM documents ORDER BY 1").fetchall()
    )
    fingerprints = list(map(plain_simhash, texts))
    expected = [
        (doc_id, f"{bits:016x}", ids[min_index])
        for doc_id, bits, min_index in zip(
            ids, fingerprints, groups_by_brute_force(fingerprints)
        )
    ]
    assert collect_rows(queries.near_duplicate_groups(spark, data_dir)) == expected


def test_empty_input_returns_no_groups(spark):
    assert near_duplicates(documents(spark, [])).collect() == []
