import random
import re
from itertools import combinations

import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import collect_column, final_plan, create_df, collect_rows
from uptally.llm import decontamination, queries
from uptally.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"


def overlaps_by_brute_force(texts: list[str], items: list[str]) -> list[tuple]:
    overlaps = []
    for doc_id, doc_words in enumerate(text.split() for text in texts):
        for item_id, item_words in enumerate(text.split() for text in items):
            windows = [
                (doc_start, mismatches)
                for doc_start in range(len(doc_words) - 12)
                for item_start in range(len(item_words) - 12)
                if (
                    mismatches := sum(
                        doc_words[doc_start + n] != item_words[item_start + n]
                        for n in range(13)
                    )
                )
                <= 2
            ]
            if windows:
                starts, mismatches = zip(*windows)
                overlaps.append(
                    (
                        doc_id,
                        item_id,
                        min(starts),
                        max(starts) + 13,
                        len(set(starts)),
                        min(mismatches),
                    )
                )
    return overlaps


@pytest.mark.parametrize("broadcast_seeds", [100_000, 100])
def test_overlaps_match_brute_force_for_substitutions_at_any_position(
    spark, broadcast_seeds
):
    rng = random.Random(0)
    items = [generate_text(1, 13), generate_text(2, 50), "a b " * 10]
    position_sets = [
        *combinations(range(13), 2),
        *rng.sample(list(combinations(range(13), 3)), 30),
    ]
    texts = [
        " ".join(
            "zzz" if n in positions else word for n, word in enumerate(items[0].split())
        )
        for positions in position_sets
    ]
    for n in range(60):
        edited_words = [
            word if rng.random() > 0.15 else "zzz"
            for word in items[1].split()[n % 30 :][: 10 + n % 17]
        ]
        texts.append(
            f"{generate_text(10 + n, n % 5)} {' '.join(edited_words)} {generate_text(99 + n, n % 3)}"
        )
    texts.append(" ".join(rng.choices(["a b", "a b", "a b", "a"], k=40)))
    overlaps_df = find_overlaps(
        documents(spark, texts),
        create_df(spark, BENCHMARK_SCHEMA, list(enumerate(items))),
        broadcast_seeds=broadcast_seeds,
    )
    assert collect_rows(overlaps_df) == overlaps_by_brute_force(texts, items)


@pytest.mark.parametrize("slots", [1, decontamination.SIEVE_SLOTS])
def test_large_benchmark_uses_single_scan_and_saturated_prefilter_keeps_all_matches(
    spark, settings, monkeypatch, slots
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(decontamination, "SIEVE_SLOTS", slots)
    items = [generate_text(n, 30) for n in range(1, 20)]
    texts = [
        items[0],
        f"{generate_text(50, 3)} {items[1]}",
        f"{generate_text(51, 40)} {items[2]} {generate_text(52, 40)}",
        generate_text(53, 99),
    ]
    overlaps_df = find_overlaps(
        documents(spark, texts),
        create_df(spark, BENCHMARK_SCHEMA, list(enumerate(items))),
        broadcast_seeds=10,
    )
    assert collect_rows(overlaps_df) == overlaps_by_brute_force(texts, items)
    plan = final_plan(overlaps_df)
    assert (
        len(re.findall(r"\*\(\d+\) BroadcastHashJoin \[pmod\(seed", plan))
        == plan.count("SortMergeJoin")
        == 1
    )
    assert not re.search("Python|Arrow|Pandas", plan)


def test_long_runs_of_one_word_avoid_join_explosion(spark):
    zeros = "0 " * 50_000
    overlaps_df = find_overlaps(
        documents(spark, [zeros]), create_df(spark, BENCHMARK_SCHEMA, [(7, zeros)])
    )
    assert collect_rows(overlaps_df) == [(0, 7, 0, 50_000, 50_000 - 12, 0)]


def test_handles_short_items_casing_punctuation_and_edge_case_rows(spark):
    long_item = generate_text(1, 20)
    short_item = "uno dos tres cuatro cinco seis siete ÑU nueve"
    benchmark_df = create_df(
        spark,
        BENCHMARK_SCHEMA,
        [
            (None, long_item),
            (1, short_item),
            (1, short_item),
            (2, "too short to tell"),
            (3, None),
            (4, ""),
        ],
    )
    contaminated_rows = [
        (1, long_item.upper().replace(" ", ",\n")),
        (None, f"x: {short_item.lower()}!"),
        (1005, long_item),
        (1005, long_item),
    ]
    contaminated_rows.append((2, short_item.replace("uno", "una")))
    clean_rows = [
        (4, short_item.replace("uno dos", "una das")),
        (3, "too short to tell"),
        *edge_case_rows(),
    ]
    docs = documents(spark, contaminated_rows + clean_rows)
    flagged_df = flag_contaminated(docs, benchmark_df)
    assert flagged_df.count() == len(contaminated_rows + clean_rows)
    expected = [(None, [1]), (1, [None]), (2, [1]), (1005, [None]), (1005, [None])]
    assert (
        collect_rows(flagged_df.where("contaminated"), "doc_id", "overlaps.item_id")
        == expected
    )
    assert collect_rows(drop_contaminated(docs, benchmark_df)) == collect_rows(
        documents(spark, clean_rows)
    )
    assert drop_contaminated(docs, benchmark_df.limit(0)).count() == len(
        contaminated_rows + clean_rows
    )
    assert flag_contaminated(docs.limit(0), benchmark_df).collect() == []


@pytest.mark.parametrize("broadcast_seeds", [100_000, 1])
def test_short_item_matches_with_one_substitution_but_not_two(spark, broadcast_seeds):
    items = {size: [f"w{size}x{n}" for n in range(size)] for size in range(8, 13)}
    texts = []
    expected = []
    for size, words in items.items():
        for positions in (
            positions
            for num_replaced in range(3)
            for positions in combinations(range(size), num_replaced)
        ):
            prefix_length = len(texts) % 9
            edited_words = [
                "zzz" if n in positions else word for n, word in enumerate(words)
            ]
            if len(positions) < 2:
                expected.append(
                    (
                        len(texts),
                        size,
                        prefix_length,
                        prefix_length + size,
                        1,
                        len(positions),
                    )
                )
            texts.append(
                " ".join(
                    ["pad"] * prefix_length + edited_words + ["pad"] * (len(texts) % 2)
                )
            )
        texts += [" ".join(words[1:]), " ".join(words[:-1])]
    benchmark_df = create_df(
        spark,
        BENCHMARK_SCHEMA,
        [(size, " ".join(words)) for size, words in items.items()],
    )
    assert (
        collect_rows(
            find_overlaps(
                documents(spark, texts), benchmark_df, broadcast_seeds=broadcast_seeds
            )
        )
        == expected
    )


def test_logs_count_of_skipped_short_items(spark, caplog):
    benchmark_df = create_df(
        spark,
        BENCHMARK_SCHEMA,
        [(1, "a b c d e f g"), (2, None), (3, "a b c d e f g h")],
    )
    drop_contaminated(documents(spark, ["a b c"]), benchmark_df)
    assert "Skipped 2 benchmark items with fewer than 8 words" in caplog.messages


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapConfig(masks=("######",))
    with pytest.raises(ValueError, match="miss an overlap of 8 words"):
        OverlapConfig(short_masks=())


def test_query_finds_verbatim_items_using_codegen_without_python_udfs(
    spark, data_dir, duck, monkeypatch
):
    written_dfs = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, *args, **kwargs: written_dfs.append(self._df)
        or original_write(self, *args, **kwargs),
    )
    result_df = queries.benchmark_contamination(spark, data_dir)
    flagged_ids = collect_column(result_df.where("contaminated"), "doc_id")
    exact_match_ids = {
        n
        for (n,) in duck.sql(
            "SELECT doc_id FROM documents d, benchmark b WHERE contains(d.text, b.text)"
        ).fetchall()
    }
    assert (
        exact_match_ids
        and exact_match_ids <= set(flagged_ids)
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )
    plan = "\n".join(map(final_plan, [*written_dfs, result_df]))
    # Without whole-stage codegen, the join would copy a document's words once per seed.
    assert re.search(r"\*\(\d+\) BroadcastHashJoin \[seed", plan) and not re.search(
        "Python|Arrow|Pandas", plan
    )
