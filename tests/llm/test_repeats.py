import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import assert_same_table, collect_rows
from uptally.llm import queries, queries_sql
from uptally.llm.recompression import parse, find_window_anchors
from uptally.llm.repeats import remove_repeated_passages


def hash_words(words) -> np.ndarray:
    return np.array([xxh3_64_intdigest(word.encode()) for word in words], np.uint64)


def deduplicate_by_brute_force(
    texts: list[str | None], window: int
) -> list[list[bytes]]:
    words_per_doc = [(text or "").encode().split() for text in texts]
    ngrams_per_doc = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in words_per_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    duplicate_positions = [
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(window)
        }
        for ngrams in ngrams_per_doc
    ]
    return [
        [word for position, word in enumerate(words) if position not in removed]
        for words, removed in zip(words_per_doc, duplicate_positions)
    ]


@pytest.mark.parametrize("alphabet", ["a", "ab", "aaaaab", "abcdefgh"])
@pytest.mark.parametrize("window", [1, 2, 7, 35, 80])
def test_identical_windows_share_anchor_regardless_of_context(alphabet, window):
    rng = random.Random(window)
    passage = rng.choices(alphabet, k=window + 20)
    words = []
    for _ in range(60):
        words += (
            rng.choices(alphabet, k=rng.randrange(30))
            + passage[rng.randrange(10) : -rng.randrange(1, 10)]
        )
    starts = np.arange(len(words) - window + 1)
    anchors_by_window = {}
    for occurrence, (anchor_hash, first_start, bitmask) in enumerate(
        zip(*find_window_anchors(hash_words(words), starts, window))
    ):
        for start in (first_start + bit for bit in range(63) if bitmask >> bit & 1):
            anchors_by_window.setdefault(
                tuple(words[start : start + window]), []
            ).append((anchor_hash, occurrence))
    assert sum(map(len, anchors_by_window.values())) == len(starts)
    for anchors in anchors_by_window.values():
        assert len({anchor_hash for anchor_hash, _ in anchors}) == 1 and len(
            set(anchors)
        ) == len(anchors)


def test_symbol_hash_identifies_one_word_sequence_and_anchors_are_sparse():
    words = generate_text(1, 20_000).split()
    symbols = parse(hash_words(words))
    words_by_symbol = {}
    for symbol_hash, start, end in zip(symbols.name, symbols.start, symbols.end):
        assert (
            words_by_symbol.setdefault(symbol_hash, words[start:end])
            == words[start:end]
        )
    anchor_hashes, _, _ = find_window_anchors(
        hash_words(words), np.arange(len(words) - 34), 35
    )
    assert 0.99 * len(anchor_hashes) < len(set(anchor_hashes)) < len(words) / 5


@pytest.mark.parametrize("window", [9, 35])
def test_passage_removal_matches_brute_force(spark, window):
    rng = random.Random(0)
    shared_words = generate_text(0, 50).split()
    texts = [
        f"{generate_text(n, n)} {' '.join(shared_words[n % 9 : 30 + n % 21])}\n{generate_text(100 + n, 9)}"
        for n in range(1, 40)
    ]
    texts += [
        " ".join(rng.choices("ab", k=90)),
        "x " * window,
        "y " * (window + 1),
        "p q r " * 30,
        " ".join(shared_words).upper(),
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    deduped_df = remove_repeated_passages(documents(spark, rows).repartition(3), window)
    actual = [
        (doc_id, (text or "").encode().split(), *counts)
        for doc_id, text, *counts in collect_rows(
            deduped_df, "doc_id", "text", "n_words", "n_removed"
        )
    ]
    word_counts = [len((text or "").encode().split()) for _, text in rows]
    retained_words = deduplicate_by_brute_force([text for _, text in rows], window)
    expected = [
        (doc_id, words, count, count - len(words))
        for (doc_id, _), words, count in zip(rows, retained_words, word_counts)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_preserves_remaining_whitespace_and_extra_columns(spark):
    docs = documents(
        spark, [" one\ttwo\na b\x0bc  three\n", "four\n\na b c ", None, " five a b c"]
    )
    deduped_df = remove_repeated_passages(docs, window=3)
    assert deduped_df.columns == [*docs.columns, "n_removed", "removed_spans"]
    assert collect_rows(deduped_df, "doc_id", "text", "removed_spans", "proven") == [
        (0, " one\ttwo\nthree\n", [{"start": 2, "length": 3}], "extra"),
        (1, "four", [{"start": 1, "length": 3}], "extra"),
        (2, None, [], "extra"),
        (3, " five a b c", [], "extra"),
    ]


def test_query_matches_reference_sql(spark, data_dir, duck):
    expected = duck.sql(queries_sql.REPEATED_PASSAGES).to_arrow_table()
    assert_same_table(queries.repeated_passages(spark, data_dir).toArrow(), expected)
