import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import create_df, collect_rows
from uptally.llm.syncmers import (
    Syncmers,
    _rolling_hashes,
    _mix_bits,
    compare_texts,
    locate_passages,
)

TEXTS = st.text("ab é🌱\0", max_size=60)


@settings(deadline=None, database=None)
@given(TEXTS, TEXTS, st.sampled_from([(2, 1), (7, 3), (20, 4)]))
def test_anchors_match_closed_syncmers_and_cover_text(adjacent_text, text, sizes):
    k, s = sizes
    positions = (
        Syncmers(k, s).of([adjacent_text, text, adjacent_text])[1].positions.tolist()
    )

    def is_closed_syncmer(kmer: str) -> bool:
        smers = [
            np.array(list(map(ord, kmer[pos : pos + s])), np.uint32)
            for pos in range(k - s + 1)
        ]
        hashes = [_mix_bits(_rolling_hashes(smer, s))[0] for smer in smers]
        return min(hashes) in (hashes[0], hashes[-1])

    kmer_starts = range(len(text) - k + 1)
    assert [pos for pos in positions if pos in kmer_starts] == [
        pos for pos in kmer_starts if is_closed_syncmer(text[pos : pos + k])
    ]
    assert {pos + n for pos in positions for n in range(k)} >= set(range(len(text)))


def test_passage_anchors_are_context_independent():
    passage = generate_text(1, 60)
    standalone, embedded = Syncmers().of(
        [passage, f"🌱é {passage}{generate_text(2, 9)}"]
    )
    interior_anchors = {
        (pos + 3, value)
        for pos, value in zip(standalone.positions, standalone.hashes)
        if 0 <= pos <= len(passage) - 20
    }
    assert len(interior_anchors) > 20 and interior_anchors <= set(
        zip(embedded.positions, embedded.hashes)
    )


def test_similarity_reflects_overlap_and_spans_match_in_both_texts(spark):
    text_a = generate_text(1, 300)
    text_b = generate_text(2, 300)
    long_text = generate_text(3, 50_000)
    pairs = [
        (None, "", 1),
        ("x", "x", 1),
        ("x", None, 0),
        ("x", "y", 0),
        (text_a, text_b, 0),
        (text_a + text_b, text_a + generate_text(4, 300), 0.5),
        (text_a + text_b, text_b + text_a, 1),
        ("ab" * 500, "ab" * 250, 2 / 3),
        (long_text, long_text + "!", 1),
    ]
    pairs_df = create_df(
        spark,
        "n INT, a STRING, b STRING",
        [(n, a, b) for n, (a, b, _) in enumerate(pairs)],
    )
    for (a, b, expected_similarity), (_, result) in zip(
        pairs, collect_rows(pairs_df.select("n", compare_texts("a", "b"))), strict=True
    ):
        (comparison,) = result["others"]
        assert comparison["likeness"] == pytest.approx(expected_similarity, abs=0.05)
        assert (result["fingerprint"] == comparison["fingerprint"]) == (
            (a or "") == (b or "")
        )
        for start_a, start_b, length in (span.values() for span in comparison["spans"]):
            assert length > 0 and a[start_a:][:length] == b[start_b:][:length]
    assert pairs_df.limit(0).select(compare_texts("a", "b")).collect() == []


def test_locate_passages_returns_offsets(spark):
    passage = generate_text(1, 80)
    docs = documents(
        spark,
        [
            f"é🌱{passage}",
            passage[:200] + "#" + passage[201:],
            passage[:60],
            *edge_case_rows(),
        ],
    )
    passages_df = create_df(
        spark,
        "passage_id INT, text STRING",
        [(7, passage), (7, passage), (8, None), (9, "short")],
    )
    matches = collect_rows(locate_passages(passages_df, docs))
    assert [row[:3] for row in matches] == [(7, 0, 2), (7, 1, 0)] and matches[0][
        3
    ] == 1 > matches[1][3]
