"""Long texts are processed in blocks, and results must not depend on the block boundaries."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents
from tests.support import collect_rows
from uptally.llm import language, lexicon, repeats, simhash, syncmers, words

TEXT = st.text("aab é🌱 \t\n", max_size=80)
TEXTS = st.lists(TEXT, min_size=1, max_size=4)
BLOCKS = st.integers(1, 30)
no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(TEXT, BLOCKS, st.integers(1, 6))
def test_every_window_is_in_exactly_one_block(text, block_size, window):
    def extract_windows(offset: int, block_words: list[bytes]) -> list[tuple]:
        return [
            (offset + start, block_words[start : start + window])
            for start in range(len(block_words) - window + 1)
        ]

    with patch.object(words, "BLOCK_BYTES", block_size):
        actual = [
            entry
            for block in words.iter_word_blocks(text.encode(), window)
            for entry in extract_windows(*block)
        ]
    assert actual == extract_windows(0, text.encode().split())


@no_deadline
@given(TEXTS, BLOCKS)
def test_fingerprints_are_independent_of_block_size(texts, block_size):
    def compute_fingerprints() -> list:
        anchor_digests = [
            text_anchors.digest() for text_anchors in syncmers.Syncmers(7, 3).of(texts)
        ]
        return [
            simhash._compute_fingerprints(pa.array(texts), 3),
            lexicon._min_shingle_hashes(pa.array(texts)),
            anchor_digests,
        ]

    expected = compute_fingerprints()
    with patch.object(words, "BLOCK_BYTES", block_size), patch.object(
        syncmers, "BLOCK_POINTS", block_size
    ):
        assert compute_fingerprints() == expected


@no_deadline
@given(TEXTS, BLOCKS)
def test_language_likelihoods_are_independent_of_block_size_and_batching(
    texts, block_size
):
    model = language.TextModel(
        ["a", "b"], -np.random.default_rng(0).random((2, 1 << language.BUCKET_BITS))
    )
    expected = [
        language._compute_likelihoods(pa.array([text]), model).to_pylist()[0]
        for text in texts
    ]
    with patch.object(language, "BLOCK_BYTES", block_size):
        assert np.allclose(
            language._compute_likelihoods(pa.array(texts), model).to_pylist(), expected
        )


@no_deadline
@given(TEXTS, BLOCKS, st.integers(1, 9))
def test_identical_windows_share_anchor_across_block_boundaries(
    texts, block_size, window
):
    with patch.object(repeats, "WINDOWS_PER_PARSE", block_size):
        anchors = repeats._extract_anchors(pa.array(texts * 2), window).flatten()
    assert all(anchor["copies"] > 1 for anchor in anchors.to_pylist())


def test_finds_repeats_across_block_boundaries_in_long_text(spark):
    tokens = [f"{n:07d}" for n in range(300_000)]
    boundaries = [words.BLOCK_BYTES // 8, repeats.WINDOWS_PER_PARSE]
    docs = documents(
        spark,
        [
            " ".join(tokens),
            *(
                " ".join(tokens[boundary - 20 : boundary + 20])
                for boundary in boundaries
            ),
        ],
    )
    spans = [
        [{"start": boundary - 20, "length": 40} for boundary in boundaries],
        *[[{"start": 0, "length": 40}]] * 2,
    ]
    assert collect_rows(
        repeats.remove_repeated_passages(docs), "doc_id", "removed_spans"
    ) == list(enumerate(spans))
