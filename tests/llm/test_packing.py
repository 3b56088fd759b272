import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import collect_rows
from uptally.llm import queries
from uptally.llm.packing import assemble_sequences, pack_documents
from uptally.llm.patterns import plan_patterns
from uptally.llm.tokens import DEFAULT_TOKENIZER, token_ids

HISTOGRAMS = st.dictionaries(st.integers(1, 24), st.integers(1, 40))


def reference_token_ids(
    texts: list[str | None], tokenizer_name: str = DEFAULT_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], tokenizer_name))
    )
    tokenizer.encode_special_tokens = True
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@settings(deadline=None, database=None)
@given(HISTOGRAMS)
def test_patterns_match_worst_fit_decreasing_packing(histogram):
    pack_sizes = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        pack_sizes.sort()
        if pack_sizes and pack_sizes[0] + length <= 24:
            pack_sizes[0] += length
        else:
            pack_sizes.append(length)
    assert sorted(
        used for used, _, count in plan_patterns(histogram, 24) for _ in range(count)
    ) == sorted(pack_sizes)


@settings(deadline=None, database=None)
@given(HISTOGRAMS, st.sampled_from([None, 0.0, 0.1]))
def test_patterns_cover_every_token_exactly_once(histogram, max_padding):
    patterns = plan_patterns(histogram, 24, max_padding)
    packed_tokens = [
        (length, rank + pack, skip + token)
        for _, slots, num_packs in patterns
        for length, rank, skip, take in slots
        for pack in range(num_packs)
        for token in range(take)
    ]
    expected_tokens = [
        (length, rank, token)
        for length, count in histogram.items()
        for rank in range(count)
        for token in range(length)
    ]
    assert sorted(packed_tokens) == sorted(expected_tokens)
    assert all(
        pattern.used == sum(slot.take for slot in pattern.slots) <= 24
        for pattern in patterns
    )
    assert max_padding != 0 or sum(pattern.packs for pattern in patterns) == -(
        -len(expected_tokens) // 24
    )


def test_packing_plan_stays_small_for_large_corpus():
    rng = random.Random(0)
    patterns = plan_patterns(
        {length: rng.randrange(1, 10**9) for length in range(1, 1025)}, 1024, 0.005
    )
    assert sum(len(pattern.slots) for pattern in patterns) < 50_000


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(0)
    fragments = [*"   \n\t\u00a0\u2003\u3000\x1c\x85'aéж7—🌱", "'s", "the"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2_000)]
    texts += [None, "a <|endoftext|>b", "x" * 20_000]
    ids_col = token_ids("text", f"{os.environ['TOKENIZER_DIR']}/{name}")
    rows = collect_rows(documents(spark, texts).coalesce(1).select("doc_id", ids_col))
    assert [
        np.frombuffer(id_bytes, "<u4").tolist() for _, id_bytes in rows
    ] == reference_token_ids(texts, name)


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [*((n, generate_text(n, 8)) for n in range(700)), *edge_case_rows()]
    pieces_df = pack_documents(documents(spark, rows), capacity=32)
    sequences = collect_rows(assemble_sequences(pieces_df, capacity=32, padding=7))
    assert [row[0] for row in sequences] == list(range(len(sequences)))
    actual = Counter()
    for _, id_bytes, n_tokens, *piece_fields in sequences:
        ids = np.frombuffer(id_bytes, "<u4").tolist()
        positions = [
            (doc_id, start + n)
            for doc_id, start, length in zip(*piece_fields)
            for n in range(length)
        ]
        assert len(positions) == n_tokens and ids[n_tokens:] == [7] * (32 - n_tokens)
        actual.update(zip(positions, ids))
    expected = zip(rows, reference_token_ids([text for _, text in rows]))
    assert actual == Counter(
        ((doc_id, n), token)
        for (doc_id, _), ids in expected
        for n, token in enumerate([*ids, 0])
    )
    assert actual.total() >= 0.995 * 32 * len(sequences)
    assert collect_rows(
        pack_documents(documents(spark, rows[::-1]).repartition(3), capacity=32)
    ) == collect_rows(pieces_df)


@pytest.mark.parametrize(("words", "padded"), [(0, 1), (3, 4), (4, 16), (15, 16)])
def test_padding_can_be_skipped_for_power_of_two_lengths(spark, words, padded):
    pieces_df = pack_documents(documents(spark, [" a" * words]), capacity=16)
    ((id_bytes, n_tokens),) = collect_rows(
        assemble_sequences(pieces_df, 16, pad_powers_of_two=False), "ids", "n_tokens"
    )
    assert (len(id_bytes) // 4, n_tokens) == (padded, words + 1)


def test_query_returns_contiguous_pieces_with_correct_checksums(spark, data_dir, duck):
    doc_ids, texts = zip(*duck.sql("SELECT doc_id, text FROM documents").fetchall())
    tokens_by_doc = {
        doc_id: np.array([*ids, 0], "<u4")
        for doc_id, ids in zip(doc_ids, reference_token_ids(texts))
    }
    pieces = collect_rows(queries.packed_pieces(spark, data_dir))
    doc_offsets = Counter()
    sequence_offsets = Counter()
    for doc_id, start, length, checksum, doc_tokens, _, _ in pieces:
        assert (start, checksum, doc_tokens) == (
            doc_offsets[doc_id],
            zlib.crc32(tokens_by_doc[doc_id][start:][:length]),
            len(tokens_by_doc[doc_id]),
        )
        doc_offsets[doc_id] += length
    for sequence_id, offset, length in sorted(
        (*piece[-2:], piece[2]) for piece in pieces
    ):
        assert offset == sequence_offsets[sequence_id]
        sequence_offsets[sequence_id] += length
    assert (
        doc_offsets == {doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()}
        and max(sequence_offsets.values()) == 1024
    )
