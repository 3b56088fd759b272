"""Tokenize texts into a binary column of little-endian unsigned 32-bit token ids."""

import os
from functools import lru_cache, partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from uptally.llm.rows import text_of
from uptally.llm.tasks import from_raw_bytes, to_raw_bytes, apply_arrow_udf

ID_BYTES = 4
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_CACHE_BYTES = 48 << 20
WORDS_PER_CALL = 512

# The UTF-8 lead bytes of characters that may be whitespace.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


def token_ids(column: str = "text", tokenizer_file: str | None = None) -> Column:
    """Encode a text as token ids using a ``tokenizers`` file, by default the one in ``$TOKENIZER_DIR``.

    No special tokens are added, and any that appear in a text are encoded as ordinary text. Null yields no ids.
    The file is read on the driver and serialized with the tasks, so executors need no local copy.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    encode = partial(_encode, definition=path.read_text("utf-8"))
    return apply_arrow_udf(encode, "binary", text_of(column), slice_bytes=16 << 20)


def _encode(texts: pa.Array, definition: str) -> pa.Array:
    return _get_encoder(definition).encode(texts)


@lru_cache(1)
def _get_encoder(definition: str) -> "_Encoder":
    return _Encoder(Tokenizer.from_str(definition))


class _Encoder:
    """Encodes each distinct word once where the tokenizer allows it, which is several times faster.

    A plain byte-level tokenizer never merges tokens across the space before a word. Other tokenizers
    fall back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        pre_tokenizer = tokenizer.pre_tokenizer
        vocabulary = tokenizer.get_vocab()
        self.by_word = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(byte in vocabulary for byte in ByteLevel.alphabet())
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self.words = pa.array([], pa.binary())
        self.ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self.by_word:
            return pa.array(
                [
                    np.array(self._ids(text), "<u4").tobytes()
                    for text in texts.to_pylist()
                ],
                pa.binary(),
            )
        data, offsets = to_raw_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == 32)
        is_boundary[spaces[~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]]] = is_boundary[
            offsets
        ] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_raw_bytes(data, word_offsets, pa.binary()).dictionary_encode()
        ids, id_offsets = to_raw_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return from_raw_bytes(
            ids, id_offsets[np.searchsorted(word_offsets, offsets)], pa.binary()
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words. Frequent words appear early, so the cache keeps the first ones seen."""
        word_indices = pc.index_in(self.words, words).fill_null(len(words)).to_numpy()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[word_indices] = np.arange(len(word_indices))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(self.words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        ids = pa.concat_arrays([self.ids, self._encode_words(new_words)])
        if self.words.nbytes + self.ids.nbytes < MAX_CACHE_BYTES:
            self.words, self.ids = pa.concat_arrays([self.words, new_words]), ids
        return ids.take(cache_indices[:-1])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, starting a new batch at any word without exactly one leading space."""
        data, offsets = to_raw_bytes(words)
        starts = offsets[:-1]
        continues_batch = (
            (data[starts] == 32)
            & (np.diff(offsets) > 1)
            & ~_IS_WHITESPACE_LEAD_BYTE[data.take(starts + 1, mode="clip")]
        )
        continues_batch[::WORDS_PER_CALL] = False
        batches = (
            data[start:end].tobytes().decode()
            for start, end in pairwise([*starts[~continues_batch], len(data)])
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, batches)), "<u4")
        token_offsets = np.searchsorted(
            np.cumsum(self.token_bytes[ids]), offsets, "right"
        )
        return from_raw_bytes(ids.view(np.uint8), ID_BYTES * token_offsets, pa.binary())

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
