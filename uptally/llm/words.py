"""Word tokenization: stream long texts in blocks, or flatten a batch into arrays for dense features."""

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from uptally.llm.tasks import to_raw_bytes

# Non-ASCII bytes count as letters, regardless of script.
LETTERS = string.ascii_letters.encode() + bytes(range(128, 256))
BLOCK_BYTES = 1 << 20

_SPACE = re.compile(rb"\s")


def iter_word_blocks(text: bytes, window: int) -> Iterator[tuple[int, list[bytes]]]:
    """Yield a text's words in blocks of about ``BLOCK_BYTES``, each with the index of its first word.

    Blocks overlap so that any ``window`` consecutive words fall in exactly one block. A text with fewer
    words yields a single block; otherwise every block has at least ``window`` words.
    """
    word_offset = 0
    words = []
    start = 0
    is_first_block = True
    while start < len(text):
        space_match = _SPACE.search(text, start + BLOCK_BYTES)
        end = space_match.end() if space_match else len(text)
        words = words + text[start:end].split()
        start = end
        if (num_windows := len(words) - window + 1) > 0:
            yield word_offset, words
            word_offset = word_offset + num_windows
            words = words[num_windows:]
            is_first_block = False
    if is_first_block:
        yield 0, words


def iter_shingle_blocks(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield blocks of space-joined ``size``-word shingles. A shorter text has one shingle, or none without words."""
    for _, words in iter_word_blocks(text, size):
        yield map(
            b" ".join, zip(*(words[shift:] for shift in range(min(size, len(words)))))
        )


class TokenizedTexts:
    """Dictionary-encoded words of a batch. Word ``i`` is term ``ids[i]`` of ``vocabulary``, in text ``text[i]``."""

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts)
        is_nonempty = pc.greater(pc.binary_length(word_lists.flatten()), 0)
        encoded = word_lists.flatten().filter(is_nonempty).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.ids = encoded.indices.to_numpy().astype(np.int64)
        self.text = pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy()
        self.sizes = np.bincount(self.text, minlength=len(texts))
        self._data, self._offsets = to_raw_bytes(self.vocabulary)

    def bytes_among(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each vocabulary term that are in ``byte_set``."""
        return np.add.reduceat(
            _flags(byte_set).take(self._data), self._offsets[:-1], dtype=np.int32
        )

    def ends_among(self, byte_set: bytes) -> np.ndarray:
        """Return whether the last byte of each vocabulary term is in ``byte_set``."""
        return _flags(byte_set)[self._data[self._offsets[1:] - 1]]

    def spread(self, term_values: pa.Array | np.ndarray) -> np.ndarray:
        """Expand one value per vocabulary term into one value per word occurrence."""
        return np.asarray(term_values)[self.ids]

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the per-word values for each text."""
        return np.bincount(self.text, word_values, len(self.sizes))

    def mean(self, term_values: pa.Array | np.ndarray) -> np.ndarray:
        """Average the per-term values over each text's words, returning 0 for texts without words."""
        return self.per_word(self.total(self.spread(term_values)))

    def per_word(self, text_totals: np.ndarray) -> np.ndarray:
        return text_totals / np.maximum(self.sizes, 1)

    def distinct(
        self, values: np.ndarray, selection: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, ...]:
        """Return ``(text, value, count)`` for each distinct value in a text. Values are taken modulo 2 ** 40."""
        keys, counts = np.unique(
            self.text[selection] << 40 | values[selection] & (2**40 - 1),
            return_counts=True,
        )
        return keys >> 40, keys & (2**40 - 1), counts

    def count_distinct(
        self, values: np.ndarray, selection: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        return np.bincount(
            self.distinct(values, selection)[0], minlength=len(self.sizes)
        )


def _flags(byte_set: bytes) -> np.ndarray:
    lookup_table = np.zeros(256, bool)
    lookup_table[list(byte_set)] = True
    return lookup_table
