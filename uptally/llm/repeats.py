"""Remove passages that occur more than once in a corpus.

Three count aggregations narrow the search, each over less data than the previous one:

1. Anchors. Recompression assigns each window a high-level symbol. Identical windows get the same symbol,
   so a symbol that occurs once in the corpus proves that its windows are unique.
2. Passages. Windows around shared symbols are merged into passages, which are then deduplicated.
3. Windows. Only the windows of the distinct passages are compared, using 128-bit hashes of their words.

Each aggregation keeps locations only for keys that occur once, and anything not proven unique is a duplicate.
Repeated passages are therefore never join keys, and frequent ones are reduced by map-side aggregation.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    lit,
    posexplode,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from uptally.llm.recompression import find_window_anchors
from uptally.llm.rows import document_key, join_by_document, unused_column_name, text_of
from uptally.llm.tasks import to_list_array, store, to_struct_array, apply_arrow_udf
from uptally.llm.words import iter_word_blocks

ANCHORS = "array<struct<name bigint, copies bigint, first int, bits bigint>>"
RUNS = "array<struct<first int, end int>>"
PASSAGES = "array<struct<first int, passage string>>"
WINDOWS = "array<struct<high bigint, low bigint>>"
CUT = "struct<text string, n_words bigint, n_removed bigint, spans array<struct<start int, length int>>>"
WINDOWS_PER_PARSE = 1 << 18


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed,
    including those within one document, and duplicates are detected on the original input. Every row is
    kept, with ``text`` updated and ``n_words``, ``n_removed`` and ``removed_spans`` (start and length,
    in words) added. Whitespace in the remaining text is preserved.

    Text without duplicates, including null, empty or short text, is returned unchanged. Duplicate rows count
    as repeats of each other. Rows that only share a ``doc_id``, or have a null one, are evaluated separately.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = docs.select("doc_id", "text")
    anchors = apply_arrow_udf(
        partial(_extract_anchors, window=window), ANCHORS, text_of()
    )
    anchors = texts.select(document_key().alias("document"), inline(anchors))
    unique_by_anchor = store(_find_unique_windows(anchors, "name"), "unique-anchors")

    passages = apply_arrow_udf(
        partial(_extract_candidate_passages, window=window),
        PASSAGES,
        text_of(),
        "unique",
    )
    passages = join_by_document(texts, unique_by_anchor, "left").select(
        document_key().alias("document"), inline(passages)
    )
    passages = _count_occurrences(
        passages.withColumns({"copies": lit(1), "bits": lit(1).cast("long")}), "passage"
    )
    hashes = apply_arrow_udf(partial(_hash_windows, window=window), WINDOWS, "passage")
    windows = passages.select(
        "document", "copies", "first", "bits", posexplode(hashes).alias("place", "hash")
    )
    windows = windows.select(
        "document",
        "copies",
        "bits",
        "hash.*",
        (col("first") + col("place")).alias("first"),
    )
    unique_by_hash = store(
        _find_unique_windows(windows, "high", "low"), "unique-windows"
    )

    temp_columns = unused_column_name(docs, "proven"), unused_column_name(
        docs, "verified"
    )
    for name, unique in zip(temp_columns, (unique_by_anchor, unique_by_hash)):
        docs = join_by_document(docs, unique.withColumnRenamed("unique", name), "left")
    unique = concat(*[coalesce(col(name), array()) for name in temp_columns])
    deduped = apply_arrow_udf(
        partial(_remove_repeated_words, window=window), CUT, text_of(), unique
    )
    stats = {
        "n_words": deduped["n_words"],
        "n_removed": deduped["n_removed"],
        "removed_spans": deduped["spans"],
    }
    return docs.withColumns(
        {"text": coalesce(deduped["text"], col("text"))} | stats
    ).drop(*temp_columns)


def _count_occurrences(rows: DataFrame, *keys: str) -> DataFrame:
    """Sum ``copies`` per key, keeping the location only for keys that occur once."""

    def value_if_unique(column: str) -> Column:
        return when(F.sum("copies") == 1, F.max(column)).alias(
            column.rpartition(".")[2]
        )

    document = struct(
        value_if_unique("document.doc_id"), value_if_unique("document.text_hash")
    ).alias("document")
    return rows.groupBy(*keys).agg(
        document,
        value_if_unique("first"),
        value_if_unique("bits"),
        F.sum("copies").alias("copies"),
    )


def _find_unique_windows(rows: DataFrame, *keys: str) -> DataFrame:
    """Return each document's ranges of ``unique`` windows, those whose key occurs exactly once."""
    unique_rows = _count_occurrences(rows, *keys).filter(col("copies") == 1)
    grouped = unique_rows.groupBy("document").agg(
        collect_list(struct("first", "bits")).alias("windows")
    )
    return grouped.select(
        "document",
        apply_arrow_udf(_merge_window_ranges, RUNS, "windows").alias("unique"),
    )


def _extract_anchors(texts: pa.Array, window: int) -> pa.Array:
    hashed_texts = [_hash_words(text) for text in texts.cast(pa.binary()).to_pylist()]
    word_hashes = np.concatenate(hashed_texts)
    word_counts = np.array([len(hashes) for hashes in hashed_texts])
    ends = np.cumsum(word_counts)
    anchor_chunks = [(word_hashes[:0], word_counts[:0], word_counts[:0])]
    # An anchor depends only on its window, so texts can be concatenated and chunked anywhere. An anchor selected
    # on both sides of a chunk boundary is counted twice, which only passes its windows on to hash comparison.
    for offset in range(0, len(word_hashes), WINDOWS_PER_PARSE):
        starts = np.arange(offset, min(offset + WINDOWS_PER_PARSE, len(word_hashes)))
        starts = starts[starts + window <= ends[np.searchsorted(ends, starts, "right")]]
        if len(starts):
            name, first, bits = find_window_anchors(
                word_hashes[offset : starts[-1] + window], starts - offset, window
            )
            anchor_chunks.append((name, first + offset, bits))
    name, first, bits = map(np.concatenate, zip(*anchor_chunks))
    _, indices, counts = np.unique(name, return_index=True, return_counts=True)
    order = np.argsort(first[indices])
    indices, counts = indices[order], counts[order]
    text_indices = np.searchsorted(ends, first[indices], "right")
    first = (first[indices] - (ends - word_counts)[text_indices]).astype(np.int32)
    anchors = to_struct_array(
        name=name[indices].view(np.int64),
        copies=counts,
        first=first,
        bits=bits[indices],
    )
    return to_list_array(np.bincount(text_indices, minlength=len(texts)), anchors)


def _hash_words(text: bytes) -> np.ndarray:
    blocks = (map(xxh3_64_intdigest, words) for _, words in iter_word_blocks(text, 1))
    return np.concatenate([np.fromiter(hashes, np.uint64) for hashes in blocks])


def _extract_candidate_passages(
    texts: pa.Array, unique: pa.Array, window: int
) -> pa.Array:
    """Extract passages covering windows not yet proven unique, split at block boundaries to limit their size."""
    counts, starts, passages = [], [], []
    for text, unique_ranges in zip(
        texts.cast(pa.binary()).to_pylist(), unique.to_pylist()
    ):
        prev_count = len(starts)
        for offset, words in iter_word_blocks(text, window):
            for first, end in _non_unique_word_ranges(
                offset + len(words), unique_ranges, window, offset
            ):
                starts.append(first)
                passages.append(b" ".join(words[first - offset : end - offset]))
        counts.append(len(starts) - prev_count)
    return to_list_array(
        counts,
        to_struct_array(
            first=pa.array(starts, pa.int32()), passage=pa.array(passages, pa.string())
        ),
    )


def _hash_windows(passages: pa.Array, window: int) -> pa.Array:
    counts, hashes = [], []
    for passage in passages.cast(pa.binary()).to_pylist():
        starts, ends = _word_bounds(passage)
        windows = map(slice, starts.tolist(), ends[window - 1 :].tolist())
        counts.append(len(starts) - window + 1)
        hashes.append(b"".join(map(xxh3_128_digest, map(passage.__getitem__, windows))))
    high, low = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2).T
    return to_list_array(counts, to_struct_array(high=high, low=low))


def _remove_repeated_words(texts: pa.Array, unique: pa.Array, window: int) -> pa.Array:
    results = []
    for text, unique_ranges in zip(
        texts.cast(pa.binary()).to_pylist(), unique.to_pylist()
    ):
        starts, ends = _word_bounds(text)
        spans: list[list[int]] = []
        for first, end in _non_unique_word_ranges(len(starts), unique_ranges, window):
            if spans and first <= spans[-1][1]:
                spans[-1][1] = end
            else:
                spans.append([first, end])
        remaining_text = None
        if spans:
            boundaries = [0, *np.append(starts, len(text))[np.ravel(spans)], len(text)]
            remaining_text = b"".join(
                text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            )
            remaining_text = (
                remaining_text.rstrip()
                if spans[-1][1] == len(starts)
                else remaining_text
            )
        removed_spans = [(first, end - first) for first, end in spans]
        results.append(
            (
                remaining_text,
                len(ends),
                sum(length for _, length in removed_spans),
                removed_spans,
            )
        )
    span_type = pa.struct({"start": pa.int32(), "length": pa.int32()})
    fields = {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(span_type),
    }
    return pa.array(results, pa.struct(fields))


def _merge_window_ranges(windows: pa.Array) -> pa.Array:
    """Merge each document's ``(first, bits)`` bitmasks into a compact list of consecutive window ranges."""
    first, bits = (field.to_numpy() for field in windows.flatten().flatten())
    starts, ends = [], []
    for start, end in pairwise([0, *np.cumsum(windows.value_lengths().to_numpy())]):
        set_bits = np.flatnonzero(
            np.unpackbits(bits[start:end].view(np.uint8), bitorder="little").view(bool)
        )
        positions = np.sort(first[start:end][set_bits >> 6] + (set_bits & 63)).astype(
            np.int32
        )
        gaps = positions[1:] - positions[:-1] > 1
        starts.append(positions[np.append(True, gaps)])
        ends.append(positions[np.append(gaps, True)] + 1)
    return to_list_array(
        list(map(len, starts)),
        to_struct_array(first=np.concatenate(starts), end=np.concatenate(ends)),
    )


def _non_unique_word_ranges(
    size: int, unique: list[dict] | None, window: int, low: int = 0
) -> list[tuple[int, int]]:
    """Return the word ranges in ``[low, size)`` covered by windows outside the ``unique`` ranges."""
    n_windows = size - window + 1
    overlapping = (
        (run["first"], run["end"])
        for run in unique or ()
        if run["end"] > low and run["first"] < n_windows
    )
    runs = [(low, low), *sorted(overlapping), (n_windows, n_windows)]
    return [
        (end, first + window - 1)
        for (_, end), (first, _) in pairwise(runs)
        if end < first
    ]


def _word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b" " + text + b" ", np.uint8)
    is_whitespace = (data == 32) | (data - np.uint8(9) < 5)
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    return boundaries[::2], boundaries[1::2]
