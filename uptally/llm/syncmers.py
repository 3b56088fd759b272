"""Document fingerprinting and positional matching with closed syncmers.

See Edgar, "Syncmers are more sensitive than minimizers for selecting conserved k-mers in biological
sequences" (2021). A k-mer, here ``k`` code points, is an anchor if its minimum-hash s-mer (substring of
``s`` code points) is its first or its last. Selection depends only on the k-mer, so edits elsewhere
never affect it, and any ``k - s`` consecutive k-mers contain an anchor.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, inline, length
from xxhash import xxh3_128_hexdigest

from uptally.llm.rows import text_of
from uptally.llm.tasks import to_list_array, to_struct_array, apply_arrow_udf

ANCHORS = "array<struct<position int, hash bigint>>"
SPANS = "array<struct<start int, other_start int, length int>>"
COMPARISON = f"struct<fingerprint string, others array<struct<fingerprint string, likeness double, spans {SPANS}>>>"
SLICE_BYTES = 1 << 17
BLOCK_POINTS = 1 << 18

# A lone surrogate, which never occurs in valid text.
_PADDING = "\ud800"
_ODD = 0x9E3779B97F4A7C15


class Anchors(NamedTuple):
    """The anchors of a text of ``size`` code points, ordered by position."""

    positions: np.ndarray
    hashes: np.ndarray
    size: int

    def digest(self) -> str:
        return xxh3_128_hexdigest(
            self.positions.astype("<i4").tobytes() + self.hashes.astype("<i8").tobytes()
        )


@dataclass(frozen=True)
class Syncmers:
    """Anchor selection parameters. About ``2 / (k - s + 1)`` of all positions are selected."""

    k: int = 20
    s: int = 4

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError("s must be positive and less than k")

    def of(self, texts: list[str]) -> list[Anchors]:
        """Extract each text's anchors, padding both ends so that even short texts are fully covered.

        An anchor that starts in the leading padding has a negative position. Empty texts have no anchors.
        """
        padding = _PADDING * (self.k - 1)
        sizes = np.array([len(text) for text in texts])
        code_points = np.frombuffer(
            padding.join(["", *texts, _PADDING]).encode("utf-32-le", "surrogatepass"),
            "<u4",
        )
        blocks = [
            self._in_block(code_points, start)
            for start in range(0, len(code_points) - len(padding), BLOCK_POINTS)
        ]
        positions, hashes = map(np.concatenate, zip(*blocks))
        ends = np.cumsum(sizes + len(padding))
        starts = ends - sizes
        anchor_starts, anchor_ends = np.searchsorted(
            positions, [np.where(sizes > 0, starts - len(padding), ends), ends]
        )
        return [
            Anchors(
                positions[anchor_start:anchor_end] - start,
                hashes[anchor_start:anchor_end],
                size,
            )
            for anchor_start, anchor_end, start, size in zip(
                anchor_starts, anchor_ends, starts, sizes
            )
        ]

    def _in_block(
        self, code_points: np.ndarray, start: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of the anchors that start in one block of code points."""
        code_points = code_points[start : start + BLOCK_POINTS + self.k - 1]
        last_offset = self.k - self.s
        smer_hashes = _mix_bits(_rolling_hashes(code_points, self.s))
        min_hashes = _rolling_minima(smer_hashes, last_offset + 1)
        positions = np.flatnonzero(
            (smer_hashes[:-last_offset] == min_hashes)
            | (smer_hashes[last_offset:] == min_hashes)
        )
        return start + positions, _mix_bits(
            _rolling_hashes(code_points.astype(np.uint64), self.k)[positions]
        ).view(np.int64)


def anchors(column: str = "text", syncmers: Syncmers = Syncmers()) -> Column:
    """Return a text's full fingerprint: the ``position`` and ``hash`` of each anchor. Null texts have no anchors."""
    return apply_arrow_udf(
        partial(_extract_anchors, syncmers=syncmers),
        ANCHORS,
        text_of(column),
        slice_bytes=SLICE_BYTES,
    )


def compare_texts(column: str, *others: str, syncmers: Syncmers = Syncmers()) -> Column:
    """Fingerprint a text and compare it with other text columns in the same row.

    Returns a struct with the text's ``fingerprint`` (a digest of its anchors) and an entry in ``others``
    for each other text, holding its ``fingerprint``, the shared ``spans`` and a ``likeness`` score.

    Equal anchors are paired in order of occurrence, and a pair counts as a match if an adjacent pair
    has the same offset. ``likeness`` is the fraction of both texts' anchors that match. It is 1 for
    equal texts, treating null as empty, and 0 if only one of them is empty.
    """
    texts = map(text_of, (column, *others))
    return apply_arrow_udf(
        partial(_compare_batch, syncmers=syncmers),
        COMPARISON,
        *texts,
        slice_bytes=SLICE_BYTES,
    )


def locate_passages(
    passages: DataFrame,
    docs: DataFrame,
    min_share: float = 0.5,
    syncmers: Syncmers = Syncmers(),
) -> DataFrame:
    """Locate passages (``passage_id``, ``text``) in documents by joining on anchor hashes.

    Returns ``passage_id``, ``doc_id``, the passage's ``offset`` in code points, and the ``share`` of its
    anchors matched at that offset, if that is at least ``min_share``. Passages with no interior anchor
    (possible only below ``2 * k - s`` code points) are not found. Duplicate rows are reported once.
    """
    interior_anchors = F.filter(
        anchors("text", syncmers),
        lambda anchor: anchor["position"].between(0, length("text") - syncmers.k),
    )
    passage_anchors = (
        passages.select("passage_id", "text")
        .distinct()
        .select("passage_id", interior_anchors.alias("anchors"))
    )
    passage_anchors = passage_anchors.select(
        "passage_id",
        F.size("anchors").alias("total"),
        inline("anchors").alias("within", "hash"),
    )
    matches_df = docs.select("doc_id", inline(anchors("text", syncmers))).join(
        passage_anchors, "hash"
    )
    offset = (col("position") - col("within")).alias("offset")
    share = (count_distinct("within") / F.max("total")).alias("share")
    return (
        matches_df.groupBy("passage_id", "doc_id", offset)
        .agg(share)
        .filter(col("share") >= min_share)
    )


def _extract_anchors(texts: pa.Array, syncmers: Syncmers) -> pa.Array:
    positions, hashes, _ = zip(*syncmers.of(texts.to_pylist()))
    anchor_structs = to_struct_array(
        position=np.concatenate(positions).astype(np.int32), hash=np.concatenate(hashes)
    )
    return to_list_array([len(text_hashes) for text_hashes in hashes], anchor_structs)


def _compare_batch(texts: pa.Array, *others: pa.Array, syncmers: Syncmers) -> pa.Array:
    source_anchors, *other_anchors = (
        syncmers.of(column.to_pylist()) for column in (texts, *others)
    )
    rows = []
    for source, *row_others in zip(source_anchors, *other_anchors):
        source_keys = _occurrence_keys(source.hashes)
        rows.append(
            (
                source.digest(),
                [
                    (
                        other.digest(),
                        *_match_anchors(source, source_keys, other, syncmers.k),
                    )
                    for other in row_others
                ],
            )
        )
    span_type = pa.struct(dict.fromkeys(("start", "other_start", "length"), pa.int32()))
    entry_type = pa.struct(
        {
            "fingerprint": pa.string(),
            "likeness": pa.float64(),
            "spans": pa.list_(span_type),
        }
    )
    return pa.array(
        rows, pa.struct({"fingerprint": pa.string(), "others": pa.list_(entry_type)})
    )


def _match_anchors(
    source: Anchors, source_keys: tuple[np.ndarray, np.ndarray], other: Anchors, k: int
) -> tuple[float, list[tuple]]:
    if np.array_equal(source.hashes, other.hashes):
        return 1.0, [(0, 0, source.size)] if source.size else []
    if not (source.size and other.size):
        return 0.0, []
    (keys, order), (other_keys, other_order) = source_keys, _occurrence_keys(
        other.hashes
    )
    candidates = np.searchsorted(other_keys[:-1], keys)
    is_match = other_keys[candidates] == keys
    if np.count_nonzero(is_match) < 2:
        return 0.0, []
    starts = source.positions[order[is_match]]
    other_starts = other.positions[other_order[candidates[is_match]]]
    position_order = starts.argsort()
    starts, offsets = starts[position_order], (other_starts - starts)[position_order]
    run_bounds = np.flatnonzero(
        np.concatenate([[True], offsets[1:] != offsets[:-1], [True]])
    )
    chains = np.flatnonzero(run_bounds[1:] - run_bounds[:-1] > 1)
    spans, num_matched = [], 0
    for run_start, run_end in zip(
        run_bounds[chains].tolist(), run_bounds[chains + 1].tolist()
    ):
        offset = int(offsets[run_start])
        start = max(int(starts[run_start]), 0)
        spans.append(
            (
                start,
                start + offset,
                min(int(starts[run_end - 1]) + k, source.size) - start,
            )
        )
        num_matched += run_end - run_start
    return 2 * num_matched / (len(keys) + len(other_keys)), spans


def _occurrence_keys(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted keys that distinguish each occurrence of a hash, and the anchor index of each key."""
    order = hashes.argsort()
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] == sorted_hashes[:-1]).any():
        return sorted_hashes + (
            np.arange(len(sorted_hashes))
            - np.searchsorted(sorted_hashes, sorted_hashes)
        ), hashes.argsort(kind="stable")
    return sorted_hashes, order


def _rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the polynomial hash of each sliding window by recursive doubling."""
    if window_size == 1:
        return values
    suffix_size = 1 if window_size % 2 else window_size // 2
    prefix_hashes = _rolling_hashes(values, window_size - suffix_size)
    factor = values.dtype.type(pow(_ODD, suffix_size, 256**values.itemsize))
    return (
        prefix_hashes[:-suffix_size] * factor
        + (values if window_size % 2 else prefix_hashes)[window_size - suffix_size :]
    )


def _rolling_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


def _mix_bits(values: np.ndarray) -> np.ndarray:
    factor = values.dtype.type(_ODD % 256**values.itemsize)
    return (values ^ values >> (4 * values.itemsize)) * factor
