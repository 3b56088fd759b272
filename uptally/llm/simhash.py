"""Near-duplicate detection by SimHash, with a grid range join on per-segment bit counts.

Each fingerprint maps to a point with 32 coordinates: the number of set bits in each two-bit segment.
The Manhattan distance between two points never exceeds the Hamming distance between their
fingerprints, so a range join on the points finds every match, and a Hamming check removes false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from uptally.llm.rows import document_key, unused_column_name, text_of
from uptally.llm.tasks import map_batches, store, apply_arrow_udf
from uptally.llm.words import iter_shingle_blocks
from uptally.operators.components import connected_components
from uptally.operators.joins import null_safe_join
from uptally.session import parallelism

SEED = 42
NUM_AXES = 32
LOW_BITS_MASK = 0x5555_5555_5555_5555
# The probability that two random segments have the same number of set bits.
AXIS_COLLISION_PROBABILITY = 3 / 8
# About this many comparisons inside a task cost as much as shuffling one row.
COMPARISONS_PER_ROW = 100
ENTRIES_PER_TASK = 10_000_000
# Tiles of up to SWEPT_ROWS share a vectorized sweep. Larger ones use flood fill, in batches of FLOOD_COMPARISONS.
SWEPT_ROWS, FLOOD_COMPARISONS = 256, 1 << 16


@dataclass(frozen=True)
class Grids:
    """A family of grids: the axes are split into ``blocks`` blocks, and each grid uses ``kept`` of them.

    For any two points in range, the grid on their closest blocks puts them in the same cell or,
    if ``neighbours`` is set, in the same or adjacent cells.
    """

    blocks: int
    kept: int
    neighbours: bool

    @staticmethod
    def choices(distance: int) -> list["Grids"]:
        """Return families that find all pairs within ``distance``, from few coarse grids to many fine ones."""
        fine_grids = [
            Grids(blocks, blocks - distance, False)
            for blocks in range(2 * distance + 1, NUM_AXES + 1)
        ]
        return [Grids(distance // 2 + 1, 1, distance > 0), *fine_grids]

    @property
    def axes(self) -> float:
        return NUM_AXES * self.kept / self.blocks

    @property
    def entries(self) -> float:
        """The average number of cells a point is assigned to. Three in four coordinates can be decremented."""
        return comb(self.blocks, self.kept) * (1 + 0.75 * self.axes * self.neighbours)

    def cost(self, num_points: int) -> float:
        """Estimate the cost per point, in shuffled rows."""
        return self.entries * (
            1 + num_points * AXIS_COLLISION_PROBABILITY**self.axes / COMPARISONS_PER_ROW
        )

    def masks(self) -> list[int]:
        """Return the bitmask of each grid's axes as a signed 64-bit integer."""
        block_masks = [
            sum(3 << 2 * axis for axis in range(block, NUM_AXES, self.blocks))
            for block in range(self.blocks)
        ]
        return [
            (sum(selected) + 2**63) % 2**64 - 2**63
            for selected in combinations(block_masks, self.kept)
        ]


def fingerprint(column: str = "text", shingle: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: the bitwise majority of its word shingles' XXH64 hashes, including repeats.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer words than
    ``shingle`` forms a single shingle. Null texts and texts without words hash to zero.
    """
    return apply_arrow_udf(
        partial(_compute_fingerprints, shingle=shingle), "bigint", text_of(column)
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints match if their Hamming distance is at most ``distance``. Null and empty texts have
    fingerprint zero and match like any other. Rows with null ids also match, and ``component_id`` is
    null only if every id in the group is null. Other columns are not returned.
    """
    members_df = _assign_groups(docs, shingle, distance)
    component_ids = members_df.groupBy("group").agg(
        F.min("document.doc_id").alias("component_id")
    )
    return null_safe_join(members_df, component_ids, ["group"]).select(
        "document.doc_id", "fingerprint", "component_id"
    )


def keep_one_per_group(
    docs: DataFrame, shingle: int = 3, distance: int = 3
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the smallest ``doc_id`` in each near-duplicate group.

    Null ids sort last. If the selected row has exact duplicates, one copy is kept.
    """
    sort_key = struct(isnull("document.doc_id").alias("unnamed"), "document")
    join_key = unused_column_name(docs, "document")
    row_number_column = unused_column_name(docs, "copy")
    selected_keys = (
        _assign_groups(docs, shingle, distance)
        .groupBy("group")
        .agg(F.min(sort_key)["document"].alias(join_key))
    )
    dedup_window = Window.partitionBy(join_key).orderBy(
        to_json(struct(docs.drop("text")["*"]))
    )
    # Match the key types exactly so that the join reuses the window's shuffle of the texts.
    keyed_df = docs.withColumn(
        join_key, document_key().cast(selected_keys.schema[join_key].dataType)
    )
    deduped_df = keyed_df.withColumn(
        row_number_column, row_number().over(dedup_window)
    ).filter(col(row_number_column) == 1)
    return deduped_df.join(
        selected_keys, deduped_df[join_key] == selected_keys[join_key], "left_semi"
    ).drop(join_key, row_number_column)


def find_spanning_edges(
    fingerprints: DataFrame,
    distance: int = 3,
    grids: Grids | None = None,
    tile_rows: int = 32_768,
) -> DataFrame:
    """Find enough verified edges ``(node, other)`` between distinct fingerprints to preserve connected components.

    ``grids`` defaults to the cheapest family for the number of fingerprints; all give the same groups.
    Cells with more than ``tile_rows`` entries are split into tiles across tasks. Each task returns a
    spanning forest and, in large tiles, skips comparisons between entries it has already connected.
    """
    if not 0 <= distance < 64:
        raise ValueError("distance must be between 0 and 63 bits")
    num_points = fingerprints.count()
    grids = grids or min(
        Grids.choices(distance), key=lambda family: family.cost(num_points)
    )
    # Fingerprints are tiny on disk but explode into many rows here, so file size is no guide to the partition count.
    num_partitions = max(
        parallelism(fingerprints.sparkSession),
        int(num_points * grids.entries / ENTRIES_PER_TASK),
    )
    entries_df = _assign_grid_cells(
        fingerprints.repartition(num_partitions, "fingerprint"), grids
    )
    tiled_df = (
        _assign_tiles(entries_df, tile_rows)
        .repartition("tile")
        .sortWithinPartitions("tile", desc("home"))
    )
    tiled_df = tiled_df.withColumn("point", _encode_grid_point(col("fingerprint")))
    return map_batches(
        tiled_df,
        partial(_find_tile_edges, distance=distance),
        "node bigint, other bigint",
    )


def _assign_groups(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and ``group``. Only distinct fingerprints are searched."""
    fingerprints = docs.select(
        document_key().alias("document"),
        fingerprint("text", shingle).alias("fingerprint"),
    )
    fingerprints = store(fingerprints, "fingerprints")
    distinct_df = store(
        fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    groups_df = connected_components(
        distinct_df.toDF("node"), find_spanning_edges(distinct_df, distance)
    )
    return store(
        null_safe_join(
            fingerprints, groups_df.toDF("fingerprint", "group"), ["fingerprint"]
        ),
        "groups",
    )


def _compute_fingerprints(texts: pa.Array, shingle: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        bit_counts, num_shingles = 0, 0
        for shingles in iter_shingle_blocks(text.lower(), shingle):
            hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint32)
            )
            num_shingles += len(hashes)
        majority_bits[row] = bit_counts > num_shingles // 2
    return pa.array(np.packbits(majority_bits).view("<i8"))


def _encode_grid_point(bits: Column) -> Column:
    """Encode each segment's bit count in unary (00, 01, 11), so that Manhattan distance is the popcount of an XOR."""
    low = bits.bitwiseAND(LOW_BITS_MASK)
    high = shiftrightunsigned(bits, 1).bitwiseAND(LOW_BITS_MASK)
    return low.bitwiseOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))


def _assign_grid_cells(fingerprints: DataFrame, grids: Grids) -> DataFrame:
    """Assign each point to its ``home`` cell in every grid and, if ``grids.neighbours``, to adjacent lower cells."""
    entries_df = fingerprints.select(
        "fingerprint", explode(lit(grids.masks()).cast("array<bigint>")).alias("grid")
    )
    entries_df = entries_df.withColumn(
        "corner", _encode_grid_point(col("fingerprint")).bitwiseAND(col("grid"))
    )
    corner, step = col("corner"), col("step")
    steps = [0, *(1 << bit for bit in range(63)), -(2**63)] if grids.neighbours else [0]
    # Decrementing a unary coordinate clears its highest set bit.
    top_bits = corner.bitwiseXOR(
        shiftrightunsigned(corner, 1).bitwiseAND(LOW_BITS_MASK)
    )
    entries_df = entries_df.withColumn(
        "step", explode(lit(steps).cast("array<bigint>"))
    )
    cell = xxhash64("grid", corner.bitwiseXOR(step)).alias("cell")
    return entries_df.filter(top_bits.bitwiseAND(step) == step).select(
        cell, (step == 0).alias("home"), "fingerprint"
    )


def _assign_tiles(entries_df: DataFrame, tile_rows: int) -> DataFrame:
    """Assign entries to tiles, with one ``tile`` per cell unless the cell is skewed.

    A skewed cell's home entries (``residents``) and replicas from adjacent cells (``visitors``) are
    hashed into separate buckets, and each tile pairs a home bucket with any bucket. Replicas need not
    be compared with each other, so they are copied to fewer tiles.
    """
    is_home = col("home")
    cell_counts = entries_df.groupBy("cell").agg(
        count_if(is_home).alias("residents"), count_if(~is_home).alias("visitors")
    )
    bucket_counts = [
        ceil(col(name) / tile_rows).alias(name) for name in ("residents", "visitors")
    ]
    skewed_cells = cell_counts.filter(
        col("residents") + col("visitors") > tile_rows
    ).select("cell", *bucket_counts)

    home_buckets = coalesce("residents", lit(1))
    replica_buckets = zeroifnull("visitors")
    salt = xxhash64("fingerprint")
    other_bucket = col("other_part")
    bucket = (
        when(is_home, pmod(salt, home_buckets))
        .when(replica_buckets > 0, home_buckets + pmod(salt, replica_buckets))
        .otherwise(0)
    )
    num_tiles = when(is_home, home_buckets + replica_buckets).otherwise(home_buckets)
    tiled_df = entries_df.join(
        store(skewed_cells, "crowded-cells"), "cell", "left"
    ).filter(num_tiles > 0)
    tiled_df = tiled_df.withColumn(
        "other_part", explode(sequence(lit(0), num_tiles - 1))
    )
    tile = xxhash64("cell", least(bucket, other_bucket), greatest(bucket, other_bucket))
    return tiled_df.select(tile.alias("tile"), "home", "fingerprint")


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    """Find edges in sorted tiles, buffering each batch's last tile because it may continue in the next batch."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        tiles = batch["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        pending = [batch[last_tile_start:]]
        yield _build_spanning_forest(batch[:last_tile_start], distance)
    for batch in pending:
        yield _build_spanning_forest(batch, distance)


def _build_spanning_forest(entries: pa.RecordBatch, distance: int) -> pa.RecordBatch:
    tiles, points, fingerprints = (
        entries[name].to_numpy() for name in ("tile", "point", "fingerprint")
    )
    points = points.view(np.uint64)
    unsigned_bits = fingerprints.view(np.uint64)
    is_home = entries["home"].to_numpy(zero_copy_only=False)
    starts = np.searchsorted(tiles, tiles)
    ends = np.searchsorted(tiles, tiles, "right")
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    in_large_tile = ends - starts > SWEPT_ROWS
    # Home entries sort first in a tile, so scanning forward from each compares every required pair once.
    home_indices = np.flatnonzero(is_home & ~in_large_tile)
    offset = 1
    while len(home_indices := home_indices[home_indices + offset < ends[home_indices]]):
        candidates = home_indices[
            np.bitwise_count(points[home_indices] ^ points[home_indices + offset])
            <= distance
        ]
        matches = candidates[
            np.bitwise_count(
                unsigned_bits[candidates] ^ unsigned_bits[candidates + offset]
            )
            <= distance
        ]
        _union_sets(roots, node_ids[matches], node_ids[matches + offset])
        offset += 1
    seeds = np.arange(len(node_ids))
    for start in np.unique(starts[is_home & in_large_tile]):
        tile = slice(start, ends[start])
        seeds[tile] = start + _flood_fill(
            points[tile], unsigned_bits[tile], np.count_nonzero(is_home[tile]), distance
        )
    _union_sets(roots, node_ids, node_ids[seeds])
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[non_roots], "other": nodes[roots[non_roots]]})


def _flood_fill(
    points: np.ndarray, fingerprints: np.ndarray, num_home: int, distance: int
) -> np.ndarray:
    """Return, for each tile entry, the index of the home entry whose flood fill reached it, or its own index.

    Frontier entries are compared only with unvisited entries. Denser tiles exhaust these sooner,
    so more edges make the search faster rather than slower.
    """
    seeds = np.arange(len(fingerprints))
    unvisited = np.arange(len(fingerprints))
    unvisited_points = points
    while len(unvisited) and unvisited[0] < num_home:
        seed = unvisited[0]
        frontier = unvisited[:1]
        unvisited = unvisited[1:]
        unvisited_points = unvisited_points[1:]
        while len(frontier) and len(unvisited):
            batch_size = FLOOD_COMPARISONS // len(unvisited) + 1
            batch = frontier[:batch_size]
            frontier = frontier[batch_size:]
            num_targets = (
                len(unvisited)
                if batch.min() < num_home
                else np.searchsorted(unvisited, num_home)
            )
            candidates = np.flatnonzero(
                np.bitwise_count(points[batch, None] ^ unvisited_points[:num_targets])
                <= distance
            )
            sources, targets = np.divmod(candidates, num_targets)
            if len(
                matches := targets[
                    np.bitwise_count(
                        fingerprints[batch[sources]] ^ fingerprints[unvisited[targets]]
                    )
                    <= distance
                ]
            ):
                is_unmatched = np.ones(len(unvisited), bool)
                is_unmatched[matches], seeds[unvisited[matches]] = False, seed
                frontier = np.append(unvisited[~is_unmatched], frontier)
                unvisited = unvisited[is_unmatched]
                unvisited_points = unvisited_points[is_unmatched]
    return seeds


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, compressing paths so that every node points to its set's minimum node."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
