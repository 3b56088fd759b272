"""Detect benchmark passages in training documents with spaced seeds, using only built-in Spark functions.

See Ma, Tromp and Li, "PatternHunter" (2002), and Kucherov, Noé and Roytberg, "Multiseed lossless
filtration" (2005). A mask hashes some words of a span and ignores the others, so a hash can
tolerate substitutions. Equal hashes in a document and a benchmark item are hits, and each hit is
then verified by comparing the surrounding words one by one.
"""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    isnotnull,
    least,
    lit,
    lower,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from uptally.llm.rows import document_key, join_by_document, unused_column_name, text_of
from uptally.llm.tasks import store

# A seed takes about 300 bytes and a Bloom filter slot about 35, so either broadcast stays near 150 MB.
BROADCAST_SEEDS = 500_000
SIEVE_SLOTS = 1 << 22
SIEVE_BITS_PER_SEED = 5

_log = logging.getLogger(__name__)


def _hashed_positions(mask: str) -> list[int]:
    return [pos for pos, char in enumerate(mask) if char == "#"]


def _validate_lossless_masks(
    masks: tuple[str, ...], length: int, substitutions: int
) -> None:
    placements = [
        {shift + pos for pos in _hashed_positions(mask)}
        for mask in masks
        for shift in range(length - len(mask) + 1)
    ]
    for replaced in combinations(range(length), substitutions):
        if not any(placement.isdisjoint(replaced) for placement in placements):
            raise ValueError(
                f"the masks miss an overlap of {length} words whose words {replaced} are replaced"
            )


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for an overlap: ``window`` aligned words with at most ``substitutions`` mismatches.

    An item shorter than the window must match in full, with at most one substitution. Items with
    fewer than ``shortest_item`` words are indistinguishable from common phrases and are skipped;
    each search logs a warning with the number of skipped items.

    In ``masks``, ``#`` is a hashed word and ``-`` an ignored one. Masks are validated to be lossless:
    for any substitution positions, at least one mask fits in the window without hashing any of them.
    Items shorter than the window also use ``short_masks``, which extend this guarantee to their lengths.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("##-####", "##--#-###")
    shortest_item: int = 8
    short_masks: tuple[str, ...] = ("####-#",)

    def __post_init__(self):
        if not min(map(len, self.masks)) <= self.shortest_item <= self.window:
            raise ValueError(
                "the shortest item must hold a mask and fit into the window"
            )
        if self.lead + self.window > 64:
            raise ValueError(
                "the windows around a hit must not span more than 64 words"
            )
        _validate_lossless_masks(self.masks, self.window, self.substitutions)
        if self.shortest_item < self.window:
            _validate_lossless_masks(
                self.masks + self.short_masks,
                self.shortest_item,
                self.short_substitutions,
            )

    @property
    def short_substitutions(self) -> int:
        """Maximum number of substitutions in an item shorter than the window."""
        return min(self.substitutions, 1)

    @property
    def lead(self) -> int:
        """Maximum offset, in words, from the start of a window to a hit."""
        return self.window - min(
            [*map(len, self.masks), *(len(mask) + 1 for mask in self.short_masks)]
        )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    broadcast_seeds: int = BROADCAST_SEEDS,
) -> DataFrame:
    """Return one row per overlapping pair of document and benchmark item (``item_id``, ``text``).

    Words are lowercased runs of letters and digits. ``first_word`` and ``end_word`` bound the
    document's matching windows, ``windows`` counts them, and ``substitutions`` is the minimum across
    them. Null and empty texts never match, null ids are preserved, and duplicate rows in either
    table are reported once.

    The corpus is scanned once, regardless of benchmark size. Up to ``broadcast_seeds`` seeds are broadcast.
    Above that, a fixed-size Bloom filter is broadcast instead, and the corpus seeds that pass it are shuffled.
    """
    overlaps = _aggregate_overlaps(docs, benchmark, config, broadcast_seeds)
    return overlaps.select(
        "document.doc_id",
        "item_id",
        "first_word",
        "end_word",
        "windows",
        "substitutions",
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag and an ``overlaps`` array to every document. See :func:`find_overlaps`."""
    temp_col = unused_column_name(docs, "found")
    details = struct("item_id", "first_word", "end_word", "windows", "substitutions")
    overlaps = _aggregate_overlaps(docs, benchmark, config, BROADCAST_SEEDS)
    overlaps = overlaps.groupBy("document").agg(
        sort_array(collect_list(details)).alias(temp_col)
    )
    output_cols = {
        "contaminated": isnotnull(temp_col),
        "overlaps": coalesce(col(temp_col), array()),
    }
    return (
        join_by_document(docs, store(overlaps, "contaminated"), "left")
        .withColumns(output_cols)
        .drop(temp_col)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that overlap no benchmark item, unchanged."""
    # Use a constant id to deduplicate passages shared across items, such as a task's instructions.
    passages = benchmark.select(lit(0).alias("item_id"), "text")
    contaminated = (
        _find_matching_windows(docs, passages, config, BROADCAST_SEEDS)
        .select("document")
        .distinct()
    )
    return join_by_document(docs, store(contaminated, "contaminated"), "left_anti")


def _aggregate_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig, broadcast_seeds: int
) -> DataFrame:
    return (
        _find_matching_windows(docs, benchmark, config, broadcast_seeds)
        .groupBy("document", "item_id")
        .agg(
            F.min("start").alias("first_word"),
            F.max("end").alias("end_word"),
            count_distinct("start").alias("windows"),
            F.min("substitutions").alias("substitutions"),
        )
    )


def _find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig, broadcast_seeds: int
) -> DataFrame:
    """Return the matching document windows, with one row per hit in each window."""
    size = col("size")
    num_skipped, num_short = (
        benchmark.select(F.size(_word_hashes()).alias("size"))
        .agg(
            count_if(size < config.shortest_item),
            count_if(size.between(config.shortest_item, config.window - 1)),
        )
        .first()
    )
    if num_skipped:
        _log.warning(
            "Skipped %d benchmark items with fewer than %d words",
            num_skipped,
            config.shortest_item,
        )
    seeds = store(_build_benchmark_seeds(benchmark, config), "seeds")
    words = docs.select(document_key().alias("document"), _word_hashes().alias("words"))
    corpus = _generate_seeds(words, config, lit(True) if num_short else None)
    if seeds.count() <= broadcast_seeds:
        return _verify_candidates(
            corpus.join(broadcast(seeds), "seed"), col("at"), config
        )
    # Shuffle only the words that can fall within a window around the seed.
    lead = least("at", lit(config.lead))
    context = F.slice("words", col("at") - lead + 1, lead + config.window)
    return _verify_candidates(
        _apply_bloom_filter(corpus, seeds)
        .withColumn("words", context)
        .join(seeds, "seed"),
        lead,
        config,
    )


def _build_benchmark_seeds(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return each item's seeds with their context words in ``around``, deduplicating repeated spans per item."""
    items = (
        benchmark.select("item_id", "text")
        .distinct()
        .select("item_id", _word_hashes().alias("words"))
    )
    items = items.filter(F.size("words") >= config.shortest_item)
    pos, size = col("at"), F.size("words")
    seeds = _generate_seeds(items, config, size < config.window).select(
        "seed",
        "item_id",
        array(
            *[get("words", pos + shift) for shift in range(-config.lead, config.window)]
        ).alias("around"),
        least(pos, lit(config.lead)).alias("room_before"),
        least(size - pos, lit(config.window)).alias("room_after"),
        least(size, lit(config.window)).alias("length"),
    )
    return seeds.distinct()


def _apply_bloom_filter(corpus: DataFrame, seeds: DataFrame) -> DataFrame:
    """Keep rows whose seed may be in ``seeds``, using a blocked Bloom filter with all bits of a seed in one slot."""
    slot = pmod("seed", lit(SIEVE_SLOTS))
    one = lit(1).cast("long")
    bit_positions = (
        shiftright("seed", 58 - 6 * i).bitwiseAND(63).cast("int")
        for i in range(SIEVE_BITS_PER_SEED)
    )
    bits = _bitwise_or_all(
        call_function("shiftleft", one, pos) for pos in bit_positions
    )
    bloom_filter = seeds.groupBy(slot.alias("slot")).agg(bit_or(bits).alias("bits"))
    might_contain = (slot == col("slot")) & (bits.bitwiseAND(bitwise_not("bits")) == 0)
    return corpus.join(broadcast(bloom_filter), might_contain, "left_semi")


def _word_hashes() -> Column:
    words = array_remove(split(lower(text_of()), r"[^\p{L}\p{M}\p{N}]+"), "")
    return transform(words, lambda word: xxhash64(word))


def _generate_seeds(
    texts: DataFrame, config: OverlapConfig, short: Column | None
) -> DataFrame:
    """Explode ``words`` into one ``seed`` per mask and position (``at``). Short masks apply only if ``short`` is true."""
    pos, size = col("at"), F.size("words")

    def hash_seed(mask_id: int, mask: str) -> Column:
        hashed_words = [
            get("words", pos + offset) for offset in _hashed_positions(mask)
        ]
        return when(pos + len(mask) <= size, xxhash64(lit(mask_id), *hashed_words))

    positions = texts.select("*", explode(sequence(lit(0), size)).alias("at"))
    seeds = [hash_seed(mask_id, mask) for mask_id, mask in enumerate(config.masks)]
    if short is not None:
        seeds += [
            when(short, hash_seed(mask_id, mask))
            for mask_id, mask in enumerate(config.short_masks, len(seeds))
        ]
    return positions.select("*", explode(array(*seeds)).alias("seed")).filter(
        isnotnull("seed")
    )


def _verify_candidates(
    hits: DataFrame, hit_index: Column, config: OverlapConfig
) -> DataFrame:
    """Return each hit's windows within the substitution limit. ``hit_index`` is the hit's position in ``words``."""

    def mismatch_bit(pos: int) -> Column:
        is_match = get("words", hit_index + (pos - config.lead)).eqNullSafe(
            get("around", pos)
        )
        return shiftleft((~is_match).cast("long"), pos)

    # Wrapping the comparison in explode evaluates it once for all of a hit's windows, in a separate
    # codegen method. Inlined with the rest, the generated method is too large for the JVM to compile.
    mismatches = _bitwise_or_all(map(mismatch_bit, range(config.lead + config.window)))
    compared = hits.withColumn("mismatches", explode(array(mismatches)))
    windows = compared.withColumn("back", explode(lit(list(range(config.lead + 1)))))

    offset, length = col("back"), col("length")
    words_before = least(hit_index, "room_before")
    words_after = least(F.size("words") - hit_index, "room_after")
    substitutions = expr(
        f"bit_count(shiftleft(shiftrightunsigned(mismatches, {config.lead} - back), 64 - length))"
    )
    max_substitutions = when(length == config.window, config.substitutions).otherwise(
        config.short_substitutions
    )
    start = col("at") - offset
    columns = (
        start.alias("start"),
        (start + length).alias("end"),
        substitutions.alias("substitutions"),
    )
    matches = windows.filter(
        offset.between(length - words_after, words_before)
        & (substitutions <= max_substitutions)
    )
    return matches.select("document", "item_id", *columns)


def _bitwise_or_all(values: Iterable[Column]) -> Column:
    return reduce(lambda acc, x: acc.bitwiseOR(x), values)
