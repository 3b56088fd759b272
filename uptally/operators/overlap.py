"""Exact set similarity join that avoids generating all pairs of sets sharing a frequent item.

An item in ``d`` sets produces ``d^2`` pairs. Up to ``hub_degree`` that is a constant factor on the
input size, so those pairs are counted directly. Items in more sets, called hubs, are also counted
exactly, but with a different strategy:

* Sets with identical hubs form a *group*, and hub overlaps are counted between groups.
* Prefix filtering: sets that share ``n`` hubs must share one outside their ``n - 1`` most frequent, so
  those are only looked up, never used to generate pairs. ``n`` is two, or more if a minimum similarity
  is given. In that case a size filter also skips groups whose sizes differ too much.
* Among the sets that share the same number of hubs with a given set and nothing else, the smallest
  are the most similar to it. Only those can be its nearest neighbours, so only those are emitted.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from uptally.operators.joins import null_safe_join, union_by_name, with_group_aggregates
from uptally.operators.ranking import top_k_per_group
from uptally.session import materialize, parallelism

MIN_SHARED = 2
HUB_DEGREE = 100
_TILE_SIZE = 1_000


def find_overlapping_sets(
    members: DataFrame, nearest: int, hub_degree: int = HUB_DEGREE, min_percent: int = 0
) -> DataFrame:
    """Return ``(set, other, shared, union)`` for pairs of sets that share at least two items.

    The result is a subset of the pairs with a Jaccard similarity of at least ``min_percent``. It
    includes each set's top ``nearest`` neighbours, with ties broken by the smaller ``other``, and
    preserves the connected components of all qualifying pairs.

    ``members`` must hold distinct ``(set, item)`` rows. It is read several times, so materialize it first.
    """
    sizes = members.groupBy("set").agg(count("*").alias("size"))
    shared_items = with_group_aggregates(members, ["item"], degree=count("*")).filter(
        "degree > 1"
    )
    shared_items = materialize(shared_items, "members")
    is_hub = col("degree") > hub_degree

    pairs = _count_pairs(shared_items.filter(~is_hub))
    hubs = shared_items.filter(is_hub).select(
        "set", struct("degree", "item").alias("hub")
    )
    if not hubs.isEmpty():
        pairs = _add_hub_overlaps(
            materialize(pairs, "pairs"), hubs, sizes, nearest, min_percent
        )

    pairs = null_safe_join(pairs.filter(col("shared") >= MIN_SHARED), sizes, ["set"])
    pairs = null_safe_join(pairs, sizes.toDF("other", "other_size"), ["other"])
    union_size = col("size") + col("other_size") - col("shared")
    similar_pairs = pairs.filter(100 * col("shared") >= min_percent * union_size)
    return similar_pairs.select("set", "other", "shared", union_size.alias("union"))


def _count_pairs(non_hub_members: DataFrame) -> DataFrame:
    """Count the shared non-hub items per pair of sets. The hub threshold bounds the collected lists."""
    sets_by_item = non_hub_members.groupBy("item").agg(
        collect_list("set").alias("sets")
    )
    pair_counts = (
        sets_by_item.select("sets", explode("sets").alias("low"))
        .select("low", explode("sets").alias("high"))
        .filter(col("low") < col("high"))
        .groupBy("low", "high")
        .agg(count("*").alias("shared"))
    )
    directed_pairs = [
        struct(col(src).alias("set"), col(dst).alias("other"))
        for src, dst in (("low", "high"), ("high", "low"))
    ]
    return pair_counts.select(inline(array(*directed_pairs)), "shared")


def _add_hub_overlaps(
    pairs: DataFrame, hubs: DataFrame, sizes: DataFrame, nearest: int, min_percent: int
) -> DataFrame:
    # A 128-bit fingerprint identifies a set's hubs without having to collect them.
    fingerprint = [
        bit_xor(xxhash64(lit(seed), "hub")).alias(f"h{seed}") for seed in (1, 2)
    ]
    group_key = struct(*fingerprint).alias("group")
    groups = materialize(
        hubs.groupBy("set").agg(group_key).join(sizes, "set"), "groups"
    )
    group_lookup = groups.select("set", "group")

    pair_keys = ["group", "other_group"]
    pairs = pairs.join(group_lookup, "set", "left")
    pairs = pairs.join(group_lookup.toDF("other", "other_group"), "other", "left")
    group_hubs = hubs.join(group_lookup, "set").select("group", "hub").distinct()
    group_hubs = materialize(_with_bounds(group_hubs, groups, min_percent), "hubs")
    overlaps = materialize(
        _group_overlaps(group_hubs, pairs.select(pair_keys).dropna()), "overlaps"
    )

    pair_totals = pairs.join(overlaps, pair_keys, "left").select(
        "set", "other", (col("shared") + zeroifnull("hubs")).alias("shared")
    )
    hub_only_pairs = _smallest_partners(
        overlaps.filter(col("hubs") >= MIN_SHARED), groups, nearest
    )
    return (
        pair_totals.unionByName(hub_only_pairs)
        .filter(col("set") != col("other"))
        .groupBy("set", "other")
        .agg(F.max("shared").alias("shared"))
    )


def _with_bounds(
    group_hubs: DataFrame, groups: DataFrame, min_percent: int
) -> DataFrame:
    """Add the columns used for size and prefix filtering.

    ``largest`` is the group's maximum set size, ``needs`` is its minimum required overlap, and
    ``paired`` marks the prefix hubs that generate candidate pairs.
    """
    min_overlap = greatest(
        lit(MIN_SHARED), ceil(F.min("size") * min_percent / 100)
    ).alias("needs")
    bounded = null_safe_join(
        group_hubs,
        groups.groupBy("group").agg(F.max("size").alias("largest"), min_overlap),
        ["group"],
    )
    frequency_rank = row_number().over(Window.partitionBy("group").orderBy(desc("hub")))
    return bounded.withColumn("paired", frequency_rank >= col("needs"))


def _group_overlaps(group_hubs: DataFrame, required_pairs: DataFrame) -> DataFrame:
    """Count the shared ``hubs`` for ``required_pairs`` and all group pairs that reach their minimum overlap."""
    pair_keys = ["group", "other_group"]
    candidates = _groups_meeting(group_hubs.filter("paired")).withColumn("hubs", lit(1))
    prefix_counts = (
        candidates.unionByName(required_pairs.withColumn("hubs", lit(0)))
        .groupBy(pair_keys)
        .agg(F.sum("hubs").alias("hubs"))
    )

    # Any shared hubs not yet counted are in the suffix (unpaired hubs) of the group with the lower cutoff.
    suffix_hubs = group_hubs.filter(~col("paired")).select("group", "hub")
    cutoffs = suffix_hubs.groupBy("group").agg(F.min("hub").alias("cut"))
    with_cutoffs = null_safe_join(
        null_safe_join(prefix_counts, cutoffs, ["group"]),
        cutoffs.toDF("other_group", "other_cut"),
        ["other_group"],
    )
    has_lower_cutoff = col("cut") <= col("other_cut")
    group = col("group")
    other = col("other_group")
    join_sides = {
        "asker": when(has_lower_cutoff, group).otherwise(other),
        "holder": when(has_lower_cutoff, other).otherwise(group),
    }
    probes = null_safe_join(
        with_cutoffs.withColumns(join_sides),
        suffix_hubs.toDF("asker", "hub"),
        ["asker"],
    )
    hub_lookup = group_hubs.select(
        col("group").alias("holder"), "hub", lit(True).alias("held")
    )
    probe_results = null_safe_join(probes, hub_lookup, ["holder", "hub"], "left")
    return probe_results.groupBy(pair_keys).agg(
        (F.max("hubs") + count("held")).alias("hubs")
    )


def _groups_meeting(group_hubs: DataFrame) -> DataFrame:
    """Return the group pairs that pass the size filter, once per shared hub.

    The self-join is partitioned into tiles so that no single task processes a whole hub.
    """
    tiled = with_group_aggregates(
        group_hubs, ["hub"], tiles=ceil(count("*") / _TILE_SIZE)
    )
    bucket = pmod(xxhash64("group"), "tiles")
    all_buckets = explode(sequence(lit(0), col("tiles") - 1))
    tile_keys = ["hub", "row", "column"]
    num_partitions = 4 * parallelism(group_hubs.sparkSession)
    left = tiled.select(
        "hub",
        bucket.alias("row"),
        all_buckets.alias("column"),
        "group",
        "largest",
        "needs",
    )
    right = left.toDF(
        "hub", "column", "row", "other_group", "other_largest", "other_needs"
    )
    candidates = left.repartition(num_partitions, *tile_keys).join(
        right.repartition(num_partitions, *tile_keys), tile_keys
    )
    return candidates.filter(
        "largest >= other_needs AND other_largest >= needs"
    ).select("group", "other_group")


def _smallest_partners(
    overlaps: DataFrame, groups: DataFrame, nearest: int
) -> DataFrame:
    """Return each set's smallest neighbours per shared hub count, plus one edge per pair of overlapping groups."""
    smallest_sets = top_k_per_group(groups, ["group"], ["size", "set"], nearest + 1)
    neighbours = smallest_sets.select("group", "set", "size", "position")
    candidates = overlaps.join(
        neighbours.toDF("other_group", "other", "size", "position"), "other_group"
    )
    top_candidates = top_k_per_group(
        candidates, ["group", "hubs"], ["size", "other"], nearest + 1
    )
    edge_dfs = [
        top_candidates.join(groups, "group"),
        candidates.filter("position = 1").join(
            smallest_sets.filter("position = 1"), "group"
        ),
    ]
    return union_by_name(
        df.select("set", "other", col("hubs").alias("shared")) for df in edge_dfs
    )
