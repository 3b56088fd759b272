"""Repository similarity and community detection based on shared stargazers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, struct

from uptally.community.entries import REPOSITORY_KEY
from uptally.operators.components import connected_components
from uptally.operators.joins import with_group_aggregates
from uptally.operators.overlap import HUB_DEGREE, find_overlapping_sets
from uptally.operators.ranking import top_k_per_group
from uptally.session import materialize


def similar_repositories(
    stars: DataFrame, k: int = 5, hub_degree: int = HUB_DEGREE
) -> DataFrame:
    """Return each repository's top ``k`` matches by Jaccard similarity, with at least two shared users.

    ``hub_degree`` only selects the counting strategy for users with very many stars; it does not
    affect the result.
    """
    pairs = find_overlapping_sets(_get_distinct_stargazers(stars), k, hub_degree)
    scored_pairs = pairs.withColumn("similarity", col("shared") / col("union"))
    return top_k_per_group(
        scored_pairs, ["set"], [desc("similarity"), "other"], k
    ).select(
        "set.*",
        "position",
        *_owner_and_name("other", "other"),
        col("shared").alias("shared_users"),
        "similarity",
    )


def repository_communities(
    stars: DataFrame, min_percent: int = 5, hub_degree: int = HUB_DEGREE
) -> DataFrame:
    """Group repositories into connected components, linking pairs at least ``min_percent`` similar.

    Each community is named after its first member, ordered by owner and name.
    """
    stargazers = _get_distinct_stargazers(stars)
    edges = find_overlapping_sets(stargazers, 1, hub_degree, min_percent)
    node = col("set").alias("node")
    components = connected_components(
        stargazers.select(node).distinct(), edges.select(node, "other")
    )
    components_with_size = with_group_aggregates(
        components, ["component"], community_size=count("*")
    )
    return components_with_size.select(
        "node.*", *_owner_and_name("component", "community"), "community_size"
    )


def _get_distinct_stargazers(stars: DataFrame) -> DataFrame:
    stargazers = stars.select(
        struct(*REPOSITORY_KEY).alias("set"), col("id").alias("item")
    )
    return materialize(stargazers.distinct(), "audiences")


def _owner_and_name(column: str, prefix: str) -> list[Column]:
    return [
        col(column)[f"repository_{suffix}"].alias(f"{prefix}_{suffix}")
        for suffix in ("owner", "name")
    ]
