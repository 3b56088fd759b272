"""Download breakdowns by platform, installer, Python version and audience segment."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    size,
    when,
)

from uptally.downloads.rollups import DAILY_KEY, daily_facts, filter_valid_downloads
from uptally.functions.calendar import month_start, utc_date
from uptally.functions.versions import release_numbers
from uptally.operators.joins import null_safe_join
from uptally.operators.ranking import top_k_per_group
from uptally.session import materialize

# Maps each audience feature column to the operating system name that clients report.
SYSTEM_SHARES = {
    "linux_share": "Linux",
    "mac_share": "Darwin",
    "windows_share": "Windows",
}


def top_dimension_values(log_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` values by downloads for every reporting dimension, in a single scan."""
    dimensions = [name for name in DAILY_KEY if name != "download_date"]
    unpivoted_df = daily_facts(log_df).unpivot([], dimensions, "dimension", "value")
    counts_df = unpivoted_df.groupBy("dimension", "value").agg(
        count("*").alias("downloads")
    )
    top_df = top_k_per_group(
        counts_df, ["dimension"], [desc("downloads"), asc_nulls_last("value")], k
    )
    return top_df.select("dimension", "position", "value", "downloads")


def python_support_floor(log_df: DataFrame, percent: int = 95) -> DataFrame:
    """Return the highest minimum Python version that covers ``percent`` of downloads, per project and month."""
    month = month_start(utc_date("timestamp")).alias("month")
    raw_versions_df = (
        filter_valid_downloads(log_df)
        .groupBy("project", month, "details.python")
        .count()
    )
    versions_df = (
        raw_versions_df.groupBy(
            "project", "month", release_numbers(col("python")).alias("python")
        )
        .agg(F.sum("count").alias("count"))
        .filter(col("python").isNotNull())
    )
    cumulative_window = Window.partitionBy("project", "month").orderBy(desc("python"))
    month_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    coverage_df = versions_df.withColumns(
        {
            "served": F.sum("count").over(cumulative_window),
            "downloads": F.sum("count").over(month_window),
        }
    )
    return (
        coverage_df.filter(100 * col("served") >= percent * col("downloads"))
        .groupBy("project", "month", "downloads")
        .agg(
            array_join(F.max("python").cast("array<string>"), ".").alias(
                "floor_version"
            ),
            F.min("served").alias("served_downloads"),
        )
    )


def platform_breakdown(log_df: DataFrame) -> DataFrame:
    """Roll up downloads by project, system and CPU, with all subtotals and each group's share of its parent.

    ``depth`` is the number of grouping columns, which distinguishes subtotal nulls from nulls in the data.
    """
    levels = ["project", "system_name", "cpu"]
    leaf_counts_df = daily_facts(log_df).groupBy(*levels).count()
    paths = array(
        *[F.slice(array(*levels), 1, depth) for depth in range(len(levels) + 1)]
    )
    # Ensure there is a grand total row even when the log is empty.
    zero_total_df = log_df.sparkSession.range(1).select(
        array().alias("path"), lit(0).alias("count")
    )
    path_counts_df = leaf_counts_df.select(
        explode(paths).alias("path"), "count"
    ).unionByName(zero_total_df)
    totals_df = path_counts_df.groupBy("path").agg(F.sum("count").alias("downloads"))

    depth = size("path")
    children_df = totals_df.withColumn(
        "parent", when(depth > 0, F.slice("path", 1, depth - 1))
    )
    return null_safe_join(
        children_df, totals_df.toDF("parent", "parent_downloads"), ["parent"], "left"
    ).select(
        depth.alias("depth"),
        *[get("path", level).alias(name) for level, name in enumerate(levels)],
        "downloads",
        (col("downloads") / col("parent_downloads")).alias("parent_share"),
    )


def installer_mix(log_df: DataFrame) -> DataFrame:
    """Count total, CI and wheel downloads per project and installer."""
    counts_df = log_df.groupBy(
        "project", col("details.installer.name").alias("installer")
    ).agg(
        count("*").alias("downloads"),
        count_if("details.ci").alias("ci_downloads"),
        count_if(col("file.type") == "bdist_wheel").alias("wheel_downloads"),
    )
    project_total = F.sum("downloads").over(Window.partitionBy("project"))
    return counts_df.withColumn("project_share", col("downloads") / project_total)


def audience_segments(
    log_df: DataFrame, num_segments: int = 4, min_downloads: int = 20, seed: int = 1
) -> DataFrame:
    """Cluster projects with k-means by their share of downloads from CI and from each desktop operating system."""
    downloads = count("*")
    conditions = {"ci_share": col("details.ci")}
    conditions |= {
        name: col("details.system.name") == os for name, os in SYSTEM_SHARES.items()
    }
    shares = [
        (count_if(condition) / downloads).alias(name)
        for name, condition in conditions.items()
    ]
    by_project = log_df.filter(col("project").isNotNull()).groupBy("project")
    profiles_df = by_project.agg(downloads.alias("downloads"), *shares)
    profiles_df = materialize(
        profiles_df.filter(col("downloads") >= min_downloads), "profiles"
    )
    if len(profiles_df.select(*conditions).distinct().take(2)) < 2:
        return profiles_df.withColumn("segment", lit(0))

    features_df = profiles_df.withColumn(
        "features", array_to_vector(array(*conditions))
    )
    model = KMeans(k=num_segments, seed=seed, predictionCol="segment").fit(features_df)
    return model.transform(features_df).drop("features")
