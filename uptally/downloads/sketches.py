"""Approximate aggregations using mergeable sketches, where exact results would shuffle the whole log."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from uptally.downloads.rollups import filter_valid_downloads
from uptally.functions.calendar import month_start, utc_date
from uptally.session import parallelism

ENVIRONMENT = (
    "country_code",
    "details.installer.name",
    "details.installer.version",
    "details.python",
    "details.distro.name",
    "details.distro.version",
    "details.system.name",
    "details.system.release",
    "details.cpu",
)

# The error of a frequent-items sketch with m counters is at most this factor times N / m.
_FREQUENT_ITEMS_ERROR = 3.5


def distinct_environments(log: DataFrame, precision_bits: int = 13) -> DataFrame:
    """Distinct client set-ups per project and month, and under a null month for all time.

    The all-time figure merges the monthly HyperLogLog sketches. With the default precision the
    standard error is about one percent, and small counts are all but exact.
    """
    # xxhash64 skips nulls, so prefix each field with a null flag to preserve its position.
    hash_cols = [col for name in ENVIRONMENT for col in (isnull(name), F.col(name))]
    monthly = (
        filter_valid_downloads(log)
        .groupBy("project", month_start(utc_date("timestamp")).alias("month"))
        .agg(
            count("*").alias("downloads"),
            hll_sketch_agg(xxhash64(*hash_cols), precision_bits).alias("sketch"),
        )
    )
    return monthly.groupingSets(
        [["project", "month"], ["project"]], "project", "month"
    ).agg(
        F.sum("downloads").alias("downloads"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("environments"),
    )


def popular_files(log: DataFrame, share: float = 0.001) -> DataFrame:
    """Return every URL with at least ``share`` of all downloads, and none with less than half of that.

    The count error is at most a quarter of ``share`` times the total. Tasks shuffle fixed-size
    sketches instead of URLs, and the sketches are merged in a two-level aggregation.
    """
    max_items_tracked = lit(math.ceil(_FREQUENT_ITEMS_ERROR / (share / 4)))
    bucket_id = pmod(
        spark_partition_id(), lit(math.isqrt(parallelism(log.sparkSession)) * 4)
    )
    partial_sketches = (
        log.select("url")
        .filter(F.col("url").isNotNull())
        .withColumn("branch", bucket_id)
        # Spark cannot merge zero sketches, so add a null placeholder row (not counted) in case the log is empty.
        .unionByName(log.sparkSession.range(1).select(lit(0).alias("branch")), True)
        .groupBy("branch")
        .agg(
            call_function(
                "approx_top_k_accumulate", F.col("url"), max_items_tracked
            ).alias("sketch"),
            count("url").alias("total"),
        )
    )
    merged = partial_sketches.agg(
        call_function("approx_top_k_combine", F.col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("total").alias("total_downloads"),
    )
    top_k = call_function(
        "approx_top_k_estimate", F.col("sketch"), lit(math.ceil(2 / share))
    )
    estimates = merged.select(
        inline(top_k).alias("url", "estimated_downloads"), "total_downloads"
    )
    is_popular = F.col("estimated_downloads") >= 0.75 * share * F.col("total_downloads")
    return estimates.filter(F.col("url").isNotNull() & is_popular)
