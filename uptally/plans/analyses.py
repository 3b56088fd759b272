"""Queries that analyse the download log: trends, audiences, arrival delays and forecasts."""

from pyspark.sql import DataFrame, SparkSession

from uptally.downloads import arrivals, audience, forecast, sketches, trends
from uptally.sources.tables import read_table


def weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week growth per project, zero-filling weeks with no downloads."""
    return trends.weekly_growth(_read_downloads(spark, data_dir))


def rolling_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 7-day and 30-day download totals per project and day."""
    return trends.rolling_downloads(_read_downloads(spark, data_dir))


def download_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a project's downloads far exceed its baseline for that weekday."""
    return trends.download_spikes(_read_downloads(spark, data_dir))


def tracked_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tracked package's monthly download share and rank among all tracked packages."""
    return trends.market_share(
        _read_downloads(spark, data_dir),
        read_table(spark, data_dir, "tracked_packages"),
    )


def release_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how quickly users adopt each release."""
    return trends.release_adoption(_read_downloads(spark, data_dir))


def top_dimension_values(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` values of each reporting dimension by download count."""
    return audience.top_dimension_values(_read_downloads(spark, data_dir), k)


def python_support_floor(
    spark: SparkSession, data_dir: str, percent: int = 95
) -> DataFrame:
    """Find the highest minimum Python version covering ``percent``% of downloads per project and month."""
    return audience.python_support_floor(_read_downloads(spark, data_dir), percent)


def platform_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up downloads by project, operating system and CPU, with subtotals and a grand total."""
    return audience.platform_breakdown(_read_downloads(spark, data_dir))


def installer_ci_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, CI and wheel downloads per project and installer."""
    return audience.installer_mix(_read_downloads(spark, data_dir))


def cluster_project_audiences(
    spark: SparkSession, data_dir: str, segments: int = 4
) -> DataFrame:
    """Cluster projects into segments with similar client environments."""
    return audience.audience_segments(_read_downloads(spark, data_dir), segments)


def approx_distinct_environments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct client environments per project, monthly and overall, as a proxy for users."""
    return sketches.distinct_environments(_read_downloads(spark, data_dir))


def approx_popular_files(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find approximate heavy-hitter files, using ``share`` of all downloads as the threshold."""
    return sketches.popular_files(_read_downloads(spark, data_dir), share)


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each package's high-water mark and counts of late-arriving downloads."""
    return arrivals.late_arrival_audit(_read_downloads(spark, data_dir))


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly percentiles of the download log's ingestion latency."""
    return arrivals.arrival_delay(_read_downloads(spark, data_dir))


def forecast_downloads(
    spark: SparkSession, data_dir: str, start: str = "2025-01-31", days: int = 14
) -> DataFrame:
    """Forecast each project's daily downloads, beginning on ``start``."""
    return forecast.forecast_downloads(_read_downloads(spark, data_dir), start, days)


def _read_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_downloads")
