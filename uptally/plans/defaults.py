"""Default reporting period and API base URLs for the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from uptally.downloads.watchlist import Packages, watch_list
from uptally.session import create_scratch_dir
from uptally.sources.tables import read_table

FIRST_DAY = "2024-08-05"
AS_OF = "2025-02-13"
# Run times used when replaying incremental jobs.
RUN_TIMES = ("2024-10-01", "2024-12-01", "2025-02-14")

FEATURED_PROJECT = "quorlframe"
NEWS_API = "https://news.example/api/v1"
FORGE_API = "https://api.forge.example"


def resolve_store_dir(spark: SparkSession, store: str | None) -> str:
    """Return the directory for a query's tables: ``store`` if set, else an application scratch directory."""
    return store or create_scratch_dir(spark, "store")


def resolve_packages(
    spark: SparkSession, data_dir: str, packages: Packages | None
) -> DataFrame:
    """Return the given packages as a DataFrame, defaulting to all tracked packages."""
    return watch_list(
        spark,
        (
            read_table(spark, data_dir, "tracked_packages")
            if packages is None
            else packages
        ),
    )
