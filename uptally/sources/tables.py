"""Schemas and batch and streaming readers for the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from uptally.folders import escape_glob
from uptally.session import configure

# Schema of a record in the package index's download log.
DOWNLOAD_DDL = """
    timestamp TIMESTAMP, country_code STRING, url STRING, project STRING,
    file STRUCT<filename STRING, project STRING, version STRING, type STRING>,
    details STRUCT<
        installer STRUCT<name STRING, version STRING>,
        python STRING,
        implementation STRUCT<name STRING, version STRING>,
        distro STRUCT<
            name STRING, version STRING, id STRING, libc STRUCT<lib STRING, version STRING>>,
        system STRUCT<name STRING, release STRING>,
        cpu STRING, openssl_version STRING, setuptools_version STRING, rustc_version STRING,
        ci BOOLEAN>,
    tls_protocol STRING, tls_cipher STRING"""

SCHEMAS = {
    "tracked_packages": """
        package STRING, repository_owner STRING, repository_name STRING, keyword STRING""",
    "file_downloads": f"{DOWNLOAD_DDL}, arrived_at TIMESTAMP",
    "download_lines": "line_id BIGINT, arrived_at TIMESTAMP, line STRING",
    "graphql_pages": """
        page_id BIGINT, crawl_id BIGINT, repository_owner STRING, repository_name STRING,
        node_type STRING, page_after STRING, fetched_at TIMESTAMP, status INT, body STRING""",
    "reaction_pages": """
        lookup_id BIGINT, page_id BIGINT, fetched_at TIMESTAMP, status INT, body STRING""",
    "repo_events": """
        id STRING, type STRING, created_at TIMESTAMP, repository_owner STRING,
        repository_name STRING, actor_login STRING, payload STRING, polled_at TIMESTAMP""",
    "story_hits": """
        story_id BIGINT, tool_name STRING, hit_rank INT, title STRING, url STRING, author STRING,
        points BIGINT, num_comments BIGINT, created_at TIMESTAMP, fetched_at TIMESTAMP""",
    "comment_hits": """
        comment_id BIGINT, story_id BIGINT, parent_id BIGINT, page_no INT, author STRING,
        comment_text STRING, story_title STRING, story_url STRING, created_at TIMESTAMP,
        fetched_at TIMESTAMP""",
    "comment_labels": "comment_id BIGINT, sentiment STRING",
    "interest_pulls": """
        comparison_id BIGINT, pulled_at TIMESTAMP, date DATE, keywords ARRAY<STRING>,
        score_1 BIGINT, score_2 BIGINT, score_3 BIGINT, score_4 BIGINT, score_5 BIGINT,
        is_partial BOOLEAN""",
    "rest_pages": """
        response_id BIGINT, resource STRING, paginator STRING, endpoint STRING, page_token STRING,
        fetched_at TIMESTAMP, status INT, link_header STRING, body STRING""",
    "rest_polls": """
        response_id BIGINT, resource STRING, endpoint STRING, since STRING, page_token STRING,
        fetched_at TIMESTAMP, status INT, body STRING""",
}


def get_download_schema() -> StructType:
    """Return the schema of a download record, excluding ``arrived_at``."""
    return StructType.fromDDL(DOWNLOAD_DDL)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or folder ``<data_dir>/<name>.parquet``, with its declared schema if any."""
    reader = configure(spark).read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the files of ``<data_dir>/<name>.parquet`` as they appear, oldest first."""
    # Use a glob pattern so that the path can be either a single file or a folder.
    pattern = escape_glob(f"{data_dir}/{name}") + ".{parquet}"
    schema = (
        SCHEMAS.get(name)
        or spark.read.parquet(pattern, recursiveFileLookup=True).schema
    )
    reader = (
        configure(spark)
        .readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
    )
    return reader.parquet(pattern, recursiveFileLookup=True)
