"""Test data builders for documents and pages. All text, including insults, is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "document copy group fingerprint words seed at length start ids rank unique proven found row label fold "
    "digest payload shard size host vote score contaminated n_words a.b"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi nu pe ra si to vu we"
) -> str:
    rng = random.Random(str(seed))
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build documents from ``(doc_id, text)`` tuples or plain texts, adding columns with conflicting names."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return _with_conflicting_columns(
        create_df(spark, "doc_id BIGINT, text STRING", rows)
    )


def pages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return _with_conflicting_columns(
        create_df(spark, "page_id BIGINT, url STRING, html STRING", rows)
    )


def edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return null, empty, blank, very long and non-Latin texts, a duplicate row, a duplicate ID and null IDs."""
    texts = [
        None,
        "",
        " \t\n",
        generate_text(-1, 30_000),
        "🌱 é 漢字\u00a0\u2003 x\0y",
        generate_text(-2, 60),
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(-3, 60)),
        (None, generate_text(-4, 60)),
        (None, generate_text(-5, 60)),
    ]


def _with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
