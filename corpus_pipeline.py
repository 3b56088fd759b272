"""Turn raw documents into training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but the
last preserve their input columns, including extra ones. Null and empty texts count as clean and as near
duplicates of each other, so one of them reaches packing as a single separator token. Duplicate rows
are deduplicated in the second stage. Every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, struct, when

from uptally.llm import queries
from uptally.llm.decontamination import drop_contaminated
from uptally.llm.packing import assemble_sequences, pack_documents
from uptally.llm.repeats import remove_repeated_passages
from uptally.llm.simhash import keep_one_per_group
from uptally.llm.tasks import store
from uptally.llm.toxicity import toxicity_score
from uptally.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``."""
    return docs.filter(
        toxicity_score(queries.toxicity_model(spark, sf_dir)) < queries.TOXIC_FROM
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each SimHash near-duplicate group."""
    return keep_one_per_group(docs, queries.SHINGLE_WORDS, queries.NEAR_BITS)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, update ``n_chars``, and drop documents whose words are all removed."""
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", struct("*").alias("row")), queries.REPEAT_WORDS
    )
    updated_row = col("row").withField("text", col("text"))
    is_unchanged = col("n_removed") == 0
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    # A filter would be evaluated separately from the removal, so emptied documents become empty arrays instead.
    retained_rows = when(is_unchanged, array("row")).when(
        col("n_removed") < col("n_words"), array(updated_row)
    )
    return deduped_df.select(inline(retained_rows))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences, padded unless their length is a power of two."""
    pieces_df = pack_documents(docs, queries.SEQUENCE_TOKENS)
    return assemble_sequences(
        pieces_df, queries.SEQUENCE_TOKENS, pad_powers_of_two=False
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
