"""Queries that run the operators with production settings on ``documents``, ``pages``, ``labels`` and ``benchmark``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from uptally.llm.archives import read_archives, write_archives
from uptally.llm.decontamination import flag_contaminated
from uptally.llm.extraction import fit_weights, label_by_landmarks, main_text
from uptally.llm.language import fit_text_model, identify_languages
from uptally.llm.packing import pack_documents
from uptally.llm.quality import fit_quality, quality_score
from uptally.llm.repeats import remove_repeated_passages
from uptally.llm.simhash import near_duplicates
from uptally.llm.toxicity import ToxicityModel, fit_toxicity, toxicity_score
from uptally.session import create_scratch_dir
from uptally.sources.tables import read_table

SEQUENCE_TOKENS = 1024
REPEAT_WORDS = 35
SHINGLE_WORDS, NEAR_BITS = 3, 3
GOOD_FROM, TOXIC_FROM = 0.7, 0.5


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), SEQUENCE_TOKENS)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language. The text model is trained on the documents and their language labels."""
    model = fit_text_model(read_table(spark, data_dir, "documents"))
    return identify_languages(
        _add_main_text(read_table(spark, data_dir, "pages")), model
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text. The weights are fitted on pages with explicit article markup."""
    pages = _add_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A quarter of the documents are held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, of=4)
    model = fit_quality(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return _predict_held_out(docs, held_out, quality_score(model), GOOD_FROM)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated passages and compute a digest of the remaining words."""
    deduped = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), REPEAT_WORDS
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups = near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, NEAR_BITS
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A fifth of the documents are held out from training."""
    score = toxicity_score(toxicity_model(spark, data_dir))
    return _predict_held_out(
        read_table(spark, data_dir, "documents"),
        _is_in_fold(0, of=5),
        score,
        TOXIC_FROM,
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to ``folder`` or a scratch directory, and read back the record metadata."""
    folder = folder or create_scratch_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder, revisit_from_bytes=0)
    return read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that overlap a benchmark item and report where they overlap."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contaminated(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the model used by :func:`toxicity_scores`."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_in_fold(0, of=5))
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def _add_main_text(pages: DataFrame) -> DataFrame:
    return pages.withColumn("text", main_text(fit_weights(label_by_landmarks(pages))))


def _is_in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _predict_held_out(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
