"""Language identification of web pages by Bayesian fusion of text, markup and URL.

For each language, the posterior is the product of three terms:

- the likelihood of the text under a naive Bayes model of hashed byte trigrams;
- a prior from the other pages of the same host, smoothed hierarchically towards its domain,
  the domain suffix (such as ``de`` or ``co.uk``), and finally the whole crawl;
- the likelihood of the declared language, estimated from how often pages in each language declare it.

The last two are estimated from the text model's predictions on all pages, so pages need no labels.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    transform,
    when,
    zip_with,
)

from uptally.llm.rows import text_of
from uptally.llm.tasks import (
    map_batches,
    matrix_to_list_array,
    to_raw_bytes,
    store,
    apply_arrow_udf,
)
from uptally.operators.joins import null_safe_join

BUCKET_BITS = 16
BLOCK_BYTES = 1 << 20
UNDETERMINED = "und"
LEVELS = ("suffix", "domain", "host")
# Prior probability that a declared language is correct.
DECLARED_TRUST = 0.9
# The suffix includes these second-level labels under a country-code TLD.
SUFFIX = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]*[^.0-9][^.]*)"

_FOLD = np.full(256, ord(" "), np.uint8)
_FOLD[128:] = np.arange(128, 256)
_FOLD[list(string.ascii_letters.encode())] = list(string.ascii_letters.lower().encode())


@dataclass(frozen=True)
class TextModel:
    """The log-probability of each trigram bucket (columns) in each language (rows)."""

    languages: Sequence[str]
    log_chances: np.ndarray


def fit_text_model(
    docs: DataFrame, label_col: str = "lang", smoothing: float = 0.01
) -> TextModel:
    """Fit a trigram model on all documents whose ``label_col`` is not null.

    ``smoothing`` is the fraction of each language's probability mass spread uniformly over all trigrams.
    The model takes 256 KB per language, regardless of corpus size.
    """
    texts = docs.filter(isnotnull(label_col)).select(
        col(label_col).alias("language"), text_of().alias("text")
    )
    counts = map_batches(
        texts, _count_trigrams, "language string, bucket int, count bigint"
    )
    counts = (
        counts.groupBy("language", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(counts["language"].unique().to_pylist())
    table = np.zeros((len(languages), 1 << BUCKET_BITS))
    rows = pc.index_in(counts["language"], pa.array(languages, pa.string())).to_numpy()
    table[rows, counts["bucket"].to_numpy()] = counts["count"].to_numpy()
    probs = (1 - smoothing) * table / table.sum(
        axis=1, keepdims=True
    ) + smoothing / table.shape[1]
    return TextModel(languages, np.log(probs).astype(np.float32))


def identify_languages(
    pages: DataFrame, model: TextModel, text: str = "text", prior_weight: float = 5.0
) -> DataFrame:
    """Identify the language of each page from its ``page_id``, ``url``, ``html`` and the column named by ``text``.

    Returns ``page_id``, ``url``, ``language``, ``confidence`` and the contributing signals:
    ``text_language``, ``declared_language``, ``host`` and ``suffix``. At each level, the parent level's
    prior counts as ``prior_weight`` pages, and the page's own vote is excluded (leave-one-out).

    Null or empty evidence is ignored, so a page without text is classified from its markup and
    related pages. A page with no evidence at all is ``und`` with confidence 0, as is every page if the
    model has no languages. Ties go to the first language in alphabetical order. Duplicate rows count
    as separate pages. Other columns are not returned.
    """
    vote = apply_arrow_udf(
        partial(_compute_likelihoods, model=model), "array<double>", col(text)
    ).alias("vote")
    evidence = pages.select(
        "page_id",
        "url",
        _extract_declared_language().alias("declared"),
        _extract_host().alias("host"),
        vote,
    )
    host_parts = {
        "suffix": _extract_lowercase("host", rf"\.({SUFFIX})$"),
        "domain": _extract_lowercase("host", rf"([^.]+\.{SUFFIX})$"),
    }
    evidence = store(evidence.withColumns(host_parts), "language-evidence")

    languages = lit(list(model.languages)).cast("array<string>")
    rows, global_prior = _with_votes(evidence, len(model.languages))
    rows = _with_posterior(rows, languages, global_prior, prior_weight)

    def argmax_language(column: str) -> Column:
        return get(
            languages, (array_position(column, array_max(column)) - 1).cast("int")
        )

    can_classify = (_has_text() | isnotnull("declared") | isnotnull("host")) & (
        size(languages) > 0
    )
    return rows.select(
        "page_id",
        "url",
        when(can_classify, argmax_language("posterior"))
        .otherwise(UNDETERMINED)
        .alias("language"),
        when(can_classify, array_max("posterior")).otherwise(0.0).alias("confidence"),
        when(_has_text(), argmax_language("vote")).alias("text_language"),
        col("declared").alias("declared_language"),
        "host",
        "suffix",
    )


def _with_votes(evidence: DataFrame, num_languages: int) -> tuple[DataFrame, Column]:
    """Add vote totals by host, domain, suffix and declared language. Return the rows and the global prior."""
    sums = array(*[F.sum(col("vote")[n]) for n in range(num_languages)]).cast(
        "array<double>"
    )
    by_host = store(evidence.groupBy(*LEVELS).agg(sums.alias("vote")), "host-votes")
    hosts = by_host.withColumnRenamed("vote", "host_votes")
    for level in LEVELS[:-1]:
        hosts = null_safe_join(
            hosts, by_host.groupBy(level).agg(sums.alias(f"{level}_votes")), [level]
        )
    # Language codes have at most three letters, so this aggregate is small enough to broadcast.
    declared = broadcast(evidence.groupBy("declared").agg(sums.alias("declared_votes")))
    rows = null_safe_join(
        null_safe_join(evidence, hosts.drop(*LEVELS[:-1]), ["host"]),
        declared,
        ["declared"],
    )

    totals, _ = by_host.agg(sums, F.count("*")).first()
    smoothed_totals = np.array([total or 0 for total in totals]) + 1
    return rows, lit((smoothed_totals / smoothed_totals.sum()).tolist()).cast(
        "array<double>"
    )


def _with_posterior(
    rows: DataFrame, languages: Column, global_prior: Column, prior_weight: float
) -> DataFrame:
    def smooth(level: str, parent_prior: Column) -> Column:
        other_votes = zip_with(
            f"{level}_votes",
            "vote",
            lambda total, vote: greatest(total - vote, lit(0.0)),
        )
        counts = zip_with(
            other_votes, parent_prior, lambda votes, prior: votes + prior_weight * prior
        )
        return when(isnull(level), parent_prior).otherwise(counts)

    def declared_prior(name: Column, prior: Column) -> Column:
        return (1 - DECLARED_TRUST) * prior + DECLARED_TRUST * (
            name == col("declared")
        ).cast("double")

    rows = rows.withColumn("prior", global_prior)
    for level in LEVELS:
        rows = _normalize_weights(rows, "prior", smooth(level, col("prior")))
    is_known = array_contains(languages, col("declared"))
    given_declared = smooth(
        "declared",
        when(is_known, zip_with(languages, global_prior, declared_prior)).otherwise(
            global_prior
        ),
    )
    # By Bayes' rule, P(declared | language) is proportional to this ratio.
    declared_likelihood = zip_with(
        given_declared, global_prior, lambda conditional, prior: conditional / prior
    )
    context = zip_with(
        "prior", declared_likelihood, lambda prior, likelihood: prior * likelihood
    )
    posterior = zip_with(
        context,
        "vote",
        lambda weight, vote: when(_has_text(), weight * vote).otherwise(weight),
    )
    return _normalize_weights(rows, "posterior", posterior)


def _has_text() -> Column:
    return coalesce(array_max("vote") > 0, lit(False))


def _normalize_weights(rows: DataFrame, name: str, weights: Column) -> DataFrame:
    rows = rows.withColumn(name, weights).withColumn(
        "total", aggregate(name, lit(0.0), lambda acc, x: acc + x)
    )
    return rows.withColumn(name, transform(name, lambda weight: weight / col("total")))


def _extract_lowercase(column: Column | str, pattern: str) -> Column:
    return nullif(lower(regexp_extract(column, pattern, 1)), lit(""))


def _extract_host() -> Column:
    return _extract_lowercase(
        "url", r"^\s*(?:[a-zA-Z][\w+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
    )


def _extract_declared_language() -> Column:
    """Extract the primary language subtag from the root element, falling back to a Content-Language meta element."""
    subtag = r"""\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
    root = _extract_lowercase("html", rf"(?i)<html\b[^>]*?[\s:]lang{subtag}")
    return coalesce(
        root,
        _extract_lowercase(
            "html", rf"(?i)<meta\b(?=[^>]*content-language)[^>]*?\scontent{subtag}"
        ),
    )


def _iter_trigram_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each block, yield the hash buckets of trigrams centred on a letter byte and each text's offset into them."""
    data, offsets = to_raw_bytes(
        pc.binary_join_element_wise("", texts.fill_null("").cast(pa.string()), "", " ")
    )
    for start in range(0, len(data) - 2, BLOCK_BYTES):
        normalized = _FOLD.take(data[start : start + BLOCK_BYTES + 2]).astype(np.uint32)
        trigrams = normalized[:-2] << 16 | normalized[1:-1] << 8 | normalized[2:]
        letters = np.flatnonzero(normalized[1:-1] != 32)
        yield trigrams[letters] * np.uint32(0x9E3779B1) >> (
            32 - BUCKET_BITS
        ), np.searchsorted(letters, offsets - start)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            for buckets, _ in _iter_trigram_buckets(
                batch["text"].filter(pc.equal(batch["language"], language))
            ):
                counts[language] = counts.get(language, 0) + np.bincount(
                    buckets, minlength=1 << BUCKET_BITS
                )
    for language, count in counts.items():
        seen = np.flatnonzero(count).astype(np.int32)
        yield pa.record_batch(
            {
                "language": pa.repeat(language, len(seen)),
                "bucket": seen,
                "count": count[seen],
            }
        )


def _compute_likelihoods(texts: pa.Array, model: TextModel) -> pa.Array:
    """Return each text's per-language likelihoods, normalized to sum to 1, or all 0 for a text without letters."""
    log_probs = np.zeros((len(texts), len(model.languages)))
    trigram_counts = np.zeros(len(texts), np.int64)
    for buckets, offsets in _iter_trigram_buckets(texts):
        trigram_counts += np.diff(offsets)
        rows = np.flatnonzero(np.diff(offsets))
        for language, bucket_log_probs in enumerate(model.log_chances):
            log_probs[rows, language] += np.add.reduceat(
                bucket_log_probs[buckets], offsets[rows], dtype=np.float64
            )
    likelihoods = np.zeros_like(log_probs)
    has_trigrams = trigram_counts > 0
    if model.languages and has_trigrams.any():
        # Trigrams overlap and words recur, so the effective sample size is far below the trigram count.
        tempered = log_probs[has_trigrams] / np.sqrt(trigram_counts[has_trigrams, None])
        weights = np.exp(tempered - tempered.max(axis=1, keepdims=True))
        likelihoods[has_trigrams] = weights / weights.sum(axis=1, keepdims=True)
    return matrix_to_list_array(likelihoods)
