"""Document quality classifier using an additive model over document-level text statistics."""

import string
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from uptally.llm.additive import AdditiveModel
from uptally.llm.rows import collect_features, sample_labelled_docs, text_of
from uptally.llm.tasks import matrix_to_list_array, apply_arrow_udf
from uptally.llm.words import LETTERS, TokenizedTexts


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    sample_rows: int = 40_000,
) -> AdditiveModel:
    """Fit the model on up to ``sample_rows`` documents labelled 1 (good) or 0 in ``labels``.

    Null labels are skipped and duplicate ids count once. With no labels, every score is 0.5.
    The model's tables are keyed by index into :func:`feature_names`.
    """
    sample = sample_labelled_docs(docs, labels, label, sample_rows)
    vectors = apply_arrow_udf(
        lambda texts: matrix_to_list_array(_build_feature_matrix(texts)),
        "array<double>",
        "text",
    )
    features, rows = collect_features(
        sample.select("doc_id", "label", vectors.alias("features")),
        len(feature_names()),
    )
    return AdditiveModel.fit(features, rows["label"].to_numpy())


def quality_score(model: AdditiveModel, column: str = "text") -> Column:
    """Predict the probability of good quality from the text alone. Null is scored as an empty string."""
    return apply_arrow_udf(partial(_score, model=model), "double", text_of(column))


def feature_names() -> list[str]:
    return list(_features(pa.array([""])))


def _score(texts: pa.Array, model: AdditiveModel) -> pa.Array:
    return pa.array(model.predict(_build_feature_matrix(texts)))


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(_features(texts).values()))


def _features(texts: pa.Array) -> dict[str, np.ndarray]:
    words = TokenizedTexts(texts)
    ids = words.ids
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    positions = np.arange(len(ids)) - (np.cumsum(words.sizes) - words.sizes)[words.text]
    text_indices, _, counts = words.distinct(ids)
    max_word_freq = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_freq, text_indices, counts)
    # Dictionary-encode the bigrams first so the trigram ids are collision-free.
    bigrams = (
        pa.array(ids << 32 | np.roll(ids, 1))
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    trigrams = (
        pa.array(bigrams << 32 | np.roll(ids, 2))
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    repeated_trigrams = np.maximum(words.sizes - 2, 0) - words.count_distinct(
        trigrams, positions >= 2
    )
    return {
        "log_words": np.log1p(words.sizes),
        "log_words_per_line": np.log1p(
            words.sizes / (pc.count_substring(texts, "\n").to_numpy() + 1)
        ),
        "word_length": words.mean(np.minimum(lengths, 50)),
        "short_words": words.mean(lengths <= 3),
        "long_words": words.mean(lengths >= 16),
        "capital_words": words.mean(pc.utf8_is_upper(words.vocabulary)),
        "title_words": words.mean(pc.utf8_is_title(words.vocabulary)),
        "letterless_words": words.mean(words.bytes_among(LETTERS) == 0),
        "words_with_digits": words.mean(words.bytes_among(string.digits.encode()) > 0),
        "words_with_symbols": words.mean(
            words.bytes_among(rb"#$%&*+<=>@[\]^_`{|}~") > 0
        ),
        "full_stops": words.mean(words.ends_among(b".")),
        "commas": words.mean(words.ends_among(b",;:")),
        "exclamations": words.mean(words.ends_among(b"!?")),
        "vocabulary_growth": np.log1p(np.bincount(text_indices, minlength=len(texts)))
        / np.log(words.sizes + 2),
        "commonest_word": words.per_word(np.maximum(max_word_freq - 1, 0)),
        "stutter": words.per_word(
            words.total((ids == np.roll(ids, 1)) & (positions >= 1))
        ),
        "repeated_triples": words.per_word(repeated_trigrams),
    }
