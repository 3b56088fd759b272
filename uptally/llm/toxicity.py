"""A toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration."""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from uptally.llm.boosting import BoostedTrees, Isotonic
from uptally.llm.lexicon import (
    Lexicon,
    normalize_words,
    is_in,
    learn_lexicons,
    decode_leetspeak,
)
from uptally.llm.rows import collect_features, sample_labelled_docs, text_of
from uptally.llm.tasks import matrix_to_list_array, store, apply_arrow_udf
from uptally.llm.words import LETTERS, TokenizedTexts
from uptally.operators.joins import union_by_name

NUM_FOLDS = 5
PROXIMITY_WINDOW = 5

# Common English insults, always included in the lexicon even when labels are scarce.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dumbass",
    "idiot",
    "idiots",
    "imbecile",
    "jerk",
    "loser",
    "losers",
    "moron",
    "morons",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "worthless",
)
# Second-person pronouns of English, French, German and Spanish.
SECOND_PERSON = (
    "you",
    "your",
    "yours",
    "yourself",
    "you're",
    "tu",
    "toi",
    "ton",
    "vous",
    "votre",
    "du",
    "dich",
    "dir",
    "dein",
    "deine",
    "euch",
    "tú",
    "tus",
    "usted",
    "ustedes",
    "vosotros",
)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    trees: BoostedTrees
    calibration: Isotonic


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    sample_size: int = 16_000,
    insults: tuple[str, ...] = INSULTS,
) -> ToxicityModel:
    """Train on at most ``sample_size`` documents labelled 1 (toxic) or 0 in ``labels``.

    The lexicon combines ``insults`` with terms learned from the labels. Both steps are cross-fitted:
    features use out-of-fold lexicons, and calibration uses out-of-fold tree predictions. Null labels
    are skipped and documents are deduplicated by id. If there are no toxic examples,
    every score is 0.
    """
    sample_df = sample_labelled_docs(docs, labels, label_column, sample_size)
    sample_df = store(
        sample_df.withColumn("fold", pmod(xxhash64("doc_id"), lit(NUM_FOLDS))),
        "toxicity-sample",
    )
    lexicons = [
        Lexicon(insults + learned.words, learned.stems)
        for learned in learn_lexicons(sample_df, NUM_FOLDS)
    ]

    def featurize_fold(fold: int) -> DataFrame:
        vectors = apply_arrow_udf(
            partial(_feature_vectors, lexicon=lexicons[fold]), "array<double>", "text"
        )
        return sample_df.filter(col("fold") == fold).select(
            "doc_id", "label", "fold", vectors.alias("features")
        )

    num_features = _features(pa.array([""]), Lexicon()).shape[1]
    features, table = collect_features(
        union_by_name(map(featurize_fold, range(NUM_FOLDS))), num_features
    )
    is_toxic = table["label"].to_numpy()
    folds = table["fold"].to_numpy()
    margins = np.zeros(len(table))
    for held_out in (folds == fold for fold in range(NUM_FOLDS)):
        margins[held_out] = BoostedTrees.fit(
            features[~held_out], is_toxic[~held_out]
        ).margin(features[held_out])
    return ToxicityModel(
        lexicons[-1],
        BoostedTrees.fit(features, is_toxic),
        Isotonic.fit(margins, is_toxic),
    )


def toxicity_score(model: ToxicityModel, column: str = "text") -> Column:
    """Return the calibrated toxicity probability, based only on the text. Null is scored as an empty string."""
    return apply_arrow_udf(
        partial(_score_batch, model=model), "double", text_of(column)
    )


def _score_batch(texts: pa.Array, model: ToxicityModel) -> pa.Array:
    return pa.array(
        model.calibration(model.trees.margin(_features(texts, model.lexicon)))
    )


def _feature_vectors(texts: pa.Array, lexicon: Lexicon) -> pa.Array:
    return matrix_to_list_array(_features(texts, lexicon))


def _features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    words = TokenizedTexts(texts)
    normalized = normalize_words(words.vocabulary)
    decoded = decode_leetspeak(normalized)
    word_matches = words.spread(lexicon.has_word(decoded))
    stem_matches = words.spread(lexicon.has_stem(decoded))
    is_second_person = is_in(decoded, SECOND_PERSON)
    letter_counts = words.bytes_among(LETTERS)
    is_obfuscated = (
        np.asarray(pc.not_equal(normalized, decoded))
        | np.asarray(pc.match_substring(normalized, "*"))
    ) & (letter_counts > 0)

    columns = []
    for matches in (word_matches, stem_matches, word_matches | stem_matches):
        count = words.total(matches)
        # Cube-root and log transforms spread the small values, where the classes separate, over more bins.
        columns += [
            np.log1p(count),
            np.cbrt(words.per_word(count)),
            np.log1p(words.count_distinct(words.ids, matches)),
        ]
    is_targeted = (word_matches | stem_matches) & _is_near_marked_word(
        words, words.spread(is_second_person)
    )
    columns += [
        words.mean(is_second_person),
        np.cbrt(words.per_word(words.total(is_targeted))),
        words.mean(
            words.bytes_among(string.ascii_uppercase.encode())
            / np.maximum(letter_counts, 1)
        ),
        words.mean(words.bytes_among(string.punctuation.encode()) > 0),
        words.mean(words.ends_among(b"!?")),
        words.mean(is_obfuscated),
        np.log1p(words.sizes),
    ]
    return np.column_stack(columns)


def _is_near_marked_word(words: TokenizedTexts, is_marked: np.ndarray) -> np.ndarray:
    """Return whether each word is within ``PROXIMITY_WINDOW`` words of a marked word in the same text."""
    is_near = np.zeros(len(is_marked), bool)
    marked_indices = np.flatnonzero(is_marked)[:, None]
    window_indices = np.clip(
        marked_indices + np.arange(-PROXIMITY_WINDOW, PROXIMITY_WINDOW + 1),
        0,
        len(is_marked) - 1,
    )
    is_near[
        window_indices[words.text[window_indices] == words.text[marked_indices]]
    ] = True
    return is_near
