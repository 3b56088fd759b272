"""Sentiment scorers. Each adds a ``sentiment`` column that ranges from -1 to 1 and is null for null text."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    pmod,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

from uptally.session import cached

Scorer = Callable[[DataFrame, str], DataFrame]

LABEL_VALUES = {"negative": -1.0, "neutral": 0.0, "positive": 1.0}
WORD_BUCKETS = 1 << 20
_NEGATION = r"\b(?:not|no|never|hardly|\w+n't)\s+(?=\w)"
_MODEL_COLUMNS = ("_words", "_features", "_margins", "_probabilities", "_index")


@dataclass(frozen=True)
class WordListScorer:
    """Scores text by whole-word matches against positive and negative word lists, and adds both counts."""

    positive: Sequence[str] = ("good", "great", "fast", "solid", "reliable")
    negative: Sequence[str] = ("bad", "slow", "broken", "buggy", "awful")

    def __call__(self, df: DataFrame, text: str) -> DataFrame:
        counts = {
            "positive_words": _count_occurrences(text, self.positive),
            "negative_words": _count_occurrences(text, self.negative),
        }
        positive, negative = map(col, counts)
        score = (positive - negative) / greatest(positive + negative, lit(1))
        return df.withColumns(counts).withColumn("sentiment", score)


@dataclass(frozen=True)
class LearnedScorer:
    """Bag-of-words Naive Bayes scorer that treats a negated word as a distinct token.

    Tokens are hashed into buckets, which bounds the model size without truncating the vocabulary.
    """

    model: PipelineModel

    @classmethod
    def train(cls, train_df: DataFrame, text: str, label: str) -> "LearnedScorer":
        with cached(
            train_df.select(_words(text).alias("_words"), label)
        ) as tokenized_df:
            label_indexer = StringIndexer(inputCol=label, outputCol="_label").fit(
                tokenized_df
            )
            stages = [
                CountVectorizer(
                    inputCol="_words",
                    outputCol="_features",
                    binary=True,
                    vocabSize=WORD_BUCKETS,
                ),
                NaiveBayes(
                    featuresCol="_features",
                    labelCol="_label",
                    rawPredictionCol="_margins",
                    probabilityCol="_probabilities",
                    predictionCol="_index",
                    modelType="bernoulli",
                ),
                IndexToString(
                    inputCol="_index",
                    outputCol="predicted",
                    labels=label_indexer.labels,
                ),
            ]
            return cls(
                Pipeline(stages=stages).fit(label_indexer.transform(tokenized_df))
            )

    @classmethod
    def load(cls, path: str) -> "LearnedScorer":
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        self.model.save(path)

    def __call__(self, df: DataFrame, text: str) -> DataFrame:
        """Add the most likely label as ``predicted`` and the expected value as ``sentiment``."""
        probabilities = vector_to_array(col("_probabilities"))
        labels = self.model.stages[-1].getLabels()
        expected_value = sum(
            probabilities[i] * LABEL_VALUES.get(label, 0.0)
            for i, label in enumerate(labels)
        )
        scored_df = self.model.transform(df.withColumn("_words", _words(text)))
        return scored_df.withColumn(
            "sentiment", when(isnotnull(text), expected_value)
        ).drop(*_MODEL_COLUMNS)


def train_and_predict(
    comments_df: DataFrame, labels_df: DataFrame, model_path: str
) -> DataFrame:
    """Train on labelled comments, save the scorer, and predict a label for every comment.

    Labelled comments whose id is divisible by five are held out and marked ``test`` in ``split``.
    """
    split = (
        when(isnull("label"), "unlabelled")
        .when(col("comment_id") % 5 == 0, "test")
        .otherwise("train")
    )
    ground_truth_df = labels_df.select("comment_id", col("sentiment").alias("label"))
    dataset_df = comments_df.join(ground_truth_df, "comment_id", "left").withColumn(
        "split", split
    )
    train_df = dataset_df.filter(col("split") == "train")
    if train_df.isEmpty():
        return dataset_df.select(
            "comment_id", "split", lit(None).cast("string").alias("predicted")
        )
    scorer = LearnedScorer.train(train_df, "comment_text", "label")
    scorer.save(model_path)
    return scorer(dataset_df, "comment_text").select("comment_id", "split", "predicted")


def _count_occurrences(text: str, words: Sequence[str]) -> Column:
    word_pattern = "|".join(map(re.escape, words)) or "(?!)"
    return regexp_count(text, lit(f"(?i)(?<![a-z])({word_pattern})(?![a-z])"))


def _words(text: str) -> Column:
    normalized_text = regexp_replace(lower(coalesce(text, lit(""))), _NEGATION, "not_")
    words = regexp_extract_all(normalized_text, lit(r"[\p{L}_]+"), 0)
    # Append a sentinel token to every text so the vocabulary is never empty.
    return transform(
        array_append(words, "<text>"),
        lambda word: pmod(F.hash(word), WORD_BUCKETS).cast("string"),
    )
