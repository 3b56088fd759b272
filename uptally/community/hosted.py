"""Sentiment scoring with a hosted language model."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, sha2, when

from uptally.errors import raise_if_not_empty
from uptally.operators.joins import exclude_existing_keys
from uptally.sinks.table import Table
from uptally.sources.http import HttpClient


@dataclass(frozen=True)
class HostedScorer:
    """A scorer that calls a hosted service once per distinct text and caches the scores.

    ``request_body`` builds the JSON payload that is POSTed to the client's base URL, and
    ``read_score`` extracts the score from the response body, so any provider can be used. Use one
    ``answers`` cache table per model and prompt. If some texts get no score, the successful scores
    are cached and the call raises an error; a retry requests only the unscored texts.
    """

    client: HttpClient
    request_body: Callable[[Column], Column]
    read_score: Callable[[Column], Column]
    answers: Table

    def __call__(self, df: DataFrame, text: str) -> DataFrame:
        hashed_df = df.withColumn("text_hash", sha2(text, 256))
        texts_to_score = hashed_df.select("text_hash", text).dropna().distinct()
        if self.answers.exists:
            texts_to_score = exclude_existing_keys(
                texts_to_score, self.answers.read(), ["text_hash"]
            )

        request_columns = {
            "url": lit(self.client.base_url),
            "payload": self.request_body(col(text)),
        }
        responses = self.client(
            texts_to_score.withColumns(request_columns).select(
                "text_hash", *request_columns
            )
        )
        score = when(
            col("status") == 200, self.read_score(col("body")).try_cast("double")
        )
        scores = responses.select("text_hash", score.alias("sentiment"))
        self.answers.append(scores.filter(col("sentiment").between(-1, 1)))

        scored_df = hashed_df.join(self.answers.read(), "text_hash", "left")
        unscored_df = scored_df.filter(isnotnull("text_hash") & isnull("sentiment"))
        raise_if_not_empty(
            unscored_df.select("text_hash"), "texts that the service did not score"
        )
        return scored_df.drop("text_hash")
