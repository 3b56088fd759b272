"""Tests for the quality and toxicity models. The insults and junk text are synthetic."""

import random

import numpy as np
import pytest

from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import collect_column, create_df, collect_rows
from uptally.llm import queries
from uptally.llm.additive import AdditiveModel
from uptally.llm.boosting import BoostedTrees, Isotonic
from uptally.llm.quality import fit_quality, quality_score
from uptally.llm.rows import sample_labelled_docs
from uptally.llm.toxicity import fit_toxicity, toxicity_score

LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"


def insulting(
    seed: int, words: tuple[str, ...] = ("grolsh", "zibbet", "zibbeto", "zibbetas")
) -> str:
    rng = random.Random(seed)
    tokens = generate_text(seed, 80).split()
    for _ in range(4):
        tokens.insert(rng.randrange(80), rng.choice(words))
    return " ".join(tokens)


def collect_scores(spark, texts: list, score_col) -> list[float]:
    return [
        score
        for _, score in collect_rows(
            documents(spark, texts).select("doc_id", score_col)
        )
    ]


def test_additive_model_needs_pairwise_term_to_learn_interaction():
    features = np.random.default_rng(0).uniform(-1, 1, (3_000, 5))
    labels = features[:, 1] * features[:, 3] > 0
    main_effects_model, pairwise_model = (
        AdditiveModel.fit(features[:2_000], labels[:2_000], pairs=pairs)
        for pairs in (0, 1)
    )
    accuracy = [
        ((model.predict(features[2_000:]) > 0.5) == labels[2_000:]).mean()
        for model in (main_effects_model, pairwise_model)
    ]
    assert accuracy[0] < 0.6 and accuracy[1] > 0.95 and (1, 3) in pairwise_model.tables


def test_boosted_trees_learn_interval_and_calibration_recovers_probabilities():
    rng = np.random.default_rng(0)
    features = rng.uniform(0, 1, (9_000, 4))
    true_probs = np.where(abs(features[:, 2] - 0.5) < 0.2, 0.8, 0.1)
    labels = rng.uniform(size=9_000) < true_probs
    margins = BoostedTrees.fit(features[:3_000], labels[:3_000]).margin(features)
    calibrated_probs = Isotonic.fit(margins[3_000:6_000], labels[3_000:6_000])(
        margins[6_000:]
    )
    assert abs(calibrated_probs - true_probs[6_000:]).mean() < 0.04


def test_isotonic_regression_pools_violators_and_ties():
    model = Isotonic.fit(np.array([1.0, 2, 3, 3, 4, 5]), np.array([0, 1, 0, 1, 0, 1]))
    assert model(np.arange(7.0)).tolist() == [0, 0, 0.5, 0.5, 0.5, 1, 1]


def test_sample_is_bounded_deterministic_and_skips_invalid_labels(spark):
    docs = documents(spark, [*map(str, range(300)), (0, None), (None, "x")])
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [*((n, 1, None if n % 2 else 1) for n in range(300)), (0, 1, 0), (None, 1, 1)],
    )
    sampled_ids = collect_column(
        sample_labelled_docs(docs, labels_df, "toxic", 40), "doc_id"
    )
    assert len(set(sampled_ids)) == len(sampled_ids) == 40 and not any(
        n % 2 for n in sampled_ids
    )
    assert (
        collect_column(
            sample_labelled_docs(
                docs.repartition(5), labels_df.repartition(3), "toxic", 40
            ),
            "doc_id",
        )
        == sampled_ids
    )


def test_toxicity_model_learns_new_insults_but_not_benign_words_in_near_duplicates(
    spark,
):
    duplicated_text = f"{insulting(0)} parsnip turnip radish"
    toxic_texts = [
        *map(insulting, range(1, 60)),
        *(f"{duplicated_text} {n}" for n in range(100)),
    ]
    docs = documents(
        spark,
        [
            *toxic_texts,
            *(generate_text(n, 80) for n in range(100, 500)),
            *edge_case_rows(),
        ],
    )
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(n, None, int(n < len(toxic_texts))) for n in range(1_010)],
    )
    model = fit_toxicity(docs, labels_df, insults=())
    assert "grolsh" in model.lexicon.words and "parsnip" not in model.lexicon.words
    eval_examples = [
        insulting(900),
        insulting(901, ("GR0LSH!", "Z1bbet,")),
        f"{generate_text(902, 80)} parsnip turnip radish",
        *edge_case_rows()[:-2],
    ]
    assert [
        round(score)
        for score in collect_scores(spark, eval_examples, toxicity_score(model))
    ] == [1, 1] + [0] * 9


def test_quality_model_separates_junk_from_prose_and_scores_edge_cases(spark):
    def generate_examples(seeds: range) -> list[str]:
        return [
            text
            for n in seeds
            for text in (
                generate_text(n, 20 + n),
                f"{generate_text(n, 1)} " * (20 + n),
                generate_text(n, 20 + n).replace(" ", "$$ "),
            )
        ]

    docs = documents(spark, [*generate_examples(range(100)), *edge_case_rows()])
    model = fit_quality(
        docs,
        create_df(
            spark,
            LABELS_SCHEMA,
            [*((n, int(n % 3 == 0), None) for n in range(300)), (1000, None, 0)],
        ),
    )
    assert [
        round(score)
        for score in collect_scores(
            spark, generate_examples(range(200, 203)), quality_score(model)
        )
    ] == [1, 0, 0] * 3
    _, _, null_score, empty_score, *other_scores = collect_scores(
        spark, edge_case_rows(), quality_score(model)
    )
    assert null_score == empty_score and all(
        0 <= score <= 1 for score in (empty_score, *other_scores)
    )


def test_quality_model_handles_empty_labels_and_documents(spark):
    model = fit_quality(documents(spark, []), create_df(spark, LABELS_SCHEMA, []))
    assert collect_scores(spark, ["a", None], quality_score(model)) == [0.5, 0.5]
    assert collect_scores(spark, [], quality_score(model)) == []


@pytest.mark.parametrize(
    ("query", "label", "share"),
    [
        (queries.quality_scores, "quality", 1 / 4),
        (queries.toxicity_scores, "toxic", 1 / 5),
    ],
)
def test_held_out_accuracy_in_both_classes(spark, larger_data_dir, query, label, share):
    labelled_df = query(spark, larger_data_dir).join(
        spark.read.parquet(f"{larger_data_dir}/labels.parquet"), "doc_id"
    )
    held_out, y_true, y_pred = map(
        np.array, zip(*collect_rows(labelled_df, "held_out", label, "predicted"))
    )
    assert held_out.mean() == pytest.approx(share, abs=0.03)
    assert all(
        (y_pred[held_out & (y_true == class_label)] == class_label).mean() > 0.9
        for class_label in (0, 1)
    )
