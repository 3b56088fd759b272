"""Validate sketches against brute-force results and models against held-out ground truth."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy
import pytest
from pyspark.sql.functions import col, when

from tests.samples import download
from tests.support import at, collect_column, create_df, collect_rows
from uptally.community import sentiment
from uptally.downloads import arrivals, audience, forecast, rollups, sketches
from uptally.plans import analyses, signals
from uptally.sources.tables import read_table

EDGE_CASE_DOWNLOADS = [
    download(None),
    download("2024-09-01", project=None),
    {"arrived_at": at("2024-09-01")},
]


def test_distinct_environments_against_brute_force(spark):
    rng = random.Random(1)
    rows = []
    environments_by_group = defaultdict(list)
    for _ in range(30_000):
        project = rng.choice(["big"] * 99 + ["small"])
        month = rng.choice([9, 10])
        python, cpu = rng.choices([None, "", "x"], k=2)
        country = str(rng.randrange(3_000)) if project == "big" else None
        overrides = {"python": python, "details": {"cpu": cpu}, "country_code": country}
        rows.append(download(f"2024-{month:02}-30 23:00", project, **overrides))
        for period in (date(2024, month, 1), None):
            environments_by_group[project, period].append((python, cpu, country))

    result = collect_rows(
        sketches.distinct_environments(
            create_df(spark, "file_downloads", rows + EDGE_CASE_DOWNLOADS)
        )
    )
    assert len(result) == len(environments_by_group)
    for project, month, downloads, environments in result:
        assert downloads == len(environments_by_group[project, month])
        assert environments == pytest.approx(
            len(set(environments_by_group[project, month])), rel=0.04
        )


def test_popular_files_against_brute_force(spark):
    rng = random.Random(2)
    urls = [f"rare/{n}" for n in range(20_000)] + [
        f"hot/{n}" for n in range(1, 40) for _ in range(20 * n)
    ]
    rng.shuffle(urls)
    counts, total = Counter(urls), len(urls)
    downloads_df = create_df(
        spark, "url STRING", [(url,) for url in urls + [None] * 5_000]
    ).repartition(5)

    result = {
        url: rest
        for url, *rest in collect_rows(sketches.popular_files(downloads_df, share=0.01))
    }
    assert {url for url, n in counts.items() if n >= 0.01 * total} <= set(result)
    for url, (estimate, reported_total) in result.items():
        assert counts[url] >= 0.005 * total and reported_total == total
        assert abs(estimate - counts[url]) <= 0.0025 * total


@pytest.mark.parametrize("rows", [[], [(None,)]])
def test_popular_files_is_empty_without_urls(spark, rows):
    assert (
        collect_rows(sketches.popular_files(create_df(spark, "url STRING", rows))) == []
    )


def test_delay_percentiles_against_brute_force(spark):
    rng = random.Random(3)
    start = at("2024-09-08 23:00")
    delays = [timedelta(seconds=rng.expovariate(1e-4) - 9_000) for _ in range(20_000)]
    rows = [{"timestamp": start, "arrived_at": start + delay} for delay in delays] + [
        download(None)
    ]
    ((week, downloads, *estimates),) = collect_rows(
        arrivals.arrival_delay(create_df(spark, "file_downloads", rows))
    )
    assert (week, downloads) == (date(2024, 9, 2), len(delays))
    seconds = sorted(math.floor(delay.total_seconds()) for delay in delays)
    for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
        rank = int(quantile * len(seconds))
        assert estimate in seconds[rank - 6 : rank + 5]


def test_segments_recover_synthetic_clusters(spark):
    profiles = [("Linux", True), ("Linux", None), ("Darwin", False), (None, None)]
    rows = [
        download(
            None,
            f"{cluster_id}-{n}",
            details={"system": {"name": "Windows" if i < n else system}, "ci": ci},
        )
        for cluster_id, (system, ci) in enumerate(profiles)
        for n in range(3)
        for i in range(20)
    ]
    segments_df = audience.audience_segments(
        create_df(spark, "file_downloads", rows + EDGE_CASE_DOWNLOADS)
    )
    pairs = {
        (project[0], segment)
        for project, segment in collect_rows(segments_df, "project", "segment")
    }
    assert len(pairs) == 4 and {segment for _, segment in pairs} == {0, 1, 2, 3}


@pytest.mark.parametrize(("count", "expected"), [(19, []), (20, [0])])
def test_segments_handle_fewer_projects_than_clusters(spark, count, expected):
    downloads_df = create_df(spark, "file_downloads", [download(None)] * count)
    assert (
        collect_column(audience.audience_segments(downloads_df), "segment") == expected
    )


def test_segments_explain_most_variance(spark, data_dir):
    segments_pdf = analyses.cluster_project_audiences(spark, data_dir).toPandas()
    shares = segments_pdf.filter(like="_share")
    within_cluster_sse = (
        ((shares - shares.groupby(segments_pdf.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert within_cluster_sse <= 0.35 * ((shares - shares.mean()) ** 2).to_numpy().sum()


def test_forecast_captures_weekly_seasonality_and_ignores_spikes_and_future_data(spark):
    start = date(2025, 1, 6)
    counts_by_weekday = dict(enumerate([100, 100, 100, 100, 100, 30, 30]))
    history = {
        start - timedelta(days=days_ago): counts_by_weekday[-days_ago % 7]
        for days_ago in range(1, 57)
    }
    history |= {date(2025, 1, 2): 2_000, start: 5_000}
    rows = [
        row for day, count in history.items() for row in [download(str(day))] * count
    ]
    rows += [
        *EDGE_CASE_DOWNLOADS,
        download("2020-01-01", "dormant"),
        download("2025-01-06", "too new"),
    ]

    result = collect_rows(
        forecast.forecast_downloads(create_df(spark, "file_downloads", rows), start)
    )
    assert [row[:2] for row in result] == [
        (p, start + timedelta(n)) for p in ("alpha", "dormant") for n in range(14)
    ]
    for _, day, baseline, predicted in result[:14]:
        assert baseline == (4 * 560 + 1_900) / 28
        assert predicted == pytest.approx(counts_by_weekday[day.weekday()], rel=0.1)
    assert {row[2:] for row in result[14:]} == {(0, 0)}


def test_forecast_outperforms_mean_baseline_on_held_out_days(spark, larger_data_dir):
    actuals_df = rollups.project_days(
        read_table(spark, larger_data_dir, "file_downloads")
    )
    actuals_df = actuals_df.withColumnRenamed("download_date", "forecast_date")
    predictions_df = analyses.forecast_downloads(spark, larger_data_dir)
    eval_pdf = (
        predictions_df.join(actuals_df, ["project", "forecast_date"], "left")
        .fillna(0)
        .toPandas()
    )

    def compute_error_ratio(pdf):
        errors = [
            numpy.square(pdf[column] - pdf.downloads).sum()
            for column in ("forecast", "baseline")
        ]
        return errors[0] / errors[1]

    assert compute_error_ratio(eval_pdf) <= 1
    assert compute_error_ratio(eval_pdf[eval_pdf.baseline * 28 >= 1_000]) <= 0.8


@pytest.fixture
def labelled(spark):
    """Return DataFrames of synthetic comments and their labels. The last three comments are unlabelled."""
    examples = [
        ("It is GOOD", "positive"),
        ("it is not good", "negative"),
        ("It is a parser", "neutral"),
    ] * 20
    texts = [text for text, _ in examples] + ["it is good", None, ""]
    labels = [(n, label) for n, (_, label) in enumerate(examples)] + [(999, "unused")]
    return create_df(
        spark, "comment_id LONG, comment_text STRING", list(enumerate(texts))
    ), create_df(spark, "comment_labels", labels)


def test_learned_scorer_ignores_test_labels_and_can_be_loaded(labelled, tmp_path):
    comments_df, labels_df = labelled
    is_held_out = col("comment_id") % 5 == 0
    corrupted_labels_df = labels_df.withColumn(
        "sentiment", when(is_held_out, "spoiled").otherwise(col("sentiment"))
    )
    result = collect_rows(
        sentiment.train_and_predict(
            comments_df, corrupted_labels_df, f"{tmp_path}/model"
        )
    )
    assert [row[2] for row in result[:61]] == [
        "positive",
        "negative",
        "neutral",
    ] * 20 + ["positive"]
    assert Counter(row[1] for row in result) == {
        "train": 48,
        "test": 12,
        "unlabelled": 3,
    }
    assert result[61][2] == result[62][2]

    scored_df = sentiment.LearnedScorer.load(f"{tmp_path}/model")(
        comments_df, "comment_text"
    )
    scores = dict(collect_rows(scored_df, "comment_id", "sentiment"))
    assert -1 <= scores[1] < 0 < scores[0] <= 1 and scores[61] is None


@pytest.mark.parametrize(
    ("known", "expected"), [([], None), ([(61, "neutral")], "neutral")]
)
def test_training_handles_zero_or_one_labelled_example(
    spark, labelled, tmp_path, known, expected
):
    predictions_df = sentiment.train_and_predict(
        labelled[0], create_df(spark, "comment_labels", known), f"{tmp_path}/model"
    )
    assert set(collect_column(predictions_df, "predicted")) == {expected}


def test_sentiment_accuracy_on_held_out_comments(spark, data_dir):
    predictions_df = signals.learn_comment_sentiment(spark, data_dir).where(
        "split = 'test'"
    )
    eval_pdf = predictions_df.join(
        read_table(spark, data_dir, "comment_labels"), "comment_id"
    ).toPandas()
    majority_baseline = eval_pdf.sentiment.value_counts(normalize=True).max()
    assert (
        len(eval_pdf) >= 100
        and (eval_pdf.predicted == eval_pdf.sentiment).mean()
        >= majority_baseline + 0.25
    )
