"""Model tests covering holdout accuracy, synthetic ground truth, and empty or minimal input."""

import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from speechlog import schemas
from speechlog.functions.settings import EMOTIONS, LANGUAGES
from speechlog.models import demand, presets, robust_fit, suggestions, topics
from speechlog.queries import learning
from speechlog.sources.datasets import get_table_path
from tests.support import START_SECOND, timestamp_at, create_df, rows, write_data_folder

SECONDS_PER_DAY = 86_400
SLIDER_RANGES = np.array([1.5, 1.5, 100])


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def history(sample):
    """Return deduplicated, timestamped sample events with the last week flagged as held out."""
    events = pd.read_parquet(get_table_path(sample, "speech_events")).drop_duplicates(
        "request_id"
    )
    events = events.dropna(subset="timestamp")
    return events.assign(
        held_out=events.timestamp // SECONDS_PER_DAY
        > events.timestamp.max() // SECONDS_PER_DAY - 7
    )


def create_events_df(spark, records):
    events = [
        {"request_id": str(index), **record} for index, record in enumerate(records)
    ]
    return create_df(spark, schemas.STORED_EVENT, events + events[:3])


def test_latency_model_beats_median_baseline_without_leakage(
    spark, sample, history, tmp_path
):
    measured = history[(history.length > 0) & (history.processing_time > 0)]
    result = learning.latency_model(spark, sample).toPandas().set_index("request_id")
    assert sorted(result.index) == sorted(measured[measured.held_out].request_id)

    def log_mae(predicted):
        return np.abs(np.log(predicted / result.actual_seconds)).mean()

    median = measured[~measured.held_out].processing_time.median()
    assert log_mae(result.predicted_seconds) < 0.5 * log_mae(median)

    perturbed = history.assign(
        processing_time=history.processing_time * (1 + 9 * history.held_out)
    )
    perturbed.astype({"length": "Int32"}).to_parquet(
        get_table_path(str(tmp_path), "speech_events")
    )
    rerun_df = learning.latency_model(spark, str(tmp_path))
    assert (
        dict(rows(rerun_df, "request_id", "predicted_seconds"))
        == result.predicted_seconds.to_dict()
    )


def test_risk_ranks_failures_above_successes(spark, sample):
    scores = learning.engine_failure_model(spark, sample).toPandas()
    failed = scores.risk[scores.failed].to_numpy()
    succeeded = scores.risk[~scores.failed].to_numpy()
    area_under_curve = (1 + np.sign(failed[:, None] - succeeded).mean()) / 2
    assert scores.call_id.is_unique and scores.risk.between(0, 1).all()
    assert area_under_curve > 0.65


def test_suggestions_beat_majority_class_baseline(spark, sample):
    emotions = learning.emotion_suggestion(spark, sample).toPandas()
    baseline_accuracy = (emotions.chosen == "happy").mean()
    assert (emotions.chosen == emotions.suggested).mean() > baseline_accuracy + 0.05
    languages = learning.language_suggestion(spark, sample).toPandas()
    assert (languages.chosen == languages.suggested).mean() > 0.9


def test_models_meet_stricter_thresholds_on_larger_dataset(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    emotions = learning.emotion_suggestion(spark, data_dir).toPandas()
    assert (emotions.chosen == emotions.suggested).mean() > (
        emotions.chosen == "happy"
    ).mean() + 0.08
    languages = learning.language_suggestion(spark, data_dir).toPandas()
    assert (languages.chosen == languages.suggested).mean() > 0.9

    scores = learning.engine_failure_model(spark, data_dir).toPandas()
    failed = scores.risk[scores.failed].to_numpy()
    succeeded = scores.risk[~scores.failed].to_numpy()
    assert (1 + np.sign(failed[:, None] - succeeded).mean()) / 2 > 0.75

    hourly = learning.demand_forecast(spark, data_dir).toPandas()
    events = pd.read_parquet(get_table_path(data_dir, "speech_events")).dropna(
        subset="timestamp"
    )
    baseline = (events.request_id.nunique() - hourly.actual_requests.sum()) / (21 * 24)
    errors = [
        (pred - hourly.actual_requests).abs().mean()
        for pred in (hourly.forecast, baseline)
    ]
    assert errors[0] < 0.65 * errors[1]


def test_suggester_learns_word_from_single_repeated_text(spark, tmp_path):
    records = [{"text": f"hello {n}", "emotion_selected": "happy"} for n in range(200)]
    records += [{"text": "condolences", "emotion_selected": "sad"}] * 50
    suggestions.EMOTION_SUGGESTER.train(create_events_df(spark, records), str(tmp_path))
    test_df = create_events_df(spark, [{"text": "my condolences"}])
    predictions_df = suggestions.EMOTION_SUGGESTER.suggest(test_df, str(tmp_path))
    assert set(rows(predictions_df, "suggested")) == {("sad",)}


def test_saved_suggester_handles_missing_classes_and_edge_case_texts(spark, tmp_path):
    examples = [("gloom", "sad"), ("breeze", "calm")]
    records = [
        {"text": f"{t} {n}", "emotion_selected": e}
        for t, e in examples
        for n in range(6)
    ]
    suggestions.EMOTION_SUGGESTER.train(create_events_df(spark, records), str(tmp_path))
    test_df = create_events_df(
        spark, [{"text": text} for text in ["GLOOM", "breeze", " ", "new", None]]
    )
    predictions_df = suggestions.EMOTION_SUGGESTER.suggest(test_df, str(tmp_path))
    actual = dict(rows(predictions_df, "text", "suggested"))
    assert (actual["GLOOM"], actual["breeze"]) == ("sad", "calm")
    assert set(actual.values()) <= set(EMOTIONS)


def test_forecast_beats_mean_baseline(spark, sample, history):
    hourly = learning.demand_forecast(spark, sample).toPandas()
    baseline = (~history.held_out).sum() / (21 * 24)
    assert len(hourly) == 168 and hourly.actual_requests.sum() == history.held_out.sum()
    errors = [
        (pred - hourly.actual_requests).abs().mean()
        for pred in (hourly.forecast, baseline)
    ]
    assert errors[0] < 0.8 * errors[1]


def test_forecast_ignores_future_data_and_is_robust_to_outliers(spark):
    request_count = (
        when(col("id") == 100, 50_000).when(col("id") >= 504, 7).otherwise(100)
    )
    counts_df = spark.range(672).select(
        col("id").alias("hour"), request_count.alias("requests")
    )
    assert all(
        95 < row.forecast < 110
        for row in demand.forecast_week(counts_df, 504).collect()
    )


def huber_loss(x, y, intercept, slope):
    residuals = np.abs(y - intercept - slope * x)
    return np.where(residuals <= 1, residuals**2 / 2, residuals - 0.5).mean()


def min_huber_loss(x, y):
    weights = np.ones(len(x))
    for _ in range(5_000):
        slope, intercept = np.polyfit(x, y, 1, w=np.sqrt(weights))
        weights = 1 / np.maximum(1, np.abs(y - intercept - slope * x))
    return huber_loss(x, y, intercept, slope)


def test_robust_fit_minimizes_huber_loss(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(1, 400, 60)
    groups = {
        "exact": (x, 0.5 + x / 64),
        "stalled": (x, 0.3 + 0.01 * x + rng.random(60) + 100 * (rng.random(60) < 0.2)),
        "levered": (np.append(x, 70_000), np.append(1 + 0.02 * x, 120)),
        "wild": (x, rng.uniform(1, 5_000, 60)),
        "few": (x[:29], 1.0 + x[:29]),
        "one length": (np.full(60, 7), 1.0 + x),
    }
    records = [
        {
            "language_selected": name,
            "length": int(length),
            "processing_time": float(seconds),
        }
        for name, points in groups.items()
        for length, seconds in zip(*points)
    ]
    fits = robust_fit.fit_robust_latency(create_events_df(spark, records)).collect()
    assert {fit.language for fit in fits} == {"exact", "stalled", "levered", "wild"}
    for fit in fits:
        points = groups[fit.language]
        loss = huber_loss(*points, fit.overhead_seconds, fit.seconds_per_char)
        assert fit.requests == len(points[0])
        assert fit.mean_loss == pytest.approx(loss, rel=1e-9, abs=1e-15)
        assert loss <= min_huber_loss(*points) * 1.0001 + 1e-15


def test_presets_are_weighted_centroids_of_nearest_settings(spark, sample):
    result = learning.control_presets(spark, sample).toPandas()
    points = result[["speed", "pitch", "volume"]].to_numpy() / SLIDER_RANGES
    centroids = (
        result[["preset_speed", "preset_pitch", "preset_volume"]].to_numpy()
        / SLIDER_RANGES
    )
    distances = ((points - centroids) ** 2).sum(axis=1)
    min_distances = (
        ((points[:, None] - np.unique(centroids, axis=0)) ** 2).sum(axis=2).min(axis=1)
    )
    assert set(result.preset) == set(range(6)) and np.allclose(distances, min_distances)
    for _, cluster in result.groupby("preset"):
        mean = np.average(points[cluster.index], axis=0, weights=cluster.requests)
        assert np.allclose(centroids[cluster.index], mean, atol=0.001)
    dispersion = (
        (points - np.average(points, axis=0, weights=result.requests)) ** 2
    ).sum(axis=1)
    assert distances @ result.requests < 0.15 * (dispersion @ result.requests)


@pytest.mark.parametrize("count", [0, 1, 5, 7])
def test_preset_count_is_capped_by_distinct_settings(spark, count):
    volumes = [0] * 50 + [1, 2, 3, 4, 5, 100]
    records = [{"speed": 1.0, "pitch": 1.0, "volume": volume} for volume in volumes]
    presets_df = presets.cluster_control_presets(
        create_events_df(spark, records[: 49 + count] if count else [])
    )
    assert {row.preset for row in presets_df.collect()} == set(range(min(count, 6)))


def test_recovers_synthetic_topics_despite_common_words(spark):
    rng = random.Random(1)
    true_topics = [{"rain", "wind", "snow", "fog"}, {"goal", "match", "team", "score"}]
    records = [
        {
            "text": " ".join(
                ["the", "and", *rng.sample(sorted(true_topics[n % 2]), 3), str(n)]
            ),
            "language_selected": rng.choice(["en", "en", None]),
        }
        for n in range(200)
    ]
    edge_cases = [{"text": ""}, {"text": "unheard"}, {"text": None}]
    topics_df = topics.discover_topics(
        create_events_df(spark, records + edge_cases), per_language=2, words_shown=4
    )
    *learned, unassigned = sorted(topics_df.collect(), key=lambda row: -row.requests)
    assert sorted(sorted(row.top_words.split()) for row in learned) == sorted(
        map(sorted, true_topics)
    )
    assert [(row.language, row.requests) for row in learned] == [("en", 100)] * 2
    assert (unassigned.topic, unassigned.share) == (None, 2 / 202)


def test_discovers_topics_for_rare_words_and_repeated_text(spark):
    common_words = [
        "".join(letters) for letters in itertools.product("bcdfghjklm", repeat=4)
    ] * 8
    random.Random(2).shuffle(common_words)
    texts = [
        (" ".join(common_words[i : i + 40]), "en")
        for i in range(0, len(common_words), 40)
    ]
    texts += [(f"regen wind schnee {n}", "de") for n in range(4)] + [
        ("good morning", "en")
    ] * 99
    records = [
        {"text": text, "language_selected": language} for text, language in texts
    ]
    topics_df = topics.discover_topics(
        create_events_df(spark, records), per_language=2, passes=3
    )
    assert {("regen schnee wind", 4), ("good morning", 99)} <= set(
        rows(topics_df, "top_words", "requests")
    )


@pytest.mark.parametrize("size", [0, 1])
def test_models_handle_empty_training_data(spark, tmp_path, size):
    event = {"request_id": "a", "timestamp": START_SECOND, "text": " ", "length": 1}
    event |= {
        "processing_time": 2.0,
        "emotion_selected": "sad",
        "language_selected": "te",
    }
    data_dir = write_data_folder(
        tmp_path,
        speech_events=[event] * size,
        api_calls=[{"call_id": 1, "received_at": timestamp_at(0)}] * size,
        engine_replies=[{"call_id": 1, "finished_at": timestamp_at(1)}] * size,
    )
    checks = {
        learning.latency_model: lambda row: row.predicted_seconds > 0,
        learning.engine_failure_model: lambda row: 0 <= row.risk <= 1,
        learning.emotion_suggestion: lambda row: row.suggested in EMOTIONS,
        learning.language_suggestion: lambda row: row.suggested in LANGUAGES,
        learning.request_topics: lambda row: row.share == 1,
    }
    for query, is_valid in checks.items():
        assert [is_valid(row) for row in query(spark, data_dir).collect()] == [
            True
        ] * size
    assert (
        rows(learning.demand_forecast(spark, data_dir), "forecast")
        == [(0,)] * 168 * size
    )
    assert rows(learning.robust_latency_fit(spark, data_dir)) == []
