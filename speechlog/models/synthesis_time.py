"""Predicting a request's processing time before it runs.

The model's only input is the ``kind`` struct: provider, language, size bucket and hour of day.
Its cardinality is low regardless of request volume, so features are built and scored once per
distinct combination.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, concat, count, exp, log, struct

from speechlog import schemas
from speechlog.functions import clock, event
from speechlog.functions.numeric import clamp, floor_div
from speechlog.models import training
from speechlog.models.training import (
    log_size_bucket,
    cumulative_bucket_tokens,
    categorical_token,
)
from speechlog.operators.events import filter_timestamped_events, deduplicate_events
from speechlog.plans.broadcasting import lookup_join
from speechlog.sources.datasets import read_table
from speechlog.sources.workspace import materialize

_INPUT_COLUMNS = ("timestamp", "length", "voice_provider", "language_selected")
_BUCKETS_PER_DOUBLING = 3
_SECONDS_RANGE = (0.001, 1e9)


def train_time_model(events: DataFrame, model: str) -> None:
    """Train a ridge regression to predict log processing time, and save it to ``model``.

    Errors are multiplicative, so the log transform keeps long and stalled requests from dominating.
    Least squares on per-``kind`` means, weighted by count, is equivalent to fitting individual events.
    """
    examples = events.groupBy(_feature_struct()).agg(
        avg(log("processing_time")).alias("label"), count("*").alias("weight")
    )
    estimator = LinearRegression(
        solver="l-bfgs", regParam=1e-3, standardization=False, maxIter=50
    )
    training.train(
        examples.withColumn("tokens", _feature_tokens()), estimator, 1, model
    )


def predict_time(requests: DataFrame, model: str) -> DataFrame:
    """Add ``predicted_seconds`` to rows with a request ID, timestamp, length, provider and language."""
    seconds = F.round(clamp(exp("prediction"), _SECONDS_RANGE), 3).alias(
        "predicted_seconds"
    )
    scored_features = training.score(
        requests.select(_feature_struct()).distinct(), _feature_tokens(), model
    )
    predictions = materialize(scored_features.select("kind", seconds))
    keyed_requests = requests.select("*", _feature_struct())
    return lookup_join(keyed_requests, predictions, ["kind"], "request_id").drop("kind")


def backtest_time_model(spark: SparkSession, events: str, model: str) -> DataFrame:
    """Train the time model on all but the last week, save it, and score the holdout week."""
    timestamped_events = filter_timestamped_events(
        read_table(spark, events, schemas.EVENT)
    )
    is_holdout = col("timestamp") >= training.holdout_start(
        timestamped_events, event.second()
    )
    valid_events = timestamped_events.filter(
        (col("length") > 0) & (col("processing_time") > 0)
    )
    requests = deduplicate_events(valid_events, *_INPUT_COLUMNS, "processing_time")
    train_time_model(requests.filter(~is_holdout), model)
    return predict_time(requests.filter(is_holdout), model).select(
        "request_id",
        col("processing_time").alias("actual_seconds"),
        "predicted_seconds",
    )


def _feature_struct() -> Column:
    return struct(
        event.provider(),
        event.language(),
        log_size_bucket(col("length"), _BUCKETS_PER_DOUBLING).alias("size"),
        clock.hour_of_day(event.second()).alias("hour"),
    ).alias("kind")


def _feature_tokens() -> Column:
    """Build tokens for size buckets per provider, coarser buckets per language, and hour as a load proxy."""
    features = col("kind")
    coarse_bucket = floor_div(features["size"], _BUCKETS_PER_DOUBLING)
    return concat(
        cumulative_bucket_tokens(
            categorical_token("provider", features["provider"]), features["size"]
        ),
        cumulative_bucket_tokens(
            categorical_token("language", features["provider"], features["language"]),
            coarse_bucket,
        ),
        array(categorical_token("hour", features["hour"])),
    )
