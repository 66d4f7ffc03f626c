"""Predicting which speech synthesis calls will fail."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    isnotnull,
    length,
    lit,
    unix_seconds,
)

from speechlog import schemas
from speechlog.functions.audio import is_synthesis_successful
from speechlog.functions.settings import LANGUAGES
from speechlog.models import training
from speechlog.models.training import (
    log_size_bucket,
    cumulative_bucket_tokens,
    categorical_token,
)
from speechlog.operators.requests import parse_requests
from speechlog.sources.datasets import read_table


def train_risk_model(calls: DataFrame, model: str) -> None:
    """Train a logistic regression on raw calls to predict ``failed``, and save it to ``model``.

    Calls with identical features are pre-aggregated, so training iterates over a small table.
    """
    examples = (
        parse_requests(calls)
        .groupBy(
            _feature_tokens().alias("tokens"), col("failed").cast("int").alias("label")
        )
        .agg(count("*").alias("weight"))
    )
    estimator = LogisticRegression(
        regParam=1e-3, standardization=False, maxIter=50, tol=1e-4
    )
    training.train(examples, estimator, 2, model)


def predict_risk(calls: DataFrame, model: str) -> DataFrame:
    """Replace each raw call's body with ``risk``, the probability that it returns no usable audio."""
    passthrough_cols = [name for name in calls.columns if name != "body"]
    risk = F.round(vector_to_array(col("probability"))[1], 6)
    return training.score(parse_requests(calls), _feature_tokens(), model).select(
        *passthrough_cols, risk.alias("risk")
    )


def backtest_risk_model(
    spark: SparkSession, calls: str, replies: str, model: str
) -> DataFrame:
    """Train the risk model on all but the last week, save it, and score the holdout week."""
    raw_calls = read_table(spark, calls, schemas.CALL)
    epoch_seconds = unix_seconds("received_at")
    is_holdout = epoch_seconds >= training.holdout_start(raw_calls, epoch_seconds)
    labels = read_table(spark, replies, schemas.REPLY).select(
        "call_id",
        (~is_synthesis_successful(col("error"), col("audio"))).alias("failed"),
    )
    labeled_calls = (
        raw_calls.select("call_id", "received_at", "hostname", "body")
        .dropDuplicates(["call_id", "received_at"])
        .join(labels, "call_id")
    )
    train_risk_model(labeled_calls.filter(~is_holdout), model)
    return predict_risk(labeled_calls.filter(is_holdout), model).select(
        "call_id", "failed", "risk"
    )


def _feature_tokens() -> Column:
    """Build feature tokens from the serving host and request properties that may cause engine failures."""
    text, language = col("text"), col("language")
    categorical_features = array(
        categorical_token("host", col("hostname")),
        categorical_token("offered_language", language.isin(*LANGUAGES)),
        categorical_token("speakable", text.rlike(r"[\p{L}\p{N}]")),
        categorical_token("malformed", isnotnull("bad_field")),
    )
    return concat(
        categorical_features,
        cumulative_bucket_tokens(lit("text"), log_size_bucket(length(text))),
    )
