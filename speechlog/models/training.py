"""Shared helpers for supervised models: time-based holdout, features, training and scoring."""

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    floor,
    greatest,
    lit,
    log2,
    sequence,
    transform,
)

from speechlog.functions.clock import DAY
from speechlog.sources.tables import CommitDirectory
from speechlog.sources.workspace import IntermediateTables

HOLDOUT_DAYS = 7

_NUM_HASHED_FEATURES = 1 << 15


def holdout_start(
    df: DataFrame, epoch_seconds: Column, days: int = HOLDOUT_DAYS
) -> int:
    """Return the start of the table's last ``days`` UTC dates, in epoch seconds.

    The split is by time, so models are tested on data newer than their training set, as in
    production.
    """
    max_second = df.agg(F.max(epoch_seconds)).first()[0] or 0
    return (max_second // DAY - days + 1) * DAY


def train(
    examples: DataFrame, estimator: Estimator, num_labels: int, model_dir: str
) -> None:
    """Fit a model to predict ``label`` from ``tokens``; commit it as the latest in ``model_dir``.

    Feature hashing covers every token without collecting a vocabulary.

    Identical examples are passed as one row with their count as ``weight``. One featureless example
    is added for each label in ``range(num_labels)``. This weak prior keeps every class represented
    and the model well defined, however little training data there is.
    """
    spark = examples.sparkSession
    prior = spark.range(num_labels, numPartitions=1).select(
        array(lit("")), "id", lit(1)
    )
    training_data = examples.select(
        "tokens", col("label").cast("double"), "weight"
    ).union(prior)
    stages = [
        HashingTF(
            numFeatures=_NUM_HASHED_FEATURES, inputCol="tokens", outputCol="features"
        ),
        estimator.setWeightCol("weight"),
    ]
    with IntermediateTables() as tables:
        CommitDirectory(spark, model_dir).add(
            Pipeline(stages=stages).fit(tables.write(training_data)).save
        )


def get_latest_model_path(spark: SparkSession, model_dir: str) -> str:
    """Return the path of the latest model committed in ``model_dir``."""
    models = CommitDirectory(spark, model_dir)
    if (latest_commit := models.latest()) is None:
        raise FileNotFoundError(f"no model has been saved in {model_dir}")
    return models.folder(latest_commit)


def score(df: DataFrame, tokens: Column, model_dir: str) -> DataFrame:
    """Apply the latest model in ``model_dir`` to the ``tokens`` of each row."""
    model = PipelineModel.load(get_latest_model_path(df.sparkSession, model_dir))
    return model.transform(df.withColumn("tokens", tokens))


def categorical_token(name: str, *values: Column) -> Column:
    """Build a categorical feature token. Null is treated as its own category."""
    return concat_ws("|", lit(name), *values)


def log_size_bucket(size: Column, buckets_per_doubling: int = 1) -> Column:
    """Map a size to a zero-based, log-scale bucket index."""
    return floor(log2(greatest(size, lit(1))) * buckets_per_doubling)


def cumulative_bucket_tokens(scope: Column, bucket: Column) -> Column:
    """Build one feature token per bucket from 0 through ``bucket`` (thermometer encoding).

    This lets a linear model learn a non-linear function of size, and a size unseen in training
    reuses the weights learned for the smaller ones.
    """
    return transform(
        sequence(lit(0), bucket), lambda index: categorical_token("size", scope, index)
    )
