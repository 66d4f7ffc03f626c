"""Predicting which emotion and language to preselect for a text, based on users' past choices."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_union,
    coalesce,
    col,
    count_if,
    element_at,
    explode,
    lit,
    log,
    lower,
    regexp_extract_all,
    when,
)

from speechlog import schemas
from speechlog.functions import event
from speechlog.functions.settings import EMOTIONS, LANGUAGES
from speechlog.functions.text import fingerprint, terms
from speechlog.models import training
from speechlog.operators.events import filter_timestamped_events, deduplicate_events
from speechlog.plans.broadcasting import lookup_join
from speechlog.sources.datasets import read_table
from speechlog.sources.tables import CommitDirectory
from speechlog.sources.workspace import IntermediateTables, materialize

# Bias feature added to every text. Its weights encode the class priors.
_PRIOR_FEATURE = ""

# Weights are fixed-point integers in this unit, so their sums do not depend on summation order.
_WEIGHT_UNIT = 1e-6


@dataclass(frozen=True)
class Suggester:
    """A naive Bayes text classifier that predicts the event ``field`` as one of ``choices``.

    The model is a table with one row of weights per observed feature, and scoring is a join.
    ``caution`` is the smoothing pseudocount: each feature gets that many extra observations,
    following the overall class distribution, so rare features have little effect without being dropped.
    """

    field: str
    choices: tuple[str, ...]
    features: Callable[[Column], Column]
    caution: float

    def train(self, events: DataFrame, model: str) -> None:
        """Train on the events' texts and choices, and save the model to ``model``."""
        spark = events.sparkSession
        count_exprs = [
            count_if(col(self.field) == choice).alias(choice) for choice in self.choices
        ]
        sum_exprs = [F.sum(choice).alias(choice) for choice in self.choices]
        is_prior = col("feature") == _PRIOR_FEATURE
        with IntermediateTables() as tables:
            text_features = (
                events.groupBy("text")
                .agg(*count_exprs)
                .select(self._each_feature(), *self.choices)
            )
            pseudocounts = spark.range(1).select(
                lit(_PRIOR_FEATURE), *(lit(1) for _ in self.choices)
            )
            counts = tables.write(
                text_features.union(pseudocounts).groupBy("feature").agg(*sum_exprs)
            )
            totals = counts.agg(*sum_exprs).first()
            weights = []
            for choice, total in zip(self.choices, totals):
                lift = col(choice) * (sum(totals) / total) + self.caution
                weight = log(when(is_prior, col(choice)).otherwise(lift))
                weights.append((weight / _WEIGHT_UNIT).cast("long"))
            feature_weights = counts.select("feature", array(*weights).alias("weights"))
            CommitDirectory(spark, model).add(feature_weights.write.parquet)

    def suggest(self, requests: DataFrame, model: str) -> DataFrame:
        """Add a ``suggested`` column with the saved model's prediction for each row's ``text``.

        Each distinct text is scored once. The first column should be a row identifier.
        """
        spark = requests.sparkSession
        weights = spark.read.parquet(training.get_latest_model_path(spark, model))
        keyed_requests = requests.withColumn(
            "text_key", fingerprint(coalesce("text", lit("")))
        )
        texts = keyed_requests.select(
            "text_key", coalesce("text", lit("")).alias("text")
        ).distinct()
        text_features = texts.select("text_key", self._each_feature())
        scores = array(*(F.sum(col("weights")[i]) for i in range(len(self.choices))))
        best_index = array_position(scores, array_max(scores)).cast("int")
        suggestions = materialize(
            lookup_join(text_features, weights, ["feature"], "text_key")
            .groupBy("text_key")
            .agg(element_at(lit(list(self.choices)), best_index).alias("suggested"))
        )
        scored_requests = lookup_join(
            keyed_requests, suggestions, ["text_key"], requests.columns[0]
        )
        return scored_requests.select(*requests.columns, "suggested")

    def backtest(self, spark: SparkSession, events: str, model: str) -> DataFrame:
        """Train the suggester on all but the last week, save it, and score the holdout week."""
        timestamped_events = filter_timestamped_events(
            read_table(spark, events, schemas.EVENT)
        )
        is_holdout = col("timestamp") >= training.holdout_start(
            timestamped_events, event.second()
        )
        valid_events = timestamped_events.filter(
            (col("text") != "") & col(self.field).isin(*self.choices)
        )
        self.train(
            deduplicate_events(valid_events.filter(~is_holdout), "text", self.field),
            model,
        )
        label = col(self.field).alias("chosen")
        holdout_events = deduplicate_events(
            valid_events.filter(is_holdout), "text", label
        )
        return self.suggest(holdout_events, model).drop("text")

    def _each_feature(self) -> Column:
        features = array_union(self.features(col("text")), lit([_PRIOR_FEATURE]))
        return explode(features).alias("feature")


def _terms_and_letters(text: Column) -> Column:
    """Extract terms and distinct letters. Letters help identify the language of out-of-vocabulary words."""
    letters = regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{M}]"), 0
    )
    return array_union(terms(text), letters)


EMOTION_SUGGESTER = Suggester("emotion_selected", EMOTIONS, terms, caution=30)
LANGUAGE_SUGGESTER = Suggester(
    "language_selected", LANGUAGES, _terms_and_letters, caution=4
)
