"""A toxicity classifier regularised by counterfactual logit pairing (Garg et al., 2019).

Abusive text often names the groups it targets, so a naive classifier learns to flag identity terms.
To reduce this bias, every labelled sentence containing an identity term is paired with copies that
substitute other terms, and training penalises any difference between their scores.

The model is a sparse logistic regression over words and word stems. Weights are non-negative, so
benign words cannot cancel out toxic ones. Spark extracts and counts the features; only the matrix
of selected features for the bounded sample is collected to the driver for optimisation.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    explode,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from speechlog.llm.sampling import SampleLimits, sample_labelled_texts
from speechlog.llm.subwords import WordCodePoints
from speechlog.llm.words import (
    TokenizedTexts,
    apply_text_udf,
    iter_text_chunks,
    tokenize_texts,
)
from speechlog.sources.workspace import IntermediateTables

# Identity terms by category. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "queer", "straight", "heterosexual", "homosexual"),
    ("transgender", "trans", "nonbinary", "cisgender", "male", "female"),
    ("man", "woman", "boy", "girl"),
    ("men", "women", "boys", "girls"),
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "latino",
        "hispanic",
        "arab",
        "african",
        "european",
        "indigenous",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "german",
        "french",
        "nigerian",
        "turkish",
    ),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)

_STEM_LENGTHS = (3, 4, 5, 6, 7)

# Feature selection thresholds: the number of toxic texts containing the feature, and the ratio of
# its rate in toxic texts to its rate in non-toxic texts.
_MIN_DOCUMENT_FREQUENCY = 2
_MIN_TOXIC_RATIO = 3.0


@dataclass(frozen=True)
class TrainingConfig:
    """Sample limits and hyperparameters for training.

    ``pairing`` weights the mean squared difference between the logits of counterfactual pairs; 0
    disables it. Each identity term is replaced with up to ``swaps`` others from its category in
    ``identity_terms``. ``sparsity`` is the L1 penalty strength, relative to the loss summed over
    all texts.
    """

    bound: SampleLimits = SampleLimits(max_rows=20_000, max_bytes=96 << 20)
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    pairing: float = 1.0
    swaps: int = 3
    sparsity: float = 0.03
    steps: int = 400


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed toxicity features, their weights, and the bias (the logit when no feature matches)."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the ``documents`` that have a ``toxic`` value of 1 or 0 in ``labels``.

    Rows with a null id, text or label are skipped, and texts are deduplicated per label. Without
    toxic examples, the model predicts every text as non-toxic.
    """
    labels = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).cast("int").alias("label")
    )
    with IntermediateTables() as tables:
        sample_df = sample_labelled_texts(documents, labels, config.bound, tables)
        features, log_ratios = _select_features(sample_df)
        examples_df = sample_df.select(
            xxhash64("lot", "label").alias("key"), "label", "text"
        )
        targets = examples_df.select("key", "label").toArrow().sort_by("key")
        text_matrix = _build_feature_matrix(
            examples_df.withColumn("sign", lit(1)), features, targets["key"].to_numpy()
        )

        pairs_df = tables.write(build_counterfactual_pairs(sample_df, config))
        signed_df = pairs_df.selectExpr(
            "key", "stack(2, sentence, 1, swapped, -1) AS (text, sign)"
        )
        pair_diffs = _build_feature_matrix(
            signed_df, features, np.unique(pairs_df.select("key").toArrow()["key"])
        )
    weights, bias = _optimise(
        text_matrix, targets["label"].to_numpy(), pair_diffs, log_ratios, config
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Score each full text and return ``passthrough_cols``, ``score`` and ``predicted``.

    ``score`` ranges from 0 to 1, and ``predicted`` is 1 when it is at least 0.5. Rows are scored
    independently without a shuffle, so duplicate rows and null ids are all scored and empty input
    produces empty output. Null and empty texts get the model's minimum score. Other columns are
    dropped.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(
        (model.features, model.weights)
    )
    bias = model.bias

    def score_texts(texts: pa.Array) -> pa.Array:
        features, weights = model_bc.value
        return pa.array(
            _sigmoid(bias + _vectorize_texts(texts, features).times(weights))
        )

    scored_df = documents.select(
        *passthrough_cols, apply_text_udf(score_texts, "double", "text").alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def build_counterfactual_pairs(
    texts: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Pair each ``sentence`` containing an identity term with ``swapped`` copies replacing it."""
    substitutes = {
        term: [other for other in terms if other != term]
        for terms in config.identity_terms
        for term in terms
    }
    any_term_regex = lit(r"\b(?:" + "|".join(map(re.escape, substitutes)) + r")\b")
    mentions = array_distinct(regexp_extract_all("sentence", any_term_regex, 0))
    candidates = map_from_arrays(
        lit(list(substitutes)), lit(list(substitutes.values()))
    )[col("term")]
    hashed_candidates = transform(
        candidates, lambda x: struct(xxhash64("sentence", x), x.alias("to"))
    )
    term_regex = concat(lit(r"\b\Q"), "term", lit(r"\E\b"))
    return (
        texts.select(explode(split(lower("text"), r"[.!?\n]+")).alias("sentence"))
        .select("sentence", explode(mentions).alias("term"))
        .withColumn(
            "other",
            explode(F.slice(sort_array(hashed_candidates)["to"], 1, config.swaps)),
        )
        .select(
            "sentence",
            regexp_replace("sentence", term_regex, col("other")).alias("swapped"),
        )
        .distinct()
        .withColumn("key", xxhash64("sentence", "swapped"))
    )


@dataclass(frozen=True)
class _CooMatrix:
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _extract_word_features(words: TokenizedTexts) -> pd.DataFrame:
    """Return a ``feature`` hash for every alphanumeric run and stem of each vocabulary ``word``."""
    word_indices, features = WordCodePoints.of(words.vocabulary).stems(_STEM_LENGTHS)
    return pd.DataFrame({"word": word_indices, "feature": features.view(np.int64)})


def _expand_occurrences(
    words: TokenizedTexts, word_features: pd.DataFrame
) -> pd.DataFrame:
    """Join ``word_features`` to each word occurrence, adding the ``row`` index of its text."""
    has_features = np.zeros(len(words.vocabulary), bool)
    has_features[word_features["word"]] = True
    mask = has_features[words.codes]
    return pd.DataFrame({"row": words.rows[mask], "word": words.codes[mask]}).merge(
        word_features
    )


def _vectorize_texts(texts: pa.Array, features: np.ndarray) -> _CooMatrix:
    """Build a text-by-feature matrix of log-scaled counts with sublinear length normalisation.

    The normalisation reflects that a single match is weaker evidence in a long text.
    """
    words = tokenize_texts(pc.utf8_lower(texts))
    word_features = _extract_word_features(words)
    word_features["column"] = pd.Index(features).get_indexer(word_features["feature"])
    matches = _expand_occurrences(words, word_features[word_features["column"] >= 0])
    counts = matches.groupby(["row", "column"], as_index=False).size().astype(np.int64)
    rows, columns, frequencies = counts.to_numpy().T
    values = np.log1p(frequencies) / words.counts()[rows] ** 0.25
    return _CooMatrix(rows, columns, values, (len(texts), len(features)))


def _select_features(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the features overrepresented in toxic texts and their log frequency ratios."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                for texts in iter_text_chunks(
                    batch["text"].filter(pc.equal(batch["label"], label)), 1 << 21
                ):
                    words = tokenize_texts(pc.utf8_lower(texts))
                    occurrences = _expand_occurrences(
                        words, _extract_word_features(words)
                    )
                    counts = occurrences.drop_duplicates(["row", "feature"])[
                        "feature"
                    ].value_counts()
                    columns = map(
                        np.asarray, (counts.index, counts * label, counts * (1 - label))
                    )
                    yield pa.record_batch(list(columns), ["feature", "bad", "good"])

    n_toxic, n_benign = sample.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    # Additive smoothing: a pseudocount of 0.5, split between the labels by class proportion.
    prior = 0.5 / max(n_toxic + n_benign, 1)
    ratio = (F.sum("bad") / max(n_toxic, 1) + prior) / (
        F.sum("good") / max(n_benign, 1) + prior
    )
    selected = (
        sample.mapInArrow(count_features, "feature long, bad long, good long")
        .groupBy("feature")
        .agg(F.sum("bad").alias("bad"), ratio.alias("ratio"))
        .filter(
            (col("bad") >= _MIN_DOCUMENT_FREQUENCY) & (col("ratio") >= _MIN_TOXIC_RATIO)
        )
        .toArrow()
        .sort_by("feature")
    )
    return selected["feature"].to_numpy(), np.log(selected["ratio"].to_numpy())


def _build_feature_matrix(
    texts: DataFrame, features: np.ndarray, keys: np.ndarray
) -> _CooMatrix:
    """Sum feature vectors, weighted by ``sign``, into one row per key. ``keys`` must be sorted."""
    features_bc = texts.sparkSession.sparkContext.broadcast(features)

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for chunk in iter_text_chunks(batch["text"]):
                matrix = _vectorize_texts(chunk, features_bc.value)
                key, sign = (
                    batch[name].to_numpy()[offset + matrix.rows]
                    for name in ("key", "sign")
                )
                columns = [key, matrix.columns, matrix.values * sign]
                yield pa.record_batch(columns, ["key", "column", "value"])
                offset += len(chunk)

    entries = (
        texts.select("key", "sign", "text")
        .mapInArrow(vectorize_batches, "key long, column long, value double")
        .groupBy("key", "column")
        .agg(F.sum("value").alias("value"))
        .filter(col("value") != 0)
        .toArrow()
        .sort_by([("key", "ascending"), ("column", "ascending")])
    )
    key, column, value = (array.to_numpy() for array in entries.columns)
    return _CooMatrix(
        np.searchsorted(keys, key), column, value, (len(keys), len(features))
    )


def _optimise(
    text_matrix: _CooMatrix,
    labels: np.ndarray,
    pair_diffs: _CooMatrix,
    log_ratios: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Minimise log loss plus the logit pairing and L1 penalties using projected Adam.

    Features with lower ``log_ratios`` get a stronger L1 penalty. One non-toxic pseudo-example keeps
    the bias defined, and negative, when there are no training examples.
    """
    pairing_coef = 2 * config.pairing * len(labels) / max(pair_diffs.shape[0], 1)
    l1_penalty = config.sparsity * (log_ratios.max(initial=0) / log_ratios) ** 2
    parameters = np.zeros(len(log_ratios) + 1)
    moment1 = np.zeros_like(parameters)
    moment2 = np.zeros_like(parameters)
    weights = parameters[:-1]
    for step in range(1, config.steps + 1):
        errors = _sigmoid(text_matrix.times(weights) + parameters[-1]) - labels
        logit_diffs = pair_diffs.times(weights)
        weight_grad = (
            text_matrix.transposed_times(errors)
            + pairing_coef * pair_diffs.transposed_times(logit_diffs)
            + l1_penalty
        )
        gradient = np.append(weight_grad, errors.sum() + _sigmoid(parameters[-1]))
        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.01 * (gradient**2 - moment2)
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-9)
        )
        parameters -= (1 - step / (config.steps + 1)) * direction
        np.maximum(weights, 0, out=weights)
    return weights, float(parameters[-1])
