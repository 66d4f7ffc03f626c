"""Language identification using averaged subword embeddings (Joulin et al., 2017).

A text is represented by the mean embedding of its hashed character n-grams and classified by a
linear softmax layer. Both are trained jointly with stochastic gradient descent. A held-out split
of the sample is then used to calibrate the probabilities and set the thresholds below which
a prediction is rejected.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from speechlog.llm.sampling import SampleLimits, sample_labelled_texts
from speechlog.llm.subwords import WordCodePoints
from speechlog.llm.words import (
    TokenizedTexts,
    apply_text_udf,
    iter_text_chunks,
    tokenize_texts,
    struct_array,
)
from speechlog.sources.workspace import IntermediateTables

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_MAX_SPAN_WORDS = 64
_SPANS_PER_STEP = 32
_STEPS_PER_ROUND = 250
_CALIBRATION_SPANS = 6_000
_TEXTS_PER_CALIBRATION_TEXT = 5
_SHARPNESS_GRID = np.geomspace(0.1, 10, 21)
_GROWTH_GRID = (0.0, 0.15, 0.3, 0.45, 0.6)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    N-grams are hashed into ``buckets`` embeddings of size ``dimensions``. Each of the ``rounds``
    runs 250 steps on newly sampled spans. The acceptance threshold is the lowest score at which
    predictions on held-out spans reach ``precision``.
    """

    bound: SampleLimits = SampleLimits(max_rows=4_000, max_bytes=12 << 20)
    buckets: int = 1 << 18
    dimensions: int = 16
    rounds: int = 6
    learning_rate: float = 0.5
    precision: float = 0.99


@dataclass(frozen=True)
class LanguageModel:
    """A trained model whose size depends only on `TrainingConfig.buckets` and ``languages``.

    Averaging is linear, so the output layer is applied to the embeddings in advance: ``table`` has
    one row of per-bucket logits for each language, and a final row flagging the trained buckets.
    Logits are scaled by ``sharpness * words ** growth``. A prediction is accepted if it scores at
    least ``least_score`` and the fraction of trained n-grams is at least ``least_familiar``.
    """

    languages: tuple[str, ...]
    table: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    least_score: float = 0.0
    least_familiar: float = 0.0


def fit_language_model(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a model predicting ``lang`` from ``text`` on a bounded sample of rows with both and an id.

    Texts are deduplicated per language label. If there is no training data, the returned model
    predicts undetermined for every text.
    """
    labels = documents.select("doc_id", col("lang").alias("label"))
    with IntermediateTables() as tables:
        sample = sample_labelled_texts(documents, labels, config.bound, tables)
        sample = sample.filter(col("text").rlike(r"\p{L}")).toArrow()
    if not len(sample):
        return LanguageModel((UNDETERMINED,), np.zeros((2, 1), np.float32))

    sample = sample.sort_by([("label", "ascending"), ("lot", "ascending")])
    languages = sample["label"].combine_chunks().dictionary_encode()
    targets = languages.indices.to_numpy()
    words = tokenize_texts(pc.utf8_lower(sample["text"].combine_chunks()))
    rank_in_label = np.arange(len(targets)) - np.searchsorted(targets, targets)
    held_out = rank_in_label % _TEXTS_PER_CALIBRATION_TEXT == 1

    rng = np.random.default_rng(config.bound.seed)
    table = _train(_SpanSampler(words, targets, ~held_out, rng), config, rng)
    model = LanguageModel(tuple(languages.dictionary.to_pylist()), table)
    if not held_out.any():
        return model
    calibration_data = _SpanSampler(words, targets, held_out, rng).draw(
        _CALIBRATION_SPANS
    )
    return _calibrate(model, *calibration_data, config.precision)


def identify_languages(
    documents: DataFrame, model: LanguageModel, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``carry`` columns plus ``lang_pred``, ``score`` and ``accepted`` per full text.

    The score is the calibrated probability of the most likely language. A rejected text is too
    ambiguous or out of distribution, but still gets the most likely language. A text that is null
    or has no letters gets ``und`` with score 0. Ties are broken alphabetically.

    Rows are scored independently without a shuffle, so duplicate rows and null ids each get a
    result and empty input gives empty output. Columns not in ``carry`` are dropped.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    def predict_batch(texts: pa.Array) -> pa.StructArray:
        model = LanguageModel(**broadcast_model.value)
        logits, coverage, n_words = _compute_logits(texts, model.table)
        probs = _compute_probabilities(logits, n_words, model.sharpness, model.growth)
        top_language = pa.array(model.languages).take(probs.argmax(axis=1))
        lang_pred = pc.if_else(
            pc.match_substring_regex(texts, r"\pL"), top_language, UNDETERMINED
        )
        is_determined = np.asarray(pc.not_equal(lang_pred, UNDETERMINED))
        score = probs.max(axis=1) * is_determined
        accepted = (
            is_determined
            & (score >= model.least_score)
            & (coverage >= model.least_familiar)
        )
        return struct_array(lang_pred=lang_pred, score=score, accepted=accepted)

    prediction = apply_text_udf(
        predict_batch, "lang_pred string, score double, accepted boolean", "text"
    )
    return documents.select(*carry, prediction.alias("_verdict")).select(
        *carry, "_verdict.*"
    )


class _SpanSampler:
    """Samples variable-length word spans from the ``eligible`` texts, balanced across languages."""

    def __init__(
        self,
        words: TokenizedTexts,
        targets: np.ndarray,
        eligible: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        self.n_languages = int(targets.max()) + 1
        self._words = words
        self._targets = targets
        self._random = rng
        self._counts = words.counts()
        weights = eligible / np.maximum(np.bincount(targets, eligible), 1)[targets]
        self._chance = weights / weights.sum()

    def draw(self, n_spans: int) -> tuple[pa.Array, np.ndarray]:
        rows = self._random.choice(len(self._chance), n_spans, p=self._chance)
        sampled_lengths = (_MAX_SPAN_WORDS ** self._random.random(n_spans)).astype(int)
        lengths = np.minimum(sampled_lengths, self._counts[rows])
        n_trailing = self._random.integers(self._counts[rows] - lengths + 1)
        indices = _concat_ranges(
            np.cumsum(self._counts)[rows] - lengths - n_trailing, lengths
        )
        span_words = self._words.vocabulary.take(self._words.codes[indices])
        offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
        return (
            pc.binary_join(pa.ListArray.from_arrays(offsets, span_words), " "),
            self._targets[rows],
        )


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def _hash_subwords(
    words: TokenizedTexts, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the vocabulary index and hash bucket of every n-gram."""
    for word_ids, hashes in WordCodePoints.of(words.vocabulary).ngrams(
        _MAX_NGRAM_LENGTH
    ):
        yield word_ids, (hashes % np.uint64(n_buckets)).astype(np.intp)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _generate_batches(
    sampler: _SpanSampler, config: TrainingConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each mini-batch's active buckets, their relative frequencies per span, and targets."""
    for _ in range(config.rounds):
        texts, targets = sampler.draw(_STEPS_PER_ROUND * _SPANS_PER_STEP)
        words = tokenize_texts(texts)
        word_ids, buckets = map(
            np.concatenate, zip(*_hash_subwords(words, config.buckets))
        )
        n_ngrams = np.bincount(word_ids)
        indices = _concat_ranges(
            (np.cumsum(n_ngrams) - n_ngrams)[words.codes], n_ngrams[words.codes]
        )
        buckets = buckets[np.argsort(word_ids, kind="stable")][indices]
        rows = np.repeat(words.rows, n_ngrams[words.codes])
        for start in range(0, len(targets), _SPANS_PER_STEP):
            batch_slice = slice(
                *np.searchsorted(rows, [start, start + _SPANS_PER_STEP])
            )
            active_buckets, columns = np.unique(
                buckets[batch_slice], return_inverse=True
            )
            counts = np.zeros((_SPANS_PER_STEP, len(active_buckets)), np.float32)
            np.add.at(counts, (rows[batch_slice] - start, columns), np.float32(1))
            features = counts / counts.sum(axis=1, keepdims=True)
            yield active_buckets, features, targets[start : start + _SPANS_PER_STEP]


def _train(
    sampler: _SpanSampler, config: TrainingConfig, rng: np.random.Generator
) -> np.ndarray:
    """Run SGD with linear learning rate decay and return `LanguageModel.table`."""
    embeddings = np.zeros((config.buckets, config.dimensions), np.float32)
    shape = config.dimensions, sampler.n_languages
    output_weights = rng.normal(0, 1, shape).astype(np.float32)
    trained_mask = np.zeros(config.buckets, np.float32)
    total_steps = config.rounds * _STEPS_PER_ROUND
    for step, (active_buckets, features, targets) in enumerate(
        _generate_batches(sampler, config)
    ):
        hidden = features @ embeddings[active_buckets]
        logit_grads = _softmax(hidden @ output_weights)
        logit_grads[np.arange(len(targets)), targets] -= 1
        logit_grads *= config.learning_rate * (1 - step / total_steps)
        embeddings[active_buckets] -= features.T @ (logit_grads @ output_weights.T)
        output_weights -= hidden.T @ logit_grads
        trained_mask[active_buckets] = 1
    return np.vstack([(embeddings @ output_weights).T, trained_mask]).copy(order="C")


def _compute_logits(
    texts: pa.Array, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's logits, coverage (fraction of trained n-grams) and word count."""
    words = tokenize_texts(pc.utf8_lower(texts))
    sums = np.zeros((len(table), len(words.vocabulary)))
    n_ngrams = np.zeros(len(words.vocabulary))
    for word_ids, buckets in _hash_subwords(words, table.shape[1]):
        n_ngrams += np.bincount(word_ids, minlength=len(n_ngrams))
        for word_sums, bucket_values in zip(sums, table):
            word_sums += np.bincount(word_ids, bucket_values[buckets], len(n_ngrams))
    means = np.array([words.totals(word_sums) for word_sums in sums]) / words.totals(
        n_ngrams
    ).clip(1)
    return means[:-1].T, means[-1], words.counts()


def _compute_probabilities(
    logits: np.ndarray, n_words: np.ndarray, scale: float, length_exponent: float
) -> np.ndarray:
    """Apply softmax to length-scaled logits, capping length at the maximum calibration span."""
    return _softmax(
        logits * scale * n_words.clip(1, _MAX_SPAN_WORDS)[:, None] ** length_exponent
    )


def _calibrate(
    model: LanguageModel, texts: pa.Array, targets: np.ndarray, target_precision: float
) -> LanguageModel:
    """Grid-search the scaling that minimizes held-out log loss, then set acceptance thresholds."""
    chunk_results = (
        _compute_logits(chunk, model.table) for chunk in iter_text_chunks(texts)
    )
    logits, coverage, n_words = map(np.concatenate, zip(*chunk_results))

    def log_loss(params: tuple[float, float]) -> float:
        target_probs = _compute_probabilities(logits, n_words, *params)[
            np.arange(len(targets)), targets
        ]
        # The epsilon keeps a few mislabelled spans from flattening all probabilities.
        return -np.log(target_probs + 1e-3).mean()

    scale, length_exponent = min(product(_SHARPNESS_GRID, _GROWTH_GRID), key=log_loss)
    probs = _compute_probabilities(logits, n_words, scale, length_exponent)
    confidence_order = np.argsort(-probs.max(axis=1))
    cumulative_correct = np.cumsum((probs.argmax(axis=1) == targets)[confidence_order])
    precisions = cumulative_correct / np.arange(1, len(targets) + 1)
    # If labels are too noisy for the target, fall back to the precision of the most confident half.
    cutoff = np.flatnonzero(
        precisions >= min(target_precision, precisions[len(precisions) // 2])
    )[-1]
    return replace(
        model,
        sharpness=float(scale),
        growth=length_exponent,
        least_score=max(0.5, float(probs[confidence_order[cutoff]].max())),
        least_familiar=float(np.quantile(coverage, 1 - target_precision)) * 0.8,
    )
