"""Topic modelling of the texts submitted for synthesis.

Requests are short, so each is assumed to have a single topic: a mixture of unigrams, fitted by
expectation-maximisation (EM). Unconstrained, such a model mostly separates languages and describes
them by their most common words. Each language therefore gets several topics, and half of a text's
words are attributed to the language's background model (Zhai, Velivelli and Yu, KDD 2004).

Each EM iteration scans the texts on the executors. Feature hashing keeps the model at a fixed size
without dropping any words. Top words are then computed from a table of the unhashed terms, so the
vocabulary is never collected on a single node.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    isnotnull,
    lit,
    log,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from speechlog.functions.settings import LANGUAGES, lookup_value
from speechlog.functions.text import terms
from speechlog.operators.events import deduplicate_events
from speechlog.plans.ordered import top_per_group
from speechlog.sources.workspace import IntermediateTables, materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUCKETS = 1 << 17
_BACKGROUND_WEIGHT = 0.5
_UNSEEN_WORD_PROBABILITY = 1e-7
_INIT_NOISE = 0.5

# A text that reaches both this share and this number of requests gets its own topic.
_FREQUENT_TEXT_MIN_SHARE = 0.02
_FREQUENT_TEXT_MIN_REQUESTS = 10


def discover_topics(
    events: DataFrame,
    per_language: int = 6,
    words_shown: int = 10,
    passes: int = 12,
    seed: int = 0,
) -> DataFrame:
    """Return each discovered topic's ``language``, ``top_words``, ``requests`` and ``share``.

    Texts are deduplicated for training but weighted by request count in the output. A very frequent
    text, such as a prefilled greeting, gets its own topic so that it does not dominate another. The
    selected language only initialises the model, so texts with a missing or wrong language are
    still assigned a topic. Texts that share no word with others are reported under a null topic.
    """
    sc = events.sparkSession.sparkContext
    with IntermediateTables() as tables:
        corpus = tables.write(_distinct_texts(events))
        counts = _initial_counts(corpus, per_language, seed)
        for _ in range(passes if counts.any() else 0):
            broadcast_model = sc.broadcast(_log_probabilities(counts))
            counts = _expected_counts(corpus, broadcast_model)
            broadcast_model.unpersist()

        prediction = _predict_topic(sc.broadcast(_log_probabilities(counts)))
        assigned = tables.write(
            corpus.withColumn("topic", prediction).drop("words", "language")
        )
        language = get(lit(list(LANGUAGES)), (col("topic") / per_language).cast("int"))
        texts = _assign_frequent_text_topics(
            assigned.withColumn("language", language), first=len(counts)
        )
        requests = col("requests")
        return materialize(
            texts.groupBy("topic", "language")
            .agg(F.sum(requests).alias("requests"))
            .unionByName(
                _top_topic_words(texts, words_shown, tables), allowMissingColumns=True
            )
            .groupBy("topic", "language")
            .agg(
                F.max("top_words").alias("top_words"), F.sum(requests).alias("requests")
            )
            .withColumn("share", requests / F.sum(requests).over(Window.partitionBy()))
        )


def _distinct_texts(events: DataFrame) -> DataFrame:
    """Return one row per distinct text, with its ``terms`` and their hash buckets as ``words``."""
    language_ids = {language: index for index, language in enumerate(LANGUAGES)}
    language = lookup_value(col("language_selected"), language_ids).alias("language")
    word_terms = F.filter(
        array_distinct(terms(col("text"))), lambda term: term.rlike(r"\p{L}")
    )
    buckets = transform("terms", lambda term: pmod(F.hash(term), lit(_BUCKETS)))
    return (
        deduplicate_events(events.filter(isnotnull("text")), "text", language)
        .groupBy("text")
        .agg(count("*").alias("requests"), F.min("language").alias("language"))
        .withColumns({"text_hash": xxhash64("text"), "terms": word_terms})
        .withColumn("words", buckets)
        .drop("text")
    )


def _initial_counts(corpus: DataFrame, per_language: int, seed: int) -> np.ndarray:
    """Initialise the topic-word counts with noisy copies of each language's word counts."""
    counts = np.zeros((len(LANGUAGES), _BUCKETS))
    tokens = corpus.dropna(subset="language").select(
        "language", explode("words").alias("word")
    )
    languages, words, doc_freqs = map(
        np.asarray, tokens.groupBy("language", "word").count().toArrow()
    )
    counts[languages, words] = doc_freqs
    topic_counts = np.repeat(counts, per_language, axis=0)
    return topic_counts * np.random.default_rng(seed).lognormal(
        0, _INIT_NOISE, topic_counts.shape
    )


def _expected_counts(corpus: DataFrame, broadcast_model: Broadcast) -> np.ndarray:
    """Run the E-step: sum the topic-word counts, weighted by each text's topic posteriors."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = broadcast_model.value
        sums = np.zeros(model.shape)
        for batch in batches:
            words, text_indices, scores = _score_batch(batch.column("words"), model)
            likelihoods = np.exp(scores - scores.max(axis=0))
            for topic, weights in enumerate(likelihoods / likelihoods.sum(axis=0)):
                sums[topic] += np.bincount(words, weights[text_indices], model.shape[1])
        # Fixed-point sums are order-independent, and most cells round to zero and are not shuffled.
        thousandths = np.rint(sums.ravel() * 1_000).astype(np.int64)
        cells = np.flatnonzero(thousandths)
        yield pa.record_batch({"cell": cells, "thousandths": thousandths[cells]})

    partials = corpus.select("words").mapInArrow(
        count_partition, "cell long, thousandths long"
    )
    cells, totals = partials.groupBy("cell").sum("thousandths").toArrow().columns
    counts = np.zeros(broadcast_model.value.size)
    counts[cells.to_numpy()] = totals.to_numpy() / 1_000
    return counts.reshape(broadcast_model.value.shape)


def _predict_topic(broadcast_model: Broadcast) -> Column:
    """Return each text's most likely topic, or null if all topics score the same."""

    @arrow_udf("int")
    def predict(texts: pa.Array) -> pa.Array:
        scores = _score_batch(texts, broadcast_model.value)[-1]
        return pa.array(
            scores.argmax(axis=0), pa.int32(), mask=np.ptp(scores, axis=0) == 0
        )

    return predict("words")


def _score_batch(
    texts: pa.Array, model: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a batch's words, each word's text index, and the topic-by-text log likelihoods."""
    words = texts.flatten().to_numpy()
    text_indices = texts.value_parent_indices().to_numpy()
    scores = [
        np.bincount(text_indices, log_probs[words], len(texts)) for log_probs in model
    ]
    return words, text_indices, np.stack(scores)


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Convert topic-word counts to log probabilities, smoothed with the background model.

    A word's first occurrence is discounted; otherwise every text would stay in its current topic.
    """

    def discount_and_normalise(word_counts: np.ndarray) -> np.ndarray:
        discounted = np.maximum(word_counts.astype(np.float32) - 1.01, 0)
        return discounted / np.maximum(discounted.sum(axis=-1, keepdims=True), 1)

    by_language = counts.reshape(len(LANGUAGES), -1, _BUCKETS)
    topic_probs = discount_and_normalise(by_language)
    background_probs = discount_and_normalise(by_language.sum(axis=1, keepdims=True))
    mixture = (
        (1 - _BACKGROUND_WEIGHT) * topic_probs
        + _BACKGROUND_WEIGHT * background_probs
        + _UNSEEN_WORD_PROBABILITY
    )
    return np.log(mixture).reshape(counts.shape)


def _assign_frequent_text_topics(texts: DataFrame, first: int) -> DataFrame:
    """Assign each frequent text its own topic id, starting at ``first``.

    The minimum share limits how many texts qualify, so they are safe to collect.
    """
    total = texts.agg(F.sum("requests")).first()[0] or 0
    frequent_texts = texts.filter(
        col("requests")
        >= max(total * _FREQUENT_TEXT_MIN_SHARE, _FREQUENT_TEXT_MIN_REQUESTS)
    )
    hashes = lit(
        sorted(row.text_hash for row in frequent_texts.select("text_hash").collect())
    )
    position = array_position(hashes.cast("array<long>"), col("text_hash")).cast("int")
    return texts.withColumn(
        "topic", when(position > 0, first + position - 1).otherwise(col("topic"))
    )


def _top_topic_words(
    texts: DataFrame, num_words: int, tables: IntermediateTables
) -> DataFrame:
    """Return each topic's ``top_words``, scored by topic frequency and lift over the language."""
    topic_key = struct("topic", "language").alias("theme")
    term_counts = tables.write(
        texts.select(topic_key, explode("terms").alias("term"))
        .groupBy("theme", "term")
        .count()
    )
    language_window = Window.partitionBy("theme.language")
    totals = term_counts.groupBy("theme").agg(F.sum("count").alias("in_topic"))
    totals = totals.withColumn("in_language", F.sum("in_topic").over(language_window))
    topic_prob = col("count") / col("in_topic")
    term_window = Window.partitionBy("theme.language", "term")
    background_prob = F.sum("count").over(term_window) / col("in_language")
    relevance = topic_prob * log(topic_prob / background_prob) ** 3
    scored = term_counts.join(broadcast(totals), "theme").withColumn("merit", relevance)
    ranked_terms = sort_array(collect_list(struct("rank", "term")))["term"]
    return (
        top_per_group(
            scored, ["theme"], [desc("merit"), desc("count"), "term"], num_words
        )
        .groupBy("theme.topic", "theme.language")
        .agg(array_join(ranked_terms, " ").alias("top_words"))
    )
