"""Run a caller-supplied speech synthesiser over a DataFrame of requests."""

import sys
import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType

from speechlog import engines, schemas
from speechlog.functions.audio import byte_size
from speechlog.functions.settings import SETTINGS, speech_rate
from speechlog.functions.text import fingerprint
from speechlog.operators.outcomes import BAD_REQUEST, TEXT_REQUIRED, build_rejection
from speechlog.operators.requests import (
    ACCEPTED,
    SERVER_RULE,
    apply_emotion,
    normalize_requests,
)
from speechlog.operators.voices import resolve_voice
from speechlog.session import shuffle_partitions

# Pickle the bundled engines by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(engines)

# Output batches are flushed by audio size and elapsed time. A task also starts with small batches,
# so that each later batch is only a small fraction of the rows it has processed so far.
_AUDIO_BYTES_PER_BATCH = 32 * 1_048_576
_MICROS_PER_BATCH = 60_000_000
_FIRST_BATCH_ROWS = 8
_BATCH_SHARE = 0.2

ATTEMPT = schemas.record(
    started_at=schemas.INSTANT,
    finished_at=schemas.INSTANT,
    engine_error=schemas.STRING,
    content=schemas.BINARY,
)
_ATTEMPT_TYPES = (
    pa.timestamp("us", "UTC"),
    pa.timestamp("us", "UTC"),
    pa.string(),
    pa.binary(),
)


def prepare_hosted(requests: DataFrame, styles: DataFrame) -> DataFrame:
    """Normalise requests, adding a ``refusal`` if text is missing or an ``utterance`` otherwise."""
    is_accepted = SERVER_RULE.verdict(col("text")) == ACCEPTED
    utterance = struct(col("styled_text").alias("text"), *SETTINGS)
    return apply_emotion(normalize_requests(requests), styles).select(
        *requests.columns,
        when(~is_accepted, build_rejection(BAD_REQUEST, TEXT_REQUIRED)).alias(
            "refusal"
        ),
        when(is_accepted, utterance).alias("utterance"),
    )


def prepare_shared(requests: DataFrame, styles: DataFrame) -> DataFrame:
    """Apply `prepare_hosted` and give requests that can share a clip the same ``input_key``.

    A shared clip cannot honour per-request voice settings, so it uses the defaults. The key
    includes the styled text, so editing a style invalidates the clips generated with it.
    """
    voice_cols = ("voice", "speed", "pitch", "volume")
    null_cols = {
        name: lit(None).cast(schemas.REQUEST[name].dataType) for name in voice_cols
    }
    key = F.hex(fingerprint(col("utterance.text"), col("language"), col("emotion")))
    return prepare_hosted(requests.withColumns(null_cols), styles).withColumn(
        "input_key", key
    )


def prepare_offline(
    requests: DataFrame, styles: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Prepare requests for an offline engine that has its own voice catalogue.

    Unlike `prepare_hosted`, this accepts empty text and adds ``voice_index``, ``voice_id``,
    ``gender`` and ``rate`` to both the rows and their utterances.
    """
    voice_cols = {
        "voice_index": col("host_voice.voice_index"),
        "voice_id": col("host_voice.id"),
        "gender": col("host_voice.gender"),
        "rate": speech_rate(col("speed")),
    }
    is_accepted = col("text").isNotNull()
    utterance = struct(col("styled_text").alias("text"), *SETTINGS, *voice_cols)
    resolved_df = resolve_voice(
        normalize_requests(apply_emotion(requests, styles)), catalog
    )
    return resolved_df.withColumns(voice_cols).select(
        *requests.columns,
        *voice_cols,
        when(~is_accepted, build_rejection(BAD_REQUEST, TEXT_REQUIRED)).alias(
            "refusal"
        ),
        when(is_accepted, utterance).alias("utterance"),
    )


def synthesize_requests(
    requests: DataFrame,
    synthesizer_factory: engines.SynthesizerFactory,
    key: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Replace each ``utterance`` with its synthesis result. Null utterances are not synthesised.

    Adds ``started_at``, ``finished_at``, ``engine_error``, ``content`` and ``size_bytes``. An
    exception during synthesis fails only that request. An engine initialisation error fails the
    task, so no request is recorded as failed without being attempted.

    Synthesis is expensive relative to row size, so rows are repartitioned by ``key`` into
    ``num_partitions`` partitions (default: the shuffle partition count). This also limits the load
    on a hosted engine. Every action on the result reruns synthesis, so write it once and derive
    downstream results from that output.
    """
    num_partitions = num_partitions or shuffle_partitions(requests.sparkSession)
    schema = StructType([*requests.drop("utterance").schema, *ATTEMPT])
    return (
        requests.repartition(num_partitions, key)
        .mapInArrow(speaker(synthesizer_factory), schema)
        .withColumn("size_bytes", byte_size(col("content")))
    )


def speaker(
    synthesizer_factory: engines.SynthesizerFactory,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function that `synthesize_requests` runs on each partition."""
    attempt_names = ATTEMPT.names

    def try_synthesize(
        synthesize: engines.Synthesizer, utterance: engines.Utterance | None
    ) -> tuple:
        started_at = time.time_ns() // 1_000
        error = None
        audio = None
        try:
            if utterance is not None and (result := synthesize(utterance)) is not None:
                audio = bytes(memoryview(result))
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}".encode(errors="replace")
        return started_at, time.time_ns() // 1_000, error, audio

    def build_batch(requests: pa.RecordBatch, attempts: list[tuple]) -> pa.RecordBatch:
        inputs = requests.drop_columns("utterance")
        columns = [*inputs.columns, *map(pa.array, zip(*attempts), _ATTEMPT_TYPES)]
        return pa.RecordBatch.from_arrays(
            columns, [*inputs.column_names, *attempt_names]
        )

    def synthesize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        synthesize, emitted_rows = None, 0
        for batch in filter(len, batches):
            synthesize = synthesize or synthesizer_factory()
            attempts, buffered_bytes = [], 0
            for row_num, utterance in enumerate(
                batch.column("utterance").to_pylist(), start=1
            ):
                attempts.append(try_synthesize(synthesize, utterance))
                buffered_bytes += sys.getsizeof(attempts[-1][-1])
                if (
                    row_num == batch.num_rows
                    or buffered_bytes >= _AUDIO_BYTES_PER_BATCH
                    or attempts[-1][1] - attempts[0][0] >= _MICROS_PER_BATCH
                    or len(attempts)
                    >= max(_FIRST_BATCH_ROWS, emitted_rows * _BATCH_SHARE)
                ):
                    yield build_batch(
                        batch.slice(row_num - len(attempts), len(attempts)), attempts
                    )
                    emitted_rows += len(attempts)
                    attempts, buffered_bytes = [], 0

    return synthesize_partition
