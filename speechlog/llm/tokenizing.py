"""Encode texts as token ids on executors, using a tokenizer file from the tokenizers library."""

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer

from speechlog.llm.words import iter_text_chunks, sanitize_text, tokenize_texts

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

ENCODED_SCHEMA = "doc_id long, n_tokens long, ids array<int>"

_REMEMBERED_WORDS = 2_000_000
# In scripts without spaces a word can be a whole paragraph, so the cache also needs a byte limit.
_REMEMBERED_BYTES = 128 << 20
_WORDS_PER_LINE = 100
_WORDS_PER_CALL = 20_000
_SPACING_PROBE = " One,  two's\tthree\n\n4 5.\r\nÉté\x0b\x0c(six) "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, defaulting to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise RuntimeError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return os.path.join(directory, name)


def encode_documents(
    documents: DataFrame, tokenizer_path: str, eos_id: int, by_word: bool = False
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and return ``doc_id``, ``n_tokens`` and ``ids``.

    Row order is preserved. Null text is treated as empty, duplicate rows and null ids are encoded
    normally, and other columns are ignored. The tokenizer file is read once, on the driver.

    Set ``by_word`` for a tokenizer that discards whitespace. Each distinct word is then encoded
    once per worker and cached, which produces the same ids several times faster.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder_cls = _WordEncoder if by_word else _TextEncoder
    probe = pa.array([_SPACING_PROBE])
    if by_word and encoder_cls(definition).encode(probe) != _TextEncoder(
        definition
    ).encode(probe):
        raise ValueError(
            f"{tokenizer_path} encodes white space, so it cannot work word by word"
        )
    # Workers retain broadcast values between tasks, so the encoder and its cache are reused.
    state_bc = documents.sparkSession.sparkContext.broadcast(
        SimpleNamespace(definition=definition, encoder=None)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = state_bc.value.encoder = state_bc.value.encoder or encoder_cls(
            state_bc.value.definition
        )
        for batch in batches:
            offset = 0
            for texts in iter_text_chunks(batch["text"], encoder.piece_bytes):
                ids = _append_eos(encoder.encode(texts), eos_id)
                columns = batch["doc_id"].slice(
                    offset, len(texts)
                ), ids.value_lengths().cast("int64")
                yield pa.record_batch([*columns, ids], ["doc_id", "n_tokens", "ids"])
                offset += len(texts)

    texts_df = documents.select(
        documents["doc_id"].cast("long"), sanitize_text("text").alias("text")
    )
    return texts_df.mapInArrow(encode_batches, ENCODED_SCHEMA)


def _append_eos(id_lists: pa.ListArray, eos_id: int) -> pa.ListArray:
    offsets = id_lists.offsets.to_numpy()
    ids = np.insert(id_lists.values.to_numpy(), offsets[1:], eos_id)
    return pa.ListArray.from_arrays(
        offsets + np.arange(len(offsets), dtype=np.int32), ids
    )


class _TextEncoder:
    """Encoder that passes full texts to the tokenizer."""

    piece_bytes = 1 << 20

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(self._ids(texts.to_pylist()), pa.list_(pa.int32()))

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


class _WordEncoder(_TextEncoder):
    """Encoder that caches token ids per word and clears the cache when it exceeds its limits."""

    piece_bytes = 8 << 20

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        # Words never contain a newline, so a dedicated newline token can delimit each word's ids.
        self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._break_id = self._tokenizer.token_to_id("\n")
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = tokenize_texts(texts)
        ids = self._look_up(words.vocabulary.cast(pa.string())).take(words.codes)
        word_offsets = np.append(0, np.cumsum(words.counts()))
        return pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.int32()))

    def _look_up(self, vocabulary: pa.Array) -> pa.ListArray:
        cache_bytes = self._words.nbytes + self._word_ids.nbytes
        if len(self._words) > _REMEMBERED_WORDS or cache_bytes > _REMEMBERED_BYTES:
            self._forget()
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        misses = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))

        batches = (
            misses.slice(i, _WORDS_PER_CALL)
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        self._word_ids = pa.concat_arrays(
            [self._word_ids, *map(self._encode_words, batches)]
        )
        self._words = pa.concat_arrays([self._words, misses])
        return self._word_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        word_strings = words.to_numpy(zero_copy_only=False)
        starts = range(0, len(word_strings), _WORDS_PER_LINE)
        lines = [
            "\n".join(word_strings[i : i + _WORDS_PER_LINE]) + "\n" for i in starts
        ]
        ids = np.fromiter(chain.from_iterable(self._ids(lines)), np.int32)
        delimiter_indices = np.flatnonzero(ids == self._break_id)
        offsets = np.append(0, delimiter_indices - np.arange(len(words))).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, ids[ids != self._break_id])
