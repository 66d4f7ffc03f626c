"""Text tokenization inside Spark tasks, in chunks of a few megabytes.

A word is a run of characters other than ASCII whitespace. Expensive computations run once per
distinct word in a chunk, and the results are mapped back to the tokens by array indexing.
"""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from speechlog.session import session_settings

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

CHUNK_BYTES = 3 << 20

# 2**64 divided by the golden ratio: an odd multiplier with well-distributed bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sanitize_text(text: Column | str) -> Column:
    """Make a text column safe for Arrow: replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts, each at most ``chunk_bytes`` excluding its first text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
    for start, stop in pairwise([0, *boundaries, len(texts)]):
        yield texts[start:stop]
        # Workers are reused across tasks and would otherwise retain their largest chunk's memory.
        pa.default_memory_pool().release_unused()


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches to about one chunk, since larger batches only use more memory."""
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES)}
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to a text column in chunks. It must return one value per input text."""

    @arrow_udf(result_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_text_chunks(texts)])

    return apply_in_chunks(sanitize_text(text))


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine named arrays of equal length into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix_hash_bits(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values so that any slice of their bits can serve as a bucket index."""
    values = (values ^ (values >> np.uint64(32))) * HASH_MULTIPLIER
    values = (values ^ (values >> np.uint64(29))) * HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


@dataclass(frozen=True)
class TokenizedTexts:
    """The dictionary-encoded tokens of ``n_texts`` texts, in their original order.

    Token ``i`` is the word ``vocabulary[codes[i]]`` and belongs to text ``rows[i]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    n_texts: int

    def counts(self) -> np.ndarray:
        """Return the token count of each text."""
        return np.bincount(self.rows, minlength=self.n_texts)

    def totals(self, word_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``word_values``, which has one value per vocabulary entry, over each text's tokens."""
        return np.bincount(self.rows, np.asarray(word_values)[self.codes], self.n_texts)

    def remaining(self) -> np.ndarray:
        """Return the number of tokens from each token (inclusive) to the end of its text."""
        return np.cumsum(self.counts())[self.rows] - np.arange(len(self.rows))

    def window_hashes(self, width: int) -> np.ndarray:
        """Return a 64-bit hash of the ``width``-gram starting at each token, truncated at its text's end."""
        positions = np.arange(len(self.rows)) + self.rows * (width - 1)
        num_windows = len(self.rows) + self.n_texts * (width - 1)
        padded = np.zeros(num_windows + width, np.uint64)
        padded[positions] = hash_strings(self.vocabulary)[self.codes]
        hashes = np.zeros(num_windows, np.uint64)
        for offset in range(width):
            hashes += padded[offset : offset + num_windows]
            hashes *= HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        return hashes[positions]


def tokenize_texts(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. The input must not contain nulls."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    rows = np.repeat(
        np.arange(len(texts)), pc.list_value_length(token_lists).to_numpy()
    )
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = (
        tokens if non_empty.all() else tokens.filter(non_empty)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), rows[non_empty], len(texts)
    )
