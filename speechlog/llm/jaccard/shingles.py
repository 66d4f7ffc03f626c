"""Word shingle sets for texts, and settings for the Jaccard similarity join between them."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from speechlog.llm.words import apply_text_udf, tokenize_texts, struct_array


@dataclass(frozen=True)
class JoinSettings:
    """Similarity threshold and partitioning settings for the Jaccard join.

    Two sets of ``shingle_words``-word shingles are linked if their Jaccard similarity is at least
    ``percent`` percent. The other settings only affect performance: a region is split around up to
    ``pivots`` of its members until it has at most ``slice_size`` members, and a task compares two
    slices of about that many sets and ``slice_shingles`` shingles each.
    """

    percent: int = 80
    shingle_words: int = 5
    pivots: int = 8
    slice_size: int = 256
    slice_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")
        if (
            min(self.shingle_words, self.pivots, self.slice_size, self.slice_shingles)
            < 1
        ):
            raise ValueError("sizes and counts must be positive")

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between linked sets."""
        return (100 - self.percent) / 100

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of shingles a set of this size must share to be linked."""
        return -(-size * self.percent // 100)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle; a text with no words yields none.
    """
    words = tokenize_texts(pc.ascii_lower(texts))
    word_counts = words.counts()
    is_start = words.remaining() >= np.minimum(word_counts, width)[words.rows]
    end_offsets = np.cumsum(np.bincount(words.rows[is_start], minlength=len(texts)))
    hashes = words.window_hashes(width)[is_start].view(np.int64)
    return [
        _sorted_unique(text_hashes)
        for text_hashes in np.split(hashes, end_offsets)[:-1]
    ]


def shingle_sketch(
    text: Column | str, width: int, prefix_length: Callable[[int], int]
) -> Column:
    """Summarize a shingle set as a struct of ``size``, ``fingerprint`` and smallest ``shingles``.

    ``prefix_length`` maps the set size to the number of hashes to keep. The fingerprint is a
    128-bit hash of the full set, or null if the set is empty.
    """

    def compute_sketches(texts: pa.Array) -> pa.StructArray:
        sets = compute_shingle_sets(texts, width)
        digests = [
            xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets
        ]
        return struct_array(
            size=pa.array(map(len, sets), pa.int64()),
            fingerprint=pa.array(digests, pa.binary()),
            shingles=pa.array(
                [s[: prefix_length(len(s))] for s in sets], pa.list_(pa.int64())
            ),
        )

    return apply_text_udf(
        compute_sketches, "size long, fingerprint binary, shingles array<long>", text
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
