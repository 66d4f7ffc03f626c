"""Vectorised subword hashing over a whole vocabulary."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from speechlog.llm.words import HASH_MULTIPLIER, mix_hash_bits


@dataclass(frozen=True)
class WordCodePoints:
    """Code points of space-padded words (``points``) and the word index of each (``owns``)."""

    points: np.ndarray
    owns: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> Self:
        """Convert an array of words to code points."""
        joined = "".join(f" {word} " for word in words.to_numpy(zero_copy_only=False))
        word_indices = np.repeat(
            np.arange(len(words)), pc.utf8_length(words).to_numpy() + 2
        )
        return cls(np.frombuffer(joined.encode("utf-32-le"), "<u4"), word_indices)

    def ngrams(self, max_n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices and hashes of the character n-grams for each n from 2 to ``max_n``."""
        hashes = self.points * HASH_MULTIPLIER
        for offset in range(1, max_n):
            hashes = (hashes[:-1] + self.points[offset:]) * HASH_MULTIPLIER
            within_word = self.owns[:-offset] == self.owns[offset:]
            yield self.owns[offset:][within_word], mix_hash_bits(hashes[within_word])

    def stems(self, lengths: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return word indices and hashes for every alphanumeric run and its prefixes (stems).

        A run produces one stem for each value in ``lengths`` up to its own length. Stems are hashed
        differently from full runs, so the two never match.
        """
        boundaries = np.diff(np.char.isalnum(self.points.view("<U1")).astype(np.int8))
        starts = np.flatnonzero(boundaries > 0) + 1
        ends = np.flatnonzero(boundaries < 0) + 1
        run_start = np.zeros(len(self.points), np.uint64)
        run_start[starts] = starts
        pos_in_run = np.arange(
            len(self.points), dtype=np.uint64
        ) - np.maximum.accumulate(run_start)
        hash_sums = np.cumsum(
            mix_hash_bits((pos_in_run << np.uint64(21)) + self.points)
        )

        word_indices = [self.owns[starts]]
        hashes = [~(hash_sums[ends - 1] - hash_sums[starts - 1])]
        for length in lengths:
            stem_starts = starts[ends - starts >= length]
            word_indices.append(self.owns[stem_starts])
            hashes.append(
                hash_sums[stem_starts + length - 1] - hash_sums[stem_starts - 1]
            )
        return np.concatenate(word_indices), np.concatenate(hashes)
