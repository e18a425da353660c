"""Convert texts to sets of hashed word shingles."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cashtide.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    mix_hashes,
    split_words,
)

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


class ShingleSets(NamedTuple):
    """A batch of shingle sets. Set ``i`` is ``hashes[bounds[i]:bounds[i + 1]]``, sorted in ascending order."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def each(self) -> list[np.ndarray]:
        """Return one array of hashes per set."""
        return np.split(self.hashes, self.bounds[1:-1])

    def digests(self) -> np.ndarray:
        """Return a 128-bit digest per set, as two int64 values. Sets with equal digests are assumed to be equal."""
        return np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, self.each())), "<i8"
        ).reshape(-1, 2)


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return each text's distinct ``width``-word shingles as 64-bit hashes, after lowercasing ASCII letters.

    A text with fewer than ``width`` words yields a single shingle of all its words. Null or blank texts yield none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad between texts so that no shingle crosses a text boundary.
    starts = words.bounds + np.arange(len(words.bounds)) * width
    padded_hashes = np.zeros(starts[-1], np.uint64)
    padded_hashes[np.arange(len(words.codes)) + words.owners * width] = word_hashes[
        words.codes
    ]
    window_hashes = np.zeros(len(padded_hashes) - width + 1, np.uint64)
    for offset in range(width):
        window_hashes = (
            window_hashes * _ODD_MULTIPLIER
            + padded_hashes[offset : offset + len(window_hashes)]
        )
    window_hashes = mix_hashes(window_hashes).view(np.int64)

    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    sorted_shingles = [
        np.sort(window_hashes[start : start + count])
        for start, count in zip(starts.tolist(), shingle_counts.tolist())
    ]
    hashes = np.concatenate(sorted_shingles)
    is_first = run_start_mask(
        np.repeat(np.arange(len(shingle_counts)), shingle_counts), hashes
    )
    return ShingleSets(
        hashes[is_first],
        lengths_to_offsets(is_first)[lengths_to_offsets(shingle_counts)],
    )
