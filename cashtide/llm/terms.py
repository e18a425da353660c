"""Per-text term counts, where terms are words and their stems, each identified by a 64-bit hash."""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cashtide.llm.arrays import (
    DIGIT,
    UPPER,
    lengths_to_offsets,
    character_classes,
    code_points,
    mix_hashes,
)

# Prefix stemming is language-independent and lets word forms absent from the examples still match.
STEM_LENGTHS = (4, 5)

_HASH_BASE = 0x9E3779B97F4A7C15


class TermCounts(NamedTuple):
    """Term counts in CSR layout: text ``i`` has ``terms[bounds[i]:bounds[i + 1]]`` with the matching ``counts``."""

    terms: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The text index of each entry."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def of_texts(self, start: int, stop: int) -> TermCounts:
        """Return the counts for the texts in the range ``[start, stop)``."""
        entries = slice(self.bounds[start], self.bounds[stop])
        return TermCounts(
            self.terms[entries],
            self.counts[entries],
            self.bounds[start : stop + 1] - entries.start,
        )


def sublinear_tf(counts: np.ndarray) -> np.ndarray:
    """Return the log-scaled term frequency."""
    return 1 + np.log(counts)


def term_hash(term: str) -> int:
    """Hash a lowercase word, or a stem written with a trailing ``*``."""
    polynomial = sum(
        ord(char) * pow(_HASH_BASE, position, 2**64)
        for position, char in enumerate(term)
    )
    return int(mix_hashes(np.array([polynomial % 2**64], np.uint64)).view(np.int64)[0])


def count_terms(
    texts: pa.Array, known_stems: pa.Array | None = None
) -> tuple[np.ndarray, TermCounts]:
    """Return each term's :func:`term_hash` and the per-text counts. Stems are restricted to ``known_stems`` if given.

    Every word (a lowercased run of letters and digits) is a term.
    """
    texts = texts.fill_null("")
    chars = _lower_case_table()[code_points(" ".join(["", *texts.to_pylist(), ""]))]
    starts, stops = (1 + np.flatnonzero(np.diff(chars > 0))).reshape(-1, 2).T
    words = pa.array(_hash_words(chars, starts)).dictionary_encode()
    word_codes = words.indices.to_numpy()
    occurrences = np.empty(len(words.dictionary), np.int64)
    occurrences[word_codes] = np.arange(len(word_codes))
    text_offsets = np.searchsorted(
        starts, lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
    )
    text_keys = np.repeat(np.arange(len(texts)) << 32, np.diff(text_offsets))

    hashes = [words.dictionary.to_numpy()]
    keys = [text_keys | word_codes]
    for length in STEM_LENGTHS:
        stems = _hash_stems(chars, starts[occurrences], stops[occurrences], length)
        if known_stems is not None:
            stems = pc.if_else(pc.is_in(stems, known_stems), stems, None)
        stems = stems.dictionary_encode()
        stem_codes = stems.indices.fill_null(-1).to_numpy()[word_codes]
        stemmed_indices = np.flatnonzero(stem_codes >= 0)
        keys.append(
            text_keys[stemmed_indices]
            | stem_codes[stemmed_indices] + sum(map(len, hashes))
        )
        hashes.append(stems.dictionary.to_numpy())
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << 32)
    return np.concatenate(hashes), TermCounts(keys & (2**32 - 1), counts, offsets)


@cache
def _lower_case_table() -> np.ndarray:
    """Build a lookup table from each code point to its lowercase form, or to 0 for non-word characters."""
    classes = character_classes()
    table = np.where(classes <= DIGIT, np.arange(len(classes), dtype=np.uint32), 0)
    table[classes == UPPER] = [
        ord(chr(code_point).lower()[0])
        for code_point in np.flatnonzero(classes == UPPER)
    ]
    return table


def _hash_words(chars: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash words using one polynomial over all characters, dividing each word's sum by the power at its start."""
    powers = np.full(len(chars), _HASH_BASE, np.uint64)
    powers.cumprod(out=powers)
    inverse_powers = powers[::-1][starts] * pow(_HASH_BASE, -len(chars) - 1, 2**64)
    powers *= chars
    return mix_hashes(np.add.reduceat(powers, starts) * inverse_powers).view(np.int64)


def _hash_stems(
    chars: np.ndarray, starts: np.ndarray, stops: np.ndarray, length: int
) -> pa.Array:
    """Hash each word's stem of ``length`` characters, returning null for shorter words."""
    polynomials = np.full(len(starts), ord("*"), np.uint64)
    for position in reversed(range(length)):
        polynomials = polynomials * _HASH_BASE + chars.take(
            starts + position, mode="clip"
        )
    return pa.array(
        mix_hashes(polynomials).view(np.int64), mask=stops - starts < length
    )
