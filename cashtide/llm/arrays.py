"""NumPy and Arrow helpers for the work inside a task."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from typing import NamedTuple
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 * 1024**2
LOWER, UPPER, MARK, DIGIT, SPACE, PUNCTUATION, SYMBOL = range(7)


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The numbers from each start up to its stop, one range after the other."""
    lengths = stops - starts
    return np.arange(lengths.sum()) + np.repeat(stops - np.cumsum(lengths), lengths)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists in a row, and the bounds of each list among them."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    offsets = (
        lists.offsets.to_numpy().astype(np.int64)
        if len(lists)
        else np.zeros(1, np.int64)
    )
    return lists.values[offsets[0] : offsets[-1]].to_numpy(), offsets - offsets[0]


def runs_to_binary(numbers: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each run of ``numbers`` as a binary value, uncopied. Those are gathered at the speed of copying memory."""
    buffers = [
        None,
        pa.py_buffer((bounds * numbers.itemsize).astype(np.int32)),
        pa.py_buffer(numbers),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def take_runs(
    numbers: np.ndarray, bounds: np.ndarray, chosen: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The ``chosen`` runs of ``numbers`` in a row, and their bounds, without making an index for every number."""
    _, offsets, content = (
        runs_to_binary(numbers, bounds).cast(pa.large_binary()).take(chosen).buffers()
    )
    taken_bounds = np.frombuffer(offsets, np.int64, len(chosen) + 1) // numbers.itemsize
    return np.frombuffer(content, numbers.dtype, taken_bounds[-1]), taken_bounds


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """For sorted rows, whether each differs from the one before it."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def run_offsets(rows: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Where each run of equal ``keys`` begins among sorted rows, and where the last one ends."""
    return np.append(
        np.flatnonzero(run_start_mask(*(rows[key].to_numpy() for key in keys))),
        len(rows),
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Sorted batches, cut anew so that no run of equal ``keys`` is divided."""
    unfinished = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*unfinished, batch])
        last_run = run_offsets(rows, keys)[-2]
        unfinished = [rows[last_run:]]
        if last_run:
            yield rows[:last_run]
    yield from unfinished


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit numbers over all others, with the constants of SplitMix64."""
    hashes = (hashes ^ (hashes >> 30)) * 0xBF58476D1CE4E5B9
    hashes = (hashes ^ (hashes >> 27)) * 0x94D049BB133111EB
    return hashes ^ (hashes >> 31)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Probabilities from log odds, without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def iter_text_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Runs of whole texts of about ``size`` bytes, which keep the arrays made from them small.

    When the last has been worked on, the memory of those arrays is released.
    """
    lengths = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(lengths)[:-1] // size)
    ).tolist()
    yield from map(slice, starts, [*starts[1:], len(texts)])
    release_memory()


def iter_batch_chunks(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """The batches cut into the :func:`text_chunks` of one column."""
    return (
        batch[rows] for batch in batches for rows in iter_text_slices(batch[column])
    )


def release_memory() -> None:
    """Hand freed memory back to the system. A Python worker outlives its task, and would keep its peak."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


class TokenisedTexts(NamedTuple):
    """The words of several texts. Those of text ``i`` are ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(texts: pa.Array) -> TokenisedTexts:
    """Split texts at ASCII white space. A null text has no words."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    return _dictionary_encode(lists.flatten(), lists)


def split_lines(texts: pa.Array) -> TokenisedTexts:
    """The lines of texts, as if they were words: without ASCII white space at their ends, and none of them empty."""
    lists = pc.split_pattern(texts.fill_null(""), "\n")
    return _dictionary_encode(pc.ascii_trim_whitespace(lists.flatten()), lists)


def _dictionary_encode(parts: pa.Array, lists: pa.Array) -> TokenisedTexts:
    is_word = pc.binary_length(parts).to_numpy() > 0
    encoded = parts.filter(is_word).dictionary_encode()
    bounds = lengths_to_offsets(is_word)[
        lengths_to_offsets(lists.value_lengths().to_numpy())
    ]
    return TokenisedTexts(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def code_points(text: str) -> np.ndarray:
    """The characters of a text as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def character_classes() -> np.ndarray:
    """The class of every code point. Letters without case count as ``LOWER``."""
    by_initial = {"L": LOWER, "M": MARK, "N": DIGIT, "Z": SPACE, "P": PUNCTUATION}
    names = map(category, map(chr, range(0x110000)))
    classes = np.fromiter(
        (UPPER if name == "Lu" else by_initial.get(name[0], SYMBOL) for name in names),
        np.uint8,
    )
    classes[code_points("\t\n\v\f\r")] = SPACE
    return classes
