"""Build and search one segment of a length-stratified inverted index.

BM25 depends on document length only through an integer *normaliser*. Documents with the same normaliser
form a *stratum*. Within a stratum, all postings of a term with the same term frequency have the same impact,
so they are stored as one run whose impact is computed once. The run with the highest frequency comes first
and gives an upper bound for the others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cashtide.llm.arrays import (
    TokenisedTexts,
    lengths_to_offsets,
    flatten_lists,
    concat_ranges,
    run_start_mask,
    split_words,
    iter_text_slices,
)

# Matches runs of ASCII letters, ASCII digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SEGMENT_SCHEMA = (
    "segment long, term string, documents long, "
    "strata array<struct<stratum: int, normaliser: long, tfs: array<int>, runs: array<array<long>>>>"
)

_TERM_BYTES = np.frombuffer(
    bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower(),
    np.uint8,
)


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring in integer arithmetic, with k1 in tenths and b in hundredths."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100 percent"
            )

    def normalisers(
        self, doc_lengths: np.ndarray, documents: int, terms: int
    ) -> np.ndarray:
        """Return length normalisers (100 at the mean length), given the corpus totals ``documents`` and ``terms``."""
        return (
            100
            - self.b_percent
            + self.b_percent * doc_lengths.astype(object) * documents // terms
        ).astype(np.int64)

    def impact(self, tf: str, normaliser: str) -> str:
        """Return SQL for the score per unit of weight of a term with frequency ``tf``, at most one million."""
        return (
            f"(1000000000L * {tf}) DIV (1000L * {tf} + {self.k1_tenths} * {normaliser})"
        )

    @staticmethod
    def weight(doc_freq: str, documents: int) -> str:
        """Return SQL for the IDF, in thousandths, of a term that occurs in ``doc_freq`` of the ``documents``."""
        return f"floor(1000 * ln({2 * documents + 2}D / (2 * {doc_freq} + 1)))"


def split_terms(texts: pa.Array) -> TokenisedTexts:
    """Tokenise each text into matches of :data:`TERM_PATTERN`, lowercasing ASCII letters."""
    compact = pa.concat_arrays([texts])
    validity, offsets, data = compact.buffers()
    normalised = pa.py_buffer(_TERM_BYTES[np.frombuffer(data, np.uint8)])
    return split_words(
        pa.Array.from_buffers(
            compact.type, len(compact), [validity, offsets, normalised]
        )
    )


def count_terms(texts: pa.Array) -> np.ndarray:
    """Count the matches of :data:`TERM_PATTERN` in each text. Null texts have a count of zero."""
    compact = pa.concat_arrays([texts.fill_null("")])
    offsets = lengths_to_offsets(pc.binary_length(compact).to_numpy())
    in_term = _TERM_BYTES[
        np.frombuffer(compact.buffers()[2], np.uint8)[: offsets[-1]]
    ] != ord(" ")
    prev_in_term = np.append(False, in_term)
    prev_in_term[offsets] = False
    return np.diff(
        np.searchsorted(np.flatnonzero(in_term & ~prev_in_term[:-1]), offsets)
    )


def build_segment(docs: pa.Table, bm25: Bm25, documents: int, terms: int) -> pa.Table:
    """Build one :data:`SEGMENT_SCHEMA` row per term from the ``doc_id`` and ``text`` of one ``segment``.

    Rows with duplicate ids go to separate strata, so ids are unique within a stratum.
    """
    doc_ids = docs["doc_id"].to_numpy()
    vocabulary, term_codes, doc_indices, tfs = _build_postings(
        docs["text"].combine_chunks()
    )
    doc_lengths = np.bincount(doc_indices, tfs, len(doc_ids)).astype(np.int64)
    stratum_keys = np.column_stack(
        [bm25.normalisers(doc_lengths, documents, terms), _occurrence_indices(doc_ids)]
    )
    stratum_keys, strata = np.unique(stratum_keys, axis=0, return_inverse=True)

    list_keys = term_codes.astype(np.int64) * len(stratum_keys) + strata[doc_indices]
    order = np.lexsort((-tfs, list_keys))
    list_keys = list_keys[order]
    tfs = tfs[order]
    doc_indices = doc_indices[order]
    run_starts = np.flatnonzero(run_start_mask(list_keys, tfs))
    list_starts = np.flatnonzero(run_start_mask(list_keys[run_starts]))
    list_terms, list_strata = np.divmod(
        list_keys[run_starts[list_starts]], len(stratum_keys)
    )
    fields = {
        "stratum": list_strata.astype(np.int32),
        "normaliser": stratum_keys[list_strata, 0],
        "tfs": _to_list_array(pa.array(tfs[run_starts]), list_starts),
        "runs": _to_list_array(
            _to_list_array(pa.array(doc_ids[doc_indices]), run_starts), list_starts
        ),
    }
    by_stratum = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.table(
        {
            "segment": pa.repeat(docs["segment"][0], len(vocabulary)),
            "term": vocabulary.cast(pa.string()),
            "documents": np.bincount(term_codes),
            "strata": _to_list_array(
                by_stratum, np.flatnonzero(run_start_mask(list_terms))
            ),
        }
    )


class SegmentSearch:
    """Top-k search over a segment's posting lists for a batch of queries. ``postings_read`` counts scanned postings.

    Each list has a ``stratum``, the ``queries`` containing its term, and the ``impacts`` and ``runs`` of ids.
    """

    def __init__(self, posting_lists: pa.Table) -> None:
        self._strata = posting_lists["stratum"].to_numpy()
        self._impacts, self._list_bounds = flatten_lists(posting_lists["impacts"])
        doc_ids, self._run_bounds = flatten_lists(
            pc.list_flatten(posting_lists["runs"])
        )
        encoded_ids = pa.array(doc_ids).dictionary_encode()
        strata = np.repeat(
            self._strata.astype(np.int64), np.diff(self._run_bounds[self._list_bounds])
        )
        stratum_doc_keys = pa.array(
            strata << 32 | encoded_ids.indices.to_numpy()
        ).dictionary_encode()
        self._members = stratum_doc_keys.indices.to_numpy()
        self._ids = encoded_ids.dictionary.to_numpy()[
            stratum_doc_keys.dictionary.to_numpy() % 2**32
        ]

        queries, offsets = flatten_lists(posting_lists["queries"])
        order = np.argsort(queries)
        self._queries = queries[order]
        self._query_lists = np.repeat(np.arange(len(posting_lists)), np.diff(offsets))[
            order
        ]
        self.postings_read = 0

    def best(
        self,
        query: int,
        strata: np.ndarray,
        upper_bounds: np.ndarray,
        floor: int,
        k: int,
    ) -> tuple[np.ndarray, ...]:
        """Return the ids and scores of the query's top ``k`` documents in ``strata`` that score at least ``floor``.

        Strata are scanned in descending order of upper bound, stopping once none can reach the kth score.
        """
        list_indices = self._query_lists[
            slice(*np.searchsorted(self._queries, [query, query + 1]))
        ]
        pending, batch_size, (doc_ids, scores) = (
            np.argsort(-upper_bounds),
            1,
            np.empty((2, 0), np.int64),
        )
        while len(pending := pending[upper_bounds[pending] >= floor]):
            batch_scores = self._add_up(
                list_indices[
                    np.isin(self._strata[list_indices], strata[pending[:batch_size]])
                ]
            )
            candidates = np.flatnonzero(batch_scores >= floor)
            doc_ids = np.append(doc_ids, self._ids[candidates])
            scores = np.append(scores, batch_scores[candidates])
            top_k = np.lexsort((doc_ids, -scores))[:k]
            doc_ids = doc_ids[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            if len(top_k) == k:
                floor = scores[-1]
        return doc_ids, scores

    def _add_up(self, list_indices: np.ndarray) -> np.ndarray:
        runs = concat_ranges(
            self._list_bounds[list_indices], self._list_bounds[list_indices + 1]
        )
        starts = self._run_bounds[runs]
        stops = self._run_bounds[runs + 1]
        postings = concat_ranges(starts, stops)
        scores = np.zeros(len(self._ids), np.int64)
        np.add.at(
            scores,
            self._members[postings],
            np.repeat(self._impacts[runs], stops - starts),
        )
        self.postings_read += len(postings)
        return scores


def _build_postings(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and each posting's term code, document index and term frequency."""
    terms, doc_indices, tfs = [], [], []
    for chunk in iter_text_slices(texts):
        words = split_terms(texts[chunk])
        keys, counts = np.unique(words.owners << 32 | words.codes, return_counts=True)
        terms.append(
            pa.DictionaryArray.from_arrays(
                (keys % 2**32).astype(np.int32), words.distinct
            )
        )
        doc_indices.append(chunk.start + (keys >> 32))
        tfs.append(counts)
    encoded = pa.chunked_array(terms).unify_dictionaries().combine_chunks()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        *(np.concatenate(arrays, dtype=np.int32) for arrays in (doc_indices, tfs)),
    )


def _occurrence_indices(ids: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each id."""
    order = np.argsort(ids, kind="stable")
    occurrences = np.empty(len(ids), np.int64)
    occurrences[order] = np.arange(len(ids)) - np.searchsorted(ids[order], ids[order])
    return occurrences


def _to_list_array(values: pa.Array, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.append(starts, len(values)), values)
