"""Encode texts with a ``tokenizers`` vocabulary, caching token ids per word to avoid repeated tokenisation."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cashtide.llm.arrays import (
    lengths_to_offsets,
    release_memory,
    split_words,
    take_runs,
)

_WORDS_PER_CALL = 256
_PROBE_TEXT = " It's  a\tProbe,\n\nof 12 3 \u0301words ... \r\n'll\vÉnd?!\f. "
# Latin-1 letters, which lowercase identically in every Unicode version, and trailing punctuation.
_LETTERS, _MARKS = "[A-Za-zÀ-ÖØ-öø-ÿ]+", "[!#$%&*,.:;?]+"


class BatchEncoder:
    """Encodes batches of texts exactly as the tokenizer does, without special tokens or truncation.

    Some tokenizers lowercase, drop whitespace, split letters from punctuation and mark word ends. For those,
    a text's ids are the concatenated ids of its words, so an LRU cache of about ``memory`` words is used
    and only cache misses are tokenised. Any other tokenizer encodes the full texts.
    """

    def __init__(self, tokenizer_json: str, memory: int = 1_000_000) -> None:
        # Spark allocates a single core to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        probe_words = " ".join(
            _normalize_words(pa.array(_PROBE_TEXT.split())).to_pylist()
        ).split()
        self._by_words = bool(suffix) and self._ids(_PROBE_TEXT) == sum(
            map(self._ids, probe_words), []
        )
        self._memory = memory
        self._words = pa.array([], pa.string())
        self._word_ids = np.empty(0, np.uint32)
        self._lengths = np.empty(0, np.int32)
        self._idle = np.empty(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text. Null texts are treated as empty."""
        if not self._by_words:
            encoded = [
                np.array(self._ids(text or ""), np.uint32) for text in texts.to_pylist()
            ]
            return np.concatenate(encoded), lengths_to_offsets(list(map(len, encoded)))
        # Arrow and NumPy cannot reuse each other's freed memory, so release it to keep their peaks from adding up.
        release_memory()
        raw_words = split_words(texts)
        words = split_words(_normalize_words(raw_words.distinct.cast(pa.string())))
        release_memory()
        cache_indices = self._recall(words.distinct)[words.codes]
        release_memory()
        token_ids, offsets = _expand_word_tokens(
            self._word_ids,
            lengths_to_offsets(self._lengths),
            cache_indices,
            words.bounds,
        )
        return _expand_word_tokens(
            token_ids, offsets, raw_words.codes, raw_words.bounds
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _recall(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, tokenising and caching any that are missing."""
        if len(self._words) > self._memory:
            self._forget_idle_words()
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        self._idle += 1
        self._idle[hits] = 0
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        is_alphabetic = pc.match_substring_regex(
            words.take(misses), f"^{_LETTERS}$"
        ).to_numpy(zero_copy_only=False)
        for subset, tokenise in (
            (misses[is_alphabetic], self._tokenise_plain),
            (misses[~is_alphabetic], self._tokenise),
        ):
            cache_indices[subset] = len(self._words) + np.arange(len(subset))
            self._learn(words.take(subset), tokenise)
        return cache_indices

    def _learn(
        self,
        words: pa.Array,
        tokenise: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
    ) -> None:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        encoded_batches = (
            tokenise(word_list[start : start + _WORDS_PER_CALL])
            for start in range(0, len(word_list), _WORDS_PER_CALL)
        )
        token_ids, lengths = zip((self._word_ids, self._lengths), *encoded_batches)
        self._words = pa.concat_arrays([self._words, words])
        self._word_ids, self._lengths = np.concatenate(token_ids), np.concatenate(
            lengths, dtype=np.int32
        )
        self._idle = np.concatenate([self._idle, np.zeros(len(words), np.int32)])

    def _tokenise(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each word."""
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32), np.bincount(
            np.array(encoding.word_ids, int), minlength=len(words)
        )

    def _tokenise_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenise alphabetic words at half the cost of :meth:`_tokenise` by splitting on end-of-word tokens."""
        token_ids = np.array(self._ids(" ".join(words)), np.uint32)
        word_ends = np.flatnonzero(self._ends_word[token_ids])
        return (
            (token_ids, np.diff(word_ends, prepend=-1))
            if len(word_ends) == len(words)
            else self._tokenise(words)
        )

    def _forget_idle_words(self) -> None:
        keep_mask = np.zeros(len(self._words), bool)
        keep_mask[np.argsort(self._idle, kind="stable")[: self._memory * 3 // 4]] = True
        self._words, self._word_ids = (
            self._words.filter(keep_mask),
            self._word_ids[np.repeat(keep_mask, self._lengths)],
        )
        self._lengths, self._idle = self._lengths[keep_mask], self._idle[keep_mask]


def _normalize_words(raw_words: pa.Array) -> pa.Array:
    """Lowercase Latin-1 alphabetic words and split off their trailing punctuation to reduce cache misses."""
    normalised = pc.utf8_lower(
        pc.replace_substring_regex(raw_words, f"{_MARKS}$", r" \0")
    )
    return pc.if_else(
        pc.match_substring_regex(raw_words, f"^{_LETTERS}({_MARKS})?$"),
        normalised,
        raw_words,
    )


def _expand_word_tokens(
    token_ids: np.ndarray,
    offsets: np.ndarray,
    words: np.ndarray,
    text_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the word indices in ``words`` into token ids and per-text offsets, using per-word ids and offsets."""
    expanded_ids, word_offsets = take_runs(token_ids, offsets, words)
    return expanded_ids, word_offsets[text_offsets]
