"""Compression-based language identification.

A text compresses best with a dictionary built from its own language. Each language has a Zstandard
raw-content dictionary. Every text is compressed with each one, and the smallest output determines the
prediction. Predictions with a narrow margin are not accepted.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtide.functions.expressions import derive, literal, aliased_columns
from cashtide.llm.arrays import (
    MARK,
    UPPER,
    character_classes,
    code_points,
    iter_text_slices,
)
from cashtide.llm.frames import (
    TEXT_EXPR,
    top_n_per_key,
    limit_arrow_batch_size,
    ship_library,
    stored,
    with_struct_fields,
)
from cashtide.session import spread

UNDETERMINED = "und"
MAX_LANGUAGES = 512

# Long texts would mostly match themselves instead of the dictionary, so compress in frames of this many words.
_FRAME_WORDS = 1000
# Zstandard only compresses a frame if that saves several bytes. This padding lets even a one-word frame qualify.
_FRAME_END = bytes(32)
_LETTER_PATTERN = literal(r"\p{L}")
_NON_LETTER_PATTERN = literal(r"[^\p{L}\p{M}]+")
_PREDICTION_SCHEMA = "lang_pred string, score double, accepted boolean"


def fit_dictionaries(
    examples: DataFrame, max_examples: int = 500, dictionary_bytes: int = 32 * 1024
) -> dict[str, bytes]:
    """Build a dictionary for each ``lang`` from the words with the highest document frequency.

    The most frequent words go last, where they are cheapest to reference. Frequencies come from the full
    ``text`` of up to ``max_examples`` examples per language, sampled as the distinct texts with the smallest
    hashes. Duplicates and rows with no language or no letters have no effect. More than :data:`MAX_LANGUAGES`
    languages raises ``ValueError``, which bounds the broadcast size. Languages are ordered by their number
    of distinct texts, descending.
    """
    labelled = (
        examples.selectExpr("string(lang) AS lang", f"{TEXT_EXPR} AS text")
        .where(f"lang IS NOT NULL AND text RLIKE {_LETTER_PATTERN}")
        .transform(derive, draw="xxhash64(text)")
    )
    text_hashes = stored(labelled.select("lang", "draw").distinct())
    language_counts = (
        text_hashes.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"The examples name more than {MAX_LANGUAGES} languages")
    sampled_hashes = top_n_per_key(text_hashes, "lang", "draw", max_examples)
    sampled_examples = labelled.join(
        F.broadcast(sampled_hashes), ["lang", "draw"], "semi"
    ).distinct()
    words_expr = (
        f"explode(array_distinct(split(lower(text), {_NON_LETTER_PATTERN}))) AS word"
    )
    frequency_window = "PARTITION BY lang ORDER BY texts DESC, xxhash64(word), word ROWS UNBOUNDED PRECEDING"
    contents = (
        sampled_examples.selectExpr("lang", words_expr)
        .where(f"octet_length(word) BETWEEN 1 AND {dictionary_bytes - 1}")
        .groupBy("lang", "word")
        .agg(*aliased_columns(texts="count(*)"))
        .transform(
            derive, filled=f"sum(octet_length(word) + 1) OVER ({frequency_window})"
        )
        .where(f"filled <= {dictionary_bytes}")
        .groupBy("lang")
        .agg(
            *aliased_columns(
                content="array_join(sort_array(collect_list(struct(filled, word)), false).word, ' ')"
            )
        )
    )
    content_by_lang = dict(contents.collect())
    return {
        lang: f" {content_by_lang[lang]} ".encode()
        for lang, _ in language_counts
        if lang in content_by_lang
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Predict the language of each ``text``, adding ``lang_pred``, ``score`` and ``accepted`` columns.

    The full text is compressed as lowercase words without digits or punctuation. ``score`` is the margin,
    from 0 to 1: the fraction of bytes that the best dictionary saves over the second best or over no
    dictionary, whichever compresses better. ``accepted`` is true if the margin is at least ``min_margin``.

    Null texts and texts without letters get ``und`` with score 0 and are not accepted. The same applies to all
    texts if there are no dictionaries. Ties resolve to the first language, with score 0.
    Returns one row per input row, including duplicates, so empty input produces empty output. Other columns pass
    through unless named like an output column. Sets an Arrow batch byte limit on the session if it has none.
    """
    ship_library(docs.sparkSession)
    limit_arrow_batch_size(docs.sparkSession)
    languages = list(dictionaries)
    broadcast_dictionaries = docs.sparkSession.sparkContext.broadcast(
        tuple(dictionaries[language] for language in languages)
    )

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def classify(texts: pa.Array) -> pa.Array:
        compressors = _build_compressors(broadcast_dictionaries.value)
        text_values = (
            text
            for chunk in iter_text_slices(texts)
            for text in texts[chunk].to_pylist()
        )
        predictions = [
            _select_best_dictionary(text, compressors) for text in text_values
        ]
        labels = pa.array(
            [
                UNDETERMINED if best_index is None else languages[best_index]
                for best_index, _ in predictions
            ],
            pa.string(),
        )
        margins = pa.array([margin for _, margin in predictions], pa.float64())
        accepted = pa.array(
            [
                best_index is not None and margin >= min_margin
                for best_index, margin in predictions
            ],
            pa.bool_(),
        )
        return pa.StructArray.from_arrays(
            [labels, margins, accepted], ["lang_pred", "score", "accepted"]
        )

    return with_struct_fields(spread(docs), classify(F.expr(TEXT_EXPR)))


@lru_cache(maxsize=1)
def _build_compressors(contents: tuple[bytes, ...]) -> list[zstandard.ZstdCompressor]:
    """Build one compressor per dictionary, followed by a baseline compressor with a blank dictionary."""
    # The fast strategy with a target length leaves literals uncompressed, so only matches reduce the frame size.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=5,
        window_log=17,
        hash_log=16,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    compressors = []
    for content in (*contents, b""):
        dictionary = zstandard.ZstdCompressionDict(
            content.rjust(8), zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compressors.append(
            zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
        )
    return compressors


def _select_best_dictionary(
    text: str | None, compressors: list[zstandard.ZstdCompressor]
) -> tuple[int | None, float]:
    """Return the index of the best dictionary (``None`` if none applies) and its margin."""
    frames = _split_into_frames(text or "")
    if not frames or len(compressors) == 1:
        return None, 0.0
    compressed_sizes = [
        sum(len(compressor.compress(frame)) for frame in frames)
        for compressor in compressors
    ]
    best_index = compressed_sizes.index(min(compressed_sizes[:-1]))
    best_size = compressed_sizes.pop(best_index)
    return best_index, max(0.0, 1 - best_size / min(compressed_sizes))


def _split_into_frames(text: str) -> list[bytes]:
    """Split the text into frames of lowercase words, or return an empty list if it has no letters.

    Words are deduplicated within a frame, since repeats would match themselves under any dictionary and only add noise.
    """
    characters = code_points(text.lower())
    classes = character_classes()[characters]
    if not (classes <= UPPER).any():
        return []
    words = (
        np.where(classes <= MARK, characters, ord(" "))
        .tobytes()
        .decode("utf-32-le")
        .encode()
        .split()
    )
    chunks = (
        words[start : start + _FRAME_WORDS]
        for start in range(0, len(words), _FRAME_WORDS)
    )
    return [b" ".join([b"", *dict.fromkeys(chunk), _FRAME_END]) for chunk in chunks]
