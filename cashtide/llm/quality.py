"""A text quality classifier: an additive model over document-level features.

The features need no word lists, so they work for any language with space-separated words. The model
is a set of small lookup tables, so each feature's effect on the score can be inspected directly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtide.llm.additive import AdditiveModel, BoostingParams, fit_additive
from cashtide.llm.arrays import (
    DIGIT,
    LOWER,
    PUNCTUATION,
    SPACE,
    SYMBOL,
    UPPER,
    character_classes,
    code_points,
    run_start_mask,
    split_lines,
    split_words,
    iter_text_slices,
)
from cashtide.llm.frames import TEXT_EXPR, sample_labelled_documents, ship_library
from cashtide.session import spread

FEATURES = (
    "words",
    "mean_word_length",
    "longest_word",
    "letter_share",
    "upper_case_share",
    "digit_share",
    "space_share",
    "punctuation_share",
    "symbol_share",
    "sentences_per_word",
    "distinct_word_share",
    "top_word_share",
    "repeated_pair_share",
    "mean_line_length",
    "short_line_share",
    "finished_line_share",
    "repeated_line_share",
    "compressed_share",
)

_SHORT_LINE_LENGTH = 30
_SENTENCE_ENDS = ".!?。"
_NUM_CHAR_CLASSES = SYMBOL + 1


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    boosting: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Train a classifier on ``docs`` (``doc_id``, ``text``) with 0/1 ``labels`` (``doc_id``, ``label``).

    At most ``max_examples`` documents are sampled by a hash of the id. Features are extracted on the executors,
    so no text is collected to the driver. A document with both labels yields one example per class. With no
    training examples, the model scores every text 0.5.
    """
    ship_library(docs.sparkSession)

    @F.arrow_udf("array<double>")
    def compute_feature_vectors(texts: pa.Array) -> pa.Array:
        values = _build_feature_matrix(texts).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(values) + 1, len(FEATURES)), values
        )

    examples = (
        spread(sample_labelled_documents(docs, labels, max_examples), sized_like=docs)
        .select(
            F.xxhash64("doc_id", "text").alias("draw"),
            "label",
            compute_feature_vectors("text").alias("features"),
        )
        .orderBy("draw", "label")
        .limit(max_examples)
        .toArrow()
    )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive(features, examples["label"].to_numpy(), boosting)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the predicted probability of label 1 for each row's full ``text``. No join is needed.

    Null text is scored as an empty string, and identical texts get identical scores. Returns one row per input
    row, so empty input gives empty output. Other columns are preserved, but an existing ``score`` is overwritten.
    """
    ship_library(docs.sparkSession)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_build_feature_matrix(texts)))

    return spread(docs).withColumn("score", score(F.expr(TEXT_EXPR)))


def extract_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute :data:`FEATURES` for each text. Nulls are treated as empty, and ratios with a zero denominator are 0."""
    texts = texts.fill_null("")
    lengths = pc.utf8_length(texts).to_numpy()
    char_codes = code_points("".join(texts.to_pylist()))
    text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    class_counts = np.bincount(
        text_ids * _NUM_CHAR_CLASSES + character_classes()[char_codes],
        minlength=len(texts) * _NUM_CHAR_CLASSES,
    )
    class_counts = class_counts.reshape(-1, _NUM_CHAR_CLASSES).T
    sentence_counts = np.bincount(
        text_ids[np.isin(char_codes, code_points(_SENTENCE_ENDS), kind="sort")],
        minlength=len(texts),
    )
    letter_counts = class_counts[LOWER] + class_counts[UPPER]
    word_features = _extract_word_features(texts)
    compressor = zstandard.ZstdCompressor(level=1)
    compressed_sizes = np.array(
        [
            len(compressor.compress(data))
            for data in texts.cast(pa.large_binary()).to_pylist()
        ]
    )
    features = {
        **word_features,
        **_extract_line_features(texts),
        "mean_word_length": _safe_divide(
            lengths - class_counts[SPACE], word_features["words"]
        ),
        "letter_share": _safe_divide(letter_counts, lengths),
        "upper_case_share": _safe_divide(class_counts[UPPER], letter_counts),
        "digit_share": _safe_divide(class_counts[DIGIT], lengths),
        "space_share": _safe_divide(class_counts[SPACE], lengths),
        "punctuation_share": _safe_divide(class_counts[PUNCTUATION], lengths),
        "symbol_share": _safe_divide(class_counts[SYMBOL], lengths),
        "sentences_per_word": _safe_divide(sentence_counts, word_features["words"]),
        "compressed_share": _safe_divide(
            compressed_sizes, pc.binary_length(texts).to_numpy()
        ),
    }
    return {name: features[name] for name in FEATURES}


def _extract_word_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    text_ids = words.owners
    term_keys, term_ids, term_counts = np.unique(
        text_ids << 32 | words.codes, return_inverse=True, return_counts=True
    )
    term_text_ids, (max_word_lengths, max_term_counts) = term_keys >> 32, np.zeros(
        (2, len(texts)), np.int64
    )
    np.maximum.at(
        max_word_lengths,
        term_text_ids,
        pc.utf8_length(words.distinct).to_numpy().astype(np.int64)[term_keys % 2**32],
    )
    np.maximum.at(max_term_counts, term_text_ids, term_counts)
    repeated_bigrams = _find_duplicates(
        (term_ids[:-1] << 32 | term_ids[1:])[text_ids[:-1] == text_ids[1:]]
    )
    return {
        "words": word_counts,
        "longest_word": max_word_lengths,
        "distinct_word_share": _safe_divide(
            np.bincount(term_text_ids, minlength=len(texts)), word_counts
        ),
        "top_word_share": _safe_divide(max_term_counts, word_counts),
        "repeated_pair_share": _safe_divide(
            np.bincount(term_text_ids[repeated_bigrams >> 32], minlength=len(texts)),
            word_counts - 1,
        ),
    }


def _extract_line_features(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = split_lines(texts)
    text_ids = lines.owners
    lengths = pc.utf8_length(lines.distinct).to_numpy()[lines.codes]
    ends_sentence = np.logical_or.reduce(
        [np.asarray(pc.ends_with(lines.distinct, end)) for end in _SENTENCE_ENDS]
    )
    sums = {
        "mean_line_length": np.bincount(text_ids, lengths, len(texts)),
        "short_line_share": np.bincount(
            text_ids, lengths < _SHORT_LINE_LENGTH, len(texts)
        ),
        "finished_line_share": np.bincount(
            text_ids, ends_sentence[lines.codes], len(texts)
        ),
        "repeated_line_share": np.bincount(
            _find_duplicates(text_ids << 32 | lines.codes) >> 32, minlength=len(texts)
        ),
    }
    return {
        name: _safe_divide(total, np.diff(lines.bounds)) for name, total in sums.items()
    }


def _find_duplicates(keys: np.ndarray) -> np.ndarray:
    """Return all occurrences of each key except the first."""
    sorted_keys = np.sort(keys)
    return sorted_keys[~run_start_mask(sorted_keys)]


def _safe_divide(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    return np.divide(
        numerators, denominators, out=np.zeros(len(numerators)), where=denominators > 0
    )


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    feature_chunks = [
        np.column_stack(list(extract_features(texts[chunk]).values()))
        for chunk in iter_text_slices(texts)
    ]
    return np.vstack([np.empty((0, len(FEATURES))), *feature_chunks])
