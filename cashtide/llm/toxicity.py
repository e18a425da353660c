"""Toxicity scoring with a k-nearest-neighbour classifier over labelled examples.

Each text is a TF-IDF vector of all its words, with discriminative terms upweighted (:mod:`cashtide.llm.emphasis`).
Its nearest examples by exact cosine similarity (:mod:`cashtide.llm.neighbours`) cast a distance-weighted vote.
Platt scaling, fitted to the examples' leave-one-out votes, converts the vote into a probability.
The nearest examples are returned as evidence.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtide.functions.expressions import derive, literal, aliased_columns
from cashtide.llm.arrays import sigmoid, iter_text_slices
from cashtide.llm.emphasis import telling_terms
from cashtide.llm.frames import (
    TEXT_KEY_EXPR,
    top_n_per_key,
    frugal_jobs,
    sample_labelled_documents,
    ship_library,
    stored,
    get_valid_labels,
    with_struct_fields,
    left_join_as_struct,
)
from cashtide.llm.neighbours import (
    SHARDS_PER_PASS,
    ExampleIndex,
    index_examples,
    find_nearest_examples,
    compute_term_weights,
)
from cashtide.llm.shingles import build_shingle_sets
from cashtide.session import materialized, scratch_scope

# Added to every distance so that an identical example does not dominate the vote.
NEAREST_DISTANCE = 0.05

_EXAMPLE_COLUMNS = ["doc_id", "label"]
_NEIGHBOUR_WEIGHT = (
    f"pow(example.cosine / (1 - example.cosine + {literal(NEAREST_DISTANCE)}), 2)"
)
_WEIGHTED_VOTE = f"""coalesce(try_divide(aggregate(neighbours, 0D, (so_far, example) -> so_far + example.label * {_NEIGHBOUR_WEIGHT}),
                                aggregate(neighbours, 0D, (so_far, example) -> so_far + {_NEIGHBOUR_WEIGHT})), 0D)"""


class ToxicityModel(NamedTuple):
    """The example ``index``, the number of ``neighbours``, and the calibration ``curve`` (slope, intercept)."""

    index: ExampleIndex
    neighbours: int
    curve: tuple[float, float]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 7,
    max_examples: int = 50_000,
    max_calibration_examples: int = 4000,
    shards_per_pass: int = SHARDS_PER_PASS,
) -> ToxicityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``: 1 toxic, 0 clean).

    At most ``max_examples`` are indexed, and up to ``max_calibration_examples`` of those are used for calibration.
    Both samples are drawn by id hash, with half the quota per label so that the minority class is represented;
    calibration restores the true class proportions. Document frequencies are computed over all ``docs``.
    ``shards_per_pass`` trades task memory against passes over the texts, and does not change the result.

    Duplicate texts with the same label are deduplicated to their smallest id, and a document with both labels
    yields one example per label. With no examples, every text scores 0.5.
    """
    ship_library(docs.sparkSession)
    labels = stored(get_valid_labels(labels))
    sample = sample_labelled_documents(
        docs, _sample_balanced_labels(labels, max_examples), max_examples
    )
    with frugal_jobs(docs.sparkSession), materialized(
        _deduplicate_examples(sample)
    ) as examples:
        # Use one example per near-duplicate group, or every word of a heavily duplicated text would look discriminative.
        representatives = stored(
            examples.groupBy("family", "label")
            .agg(*aliased_columns(doc_id="min(doc_id)"))
            .drop("family")
        )
        with scratch_scope():
            discriminative_terms = telling_terms(
                examples.join(F.broadcast(representatives), _EXAMPLE_COLUMNS)
            )
        index = index_examples(
            examples, compute_term_weights(docs, discriminative_terms), shards_per_pass
        )
        with scratch_scope():
            calibration_examples = stored(
                examples.join(
                    F.broadcast(
                        _sample_balanced_labels(
                            representatives, max_calibration_examples
                        )
                    ),
                    _EXAMPLE_COLUMNS,
                )
            )
            curve = _calibrate(
                calibration_examples,
                index,
                neighbours,
                labels.selectExpr("coalesce(avg(label), 0)").first()[0],
            )
    return ToxicityModel(index, neighbours, curve)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that a row's whole ``text`` is toxic, and the supporting ``evidence``.

    ``evidence`` lists the nearest examples, closest first, with ``doc_id``, ``cosine`` and ``label``. Ties
    are broken by the smaller id.

    A null or empty text, or one that shares no word with any example, has no evidence and scores as if all its
    neighbours were clean. Identical texts score the same. Each input row is returned exactly once, and empty
    input gives empty output. Existing ``score`` and ``evidence`` columns are replaced; all others are preserved.
    """
    joined, result_col = left_join_as_struct(
        docs, TEXT_KEY_EXPR, _score_texts(docs, model), "text_key"
    )
    return with_struct_fields(joined, F.col(result_col)).drop(result_col)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that :func:`score_toxicity` scores below ``threshold``, preserving all columns."""
    toxic_scores = stored(
        _score_texts(docs, model)
        .where(f"score >= {literal(float(threshold))}")
        .drop("evidence")
    )
    joined, result_col = left_join_as_struct(
        docs, TEXT_KEY_EXPR, toxic_scores, "text_key"
    )
    return joined.where(f"{result_col} IS NULL").drop(result_col)


def _score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    ship_library(docs.sparkSession)
    slope, intercept = map(literal, model.curve)
    score_expr = f"1 / (1 + exp(-({slope} * {_WEIGHTED_VOTE} + {intercept}))) AS score"
    return find_nearest_examples(docs, model.index, model.neighbours).selectExpr(
        "text_key", score_expr, "neighbours AS evidence"
    )


def _sample_balanced_labels(labels: DataFrame, limit: int) -> DataFrame:
    return top_n_per_key(labels, "label", "xxhash64(doc_id), doc_id", limit // 2).drop(
        "rank"
    )


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Deduplicate by text and label, and add ``family``: the minimum shingle hash, usually shared by near duplicates."""

    @F.arrow_udf("long")
    def min_shingle_hash(texts: pa.Array) -> pa.Array:
        shingle_sets = (
            hashes
            for chunk in iter_text_slices(texts)
            for hashes in build_shingle_sets(texts[chunk], 5).each()
        )
        return pa.array(
            [hashes[0] if len(hashes) else 0 for hashes in shingle_sets], pa.int64()
        )

    deduplicated = sample.groupBy("text", "label").agg(
        *aliased_columns(doc_id="min(bigint(doc_id))")
    )
    return deduplicated.withColumn("family", min_shingle_hash("text"))


def _calibrate(
    examples: DataFrame, index: ExampleIndex, neighbours: int, toxic_prior: float
) -> tuple[float, float]:
    """Fit Platt scaling to the examples' leave-one-out votes and return the slope and intercept."""
    leave_one_out_expr = f"slice(filter(neighbours, near -> near.doc_id != doc_id OR near.label != label), 1, {neighbours})"
    vote_counts = (
        derive(examples, text_key=TEXT_KEY_EXPR)
        .join(find_nearest_examples(examples, index, neighbours + 1), "text_key")
        .transform(derive, neighbours=leave_one_out_expr)
        .groupBy(F.expr(f"round({_WEIGHTED_VOTE}, 3)"), "label")
        .count()
    )
    votes, labels, counts = (
        np.array(sorted(vote_counts.collect()), float).reshape(-1, 3).T
    )
    num_toxic = counts.sum() * toxic_prior
    num_clean = counts.sum() * (1 - toxic_prior)
    weights = (
        counts
        * np.where(labels, num_toxic, num_clean)
        / np.where(labels, counts @ labels, counts @ (1 - labels))
    )
    targets = np.where(labels, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2))
    features = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(50):
        predictions = sigmoid(features @ coefficients)
        hessian = (
            features.T * weights * predictions * (1 - predictions)
        ) @ features + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian,
            features.T @ (weights * (targets - predictions)) - 1e-3 * coefficients,
        )
    return float(coefficients[0]), float(coefficients[1])
