"""Supervised term weighting: boost the IDF weight of terms that are predictive of the label.

A few words can make a long text toxic, but with plain TF-IDF its nearest neighbours would only share its topic.
A term that is significantly more common, and over twice as common, in the examples labelled 1 is therefore
boosted by ``(lift - 1) ** 2``. All other terms keep their original weight.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtide.functions.expressions import derive, aliased_columns
from cashtide.llm.arrays import iter_batch_chunks, iter_text_slices
from cashtide.llm.frames import stored
from cashtide.llm.terms import count_terms

# Bounds the data sent to the executors. Exceeding the limit raises an error instead of truncating.
MAX_TELLING_TERMS = 1_000_000

# High enough for one word to stand out in a book-length text, while other terms still rank the examples sharing it.
_MAX_EMPHASIS = 1000
_MIN_EXAMPLES_WITH_TERM = 3
_EXPLAINING_LIFT = 5


def telling_terms(examples: DataFrame) -> pa.Table:
    """Return the ``term`` hash and ``emphasis`` of predictive words and stems.

    ``examples`` must contain independent rows of ``text`` and ``label``. The first pass selects terms at a strict
    significance threshold. The second uses a looser threshold on the examples that contain no high-lift term from
    the first. This finds terms in languages with few examples, without boosting harmless words that happen to
    co-occur with the first-pass terms.
    """
    strict_terms = _select_significant_terms(examples, by_chance=0.02)
    high_lift_terms = strict_terms.filter(pc.field("lift") > _EXPLAINING_LIFT)[
        "term"
    ].combine_chunks()

    @F.arrow_udf("boolean")
    def lacks_high_lift_terms(texts: pa.Array) -> pa.Array:
        is_unmatched = np.ones(len(texts), bool)
        for chunk in iter_text_slices(texts):
            terms, counts = count_terms(texts[chunk], high_lift_terms)
            is_high_lift = pc.is_in(terms, high_lift_terms).to_numpy(
                zero_copy_only=False
            )
            is_unmatched[chunk.start + counts.owners[is_high_lift[counts.terms]]] = (
                False
            )
        return pa.array(is_unmatched)

    term_tables = [strict_terms]
    if (
        examples.where("label = 1").where(lacks_high_lift_terms("text")).count()
        >= _MIN_EXAMPLES_WITH_TERM
    ):
        term_tables.append(
            _select_significant_terms(
                stored(examples.where(lacks_high_lift_terms("text"))), by_chance=1.0
            )
        )
    terms = (
        pa.concat_tables(term_tables)
        .group_by("term")
        .aggregate([("lift", "max")])
        .sort_by("term")
    )
    boosts = np.minimum((terms["lift_max"].to_numpy() - 1) ** 2, _MAX_EMPHASIS)
    return pa.table({"term": terms["term"], "emphasis": boosts})


def _select_significant_terms(examples: DataFrame, by_chance: float) -> pa.Table:
    """Return each ``term`` with ``lift`` above 2 that passes a G-test, expecting under ``by_chance`` false positives."""

    def count_terms_by_label(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_batch_chunks(batches, "text"):
            terms, counts = count_terms(chunk["text"])
            is_toxic = chunk["label"].to_numpy()[counts.owners] == 1
            toxic, clean = (
                np.bincount(counts.terms[mask], minlength=len(terms))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch({"term": terms, "toxic": toxic, "clean": clean})

    def entropy_sql(*counts: str) -> str:
        total = " + ".join(counts)
        return " + ".join(
            f"IF({count} > 0, ({count}) * ln(({total}) / ({count})), 0)"
            for count in counts
        )

    num_toxic, num_clean = examples.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not (num_toxic and num_clean):
        return pa.schema({"term": pa.int64(), "lift": pa.float64()}).empty_table()
    term_counts_df = stored(
        examples.select("text", "label")
        .mapInArrow(count_terms_by_label, "term long, toxic long, clean long")
        .groupBy("term")
        .agg(*aliased_columns(toxic="sum(toxic)", clean="sum(clean)"))
        .where(f"toxic + clean >= {_MIN_EXAMPLES_WITH_TERM}")
    )
    conditional_entropy = f"{entropy_sql('toxic', 'clean')} + {entropy_sql(f'{num_toxic} - toxic', f'{num_clean} - clean')}"
    significant_terms = (
        derive(
            term_counts_df,
            g=f"2 * ({entropy_sql(str(num_toxic), str(num_clean))} - ({conditional_entropy}))",
            lift=f"(toxic + 0.5D) / {num_toxic + 1} / ((clean + 0.5D) / {num_clean + 1})",
        )
        .where(f"lift > 2 AND g > 2 * ln({(1 + term_counts_df.count()) / by_chance})")
        .select("term", "lift")
        .limit(MAX_TELLING_TERMS + 1)
        .toArrow()
    )
    if len(significant_terms) > MAX_TELLING_TERMS:
        raise ValueError(
            f"More than {MAX_TELLING_TERMS} terms are telling; learn from fewer examples"
        )
    return significant_terms
