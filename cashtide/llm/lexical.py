"""Exact BM25 search over a length-stratified index.

Indexing partitions documents of similar length into *segments* of bounded size, so a large stratum spans
many segments. Each term's postings are stored by stratum and term frequency; see :mod:`cashtide.llm.strata`.

A search filters the index to the posting lists of the query terms and uses only their first runs to compute
a score upper bound per query and stratum. Each query first searches the strata with the highest upper bounds,
which gives a lower bound on its kth score. The remaining strata are searched only if their upper bound
reaches that threshold, and postings are not shuffled for strata that no query searches.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtide.functions.expressions import (
    derive,
    literal,
    aliased_columns,
    array_literal,
)
from cashtide.llm.arrays import release_memory, run_offsets, iter_text_slices
from cashtide.llm.frames import (
    TEXT_EXPR,
    ascii_lower,
    top_n_per_key,
    frugal_jobs,
    ship_library,
    stored,
)
from cashtide.llm.strata import (
    SEGMENT_SCHEMA,
    TERM_PATTERN,
    Bm25,
    SegmentSearch,
    build_segment,
    count_terms,
)
from cashtide.operators.joins import lookup

# A segment holds documents from a single length band. There are four bands per doubling of length.
_LENGTH_BAND_EXPR = "int(4 * log2(length))"
_NUM_BANDS = 4 * 32
_TILE_KEYS = ["segment", "block"]
_HITS_SCHEMA = "query long, doc_id long, score long"
_FIRST_STRATA_PER_HIT = 3


class LexicalIndex(NamedTuple):
    """An inverted index: the stored ``postings``, the number of ``documents`` with terms, and the BM25 ``ranking``."""

    postings: DataFrame
    documents: int
    ranking: Bm25


def index_documents(
    docs: DataFrame, ranking: Bm25 = Bm25(), segment_terms: int = 1_000_000
) -> LexicalIndex:
    """Build an inverted index over ``text``. Each task holds documents totalling about ``segment_terms`` terms.

    A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Rows with a null
    ``doc_id`` or no terms, including null texts, are skipped. Long texts are not truncated. Duplicate rows
    count as separate documents. Empty input produces an empty index, and other columns are ignored.
    """
    ship_library(docs.sparkSession)

    @F.arrow_udf("long")
    def count_terms_udf(texts: pa.Array) -> pa.Array:
        counts = [count_terms(texts[chunk]) for chunk in iter_text_slices(texts)]
        return pa.chunked_array(counts, pa.int64()).combine_chunks()

    # Wrap the UDF in explode so that Spark does not evaluate it a second time for the filter.
    length_col = F.explode(F.array(count_terms_udf("text")))
    texts = docs.where("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", f"{TEXT_EXPR} AS text"
    )
    banded_docs = (
        texts.withColumn("length", length_col)
        .where("length > 0")
        .transform(derive, band=_LENGTH_BAND_EXPR)
    )
    with frugal_jobs(docs.sparkSession):
        band_stats = (
            banded_docs.groupBy("band")
            .agg(*aliased_columns(documents="count(*)", terms="sum(length)"))
            .collect()
        )
    total_documents = sum(row.documents for row in band_stats)
    total_terms = sum(row.terms for row in band_stats)
    segments_per_band = {
        row.band: math.ceil(row.terms / segment_terms) for row in band_stats
    }
    segment_counts_expr = array_literal(
        (segments_per_band.get(band, 1) for band in range(_NUM_BANDS)), "bigint"
    )

    def index_segment(segment: pa.Table) -> pa.Table:
        return build_segment(segment, ranking, total_documents, total_terms)

    # Hashing the input partition id spreads duplicate rows across segments and is stable across task retries.
    segment_expr = f"pmod(xxhash64(doc_id, text, spark_partition_id()), {segment_counts_expr}[band]) * {_NUM_BANDS} + band AS segment"
    postings = (
        banded_docs.selectExpr(segment_expr, "doc_id", "text")
        .groupBy("segment")
        .applyInArrow(index_segment, SEGMENT_SCHEMA)
    )
    return LexicalIndex(stored(postings), total_documents, ranking)


def search_index(
    index: LexicalIndex, items: DataFrame, k: int = 10, block_terms: int = 20_000
) -> DataFrame:
    """Return up to ``k`` top-scoring documents with a positive score for each item (``item_id``, ``text``).

    The result has ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``. Ties are broken by ascending
    ``doc_id``. Repeated terms in an item count once. Each task processes items totalling about
    ``block_terms`` terms; this setting does not affect the result.

    Rows with the same ``item_id``, including null, are merged into one item with all their terms. An item
    returns no rows if its text is null, it has no indexed terms, or the index is empty. A document indexed
    multiple times can appear at multiple ranks. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_library(items.sparkSession)
    queries = stored(
        derive(
            items.select("item_id").distinct(), query="monotonically_increasing_id()"
        )
    )
    terms = _extract_query_terms(
        lookup(items.select("item_id", "text"), queries, ["item_id"]), block_terms
    )
    posting_lists = stored(_weight_posting_lists(index, terms))
    upper_bounds = stored(_compute_stratum_upper_bounds(posting_lists))

    initial_strata = stored(
        top_n_per_key(
            upper_bounds,
            "query",
            "bound DESC, segment, stratum",
            _FIRST_STRATA_PER_HIT * k,
        )
    )
    initial_hits = stored(
        _top_k_hits(_visit(posting_lists, derive(initial_strata, floor="1L"), k), k)
    )
    thresholds = initial_hits.where(f"rank = {k}").selectExpr("query", "score AS floor")
    remaining_strata = stored(
        lookup(upper_bounds, thresholds, ["query"])
        .transform(derive, floor="coalesce(floor, 1L)")
        .where("bound >= floor")
        .join(initial_strata, ["query", "segment", "stratum"], "anti")
    )
    top_hits = _top_k_hits(
        initial_hits.drop("rank").unionByName(
            _visit(posting_lists, remaining_strata, k)
        ),
        k,
    )
    return top_hits.join(queries, "query").select("item_id", "rank", "doc_id", "score")


def _extract_query_terms(items: DataFrame, block_terms: int) -> DataFrame:
    """Return the ``queries`` that contain each ``term``, grouped by query ``block``."""
    terms_expr = (
        f"regexp_extract_all({ascii_lower(TEXT_EXPR)}, {literal(TERM_PATTERN)}, 0)"
    )
    terms = stored(
        items.selectExpr("query", f"explode({terms_expr}) AS term").distinct()
    )
    block_expr = f"pmod(xxhash64(query), {1 + terms.count() // block_terms})"
    return stored(
        derive(terms, block=block_expr)
        .groupBy("term", "block")
        .agg(*aliased_columns(queries="collect_list(query)"))
    )


def _weight_posting_lists(index: LexicalIndex, terms: DataFrame) -> DataFrame:
    """Return the posting ``runs`` and their score contributions (``impacts``) per term, stratum and query block."""
    doc_frequencies = (
        lookup(index.postings, terms, ["term"], "semi")
        .groupBy("term")
        .agg(*aliased_columns(df="sum(documents)"))
    )
    weighted_terms = stored(
        derive(
            terms.join(doc_frequencies, "term"),
            weight=index.ranking.weight("df", index.documents),
        )
    )
    impacts_expr = f"transform(tfs, tf -> weight * ({index.ranking.impact('tf', 'normaliser')})) AS impacts"
    return (
        lookup(index.postings, weighted_terms.where("weight > 0"), ["term"], "inner")
        .selectExpr(*_TILE_KEYS, "queries", "weight", "inline(strata)")
        .selectExpr(*_TILE_KEYS, "stratum", "queries", impacts_expr, "runs")
    )


def _compute_stratum_upper_bounds(lists: DataFrame) -> DataFrame:
    """Compute a score upper bound per query and stratum from each term's maximum frequency in that stratum."""
    return (
        lists.selectExpr(
            *_TILE_KEYS, "stratum", "impacts[0] AS highest", "explode(queries) AS query"
        )
        .groupBy("query", *_TILE_KEYS, "stratum")
        .agg(*aliased_columns(bound="sum(highest)"))
    )


def _visit(lists: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    """Return the top hits per query and segment from the strata in ``visits``, pruning by ``bound`` and ``floor``."""

    def search_tile(query_strata: pa.Table, postings: pa.Table) -> pa.Table:
        query_strata, searcher, hits = (
            query_strata.sort_by("query"),
            SegmentSearch(postings),
            [],
        )
        queries, strata, upper_bounds, thresholds = (
            query_strata[name].to_numpy()
            for name in ("query", "stratum", "bound", "floor")
        )
        offsets = run_offsets(query_strata, ["query"]).tolist()
        for start, stop in zip(offsets, offsets[1:]):
            doc_ids, scores = searcher.best(
                queries[start],
                strata[start:stop],
                upper_bounds[start:stop],
                thresholds[start],
                k,
            )
            hits.append([np.full(len(doc_ids), queries[start]), doc_ids, scores])
        release_memory()
        return pa.table(list(np.hstack(hits)), ["query", "doc_id", "score"])

    stratum_keys = [*_TILE_KEYS, "stratum"]
    matched_postings = lists.join(
        stored(visits.select(*stratum_keys).distinct()), stratum_keys, "semi"
    )
    queries_by_tile = visits.select(*stratum_keys, "query", "bound", "floor").groupBy(
        *_TILE_KEYS
    )
    return queries_by_tile.cogroup(matched_postings.groupBy(*_TILE_KEYS)).applyInArrow(
        search_tile, _HITS_SCHEMA
    )


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    return top_n_per_key(hits, "query", "score DESC, doc_id", k)
