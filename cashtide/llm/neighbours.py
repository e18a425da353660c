"""Nearest-neighbour search over labelled examples, by exact cosine similarity of full TF-IDF vectors.

Every word of a text is used, with document frequencies from the whole corpus. That table grows with the corpus,
so it is only accessed through joins. The examples are partitioned into *shards* of bounded size, each with its
own term weights and a block-max index; see :mod:`cashtide.llm.block_max`. Each pass searches a few broadcast
shards, and the top hits of all passes are merged. A term missing from every shard of the first pass contributes
only to its text's norm there, and its weight is looked up with a join.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from cashtide.functions.expressions import derive, literal, aliased_columns
from cashtide.llm.arrays import (
    runs_to_binary,
    lengths_to_offsets,
    iter_batch_chunks,
    release_memory,
    run_start_mask,
    take_runs,
    iter_text_slices,
)
from cashtide.llm.block_max import BlockMaxIndex, Hits, SparseQueries
from cashtide.llm.frames import TEXT_EXPR, TEXT_KEY_EXPR, frugal_jobs, stored
from cashtide.llm.terms import TermCounts, count_terms, sublinear_tf
from cashtide.operators.joins import lookup
from cashtide.session import materialized, spread

SHARD_BYTES = 32 * 1024**2
SHARD_EXAMPLES = 16_384
SHARDS_PER_PASS = 4

# Parquet compresses 100 or more values at once, in off-heap buffers that the executor never releases.
_PART_BYTES = 8 * 1024
_PARTS_PER_BATCH = 128
# The driver JVM holds several on- and off-heap copies of a task's full result until Python has received it.
_PARTS_PER_RESULT = 96

_VECTORS_SCHEMA = (
    "shard long, doc_id long, label int, terms array<long>, counts array<int>"
)
_SEARCH_RESULT_SCHEMA = (
    "text_key binary, hits array<struct<dot: double, doc_id: long, label: int>>, "
    "known_squares double, unknown array<struct<term: long, tf: long>>"
)


class Shard(NamedTuple):
    """A partition of examples sorted by ``doc_ids`` and ``labels``, with its term hashes, term weights and index."""

    doc_ids: np.ndarray
    labels: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    index: BlockMaxIndex


@dataclass(frozen=True)
class TermWeights:
    """A ``table`` of ``weight`` by ``term`` hash, the default for ``unseen`` terms, and the ``stems`` to include."""

    table: DataFrame
    unseen: float
    stems: pa.Array


@dataclass(frozen=True)
class ExampleIndex:
    """Materialised example ``shards``, their term ``weights``, and the number of shards a task loads at once."""

    weights: TermWeights
    shards: DataFrame
    shards_per_pass: int

    @cached_property
    def passes(self) -> list[list[Broadcast]]:
        """Broadcast shards grouped by pass, collected one at a time in small parts. There is always at least one pass."""
        spark, broadcasts = self.shards.sparkSession, []
        for shard_id, num_parts in sorted(
            self.shards.groupBy("shard").count().collect()
        ):
            with frugal_jobs(spark):
                parts = self.shards.where(f"shard = {shard_id}").repartition(
                    math.ceil(num_parts / _PARTS_PER_RESULT)
                )
                broadcasts.append(
                    spark.sparkContext.broadcast(_deserialise_shard(parts.toArrow()))
                )
            release_memory()
        return [
            broadcasts[i : i + self.shards_per_pass]
            for i in range(0, len(broadcasts) or 1, self.shards_per_pass)
        ]


def compute_term_weights(docs: DataFrame, term_boosts: pa.Table) -> TermWeights:
    """Weight each term by ln((N + 1) / (df + 0.5)) over all N ``docs``, times any emphasis in ``term_boosts``.

    Stems are redundant with their words, so they are included only if listed in ``term_boosts``.
    """
    stems = term_boosts["term"].combine_chunks()

    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_batch_chunks(batches, "text"):
            terms, counts = count_terms(chunk["text"], stems)
            yield pa.record_batch({"term": terms, "df": np.bincount(counts.terms)})

    num_docs = docs.count()
    boosts_df = docs.sparkSession.createDataFrame(term_boosts)
    table = (
        spread(docs.selectExpr(f"{TEXT_EXPR} AS text"))
        .mapInArrow(count_doc_frequencies, "term long, df long")
        .groupBy("term")
        .agg(*aliased_columns(idf=f"ln({num_docs + 1}D / (sum(df) + 0.5D))"))
        .join(boosts_df, "term", "left")
        .selectExpr("term", "idf * coalesce(emphasis, 1) AS weight")
    )
    return TermWeights(stored(table), math.log(2 * (num_docs + 1)), stems)


def index_examples(
    examples: DataFrame, weights: TermWeights, shards_per_pass: int = SHARDS_PER_PASS
) -> ExampleIndex:
    """Index rows of ``doc_id``, ``label`` and ``text``. Sharding by label lets many queries skip whole shards."""
    num_shards_expr = f"ceil(greatest(sum(octet_length(text)) / {SHARD_BYTES}, count(*) / {SHARD_EXAMPLES}))"
    counts = {0: 1, 1: 1} | dict(
        examples.groupBy("label")
        .agg(*aliased_columns(shards=num_shards_expr))
        .collect()
    )
    shard_expr = f"label * {counts[0]} + pmod(xxhash64(doc_id), IF(label = 0, {counts[0]}, {counts[1]})) AS shard"
    sharded = examples.selectExpr(shard_expr, "doc_id", "label", "text")
    with materialized(
        sharded.mapInArrow(
            partial(_with_term_counts, stems=weights.stems), _VECTORS_SCHEMA
        )
    ) as vectors:
        vocabularies = (
            vectors.selectExpr("shard", "explode(terms) AS term")
            .distinct()
            .join(weights.table, "term")
        )
        cogrouped = vectors.groupBy("shard").cogroup(
            vocabularies.withColumnRenamed("shard", "own").groupBy("own")
        )
        shards = stored(
            cogrouped.applyInArrow(
                _build_shard, "shard long, part long, content binary"
            )
        )
    return ExampleIndex(weights, shards, shards_per_pass)


def find_nearest_examples(docs: DataFrame, index: ExampleIndex, k: int) -> DataFrame:
    """Return the ``text_key`` and top ``k`` ``neighbours`` with a positive cosine for each distinct text.

    Neighbours have ``doc_id``, ``cosine`` and ``label``, and are sorted by descending cosine, then id, then label.
    """
    texts = spread(
        docs.selectExpr(f"{TEXT_KEY_EXPR} AS text_key", f"{TEXT_EXPR} AS text")
    )
    searches = (
        partial(_search, shards=shards, stems=index.weights.stems, k=k)
        for shards in index.passes
    )
    results = [
        stored(
            texts.mapInArrow(search, _SEARCH_RESULT_SCHEMA).dropDuplicates(["text_key"])
        )
        for search in searches
    ]

    unknown_terms = results[0].selectExpr("text_key", "inline(unknown)")
    squared_weight = (
        f"pow((1 + ln(tf)) * coalesce(weight, {literal(index.weights.unseen)}), 2)"
    )
    weighted_terms = lookup(unknown_terms, index.weights.table, ["term"])
    unknown_squares = stored(
        weighted_terms.groupBy("text_key").agg(
            *aliased_columns(rest=f"sum({squared_weight})")
        )
    )
    ranked_hits = "sort_array(transform(hits, hit -> named_struct('order', -hit.dot, 'hit', hit))).hit"
    cosine = "least(hit.dot / sqrt(known_squares + coalesce(rest, 0)), 1D)"
    to_neighbour = f"hit -> named_struct('doc_id', hit.doc_id, 'cosine', {cosine}, 'label', hit.label)"
    return (
        reduce(_merge_hits, results)
        .join(unknown_squares, "text_key", "left")
        .selectExpr(
            "text_key",
            f"transform(slice({ranked_hits}, 1, {k}), {to_neighbour}) AS neighbours",
        )
    )


def _merge_hits(found: DataFrame, more: DataFrame) -> DataFrame:
    joined = found.join(more.selectExpr("text_key", "hits AS more_hits"), "text_key")
    return derive(joined, hits="concat(hits, more_hits)").drop("more_hits")


def _with_term_counts(
    batches: Iterable[pa.RecordBatch], stems: pa.Array
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_batch_chunks(batches, "text"):
        hashes, (term_ids, counts, offsets) = count_terms(chunk["text"], stems)
        lists = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (hashes[term_ids], counts.astype(np.int32))
        ]
        yield chunk.drop_columns(["text"]).append_column(
            "terms", lists[0]
        ).append_column("counts", lists[1])


def _build_shard(vectors: pa.Table, vocabulary: pa.Table) -> pa.Table:
    vocabulary = vocabulary.sort_by("term")
    terms = vocabulary["term"].to_numpy()
    weights = vocabulary["weight"].to_numpy()
    doc_ids = vectors["doc_id"].to_numpy()
    labels = vectors["label"].to_numpy()
    order = np.lexsort((labels, doc_ids))
    release_memory()
    index = BlockMaxIndex(_encode_terms(vectors, order, terms), weights)
    release_memory()
    return _serialise_shard(
        Shard(doc_ids[order], labels[order], terms, weights, index),
        vectors["shard"][0].as_py(),
    )


def _encode_terms(
    vectors: pa.Table, order: np.ndarray, terms: np.ndarray
) -> TermCounts:
    """Reorder the rows by ``order`` and replace each term hash with its index in the sorted ``terms``."""
    offsets = lengths_to_offsets(
        pc.list_value_length(vectors["terms"]).to_numpy()[order]
    )
    term_ids, counts = np.empty((2, offsets[-1]), np.int32)
    for row, entries in zip(order.tolist(), map(slice, offsets, offsets[1:])):
        term_ids[entries] = np.searchsorted(
            terms, vectors["terms"][row].values.to_numpy()
        )
        counts[entries] = vectors["counts"][row].values.to_numpy()
    return TermCounts(term_ids, counts, offsets)


def _serialise_shard(shard: Shard, shard_id: int) -> pa.Table:
    """Pickle a shard into small rows and batches so that Spark's buffers do not have to grow."""
    content = np.frombuffer(pickle.dumps(shard, pickle.HIGHEST_PROTOCOL), np.uint8)
    parts = runs_to_binary(
        content, np.append(np.arange(0, len(content), _PART_BYTES), len(content))
    )
    rows = pa.table(
        {
            "shard": np.full(len(parts), shard_id),
            "part": np.arange(len(parts)),
            "content": parts,
        }
    )
    return pa.Table.from_batches(rows.to_batches(_PARTS_PER_BATCH))


def _deserialise_shard(rows: pa.Table) -> Shard:
    order = np.argsort(rows["part"].to_numpy()).tolist()
    return pickle.loads(b"".join(rows["content"][row].as_buffer() for row in order))


def _search(
    batches: Iterable[pa.RecordBatch],
    shards: Sequence[Broadcast],
    stems: pa.Array,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield :data:`_SEARCH_RESULT_SCHEMA` batches. Texts are deduplicated within each batch before searching."""
    for batch in batches:
        is_first = run_start_mask(
            np.maximum.accumulate(
                batch["text_key"].dictionary_encode().indices.to_numpy()
            )
        )
        for chunk in iter_text_slices(batch["text"]):
            distinct = batch[chunk].filter(is_first[chunk])
            results = _search_chunk(
                distinct["text"], [shard.value for shard in shards], stems, k
            )
            yield pa.record_batch({"text_key": distinct["text_key"]} | results)


def _search_chunk(
    texts: pa.Array, shards: Sequence[Shard], stems: pa.Array, k: int
) -> dict[str, pa.Array]:
    hashes, counts = count_terms(texts, stems)
    text_indices = counts.owners
    frequencies = sublinear_tf(counts.counts)
    hash_order = np.argsort(hashes)
    weights = np.zeros(len(text_indices))
    shard_queries = []
    for shard in shards:
        vocab_indices = np.empty(len(hashes), np.int64)
        vocab_indices[hash_order] = np.searchsorted(shard.terms, hashes[hash_order])
        is_known = vocab_indices < len(shard.terms)
        is_known[is_known] = shard.terms[vocab_indices[is_known]] == hashes[is_known]
        entries = np.flatnonzero(is_known[counts.terms])
        term_ids = vocab_indices[counts.terms[entries]]
        weights[entries] = frequencies[entries] * shard.weights[term_ids]
        shard_queries.append(
            SparseQueries(text_indices[entries], term_ids, weights[entries])
        )

    def group_by_text(owners: np.ndarray, **fields: np.ndarray) -> pa.Array:
        entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(owners, minlength=len(texts))), entries
        )

    unknown = weights == 0
    return {
        "hits": group_by_text(**_top_k_hits(shards, shard_queries, len(texts), k)),
        "known_squares": pa.array(
            np.bincount(text_indices, weights**2, len(texts)), pa.float64()
        ),
        "unknown": group_by_text(
            text_indices[unknown],
            term=hashes[counts.terms[unknown]],
            tf=counts.counts[unknown],
        ),
    }


def _top_k_hits(
    shards: Sequence[Shard], shard_queries: Sequence[SparseQueries], count: int, k: int
) -> dict[str, np.ndarray]:
    """For each text, search the shard with the highest upper bound first, then any that can reach its kth score."""
    doc_ids = np.concatenate(
        [np.empty(0, np.int64), *(shard.doc_ids for shard in shards)]
    )
    labels = np.concatenate(
        [np.empty(0, np.int32), *(shard.labels for shard in shards)]
    )
    order = np.lexsort((labels, doc_ids))
    ranks = np.split(
        np.argsort(order), np.cumsum([len(shard.doc_ids) for shard in shards])
    )
    upper_bounds = [
        shard.index.ceilings(queries, count)
        for shard, queries in zip(shards, shard_queries)
    ]
    max_bound = reduce(np.maximum, upper_bounds, 0)
    top_hits = Hits()
    for is_first_round in (True, False):
        for shard, queries, upper_bound, rank in zip(
            shards, shard_queries, upper_bounds, ranks
        ):
            thresholds = top_hits.floors(count, k)
            should_search = ((upper_bound == max_bound) == is_first_round) & (
                upper_bound >= thresholds
            )
            hits = shard.index.nearest(
                queries.where(should_search[queries.owners]), thresholds, k
            )
            top_hits = top_hits.merged(hits._replace(vectors=rank[hits.vectors]), k=k)
    examples = order[top_hits.vectors]
    return {
        "owners": top_hits.queries,
        "dot": top_hits.scores,
        "doc_id": doc_ids[examples],
        "label": labels[examples],
    }
