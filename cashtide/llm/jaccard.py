"""Exact document self-join on the Jaccard similarity of word shingles.

Spark reduces the corpus to tiles of candidate documents, and :mod:`cashtide.llm.set_join` joins each
tile using set-relation skipping. Every step preserves all links (pairs that meet the threshold):

1. Documents with identical shingle sets are collapsed into one node.
2. Shingles are ordered globally, with frequent ones last. Two similar sets must share several of their
   first shingles, so only these *prefixes* are shuffled, and sets with too little overlap are pruned.
3. Each remaining set is assigned to a *family* by a vote of its shared shingles. Thousands of near-duplicates
   thus become one entry in each shingle's posting list, and the lists pair families rather than documents.
   If a posting list is still long, its families are merged instead, which bounds the pairs per list.
4. Each family is compared with itself and, in one batch, with the smaller families it overlaps enough
   (its *guests*). :mod:`cashtide.llm.meetings` splits these comparisons into tiles of bounded size.

The shingle order and family assignment affect only performance, not the result. Texts are rehashed
in each pass because their shingles take twice as much space as the texts themselves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtide.functions.expressions import derive, aliased_columns
from cashtide.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    iter_text_slices,
)
from cashtide.llm.frames import TEXT_EXPR, bloom_filter_predicate, ship_library, stored
from cashtide.llm.links import LINK_COUNT_SCHEMA, LinkCounter, summarise_links
from cashtide.llm.meetings import (
    TILE_KEYS,
    split_oversized_groups,
    assign_members_to_hosts,
    build_spanning_forest,
    replicate_to_tiles,
)
from cashtide.llm.set_join import find_similar_pairs
from cashtide.llm.shingles import ShingleSets, build_shingle_sets
from cashtide.operators.components import connected_components
from cashtide.operators.joins import lookup
from cashtide.session import materialized, spread

# Maximum number of frequent shingles in the global order, which caps its broadcast at 8 MB.
MAX_RECURRING = 500_000
MAX_FAMILIES_IN_LIST = 64

_TEXT_KEY_EXPR = "unhex(md5(text))"
_DIGEST_COLUMNS = ["fingerprint", "check"]
_PREFIX_ENTRY_SCHEMA = (
    "shingle long, fingerprint long, size long, leader long, is_shared boolean"
)
# A prefix is extended by one shingle per this many in the set, and the required overlap grows to match.
_EXTRA_SHINGLE_INTERVAL = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are linked if their sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0.01 <= self.threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must lie between 0.01 and 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, so that pairs exactly at the threshold are linked."""
        return Fraction(self.threshold).limit_denominator(10_000)


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = 400_000,
    count_links: bool = False,
) -> DataFrame:
    """Group documents (``doc_id``, ``text``) into connected components of near-duplicates.

    Returns one row per input row with ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the
    component. ``count_links`` adds ``n_links``, the number of other rows linked directly, at a cost quadratic in
    the size of a near-duplicate cluster. Words are split on ASCII whitespace, and A-Z is lowercased.
    Shingles are compared by 64-bit hash. Each task holds at most two blocks of about ``block_shingles`` shingles.

    A text shorter than the shingle width forms a single shingle. Null and blank texts have no shingles
    and no links. Long texts are not truncated. Duplicate rows are linked to each other and get the same
    result, and rows with a null id are processed like any other. Empty input produces empty output,
    and other columns are ignored.
    """
    linked = _link_similar_texts(docs, similarity, block_shingles, count_links)
    return linked.select(
        "doc_id", "n_shingles", "component_id", *(["n_links"] if count_links else [])
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = 400_000,
) -> DataFrame:
    """Keep one row, with all its columns, per component found by :func:`find_near_duplicates`.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by text hash, and exact
    duplicates are reduced to one row. Rows without words have no links, so they are all kept.
    """
    linked = stored(
        _link_similar_texts(docs, similarity, block_shingles).where("n_links > 0")
    )
    representatives = linked.groupBy("component").agg(
        *aliased_columns(best="min(struct(doc_id IS NULL AS no_id, doc_id, text_key))")
    )
    keep_flags = stored(
        lookup(linked, representatives, ["component"])
        .selectExpr(
            "doc_id",
            "text_key",
            "doc_id <=> best.doc_id AND text_key = best.text_key AS stays",
        )
        .distinct()
    )
    keyed_docs = docs.selectExpr(
        "struct(*) AS doc", "bigint(doc_id) AS doc_id", f"{_TEXT_KEY_EXPR} AS text_key"
    )
    might_be_linked = bloom_filter_predicate(keep_flags, "text_key")
    candidates = lookup(
        keyed_docs.where(might_be_linked), keep_flags, ["doc_id", "text_key"]
    )
    deduplicated = candidates.where("stays").dropDuplicates(["text_key"])
    parts = (
        keyed_docs.where(~might_be_linked),
        candidates.where("stays IS NULL"),
        deduplicated,
    )
    return reduce(DataFrame.union, (part.select("doc.*") for part in parts))


def _link_similar_texts(
    docs: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
    count_links: bool = False,
) -> DataFrame:
    """Assign each row to a component. Without ``count_links``, ``n_links`` only indicates whether it has a link."""
    ship_library(docs.sparkSession)
    texts = spread(
        docs.selectExpr(
            "bigint(doc_id) AS doc_id",
            f"{_TEXT_KEY_EXPR} AS text_key",
            f"{TEXT_EXPR} AS text",
        )
    )
    doc_summaries = stored(
        texts.mapInArrow(
            partial(_describe, width=similarity.words),
            "doc_id long, text_key binary, fingerprint long, check long, size long, recurring array<long>",
        )
    )
    nodes = stored(
        doc_summaries.where("size > 0")
        .groupBy(*_DIGEST_COLUMNS, "size")
        .agg(
            *aliased_columns(
                first_id="min(doc_id)", copies="count(*)", text_key="min(text_key)"
            )
        )
        .transform(derive, node="monotonically_increasing_id()")
    )
    shared_prefixes = stored(
        _find_shared_prefixes(
            texts, _broadcast_frequent_shingles(doc_summaries), similarity
        )
    )
    families, posting_lists = _merge_families(
        shared_prefixes, stored(_assign_families(shared_prefixes, similarity))
    )
    members = stored(
        nodes.join(families, "fingerprint").drop(*_DIGEST_COLUMNS, "first_id")
    )
    host_assignments = stored(
        assign_members_to_hosts(
            members,
            _find_candidate_family_pairs(posting_lists, similarity),
            similarity.ratio,
        )
    )
    forest = None
    if (
        not count_links
        and not (
            oversized_groups := stored(
                split_oversized_groups(host_assignments, block_shingles)
            )
        ).isEmpty()
    ):
        with materialized(_prefilter_texts(oversized_groups, texts)) as group_texts:
            forest = build_spanning_forest(
                oversized_groups,
                partial(_compare, texts=group_texts, similarity=similarity),
            )
    tile_assignments = stored(
        replicate_to_tiles(host_assignments, block_shingles, forest)
    )
    link_counts = _compare(
        tile_assignments, _prefilter_texts(tile_assignments, texts), similarity
    )
    linked = summarise_links(
        nodes.drop("text_key", "size"),
        link_counts if forest is None else link_counts.union(forest),
    )
    return lookup(doc_summaries, linked, _DIGEST_COLUMNS).selectExpr(
        "doc_id",
        "text_key",
        "component",
        "size AS n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(n_links, 0L) AS n_links",
    )


def _shingle_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.RecordBatch, ShingleSets]]:
    for batch in batches:
        for chunk in iter_text_slices(batch["text"]):
            yield batch[chunk], build_shingle_sets(batch["text"][chunk], width)


def _describe(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's shingle set digest and size. Shingles recurring in a chunk are emitted once, with their first set."""
    for docs, shingle_sets in _shingle_batches(batches, width):
        fingerprints, checksums = shingle_sets.digests().T
        distinct_rows = np.unique(fingerprints, return_index=True)[1]
        hashes = shingle_sets.hashes[
            concat_ranges(
                shingle_sets.bounds[distinct_rows],
                shingle_sets.bounds[distinct_rows + 1],
            )
        ]
        codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
        first_indices = np.flatnonzero(run_start_mask(np.maximum.accumulate(codes)))[
            np.bincount(codes) > 1
        ]
        source_rows = np.repeat(distinct_rows, shingle_sets.sizes[distinct_rows])[
            first_indices
        ]
        recurring = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(source_rows, minlength=len(docs))),
            hashes[first_indices[np.argsort(source_rows)]],
        )
        summary_columns = {
            "fingerprint": fingerprints,
            "check": checksums,
            "size": shingle_sets.sizes,
            "recurring": recurring,
        }
        yield pa.record_batch(
            {"doc_id": docs["doc_id"], "text_key": docs["text_key"]} | summary_columns
        )


def _broadcast_frequent_shingles(doc_summaries: DataFrame) -> Broadcast:
    """Broadcast the shingles that recur in the most chunks, most frequent first, each with a ``leader`` set containing it."""
    frequent_shingles = (
        doc_summaries.selectExpr("fingerprint", "explode(recurring) AS shingle")
        .groupBy("shingle")
        .agg(*aliased_columns(chunks="count(*)", leader="min(fingerprint)"))
        .orderBy(F.desc("chunks"), "shingle")
        .limit(MAX_RECURRING)
        .select("shingle", "leader")
    )
    return doc_summaries.sparkSession.sparkContext.broadcast(
        frequent_shingles.toArrow().combine_chunks()
    )


def _iter_prefix_entries(
    batches: Iterable[pa.RecordBatch],
    recurring: Broadcast,
    similarity: SimilarityConfig,
) -> Iterator[pa.RecordBatch]:
    """Yield one entry per prefix shingle of each distinct set. Frequent shingles get their ``leader`` from ``recurring``.

    For any other shingle, the first entry in a chunk has a null leader, and later entries use that entry's fingerprint.
    ``is_shared`` is true if the chunk has multiple entries for the shingle.
    """
    frequent_shingles, (numerator, denominator) = (
        recurring.value,
        similarity.ratio.as_integer_ratio(),
    )
    for _, shingle_sets in _shingle_batches(batches, similarity.words):
        fingerprints, distinct_rows = np.unique(
            shingle_sets.digests()[:, 0], return_index=True
        )
        sizes = shingle_sets.sizes[distinct_rows]
        prefix_lengths = np.minimum(
            sizes,
            sizes * (denominator - numerator) // denominator
            + 1
            + sizes // _EXTRA_SHINGLE_INTERVAL,
        )
        frequency_ranks = pc.index_in(
            shingle_sets.hashes, value_set=frequent_shingles["shingle"]
        )
        sort_keys = (
            len(frequent_shingles)
            - frequency_ranks.fill_null(len(frequent_shingles)).to_numpy()
        )
        prefixes = [
            start + np.argsort(sort_keys[start : start + size], kind="stable")[:length]
            for start, size, length in zip(
                shingle_sets.bounds[distinct_rows].tolist(),
                sizes.tolist(),
                prefix_lengths.tolist(),
            )
        ]
        prefix_indices = np.concatenate(prefixes)
        shingles = shingle_sets.hashes[prefix_indices]
        entry_fingerprints = np.repeat(fingerprints, prefix_lengths)
        codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
        is_first = run_start_mask(np.maximum.accumulate(codes))
        known_leaders = (
            frequent_shingles["leader"]
            .take(frequency_ranks.take(prefix_indices))
            .combine_chunks()
        )
        yield pa.record_batch(
            {
                "shingle": shingles,
                "fingerprint": entry_fingerprints,
                "size": np.repeat(sizes, prefix_lengths),
                "leader": pc.coalesce(
                    known_leaders,
                    pa.array(entry_fingerprints[is_first][codes], mask=is_first),
                ),
                "is_shared": np.bincount(codes)[codes] > 1,
            }
        )


def _find_shared_prefixes(
    texts: DataFrame, recurring: Broadcast, similarity: SimilarityConfig
) -> DataFrame:
    """Return the prefix entries whose shingle may occur in another set, each with its posting list's ``leader``.

    Frequent shingles are known to be shared and already have a leader, so their entries are never grouped together.
    For any other shingle, the window partition holds one entry per chunk, however many sets in the chunk contain it.
    """
    entries = texts.select("text").mapInArrow(
        partial(_iter_prefix_entries, recurring=recurring, similarity=similarity),
        _PREFIX_ENTRY_SCHEMA,
    )
    shingle_window = (
        "OVER (PARTITION BY IF(leader IS NULL, shingle, shingle ^ fingerprint))"
    )
    return (
        entries.selectExpr(
            "*",
            f"min(fingerprint) {shingle_window} AS first",
            f"max(fingerprint) {shingle_window} AS last",
        )
        .where("leader IS NOT NULL OR is_shared OR first < last")
        .selectExpr(
            "shingle", "fingerprint", "size", "coalesce(leader, first) AS leader"
        )
        .distinct()
    )


def _min_prefix_overlap(size: str, similarity: SimilarityConfig) -> str:
    """Return SQL for the minimum number of prefix shingles that a set of this size shares with any linked set."""
    numerator, denominator = similarity.ratio.as_integer_ratio()
    return f"1 + {size} * {numerator} DIV {denominator * _EXTRA_SHINGLE_INTERVAL}"


def _assign_families(
    shared_prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each set with enough prefix overlap to a ``family``: the most common leader of its posting lists.

    Its remaining prefix shingles are unshared, which gives ``shareable``, an upper bound on its overlap with another set.
    """
    numerator, denominator = similarity.ratio.as_integer_ratio()
    prefix_length_expr = f"least(size, size * {denominator - numerator} DIV {denominator} + 1 + size DIV {_EXTRA_SHINGLE_INTERVAL})"
    return (
        shared_prefixes.groupBy("fingerprint", "leader")
        .agg(*aliased_columns(votes="count(*)", size="min(size)"))
        .groupBy("fingerprint")
        .agg(
            *aliased_columns(
                family="min(struct(-votes, leader)).leader",
                votes="sum(votes)",
                size="min(size)",
            )
        )
        .where(f"votes >= {_min_prefix_overlap('size', similarity)}")
        .selectExpr(
            "fingerprint", "family", f"size - {prefix_length_expr} + votes AS shareable"
        )
    )


def _merge_families(
    shared_prefixes: DataFrame, families: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge families that share an oversized posting list, and return the families and per-shingle posting lists."""
    posting_lists = stored(
        shared_prefixes.join(families, "fingerprint")
        .groupBy("shingle", "family")
        .agg(*aliased_columns(least_size="min(size)", most_size="max(size)"))
    )
    list_lengths = posting_lists.groupBy("shingle").agg(
        *aliased_columns(families="count(*)", first="min(family)")
    )
    oversized_lists = list_lengths.where(f"families > {MAX_FAMILIES_IN_LIST}")
    if oversized_lists.isEmpty():
        return families, posting_lists
    components = connected_components(
        lookup(posting_lists, oversized_lists, ["shingle"], "inner").select(
            "family", "first"
        )
    )
    with_components = lookup(
        families, components.withColumnRenamed("node", "family"), ["family"]
    )
    return _merge_families(
        shared_prefixes,
        stored(
            derive(with_components, family="coalesce(component, family)").drop(
                "component"
            )
        ),
    )


def _find_candidate_family_pairs(
    posting_lists: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs (``family`` < ``partner``) that share enough prefix shingles among sets of compatible size."""
    numerator, denominator = similarity.ratio.as_integer_ratio()
    partners = posting_lists.toDF("shingle", "partner", "partner_least", "partner_most")
    size_filter = f"most_size * {denominator} >= partner_least * {numerator} AND partner_most * {denominator} >= least_size * {numerator}"
    return (
        posting_lists.join(partners, "shingle")
        .where(f"family < partner AND {size_filter}")
        .groupBy("family", "partner")
        .agg(
            *aliased_columns(
                votes="count(*)", size="min(greatest(least_size, partner_least))"
            )
        )
        .where(f"votes >= {_min_prefix_overlap('size', similarity)}")
        .select("family", "partner")
    )


def _compare(
    places: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Join the tile assignments in ``places`` to their texts and count the links in each tile."""

    def count_tile_links(tile: pa.Table) -> pa.Table:
        counter = LinkCounter(tile["node"].to_numpy(), tile["copies"].to_numpy())
        shingle_sets = build_shingle_sets(
            tile["text"].combine_chunks(), similarity.words
        )
        is_left, is_right = (
            pc.equal(tile["block"], tile[side]).to_numpy() for side in ("low", "high")
        )
        for left_indices, right_indices in find_similar_pairs(
            shingle_sets, is_left, is_right, similarity.ratio
        ):
            counter.add(left_indices, right_indices)
        link_counts = counter.table()
        return pa.table(
            [*tile.select(TILE_KEYS)[: len(link_counts)].columns, *link_counts.columns],
            [*TILE_KEYS, *link_counts.column_names],
        )

    tiles = places.join(texts, "text_key").groupBy(*TILE_KEYS)
    return tiles.applyInArrow(
        count_tile_links, f"host long, low long, high long, {LINK_COUNT_SCHEMA}"
    )


def _prefilter_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    return (
        texts.drop("doc_id")
        .where(bloom_filter_predicate(candidates, "text_key"))
        .dropDuplicates(["text_key"])
    )
