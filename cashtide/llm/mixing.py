"""Weighted mixing of sources, sampled in blocks of a fixed number of words.

1. Each source's documents are concatenated in hash order and split into blocks.
2. The mix is a sequence of slots, split into shards. The number of slots per source in each shard
   is multinomial, conditioned on the source totals: every source gets one ``ticket`` per block it
   needs, and a pseudorandom permutation maps tickets to slots. Shard composition therefore varies
   as in random sampling, while the overall mix meets its word targets exactly.
3. Each source's slots are mapped, in order, to a pseudorandom permutation of its block numbers,
   reshuffled every epoch. Blocks are thus sampled without replacement within an epoch.
4. Slots are joined to blocks on source and block number.

Only built-in functions are used, planning shuffles no text, and no source is collected into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtide.functions.expressions import array_of, derive, literal, aliased_columns
from cashtide.llm.frames import stored
from cashtide.operators.joins import lookup
from cashtide.operators.ordering import repeat_rows, running_total

POSITION_COLUMNS = ("epoch", "shard", "slot")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_AND_SPACE_PATTERN = _WORD_PATTERN + r"[\x20\x09-\x0D]*"
_DOCUMENT_KEY_EXPR = (
    "unhex(md5(to_json(struct(doc_id, source, xxhash64(text) AS text))))"
)
_SHUFFLE_ROUNDS = 32


class MixPlan(NamedTuple):
    """The sampling plan for a mix.

    ``sources``: ``source``, ``source_size``, ``weight`` and ``target``, with sizes and targets in words.
    ``documents``: one row per input row, with ``doc_id``, ``source`` and ``size``, keyed by ``key`` and ``copy``.
    ``spans``: the document span at each ``shard``, ``slot`` and ``offset``. It is ``words`` words long, starts
    at the document's zero-based ``first_word``, and comes from the given ``block`` and ``epoch`` of its source.
    """

    sources: DataFrame
    documents: DataFrame
    spans: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 4096,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``fraction`` times the total word count, sampling sources in proportion to ``weights``.

    ``docs`` has ``doc_id``, ``source`` and ``text``; ``weights`` has ``source`` and ``weight``. Each target
    is capped at ``max_epochs`` times the source's size, and the excess is redistributed by weight. Each
    source contributes its target rounded to a whole word. A block is shorter than ``block_words`` only at the
    end of an epoch or of the target. The plan depends only on the rows and ``seed``, not on partitioning.

    Null is treated as a regular source, and sources without a positive weight contribute nothing. Null or
    blank text has size 0. A long text spans several blocks. Duplicate rows and rows with a null id count as
    separate documents. Empty input produces an empty mix, and other columns are ignored.
    """
    documents = stored(_with_word_offsets(docs))
    sources = _compute_source_targets(documents, weights, fraction, max_epochs)
    slots = _assign_blocks_to_slots(
        _allocate_shard_slots(sources, block_words, shard_blocks, seed),
        block_words,
        seed,
    )
    blocks = derive(
        documents.where("size > 0"),
        block=f"explode(sequence(start DIV {block_words}, (start + size - 1) DIV {block_words}))",
    )
    spans = (
        lookup(slots, blocks, ["source", "block"], "inner")
        .transform(derive, ahead=f"start - block * {block_words}")
        .transform(
            derive, offset="greatest(ahead, 0)", first_word="greatest(-ahead, 0)"
        )
        .transform(derive, words="least(ahead + size, slot_words) - offset")
        .where("words > 0")
        .select(
            "shard",
            "slot",
            "offset",
            "source",
            "epoch",
            "block",
            "doc_id",
            "key",
            "copy",
            "first_word",
            "words",
        )
    )
    return MixPlan(sources, documents.drop("start"), spans)


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = derive(
        docs.select("source").distinct(), corpus="0", is_unnamed="source IS NULL"
    )
    ranked = running_total(sources, ["corpus"], ["is_unnamed", "source"], "1", "rank")
    return ranked.selectExpr(
        "source",
        f"get({array_of(map(float, cycle))}, int((rank - 1) % {len(cycle)})) AS weight",
    )


def count_sampled_words(mix: MixPlan) -> DataFrame:
    """Count the words ``taken`` per input row, including repeats, alongside its size and its source's totals."""
    word_counts = mix.spans.groupBy("key", "copy").agg(
        *aliased_columns(taken="sum(words)")
    )
    return lookup(
        lookup(mix.documents, word_counts, ["key", "copy"]), mix.sources, ["source"]
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0L) AS taken",
        "source",
    )


def apply_mix(docs: DataFrame, mix: MixPlan, places: bool = False) -> DataFrame:
    """Return each row of ``docs`` once per epoch in which ``mix`` samples any of its words.

    A fully sampled document keeps its text. A partially sampled one keeps only the sampled words, each
    with its trailing whitespace. All other columns pass through; duplicates on id, source and text take
    those values from one arbitrary row. If ``places`` is set, :data:`POSITION_COLUMNS` are added or replaced.
    They hold the row's epoch and first position in the mix, so a trainer can read rows in mix order.
    """
    parts_expr = "sort_array(collect_list(struct(first_word, words)))"
    samples = (
        mix.spans.groupBy("key", "copy", "epoch")
        .agg(
            *aliased_columns(
                words="sum(words)",
                parts=parts_expr,
                shard="min(shard)",
                slot="min(slot)",
            )
        )
        .join(mix.documents, ["key", "copy"])
        .selectExpr("key", *POSITION_COLUMNS, "IF(words < size, parts, NULL) AS parts")
    )
    unique_docs = docs.selectExpr(
        f"{_DOCUMENT_KEY_EXPR} AS key", "struct(*) AS doc"
    ).dropDuplicates(["key"])
    passages_expr = "transform(parts, part -> slice(all_words, int(part.first_word) + 1, int(part.words)))"
    words_expr = f"regexp_extract_all(doc.text, {literal(_WORD_AND_SPACE_PATTERN)}, 0)"
    # Bind the words to a lambda argument so the text is split once rather than once per part.
    excerpt_expr = f"transform(array({words_expr}), all_words -> array_join(flatten({passages_expr}), ''))[0]"
    text = F.expr(f"IF(parts IS NULL, doc.text, {excerpt_expr})")
    doc = F.col("doc").withField("text", text)
    for name in POSITION_COLUMNS if places else ():
        doc = doc.withField(name, F.col(name))
    return (
        lookup(stored(samples), unique_docs, ["key"], "inner")
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def permute_index(index: str, size: str, key: str) -> str:
    """Build SQL that maps ``index`` through a pseudorandom permutation of 0 to ``size`` - 1, seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which is exact for any size.
    """
    partner = f"pmod(pmod(xxhash64({key}, step), {size}) - place, {size})"
    should_swap = f"xxhash64({key}, step, greatest(place, {partner})) < 0"
    return f"aggregate(sequence(1, {_SHUFFLE_ROUNDS}), bigint({index}), (place, step) -> IF({should_swap}, {partner}, place))"


def _with_word_offsets(docs: DataFrame) -> DataFrame:
    """Compute each row's word count (``size``) and word offset within its source (``start``)."""
    size_expr = f"bigint(coalesce(regexp_count(text, {literal(_WORD_PATTERN)}), 0))"
    doc_sizes = docs.selectExpr(
        "doc_id", "source", f"{_DOCUMENT_KEY_EXPR} AS key", f"{size_expr} AS size"
    )
    copy_counts = doc_sizes.groupBy(*doc_sizes.columns).agg(
        *aliased_columns(copies="count(*)")
    )
    end_offsets = running_total(
        copy_counts, ["source"], ["key"], "size * copies", "stop"
    )
    return repeat_rows(end_offsets, "copies", "copy").selectExpr(
        *doc_sizes.columns, "copy", "stop - size * (copies - copy) AS start"
    )


def _compute_source_targets(
    documents: DataFrame, weights: DataFrame, fraction: float, max_epochs: int
) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    sizes = documents.groupBy("source").agg(*aliased_columns(source_size="sum(size)"))
    valid_weights = (
        weights.where("weight > 0 AND NOT isnan(weight)")
        .groupBy("source")
        .agg(*aliased_columns(weight="max(weight)"))
    )
    sources = stored(
        derive(
            lookup(sizes, valid_weights, ["source"]),
            weight="double(coalesce(weight, 0))",
        )
    )
    cap, scale = f"{max_epochs} * source_size", 0.0
    while True:
        is_capped = f"weight * {literal(scale)} > {cap}"
        remaining_words = f"{literal(float(fraction))} * sum(source_size) - sum(IF({is_capped}, {cap}, 0))"
        next_scale = sources.selectExpr(
            f"try_divide({remaining_words}, sum(IF({is_capped}, 0, weight)))"
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return derive(sources, target=f"least(weight * {literal(scale)}, {cap})")
        scale = next_scale


def _allocate_shard_slots(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return the allocated ``slots`` and their count (``drawn``) for each shard and source."""

    def block_count_expr(words: str) -> str:
        return f"(({words}) + {block_words - 1}) DIV {block_words}"

    quotas = (
        sources.selectExpr(
            "source", "source_size", "bigint(rint(target)) AS quota", "0 AS corpus"
        )
        .where("quota > 0")
        .transform(derive, epoch_blocks=block_count_expr("source_size"))
        .transform(
            derive,
            tickets=f"quota DIV source_size * epoch_blocks + {block_count_expr('quota % source_size')}",
        )
    )
    total_slots = quotas.selectExpr("coalesce(sum(tickets), 1)").first()[0]
    cumulative = running_total(
        quotas, ["corpus"], ["source"], "tickets", "tickets_so_far"
    )
    return (
        repeat_rows(cumulative, "tickets", "ticket", chunk=shard_blocks)
        .transform(
            derive,
            slot=permute_index(
                "tickets_so_far - tickets + ticket", f"{total_slots}L", f"{seed}L"
            ),
        )
        .transform(derive, shard=f"slot DIV {shard_blocks}")
        .groupBy("shard", "source", "source_size", "quota", "epoch_blocks")
        .agg(*aliased_columns(drawn="count(*)", slots="sort_array(collect_list(slot))"))
    )


def _assign_blocks_to_slots(
    allocations: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Assign a ``block`` to each slot. A source's partial final block comes last in every epoch."""
    full_blocks = f"(source_size DIV {block_words})"
    permuted_block = permute_index("turn", full_blocks, f"{seed}L, source, epoch")
    return (
        running_total(allocations, ["source"], ["shard"], "drawn", "drawn_so_far")
        .selectExpr("*", "posexplode(slots) AS (nth, slot)")
        .transform(derive, draw="drawn_so_far - drawn + nth")
        .transform(derive, epoch="draw DIV epoch_blocks", turn="draw % epoch_blocks")
        .selectExpr(
            "shard",
            "slot",
            "source",
            "epoch",
            f"IF(turn < {full_blocks}, {permuted_block}, turn) AS block",
            f"least({block_words}, quota - epoch * source_size - turn * {block_words}) AS slot_words",
        )
    )
