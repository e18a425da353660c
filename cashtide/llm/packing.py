"""Vector best-fit packing of documents into training sequences.

A sequence has three capacities: tokens, documents and attention cost, which is the sum of the squared
lengths of its pieces. Pieces are placed longest first, each into the best-fitting open sequence that
satisfies all three limits (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).

Each task packs its own partition, one bounded pool at a time, to avoid shuffling tokens.
Only the pieces of underfilled sequences are repartitioned and repacked.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cashtide.functions.expressions import aliased_columns
from cashtide.llm.arrays import (
    runs_to_binary,
    concat_ranges,
    release_memory,
    iter_text_slices,
)
from cashtide.llm.frames import TEXT_EXPR, ship_library, stored
from cashtide.llm.tokens import BatchEncoder
from cashtide.session import spread

POOL_TOKENS = 4 * 1024**2

_PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids", "carried"]
_PACKED_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long, fill long"
_FILL_THRESHOLD = 0.99
# The encoder scans its entire cache once per chunk of texts, so use larger chunks than usual.
_CHUNK_BYTES = 4 * 1024**2


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits and the heuristic used to choose the best sequence for a piece.

    ``attention`` defaults to the cost of one full-length piece. Demands and residual capacities are
    normalised by the limits. The rule ``norm`` minimises the weighted Euclidean norm of the residual
    capacity; ``dot`` minimises the weighted dot product of the residual capacity and the demand.
    """

    tokens: int = 4096
    documents: int = 512
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: Literal["dot", "norm"] = "dot"

    def __post_init__(self) -> None:
        if min(self.limits) < 1 or self.rule not in ("dot", "norm"):
            raise ValueError(
                "Capacities must be positive, and the rule 'dot' or 'norm'"
            )

    @property
    def limits(self) -> tuple[int, int, int]:
        """The limits on tokens, documents and attention cost."""
        return (
            self.tokens,
            self.documents,
            self.tokens**2 if self.attention is None else self.attention,
        )

    @property
    def piece_tokens(self) -> int:
        """The maximum piece length that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(self.limits[2]))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: SequenceCapacity = SequenceCapacity(),
    eos_id: int = 1,
    pool_tokens: int = POOL_TOKENS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Tokenise ``text``, append ``eos_id`` to each document and pack the documents into sequences.

    A document is split only if it cannot fit in an empty sequence, into maximum-length pieces and a remainder.
    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length``, ``ids`` (little-endian uint32), ``sequence_id``, ``offset``, ``document`` (a surrogate key for
    the input row, which distinguishes repeats in a mix) and the passthrough columns named in ``keep``.
    The vocabulary defaults to ``word_bpe_49k.json`` in the ``TOKENIZER_DIR`` directory.

    Null or empty text produces only the EOS token. Every row is packed, including duplicates and rows with
    a null id. Ties go to the earliest opened sequence. Empty input produces empty output, and other
    columns are ignored.
    """
    ship_library(docs.sparkSession)
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        Path(path).read_text(encoding="utf-8")
    )

    def tokenise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BatchEncoder(vocabulary.value)
        chunks = (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_slices(batch["text"], _CHUNK_BYTES)
        )
        return (
            _tokenise_and_split(chunk, encoder, eos_id, capacity.piece_tokens)
            for chunk in chunks
        )

    def tokenise_and_pack(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _pack_partition(tokenise(batches), capacity, pool_tokens, attempt=0)
        release_memory()

    def repack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_partition(batches, capacity, pool_tokens, attempt=1)

    passthrough = F.struct(
        F.monotonically_increasing_id().alias("document"), *keep
    ).alias("carried")
    texts = spread(docs.select("doc_id", "text", *keep)).select(
        *aliased_columns(doc_id="bigint(doc_id)", text=TEXT_EXPR), passthrough
    )
    schema = (
        StructType.fromDDL(_PACKED_SCHEMA).add(texts.schema["carried"]).toNullable()
    )
    packed = stored(texts.mapInArrow(tokenise_and_pack, schema))
    is_underfilled = f"fill < {_FILL_THRESHOLD * capacity.tokens}"
    underfilled = packed.where(is_underfilled).select(*_PIECE_COLUMNS)
    num_pools = (
        1 + underfilled.selectExpr("coalesce(sum(length), 0)").first()[0] // pool_tokens
    )
    repacked = stored(underfilled.repartition(num_pools).mapInArrow(repack, schema))
    return (
        packed.where(f"NOT {is_underfilled}")
        .unionByName(repacked)
        .select("*", "carried.*")
        .drop("fill", "carried")
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate :func:`pack_documents` output to one row per sequence, with ``ids``, ``doc_ids`` and ``lengths``."""
    return (
        pieces.groupBy("sequence_id")
        .agg(
            *aliased_columns(
                parts="sort_array(collect_list(struct(offset, doc_id, length, ids)))"
            )
        )
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (so_far, more) -> concat(so_far, more)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces by best-fit decreasing and return each piece's sequence index and token offset."""
    limits = np.array(capacity.limits, float)
    weights = np.array(capacity.weights) / limits**2
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    sequences, offsets = np.empty((2, len(lengths)), np.int64)
    num_open = 0
    for piece in np.argsort(-lengths, kind="stable"):
        demand = np.array([lengths[piece], 1, lengths[piece] ** 2], float)
        candidates = np.flatnonzero(
            (remaining[:, :num_open] >= demand[:, None]).all(axis=0)
        )
        if len(candidates):
            residual = remaining.take(candidates, axis=1) - demand[:, None]
            costs = (
                (weights * demand) @ residual
                if capacity.rule == "dot"
                else weights @ residual**2
            )
            chosen = candidates[costs.argmin()]
        else:
            chosen, num_open = num_open, num_open + 1
        sequences[piece], offsets[piece] = (
            chosen,
            capacity.tokens - remaining[0, chosen],
        )
        remaining[:, chosen] -= demand
    return sequences, offsets


def _tokenise_and_split(
    docs: pa.RecordBatch, encoder: BatchEncoder, eos_id: int, piece_tokens: int
) -> pa.RecordBatch:
    ids, offsets = encoder.encode(docs["text"])
    ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
    offsets = offsets + np.arange(len(offsets))
    sizes = np.diff(offsets)
    counts = -(-sizes // piece_tokens)
    doc_indices = np.repeat(np.arange(len(sizes)), counts)
    piece_indices = concat_ranges(np.zeros_like(counts), counts)
    starts = piece_indices * piece_tokens
    piece_offsets = np.append(offsets[doc_indices] + starts, len(ids))
    columns = [
        docs["doc_id"].take(doc_indices),
        piece_indices.astype(np.int32),
        starts,
        np.diff(piece_offsets),
        runs_to_binary(ids, piece_offsets),
    ]
    return pa.record_batch(
        [*columns, docs["carried"].take(doc_indices)], _PIECE_COLUMNS
    )


def _iter_pools(
    pieces: Iterable[pa.RecordBatch], pool_tokens: int
) -> Iterator[pa.Table]:
    pool, num_tokens = [], 0
    for batch in pieces:
        pool.append(batch)
        num_tokens += batch["length"].to_numpy().sum()
        if num_tokens >= pool_tokens:
            yield pa.Table.from_batches(pool)
            pool, num_tokens = [], 0
    if num_tokens:
        yield pa.Table.from_batches(pool)


def _pack_partition(
    pieces: Iterable[pa.RecordBatch],
    capacity: SequenceCapacity,
    pool_tokens: int,
    attempt: int,
) -> Iterator[pa.RecordBatch]:
    """Pack one partition's pieces. Each partition and ``attempt`` uses a disjoint range of sequence ids."""
    base_id = (2 * TaskContext.get().partitionId() + attempt) << 32
    for pool in _iter_pools(pieces, pool_tokens):
        lengths = pool["length"].to_numpy()
        sequences, offsets = pack_best_fit(lengths, capacity)
        token_counts = np.bincount(sequences, lengths).astype(np.int64)
        sequence_columns = {
            "sequence_id": base_id + sequences,
            "offset": offsets,
            "fill": token_counts[sequences],
        }
        piece_columns = {name: pool[name] for name in _PIECE_COLUMNS[:-1]}
        yield from pa.table(
            piece_columns | sequence_columns | {"carried": pool["carried"]}
        ).to_batches()
        base_id += len(token_counts)
