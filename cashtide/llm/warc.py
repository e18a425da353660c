"""Write WARC files and read them in parallel with verified record boundaries.

Spark's built-in reader splits files into fragments at every line that looks like a record header, so any
storage and codec that Spark supports will work. Such a line may belong to an archive embedded in a payload,
so reading takes three steps:

1. Each task emits every *candidate* (an offset where a record appears to start) with its successor's offset.
2. Pointer jumping keeps the candidates reachable from the start of the file, using joins that double
   their stride on each iteration across splits, and array operations within a split.
3. The fragments between consecutive reachable offsets are reassembled and decoded.

Only offsets and the few fragmented records are shuffled. No task holds a whole file: uncompressed files are
read by many tasks, and compressed files are decompressed as a stream, regardless of member size.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cashtide.functions.expressions import derive, aliased_columns
from cashtide.llm.arrays import iter_batch_chunks
from cashtide.llm.frames import ship_library, stored
from cashtide.llm.warc_format import (
    MAGIC,
    RECORD_SCHEMA,
    decode_record,
    encode_record,
    parse_record_length,
)
from cashtide.operators.joins import lookup
from cashtide.session import resolve_hadoop_path, list_folder
from cashtide.sources.text_files import read_raw_lines

SPLIT_BYTES = 4 * 1024**2

_GZIP_LEVEL = 3
_SEPARATOR = b"\n" + MAGIC
_FRAGMENT_SCHEMA = "file string, block long, start long, length long, record_length long, content binary"
_BIN_BYTES = 16 * 1024


class CorruptArchiveError(ValueError):
    """Raised when the chain of valid records ends before the end of a file."""


def write_warc(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = 1000,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new ``folder``.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest id is stored
    as a response and the others as revisits of it. With ``compress``, each record is a gzip member.
    Spark writes and commits the files, so failed tasks leave no partial output. The files are then given
    the extension ``.warc.gz`` or ``.warc`` so that other tools recognise them.

    ``html`` may be a string or binary; null becomes an empty payload. Null ids sort lowest. Rows that
    tie for the largest id are all responses, and rows with the same id and payload share a record id.
    Whitespace and control characters in URLs are percent-encoded. Empty input produces an empty archive,
    and other columns are ignored.
    """
    ship_library(pages.sparkSession)
    hashed_pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(string(url)) AS url",
        "coalesce(binary(html), X'') AS payload",
    ).transform(derive, digest="sha1(payload)")
    originals = stored(
        hashed_pages.where(f"length(payload) >= {revisit_bytes}")
        .groupBy("digest")
        .agg(*aliased_columns(original_id="max(page_id)", copies="count(*)"))
        .where("copies > 1")
        .drop("copies")
    )
    records = derive(
        lookup(hashed_pages, originals, ["digest"]),
        original_id="nullif(original_id, page_id)",
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    # The text writer appends a separator to every row, so use it as each record's last byte.
    separator = b"\x00" if compress else b"\n"

    def encode_row(row: dict) -> bytes:
        record = encode_record(**row, date=warc_date)
        if compress:
            record = gzip.compress(record, _GZIP_LEVEL, mtime=0)
            # A gzip member ends with the high byte of its uncompressed size, which is zero below 16 MiB.
            # If it is nonzero, append an empty member to supply the trailing zero.
            record += b"" if record.endswith(separator) else gzip.compress(b"", mtime=0)
        return record[:-1]

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_batch_chunks(batches, "payload"):
            yield pa.record_batch(
                {"record": pa.array(map(encode_row, chunk.to_pylist()), pa.binary())}
            )

    encoded = records.mapInArrow(encode_batches, "record binary").selectExpr(
        "string(record)"
    )
    encoded.write.text(folder, compression="none", lineSep=separator.decode())
    _rename_part_files(pages.sparkSession, folder, ".warc.gz" if compress else ".warc")


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES, strict: bool = True
) -> DataFrame:
    """Read the records of the WARC files at ``path``. Compressed files need a codec extension such as ``.gz``.

    Columns: ``file``, ``offset`` (in the uncompressed file), ``record_id``, ``record_type``, ``refers_to_id``,
    ``page_id``, ``url``, ``headers``, ``http_headers`` and ``payload``. Offsets are processed in splits of
    ``split_bytes``; the split size does not affect the result.

    Payload content is never parsed as a record, even if it is a complete archive. A truncated or corrupt
    file raises :class:`CorruptArchiveError`, or Spark's own error if decompression fails. With
    ``strict=False``, the records before the corruption are returned. Empty files have no records.
    """
    ship_library(spark)
    fragments, file_sizes = _compute_fragment_offsets(
        read_raw_lines(spark, path, _SEPARATOR.decode(), ignoreCorruptFiles=not strict)
    )
    split_expr = f"offset DIV {split_bytes} AS split"
    # If the rest of a file cannot be decompressed, the separator has consumed one byte of its last complete record.
    chains = stored(
        fragments.where("successor <= file_size + 1")
        .selectExpr(
            "file",
            split_expr,
            "struct(offset, successor, successor > offset + length AS is_cut) AS link",
        )
        .groupBy("file", "split")
        .agg(*aliased_columns(links="sort_array(collect_list(link))"))
    )
    candidates = stored(
        chains.mapInArrow(_add_exit_offsets, "file string, offset long, exit long")
    )
    entries = _find_split_entries(
        candidates, hops=chains.selectExpr("coalesce(max(split), 0)").first()[0]
    )
    end_offsets = stored(
        file_sizes.join(
            entries.groupBy("file").agg(*aliased_columns(end="max(exit)")),
            "file",
            "left",
        )
    )
    if strict:
        for corrupt in end_offsets.where("NOT end <=> file_size").take(1):
            raise CorruptArchiveError(
                f"No whole record at byte {corrupt.end or 0} of {corrupt.file}"
            )

    chains_with_entry = chains.join(
        entries.selectExpr("file", split_expr, "offset AS entry"), ["file", "split"]
    )
    fragmented_records = chains_with_entry.mapInArrow(
        _find_fragmented_records, "file string, first long, stop long"
    )
    records = _reassemble_records(
        lookup(fragments, end_offsets.select("file", "end"), ["file"]).where(
            "offset < end"
        ),
        fragmented_records,
    )
    schema = StructType.fromDDL(f"file string, offset long, {RECORD_SCHEMA}")
    return records.mapInArrow(
        partial(_decode_batches, schema=to_arrow_schema(schema), strict=strict), schema
    )


def resolve_revisits(
    records: DataFrame, columns: Iterable[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from the referenced response, and add its page id as ``refers_to``.

    These columns are null if the response is missing from ``records``.
    """
    columns = list(columns)
    responses = (
        records.where("record_type = 'response' AND record_id IS NOT NULL")
        .selectExpr(
            "record_id AS target", f"struct(page_id, {', '.join(columns)}) AS original"
        )
        .dropDuplicates(["target"])
    )
    is_revisit = "record_type <=> 'revisit'"
    revisits = (
        lookup(
            derive(records.where(is_revisit), target="refers_to_id"),
            responses,
            ["target"],
        )
        .transform(
            derive,
            refers_to="original.page_id",
            **{column: f"original.{column}" for column in columns},
        )
        .drop("target", "original")
    )
    return records.where(f"NOT {is_revisit}").unionByName(
        revisits, allowMissingColumns=True
    )


def _rename_part_files(spark: SparkSession, folder: str, extension: str) -> None:
    """Replace ``.txt`` with ``extension`` on the part files that the text writer committed to a new folder."""
    for name in list_folder(spark, folder):
        if name.endswith(".txt"):
            file_system, source_path = resolve_hadoop_path(spark, f"{folder}/{name}")
            _, target_path = resolve_hadoop_path(
                spark, f"{folder}/{name.removesuffix('.txt')}{extension}"
            )
            if not file_system.rename(source_path, target_path):
                raise OSError(f"Cannot rename {name} in {folder}")


def _compute_fragment_offsets(raw_fragments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the fragments with their ``offset`` and ``successor`` (null without a header), and the file sizes."""
    fragments = stored(
        raw_fragments.drop("position").mapInArrow(_measure_fragments, _FRAGMENT_SCHEMA)
    )
    blocks = stored(
        fragments.groupBy("file", "block")
        .agg(*aliased_columns(bytes="sum(length)"))
        .selectExpr(
            "file",
            "block",
            "sum(bytes) OVER (PARTITION BY file ORDER BY block) - bytes AS bytes_before",
            "sum(bytes) OVER (PARTITION BY file) - 1 AS file_size",
        )
    )
    with_offsets = derive(
        lookup(fragments, blocks, ["file", "block"], "inner"),
        offset="bytes_before + start",
    )
    return (
        derive(with_offsets, successor="offset + record_length"),
        blocks.select("file", "file_size").distinct(),
    )


def _measure_fragments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each fragment's start within its block, its length and its declared record length.

    ``content`` starts with the line feed before the candidate. A file's first fragment gets a synthetic one.
    """
    current_block, start = None, 0
    for chunk in iter_batch_chunks(batches, "raw_bytes"):
        starts, contents = [], []
        for file, block, raw_bytes in zip(*chunk.to_pydict().values()):
            if (file, block) != current_block:
                current_block, start = (file, block), 0
            starts.append(start)
            contents.append((_SEPARATOR if block or start else b"\n") + raw_bytes)
            start += len(contents[-1])
        yield pa.record_batch(
            {
                "file": chunk["file_name"],
                "block": chunk["block"],
                "start": starts,
                "length": list(map(len, contents)),
                "record_length": pa.array(
                    [parse_record_length(content[1:] + b"\n") for content in contents],
                    pa.int64(),
                ),
                "content": contents,
            }
        )


def _iter_chains(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each split's scalar columns as a dict, followed by the three fields of ``links`` as arrays."""
    for batch in batches:
        for split, links in zip(
            batch.drop_columns(["links"]).to_pylist(), batch["links"]
        ):
            yield split, *(
                field.to_numpy(zero_copy_only=False) for field in links.values.flatten()
            )


def _add_exit_offsets(chains: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Annotate each candidate with the ``exit`` offset at which its chain leaves the split."""
    for split, offsets, successors, _ in _iter_chains(chains):
        tail_indices = _find_successor_indices(offsets, successors)
        for _ in range(len(offsets).bit_length()):
            tail_indices = tail_indices[tail_indices]
        exits = successors[tail_indices]
        yield pa.record_batch(
            {
                "file": pa.repeat(split["file"], len(exits)),
                "offset": offsets,
                "exit": exits,
            }
        )


def _find_successor_indices(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the index of each candidate's successor in ``offsets``, or its own index if the successor is absent."""
    indices = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    return np.where(offsets[indices] == successors, indices, np.arange(len(offsets)))


def _find_split_entries(candidates: DataFrame, hops: int) -> DataFrame:
    """Return the ``offset`` and ``exit`` of the first valid record in each split.

    Such a record can only start at offset 0 or at another split's exit. In each pointer-jumping iteration,
    every reached node marks its target as reached, and then all pointers double their stride.
    """
    exits = candidates.selectExpr(
        "file", "explode(array(0L, exit)) AS offset"
    ).distinct()
    nodes = candidates.join(exits, ["file", "offset"]).selectExpr(
        "file", "offset", "exit", "exit AS pointer", "offset = 0 AS reached"
    )
    nodes = stored(nodes)
    for _ in range(hops.bit_length()):
        marked_offsets = nodes.where("reached AND pointer IS NOT NULL").selectExpr(
            "file", "pointer AS offset", "true AS marked"
        )
        targets = nodes.selectExpr("file", "offset AS pointer", "pointer AS further")
        nodes = stored(
            nodes.join(marked_offsets, ["file", "offset"], "left")
            .join(targets, ["file", "pointer"], "left")
            .selectExpr(
                "file",
                "offset",
                "exit",
                "further AS pointer",
                "reached OR marked IS NOT NULL AS reached",
            )
        )
    return nodes.where("reached").select("file", "offset", "exit")


def _find_fragmented_records(
    chains: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the byte ranges of records that are reachable from their split's entry and span multiple fragments."""
    for split, offsets, successors, is_fragmented in _iter_chains(chains):
        reached = offsets == split["entry"]
        pointers = _find_successor_indices(offsets, successors)
        for _ in range(len(offsets).bit_length()):
            reached[pointers[reached]] = True
            pointers = pointers[pointers]
        starts = offsets[reached & is_fragmented]
        stops = successors[reached & is_fragmented]
        yield pa.record_batch(
            {
                "file": pa.repeat(split["file"], len(starts)),
                "first": starts,
                "stop": stops,
            }
        )


def _reassemble_records(pieces: DataFrame, fragmented_records: DataFrame) -> DataFrame:
    """Merge fragments and return the ``file``, ``offset`` and ``content`` of each record.

    The record chain has no gaps, so every fragment outside ``fragmented_records`` is a complete record.
    """
    bins = derive(
        fragmented_records,
        bin=f"explode(sequence(first DIV {_BIN_BYTES}, (stop - 1) DIV {_BIN_BYTES}))",
    )
    fragment_mapping = stored(
        pieces.selectExpr("file", "offset", f"offset DIV {_BIN_BYTES} AS bin")
        .join(bins, ["file", "bin"])
        .where("offset >= first AND offset < stop")
        .select("file", "offset", "first")
    )
    content_expr = "binary(array_join(sort_array(collect_list(struct(offset, string(content) AS part))).part, ''))"
    reassembled = (
        pieces.join(fragment_mapping, ["file", "offset"])
        .groupBy("file", "first")
        .agg(*aliased_columns(content=content_expr))
    )
    return (
        pieces.join(fragment_mapping, ["file", "offset"], "anti")
        .select("file", "offset", "content")
        .union(reassembled)
    )


def _decode_batches(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema, strict: bool
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_batch_chunks(batches, "content"):
        rows = []
        for file, offset, content in zip(*chunk.to_pydict().values()):
            if record := decode_record(content[1:]):
                rows.append({"file": file, "offset": offset} | record)
            elif strict:
                raise CorruptArchiveError(f"No whole record at byte {offset} of {file}")
        yield pa.RecordBatch.from_pylist(rows, schema)
