"""Read text files of any size as one row per line, or one row per multiline CSV record.

Large files are read in parallel, one block per task. Each block's line offset and initial quote state
depend on the preceding blocks, and are computed with a prefix scan over one summary row per block.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cashtide.functions.csv_fields import ends_in_quotes, decode_line
from cashtide.functions.expressions import derive, aliased_columns
from cashtide.operators.joins import lookup
from cashtide.session import materialize

MAX_RECORD_BYTES = 64 * 1024**2

_BLOCK_KEY = ["file_name", "block"]
_RECORD_KEY = ["file_name", "first_line"]
_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def read_raw_lines(
    spark: SparkSession, path: str, separator: str = "\n", **options: str | bool
) -> DataFrame:
    """Read a file, directory or glob as undecoded ``raw_bytes`` rows, split on ``separator``.

    Sort by ``file_name``, ``block`` and ``position`` to recover the original order.
    """
    return spark.read.load(
        path, "text", lineSep=separator, recursiveFileLookup=True, **options
    ).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS position",
        "binary(value) AS raw_bytes",
    )


def add_line_numbers(pieces: DataFrame) -> DataFrame:
    """Return ``file_name``, a 1-based ``line_no`` and ``raw_bytes`` for each line from :func:`read_raw_lines`."""
    lines = materialize(pieces)
    line_offset = "sum(lines) OVER (PARTITION BY file_name ORDER BY block) - lines"
    blocks = materialize(
        lines.groupBy(*_BLOCK_KEY)
        .agg(*aliased_columns(lines="count(*)", first_position="min(position)"))
        .selectExpr(*_BLOCK_KEY, f"{line_offset} - first_position + 1 AS shift")
    )
    return lookup(lines, blocks, _BLOCK_KEY, "inner").selectExpr(
        "file_name", "position + shift AS line_no", "raw_bytes"
    )


def assemble_multiline_records(
    pieces: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Number lines like :func:`add_line_numbers`, merging those spanned by a quoted field into one record.

    Each record takes its first line's number and keeps its original line breaks. An unclosed quote could
    turn a whole file into a single record too large for one task, so records over ``max_record_bytes``
    are left as individual lines and flagged ``is_runaway``.
    """
    lines = _with_record_boundaries(pieces)
    is_single_line = "line_no = first_line AND NOT stays_open"
    parts = lines.where(f"NOT ({is_single_line})")
    record_sizes = parts.groupBy(*_RECORD_KEY).agg(
        *aliased_columns(record_bytes="sum(length(raw_bytes) + 1) - 1")
    )
    oversized = materialize(record_sizes.where(f"record_bytes > {max_record_bytes}"))
    sorted_lines = (
        "sort_array(collect_list(struct(line_no, string(raw_bytes) AS line))).line"
    )
    merged = (
        lookup(parts, oversized, _RECORD_KEY, "anti")
        .groupBy(*_RECORD_KEY)
        .agg(
            *aliased_columns(
                line_no="min(line_no)",
                raw_bytes=rf"binary(array_join({sorted_lines}, '\n'))",
            )
        )
    )
    dfs = (
        (lines.where(is_single_line), False),
        (merged, False),
        (lookup(parts, oversized, _RECORD_KEY, "semi"), True),
    )
    columns = ("file_name", "line_no", "raw_bytes")
    flagged_dfs = (
        df.selectExpr(*columns, f"{is_oversized} AS is_runaway")
        for df, is_oversized in dfs
    )
    return materialize(reduce(DataFrame.union, flagged_dfs))


def _with_record_boundaries(pieces: DataFrame) -> DataFrame:
    """Add each line's ``line_no``, its record's ``first_line``, and ``stays_open`` (the line ends inside quotes).

    A block's initial quote state depends on the preceding blocks, so its lines are evaluated for both states.
    A prefix scan over the blocks then selects the correct one.
    """
    by_block = "PARTITION BY file_name, block ORDER BY position"
    by_file = "PARTITION BY file_name ORDER BY block"
    states = ("if_closed", "if_open")
    end_exprs = {f"end_{state}": f"max(IF({state}, NULL, nth))" for state in states}
    stays_open = ends_in_quotes("""concat('"', text)""")
    lines = materialize(
        derive(pieces, text=decode_line("raw_bytes"))
        .transform(
            derive,
            if_closed=ends_in_quotes("text"),
            if_open=f"""NOT contains(text, '"') OR {stays_open}""",
        )
        .drop("text")
        .transform(_scan_quote_states, by_block)
        .transform(derive, nth=f"count(*) OVER ({by_block} {_CUMULATIVE_FRAME})")
        .transform(
            derive,
            **{
                name: f"{expr} OVER ({by_block} {_PRECEDING_ROWS_FRAME})"
                for name, expr in end_exprs.items()
            },
        )
    )
    last_record_end = "lines_before + IF(starts_open, end_if_open, end_if_closed)"
    blocks = materialize(
        lines.groupBy(*_BLOCK_KEY)
        .agg(
            *aliased_columns(
                lines="count(*)",
                **{state: f"max_by({state}, nth)" for state in states},
                **end_exprs,
            )
        )
        .transform(_scan_quote_states, by_file)
        .transform(
            derive,
            starts_open=f"lag(if_closed, 1, false) OVER ({by_file})",
            lines_before=f"sum(lines) OVER ({by_file}) - lines",
        )
        .transform(
            derive,
            earlier_end=f"max({last_record_end}) OVER ({by_file} {_PRECEDING_ROWS_FRAME})",
        )
        .select(*_BLOCK_KEY, "starts_open", "lines_before", "earlier_end")
    )
    return lookup(lines, blocks, _BLOCK_KEY, "inner").selectExpr(
        "file_name",
        "lines_before + nth AS line_no",
        f"coalesce({last_record_end}, earlier_end, 0) + 1 AS first_line",
        "IF(starts_open, if_open, if_closed) AS stays_open",
        "raw_bytes",
    )


def _scan_quote_states(steps: DataFrame, window: str) -> DataFrame:
    """Compute the cumulative quote state with a prefix scan over ``if_closed`` and ``if_open``.

    On input, the columns indicate whether a step ends inside quotes for each initial state. On output, they
    cover all steps up to and including the current one. A step preserves, toggles or resets the state, so the
    result is the state at the last reset XOR the parity of the toggles since.
    """
    over_clause = f"OVER ({window} {_CUMULATIVE_FRAME})"
    return (
        derive(
            steps, flipped=f"count_if(if_closed AND NOT if_open) {over_clause} % 2 = 1"
        )
        .transform(
            derive,
            base=f"last(IF(if_closed = if_open, if_closed != flipped, NULL), true) {over_clause}",
        )
        .transform(
            derive,
            if_closed="coalesce(base, false) != flipped",
            if_open="coalesce(base, true) != flipped",
        )
        .drop("flipped", "base")
    )
