"""Remove boilerplate lines shared by many documents, such as menus, footers and licence notices.

Lines are exploded, normalised and hashed, and only the hashes are counted. The positions to drop are
joined back to each document, and its text is rebuilt from the remaining lines within the same row.
Only built-in functions are used, and the documents that share a line are never collected into one list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtide.functions.expressions import derive, literal, aliased_columns
from cashtide.llm.frames import (
    ascii_lower,
    stored,
    with_struct_fields,
    left_join_as_struct,
)
from cashtide.operators.joins import lookup
from cashtide.session import spread

_LINES_EXPR = r"split(coalesce(string(text), ''), '\n', -1)"
_WHITE_SPACE = literal(" \t\n\v\f\r")
_DOCUMENT_KEY_EXPR = "struct(xxhash64(doc_id) AS id, xxhash64(text) AS text)"
_LINE_HASH_COLUMNS = ["high", "low"]


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Remove lines that appear in at least ``min_documents`` documents from each ``text``.

    Texts are split on line feeds. Lines are normalised by trimming ASCII whitespace and lowercasing A-Z,
    then compared by 128-bit hash. Lines shorter than ``min_length`` characters after normalisation are always
    kept. The remaining lines keep their content and order and are joined with line feeds. Returns one row
    per input row with the updated ``text``, the original line count ``n_lines``, and ``n_dropped``.

    A null or empty text counts as one empty line and is unchanged. A text becomes empty if all its lines are dropped.
    A line repeated within a document counts once. Rows with the same ``doc_id`` (including null) and text count
    as one document and get the same result. Empty input produces empty output. Other columns pass
    through unless they are named ``n_lines`` or ``n_dropped``.
    """
    line_hashes = stored(_hash_lines(docs, min_length))
    repeated_hashes = stored(
        line_hashes.groupBy(*_LINE_HASH_COLUMNS)
        .agg(*aliased_columns(documents="count(DISTINCT document)"))
        .where(f"documents >= {min_documents}")
        .select(*_LINE_HASH_COLUMNS)
    )
    positions_to_drop = stored(
        lookup(line_hashes, repeated_hashes, _LINE_HASH_COLUMNS, "semi")
        .groupBy("document")
        .agg(*aliased_columns(positions="collect_set(position)"))
    )
    joined_docs, match_col = left_join_as_struct(
        docs, _DOCUMENT_KEY_EXPR, positions_to_drop, "document"
    )
    remaining_lines_expr = f"transform(array_except(sequence(0, size(lines) - 1), {match_col}.positions), at -> lines[at])"
    # Bind the split text to a lambda argument so that it is split once rather than once per line.
    cleaned_text_expr = rf"transform(array({_LINES_EXPR}), lines -> array_join({remaining_lines_expr}, '\n'))[0]"
    output_columns = aliased_columns(
        text=f"IF({match_col} IS NULL OR text IS NULL, string(text), {cleaned_text_expr})",
        n_lines=f"bigint(size({_LINES_EXPR}))",
        n_dropped=f"bigint(coalesce(array_size({match_col}.positions), 0))",
    )
    return with_struct_fields(joined_docs, F.struct(*output_columns)).drop(match_col)


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the ``document``, ``position`` and hash of each line with at least ``min_length`` characters after trimming."""
    return (
        spread(docs.select("doc_id", "text"))
        .transform(derive, document=_DOCUMENT_KEY_EXPR)
        .selectExpr("document", f"posexplode({_LINES_EXPR}) AS (position, line)")
        .transform(derive, line=f"btrim(line, {_WHITE_SPACE})")
        .where(f"length(line) >= {min_length}")
        .transform(derive, key=ascii_lower("line"))
        .selectExpr(
            "document", "position", "xxhash64(key) AS high", "xxhash64(1, key) AS low"
        )
    )
