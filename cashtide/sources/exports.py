"""Parse Latin-1 CSV exports into typed records and rejected records.

Exports are represented as a DataFrame of lines (``file_name``, ``line_no``, ``raw_bytes``). Each file's
header is parsed into one row of column positions, which is joined back to its lines. No task needs a
whole file, so a single large export parallelizes as well as many small ones.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtide.functions.csv_fields import (
    are_numbers,
    has_unbalanced_quotes,
    is_blank,
    decode_line,
    split_fields,
    cast_field,
)
from cashtide.functions.expressions import array_of, derive, literal, aliased_columns
from cashtide.operators.joins import lookup
from cashtide.schemas import Feed, Field
from cashtide.session import materialize, spread
from cashtide.sources.text_files import (
    add_line_numbers,
    read_raw_lines,
    assemble_multiline_records,
)

REJECT_REASONS = ("bad_header", "bad_shape", "bad_number")
POSITION_COLUMNS = ("file_name", "line_no")

_FEED_NAME = "substring_index(file_name, '/', 1)"
_EXTRAS_SUFFIX = "_extra_columns"


def read_export_files(
    spark: SparkSession, paths: Mapping[str, str], multiline: bool = False
) -> DataFrame:
    """Read CSV files as raw lines. ``paths`` maps each feed name to a file, folder or glob.

    With ``multiline``, quoted fields may contain line breaks and each row is a complete record, regardless of
    block boundaries. An unclosed quote then causes all lines up to the next quote to be quarantined;
    without ``multiline``, only the line containing it is rejected.
    """
    feed_dfs = (
        derive(
            read_raw_lines(spark, path),
            file_name=f"concat({literal(feed_name + '/')}, file_name)",
        )
        for feed_name, path in paths.items()
    )
    raw_lines_df = reduce(DataFrame.unionByName, feed_dfs)
    return (
        assemble_multiline_records(raw_lines_df)
        if multiline
        else add_line_numbers(raw_lines_df)
    )


def filter_feed(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the lines belonging to ``feed``. The redundant prefix check enables predicate pushdown."""
    name_sql = literal(feed.name)
    return lines.where(
        f"startswith(file_name, {name_sql}) AND {_FEED_NAME} = {name_sql}"
    )


def exclude_feed(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the lines not matched by :func:`filter_feed`."""
    return lines.where(f"{_FEED_NAME} IS DISTINCT FROM {literal(feed.name)}")


def first_lines(lines: DataFrame) -> DataFrame:
    """Return each file's first non-blank line (null if there is none) and the number of ``records`` after it."""
    blank = is_blank("raw_bytes")
    aggs = aliased_columns(
        line_no=f"min(IF({blank}, NULL, line_no))",
        records=f"greatest(count_if(NOT {blank}) - 1, 0)",
    )
    file_stats_df = materialize(lines.groupBy("file_name").agg(*aggs))
    headers_df = lines.join(file_stats_df, list(POSITION_COLUMNS)).select(
        *POSITION_COLUMNS, "raw_bytes", "records"
    )
    return headers_df.unionByName(
        file_stats_df.where("line_no IS NULL"), allowMissingColumns=True
    )


def parse_file_layouts(headers: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Parse each header into column positions and check that every required column appears exactly once."""

    def headers_sql(get_fields: Callable[[Feed], Sequence[Field]]) -> str:
        cases = (
            f"WHEN {literal(feed.name)} THEN {array_of(f.header for f in get_fields(feed))}"
            for feed in feeds
        )
        return f"CAST(CASE feed {' '.join(cases)} END AS array<string>)"

    required = headers_sql(lambda feed: feed.fields)
    numeric = headers_sql(lambda feed: feed.number_fields)
    position = "name -> int(array_position(header, name)) - 1"
    occurs_once = "name -> size(filter(header, other -> other = name)) = 1"
    unique_name = (
        "IF(array_position(header, name) = at + 1, name, concat(name, '.', at))"
    )
    columns = f"transform(header, (name, at) -> named_struct('name', {unique_name}, 'at', at))"
    return (
        derive(headers, feed=_FEED_NAME, header=split_fields(decode_line("raw_bytes")))
        .transform(
            derive,
            width="size(header)",
            header_ok=f"coalesce(forall({required}, {occurs_once}), false)",
            positions=f"transform({required}, {position})",
            number_positions=f"transform({numeric}, {position})",
        )
        .transform(
            derive,
            extras=f"filter({columns}, c -> NOT array_contains(positions, c.at))",
        )
        .withColumnRenamed("line_no", "header_line_no")
        .drop("raw_bytes", "header")
    )


class ValidatedExports:
    """Export lines validated against the feed schemas.

    A record is rejected with the first of :data:`REJECT_REASONS` that applies: its file has an unknown
    feed or a missing or duplicate required column; it has an unclosed quote or the wrong field count; or
    a numeric column contains neither a plain decimal nor a null token. Rejected records never fail a load.

    ``headers`` defaults to the result of :func:`first_lines` on ``lines``. Inside a ``with`` block,
    the parsed lines are cached to avoid parsing them again for each write.
    """

    def __init__(
        self, lines: DataFrame, feeds: Sequence[Feed], headers: DataFrame | None = None
    ) -> None:
        self.layouts = parse_file_layouts(
            materialize(first_lines(lines)) if headers is None else headers, feeds
        )
        max_numeric_fields = max(len(feed.number_fields) for feed in feeds)
        numeric_exprs = [
            f"get(fields, get(number_positions, {index}))"
            for index in range(max_numeric_fields)
        ]
        is_unterminated = "is_runaway" if "is_runaway" in lines.columns else "false"
        reason = f"""CASE WHEN NOT header_ok THEN 'bad_header'
                          WHEN size(fields) != width OR {has_unbalanced_quotes("text")} OR {is_unterminated} THEN 'bad_shape'
                          WHEN NOT {are_numbers(numeric_exprs)} THEN 'bad_number' END"""
        self._records = (
            lookup(
                lines.where(f"NOT {is_blank('raw_bytes')}"),
                self.layouts,
                ["file_name"],
                "inner",
            )
            .where("line_no > header_line_no")
            .transform(spread, sized_like=lines)
            .transform(derive, text=decode_line("raw_bytes"))
            # Wrap the split in a generator so Spark evaluates it once instead of inlining it into every filter.
            .transform(derive, fields=f"explode(array({split_fields('text')}))")
            .transform(derive, reason=reason)
            .transform(derive, raw_bytes="IF(reason IS NULL, NULL, raw_bytes)")
            .selectExpr(
                *POSITION_COLUMNS,
                "header_line_no",
                "feed",
                "fields",
                "positions",
                "extras",
                "reason",
                "raw_bytes",
            )
        )

    def __enter__(self) -> ValidatedExports:
        self._records.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._records.unpersist()

    def accepted(
        self,
        feed: Feed,
        keep: Sequence[str] = POSITION_COLUMNS,
        extras: bool = False,
        optional: Sequence[Field] = (),
    ) -> DataFrame:
        """Return a feed's valid records as typed columns, preceded by the source position columns in ``keep``.

        With ``extras``, columns outside the feed schema are packed into a single array column, which
        :func:`unpack_extra_columns` expands. ``optional`` columns are returned as raw strings, or null
        if they are missing from the file's header.
        """
        field_exprs = {
            field.name: f"get(fields, get(filter(extras, c -> c.name = {literal(field.header)}), 0).at)"
            for field in optional
        }
        field_exprs |= {
            field.name: cast_field(
                f"get(fields, get(positions, {index}))", field.data_type
            )
            for index, field in enumerate(feed.fields)
        }
        columns = [
            *keep,
            *aliased_columns(**field_exprs),
            *([self._extra_columns(feed)] if extras else []),
        ]
        return self._records.where(
            f"feed = {literal(feed.name)} AND reason IS NULL"
        ).select(*columns)

    def feeds_with_records(self) -> set[str]:
        """Return the names of feeds with at least one accepted record."""
        return {
            row.feed
            for row in self._records.where("reason IS NULL")
            .select("feed")
            .distinct()
            .collect()
        }

    def rejected(self, keep: Sequence[str] = POSITION_COLUMNS) -> DataFrame:
        """Return the rejected records from all feeds, with their reject reason and raw bytes."""
        return self._records.where("reason IS NOT NULL").selectExpr(
            *keep, "reason", "raw_bytes"
        )

    @cached_property
    def _extra_headers(self) -> dict[str, list[str]]:
        """The column names outside each feed's schema, collected from files with a valid header."""
        headers_df = self.layouts.where("header_ok").selectExpr(
            "feed", "explode(extras.name) AS header"
        )
        return dict(
            headers_df.groupBy("feed")
            .agg(F.sort_array(F.collect_set("header")))
            .collect()
        )

    def _extra_columns(self, feed: Feed) -> Column:
        value_sql = cast_field("get(fields, c.at)", "string")
        pairs = F.expr(
            f"transform(extras, c -> named_struct('name', c.name, 'value', {value_sql}))"
        )
        return pairs.alias(
            feed.name + _EXTRAS_SUFFIX,
            metadata={"headers": self._extra_headers.get(feed.name, [])},
        )


def unpack_extra_columns(df: DataFrame, *source_dfs: DataFrame) -> DataFrame:
    """Expand all packed extra columns passed through from ``source_dfs`` into top-level columns of ``df``.

    Each column is named after its header, with underscores appended to resolve name collisions.
    """
    fields = (
        field
        for source_df in source_dfs
        for field in source_df.schema
        if field.name.endswith(_EXTRAS_SUFFIX)
    )
    for packed_column, headers in (
        (field.name, field.metadata["headers"]) for field in fields
    ):
        used_names = {"", *(column.lower() for column in df.columns)}
        columns = {}
        for header in headers:
            name = header
            while name.lower() in used_names:
                name += "_"
            used_names.add(name.lower())
            columns[name] = F.expr(
                f"get(filter({packed_column}, c -> c.name = {literal(header)}), 0).value"
            )
        df = df.select(
            "*", *(value.alias(name) for name, value in columns.items())
        ).drop(packed_column)
    return df
