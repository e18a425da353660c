"""Streaming ingestion of ledger exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cashtide.functions.csv_fields import is_blank
from cashtide.functions.expressions import aliased_columns
from cashtide.functions.money import total
from cashtide.operators.cleaning import IS_OPEN, IS_PAID, clean_ledger, with_date_parts
from cashtide.operators.joins import lookup
from cashtide.schemas import LEDGER, TABLE_SCHEMAS
from cashtide.session import run_concurrently, materialized
from cashtide.sources.books import stream_table
from cashtide.sources.exports import (
    POSITION_COLUMNS,
    ValidatedExports,
    first_lines,
    filter_feed,
)
from cashtide.sources.tables import KeyedTable, Table, create_empty_df
from cashtide.streaming.job import TableJob

_LINEAGE_COLUMNS = (*POSITION_COLUMNS, "header_line_no")
_LINEAGE_SCHEMA = "file_name string, line_no bigint, header_line_no bigint"


class ExportLoader(TableJob):
    """Appends valid export records to a cleaned ledger and invalid records to a quarantine table.

    A file's lines can arrive out of order and across batches. The earliest line seen so far is used as
    the header, and each row records the header it was parsed with. If an earlier line arrives, the
    file is reparsed from the stored lines and the previously parsed rows are superseded.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        line_schema = TABLE_SCHEMAS["export_lines"]
        ledger_schema = _clean_records(
            create_empty_df(spark, f"{_LINEAGE_SCHEMA}, {LEDGER.schema}")
        ).schema
        self._lines = KeyedTable(
            spark,
            f"{self.folder}/lines",
            POSITION_COLUMNS,
            line_schema,
            found_by=["file_name"],
        )
        self._headers = KeyedTable(
            spark, f"{self.folder}/headers", ["file_name"], line_schema
        )
        self._ledger = Table(spark, f"{self.folder}/ledger", ledger_schema)
        self._quarantine = Table(
            spark,
            f"{self.folder}/quarantine",
            f"{_LINEAGE_SCHEMA}, reason string, raw_bytes binary",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_feed(stream, LEDGER).where(f"NOT {is_blank('raw_bytes')}")

    def apply(self, batch: DataFrame, label: str) -> None:
        stored_headers = self._headers.matching(batch)
        earliest_lines = first_lines(batch.unionByName(stored_headers)).distinct()
        previous_headers = stored_headers.selectExpr(
            "file_name", "line_no AS former_line_no"
        )
        with materialized(
            lookup(earliest_lines, previous_headers, ["file_name"])
        ) as headers:
            new_lines = lines_to_parse = batch.distinct()
            seen_files = headers.where("former_line_no IS NOT NULL")
            if not seen_files.isEmpty():
                files = seen_files.selectExpr(
                    "file_name", "line_no < former_line_no AS read_again"
                )
                stored_lines = lookup(
                    self._lines.matching(files), files, ["file_name"], "inner"
                )
                new_lines = new_lines.join(stored_lines, list(POSITION_COLUMNS), "anti")
                lines_to_parse = new_lines.unionByName(
                    stored_lines.where("read_again").drop("read_again")
                )
            # Write parsed rows first: until lines and headers are stored, a retried batch parses the same lines.
            with ValidatedExports(lines_to_parse, [LEDGER], headers) as exports:
                run_concurrently(
                    self.spark,
                    lambda: self._ledger.append(
                        _clean_records(exports.accepted(LEDGER, _LINEAGE_COLUMNS)),
                        label,
                    ),
                    lambda: self._quarantine.append(
                        exports.rejected(_LINEAGE_COLUMNS), label
                    ),
                )
            run_concurrently(
                self.spark,
                lambda: self._lines.upsert(new_lines, label=label),
                lambda: self._headers.upsert(
                    headers.select(*batch.columns), label=label
                ),
            )

    def ledger(self) -> DataFrame:
        """Return the cleaned rows loaded so far, with their source file and line number."""
        return self._as_last_read(self._ledger)

    def quarantine(self) -> DataFrame:
        """Return the rejected records, with their rejection reason and raw bytes."""
        return self._as_last_read(self._quarantine)

    def result(self) -> DataFrame:
        return (
            self.ledger()
            .groupBy("file_name", "company")
            .agg(
                *aliased_columns(
                    row_count="count(*)",
                    paid_amount=total("amount", IS_PAID),
                    open_amount=total("amount", IS_OPEN),
                    last_doc_date="max(doc_date)",
                )
            )
        )

    def _as_last_read(self, table: Table) -> DataFrame:
        headers = self._headers.read().selectExpr(
            "file_name", "line_no AS header_line_no"
        )
        return lookup(table.read(), headers, headers.columns, "semi").drop(
            "header_line_no"
        )


def _clean_records(records: DataFrame) -> DataFrame:
    return with_date_parts(clean_ledger(records))


def stream_export_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest ledger exports as a stream and return control totals per file and company."""
    return ExportLoader(spark, folder).catch_up(
        stream_table(spark, data_dir, "export_lines")
    )
