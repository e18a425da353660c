"""Versioned tables with atomic writes.

Overwriting a folder deletes the old data before the new data is written, so a failed job leaves
nothing to read. Instead, each write goes to a new numbered subfolder of the table and is committed
only once Spark has written its ``_SUCCESS`` marker::

    ledger/000001-full/            superseded snapshot
    ledger/000002-full/            current snapshot
    ledger/000003-part-batch7/     delta on top of the current snapshot

Nothing is overwritten or deleted, so a DataFrame read from a table stays valid after later
writes. Each table supports one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cashtide.functions.expressions import derive
from cashtide.operators.joins import lookup, split_join_candidates
from cashtide.session import estimate_size_bytes, resolve_hadoop_path, list_folder

_CSV = {"header": "true", "escape": '"', "encoding": "UTF-8"}
_WRITE_OPTIONS = {
    "parquet": {},
    # Multiline CSV files are not splittable, so cap the number of records per file.
    "csv": {
        **_CSV,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "maxRecordsPerFile": 500_000,
    },
}
# Unquoted empty fields are null regardless of nullValue; setting it to a sentinel preserves "" as an empty string.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV, "multiLine": "true", "lineSep": "\n", "nullValue": "\uffff"},
}

_VERSION_NAME = re.compile(
    r"(?P<number>\d+)-(?:(?P<full>full)|part|since(?P<since>\d+))(?:-(?P<label>.+))?"
)

_NUM_BUCKETS = 2**16
_MAX_BUCKET_RANGES = 256
_MAX_BUCKETS_IN_RANGES = _NUM_BUCKETS // 4
# Below this size, a full scan is faster than computing which buckets to skip.
_BYTES_WORTH_SKIPPING = 4 * 1024**2


class _Version(NamedTuple):
    """A table version that supersedes earlier versions from number ``since`` onwards (0 for a full snapshot)."""

    number: int
    since: int
    label: str | None
    path: str


def write_folder(rows: DataFrame, path: str, file_format: str) -> None:
    """Write ``rows`` to a new folder, adding a ``_SUCCESS`` marker on completion."""
    writer = rows.write.format(file_format).options(**_WRITE_OPTIONS[file_format])
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(path)


def read_folders(
    spark: SparkSession,
    folders: list[str],
    file_format: str,
    schema: StructType | str | None,
) -> DataFrame:
    """Read folders written by :func:`write_folder`."""
    return spark.read.load(folders, file_format, schema, **_READ_OPTIONS[file_format])


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    struct = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    return (
        spark.range(0)
        .select(F.lit(None).cast(struct).alias("row"))
        .select("row.*")
        .where("false")
    )


class Table:
    """A versioned Parquet table that supports append and replace.

    A ``label``, such as a batch id, makes a write idempotent: each label is committed once, so retries
    never duplicate rows. Pass ``schema`` to make the table readable before its first write.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._seen_finished: set[_Version] = set()

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._current())

    def has(self, label: str | None) -> bool:
        """Return whether a write with this label has been committed."""
        if label is None:
            return False
        return any(
            self._finished(version)
            for version in self._versions()
            if version.label == label
        )

    def folders(self) -> list[str]:
        """Return the subfolders that contain the table's current data."""
        return [version.path for version in self._current()]

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self._load(self._current(), self.schema)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with ``rows`` and return a DataFrame that reads the new snapshot."""
        self.schema = rows.schema
        self._write(rows, "full")
        return self.read()

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append ``rows``, unless a write with the same label has already been committed."""
        self.schema = rows.schema
        if not self.has(label):
            self._write(rows, "part", label)

    def compact(self) -> None:
        """Compact the current versions into one full snapshot. Their labels still count as committed."""
        self.replace(self.read())

    def _versions(self) -> list[_Version]:
        def parse(match: re.Match[str]) -> _Version:
            since = 0 if match["full"] else int(match["since"] or match["number"])
            return _Version(
                int(match["number"]), since, match["label"], f"{self.path}/{match[0]}"
            )

        return sorted(
            map(
                parse,
                filter(
                    None,
                    map(_VERSION_NAME.fullmatch, list_folder(self.spark, self.path)),
                ),
            )
        )

    def _finished(self, version: _Version) -> bool:
        if version not in self._seen_finished:
            file_system, marker = resolve_hadoop_path(
                self.spark, f"{version.path}/_SUCCESS"
            )
            if file_system.exists(marker):
                self._seen_finished.add(version)
        return version in self._seen_finished

    def _current(self) -> list[_Version]:
        """Return the committed versions that have not been superseded, oldest first."""
        current = []
        for version in reversed(self._versions()):
            if (not current or version.number < current[-1].since) and self._finished(
                version
            ):
                current.append(version)
        return current[::-1]

    def _next_number(self) -> int:
        return max((version.number for version in self._versions()), default=0) + 1

    def _write(self, rows: DataFrame, kind: str, label: str | None = None) -> None:
        name = "-".join(filter(None, [f"{self._next_number():06d}", kind, label]))
        write_folder(rows, f"{self.path}/{name}", "parquet")

    def _load(
        self, versions: Sequence[_Version], schema: StructType | str | None
    ) -> DataFrame:
        if not versions:
            if schema is None:
                raise FileNotFoundError(f"Nothing has been written to {self.path}")
            return create_empty_df(self.spark, schema)
        return read_folders(
            self.spark, [version.path for version in versions], "parquet", schema
        )


class KeyedTable(Table):
    """A merge-on-read table with upserts and deletes by ``keys``, at a cost proportional to the batch size.

    An upsert writes a delta containing only the changed keys, and reads merge the deltas with the last
    snapshot. Above ``max_parts`` versions, the latest are compacted with older ones of similar size, so
    the whole table is rewritten only when the deltas approach the size of the snapshot.

    Rows are sorted by a hash bucket of the ``found_by`` lookup columns, which lets :meth:`matching` skip
    most Parquet pages. These columns default to ``keys``, and their values must never change for a key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str,
        max_parts: int = 16,
        found_by: Sequence[str] = (),
    ) -> None:
        super().__init__(
            spark,
            path,
            StructType.fromDDL(schema) if isinstance(schema, str) else schema,
        )
        self.keys = list(keys)
        self.max_parts = max_parts
        self.found_by = list(found_by or keys)
        self._bucket = f"pmod({_hash_columns(self.found_by)}, {_NUM_BUCKETS})"

    def read(self) -> DataFrame:
        return self._read_where("true")

    def matching(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows that match ``lookup_df`` on ``found_by``. Only bucket ids are collected to the driver.

        Small batches use Parquet page skipping. Large batches scan all pages but shuffle only candidate matches.
        """
        keys_df = lookup_df.select(*self.found_by)
        predicate = "true"
        if (
            estimate_size_bytes(self._load(self._current(), self.schema))
            > _BYTES_WORTH_SKIPPING
        ):
            predicate = _build_bucket_predicate(
                sorted(
                    row[0]
                    for row in keys_df.selectExpr(self._bucket).distinct().collect()
                )
            )
        candidates_df = self._read_where(
            predicate, keys_df if predicate == "true" else None
        )
        return _lookup_by_hash(candidates_df, keys_df.distinct(), self.found_by, "semi")

    def upsert(
        self,
        rows: DataFrame,
        touched: DataFrame | None = None,
        label: str | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all stored rows with the same keys.

        Keys present in ``touched`` but not in ``rows`` are deleted. ``touched`` must also contain the
        ``found_by`` columns. This is a no-op if a write with the same label has already been committed.
        """
        if self.has(label):
            return
        changes_df = derive(rows, _is_row="true")
        if touched is not None:
            tombstones_df = touched.selectExpr(
                *dict.fromkeys([*self.keys, *self.found_by]), "false AS _is_row"
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write(
            derive(changes_df, _version=str(self._next_number())), "part", label
        )
        if len(current := self._current()) > self.max_parts:
            self._fold_latest(current)

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Delegate to :meth:`upsert`, replacing stored rows with the same keys."""
        self.upsert(rows, label=label)

    def _read_where(
        self, predicate: str, prefilter_df: DataFrame | None = None
    ) -> DataFrame:
        current = self._current()
        base_df = self._load_stored(
            [version for version in current if not version.since]
        ).where(predicate)
        if prefilter_df is not None:
            base_df, _ = split_join_candidates(base_df, prefilter_df, self.found_by)
        delta_versions = [version for version in current if version.since]
        if delta_versions:
            changes_df = self._load_stored(delta_versions).where(predicate)
            latest_df = (
                self._latest(changes_df) if len(delta_versions) > 1 else changes_df
            )
            unchanged_df = _lookup_by_hash(
                base_df, changes_df.select(*self.keys), self.keys, "anti"
            )
            base_df = unchanged_df.unionByName(latest_df.where("_is_row"))
        return base_df.select(*self.schema.names)

    def _load_stored(self, versions: Sequence[_Version]) -> DataFrame:
        storage_schema = (
            StructType(list(self.schema))
            .add("_bucket", "integer")
            .add("_is_row", "boolean")
        )
        return self._load(versions, storage_schema.add("_version", "integer"))

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        rank_sql = (
            f"rank() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY _version DESC)"
        )
        return (
            derive(changes_df, _recency=rank_sql).where("_recency = 1").drop("_recency")
        )

    def _fold_latest(self, current: list[_Version]) -> None:
        sizes = [
            estimate_size_bytes(self._load_stored([version])) for version in current
        ]
        start = len(current) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        if start > 0:
            self._write(
                self._latest(self._load_stored(current[start:])),
                f"since{current[start].since:06d}",
            )
        else:
            self.compact()

    def _write(self, rows: DataFrame, kind: str, label: str | None = None) -> None:
        rows = derive(rows, _bucket=self._bucket)
        if kind != "part":
            # The row hash acts as a salt, splitting a skewed bucket across multiple files.
            rows = rows.repartitionByRange("_bucket", F.hash(*rows.columns))
        super()._write(rows.sortWithinPartitions("_bucket"), kind, label)


def _hash_columns(columns: Sequence[str]) -> str:
    return f"hash({', '.join(f'string({column})' for column in columns)})"


def _lookup_by_hash(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with a hash as the leading key, so the sort compares integers instead of long, often equal strings."""
    rows, table = (derive(df, _hash=_hash_columns(keys)) for df in (rows, table))
    return lookup(rows, table, ["_hash", *keys], how).drop("_hash")


def _build_bucket_predicate(buckets: Sequence[int]) -> str:
    """Build a predicate covering the ascending ``buckets`` with a bounded number of ranges, split at the widest gaps.

    Evaluating many ranges per row costs several times more than reading the row, so this returns ``true``
    if the ranges would cover too much of the table.
    """
    indices_by_gap = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1] - buckets[i]
    )
    boundaries = [0, *sorted(indices_by_gap[: _MAX_BUCKET_RANGES - 1]), len(buckets)]
    ranges = [
        (buckets[start], buckets[stop - 1])
        for start, stop in pairwise(boundaries)
        if stop
    ]
    if sum(last - first + 1 for first, last in ranges) > _MAX_BUCKETS_IN_RANGES:
        return "true"
    return (
        " OR ".join(
            f"_bucket >= {first} AND _bucket <= {last}" for first, last in ranges
        )
        or "false"
    )
