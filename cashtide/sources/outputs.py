"""Write and publish the outputs of a run."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from copy import copy
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cashtide.session import run_concurrently, make_scratch_path
from cashtide.sources.releases import Release, finish_release, path_exists
from cashtide.sources.tables import Table, read_folders, write_folder

TIMESTAMP_FORMAT = "%d_%m_%y_%H_%M_%S"


class Output:
    """A Parquet or CSV output stored directly under ``path``, so that any tool can read it.

    New data is staged, then moved into place by a :class:`~cashtide.sources.releases.Release` on ``folder``,
    which defaults to the parent of ``path``. Without ``release``, each write commits its own release.
    ``path`` never contains partial output or a mix of runs. Previous data is archived in a sibling ``_history``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        folder: str | None = None,
        release: Release | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self._folder = folder or path.rpartition("/")[0]
        self._name = path.removeprefix(f"{self._folder}/")
        self._release = release

    def exists(self) -> bool:
        """Return whether the output is available to :meth:`read`."""
        return path_exists(self.spark, self._latest())

    def read(self, schema: StructType | None = None) -> DataFrame:
        """The latest rows, also if their release was interrupted. Without ``schema``, CSV columns are strings."""
        return read_folders(self.spark, [self._latest()], self.file_format, schema)

    def replace(self, df: DataFrame) -> DataFrame:
        """Call :meth:`write` and return a DataFrame that reads the written data."""
        self.write(df)
        return self.read(df.schema)

    def write(self, df: DataFrame) -> None:
        """Stage ``df`` and publish it when the release commits, or immediately if there is no release."""
        release = self._release or Release(self.spark, self._folder)
        write_folder(df, release.staged(self._name), self.file_format)
        release.names.append(self._name)
        if self._release is None:
            release.commit()

    def _latest(self) -> str:
        release = self._release or Release.pending(self.spark, self._folder)
        return (
            release.staged(self._name)
            if release and release.holds(self._name)
            else self.path
        )


@dataclass(frozen=True)
class PublishedOutput:
    """A written output and its schema. ``stamped`` indicates whether its name ends in the run timestamp."""

    output: Output
    schema: StructType
    stamped: bool = False

    @property
    def rows(self) -> DataFrame:
        """The data at its current location. Access this again after the release commits, as the files move."""
        return self.output.read(self.schema)

    @property
    def path(self) -> str:
        """The output's target path."""
        return self.output.path


class Outputs:
    """Names and writes the outputs of one run.

    ``folder`` defaults to a new path under the session's shared folder, and ``run_time`` defaults to
    the current time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        run_time: datetime | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder or make_scratch_path(spark, "outputs")
        self.stamp = (run_time or datetime.now()).strftime(TIMESTAMP_FORMAT)
        self._release: Release | None = None

    @contextmanager
    def release(self) -> Iterator[Outputs]:
        """Yield outputs that are committed together when the block exits. Nothing is published if it fails.

        Staged outputs can be read inside the block as usual. A nested release joins the enclosing one.
        """
        if self._release is not None:
            yield self
            return
        finish_release(self.spark, self.folder)
        release = Release(self.spark, self.folder)
        yield self._within(release)
        release.commit()

    def immediate(self) -> Outputs:
        """Return a copy that bypasses any :meth:`release`, for outputs that must be published even if it fails."""
        return self._within(None)

    def path(self, name: str) -> str:
        """Return the target path of the named output."""
        return f"{self.folder}/{name}"

    def table(self, name: str) -> Output:
        """Return a Parquet output with a fixed name."""
        return Output(
            self.spark, self.path(name), "parquet", self.folder, self._release
        )

    def log(self, name: str) -> Table:
        """Return a table with a fixed name that runs append to. It is written independently of releases."""
        return Table(self.spark, self.path(name))

    def csv(self, name: str) -> Output:
        """Return a CSV output with a fixed name."""
        return Output(self.spark, self.path(name), "csv", self.folder, self._release)

    def stamped_csv(self, name: str) -> Output:
        """Return a CSV output suffixed with the run timestamp, so that it does not replace earlier runs."""
        return self.csv(f"{name}_{self.stamp}")

    def publish(
        self,
        tables: Mapping[str, DataFrame] | None = None,
        csv: Mapping[str, DataFrame] | None = None,
        stamped_csv: Mapping[str, DataFrame] | None = None,
    ) -> dict[str, PublishedOutput]:
        """Write all outputs concurrently and publish them in one release, replacing any with the same name."""
        published, writes = {}, []
        with self.release() as staged:
            groups = (
                (staged.table, tables, False),
                (staged.csv, csv, False),
                (staged.stamped_csv, stamped_csv, True),
            )
            for make_output, dfs, stamped in groups:
                for name, df in (dfs or {}).items():
                    published[name] = PublishedOutput(
                        make_output(name), df.schema, stamped
                    )
                    writes.append(partial(published[name].output.write, df))
            run_concurrently(self.spark, *writes)
        return published

    def _within(self, release: Release | None) -> Outputs:
        outputs = copy(self)
        outputs._release = release
        return outputs
