"""Publish multiple outputs to their target paths in a single transaction.

A file system can only rename one folder at a time, so a release has three steps:

1. Each output is *staged* in its history folder. A failure here leaves the target paths unchanged.
2. The manifest listing the outputs is renamed to ``pending.json``. This rename is the commit point.
3. All previous outputs are archived before any staged output is moved into place, so the target paths
   never contain a mix of runs. The manifest is then archived under the release id.

If a move fails, completed moves are rolled back to restore the previous run. If the process crashes between
moves, some target paths stay empty until :func:`finish_release` completes the remaining moves. Every later
release runs this recovery first. Each folder supports one writer process at a time, and nothing is ever deleted.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterable
from contextlib import closing
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from cashtide.session import resolve_hadoop_path, list_folder

_MOVE_LOCK = threading.RLock()


class Release:
    """A set of outputs that are committed together. ``names`` are their paths relative to ``folder``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        release_id: str | None = None,
        names: Iterable[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.release_id = (
            release_id or f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        )
        self.names = list(names)
        self._pending = _manifest_path(folder, "pending")

    @classmethod
    def pending(cls, spark: SparkSession, folder: str) -> Release | None:
        """Return the release that is committed but not yet fully published, if any."""
        file_system, manifest_path = resolve_hadoop_path(
            spark, _manifest_path(folder, "pending")
        )
        with _MOVE_LOCK:
            if not file_system.exists(manifest_path):
                return None
            with closing(file_system.open(manifest_path)) as stream:
                return cls(spark, folder, **json.loads(stream.readAllBytes()))

    def staged(self, name: str) -> str:
        """Return the staging path of an output in this release."""
        return f"{self._history(name)}/staged-{self.release_id}"

    def holds(self, name: str) -> bool:
        """Return whether an output is fully staged and has yet to be moved."""
        return name in self.names and path_exists(self.spark, self.staged(name))

    def commit(self) -> None:
        """Move the staged outputs to their target paths, rolling back if any move fails."""
        draft_path = _manifest_path(self.folder, f"{self.release_id}.draft")
        file_system, hadoop_path = resolve_hadoop_path(self.spark, draft_path)
        with closing(file_system.create(hadoop_path, False)) as stream:
            stream.write(
                json.dumps(
                    {"release_id": self.release_id, "names": self.names}
                ).encode()
            )
        with _MOVE_LOCK:
            finish_release(self.spark, self.folder)
            completed_moves = []
            try:
                for source, target in [
                    (draft_path, self._pending),
                    *self._moves_left(),
                ]:
                    _move(self.spark, source, target)
                    completed_moves.append((source, target))
            except Exception:
                for source, target in reversed(completed_moves):
                    _move(self.spark, target, source)
                raise

    def finish(self) -> None:
        """Complete the remaining moves of a pending release."""
        for source, target in self._moves_left():
            _move(self.spark, source, target)

    def _moves_left(self) -> list[tuple[str, str]]:
        """Derive the remaining moves from the file system state, so that a release can resume from any point."""
        target_paths = {
            name: f"{self.folder}/{name}" for name in self.names if self.holds(name)
        }
        existing_names = [
            name for name, path in target_paths.items() if path_exists(self.spark, path)
        ]
        return [
            *(
                (target_paths[name], self._next_in_history(name))
                for name in existing_names
            ),
            *(
                (self.staged(name), target_paths[name])
                for name in reversed(target_paths)
            ),
            (self._pending, _manifest_path(self.folder, self.release_id)),
        ]

    def _history(self, name: str) -> str:
        parent, _, basename = f"{self.folder}/{name}".rpartition("/")
        return f"{parent}/_history/{basename}"

    def _next_in_history(self, name: str) -> str:
        version_numbers = map(
            int, filter(str.isdigit, list_folder(self.spark, self._history(name)))
        )
        return f"{self._history(name)}/{max(version_numbers, default=0) + 1:06d}"


def finish_release(spark: SparkSession, folder: str) -> list[str]:
    """Complete any interrupted release in ``folder`` and return its output names."""
    with _MOVE_LOCK:
        release = Release.pending(spark, folder)
        if release is None:
            return []
        release.finish()
        return release.names


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def _manifest_path(folder: str, name: str) -> str:
    return f"{folder}/_history/_releases/{name}.json"


def _move(spark: SparkSession, source: str, target: str) -> None:
    # Check the target first: if it is an existing folder, Hadoop would move the source inside it.
    file_system, target_path = resolve_hadoop_path(spark, target)
    if file_system.exists(target_path) or not file_system.rename(
        resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"Could not move {source} to {target}")
