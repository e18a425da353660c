"""State shared across runs for multiple cutoff dates."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from contextvars import copy_context

from pyspark.sql import DataFrame

from cashtide.schemas import Feed
from cashtide.session import ScratchTable
from cashtide.sources.outputs import PublishedOutput


class RunSeries:
    """Shared state for runs with the same inputs, outputs and settings, except for ``cutoff`` and ``plan_start``.

    ``prepared`` holds the tables that earlier runs built from the exports, and ``plan_feed`` is the schema last
    used to read the plan. ``profiles`` holds the weekday and delay outputs written by the first run.
    A series can continue after a rejected run, but not after any other failure.
    Tables cached by :meth:`stored` are removed when the ``with`` block exits.
    """

    def __init__(self) -> None:
        self.prepared: dict[str, PublishedOutput] = {}
        self.plan_feed: Feed | None = None
        self.profiles: dict[str, PublishedOutput] = {}
        # Create cached tables in the scratch scope where the series began, so they outlive each run's scope.
        self._context = copy_context()
        self._stored: dict[Hashable, ScratchTable] = {}

    def __enter__(self) -> RunSeries:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for table in self._stored.values():
            table.remove()

    def stored(self, key: Hashable, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Return the cached DataFrame for ``key``, materializing ``build_df()`` on a cache miss."""
        if key not in self._stored:
            self._stored[key] = self._context.copy().run(ScratchTable, build_df())
        return self._stored[key].rows
