"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from random import Random

import pytest
from pyspark.sql import SparkSession

from cashtide import build_session
from cashtide.sources import outputs, tables
from tests.books import (
    EDGE_CASE_SEED,
    generate_edge_case_tables,
    make_invoice,
    update,
    write_books,
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    config = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_slices(configure: Callable[[dict[str, str]], None]) -> None:
    """Keep small inputs spread across several shuffle partitions, as large inputs would be."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )


@pytest.fixture
def stopped_at(
    monkeypatch: pytest.MonkeyPatch,
) -> Callable[[str], AbstractContextManager[None]]:
    """Provide a context in which writes to paths containing a substring fail, leaving data but no _SUCCESS marker."""
    original_write = tables.write_folder

    @contextmanager
    def inject_write_failure(path_substring: str) -> Iterator[None]:
        def write_or_fail(df, path, file_format):
            if path_substring not in path:
                return original_write(df, path, file_format)
            df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
            ).save(path)
            raise RuntimeError("stopped for the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            for module in (tables, outputs):
                patch.setattr(module, "write_folder", write_or_fail)
            yield

    return inject_write_failure


@pytest.fixture
def bytes_moved(spark: SparkSession) -> Callable[[Callable[[], object]], int]:
    """Run an action and return the number of file system bytes Spark read and wrote."""

    def get_total_io_bytes() -> int:
        counters = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(
            counter.getBytesRead() + counter.getBytesWritten() for counter in counters
        )

    def measure(action: Callable[[], object]) -> int:
        before = get_total_io_bytes()
        action()
        return get_total_io_bytes() - before

    return measure


@pytest.fixture
def shuffled(spark: SparkSession) -> Callable[[Callable[[], object]], int]:
    """Run an action and return the number of shuffle bytes Spark wrote."""
    sc = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    def measure(action: Callable[[], object]) -> int:
        before = get_total_shuffle_bytes()
        action()
        return get_total_shuffle_bytes() - before

    return measure


@pytest.fixture
def rows_read(spark: SparkSession) -> Callable[[Callable[[], object]], int]:
    """Run an action and return the number of rows Spark read from files."""
    sc = spark.sparkContext

    def measure(action: Callable[[], object]) -> int:
        job_group = uuid.uuid4().hex
        tracker = sc.statusTracker()
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        stage_ids = {
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        tracked_stage_ids = filter(tracker.getStageInfo, stage_ids)
        return sum(
            sc._jsc.sc().statusStore().lastStageAttempt(stage_id).inputRecords()
            for stage_id in tracked_stage_ids
        )

    return measure


@pytest.fixture
def as_if_large(
    configure: Callable[[dict[str, str]], None], monkeypatch: pytest.MonkeyPatch
) -> None:
    """Simulate large inputs by disabling automatic broadcast joins and forcing join pre-filtering."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("cashtide.operators.joins._BYTES_WORTH_SIFTING", 0)


@pytest.fixture(scope="session")
def small_books() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_books() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_books(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_books(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(EDGE_CASE_SEED)
    )


@pytest.fixture(scope="session")
def bulky_books(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a ledger padded to 4 MB with random staff names, and a change feed that updates one invoice."""
    rng = Random(0)
    paid_invoice = make_invoice(None, "2024-03-01", paid="2024-03-31")
    rows = [
        paid_invoice | {"ref_nbr": str(i), "bu_leader": rng.randbytes(1000).hex()}
        for i in range(2000)
    ]
    rows.append(make_invoice("open", "2024-07-20"))
    updates = [update(1, "2024-08-01", make_invoice("open", "2024-07-20", 25))]
    return write_books(
        tmp_path_factory.mktemp("bulky"), invoice_ledger=rows, ledger_updates=updates
    )


@pytest.fixture(scope="session")
def empty_books(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_books(tmp_path_factory.mktemp("empty"))
