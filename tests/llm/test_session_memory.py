"""Tests that corpus operators limit off-heap memory usage in the driver JVM. All test data is synthetic."""

import mmap
import sys

import numpy as np

from cashtide.llm import frames
from cashtide.llm.frames import stored
from cashtide.llm.neighbours import ExampleIndex, _serialise_shard

BLOCK_BYTES = 64 * 1024


def get_resident_fraction(pid, addresses):
    """Return the fraction of addresses whose pages are resident, according to the process's Linux pagemap."""
    resident_count = 0
    with open(f"/proc/{pid}/pagemap", "rb", buffering=0) as pagemap:
        for address in addresses:
            pagemap.seek(address // mmap.PAGESIZE * 8)
            resident_count += int.from_bytes(pagemap.read(8), sys.byteorder) >> 63
    return resident_count / len(addresses)


def get_task_result_sizes(spark, tag):
    """Yield the result size in bytes of each task in the jobs with the given tag."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    for job_id in context.statusTracker().getJobIdsForTag(tag):
        for stage_id in tracker.getJobInfo(job_id).stageIds:
            tasks = context.statusStore().taskList(stage_id, 0, 1000)
            yield from (
                tasks.apply(i).taskMetrics().get().resultSize()
                for i in range(tasks.size())
            )


def test_storing_table_releases_freed_off_heap_memory_to_os(spark):
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    pid = spark.sparkContext._gateway.proc.pid
    blocks = [platform.allocateMemory(BLOCK_BYTES) for _ in range(400)]
    for block in blocks:
        platform.putLong(None, block + BLOCK_BYTES // 2, 1)
    # Interleave live and freed blocks so fragmentation stops the allocator from trimming automatically.
    live_blocks = blocks[19::20]
    freed_blocks = set(blocks) - set(live_blocks)
    midpoints = [block + BLOCK_BYTES // 2 for block in freed_blocks]
    for block in freed_blocks:
        platform.freeMemory(block)
    resident_before = get_resident_fraction(pid, midpoints)
    stored(spark.range(3))
    resident_after = get_resident_fraction(pid, midpoints)
    for block in live_blocks:
        platform.freeMemory(block)
    assert resident_before > 0.9 and resident_after < 0.5


def test_storing_table_succeeds_when_jvm_lacks_trim_command(spark, monkeypatch):
    monkeypatch.setattr(frames, "_TRIM_COMMAND", "noSuchCommand")
    assert sorted(row.id for row in stored(spark.range(3)).collect()) == [0, 1, 2]


def test_full_shard_is_fetched_in_small_task_results(spark):
    content = np.random.default_rng(0).bytes(6 * 1024**2)
    index = ExampleIndex(
        None, stored(spark.createDataFrame(_serialise_shard(content, 0)).coalesce(1)), 1
    )
    spark.sparkContext.addJobTag("fetch")
    try:
        [[shard]] = index.passes
    finally:
        spark.sparkContext.removeJobTag("fetch")
    result_sizes = list(get_task_result_sizes(spark, "fetch"))
    assert shard.value == content
    assert max(result_sizes) < 1024**2 and sum(result_sizes) > len(content)
