"""Tests that a task does not buffer redundant copies of its bucket's rows."""

from __future__ import annotations

import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lakewarden.commerce import CUSTOMERS, ORDER_ITEMS
from lakewarden.jobs.processed import write_deduplicated_table
from lakewarden.operators.cleaning import filter_valid_rows
from tests.helpers import RUN_DATE, list_current_files
from tests.volume.rows import NUM_ROWS, raw_rows


def measure_peak_task_memory_pages(spark, action):
    """Run `action` and return the highest peak execution memory of any task, in pages.

    Each sort allocates at least one page.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured by a test")
    action()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    task_lists = [
        store.taskList(stage_id, 0, NUM_ROWS)
        for job in jobs
        for stage_id in job.stageIds
    ]
    tasks = (
        task_list.apply(i) for task_list in task_lists for i in range(task_list.size())
    )
    peak_bytes = max(task.taskMetrics().get().peakExecutionMemory() for task in tasks)
    return peak_bytes / sc._jsc.sc().env().memoryManager().pageSizeBytes()


@pytest.mark.parametrize(
    "entity", [CUSTOMERS, ORDER_ITEMS], ids=lambda entity: entity.name
)
def test_deduplication_sorts_each_bucket_once_and_writes_sorted_files(lake, entity):
    spark = lake.spark
    table = lake.table(entity.processed)
    key = entity.key[0]
    valid_df = filter_valid_rows(
        raw_rows(spark, entity, order_item_id="id % 3"), entity
    )
    assert (
        measure_peak_task_memory_pages(
            spark,
            lambda: write_deduplicated_table(table, entity, valid_df, RUN_DATE, 8),
        )
        < 1.5
    )
    ids_per_file = [
        pq.ParquetFile(Path(table.path, name)).read()[key]
        for name in list_current_files(table)
    ]
    assert len(ids_per_file) == 8 and sum(map(len, ids_per_file)) == NUM_ROWS
    assert all(ids.to_pylist() == sorted(ids.to_pylist()) for ids in ids_per_file)
