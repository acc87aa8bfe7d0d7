"""Tests that building enriched order lines shuffles each line once, directly into its bucket."""

from __future__ import annotations

import uuid
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from lakewarden.commerce import (
    CATEGORY,
    ORDER_DETAILS_ENRICHED,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
)
from lakewarden.jobs.curated import build_dataset, get_input_tables
from lakewarden.jobs.processed import write_deduplicated_table
from lakewarden.operators.cleaning import filter_valid_rows
from lakewarden.parallel import parallel_map
from lakewarden.plans import curated
from tests.helpers import RUN_DATE, list_current_files, settings
from tests.llm.texts import measure_shuffle_bytes
from tests.volume.rows import ID_BYTES, NUM_ROWS, raw_rows

BUCKETS = 8


def write_input_tables(
    lake, product="id % 2100", item_order="id div 3", paid_order="id % 15000"
):
    """Write synthetic processed tables. By default, some items have no product or no payment."""

    def md5_expr(id_expr):
        return f"md5(string({id_expr}))"

    item_exprs = {
        "order_id": md5_expr(item_order),
        "product_id": md5_expr(product),
        "order_item_id": "id",
    }
    payment_exprs = {"order_id": md5_expr(paid_order), "payment_sequential": "id"}
    table_specs = {
        ORDERS: (NUM_ROWS // 3 - 10, {"customer_id": md5_expr("-id")}),
        ORDER_ITEMS: (NUM_ROWS, item_exprs),
        PRODUCTS: (2000, {CATEGORY: "nullif(id % 9, 0)"}),
        PAYMENTS: (NUM_ROWS // 3, payment_exprs),
    }

    def write_table(entity):
        count, column_exprs = table_specs[entity]
        valid_df = filter_valid_rows(
            raw_rows(lake.spark, entity, count, **column_exprs), entity
        )
        write_deduplicated_table(
            lake.table(entity.processed), entity, valid_df, RUN_DATE, BUCKETS
        )

    parallel_map(lake.spark, table_specs, write_table)


def build_enriched(lake):
    return build_dataset(
        lake.spark, ORDER_DETAILS_ENRICHED, lake.processed, lake.curated
    )


def assert_output_complete(lake):
    inputs = get_input_tables(lake.spark, ORDER_DETAILS_ENRICHED, lake.processed)
    expected_df = curated.order_details_enriched(*(table.read() for table in inputs))
    actual_df = lake.table(ORDER_DETAILS_ENRICHED).read()
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())


def measure_max_task_shuffle_rows(spark, action):
    """Run `action` and return the maximum number of shuffle records read by any one task."""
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
    return max(
        task.taskMetrics().get().shuffleReadMetrics().recordsRead() for task in tasks
    )


def test_each_order_line_is_shuffled_once(lake):
    write_input_tables(lake)
    assert (
        measure_shuffle_bytes(lake.spark, lambda: build_enriched(lake)) < 3 * ID_BYTES
    )
    assert len(list_current_files(lake.table(ORDER_DETAILS_ENRICHED))) == BUCKETS
    assert_output_complete(lake)


def test_join_fanout_of_order_with_many_payments_is_split_across_write_tasks(lake):
    write_input_tables(
        lake,
        item_order="if(id < 300, 0, id div 3)",
        paid_order="if(id < 300, 0, id % 15000)",
    )
    small_partitions_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(lake.spark, small_partitions_conf):
        table = build_enriched(lake)
    rows_per_file_df = table.read().groupBy(input_file_name()).count()
    assert rows_per_file_df.agg(F.max("count")).first()[0] < 300 * 300 / 2
    assert_output_complete(lake)


def test_hot_product_key_does_not_cause_task_skew(lake):
    write_input_tables(lake, product="if(id % 2 = 0, 0, id % 2100)")
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(lake.spark, spark_conf):
        assert (
            measure_max_task_shuffle_rows(lake.spark, lambda: build_enriched(lake))
            < 1.5 * NUM_ROWS / BUCKETS
        )
    assert_output_complete(lake)
