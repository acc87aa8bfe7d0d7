"""Tests that streaming results match the batch SQL, regardless of input batching or restarts."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from lakewarden.commerce import CUSTOMERS, ENTITIES, ORDER_ITEMS, ORDERS, PAYMENTS
from lakewarden.jobs.incremental import ORDER_LINES, MonthlySales, OrderLinesJob
from lakewarden.lake import Lake
from lakewarden.model import MONTH_KEYS
from lakewarden.operators import keysets
from lakewarden.parallel import parallel_map
from lakewarden.sources import files, logs
from lakewarden.sources.export import ExportReader
from lakewarden.sources.tables import Table
from lakewarden.streaming import arrivals, events, loads
from lakewarden.streaming.runner import await_all
from tests import exports
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.helpers import (
    RUN_DATE,
    list_data_files,
    make_raw_df,
    get_rewritten_folders,
    stopping_after,
)

TABLES = exports.generate_adversarial_tables(seed=1)

EVENT_JOBS = {
    "failure_alerts": (events.start_failure_alerts, events.FAILURE_ALERTS),
    "job_metrics_5min": (events.start_job_metrics, events.JOB_METRICS),
    "stream_event_routing": (events.start_event_routing, events.ROUTE_COUNTS),
    "stream_new_objects": (events.start_new_objects, events.NEW_OBJECTS),
    "stream_upload_sessions": (events.start_upload_sessions, events.UPLOAD_SESSIONS),
    "stream_alert_bursts": (events.start_alert_bursts, events.INCIDENTS),
    "stream_job_runs": (events.start_job_runs, events.JOB_RUNS),
}


def _split_into_batches(rows, seed):
    """Shuffle the rows and split them into a large, a small, an empty and a remainder batch."""
    shuffled = random.Random(seed).sample(rows, len(rows))
    half = len(rows) // 2
    return [shuffled[:half], shuffled[half : half + 4], [], shuffled[half + 4 :]]


def _write_input_batch(input_dir: Path, table: str, batch_id: int, rows) -> None:
    exports.write_table(
        input_dir / f"{table}.parquet" / f"{batch_id}.parquet", table, rows
    )


def _delete_last_commit(lake: Lake) -> None:
    """Delete each checkpoint's last commit to simulate a crash between batch output and commit."""
    for commits_dir in Path(lake.raw).parent.rglob("checkpoint/commits"):
        last_commit = max(
            commits_dir.glob("[0-9]*"), key=lambda path: int(path.name), default=None
        )
        if last_commit:
            last_commit.unlink()
            last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_event_jobs_across_restarts_and_replays(
    lake, tmp_path, hostile_export, monkeypatch
):
    monkeypatch.setattr(logs, "MAX_DELIVERIES", 1)
    objects = ExportReader(lake.spark, hostile_export).objects

    def start_arrival_decisions(lake, events_df):
        return events.start_arrival_gate(lake, events_df, objects)

    jobs = {
        **EVENT_JOBS,
        "arrival_gate": (start_arrival_decisions, events.ARRIVAL_DECISIONS),
    }
    reader = ExportReader(lake.spark, str(tmp_path))
    for batch_id, rows in enumerate(_split_into_batches(TABLES["bus_events"], seed=1)):
        _write_input_batch(tmp_path, "bus_events", batch_id, rows)
        if batch_id % 2:
            _delete_last_commit(lake)
        await_all(
            *(
                start_query(lake, reader.event_stream())
                for start_query, _ in jobs.values()
            )
        )
    for name, (_, dataset) in jobs.items():
        result_df = (
            lake.table(dataset).read().drop(*dataset.partition_by, *dataset.hidden)
        )
        assert_matches_sql(result_df, name, hostile_export)


def _make_failure_event(event_id, event_time):
    # Synthetic Glue event for a failed job run.
    payload = (
        '{"source": "aws.glue", "detail-type": "Glue Job State Change",'
        f' "detail": {{"jobName": "j", "state": "FAILED", "message": "m{event_id}"}}}}'
    )
    return f"e{event_id}", event_time, payload


def test_late_failure_merges_incidents_without_rewriting_earlier_partitions(
    lake, tmp_path
):
    earlier_time = datetime(2026, 3, 1, 12)
    burst_start = datetime(2026, 3, 20, 23, 40)
    table = lake.table(events.INCIDENTS)
    reader = ExportReader(lake.spark, str(tmp_path))
    times = [earlier_time, burst_start, burst_start + timedelta(hours=1)]
    _write_input_batch(
        tmp_path,
        "bus_events",
        0,
        [_make_failure_event(n, time) for n, time in enumerate(times)],
    )
    await_all(events.start_alert_bursts(lake, reader.event_stream()))
    assert table.read().count() == 3
    files_before = list_data_files(table.path)

    _write_input_batch(
        tmp_path,
        "bus_events",
        1,
        [_make_failure_event(3, burst_start + timedelta(minutes=30))] * 2,
    )
    with stopping_after(Table, "overwrite_partitions", calls=2):
        await_all(events.start_alert_bursts(lake, reader.event_stream()))
    await_all(events.start_alert_bursts(lake, reader.event_stream()))
    assert_rows_equal(
        table.read().select("burst_start", "burst_end", "failures", "first_message"),
        [(earlier_time, earlier_time, 1, "m0"), (burst_start, times[2], 3, "m1")],
    )
    assert get_rewritten_folders(files_before, list_data_files(table.path)) == {
        "day=2026-03-20",
        "day=2026-03-21",
    }


def test_job_runs_query_has_no_state_operators(lake, hostile_export):
    query = events.start_job_runs(
        lake, ExportReader(lake.spark, hostile_export).event_stream()
    )
    await_all(query)
    assert not query.lastProgress.stateOperators


def test_live_metrics_deduplicate_and_drop_events_behind_watermark(lake, tmp_path):
    noon = datetime(2026, 3, 20, 12)
    output_path = str(tmp_path / "metrics")
    batches = [[(0, 0), (0, 0), (1, 5)], [(2, 0), (3, 9)]]
    for batch_id, batch in enumerate(batches):
        rows = [
            _make_failure_event(n, noon + timedelta(hours=hour)) for n, hour in batch
        ]
        _write_input_batch(tmp_path, "bus_events", batch_id, rows)
        events_df = ExportReader(lake.spark, str(tmp_path)).event_stream()
        metrics_df = events.build_live_job_metrics(events_df, lateness="1 hour")
        writer = metrics_df.writeStream.option(
            "checkpointLocation", str(tmp_path / "checkpoint")
        )
        await_all(writer.trigger(availableNow=True).start(output_path))
    closed_windows_df = lake.spark.read.parquet(output_path).select(
        "window_start", "failures"
    )
    assert_rows_equal(closed_windows_df, [(noon, 1), (noon + timedelta(hours=5), 1)])


@pytest.mark.parametrize("limit", [keysets.BROADCAST_BYTES, 0])
def test_raw_streams_across_restarts_and_replays(
    lake, hostile_export, monkeypatch, limit
):
    monkeypatch.setattr(keysets, "BROADCAST_BYTES", limit)
    monkeypatch.setattr(logs, "MAX_DELIVERIES", 1)

    def append_batch(entity, batch_id):
        # Vary the batch order per entity so that some child rows arrive before their parents.
        offset = ENTITIES.index(entity)
        rows = _split_into_batches(TABLES[f"raw_{entity.name}"], seed=offset)[
            (batch_id + offset) % 4
        ]
        lake.loads(entity).append(make_raw_df(lake.spark, entity, rows))

    for batch_id in range(4):
        parallel_map(
            lake.spark,
            ENTITIES,
            lambda entity, batch_id=batch_id: append_batch(entity, batch_id),
        )
        if batch_id == 2:
            _delete_last_commit(lake)
        run_date = RUN_DATE - timedelta(days=1 if batch_id < 2 else 0)
        await_all(
            *(
                loads.start_ingest(lake, entity, run_date)
                for entity in (CUSTOMERS, ORDERS, PAYMENTS)
            ),
            loads.start_incremental(MonthlySales(lake)),
            loads.start_incremental(OrderLinesJob(lake)),
            loads.start_load_quality(lake, ORDER_ITEMS),
        )
    results = {
        "clean_customers": lake.table(CUSTOMERS.processed).read(),
        "clean_orders": lake.table(ORDERS.processed).read(),
        "clean_payments": lake.table(PAYMENTS.processed).read(),
        "sales_metrics": lake.table(MonthlySales.dataset).read(),
        "order_details_per_item": lake.table(ORDER_LINES).read().drop(*MONTH_KEYS),
        "stream_load_quality": lake.table(
            loads.define_quality_dataset(ORDER_ITEMS)
        ).read(),
    }
    for name, result_df in results.items():
        assert_matches_sql(result_df, name, hostile_export)


def test_unmasked_customers_stay_in_raw_layer(lake):
    for city in ("zeta", "alpha"):
        row = ("c", "u", "12345", city, city[0], RUN_DATE)
        lake.loads(CUSTOMERS).append(make_raw_df(lake.spark, CUSTOMERS, [row]))
        await_all(loads.start_ingest(lake, CUSTOMERS, RUN_DATE))
    customers_df = lake.table(CUSTOMERS.processed).read()
    assert_rows_equal(customers_df, [("c", "u", "12", "REDACTED", "a", RUN_DATE)])
    processed_files = [
        path for path in Path(lake.processed).rglob("*") if path.is_file()
    ]
    assert processed_files and not any(
        b"alpha" in path.read_bytes() for path in processed_files
    )


def test_uploads_are_ingested_exactly_once_across_crashes_and_replays(
    lake, tmp_path, hostile_export
):
    export = ExportReader(lake.spark, hostile_export)
    reader = ExportReader(lake.spark, str(tmp_path))
    parallel_map(
        lake.spark,
        ENTITIES,
        lambda entity: lake.loads(entity).append(export.raw(entity)),
    )
    files_before = list_data_files(lake.raw)
    uploads = TABLES["upload_files"]

    _write_input_batch(tmp_path, "upload_files", 0, uploads[:70])
    with stopping_after(files, "publish_file", calls=3):
        arrivals.refresh_on_arrival(lake, reader.upload_stream(), RUN_DATE)
    arrivals.refresh_on_arrival(lake, reader.upload_stream(), RUN_DATE)
    _delete_last_commit(lake)
    _write_input_batch(tmp_path, "upload_files", 1, uploads[70:])
    arrivals.refresh_on_arrival(lake, reader.upload_stream(), RUN_DATE)

    summary_df = arrivals.summarize_intake(lake)
    assert_matches_sql(summary_df, "refresh_on_arrival", hostile_export)
    rows_added = {row.table_name: row.rows_added for row in summary_df.collect()}
    for entity in ENTITIES:
        assert (
            lake.loads(entity).read().count()
            == export.raw(entity).count() + rows_added[entity.name]
        )
    assert files_before.items() <= list_data_files(lake.raw).items()


def test_empty_upload_does_not_trigger_refresh(lake, tmp_path):
    payment = ("o", "1", "card", "1", "2", RUN_DATE)
    lake.loads(PAYMENTS).append(make_raw_df(lake.spark, PAYMENTS, [payment]))
    arrivals.ingest_new_files(lake, RUN_DATE)
    files_before = list_data_files(lake.raw), list_data_files(lake.processed)
    _write_input_batch(
        tmp_path, "upload_files", 0, [("payments/ingestion_date=2026-04-03/a.csv", "")]
    )
    arrivals.refresh_on_arrival(
        lake, ExportReader(lake.spark, str(tmp_path)).upload_stream(), RUN_DATE
    )
    assert (list_data_files(lake.raw), list_data_files(lake.processed)) == files_before
