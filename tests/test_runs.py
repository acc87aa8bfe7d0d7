"""Tests that the lake logs job runs in the event format the monitoring jobs consume."""

from __future__ import annotations

import pytest

from lakewarden.commerce import CUSTOMERS, ENTITIES
from lakewarden.jobs import analyses
from lakewarden.jobs.refresh import RefreshFailed, refresh_lake, refresh_processed_layer
from lakewarden.plans import monitoring
from lakewarden.streaming import events
from lakewarden.streaming.runner import await_all
from tests.compare import assert_rows_equal
from tests.helpers import RUN_DATE, put_raw_file

LOAD_FILE_PATH = "ingestion_date=2026-04-01/load.csv"


def test_run_is_logged_on_success_failure_and_interrupt(lake):
    with lake.runs.run("good"):
        assert_rows_equal(
            monitoring.job_runs(lake.runs.events()).select("state"), [("RUNNING",)]
        )
    with pytest.raises(ValueError), lake.runs.run("bad"):
        raise ValueError('no "good"\nsecond line')
    with pytest.raises(KeyboardInterrupt), lake.runs.run("cut short"):
        raise KeyboardInterrupt

    runs_df = monitoring.job_runs(lake.runs.events()).filter("duration_seconds >= 0")
    assert_rows_equal(
        runs_df.select("job_name", "state"),
        [("good", "SUCCEEDED"), ("bad", "FAILED"), ("cut short", "STOPPED")],
    )
    assert_rows_equal(
        monitoring.failure_alerts(lake.runs.events()).select("job_name", "message"),
        [("bad", 'ValueError: no "good"'), ("cut short", None)],
    )


def test_failed_step_emits_one_alert_with_file_name_and_no_row_data(lake):
    await_all(events.start_failure_alerts(lake, lake.runs.event_stream()))
    # Use a synthetic load with no header so that Spark's error includes its first row.
    put_raw_file(
        lake, f"{CUSTOMERS.name}/{LOAD_FILE_PATH}", "c1,u1,11310,hidden town,SP\n"
    )
    with pytest.raises(RefreshFailed) as exc_info:
        refresh_processed_layer(lake, RUN_DATE)
    assert "hidden town" in str(exc_info.value.failed[CUSTOMERS.name])

    for _ in range(2):
        await_all(events.start_failure_alerts(lake, lake.runs.event_stream()))
    (alert,) = lake.table(events.FAILURE_ALERTS).read().collect()
    assert (alert.job_name, alert.state) == ("customers-etl", "FAILED")
    assert "load.csv" in alert.message and "hidden town" not in alert.message


def test_curated_data_is_stale_after_processed_only_refresh(lake):
    for entity in ENTITIES:
        put_raw_file(lake, f"{entity.name}/{LOAD_FILE_PATH}", ",".join(entity.columns))
    refresh_lake(lake, RUN_DATE)
    refresh_processed_layer(lake, RUN_DATE)

    staleness_df = lake.spark.table(
        analyses.publish_analysis(lake, "curated_staleness", RUN_DATE)
    )
    assert_rows_equal(
        staleness_df.groupBy("dataset").sum("rebuilds", "still_waiting"),
        [
            ("customer_orders_summary", 6, 3),
            ("order_details_enriched", 8, 4),
            ("sales_metrics", 4, 2),
        ],
    )
    health_df = lake.spark.table(
        analyses.publish_analysis(lake, "job_health", RUN_DATE)
    )
    assert_rows_equal(
        health_df.groupBy("runs", "failures").count(), [(2, 0, 5), (1, 0, 6)]
    )
