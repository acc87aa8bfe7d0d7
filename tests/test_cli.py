"""End-to-end CLI tests, from initial ingestion through reporting."""

from __future__ import annotations

from pathlib import Path

import pytest

from lakewarden import directory
from lakewarden.access import AccessDenied
from lakewarden.cli import main
from lakewarden.commerce import ORDER_DETAILS_PER_ITEM, SALES_METRICS
from lakewarden.jobs.reporting import ReportExists
from lakewarden.sources.versioned import TableNotFoundError
from lakewarden.streaming.events import FAILURE_ALERTS, JOB_RUNS
from tests.compare import assert_matches_sql, assert_rows_equal


@pytest.fixture
def run(lake):
    def run_command(command, *args):
        options = ["--lake-name", lake.name, "--run-date", "2026-04-03"]
        main([command, str(Path(lake.raw).parent), *args, *options])

    return run_command


def test_batch_commands(lake, run, hostile_export):
    for _ in range(2):
        run("land", hostile_export, "first")
    run("clean")
    run("curate", "order_details_per_item")
    run("refresh")
    run("trigger", hostile_export)
    run("views")
    run("quarantine")
    run("expiry", hostile_export)
    run("report", "cleaning_reconciliation")
    with pytest.raises(ReportExists):
        run("report", "orders_volume")
    run("report", "orders_volume", "--refresh")

    def read_table(table_name):
        return lake.spark.table(f"{lake.name}_{table_name}")

    outputs = {
        "order_details_per_item": lake.table(ORDER_DETAILS_PER_ITEM).read(),
        "sales_metrics": read_table("curated_views.analyst__sales_metrics"),
        "expire_lake_objects": read_table("reporting.object_ages"),
        "cleaning_reconciliation": read_table("reporting.cleaning_reconciliation"),
    }
    for query_name, df in outputs.items():
        assert_matches_sql(df, query_name, hostile_export)
    expired_df = read_table("reporting.expired_objects")
    assert (
        expired_df.count()
        == outputs["expire_lake_objects"].filter("expired").count()
        > 0
    )


def test_streaming_commands(lake, run, hostile_export, capsys):
    run("land", hostile_export, "first")
    run("follow")
    assert_matches_sql(
        lake.table(SALES_METRICS).read(), "sales_metrics", hostile_export
    )
    run("monitor", hostile_export)
    assert_matches_sql(
        lake.table(FAILURE_ALERTS).read(), "failure_alerts", hostile_export
    )
    run("arrivals", hostile_export)
    assert "files_taken" in capsys.readouterr().out
    row_counts = {
        name: lake.spark.table(name).count() for name in directory.register_all(lake)
    }
    assert len(row_counts) == 32 and all(row_counts.values())


def test_sql_command_queries_every_layer_and_publishes_reports(
    lake, run, hostile_export, capsys
):
    run("land", hostile_export, "first")
    run("clean", "--table", "orders")
    counts_sql = (
        f"SELECT (SELECT count(*) FROM {lake.name}_raw.orders) AS raw_rows, "
        f"count(*) AS processed_rows FROM {lake.name}_processed.orders"
    )
    run("sql", counts_sql, "--publish", "order_counts")
    with pytest.raises(ReportExists):
        run("sql", counts_sql, "--publish", "order_counts")

    # Drop the view to simulate another application discovering the report from its files.
    report_view = f"{lake.name}_reporting.order_counts"
    lake.spark.sql(f"DROP VIEW {report_view}")
    run(
        "sql",
        f"SELECT concat('raw: ', raw_rows) FROM {report_view} WHERE processed_rows < raw_rows",
    )
    assert "raw: 310" in capsys.readouterr().out

    run(
        "sql",
        f"SELECT raw_rows + 1 FROM {report_view}",
        "--publish",
        "order_counts",
        "--refresh",
    )
    assert_rows_equal(lake.spark.table(report_view), [(311,)])
    typed_df = lake.spark.table(f"{lake.name}_typed_products")
    assert_matches_sql(typed_df, "conform_schema", hostile_export)


def test_read_enforces_column_grants_and_monitor_tracks_job_runs(
    lake, run, empty_export, capsys
):
    with pytest.raises(AccessDenied):
        run("read", "analyst", "customer_orders_summary", "--columns", "total_spent")
    with pytest.raises(TableNotFoundError):
        run("curate", "customer_orders_summary")
    run("land", empty_export, "first")
    run("refresh")
    capsys.readouterr()
    run("read", "analyst", "customer_orders_summary")
    assert "|customer_id|total_orders|\n" in capsys.readouterr().out

    run("monitor")
    state_counts_df = lake.table(JOB_RUNS).read().groupBy("state").count()
    assert_rows_equal(state_counts_df, [("SUCCEEDED", 11), ("FAILED", 1)])


def test_corrections_and_role_queries(shop, run, hostile_export, capsys):
    run("refresh")
    run("quarantine")
    run("replay")
    run("declare", "order_items", "channel", hostile_export, "uploads")
    assert "channel: string" in capsys.readouterr().out
    run("withdraw", "2026-04-02", "--tables", "customers")
    run(
        "read",
        "engineer",
        "processed_customers",
        "--columns",
        "customer_id",
        "customer_state",
    )
    assert "|c1         |SP " in capsys.readouterr().out
    run(
        "sql",
        "SELECT sum(total_revenue) FROM curated_sales_metrics",
        "--role",
        "analyst",
    )
    assert "198.0" in capsys.readouterr().out
    with pytest.raises(AccessDenied):
        run("read", "analyst", "processed_payments")
    run("trail", "--refused")
    assert "|payments " in capsys.readouterr().out
    run("releases")
    assert capsys.readouterr().out.startswith("1 customers=1 ")
    run(
        "sql",
        "SELECT customer_id, customer_state FROM processed_customers",
        "--release",
        "1",
    )
    assert "|c1         |PR " in capsys.readouterr().out
    run("superseded", "--keep", "1")
    assert "/customers/table_version=1\n" in capsys.readouterr().out
    with pytest.raises(LookupError, match="no release 9"):
        run("restore", "9")


def test_query_command_writes_parquet_output(spark, hostile_export, tmp_path):
    main(
        [
            "query",
            "storage_by_dataset",
            hostile_export,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    result = spark.read.parquet(str(tmp_path / "result"))
    assert_matches_sql(result, "storage_by_dataset", hostile_export)
