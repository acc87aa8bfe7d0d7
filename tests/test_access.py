"""Tests for role-based access policies and the views that enforce them."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from lakewarden import access, statements
from lakewarden.access import (
    ANALYST,
    DEFAULT_POLICY,
    ENGINEER,
    AccessDenied,
    Grant,
    Policy,
)
from lakewarden.commerce import (
    CUSTOMER_ORDERS_SUMMARY,
    CUSTOMERS,
    ENTITIES,
    GOVERNED_DATASETS,
    ORDER_DETAILS_ENRICHED,
    ORDERS,
    PAYMENTS,
    SALES_METRICS,
)
from lakewarden.jobs import views
from lakewarden.jobs.curated import BUILD_SPECS
from lakewarden.jobs.refresh import refresh_lake
from lakewarden.lake import Lake
from lakewarden.model import to_ddl
from lakewarden.sources.export import ExportReader
from tests.compare import assert_rows_equal
from tests.helpers import RUN_DATE, list_data_files, make_df

SERVED_DATASETS = (CUSTOMER_ORDERS_SUMMARY, SALES_METRICS)


@pytest.fixture
def served(lake: Lake) -> Lake:
    rows = [("c1", 2, 150.0, 50.0, "REDACTED")], [(2018, 1, 140.0, 2, 70.0)]
    for dataset, dataset_rows in zip(SERVED_DATASETS, rows):
        lake.table(dataset).overwrite(
            make_df(lake.spark, to_ddl(dataset.columns), dataset_rows)
        )
    views.publish_views(lake, DEFAULT_POLICY, SERVED_DATASETS)
    return lake


def test_analyst_reads_two_summary_columns_and_all_sales_columns(served):
    summary_df = views.read_as_role(
        served, DEFAULT_POLICY, ANALYST, CUSTOMER_ORDERS_SUMMARY
    )
    assert summary_df.columns == ["customer_id", "total_orders"]
    assert_rows_equal(summary_df, [("c1", 2)])
    sales_df = served.spark.sql(
        f"SELECT * FROM {served.name}_curated_views.analyst__sales_metrics"
    )
    assert_rows_equal(sales_df, [(2018, 1, 140.0, 2, 70.0)])


def test_role_queries_enforce_grants_in_every_layer(shop):
    refresh_lake(shop, RUN_DATE)
    views.publish_views(shop, DEFAULT_POLICY, GOVERNED_DATASETS)

    def run_sql(role, statement):
        return views.run_sql_as_role(
            shop, DEFAULT_POLICY, role, statement, GOVERNED_DATASETS
        )

    assert (
        views.read_as_role(shop, DEFAULT_POLICY, ENGINEER, PAYMENTS.processed).count()
        == 5
    )
    counts_sql = (
        "SELECT count(*), (SELECT count(*) FROM raw_customers) FROM processed_customers"
    )
    assert_rows_equal(run_sql(ENGINEER, counts_sql), [(4, 7)])
    summary_table = "curated_customer_orders_summary"
    cte_sql = f"WITH s AS (SELECT * FROM {summary_table}) SELECT * FROM s WHERE total_orders > 1"
    assert_rows_equal(run_sql(ANALYST, cte_sql), [("c1", 2)])

    for path in Path(shop.raw).parent.rglob("*.parquet"):
        path.write_bytes(b"spoiled by the test")
    for statement in (
        "SELECT * FROM processed_payments",
        "SELECT total_spent FROM curated_customer_orders_summary",
        f"SELECT * FROM {shop.name}_processed.payments",
        f"SELECT (SELECT max(payment_value) FROM IDENTIFIER('{shop.name}_processed.payments'))",
        f"SELECT * FROM {shop.name}_raw_views.engineer__payments",
        f"SELECT * FROM csv.`{shop.raw}/payments`",
        "SELECT java_method('java.lang.System', 'getenv')",
        f"DROP TABLE {shop.name}_processed.payments",
    ):
        with pytest.raises(AccessDenied):
            run_sql(ANALYST, statement)
    with pytest.raises(AccessDenied):
        run_sql("stranger", "SELECT 1")
    assert shop.spark.catalog.tableExists(f"{shop.name}_processed.payments")


def test_ungranted_column_is_denied(served):
    with pytest.raises(AccessDenied, match="total_spent"):
        views.read_as_role(
            served, DEFAULT_POLICY, ANALYST, CUSTOMER_ORDERS_SUMMARY, ["total_spent"]
        )
    view = views.view_name(served, ANALYST, CUSTOMER_ORDERS_SUMMARY)
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        served.spark.sql(f"SELECT total_spent FROM {view}")


@pytest.mark.parametrize(
    ("role", "dataset"),
    [
        (ANALYST, ORDER_DETAILS_ENRICHED),
        (ANALYST, CUSTOMERS.raw),
        (ANALYST, PAYMENTS.processed),
        ("Analyst", SALES_METRICS),
        ("stranger", SALES_METRICS),
    ],
)
def test_denied_request_is_audited_and_starts_no_spark_job(lake, role, dataset):
    get_job_ids = lake.spark.sparkContext.statusTracker().getJobIdsForGroup
    lake.spark.sparkContext.setJobGroup(lake.name, "a request that is refused")
    with pytest.raises(AccessDenied):
        views.read_as_role(lake, DEFAULT_POLICY, role, dataset)
    assert not get_job_ids(lake.name)
    assert_rows_equal(
        _read_trail_entries(lake),
        [(role, None, dataset.layer, dataset.name, None, False, None)],
    )


def _read_trail_entries(lake):
    return lake.trail.read().drop("request_id", "requested_at")


@pytest.mark.parametrize(
    ("statement", "of_orders", "of_payments"),
    [
        ("SELECT order_status FROM O JOIN P USING (order_id)", "id status", "id"),
        ("SELECT count(*) FROM O", "", None),
        (
            "SELECT 1 FROM O a JOIN O b ON a.order_id = b.order_status",
            "id status",
            None,
        ),
        ("SELECT order_id FROM O ORDER BY order_year", "id year", None),
        (
            "SELECT 1 FROM O WHERE order_status IN (SELECT payment_type FROM P)",
            "status",
            "type",
        ),
        (
            "SELECT (SELECT max(1) FROM P WHERE payment_value = order_year) FROM O",
            "year",
            "value",
        ),
        ("SELECT order_id FROM O UNION SELECT payment_type FROM P", "id", "type"),
        (
            "WITH v AS (SELECT payment_value AS order_id FROM P) SELECT * FROM v",
            None,
            "value",
        ),
        (
            "SELECT 1 FROM P GROUP BY payment_type HAVING max(payment_value) > 1",
            None,
            "type value",
        ),
        ("SELECT rank() OVER (ORDER BY payment_value) FROM P", None, "value"),
        ("SELECT * FROM P", None, "id installments sequential type value"),
    ],
)
def test_used_columns_are_extracted_from_query(
    spark, statement, of_orders, of_payments
):
    for placeholder, table_name in (
        ("O", "processed_orders"),
        ("P", "processed_payments"),
    ):
        statement = re.sub(rf"\b{placeholder}\b", table_name, statement)
    available = {
        ds: ds.grantable_columns for ds in (ORDERS.processed, PAYMENTS.processed)
    }
    used = statements.used_columns(
        statements.create_isolated_session(spark), statement, available
    )
    suffixes = {
        ds: " ".join(sorted(column.split("_")[-1] for column in used[ds]))
        for ds in used
    }
    assert [suffixes.get(dataset) for dataset in available] == [of_orders, of_payments]


def test_audit_trail_is_append_only_and_omits_query_literals(served):
    trail_table = served.register_trail()
    summary_table = "curated_customer_orders_summary"

    def run_sql(query_id, statement):
        return views.run_sql_as_role(
            served, DEFAULT_POLICY, ANALYST, statement, SERVED_DATASETS, query_id
        )

    run_sql(1, f"SELECT * FROM {summary_table} WHERE customer_id = 'c1'")
    assert (
        served.spark.table(trail_table)
        .filter("requested_at <= current_timestamp()")
        .count()
        == 1
    )
    files_before = list_data_files(served.trail.path)
    for query_id, statement in (
        (2, f"SELECT 1 FROM {summary_table} WHERE total_spent > 0"),
        (3, "SET"),
    ):
        with pytest.raises(AccessDenied):
            run_sql(query_id, statement)
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        run_sql(4, f"SELECT 1 FROM {summary_table} WHERE int(customer_id) > 0")

    layer_and_table = "curated", "customer_orders_summary"
    assert_rows_equal(
        served.spark.table(trail_table).drop("request_id", "requested_at", "principal"),
        [
            (1, *layer_and_table, "customer_id,total_orders", True, 1),
            (2, *layer_and_table, "total_spent", False, None),
            (3, None, None, None, False, None),
            (4, *layer_and_table, "customer_id", True, None),
        ],
    )
    assert files_before.items() < list_data_files(served.trail.path).items()
    assert not any(
        "'c1'" in path.read_text() for path in Path(served.trail.path).rglob("*.json")
    )


def test_read_fails_if_audit_trail_write_fails(served):
    Path(served.reporting).mkdir()
    Path(served.trail.path).write_text("a file where the trail's folder should be")
    with pytest.raises(Exception, match="access_trail"):
        views.read_as_role(served, DEFAULT_POLICY, ANALYST, SALES_METRICS)


def test_engineer_cannot_see_hidden_columns(served):
    summary_df = views.read_as_role(
        served, DEFAULT_POLICY, ENGINEER, CUSTOMER_ORDERS_SUMMARY
    )
    assert summary_df.columns == [
        "customer_id",
        "total_orders",
        "total_spent",
        "avg_order_value",
    ]


def test_republishing_drops_revoked_views_and_keeps_roles_case_sensitive(served):
    policy = Policy(
        [
            Grant("Analyst", "curated", "sales_metrics", ["order_year"]),
            Grant("ANALYST", "curated", "sales_metrics", ["order_month"]),
        ]
    )
    views.publish_views(served, policy, SERVED_DATASETS)
    for dataset in SERVED_DATASETS:
        assert not served.spark.catalog.tableExists(
            views.view_name(served, ANALYST, dataset)
        )
    for role, expected in (("Analyst", 2018), ("ANALYST", 1)):
        assert_rows_equal(
            served.spark.table(views.view_name(served, role, SALES_METRICS)),
            [(expected,)],
        )


def test_oversized_grant_table_is_rejected(spark, sample_export, monkeypatch):
    monkeypatch.setattr(access, "MAX_GRANTS", 5)
    with pytest.raises(ValueError, match="at most 5"):
        Policy.from_table(ExportReader(spark, sample_export).grants())


def test_curated_datasets_exclude_restricted_columns():
    restricted = {column for entity in ENTITIES for column in entity.restricted}
    assert restricted and all(
        restricted.isdisjoint(dataset.columns) for dataset in BUILD_SPECS
    )
