"""Tests that approximate queries stay within their error bounds and previews return source rows."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from lakewarden.commerce import CUSTOMERS, ENTITIES, ORDER_ITEMS, ORDERS, PRODUCTS
from lakewarden.plans import estimates as plans
from lakewarden.queries import expected
from lakewarden.queries.analytics import estimates
from lakewarden.queries.ingestion.loads import preview_raw_customers
from lakewarden.queries.steps.storage import preview
from lakewarden.queries.support import get_cleaned_tables
from lakewarden.sources.export import ExportReader
from tests.compare import connect_duckdb, collect_rows


@pytest.fixture(params=["large", "hostile_export", "empty_export"])
def export(request, data_root) -> str:
    is_large = request.param == "large"
    return (
        str(data_root / "sf0.1") if is_large else request.getfixturevalue(request.param)
    )


def _fetch(export, sql):
    with connect_duckdb(export) as connection:
        return connection.sql(sql).fetchall()


def _filled(export, entity, column):
    return [
        value
        for value, in _fetch(export, f"SELECT {column} FROM raw_{entity.name}")
        if value
    ]


def _is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_column_profile(spark, export):
    profile = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_column_profile(spark, export))
    }
    assert len(profile) == 34
    for entity in ENTITIES:
        for column in entity.columns:
            values = _filled(export, entity, column)
            non_empty_count, max_length, distinct_count = profile[entity.name, column]
            assert (non_empty_count, max_length) == (
                len(values),
                max(map(len, values), default=None),
            )
            assert _is_close(distinct_count, len(set(values))) and (
                values or distinct_count == 0
            )


def test_active_customers(spark, export):
    customers_by_period = defaultdict(list)
    orders_sql = f"SELECT order_year, order_month, customer_id FROM ({expected.sql('clean_orders')})"
    for year, month, customer_id in _fetch(
        export, f"{orders_sql} WHERE order_year IS NOT NULL"
    ):
        for period in (
            ("month", year, month),
            ("year", year, None),
            ("all", None, None),
        ):
            customers_by_period[period].append(customer_id)
    actual = {
        row[:3]: row[3:]
        for row in collect_rows(estimates.approx_active_customers(spark, export))
    }
    assert actual.keys() == customers_by_period.keys()
    for period, (total, estimate) in actual.items():
        assert total == len(customers_by_period[period]) and _is_close(
            estimate, len(set(customers_by_period[period]))
        )


def test_payment_quantiles(spark, export):
    amounts = defaultdict(list)
    payments_sql = (
        f"SELECT payment_type, payment_value FROM ({expected.sql('clean_payments')})"
    )
    for payment_type, amount in _fetch(
        export, f"{payments_sql} ORDER BY payment_value"
    ):
        amounts[payment_type].append(amount)
    actual = collect_rows(estimates.approx_payment_quantiles(spark, export))
    assert Counter(row[0] for row in actual) == Counter(amounts.keys())
    for payment_type, count, *quantiles in actual:
        assert count == len(amounts[payment_type]) and quantiles == sorted(quantiles)
        for probability, value in zip(plans.QUANTILES.values(), quantiles):
            assert (
                bisect_left(amounts[payment_type], value)
                <= (probability + 0.005) * count + 1
            )
            assert (
                bisect_right(amounts[payment_type], value)
                >= (probability - 0.005) * count - 1
            )


def test_dominant_ids(spark, export):
    actual = collect_rows(estimates.approx_dominant_ids(spark, export))
    entity_by_column = {
        "customer_id": ORDERS,
        "product_id": ORDER_ITEMS,
        "seller_id": ORDER_ITEMS,
    }
    for column, entity in entity_by_column.items():
        counts = Counter(_filled(export, entity, column))
        total = counts.total()
        heavy_hitters = {
            value: stats for name, value, *stats in actual if name == column
        }
        assert {
            value for value, count in counts.items() if count >= total / 100
        } <= heavy_hitters.keys()
        for value, (estimate, non_empty_count) in heavy_hitters.items():
            assert non_empty_count == total and counts[value] >= total / 200
            assert abs(estimate - counts[value]) <= total / 200


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    case_prefix = "CASE WHEN id < 10000 THEN 'early' WHEN id % 100 = 0 OR id >= 999900 THEN 'spread'"
    df = spark.range(1_000_000).selectExpr(
        f"{case_prefix} WHEN id % 3 > 0 THEN string(id) END AS v"
    )
    assert {
        row.id_value for row in plans.find_heavy_hitters(df, ["v"], 0.01).collect()
    } == {
        "early",
        "spread",
    }


def test_previews_return_up_to_ten_source_rows(spark, export):
    sources = {
        preview_raw_customers: ExportReader(spark, export).raw(CUSTOMERS),
        preview: get_cleaned_tables(spark, export, PRODUCTS)[0],
    }
    for query, source_df in sources.items():
        preview_rows = Counter(collect_rows(query(spark, export)))
        source_rows = Counter(collect_rows(source_df))
        assert preview_rows <= source_rows and preview_rows.total() == min(
            10, source_rows.total()
        )
