"""Tests for model accuracy on holdout data, data leakage and edge-case inputs."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, when

from lakewarden.commerce import (
    APPROVED_AT,
    CATEGORY,
    CUSTOMERS,
    DELIVERED,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    PURCHASED_AT,
    SHIPPED_AT,
)
from lakewarden.models import categories
from lakewarden.models.categories import suggest_categories
from lakewarden.models.forecast import forecast_daily_orders
from lakewarden.models.late_delivery import predict_late_probabilities
from lakewarden.models.payment_anomalies import payment_anomaly_scores
from lakewarden.models.segments import FEATURES, customer_segments
from lakewarden.operators.cleaning import clean
from lakewarden.queries import expected
from lakewarden.queries.analytics import learned
from lakewarden.queries.support import get_cleaned_tables
from tests.compare import assert_rows_equal, connect_duckdb, collect_rows
from tests.helpers import RUN_DATE, make_df, make_raw_df

CLEAN_ORDERS = expected.sql("clean_orders")


@pytest.fixture(scope="module")
def large_export(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(params=["large_export", "hostile_export", "empty_export"])
def export(request) -> str:
    return request.getfixturevalue(request.param)


def _fetch(export, sql):
    with connect_duckdb(export) as connection:
        return connection.sql(sql).fetchall()


def _make_cleaned_df(spark, entity, rows):
    return clean(
        make_raw_df(spark, entity, [(*row, RUN_DATE) for row in rows]), entity, RUN_DATE
    )


def test_customer_segment_clustering_converges(spark, export):
    result = learned.customer_segments(spark, export)
    profiles_sql = f"""
        SELECT customer_id, greatest(DATE '2026-04-03' - max({PURCHASED_AT})::DATE, 0), total_orders,
               coalesce(total_spent, 0)
        FROM ({expected.sql("customer_orders_summary")}) JOIN ({CLEAN_ORDERS}) USING (customer_id)
        WHERE {PURCHASED_AT} IS NOT NULL
        GROUP BY customer_id, total_orders, total_spent
    """
    assert_rows_equal(result.drop("segment"), _fetch(export, profiles_sql))
    pdf = result.toPandas()
    if pdf.empty:
        return
    points, labels = (
        np.log1p(pdf[list(FEATURES)].to_numpy(float)),
        pdf.segment.to_numpy(),
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9).mean() >= 0.98
    assert assigned_sq_distances.sum() <= (points**2).sum() / 2


@pytest.mark.parametrize("kinds", [1, 3, 5, 6])
def test_each_distinct_profile_gets_one_segment_up_to_cluster_limit(spark, kinds):
    spend = {f"c{n}": 10 ** (n % kinds if n < 12 else 0) for n in range(300)}
    tables = (
        _make_cleaned_df(spark, CUSTOMERS, [(name, name) for name in spend]),
        _make_cleaned_df(
            spark, ORDERS, [(name, name, None, "2026-05-01") for name in spend]
        ),
        _make_cleaned_df(
            spark,
            PAYMENTS,
            [(name, "1", "a", "1", str(x)) for name, x in spend.items()],
        ),
    )
    assignments = set(
        collect_rows(
            customer_segments(*tables, RUN_DATE).select("total_spent", "segment")
        )
    )
    assert len(assignments) == kinds
    assert {segment for _, segment in assignments} == set(range(min(kinds, 5)))


def test_late_delivery_model_meets_auc_threshold_on_holdout_orders(spark, export):
    result = learned.late_delivery_model(spark, export)
    labels_sql = f"""
        SELECT order_id, {DELIVERED}::DATE > order_estimated_delivery_date::DATE
        FROM ({CLEAN_ORDERS})
        WHERE {PURCHASED_AT} >= DATE '2026-01-01' AND order_estimated_delivery_date IS NOT NULL
    """
    assert_rows_equal(result.select("order_id", "was_late"), _fetch(export, labels_sql))
    pdf = result.toPandas()
    assert pdf.late_probability.between(0, 1).all()
    labeled = pdf.dropna()
    if len(labeled) >= 1000:
        late = labeled.was_late.astype(bool)
        rank_sum = labeled.late_probability.rank()[late].sum()
        auc = (rank_sum - late.sum() * (late.sum() + 1) / 2) / (
            late.sum() * (~late).sum()
        )
        assert auc >= 0.73


def test_late_delivery_model_has_no_target_leakage(spark, sample_export):
    entities = (CUSTOMERS, ORDERS, ORDER_ITEMS, PRODUCTS)
    customers, orders, *rest = get_cleaned_tables(spark, sample_export, *entities)
    is_training = col("order_year") < 2026
    outcome_cols = ("order_status", APPROVED_AT, SHIPPED_AT, DELIVERED)
    masked_orders = orders.withColumns(
        {name: when(is_training, col(name)) for name in outcome_cols}
    )
    original_scores, masked_scores = (
        dict(
            collect_rows(
                predict_late_probabilities(customers, df, *rest, date(2026, 1, 1)).drop(
                    "was_late"
                )
            )
        )
        for df in (orders, masked_orders)
    )
    assert original_scores == pytest.approx(masked_scores, abs=1e-6)


def test_categories_are_suggested_for_holdout_products(spark, export):
    result = learned.product_category_model(spark, export)
    products_sql = f"""
        SELECT product_id, {CATEGORY}, {CATEGORY} IS NULL OR first_load >= DATE '2026-01-01'
        FROM ({expected.sql("clean_products")})
        JOIN (SELECT product_id, min(ingestion_date) AS first_load FROM raw_products GROUP BY ALL)
             USING (product_id)
    """
    rows = _fetch(export, products_sql)
    assert_rows_equal(
        result.drop("predicted_category"), [row[:2] for row in rows if row[2]]
    )
    training_categories = {
        category for _, category, is_scored in rows if not is_scored
    } or {None}
    assert all(row[2] in training_categories for row in collect_rows(result))
    matches = [
        actual == predicted for _, actual, predicted in collect_rows(result) if actual
    ]
    assert len(matches) < 300 or np.mean(matches) >= 0.6


@pytest.mark.parametrize(
    ("known", "suggestion"),
    [
        ([], None),
        ([("only", "5")], "only"),
        ([("light", "5")] * 3 + [("heavy", "900")] * 3, "heavy"),
        ([("common", None)] * 4 + [("rare", "0")] * 3, "common"),
    ],
)
def test_category_model_handles_little_or_no_training_data(spark, known, suggestion):
    rows = [
        (f"p{n}", name, size, date(2025, 1, 1)) for n, (name, size) in enumerate(known)
    ]
    raw_df = make_raw_df(spark, PRODUCTS, [*rows, ("new", "light", "900", RUN_DATE)])
    assert_rows_equal(
        suggest_categories(raw_df, date(2026, 1, 1)), [("new", "light", suggestion)]
    )


@pytest.mark.parametrize("block_size", [categories.CATEGORIES_PER_BLOCK, 50])
def test_category_model_handles_high_cardinality_and_rare_classes(
    spark, monkeypatch, block_size
):
    monkeypatch.setattr(categories, "CATEGORIES_PER_BLOCK", block_size)

    def make_product(label, index, day):
        features = (
            round(50 * 1.5**digit + index) for digit in (label % 35, label // 35)
        )
        return f"p{label}-{index}-{day}", f"kind {label}", *map(str, features), day

    class_sizes = {label: 1 if label == 7 else 4 for label in range(1200)}
    train_rows = [
        make_product(label, n, date(2025, 1, 1))
        for label in class_sizes
        for n in range(class_sizes[label])
    ]
    raw_df = make_raw_df(
        spark,
        PRODUCTS,
        train_rows + [make_product(label, 1, RUN_DATE) for label in class_sizes],
    )
    result = collect_rows(suggest_categories(raw_df, date(2026, 1, 1)))
    assert len(result) == 1200 and all(
        actual == predicted for _, actual, predicted in result
    )


def test_forecast_trains_on_orders_of_any_age(spark):
    start = datetime(2026, 3, 1)
    times = [(start + timedelta(day),) for day in range(-500, -200) for _ in range(5)]
    result = forecast_daily_orders(
        make_df(spark, f"{PURCHASED_AT} timestamp", times), start.date(), 3
    )
    assert_rows_equal(result.select("forecast_orders"), [(5.0,)] * 3)


def test_forecast_outperforms_previous_month_mean_baseline(spark, export):
    result = collect_rows(learned.order_volume_forecast(spark, export))
    daily_counts_sql = (
        f"SELECT {PURCHASED_AT}::DATE, count(*) FROM ({CLEAN_ORDERS}) GROUP BY ALL"
    )
    daily_counts = dict(_fetch(export, daily_counts_sql))
    march = [date(2026, 3, day) for day in range(1, 29)]
    assert_rows_equal(
        [(day, actual) for day, _, actual in result],
        [(d, daily_counts.get(d, 0)) for d in march],
    )
    assert all(math.isfinite(forecast) and forecast >= 0 for _, forecast, _ in result)
    if sum(actual for *_, actual in result) >= 1500:
        baseline = np.mean(
            [daily_counts.get(date(2026, 2, day), 0) for day in range(1, 29)]
        )
        mae = np.mean(
            [(abs(f - actual), abs(baseline - actual)) for _, f, actual in result],
            axis=0,
        )
        assert mae[0] < 0.7 * mae[1]


def test_forecast_ignores_outliers_and_future_data(spark):
    start = datetime(2026, 3, 1)
    counts = {day: 10 if day % 7 < 2 else 30 for day in range(-60, 0)}
    counts |= {-3: 400, -9: 0, 0: 999, 40: 999}
    times = [
        (start + timedelta(day),) for day, count in counts.items() for _ in range(count)
    ]
    result = forecast_daily_orders(
        make_df(spark, f"{PURCHASED_AT} timestamp", times), start.date(), 7
    )
    expected_rows = [
        ((start + timedelta(day)).date(), 10.0 if day < 2 else 30.0) for day in range(7)
    ]
    assert_rows_equal(result.drop("actual_orders"), expected_rows)


def test_every_paid_order_gets_an_anomaly_score(spark, export):
    result = learned.payment_anomaly_scores(spark, export)
    paid_orders_sql = (
        f"SELECT order_id, payments, paid FROM ({expected.sql('join_paid_orders')})"
    )
    assert_rows_equal(
        result.select("order_id", "payments", "paid_total"),
        _fetch(export, paid_orders_sql),
    )
    assert all(
        0 <= score < math.inf for score, in collect_rows(result.select("anomaly_score"))
    )


def test_injected_payment_anomalies_score_highest(spark):
    # Synthetic orders: all are normal except the four named after the anomaly signal they trigger.
    billed = {f"o{n}": 40 + n % 20 for n in range(400)}
    billed |= {
        "amount": 90_000,
        "billing_mismatch": 500,
        "method": 50,
        "repeated_amount": 50,
    }
    payments = {order: [("card", "1", total)] for order, total in billed.items()}
    payments["billing_mismatch"] = [("card", "1", 50)]
    payments["method"] = [("card", "60", 50)]
    payments["repeated_amount"] = [("card", "1", 25)] * 2
    item_rows = [
        (order, "1", "p", "s", None, str(total), "0") for order, total in billed.items()
    ]
    payment_rows = [
        (order, str(sequence), method, installments, str(amount))
        for order, order_payments in payments.items()
        for sequence, (method, installments, amount) in enumerate(order_payments)
    ]
    scores = payment_anomaly_scores(
        _make_cleaned_df(
            spark, ORDERS, [(order, "c", "delivered") for order in billed]
        ),
        _make_cleaned_df(spark, ORDER_ITEMS, item_rows),
        _make_cleaned_df(spark, PAYMENTS, payment_rows),
    )
    top_anomalies = scores.orderBy(desc("anomaly_score")).take(4)
    assert all(row.main_signal == row.order_id for row in top_anomalies)
