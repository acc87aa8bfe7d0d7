"""Run analyses on the stored lake tables and publish the results as reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from lakewarden.commerce import (
    CUSTOMERS,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RETENTION_DAYS,
)
from lakewarden.jobs import audits
from lakewarden.jobs.curated import SOURCES
from lakewarden.jobs.reporting import publish
from lakewarden.lake import Lake
from lakewarden.model import RAW, Entity
from lakewarden.models import (
    categories,
    forecast,
    late_delivery,
    payment_anomalies,
    segments,
)
from lakewarden.plans import (
    curated,
    customers,
    estimates,
    fulfilment,
    integrity,
    loads,
    monitoring,
    privacy,
    raw_quality,
    retention,
    sales,
)

# Models score records purchased or first loaded within this window and train on older ones.
SCORING_WINDOW = timedelta(days=90)


class AnalysisInputs:
    """Provides the input DataFrames for an analysis on a given run date."""

    def __init__(self, lake: Lake, run_date: date) -> None:
        self.lake = lake
        self.run_date = run_date

    def processed(self, *entities: Entity) -> list[DataFrame]:
        """Read the processed tables of the given entities."""
        return [self.lake.table(entity.processed).read() for entity in entities]

    def processed_by_name(self) -> dict[str, DataFrame]:
        """Read all processed tables, keyed by entity name."""
        return dict(
            zip((entity.name for entity in ENTITIES), self.processed(*ENTITIES))
        )

    def raw(self, entity: Entity) -> DataFrame:
        """Read an entity's active raw rows, including repaired and archived but not withdrawn rows."""
        return self.lake.history(entity).in_force()

    def files(self, entity: Entity) -> DataFrame:
        """Read an entity's CSV loads as they were ingested."""
        return self.lake.history(entity).read()

    def lines(self) -> DataFrame:
        """Return one enriched order line per item sold."""
        return curated.order_details_per_item(
            *self.processed(ORDERS, ORDER_ITEMS, PRODUCTS)
        )

    def per_raw_table(
        self, report_fn: raw_quality.TableReport, entities: Sequence[Entity] = ENTITIES
    ) -> DataFrame:
        """Build one report over the active raw rows of the entities, using their current schemas."""
        current_entities = (self.lake.history(entity).entity for entity in entities)
        return raw_quality.report_per_table(
            {entity: self.raw(entity) for entity in current_entities}, report_fn
        )

    def per_raw_folder(self, report_fn: raw_quality.TableReport) -> DataFrame:
        """Build one report over the raw files of all entities, as they were ingested."""
        current_entities = (self.lake.history(entity).entity for entity in ENTITIES)
        return raw_quality.report_per_table(
            {entity: self.files(entity) for entity in current_entities}, report_fn
        )


# Reports that expose raw values are excluded because their results must stay in the raw layer.
ANALYSES: dict[str, Callable[[AnalysisInputs], DataFrame]] = {
    "raw_null_counts": lambda inputs: inputs.per_raw_folder(raw_quality.missing_values),
    "duplicate_keys": lambda inputs: inputs.per_raw_folder(raw_quality.repeated_keys),
    "cleaning_reconciliation": lambda inputs: inputs.per_raw_folder(
        raw_quality.reconciliation
    ),
    "approx_column_profile": lambda inputs: inputs.per_raw_folder(
        estimates.column_profile
    ),
    "load_change_counts": lambda inputs: inputs.per_raw_table(loads.change_counts),
    "load_freshness": lambda inputs: inputs.per_raw_folder(
        lambda raw_df, _: loads.compute_freshness(raw_df, inputs.run_date)
    ),
    "raw_expiry_impact": lambda inputs: inputs.per_raw_table(
        lambda raw_df, entity: retention.expiry_impact(
            raw_df, entity, RETENTION_DAYS[RAW], inputs.run_date
        )
    ),
    "load_amount_drift": lambda inputs: inputs.per_raw_table(
        loads.amount_drift, [ORDER_ITEMS, PAYMENTS]
    ),
    "order_status_changes": lambda inputs: loads.order_status_changes(
        inputs.raw(ORDERS)
    ),
    "late_order_arrivals": lambda inputs: loads.late_order_arrivals(inputs.raw(ORDERS)),
    "order_report_history": lambda inputs: loads.order_report_history(
        inputs.raw(ORDERS)
    ),
    "customer_history": lambda inputs: loads.customer_history(inputs.raw(CUSTOMERS)),
    "customer_identity_groups": lambda inputs: customers.resolve_identities(
        inputs.raw(CUSTOMERS)
    ),
    "masking_compliance": lambda inputs: audits.check_masking(
        inputs.lake, CUSTOMERS, inputs.files(CUSTOMERS)
    ),
    "masked_group_sizes": lambda inputs: privacy.masked_group_sizes(
        *inputs.processed(CUSTOMERS)
    ),
    "dormant_persons": lambda inputs: privacy.dormant_persons(
        inputs.raw(CUSTOMERS), *inputs.processed(ORDERS), inputs.run_date
    ),
    "orphan_references": lambda inputs: integrity.orphan_references(
        inputs.processed_by_name()
    ),
    "repairable_orphans": lambda inputs: integrity.repairable_orphans(
        inputs.processed_by_name()
    ),
    "order_timeline_violations": lambda inputs: integrity.timeline_violations(
        *inputs.processed(ORDERS)
    ),
    "payment_reconciliation": lambda inputs: integrity.payment_reconciliation(
        *inputs.processed(ORDERS, ORDER_ITEMS, PAYMENTS)
    ),
    "payment_lineage": lambda inputs: integrity.payment_lineage(
        inputs.raw(PAYMENTS), *inputs.processed(ORDERS)
    ),
    "rebuild_differences": lambda inputs: inputs.per_raw_table(
        lambda raw_df, entity: integrity.rebuild_differences(
            *inputs.processed(entity), raw_df, entity
        )
    ),
    "category_sales_monthly": lambda inputs: sales.category_sales_monthly(
        inputs.lines()
    ),
    "best_products_per_category": lambda inputs: sales.best_products_per_category(
        inputs.lines()
    ),
    "products_bought_together": lambda inputs: sales.products_bought_together(
        inputs.lines()
    ),
    "payment_type_mix": lambda inputs: sales.payment_type_mix(
        *inputs.processed(ORDERS, PAYMENTS)
    ),
    "approx_payment_quantiles": lambda inputs: estimates.payment_quantiles(
        *inputs.processed(PAYMENTS)
    ),
    "regional_sales_rollup": lambda inputs: sales.regional_sales_rollup(
        *inputs.processed(CUSTOMERS, ORDERS, PAYMENTS)
    ),
    "revenue_trend": lambda inputs: sales.revenue_trend(
        curated.sales_metrics(*inputs.processed(ORDERS, PAYMENTS))
    ),
    "daily_volume_anomalies": lambda inputs: sales.daily_volume_anomalies(
        *inputs.processed(ORDERS)
    ),
    "seller_performance": lambda inputs: fulfilment.seller_performance(
        *inputs.processed(ORDERS, ORDER_ITEMS)
    ),
    "delivery_performance": lambda inputs: fulfilment.delivery_performance(
        *inputs.processed(CUSTOMERS, ORDERS)
    ),
    "person_orders_summary": lambda inputs: customers.person_orders_summary(
        *inputs.processed(CUSTOMERS, ORDERS, PAYMENTS)
    ),
    "cohort_retention": lambda inputs: customers.cohort_retention(
        *inputs.processed(CUSTOMERS, ORDERS)
    ),
    "job_health": lambda inputs: monitoring.job_health(inputs.lake.runs.events()),
    "curated_staleness": lambda inputs: monitoring.curated_staleness(
        inputs.lake.runs.events(), SOURCES
    ),
    "customer_segments": lambda inputs: segments.customer_segments(
        *inputs.processed(CUSTOMERS, ORDERS, PAYMENTS), inputs.run_date
    ),
    "late_delivery_model": lambda inputs: late_delivery.predict_late_probabilities(
        *inputs.processed(CUSTOMERS, ORDERS, ORDER_ITEMS, PRODUCTS),
        inputs.run_date - SCORING_WINDOW,
    ),
    "product_category_model": lambda inputs: categories.suggest_categories(
        inputs.raw(PRODUCTS), inputs.run_date - SCORING_WINDOW
    ),
    "order_volume_forecast": lambda inputs: forecast.forecast_daily_orders(
        *inputs.processed(ORDERS), inputs.run_date
    ),
    "payment_anomaly_scores": lambda inputs: payment_anomalies.payment_anomaly_scores(
        *inputs.processed(ORDERS, ORDER_ITEMS, PAYMENTS)
    ),
}


def publish_analysis(
    lake: Lake, name: str, run_date: date, *, refresh: bool = False
) -> str:
    """Run the named entry of `ANALYSES`, publish it under that name and return its SQL name."""
    return publish(
        lake, name, ANALYSES[name](AnalysisInputs(lake, run_date)), refresh=refresh
    )
