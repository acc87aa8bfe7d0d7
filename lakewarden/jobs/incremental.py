"""Incrementally maintain tables from batches of new rows, without reading earlier loads.

Each batch is appended to a row version log. Only the affected keys are recomputed, and only the
buckets that contain them are rewritten. Updates are idempotent and tolerate out-of-order batches,
so the same code serves both batch and streaming jobs.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from lakewarden.commerce import (
    ORDER_DETAILS_PER_ITEM,
    ORDER_ITEMS,
    PAYMENTS,
    PRODUCT_CATEGORIES,
    PURCHASES,
    SALES_METRICS,
)
from lakewarden.functions.times import today
from lakewarden.jobs.curated import BUILT_FROM
from lakewarden.lake import Lake
from lakewarden.model import (
    CURATED,
    MONTH_KEYS,
    MONTH_COLUMNS,
    PROCESSED,
    RAW,
    Dataset,
    Entity,
)
from lakewarden.operators.cleaning import (
    finalize_processed,
    to_stored,
    filter_valid_rows,
)
from lakewarden.operators.joins import lookup_join, union_all
from lakewarden.operators.keysets import KeySet, covering_set, key_set
from lakewarden.parallel import parallel_map
from lakewarden.plans.curated import monthly_sales, order_lines, paid_orders
from lakewarden.sources import files
from lakewarden.sources.derived import UpdateMarker
from lakewarden.sources.logs import RowVersionLog
from lakewarden.sources.tables import Table, collect_partition_paths
from lakewarden.sources.versioned import VersionedTable

# order_details_per_item, partitioned by month and bucketed by order to allow partial updates.
ORDER_LINES = Dataset(
    "order_lines",
    CURATED,
    {**ORDER_DETAILS_PER_ITEM.columns, **MONTH_COLUMNS},
    MONTH_KEYS,
    versioned=True,
    bucket_by="order_id",
)

_PAID_ORDERS = Dataset(
    "paid_orders",
    PROCESSED,
    {"order_id": "string", "paid": "double", "payments": "bigint", **MONTH_COLUMNS},
    MONTH_KEYS,
    versioned=True,
    bucket_by="order_id",
)

# Metadata key that marks a processed table whose load dates are accurate only in its version log.
LOGGED = "logged"


class UnknownLineage(RuntimeError):
    """Raised when another job populated a table and its inputs are missing from the raw layer."""


class IncrementalJob(ABC):
    """Base class for jobs that maintain a table from the version logs of its input entities.

    If another job built or modified the table, or a load was withdrawn or repaired, the logs are
    first rebuilt from the raw layer. If there is no raw layer, `UnknownLineage` is raised.
    """

    dataset: Dataset
    inputs: Sequence[Entity]

    def __init__(self, lake: Lake, name: str | None = None) -> None:
        self.lake = lake
        self.table = lake.table(self.dataset).create()
        self.buckets = lake.bucket_count()
        self.folder = lake.work_folder(RAW, name or self.dataset.name)
        self.histories = {entity: lake.history(entity) for entity in self.inputs}
        self.guard = UpdateMarker(
            self.table, f"{self.folder}/last_update", self._decisions, self.buckets
        )
        self.versions = {
            entity: RowVersionLog.open(lake.spark, self.folder, entity, self.buckets)
            for entity in self.inputs
        }

    def update(
        self,
        batch_id: str,
        valid_dfs: Mapping[Entity, DataFrame],
        *,
        landed: bool = False,
    ) -> None:
        """Apply one batch, given as typed, validated rows for each input entity.

        Set `landed` if the rows are already in the raw layer, so rebuilt logs would include them.
        """
        if self._adopt() and landed:
            return
        dfs_by_name = {entity.name: df for entity, df in valid_dfs.items()}

        def append_to_log(entity: Entity) -> DataFrame:
            df = self.histories[entity].admitted(dfs_by_name[entity.name])
            return self.versions[entity].add(batch_id, df)

        logged_dfs = parallel_map(self.lake.spark, self.inputs, append_to_log)
        with self.guard.updating() as is_consistent:
            if is_consistent:
                self._patch(batch_id, dict(zip(self.inputs, logged_dfs)))
            else:
                self._rebuild()

    def recover(self) -> None:
        """Rebuild the table from its logs if the last update was interrupted."""
        if self.guard.was_stopped():
            with self.guard.updating():
                self._rebuild()

    @abstractmethod
    def _rebuild(self) -> None:
        """Recompute the full table from the version logs."""

    @abstractmethod
    def _patch(self, batch_id: str, new_dfs: Mapping[Entity, DataFrame]) -> None:
        """Incrementally apply the newly logged rows to the table."""

    def _adopt(self) -> bool:
        """Rebuild stale logs and the table from the raw layer; return whether a rebuild ran."""
        if not self.guard.is_outdated():
            return False
        raw_paths = (history.versions[0].path for history in self.histories.values())
        if not all(files.exists(self.lake.spark, path) for path in raw_paths):
            raise UnknownLineage(
                f"{self.table.path} has rows that neither logs nor loads explain"
            )

        def rebuild_log(entity: Entity) -> None:
            self.versions[entity].restart(
                filter_valid_rows(self.histories[entity].in_force(), entity)
            )

        parallel_map(self.lake.spark, self.inputs, rebuild_log)
        with self.guard.updating():
            self._rebuild()
        return True

    def _decisions(self) -> str:
        corrections = [history.decisions() for history in self.histories.values()]
        return (
            str(corrections)
            if any(any(entry.values()) for entry in corrections)
            else ""
        )

    def _replace_all(
        self,
        table: VersionedTable,
        df: DataFrame,
        run_date: date | None = None,
        metadata: Mapping[str, Any] | None = None,
    ) -> None:
        """Replace a table's contents. If it has data, only rows that differ count as changes."""
        if table.is_blank() or table.current().buckets < self.buckets:
            table.overwrite(df, self.buckets, metadata)
        else:
            table.replace_keys(None, df, run_date, metadata)

    def _orders(self, order_keys: KeySet | None) -> DataFrame:
        return finalize_processed(
            self.versions[PURCHASES].current(order_keys), PURCHASES
        )


class ProcessedTableJob(IncrementalJob):
    """Maintain a processed table. As in a rebuild, all rows carry the run date after an update.

    A batch with only new keys just appends files. When a row is resent unchanged, its new load
    date is recorded only in the log, so the table is marked `LOGGED` to route updates through it.
    """

    def __init__(
        self, lake: Lake, entity: Entity, run_date: date | None = None
    ) -> None:
        self.entity = lake.history(entity).entity
        self.run_date = run_date or today()
        self.dataset, self.inputs = self.entity.processed, (self.entity,)
        super().__init__(lake, self.entity.raw.name)

    def _rebuild(self) -> None:
        corrections = self.histories[self.entity].decisions()
        self._replace_all(self.table, self._rows(None), self.run_date, corrections)

    def _patch(self, batch_id: str, new_dfs: Mapping[Entity, DataFrame]) -> None:
        new_df = new_dfs[self.entity]
        log = self.versions[self.entity]
        exposes_load_date = not self.dataset.stamped
        keys = (
            key_set(new_df, self.entity.key)
            if exposes_load_date
            else log.changed_by(batch_id, new_df)
        )
        with keys as affected_keys:
            self.table.replace_keys(
                affected_keys, self._rows(affected_keys), self.run_date, {LOGGED: True}
            )

    def _rows(self, keys: KeySet | None) -> DataFrame:
        return to_stored(
            self.versions[self.entity].current(keys), self.entity, self.run_date
        )


class MonthlySales(IncrementalJob):
    """Maintain `sales_metrics`, leaving unaffected months unchanged regardless of batch size.

    A ledger partitioned by month holds one row per paid order. Affected months are re-aggregated
    from the ledger rather than adjusted by deltas, so rounding errors do not accumulate.
    """

    dataset = SALES_METRICS
    inputs = (PURCHASES, PAYMENTS)

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake)
        self.ledger = get_sales_ledger(lake)

    def _rebuild(self) -> None:
        self.ledger.overwrite(self._paid_orders(None), self.buckets)
        sales_df = monthly_sales(self.ledger.read())
        if self.table.is_blank():
            self.table.overwrite(sales_df)
        else:
            self._restate(_find_changed_months(self.table.read(), sales_df))

    def _patch(self, batch_id: str, new_dfs: Mapping[Entity, DataFrame]) -> None:
        previous_version = self.ledger.current().number
        with key_set(_union_order_ids(new_dfs.values()), ["order_id"]) as order_keys:
            self.ledger.replace_keys(order_keys, self._paid_orders(order_keys))
        self._restate(
            self.ledger.read_changes(self.ledger.change_sets_since(previous_version))
        )

    def _restate(self, months_df: DataFrame) -> None:
        """Re-aggregate the given months and clear the table's lineage to the processed layer."""
        with key_set(months_df, MONTH_KEYS) as month_keys:
            paid_df = self.ledger.read_partitions(
                collect_partition_paths(month_keys.rows, MONTH_KEYS)
            )
            self.table.replace_keys(
                month_keys, monthly_sales(paid_df), notes={BUILT_FROM: []}
            )

    def _paid_orders(self, order_keys: KeySet | None) -> DataFrame:
        return paid_orders(
            self._orders(order_keys), self.versions[PAYMENTS].current(order_keys)
        )


class OrderLinesJob(IncrementalJob):
    """Maintain `order_lines`. An item is held in its log until its order and product arrive."""

    dataset = ORDER_LINES
    inputs = (PURCHASES, ORDER_ITEMS, PRODUCT_CATEGORIES)

    def _rebuild(self) -> None:
        self._replace_all(self.table, self._lines(None, None))

    def _patch(self, batch_id: str, new_dfs: Mapping[Entity, DataFrame]) -> None:
        item_log = self.versions[ORDER_ITEMS]
        category_log = self.versions[PRODUCT_CATEGORIES]
        # Skip products resent unchanged, to avoid recomputing every order that contains them.
        with category_log.changed_by(
            batch_id, new_dfs[PRODUCT_CATEGORIES]
        ) as changed_products:
            order_ids_df = _union_order_ids(
                [
                    new_dfs[PURCHASES],
                    new_dfs[ORDER_ITEMS],
                    item_log.read(changed_products),
                ]
            )
            with (
                covering_set(order_ids_df, ["order_id"]) as order_keys,
                covering_set(item_log.read(order_keys), ["product_id"]) as product_keys,
            ):
                self.table.replace_keys(
                    order_keys, self._lines(order_keys, product_keys)
                )

    def _lines(
        self, order_keys: KeySet | None, product_keys: KeySet | None
    ) -> DataFrame:
        return order_lines(
            self._orders(order_keys),
            self.versions[ORDER_ITEMS].current(order_keys),
            self.versions[PRODUCT_CATEGORIES].current(product_keys),
        )


def get_sales_ledger(lake: Lake) -> VersionedTable:
    """Return the table of paid orders that `MonthlySales` aggregates by month."""
    folder = lake.work_folder(PROCESSED, SALES_METRICS.name)
    return VersionedTable.under(lake.spark, folder, _PAID_ORDERS)


def update_sales(
    lake: Lake, raw_orders_df: DataFrame, raw_payments_df: DataFrame, batch_id: str
) -> DataFrame:
    """Apply new raw rows to the stored monthly sales and return before/after metrics per month.

    If the table is empty, the first batch is the initial load. If a batch job built the table,
    the logs are bootstrapped once from the raw layer.
    """
    job = MonthlySales(lake)
    job.recover()
    folder = lake.work_folder(CURATED, "sales_metrics_before")
    snapshot = Table.under(
        lake.spark, folder, Dataset(batch_id, CURATED, SALES_METRICS.columns)
    )
    snapshot.write_once(
        job.table.no_rows() if job.table.is_blank() else job.table.read()
    )
    valid_dfs = (
        filter_valid_rows(raw_orders_df, PURCHASES),
        filter_valid_rows(raw_payments_df, PAYMENTS),
    )
    job.update(batch_id, dict(zip(job.inputs, valid_dfs)))
    previous_df = snapshot.read().selectExpr(
        *MONTH_KEYS, "total_revenue AS revenue_before", "total_orders AS orders_before"
    )
    return lookup_join(job.table.read(), previous_df, MONTH_KEYS, "full")


def _find_changed_months(stored_df: DataFrame, recomputed_df: DataFrame) -> DataFrame:
    """Return the months whose metrics differ by more than floating-point summation error."""
    metric_columns = [name for name in SALES_METRICS.columns if name not in MONTH_KEYS]
    renamed_df = recomputed_df.withColumnsRenamed(
        {name: f"new_{name}" for name in metric_columns}
    )
    joined_df = lookup_join(stored_df, renamed_df, MONTH_KEYS, "full")
    within_tolerance = " AND ".join(
        f"abs({c} - new_{c}) <= 1e-12 * abs({c})" for c in metric_columns
    )
    return joined_df.filter(f"({within_tolerance}) IS NOT TRUE").select(*MONTH_KEYS)


def _union_order_ids(dfs: Iterable[DataFrame]) -> DataFrame:
    return union_all(df.select("order_id") for df in dfs)
