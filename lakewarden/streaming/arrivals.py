"""Ingest uploaded files and refresh the processed tables, curated datasets and reports."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from lakewarden.commerce import ENTITIES
from lakewarden.functions.times import today
from lakewarden.jobs.refresh import compute_control_totals, refresh_lake, update_lake
from lakewarden.jobs.updates import catch_up, ingest_uploads
from lakewarden.lake import Lake
from lakewarden.model import RAW, REPORTING, Entity
from lakewarden.operators.joins import union_all
from lakewarden.parallel import run_and_collect_errors, parallel_map
from lakewarden.plans.monitoring import changed_tables
from lakewarden.plans.upload_checks import ACCEPTED_STATUSES, validate_uploads
from lakewarden.sources.events import extract_storage_events
from lakewarden.sources.logs import DeliveryLog, define_log_dataset
from lakewarden.sources.scratch import cached
from lakewarden.streaming.events import gated
from lakewarden.streaming.loads import start_ingest
from lakewarden.streaming.runner import await_all, start_foreach_batch

UPLOAD_RECEIPTS = define_log_dataset(
    "upload_receipts",
    REPORTING,
    {
        "object_key": "string",
        "table_name": "string",
        "status": "string",
        "data_lines": "bigint",
        "ragged_lines": "bigint",
    },
)


def start_intake(
    lake: Lake,
    uploads_df: DataFrame,
    run_date: date | None = None,
    *,
    on_failure: Callable[[dict[str, Exception]], None] = lambda _: None,
    every: str | None = None,
) -> StreamingQuery:
    """Validate each upload, log a receipt, and ingest valid ones into raw and processed tables.

    Files with no data lines trigger no update. If some tables fail, the others still ingest their
    files. `on_failure` then receives the errors by table and the stream stops, to be retried later.
    """
    receipt_log = DeliveryLog.open(lake.table(UPLOAD_RECEIPTS))
    work_dir = lake.work_folder(RAW, "intake")

    def process_batch(batch_df: DataFrame, delivery_id: str) -> None:
        def ingest_entity(entity: Entity) -> None:
            ingest_uploads(
                lake, entity, batch_df, f"{work_dir}/{delivery_id}", run_date or today()
            )

        entity_versions = [
            version.entity
            for entity in ENTITIES
            for version in lake.history(entity).versions
        ]
        with cached(batch_df):
            receipt_log.compact(delivery_id, lambda df: df)
            receipt_log.add(delivery_id, validate_uploads(batch_df, entity_versions))
            table_names = _get_tables_with_data(receipt_log.delivered(delivery_id))
            errors = run_and_collect_errors(
                lake.spark,
                [e for e in ENTITIES if e.name in table_names],
                ingest_entity,
            )
        if errors:
            on_failure({entity.name: error for entity, error in errors.items()})
            raise next(iter(errors.values()))

    return start_foreach_batch(uploads_df, process_batch, work_dir, every)


def ingest_new_files(lake: Lake, run_date: date | None = None) -> None:
    """Incrementally load new raw files into all five processed tables."""
    await_all(
        *parallel_map(
            lake.spark, ENTITIES, lambda entity: start_ingest(lake, entity, run_date)
        )
    )


def refresh_on_arrival(
    lake: Lake, uploads_df: DataFrame, run_date: date | None = None
) -> None:
    """Ingest the uploads that have arrived on the stream since the last call, then return."""
    await_all(start_intake(lake, uploads_df, run_date))
    parallel_map(
        lake.spark, ENTITIES, lambda entity: catch_up(lake, entity, run_date or today())
    )


def refresh_curated_on_arrival(
    lake: Lake, uploads_df: DataFrame, run_date: date | None = None
) -> None:
    """Ingest new uploads and propagate the changes to the curated datasets and reports.

    In every layer, only the keys affected by the uploads are recomputed. A failed table update
    blocks only its downstream datasets, which catch up on the next call.
    """
    errors = {}
    try:
        await_all(start_intake(lake, uploads_df, run_date, on_failure=errors.update))
    except StreamingQueryException:
        if not errors:
            raise
    update_lake(lake, run_date or today(), errors)


def start_refresh_trigger(
    lake: Lake,
    events: DataFrame,
    list_objects: Callable[[], DataFrame],
    run_date: date | None = None,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Rebuild tables and their downstream datasets when the event bus reports a raw file.

    Intended for producers that write directly to the raw layer of a previously refreshed lake.
    Empty files and files outside the tables are ignored, and one refresh covers all uploads in a
    micro-batch. If a refresh fails, restarting the query retries the same uploads.
    """

    def refresh_batch(batch_df: DataFrame, _: str) -> None:
        with gated(batch_df, list_objects()) as decisions_df:
            table_names = {
                row.table_name
                for row in changed_tables(decisions_df, ENTITIES).collect()
            }
        refresh_lake(
            lake, run_date or today(), [e for e in ENTITIES if e.name in table_names]
        )

    return start_foreach_batch(
        extract_storage_events(events),
        refresh_batch,
        lake.work_folder(RAW, "trigger"),
        every,
    )


def summarize_intake(lake: Lake) -> DataFrame:
    """Return each table's ingested file and line counts, with its processed control totals."""
    ingested_df = (
        lake.table(UPLOAD_RECEIPTS)
        .read()
        .filter(col("status").isin(*ACCEPTED_STATUSES))
        .groupBy("table_name")
        .agg(count("*").alias("files_taken"), F.sum("data_lines").alias("rows_added"))
    )
    totals_df = union_all(
        compute_control_totals(
            lake.table(entity.processed).read(), entity.name
        ).withColumn("table_name", lit(entity.name))
        for entity in ENTITIES
    )
    return totals_df.join(ingested_df, "table_name", "left").selectExpr(
        "table_name",
        "coalesce(files_taken, 0) AS files_taken",
        "coalesce(rows_added, 0) AS rows_added",
        "row_count AS processed_rows",
        "amount_total",
    )


def _get_tables_with_data(receipts_df: DataFrame) -> set[str]:
    table_names_df = (
        receipts_df.filter(col("data_lines") > 0).select("table_name").distinct()
    )
    return {row.table_name for row in table_names_df.collect()}
