"""Ingest data into the raw layer and build the processed layer from it."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lakewarden.lake import Lake
from lakewarden.model import RAW, Dataset, Entity
from lakewarden.operators.cleaning import (
    deduplicate_by_key,
    to_stored,
    filter_valid_rows,
)
from lakewarden.operators.keysets import KeySet, bucket_id
from lakewarden.parallel import parallel_map
from lakewarden.plans.erasure import DIGEST_COLUMN, exclude_erased_rows
from lakewarden.plans.reports import WRITE_METRICS
from lakewarden.sources.buckets import bucket_count
from lakewarden.sources.files import validate_folder_name
from lakewarden.sources.history import RawHistory
from lakewarden.sources.tables import Table
from lakewarden.sources.versioned import VersionedTable, are_buckets_balanced


def get_erased_ids_table(lake: Lake) -> Table:
    """Return the table that holds the digests of all IDs erased from the lake."""
    dataset = Dataset("erased_ids", RAW, {DIGEST_COLUMN: "string"})
    return Table.under(lake.spark, lake.work_folder(RAW, "erasure"), dataset)


def filter_ingestible_rows(lake: Lake, entity: Entity, raw_df: DataFrame) -> DataFrame:
    """Drop rows that must not enter the raw layer: those from expired loads or with erased IDs."""
    df = lake.history(entity).unexpired(raw_df)
    erased_ids = get_erased_ids_table(lake)
    return (
        df
        if erased_ids.was_never_filled()
        else exclude_erased_rows(df, KeySet(erased_ids.read()))
    )


def get_staging_folder(lake: Lake, batch_id: str) -> str:
    """Return the folder where a batch's files are staged until all of them are written."""
    return f"{lake.work_folder(RAW, 'deliveries')}/{validate_folder_name(batch_id)}"


def land(
    lake: Lake,
    raw_dfs: Mapping[Entity, DataFrame],
    batch_id: str,
    *,
    gather: bool = True,
) -> None:
    """Append a batch of rows with load dates to the raw layer. Idempotent per `batch_id`.

    Pass `gather=False` to skip the shuffle for bulk imports, as in `RawLoads.append`.
    """
    folder = get_staging_folder(lake, batch_id)

    def land_entity(entity: Entity) -> None:
        lake.loads(entity).deliver(
            filter_ingestible_rows(lake, entity, raw_dfs[entity]), folder, gather=gather
        )
        lake.follow(lake.history(entity).first.raw)

    parallel_map(lake.spark, raw_dfs, land_entity)


def write_deduplicated_table(
    table: VersionedTable,
    entity: Entity,
    valid_df: DataFrame,
    run_date: date | None,
    buckets: int,
    metadata: Mapping[str, Any] | None = None,
) -> None:
    """Deduplicate valid rows, overwrite the table, and collect write metrics for reports.

    Deduplication and the write share one shuffle by bucket. If a hot key would skew its bucket,
    duplicates are first removed in a separate shuffle. The two steps also share one sort, unless
    the table is partitioned by month.
    """
    bucket_key = entity.key[0]
    share_shuffle = buckets > 1 and are_buckets_balanced(
        valid_df, bucket_id(bucket_key, buckets), buckets
    )
    deduped_df = deduplicate_by_key(
        valid_df.repartition(buckets, bucket_key) if share_shuffle else valid_df, entity
    )
    output_df = to_stored(deduped_df, entity, run_date)
    metrics = WRITE_METRICS.get(entity.name)
    is_sorted = share_shuffle and not entity.month_of
    table.overwrite(
        output_df,
        buckets,
        metadata,
        metrics,
        gather=not share_shuffle,
        in_order=is_sorted,
    )


def rebuild_table(
    spark: SparkSession,
    entity: Entity,
    raw_location: str,
    processed_location: str,
    run_date: date | None = None,
) -> VersionedTable:
    """Clean an entity's effective raw rows and overwrite its processed table with the result."""
    history = RawHistory(spark, entity, raw_location)
    buckets = bucket_count(spark, raw_location)
    table = VersionedTable.under(spark, processed_location, history.entity.processed)
    corrections = history.decisions()
    valid_df = filter_valid_rows(history.in_force(), history.entity)
    write_deduplicated_table(
        table, history.entity, valid_df, run_date, buckets, corrections
    )
    return table
