"""Streaming jobs for the raw layer. Each processes every file once, in any arrival order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from lakewarden.functions.times import today
from lakewarden.jobs.incremental import IncrementalJob
from lakewarden.jobs.updates import upsert_raw_rows
from lakewarden.lake import Lake
from lakewarden.model import LOAD_DATE, RAW, REPORTING, Dataset, Entity
from lakewarden.operators.cleaning import filter_valid_rows
from lakewarden.operators.joins import union_all
from lakewarden.plans.raw_quality import compute_load_quality
from lakewarden.sources.scratch import cached
from lakewarden.streaming.runner import start_foreach_batch


def start_ingest(
    lake: Lake,
    entity: Entity,
    run_date: date | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert raw files into an entity's processed table, with the same result as a full rebuild.

    The latest load takes precedence, regardless of arrival order. Each micro-batch reads and
    rewrites only the buckets containing its keys, then commits a complete version that is
    immediately visible through the table's SQL names.
    """
    history = lake.history(entity)
    lake.table(entity.processed).create()

    def upsert_batch(batch_df: DataFrame, delivery_id: str) -> None:
        upsert_raw_rows(lake, entity, batch_df, delivery_id, run_date or today())

    work_dir = lake.work_folder(RAW, history.entity.raw.name)
    return start_foreach_batch(
        history.stream(files_per_batch), upsert_batch, work_dir, every
    )


def start_incremental(
    job: IncrementalJob, *, files_per_batch: int | None = None, every: str | None = None
) -> StreamingQuery:
    """Stream the raw files of all input entities into an incremental job.

    The inputs are unioned into one stream, with a struct column per entity, so that they share
    a checkpoint and the curated table has a single writer.
    """

    def read_as_struct(entity: Entity) -> DataFrame:
        valid_df = filter_valid_rows(
            job.histories[entity].stream(files_per_batch), entity
        )
        return valid_df.select(struct("*").alias(entity.name))

    def process_batch(batch_df: DataFrame, delivery_id: str) -> None:
        with cached(batch_df):
            # Materialize the cache now, or each input's write would scan all the files.
            batch_df.count()
            input_dfs = {
                entity: batch_df.filter(col(entity.name).isNotNull()).select(
                    f"{entity.name}.*"
                )
                for entity in job.inputs
            }
            job.update(delivery_id, input_dfs, landed=True)

    stream_df = union_all(map(read_as_struct, job.inputs), fill_missing=True)
    # A checkpoint is tied to a fixed set of sources, and each newly declared column adds a source.
    num_added = sum(history.entity.version - 1 for history in job.histories.values())
    return start_foreach_batch(
        stream_df,
        process_batch,
        f"{job.folder}/{num_added}" if num_added else job.folder,
        every,
    )


def define_quality_dataset(entity: Entity) -> Dataset:
    """Define the output dataset of `start_load_quality` for an entity."""
    columns = {
        LOAD_DATE: "date",
        "raw_rows": "bigint",
        "missing_id_rows": "bigint",
        "bad_amount_rows": "bigint",
        "rejected_share": "double",
        "alert": "boolean",
    }
    return Dataset(f"{entity.name}_load_quality", REPORTING, columns)


def start_load_quality(
    lake: Lake,
    entity: Entity,
    max_rejected_share: float = 1 / 20,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Track the share of invalid rows per load and flag loads that exceed the threshold.

    The state has only one row per load, so each batch writes it in full and no watermark is needed.
    """
    table = lake.table(define_quality_dataset(entity)).create()
    history = lake.history(entity)
    metrics_df = compute_load_quality(
        history.stream(files_per_batch), entity, max_rejected_share
    )
    work_dir = lake.work_folder(REPORTING, f"{history.entity.raw.name}_load_quality")
    return start_foreach_batch(
        metrics_df, lambda df, _: table.overwrite(df), work_dir, every, "complete"
    )
