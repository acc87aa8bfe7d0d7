"""Keep processed tables equivalent to a full rebuild by recomputing only the affected keys.

Stored rows keep their load date, so new rows are deduplicated directly against them. Only the
affected buckets are read, not earlier loads. Only masked tables also need a log of unmasked rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakewarden.jobs.incremental import LOGGED, ProcessedTableJob
from lakewarden.jobs.processed import (
    rebuild_table,
    filter_ingestible_rows,
    write_deduplicated_table,
)
from lakewarden.lake import Lake
from lakewarden.model import LOAD_DATE, Entity
from lakewarden.operators.cleaning import (
    from_stored,
    deduplicate_by_key,
    to_stored,
    filter_valid_rows,
)
from lakewarden.operators.joins import union_all
from lakewarden.operators.keysets import key_set
from lakewarden.sources.history import REPAIRS, WITHDRAWN
from lakewarden.sources.scratch import cached
from lakewarden.sources.uploads import read_conforming


def ingest_uploads(
    lake: Lake,
    entity: Entity,
    uploads_df: DataFrame,
    staging_folder: str,
    run_date: date,
) -> None:
    """Land an entity's files of any declared schema version, then upsert its processed table.

    Idempotent per `staging_folder`, including when retrying an interrupted run.
    """
    history = lake.history(entity)
    dfs_by_version = {
        loads: filter_ingestible_rows(
            lake, entity, read_conforming(uploads_df, loads.entity)
        ).drop("object_key")
        for loads in history.versions
    }
    with lake.runs.run(entity.job_name):
        for loads, df in dfs_by_version.items():
            loads.deliver(df, staging_folder)
        lake.follow(history.first.raw)
        if lake.table(entity.processed).is_blank():
            catch_up(lake, entity, run_date)
        else:
            batch_id = "-".join(staging_folder.split("/")[-2:])
            upsert_raw_rows(
                lake,
                entity,
                union_all(dfs_by_version.values(), fill_missing=True),
                batch_id,
                run_date,
            )


def upsert_raw_rows(
    lake: Lake, entity: Entity, raw_df: DataFrame, batch_id: str, run_date: date
) -> None:
    """Upsert newly landed raw rows into their processed table.

    Batches may arrive out of order or be replayed. An empty table is initialized with these rows.
    """
    history = lake.history(entity)
    table = lake.table(entity.processed)
    entity = history.entity
    is_initial_load = table.is_blank()
    if not is_initial_load:
        catch_up(lake, entity, run_date)
    valid_df = filter_valid_rows(
        history.in_force(raw_df) if is_initial_load else history.admitted(raw_df),
        entity,
    )
    if entity.masks or (not is_initial_load and LOGGED in table.current().notes):
        ProcessedTableJob(lake, entity, run_date).update(
            batch_id, {entity: valid_df}, landed=True
        )
    else:
        upsert_valid_rows(lake, entity, valid_df, run_date)


def upsert_valid_rows(
    lake: Lake, entity: Entity, valid_df: DataFrame, run_date: date | None = None
) -> None:
    """Upsert typed, valid rows of an unmasked entity, deduplicating by key against stored rows."""
    table = lake.table(entity.processed)
    if table.is_blank():
        write_deduplicated_table(table, entity, valid_df, run_date, lake.bucket_count())
        return
    with cached(valid_df.select(*entity.typed_columns)) as new_df, key_set(
        new_df, entity.key
    ) as affected_keys:
        stored_df = from_stored(table.read_keys(affected_keys, internal=True), entity)
        deduped_df = deduplicate_by_key(stored_df.unionByName(new_df), entity)
        table.replace_keys(
            affected_keys, to_stored(deduped_df, entity, run_date), run_date
        )


def catch_up(lake: Lake, entity: Entity, run_date: date) -> None:
    """Apply pending withdrawals and repairs to a processed table and update its run date.

    Only the affected IDs are recomputed. A table that is missing or was restored to an earlier
    version is fully rebuilt. A table that has outgrown its bucket count is rebucketed.
    """
    history = lake.history(entity)
    table = lake.table(entity.processed)
    if table.is_blank() or table.was_restored():
        rebuild_table(lake.spark, history.first, lake.raw, lake.processed, run_date)
        return
    entity = history.entity
    version = table.current()
    corrections = history.decisions()
    if (buckets := lake.bucket_count()) > version.buckets:
        table.overwrite(table.read(internal=True), buckets, version.notes)

    affected_dfs = []
    if withdrawn_dates := set(corrections[WITHDRAWN]) - set(
        version.notes.get(WITHDRAWN, ())
    ):
        is_withdrawn = col(LOAD_DATE).isin(
            list(map(date.fromisoformat, withdrawn_dates))
        )
        affected_dfs.append(history.read().filter(is_withdrawn))
    if corrections[REPAIRS] != version.notes.get(REPAIRS, ""):
        affected_dfs.append(history.with_repairs(history.repairs.no_rows()))
    if not affected_dfs:
        table.annotate(run_date)
        return
    with key_set(union_all(affected_dfs), entity.key[:1]) as affected_keys:
        deduped_df = deduplicate_by_key(
            filter_valid_rows(affected_keys.within(history.in_force()), entity), entity
        )
        table.replace_keys(
            affected_keys,
            to_stored(deduped_df, entity, run_date),
            run_date,
            corrections,
        )
