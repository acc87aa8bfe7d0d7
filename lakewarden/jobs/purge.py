"""Expire raw loads at the end of their retention period, while derived layers keep their history.

The highest-ranked row per key is archived in masked form, so refreshes, corrections and erasures
still work without the loads. No job or view reads an expired load, and its rows cannot be ingested
again. Copies in logs, repairs and the quarantine are masked or dropped. Deleting the files is left
to the storage owner: `expire_loads` returns the folders to delete.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql.functions import col

from lakewarden.commerce import ENTITIES
from lakewarden.jobs.audits import QUARANTINE
from lakewarden.jobs.updates import catch_up
from lakewarden.lake import Lake
from lakewarden.model import LOAD_DATE, RAW, Entity
from lakewarden.parallel import parallel_map
from lakewarden.plans.retention import build_archive_rows
from lakewarden.sources import files
from lakewarden.sources.logs import RowVersionLog
from lakewarden.sources.merge import STAGING_DIR
from lakewarden.sources.tables import Table


def expire_loads(lake: Lake, retention_days: int, run_date: date) -> list[str]:
    """Expire loads that are at least `retention_days` old and return the folders to delete.

    The folders hold the loads and any copies left by interrupted jobs. Once they are deleted, the
    lake holds no unmasked city or full zip code from an expired row. No other job may write
    concurrently. The operation is idempotent, and rerunning it completes an interrupted run.
    """
    if retention_days < 1:
        raise ValueError("loads must be kept for a day at least")
    spark = lake.spark
    cutoff_date = run_date - timedelta(retention_days)
    success_marker = f"{lake.work_folder(RAW, 'expiry')}/{cutoff_date}"
    if not files.exists(spark, success_marker):
        with lake.runs.run("expiry"):
            parallel_map(
                spark,
                ENTITIES,
                lambda entity: _expire_entity(lake, entity, cutoff_date, run_date),
            )
            _drop_expired(lake.table(QUARANTINE), cutoff_date)
        files.write_text(spark, success_marker)
    return [
        folder
        for entity in ENTITIES
        for folder in _list_folders_to_delete(lake, entity, cutoff_date)
    ]


def _expire_entity(
    lake: Lake, entity: Entity, cutoff_date: date, run_date: date
) -> None:
    history = lake.history(entity)
    if (history.expired_through or date.min) < cutoff_date:
        # Finish any interrupted withdrawal first, since it still needs to read its load.
        catch_up(lake, entity, run_date)
        corrected_df = history.without_withdrawn(history.with_repairs(history.read()))
        expiring_df = corrected_df.filter(col(LOAD_DATE) <= cutoff_date)
        history.expire(cutoff_date, build_archive_rows(expiring_df, history.entity))
    lake.follow(entity.raw)
    _drop_expired(history.repairs, cutoff_date)
    for log in _get_unmasked_logs(lake, entity):
        log.expire(cutoff_date)


def _get_unmasked_logs(lake: Lake, entity: Entity) -> list[RowVersionLog]:
    """Return the logs that store the entity's masked columns as plaintext, one per schema version."""
    entity_versions = [
        loads.entity for loads in lake.history(entity).versions if entity.masks
    ]
    return [
        RowVersionLog.open(lake.spark, lake.work_folder(RAW, e.raw.name), e)
        for e in entity_versions
    ]


def _drop_expired(table: Table, cutoff_date: date) -> None:
    table.finish_rewrite()
    is_expired = col(LOAD_DATE) <= cutoff_date
    if not table.was_never_filled() and not table.read().filter(is_expired).isEmpty():
        table.rewrite(lambda df: df.filter(~is_expired))


def _list_folders_to_delete(lake: Lake, entity: Entity, cutoff_date: date) -> list[str]:
    root = lake.location(RAW)
    table_names = ",".join(
        loads.entity.raw.name for loads in lake.history(entity).versions
    )
    load_folders = [
        f"{root}/{folder}"
        for prefix in ("", "_work/*/*/")
        for folder in files.glob_paths(
            lake.spark, root, f"{prefix}{{{table_names}}}/{LOAD_DATE}=????-??-??"
        )
        if folder.rpartition("=")[2] <= str(cutoff_date)
    ]
    staging_folders = (
        f"{log.table.path}/{STAGING_DIR}" for log in _get_unmasked_logs(lake, entity)
    )
    return load_folders + [
        folder
        for folder in staging_folders
        if files.has_visible_entries(lake.spark, folder)
    ]
