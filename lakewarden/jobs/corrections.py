"""Source data corrections: withdraw loads, repair rows and add columns.

Each job records its correction in the raw layer, where later refreshes pick it up, without
modifying the raw files. It then updates the affected keys. All jobs are safe to rerun after an
interruption.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lakewarden.commerce import ENTITIES
from lakewarden.jobs.audits import QUARANTINE
from lakewarden.jobs.processed import get_staging_folder
from lakewarden.jobs.refresh import update_lake
from lakewarden.jobs.updates import ingest_uploads
from lakewarden.lake import Lake
from lakewarden.model import LOAD_DATE, Entity
from lakewarden.operators.cleaning import filter_valid_rows
from lakewarden.operators.joins import union_all
from lakewarden.operators.keysets import key_set
from lakewarden.parallel import parallel_map
from lakewarden.plans import corrections
from lakewarden.sources.scratch import materialize

ENTITIES_WITH_AMOUNTS = tuple(entity for entity in ENTITIES if entity.amounts)


def withdraw(lake: Lake, entities: Sequence[Entity], day: date, run_date: date) -> None:
    """Roll back a day's load in all derived layers, restoring the rows it overwrote."""
    for entity in entities:
        lake.history(entity).withdraw(day)
    update_lake(lake, run_date)


def withdraw_load(
    lake: Lake, entities: Sequence[Entity], day: date, run_date: date
) -> DataFrame:
    """Withdraw a day's load and return the effect on each key it had written."""

    def compute_effects(base_entity: Entity) -> DataFrame:
        history = lake.history(base_entity)
        entity = history.entity
        raw_df = history.with_repairs(history.read())
        with key_set(
            filter_valid_rows(raw_df.filter(col(LOAD_DATE) == day), entity), entity.key
        ) as loaded_keys:
            raw_df = history.without_withdrawn(raw_df, but=day)
            return _with_table_name(
                corrections.withdrawal_effects(raw_df, entity, day, loaded_keys), entity
            )

    withdraw(lake, entities, day, run_date)
    return union_all(parallel_map(lake.spark, entities, compute_effects))


def replay_quarantine(lake: Lake, run_date: date) -> DataFrame:
    """Reprocess quarantined rows whose only error is a decimal comma and return their effects.

    A repaired row keeps its load date, so it never overwrites a newer load. It is removed from
    quarantine only after the lake is updated. The result also includes repairs from earlier replays.
    """
    quarantine = lake.table(QUARANTINE)
    quarantine.finish_rewrite()

    def repair_entity(base_entity: Entity) -> DataFrame:
        history = lake.history(base_entity)
        entity = history.entity
        repairs_table = history.repairs
        valid_df = corrections.with_repaired_amounts(quarantine.read(), entity).filter(
            "valid"
        )
        new_repairs_df = valid_df.select(*entity.raw.columns)
        if repairs_table.was_never_filled():
            repairs_table.overwrite(new_repairs_df.distinct())
        else:
            repairs_table.rewrite(
                lambda existing_df: existing_df.unionByName(new_repairs_df).distinct()
            )
        raw_df = history.without_withdrawn(history.with_archive(history.read()))
        active_repairs_df = history.admitted(repairs_table.read())
        with key_set(
            filter_valid_rows(active_repairs_df, entity), entity.key
        ) as repaired_keys:
            return _with_table_name(
                corrections.repair_effects(
                    raw_df, active_repairs_df, entity, repaired_keys
                ),
                entity,
            )

    def filter_unrepaired_rows(quarantine_df: DataFrame) -> DataFrame:
        validated_dfs = (
            corrections.with_repaired_amounts(quarantine_df, entity)
            for entity in ENTITIES_WITH_AMOUNTS
        )
        other_tables_df = quarantine_df.filter(
            ~col("table_name").isin([entity.name for entity in ENTITIES_WITH_AMOUNTS])
        )
        return union_all(
            [
                other_tables_df,
                *(df.filter("NOT valid").select("entry.*") for df in validated_dfs),
            ]
        )

    effect_dfs = parallel_map(lake.spark, ENTITIES_WITH_AMOUNTS, repair_entity)
    update_lake(lake, run_date)
    quarantine.rewrite(filter_unrepaired_rows)
    return union_all(effect_dfs)


def declare_column(lake: Lake, entity: Entity, name: str) -> None:
    """Add a string column to an entity's schema, for its SQL tables and all later jobs.

    No files are rewritten: existing rows read as null in the new column.
    """
    base_entity = lake.history(entity).declare_column(name).first
    lake.follow(base_entity.raw)
    lake.follow(base_entity.processed)


def add_column(
    lake: Lake,
    entity: Entity,
    name: str,
    uploads_df: DataFrame,
    delivery: str,
    run_date: date,
) -> str:
    """Add a string column, ingest uploads of any declared schema version and update the table.

    Rows from earlier schema versions are null in the new column. Returns the table's SQL name.
    """
    declare_column(lake, entity, name)
    ingest_uploads(
        lake, entity, uploads_df, get_staging_folder(lake, delivery), run_date
    )
    return lake.register(entity.processed)


def _with_table_name(effects_df: DataFrame, entity: Entity) -> DataFrame:
    return materialize(effects_df.select(lit(entity.name).alias("table_name"), "*"))
