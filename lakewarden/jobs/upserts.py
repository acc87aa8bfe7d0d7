"""Upsert into stored processed tables when a full rebuild would be wasteful.

Each batch is first persisted as a change set that records the action for each key. Replaying a
batch, even after an interruption, reuses that change set, so the table and audit trail do not change.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from lakewarden.commerce import ORDERS
from lakewarden.jobs.processed import filter_ingestible_rows
from lakewarden.jobs.updates import upsert_valid_rows
from lakewarden.lake import Lake
from lakewarden.model import PROCESSED, Dataset, Entity
from lakewarden.operators.cleaning import (
    deduplicate_by_key,
    to_stored,
    filter_valid_rows,
)
from lakewarden.operators.joins import lookup_join, union_all
from lakewarden.operators.keysets import key_set
from lakewarden.sources.scratch import cached
from lakewarden.sources.tables import Table
from lakewarden.sources.uploads import read_conforming


def merge_orders(lake: Lake, raw_df: DataFrame, batch_id: str) -> DataFrame:
    """Upsert new raw order rows and return the change set, with an `action` per order.

    The resulting table matches a full rebuild, regardless of the order in which batches arrive.
    """
    history = lake.history(ORDERS)
    changes_df = _merge_and_get_changes(
        lake, history.entity, raw_df, batch_id, None, compared=()
    )
    upsert_valid_rows(lake, history.entity, history.admitted(changes_df))
    return changes_df


def merge_uploads(
    lake: Lake, entity: Entity, uploads_df: DataFrame, batch_id: str, run_date: date
) -> DataFrame:
    """Upsert the valid rows of an entity's schema-conforming files and return the change set.

    An upload is a deliberate correction, so it overwrites the stored row regardless of load date.
    """
    history = lake.history(entity)
    entity, table = history.entity, lake.table(entity.processed)
    version_dfs = (
        read_conforming(uploads_df, loads.entity) for loads in history.versions
    )
    raw_df = union_all(version_dfs, fill_missing=True)
    changes_df = _merge_and_get_changes(
        lake, entity, raw_df, batch_id, run_date, compared=entity.attributes
    )
    if table.is_blank():
        table.overwrite(changes_df, lake.bucket_count())
    else:
        with key_set(changes_df, entity.key) as affected_keys:
            table.replace_keys(affected_keys, changes_df, run_date)
    return changes_df


def with_merge_actions(lake: Lake, entity: Entity, changes_df: DataFrame) -> DataFrame:
    """Return the stored table with each row's `action` from a change set, defaulting to `kept`."""
    actions_df = changes_df.select(*entity.key, "action")
    stored_df = lake.table(entity.processed).read()
    return lookup_join(stored_df, actions_df, entity.key, "left").fillna(
        "kept", ["action"]
    )


def _merge_and_get_changes(
    lake: Lake,
    entity: Entity,
    raw_df: DataFrame,
    batch_id: str,
    run_date: date | None,
    compared: Sequence[str],
) -> DataFrame:
    """Persist and return a batch's change set, with an `action` per key.

    An existing key is `resent` if `compared` is non-empty and those columns match, else `updated`.
    """
    table = lake.table(entity.processed)
    accepted_df = lake.history(entity).admitted(
        filter_ingestible_rows(lake, entity, raw_df)
    )
    cleaned_df = to_stored(
        deduplicate_by_key(filter_valid_rows(accepted_df, entity), entity),
        entity,
        run_date,
    )
    comparison_struct = struct(*(compared or entity.key))
    action = (
        when(col("_stored").isNull(), "inserted")
        .when(lit(bool(compared)) & (col("_stored") == comparison_struct), "resent")
        .otherwise("updated")
    )
    dataset = Dataset(
        batch_id, PROCESSED, {**entity.processed.stored_columns, "action": "string"}
    )
    changes_table = Table.under(
        lake.spark, lake.work_folder(PROCESSED, f"{entity.name}_changes"), dataset
    )
    with cached(cleaned_df) as new_df, key_set(new_df, entity.key) as affected_keys:
        existing_df = (
            table.no_rows() if table.is_blank() else table.read_keys(affected_keys)
        )
        stored_df = existing_df.select(*entity.key, comparison_struct.alias("_stored"))
        changes_table.write_once(
            lookup_join(new_df, stored_df, entity.key, "left").withColumn(
                "action", action
            )
        )
    return changes_table.read()
