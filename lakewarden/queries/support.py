"""Shared query inputs: cleaned DataFrames and scratch lakes populated up to a given layer."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakewarden.commerce import ENTITIES
from lakewarden.jobs.curated import BUILD_SPECS, build_dataset
from lakewarden.jobs.processed import write_deduplicated_table
from lakewarden.jobs.refresh import refresh_lake
from lakewarden.lake import Lake
from lakewarden.model import Dataset, Entity
from lakewarden.operators.cleaning import clean, filter_valid_rows
from lakewarden.parallel import parallel_map
from lakewarden.sources.buckets import get_num_buckets
from lakewarden.sources.export import ExportReader
from lakewarden.sources.files import ManagedFolder
from lakewarden.sources.scratch import create_scratch_folder

RUN_DATE = date(2026, 4, 3)

# Incremental update queries treat loads through this date as history and later loads as new.
HISTORY_END_DATE = date(2026, 2, 28)


def read_raw_tables(
    spark: SparkSession, data_dir: str, entities: Iterable[Entity] = ENTITIES
) -> dict[Entity, DataFrame]:
    """Read the exported raw table of each entity."""
    return {entity: ExportReader(spark, data_dir).raw(entity) for entity in entities}


def get_cleaned_tables(
    spark: SparkSession, data_dir: str, *entities: Entity
) -> list[DataFrame]:
    """Return a cleaned DataFrame for each entity, computed on the fly."""
    return [
        clean(ExportReader(spark, data_dir).raw(entity), entity, RUN_DATE)
        for entity in entities
    ]


def scratch_lake(spark: SparkSession, home: ManagedFolder | None = None) -> Lake:
    """Create an empty lake in `home` or a new scratch folder. It lasts until application exit."""
    home = home or create_scratch_folder(spark)
    return Lake.at(spark, home.path, name=f"lake_{uuid.uuid4().hex[:12]}")


def build_raw_lake(
    spark: SparkSession,
    data_dir: str,
    *entities: Entity,
    home: ManagedFolder | None = None,
) -> Lake:
    """Build a scratch lake with the entities' loads as CSV files in its raw layer."""
    lake = scratch_lake(spark, home)
    reader = ExportReader(spark, data_dir)
    parallel_map(
        spark,
        entities,
        lambda entity: lake.loads(entity).append(reader.raw(entity), gather=False),
    )
    return lake


def build_refreshed_lake(
    spark: SparkSession, data_dir: str, home: ManagedFolder | None = None
) -> Lake:
    """Build a scratch lake with all CSV loads and the eleven datasets derived from them."""
    lake = build_raw_lake(spark, data_dir, *ENTITIES, home=home)
    refresh_lake(lake, RUN_DATE)
    return lake


def build_processed_lake(spark: SparkSession, data_dir: str, *entities: Entity) -> Lake:
    """Build a scratch lake with the entities' tables in its processed layer."""
    lake = scratch_lake(spark)
    reader = ExportReader(spark, data_dir)
    num_buckets = get_num_buckets(
        spark, sum(parallel_map(spark, entities, reader.raw_size))
    )

    def write_processed_table(entity: Entity) -> None:
        valid_df = filter_valid_rows(reader.raw(entity), entity)
        write_deduplicated_table(
            lake.table(entity.processed), entity, valid_df, RUN_DATE, num_buckets
        )

    parallel_map(spark, entities, write_processed_table)
    return lake


def build_curated_lake(spark: SparkSession, data_dir: str, *datasets: Dataset) -> Lake:
    """Build a scratch lake with the given curated datasets, derived from its processed layer."""
    input_entities = {
        entity for dataset in datasets for entity in BUILD_SPECS[dataset].inputs
    }
    lake = build_processed_lake(spark, data_dir, *input_entities)
    parallel_map(
        spark,
        datasets,
        lambda dataset: build_dataset(spark, dataset, lake.processed, lake.curated),
    )
    return lake
