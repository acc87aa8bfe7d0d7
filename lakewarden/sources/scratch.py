"""Storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lakewarden.sources.files import ManagedFolder

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, which every executor can access.

    It may only be unset in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakewarden-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create a folder under the checkpoint directory that is removed when the application exits."""
    folder = ManagedFolder(spark, shared_folder(spark))
    folder.remove_on_exit()
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table and read it back.

    This truncates the lineage, avoids recomputation when the result is reused, and gives the
    optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark).path}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame within a `with` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
