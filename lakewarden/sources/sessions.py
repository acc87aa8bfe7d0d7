"""Isolated Spark sessions for work that must not affect the caller's session."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

# A task keeps writers open for up to this many partitions, and only sorts its rows beyond that.
CONCURRENT_WRITERS_CONFIG = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same catalog and SQL config, but no temporary views."""
    cloned_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - cloned_session.conf.getAll.items():
        if cloned_session.conf.isModifiable(key):
            cloned_session.conf.set(key, value)
    return cloned_session


def with_cloned_session(
    df: DataFrame, config_overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the DataFrame bound to a cloned session with `config_overrides` applied."""
    cloned_session = clone_session(df.sparkSession)
    view_name = f"v{uuid.uuid4().hex}"
    for key, value in (config_overrides or {}).items():
        cloned_session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return cloned_session.table(
            f"{cloned_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        cloned_session.catalog.dropGlobalTempView(view_name)


def observe_metrics(
    df: DataFrame, metrics: Mapping[str, str]
) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an observation of SQL aggregates computed by its first action.

    The DataFrame is bound to a cloned session. In Spark 4.1 a session that has used `observe` can
    no longer be serialised, which would break MLlib models fitted in the caller's session.
    """
    isolated_df = with_cloned_session(df)
    observation = Observation()
    aggregates = (expr(metric).alias(alias) for alias, metric in metrics.items())
    return isolated_df.observe(observation, *aggregates), observation
