"""Retention limits and storage usage. These functions report and filter; they delete nothing."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    regexp_extract,
    struct,
    substring_index,
    when,
)

from lakewarden.functions.times import utc_date
from lakewarden.model import LOAD_DATE, Entity
from lakewarden.operators.cleaning import (
    apply_masks,
    deduplicate_by_key,
    filter_valid_rows,
)
from lakewarden.plans.raw_quality import latest_load_per_key


def is_retained(retention_days: int, run_date: date, column: str = LOAD_DATE) -> Column:
    """Return a predicate for unexpired rows. On a partition column it enables partition pruning."""
    return col(column) > run_date - timedelta(retention_days)


def apply_retention(
    df: DataFrame, retention_days: int, run_date: date, column: str = LOAD_DATE
) -> DataFrame:
    """Keep the rows that are less than `retention_days` days old on the run date."""
    return df.filter(is_retained(retention_days, run_date, column))


def build_archive_rows(raw: DataFrame, entity: Entity) -> DataFrame:
    """Reduce expiring loads to what later rebuilds need: valid, deduplicated rows as masked text.

    A key that has referenced several parents keeps one row per parent, because erasure cascades
    through those foreign keys.
    """
    valid = filter_valid_rows(
        raw.withColumn("_text", struct(*entity.columns)), entity, keep=["_text"]
    )
    dedup_key = tuple(dict.fromkeys((*entity.key, *entity.required)))
    archive_entity = replace(
        entity, key=dedup_key, columns={**entity.columns, "_text": "struct"}
    )
    return apply_masks(
        deduplicate_by_key(valid, archive_entity).select("_text.*", LOAD_DATE),
        entity.masks,
    )


def expiry_impact(
    raw: DataFrame, entity: Entity, retention_days: int, run_date: date
) -> DataFrame:
    """Return one row counting the raw rows that expire and the keys a rebuild would then lose.

    A key is retained if and only if its latest valid row is retained.
    """
    retained = is_retained(retention_days, run_date)
    expired_count = raw.filter(~retained).agg(count("*")).scalar()
    key_counts = latest_load_per_key(raw, entity).agg(
        count("*").alias("processed_rows_now"),
        count_if(retained).alias("processed_rows_after"),
        count_if(~retained).alias("processed_rows_lost"),
    )
    return key_counts.select(expired_count.alias("raw_rows_expired"), "*")


def current_versions(objects: DataFrame) -> DataFrame:
    """Return each object's current version, with the count and total size of all its versions."""
    return (
        objects.groupBy("bucket", "object_key")
        .agg(
            F.max(struct("last_modified", "version_id", "size_bytes")).alias("current"),
            count("*").alias("versions"),
            F.sum("size_bytes").alias("all_bytes"),
        )
        .select("bucket", "object_key", "current.*", "versions", "all_bytes")
    )


def object_expiry(
    objects: DataFrame, retention_by_bucket: Mapping[str, int], run_date: date
) -> DataFrame:
    """Return each object's age in days and whether it has reached its bucket's retention limit.

    Re-uploading a key resets its age. Objects in a bucket without a limit never expire.
    """
    retention_days = lit(None).cast("int")
    for bucket, days in retention_by_bucket.items():
        retention_days = when(col("bucket") == bucket, days).otherwise(retention_days)
    age_days = datediff(lit(run_date), utc_date("last_modified"))
    return current_versions(objects).select(
        "bucket",
        "object_key",
        "version_id",
        "size_bytes",
        age_days.alias("age_days"),
        retention_days.alias("retention_days"),
        coalesce(age_days >= retention_days, lit(False)).alias("expired"),
    )


def storage_by_dataset(objects: DataFrame) -> DataFrame:
    """Count objects, bytes, empty files and noncurrent versions per bucket and top-level prefix."""
    dataset = when(
        col("object_key").contains("/"), substring_index("object_key", "/", 1)
    )
    return (
        current_versions(objects)
        .groupBy("bucket", dataset.alias("dataset"))
        .agg(
            count("*").alias("objects"),
            F.sum("size_bytes").alias("current_bytes"),
            count_if(col("size_bytes") == 0).alias("empty_objects"),
            F.sum(col("versions") - 1).alias("old_versions"),
            F.sum(col("all_bytes") - col("size_bytes")).alias("old_bytes"),
            F.max("last_modified").alias("last_write"),
        )
    )


def small_file_folders(
    objects: DataFrame, target_bytes: int = 128 * 2**20
) -> DataFrame:
    """Find folders where compacting to the target size would at least halve the current file count.

    Listing and opening each file adds read overhead, so these folders are worth compacting.
    """
    folder = regexp_extract("object_key", "(?s)^(.*)/", 1)
    folder_stats = (
        current_versions(objects)
        .groupBy("bucket", folder.alias("folder"))
        .agg(count("*").alias("files"), F.sum("size_bytes").alias("total_bytes"))
    )
    files_needed = greatest(ceil(col("total_bytes") / target_bytes), lit(1))
    return folder_stats.withColumn("files_needed", files_needed).filter(
        "files >= 2 * files_needed"
    )
