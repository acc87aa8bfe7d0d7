"""Choose the number of hash buckets for a lake's tables.

All tables share one bucket count, so orders, items and payments can use bucketed joins. The count
doubles as the lake doubles in size, which keeps the I/O of a single-row update roughly constant.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from lakewarden.commerce import ENTITIES
from lakewarden.operators.keysets import MAX_BUCKETS
from lakewarden.sources import files
from lakewarden.sources.history import ARCHIVE_GLOB
from lakewarden.sources.raw import LOAD_FILES_GLOB

BUCKETS_CONFIG_KEY = "spark.lakewarden.buckets"

# Target uncompressed raw bytes per bucket, summed across all tables.
BYTES_PER_BUCKET = 256 * 2**20


def get_num_buckets(spark: SparkSession, size: int) -> int:
    """Return the configured bucket count or, if unset, a power of two sized for `size` bytes."""
    valid_counts = [2**exponent for exponent in range(MAX_BUCKETS.bit_length())]
    if not (configured_count := spark.conf.get(BUCKETS_CONFIG_KEY, None)):
        return next(
            (count for count in valid_counts if count * BYTES_PER_BUCKET >= size),
            MAX_BUCKETS,
        )
    if configured_count not in map(str, valid_counts):
        raise ValueError(
            f"{BUCKETS_CONFIG_KEY} must be a power of two, {MAX_BUCKETS} at most"
        )
    return int(configured_count)


def bucket_count(spark: SparkSession, raw_location: str) -> int:
    """Return a lake's bucket count given its raw layer. It does not decrease when loads expire."""
    if spark.conf.get(BUCKETS_CONFIG_KEY, None):
        return get_num_buckets(spark, 0)
    root = raw_location.rstrip("/")
    entity_names = ",".join(entity.name for entity in ENTITIES)
    tables = files.glob_paths(spark, root, f"{{{entity_names}}}*")
    archives = files.glob_paths(spark, root, ARCHIVE_GLOB)
    stored_bytes = sum(
        files.size(spark, f"{root}/{folder}") for folder in tables + archives
    )
    gzip_savings = sum(
        files.estimate_gzip_savings(spark, f"{root}/{table}", LOAD_FILES_GLOB)
        for table in tables
    )
    num_buckets = get_num_buckets(spark, stored_bytes + gzip_savings)
    if num_buckets > 1:
        files.make_folder(spark, f"{root}/_work/buckets/{num_buckets}")
    return max(
        [
            num_buckets,
            *map(int, files.glob_paths(spark, f"{root}/_work/buckets", "[0-9]*")),
        ]
    )
