"""Writes pages as sharded WARC archives that are byte-identical across runs.

Records are range-partitioned and sorted by page id. One task writes each range, rolling over to a
new file at the compressed size limit. A file is moved to its final name only when complete, and
that name includes its digest, so retried and speculative tasks are idempotent. Writing the manifest
commits the archive; files that the manifest does not list are never read.

Executors access the folder through PyArrow, which supports shared mounts, HDFS, S3 and GCS.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import math
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc_nulls_last
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakewarden.llm.corpus import publish_table
from lakewarden.llm.expressions import hash_to_unit_interval, text_or_empty
from lakewarden.llm.warc_records import (
    build_warcinfo_record,
    build_page_record,
    parse_pages,
    sha256,
)
from lakewarden.operators.joins import lookup_join
from lakewarden.sources import files
from lakewarden.sources.scratch import materialize

_MANIFEST_SCHEMA = (
    "file string, shard int, first_page_id long, last_page_id long, "
    "records long, bytes long, sha256 string"
)
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary, file string"
)

# An archive defaults to 256 shards, adjusted to keep each shard's payload size within these bounds.
_USUAL_SHARDS = 256
_MIN_SHARD_BYTES = 8 * 2**20
_MAX_SHARD_BYTES = 8 * 2**30
_SAMPLES_PER_SHARD = 32
_HEADER_BYTES = 500
_BATCH_BYTES = 8 * 2**20


@dataclass(frozen=True)
class ArchiveLayout:
    """Archive write settings. The same pages and layout always produce identical files."""

    shards: int | None = None
    file_bytes: int = 10**9
    compression_level: int = 3
    min_revisit_bytes: int = 100
    date: str = "1970-01-01T00:00:00Z"


DEFAULT_LAYOUT = ArchiveLayout()


def write_archive(
    pages_df: DataFrame, folder: str, layout: ArchiveLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Write one record per row (`page_id`, `url`, `html`) and return the manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id is
    written as a response and the others as revisits of it. Duplicate rows each get a record; those
    with the smallest id or a null id are all responses.

    A null `html` becomes an empty payload, a null `url` becomes "about:blank", and whitespace in a
    URL is percent-encoded. Other columns are ignored, and empty input produces an archive with no
    files. A page is never split across records; an oversized page gets its own file. Raises
    FileExistsError if the folder already contains an archive.
    """
    spark = pages_df.sparkSession
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds an archive")
    files.make_folder(spark, folder)

    payload = text_or_empty("html").cast("binary").alias("payload")
    payloads_df = pages_df.select(
        col("page_id").cast("long"), col("url").cast("string"), payload
    )
    digests_df = materialize(
        payloads_df.selectExpr(
            "page_id", "sha2(payload, 256) AS digest", "length(payload) AS size"
        )
    )
    bounds = _compute_shard_bounds(digests_df, layout.shards)

    @arrow_udf("int")
    def assign_shard(ids: pa.Array) -> pa.Array:
        ids = ids.fill_null(np.iinfo(np.int64).min).to_numpy()
        return pa.array(np.searchsorted(bounds, ids).astype(np.int32))

    # Sort each revisit marker row just before its page to avoid a join on the full payload table.
    sorted_df = (
        payloads_df.unionByName(
            _find_revisits(digests_df, layout.min_revisit_bytes),
            allowMissingColumns=True,
        )
        .withColumn("shard", assign_shard("page_id"))
        .repartitionById(len(bounds) + 1, "shard")
        .sortWithinPartitions(
            "shard", "page_id", desc_nulls_last("refers_to"), "url", "payload"
        )
    )
    uri = files.qualify_path(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(_MANIFEST_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in _rows(batch))
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            entries = _write_shard(
                uri, shard, _iter_page_records(shard_rows, layout.date), layout
            )
            yield pa.RecordBatch.from_pylist(list(entries), schema)

    publish_table(
        sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA), folder, "manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shard, id range, record count, size and digest of each committed archive file."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all response and revisit records, distributing the files across tasks.

    For a revisit, `payload` is null, while `payload_bytes` and `payload_digest` describe the full
    payload. The job fails on a record or file digest mismatch, or if a file is missing records.
    """
    manifest_df = read_manifest(spark, folder)
    uri = files.qualify_path(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in _rows(batch)):
            for records in _read_file(uri, entry):
                yield pa.RecordBatch.from_pylist(records, schema)

    return manifest_df.repartition(max(manifest_df.count(), 1), "file").mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def _find_revisits(digests_df: DataFrame, min_bytes: int) -> DataFrame:
    eligible_df = digests_df.where(col("size") >= min_bytes)
    originals_df = eligible_df.groupBy("digest").agg(
        F.min("page_id").alias("refers_to")
    )
    return (
        lookup_join(eligible_df, originals_df, ["digest"])
        .where("page_id > refers_to")
        .drop("size")
    )


def _compute_shard_bounds(digests_df: DataFrame, num_shards: int | None) -> np.ndarray:
    """Return the inclusive upper page id of every shard but the last, balancing shards by size.

    Spark's range partitioning draws a new sample on every run. This samples ids by hash, weighted
    by page size, so the bounds are deterministic for a given input.
    """
    weight = col("size") + _HEADER_BYTES
    total_bytes = digests_df.agg(F.sum(weight)).first()[0] or 1
    default_shards = min(_USUAL_SHARDS, total_bytes // _MIN_SHARD_BYTES)
    num_shards = num_shards or max(
        default_shards, math.ceil(total_bytes / _MAX_SHARD_BYTES)
    )
    step = total_bytes / (num_shards * _SAMPLES_PER_SHARD)
    sample_df = digests_df.where(
        col("page_id").isNotNull() & (hash_to_unit_interval("page_id") * step < weight)
    )
    ids = np.sort(
        sample_df.select("page_id").distinct().toArrow()["page_id"].to_numpy()
    )
    return (
        np.unique(ids[np.arange(1, num_shards) * len(ids) // num_shards])
        if len(ids)
        else ids
    )


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for start in range(0, len(batch), 256):
        yield from batch.slice(start, 256).to_pylist()


def _iter_page_records(
    rows: Iterator[dict], date: str
) -> Iterator[tuple[int | None, bytes]]:
    for page_id, page_rows in groupby(rows, itemgetter("page_id")):
        original_ids, digest_counts = {}, Counter()
        for row in page_rows:
            if row["payload"] is None:
                original_ids[row["digest"]] = row["refers_to"]
                continue
            url = row["url"]
            payload = row["payload"]
            digest = sha256(row["payload"])
            refers_to = original_ids.get(digest)
            duplicate_index = digest_counts[digest]
            yield page_id, build_page_record(
                page_id, url, payload, digest, date, refers_to, duplicate_index
            )
            digest_counts[digest] += 1


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_shard(
    uri: str,
    shard: int,
    records: Iterator[tuple[int | None, bytes]],
    layout: ArchiveLayout,
) -> Iterator[dict]:
    """Write a shard's files and yield their manifest entries.

    Each record is a separate gzip member, so readers can seek to it. A file exceeds `file_bytes`
    only if it holds a single oversized record.
    """
    system, folder = _resolve_file_system(uri)

    def compress(record: bytes) -> bytes:
        return gzip.compress(record, layout.compression_level, mtime=0)

    members = ((page_id, compress(record)) for page_id, record in records)
    page_id, member = next(members, (None, None))
    file_index = 0
    while member:
        label = f"{shard:05d}-{file_index:05d}"
        temp_path = f"{folder}/.{uuid.uuid4().hex}.open"
        warcinfo = compress(
            build_warcinfo_record(f"{label}/{sha256(member)}", layout.date)
        )
        entry = {
            "shard": shard,
            "first_page_id": page_id,
            "records": 0,
            "bytes": len(warcinfo),
        }
        digest = hashlib.sha256(warcinfo)
        with _create_file(system, temp_path) as stream:
            stream.write(warcinfo)
            while member and (
                not entry["records"]
                or entry["bytes"] + len(member) <= layout.file_bytes
            ):
                stream.write(member)
                digest.update(member)
                entry["records"] += 1
                entry["bytes"] += len(member)
                entry["last_page_id"] = page_id
                page_id, member = next(members, (None, None))

        file_name = f"{label}-{digest.hexdigest()[:16]}.warc.gz"
        if system.get_file_info(f"{folder}/{file_name}").type == fs.FileType.NotFound:
            system.move(temp_path, f"{folder}/{file_name}")
        else:
            system.delete_file(temp_path)
        yield {**entry, "file": file_name, "sha256": digest.hexdigest()}
        file_index += 1


@contextmanager
def _create_file(system: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Open a new file for writing, and delete it if the write fails."""
    stream = system.open_output_stream(path, compression=None, buffer_size=2**20)
    try:
        with stream:
            yield stream
    except Exception:
        with suppress(OSError):
            system.delete_file(path)
        raise


class _HashingReader(io.RawIOBase):
    """Wraps a stream and keeps a running SHA-256 `digest` of the bytes read."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self._stream = stream
        self.digest = hashlib.sha256()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: bytearray) -> int:
        size = self._stream.readinto(buffer)
        self.digest.update(memoryview(buffer)[:size])
        return size


def _read_file(uri: str, entry: dict) -> Iterator[list[dict]]:
    (system, folder), file_name, expected_count = (
        _resolve_file_system(uri),
        entry["file"],
        entry["records"],
    )
    records, batch_bytes, record_count = [], 0, 0
    with (
        system.open_input_stream(
            f"{folder}/{file_name}", compression=None
        ) as raw_stream,
        pa.CompressedInputStream(
            hashing_reader := _HashingReader(raw_stream), "gzip"
        ) as stream,
    ):
        for record_count, record in enumerate(
            parse_pages(io.BufferedReader(stream, 2**20)), start=1
        ):
            records.append({**record, "file": file_name})
            batch_bytes += _HEADER_BYTES + record["payload_bytes"]
            if batch_bytes > _BATCH_BYTES:
                yield records
                records, batch_bytes = [], 0
    if record_count != expected_count:
        raise ValueError(
            f"{file_name} has {record_count} records, and the manifest lists {expected_count}"
        )
    if hashing_reader.digest.hexdigest() != entry["sha256"]:
        raise ValueError(
            f"{file_name} does not have the digest that the manifest lists"
        )
    yield records
