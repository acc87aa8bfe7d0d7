"""WARC archives round-trip exactly, and writes are deterministic and atomic."""

from __future__ import annotations

import gzip
import hashlib
import random
from pathlib import Path

import pytest

from lakewarden.llm import queries, warc
from lakewarden.sources import files
from tests.compare import assert_rows_equal, collect_rows
from tests.helpers import SimulatedCrash, make_df
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text

PAGES_SCHEMA = "page_id long, url string, html string"
SMALL_FILES_LAYOUT = warc.ArchiveLayout(shards=4, file_bytes=4000)
COLUMNS = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]


def make_synthetic_pages():
    rng = random.Random(1)
    embedded_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 5
    bodies = [
        *EDGE_CASE_TEXTS,
        "a" * 99,
        "é" * 50,
        embedded_record,
        *(generate_text(rng, 100) for _ in range(30)),
    ]
    urls = [
        None,
        "",
        "https://example.org/a b\r\nWARC-Type: revisit",
        "https://example.org/é?x=1",
    ]
    rows = [
        (page_id, rng.choice(urls), rng.choice(bodies)) for page_id in range(-20, 130)
    ]
    return [
        *rows,
        *rows[:5],
        (500, None, generate_text(rng, 100_000)),
        (None, None, "é" * 50),
    ]


def get_expected_records(rows):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    first_id_by_payload = {}
    for page_id, payload in sorted(pair for pair in payloads if pair[0] is not None):
        first_id_by_payload.setdefault(payload, page_id)
    for page_id, payload in payloads:
        is_revisit = (
            page_id is not None
            and len(payload) >= 100
            and first_id_by_payload[payload] < page_id
        )
        type_and_ref = (
            ("revisit", first_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref


def read_archives(archive_dir):
    return {
        path.name: path.read_bytes() for path in Path(archive_dir).glob("*.warc.gz")
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("an archive é"))
    pages_df = make_df(spark, PAGES_SCHEMA, make_synthetic_pages()).selectExpr(
        "*", "1 AS shard", "2 AS payload"
    )
    warc.write_archive(pages_df, archive_dir, SMALL_FILES_LAYOUT)
    return archive_dir


def test_all_pages_round_trip(spark, archive):
    records_df = warc.read_archive(spark, archive)
    assert_rows_equal(
        records_df.select(*COLUMNS), get_expected_records(make_synthetic_pages())
    )
    bodies = {
        (page_id, (html or "").encode()) for page_id, _, html in make_synthetic_pages()
    }
    responses_df = records_df.filter("record_type = 'response'")
    assert set(collect_rows(responses_df.select("page_id", "payload"))) <= bodies
    assert records_df.select("record_id").distinct().count() == len(
        make_synthetic_pages()
    )


def test_files_are_sorted_rolled_by_size_and_listed_in_manifest(spark, archive):
    manifest = sorted(warc.read_manifest(spark, archive).collect())
    stored_files = read_archives(archive)
    assert {entry.file: entry.sha256 for entry in manifest} == {
        name: hashlib.sha256(content).hexdigest()
        for name, content in stored_files.items()
    }
    assert len(manifest) > len({entry.shard for entry in manifest}) > 1
    assert all(entry.bytes <= 4000 or entry.records == 1 for entry in manifest)
    assert all(
        a.last_page_id <= b.first_page_id for a, b in zip(manifest, manifest[1:])
    )
    warcinfo_header = b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
    assert all(
        gzip.decompress(content).startswith(warcinfo_header)
        for content in stored_files.values()
    )
    assert not list(Path(archive).glob(".*.open"))


def test_interrupted_write_publishes_nothing_and_retry_is_byte_identical(
    spark, archive, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise SimulatedCrash

    pages_df = make_df(spark, PAGES_SCHEMA, make_synthetic_pages()[::-1]).repartition(5)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "publish_file", simulate_crash)
        warc.write_archive(pages_df, str(tmp_path), SMALL_FILES_LAYOUT)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        warc.read_archive(spark, str(tmp_path))
    warc.write_archive(pages_df, str(tmp_path), SMALL_FILES_LAYOUT)
    assert read_archives(tmp_path) == read_archives(archive)
    with pytest.raises(FileExistsError):
        warc.write_archive(pages_df, str(tmp_path))


def test_detects_corrupted_payload(spark, tmp_path):
    warc.write_archive(
        make_df(spark, PAGES_SCHEMA, [(1, None, "honest")]), str(tmp_path)
    )
    (path,) = tmp_path.glob("*.warc.gz")
    # Deliberately corrupt the payload.
    corrupted = gzip.decompress(path.read_bytes()).replace(b"honest", b"forged")
    path.write_bytes(gzip.compress(corrupted))
    with pytest.raises(Exception, match="damaged record"):
        warc.read_archive(spark, str(tmp_path)).collect()


def make_synthetic_records(bodies):
    rows = (
        {"page_id": 1, "url": "https://example.org/", "payload": body}
        for body in bodies
    )
    return warc._iter_page_records(rows, warc.DEFAULT_LAYOUT.date)


def test_file_digest_detects_corrupted_header(tmp_path):
    uri = tmp_path.as_uri()
    bodies = [random.Random(2).randbytes(300_000), b"second"]
    (entry,) = warc._write_shard(
        uri, 0, make_synthetic_records(bodies), warc.DEFAULT_LAYOUT
    )
    assert [
        record["payload"] for batch in warc._read_file(uri, entry) for record in batch
    ] == bodies
    # Deliberately corrupt the record headers.
    path = tmp_path / entry["file"]
    corrupted = gzip.decompress(path.read_bytes()).replace(
        b"example.org", b"example.net"
    )
    path.write_bytes(gzip.compress(corrupted))
    with pytest.raises(ValueError, match="digest that the manifest lists"):
        list(warc._read_file(uri, entry))


def test_failed_task_removes_in_progress_file(tmp_path):
    def yield_records_then_crash():
        yield from make_synthetic_records([b"first", b"second"])
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        list(
            warc._write_shard(
                tmp_path.as_uri(), 0, yield_records_then_crash(), warc.DEFAULT_LAYOUT
            )
        )
    assert not list(tmp_path.iterdir())


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert warc.write_archive(make_df(spark, PAGES_SCHEMA, []), str(tmp_path)).isEmpty()
    assert warc.read_archive(spark, str(tmp_path)).isEmpty()


def test_sample_pages_round_trip(spark, sample_export):
    pages = collect_rows(spark.read.parquet(f"{sample_export}/pages.parquet"))
    assert_rows_equal(
        queries.archived_pages(spark, sample_export).select(*COLUMNS),
        get_expected_records(pages),
    )
