"""Tests that the bucket count is based on uncompressed data size, regardless of compression."""

from __future__ import annotations

import gzip
from pathlib import Path

import pytest

from lakewarden.commerce import ORDER_ITEMS, PAYMENTS
from lakewarden.queries.support import build_processed_lake
from tests.volume.rows import raw_rows


@pytest.mark.parametrize(("entity", "wanted"), [(ORDER_ITEMS, 8), (PAYMENTS, 4)])
def test_bucket_count_uses_uncompressed_export_size(
    spark, tmp_path, monkeypatch, entity, wanted
):
    monkeypatch.setattr("lakewarden.sources.buckets.BYTES_PER_BUCKET", 100_000)
    raw_df = raw_rows(spark, entity, 10_000, order_id="md5(string(id % 100))")
    raw_df.write.parquet(
        str(tmp_path / f"raw_{entity.name}.parquet"), compression="zstd"
    )
    lake = build_processed_lake(spark, str(tmp_path), entity)
    assert lake.table(entity.processed).current().buckets == wanted


@pytest.mark.parametrize(
    "damaged", [[], [b"", b"\xff" * 5000]], ids=["whole", "damaged"]
)
def test_bucket_count_uses_uncompressed_load_size(lake, monkeypatch, damaged):
    monkeypatch.setattr("lakewarden.sources.buckets.BYTES_PER_BUCKET", 100_000)
    folder = Path(lake.loads(PAYMENTS).path, "ingestion_date=2026-04-01")
    folder.mkdir(parents=True)
    lines = (f"order{i:05},1,card,1,9" for i in range(1000))
    csv_text = "\n".join([",".join(PAYMENTS.columns), *lines])
    # The corrupt files are synthetic: one is empty, the other reports a 4 GB uncompressed size.
    for i, content in enumerate([gzip.compress(csv_text.encode())] * 25 + damaged):
        (folder / f"{i}.csv.gz").write_bytes(content)
    assert lake.bucket_count() == 8
