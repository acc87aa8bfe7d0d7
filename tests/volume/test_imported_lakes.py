"""Tests that a lake built from an export compresses its raw loads and returns all their rows."""

from __future__ import annotations

import pytest

from lakewarden.commerce import ENTITIES
from lakewarden.model import RAW, to_ddl
from lakewarden.queries.registry import all_queries
from lakewarden.sources import files
from lakewarden.sources.export import GRANT_COLUMNS, ExportReader
from tests.helpers import make_df
from tests.volume.rows import raw_rows

NUM_ROWS = 6000


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory):
    """Create an export with synthetic loads and one role with read access to the raw layer."""
    folder = tmp_path_factory.mktemp("export")
    for entity in ENTITIES:
        raw_rows(spark, entity, NUM_ROWS).write.parquet(
            f"{folder}/raw_{entity.name}.parquet"
        )
    grants_df = make_df(
        spark, to_ddl(GRANT_COLUMNS), [("auditor", RAW, None, None, ["SELECT"])]
    )
    grants_df.write.parquet(f"{folder}/access_grants.parquet")
    return ExportReader(spark, str(folder))


@pytest.mark.parametrize(
    ("query", "where", "count", "tables"),
    [
        ("access_audit_trail", "allowed", "rows_returned", 1),
        ("refresh_lake", "layer = 'processed'", "row_count", 5),
        ("role_access_all_layers", "allowed", "row_count", 5),
    ],
)
def test_raw_loads_are_under_half_their_uncompressed_size(
    lake, export, monkeypatch, query, where, count, tables
):
    monkeypatch.setattr("lakewarden.queries.support.scratch_lake", lambda *_: lake)
    result_df = all_queries()[query](lake.spark, export.folder)
    assert [row[count] for row in result_df.filter(where).collect()] == [
        NUM_ROWS
    ] * tables
    assert files.size(lake.spark, lake.raw) < 0.5 * sum(map(export.raw_size, ENTITIES))
