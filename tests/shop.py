"""Raw e-commerce test data, small enough to calculate the expected results by hand."""

from __future__ import annotations

import uuid
from pathlib import Path

from lakewarden.commerce import (
    CUSTOMERS,
    DATASETS,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
)
from lakewarden.jobs.curated import BUILD_SPECS
from lakewarden.jobs.reporting import REPORT_DATE, REPORTS
from lakewarden.operators.cleaning import clean, stamp
from lakewarden.parallel import parallel_map
from lakewarden.sources.export import ExportReader
from lakewarden.streaming.arrivals import refresh_curated_on_arrival
from tests import exports
from tests.compare import assert_rows_equal
from tests.helpers import RUN_DATE, put_raw_file

# Synthetic loads. Each entity includes deliberately invalid rows.
LOADS = {
    (CUSTOMERS, "2026-04-01"): [
        "c1,u1,11310,alpha,SP",
        'c2,u2,"02041","beta, north",RJ',
        "c3,u3,7,,MG",
        "c4,u4,,delta,BA",
        "c5,,40010,epsilon,BA",
        ",u6,50010,zeta,PE",
    ],
    (CUSTOMERS, "2026-04-02"): ["c1,u1,80010,gamma,PR"],
    (ORDERS, "2026-04-01"): [
        "o1,c1,delivered,2018-01-05 10:00:00,,,,",
        "o1,c1,delivered,2018-01-05 10:00:00,,,,",
        "o2,c1,canceled,2018-01-31T23:30:00-03:00,,,,",
        "o3,c2,shipped,2018-02-10 08:00:00,,,,",
        "o4,c3,created,not-a-date,,,,",
        "o5,c9,delivered,2018-01-20 12:00:00,,,,",
        "o6,,delivered,2018-01-21 12:00:00,,,,",
        ",c1,delivered,2018-01-22 12:00:00,,,,",
    ],
    (ORDER_ITEMS, "2026-04-01"): [
        "o1,1,p1,s1,,60.00,10.00",
        "o1,2,p2,s1,,25.00,5.00",
        "o2,1,p1,s2,,50.00,0",
        "o2,01,p1,s2,,50.00,0",
        "o3,1,p2,s2,,20.00,2.50",
        "o3,2,p9,s2,,5.00,1.00",
        "o4,1,p1,s1,,abc,1.00",
        "o5,1,p1,s1,,9.00,-1",
        "o5,2,,s1,,9.00,1.00",
    ],
    (PRODUCTS, "2026-04-01"): [
        "p1,toys,10,100,1,500,20,10,15",
        "p1,toys,10,100,1,500,20,10,15",
        "p2,,,,,,,,",
        ",books,5,50,1,200,10,2,8",
    ],
    (PAYMENTS, "2026-04-01"): [
        "o1,1,card,1,70.00",
        "o1,2,voucher,1,30.00",
        "o2,1,card,2,50.00",
        "o3,1,card,1,-22.50",
        "o4,,card,1,9.00",
        "o4,,card,1,8.00",
        "o5,1,card,1,-40.00",
        "o5,1,card,1,40.00",
        "o5,2,card,1,NaN",
        ",1,card,1,1.00",
    ],
}


def put_load(lake, entity, ingestion_date, lines, header=None):
    """Write a CSV load to the entity's ingestion date partition in the raw layer."""
    content = "\r\n".join([header or ",".join(entity.columns), *lines])
    put_raw_file(
        lake, f"{entity.name}/ingestion_date={ingestion_date}/load.csv", content
    )


def make_upload(entity, ingestion_date, *lines):
    """Build a CSV upload with a valid key and header, as an {object key: content} mapping."""
    key = f"{entity.name}/ingestion_date={ingestion_date}/{uuid.uuid4().hex}.csv"
    return {key: "\n".join([",".join(entity.columns), *lines])}


def ingest_uploads(lake, files, run_date=RUN_DATE):
    """Append files to the lake's upload stream and process them through all layers."""
    inbox = Path(lake.raw).parents[1] / "inbox"
    path = inbox / "upload_files.parquet" / f"{uuid.uuid4().hex}.parquet"
    exports.write_table(path, "upload_files", list(files.items()))
    refresh_curated_on_arrival(
        lake, ExportReader(lake.spark, str(inbox)).upload_stream(), run_date
    )


def assert_equals_rebuild(lake, run_date=RUN_DATE):
    """Assert that each dataset and its catalog table match a full rebuild from active raw rows."""
    expected = {}
    for history in map(lake.history, ENTITIES):
        expected[history.entity.name] = clean(
            history.in_force(), history.entity, run_date
        )
    for dataset, spec in BUILD_SPECS.items():
        expected[dataset.name] = spec.plan(
            *(expected[entity.name] for entity in spec.inputs)
        )
    for dataset, report in REPORTS.items():
        metrics_df = report.scanned(expected[report.source.name])
        expected[dataset.name] = stamp(metrics_df, REPORT_DATE, run_date)

    def check_dataset(dataset):
        stored_df = lake.table(dataset).read()
        catalog_df = lake.spark.table(f"{lake.name}_{dataset.layer}.{dataset.name}")
        assert_rows_equal(stored_df, expected[dataset.name].select(stored_df.columns))
        assert_rows_equal(catalog_df, stored_df.select(catalog_df.columns))

    parallel_map(lake.spark, DATASETS, check_dataset)
