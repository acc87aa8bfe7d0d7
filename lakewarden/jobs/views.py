"""Per-role catalog views that enforce column-level access control, and audited reads through them.

Every request is logged to `Lake.trail` before its result is returned or access is denied.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lakewarden.access import AccessDenied, Policy
from lakewarden.lake import Lake
from lakewarden.model import PROCESSED, RAW, Dataset
from lakewarden.operators.joins import union_all
from lakewarden.parallel import parallel_map
from lakewarden.sources.catalog import create_database, quoted
from lakewarden.sources.trail import ColumnUsage
from lakewarden.statements import (
    find_referenced_datasets,
    create_isolated_session,
    get_sql_name,
    used_columns,
)


def view_name(lake: Lake, role: str, dataset: Dataset) -> str:
    """The SQL name of a role's view, such as `lake_curated_views.analyst__sales_metrics`."""
    return quoted(
        _view_database_name(lake, dataset.layer), _unqualified_view_name(role, dataset)
    )


def publish_views(lake: Lake, policy: Policy, datasets: Sequence[Dataset]) -> None:
    """Register stored datasets and sync their views with the policy, dropping revoked views.

    Views reflect later writes. Views for wildcard grants also pick up newly declared columns.
    """
    spark = lake.spark

    def build_view_sql(role: str, dataset: Dataset) -> str:
        if dataset.layer in (RAW, PROCESSED) and policy.grants_every_column(
            role, dataset
        ):
            except_clause = f" EXCEPT ({dataset.stamp})" if dataset.stamp else ""
            return f"WITH SCHEMA EVOLUTION AS SELECT *{except_clause}"
        return (
            f"AS SELECT {', '.join(map(quoted, policy.granted_columns(role, dataset)))}"
        )

    def sync_views(dataset: Dataset) -> None:
        table = lake.register(dataset)
        database = _view_database_name(lake, dataset.layer)
        expected_views = set()
        for role in policy.roles:
            if policy.granted_columns(role, dataset):
                expected_views.add(_unqualified_view_name(role, dataset))
                view = view_name(lake, role, dataset)
                spark.sql(
                    f"CREATE OR REPLACE VIEW {view} {build_view_sql(role, dataset)} FROM {table}"
                )
        existing_views = spark.sql(
            f"SHOW VIEWS IN {quoted(database)} LIKE '*__{dataset.name}'"
        )
        for view in existing_views.filter("NOT isTemporary").collect():
            if view.viewName not in expected_views:
                spark.sql(f"DROP VIEW {quoted(database, view.viewName)}")

    for layer in {dataset.layer for dataset in datasets}:
        lake.database(layer)
        create_database(
            spark, _view_database_name(lake, layer), lake.work_folder(layer, "catalog")
        )
    parallel_map(spark, map(lake.declared, datasets), sync_views)


def read_as_role(
    lake: Lake,
    policy: Policy,
    role: str,
    dataset: Dataset,
    columns: Sequence[str] = (),
    request_no: int | None = None,
) -> DataFrame:
    """Read the requested columns of a table as `role`, defaulting to all granted columns.

    Unauthorized requests raise `AccessDenied` before any data is read. `request_no` is a
    caller-supplied reference that is stored in the audit trail.
    """
    dataset = lake.declared(dataset)
    try:
        allowed_columns = policy.authorize(role, dataset, columns)
    except AccessDenied:
        requested_columns = [name for name in columns if name in dataset.columns]
        lake.trail.record(role, request_no, {dataset: requested_columns}, False, None)
        raise

    def read_view() -> DataFrame:
        return lake.spark.table(view_name(lake, role, dataset)).select(*allowed_columns)

    return _run_audited(lake, role, request_no, {dataset: allowed_columns}, read_view)


def run_sql_as_role(
    lake: Lake,
    policy: Policy,
    role: str,
    statement: str,
    datasets: Sequence[Dataset],
    request_no: int | None = None,
) -> DataFrame:
    """Run a SQL query against the role's published views, referenced as `LAYER_TABLE`.

    The query is first analyzed against empty placeholder tables with only the granted columns.
    It is denied, before any data is read, if it is not a plain query, needs other tables or
    columns, or bypasses the placeholders. A denied query is analyzed again with all columns so
    that the audit trail shows what it requested.
    """
    referenced = [
        lake.declared(dataset)
        for dataset in find_referenced_datasets(statement, datasets)
    ]
    grants = {
        ds: columns
        for ds in referenced
        if (columns := policy.granted_columns(role, ds))
    }
    session = create_isolated_session(lake.spark)
    has_any_grant = grants or any(
        policy.granted_columns(role, dataset) for dataset in datasets
    )
    if not has_any_grant or (usage := used_columns(session, statement, grants)) is None:
        requested = used_columns(
            session, statement, {ds: list(ds.columns) for ds in referenced}
        )
        lake.trail.record(
            role, request_no, requested or dict.fromkeys(referenced, ()), False, None
        )
        raise AccessDenied(
            f"{role} may run only queries over its granted tables and columns"
        )

    def run_query() -> DataFrame:
        for dataset, columns in grants.items():
            view_df = session.table(view_name(lake, role, dataset)).select(*columns)
            view_df.createOrReplaceTempView(get_sql_name(dataset))
        return session.sql(statement)

    return _run_audited(lake, role, request_no, usage, run_query)


def build_access_report(
    lake: Lake, policy: Policy, datasets: Sequence[Dataset]
) -> DataFrame:
    """Report the access decision, visible columns and view row count for each role and dataset."""

    def build_report_row(role: str, dataset: Dataset) -> DataFrame:
        columns = sorted(policy.granted_columns(role, dataset))
        view = view_name(lake, role, dataset)
        count_df = (
            lake.spark.table(view).groupBy().count() if columns else null_count_df
        )
        return count_df.select(
            lit(role).alias("principal"),
            lit(dataset.layer).alias("layer"),
            lit(dataset.name).alias("table_name"),
            lit(bool(columns)).alias("allowed"),
            lit(",".join(columns) or None).cast("string").alias("visible_columns"),
            col("count").alias("row_count"),
        )

    null_count_df = lake.spark.sql("SELECT CAST(NULL AS BIGINT) AS count")
    declared = [lake.declared(dataset) for dataset in datasets]
    report_dfs = [
        build_report_row(role, dataset) for role in policy.roles for dataset in declared
    ]
    return (
        union_all(report_dfs)
        if report_dfs
        else build_report_row("", datasets[0]).limit(0)
    )


def _run_audited(
    lake: Lake,
    role: str,
    request_no: int | None,
    usage: ColumnUsage,
    query_fn: Callable[[], DataFrame],
) -> DataFrame:
    """Run a request and log it to the audit trail with its row count, which is null on failure."""
    row_count = None
    try:
        result_df = query_fn()
        row_count = result_df.count()
    finally:
        lake.trail.record(role, request_no, usage, True, row_count)
    return result_df


def _view_database_name(lake: Lake, layer: str) -> str:
    return f"{lake.name}_{layer}_views"


def _unqualified_view_name(role: str, dataset: Dataset) -> str:
    # Catalog identifiers are case-insensitive and allow few characters, so role names that do not
    # match the pattern are sanitized and given a hash suffix. Matching names never contain a double
    # underscore, so they cannot collide with sanitized ones.
    if not re.fullmatch(r"[a-z0-9]+(_[a-z0-9]+)*", role):
        slug = "_".join(re.findall(r"[a-z0-9]+", role.lower()))[:40] or "role"
        role = f"{slug}__{hashlib.sha256(role.encode()).hexdigest()[:16]}"
    return f"{role}__{dataset.name}"
