"""The command line: `python -m lakewarden COMMAND ...`, or the same through spark-submit."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakewarden import directory
from lakewarden.access import DEFAULT_POLICY, Policy
from lakewarden.commerce import (
    BUCKET_RETENTION_DAYS,
    ENTITIES,
    GOVERNED_DATASETS,
    ORDER_ITEMS,
    RETENTION_DAYS,
)
from lakewarden.functions.times import today
from lakewarden.jobs import (
    analyses,
    audits,
    corrections,
    curated,
    erasure,
    processed,
    purge,
    refresh,
    reporting,
    restore,
    views,
)
from lakewarden.jobs.incremental import MonthlySales, OrderLinesJob
from lakewarden.lake import Lake
from lakewarden.model import RAW, Dataset
from lakewarden.operators.joins import union_all
from lakewarden.queries.registry import all_queries
from lakewarden.sources import files
from lakewarden.sources.export import ExportReader
from lakewarden.streaming import arrivals, events, loads
from lakewarden.streaming.runner import await_all

Arguments = argparse.Namespace

_ENTITIES = {entity.name: entity for entity in ENTITIES}
_CURATED = {dataset.name: dataset for dataset in curated.BUILD_SPECS}
_REPORTS = {dataset.name: dataset for dataset in reporting.REPORTS}
_QUERYABLE_DATASETS = {
    **_CURATED,
    **{f"{each.layer}_{each.name}": each for each in GOVERNED_DATASETS},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Runs one command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lakewarden").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"lakewarden {args.command}")
    spark = builder.config("spark.ui.enabled", args.spark_ui).getOrCreate()
    args.run(
        Lake.at(spark, args.root, args.lake_name) if "root" in args else spark, args
    )


def _land(lake: Lake, args: Arguments) -> None:
    """Add the raw rows of an export to the raw layer, once per delivery name."""
    export = ExportReader(lake.spark, args.export)
    processed.land(
        lake, {entity: export.raw(entity) for entity in ENTITIES}, args.delivery
    )


def _clean(lake: Lake, args: Arguments) -> None:
    """Rebuild one processed table, or all five in order."""
    if args.table:
        refresh.refresh_table(lake, _ENTITIES[args.table], args.run_date)
    else:
        refresh.refresh_processed_layer(lake, args.run_date)
        refresh.count_rows_per_step(lake).show()


def _curate(lake: Lake, args: Arguments) -> None:
    """Rebuild one curated dataset from the processed layer."""
    refresh.refresh_dataset(lake, _CURATED[args.dataset], args.run_date)


def _report(lake: Lake, args: Arguments) -> None:
    """Publish a governance report or an analysis."""
    if args.report in _REPORTS:
        dataset = _REPORTS[args.report]
        name = reporting.publish_report(
            lake, dataset, args.run_date, refresh=args.refresh
        )
    else:
        name = analyses.publish_analysis(
            lake, args.report, args.run_date, refresh=args.refresh
        )
    lake.spark.table(name).show(truncate=False)


def _refresh(lake: Lake, args: Arguments) -> None:
    """Rebuild and register all processed tables, curated datasets and reports."""
    refresh.refresh_lake(lake, args.run_date)
    refresh.build_inventory(lake).show(truncate=False)


def _sql(lake: Lake, args: Arguments) -> None:
    """Run Spark SQL over all layers, a release or a role's views. Show or publish the result."""
    if args.role:
        policy = _load_policy(lake, args.export)
        result = views.run_sql_as_role(
            lake, policy, args.role, args.statement, _publish_views(lake, policy)
        )
    else:
        directory.register_all(lake)
        present = args.release is None
        run = lake.spark.sql if present else partial(restore.sql_at, lake, args.release)
        result = run(args.statement)
    if args.publish:
        name = reporting.publish(lake, args.publish, result, refresh=args.refresh)
        result = lake.spark.table(name)
    result.show(truncate=False)


def _views(lake: Lake, args: Arguments) -> None:
    """Publish a view per role and stored table, from an export's grants or the default ones."""
    policy = _load_policy(lake, args.export)
    report = views.build_access_report(lake, policy, _publish_views(lake, policy))
    report.show(len(policy.roles) * len(GOVERNED_DATASETS), truncate=False)


def _publish_views(
    lake: Lake, policy: Policy, datasets: Sequence[Dataset] = GOVERNED_DATASETS
) -> list[Dataset]:
    def is_stored(dataset: Dataset) -> bool:
        table = lake.table(dataset)
        return (
            not table.is_blank()
            if dataset.versioned
            else files.exists(lake.spark, table.path)
        )

    stored = list(filter(is_stored, datasets))
    views.publish_views(lake, policy, stored)
    return stored


def _read(lake: Lake, args: Arguments) -> None:
    """Show a table of any layer as a role sees it. The read, or its refusal, is recorded."""
    dataset = _QUERYABLE_DATASETS[args.dataset]
    policy = _load_policy(lake, args.export)
    _publish_views(lake, policy, [dataset])
    views.read_as_role(lake, policy, args.role, dataset, args.columns).show(
        truncate=False
    )


def _trail(lake: Lake, args: Arguments) -> None:
    """Show the latest requests of roles, served and refused."""
    requests = lake.trail.read().filter("NOT allowed" if args.refused else "true")
    requests.orderBy("requested_at", ascending=False).show(truncate=False)


def _load_policy(lake: Lake, export: str | None) -> Policy:
    return (
        Policy.from_table(ExportReader(lake.spark, export).grants())
        if export
        else DEFAULT_POLICY
    )


def _quarantine(lake: Lake, _: Arguments) -> None:
    """Set aside the raw rows that validation drops."""
    audits.quarantine_active_loads(lake)


def _replay(lake: Lake, args: Arguments) -> None:
    """Repair quarantined amounts with a decimal comma, and bring their rows into the lake."""
    effects = corrections.replay_quarantine(lake, args.run_date)
    effects.groupBy("table_name", "action").count().show()


def _withdraw(lake: Lake, args: Arguments) -> None:
    """Take a faulty load out of all derived layers. Its raw files stay."""
    entities = [_ENTITIES[name] for name in args.tables]
    effects = corrections.withdraw_load(lake, entities, args.load_date, args.run_date)
    effects.groupBy("table_name", "action").count().show()


def _declare(lake: Lake, args: Arguments) -> None:
    """Declare one more text column for a table, and land an export's uploads of any version."""
    entity = _ENTITIES[args.table]
    uploads = ExportReader(lake.spark, args.export).uploads()
    name = corrections.add_column(
        lake, entity, args.column, uploads, args.delivery, args.run_date
    )
    lake.spark.table(name).printSchema()


def _erase(lake: Lake, args: Arguments) -> None:
    """Remove the persons who asked for it from every layer, raw files included, for good."""
    requests = ExportReader(lake.spark, args.export).erasure_requests()
    erasure.erase_persons(lake, requests, args.run_date).show(truncate=False)


def _releases(lake: Lake, _: Arguments) -> None:
    """List the releases that can be restored, with the version of each dataset."""
    for number in lake.releases.numbers():
        print(
            number,
            *(f"{name}={at}" for name, at in lake.releases.versions(number).items()),
        )


def _restore(lake: Lake, args: Arguments) -> None:
    """Put all processed tables, curated datasets and reports back to an earlier release."""
    restore.restore_release(lake, args.release).show(truncate=False)


def _superseded(lake: Lake, args: Arguments) -> None:
    """Print the folders that only older releases need. Nothing is deleted."""
    for folder in restore.list_superseded_folders(lake, args.keep):
        print(folder)


def _purge(lake: Lake, args: Arguments) -> None:
    """Expire old raw loads for good, and print the folders that must now be deleted."""
    for folder in purge.expire_loads(lake, args.days, args.run_date):
        print(folder)


def _expiry(lake: Lake, args: Arguments) -> None:
    """List the objects that have outlived their layer's limit. Nothing is deleted."""
    objects = ExportReader(lake.spark, args.export).objects()
    audits.list_expired_objects(lake, objects, BUCKET_RETENTION_DAYS, args.run_date)


def _arrivals(lake: Lake, args: Arguments) -> None:
    """Take up the uploads that have arrived and bring all tables and reports up to date."""
    uploads = ExportReader(lake.spark, args.export).upload_stream()
    arrivals.refresh_curated_on_arrival(lake, uploads, args.run_date)
    arrivals.summarize_intake(lake).show()


def _trigger(lake: Lake, args: Arguments) -> None:
    """Rebuild the tables for which the event bus announces raw files, and what depends on them."""
    bus = ExportReader(lake.spark, args.export)
    run_date = None if args.every else args.run_date
    start = partial(arrivals.start_refresh_trigger, every=args.every)
    await_all(start(lake, bus.event_stream(), bus.objects, run_date))


def _follow(lake: Lake, args: Arguments) -> None:
    """Keep processed tables, monthly sales, order lines and load quality current from raw files."""
    run_date = None if args.every else args.run_date
    await_all(
        *(
            loads.start_ingest(lake, entity, run_date, every=args.every)
            for entity in ENTITIES
        ),
        loads.start_incremental(MonthlySales(lake), every=args.every),
        loads.start_incremental(OrderLinesJob(lake), every=args.every),
        loads.start_load_quality(lake, ORDER_ITEMS, every=args.every),
    )


def _monitor(lake: Lake, args: Arguments) -> None:
    """Keep the alert, metric, session and routing tables current from job and storage events."""
    bus = ExportReader(lake.spark, args.export) if args.export else None

    def stream() -> DataFrame:
        return union_all(source.event_stream() for source in (lake.runs, bus) if source)

    starts = [
        events.start_failure_alerts,
        events.start_alert_bursts,
        events.start_job_metrics,
        events.start_job_runs,
    ]
    if bus:
        starts += [
            events.start_event_routing,
            events.start_new_objects,
            events.start_upload_sessions,
            partial(events.start_arrival_gate, list_objects=bus.objects),
        ]
    await_all(*(start(lake, stream(), every=args.every) for start in starts))


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a query on an export, without a lake, and show or store its result."""
    result = all_queries()[args.query](spark, args.export)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lakewarden", description="Run a job of the lake."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable[..., None], on_lake: bool = True
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        added.add_argument(
            "--spark-ui", action="store_true", help="serve Spark's web page"
        )
        if on_lake:
            added.add_argument(
                "root", help="the folder that holds the lake's four layers"
            )
            added.add_argument(
                "--lake-name", default="lake", help="prefix of the database names"
            )
            added.add_argument("--run-date", type=date.fromisoformat, default=today())
        return added

    export = {"help": "a folder of exported Parquet tables"}
    every = {"help": 'keep running at this interval, such as "1 minute"'}
    replace = {"action": "store_true", "help": "replace the report if it exists"}

    land = command(_land)
    land.add_argument("export", **export)
    land.add_argument(
        "delivery", help="a name for this delivery; repeating it adds nothing"
    )
    command(_clean).add_argument("--table", choices=_ENTITIES)
    command(_curate).add_argument("dataset", choices=_CURATED)
    report = command(_report)
    report.add_argument(
        "report", choices=[*_REPORTS, *analyses.ANALYSES], metavar="report"
    )
    report.add_argument("--refresh", **replace)
    command(_refresh)
    sql = command(_sql)
    sql.add_argument("statement", help="tables are named like lake_raw.orders")
    sql.add_argument("--publish", metavar="NAME", help="store the result as a report")
    sql.add_argument("--refresh", **replace)
    scope = sql.add_mutually_exclusive_group()
    scope.add_argument(
        "--role", help="see only its grants, as tables named like raw_orders"
    )
    scope.add_argument(
        "--release", type=int, help="see its tables too, like processed_orders"
    )
    sql.add_argument("--export", **export)
    command(_views).add_argument("--export", **export)
    read = command(_read)
    read.add_argument("role")
    read.add_argument("dataset", choices=_QUERYABLE_DATASETS)
    read.add_argument(
        "--columns", nargs="+", default=(), help="default: all that are granted"
    )
    read.add_argument("--export", **export)
    command(_trail).add_argument(
        "--refused", action="store_true", help="show refusals only"
    )
    command(_quarantine)
    command(_replay)
    withdraw = command(_withdraw)
    withdraw.add_argument("load_date", type=date.fromisoformat)
    withdraw.add_argument(
        "--tables", nargs="+", choices=_ENTITIES, default=list(_ENTITIES)
    )
    declare = command(_declare)
    declare.add_argument("table", choices=_ENTITIES)
    declare.add_argument("column")
    declare.add_argument("export", **export)
    declare.add_argument(
        "delivery", help="a name for these uploads; repeating it adds nothing"
    )
    command(_erase).add_argument("export", **export)
    command(_releases)
    command(_restore).add_argument("release", type=int)
    command(_superseded).add_argument(
        "--keep", type=int, default=7, help="releases to spare"
    )
    command(_purge).add_argument("--days", type=int, default=RETENTION_DAYS[RAW])
    command(_expiry).add_argument("export", **export)
    command(_arrivals).add_argument("export", **export)
    trigger = command(_trigger)
    trigger.add_argument("export", **export)
    trigger.add_argument("--every", **every)
    command(_follow).add_argument("--every", **every)
    monitor = command(_monitor)
    monitor.add_argument(
        "export", nargs="?", help="an export whose bus is watched as well"
    )
    monitor.add_argument("--every", **every)
    query = command(_query, on_lake=False)
    query.add_argument("query", choices=sorted(all_queries()), metavar="query")
    query.add_argument("export", **export)
    query.add_argument(
        "--output", help="a new folder to write the result to, as Parquet"
    )
    return parser
