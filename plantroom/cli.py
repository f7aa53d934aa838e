"""The command line: one subcommand per job."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from plantroom.feeds import ASSETS, EVENTS, TELEMETRY
from plantroom.functions.parsing import STANDARD_TIMESTAMP_FORMAT
from plantroom.operators import activity
from plantroom.operators.constraints import all_constraints, constraint_violations
from plantroom.operators.versions import activity_by_version
from plantroom.plans import (
    compaction,
    equipment_graph,
    full_refresh,
    quality_report,
    sql_report,
)
from plantroom.plans.asset_history import AssetHistory
from plantroom.plans.event_fact import EventFact
from plantroom.plans.gateway_load import GatewayLoad
from plantroom.plans.incremental_load import IncrementalLoad
from plantroom.plans.ledger import UnfinishedLoad
from plantroom.plans.merges import AssetDimension
from plantroom.plans.quarantine_replay import QuarantineReplay
from plantroom.plans.warehouse_load import WarehouseLoad
from plantroom.queries import (
    analytics,
    hierarchy,
    learning,
    loading,
    modelling,
    quality,
    streams,
)
from plantroom.schemas import STAR_TABLES
from plantroom.scratch import materialize
from plantroom.session import build_session
from plantroom.sources.feed_files import HeaderMismatch
from plantroom.sources.raw_tables import RawTables
from plantroom.sources.warehouse import EventsAlreadyStored, Warehouse
from plantroom.streaming.broker import BrokerWarehouse, BuildingMetrics, RawMessages
from plantroom.streaming.closed_hours import WATERMARK_DELAY, ClosedHours
from plantroom.streaming.events import EventBursts, FaultAlerts
from plantroom.streaming.metrics import LiveWarehouse, SiteMetrics
from plantroom.streaming.telemetry import (
    AssetStatus,
    CleanReadings,
    HourlyEnergy,
    LateArrivals,
)

_PLAIN_STREAMS = {
    "raw-messages": RawMessages,
    "late-arrivals": LateArrivals,
    "warehouse": LiveWarehouse,
    "broker-warehouse": BrokerWarehouse,
}
_VALIDATING_STREAMS = {
    "clean-readings": CleanReadings,
    "hourly-energy": HourlyEnergy,
    "closed-hours": ClosedHours,
    "asset-status": AssetStatus,
    "fault-alerts": FaultAlerts,
    "event-bursts": EventBursts,
    "site-metrics": SiteMetrics,
    "building-metrics": BuildingMetrics,
}


class CommandFailed(Exception):
    """A command could not do all that was asked."""


# Failures that a message explains better than a traceback.
_EXPECTED_FAILURES = (
    CommandFailed,
    EventsAlreadyStored,
    FileNotFoundError,
    HeaderMismatch,
    UnfinishedLoad,
    compaction.RowsDiffer,
    full_refresh.ConstraintsBroken,
)


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The functions of the ``queries`` package by name."""
    return {
        name: function
        for module in (
            modelling,
            quality,
            analytics,
            hierarchy,
            loading,
            streams,
            learning,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show or save its result, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = build_session(args.master)
    spark.sparkContext.setLogLevel(args.log_level)
    try:
        result = args.command(spark, args)
    except _EXPECTED_FAILURES as error:
        print(f"plantroom: {error}", file=sys.stderr)
        return 1
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)
    return 0


def _init(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Create the star tables that are absent."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.merge_events:
        warehouse.start_merging_events()
    warehouse.create_missing_tables()
    return full_refresh.table_totals(warehouse)


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Audit three CSV feeds and save the JSON report."""
    feeds = (args.assets, args.telemetry, args.events)
    report = quality_report.audit_csv_feeds(
        spark, *feeds, args.report, **_csv_options(args)
    )
    return quality_report.report_metrics(report)


def _headline(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the headline figures of a saved report."""
    return quality_report.report_headline(
        quality_report.read_quality_report(spark, args.report)
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the warehouse from three CSV feeds."""
    feeds = (args.assets, args.telemetry, args.events)
    warehouse = full_refresh.refresh_from_csv(
        spark, *feeds, args.warehouse, args.strict, **_csv_options(args)
    )
    return full_refresh.table_totals(warehouse)


def _verify(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check every constraint of the stored star schema."""
    warehouse = Warehouse(spark, args.warehouse)
    return constraint_violations(
        {name: warehouse.table(name) for name in STAR_TABLES}, all_constraints()
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer a file of SQL questions and save the answers."""
    outcomes = sql_report.run_report(
        spark, args.warehouse, args.sql_file, args.answers, args.as_of
    )
    failures = [
        f"{row.question}: {row.error}"
        for row in outcomes.filter("status = 'failed'").collect()
    ]
    if failures:
        raise CommandFailed(
            "\n".join(["these questions failed, and the others are saved:", *failures])
        )
    return outcomes.drop("error")


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one SQL query against the warehouse."""
    Warehouse(spark, args.warehouse).register_views()
    return sql_report.run_sql(spark, args.statement)


def _hierarchy(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Diagnose the equipment graph."""
    return equipment_graph.diagnose_hierarchy(spark, args.warehouse)


def _site(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the assets of one site."""
    return (
        equipment_graph.load_hierarchy(spark, args.warehouse)
        .under_site(args.site_id)
        .orderBy("asset_id")
    )


def _asset(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Drill down into one asset."""
    table = Warehouse(spark, args.warehouse).table
    asset = args.asset_id
    graph = equipment_graph.load_hierarchy(spark, args.warehouse)
    match args.view:
        case "details":
            return graph.nodes(asset)
        case "links":
            return graph.parent_and_children(asset)
        case "impact":
            return graph.downstream(asset).orderBy("depth", "asset_id")
        case "kpis":
            return activity.asset_kpis(table("agg_asset_metrics"), asset)
        case "history":
            return activity.asset_daily_history(
                table("agg_asset_metrics"), table("dim_asset"), asset
            ).orderBy("day_no")
        case "versions":
            inputs = (
                AssetHistory(spark, args.warehouse).read(),
                table("fact_energy"),
                table("fact_event"),
            )
            return activity_by_version(
                *(rows.filter(rows.asset_id == asset) for rows in inputs)
            ).orderBy("version_no")
        case _:
            return activity.sensor_series(
                table("fact_telemetry"), asset, sequence="telemetry_id"
            ).orderBy("point_no")


def _load_new(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add the assets and batches that landed since the last run to the warehouse."""
    tables = RawTables(spark, args.raw_tables)
    load = IncrementalLoad(spark, args.warehouse, args.time_format)
    load.run(tables.assets, tables.raw(TELEMETRY), tables.raw(EVENTS))
    return load.batches().orderBy("landed_at", ascending=False)


def _load_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add the readings of new gateway CSV files to the warehouse."""
    load = GatewayLoad(spark, args.warehouse, args.time_format)
    load.run_on_folder(args.landing)
    return load.side_table("checked_files").orderBy("file_id", ascending=False)


def _update_assets(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge a Parquet table of later equipment records into the warehouse's dimensions and their history."""
    dimension = AssetDimension(spark, args.warehouse)
    history = AssetHistory(spark, args.warehouse)
    updates = spark.read.schema(ASSETS.landed_schema).parquet(args.updates)
    history.register(dimension.as_left())
    history.apply(updates)
    dimension.upsert(updates)
    return dimension.changes().filter("change != 'unchanged'")


def _merge_events(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add a Parquet delivery of raw events to the warehouse, and keep each id's latest version in current_events."""
    load = WarehouseLoad(Warehouse(spark, args.warehouse))
    current = EventFact(spark, args.warehouse)
    delivery = spark.read.schema(EVENTS.landed_schema).parquet(args.events)
    assets = load.warehouse.table("dim_asset")
    with load.ledger.run("merge-events") as load_id:
        load.add(None, delivery, load_id)
        current.merge(delivery, assets)
    return current.read()


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the small files that loads have left in the warehouse."""
    return compaction.compact_warehouse(
        spark, args.warehouse, args.target_mib << 20
    ).orderBy("table_name", "date")


def _replay(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the quarantined rows that further time formats, or newly registered assets, make clean."""
    recovery = QuarantineReplay(spark, args.warehouse, args.time_format)
    recovery.run()
    summary = ["feed", "source", "outcome", "reasons"]
    return recovery.outcomes().groupBy(summary).count().orderBy(summary)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Follow folders of Parquet files and keep a table current."""
    if args.job in _PLAIN_STREAMS:
        job = _PLAIN_STREAMS[args.job](spark, args.target)
    elif args.warehouse:
        # The stream may outlive several refreshes of the warehouse, so it keeps its own copy of the registry.
        assets = materialize(Warehouse(spark, args.warehouse).table("dim_asset"))
        options = {"delay": args.delay_hours} if args.job == "closed-hours" else {}
        job = _VALIDATING_STREAMS[args.job](spark, args.target, assets, **options)
    else:
        raise CommandFailed(
            f"{args.job} checks rows against the registry and needs --warehouse"
        )
    job.start(
        *args.sources, progress=args.progress, every=args.every
    ).awaitTermination()
    return job.table()


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query on a folder of raw Parquet tables."""
    return get_builtin_queries()[args.name](spark, args.raw_tables)


def _csv_options(args: argparse.Namespace) -> dict:
    return {
        "multiline": False if args.single_line else None,
        "time_format": args.time_format,
    }


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="plantroom", description="Jobs on the telemetry of building equipment."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *positionals: str) -> argparse.ArgumentParser:
        title = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(title, help=run.__doc__, description=run.__doc__)
        added.set_defaults(command=run)
        added.add_argument(
            "--master", help="Spark master URL; by default spark-submit's"
        )
        added.add_argument(
            "--log-level", default="ERROR", help="level of Spark's own log"
        )
        added.add_argument(
            "--output", help="save the whole result as Parquet at this new path"
        )
        added.add_argument(
            "--rows",
            type=int,
            default=50,
            help="rows to show if the result is not saved",
        )
        for name in positionals:
            added.add_argument(name)
        return added

    init = command(_init, "warehouse")
    init.add_argument(
        "--merge-events",
        action="store_true",
        help="keep only the latest version of each event id",
    )
    audit = command(_audit, "assets", "telemetry", "events", "report")
    command(_headline, "report")
    refresh = command(_refresh, "assets", "telemetry", "events", "warehouse")
    refresh.add_argument(
        "--strict", action="store_true", help="write no table if a constraint is broken"
    )
    for reading_csv in (audit, refresh):
        reading_csv.add_argument(
            "--single-line",
            action="store_true",
            help="do not look for line breaks in values",
        )
        reading_csv.add_argument(
            "--time-format", help="a Spark datetime pattern that times may have instead"
        )
    command(_verify, "warehouse")

    report = command(_report, "warehouse")
    report.add_argument(
        "--sql-file", help="questions to answer; by default the six standard ones"
    )
    report.add_argument(
        "--answers", help="folder for the answers; by default in the warehouse"
    )
    report.add_argument(
        "--as-of", type=datetime.fromisoformat, help="value of :as_of; by default now"
    )
    command(_sql, "warehouse", "statement")

    command(_hierarchy, "warehouse")
    command(_site, "warehouse", "site_id")
    asset = command(_asset, "warehouse", "asset_id")
    asset.add_argument(
        "view",
        choices=["details", "links", "impact", "kpis", "history", "series", "versions"],
    )

    load_new = command(_load_new, "raw_tables", "warehouse")
    load_files = command(_load_files, "landing", "warehouse")
    for cleaning in (load_new, load_files, command(_replay, "warehouse")):
        cleaning.add_argument(
            "--time-format",
            action="append",
            default=[STANDARD_TIMESTAMP_FORMAT],
            help="a further Spark datetime pattern to accept",
        )
    command(_update_assets, "updates", "warehouse")
    command(_merge_events, "events", "warehouse")
    compact = command(_compact, "warehouse")
    compact.add_argument(
        "--target-mib",
        type=int,
        default=compaction.TARGET_FILE_BYTES >> 20,
        help="size of a file",
    )
    stream = command(_stream)
    stream.add_argument("job", choices=[*_PLAIN_STREAMS, *_VALIDATING_STREAMS])
    stream.add_argument(
        "sources",
        nargs="+",
        help="one folder, or telemetry's and the events' for a job on both",
    )
    stream.add_argument("--target", required=True)
    stream.add_argument("--progress", required=True)
    stream.add_argument("--warehouse", help="where the asset registry is stored")
    stream.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )
    stream.add_argument(
        "--delay-hours",
        type=_hours,
        default=WATERMARK_DELAY,
        help="watermark delay of closed-hours",
    )

    query = command(_query)
    query.add_argument(
        "name",
        choices=sorted(get_builtin_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("raw_tables")
    return parser
