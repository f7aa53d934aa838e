"""Queries that run a load job from the raw tables into a scratch folder and read back its output."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plantroom.feeds import EVENTS, MEASURES, TELEMETRY
from plantroom.functions.clock import DAY, time_bucket
from plantroom.functions.parsing import STANDARD_TIMESTAMP_FORMAT
from plantroom.operators import star
from plantroom.operators.activity import get_recent_readings
from plantroom.operators.bitmaps import has_few_rows
from plantroom.operators.versions import activity_by_version
from plantroom.plans.asset_history import AssetHistory
from plantroom.plans.compaction import (
    TARGET_FILE_BYTES,
    compact_warehouse,
    get_daily_fact_stats,
)
from plantroom.plans.event_fact import EventFact
from plantroom.plans.full_refresh import refresh_from_csv, table_columns, table_totals
from plantroom.plans.gateway_load import GatewayLoad
from plantroom.plans.incremental_load import IncrementalLoad
from plantroom.plans.intake import ingest_messages
from plantroom.plans.merges import AssetDimension, PublishedSiteEnergy
from plantroom.plans.partitioned_facts import (
    summarize_partitions,
    write_partitioned_facts,
)
from plantroom.plans.quarantine_replay import QuarantineReplay
from plantroom.plans.sql_report import run_report
from plantroom.queries.analytics import ARCHIVE_AS_OF
from plantroom.schemas import WAREHOUSE_TABLES
from plantroom.scratch import materialize, session_folder, temporary_folder
from plantroom.session import run_concurrently
from plantroom.sources import feed_files, gateway_files
from plantroom.sources.layout import write_clustered
from plantroom.sources.raw_tables import RawTables
from plantroom.sources.warehouse import Warehouse
from plantroom.streaming.broker import BrokerWarehouse
from plantroom.streaming.replay import deliveries, replay

# Timestamp formats that devices are known to emit.
KNOWN_TIME_FORMATS = (
    STANDARD_TIMESTAMP_FORMAT,
    "yyyy-MM-dd'T'HH:mm:ss'Z'",
    "dd/MM/yyyy HH:mm",
)


def warehouse_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full refresh from a CSV export of the feeds and return each table's control totals."""
    with temporary_folder(spark, "csv") as export_folder:
        feed_paths = RawTables(spark, folder).export_csv(export_folder)
        return table_totals(
            refresh_from_csv(spark, *feed_paths, session_folder(spark, "warehouse"))
        )


def star_schema_init(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize a warehouse, load the asset registry, rerun initialization, and describe the tables."""
    warehouse = Warehouse(spark, session_folder(spark, "warehouse"))
    warehouse.create_missing_tables()
    warehouse.write_tables(
        {"dim_asset": star.dim_asset(RawTables(spark, folder).assets)}
    )
    warehouse.create_missing_tables()
    return table_columns(warehouse)


def sql_report_run(
    spark: SparkSession, folder: str, as_of: datetime = ARCHIVE_AS_OF
) -> DataFrame:
    """Write the asset dimension and facts, run the six report queries, and return their statuses and row counts."""
    tables = RawTables(spark, folder)
    root = session_folder(spark, "warehouse")
    with temporary_folder(spark, "facts") as temp_folder:
        readings = star.with_reading_keys(tables.readings, temp_folder)
        Warehouse(spark, root).write_tables(
            {
                "fact_telemetry": star.fact_telemetry(readings),
                "fact_energy": star.fact_energy(readings),
                "fact_event": star.fact_event(tables.events),
                "dim_asset": star.dim_asset(tables.assets),
            }
        )
    return run_report(spark, root, as_of=as_of).select(
        "question_no", "question", "status", "row_count"
    )


def scheduled_incremental_load(
    spark: SparkSession, folder: str, num_runs: int = 3
) -> DataFrame:
    """Load the archive in ``num_runs`` incremental runs and return the stored daily asset metrics."""
    tables = RawTables(spark, folder)
    feed_dfs = [tables.raw(TELEMETRY), tables.raw(EVENTS)]
    job = IncrementalLoad(spark, session_folder(spark, "warehouse"))
    for batch in deliveries(feed_dfs, "landed_at", num_runs):
        job.run(tables.assets, *(df.filter(batch.so_far) for df in feed_dfs))
    return job.gold.table("agg_asset_metrics")


def landed_file_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report each gateway file's header errors and malformed records, and whether the file is rejected."""
    return gateway_files.check_file_schemas(
        RawTables(spark, folder).table("landed_files")
    ).drop("file_name")


def landed_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the gateway files and return the stored clean readings."""
    tables = RawTables(spark, folder)
    job = GatewayLoad(spark, session_folder(spark, "gateways"))
    job.run(tables.table("landed_files"), tables.assets)
    return job.readings.clean().select("file_id", "record_no", *TELEMETRY.fields)


def json_message_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each broker message once. Unparseable messages are quarantined and also included in the result."""
    messages = RawTables(spark, folder).table("broker_messages")
    return ingest_messages(messages, session_folder(spark, "quarantine"))


def csv_feed_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the event feed as CSV files and read it back, preserving free-text fields."""
    path = f"{session_folder(spark, 'export')}/events"
    feed_files.write_csv_feed(RawTables(spark, folder).raw(EVENTS), EVENTS, path)
    return feed_files.read_csv_feed(spark, EVENTS, path).withColumnRenamed(
        "ts", "ts_text"
    )


def json_feed_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the event feed as JSON Lines and read it back."""
    path = f"{session_folder(spark, 'export')}/events"
    feed_files.write_json_feed(RawTables(spark, folder).raw(EVENTS), EVENTS, path)
    return feed_files.read_json_feed(spark, EVENTS, path).withColumnRenamed(
        "ts", "ts_text"
    )


def facts_partitioned_write(
    spark: SparkSession, folder: str, grain: str = "day"
) -> DataFrame:
    """Write the fact tables partitioned by period and site, and summarize each partition."""
    tables = RawTables(spark, folder)
    facts = write_partitioned_facts(
        tables.readings, tables.events, session_folder(spark, "facts"), grain
    )
    return summarize_partitions(facts)


def clustered_recent_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Write the readings clustered by asset and timestamp, and read back each asset's last 24 hours."""
    readings = RawTables(spark, folder).readings.select(
        "ingest_seq", "asset_id", "ts", "sensor_id", *MEASURES
    )
    clustered_readings = write_clustered(
        readings, ["asset_id", "ts"], f"{session_folder(spark, 'clustered')}/readings"
    )
    return get_recent_readings(clustered_readings)


def dim_asset_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Load the asset dimension from the registry, upsert the asset updates, and return the changes."""
    tables = RawTables(spark, folder)
    dimension = AssetDimension(spark, session_folder(spark, "assets"))
    dimension.reset(tables.assets)
    dimension.upsert(tables.table("asset_updates"))
    return dimension.changes()


def fact_event_merge(spark: SparkSession, folder: str, num_loads: int = 2) -> DataFrame:
    """Merge the event log into a fact table in ``num_loads`` batches and return each event's latest version."""
    tables = RawTables(spark, folder)
    event_fact = EventFact(spark, session_folder(spark, "events"))
    raw_events = tables.raw(EVENTS)
    for batch in deliveries([raw_events], "ingest_seq", num_loads):
        event_fact.merge(raw_events.filter(batch.new), tables.assets)
    return event_fact.read()


def late_data_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Publish daily site energy from on-time readings, backfill late arrivals, and return the restatements."""
    site_energy = PublishedSiteEnergy(spark, session_folder(spark, "published"))
    with temporary_folder(spark, "readings") as temp_folder:
        power_readings = RawTables(spark, folder).readings.select(
            "site_id", "ts", "landed_at", "power_consumption"
        )
        readings = materialize(power_readings, f"{temp_folder}/readings")
        site_energy.publish(readings)
        site_energy.backfill(readings)
    return site_energy.restatements()


def shared_warehouse_load(
    spark: SparkSession, folder: str, as_of: datetime = ARCHIVE_AS_OF
) -> DataFrame:
    """Load all four sources into one warehouse, run the report, and return table totals and query row counts."""
    tables = RawTables(spark, folder)
    root = session_folder(spark, "warehouse")
    warehouse = Warehouse(spark, root)
    incremental_load = IncrementalLoad(spark, root)
    warehouse.start_merging_events()
    warehouse.create_missing_tables(WAREHOUSE_TABLES)

    incremental_load.register(tables.assets)
    AssetDimension(spark, root).upsert(tables.table("asset_updates"))
    feed_dfs = [tables.raw(TELEMETRY), tables.raw(EVENTS)]
    for batch in deliveries(feed_dfs, "landed_at", 3):
        incremental_load.run(None, *(df.filter(batch.so_far) for df in feed_dfs))
    GatewayLoad(spark, root).run(tables.table("landed_files"))
    replay(
        BrokerWarehouse(spark, root),
        tables.table("broker_messages"),
        arrived_at="received_at",
        increments=2,
    )

    query_counts = run_report(spark, root, as_of=as_of).selectExpr(
        "question AS name", "'answer' AS kind", "row_count"
    )
    warehouse_totals = table_totals(warehouse, with_events=True).selectExpr(
        "table_name AS name",
        "'table' AS kind",
        "row_count",
        "energy_kwh",
        "event_count",
    )
    return warehouse_totals.unionByName(query_counts, allowMissingColumns=True)


def quarantine_replay(
    spark: SparkSession, folder: str, time_formats: Sequence[str] = KNOWN_TIME_FORMATS
) -> DataFrame:
    """Load the feeds, reprocess quarantined rows with additional timestamp formats, and return each row's outcome."""
    tables = RawTables(spark, folder)
    root = session_folder(spark, "warehouse")
    IncrementalLoad(spark, root).run(
        tables.assets, tables.raw(TELEMETRY), tables.raw(EVENTS)
    )
    replay_job = QuarantineReplay(spark, root, time_formats)
    replay_job.run()
    return replay_job.outcomes().select(
        "feed", "ingest_seq", "asset_id", "ts", "outcome"
    )


def warehouse_compaction(
    spark: SparkSession, folder: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Append one load per arrival day to the fact tables, compact them, and return daily row and file counts."""
    tables = RawTables(spark, folder)
    warehouse = Warehouse(spark, session_folder(spark, "warehouse"))

    def append_daily_loads(table_name: str, df: DataFrame) -> None:
        warehouse.daily(table_name).add_loads(
            df.withColumn("load_id", time_bucket(DAY, "landed_at"))
        )

    with temporary_folder(spark, "facts") as temp_folder:
        keyed_readings = star.with_reading_keys(tables.readings, temp_folder)
        if has_few_rows(tables.raw(TELEMETRY)):
            # Small feeds use shuffles for cleaning and key generation. Materialize to avoid repeating them per fact.
            keyed_readings = materialize(keyed_readings, f"{temp_folder}/readings")
        readings = keyed_readings.selectExpr(
            "*", "reading_id AS telemetry_id", "reading_id AS energy_id"
        )
        facts = {
            "fact_telemetry": readings,
            "fact_energy": readings,
            "fact_event": tables.events,
        }
        run_concurrently(
            spark, *(partial(append_daily_loads, *fact) for fact in facts.items())
        )
    file_stats = compact_warehouse(spark, warehouse.root.path, target_bytes)
    return get_daily_fact_stats(warehouse).join(file_stats, ["table_name", "date"])


def asset_version_history(
    spark: SparkSession, folder: str, num_loads: int = 2
) -> DataFrame:
    """Build the SCD Type 2 asset history in batches and return energy and event totals per asset version."""
    tables = RawTables(spark, folder)
    history = AssetHistory(spark, session_folder(spark, "warehouse"))
    updates = tables.table("asset_updates")
    history.register(tables.assets)
    for batch in deliveries([updates], "landed_at", num_loads):
        history.apply(updates.filter(batch.new))
    return activity_by_version(history.read(), tables.readings, tables.events)
