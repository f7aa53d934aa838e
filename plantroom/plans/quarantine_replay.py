"""Recovery job that loads quarantined rows made valid by additional timestamp formats or newly registered assets."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantroom.feeds import ARRIVAL_ORDER, PROVENANCE_COLUMNS, Feed
from plantroom.files import Location
from plantroom.functions.parsing import (
    STANDARD_TIMESTAMP_FORMAT,
    null_if_missing,
    to_instant,
)
from plantroom.operators.audit import union_feed_results
from plantroom.operators.recovery import revalidate_rows
from plantroom.plans.silver import SilverFeed
from plantroom.plans.warehouse_load import WarehouseLoad
from plantroom.schemas import column_names
from plantroom.session import run_concurrently
from plantroom.sources.stored import read_table
from plantroom.sources.warehouse import Warehouse


class QuarantineReplay(WarehouseLoad):
    """Replays quarantined rows from all sources in the warehouse at ``target``, without reading any raw feed.

    Recovered rows are appended to the fact tables as a new load. Recovered and duplicate rows move to the
    side tables ``released_telemetry`` and ``released_events``; the rest stay quarantined with their
    remaining rejection reasons.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        time_formats: Sequence[str] = (STANDARD_TIMESTAMP_FORMAT,),
    ):
        super().__init__(Warehouse(spark, target), time_formats)
        self._spark = spark

    def outcomes(self) -> DataFrame:
        """Return every row ever quarantined, with its provenance, most recently parsed ``ts`` and ``outcome``."""

        def get_feed_outcomes(silver: SilverFeed) -> DataFrame:
            quarantined = silver.quarantined().withColumn("outcome", F.lit("rejected"))
            df = quarantined.unionByName(
                self.ledger.read(*_released_table_definition(silver.feed)),
                allowMissingColumns=True,
            )
            parsed_columns = (
                null_if_missing("asset_id").alias("asset_id"),
                F.col("instant").alias("ts"),
            )
            return df.select(
                "source",
                *column_names(PROVENANCE_COLUMNS),
                *parsed_columns,
                "outcome",
                "reasons",
            )

        return union_feed_results(
            {
                silver.feed: get_feed_outcomes(silver)
                for silver in (self.readings, self.events)
            }
        )

    def run(self) -> None:
        """Revalidate every quarantined row and apply the outcomes. No table is written if nothing changed.

        Outcomes are staged before any table changes. An interrupted replay is first completed from its staged outcomes.
        """
        staging = self.warehouse.folder / "replay.staged"
        feeds = (self.readings, self.events)
        with self.ledger.run("replay") as load_id:
            resumed = (staging / "_load").read_text() == str(load_id)
            if not resumed:
                run_concurrently(
                    self._spark,
                    *(partial(self._judge, silver, staging) for silver in feeds),
                )
                (staging / "_load").write_text(str(load_id))
            outcomes = {
                silver: _read_staged_outcomes(silver, staging) for silver in feeds
            }
            if not all(df.filter("changed").isEmpty() for df in outcomes.values()):
                self._carry_out(outcomes, load_id)
        if resumed:
            self.run()

    def _judge(self, silver: SilverFeed, staging: Location) -> None:
        feed = silver.feed
        assets = self.warehouse.table("dim_asset")
        quarantined = silver.quarantine.read().withColumnsRenamed(
            {"reasons": "old_reasons", "instant": "old_instant"}
        )
        outcomes = revalidate_rows(
            quarantined,
            silver.possible_originals(quarantined),
            assets,
            feed,
            (*ARRIVAL_ORDER, "load_id"),
        )
        parsed = outcomes.withColumn("instant", to_instant("ts", feed.time_formats))
        flagged = parsed.selectExpr(
            "*", "NOT (reasons <=> old_reasons AND instant <=> old_instant) AS changed"
        )
        flagged.write.parquet((staging / feed.name).path, mode="overwrite")

    def _carry_out(self, outcomes: dict[SilverFeed, DataFrame], load_id: int) -> None:
        def get_recovered_rows(silver: SilverFeed) -> DataFrame:
            recovered = outcomes[silver].filter("outcome = 'recovered'")
            return recovered.select(
                *column_names(PROVENANCE_COLUMNS), *silver.feed.fields
            )

        def release_from_quarantine(silver: SilverFeed) -> None:
            self.ledger.write(
                *_released_table_definition(silver.feed),
                load_id,
                outcomes[silver].filter("outcome != 'rejected'"),
            )
            silver.quarantine.replace(outcomes[silver].filter("outcome = 'rejected'"))

        self.add(*map(get_recovered_rows, outcomes), load_id)
        run_concurrently(
            self._spark,
            *(partial(release_from_quarantine, silver) for silver in outcomes),
        )


def _read_staged_outcomes(silver: SilverFeed, staging: Location) -> DataFrame:
    return read_table(
        staging / silver.feed.name,
        f"{silver.quarantine.spec.schema}, outcome STRING, changed BOOLEAN",
    )


def _released_table_definition(feed: Feed) -> tuple[str, str]:
    """Return the name and schema of the side table for rows released from a feed's quarantine."""
    return (
        f"released_{feed.name}",
        f"source STRING, {PROVENANCE_COLUMNS}, {feed.raw_schema}, instant TIMESTAMP, outcome STRING",
    )
