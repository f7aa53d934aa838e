"""Incrementally loaded clean and quarantine tables for a feed, shared by scheduled and streaming jobs."""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantroom.feeds import ARRIVAL_ORDER, PROVENANCE_COLUMNS, Feed
from plantroom.files import Location
from plantroom.functions.clock import DAY, utc_date
from plantroom.functions.parsing import STANDARD_TIMESTAMP_FORMAT, to_instant
from plantroom.operators import cleaning
from plantroom.operators.relational import first_row_aggregates
from plantroom.schemas import TableSpec, column_names, conform_to_schema
from plantroom.scratch import temporary_folder
from plantroom.session import run_concurrently
from plantroom.sources.stored import DatePartitionedTable

# Maximum number of rows in a load whose 64-bit hashes are broadcast to the executors.
MAX_BROADCAST_ROWS = 2_000_000

_SOURCE_SQL = "CASE WHEN message_id IS NOT NULL THEN 'broker' WHEN file_id IS NOT NULL THEN 'gateway' ELSE 'batch' END"


class SilverFeed:
    """Manages ``clean_<feed>`` and ``quarantined_<feed>`` under ``root``, partitioned by date and then by load.

    Duplicates share a timestamp and therefore a date partition, so each load is deduplicated against
    only the partitions it touches. This removes duplicates however late they arrive, without a
    watermark that would drop late data. Rejected rows are rare, so they are partitioned by week, using
    the Monday's date. Those without a valid timestamp have a null date and are deduplicated against
    all other such rows.

    Raw rows carry a subset of ``PROVENANCE_COLUMNS``, which identifies their source. The ``order``
    columns present in the input determine which duplicate within a load is kept as the first.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        feed: Feed,
        order: Sequence[str] = ARRIVAL_ORDER,
    ):
        self.feed = feed
        self._order = order
        self._unreadable = cleaning.unparsed_column_names(feed.optional_measures)
        clean_fields = [
            PROVENANCE_COLUMNS,
            "reading_id BIGINT",
            feed.clean_schema,
            *(f"{name} STRING" for name in self._unreadable),
        ]
        quarantine_schema = f"source STRING, {PROVENANCE_COLUMNS}, {feed.raw_schema}, instant TIMESTAMP, reasons STRING, date DATE"
        clean_spec = TableSpec(
            ", ".join(clean_fields), "ts", filed_as_read=bool(feed.measures)
        )
        self.table = DatePartitionedTable(
            spark, f"{root}/clean_{feed.name}", clean_spec.by_load
        )
        self.quarantine = DatePartitionedTable(
            spark,
            f"{root}/quarantined_{feed.name}",
            TableSpec(quarantine_schema, "date").by_load,
        )
        self._latest_load = Location(spark, f"{root}/clean_{feed.name}/_latest_load")

    def days(self) -> list[date]:
        """Return the dates that have clean rows."""
        return self.table.days()

    def clean(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the clean rows with their provenance and ``load_id``, optionally limited to ``days``."""
        return self.table.read(days).drop(*self._unreadable)

    def added_by(self, load_id: int) -> DataFrame:
        """Read the clean rows written by the given load."""
        return self.table.read_load(load_id).drop(*self._unreadable)

    def quarantined(self, load_id: int | None = None) -> DataFrame:
        """Read the raw rejected rows of one or all loads, with ``source``, ``reasons`` and a nullable ``instant``."""
        return (
            self.quarantine.read()
            if load_id is None
            else self.quarantine.read_load(load_id)
        ).drop("date")

    def possible_originals(self, raw: DataFrame) -> DataFrame:
        """Return a superset of the stored clean rows that match a row of ``raw`` on asset and timestamp."""
        return self._possible_originals(raw, _count_rows_per_day(raw, self.feed))

    def add(self, raw: DataFrame, assets: DataFrame, load_id: int) -> list[date]:
        """Write a load's rows, deduplicated against earlier loads, and return the dates with new clean rows.

        Load ids must increase. Rerunning the latest load overwrites its previous output.
        """
        self._begin(load_id)
        rows_per_day = _count_rows_per_day(raw, self.feed)
        with temporary_folder(raw.sparkSession, "screening") as temp_dir:
            run_concurrently(
                raw.sparkSession,
                lambda: self._add_clean(
                    raw, assets, load_id, rows_per_day, f"{temp_dir}/clean"
                ),
                lambda: self._add_rejected(
                    raw, assets, load_id, {*rows_per_day, None}, f"{temp_dir}/rejected"
                ),
            )
        return self.table.days(load_id)

    def reset(self, clean: DataFrame, rejected: DataFrame, load_id: int) -> None:
        """Overwrite both tables with a single load.

        ``clean`` is its ``get_distinct_valid_rows`` output for registered assets; ``rejected`` is its ``rejected_rows``.
        """
        clean_df = conform_to_schema(clean, self.table.spec.schema)
        quarantine_df = self._filed_by_week(rejected)
        run_concurrently(
            clean.sparkSession,
            lambda: self.table.replace(clean_df.withColumn("load_id", F.lit(load_id))),
            lambda: self.quarantine.replace(
                quarantine_df.withColumn("load_id", F.lit(load_id))
            ),
        )

    def _begin(self, load_id: int) -> None:
        latest_load_id = int(self._latest_load.read_text() or 0)
        if load_id < latest_load_id:
            raise ValueError(
                f"load {load_id} would overwrite rows that load {latest_load_id} builds on; "
                "a target must stay with the progress folder that filled it"
            )
        self._latest_load.write_text(str(load_id))

    def _add_clean(
        self,
        raw: DataFrame,
        assets: DataFrame,
        load_id: int,
        rows_per_day: dict[date, int],
        folder: str,
    ) -> None:
        def get_new_rows(incoming: DataFrame, stored: DataFrame) -> DataFrame:
            combined = _union_with_earlier_loads(
                cleaning.get_valid_rows(incoming, self.feed), stored, load_id
            )
            provenance = first_row_aggregates(
                _existing_columns(column_names(PROVENANCE_COLUMNS), raw),
                _existing_columns(self._order, raw),
            )
            deduplicated = combined.groupBy(*cleaning.valid_dedup_keys(self.feed)).agg(
                F.min("is_new").alias("is_new"), *provenance
            )
            return deduplicated.filter("is_new").drop("is_new")

        candidates = self._possible_originals(raw, rows_per_day)
        new_rows = cleaning.deduplicate_with_prefilter(
            raw, assets, self.feed, get_new_rows, candidates, folder
        )
        self.table.add_load(
            conform_to_schema(new_rows, self.table.spec.schema), load_id
        )

    def _possible_originals(
        self, raw: DataFrame, rows_per_day: dict[date, int]
    ) -> DataFrame:
        """Read candidate duplicates, prefiltered so that a few late rows do not shuffle entire date partitions.

        If the late rows are few enough to broadcast, a semi join on their asset and timestamp hashes
        filters the stored rows during the scan.
        """
        overlapping_days = [day for day in self.days() if day in rows_per_day]
        stored = self.table.read(overlapping_days)
        if (
            not 0
            < sum(rows_per_day[day] for day in overlapping_days)
            <= MAX_BROADCAST_ROWS
        ):
            return stored
        late_rows = raw.filter(
            _date_string(self.feed).isin([str(day) for day in overlapping_days])
        )
        key_hashes = late_rows.select(
            F.xxhash64("asset_id", to_instant("ts", self.feed.time_formats)).alias(
                "probe"
            )
        )
        return stored.join(
            F.broadcast(key_hashes),
            F.expr("xxhash64(asset_id, ts) = probe"),
            "left_semi",
        )

    def _add_rejected(
        self,
        raw: DataFrame,
        assets: DataFrame,
        load_id: int,
        days: set[date | None],
        folder: str,
    ) -> None:
        week_starts = {day and day - timedelta(days=day.weekday()) for day in days}
        rejected = cleaning.get_rejected_rows(raw, assets, self.feed, folder)
        combined = _union_with_earlier_loads(
            rejected, self.quarantine.read(week_starts), load_id
        )
        new_rows = cleaning.deduplicate_raw_rows(
            combined, self.feed, ["is_new", *_existing_columns(self._order, raw)]
        ).filter("is_new")
        self.quarantine.add_load(self._filed_by_week(new_rows), load_id)

    def _filed_by_week(self, rejected: DataFrame) -> DataFrame:
        """Conform rejected rows to the quarantine schema and assign their weekly partition.

        Only standard-format timestamps get a week, so duplicates share a partition whatever formats their loads accept.
        """
        df = conform_to_schema(rejected, self.quarantine.spec.schema).withColumn(
            "standard", to_instant("ts")
        )
        parsed_ts = to_instant("ts", self.feed.time_formats)
        week_start = F.trunc(utc_date("standard"), "week")
        return df.withColumns(
            {"source": F.expr(_SOURCE_SQL), "instant": parsed_ts, "date": week_start}
        )


def _existing_columns(columns: Iterable[str], df: DataFrame) -> list[str]:
    return [name for name in columns if name in df.columns]


def _date_string(feed: Feed) -> Column:
    """Return the date of ``ts`` as ``yyyy-MM-dd``. Feeds with only the standard format use its prefix, unparsed."""
    if feed.time_formats == (STANDARD_TIMESTAMP_FORMAT,):
        return F.substring("ts", 1, 10)
    epoch_days = F.floor(F.unix_seconds(to_instant("ts", feed.time_formats)) / DAY)
    return F.date_from_unix_date(epoch_days.cast("int")).cast("string")


def _count_rows_per_day(raw: DataFrame, feed: Feed) -> dict[date, int]:
    """Count raw rows per calendar day, ignoring rows without a valid date."""
    counts = raw.groupBy(
        F.concat(_date_string(feed), F.lit(" 00:00:00")).alias("midnight")
    ).count()
    return dict(
        counts.withColumn("ts", to_instant("midnight"))
        .select(utc_date(), "count")
        .dropna()
        .collect()
    )


def _union_with_earlier_loads(
    incoming: DataFrame, stored: DataFrame, load_id: int
) -> DataFrame:
    """Union incoming rows with rows from earlier loads, flagging the incoming ones with ``is_new``."""
    earlier_rows = stored.filter(f"load_id < {load_id}").selectExpr(
        *incoming.columns, "false"
    )
    return incoming.selectExpr("*", "true AS is_new").union(earlier_rows)
