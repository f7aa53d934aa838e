"""Schemas and validation rules for the three raw feeds.

All fields are ingested as strings so that invalid values are preserved for auditing. To clean with
different operating ranges or time formats, pass ``dataclasses.replace(TELEMETRY, ranges=...)`` as the feed.
"""

from dataclasses import dataclass

from plantroom.functions.parsing import STANDARD_TIMESTAMP_FORMAT

# Categorical values with special meaning in the feeds. Matching is exact.
NORMAL_MODE = "NORMAL"
ALARM = "Alarm"
WARNING = "Warning"
FAULT = "Fault"
HIGH_SEVERITY = "High"

# Ingestion metadata: the row's sequence number in its feed and its batch's landing time.
LANDING_COLUMNS = "ingest_seq BIGINT, landed_at TIMESTAMP"
# Equivalent metadata for gateway file records and broker messages.
RECORD_COLUMNS = "file_id BIGINT, record_no BIGINT"
ENVELOPE_COLUMNS = "message_id BIGINT, received_at TIMESTAMP"

# A stored row populates only the columns for its own source; the rest are null.
PROVENANCE_COLUMNS = f"{LANDING_COLUMNS}, {RECORD_COLUMNS}, {ENVELOPE_COLUMNS}"
# Nulls sort first, so the order is batches, then gateway files, then broker messages.
ARRIVAL_ORDER = ("message_id", "file_id", "record_no", "ingest_seq")


@dataclass(frozen=True)
class Range:
    """Inclusive range of valid values for a measure.

    ``label`` names the measure in rejection reasons and ``audit_label`` in the quality report.
    """

    measure: str
    low: float
    high: float
    label: str
    audit_label: str

    @property
    def holds(self) -> str:
        """SQL predicate that checks the parsed measure is in range; null if the measure is null."""
        return f"({self.measure} >= {self.low}D AND {self.measure} <= {self.high}D)"


@dataclass(frozen=True)
class Feed:
    """Feed definition: fields in file order, numeric measures, valid ranges and accepted timestamp formats."""

    name: str
    fields: tuple[str, ...]
    measures: tuple[str, ...] = ()
    ranges: tuple[Range, ...] = ()
    time_formats: tuple[str, ...] = (STANDARD_TIMESTAMP_FORMAT,)

    @property
    def is_timed(self) -> bool:
        """Whether the feed contains timestamped observations rather than asset master data."""
        return "ts" in self.fields

    @property
    def text_fields(self) -> tuple[str, ...]:
        """Fields that remain strings after cleaning."""
        return tuple(
            name for name in self.fields if name != "ts" and name not in self.measures
        )

    @property
    def optional_measures(self) -> tuple[str, ...]:
        """Measures without a range check, which may be null in a valid row."""
        required = {valid_range.measure for valid_range in self.ranges}
        return tuple(name for name in self.measures if name not in required)

    @property
    def raw_schema(self) -> str:
        """DDL schema of the raw feed, with every field as a string."""
        return ", ".join(f"{name} STRING" for name in self.fields)

    @property
    def landed_schema(self) -> str:
        """DDL schema with the ingestion metadata columns followed by the raw fields."""
        return f"{LANDING_COLUMNS}, {self.raw_schema}"

    @property
    def clean_schema(self) -> str:
        """Typed DDL schema of the feed after cleaning."""
        types = {"ts": "TIMESTAMP", **dict.fromkeys(self.measures, "DOUBLE")}
        return ", ".join(f"{name} {types.get(name, 'STRING')}" for name in self.fields)


ASSETS = Feed(
    name="assets",
    fields=(
        "asset_id",
        "asset_name",
        "asset_type",
        "manufacturer",
        "installation_date",
        "site_id",
        "building_id",
        "parent_asset_id",
    ),
)

CONDITIONS = ("temperature", "humidity", "pressure", "vibration")
MEASURES = (*CONDITIONS, "power_consumption")

TELEMETRY = Feed(
    name="telemetry",
    fields=(
        "ts",
        "site_id",
        "building_id",
        "asset_id",
        "sensor_id",
        *MEASURES,
        "operating_mode",
    ),
    measures=MEASURES,
    # Operating ranges, in degrees Celsius and in kW.
    ranges=(
        Range("temperature", -50, 100, label="temperature", audit_label="temp"),
        Range("power_consumption", 0, 2000, label="power", audit_label="power"),
    ),
)

EVENTS = Feed(
    name="events",
    fields=("event_id", "ts", "asset_id", "event_type", "severity", "message"),
)

FEEDS = (ASSETS, TELEMETRY, EVENTS)
