"""Data-quality checks on the raw feeds.

Every check runs on all raw rows, including duplicates, and one row can fail several checks. The audit
only reports on the input; it does not affect which rows are loaded.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantroom.feeds import TELEMETRY, Feed
from plantroom.functions.clock import HOUR, seconds_between
from plantroom.functions.parsing import (
    null_if_missing,
    strip_white_space,
    to_instant,
    to_number,
)
from plantroom.operators.bitmaps import has_few_rows
from plantroom.operators.cleaning import (
    comparable_rows,
    filter_registered_assets,
    nullify_missing_values,
    parse_measures,
    raw_dedup_keys,
    unparsed_column_names,
)
from plantroom.operators.ordering import with_load_order_number
from plantroom.operators.relational import (
    keep_first,
    lookup,
    global_aggregate,
    with_columns_no_pushdown,
)
from plantroom.operators.screening import raw_hash, repeat_sieve
from plantroom.scratch import materialize, temporary_folder
from plantroom.session import scaled_shuffle_partitions

LATE_AFTER_HOURS = 24
SAMPLE_SIZE = 5
LATE_CHECK = "late_arriving"
MISSING_PREFIX = "missing_values."


def union_feed_results(results: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union the per-feed results of one check, adding a leading ``feed`` column."""
    return reduce(
        DataFrame.union,
        (df.selectExpr(f"'{feed.name}' AS feed", "*") for feed, df in results.items()),
    )


def record_count(raw_df: DataFrame) -> DataFrame:
    """Return a single row with the feed's row count as ``total_records``."""
    return raw_df.agg(F.count("*").alias("total_records"))


def null_profile(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Count missing values per field, including fields with a count of zero."""
    counts = nullify_missing_values(raw_df, feed.fields).selectExpr(
        *(f"count_if({name} IS NULL) AS {name}" for name in feed.fields)
    )
    return counts.unpivot([], list(feed.fields), "field", "missing_rows")


def find_duplicate_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per duplicate group: equal records, or rows sharing an id in the asset feed.

    For large telemetry or event feeds, only rows that share a hash are compared field by field.
    """
    if not feed.is_timed or has_few_rows(raw_df):
        return _duplicate_groups(raw_df, feed)
    with temporary_folder(raw_df.sparkSession, "duplicates") as folder:
        candidates = repeat_sieve(raw_df, feed, folder).catch(raw_df, raw_hash(feed))
        # Size the shuffle for the full input: if a feed was delivered twice, every row is a candidate.
        with scaled_shuffle_partitions(raw_df.sparkSession, raw_df.count()):
            return materialize(_duplicate_groups(candidates, feed))


def _duplicate_groups(raw_df: DataFrame, feed: Feed) -> DataFrame:
    groups = (
        comparable_rows(raw_df, feed)
        .groupBy(*raw_dedup_keys(feed))
        .agg(
            F.min("ingest_seq").alias("first_seq"),
            F.max("ingest_seq").alias("last_seq"),
            (F.count("*") - 1).alias("surplus_rows"),
        )
    )
    return groups.filter("surplus_rows > 0").select(
        "first_seq", "last_seq", "asset_id", "surplus_rows"
    )


def count_duplicates(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return a single row with the ``duplicates`` count, which excludes the first row of each group."""
    return find_duplicate_rows(raw_df, feed).selectExpr(
        "coalesce(sum(surplus_rows), 0) AS duplicates"
    )


def find_unknown_asset_rows(raw_df: DataFrame, assets: DataFrame) -> DataFrame:
    """Return rows whose asset id is missing, or is not in the registry after trimming whitespace.

    Cleaning does not trim ids, so a padded id passes this check but is still dropped during cleaning.
    """
    trimmed = with_columns_no_pushdown(
        nullify_missing_values(raw_df, ["asset_id"]),
        {"_stripped": strip_white_space("asset_id")},
    )
    return lookup(
        trimmed, assets.selectExpr("asset_id AS _stripped"), ["_stripped"], "left_anti"
    ).drop("_stripped")


def count_unknown_assets(raw_df: DataFrame, assets: DataFrame) -> DataFrame:
    """Return each unknown asset id, untrimmed, with its ``row_count`` and ``first_seq``."""
    id_counts = raw_df.groupBy(null_if_missing("asset_id").alias("asset_id")).agg(
        F.count("*").alias("row_count"), F.min("ingest_seq").alias("first_seq")
    )
    return find_unknown_asset_rows(id_counts, assets)


def rank_by_first_seen(unknown_counts: DataFrame) -> DataFrame:
    """Add ``seen_order``, a 1-based rank by first occurrence, to the output of ``count_unknown_assets``."""
    ranked = with_load_order_number(unknown_counts, "seen_order", sequence="first_seq")
    return ranked.select("seen_order", *unknown_counts.columns)


def invalid_timestamp_rows(raw_df: DataFrame) -> DataFrame:
    """Return rows without a valid timestamp, with a ``reason`` of ``missing`` or ``unparseable``."""
    invalid_rows = nullify_missing_values(
        raw_df.filter(to_instant("ts").isNull()), ["asset_id", "ts"]
    )
    return invalid_rows.selectExpr(
        "ingest_seq",
        "asset_id",
        "ts AS ts_text",
        "if(ts IS NULL, 'missing', 'unparseable') AS reason",
    )


def find_range_outliers(raw_df: DataFrame, feed: Feed = TELEMETRY) -> DataFrame:
    """Return one row per raw row and out-of-range measure. Unparseable values are not outliers."""
    parsed = with_columns_no_pushdown(
        raw_df, {limit.measure: to_number(limit.measure) for limit in feed.ranges}
    )
    outlier_rows = parsed.filter(
        " OR ".join(f"NOT {limit.holds}" for limit in feed.ranges)
    )
    stack_args = ", ".join(
        f"'{limit.measure}', if({limit.holds}, NULL, {limit.measure})"
        for limit in feed.ranges
    )
    return (
        nullify_missing_values(outlier_rows, ["asset_id", "ts"])
        .selectExpr("*", f"stack({len(feed.ranges)}, {stack_args}) AS (measure, value)")
        .filter("value IS NOT NULL")
        .selectExpr("ingest_seq", "measure", "asset_id", "ts AS ts_text", "value")
    )


def late_arrivals(raw_df: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Return rows more than ``hours`` older than the latest valid timestamp in the input.

    This measures age within the input, not arrival order, so most of a long history is flagged as late.
    """
    timestamped = _with_parsed_timestamp(raw_df).withColumn(
        "newest_ts", _max_timestamp(raw_df)
    )
    with_lag = timestamped.withColumn(
        "seconds_behind", seconds_between("ts", "newest_ts").cast("bigint")
    )
    return with_lag.filter(F.col("seconds_behind") > hours * HOUR).select(
        "ingest_seq", "asset_id", "ts", "ts_text", "seconds_behind"
    )


def get_max_timestamp_per_batch(raw_df: DataFrame) -> DataFrame:
    """Return the latest valid timestamp in each landed batch."""
    return raw_df.groupBy("landed_at").agg(
        F.max(to_instant("ts")).alias("batch_newest_ts")
    )


def find_late_rows_in_batch(
    raw_df: DataFrame, newest: DataFrame, hours: int = LATE_AFTER_HOURS
) -> DataFrame:
    """Return rows more than ``hours`` older than their batch's timestamp from ``get_max_timestamp_per_batch``."""
    return (
        lookup(_with_parsed_timestamp(raw_df), newest, ["landed_at"])
        .filter(seconds_between("ts", "batch_newest_ts") > hours * HOUR)
        .select("ingest_seq", "landed_at", "asset_id", "ts", "batch_newest_ts")
    )


def is_delayed(hours: int = LATE_AFTER_HOURS) -> Column:
    """Return a predicate for clean rows that landed more than ``hours`` after their event time."""
    return seconds_between("ts", "landed_at") > hours * HOUR


def outlier_checks(feed: Feed = TELEMETRY) -> dict[str, str]:
    """Map each measure to the name of its outlier check in samples and reports."""
    return {limit.measure: f"outlier_{limit.audit_label}" for limit in feed.ranges}


def sample_violations(
    raw_df: DataFrame, size: int = SAMPLE_SIZE, feed: Feed = TELEMETRY
) -> DataFrame:
    """Return the first ``size`` rows, in file order, flagged by each outlier check and the late-arrival check."""
    when_clauses = " ".join(
        f"WHEN '{measure}' THEN '{check}'"
        for measure, check in outlier_checks(feed).items()
    )
    sample_cols = ("ingest_seq", "ts_text", "asset_id")
    outliers = find_range_outliers(raw_df, feed).selectExpr(
        f"CASE measure {when_clauses} END AS check_name", *sample_cols, "value"
    )
    late_rows = late_arrivals(raw_df).orderBy("ingest_seq").limit(size)
    violations = outliers.union(
        late_rows.selectExpr(f"'{LATE_CHECK}'", *sample_cols, "double(NULL)")
    )
    # Spark applies the rank limit within each task before the shuffle.
    rank = F.row_number().over(Window.partitionBy("check_name").orderBy("ingest_seq"))
    return violations.select(
        "check_name", rank.alias("sample_no"), *sample_cols, "value"
    ).filter(F.col("sample_no") <= size)


def feed_metrics(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return all audit counts that depend only on this feed, as ``metric`` and ``value`` rows."""
    if feed.is_timed:
        return _unpivot_metrics(_observation_counts(raw_df, feed))
    missing_counts = null_profile(raw_df, feed).selectExpr(
        f"'{MISSING_PREFIX}' || field", "missing_rows"
    )
    return (
        _unpivot_metrics(record_count(raw_df))
        .union(_unpivot_metrics(count_duplicates(raw_df, feed)))
        .union(missing_counts)
    )


def missing_values_by_asset(
    raw_df: DataFrame, assets: DataFrame, feed: Feed = TELEMETRY
) -> DataFrame:
    """Count missing and non-numeric raw values per registered asset and measure."""
    unparsed_cols = dict(zip(feed.measures, unparsed_column_names(feed.measures)))
    counts = (
        parse_measures(raw_df, feed.measures)
        .groupBy("asset_id")
        .agg(
            F.count("*").alias("total_rows"),
            *(
                F.expr(
                    f"struct(count({name}) AS numbers, count({unparsed_col}) AS unreadable) AS {name}"
                )
                for name, unparsed_col in unparsed_cols.items()
            ),
        )
    )
    per_measure = filter_registered_assets(counts, assets).unpivot(
        ["asset_id", "total_rows"], list(unparsed_cols), "measure", "found"
    )
    return per_measure.selectExpr(
        "asset_id",
        "measure",
        "total_rows",
        "total_rows - found.numbers - found.unreadable AS missing_rows",
        "found.unreadable AS non_numeric_rows",
    )


def reconcile_batches(raw_df: DataFrame, assets: DataFrame, feed: Feed) -> DataFrame:
    """Count raw, duplicate, rejected, clean and delayed rows per batch. Duplicates are detected across batches."""
    deduplicated = keep_first(
        comparable_rows(raw_df, feed), raw_dedup_keys(feed)
    ).withColumn("ts", to_instant("ts"))
    joined = lookup(
        deduplicated,
        assets.selectExpr("asset_id", "true AS registered"),
        ["asset_id"],
        "left",
    )
    is_clean = F.expr(
        " AND ".join(
            ["registered", "ts IS NOT NULL", *(limit.holds for limit in feed.ranges)]
        )
    )
    outcome_counts = joined.groupBy("landed_at").agg(
        F.count("*").alias("original_rows"),
        F.count_if(is_clean).alias("clean_rows"),
        F.count_if(is_clean & is_delayed()).alias("delayed_rows"),
    )
    raw_counts = raw_df.groupBy("landed_at").agg(F.count("*").alias("raw_rows"))
    return (
        raw_counts.join(outcome_counts, "landed_at", "left")
        .fillna(0)
        .selectExpr(
            "landed_at",
            "raw_rows",
            "raw_rows - original_rows AS repeat_rows",
            "original_rows - clean_rows AS rejected_rows",
            "clean_rows",
            "delayed_rows",
        )
    )


def find_location_mismatches(readings: DataFrame, assets: DataFrame) -> DataFrame:
    """Return locations in an asset's clean readings that differ from its registered location.

    A mismatch means the asset's energy and events are attributed to different locations. A null site
    or building in a reading is not a mismatch.
    """
    reported = readings.groupBy(
        "asset_id",
        F.col("site_id").alias("reported_site_id"),
        F.col("building_id").alias("reported_building_id"),
    ).agg(
        F.count("*").alias("reading_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    registered = assets.selectExpr(
        "asset_id", "site_id AS registry_site_id", "building_id AS registry_building_id"
    )
    mismatch_conditions = (
        f"reported_{name} IS NOT NULL AND reported_{name} IS DISTINCT FROM registry_{name}"
        for name in ("site_id", "building_id")
    )
    location_cols = (
        "reported_site_id",
        "reported_building_id",
        "registry_site_id",
        "registry_building_id",
    )
    mismatches = lookup(reported, registered, ["asset_id"]).filter(
        " OR ".join(mismatch_conditions)
    )
    return mismatches.select(
        "asset_id", *location_cols, "reading_count", "first_ts", "last_ts"
    )


def _observation_counts(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Compute a timed feed's audit counts. All but duplicates share one aggregation that shuffles no input rows."""
    unparsed_cols = dict(zip(feed.measures, unparsed_column_names(feed.measures)))
    checks = {"invalid_timestamps_count": "instant IS NULL"}
    for limit in feed.ranges:
        checks[f"{limit.audit_label}_outliers_count"] = f"NOT {limit.holds}"
    if feed.name == TELEMETRY.name:
        checks[f"{LATE_CHECK}_count"] = (
            f"unix_seconds(newest) - unix_seconds(instant) > {LATE_AFTER_HOURS * HOUR}"
        )
    for name in feed.fields:
        checks[MISSING_PREFIX + name] = (
            f"{name} IS NULL AND {unparsed_cols.get(name, name)} IS NULL"
        )

    normalized = comparable_rows(raw_df, feed).withColumns(
        {"instant": to_instant("ts"), "newest": _max_timestamp(raw_df)}
    )
    counts = normalized.selectExpr(
        "count(*) AS total_records",
        *(
            f"count_if({condition}) AS `{metric}`"
            for metric, condition in checks.items()
        ),
    )
    duplicate_count = count_duplicates(raw_df, feed).scalar().alias("duplicates")
    return counts.select(
        "total_records", duplicate_count, *(f"`{metric}`" for metric in checks)
    )


def _unpivot_metrics(counts: DataFrame) -> DataFrame:
    return counts.unpivot([], None, "metric", "value").fillna(0)


def _with_parsed_timestamp(raw_df: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(
        nullify_missing_values(raw_df, ["asset_id"]).withColumn("ts_text", F.col("ts")),
        {"ts": to_instant("ts")},
    )


def _max_timestamp(raw_df: DataFrame) -> Column:
    return global_aggregate(raw_df, F.max(to_instant("ts")))
