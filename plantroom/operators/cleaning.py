"""Build the asset registry and split raw feeds into clean and rejected rows.

Each raw reading or event falls into exactly one category:

* *duplicate*, if an earlier row matches it on all feed fields. Missing values compare as equal, and
  measures are compared numerically where they can be parsed;
* *rejected*, if its asset is not registered, its timestamp is invalid, or a range-checked measure is
  unparseable or out of range;
* *clean* otherwise, regardless of how late it arrived.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantroom.feeds import ASSETS, EVENTS, TELEMETRY, Feed
from plantroom.functions.parsing import null_if_missing, to_instant, to_number
from plantroom.operators.bitmaps import has_few_rows
from plantroom.operators.relational import keep_first, lookup, with_columns_no_pushdown
from plantroom.operators.screening import (
    asset_hash,
    clean_hash,
    raw_hash,
    repeat_sieve,
    find_unknown_assets,
)
from plantroom.scratch import materialize, session_folder
from plantroom.session import run_concurrently


def nullify_missing_values(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace empty strings and missing-value markers with null. Values are not trimmed."""
    return df.withColumns({name: null_if_missing(name) for name in columns})


def build_asset_registry(raw_assets: DataFrame) -> DataFrame:
    """Keep the first row for each asset id. Its nulls are not filled from later rows."""
    assets_with_id = nullify_missing_values(raw_assets, ASSETS.fields).filter(
        "asset_id IS NOT NULL"
    )
    return keep_first(assets_with_id, ["asset_id"])


def get_rejected_assets(raw_assets: DataFrame) -> DataFrame:
    """Return asset rows that have no id, with their raw values and ``reasons`` set to ``missing_id``."""
    return raw_assets.filter(null_if_missing("asset_id").isNull()).withColumn(
        "reasons", F.lit("missing_id")
    )


def filter_registered_assets(df: DataFrame, assets: DataFrame) -> DataFrame:
    """Keep rows whose asset id exactly matches a registered id."""
    return lookup(df, assets.select("asset_id"), ["asset_id"], "left_semi")


def unparsed_column_names(measures: Iterable[str]) -> list[str]:
    """Return the names of the columns where ``parse_measures`` stores non-numeric text."""
    return [f"{name}_unreadable" for name in measures]


def parse_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Parse measures as numbers, keeping unparseable text in separate columns for deduplication."""
    unparsed_cols = dict(zip(measures, unparsed_column_names(measures)))
    parsed = df.withColumnsRenamed(unparsed_cols).withColumns(
        {name: to_number(unparsed_col) for name, unparsed_col in unparsed_cols.items()}
    )
    return parsed.withColumns(
        {
            unparsed_col: F.when(F.isnull(name), null_if_missing(unparsed_col))
            for name, unparsed_col in unparsed_cols.items()
        }
    )


def comparable_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Normalize raw rows, valid or not, so that duplicates match on the ``raw_dedup_keys`` columns."""
    text_cols = [name for name in feed.fields if name not in feed.measures]
    return parse_measures(nullify_missing_values(raw_df, text_cols), feed.measures)


def raw_dedup_keys(feed: Feed) -> list[str]:
    """Return the deduplication keys for the output of ``comparable_rows``."""
    return (
        [*feed.fields, *unparsed_column_names(feed.measures)]
        if feed.is_timed
        else ["asset_id"]
    )


def get_valid_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return typed rows with a valid timestamp and in-range measures. Duplicates and unknown assets are retained."""
    parsed = with_columns_no_pushdown(
        nullify_missing_values(raw_df, feed.text_fields), _parsed_value_exprs(feed)
    )
    valid_df = parsed.filter(
        " AND ".join(["ts IS NOT NULL", *(limit.holds for limit in feed.ranges)])
    )
    return parse_measures(valid_df, feed.optional_measures)


def valid_dedup_keys(feed: Feed) -> list[str]:
    """Return the deduplication keys for the output of ``get_valid_rows``."""
    return [*feed.fields, *unparsed_column_names(feed.optional_measures)]


def get_distinct_valid_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate the output of ``get_valid_rows``, keeping the first occurrence. The registry is not checked.

    When aggregating by asset, check the registry on the small aggregated result to save a shuffle of the feed.
    """
    return keep_first(get_valid_rows(raw_df, feed), valid_dedup_keys(feed))


def deduplicate_with_prefilter(
    raw_df: DataFrame,
    assets: DataFrame,
    feed: Feed,
    deduplicate: Callable[[DataFrame, DataFrame | None], DataFrame],
    existing_df: DataFrame | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Return the valid rows of registered assets that ``deduplicate`` keeps, given raw and existing clean rows.

    For a large feed, only rows that may be duplicates or have an unknown asset are shuffled. They are processed
    eagerly and materialized in the working ``folder``. All other rows are parsed without a shuffle each time
    the result is evaluated.
    """
    if has_few_rows(raw_df):
        return filter_registered_assets(deduplicate(raw_df, existing_df), assets)
    folder = folder or session_folder(raw_df.sparkSession, "cleaning")
    duplicate_filter, (unknown_ids, unknown_filter) = run_concurrently(
        raw_df.sparkSession,
        lambda: repeat_sieve(raw_df, feed, folder, existing_df),
        lambda: find_unknown_assets(raw_df, assets, folder),
    )
    flag_cols = ("_maybe_repeated", "_maybe_unknown")
    flagged = unknown_filter.mark(
        duplicate_filter.mark(raw_df, raw_hash(feed), flag_cols[0]),
        asset_hash(),
        flag_cols[1],
    )
    is_candidate = F.expr(" OR ".join(flag_cols))
    existing_candidates = (
        None
        if existing_df is None
        else duplicate_filter.catch(existing_df, clean_hash(feed))
    )
    deduplicated = deduplicate(
        flagged.filter(is_candidate).drop(*flag_cols), existing_candidates
    )
    registered = lookup(
        deduplicated,
        nullify_missing_values(unknown_ids, ["asset_id"]),
        ["asset_id"],
        "left_anti",
    )
    materialized = materialize(registered, f"{folder}/settled")
    return (
        get_valid_rows(flagged.filter(~is_candidate).drop(*flag_cols), feed)
        .selectExpr(*materialized.columns)
        .union(materialized)
    )


def clean_feed(
    raw_df: DataFrame, assets: DataFrame, feed: Feed, folder: str | None = None
) -> DataFrame:
    """Return the distinct valid rows of registered assets. See ``deduplicate_with_prefilter`` for ``folder``."""
    return deduplicate_with_prefilter(
        raw_df,
        assets,
        feed,
        lambda df, _: get_distinct_valid_rows(df, feed),
        folder=folder,
    )


def clean_rows(raw_df: DataFrame, assets: DataFrame, feed: Feed) -> DataFrame:
    """Return the feed's clean, typed rows. Columns other than feed fields come from the first occurrence."""
    return clean_feed(raw_df, assets, feed).selectExpr(*raw_df.columns)


def clean_telemetry(raw_df: DataFrame, assets: DataFrame) -> DataFrame:
    """Return the clean readings, keeping their reported site and building even if the registry differs."""
    return clean_rows(raw_df, assets, TELEMETRY)


def clean_events(raw_df: DataFrame, assets: DataFrame) -> DataFrame:
    """Return the clean events. Event id, type, severity and message are not validated."""
    return clean_rows(raw_df, assets, EVENTS)


def get_rejected_rows(
    raw_df: DataFrame, assets: DataFrame, feed: Feed, folder: str | None = None
) -> DataFrame:
    """Return rows that fail validation, including duplicates, with raw values and comma-separated ``reasons``.

    For a large feed, only rows that may fail are joined, and against the feed's unknown ids rather than the
    full registry. The prefilter that selects them is stored in the working ``folder``.
    """
    rules = {"unknown_asset": "_registered IS NULL", "invalid_time": "ts IS NULL"}
    for limit in feed.ranges:
        rules[f"{limit.label}_unreadable"] = f"{limit.measure} IS NULL"
        rules[f"{limit.label}_out_of_range"] = f"NOT {limit.holds}"
    reasons_sql = ", ".join(
        f"CASE WHEN {condition} THEN '{reason}' END"
        for reason, condition in rules.items()
    )

    parse_exprs = _parsed_value_exprs(feed)
    parsed = with_columns_no_pushdown(
        raw_df.selectExpr("*", *(f"{name} AS _raw_{name}" for name in parse_exprs)),
        parse_exprs,
    )
    if has_few_rows(raw_df):
        joined = lookup(
            parsed,
            assets.selectExpr("asset_id", "true AS _registered"),
            ["asset_id"],
            "left",
        )
    else:
        unknown_ids, unknown_filter = find_unknown_assets(
            raw_df, assets, folder or session_folder(raw_df.sparkSession, "rejects")
        )
        candidate_condition = " OR ".join(
            {**rules, "unknown_asset": "_maybe_unknown"}.values()
        )
        candidates = unknown_filter.mark(parsed, asset_hash(), "_maybe_unknown").filter(
            candidate_condition
        )
        joined = lookup(
            candidates,
            unknown_ids.selectExpr("asset_id", "true AS _unknown"),
            ["asset_id"],
            "left",
        )
        joined = joined.withColumn("_registered", F.when(F.isnull("_unknown"), True))
    return joined.filter(" OR ".join(rules.values())).selectExpr(
        *(
            f"_raw_{name} AS {name}" if name in parse_exprs else name
            for name in raw_df.columns
        ),
        f"concat_ws(',', {reasons_sql}) AS reasons",
    )


def deduplicate_raw_rows(
    raw_df: DataFrame, feed: Feed, order_by: Sequence[str] = ("ingest_seq",)
) -> DataFrame:
    """Keep the first occurrence of each raw row, valid or not, preserving its raw values."""
    dedup_keys = raw_dedup_keys(feed)
    normalized = comparable_rows(
        raw_df.selectExpr(*order_by, *feed.fields, "struct(*) AS _row"), feed
    )
    return keep_first(
        normalized.selectExpr(*dedup_keys, *order_by, "_row"), dedup_keys, order_by
    ).select("_row.*")


def rejected_rows(
    raw_df: DataFrame, assets: DataFrame, feed: Feed, folder: str | None = None
) -> DataFrame:
    """Return the deduplicated rows that fail validation, with their ``reasons``."""
    return deduplicate_raw_rows(get_rejected_rows(raw_df, assets, feed, folder), feed)


def _parsed_value_exprs(feed: Feed) -> dict[str, Column]:
    measure_exprs = {limit.measure: to_number(limit.measure) for limit in feed.ranges}
    return {"ts": to_instant("ts", feed.time_formats), **measure_exprs}
