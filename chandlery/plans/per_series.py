"""Incremental refresh of the fact table with a watermark per series.

This picks up lagging venues, daily candles and the history of new symbols, which a single global
watermark skips. Cost scales with the data that arrived since the last run: that run's watermarks
and pair map are kept in small state tables next to the fact table, and only hourly partitions
with candidate rows are read.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from chandlery.functions.time import add_periods
from chandlery.operators.candles import (
    candle_fact,
    build_time_partitioned_fact,
    get_latest_candle_keys,
)
from chandlery.operators.joins import join_lookup, split_by_bloom_filter
from chandlery.operators.staging import (
    deduplicate_by_time_range,
    latest_copies,
    normalize_valid_rows,
)
from chandlery.plans.fact import LOOKBACK_HOURS, refresh_fact
from chandlery.schema import (
    CANDLE_KEY,
    CANDLE_KEY_SCHEMA,
    CANDLE_TIME_KEY,
    PAIR_MAP_SCHEMA,
    SERIES_KEY,
    SYMBOL_KEY,
)
from chandlery.sources.feeds import RawTables
from chandlery.storage.files import HIGH_COMPRESSION_CODEC, Location
from chandlery.storage.scratch import materialize, release_materialized
from chandlery.storage.table import StoredTable


def refresh_per_series(
    table: StoredTable,
    raw: RawTables,
    pair_map: DataFrame,
    *,
    arrived: RawTables | None = None,
    lookback_hours: int = LOOKBACK_HOURS,
) -> None:
    """Upsert candles that start at most ``lookback_hours`` before their series' watermark.

    ``arrived`` must include every row of ``raw`` that the previous per-series run did not process.
    When it is provided, ``raw`` is fully scanned only for symbols with a new or changed mapping,
    or once after the lookback changes or another job writes to the fact table.
    """
    if lookback_hours < 0:
        raise ValueError(f"the lookback cannot be negative, but is {lookback_hours}")
    spark = table.spark
    state_folder = f"{table.folder}/_{table.name}_series"
    watermark_table = StoredTable(spark, state_folder, "marks", CANDLE_KEY_SCHEMA)
    previous_map_table = StoredTable(spark, state_folder, "pair_map", PAIR_MAP_SCHEMA)
    state_file = Location(spark, f"{state_folder}/last-run.json")
    previous_state = state_file.read_json()

    if not table.exists():
        refresh_fact(table, raw, pair_map)
        watermark_table.replace(get_latest_candle_keys(table.read()))
    elif arrived is None or previous_state != {
        "version": table.version(),
        "lookback": lookback_hours,
    }:
        watermark_table.replace(get_latest_candle_keys(table.read_or_empty()))
        _upsert_within_lookback(
            table, watermark_table, normalize_valid_rows(raw), pair_map, lookback_hours
        )
    else:
        incoming_df = normalize_valid_rows(arrived)
        previous_map = previous_map_table.read_or_empty()
        remapped_df = (
            pair_map.select(*previous_map.columns)
            .subtract(previous_map)
            .select(*SYMBOL_KEY)
        )
        if not remapped_df.isEmpty():
            incoming_df = incoming_df.union(
                join_lookup(normalize_valid_rows(raw), remapped_df, SYMBOL_KEY, "semi")
            )
        _upsert_within_lookback(
            table, watermark_table, incoming_df, pair_map, lookback_hours
        )
    previous_map_table.replace(pair_map)
    state_file.write_json({"version": table.version(), "lookback": lookback_hours})


def _upsert_within_lookback(
    table: StoredTable,
    watermark_table: StoredTable,
    incoming_df: DataFrame,
    pair_map: DataFrame,
    lookback_hours: int,
) -> None:
    """Upsert new or changed candles within each series' lookback, then advance the watermarks."""
    watermarks_df = watermark_table.read_or_empty()
    joined_df = join_lookup(
        incoming_df,
        watermarks_df.withColumnRenamed("candle_start", "_mark"),
        SERIES_KEY,
        "left",
    )
    is_new = isnull("_mark") | (col("candle_start") > col("_mark"))
    is_in_window = is_new | (
        col("candle_start") >= add_periods("hour", -lookback_hours, "_mark")
    )
    candidates_df = joined_df.filter(is_in_window).select(
        *incoming_df.columns, is_new.alias("_is_new")
    )
    candidates_df = materialize(
        deduplicate_by_time_range(candidates_df), "candidates", HIGH_COMPRESSION_CODEC
    )

    # Candles past their series' watermark cannot be in the table yet, so only look up the others.
    new_df = candidates_df.filter("_is_new").drop("_is_new")
    revised_df = _get_changed_rows(
        table, candidates_df.filter("NOT _is_new").drop("_is_new"), pair_map
    )
    revised_df = materialize(
        revised_df.repartitionByRange(*CANDLE_TIME_KEY),
        "revised",
        HIGH_COMPRESSION_CODEC,
    )
    changes_df = build_time_partitioned_fact(new_df, pair_map).unionByName(revised_df)
    table.amend(
        revised_df.select(*CANDLE_KEY), changes_df, table.partitions_of(changes_df)
    )

    watermark_table.replace(
        get_latest_candle_keys(watermarks_df.union(changes_df.select(*CANDLE_KEY)))
    )
    release_materialized(candidates_df, revised_df)


def _get_changed_rows(
    table: StoredTable, candles_df: DataFrame, pair_map: DataFrame
) -> DataFrame:
    """Return the fact rows to insert or update. A newer stored record takes precedence."""
    keys_df = candles_df.select(*CANDLE_KEY)
    stored_df = table.read_or_empty(table.partitions_of(candles_df))
    possible_matches_df, _ = split_by_bloom_filter(stored_df, keys_df)
    matched_df = possible_matches_df.join(keys_df, list(CANDLE_KEY), "semi").select(
        *stored_df.columns
    )
    latest_df = latest_copies(matched_df.select(*candles_df.columns).union(candles_df))
    return candle_fact(latest_df, pair_map).subtract(matched_df)
