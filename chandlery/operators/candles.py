"""Candle fact table: staged candles from all venues, with their asset pair and a surrogate key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from chandlery.functions.keys import surrogate_key
from chandlery.operators.joins import join_lookup
from chandlery.operators.layout import estimate_memory_bytes
from chandlery.schema import (
    CANDLE_KEY,
    CANDLE_TIME_KEY,
    DEDUP_ORDER,
    SERIES_KEY,
    SYMBOL_KEY,
    UNIFIED_COLUMNS,
)
from chandlery.storage.scratch import materialize

BROADCAST_MAP_BYTES = 2**27


def attach_pairs(staged: DataFrame, pair_map: DataFrame) -> DataFrame:
    """Join candles to their asset pair, base and quote. Unmapped symbols are dropped."""
    return join_lookup(staged, pair_map, SYMBOL_KEY).select(*UNIFIED_COLUMNS)


def attach_pairs_time_partitioned(staged: DataFrame, pair_map: DataFrame) -> DataFrame:
    """Apply ``attach_pairs`` while keeping the candles range-partitioned by time.

    ``pair_map`` is broadcast if its estimated size is at most ``BROADCAST_MAP_BYTES``. The candles
    are shuffled only when it is larger.
    """
    if estimate_memory_bytes(pair_map) <= BROADCAST_MAP_BYTES:
        return attach_pairs(staged, broadcast(pair_map))
    return attach_pairs(staged, pair_map).repartitionByRange(*CANDLE_TIME_KEY)


def with_fact_key(candles: DataFrame) -> DataFrame:
    """Prepend the surrogate key ``ohlc_key``, a hash of the series key and candle start."""
    return candles.select(surrogate_key(CANDLE_KEY).alias("ohlc_key"), "*")


def candle_fact(staged: DataFrame, pair_map: DataFrame) -> DataFrame:
    """Build fact rows from staged candles, including candles that are still forming."""
    return with_fact_key(attach_pairs(staged, pair_map))


def build_time_partitioned_fact(staged: DataFrame, pair_map: DataFrame) -> DataFrame:
    """Build the same rows as ``candle_fact`` while keeping them range-partitioned by time."""
    return with_fact_key(attach_pairs_time_partitioned(staged, pair_map))


def filter_hourly(df: DataFrame) -> DataFrame:
    """Filter to rows with one-hour granularity."""
    return df.filter(col("granularity") == "1h")


def get_latest_candle_keys(candles: DataFrame) -> DataFrame:
    """Return the key of the latest candle in each series."""
    return candles.groupBy(*SERIES_KEY).agg(F.max("candle_start").alias("candle_start"))


def filter_settled(
    candles: DataFrame, latest_keys: DataFrame | None = None
) -> DataFrame:
    """Drop the latest candle in each series, since it may still be forming.

    This is based on candle order, not wall-clock time, so the last candle of a discontinued series
    never settles. Pass ``latest_keys`` from ``get_latest_candle_keys`` when ``candles`` contains
    only part of each series.

    No series is sorted or collected in one task. The anti join uses the full candle key, so it has
    no hot keys and reuses the partitioning from staging.
    """
    latest_keys = (
        get_latest_candle_keys(candles) if latest_keys is None else latest_keys
    )
    return candles.join(latest_keys, list(CANDLE_KEY), "anti").select(*candles.columns)


def filter_settled_from_storage(candles: DataFrame) -> DataFrame:
    """Apply ``filter_settled`` to candles read directly from files.

    The latest keys are materialized first so that Spark knows whether they are small enough to
    broadcast before it shuffles all the candles.
    """
    return filter_settled(
        candles, materialize(get_latest_candle_keys(candles), "newest")
    )


def get_latest_candles(candles: DataFrame) -> DataFrame:
    """Return the most recently loaded version of the latest candle in each series.

    This is a single aggregation, so it works on raw data with duplicates, staged data and streams.
    """
    versions = candles.select(
        *SERIES_KEY, struct("candle_start", *DEDUP_ORDER).alias("copy")
    )
    return (
        versions.groupBy(*SERIES_KEY)
        .agg(F.max("copy").alias("copy"))
        .select(*SERIES_KEY, "copy.*")
    )


def get_latest_closes(latest_candles: DataFrame, pair_map: DataFrame) -> DataFrame:
    """Return the latest close of each mapped series, given the output of ``get_latest_candles``."""
    mapped = join_lookup(latest_candles, pair_map, SYMBOL_KEY)
    return mapped.select(
        *SERIES_KEY, "asset_pair", "candle_start", "close", "_loaded_at"
    )
