"""Ingestion metrics from the raw tables: revisions, delays and duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from chandlery.functions.time import periods_between, utc_date
from chandlery.operators.candles import filter_hourly
from chandlery.schema import (
    AMOUNT_COLUMNS,
    CANDLE_KEY,
    CANDLE_SORT_KEY,
    LOAD_COLUMNS,
    SERIES_KEY,
)

_MICROS_IN_HOUR = 3_600_000_000
# HLL sketches with 2**14 registers have a 0.8% standard error and are near exact at low cardinality.
_HLL_LG_CONFIG_K = 14


def summarize_candle_history(loaded_candles: DataFrame) -> DataFrame:
    """Summarize each candle's row count (``landings``), ``versions``, and first and last load.

    ``final_since`` is when the latest row's amounts were first loaded. Both aggregations combine
    rows before the shuffle, so this scales to any number of duplicates per candle.
    """
    packed = loaded_candles.select(
        *CANDLE_KEY,
        struct(*AMOUNT_COLUMNS).alias("amounts"),
        struct(*LOAD_COLUMNS).alias("load"),
    )
    earliest = F.min("load").alias("earliest")
    latest = F.max("load").alias("latest")
    versions = packed.groupBy(*CANDLE_SORT_KEY, "amounts").agg(
        count("*").alias("landings"),
        struct(earliest, "amounts").alias("as_first"),
        struct(latest, "amounts", earliest).alias("as_last"),
    )
    candles = versions.groupBy(*CANDLE_SORT_KEY).agg(
        F.sum("landings").alias("landings"),
        count("*").alias("versions"),
        F.min("as_first").alias("first"),
        F.max("as_last").alias("last"),
    )
    return candles.select(
        *CANDLE_KEY,
        "landings",
        "versions",
        col("first.earliest._loaded_at").alias("first_loaded_at"),
        col("first.amounts.close").alias("first_close"),
        col("last.latest._loaded_at").alias("last_loaded_at"),
        col("last.amounts.close").alias("last_close"),
        col("last.earliest._loaded_at").alias("final_since"),
    )


def find_revised_candles(loaded_candles: DataFrame) -> DataFrame:
    """Return the candles whose amounts changed between loads."""
    return (
        summarize_candle_history(loaded_candles)
        .filter(col("versions") > 1)
        .drop("final_since")
    )


def compute_lookback_coverage(
    loaded_candles: DataFrame, max_hours: int = 48
) -> DataFrame:
    """Compute the fraction of each venue's hourly candles that were final within each lookback."""
    delay_micros = periods_between("microsecond", "candle_start", "final_since")
    delay_hours = ceil(delay_micros / _MICROS_IN_HOUR)
    delay = least(greatest(delay_hours, lit(1)), lit(max_hours + 1))
    delays = (
        summarize_candle_history(filter_hourly(loaded_candles))
        .groupBy("venue", delay.alias("delay"))
        .count()
    )
    covered_count = when(col("delay") <= col("lookback_hours"), col("count")).otherwise(
        0
    )
    return (
        delays.withColumn("lookback_hours", explode(sequence(lit(1), lit(max_hours))))
        .groupBy("venue", "lookback_hours")
        .agg(
            F.sum("count").alias("candle_count"),
            F.sum(covered_count).alias("covered_count"),
        )
        .withColumn("covered_share", col("covered_count") / col("candle_count"))
    )


def summarize_loaded_batches(raw_rows: DataFrame) -> DataFrame:
    """Return the row count and the minimum and maximum epoch per series and batch."""
    return raw_rows.groupBy(*SERIES_KEY, "_batch_id").agg(
        count("*").alias("row_count"),
        F.min("epoch").alias("first_epoch"),
        F.max("epoch").alias("last_epoch"),
    )


def estimate_distinct_candles(raw_rows: DataFrame) -> DataFrame:
    """Count rows and estimate distinct candles per venue and load date.

    A null date marks the venue total, which merges the daily sketches so that each row is read and
    hashed only once.
    """
    candle_hash = xxhash64("venue_symbol", "granularity", "epoch")
    daily = (
        raw_rows.filter(isnotnull("epoch"))
        .groupBy("venue", utc_date("_loaded_at").alias("load_date"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(candle_hash, _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    return daily.groupingSets(
        [["venue", "load_date"], ["venue"]], "venue", "load_date"
    ).agg(
        F.sum("rows").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_candles"),
    )
