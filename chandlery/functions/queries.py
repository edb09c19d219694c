"""Predefined queries that apply the column functions to a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from chandlery.functions.arithmetic import safe_add, safe_divide, safe_subtract
from chandlery.functions.geo import haversine_distance
from chandlery.functions.keys import surrogate_key
from chandlery.functions.text import slugify
from chandlery.functions.time import periods_between
from chandlery.functions.urls import url_host, url_parameter, url_path
from chandlery.operators.staging import stage_candles
from chandlery.sources.feeds import CINDER, KESTREL
from chandlery.sources.inputs import Inputs


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Generate surrogate keys for kestrel's raw rows with current and legacy null handling."""
    key_cols = ["_venue_symbol", "_granularity", "time", "close"]
    raw_df = Inputs(spark, folder).raw(KESTREL)
    return raw_df.select(
        *key_cols,
        surrogate_key(key_cols).alias("row_key"),
        surrogate_key(key_cols, null_as_empty=True).alias("legacy_key"),
    )


def null_safe_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the price sum, move, range and move-to-range ratio for cinder's raw candles."""
    raw_df = Inputs(spark, folder).raw(CINDER)
    return raw_df.select(
        "_venue_symbol",
        "_granularity",
        "time",
        "_batch_id",
        safe_add(["open", "high", "low", "close"], exact=True).alias("price_sum"),
        safe_subtract(["close", "open"], exact=True).alias("price_move"),
        safe_subtract(["high", "low"], exact=True).alias("price_range"),
    ).withColumn("move_share", safe_divide("price_move", "price_range"))


def route_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distance from each collector to the venue's gateway."""
    coordinate_cols = ("lat_1", "lon_1", "lat_2", "lon_2")
    routes_df = Inputs(spark, folder).feed_routes()
    return routes_df.select(
        "route_id",
        haversine_distance(*coordinate_cols, unit="mi").alias("miles"),
        haversine_distance(*coordinate_cols, unit="km").alias("km"),
    )


def request_url_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the host, path, and symbol and limit parameters from each request URL."""
    payloads_df = Inputs(spark, folder).payloads()
    return payloads_df.select(
        "payload_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        url_parameter("url", "symbol").alias("symbol_param"),
        url_parameter("url", "limit").alias("limit_param"),
    )


def slugify_pair_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the slug and row count for each pair name across all symbol map versions."""
    grouped_pairs = Inputs(spark, folder).pair_map_editions().groupBy("asset_pair")
    return grouped_pairs.agg(
        slugify("asset_pair").alias("slug"), count("*").alias("row_count")
    )


def load_delay_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Count the calendar periods between the start of each cinder candle and its latest load."""
    delay_cols = [
        periods_between(period, "candle_start", "_loaded_at").alias(
            f"{period}s_between"
        )
        for period in ("minute", "hour", "day", "month")
    ]
    staged_df = stage_candles({CINDER: Inputs(spark, folder).raw(CINDER)})
    return staged_df.select(
        "venue_symbol", "granularity", "candle_start", "_loaded_at", *delay_cols
    )
