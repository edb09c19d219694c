"""Compare prices across venues and quote assets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from chandlery.functions.amounts import exact_difference, mean_amount
from chandlery.functions.time import utc_date
from chandlery.operators.candles import filter_hourly
from chandlery.operators.dedupe import deduplicate
from chandlery.operators.dislocation import BASIS_POINTS
from chandlery.operators.graph import shortest_paths
from chandlery.operators.joins import join_lookup
from chandlery.schema import MARKET_KEY, MARKET_CANDLE_KEY
from chandlery.storage.scratch import materialize
from chandlery.storage.table import create_small_df

DOLLAR = "USD"
PEGGED_COIN = "DOLQ"

# Spreads below this are floating-point error from converting equal prices and are treated as zero.
_TOLERANCE_BPS = 0.00001


def compute_peg_adjusted_dislocation(
    settled_candles: DataFrame, stablecoin: str = PEGGED_COIN
) -> DataFrame:
    """Compute dislocation for USD pairs, converting stablecoin-quoted closes to USD.

    The rate is the stablecoin's mean USD close on the same candle. Closes quoted in other assets,
    or missing a required rate, are excluded. Closes are pre-aggregated by quote asset, so the rate
    is joined to one row per pair and candle.
    """
    quote = col("quote_asset")
    aggregates = []
    for name, asset in (("plain", DOLLAR), ("pegged", stablecoin)):
        close = when(quote == asset, col("close"))
        stats = struct(
            F.count(close).alias("count"),
            F.sum(close).alias("total"),
            F.min(close).alias("least"),
            F.max(close).alias("greatest"),
        )
        aggregates.append(stats.alias(name))
    by_quote = (
        settled_candles.filter(
            col("asset_pair").endswith(f"-{DOLLAR}") & quote.isin(DOLLAR, stablecoin)
        )
        .filter(col("close") > 0)
        .withColumn("close", col("close").cast("double"))
        .groupBy(*MARKET_CANDLE_KEY)
        .agg(*aggregates)
    )
    usd = col("plain")
    pegged = col("pegged")
    rate = col("rate")
    rates = by_quote.filter(col("asset_pair") == f"{stablecoin}-{DOLLAR}").select(
        "granularity",
        "candle_start",
        try_divide(usd["total"], usd["count"]).alias("rate"),
    )

    converted_count = when(rate.isNull(), 0).otherwise(pegged["count"])
    venue_count = usd["count"] + converted_count
    mean_close = (
        zeroifnull(usd["total"]) + zeroifnull(pegged["total"] * rate)
    ) / venue_count
    max_close = greatest(usd["greatest"], pegged["greatest"] * rate)
    min_close = least(usd["least"], pegged["least"] * rate)
    spread = (max_close - min_close) / mean_close * BASIS_POINTS
    return (
        join_lookup(by_quote, rates, ["granularity", "candle_start"], "left")
        .filter(venue_count > 1)
        .select(
            *MARKET_CANDLE_KEY,
            venue_count.alias("venue_count"),
            converted_count.alias("converted_count"),
            mean_close.alias("mean_close"),
            when(spread < _TOLERANCE_BPS, 0.0).otherwise(spread).alias("spread_bps"),
        )
    )


def compute_daily_premiums(settled_candles: DataFrame) -> DataFrame:
    """Compute how often and by how much ``venue_a`` closed above ``venue_b`` per market and day.

    All closes of the two venues on the same candle are compared pairwise, without materializing
    the cross join: each close is compared with the other venue's count, minimum close and total
    excess over that minimum. Equal closes are pre-aggregated, so a window holds only the distinct
    prices at one timestamp, however many symbols share a pair.
    """
    venue = col("venue")
    close = col("close")
    count = col("count")
    candle_window = Window.partitionBy(*MARKET_CANDLE_KEY)
    venues_to_compare = F.filter("venues", lambda other: other <= venue)
    # Break ties by descending venue name, so that an equal close is not counted as above.
    venue_window = Window.partitionBy(*MARKET_CANDLE_KEY, "venue_a").orderBy(
        close.desc(), venue.desc()
    )
    running_window = venue_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = venue_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def when_venue_a(value: Column) -> Column:
        return when(venue == col("venue_a"), value)

    venue_a_stats = {
        "count_a": F.sum(when_venue_a(count)).over(full_window),
        "above": zeroifnull(F.sum(when_venue_a(count)).over(running_window)),
        "least_a": F.min(when_venue_a(close)).over(full_window),
    }
    close_diff = exact_difference("least_a", close).cast("double")
    premiums = (
        (col("count_a") * close_diff + col("excess_a"))
        / close.cast("double")
        * BASIS_POINTS
    )
    match_count = F.sum(count * col("count_a"))
    return (
        settled_candles.filter(close > 0)
        .groupBy(*MARKET_CANDLE_KEY, venue, close)
        .count()
        .withColumn("venues", collect_set(venue).over(candle_window))
        .select(
            *MARKET_CANDLE_KEY,
            venue,
            close,
            count,
            explode(venues_to_compare).alias("venue_a"),
        )
        .withColumns(venue_a_stats)
        .withColumn(
            "excess_a", F.sum(when_venue_a(-count * close_diff)).over(full_window)
        )
        .filter(col("venue_a") < venue)
        .withColumnRenamed("venue", "venue_b")
        .groupBy(
            *MARKET_KEY,
            utc_date("candle_start").alias("candle_date"),
            "venue_a",
            "venue_b",
        )
        .agg(
            match_count.alias("match_count"),
            F.sum(count * col("above")).alias("above_count"),
            (F.sum(count * premiums) / match_count).alias("mean_premium_bps"),
        )
    )


def get_latest_rates(settled_candles: DataFrame) -> DataFrame:
    """Return the mean close of the latest hourly candles per base and quote asset, as ``rate``."""
    asset_key = ("base_asset", "quote_asset")
    priced = filter_hourly(settled_candles).filter(
        (col("close") > 0) & isnotnull("base_asset")
    )
    rates = priced.groupBy(*asset_key, "candle_start").agg(
        mean_amount("close").alias("rate")
    )
    return deduplicate(rates, asset_key, [desc("candle_start")]).select(
        *asset_key, "rate"
    )


def compute_usd_prices(settled_candles: DataFrame) -> DataFrame:
    """Compute each asset's USD price along the shortest conversion path, or null if none exists."""
    rates = materialize(get_latest_rates(settled_candles), "rates")
    assets = rates.select(
        explode(array("base_asset", "quote_asset")).alias("node")
    ).distinct()
    paths = shortest_paths(rates, DOLLAR)
    priced = assets.filter(col("node") != DOLLAR).join(paths, "node", "left")
    usd_row = create_small_df(
        rates.sparkSession,
        [(DOLLAR, 0, None, 1.0)],
        "asset string, hops int, via_asset string, usd_price double",
    )
    return usd_row.union(priced.select("node", col("hops").cast("int"), "via", "gain"))
