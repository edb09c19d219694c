"""Cross-venue price dislocation: the spread between closing prices for the same candle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from chandlery.functions.amounts import exact_difference, exact_sum, mean_amount
from chandlery.schema import MARKET_CANDLE_KEY

BASIS_POINTS = 10_000


def compute_cross_venue_stats(candles: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Compute the min, max and mean close and total volume per pair, granularity and start time.

    ``venue_count`` counts rows, so two symbols on one venue count twice. Prices are compared
    without quote currency conversion. ``extra_aggs`` maps column names to additional aggregates.
    """
    return candles.groupBy(*MARKET_CANDLE_KEY).agg(
        count("*").alias("venue_count"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        mean_amount("close").alias("mean_close"),
        exact_sum("volume").alias("total_volume"),
        *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
    )


def dislocation(settled_candles: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Compute the closing price spread wherever at least two settled candles can be compared.

    Filter out forming candles first: comparing an intra-candle price with a final close produces a
    spurious spread. ``spread_bps`` is null unless the mean close is positive.
    """
    mean_close = col("mean_close")
    spread_bps = when(
        mean_close > 0, col("spread_abs").cast("double") / mean_close * BASIS_POINTS
    )
    return (
        compute_cross_venue_stats(settled_candles, **extra_aggs)
        .filter(col("venue_count") > 1)
        .withColumn("spread_abs", exact_difference("max_close", "min_close"))
        .select(
            *MARKET_CANDLE_KEY,
            "venue_count",
            "min_close",
            "max_close",
            "mean_close",
            "spread_abs",
            spread_bps.alias("spread_bps"),
            "total_volume",
            *extra_aggs,
        )
    )
