"""Reports on the spreads in the dislocation table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lag,
    lit,
    log1p,
    percentile_approx,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from chandlery.functions.amounts import exact_difference
from chandlery.functions.arithmetic import width_bucket
from chandlery.functions.columns import case_when
from chandlery.functions.time import add_periods, utc_date
from chandlery.operators.dedupe import top_per_group
from chandlery.operators.dislocation import dislocation
from chandlery.schema import AMOUNT_TYPE, GRANULARITY_SECONDS, MARKET_KEY

# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 10_000


def rounded_spread() -> Column:
    """Round ``spread_bps`` to six decimals so floating-point error cannot affect ties or buckets."""
    return F.round("spread_bps", 6)


def compute_log_spreads(spreads: DataFrame) -> DataFrame:
    """Log-transform non-null spreads into ``level`` so that a single outlier does not dominate."""
    non_null = spreads.filter(isnotnull("spread_bps"))
    return non_null.select(
        "asset_pair", "candle_start", log1p("spread_bps").alias("level")
    )


def compute_histogram(
    spreads: DataFrame, max_bps: float = 100, num_buckets: int = 20
) -> DataFrame:
    """Count candles per granularity and equal-width spread bucket."""
    bucket = width_bucket(rounded_spread(), 0, max_bps, num_buckets).alias("bucket")
    return spreads.groupBy("granularity", bucket).agg(count("*").alias("candle_count"))


def estimate_daily_quantiles(
    spreads: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate spread percentiles per granularity and day using mergeable sketches."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("spread_bps", probabilities, _QUANTILE_ACCURACY)
    return (
        spreads.filter(isnotnull("spread_bps"))
        .groupBy("granularity", utc_date("candle_start").alias("candle_date"))
        .agg(
            count("*").alias("candle_count"),
            *[
                estimates[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ],
        )
    )


def summarize_spreads(fact: DataFrame, spreads: DataFrame) -> DataFrame:
    """Return total and comparable candle counts and the mean and maximum spread per market.

    The row with null keys is the grand total.
    """
    candle_counts = fact.groupBy(*MARKET_KEY).agg(count("*").alias("candles"))
    spread_stats = spreads.groupBy(*MARKET_KEY).agg(
        count("*").alias("comparable"),
        count("spread_bps").alias("known"),
        F.sum("spread_bps").alias("total"),
        F.max("spread_bps").alias("greatest"),
    )
    combined = candle_counts.unionByName(spread_stats, allowMissingColumns=True)
    aggregates = [
        zeroifnull(F.sum("candles")).alias("candle_count"),
        zeroifnull(F.sum("comparable")).alias("comparable_count"),
        try_divide(F.sum("total"), F.sum("known")).alias("mean_spread_bps"),
        F.max("greatest").alias("max_spread_bps"),
    ]
    per_market = combined.groupBy(*MARKET_KEY).agg(*aggregates)
    return per_market.unionByName(combined.agg(*aggregates), allowMissingColumns=True)


def find_widest_spreads(settled_candles: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each market's widest spreads, with the venues that closed lowest and highest.

    Spread ties are broken by earliest candle, and venue ties by ascending name.
    """

    def venue_with_min(value: Column) -> Column:
        return F.min(when(isnotnull("close"), struct(value, "venue")))["venue"]

    low_venue = venue_with_min(col("close"))
    high_venue = venue_with_min(exact_difference(lit(0).cast(AMOUNT_TYPE), "close"))
    spreads = dislocation(settled_candles, low_venue=low_venue, high_venue=high_venue)
    order_by = [rounded_spread().desc(), "candle_start"]
    top_spreads = top_per_group(
        spreads.filter(isnotnull("spread_bps")), MARKET_KEY, order_by, top_n
    )
    return top_spreads.select(
        *MARKET_KEY, "position", "candle_start", "spread_bps", "low_venue", "high_venue"
    )


def find_spread_episodes(spreads: DataFrame, threshold_bps: float = 10) -> DataFrame:
    """Find runs of consecutive candles whose spread is at least the threshold.

    Granularities of unknown duration are excluded. Runs are first found within each day. Only those
    within one candle interval of midnight are then merged across days, so no single task processes
    an entire market.
    """
    step = col("step")
    candles = spreads.filter(
        col("granularity").isin(*GRANULARITY_SECONDS)
        & (rounded_spread() >= threshold_bps)
    ).select(
        *MARKET_KEY,
        case_when("granularity", GRANULARITY_SECONDS).alias("step"),
        col("candle_start").alias("first_start"),
        col("candle_start").alias("last_start"),
        lit(1).alias("candle_count"),
        col("spread_bps").alias("peak_spread_bps"),
    )
    day = utc_date("first_start")
    prev_step_day = utc_date(add_periods("second", -step, "first_start"))
    next_step_day = utc_date(add_periods("second", step, "last_start"))
    return _merge_adjacent_runs(
        _merge_adjacent_runs(candles, day), when(prev_step_day == next_step_day, day)
    ).drop("step")


def _merge_adjacent_runs(runs: DataFrame, partition_key: Column) -> DataFrame:
    """Merge runs at most one candle interval apart within each market and partition."""
    window = Window.partitionBy(*MARKET_KEY, "scope").orderBy("first_start")
    expected_start = add_periods("second", col("step"), lag("last_start").over(window))
    return (
        runs.withColumn("scope", partition_key)
        .withColumn("after_break", col("first_start") > expected_start)
        .withColumn("episode", count_if("after_break").over(window))
        .groupBy(*MARKET_KEY, "scope", "step", "episode")
        .agg(
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            F.sum("candle_count").alias("candle_count"),
            F.max("peak_spread_bps").alias("peak_spread_bps"),
        )
        .drop("scope", "episode")
    )
