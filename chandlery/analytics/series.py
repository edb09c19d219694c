"""Time series operations on candles: coverage, gap filling, resampling and returns."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    sqrt,
    struct,
    when,
)

from chandlery.functions.amounts import exact_difference, exact_sum
from chandlery.functions.time import (
    add_periods,
    floor_time,
    is_within,
    periods_between,
    utc_date,
)
from chandlery.operators.candles import filter_hourly
from chandlery.operators.ordering import apply_lookback_window
from chandlery.operators.spine import date_spine
from chandlery.schema import (
    AMOUNT_COLUMNS,
    CANDLE_KEY,
    GRANULARITY_SECONDS,
    SERIES_KEY,
    SYMBOL_KEY,
)


def compute_hourly_coverage(
    fact: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Count the hourly candles and distinct pairs for every hour in ``[start, end)``."""
    counts = (
        filter_hourly(fact)
        .filter(is_within("candle_start", start, end))
        .groupBy(col("candle_start").alias("date_hour"))
        .agg(
            count("*").alias("candle_count"),
            count_distinct("asset_pair").alias("pair_count"),
        )
    )
    spine = date_spine(fact.sparkSession, "hour", start, end)
    return spine.join(counts, "date_hour", "left").fillna(
        0, ["candle_count", "pair_count"]
    )


def fill_gaps(fact: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Forward-fill missing closes in each hourly series within ``[start, end)``.

    A series runs from its first close to its last. ``source_start`` identifies the candle a close
    came from. Only hour-aligned candles are used, so a window has at most one row per hour.
    """
    candle_start = col("candle_start")
    is_hour_aligned = candle_start == floor_time(
        candle_start, GRANULARITY_SECONDS["1h"]
    )
    observed = filter_hourly(fact).filter(
        is_within(candle_start, start, end) & is_hour_aligned
    )
    next_start = lead(candle_start).over(
        Window.partitionBy(*SYMBOL_KEY).orderBy(candle_start)
    )
    hours_to_next = coalesce(periods_between("hour", candle_start, "following"), lit(1))
    return (
        observed.filter(isnotnull("close"))
        .withColumn("following", next_start)
        .withColumn("age", explode(sequence(lit(0), hours_to_next - 1)))
        .select(
            *SYMBOL_KEY,
            add_periods("hour", col("age"), candle_start).alias("date_hour"),
            "close",
            candle_start.alias("source_start"),
            (col("age") > 0).alias("is_filled"),
        )
    )


def resample(candles: DataFrame, source: str, target: str) -> DataFrame:
    """Resample candles to a coarser granularity. ``part_count`` is the number of source candles."""
    source_seconds = GRANULARITY_SECONDS[source]
    target_seconds = GRANULARITY_SECONDS[target]
    if target_seconds <= source_seconds:
        raise ValueError(f"{target} candles cannot be made from {source} candles")
    return (
        candles.filter(col("granularity") == source)
        .groupBy(
            *SYMBOL_KEY, floor_time("candle_start", target_seconds).alias("wide_start")
        )
        .agg(lit(target).alias("granularity"), *_rollup_aggregates(lit(True)))
        .withColumnRenamed("wide_start", "candle_start")
        .select(*CANDLE_KEY, "part_count", *AMOUNT_COLUMNS)
    )


def reconcile_daily_candles(fact: DataFrame) -> DataFrame:
    """Roll up hourly candles by day and check whether the venue's own daily candle ``agrees``.

    ``agrees`` is null if there is no daily candle. Both granularities are aggregated together to
    avoid a join.
    """
    day = utc_date("candle_start")
    is_hourly = col("granularity") == "1h"
    is_daily = (col("granularity") == "1d") & (
        col("candle_start") == day.cast("timestamp_ntz")
    )
    reported = struct(
        *[F.max(when(is_daily, col(name))).alias(name) for name in AMOUNT_COLUMNS]
    )
    return (
        fact.filter(col("granularity").isin("1h", "1d"))
        .groupBy(*SYMBOL_KEY, day.alias("candle_date"))
        .agg(
            *_rollup_aggregates(is_hourly),
            when(bool_or(is_daily), reported).alias("stated"),
        )
        .filter(col("part_count") > 0)
        .withColumn("agrees", struct(*AMOUNT_COLUMNS) == col("stated"))
        .withColumnRenamed("part_count", "hour_count")
        .drop("stated")
    )


def compute_returns(candles: DataFrame, periods: int = 24) -> DataFrame:
    """Compute close-to-close returns and their root mean square over the last ``periods`` candles.

    A return is null unless both closes are positive. Each series is partitioned by day.
    """
    volatility_column = f"volatility_{periods}"

    def add_returns(df: DataFrame, window: WindowSpec) -> DataFrame:
        close = col("close")
        previous = col("previous_close")
        simple_return = exact_difference(close, previous).cast(
            "double"
        ) / previous.cast("double")
        rolling_window = window.rowsBetween(1 - periods, Window.currentRow)
        return (
            df.withColumn("previous_start", lag("candle_start").over(window))
            .withColumn("previous_close", lag(close).over(window))
            .withColumn(
                "simple_return", when((close > 0) & (previous > 0), simple_return)
            )
            .withColumn(
                volatility_column,
                sqrt(avg(F.pow("simple_return", 2)).over(rolling_window)),
            )
        )

    closes = candles.select(*CANDLE_KEY, "close")
    result = apply_lookback_window(
        closes,
        SERIES_KEY,
        ["candle_start"],
        [utc_date("candle_start")],
        periods,
        add_returns,
    )
    return result.select(
        *CANDLE_KEY, "previous_start", "simple_return", volatility_column
    )


def _rollup_aggregates(is_included: Column) -> list[Column]:
    """Build OHLCV aggregates of the included rows. A null first open or last close is preserved."""

    def when_included(name: str) -> Column:
        return when(is_included, col(name))

    return [
        count_if(is_included).alias("part_count"),
        min_by("open", when_included("candle_start")).alias("open"),
        F.max(when_included("high")).alias("high"),
        F.min(when_included("low")).alias("low"),
        max_by("close", when_included("candle_start")).alias("close"),
        exact_sum(when_included("volume")).alias("volume"),
    ]
