"""Predefined reports over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from chandlery.analytics import (
    clusters,
    forecast,
    lineage,
    loads,
    prices,
    series,
    spreads,
)
from chandlery.analytics.suggestions import suggest_pairs
from chandlery.operators.history import join_as_of
from chandlery.operators.staging import landings, normalize_valid_rows
from chandlery.periods import REPORT_PERIOD, TRAINING_END
from chandlery.plans.pair_history import build_pair_history
from chandlery.plans.views import (
    dislocation_view,
    fact_view,
    period_view,
    settled_view,
    staged_view,
)
from chandlery.schema import CANDLE_KEY, PAIR_COLUMNS, SYMBOL_KEY
from chandlery.sources.inputs import Inputs


def candle_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return candles revised between loads, with their version count and first and last close."""
    return loads.find_revised_candles(
        normalize_valid_rows(Inputs(spark, folder).raw_tables())
    )


def lookback_sizing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fraction of each venue's candles finalized within lookbacks of 1 to 48 hours."""
    return loads.compute_lookback_coverage(
        normalize_valid_rows(Inputs(spark, folder).raw_tables())
    )


def approx_distinct_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate duplication in each raw table, per load date and overall."""
    return loads.estimate_distinct_candles(landings(Inputs(spark, folder).raw_tables()))


def candles_as_of_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Join each staged candle to the pair mapping in effect at its start time."""
    history = build_pair_history(Inputs(spark, folder).pair_map_editions())
    mapped = join_as_of(staged_view(spark, folder), history, SYMBOL_KEY, "candle_start")
    return mapped.select(*CANDLE_KEY, "close", *PAIR_COLUMNS, "valid_from")


def hour_spine_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the candles in each hour of the report period, including empty hours."""
    return series.compute_hourly_coverage(
        period_view(spark, folder, *REPORT_PERIOD), *REPORT_PERIOD
    )


def gap_filled_closes(spark: SparkSession, folder: str) -> DataFrame:
    """Return regular hourly series over the report period, forward-filling missing closes."""
    return series.fill_gaps(period_view(spark, folder, *REPORT_PERIOD), *REPORT_PERIOD)


def daily_rollup_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile daily rollups of hourly candles against the venue's own daily candles."""
    return series.reconcile_daily_candles(fact_view(spark, folder))


def minute_candles_from_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the one-second series, the longest in the fact table, to one-minute candles."""
    return series.resample(fact_view(spark, folder), "1s", "1m")


def candle_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute close-to-close returns and 24-candle rolling volatility for settled candles."""
    return series.compute_returns(settled_view(spark, folder))


def spread_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of spreads in buckets of 5 basis points."""
    return spreads.compute_histogram(dislocation_view(spark, folder))


def approx_spread_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the daily median and tail percentiles of spreads, for setting alert thresholds."""
    return spreads.estimate_daily_quantiles(dislocation_view(spark, folder))


def dislocation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return spread summary statistics per pair and granularity, and overall."""
    return spreads.summarize_spreads(
        fact_view(spark, folder), dislocation_view(spark, folder)
    )


def top_dislocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pair's five widest spreads per granularity, with the low and high venues."""
    return spreads.find_widest_spreads(settled_view(spark, folder))


def dislocation_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of spreads of at least 10 bps, to separate sustained dislocation from outliers."""
    return spreads.find_spread_episodes(dislocation_view(spark, folder))


def peg_adjusted_dislocation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute dislocation for USD pairs, adjusted for stablecoin depegging."""
    return prices.compute_peg_adjusted_dislocation(settled_view(spark, folder))


def venue_premium_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily price premiums between venues."""
    return prices.compute_daily_premiums(settled_view(spark, folder))


def implied_usd_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Price every asset in USD, converting through intermediate quote assets as needed."""
    return prices.compute_usd_prices(settled_view(spark, folder))


def suggest_symbol_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the mapped pair that best matches each unmapped symbol's prices."""
    return suggest_pairs(staged_view(spark, folder), Inputs(spark, folder).pair_map())


def pair_lineage_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group pair names that are connected by renames and remappings."""
    return lineage.build_pair_lineages(Inputs(spark, folder).pair_map_editions())


def spread_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each pair's next hourly spread over the holdout period."""
    return forecast.forecast_spread_levels(
        dislocation_view(spark, folder), TRAINING_END
    )


def pair_behaviour_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group pairs into four clusters by their mean and maximum log spread."""
    return clusters.cluster_pairs(
        clusters.compute_pair_features(dislocation_view(spark, folder))
    )
