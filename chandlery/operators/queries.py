"""Predefined queries that apply the table operators to a directory of input tables."""

import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc_nulls_last

from chandlery.functions.time import utc_literal
from chandlery.operators import dislocation
from chandlery.operators.candles import get_latest_closes, get_latest_candles
from chandlery.operators.columns import empty_to_null, select_except
from chandlery.operators.dedupe import deduplicate
from chandlery.operators.joins import scalar_subquery
from chandlery.operators.reshape import pivot_columns, unpivot
from chandlery.operators.sets import difference_counts, union_tables
from chandlery.operators.staging import normalize_valid_rows, get_rejected_rows
from chandlery.periods import RELOAD_TIME
from chandlery.plans.views import fact_view, settled_view
from chandlery.schema import DEDUP_ORDER, LOAD_COLUMNS, MARKET_CANDLE_KEY, SYMBOL_KEY
from chandlery.sources.discovery import read_column_values
from chandlery.sources.feeds import BRAMBLE, CINDER, KESTREL, VENUES
from chandlery.sources.inputs import Inputs
from chandlery.storage.table import table_path


def staging_rejects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the raw rows with an invalid epoch or amount, and the field that failed validation."""
    return get_rejected_rows(Inputs(spark, input_dir).raw_tables())


def settled_candles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the fact table's completed candles: all but the latest of each series."""
    return settled_view(spark, input_dir)


def latest_close(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest close of each series. Only one row per series and task is shuffled."""
    inputs = Inputs(spark, input_dir)
    return get_latest_closes(
        get_latest_candles(normalize_valid_rows(inputs.raw_tables())), inputs.pair_map()
    )


def cross_venue_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each pair's consolidated close and volume per settled candle, over one or more venues."""
    return dislocation.compute_cross_venue_stats(settled_view(spark, input_dir))


def deduplicate_first_seen(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate cinder's candles, keeping the earliest loaded record of each."""
    raw_df = Inputs(spark, input_dir).raw(CINDER)
    return deduplicate(raw_df, ["_venue_symbol", "_granularity", "time"], DEDUP_ORDER)


def union_raw_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union all raw tables, aligning their differing schemas."""
    raw_tables = Inputs(spark, input_dir).raw_tables()
    return union_tables({feed.table: df for feed, df in raw_tables.items()})


def symmetric_diff_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the distinct candles that bramble sent only before, or only after, a reload."""
    raw_df = Inputs(spark, input_dir).raw(BRAMBLE)
    before_reload = col("_loaded_at") < utc_literal(RELOAD_TIME)
    return difference_counts(
        raw_df.filter(before_reload).drop(*LOAD_COLUMNS),
        raw_df.filter(~before_reload).drop(*LOAD_COLUMNS),
    )


def column_values_by_count(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return bramble's top 20 symbols by number of raw hourly rows."""
    path = table_path(input_dir, BRAMBLE.table)
    return read_column_values(
        spark, path, "_venue_symbol", where="_granularity = '1h'", limit=20
    )


def pivot_close_by_venue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot close prices by venue, taking the maximum where a venue has several symbols."""
    closes = pivot_columns(
        "venue",
        VENUES,
        aggregate=F.max,
        then=col("close"),
        otherwise=None,
        prefix="close_",
    )
    return fact_view(spark, input_dir).groupBy(*MARKET_CANDLE_KEY).agg(*closes)


def pivot_response_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count responses by HTTP status, and batches with an error response, for each symbol."""
    counts = [
        *pivot_columns("http_status", [200, 404, 429], prefix="status_"),
        *pivot_columns("http_status", [400, 500], compare=operator.ge, prefix="from_"),
        *pivot_columns(
            "http_status",
            [400],
            compare=operator.ge,
            aggregate=count_distinct,
            then=col("batch_id"),
            otherwise=None,
            prefix="batches_from_",
        ),
    ]
    return Inputs(spark, input_dir).payloads().groupBy(*SYMBOL_KEY).agg(*counts)


def unpivot_candle_fields(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unpivot kestrel's raw table to one row per field."""
    id_columns = ["time", "_venue_symbol", "_granularity", "_batch_id"]
    return unpivot(
        Inputs(spark, input_dir).raw(KESTREL), keep=id_columns, drop=["_loaded_at"]
    )


def select_columns_except(spark: SparkSession, input_dir: str) -> DataFrame:
    """Drop the extra columns from kestrel's raw table and prefix the rest for joining to staging."""
    excluded_columns = ["VWAP", "Count", "_BATCH_ID", "no_such_column"]
    return select_except(
        Inputs(spark, input_dir).raw(KESTREL), excluded_columns, prefix="raw_"
    )


def blank_to_null(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replace empty strings with null in the symbol map snapshots."""
    return empty_to_null(Inputs(spark, input_dir).pair_map_editions())


def attach_single_value(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add the table's latest hourly and weekly epochs to cinder's raw rows, or -1 if there is none."""
    raw_df = Inputs(spark, input_dir).raw(CINDER)

    def get_latest_epoch(granularity: str) -> Column:
        epochs = raw_df.filter(col("_granularity") == granularity).select("time")
        return scalar_subquery(epochs.orderBy(desc_nulls_last("time")), default=-1)

    return raw_df.select(
        "_venue_symbol",
        "_granularity",
        "time",
        get_latest_epoch("1h").alias("newest_hourly"),
        get_latest_epoch("1w").alias("newest_weekly"),
    )
