"""Candle models as lazy DataFrames over a folder of input tables. Nothing is written.

Filters on venue or granularity are pushed down to the raw table scans.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chandlery.operators.candles import candle_fact, filter_settled
from chandlery.operators.dislocation import dislocation
from chandlery.operators.staging import stage_candles, filter_starting_between
from chandlery.sources.inputs import Inputs


def staged_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged candles for all venues, including unmapped symbols."""
    return stage_candles(Inputs(spark, folder).raw_tables())


def fact_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact rows that a full refresh would produce."""
    return candle_fact(staged_view(spark, folder), Inputs(spark, folder).pair_map())


def period_view(
    spark: SparkSession, folder: str, start: datetime, end: datetime
) -> DataFrame:
    """Return the fact rows that start in ``[start, end)``, pushing the filter down to the scans."""
    inputs = Inputs(spark, folder)
    return candle_fact(
        stage_candles(filter_starting_between(inputs.raw_tables(), start, end)),
        inputs.pair_map(),
    )


def settled_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact rows, excluding the latest candle of each series."""
    # Filter before joining to reuse the staging partitioning, which a shuffle join would lose.
    return candle_fact(
        filter_settled(staged_view(spark, folder)), Inputs(spark, folder).pair_map()
    )


def dislocation_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dislocation rows computed from settled candles."""
    return dislocation(settled_view(spark, folder))
