"""Predefined streaming jobs that process all available input and write to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from chandlery.analytics.loads import summarize_loaded_batches
from chandlery.operators.staging import landings
from chandlery.sources.inputs import Inputs, InputStreams
from chandlery.storage.scratch import scratch_path
from chandlery.streaming.candles import (
    StreamingDislocation,
    get_latest_close_table,
    start_close_board,
)
from chandlery.streaming.responses import (
    get_health_table,
    start_feed_health,
    start_landing,
)


def stream_landing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ingest the payload stream and summarize the raw tables by series and batch."""
    target_dir = scratch_path(spark, "raw")
    payloads = InputStreams(spark, input_dir).payloads()
    start_landing(
        payloads, target_dir, scratch_path(spark, "checkpoint")
    ).awaitTermination()
    return summarize_loaded_batches(
        landings(Inputs(spark, target_dir).raw_tables())
    ).withColumnsRenamed(
        {"venue_symbol": "_venue_symbol", "granularity": "_granularity"}
    )


def stream_feed_health(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count failures and ingested candles per venue and hour from the payload stream."""
    table = get_health_table(spark, scratch_path(spark, "live"))
    payloads = InputStreams(spark, input_dir).payloads()
    start_feed_health(
        payloads, table, scratch_path(spark, "checkpoint")
    ).awaitTermination()
    return table.read_or_empty()


def stream_dislocation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the dislocation table from the raw streams."""
    job = StreamingDislocation(spark, scratch_path(spark, "live"))
    raw_streams = InputStreams(spark, input_dir).raw_tables()
    pair_map = Inputs(spark, input_dir).pair_map()
    job.start(
        raw_streams, pair_map, scratch_path(spark, "checkpoint")
    ).awaitTermination()
    return job.table.read_or_empty()


def stream_latest_close(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the latest close for each series from the raw streams."""
    table = get_latest_close_table(spark, scratch_path(spark, "live"))
    raw_streams = InputStreams(spark, input_dir).raw_tables()
    pair_map = Inputs(spark, input_dir).pair_map()
    start_close_board(
        raw_streams, pair_map, table, scratch_path(spark, "checkpoint")
    ).awaitTermination()
    return table.read_or_empty()
