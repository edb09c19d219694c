"""Predefined ingestion jobs over a directory of input tables. Output goes to scratch storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from chandlery.periods import REPORT_PERIOD
from chandlery.plans.views import period_view
from chandlery.sources.archive import archive_payloads, read_archive
from chandlery.sources.catch_up import plan_catch_up
from chandlery.sources.feeds import BRAMBLE, CINDER, KESTREL, Feed
from chandlery.sources.inputs import Inputs
from chandlery.sources.loader import load_payloads
from chandlery.sources.payloads import (
    extract_candles,
    validate_payloads,
    get_width_errors,
)
from chandlery.storage.scratch import scratch_path


def load_feeds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ingest all payloads and return the load status of each."""
    report_df = load_payloads(
        Inputs(spark, input_dir).payloads(), scratch_path(spark, "raw")
    )
    return report_df.select("payload_id", "batch_id", "venue", "status", "rows_landed")


def land_bramble_payloads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ingest and return bramble rows, which use string amounts and epoch milliseconds."""
    return _land(spark, input_dir, BRAMBLE)


def land_cinder_payloads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ingest and return cinder rows, parsing JSON numbers as decimals without float rounding."""
    return _land(spark, input_dir, CINDER)


def land_kestrel_payloads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ingest and return kestrel rows. Its payloads nest candles under a dynamic key."""
    return _land(spark, input_dir, KESTREL)


def payload_width_errors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return payloads with a wrong candle field count, and the first invalid candle's position."""
    return get_width_errors(validate_payloads(Inputs(spark, input_dir).payloads()))


def archive_and_replay_payloads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Archive each feed's latest payload, then read the files back and count their candles."""
    archive_path = scratch_path(spark, "archive")
    archive_payloads(Inputs(spark, input_dir).payloads(), archive_path)
    candle_count = array_size(extract_candles()).cast("long")
    return read_archive(spark, archive_path).withColumn("candle_count", candle_count)


def catch_up_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the fewest requests needed to backfill every gap in the report period."""
    return plan_catch_up(period_view(spark, input_dir, *REPORT_PERIOD), *REPORT_PERIOD)


def _land(spark: SparkSession, input_dir: str, feed: Feed) -> DataFrame:
    target_dir = scratch_path(spark, "raw")
    load_payloads(Inputs(spark, input_dir).payloads(), target_dir, venues=[feed.venue])
    return Inputs(spark, target_dir).raw(feed)
