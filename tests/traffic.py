"""Helpers for collecting Spark read and shuffle metrics and generating synthetic candles."""

import time
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, format_string, lit
from pyspark.sql.types import StructType

from chandlery.functions.time import EPOCH, utc_literal
from chandlery.schema import AMOUNT_TYPE, AMOUNT_COLUMNS
from chandlery.sources.feeds import CINDER
from tests.build import MIDNIGHT, hour

NAMES = [f"S{i}" for i in range(20)]


@dataclass
class IOMetrics:
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    rows_read: int = 0


@contextmanager
def traffic(spark):
    """Yield read and shuffle metrics for stages submitted in the block, populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = IOMetrics()
    start_ms = time.time() * 1000
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    status_store = jvm_context.statusStore()
    default_args = [
        getattr(status_store, f"stageList$default${position}")()
        for position in range(2, 6)
    ]
    stages_newest_first = status_store.stageList(None, *default_args).iterator()
    while stages_newest_first.hasNext():
        stage = stages_newest_first.next()
        if (
            stage.submissionTime().isDefined()
            and stage.submissionTime().get().getTime() < start_ms
        ):
            break
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
        metrics.rows_read += stage.inputRecords()


def minute_candles(spark, hours=10):
    """Generate one raw cinder candle per symbol in ``NAMES`` per minute, starting at midnight."""
    minute_offset = floor(col("id") / len(NAMES))
    df = spark.range(hours * 60 * len(NAMES), numPartitions=2).select(
        (minute_offset * 60 + int((MIDNIGHT - EPOCH).total_seconds())).alias("time"),
        *[
            F.abs(F.hash("id", lit(name)) % 10**8).cast(AMOUNT_TYPE).alias(name)
            for name in AMOUNT_COLUMNS
        ],
        format_string("S%d", col("id") % len(NAMES)).alias("_venue_symbol"),
        lit("1m").alias("_granularity"),
        utc_literal(hour(hours)).alias("_loaded_at"),
        lit("batch").alias("_batch_id"),
    )
    return df.to(StructType.fromDDL(CINDER.raw_schema))
