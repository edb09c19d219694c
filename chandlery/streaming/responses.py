"""Streaming jobs that ingest venue payloads and monitor feed health."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from chandlery.functions.time import floor_time, utc_date
from chandlery.schema import GRANULARITY_SECONDS
from chandlery.sources.feeds import FEEDS, Feed
from chandlery.sources.loader import load_payloads
from chandlery.sources.payloads import HTTP_ERROR, OK, validate_payloads
from chandlery.storage.table import StoredTable
from chandlery.streaming.batches import start_foreach_batch, stream_id

_HEALTH_KEY = ("venue", "window_start")
_HEALTH_SCHEMA = (
    "venue string, window_start timestamp_ntz, payload_count bigint, http_errors bigint, "
    "bad_payloads bigint, rows_landed bigint"
)


def start_landing(
    payloads: DataFrame,
    target: str,
    checkpoint: str,
    *,
    feeds: Sequence[Feed] = FEEDS,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest each payload into the raw tables under ``target`` exactly once, across restarts.

    Each micro-batch is one load, and a replayed batch reuses its load ID. Failed payloads are
    recorded in the load report and do not stop the stream.
    """
    load_id_prefix = stream_id(payloads.sparkSession, checkpoint)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_payloads(
            batch_df, target, feeds=feeds, load_id=f"{load_id_prefix}-{batch_id}"
        )

    return start_foreach_batch(payloads, load_batch, checkpoint, every)


def get_health_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table maintained by ``start_feed_health``."""
    return StoredTable(
        spark, folder, "feed_health", _HEALTH_SCHEMA, utc_date("window_start")
    )


def feed_health(validated_df: DataFrame) -> DataFrame:
    """Count payloads, failures and ingested candles per venue and UTC hour (batch or streaming)."""
    hour = floor_time("fetched_at", GRANULARITY_SECONDS["1h"])
    return validated_df.groupBy("venue", hour.alias("window_start")).agg(
        count("*").alias("payload_count"),
        count_if(col("status") == HTTP_ERROR).alias("http_errors"),
        count_if(~col("status").isin(OK, HTTP_ERROR)).alias("bad_payloads"),
        F.sum("rows_landed").alias("rows_landed"),
    )


def start_feed_health(
    payloads: DataFrame,
    table: StoredTable,
    checkpoint: str,
    *,
    feeds: Sequence[Feed] = FEEDS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``feed_health`` by upserting the hourly aggregates changed by each micro-batch.

    There is no watermark, so a late payload always counts toward its event-time hour. State grows
    by one row per venue and hour, regardless of payload volume.
    """
    health_df = feed_health(validate_payloads(payloads, feeds))
    return start_foreach_batch(
        health_df,
        lambda batch_df, _: table.upsert(batch_df, _HEALTH_KEY),
        checkpoint,
        every,
    )
