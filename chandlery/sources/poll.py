"""Run live ingestion in one step: fetch the feeds and load only that batch's responses."""

import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from chandlery.operators.staging import landings
from chandlery.schema import SERIES_KEY
from chandlery.sources.feeds import FEEDS, Feed, select_feeds
from chandlery.sources.fetch import fetch_payloads
from chandlery.sources.inputs import Inputs
from chandlery.sources.loader import claim_load, load_payloads, read_load_report
from chandlery.sources.payloads import OK


def poll_feeds(
    requests: DataFrame,
    target: str,
    *,
    venues: Sequence[str] | None = None,
    feeds: Sequence[Feed] = FEEDS,
    batch_id: str | None = None,
    **fetch_options: Any,
) -> DataFrame:
    """Execute the requests and append the returned candles to the raw tables under ``target``.

    Responses are first persisted to the ``payloads`` table under ``target``, so rerunning with the
    same ``batch_id`` resumes the poll and loads each response exactly once. ``fetch_options`` are
    passed to ``fetch_payloads``. Returns the load report, with the error for each failed request.
    """
    batch_id = batch_id or str(uuid.uuid4())
    claim_load(requests.sparkSession, target, batch_id, select_feeds(feeds, venues))
    if venues is not None:
        requests = requests.filter(col("venue").isin(*venues))
    responses = fetch_payloads(requests, target, batch_id=batch_id, **fetch_options)
    report = load_payloads(
        responses, target, venues=venues, feeds=feeds, load_id=batch_id
    )
    errors = responses.select("payload_id", "error").dropna()
    report_with_errors = report.join(errors, "payload_id", "left")
    return report_with_errors.withColumn("reason", coalesce("error", "reason")).drop(
        "error"
    )


def poll_summary(
    spark: SparkSession, target: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return request, failure and raw row counts, plus the latest epoch, per batch and series."""
    join_keys = ["batch_id", *SERIES_KEY]
    request_stats = (
        read_load_report(spark, target)
        .groupBy(*join_keys)
        .agg(
            count("*").alias("request_count"),
            count_if(col("status") != OK).alias("failed_count"),
        )
    )
    raw_candles = landings(Inputs(spark, target, tuple(feeds)).raw_tables())
    load_stats = raw_candles.groupBy(
        col("_batch_id").alias("batch_id"), *SERIES_KEY
    ).agg(count("*").alias("rows_landed"), F.max("epoch").alias("last_epoch"))
    return request_stats.join(load_stats, join_keys, "left").fillna(0, ["rows_landed"])
