"""Tests that streaming matches batch results regardless of input batching, order or duplicates."""

import random
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from chandlery.operators.candles import (
    candle_fact,
    get_latest_closes,
    get_latest_candles,
    filter_settled,
)
from chandlery.operators.dislocation import dislocation
from chandlery.operators.staging import stage_candles
from chandlery.plans.fact import get_fact_table
from chandlery.sources import loader
from chandlery.sources.feeds import CINDER, FEEDS, VENUES
from chandlery.sources.inputs import Inputs, InputStreams
from chandlery.storage.table import table_path
from chandlery.streaming import candles, responses
from tests.build import (
    copy,
    get_file_mtimes,
    hour,
    append_raw_rows,
    pair_map,
    payloads,
    raw_tables,
)
from tests.compare import assert_rows_equal
from tests.faults import SimulatedCrash, run_with_write_crash


def arrivals(num_batches):
    """Return batches of candle versions spanning three days, in random order with duplicates."""
    rng = random.Random(5)
    records = [
        copy(
            rng.choice(VENUES), rng.randrange(6) * 12, rng.randrange(90, 99), load_hour
        )
        for load_hour in range(100, 136)
    ]
    rng.shuffle(records)
    return [records[i::num_batches] + records[:2] for i in range(num_batches)]


def build_candle_fact(spark, records):
    return candle_fact(stage_candles(raw_tables(spark, records)), pair_map(spark))


def write_payloads(spark, input_dir, first_id, *records):
    payloads(spark, records, first_id).write.parquet(
        table_path(input_dir, "payloads"), "append"
    )


def test_responses_load_exactly_once_across_crash_and_restarts(spark, folder):
    input_dir = f"{folder}/inbox"
    output_dir = f"{folder}/raw"
    # Both bodies are synthetic; the second is deliberately truncated.
    valid_payload, malformed_payload = (
        {"venue": "cinder", "body": body} for body in ("[[1,1,1,1,1,1]]", "[[1,1")
    )

    def run_stream():
        stream_df = InputStreams(spark, input_dir).payloads()
        responses.start_landing(
            stream_df, output_dir, f"{folder}/checkpoint"
        ).awaitTermination()

    def write_then_crash(_spark, action, items):
        for item in items:
            action(item)
        raise SimulatedCrash

    write_payloads(spark, input_dir, 0, valid_payload, malformed_payload)
    with patch.object(loader, "side_by_side", write_then_crash):
        with pytest.raises(StreamingQueryException):
            run_stream()
    write_payloads(spark, input_dir, 2, valid_payload)
    run_stream()
    run_stream()
    assert Inputs(spark, output_dir).raw(CINDER).count() == 2
    report_df = loader.read_load_report(spark, output_dir).select(
        "payload_id", "status"
    )
    assert_rows_equal(report_df, [(0, "ok"), (1, "bad_body"), (2, "ok")])


def test_running_stream_processes_new_files(spark, folder):
    stream_df = InputStreams(spark, folder, max_bytes_per_batch=1).payloads()
    query = responses.start_landing(
        stream_df, folder, f"{folder}/checkpoint", every="1 second"
    )
    try:
        for payload_id in range(2):
            write_payloads(
                spark,
                folder,
                payload_id,
                {"venue": "cinder", "body": "[[1,1,1,1,1,1]]"},
            )
        query.processAllAvailable()
        assert query.isActive and Inputs(spark, folder).raw(CINDER).count() == 2
    finally:
        query.stop()


def test_late_response_is_counted_in_its_event_time_window(spark, folder):
    health_table = responses.get_health_table(spark, folder)
    valid_payload = {"venue": "cinder", "body": "[[1,1,1,1,1,1]]"}
    batches = [
        [valid_payload, valid_payload | {"fetched_at": hour(900)}],
        [valid_payload | {"http_status": None}, valid_payload | {"body": "{}"}],
    ]
    for i, batch in enumerate(batches):
        write_payloads(spark, folder, i * 10, *batch)
        stream_df = InputStreams(spark, folder).payloads()
        responses.start_feed_health(
            stream_df, health_table, f"{folder}/checkpoint"
        ).awaitTermination()
    assert_rows_equal(
        health_table.read(),
        [("cinder", hour(2), 3, 1, 1, 1), ("cinder", hour(900), 1, 0, 0, 1)],
    )


def test_restatement_keeps_latest_load_within_lookback(spark, folder):
    fact_table = get_fact_table(spark, folder)
    late_batch = [
        copy("cinder", 10, 1, loaded=10.5),
        copy("cinder", 9, 4, loaded=20),
        copy("kestrel", 7, 5, loaded=20),
        copy("kestrel", 6, 6, loaded=20),
    ]
    for batch in (
        [copy("cinder", 10, 2), copy("cinder", 9, 3)],
        late_batch,
        late_batch,
    ):
        append_raw_rows(spark, folder, batch)
        source = Inputs(spark, folder)
        query = candles.start_restatement(
            source, pair_map(spark), fact_table, f"{folder}/checkpoint"
        )
        query.awaitTermination()
    closes_df = fact_table.read().select("candle_start", "close")
    assert_rows_equal(closes_df, [(hour(10), 2), (hour(9), 4), (hour(7), 5)])


def test_files_arriving_together_share_one_watermark_regardless_of_batch_size(
    spark, folder
):
    daily_batches = [
        [copy("cinder", day * 24 + offset, 1) for offset in range(24)]
        for day in (2, 1, 0)
    ]
    for batch in daily_batches:
        append_raw_rows(spark, folder, batch)
    fact_table = get_fact_table(spark, folder)
    throttled_source = InputStreams(spark, folder, FEEDS, 1)
    query = candles.start_restatement(
        throttled_source, pair_map(spark), fact_table, f"{folder}/checkpoint"
    )
    query.awaitTermination()
    assert_rows_equal(
        fact_table.read(), build_candle_fact(spark, sum(daily_batches, []))
    )


def test_dislocation_and_latest_closes_match_batch_results_after_each_run(
    spark, folder
):
    job = candles.StreamingDislocation(spark, folder)
    close_table = candles.get_latest_close_table(spark, folder)
    ingested_records = []
    for batch in arrivals(3):
        append_raw_rows(spark, folder, batch)
        ingested_records += batch
        raw_streams = InputStreams(spark, folder).raw_tables()
        job.start(raw_streams, pair_map(spark), f"{folder}/one").awaitTermination()
        candles.start_close_board(
            raw_streams, pair_map(spark), close_table, f"{folder}/two"
        ).awaitTermination()
        assert_rows_equal(
            job.table.read(),
            dislocation(filter_settled(build_candle_fact(spark, ingested_records))),
        )
        latest_df = get_latest_candles(
            stage_candles(raw_tables(spark, ingested_records))
        )
        assert_rows_equal(
            close_table.read(), get_latest_closes(latest_df, pair_map(spark))
        )


@pytest.mark.parametrize("write", [1, 2, 3, 5])
def test_retry_after_crash_includes_newly_settled_candle_from_earlier_day(
    spark, folder, write
):
    job = candles.StreamingDislocation(spark, folder)
    first_batch = [
        copy(venue, start, i + 1)
        for i, venue in enumerate(VENUES)
        for start in (-50, 1)
    ]
    second_batch = [copy(venue, 50, 9) for venue in VENUES]
    job.update(build_candle_fact(spark, first_batch))
    mtimes_before = get_file_mtimes(job.table.path)
    assert run_with_write_crash(
        write, lambda: job.update(build_candle_fact(spark, second_batch))
    )
    job.update(build_candle_fact(spark, second_batch))
    assert_rows_equal(
        job.table.read(),
        dislocation(
            filter_settled(build_candle_fact(spark, first_batch + second_batch))
        ),
    )
    assert (
        mtimes_before
        and mtimes_before.items() < get_file_mtimes(job.table.path).items()
    )
