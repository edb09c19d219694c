"""Tests for polling with a stub transport and for backfill planning. All responses are synthetic."""

import random
import time
from collections import defaultdict
from unittest.mock import patch

import pytest

from chandlery.sources import loader
from chandlery.sources.catch_up import plan_catch_up
from chandlery.sources.feeds import CINDER
from chandlery.sources.fetch import fetch_payloads
from chandlery.sources.inputs import Inputs
from chandlery.sources.poll import poll_feeds
from tests.build import candle, fact, hour, table
from tests.compare import assert_rows_equal
from tests.faults import SimulatedCrash


def requests(spark, urls, venues=("cinder",)):
    schema = "venue string, venue_symbol string, granularity string, url string"
    return table(
        spark, schema, [(venue, "AB", "1h", url) for venue in venues for url in urls]
    )


def test_polling_is_idempotent_per_batch(spark, folder):
    def transport(request, timeout):
        return 200, f"[[{int(request['url'])},1,1,1,1,1]]"

    def poll(batch_id, *urls):
        return poll_feeds(
            requests(spark, urls), folder, batch_id=batch_id, transport=transport
        )

    (failure,) = loader.failures(poll("first", "1", "x")).collect()
    assert failure.reason.startswith("ValueError")
    with patch.object(
        loader, "notice_change", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        poll("second", "1", "2")
    for _ in range(2):
        assert poll("second", "1", "2").count() == 2
    loaded_df = Inputs(spark, folder).raw(CINDER).select("_batch_id", "time")
    assert_rows_equal(loaded_df, [("first", 1), ("second", 1), ("second", 2)])


def test_fetch_respects_per_venue_connection_limit(spark, folder):
    def transport(request, timeout):
        start_time = time.time()
        time.sleep(0.05)
        return 200, f"{start_time} {time.time()}"

    requests_df = requests(spark, ["u"] * 40, ["cinder", "kestrel"])
    payloads_df = fetch_payloads(
        requests_df, folder, transport=transport, connections_per_venue=2
    )
    intervals_by_venue = defaultdict(list)
    for row in payloads_df.collect():
        intervals_by_venue[row.venue].append([*map(float, row.body.split())])
    for intervals in intervals_by_venue.values():
        assert len(intervals) == 40
        assert (
            max(
                sum(start <= ts < end for start, end in intervals)
                for ts, _ in intervals
            )
            <= 2
        )


def test_rate_limited_request_is_retried_with_backoff(spark, folder):
    request_times = []

    def transport(request, timeout):
        request_times.append(time.time())
        return (
            (200, str(len(request_times)))
            if request_times[-1] - request_times[0] >= 0.3
            else (429, "slow down")
        )

    payloads_df = fetch_payloads(
        requests(spark, ["u"]), folder, transport=transport, waits=(0, 0.3, 9)
    )
    assert_rows_equal(payloads_df.select("http_status", "body"), [(200, "3")])


def test_backfill_covers_gaps_between_aligned_candles(spark):
    candles = [candle("cinder", start, None) for start in (-9, 0, 2, 3.5, 7, 12, 40)]
    candles += [candle("kestrel", start, 1) for start in (0, 1, 2)]
    candles += [candle("cinder", start, 1, granularity="2h") for start in (0, 8)]
    plan_df = plan_catch_up(
        fact(spark, candles), hour(0), hour(40), {"cinder": 4, "kestrel": 4}
    )
    assert_rows_equal(
        plan_df.select("first_start", "last_start", "slot_count", "missing_count"),
        [(hour(1), hour(4), 4, 3), (hour(5), hour(8), 4, 3), (hour(9), hour(11), 3, 3)],
    )


@pytest.mark.parametrize("limit", [1, 64, 100])
def test_backfill_plan_matches_greedy_pagination(spark, limit):
    filled_slots = {*random.Random(limit).sample(range(400), 370), 900}
    missing_slots, expected = (
        sorted(set(range(min(filled_slots), 900)) - filled_slots),
        [],
    )
    while missing_slots:
        page = [slot for slot in missing_slots if slot < missing_slots[0] + limit]
        expected.append((hour(page[0]), hour(page[-1]), len(page)))
        missing_slots = missing_slots[len(page) :]
    candles_df = fact(spark, [candle("cinder", start, 1) for start in filled_slots])
    plan_df = plan_catch_up(candles_df, hour(0), hour(1000), {"cinder": limit})
    assert_rows_equal(
        plan_df.select("first_start", "last_start", "missing_count"), expected
    )
