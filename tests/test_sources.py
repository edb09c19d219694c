"""Tests for fetching, archiving, seeds and table discovery. URLs and bodies are synthetic."""

import io
import urllib.error
import urllib.request
import urllib.response
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from chandlery.plans.warehouse import Warehouse
from chandlery.schema import SERIES_KEY
from chandlery.sources import discovery
from chandlery.sources.archive import archive_payloads, to_payloads, read_archive
from chandlery.sources.feeds import KESTREL, MILLISECONDS, parse_feeds
from chandlery.sources.fetch import fetch_payloads, http_get, plan_requests
from chandlery.sources.inputs import Inputs
from chandlery.sources.loader import load_payloads
from chandlery.sources.seed import load_pair_map
from tests.build import hour, payloads, table
from tests.compare import assert_rows_equal

FEED_SCHEMA = "venue string, venue_symbol string, granularity string"
HEADER = "venue,venue_symbol,asset_pair,base_asset,quote_asset"


def test_failed_request_is_recorded_without_aborting_fetch(spark, folder):
    def transport(request, timeout):
        if request["url"] == "slow":
            raise TimeoutError(f"after {timeout}")
        return (200, "[[1,1,1,1,1,1]]") if request["url"] == "fine" else (429, "wait")

    urls = ["fine"] * 300 + ["slow", "busy"]
    requests_df = table(
        spark,
        f"{FEED_SCHEMA}, url string",
        [("cinder", "AB", "1h", url) for url in urls],
    )
    payloads_df = fetch_payloads(requests_df, folder, transport=transport, waits=())
    assert_rows_equal(
        payloads_df.groupBy("url", "http_status", "error").count(),
        [
            ("fine", 200, None, 300),
            ("busy", 429, None, 1),
            ("slow", None, "TimeoutError: after 30.0", 1),
        ],
    )
    fetch_payloads(
        requests_df.filter("url = 'busy'"), folder, transport=transport, waits=()
    )
    report_df = load_payloads(Inputs(spark, folder).payloads(), f"{folder}/raw")
    assert_rows_equal(
        report_df.groupBy("status").count(), [("ok", 300), ("http_error", 3)]
    )
    assert_rows_equal(report_df.select("payload_id"), spark.range(1, 304))


def test_requests_are_planned_from_feed_config(spark):
    (feed,) = parse_feeds("""
        [[feed]]
        venue = "heron"
        like = "kestrel"
        epoch_unit = "millisecond"
        url = "{symbol}/{granularity}/{seconds}/{minutes}"
        """)
    assert (feed.fields, feed.epoch_unit) == (KESTREL.fields, MILLISECONDS)
    symbols_df = table(
        spark, "venue string, venue_symbol string", [("heron", "A/Ø"), ("other", "B")]
    )
    assert_rows_equal(
        plan_requests(symbols_df, ["1h", "1s"], [feed]).select("url"),
        [("A%2F%C3%98/1h/3600/60",), ("A%2F%C3%98/1s/1/{minutes}",)],
    )


@pytest.mark.parametrize(
    "entry",
    [
        'venue = "heron"',
        'venue = "a/b", like = "cinder"',
        'like = "cinder", epoch_field = "low"',
        'like = "cinder", fields = { time = "bigint", close = "double" }',
    ],
)
def test_invalid_feed_config_is_rejected(entry):
    with pytest.raises(ValueError):
        parse_feeds(f"feed = [{{ {entry} }}]")


def test_http_get_forwards_timeout_and_returns_error_responses(monkeypatch):
    def urlopen(request, timeout):
        if request.full_url.endswith("gone"):
            raise urllib.error.HTTPError(
                request.full_url, 404, "gone", {}, io.BytesIO(b"nothing")
            )
        return urllib.response.addinfourl(
            io.BytesIO(f"é{timeout}".encode()), {}, "", 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    assert http_get({"url": "https://venue.example/bars"}, 30) == (200, "é30")
    assert http_get({"url": "https://venue.example/gone"}, 30) == (404, "nothing")
    for url in ("file:///etc/hostname", "venue.example/bars", None):
        with pytest.raises(ValueError, match="not an HTTP URL"):
            http_get({"url": url}, 30)


def test_archive_round_trips_arbitrary_names_and_bodies(spark, folder):
    symbols = [
        "AB",
        "ab",
        "",
        "..",
        "_a",
        "a/b",
        "a@b",
        "a b+c%20",
        "a*[b]{c}?",
        "Ø:\n",
        "Ø" * 300,
    ]
    body = '\n[ ["é\\n",\r\n 1.50 ] ] '
    records = [
        {"venue": "cinder", "venue_symbol": symbol, "body": body} for symbol in symbols
    ]
    records.append({"venue": "../up", "body": "null"})
    archive_path = f"{folder}/an archive"
    assert archive_payloads(payloads(spark, records), archive_path) == len(records)
    assert_rows_equal(
        read_archive(spark, archive_path),
        payloads(spark, records).select(*SERIES_KEY, "body"),
    )
    assert [path.name for path in Path(folder).iterdir()] == ["an archive"]


def test_archiving_overwrites_only_feeds_in_batch(spark, folder):
    first_batch = [
        {"venue": "cinder", "body": "[[1]]"},
        {"venue": "bramble", "body": "[]"},
    ]
    archive_payloads(payloads(spark, first_batch), folder)
    second_batch = [
        {"venue": "cinder", "body": "[[2]]", "fetched_at": hour(5)},
        {"venue": "cinder", "body": "[[3,1,1,1,1,1]]", "fetched_at": hour(5)},
        {"venue": "cinder", "body": "[[4]]", "fetched_at": hour(4)},
        {"venue": "cinder", "body": "[[5]", "fetched_at": hour(6)},
        {"venue": "cinder", "body": "[[6]]", "fetched_at": hour(6), "http_status": 503},
    ]
    archive_payloads(payloads(spark, second_batch), folder)
    assert len(list(Path(folder).rglob("*.json"))) == 2
    replayed_df = to_payloads(read_archive(spark, folder), "replay", hour(9))
    report_df = load_payloads(replayed_df, f"{folder}/raw")
    assert_rows_equal(
        report_df.select("venue", "rows_landed"), [("cinder", 1), ("bramble", 0)]
    )


def test_read_archive_raises_for_missing_feed(spark, folder):
    records = [{"venue": "cinder", "body": "[]"}, {"venue": "bramble", "body": "[]"}]
    archive_payloads(payloads(spark, records), folder)
    requested_df = table(spark, FEED_SCHEMA, [("cinder", "AB", "1h")])
    assert_rows_equal(
        read_archive(spark, folder, requested_df), [("cinder", "AB", "1h", "[]")]
    )
    with pytest.raises(FileNotFoundError, match="1d"):
        read_archive(spark, folder, table(spark, FEED_SCHEMA, [("cinder", "AB", "1d")]))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_seed_load_preserves_text_and_validates_rows(spark, tmp_path, line_end):
    lines = [
        HEADER,
        'v, a\t,"é, ""b""\nc\\",,Q',
        "#v,b,P,B,Q",
        "#v,b,P,B,Q",
        'v,c,"",B,Q',
        ",,,,",
    ]
    (tmp_path / "map.csv").write_bytes(line_end.join(lines).encode())
    pair_map_table = Warehouse(spark, str(tmp_path)).pair_map
    assert_rows_equal(
        load_pair_map(str(tmp_path / "map.csv"), pair_map_table),
        [
            ("v", " a\t", 'é, "b"\nc\\', None, "Q", True),
            *[("#v", "b", "P", "B", "Q", False)] * 2,
            ("v", "c", None, "B", "Q", False),
            (None, None, None, None, None, False),
        ],
    )


@pytest.mark.parametrize("text", [f"{HEADER}\nv,a,P\n", "b,a,c,d,e\nv,a,P,B,Q\n"])
def test_malformed_seed_leaves_pair_map_unchanged(spark, tmp_path, text):
    (tmp_path / "good.csv").write_text(f"{HEADER}\nv,good,P,B,Q\n")
    (tmp_path / "bad.csv").write_text(text)
    pair_map_table = Warehouse(spark, str(tmp_path)).pair_map
    load_pair_map(str(tmp_path / "good.csv"), pair_map_table)
    with pytest.raises(Py4JJavaError):
        load_pair_map(str(tmp_path / "bad.csv"), pair_map_table)
    assert_rows_equal(pair_map_table.read(), [("v", "good", "P", "B", "Q")])


def test_shards_are_discovered_by_pattern_and_unioned(spark, folder):
    for path in (
        "Raw_A/one_ohlc",
        "raw_a/skip_ohlc",
        "raw_a/one_ohlc2",
        "other/one_ohlc",
    ):
        spark.range(1).write.parquet(f"{folder}/{path}.parquet")
    spark.range(1).toDF("extra").write.parquet(f"{folder}/raw.b/two.ohlc.parquet")
    tables = discovery.find_tables(spark, folder, "RAW%", "%_OHLC", exclude="Skip%")
    assert_rows_equal(
        discovery.union_discovered_tables(tables).select(
            "table_schema", "table_name", "id", "extra"
        ),
        [("raw_a", "one_ohlc", 0, None), ("raw.b", "two.ohlc", None, 0)],
    )
    assert not discovery.find_tables(spark, folder, "raw.a", "%")


def test_catalog_tables_are_discovered_by_prefix(spark):
    spark.sql("CREATE DATABASE shards_one")
    spark.range(2).write.saveAsTable("shards_one.ticks_a")
    spark.sql("CREATE VIEW shards_one.ticks_b AS SELECT 5L AS id")
    spark.range(1).createOrReplaceTempView("ticks_temporary")
    tables = discovery.find_catalog_tables(spark, "SHARDS%", "ticks%")
    assert_rows_equal(
        discovery.union_discovered_tables(tables).select("id"), [(0,), (1,), (5,)]
    )


def test_read_column_values_returns_default_or_raises_for_missing_table(spark, folder):
    values_df = discovery.read_column_values(
        spark, f"{folder}/none", "x", default=["b", "a"]
    )
    assert_rows_equal(values_df, [("b", 0, 1), ("a", 0, 2)])
    with pytest.raises(FileNotFoundError):
        discovery.read_column_values(spark, f"{folder}/none", "x")
