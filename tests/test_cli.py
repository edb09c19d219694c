"""Test CLI commands end to end on a small warehouse with synthetic responses."""

import json

import pytest

from chandlery.cli import main
from chandlery.functions.time import EPOCH
from chandlery.plans.warehouse import Warehouse
from chandlery.schema import PAIR_MAP_SNAPSHOT_SCHEMA
from chandlery.sources.feeds import CINDER, VENUES
from chandlery.storage.table import PARTITION_COLUMN, table_path
from tests.build import copy, hour, append_raw_rows, payloads, table
from tests.compare import assert_rows_equal
from tests.faults import run_with_write_crash


@pytest.fixture
def warehouse(spark, tmp_path):
    """Create a warehouse with three valid hourly candles per venue and a seeded pair map."""
    wh = Warehouse(spark, str(tmp_path / "house"))
    raw_rows = [
        copy(venue, start, 99 + n)
        for n, venue in enumerate(VENUES)
        for start in range(3)
    ]
    append_raw_rows(spark, wh.raw_folder, raw_rows)
    lines = ["venue,venue_symbol,asset_pair,base_asset,quote_asset"]
    lines += [f"{venue},AB,AB-USD,AB,USD" for venue in VENUES]
    (tmp_path / "map.csv").write_text("\n".join(lines))
    assert run(wh, "seed", "--csv", str(tmp_path / "map.csv")) == 0
    return wh


def run(warehouse, *args):
    return main([*args, "--target", warehouse.root])


def read_report(warehouse, name):
    return warehouse.spark.read.parquet(
        table_path(warehouse.reports_folder, name)
    ).drop(PARTITION_COLUMN)


def write_payloads(spark, inbox, *extra_responses):
    """Write cinder and kestrel responses for hour 3, plus any extra responses, to the inbox."""
    epoch = int((hour(3) - EPOCH).total_seconds())
    responses = [
        {"venue": "cinder", "body": json.dumps([[epoch, *[1] * 5]])},
        {
            "venue": "kestrel",
            "body": json.dumps({"result": {"AB": [[epoch, *"111111", 1]]}}),
        },
    ]
    payloads(spark, [*responses, *extra_responses]).write.parquet(
        table_path(inbox, "payloads")
    )


def test_build_rerun_after_crash_matches_uninterrupted_build(spark, warehouse):
    assert run(warehouse, "build") == 0
    relations = read_report(warehouse, "relations").collect()
    assert {row.relation: row.row_count for row in relations} == {
        **{f"stage_{venue}": 3 for venue in VENUES},
        **dict.fromkeys(["pair_map", "pair_map_snapshot"], 3),
        **dict.fromkeys(["unify_venue_candles", "candle_fact"], 9),
        "venue_dislocation": 2,
    }
    assert run_with_write_crash(6, lambda: run(warehouse, "build"))
    assert run(warehouse, "build") == 0
    assert_rows_equal(read_report(warehouse, "relations"), relations)
    assert_rows_equal(
        read_report(warehouse, "checks").groupBy("status").count(), [("pass", 70)]
    )

    new_session = spark.newSession()
    Warehouse(new_session, warehouse.root).relations()
    assert new_session.sql("SELECT * FROM staging__stage_cinder").count() == 3


def test_failed_check_can_block_downstream_tables(spark, warehouse):
    append_raw_rows(
        spark,
        warehouse.raw_folder,
        [copy("cinder", 3, 5, low=6), copy("kestrel", 3, "n/a")],
    )
    assert run(warehouse, "build", "--hold-back") == 1
    assert warehouse.snapshot.exists()
    assert not warehouse.fact.exists() and not warehouse.dislocation.exists()
    assert_rows_equal(
        read_report(warehouse, "kestrel_rejects").select("bad_text"), [("n/a",)]
    )


def test_refresh_completes_before_reporting_failed_response(spark, warehouse, folder):
    write_payloads(spark, folder, {"venue": "bramble", "body": "[[]]"})
    assert run(warehouse, "fact", "--full-refresh") == 0
    for _ in range(2):
        assert run(warehouse, "refresh", "--source", folder) == 1
        counts = warehouse.dislocation.read().select("candle_start", "venue_count")
        assert_rows_equal(counts, [(hour(0), 3), (hour(1), 3), (hour(2), 2)])


def test_selected_venues_are_loaded_from_archive_and_backfilled(
    spark, warehouse, folder
):
    write_payloads(spark, folder, {"venue": "bramble", "body": "[[]]"})
    archive = f"{folder}/archive"
    assert main(["archive", "--source", folder, "--archive", archive]) == 0
    assert run(warehouse, "fact") == 0
    for venue, exit_code in (("cinder", 0), ("bramble", 1)):
        options = ("--from-archive", "--source", archive, "--venue", venue)
        assert run(warehouse, "load", *options) == exit_code
    period = ("--start", "2026-03-08T04:00+01:00", "--end", "2026-03-09")
    assert run(warehouse, "backfill", *period) == 0
    assert warehouse.fact.read().count() == 10


def test_audit_fails_when_probed_venue_lag_exceeds_lookback(spark, warehouse):
    append_raw_rows(spark, warehouse.raw_folder, [copy("cinder", 6, 1)])
    assert run(warehouse, "audit") == 1
    assert run(warehouse, "audit", "--lookback-hours", "4") == 0
    assert not warehouse.fact.exists()


def test_check_runs_suite_from_file(warehouse, tmp_path):
    suite_path = tmp_path / "my-suite.toml"
    entry = 'relation = "stage_cinder", name = "moves", kind = "not_constant"'
    suite_path.write_text(f'check = [{{ {entry}, arguments.column = "close" }}]')
    assert run(warehouse, "check", "--suite", str(suite_path)) == 1
    assert_rows_equal(
        read_report(warehouse, "checks_my_suite"),
        [("stage_cinder", "moves", 1, "error", None)],
    )


def test_streaming_jobs_populate_live_tables_from_responses(spark, warehouse, folder):
    write_payloads(spark, folder)
    sources = dict.fromkeys(["landing", "health"], folder)
    sources |= dict.fromkeys(["fact", "dislocation", "closes"], warehouse.raw_folder)
    for job, source in sources.items():
        assert run(warehouse, "stream", job, "--source", source) == 0
    assert warehouse.fact.read().count() == 11
    for name, count in (
        ("feed_health", 2),
        ("venue_dislocation", 3),
        ("latest_close", 3),
    ):
        assert (
            spark.read.parquet(table_path(f"{warehouse.root}/live", name)).count()
            == count
        )


def test_pair_map_versions_are_merged_into_snapshot(spark, warehouse, folder):
    versions = [(hour(i), "v", "a", pair, None, None) for i, pair in enumerate("PPQ")]
    table(spark, PAIR_MAP_SNAPSHOT_SCHEMA, versions).write.parquet(
        table_path(folder, "pair_map_editions")
    )
    assert run(warehouse, "snapshot", "--source", folder) == 0
    assert_rows_equal(
        warehouse.snapshot.read().select("valid_to"), [(hour(2),), (None,)]
    )


def test_venues_can_be_defined_in_a_file(spark, warehouse, tmp_path):
    feeds_path = tmp_path / "feeds.toml"
    inbox = str(tmp_path)
    feeds_path.write_text(
        'feed = [{ venue = "cinder", like = "cinder", url = "no-scheme/{symbol}" }]'
    )
    assert run(warehouse, "fetch", "--feeds", str(feeds_path), "--inbox", inbox) == 1
    fetched = spark.read.parquet(table_path(inbox, "payloads")).select("error")
    assert_rows_equal(fetched, [("ValueError: not an HTTP URL: 'no-scheme/AB'",)])
    assert run(warehouse, "fact", "--feeds", str(feeds_path)) == 0
    assert_rows_equal(warehouse.fact.read().select("venue"), [("cinder",)] * 3)


def test_predefined_query_writes_result(spark, warehouse, folder):
    options = ("--source", warehouse.raw_folder, "--output", f"{folder}/result")
    assert main(["query", "check_not_constant", *options]) == 0
    assert_rows_equal(spark.read.parquet(f"{folder}/result"), [("AB", "1h", 100)])


def test_missing_raw_folder_does_not_truncate_fact_table(warehouse, folder):
    assert run(warehouse, "fact") == 0
    for command in ("fact", "build"):
        with pytest.raises(FileNotFoundError, match="no raw tables"):
            run(warehouse, command, "--full-refresh", "--raw", f"{folder}/mistyped")
    assert warehouse.fact.read().count() == 9


@pytest.mark.parametrize(
    ("command", "reports"),
    [
        ("refresh --source {inbox}", "reports"),
        ("fact", "reports"),
        ("backfill --start 2026-03-08 --end 2026-03-09", "reports"),
        ("stream fact --source {raw}", "reports"),
        ("stream dislocation --source {raw}", "live/dislocation_reports"),
        ("stream closes --source {raw}", "live/closes_reports"),
    ],
)
def test_every_job_reports_rejected_rows_once(
    spark, warehouse, folder, command, reports
):
    write_payloads(spark, folder)
    assert run(warehouse, "fact") == 0
    append_raw_rows(
        spark,
        warehouse.raw_folder,
        [copy("kestrel", 3, "n/a"), copy("kestrel", 3, 1, time=None)],
    )
    for _ in range(2):
        assert (
            run(
                warehouse,
                *command.format(inbox=folder, raw=warehouse.raw_folder).split(),
            )
            == 0
        )
    rejects = spark.read.parquet(
        table_path(f"{warehouse.root}/{reports}", "kestrel_rejects")
    )
    assert_rows_equal(
        rejects.select("bad_field", "bad_text"), [("open", "n/a"), ("epoch", None)]
    )


def test_failed_poll_exits_nonzero_and_does_not_block_compaction(warehouse, tmp_path):
    feeds_path = tmp_path / "feeds.toml"
    feeds_path.write_text(
        'feed = [{ venue = "cinder", like = "cinder", url = "no-scheme/{symbol}" }]'
    )
    assert run(warehouse, "poll", "--feeds", str(feeds_path), "--connections", "1") == 1
    assert run(warehouse, "compact", "--venue", "cinder") == 0
    assert warehouse.raw_table(CINDER).count() == 3


def test_published_tables_reflect_pair_map_changes(spark, warehouse, tmp_path):
    assert run(warehouse, "publish", "--schema-prefix", "edited_") == 0
    assert spark.table("edited_marts.candle_fact").count() == 9
    lines = (tmp_path / "map.csv").read_text().splitlines()
    for edited_lines, exit_code in ((lines + lines[-1:], 1), (lines[:-1], 0)):
        (tmp_path / "edited.csv").write_text("\n".join(edited_lines))
        assert (
            run(warehouse, "remap", "--csv", str(tmp_path / "edited.csv")) == exit_code
        )
    assert spark.table("edited_marts.candle_fact").count() == 6
