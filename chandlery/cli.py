"""Command-line interface: ``python -m chandlery COMMAND --help``.

If a response, check or audit fails, the command completes what it can and exits with status 1.
"""

import argparse
import logging
import uuid
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chandlery.functions.text import slugify_name
from chandlery.functions.time import as_utc, utc_now
from chandlery.plans.audit import audit_fact
from chandlery.plans.build import build_warehouse, run_refresh_cycle
from chandlery.plans.fact import LOOKBACK_HOURS
from chandlery.plans.layers import describe_layers, publish_layers
from chandlery.plans.map_edit import InvalidMapError, apply_pair_map
from chandlery.plans.warehouse import Warehouse
from chandlery.quality.suite import ERROR, PASS, Outcome, parse_suite, run_suite
from chandlery.ready_made import discover_queries
from chandlery.schema import PAIR_MAP_SCHEMA, SERIES_KEY
from chandlery.session import get_session
from chandlery.sources.archive import archive_payloads, to_payloads, read_archive
from chandlery.sources.compaction import TARGET_FILE_BYTES, SORT_BYTES, compact_raw
from chandlery.sources.feeds import FEEDS, Feed, select_feeds, parse_feeds
from chandlery.sources.fetch import (
    CONNECTIONS_PER_VENUE,
    TIMEOUT_SECONDS,
    fetch_payloads,
    plan_requests,
)
from chandlery.sources.inputs import Inputs, InputStreams
from chandlery.sources.loader import failures, load_payloads
from chandlery.sources.payloads import http_succeeded
from chandlery.sources.poll import poll_feeds
from chandlery.sources.seed import load_pair_map, read_seed
from chandlery.storage.scratch import materialize
from chandlery.streaming.batches import await_all
from chandlery.streaming.candles import (
    StreamingDislocation,
    get_latest_close_table,
    start_close_board,
    start_reject_reports,
    start_restatement,
)
from chandlery.streaming.responses import (
    get_health_table,
    start_feed_health,
    start_landing,
)

log = logging.getLogger(__name__)

_MAX_PROBLEMS_SHOWN = 20


def fetch(spark: SparkSession, args: Namespace) -> bool:
    """Request candles for every mapped symbol and store the responses."""
    payloads_df = fetch_payloads(
        _build_requests(spark, args), args.inbox, **_get_fetch_options(args)
    )
    return _check_no_problems(
        payloads_df.filter(~http_succeeded()).drop("body"), "requests failed"
    )


def poll(spark: SparkSession, args: Namespace) -> bool:
    """Request candles for every mapped symbol and ingest them into the warehouse's raw tables."""
    report_df = poll_feeds(
        _build_requests(spark, args),
        Warehouse(spark, args.target).raw_folder,
        venues=args.venue,
        feeds=args.feeds,
        batch_id=args.load_id,
        **_get_fetch_options(args),
    )
    return _check_ingest_report(report_df)


def archive(spark: SparkSession, args: Namespace) -> bool:
    """Save each feed's latest response as a JSON file."""
    saved_count = archive_payloads(Inputs(spark, args.source).payloads(), args.archive)
    log.info("saved %d feeds in %s", saved_count, args.archive)
    return True


def load(spark: SparkSession, args: Namespace) -> bool:
    """Append candles from valid responses to the warehouse's raw tables."""
    report_df = load_payloads(
        _read_payloads(spark, args),
        Warehouse(spark, args.target).raw_folder,
        venues=args.venue,
        feeds=args.feeds,
        load_id=args.load_id,
    )
    return _check_ingest_report(report_df)


def compact(spark: SparkSession, args: Namespace) -> bool:
    """Compact the raw tables' small files into larger files sorted by candle time."""
    folder = Warehouse(spark, args.target).raw_folder
    options = {"venues": args.venue, "feeds": args.feeds, "file_bytes": args.file_bytes}
    days_compacted = compact_raw(spark, folder, sort_bytes=args.sort_bytes, **options)
    log.info("compacted %d days of loads", days_compacted)
    return True


def seed(spark: SparkSession, args: Namespace) -> bool:
    """Overwrite the warehouse's symbol map from a CSV file."""
    seed_df = load_pair_map(args.csv, Warehouse(spark, args.target).pair_map)
    return _check_no_problems(
        seed_df.filter(~col("is_valid")), "rows of the map are not valid"
    )


def remap(spark: SparkSession, args: Namespace) -> bool:
    """Apply an edited symbol map to historical data and report the changes."""
    warehouse = Warehouse(spark, args.target, args.raw, args.feeds)
    try:
        changes_df = apply_pair_map(
            warehouse, read_seed(spark, args.csv, PAIR_MAP_SCHEMA)
        )
    except InvalidMapError as error:
        log.error("%s", error)
        return False
    changes_df.groupBy("change").count().show()
    return True


def build(spark: SparkSession, args: Namespace) -> bool:
    """Build every warehouse layer and run its data quality checks."""
    warehouse, pair_map = _open_warehouse(spark, args)
    result = build_warehouse(
        warehouse,
        pair_map,
        full_refresh=args.full_refresh,
        lookback_hours=args.lookback_hours,
        hold_back=args.hold_back,
    )
    result.relations.show(truncate=False)
    if result.held_back:
        log.error("held back: %s", ", ".join(result.held_back))
    return _has_no_errors(result.checks)


def publish(spark: SparkSession, args: Namespace) -> bool:
    """Build the warehouse and register its layers as schemas in the catalog."""
    checks_passed = build(spark, args)
    publish_layers(
        Warehouse(spark, args.target, args.raw, args.feeds), args.schema_prefix
    )
    describe_layers(spark, args.schema_prefix).show(truncate=False)
    return checks_passed


def fact(spark: SparkSession, args: Namespace) -> bool:
    """Update only the candle fact table."""
    warehouse, pair_map = _open_warehouse(spark, args)
    warehouse.publish_fact(
        pair_map,
        full_refresh=args.full_refresh,
        lookback_hours=args.lookback_hours,
        per_series=args.per_series,
    )
    return True


def backfill(spark: SparkSession, args: Namespace) -> bool:
    """Rebuild a time range of the candle fact table."""
    warehouse, pair_map = _open_warehouse(spark, args)
    warehouse.backfill(pair_map, args.start, args.end)
    return True


def refresh(spark: SparkSession, args: Namespace) -> bool:
    """Ingest responses, restate the fact table and rebuild the dislocation table."""
    warehouse, pair_map = _open_warehouse(spark, args)
    report_df = run_refresh_cycle(
        warehouse,
        _read_payloads(spark, args),
        pair_map,
        lookback_hours=args.lookback_hours,
        load_id=args.load_id,
    )
    return _check_ingest_report(report_df)


def snapshot(spark: SparkSession, args: Namespace) -> bool:
    """Merge versions of the symbol map into its history table."""
    Warehouse(spark, args.target).publish_snapshot(
        Inputs(spark, args.source).pair_map_editions()
    )
    return True


def audit(spark: SparkSession, args: Namespace) -> bool:
    """Validate the incremental fact load on scratch tables, probing the first venue."""
    warehouse, pair_map = _open_warehouse(spark, args)
    raw_tables = warehouse.raw_tables()
    probe_feed = args.feeds[0]
    findings_df = audit_fact(
        raw_tables, pair_map, probe_feed, lookback_hours=args.lookback_hours
    )
    findings_df = warehouse.store_report("audit", findings_df)
    findings_df.show(truncate=False)
    return findings_df.filter(~col("passed")).isEmpty()


def check(spark: SparkSession, args: Namespace) -> bool:
    """Run a data quality suite on the warehouse's relations and store the failing rows."""
    warehouse, pair_map = _open_warehouse(spark, args)
    suite = parse_suite(Path(args.suite).read_text(encoding="utf-8"))
    results = run_suite(suite, warehouse.relations(pair_map), warehouse.failures_folder)
    warehouse.report_checks(slugify_name(f"checks {Path(args.suite).stem}"), results)
    return _has_no_errors(results)


def stream(spark: SparkSession, args: Namespace) -> bool:
    """Run a streaming job that updates a table as files arrive in the source folder."""
    warehouse = Warehouse(spark, args.target)
    streams = InputStreams(spark, args.source, args.feeds)
    live_folder, start_fns = warehouse.live_folder, {}
    if args.job == "landing":
        start_fn = partial(
            start_landing, streams.payloads(), warehouse.raw_folder, feeds=args.feeds
        )
    elif args.job == "health":
        table = get_health_table(spark, live_folder)
        start_fn = partial(
            start_feed_health, streams.payloads(), table, feeds=args.feeds
        )
    else:
        # Materialize the symbol map, since the original may be overwritten while the stream runs.
        raw_tables = streams.raw_tables()
        pair_map = materialize(_load_pair_map(warehouse, args), "pair-map")
        restate = partial(start_restatement, lookback_hours=args.lookback_hours)
        start_fn = {
            "fact": partial(restate, streams, pair_map, warehouse.fact),
            "dislocation": partial(
                StreamingDislocation(spark, live_folder).start, raw_tables, pair_map
            ),
            "closes": partial(
                start_close_board,
                raw_tables,
                pair_map,
                get_latest_close_table(spark, live_folder),
            ),
        }[args.job]
        # These jobs may run concurrently, and each report supports only a single writer.
        reports_folder = (
            warehouse.reports_folder
            if args.job == "fact"
            else f"{live_folder}/{args.job}_reports"
        )
        start_fns[f"{args.job}-rejects"] = partial(
            start_reject_reports, raw_tables, reports_folder
        )
    active_queries = [
        start_fn(f"{warehouse.root}/checkpoints/{name}", every=args.every)
        for name, start_fn in (start_fns | {args.job: start_fn}).items()
    ]
    await_all(active_queries)
    return True


def query(spark: SparkSession, args: Namespace) -> bool:
    """Run a predefined query on a folder of tables and write its result."""
    discover_queries()[args.name](spark, args.source).write.parquet(args.output)
    return True


def _moment(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _feeds(path: str) -> tuple[Feed, ...]:
    return parse_feeds(Path(path).read_text(encoding="utf-8"))


_OPTIONS = {
    "--feeds": {
        "type": _feeds,
        "default": FEEDS,
        "help": "a TOML file that defines the venues",
    },
    "job": {"choices": ["landing", "health", "fact", "dislocation", "closes"]},
    "name": {
        "choices": list(discover_queries()),
        "metavar": "NAME",
        "help": "%(choices)s",
    },
    "--output": {"required": True, "help": "a new folder for the result"},
    "--target": {"required": True, "help": "the warehouse's folder"},
    "--source": {"required": True, "help": "the folder of input tables"},
    "--raw": {
        "action": "append",
        "default": [],
        "help": "a further folder of raw tables",
    },
    "--pair-map": {
        "help": "a folder with the table pair_map, instead of the warehouse's map"
    },
    "--from-archive": {
        "action": "store_true",
        "help": "the source is an archive of JSON files",
    },
    "--venue": {"action": "append", "help": "this venue only; repeatable"},
    "--load-id": {
        "help": "a name for the load; repeating it under that name lands nothing twice"
    },
    "--full-refresh": {
        "action": "store_true",
        "help": "rebuild the fact from all raw rows",
    },
    "--lookback-hours": {
        "type": int,
        "default": LOOKBACK_HOURS,
        "help": "the window to restate",
    },
    "--per-series": {
        "action": "store_true",
        "help": "give each series a mark of its own",
    },
    "--hold-back": {
        "action": "store_true",
        "help": "publish nothing that rests on a failed check",
    },
    "--start": {
        "required": True,
        "type": _moment,
        "help": "ISO date or time, included",
    },
    "--end": {
        "required": True,
        "type": _moment,
        "help": "ISO date or time, not included",
    },
    "--granularity": {
        "action": "append",
        "help": "the candle width, by default 1h; repeatable",
    },
    "--inbox": {
        "required": True,
        "help": "the folder whose table payloads takes the responses",
    },
    "--timeout": {
        "type": float,
        "default": TIMEOUT_SECONDS,
        "help": "seconds to wait for a venue",
    },
    "--connections": {
        "type": int,
        "default": CONNECTIONS_PER_VENUE,
        "help": "at most, per venue",
    },
    "--file-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "the wanted size of a file",
    },
    "--sort-bytes": {
        "type": int,
        "default": SORT_BYTES,
        "help": "the memory to sort a file in",
    },
    "--schema-prefix": {
        "default": "",
        "help": "what the name of each schema begins with",
    },
    "--archive": {"required": True, "help": "the archive's folder"},
    "--csv": {"required": True, "help": "the symbol map, with a header"},
    "--suite": {"required": True, "help": "a TOML file of checks"},
    "--every": {
        "help": "keep running at an interval such as '1 minute'; else stop when caught up"
    },
}
_PAIR_MAP_OPTIONS = ("--target", "--feeds", "--pair-map")
_WAREHOUSE_OPTIONS = (*_PAIR_MAP_OPTIONS, "--raw")
_REQUEST_OPTIONS = (
    *_PAIR_MAP_OPTIONS,
    "--venue",
    "--granularity",
    "--timeout",
    "--connections",
)
_BUILD_OPTIONS = (
    *_WAREHOUSE_OPTIONS,
    "--full-refresh",
    "--lookback-hours",
    "--hold-back",
)
_COMMANDS: dict[Callable[[SparkSession, Namespace], bool], tuple[str, ...]] = {
    fetch: (*_REQUEST_OPTIONS, "--inbox"),
    poll: (*_REQUEST_OPTIONS, "--load-id"),
    archive: ("--source", "--archive"),
    load: ("--source", "--target", "--feeds", "--from-archive", "--venue", "--load-id"),
    compact: ("--target", "--feeds", "--venue", "--file-bytes", "--sort-bytes"),
    seed: ("--csv", "--target"),
    remap: ("--csv", "--target", "--feeds", "--raw"),
    build: _BUILD_OPTIONS,
    publish: (*_BUILD_OPTIONS, "--schema-prefix"),
    fact: (*_WAREHOUSE_OPTIONS, "--full-refresh", "--lookback-hours", "--per-series"),
    backfill: (*_WAREHOUSE_OPTIONS, "--start", "--end"),
    refresh: (
        *_WAREHOUSE_OPTIONS,
        "--source",
        "--from-archive",
        "--lookback-hours",
        "--load-id",
    ),
    snapshot: ("--source", "--target"),
    audit: (*_WAREHOUSE_OPTIONS, "--lookback-hours"),
    check: (*_WAREHOUSE_OPTIONS, "--suite"),
    stream: ("job", *_PAIR_MAP_OPTIONS, "--source", "--lookback-hours", "--every"),
    query: ("name", "--source", "--output"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = argparse.ArgumentParser(prog="chandlery", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("chandlery").setLevel(logging.INFO)
    return 0 if args.run(SparkSession.getActiveSession() or get_session(), args) else 1


def _open_warehouse(
    spark: SparkSession, args: Namespace
) -> tuple[Warehouse, DataFrame]:
    warehouse = Warehouse(spark, args.target, args.raw, args.feeds)
    return warehouse, _load_pair_map(warehouse, args)


def _load_pair_map(warehouse: Warehouse, args: Namespace) -> DataFrame:
    if args.pair_map:
        return Inputs(warehouse.spark, args.pair_map).pair_map()
    if not warehouse.pair_map.exists():
        raise SystemExit(
            "the warehouse has no symbol map: run 'seed' first, or pass --pair-map"
        )
    return warehouse.pair_map.read_or_empty()


def _build_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    pair_map = _load_pair_map(Warehouse(spark, args.target), args)
    return plan_requests(
        pair_map, args.granularity or ["1h"], select_feeds(args.feeds, args.venue)
    )


def _get_fetch_options(args: Namespace) -> dict:
    return {"timeout": args.timeout, "connections_per_venue": args.connections}


def _read_payloads(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.from_archive:
        return to_payloads(
            read_archive(spark, args.source), str(uuid.uuid4()), utc_now()
        )
    return Inputs(spark, args.source).payloads()


def _check_ingest_report(report_df: DataFrame) -> bool:
    totals_df = report_df.groupBy("venue", "status").agg(
        F.count("*").alias("responses"), F.sum("rows_landed").alias("rows_landed")
    )
    totals_df.orderBy("venue", "status").show(truncate=False)
    return _check_no_problems(
        failures(report_df).select(*SERIES_KEY, "payload_id", "reason"),
        "responses failed",
    )


def _check_no_problems(problems_df: DataFrame, message: str) -> bool:
    """Return whether ``problems_df`` is empty. If not, log its count and show the first rows."""
    if count := problems_df.count():
        log.error("%d %s", count, message)
        problems_df.show(_MAX_PROBLEMS_SHOWN, truncate=False)
    return not count


def _has_no_errors(results: Sequence[Outcome]) -> bool:
    for result in results:
        if result.status != PASS:
            level = logging.ERROR if result.status == ERROR else logging.WARNING
            detail = result.message or f"{result.failures} failures"
            log.log(
                level, "%s, %s: %s", result.check.relation, result.check.name, detail
            )
    return all(result.status != ERROR for result in results)
