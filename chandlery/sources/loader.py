"""Load venue responses into append-only raw tables, one per venue.

Rows preserve the venue's column names, column order, units and numeric strings. Transformations
are deferred to staging, so bugs there can be fixed without refetching data.

Each load adds a ``load_date=<day>/load=id-<id>`` partition to every table. It first records its
date and venues in a state file keyed by load ID, and marks itself done as the last step. Loads
are therefore idempotent: rerunning with the same ID resumes the load without duplicating rows.
"""

import logging
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.types import StructType

from chandlery.functions.time import utc_now
from chandlery.session import side_by_side
from chandlery.sources.feeds import FEEDS, Feed, select_feeds
from chandlery.sources.inputs import Inputs
from chandlery.sources.payloads import OK, validate_payloads, raw_rows
from chandlery.storage.catalog import notice_change
from chandlery.storage.exchange import recover_pending_swaps
from chandlery.storage.files import Location
from chandlery.storage.scratch import materialize, release_materialized, stored_bytes
from chandlery.storage.table import table_path

log = logging.getLogger(__name__)

DAY_FOLDER, LOAD_FOLDER = "load_date=", "load=id-"
ROWS_PER_FILE = 4_000_000
BYTES_PER_TASK = 2**25
REPORT_TABLE = "load_report"
REPORT_SCHEMA = (
    "payload_id bigint, batch_id string, venue string, venue_symbol string, granularity string, "
    "fetched_at timestamp_ntz, status string, reason string, rows_landed bigint"
)


def load_payloads(
    payloads: DataFrame,
    target: str,
    *,
    venues: Sequence[str] | None = None,
    feeds: Sequence[Feed] = FEEDS,
    load_id: str | None = None,
) -> DataFrame:
    """Append candles from valid responses to the raw tables under ``target``.

    Tables are created as needed. Failed responses are skipped without failing the load. ``venues``
    limits the load to those venues. Reusing a ``load_id`` with different venues raises
    ``ValueError``. Returns the report for this load, with one row per response.
    """
    spark, load_id = payloads.sparkSession, load_id or uuid.uuid4().hex
    feeds = select_feeds(feeds, venues)
    if venues is not None:
        payloads = payloads.filter(col("venue").isin(*venues))
    state = claim_load(spark, target, load_id, feeds)

    def get_partition_path(table: str) -> str:
        return f"{table_path(target, table)}/{DAY_FOLDER}{state['day']}/{LOAD_FOLDER}{load_id}"

    def write_partition(
        table: str, df: DataFrame, row_count: int, scanned_bytes: int
    ) -> None:
        recover_pending_swaps(spark, table_path(target, table))
        if not Location(spark, f"{get_partition_path(table)}/_SUCCESS").exists():
            # Account for input size: each write scans all responses, even if it outputs few rows.
            num_tasks = (
                max(row_count // ROWS_PER_FILE, scanned_bytes // BYTES_PER_TASK) + 1
            )
            writer = df.coalesce(num_tasks).write
            writer.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(
                get_partition_path(table), "overwrite"
            )
        notice_change(spark, table_path(target, table))

    if not state["done"]:
        validated = materialize(
            validate_payloads(payloads.drop("url"), feeds), "judged"
        )
        count_exprs = [
            F.sum(when(validated.venue == feed.venue, validated.rows_landed))
            for feed in feeds
        ]
        payload_count, failed_count, *row_counts = validated.agg(
            F.count("*"), count_if(_is_failed()), *count_exprs
        ).first()
        outputs = [
            (f.table, raw_rows(validated, f), count or 0)
            for f, count in zip(feeds, row_counts)
        ]
        outputs.append(
            (
                REPORT_TABLE,
                validated.to(StructType.fromDDL(REPORT_SCHEMA)),
                payload_count,
            )
        )
        scanned_bytes = stored_bytes(validated)
        side_by_side(
            spark, lambda output: write_partition(*output, scanned_bytes), outputs
        )
        _load_state_location(spark, target, load_id).write_json(state | {"done": True})
        release_materialized(validated)
        if failed_count:
            log.warning(
                "%d responses failed; see %s",
                failed_count,
                get_partition_path(REPORT_TABLE),
            )
    return spark.read.schema(REPORT_SCHEMA).parquet(get_partition_path(REPORT_TABLE))


def claim_load(
    spark: SparkSession, target: str, load_id: str, feeds: Sequence[Feed]
) -> dict:
    """Reserve ``load_id`` for these feeds and return its state, including ``day`` and ``done``."""
    if not re.fullmatch(r"[\w.-]+", load_id):
        raise ValueError(
            f"a load id holds only letters, digits and '_.-', not {load_id!r}"
        )
    state_file = _load_state_location(spark, target, load_id)
    venues = sorted(feed.venue for feed in feeds)
    if not (state := state_file.read_json()):
        state = {"day": str(utc_now().date()), "venues": venues, "done": False}
        state_file.write_json(state)
    if state["venues"] != venues:
        raise ValueError(
            f"the load {load_id} is for {', '.join(state['venues'])}; take a new id"
        )
    return state


def is_load_incomplete(spark: SparkSession, target: str, load_id: str) -> bool:
    """Return whether the load has started but not completed."""
    return (
        not _load_state_location(spark, target, load_id).read_json().get("done", True)
    )


def read_load_report(spark: SparkSession, target: str) -> DataFrame:
    """Read the status of every response across all loads into ``target``."""
    return Inputs(spark, target).table(REPORT_TABLE, REPORT_SCHEMA)


def failures(report: DataFrame) -> DataFrame:
    """Filter a load report to the responses that failed to load."""
    return report.filter(_is_failed())


def _is_failed() -> Column:
    return col("status") != OK


def _load_state_location(spark: SparkSession, target: str, load_id: str) -> Location:
    return Location(spark, f"{target}/_loads/{load_id}.json")
