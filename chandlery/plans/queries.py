"""Predefined warehouse jobs that read a folder of input tables and write to scratch storage."""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chandlery.operators.history import get_rejected_snapshot_rows
from chandlery.operators.staging import filter_loaded_before, filter_loaded_between
from chandlery.periods import OUTAGE, RUN_TIMES
from chandlery.plans.audit import audit_fact
from chandlery.plans.build import build_warehouse, run_refresh_cycle
from chandlery.plans.fact import backfill_fact, drift, get_fact_table, refresh_fact
from chandlery.plans.pair_history import snapshot_pair_map
from chandlery.plans.per_series import refresh_per_series
from chandlery.plans.views import fact_view, settled_view, staged_view
from chandlery.plans.warehouse import Warehouse
from chandlery.schema import PAIR_COLUMNS, SYMBOL_KEY
from chandlery.sources.feeds import BRAMBLE, CINDER, KESTREL
from chandlery.sources.inputs import Inputs
from chandlery.storage.scratch import scratch_path
from chandlery.storage.table import StoredTable


def stage_bramble(spark: SparkSession, folder: str) -> DataFrame:
    """Publish bramble's staging view, converting epoch milliseconds to UTC and strings to decimals."""
    return Warehouse.in_scratch(spark, folder).publish_staging(BRAMBLE)


def stage_cinder(spark: SparkSession, folder: str) -> DataFrame:
    """Publish cinder's staging view, converting epoch seconds to UTC and reordering amount columns."""
    return Warehouse.in_scratch(spark, folder).publish_staging(CINDER)


def stage_kestrel(spark: SparkSession, folder: str) -> DataFrame:
    """Publish kestrel's staging view, converting epoch seconds to UTC and strings to decimals."""
    return Warehouse.in_scratch(spark, folder).publish_staging(KESTREL)


def unify_venue_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the view of all venues' staged candles joined to their asset pairs."""
    pair_map = Inputs(spark, folder).pair_map()
    return Warehouse.in_scratch(spark, folder).publish_unified(
        staged_view(spark, folder), pair_map
    )


def candle_fact_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the candle fact table from all raw rows."""
    pair_map = Inputs(spark, folder).pair_map()
    return Warehouse.in_scratch(spark, folder).publish_fact(pair_map, full_refresh=True)


def candle_fact_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact table after three incremental runs with a global watermark."""
    return _replay_runs(spark, folder).read()


def candle_fact_per_series_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact table after three incremental runs with per-series watermarks."""
    inputs = Inputs(spark, folder)
    table = get_fact_table(spark, scratch_path(spark, "marts"))
    raw = inputs.raw_tables()
    for previous_run_time, run_time in pairwise(
        [datetime.min, *RUN_TIMES, datetime.max]
    ):
        new_raw = filter_loaded_between(raw, previous_run_time, run_time)
        refresh_per_series(
            table,
            filter_loaded_before(raw, run_time),
            inputs.pair_map(),
            arrived=new_raw,
        )
    return table.read()


def incremental_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the candles that are missing or stale after three incremental runs."""
    return drift(_replay_runs(spark, folder).read(), fact_view(spark, folder))


def backfill_fact_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the incrementally built fact table after backfilling the outage period."""
    inputs = Inputs(spark, folder)
    table = _replay_runs(spark, folder)
    backfill_fact(table, inputs.raw_tables(), inputs.pair_map(), *OUTAGE)
    return table.read()


def venue_dislocation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and write the cross-venue close price spread for each settled candle."""
    return Warehouse.in_scratch(spark, folder).publish_dislocation(
        settled_view(spark, folder)
    )


def pair_map_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the pair map history from earlier snapshots, then merge in the latest snapshot."""
    warehouse = Warehouse.in_scratch(spark)
    snapshots_df = Inputs(spark, folder).pair_map_editions()
    is_latest = col("saved_at") == snapshots_df.agg(F.max("saved_at")).scalar()
    rejected_df = snapshot_pair_map(warehouse.snapshot, snapshots_df.filter(~is_latest))
    rejected_df = rejected_df.union(
        snapshot_pair_map(warehouse.snapshot, snapshots_df.filter(is_latest))
    )
    warehouse.report_rows("pair_map_set_aside", rejected_df)
    return warehouse.snapshot.read()


def pair_map_set_aside(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pair map rows rejected from the history, for maintainers to correct manually."""
    return get_rejected_snapshot_rows(
        Inputs(spark, folder).pair_map_editions(), SYMBOL_KEY, PAIR_COLUMNS
    )


def audit_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Verify that incremental refresh is idempotent, updates in place and matches a full refresh."""
    inputs = Inputs(spark, folder)
    return audit_fact(inputs.raw_tables(), inputs.pair_map(), BRAMBLE)


def warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and check every warehouse layer, and return a summary of the published relations."""
    warehouse = Warehouse.in_scratch(spark, folder)
    return build_warehouse(warehouse, Inputs(spark, folder).pair_map()).relations


def payloads_to_dislocation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dislocation table after one refresh cycle ingests the pending payloads."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.in_scratch(spark, folder)
    warehouse.publish_fact(inputs.pair_map())
    run_refresh_cycle(warehouse, inputs.payloads(), inputs.pair_map())
    return warehouse.dislocation.read()


def _replay_runs(spark: SparkSession, folder: str) -> StoredTable:
    inputs = Inputs(spark, folder)
    table = get_fact_table(spark, scratch_path(spark, "marts"))
    raw = inputs.raw_tables()
    for available_raw in [
        *(filter_loaded_before(raw, run_time) for run_time in RUN_TIMES),
        raw,
    ]:
        refresh_fact(table, available_raw, inputs.pair_map())
    return table
