"""Incremental refresh, backfill and drift detection for the candle fact table.

The latest candle in any extract is still open. Loading only candles after the latest stored one
would leave it at its initial values, so each run reprocesses a lookback window instead. The table
is partitioned by hour, and a run reads and rewrites only the partitions in that window.

All jobs in this module are safe to rerun after an interruption at any point.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when

from chandlery.functions.time import EPOCH, as_utc, is_within
from chandlery.operators.candles import candle_fact, build_time_partitioned_fact
from chandlery.operators.staging import (
    deduplicate_by_time_range,
    normalize_valid_rows,
    stage_candles,
    filter_starting_between,
)
from chandlery.schema import AMOUNT_COLUMNS, CANDLE_KEY, FACT_SCHEMA, LOAD_COLUMNS
from chandlery.sources.feeds import RawTables
from chandlery.storage.table import StoredTable, partition_by_hour, hour_name

LOOKBACK_HOURS = 3

_HOUR = timedelta(hours=1)


def get_fact_table(
    spark: SparkSession, folder: str, name: str = "candle_fact"
) -> StoredTable:
    """Return a handle to the fact table in ``folder``. The table need not exist yet."""
    return StoredTable(
        spark, folder, name, FACT_SCHEMA, partition_by_hour("candle_start")
    )


def refresh_fact(
    table: StoredTable,
    raw: RawTables,
    pair_map: DataFrame,
    *,
    full_refresh: bool = False,
    lookback_hours: int = LOOKBACK_HOURS,
) -> None:
    """Refresh the fact table, building it in full on the first run or with ``full_refresh``.

    Incremental runs upsert candles that start at most ``lookback_hours`` before the latest stored
    candle, so they miss late-arriving candles and corrections older than that.
    """
    if lookback_hours < 0:
        raise ValueError(f"the lookback cannot be negative, but is {lookback_hours}")
    if full_refresh or not table.exists():
        table.replace(
            build_time_partitioned_fact(
                deduplicate_by_time_range(normalize_valid_rows(raw)), pair_map
            ),
            clustered=True,
        )
    else:
        recent_raw = filter_starting_between(raw, window_start(table, lookback_hours))
        table.upsert(candle_fact(stage_candles(recent_raw), pair_map), CANDLE_KEY)


def window_start(table: StoredTable, lookback_hours: int) -> datetime:
    """Return the latest stored ``candle_start`` (or the epoch if none) minus the lookback.

    Only the latest non-empty hourly partition is scanned for rows.
    """
    table.recover()
    for partition in reversed(table.partitions() if table.exists() else []):
        (watermark,) = table.read([partition]).agg(F.max("candle_start")).first()
        if watermark:
            return watermark - lookback_hours * _HOUR
    return EPOCH - lookback_hours * _HOUR


def backfill_fact(
    table: StoredTable,
    raw: RawTables,
    pair_map: DataFrame,
    start: datetime,
    end: datetime,
) -> None:
    """Rebuild the candles that start in ``[start, end)`` (UTC), leaving all others unchanged."""
    start, end = as_utc(start), as_utc(end)
    if start >= end:
        raise ValueError(f"the range from {start} to {end} is empty")
    if not table.exists():
        raise FileNotFoundError(
            f"{table.path} must be built before it can be backfilled"
        )
    inclusive_end = end - timedelta.resolution
    timestamps = [
        start + offset * _HOUR for offset in range((inclusive_end - start) // _HOUR + 1)
    ]
    partitions = set(map(hour_name, [*timestamps, inclusive_end]))
    boundary_df = table.read_or_empty({hour_name(start), hour_name(inclusive_end)})
    rebuilt_df = candle_fact(
        stage_candles(filter_starting_between(raw, start, end)), pair_map
    )
    table.replace(
        boundary_df.filter(~is_within("candle_start", start, end)).unionByName(
            rebuilt_df
        ),
        partitions,
    )


def drift(stored_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return the candles of a full refresh (``current_df``) missing or stale in ``stored_df``.

    ``drift`` is 'missing', 'stale_values' or, if only the load metadata differs, 'stale_provenance'.
    """

    def pack_columns(fact_df: DataFrame, alias: str) -> DataFrame:
        comparison_struct = struct(
            struct(*AMOUNT_COLUMNS).alias("values"), struct(*LOAD_COLUMNS).alias("load")
        )
        return fact_df.select(*CANDLE_KEY, comparison_struct.alias(alias))

    stored_col = col("stored")
    current_col = col("current")
    drift_type = (
        when(stored_col.isNull(), "missing")
        .when(stored_col["values"] != current_col["values"], "stale_values")
        .when(stored_col["load"] != current_col["load"], "stale_provenance")
    )
    return (
        pack_columns(current_df, "current")
        .join(pack_columns(stored_df, "stored"), list(CANDLE_KEY), "left")
        .select(
            *CANDLE_KEY,
            drift_type.alias("drift"),
            stored_col["values"]["close"].alias("stored_close"),
            current_col["values"]["close"].alias("current_close"),
        )
        .filter(isnotnull("drift"))
    )
