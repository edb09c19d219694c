"""Maintain the SCD Type 2 history table for the pair map."""

from pyspark.sql import DataFrame

from chandlery.functions.keys import surrogate_key
from chandlery.operators.history import merge_snapshots, get_rejected_snapshot_rows
from chandlery.schema import PAIR_COLUMNS, PAIR_HISTORY_SCHEMA, SYMBOL_KEY
from chandlery.storage.table import StoredTable, create_small_df


def build_pair_history(
    snapshots_df: DataFrame, history_df: DataFrame | None = None
) -> DataFrame:
    """Return all versions of each symbol's mapping after merging snapshots into ``history_df``."""
    if history_df is None:
        history_df = create_small_df(snapshots_df.sparkSession, [], PAIR_HISTORY_SCHEMA)
    versions_df = merge_snapshots(history_df, snapshots_df, SYMBOL_KEY, PAIR_COLUMNS)
    return versions_df.select(surrogate_key(SYMBOL_KEY).alias("venue_pair_key"), "*")


def snapshot_pair_map(table: StoredTable, snapshots_df: DataFrame) -> DataFrame:
    """Merge pair map snapshots into the history table and return the rejected rows."""
    table.replace(build_pair_history(snapshots_df, table.read_or_empty()))
    return get_rejected_snapshot_rows(snapshots_df, SYMBOL_KEY, PAIR_COLUMNS)
