"""Apply pair map changes to historical data without a full refresh."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from chandlery.operators.candles import (
    build_time_partitioned_fact,
    filter_settled_from_storage,
)
from chandlery.operators.dislocation import dislocation
from chandlery.operators.joins import join_lookup
from chandlery.operators.sets import symmetric_difference
from chandlery.operators.staging import deduplicate_by_time_range, normalize_valid_rows
from chandlery.plans.warehouse import Warehouse
from chandlery.quality.declared import declared_checks
from chandlery.quality.suite import ERROR, run_suite
from chandlery.schema import (
    CANDLE_TIME_KEY,
    MARKET_CANDLE_KEY,
    PAIR_COLUMNS,
    PAIR_MAP_COLUMNS,
    SYMBOL_KEY,
)
from chandlery.storage.files import HIGH_COMPRESSION_CODEC
from chandlery.storage.scratch import materialize, release_materialized

_PUBLISHED_METRICS = ("venue_count", "min_close", "max_close", "total_volume")
_REPORTED_METRICS = ("venue_count", "spread_bps")
_SIDES = ("old", "new")


class InvalidMapError(ValueError):
    """Raised when a pair map fails its declared checks."""


def apply_pair_map(warehouse: Warehouse, new_map: DataFrame) -> DataFrame:
    """Apply a new pair map and return the resulting changes (see ``diff_dislocation``).

    Newly mapped symbols are backfilled in full, unmapped symbols are deleted, and remapped symbols
    get their new pair and assets. Only hourly partitions containing these symbols are rewritten,
    and dislocation is recomputed only for their old and new pairs. The map itself is overwritten
    last, so an interrupted job detects the same diff on restart. The changes are also written to
    the ``map_edit`` report.
    """
    new_map = materialize(new_map.select(*PAIR_MAP_COLUMNS), "new-map")
    suite = [check for check in declared_checks() if check.relation == "pair_map"]
    check_results = run_suite(suite, {"pair_map": new_map})
    if failed_checks := [
        result.check.name for result in check_results if result.status == ERROR
    ]:
        raise InvalidMapError(
            f"the new map fails its checks: {', '.join(failed_checks)}"
        )
    if not (warehouse.fact.exists() and warehouse.dislocation.exists()):
        raise FileNotFoundError(
            f"{warehouse.root} must be built before its map can be edited"
        )

    old_map = warehouse.pair_map.read_or_empty()
    map_diff_df = materialize(symmetric_difference(new_map, old_map), "edits")
    _restate_symbols(
        warehouse, map_diff_df.select(*SYMBOL_KEY).distinct(), old_map, new_map
    )
    changes_df = _restate_pairs(warehouse, map_diff_df.select("asset_pair").distinct())
    warehouse.publish_pair_map(new_map)
    return changes_df


def diff_dislocation(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return keys whose ``change`` is 'added', 'removed' or 'restated', with old and new metrics."""
    old_df, new_df = (
        df.select(*MARKET_CANDLE_KEY, struct("*").alias(side))
        for side, df in zip(_SIDES, (before_df, after_df))
    )
    old_metrics, new_metrics = (
        struct(*(f"{side}.{name}" for name in _PUBLISHED_METRICS)) for side in _SIDES
    )
    change_type = when(isnull("old"), "added").when(isnull("new"), "removed")
    report_cols = [
        col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in _REPORTED_METRICS
        for side in _SIDES
    ]
    return (
        old_df.join(new_df, list(MARKET_CANDLE_KEY), "full")
        .select(
            *MARKET_CANDLE_KEY,
            change_type.when(old_metrics != new_metrics, "restated").alias("change"),
            *report_cols,
        )
        .filter(isnotnull("change"))
    )


def _restate_symbols(
    warehouse: Warehouse, symbols_df: DataFrame, old_map: DataFrame, new_map: DataFrame
) -> None:
    fact_table = warehouse.fact
    stored_df = join_lookup(fact_table.read_or_empty(), symbols_df, SYMBOL_KEY, "semi")
    candidates_df = stored_df.drop("ohlc_key", *PAIR_COLUMNS)
    new_symbols_df = materialize(
        join_lookup(symbols_df, old_map, SYMBOL_KEY, "anti"), "entering"
    )
    if has_new_symbols := not new_symbols_df.isEmpty():
        history_df = join_lookup(
            normalize_valid_rows(warehouse.raw_tables()),
            new_symbols_df,
            SYMBOL_KEY,
            "semi",
        )
        candidates_df = candidates_df.unionByName(history_df)
    # Range partitioning samples its input first. Materialize it so the tables are scanned only once.
    candidates_df = materialize(candidates_df, "edited-copies", HIGH_COMPRESSION_CODEC)
    candles_df = (
        deduplicate_by_time_range(candidates_df)
        if has_new_symbols
        else candidates_df.repartitionByRange(*CANDLE_TIME_KEY)
    )
    candles_df = materialize(candles_df, "edited-candles", HIGH_COMPRESSION_CODEC)
    release_materialized(new_symbols_df, candidates_df)
    fact_table.amend(
        symbols_df,
        build_time_partitioned_fact(candles_df, new_map),
        fact_table.partitions_of(candles_df),
    )
    release_materialized(candles_df)


def _restate_pairs(warehouse: Warehouse, pairs_df: DataFrame) -> DataFrame:
    def filter_by_pairs(df: DataFrame, how: str = "semi") -> DataFrame:
        return join_lookup(df, pairs_df, ["asset_pair"], how)

    stored_df = warehouse.dislocation.read_or_empty()
    recomputed_df = materialize(
        dislocation(
            filter_settled_from_storage(filter_by_pairs(warehouse.fact.read()))
        ),
        "spreads",
    )
    changes_df = warehouse.store_report(
        "map_edit", diff_dislocation(filter_by_pairs(stored_df), recomputed_df)
    )
    if not pairs_df.isEmpty():
        warehouse.dislocation.replace(
            filter_by_pairs(stored_df, "anti").unionByName(recomputed_df)
        )
    release_materialized(recomputed_df)
    return changes_df
