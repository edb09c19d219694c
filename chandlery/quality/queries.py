"""Predefined data quality queries over a folder of input tables."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from chandlery.functions.columns import case_when
from chandlery.operators.candles import (
    attach_pairs,
    candle_fact,
    filter_hourly,
    filter_settled_from_storage,
)
from chandlery.operators.dislocation import dislocation
from chandlery.operators.joins import filter_to_max
from chandlery.operators.sets import union_tables
from chandlery.operators.staging import landings, filter_loaded_before, stage_candles
from chandlery.periods import CHECK_TIME, RELOAD_TIME
from chandlery.plans.views import fact_view, staged_view
from chandlery.plans.warehouse import Warehouse
from chandlery.quality import checks, comparisons, rules, sequences
from chandlery.quality.declared import declared_checks
from chandlery.quality.suite import PASS, parse_suite, run_suite
from chandlery.schema import (
    AMOUNT_COLUMNS,
    LOAD_COLUMNS,
    PAIR_MAP_COLUMNS,
    SERIES_KEY,
    SYMBOL_KEY,
)
from chandlery.sources.feeds import BRAMBLE, CINDER, KESTREL, VENUES, Feed
from chandlery.sources.inputs import Inputs
from chandlery.storage.scratch import materialize

_RAW_SERIES = ("_venue_symbol", "_granularity")


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw Bramble rows with a null open time or amount."""
    not_null_rules = {
        name: rules.not_null(name) for name in ("open_time", *AMOUNT_COLUMNS)
    }
    violations = checks.find_violations_by_column(
        Inputs(spark, folder).raw(BRAMBLE), not_null_rules
    )
    return violations.select("column_name", *_RAW_SERIES, "open_time", "_batch_id")


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate response bodies."""
    return checks.unique(Inputs(spark, folder).payloads(), "body")


def check_unique_combination(spark: SparkSession, folder: str) -> DataFrame:
    """Return Bramble candles that are duplicated within a batch."""
    key = [*_RAW_SERIES, "open_time", "_batch_id"]
    return checks.unique_combination(Inputs(spark, folder).raw(BRAMBLE), key)


def check_expression(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw Cinder rows whose open or close is outside the low-high range."""
    condition = "high >= open and high >= close and low <= open and low <= close"
    return checks.find_violations(
        Inputs(spark, folder).raw(CINDER), rules.expression_is_true(condition)
    )


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return granularities other than 1m, 1h or 1d in each raw table."""
    violations = {
        feed.table: checks.accepted_values(raw, "_granularity", ["1m", "1h", "1d"])
        for feed, raw in Inputs(spark, folder).raw_tables().items()
    }
    return union_tables(violations, source_column="table_name")


def check_not_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return placeholder values found in Bramble's amount columns."""
    placeholders = ["NaN", "Infinity", "n/a", "null", ""]
    return checks.not_accepted_values(
        Inputs(spark, folder).raw(BRAMBLE), AMOUNT_COLUMNS, placeholders
    )


def check_accepted_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return Cinder's non-positive close prices and open prices outside the low-high range."""
    range_rules = {
        "close": rules.accepted_range("close", minimum=0, inclusive=False),
        "open": rules.accepted_range("open", minimum="low", maximum="high"),
    }
    value = case_when("column_name", {name: col(name) for name in range_rules})
    violations = checks.find_violations_by_column(
        Inputs(spark, folder).raw(CINDER), range_rules
    )
    return violations.select(
        "column_name", value.alias("value"), *_RAW_SERIES, "time", "_batch_id"
    )


def check_at_least_one(spark: SparkSession, folder: str) -> DataFrame:
    """Return Kestrel series whose VWAP is always null."""
    return checks.at_least_one(Inputs(spark, folder).raw(KESTREL), "vwap", _RAW_SERIES)


def check_not_constant(spark: SparkSession, folder: str) -> DataFrame:
    """Return Cinder series with a constant close price, which indicates a stale feed."""
    return checks.not_constant(Inputs(spark, folder).raw(CINDER), "close", _RAW_SERIES)


def check_not_empty_string(spark: SparkSession, folder: str) -> DataFrame:
    """Find empty or blank values in the pair map snapshots."""
    not_empty_rules = {name: rules.not_empty_string(name) for name in PAIR_MAP_COLUMNS}
    violations = checks.find_violations_by_column(
        Inputs(spark, folder).pair_map_editions(), not_empty_rules
    )
    return violations.select("column_name", "saved_at", *SYMBOL_KEY)


def check_not_null_proportion(spark: SparkSession, folder: str) -> DataFrame:
    """Return Kestrel symbols with a non-null VWAP in less than 95% of their rows."""
    raw = Inputs(spark, folder).raw(KESTREL)
    return checks.not_null_proportion(
        raw, "vwap", at_least=0.95, group_by=["_venue_symbol"]
    )


def check_sequential_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly candles that do not start exactly one hour after the previous candle."""
    candles = filter_hourly(fact_view(spark, folder))
    gaps = sequences.sequential_values(
        candles, "candle_start", period="hour", group_by=SERIES_KEY
    )
    previous = col("previous_candle_start").alias("previous_start")
    return gaps.select(*SYMBOL_KEY, "candle_start", previous)


def check_sequential_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return gaps in the payload ID sequence, which indicate lost responses."""
    gaps = sequences.sequential_values(Inputs(spark, folder).payloads(), "payload_id")
    return gaps.withColumnRenamed("previous_payload_id", "previous_id").drop(
        "row_count"
    )


def check_exclusive_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return Bramble candles whose time range is malformed or overlaps the next one."""
    bounds = ("open_time", "close_time")
    ranges = Inputs(spark, folder).raw(BRAMBLE).select(*_RAW_SERIES, *bounds).distinct()
    return sequences.exclusive_ranges(ranges, *bounds, group_by=_RAW_SERIES).drop(
        "row_count"
    )


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Return ingested symbols missing from the pair map, which never reach the fact table."""
    inputs = Inputs(spark, folder)
    return comparisons.relationships(
        landings(inputs.raw_tables()), inputs.pair_map(), SYMBOL_KEY
    )


def check_equal_rowcount(spark: SparkSession, folder: str) -> DataFrame:
    """Check that Bramble and Kestrel have the same number of hourly candles per pair."""
    fact_tables = [_hourly_fact(spark, folder, feed) for feed in (BRAMBLE, KESTREL)]
    return comparisons.equal_rowcount(*fact_tables, group_by=["asset_pair"])


def check_fewer_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Check that Cinder, which omits idle hours, has fewer candles per pair than Kestrel."""
    fact_tables = [_hourly_fact(spark, folder, feed) for feed in (CINDER, KESTREL)]
    return comparisons.fewer_rows_than(*fact_tables, group_by=["asset_pair"])


def check_cardinality_equality(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs whose row counts differ between the active pair map and its latest snapshot."""
    inputs = Inputs(spark, folder)
    latest_snapshot = filter_to_max(inputs.pair_map_editions(), "saved_at")
    return comparisons.cardinality_equality(
        inputs.pair_map(), latest_snapshot, "asset_pair"
    )


def check_equality(spark: SparkSession, folder: str) -> DataFrame:
    """Compare Cinder's staged candles before and after a reload, to four decimal places."""
    raw = {CINDER: Inputs(spark, folder).raw(CINDER)}
    before = stage_candles(filter_loaded_before(raw, RELOAD_TIME))
    after = stage_candles(raw)
    return comparisons.equality(before, after, exclude=LOAD_COLUMNS, precision=4)


def check_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Return series whose latest load is more than 12 hours before ``CHECK_TIME``."""
    loads = landings(Inputs(spark, folder).raw_tables())
    return checks.recency(
        loads, "_loaded_at", "hour", 12, group_by=SERIES_KEY, as_of=CHECK_TIME
    )


def run_check_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Run the suite in ``cinder_raw.toml``, storing each check's failing rows in scratch space."""
    inputs = Inputs(spark, folder)
    suite = parse_suite(
        files(__package__).joinpath("cinder_raw.toml").read_text(encoding="utf-8")
    )
    relations = {CINDER.table: inputs.raw(CINDER), "pair_map": inputs.pair_map()}
    warehouse = Warehouse.in_scratch(spark)
    results = run_suite(suite, relations, warehouse.failures_folder)
    return warehouse.report_checks("checks", results).select(
        "check_name", "failures", "status"
    )


def declared_checks_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the warehouse's declared checks on fully rebuilt models. Staging is computed once."""
    pair_map = Inputs(spark, folder).pair_map()
    staged = materialize(staged_view(spark, folder), "staged")
    fact_name = "candle_fact_full_refresh"
    relations = {
        **{f"stage_{venue}": staged.filter(col("venue") == venue) for venue in VENUES},
        "unify_venue_candles": attach_pairs(staged, pair_map),
        fact_name: candle_fact(staged, pair_map),
        "venue_dislocation": dislocation(
            candle_fact(filter_settled_from_storage(staged), pair_map)
        ),
        "pair_map": pair_map,
    }
    results = run_suite(declared_checks(fact_name=fact_name), relations)
    report = Warehouse.in_scratch(spark).report_checks("checks", results)
    status = when(col("status") == PASS, PASS).otherwise("fail")
    return report.select("relation", "check_name", "failures", status.alias("status"))


def _hourly_fact(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    inputs = Inputs(spark, folder)
    return filter_hourly(
        candle_fact(stage_candles({feed: inputs.raw(feed)}), inputs.pair_map())
    )
