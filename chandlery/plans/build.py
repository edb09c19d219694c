"""Warehouse-wide jobs: a build of every layer, and an incremental refresh cycle."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from chandlery.functions.columns import sql_text
from chandlery.functions.time import utc_literal, utc_now
from chandlery.operators.candles import (
    attach_pairs_time_partitioned,
    filter_settled_from_storage,
)
from chandlery.operators.sets import union_by_name
from chandlery.operators.staging import stage_candles, stage_with_rejects
from chandlery.plans.fact import LOOKBACK_HOURS
from chandlery.plans.warehouse import Warehouse
from chandlery.quality.declared import declared_checks
from chandlery.quality.suite import ERROR, Check, Outcome, run_suite
from chandlery.session import side_by_side
from chandlery.sources.feeds import Feed
from chandlery.sources.loader import load_payloads
from chandlery.storage.table import create_small_df

_VIEW_LAYERS = ("staging", "intermediate")
_ALL_STAGED_RELATION = "staged"
_DESCRIPTION_SCHEMA = "layer string, relation string, kind string, row_count bigint, newest_start timestamp_ntz"


@dataclass(frozen=True)
class BuildResult:
    """Result of a build. ``relations`` holds statistics read back from each published relation."""

    relations: DataFrame
    checks: list[Outcome]
    held_back: list[str]


@dataclass(frozen=True)
class _BuildStep:
    """A build DAG node. ``publish`` builds relation ``name`` from the dependencies in ``reads``."""

    layer: str
    name: str
    reads: tuple[str, ...]
    publish: Callable[..., DataFrame]


def build_warehouse(
    warehouse: Warehouse,
    pair_map: DataFrame,
    *,
    full_refresh: bool = False,
    lookback_hours: int = LOOKBACK_HOURS,
    hold_back: bool = False,
    as_of: datetime | None = None,
) -> BuildResult:
    """Publish all relations in dependency order and run the declared checks on each.

    With ``hold_back``, relations downstream of a failed check are skipped. ``as_of`` is the
    timestamp of the pair map snapshot and defaults to now. Check results and relation statistics
    are also written to the ``reports`` layer. The build is idempotent and safe to rerun after an
    interruption. A full build stages the raw rows only once.
    """
    suite = declared_checks(warehouse.feeds)
    steps, staged_df = _plan_build_steps(
        warehouse, pair_map, as_of or utc_now(), full_refresh, lookback_hours
    )
    # The staging relations share the same files, so they are checked and summarized together.
    venue_by_relation = {f"stage_{feed.venue}": feed.venue for feed in warehouse.feeds}
    published: dict[str, DataFrame] = {}
    check_results: list[Outcome] = []

    def is_ready(step: _BuildStep) -> bool:
        failed_relations = {
            result.check.relation
            for result in check_results
            if hold_back and result.status == ERROR
        }
        return (
            step.name not in published
            and published.keys() - failed_relations >= set(step.reads)
        )

    def publish_step(step: _BuildStep) -> None:
        published[step.name] = step.publish(*[published[name] for name in step.reads])

    def run_checks(batch: list[_BuildStep]) -> None:
        relation_names = {step.name for step in batch}
        batch_checks = [check for check in suite if check.relation in relation_names]
        combined_checks = [
            _to_combined_staging_check(check, venue_by_relation)
            for check in batch_checks
        ]
        batch_results = run_suite(
            combined_checks, published | {_ALL_STAGED_RELATION: staged_df}
        )
        check_results.extend(
            replace(result, check=check)
            for check, result in zip(batch_checks, batch_results)
        )

    # Unless failures block downstream steps, each batch's checks run concurrently with the next batch.
    unchecked_steps: list[_BuildStep] = []
    while batch := list(filter(is_ready, steps)):
        jobs = [partial(publish_step, step) for step in batch] + [
            partial(run_checks, unchecked_steps)
        ]
        side_by_side(warehouse.spark, lambda job: job(), jobs)
        run_checks(batch if hold_back else [])
        unchecked_steps = [] if hold_back else batch
    run_checks(unchecked_steps)
    warehouse.report_checks("checks", check_results)
    non_staging_steps = [
        step
        for step in steps
        if step.name in published and step.name not in venue_by_relation
    ]
    summary_dfs = [
        _describe_staging(staged_df, venue_by_relation),
        *(_describe_relation(s, published) for s in non_staging_steps),
    ]
    relations_df = warehouse.store_report("relations", union_by_name(summary_dfs))
    return BuildResult(
        relations_df,
        check_results,
        [step.name for step in steps if step.name not in published],
    )


def run_refresh_cycle(
    warehouse: Warehouse,
    payloads_df: DataFrame,
    pair_map: DataFrame,
    *,
    lookback_hours: int = LOOKBACK_HOURS,
    load_id: str | None = None,
) -> DataFrame:
    """Ingest new payloads, refresh the fact table, rebuild dislocation and return the load report.

    The cycle is idempotent for the marts because staging deduplicates candles. With the same
    ``load_id``, it is also idempotent for the raw tables.
    """
    report_df = load_payloads(
        payloads_df, warehouse.raw_folder, feeds=warehouse.feeds, load_id=load_id
    )
    warehouse.publish_fact(pair_map, lookback_hours=lookback_hours)
    warehouse.publish_dislocation()
    return report_df


def _plan_build_steps(
    warehouse: Warehouse,
    pair_map: DataFrame,
    as_of: datetime,
    full_refresh: bool,
    lookback_hours: int,
) -> tuple[list[_BuildStep], DataFrame]:
    """Return the build steps and the staged candles for all venues.

    Published views remain lazy plans over the raw tables. Downstream steps read materialized rows.
    """
    raw = warehouse.raw_tables()
    staged_df, rejected_df = stage_with_rejects(raw)

    def publish_staging(feed: Feed) -> DataFrame:
        venue_filter = col("venue") == feed.venue
        warehouse.publish_staging(feed, rejected_df.filter(venue_filter))
        return staged_df.filter(venue_filter)

    def publish_unified(stored_map: DataFrame, *_staged_dfs: DataFrame) -> DataFrame:
        warehouse.publish_unified(stage_candles(raw), stored_map)
        return attach_pairs_time_partitioned(staged_df, stored_map)

    def publish_fact(stored_map: DataFrame, unified_df: DataFrame) -> DataFrame:
        if full_refresh or not warehouse.fact.exists():
            return warehouse.rebuild_fact(unified_df, clustered=True)
        # Incremental runs read the raw tables directly so the lookback filter can skip files.
        return warehouse.publish_fact(stored_map, lookback_hours=lookback_hours)

    def publish_dislocation(fact_df: DataFrame) -> DataFrame:
        return warehouse.publish_dislocation(filter_settled_from_storage(fact_df))

    def publish_snapshot(stored_map: DataFrame) -> DataFrame:
        return warehouse.publish_snapshot(
            stored_map.withColumn("saved_at", utc_literal(as_of))
        )

    staging_steps = [
        _BuildStep("staging", f"stage_{feed.venue}", (), partial(publish_staging, feed))
        for feed in raw
    ]
    staging_names = [step.name for step in staging_steps]
    steps = [
        _BuildStep(
            "seeds", "pair_map", (), partial(warehouse.publish_pair_map, pair_map)
        ),
        *staging_steps,
        _BuildStep(
            "intermediate",
            "unify_venue_candles",
            ("pair_map", *staging_names),
            publish_unified,
        ),
        _BuildStep(
            "marts", "candle_fact", ("pair_map", "unify_venue_candles"), publish_fact
        ),
        _BuildStep("marts", "venue_dislocation", ("candle_fact",), publish_dislocation),
        _BuildStep("snapshots", "pair_map_snapshot", ("pair_map",), publish_snapshot),
    ]
    return steps, staged_df


def _to_combined_staging_check(
    check: Check, venue_by_relation: dict[str, str]
) -> Check:
    """Rewrite a staging check to run on the combined staged candles, scoped to its venue."""
    if check.relation not in venue_by_relation:
        return check
    venue_filter = f"venue = {sql_text(venue_by_relation[check.relation])}"
    combined_check = replace(
        check, relation=_ALL_STAGED_RELATION, name=check.failure_table
    )
    is_key_check = check.kind == "unique_combination" and check.measure is None
    if is_key_check and "venue" in check.arguments["columns"]:
        return replace(combined_check, measure=f"count_if({venue_filter})")
    return replace(combined_check, where=f"{venue_filter} AND ({check.where})")


def _describe_staging(
    staged_df: DataFrame, venue_by_relation: dict[str, str]
) -> DataFrame:
    stats_df = staged_df.groupBy("venue").agg(count("*"), F.max("candle_start"))
    stats_by_venue = {venue: stats for venue, *stats in stats_df.collect()}
    rows = [
        ("staging", name, "view", *stats_by_venue.get(venue, (0, None)))
        for name, venue in venue_by_relation.items()
    ]
    return create_small_df(staged_df.sparkSession, rows, _DESCRIPTION_SCHEMA)


def _describe_relation(step: _BuildStep, published: dict[str, DataFrame]) -> DataFrame:
    df = published[step.name]
    start_col = col("candle_start") if "candle_start" in df.columns else lit(None)
    return df.agg(
        lit(step.layer).alias("layer"),
        lit(step.name).alias("relation"),
        lit("view" if step.layer in _VIEW_LAYERS else "table").alias("kind"),
        count("*").alias("row_count"),
        F.max(start_col.cast("timestamp_ntz")).alias("newest_start"),
    )
