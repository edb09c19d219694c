"""Verify the incremental refresh of the fact table against real data.

The audit builds its own tables in scratch space and does not modify the inputs or the warehouse.
"""

from collections.abc import Collection
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    equal_null,
    isnotnull,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from chandlery.functions.time import add_periods, period_number
from chandlery.operators.joins import filter_to_max
from chandlery.operators.sets import group_checksums, union_by_name, count_rows_by_table
from chandlery.plans.fact import LOOKBACK_HOURS, get_fact_table, refresh_fact
from chandlery.quality.checks import unique
from chandlery.schema import AMOUNT_TYPE, AMOUNT_COLUMNS, LOAD_COLUMNS
from chandlery.session import side_by_side
from chandlery.sources.feeds import Feed, RawTables
from chandlery.storage.scratch import materialize, scratch_folder
from chandlery.storage.table import StoredTable, partition_by_hour

# Sentinel values that identify the candles re-ingested by the audit.
PROBE_CLOSE = 99999
PROBE_BATCH = "restatement-proof"

_NULL_HOUR_KEY = ""


class AuditedFact:
    """The current state of a fact table, with summaries cached for reuse across comparisons.

    For a stored table, an instance is only valid until the next write to that table.
    """

    def __init__(self, fact: StoredTable | DataFrame):
        self._table = fact if isinstance(fact, StoredTable) else None
        self._rows = fact.read() if self._table else fact
        self._hour = coalesce(partition_by_hour("candle_start"), lit(_NULL_HOUR_KEY))

    @cached_property
    def checksums(self) -> DataFrame:
        """Hourly ``group_checksums``, independent of column order."""
        hourly_checksums = group_checksums(
            self._rows.select(*sorted(self._rows.columns)), self._hour
        )
        return (
            materialize(hourly_checksums, "checksums")
            if self._table
            else hourly_checksums
        )

    @cached_property
    def duplicate_keys(self) -> int:
        """The number of ``ohlc_key`` values that occur more than once."""
        return unique(self._rows, "ohlc_key").count()

    def in_hours(self, hours: Collection[str]) -> DataFrame:
        """Return the rows in the given hours. For a stored table, only those partitions are read."""
        df = (
            self._table.read(hours)
            if self._table and _NULL_HOUR_KEY not in hours
            else self._rows
        )
        return df.filter(self._hour.isin(list(hours)))


def audit_fact(
    raw_tables: RawTables,
    pair_map: DataFrame,
    feed: Feed,
    *,
    lookback_hours: int = LOOKBACK_HOURS
) -> DataFrame:
    """Run the audit and return one row per ``property``, with diff counts and a ``passed`` flag.

    'idempotent': a run without new rows changes nothing. 'restated': after the latest candles of
    ``feed`` are re-ingested with a different close, a run updates exactly those rows.
    'equals_full_refresh': the resulting table matches one built from scratch.
    """
    spark = pair_map.sparkSession
    refresh = partial(refresh_fact, pair_map=pair_map, lookback_hours=lookback_hours)
    with scratch_folder(spark, "audit") as audit_dir:
        initial, incremental, rebuilt = (
            get_fact_table(spark, audit_dir, n) for n in ("first", "kept", "rebuilt")
        )
        refresh(initial, raw_tables)
        baseline = initial.read()
        incremental.replace(baseline, clustered=True)
        refresh(incremental, raw_tables)
        before = AuditedFact(initial)
        idempotency_result = materialize(
            compare_facts("idempotent", AuditedFact(incremental), before), "finding"
        )

        latest_candles = filter_to_max(
            baseline.filter(col("venue") == feed.venue), "candle_start"
        )
        latest_candles = materialize(latest_candles, "forming")
        probes = _with_probe_values(latest_candles)
        raw_with_probes = raw_tables | {
            feed: raw_tables[feed].unionByName(_to_raw_rows(probes, feed))
        }
        side_by_side(
            spark, lambda table: refresh(table, raw_with_probes), [incremental, rebuilt]
        )
        after = AuditedFact(incremental)
        restatement_result = compare_facts(
            "restated", after, before, due=(probes, latest_candles)
        )
        full_refresh_result = compare_facts(
            "equals_full_refresh", after, AuditedFact(rebuilt)
        )
        return materialize(
            union_by_name(
                [idempotency_result, restatement_result, full_refresh_result]
            ),
            "findings",
        )


def compare_facts(
    property_name: str,
    left: AuditedFact | DataFrame,
    right: AuditedFact | DataFrame,
    due: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Compare two fact tables and return one summary row, with ``property_name`` as its ``property``.

    ``passed`` is true if the row counts match, the left side has no duplicate keys, and the left-only
    and right-only rows are exactly the expected ones given in ``due`` (none by default).

    Hours are compared by checksum first. Those with a checksum mismatch or an expected difference
    are then compared row by row.
    """
    left, right = (
        f if isinstance(f, AuditedFact) else AuditedFact(f) for f in (left, right)
    )
    expected_left, expected_right = map(
        AuditedFact, due or (left.in_hours([]), right.in_hours([]))
    )
    sides = {
        "_left": left,
        "_right": right,
        "_due_left": expected_left,
        "_due_right": expected_right,
    }
    checksums = union_by_name(
        fact.checksums.withColumn("side", lit(s)) for s, fact in sides.items()
    )
    side_checksums = [
        F.max(when(checksums.side == s, checksums.checksum)).alias(s) for s in sides
    ]
    hourly_checksums = checksums.groupBy("group").agg(*side_checksums)
    is_diff_expected = isnotnull("_due_left") | isnotnull("_due_right")
    # At most one value per calendar hour is collected to the driver, so the list is bounded.
    left_count, right_count, hours_to_compare = hourly_checksums.agg(
        zeroifnull(F.sum("_left.rows")),
        zeroifnull(F.sum("_right.rows")),
        collect_list(
            when(is_diff_expected | ~equal_null("_left", "_right"), col("group"))
        ),
    ).first()

    row_counts = count_rows_by_table(
        **{side: fact.in_hours(set(hours_to_compare)) for side, fact in sides.items()}
    )
    left_only = (col("_left") > 0) & (col("_right") == 0)
    right_only = (col("_right") > 0) & (col("_left") == 0)
    matches_expected = (left_only == (col("_due_left") > 0)) & (
        right_only == (col("_due_right") > 0)
    )
    totals = row_counts.agg(
        lit(left_count).cast("long").alias("left_rows"),
        lit(right_count).cast("long").alias("right_rows"),
        count_if(left_only).alias("left_only"),
        count_if(right_only).alias("right_only"),
        lit(left.duplicate_keys).cast("long").alias("duplicate_keys"),
        count_if(~matches_expected).alias("_surprises"),
    )
    passed = (
        (col("left_rows") == col("right_rows"))
        & (col("duplicate_keys") == 0)
        & (col("_surprises") == 0)
    )
    result = totals.select(
        lit(property_name).alias("property"), "*", passed.alias("passed")
    )
    return result.drop("_surprises")


def _with_probe_values(candles: DataFrame) -> DataFrame:
    return candles.withColumns(
        {
            "close": lit(PROBE_CLOSE).cast(AMOUNT_TYPE),
            "_loaded_at": add_periods("hour", 1, "_loaded_at"),
            "_batch_id": lit(PROBE_BATCH),
        }
    )


def _to_raw_rows(candles: DataFrame, feed: Feed) -> DataFrame:
    """Convert fact rows to the venue's raw schema. Fields missing from the fact table are null."""
    return candles.select(
        period_number(feed.epoch_unit.period, "candle_start").alias(feed.epoch_field),
        *[
            col(name).cast(dtype).alias(name)
            for name, dtype in feed.fields
            if name in AMOUNT_COLUMNS
        ],
        col("venue_symbol").alias("_venue_symbol"),
        col("granularity").alias("_granularity"),
        *LOAD_COLUMNS,
    ).to(StructType.fromDDL(feed.raw_schema))
