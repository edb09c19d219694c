"""Tests that compare the SCD Type 2 history with a reference that applies snapshots sequentially."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chandlery.operators.history import join_as_of
from chandlery.plans.pair_history import build_pair_history, snapshot_pair_map
from chandlery.plans.warehouse import Warehouse
from chandlery.schema import PAIR_MAP_SNAPSHOT_SCHEMA, SYMBOL_KEY
from tests.build import hour, table
from tests.compare import assert_rows_equal
from tests.faults import run_with_write_crash

snapshot_rows = st.tuples(
    st.sampled_from([hour(offset) for offset in range(8)]),
    st.just("v"),
    st.sampled_from(["a", "A", "", None]),
    st.sampled_from(["P", "Q", None]),
    st.none(),
    st.just("USD"),
)
SNAPSHOTS = [
    (hour(saved_hour), "v", symbol, pair, None, "USD")
    for saved_hour, symbol, pair in [
        *[(1, "a", "P"), (1, "a", "P"), (1, "b", "P"), (1, None, "P")],
        *[(2, "a", "Q"), (2, "b", "Q"), (2, "b", None)],
        *[(3, "a", "P"), (3, "c", None)],
    ]
]


def build_expected_versions(rows):
    versions, current_by_key = [], {}
    for saved_at, venue, symbol in sorted(
        {row[:3] for row in rows if None not in row[:3]}
    ):
        values, *conflicts = {
            row[1:] for row in rows if row[:3] == (saved_at, venue, symbol)
        }
        latest = current_by_key.get((venue, symbol))
        if conflicts or (latest and tuple(latest[:5]) == values):
            continue
        if latest:
            latest[-1] = saved_at
        current_by_key[venue, symbol] = [*values, saved_at, None]
        versions.append(current_by_key[venue, symbol])
    return versions


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(rows=st.lists(snapshot_rows, min_size=15, max_size=40), cutoff=st.integers(0, 8))
def test_merging_overlapping_snapshot_batches_matches_reference(spark, rows, cutoff):
    snapshots_df = table(spark, PAIR_MAP_SNAPSHOT_SCHEMA, rows)
    history_df = build_pair_history(
        table(spark, PAIR_MAP_SNAPSHOT_SCHEMA, [r for r in rows if r[0] < hour(cutoff)])
    )
    assert_rows_equal(
        build_pair_history(snapshots_df, history_df).drop("venue_pair_key"),
        build_expected_versions(rows),
    )


def test_snapshot_recovers_from_crash_and_is_idempotent(spark, folder):
    history_table = Warehouse(spark, folder).snapshot
    snapshots_df = table(spark, PAIR_MAP_SNAPSHOT_SCHEMA, SNAPSHOTS)
    snapshot_pair_map(history_table, snapshots_df.filter(F.hour("saved_at") == 1))
    later_snapshots_df = snapshots_df.filter(F.hour("saved_at") > 1)
    assert run_with_write_crash(
        1, lambda: snapshot_pair_map(history_table, later_snapshots_df)
    )
    snapshot_pair_map(history_table, later_snapshots_df)
    rejected_df = snapshot_pair_map(
        history_table, snapshots_df.filter(F.hour("saved_at") < 3)
    )
    assert_rows_equal(
        history_table.read().drop("venue_pair_key"), build_expected_versions(SNAPSHOTS)
    )
    assert_rows_equal(
        rejected_df.select("venue_symbol", "asset_pair", "fault"),
        [
            (None, "P", "null_key"),
            ("b", "Q", "conflicting_rows"),
            ("b", None, "conflicting_rows"),
        ],
    )


def test_as_of_join_uses_half_open_validity_intervals(spark):
    history_df = build_pair_history(table(spark, PAIR_MAP_SNAPSHOT_SCHEMA, SNAPSHOTS))
    expected = {
        hour(0.5): None,
        hour(1): "P",
        hour(2): "Q",
        hour(2.99): "Q",
        hour(99): "P",
    }
    schema = "venue string, venue_symbol string, at timestamp_ntz"
    events_df = table(spark, schema, [("v", "a", ts) for ts in expected])
    joined_df = join_as_of(events_df, history_df, SYMBOL_KEY, "at")
    assert_rows_equal(joined_df.select("at", "asset_pair"), expected.items())


def test_as_of_join_handles_key_with_thousands_of_versions(spark):
    snapshots = [(hour(i), "v", "a", str(i), None, None) for i in range(5000)]
    history_df = build_pair_history(
        table(spark, PAIR_MAP_SNAPSHOT_SCHEMA, [*snapshots, SNAPSHOTS[2]])
    )
    expected = [("a", hour(i / 2), str(i // 2)) for i in range(10_000)]
    expected += [("a", hour(-1), None), ("a", hour(9000), "4999")]
    expected += [("b", hour(70), "P"), ("c", hour(70), None)]
    schema = "venue string, venue_symbol string, at timestamp_ntz"
    events_df = table(spark, schema, [("v", symbol, ts) for symbol, ts, _ in expected])
    joined_df = join_as_of(events_df, history_df, SYMBOL_KEY, "at")
    assert_rows_equal(joined_df.select("venue_symbol", "at", "asset_pair"), expected)
