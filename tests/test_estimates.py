"""Test that approximate aggregates and fitted models stay within their error bounds."""

import random
from bisect import bisect_left, bisect_right
from datetime import timedelta

import numpy as np
import pytest

from chandlery.analytics import queries
from chandlery.analytics.clusters import cluster_pairs
from chandlery.analytics.forecast import forecast_spread_levels
from chandlery.periods import TRAINING_END
from chandlery.schema import DISLOCATION_SCHEMA
from chandlery.sql_files import load_sql
from tests.build import hour, table
from tests.compare import assert_rows_equal, data_folder, connect_duckdb

POINT_SCHEMA = "asset_pair string, mean_level double, max_level double"


def query_duckdb(folder, query, sql_name="venue_dislocation"):
    return (
        connect_duckdb(folder)
        .execute(query.format(f"({load_sql(sql_name)})"))
        .fetchall()
    )


def make_dislocations(spark, spreads_by_hour):
    rows = [
        {
            "asset_pair": "AB",
            "granularity": "1h",
            "candle_start": hour(start),
            "spread_bps": bps,
        }
        for start, bps in spreads_by_hour.items()
    ]
    return table(spark, DISLOCATION_SCHEMA, rows)


def assert_valid_clusters(rows):
    def compute_inertia(groups):
        return sum(
            ((group - group.mean(axis=0)) ** 2).sum() for group in groups if len(group)
        )

    points = np.array([(row.mean_level, row.max_level) for row in rows])
    cluster_ids = np.array([row.cluster_id for row in rows])
    distinct_points = set(map(tuple, points))
    assert set(cluster_ids) == set(range(min(4, len(distinct_points))))
    assert len(set(zip(map(tuple, points), cluster_ids))) == len(distinct_points)
    clusters = [
        points[cluster_ids == cluster_id] for cluster_id in sorted(set(cluster_ids))
    ]
    centroids = [tuple(cluster.mean(axis=0)) for cluster in clusters]
    assert centroids == sorted(centroids)
    for row in rows:
        assert (row.centre_mean, row.centre_max) == pytest.approx(
            centroids[row.cluster_id]
        )
    for axis in (0, 1):
        order = sorted(
            range(len(rows)), key=lambda i: (points[i, axis], rows[i].asset_pair)
        )
        assert (
            compute_inertia(clusters)
            <= compute_inertia(np.array_split(points[order], 4)) + 1e-12
        )


def test_approx_quantiles_are_within_rank_tolerance(spark):
    folder = data_folder("sf0.1")
    query = """SELECT granularity, candle_start::DATE, list(spread_bps ORDER BY spread_bps)
        FROM {} WHERE spread_bps IS NOT NULL GROUP BY ALL"""
    groups = {row[:2]: row[2] for row in query_duckdb(folder, query)}
    actual = queries.approx_spread_quantiles(spark, folder).collect()
    assert {row[:2]: row.candle_count for row in actual} == {
        k: len(v) for k, v in groups.items()
    }
    for row in actual:
        values, tolerance = groups[row[:2]], 0.001 * row.candle_count + 1
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(
                abs(rank - quantile * len(values)) <= tolerance for rank in ranks
            )


def test_distinct_counts_are_within_five_percent(spark):
    folder = data_folder("sf0.1")
    query = """SELECT venue, _loaded_at::DATE AS day, count(*),
        count(DISTINCT (venue_symbol, granularity, epoch))
        FROM {} WHERE epoch IS NOT NULL GROUP BY venue, ROLLUP (day)"""
    expected = {row[:3]: row[3] for row in query_duckdb(folder, query, "raw_rows")}
    actual = {
        row[:3]: row[3]
        for row in queries.approx_distinct_candles(spark, folder).collect()
    }
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_mse_matches_least_squares_on_holdout_set(spark, size):
    folder = data_folder(size)
    query = """SELECT asset_pair, candle_start, ln(1 + spread_bps)
        FROM {} WHERE granularity = '1h' AND spread_bps IS NOT NULL"""
    levels = {row[:2]: row[2] for row in query_duckdb(folder, query)}
    examples = [
        (pair, start, levels[pair, start - timedelta(hours=1)], level)
        for (pair, start), level in levels.items()
        if (pair, start - timedelta(hours=1)) in levels
    ]
    holdout = [example for example in examples if example[1] >= TRAINING_END]
    coefficients = np.polyfit(
        *zip(*[example[2:] for example in examples if example[1] < TRAINING_END]), 1
    )
    expected_mse = np.mean(
        [
            (np.polyval(coefficients, previous) - level) ** 2
            for *_, previous, level in holdout
        ]
    )

    actual = queries.spread_forecast(spark, folder).collect()
    assert_rows_equal([row[:4] for row in actual], holdout)
    mse = np.mean([(row.predicted_level - row.actual_level) ** 2 for row in actual])
    assert mse == pytest.approx(expected_mse)


@pytest.mark.parametrize(("training", "shift"), [(199, 0), (200, 0), (300, 80)])
def test_forecast_matches_least_squares_across_training_sizes_and_level_shift(
    spark, training, shift
):
    rng = random.Random(training)
    spreads = [rng.uniform(0, 30) + shift * (start > training) for start in range(400)]
    levels = np.log1p(spreads)
    coefficients = np.polyfit(levels[:training], levels[1 : training + 1], 1)
    actual = forecast_spread_levels(
        make_dislocations(spark, dict(enumerate(spreads))), hour(training + 1)
    )
    expected = [
        (hour(start + 1), np.polyval(coefficients, levels[start]))
        for start in range(training, 399)
    ]
    assert_rows_equal(actual.select("candle_start", "predicted_level"), expected)


def test_forecast_is_deterministic_and_has_no_lookahead_bias(spark):
    rng = random.Random(8)
    spreads_by_hour = {start: rng.uniform(0, 30) for start in range(400)}

    def get_predictions(dislocations):
        rows = forecast_spread_levels(dislocations, hour(300)).collect()
        return {
            row[1]: row.predicted_level for row in rows if row.candle_start <= hour(350)
        }

    altered = make_dislocations(
        spark, spreads_by_hour | dict.fromkeys(range(350, 400), 999.0)
    ).repartition(5)
    assert get_predictions(
        make_dislocations(spark, spreads_by_hour)
    ) == get_predictions(altered)


def test_forecast_falls_back_to_previous_level_for_constant_feature(spark):
    spreads = {0: 1.0, 1: 1.0, 2: 3.0, 2.5: 4.0, 3: 5.0, 3.5: 6.0, 4: None, 5: 7.0}
    actual = forecast_spread_levels(make_dislocations(spark, spreads), hour(3)).select(
        "candle_start", "predicted_level"
    )
    assert_rows_equal(actual, [(hour(3), np.log1p(3.0)), (hour(3.5), np.log1p(4.0))])


def test_pair_clusters_are_valid_and_deterministic(spark):
    folder = data_folder("sf0.01")
    query = """SELECT asset_pair, avg(ln(1 + spread_bps)), max(ln(1 + spread_bps))
        FROM {} WHERE granularity = '1h' AND spread_bps IS NOT NULL GROUP BY ALL"""
    actual = queries.pair_behaviour_clusters(spark, folder).collect()
    assert_rows_equal([row[:3] for row in actual], query_duckdb(folder, query))
    assert_valid_clusters(actual)
    assert sorted(actual) == sorted(
        queries.pair_behaviour_clusters(spark, folder).collect()
    )


@pytest.mark.parametrize(
    "points",
    [
        [(0.1, 0.3)],
        [(0.1, 0.3)] * 9 + [(1.0, 2.0)],
        [(1 / 3e9, 1 / 3e9)] * 40 + [(1.0, 1.0), (1.0, 2.0), (1.0, 3.0), (5.0, 9.0)],
    ],
    ids=["one", "two distinct", "mostly equal"],
)
def test_clustering_handles_few_or_duplicate_points(spark, points):
    df = table(
        spark, POINT_SCHEMA, [(f"P{i}", *point) for i, point in enumerate(points)]
    )
    assert_valid_clusters(cluster_pairs(df).collect())


def test_empty_input_produces_no_clusters(spark):
    assert_rows_equal(cluster_pairs(table(spark, POINT_SCHEMA, [])), [])
