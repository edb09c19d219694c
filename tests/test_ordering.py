"""Tests that bucketed window operations match a single window over the full dataset."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, collect_list, desc, floor, lag

from chandlery.operators.ordering import (
    apply_lookback_window,
    build_nested_buckets,
    add_row_numbers,
)
from tests.build import table
from tests.compare import assert_rows_equal


@pytest.mark.parametrize("reach", [1, 3, 24])
def test_lookback_window_spans_sparse_and_empty_buckets(spark, reach):
    rng = random.Random(reach)
    sizes = {"dense": 900, "sparse": 40, "single": 1, None: 60}
    rows = [
        (name, position)
        for name, size in sizes.items()
        for position in rng.sample(range(1000), size)
    ]
    series_df = table(spark, "name string, at int", rows)

    def add_preceding_values(df, window):
        lookback_window = window.rowsBetween(-reach, -1)
        return df.withColumn("earlier", collect_list("at").over(lookback_window))

    buckets = [floor(col("at") / width) for width in (10, 100)]
    actual_df = apply_lookback_window(
        series_df, ["name"], ["at"], buckets, reach, add_preceding_values
    )
    assert_rows_equal(
        actual_df,
        add_preceding_values(series_df, Window.partitionBy("name").orderBy("at")),
    )


def test_nested_buckets_preserve_order_across_int64_range(spark):
    rng = random.Random(0)
    ids = {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (5, 14, 32, 63)
        for _ in range(80)
    }
    ids = sorted(ids | {-(2**63), 2**63 - 2, 2**63 - 1})

    def add_previous_id(df, window):
        return df.withColumn("previous", lag("id").over(window))

    ids_df = table(spark, "id long", [(row_id,) for row_id in ids])
    actual_df = apply_lookback_window(
        ids_df, [], ["id"], build_nested_buckets(col("id")), 1, add_previous_id
    )
    assert_rows_equal(actual_df, zip(ids, [None, *ids]))


def test_rows_are_numbered_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(500).withColumn("tie", col("id") % 3)
    sorted_ids = sorted(range(500), key=lambda row_id: (-(row_id % 3), row_id))
    numbered_df = add_row_numbers(df, [desc("tie"), "id"], "place").select(
        "place", "id"
    )
    assert_rows_equal(numbered_df, enumerate(sorted_ids, start=1))
