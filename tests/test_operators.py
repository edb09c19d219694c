"""Tests for the general-purpose DataFrame operators."""

import operator
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from chandlery.operators.columns import column_values, empty_to_null, select_except
from chandlery.operators.dedupe import deduplicate
from chandlery.operators.joins import scalar_subquery
from chandlery.operators.reshape import pivot_columns, unpivot
from chandlery.operators.sets import difference_counts, union_tables
from chandlery.operators.spine import date_spine, generate_series
from tests.build import to_decimal, hour, table
from tests.compare import assert_rows_equal


@pytest.fixture
def unlike_tables(spark):
    return {
        "left": table(spark, "id int, Price string", [(1, "n/a")]),
        "right": table(
            spark, "price decimal(38,18), `a.b` int, id long", [(to_decimal(0), 7, 2)]
        ),
    }


def test_union_matches_columns_by_name_and_keeps_first_type(unlike_tables):
    union_df = union_tables(unlike_tables)
    assert union_df.dtypes[1:] == [("id", "int"), ("Price", "string"), ("a.b", "int")]
    assert_rows_equal(
        union_df, [("left", 1, "n/a", None), ("right", 2, "0." + "0" * 18, 7)]
    )


def test_union_options(unlike_tables):
    id_only_df = union_tables(
        unlike_tables,
        include=["ID"],
        types={"id": "string"},
        where="id > 1",
        source_column=None,
    )
    assert_rows_equal(id_only_df, [("2",)])
    without_price_df = union_tables(unlike_tables, exclude=["PRICE"])
    assert without_price_df.columns == ["source_relation", "id", "a.b"]
    with pytest.raises(ValueError, match="not both"):
        union_tables(unlike_tables, include=["id"], exclude=["price"])
    with pytest.raises(ValueError, match="no column"):
        union_tables(unlike_tables, include=["other"])


def test_difference_counts_with_and_without_duplicates(spark):
    left_df = table(
        spark, "a int, b string", [(1, None), (1, None), (2, "x"), (2, "x"), (3, "y")]
    )
    right_df = table(spark, "b string, a int", [(None, 1), ("Y", 3)])
    assert_rows_equal(difference_counts(left_df, right_df), [(2, 1)])
    assert_rows_equal(difference_counts(left_df, right_df, repeats=True), [(4, 1)])
    assert_rows_equal(difference_counts(left_df.limit(0), right_df.limit(0)), [(0, 0)])


def test_deduplicate_keeps_null_keys_and_sorts_nulls_last(spark):
    rows = [(None, 2, "b"), (None, 1, None), (1, None, "c"), (1, 5, "d"), (1, 5, "d")]
    events_df = table(spark, "key int, version int, note string", rows)
    assert_rows_equal(
        deduplicate(events_df, ["key"], ["version"]), [(None, 1, None), (1, 5, "d")]
    )
    assert_rows_equal(
        deduplicate(events_df, ["key"], [desc("version")]),
        [(None, 2, "b"), (1, 5, "d")],
    )


def test_select_except_and_empty_to_null_resolve_columns_from_schema(spark):
    df = table(spark, "`a.b` string, Note string, n int", [("", " ", 0)])
    assert select_except(df, ["NOTE", "none"], prefix="<", suffix=">").columns == [
        "<a.b>",
        "<n>",
    ]
    assert select_except(df, df.columns).columns == []
    assert_rows_equal(empty_to_null(df), [(None, " ", 0)])


def test_column_values_orders_by_count_or_custom_aggregate(spark):
    df = table(
        spark, "x string, n int", [("b", 1), ("b", 2), ("a", 9), (None, 5), ("B", 0)]
    )
    assert_rows_equal(
        column_values(df, "x"), [("b", 2, 1), ("B", 1, 2), ("a", 1, 3), (None, 1, 4)]
    )
    lowest_sums_df = column_values(
        df, "x", where="n > 0", order_by=F.sum("n"), ascending=True, limit=2
    )
    assert_rows_equal(lowest_sums_df, [("b", 2, 1), (None, 1, 2)])


def test_pivot_returns_zero_for_missing_values(spark):
    df = table(
        spark, "size string, tone string", [("S", "Teal's"), ("S", "rose"), ("M", None)]
    )
    pivoted_df = df.groupBy("size").agg(
        *pivot_columns("tone", ["Teal's", "rose"], suffix=" count", slug_names=True),
        *pivot_columns("tone", ["rose"], compare=operator.ne, then=10, prefix="not "),
    )
    assert pivoted_df.columns == ["size", "teals_count", "rose_count", "not rose"]
    assert_rows_equal(pivoted_df, [("S", 1, 1, 10), ("M", 0, 0, 0)])


def test_unpivot_keeps_nulls_and_casts_booleans_to_strings(spark):
    df = table(
        spark, "id int, flag boolean, `a.b` int, spare int", [(1, True, None, 9)]
    )
    assert_rows_equal(
        unpivot(df, keep=["ID"], drop=["Spare"]),
        [(1, "flag", "true"), (1, "a.b", None)],
    )


def test_scalar_subquery_distinguishes_empty_result_from_null(spark):
    queries = [
        table(spark, "x int, y int", rows) for rows in ([(4, 5)], [(None, 5)], [])
    ]
    actual_df = spark.range(2).select(
        [scalar_subquery(query, default=-1) for query in queries]
    )
    assert_rows_equal(actual_df, [(4, None, -1)] * 2)


def test_generate_series_includes_end_and_date_spine_excludes_it(spark):
    assert_rows_equal(generate_series(spark, 3), [(1,), (2,), (3,)])
    assert_rows_equal(
        date_spine(spark, "hour", hour(1), hour(4)), [(hour(n), n) for n in (1, 2, 3)]
    )
    months_df = date_spine(spark, "month", date(2026, 1, 31), date(2026, 4, 1)).select(
        "date_month"
    )
    assert_rows_equal(
        months_df, [(datetime(2026, m, day),) for m, day in ((1, 31), (2, 28), (3, 31))]
    )
    with pytest.raises(ValueError, match="positive"):
        date_spine(spark, "day", hour(1), hour(4))
