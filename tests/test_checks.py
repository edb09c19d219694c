"""Test each data quality check with passing rows, failing rows and nulls."""

import operator
import random
from collections import Counter
from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql.functions import lit, timestamp_seconds

from chandlery.quality import checks, comparisons, rules, sequences
from tests.build import hour, table
from tests.compare import assert_rows_equal

GROUPED_SCHEMA = "g string, x int"


def values(spark, data_type, *column_values):
    return table(spark, f"x {data_type}", [(value,) for value in column_values])


def test_row_rules_pass_when_predicate_is_null(spark):
    numbers = values(spark, "int", 0, 1, 2, None)
    strings = values(spark, "string", "", " ", "\t", None)
    for df, rule, invalid_values in [
        (numbers, rules.not_null("x"), [None]),
        (numbers, rules.expression_is_true("x % 2 = 0"), [1]),
        (numbers, rules.expression_is_true("> 0", column="x"), [0]),
        (numbers, rules.accepted_range("x", 0, 2), []),
        (numbers, rules.accepted_range("x", 0, 2, inclusive=False), [0, 2]),
        (numbers, rules.accepted_range("x", lit(None), "3 - x"), [2]),
        (strings, rules.not_empty_string("x"), ["", " "]),
        (strings, rules.not_empty_string("x", trim=False), [""]),
    ]:
        assert_rows_equal(
            checks.find_violations(df, rule), [(value,) for value in invalid_values]
        )


def test_row_is_reported_once_per_failing_column(spark):
    df = table(spark, GROUPED_SCHEMA, [(None, None), ("a", None), ("a", 1)])
    actual = checks.find_violations_by_column(
        df, {name: rules.not_null(name) for name in "gx"}
    )
    assert_rows_equal(actual, [("g", None, None), ("x", None, None), ("x", "a", None)])


def test_duplicate_nulls_fail_unique_combination_but_pass_unique(spark):
    df = values(spark, "int", 1, 2, 2, None, None)
    assert_rows_equal(checks.unique(df, "x"), [(2, 2)])
    assert_rows_equal(checks.unique_combination(df, ["x"]), [(2, 2), (None, 2)])


def test_unique_combination_finds_same_duplicates_with_prefilter(spark):
    edge_cases = [
        ("a", 1),
        (None, 1),
        (None, 1),
        (None, None),
        (None, None),
        ("a", None),
    ]
    df = table(spark, GROUPED_SCHEMA, [*edge_cases, *(("a", i) for i in range(20_000))])
    duplicates = checks.unique_combination(df, ["g", "x"], screen=True)
    assert_rows_equal(duplicates, [("a", 1, 2), (None, 1, 2), (None, None, 2)])


def test_accepted_and_not_accepted_values(spark):
    df = values(spark, "string", "a", "a", "A", "A", None)
    assert_rows_equal(checks.accepted_values(df, "x", ["a", "b"]), [("A", 2)])
    assert_rows_equal(checks.not_accepted_values(df, ["x"], ["a", "b"]), [("x", "a")])


def test_aggregate_checks_with_and_without_grouping(spark):
    rows = [("void", None), ("flat", 1), ("flat", None), ("ok", 1), ("ok", 2)]
    df = table(spark, GROUPED_SCHEMA, rows)
    assert_rows_equal(checks.at_least_one(df, "x", ["g"]), [("void", 1)])
    assert_rows_equal(checks.at_least_one(df, "x"), [])
    assert_rows_equal(checks.at_least_one(df.limit(0), "x"), [(0,)])
    assert_rows_equal(checks.not_constant(df, "x", ["g"]), [("flat", 1)])
    assert_rows_equal(checks.not_constant(df, "x"), [])
    proportions = checks.not_null_proportion(df, "x", 0.5, 0.9, ["g"])
    assert_rows_equal(proportions, [("void", 1, 0.0), ("ok", 2, 1.0)])
    assert_rows_equal(checks.not_null_proportion(df, "x", 0.6), [])
    assert_rows_equal(checks.not_null_proportion(df.limit(0), "x", 0.6), [])


def test_recency_by_timestamp_or_date(spark):
    df = values(spark, "timestamp_ntz", hour(-30), hour(2), None)
    assert_rows_equal(checks.recency(df, "x", "day", 1, as_of=hour(26)), [])
    assert_rows_equal(
        checks.recency(df, "x", "day", 1, as_of=hour(27)), [(hour(2), hour(3))]
    )
    assert_rows_equal(
        checks.recency(df, "x", "day", 1, as_of=hour(27), dates_only=True), []
    )
    assert_rows_equal(checks.recency(df.limit(0), "x", "day", 1), [])


def test_relationships_with_parent_filter(spark):
    children = values(spark, "long", 1, 2, 2, 3, None)
    parents = table(
        spark, "g string, id int", [("live", 1), ("gone", 2), ("live", None)]
    )
    orphans = comparisons.relationships(children, parents, ["x"], ["id"], "g = 'live'")
    assert_rows_equal(orphans, [(2, 2), (3, 1)])


def test_row_count_checks_with_unmatched_groups(spark):
    left = values(spark, "string", "more", "more", "more", "same", "left", None, None)
    right = values(spark, "string", "more", "same", "right", None)
    assert_rows_equal(
        comparisons.equal_rowcount(left, right, ["x"]),
        [
            ("more", 3, 1, 2, 2),
            ("same", 1, 1, 0, 0),
            ("left", 1, None, None, 1),
            ("right", None, 1, None, 1),
            (None, 2, 1, None, 1),
        ],
    )
    assert_rows_equal(comparisons.equal_rowcount(left, right), [(7, 4, 3, 3)])
    for strict, unmatched_delta in ((False, 0), (True, 1)):
        deltas = comparisons.fewer_rows_than(left, right, ["x"], strict).drop(
            "count_a", "count_b"
        )
        expected = {
            "more": 2,
            "same": 1,
            "right": 0,
            "left": unmatched_delta,
            None: unmatched_delta,
        }
        assert_rows_equal(deltas, expected.items())


def test_cardinality_counts_null_as_a_value(spark):
    left = values(spark, "int", 1, 2, 2, None)
    right = values(spark, "int", 2, 3, None).toDF("y")
    actual = comparisons.cardinality_equality(left, right, "x", "y")
    assert_rows_equal(actual, [("a", 1, 1), ("a", 2, 2), ("b", 2, 1), ("b", 3, 1)])


def test_equality_options(spark):
    left = table(
        spark,
        "id int, x double, note string",
        [(1, 0.12341, "a"), (None, 2.0, "b")] * 2,
    )
    right = table(spark, "X double, id int", [(0.12344, 1), (2.0, None)])
    assert_rows_equal(comparisons.equality(left, right, compare=["id"]), [])
    assert_rows_equal(
        comparisons.equality(left, right, exclude=["NOTE"], precision=4), []
    )
    assert_rows_equal(
        comparisons.equality(left, right, exclude=["note"], precision=5),
        [("a_minus_b", 1, 0.12341), ("b_minus_a", 1, 0.12344)],
    )
    duplicates = comparisons.equality(left, right, compare=["id"], repeats=True)
    assert_rows_equal(duplicates, [("a_minus_b", 1), ("a_minus_b", None)])
    with pytest.raises(ValueError, match="note"):
        comparisons.equality(right, left)
    with pytest.raises(ValueError, match="not both"):
        comparisons.equality(left, right, compare=["id"], exclude=["note"])


def test_sequential_values_reports_gaps_and_duplicates(spark):
    df = values(spark, "int", 2, 2, 2, 4, 8, 10, 4098, 4100, None)
    actual = sequences.sequential_values(df, "x", step=2)
    assert_rows_equal(actual, [(2, 2, 2), (8, 4, 1), (4098, 10, 1)])


def test_sequential_values_supports_timestamps_and_dates(spark):
    times = values(spark, "timestamp_ntz", *map(hour, (0, 1, 2, 3, 3.5)))
    assert_rows_equal(
        sequences.sequential_values(times, "x", period="hour"),
        [(hour(3.5), hour(3), 1)],
    )
    instants = (
        spark.range(1772940600, 1772960000, 3600)
        .select(timestamp_seconds("id"))
        .toDF("x")
    )
    assert_rows_equal(sequences.sequential_values(instants, "x", period="hour"), [])
    months = [date(2026, month, 1) for month in (1, 2, 3, 5)]
    actual = sequences.sequential_values(
        values(spark, "date", *months), "x", period="month"
    )
    assert_rows_equal(actual, [(months[3], months[2], 1)])
    with pytest.raises(TypeError, match="string"):
        sequences.sequential_values(values(spark, "string"), "x")


@pytest.mark.parametrize(
    ("gaps", "fits", "zero_length"),
    [
        ("allowed", operator.le, False),
        ("not_allowed", operator.eq, True),
        ("required", operator.lt, True),
    ],
)
def test_exclusive_ranges_matches_sorted_scan(spark, gaps, fits, zero_length):
    rng, rows = random.Random(3), []
    for _ in range(150):
        lower = rng.randrange(60) * 3000
        upper = rng.choice(
            [None, *[lower + steps * 3000 for steps in (-1, 0, 1, 1, 1, 2)]]
        )
        rows.append((rng.choice("abc"), None if rng.random() < 0.05 else lower, upper))

    expected = Counter()
    for group in "abc":
        ranges = [row[1:] for row in rows if row[0] == group]
        ranges.sort(key=lambda bounds: [(bound is None, bound) for bound in bounds])
        for (lower, upper), (next_lower, _) in pairwise([*ranges, (None, None)]):
            is_malformed = None in (lower, upper) or lower >= upper + zero_length
            if is_malformed or (next_lower is not None and not fits(upper, next_lower)):
                expected[group, lower, upper, next_lower] += 1

    ranges = table(spark, "g string, a int, b int", rows)
    actual = sequences.exclusive_ranges(ranges, "a", "b", ["g"], gaps, zero_length)
    assert_rows_equal(
        actual, [(*violation, count) for violation, count in expected.items()]
    )


def test_unknown_gap_rule_raises(spark):
    with pytest.raises(ValueError, match="sometimes"):
        sequences.exclusive_ranges(values(spark, "int"), "x", "x", gaps="sometimes")
