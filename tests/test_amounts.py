"""Test amount functions against Python's arbitrary-precision decimals."""

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql.functions import when

from chandlery.functions.amounts import (
    exact_difference,
    exact_sum,
    exact_total,
    is_amount,
    mean_amount,
    to_amount,
)
from chandlery.schema import AMOUNT_TYPE
from tests.build import evaluate, table
from tests.compare import assert_rows_equal

MAX_AMOUNT = Decimal("99999999999999999999.999999999999999999")
AMOUNT_QUANTUM = Decimal("1e-18")


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "legacy"])
def exact_arithmetic(request, settings):
    settings({"spark.sql.ansi.enabled": request.param})
    with localcontext(prec=100, rounding=ROUND_HALF_UP):
        yield


def null_on_overflow(value):
    return value if abs(value) <= MAX_AMOUNT else None


def random_amounts(count, seed):
    rng = random.Random(seed)
    edge_cases = [
        MAX_AMOUNT,
        -MAX_AMOUNT,
        AMOUNT_QUANTUM,
        -AMOUNT_QUANTUM,
        Decimal(0),
        Decimal(10**19),
        Decimal("-0.5"),
    ]

    def generate_amount():
        bound = 10 ** rng.choice([1, 18, 24, 28, 29, 37, 38, 38])
        return rng.choice(
            [rng.randrange(1 - bound, bound) * AMOUNT_QUANTUM, rng.choice(edge_cases)]
        )

    return [generate_amount() for _ in range(count)]


def test_numeric_strings_are_parsed_strictly(spark):
    # The malformed numbers are synthetic test data.
    expected = {
        "1.50": "1.5",
        " \t+1.5\r\n": "1.5",
        ".5": "0.5",
        "5.": "5",
        "-18967E-2": "-189.67",
        "0.0000000000000000005": "1e-18",
        "-0.0000000000000000005": "-1e-18",
        "0.00000000000000000049": "0",
        "9" * 19 + "." + "9" * 19: "1e19",
        "0" * 50 + "1": "1",
        "1" + "0" * 60 + "e-60": "1",
        "5e-19": "1e-18",
        "0e50": "0",
        "1e-999999999": "0",
        "1e-99999999999999999999": "0",
        f"{MAX_AMOUNT}4": str(MAX_AMOUNT),
    }
    invalid = [
        "",
        " ",
        ".",
        "1e",
        "1,5",
        "NaN",
        "Infinity",
        "0x10",
        "1_0",
        "- 1",
        "١٢",
        "\x011",
    ]
    invalid += ["1\xa0", "1e20", "1e999999999999", "9" * 24, f"{MAX_AMOUNT}5"]
    rows = [(text,) for text in (*expected, *invalid, None)]
    actual = evaluate(
        spark, "text string", rows, when(is_amount("text"), to_amount("text"))
    )
    assert actual == [*map(Decimal, expected.values()), *[None] * (len(invalid) + 1)]
    valid_flags = evaluate(spark, "text string", rows, is_amount("text"))
    assert valid_flags == [True] * len(expected) + [False] * len(invalid) + [None]


def test_difference_is_exact_or_null_on_overflow(spark):
    rows = list(zip(random_amounts(600, 1), random_amounts(600, 2)))
    schema = f"a {AMOUNT_TYPE}, b {AMOUNT_TYPE}"
    actual = evaluate(
        spark, schema, [*rows, (None, AMOUNT_QUANTUM)], exact_difference("a", "b")
    )
    assert actual == [*(null_on_overflow(a - b) for a, b in rows), None]


def test_total_handles_intermediate_overflow(spark):
    rows = list(zip(*(random_amounts(600, seed) for seed in range(4))))
    rows.append((MAX_AMOUNT, MAX_AMOUNT, -MAX_AMOUNT, MAX_AMOUNT))
    schema = ", ".join(f"{name} {AMOUNT_TYPE}" for name in "abcd")
    actual = evaluate(spark, schema, rows, exact_total(["a", "b", "c"], ["d"]))
    assert actual == [null_on_overflow(a + b + c - d) for a, b, c, d in rows]


def test_sum_and_mean_are_exact_in_any_order(spark):
    groups = {key: random_amounts(1 + key % 5, key) for key in range(300)}
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    df = table(
        spark, f"number int, value {AMOUNT_TYPE}", [*rows, (-1, None)]
    ).repartition(3)
    expected = [
        (key, null_on_overflow(sum(group)), float(sum(group) / len(group)))
        for key, group in groups.items()
    ]
    actual = df.groupBy("number").agg(exact_sum("value"), mean_amount("value"))
    assert_rows_equal(actual, [*expected, (-1, None, None)])
