"""Single-table data quality checks. Each returns its violations; an empty result means it passed.

All checks either scan without a shuffle or aggregate before shuffling.
"""

import operator
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    shiftright,
    size,
    try_divide,
    when,
    xxhash64,
)

from chandlery.functions.time import add_periods, utc_date, utc_literal, utc_now

# Duplicate hashes are taken modulo this value to bound the broadcast size for any table.
_DUPLICATE_FILTER_SLOTS = 2**21
_DUPLICATE_FILTER_BUCKETS = 2**13


def find_violations(table: DataFrame, rule: Column) -> DataFrame:
    """Return the rows that violate a rule."""
    return table.filter(~rule)


def find_violations_by_column(
    table: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    """Return each row once per violated column rule, with ``column_name`` as the first column."""
    failed_columns = array_compact(
        array(*[when(~rule, name) for name, rule in rules.items()])
    )
    violations = find_violations(table, reduce(operator.and_, rules.values()))
    return violations.select(explode(failed_columns).alias("column_name"), "*")


def unique_combination(
    table: DataFrame, columns: Sequence[str], *, screen: bool = False
) -> DataFrame:
    """Return duplicate combinations of ``columns`` with their ``row_count``. Nulls compare equal.

    ``screen`` enables a hash prefilter that gives the same result and is faster when duplicates
    are rare: truncated hashes are bucketed, and only rows in buckets with a duplicate are shuffled.
    """
    if screen:
        key_hash = xxhash64(*columns)
        bucket = pmod(key_hash, lit(_DUPLICATE_FILTER_BUCKETS))
        short_hash = shiftright(key_hash, 32).cast("int")
        has_duplicate = (count("*") > size(collect_set(short_hash))).alias(
            "_has_repeat"
        )
        candidate_buckets = (
            table.groupBy(bucket.alias("_bucket"))
            .agg(has_duplicate)
            .filter("_has_repeat")
        )
        table = table.join(
            broadcast(candidate_buckets), bucket == col("_bucket"), "semi"
        )
    return count_rows_by(table, columns).filter(col("row_count") > 1)


def unique(table: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values with their ``row_count``.

    Hashes are counted first, so long values are shuffled only if they are potential duplicates.
    """
    values = table.select(column).dropna()
    duplicate_hashes = unique_combination(
        values.select(xxhash64(column).alias("hash")), ["hash"]
    )
    candidate_slots = duplicate_hashes.select(
        (col("hash") % _DUPLICATE_FILTER_SLOTS).alias("slot")
    ).distinct()
    join_condition = (
        xxhash64(values[column]) % _DUPLICATE_FILTER_SLOTS == candidate_slots["slot"]
    )
    return unique_combination(
        values.join(broadcast(candidate_slots), join_condition, "semi"), [column]
    )


def accepted_values(table: DataFrame, column: str, values: Sequence[Any]) -> DataFrame:
    """Return each ``value`` not in the accepted list, with its ``row_count``. Nulls pass."""
    violations = table.filter(isnotnull(column) & ~col(column).isin(*values))
    return count_rows_by(violations.select(col(column).alias("value")), ["value"])


def not_accepted_values(
    table: DataFrame, columns: Sequence[str], values: Sequence[Any]
) -> DataFrame:
    """Return the distinct ``column_name`` and ``value`` pairs where a forbidden value occurs."""
    violations = table.filter(
        reduce(operator.or_, [col(name).isin(*values) for name in columns])
    )
    unpivoted = violations.unpivot([], list(columns), "column_name", "value")
    return unpivoted.filter(col("value").isin(*values)).distinct()


def at_least_one(
    table: DataFrame, column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the groups where the column is always null. An empty, ungrouped table fails."""
    if not group_by:
        # One non-null value is enough to pass, so the scan can stop early.
        first_non_null = table.filter(isnotnull(column)).limit(1)
        return first_non_null.agg(count("*").alias("filled_count")).filter(
            col("filled_count") == 0
        )
    counts = table.groupBy(*group_by).agg(
        count("*").alias("row_count"), count(column).alias("_filled")
    )
    return counts.filter(col("_filled") == 0).drop("_filled")


def not_constant(
    table: DataFrame, column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the groups with exactly one distinct non-null value, reported as ``only_<column>``.

    Comparing min and max avoids the shuffle of a distinct count.
    """
    value_column = f"only_{column}"
    min_max = table.groupBy(*group_by).agg(
        F.min(column).alias(value_column), F.max(column).alias("_max")
    )
    return min_max.filter(col(value_column) == col("_max")).drop("_max")


def not_null_proportion(
    table: DataFrame,
    column: str,
    at_least: float,
    at_most: float = 1.0,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return the groups whose proportion of non-null values is outside the inclusive bounds."""
    proportions = table.groupBy(*group_by).agg(
        count("*").alias("row_count"),
        try_divide(count(column), count("*")).alias("not_null_proportion"),
    )
    return proportions.filter(~col("not_null_proportion").between(at_least, at_most))


def recency(
    table: DataFrame,
    column: str,
    period: str,
    interval: int,
    group_by: Sequence[str] = (),
    as_of: datetime | None = None,
    dates_only: bool = False,
) -> DataFrame:
    """Return the groups whose latest timestamp is more than ``interval`` periods before ``as_of``.

    ``as_of`` defaults to now. With ``dates_only``, both sides are truncated to dates.
    """
    most_recent = F.max(column)
    threshold = add_periods(period, -interval, utc_literal(as_of or utc_now()))
    if dates_only:
        most_recent = utc_date(most_recent)
        threshold = utc_date(threshold)
    return (
        table.groupBy(*group_by)
        .agg(most_recent.alias("most_recent"), threshold.alias("threshold"))
        .filter(col("most_recent") < col("threshold"))
    )


def count_rows_by(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct combination of the columns with its ``row_count``."""
    return table.groupBy(*columns).agg(count("*").alias("row_count"))
