"""Checks that compare adjacent rows in sort order.

Duplicates are aggregated first and windows are evaluated per bucket (see ``apply_lookback_window``),
so neither an ungrouped table nor a skewed group ends up in a single task. Each violation is
returned once, with the number of affected rows as ``row_count``.
"""

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lag,
    lit,
    struct,
    try_add,
    unix_seconds,
    when,
)
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from chandlery.functions.time import add_periods, period_number
from chandlery.operators.ordering import apply_lookback_window, build_nested_buckets
from chandlery.quality.checks import count_rows_by

# Required comparison between a range's upper bound and the next range's lower bound.
_GAP_RULES = {
    "allowed": operator.le,
    "not_allowed": operator.eq,
    "required": operator.lt,
}


def sequential_values(
    table: DataFrame,
    column: str,
    step: float = 1,
    period: str | None = None,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return values that are not exactly one ``step`` after ``previous_<column>``.

    This detects gaps, misaligned values and duplicates. For dates and timestamps, ``period`` is
    the unit of the step. Nulls and the first value in each group pass.
    """
    value = col(column)
    previous_column = f"previous_{column}"

    def add_previous_value(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn(previous_column, lag(column).over(window))

    value_counts = count_rows_by(table.filter(value.isNotNull()), [*group_by, column])
    lagged = apply_lookback_window(
        value_counts,
        group_by,
        [column],
        _build_order_buckets(table, column),
        1,
        add_previous_value,
    )
    expected = (
        add_periods(period, step, previous_column)
        if period
        else try_add(previous_column, lit(step))
    )
    is_out_of_sequence = isnotnull(previous_column) & ~value.eqNullSafe(expected)
    return _link_duplicates(lagged, previous_column, value).filter(is_out_of_sequence)


def exclusive_ranges(
    table: DataFrame,
    lower: str,
    upper: str,
    group_by: Sequence[str] = (),
    gaps: str = "allowed",
    zero_length: bool = False,
) -> DataFrame:
    """Return ranges that have null or inverted bounds, or conflict with ``next_lower_bound``.

    ``gaps`` between ranges are 'allowed', 'not_allowed' or 'required'. ``zero_length`` allows
    equal lower and upper bounds. Ranges are ordered by lower then upper bound, nulls last.
    """
    if gaps not in _GAP_RULES:
        raise ValueError(f"gaps must be one of {', '.join(_GAP_RULES)}, not {gaps!r}")
    low = col("lower_bound")
    high = col("upper_bound")
    next_lower_column = "next_lower_bound"

    def add_next_lower_bound(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn(next_lower_column, lag(low).over(window))

    bounds = {"lower_bound": col(lower), "upper_bound": col(upper)}
    ranges = count_rows_by(table.withColumns(bounds), [*group_by, *bounds])
    # Many ranges may share a lower bound (e.g. a default date), so also bucket by upper bound.
    finest_bucket = struct(low, _build_order_buckets(ranges, "upper_bound")[0])
    descending_order = [low.desc_nulls_first(), high.desc_nulls_first()]
    lagged = apply_lookback_window(
        ranges,
        group_by,
        descending_order,
        [finest_bucket, *_build_order_buckets(ranges, "lower_bound")],
        1,
        add_next_lower_bound,
    )
    has_valid_bounds = coalesce(low <= high if zero_length else low < high, lit(False))
    meets_gap_rule = coalesce(_GAP_RULES[gaps](high, col(next_lower_column)), lit(True))
    return _link_duplicates(lagged, next_lower_column, low).filter(
        ~(has_valid_bounds & meets_gap_rule)
    )


def _build_order_buckets(table: DataFrame, column: str) -> list[Column]:
    data_type = table.select(column).schema[0].dataType
    if isinstance(data_type, NumericType):
        return build_nested_buckets(col(column))
    if isinstance(data_type, TimestampType):
        return build_nested_buckets(unix_seconds(column))[:2]
    if isinstance(data_type, TimestampNTZType | DateType):
        # The supported date range in seconds is too small to need the coarsest bucket level.
        return build_nested_buckets(period_number("second", column))[:2]
    raise TypeError(
        f"{column} must hold numbers, dates or times, not {data_type.simpleString()}"
    )


def _link_duplicates(
    lagged: DataFrame, lag_column: str, current_value: Column
) -> DataFrame:
    """Split duplicates: one row keeps its lagged value, and the rest use their own value."""
    first_row = struct(col(lag_column), lit(1).cast("long").alias("row_count"))
    duplicates = struct(
        current_value.alias(lag_column), (col("row_count") - 1).alias("row_count")
    )
    split_rows = when(col("row_count") > 1, array(first_row, duplicates)).otherwise(
        array(first_row)
    )
    passthrough_columns = [
        name for name in lagged.columns if name not in (lag_column, "row_count")
    ]
    return lagged.select(*passthrough_columns, inline(split_rows))
