"""Checks that compare one table with another."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    nullifzero,
    replace,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType, FractionalType

from chandlery.functions.columns import all_not_null, quoted
from chandlery.operators.columns import column_names
from chandlery.operators.sets import symmetric_difference, count_rows_by_table
from chandlery.quality.checks import count_rows_by


def relationships(
    table: DataFrame,
    other: DataFrame,
    columns: Sequence[str],
    other_columns: Sequence[str] | None = None,
    other_where: Column | str | None = None,
) -> DataFrame:
    """Return the foreign keys missing from ``other``, with their ``row_count``. Null keys pass.

    Both sides are reduced to distinct keys before the join, so hot keys cause no skew.
    """
    parents = other if other_where is None else other.filter(other_where)
    parents = parents.select(*(other_columns or columns)).toDF(*columns).distinct()
    children = count_rows_by(table.filter(all_not_null(columns)), columns)
    return children.join(parents, list(columns), "anti")


def equal_rowcount(
    table: DataFrame, other: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return both tables' row counts per group. The check passes when ``diff_count`` sums to 0.

    ``diff_count`` is null for groups that are missing from one side or have a null in their key,
    so those groups pass. ``strict_diff`` includes them, counting a missing side as 0.
    """
    count_a = col("count_a")
    count_b = col("count_b")
    return _group_counts(table, other, group_by).withColumns(
        {
            "diff_count": when(all_not_null(group_by), F.abs(count_a - count_b)),
            "strict_diff": F.abs(zeroifnull(count_a) - zeroifnull(count_b)),
        }
    )


def fewer_rows_than(
    table: DataFrame,
    other: DataFrame,
    group_by: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Return both tables' row counts per group. Passes when ``row_count_delta`` sums to 0.

    The delta is the number of rows in excess of ``other``, or 1 if the counts are equal. Unmatched
    groups and groups with a null in their key pass unless ``strict``, which counts missing as 0.
    """
    count_a = col("count_a")
    count_b = col("count_b")
    if strict:
        excess = zeroifnull(count_a) - zeroifnull(count_b)
    else:
        excess = when(all_not_null(group_by), count_a - count_b)
    delta = when(excess > 0, excess).when(excess == 0, 1).otherwise(0)
    return _group_counts(table, other, group_by).withColumn("row_count_delta", delta)


def cardinality_equality(
    table: DataFrame, other: DataFrame, column: str, other_column: str | None = None
) -> DataFrame:
    """Return the values whose counts differ, with ``num_rows`` per side ('a' or 'b')."""
    counts = _group_counts(
        table, other.select(other_column or column).toDF(column), [column]
    )
    return (
        counts.filter(~col("count_a").eqNullSafe(col("count_b")))
        .unpivot(column, ["count_a", "count_b"], "side", "num_rows")
        .filter(isnotnull("num_rows"))
        .select(replace("side", lit("count_")).alias("side"), column, "num_rows")
    )


def equality(
    table: DataFrame,
    other: DataFrame,
    compare: Sequence[str] = (),
    exclude: Sequence[str] = (),
    precision: int | None = None,
    repeats: bool = False,
) -> DataFrame:
    """Return the distinct rows in only one table, with ``which_diff`` 'a_minus_b' or 'b_minus_a'.

    ``precision`` rounds fractional columns to that many decimal places before comparing. With
    ``repeats``, rows whose duplicate counts differ between the tables are also returned.
    """
    if compare and exclude:
        raise ValueError("give columns to compare or columns to exclude, not both")
    compare_columns = list(compare) or column_names(table, exclude)
    if not compare:
        unmatched_columns = column_names(table, [*exclude, *other.columns])
        unmatched_columns += column_names(other, [*exclude, *table.columns])
        if unmatched_columns:
            raise ValueError(
                f"only one of the tables has {', '.join(unmatched_columns)}"
            )

    def normalize(df: DataFrame) -> DataFrame:
        df = df.select(*map(quoted, compare_columns)).toDF(*compare_columns)
        return df if precision is None else _round_columns(df, precision)

    diff_label = when(col("surplus") > 0, "a_minus_b").otherwise("b_minus_a")
    differences = symmetric_difference(
        normalize(table), normalize(other), repeats=repeats
    )
    return differences.select(
        diff_label.alias("which_diff"), *map(quoted, compare_columns)
    )


def _group_counts(
    table: DataFrame, other: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Return ``count_a`` and ``count_b`` per group, null where a side is missing the group."""
    counts = count_rows_by_table(
        count_a=table.select(*group_by), count_b=other.select(*group_by)
    )
    return counts.withColumns(
        {name: nullifzero(name) for name in ("count_a", "count_b")}
    )


def _round_columns(table: DataFrame, decimal_places: int) -> DataFrame:
    rounded = {}
    for field in table.schema:
        value = F.round(quoted(field.name), decimal_places)
        if isinstance(field.dataType, DecimalType):
            scale = max(0, min(decimal_places, field.dataType.scale))
            rounded[field.name] = value.cast(DecimalType(38, scale))
        elif isinstance(field.dataType, FractionalType):
            rounded[field.name] = value
    return table.withColumns(rounded)
