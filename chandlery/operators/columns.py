"""Schema-driven column operations and single-column value counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    desc_nulls_last,
    lit,
    nullif,
    row_number,
)
from pyspark.sql.types import StringType

from chandlery.functions.columns import quoted
from chandlery.operators.ordering import add_row_numbers


def column_names(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the column names not listed in ``exclude`` (case-insensitive)."""
    excluded_names = {name.lower() for name in exclude}
    return [name for name in df.columns if name.lower() not in excluded_names]


def select_except(
    df: DataFrame, exclude: Sequence[str] = (), *, prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Select all columns not in ``exclude``, adding ``prefix`` and ``suffix`` to their names."""
    selected_columns = column_names(df, exclude)
    return df.select(
        [quoted(name).alias(f"{prefix}{name}{suffix}") for name in selected_columns]
    )


def empty_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column. Whitespace is not trimmed."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {name: nullif(quoted(name), lit("")) for name in string_columns}
    )


def column_values(
    df: DataFrame,
    column: str,
    *,
    where: Column | str | None = None,
    order_by: Column | None = None,
    ascending: bool = False,
    limit: int | None = None,
) -> DataFrame:
    """Count and rank a column's distinct values as ``value``, ``row_count`` and ``position``.

    ``order_by`` accepts any aggregate and defaults to the row count. Ties sort by ascending value.
    """
    filtered = df if where is None else df.filter(where)
    value_counts = filtered.groupBy(quoted(column).alias("value")).agg(
        count("*").alias("row_count"),
        (count("*") if order_by is None else order_by).alias("_measure"),
    )
    direction = asc_nulls_last if ascending else desc_nulls_last
    sort_keys = [direction("_measure"), asc_nulls_last("value")]
    if limit is None:
        return add_row_numbers(value_counts, sort_keys, "position").drop("_measure")
    top_values = value_counts.orderBy(sort_keys).limit(limit)
    position = row_number().over(Window.orderBy(sort_keys))
    return top_values.select("value", "row_count", position.alias("position"))
