"""Deduplication and top-N selection per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col

from chandlery.functions.columns import ColumnOrName


def top_per_group(
    df: DataFrame,
    group_by: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_column: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``.

    Column names in ``order_by`` sort ascending with nulls last. For a ``limit`` up to 1,000, Spark
    also applies it before the shuffle, so each task shuffles few rows even for a very large group.
    """
    order_by = [
        asc_nulls_last(column) if isinstance(column, str) else column
        for column in order_by
    ]
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= limit)


def deduplicate(
    df: DataFrame, key: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key according to ``order_by``. Null is a regular key value."""
    return top_per_group(df, key, order_by, 1, "_place").drop("_place")
