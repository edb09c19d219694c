"""Unions, checksums and set differences of DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StringType

from chandlery.functions.columns import quoted


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables that have the same columns, matching the columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), tables)


def union_tables(
    tables: Mapping[str, DataFrame],
    *,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    types: Mapping[str, str] | None = None,
    where: Column | str | None = None,
    source_column: str | None = "source_relation",
) -> DataFrame:
    """Union named tables that have different schemas.

    Columns are matched by name, case-insensitively, and appear in first-seen order. Each keeps
    its first-seen type unless ``types`` overrides it, and is null for tables that lack it.
    ``where`` filters each table before any cast. ``source_column`` holds the source table's name.
    """
    if include and exclude:
        raise ValueError("give columns to include or columns to exclude, not both")
    listed_names = {name.lower() for name in (*include, *exclude)}
    type_overrides = {
        name.lower(): DataType.fromDDL(dtype) for name, dtype in (types or {}).items()
    }
    target_schema: dict[str, tuple[str, DataType]] = {}
    for field in (field for df in tables.values() for field in df.schema):
        lower_name = field.name.lower()
        if (lower_name in listed_names) == bool(include):
            target_schema.setdefault(
                lower_name, (field.name, type_overrides.get(lower_name, field.dataType))
            )
    if not target_schema:
        raise ValueError(
            f"no column is left to stack from {', '.join(tables) or 'no tables'}"
        )

    def align_schema(source: str, df: DataFrame) -> DataFrame:
        columns_by_name = {name.lower(): quoted(name) for name in df.columns}
        columns = [lit(source).alias(source_column)] if source_column else []
        for lower_name, (name, dtype) in target_schema.items():
            columns.append(
                _cast(columns_by_name.get(lower_name, lit(None)), dtype).alias(name)
            )
        return (df if where is None else df.filter(where)).select(columns)

    return union_by_name(align_schema(source, df) for source, df in tables.items())


def count_rows_by_table(**tables: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences per table, in columns named after the keyword arguments.

    The comparison is null-safe. One pre-aggregated shuffle replaces a set difference in each
    direction.
    """
    names = next(iter(tables.values())).columns
    columns = [quoted(name) for name in names]
    tagged = union_by_name(
        df.select(*columns, lit(index).alias("_table"))
        for index, df in enumerate(tables.values())
    )
    counts = [
        count_if(col("_table") == index).alias(name)
        for index, name in enumerate(tables)
    ]
    if not names:
        return tagged.agg(*counts)
    row_counts = tagged.groupBy(struct(*columns).alias("_row")).agg(*counts)
    return row_counts.select("_row.*", *tables)


def group_checksums(df: DataFrame, group: Column) -> DataFrame:
    """Compute a ``checksum`` per ``group``: its row count (``rows``) and two sums of row hashes.

    Row order does not matter, and only the aggregates are shuffled. Groups that differ get the same
    checksum only if two differently seeded 64-bit hashes both collide.
    """
    columns = [quoted(name) for name in df.columns]
    hashes = [xxhash64(lit(seed), *columns, *map(isnull, columns)) for seed in (1, 2)]
    sums = [
        F.sum(row_hash.cast("decimal(28,0)")).alias(f"sum_{n}")
        for n, row_hash in enumerate(hashes)
    ]
    checksum = struct(count("*").alias("rows"), *sums)
    return df.groupBy(group.alias("group")).agg(checksum.alias("checksum"))


def symmetric_difference(
    left: DataFrame, right: DataFrame, *, repeats: bool = False
) -> DataFrame:
    """Return the distinct rows found on only one side, with ``surplus`` 1 for left and -1 for right.

    With ``repeats``, the sides are compared as multisets, and ``surplus`` is the row's count on the
    left minus its count on the right.
    """
    left_count = col("_left")
    right_count = col("_right")
    if not repeats:
        left_count = least(left_count, lit(1))
        right_count = least(right_count, lit(1))
    return (
        count_rows_by_table(_left=left, _right=right)
        .withColumn("surplus", left_count - right_count)
        .filter(col("surplus") != 0)
        .drop("_left", "_right")
    )


def difference_counts(
    left: DataFrame, right: DataFrame, *, repeats: bool = False
) -> DataFrame:
    """Summarize ``symmetric_difference`` as one row of ``left_only`` and ``right_only`` counts."""
    surplus = col("surplus")
    return symmetric_difference(left, right, repeats=repeats).agg(
        coalesce(F.sum(when(surplus > 0, surplus)), lit(0)).alias("left_only"),
        coalesce(F.sum(when(surplus < 0, -surplus)), lit(0)).alias("right_only"),
    )


def _cast(column: Column, dtype: DataType) -> Column:
    # A cast to string cannot fail, and only try_cast formats decimals without scientific notation
    # when ANSI mode is off.
    return (
        column.try_cast(dtype) if isinstance(dtype, StringType) else column.cast(dtype)
    )
