"""Window computations and row numbering that avoid processing a whole group in one task.

A standard window sorts each group in a single task, and one series may be a third of a table.
"""

import math
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    floor,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    nanvl,
    shiftright,
)

from chandlery.functions.columns import ColumnOrName
from chandlery.storage.scratch import materialize

# Widths of the nested buckets. For any distribution of 64-bit positions, a window partition
# holds the boundary rows of at most 65,536 finer buckets.
_BUCKET_WIDTHS = (2**16, 2**32, 2**48)

# monotonically_increasing_id stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def build_nested_buckets(position: Column) -> list[Column]:
    """Build buckets for ``apply_lookback_window`` from a number that is monotonic in the sort order."""
    infinity = lit(math.inf)
    position = nanvl(position.cast("double"), infinity)
    return [floor(position / width) for width in _BUCKET_WIDTHS]


def apply_lookback_window(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    buckets: Sequence[Column],
    lookback: int,
    compute: Callable[[DataFrame, WindowSpec], DataFrame],
) -> DataFrame:
    """Evaluate ``compute(df, window)`` as if the window covered each whole ``partition_by`` group.

    ``compute`` adds columns that depend on the current row and at most ``lookback`` preceding rows.
    ``order_by`` must be unique within a group. Each expression in ``buckets``, from fine to coarse,
    splits a group into contiguous ranges of that order, such as the dates of a time series.

    Windows are evaluated per bucket. Only the first ``lookback`` rows of a bucket then lack
    preceding rows, and those are among the last ``lookback`` rows of earlier buckets. So only these
    boundary rows are processed recursively with the next coarser bucket.
    """
    if not buckets:
        return compute(df, Window.partitionBy(*partition_by).orderBy(*order_by))
    window = Window.partitionBy(*partition_by, "_span").orderBy(*order_by)
    head_flag = f"_at_head_{len(buckets)}"
    flagged_df = df.withColumn("_span", buckets[0]).withColumns(
        {
            head_flag: lag(lit(True), lookback).over(window).isNull(),
            "_at_tail": lead(lit(True), lookback).over(window).isNull(),
        }
    )
    interior_df = (
        compute(flagged_df, window).filter(~col(head_flag)).drop("_span", "_at_tail")
    )
    boundary_df = flagged_df.filter(col(head_flag) | col("_at_tail")).drop(
        "_span", "_at_tail"
    )
    head_df = apply_lookback_window(
        boundary_df, partition_by, order_by, buckets[1:], lookback, compute
    ).filter(col(head_flag))
    return interior_df.unionByName(head_df).drop(head_flag)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a global row number, starting at 1, using one distributed sort.

    Only the row counts of the sorted partitions are collected to the driver.
    """
    sorted_df = df.orderBy(*order_by).withColumn(name, monotonically_increasing_id())
    sorted_df = materialize(sorted_df, "sorted")
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    return sorted_df.withColumn(
        name, lit([*offsets])[partition_id] + col(name) % 2**_ROW_BITS + 1
    )
