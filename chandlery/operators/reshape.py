"""Pivot and unpivot helpers."""

import operator
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from chandlery.functions.columns import ColumnOrName, as_column, quoted
from chandlery.functions.text import slugify_name
from chandlery.operators.columns import column_names


def pivot_columns(
    column: ColumnOrName,
    values: Sequence[Any],
    *,
    aggregate: Callable[[Column], Column] = F.sum,
    compare: Callable[[Column, Any], Column] = operator.eq,
    then: Any = 1,
    otherwise: Any = 0,
    prefix: str = "",
    suffix: str = "",
    slug_names: bool = False,
) -> list[Column]:
    """Build one conditional aggregate per value, to pass to ``agg``. By default they count rows.

    Unlike ``GroupedData.pivot``, this accepts any comparison, returns 0 for a missing value,
    and lets several pivots share one aggregation. For distinct counts, use ``F.count_distinct``
    with ``otherwise=None``.
    """
    aggregates = []
    for value in values:
        name = f"{prefix}{value}{suffix}"
        case_expr = when(compare(as_column(column), value), then).otherwise(otherwise)
        aggregates.append(
            aggregate(case_expr).alias(slugify_name(name) if slug_names else name)
        )
    return aggregates


def unpivot(
    df: DataFrame,
    *,
    keep: Sequence[str] = (),
    drop: Sequence[str] = (),
    value_type: str = "string",
    name_column: str = "field_name",
    value_column: str = "value",
) -> DataFrame:
    """Unpivot all columns not in ``keep`` or ``drop`` to long format, preserving null values."""
    id_columns = [quoted(name) for name in keep]
    field_names = column_names(df, [*keep, *drop])
    cast_df = df.select(
        *id_columns,
        *[quoted(name).cast(value_type).alias(name) for name in field_names],
    )
    return cast_df.unpivot(id_columns, None, name_column, value_column)
