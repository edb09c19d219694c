"""Column arithmetic that safely handles nulls and division by zero."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, lit, try_divide

from chandlery.functions.amounts import exact_total
from chandlery.functions.columns import ColumnOrName, as_column


def safe_add(columns: Sequence[ColumnOrName], *, exact: bool = False) -> Column:
    """Add the columns, treating null as 0. ``exact`` preserves all 18 decimal places of amounts."""
    terms = _null_as_zero(columns)
    return exact_total(terms) if exact else reduce(operator.add, terms)


def safe_subtract(columns: Sequence[ColumnOrName], *, exact: bool = False) -> Column:
    """Subtract the other columns from the first. Nulls and ``exact`` behave as in ``safe_add``."""
    terms = _null_as_zero(columns)
    return exact_total(terms[:1], terms[1:]) if exact else reduce(operator.sub, terms)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null when the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def width_bucket(
    value: ColumnOrName,
    low: Column | float,
    high: Column | float,
    num_buckets: Column | int,
) -> Column:
    """Return the equal-width bucket: 0 below ``low``, ``num_buckets + 1`` at or above ``high``."""
    return F.width_bucket(value, lit(low), lit(high), lit(num_buckets)).cast("int")


def repeatable_mean(value: ColumnOrName) -> Column:
    """Aggregate function: average doubles below 100,000, bit-identically in any row order."""
    return avg(as_column(value).cast("decimal(27,22)")).cast("double")


def _null_as_zero(columns: Sequence[ColumnOrName]) -> list[Column]:
    if not isinstance(columns, list | tuple) or not columns:
        raise ValueError("expected a list of at least one column")
    return [coalesce(column, lit(0)) for column in columns]
