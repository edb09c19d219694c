"""Strict parsing and lossless arithmetic for prices and volumes stored as ``decimal(38,18)``.

Spark's built-in operators are lossy at this precision: subtraction reduces the scale to 17, the
mean overflows early, and negation rounds to 34 digits. These functions are exact and return null
on overflow. Typical values take a fast path; only extreme values use the slower general path.
"""

import operator
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    count,
    floor,
    lit,
    pmod,
    replace,
    try_add,
    try_divide,
    try_multiply,
    try_sum,
    when,
)

from chandlery.functions.columns import ColumnOrName, as_column, sql_text
from chandlery.schema import AMOUNT_TYPE

_SCALE = 18
_INTEGER_DECIMAL_TYPE = "decimal(38,0)"
_REDUCED_PRECISION_TYPE = "decimal(37,18)"
_SAFE_SUM_LIMIT = 10**10

_PLAIN_NUMBER_PATTERN = r"\A[0-9]{1,19}+(?:\.[0-9]*+)?+\z"
_ANY_NUMBER_PATTERN = (
    r"\A\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
)
# Matches zero with any exponent, or an exponent <= -100,000 that the mantissa cannot offset.
_ZERO_OR_UNDERFLOW_PATTERN = (
    r"\A(?:[^1-9eE]*+[eE]|[^.eE]{0,99000}+(?:\.[0-9]*+)?+[eE]-0*+[0-9]{6})"
)


def is_amount(text: ColumnOrName) -> Column:
    """Return whether the text is an ASCII decimal that fits ``AMOUNT_TYPE``; null for null input.

    Accepts a sign, an exponent and surrounding whitespace. Rejects empty strings, commas and NaN.
    """
    text = as_column(text)
    return text.rlike(_PLAIN_NUMBER_PATTERN) | (
        text.rlike(_ANY_NUMBER_PATTERN) & to_amount(text).isNotNull()
    )


def to_amount(text: ColumnOrName) -> Column:
    """Parse text that passes ``is_amount``, rounding extra decimal places half away from zero."""
    text = as_column(text)
    # The cast rejects '0e50' and would try to expand '1e-999999999', so map both to zero first.
    has_exponent = text.contains("e") | text.contains("E")
    return (
        when(has_exponent & text.rlike(_ZERO_OR_UNDERFLOW_PATTERN), "0")
        .otherwise(text)
        .try_cast(AMOUNT_TYPE)
    )


def amount_sql(column: str) -> str:
    """Build the SQL equivalent of ``to_amount``, yielding null for values failing ``is_amount``."""
    normalized_sql = (
        f"if({column} RLIKE {sql_text(_ZERO_OR_UNDERFLOW_PATTERN)}, '0', {column})"
    )
    return f"if({column} RLIKE {sql_text(_ANY_NUMBER_PATTERN)}, try_cast({normalized_sql} AS {AMOUNT_TYPE}), NULL)"


def exact_total(
    add_cols: Sequence[ColumnOrName], subtract_cols: Sequence[ColumnOrName] = ()
) -> Column:
    """Return the row-wise sum of ``add_cols`` minus ``subtract_cols``, or null if any is null."""
    first_term, *other_terms = map(as_column, add_cols)
    operations = [(operator.add, term) for term in other_terms]
    operations += [(operator.sub, as_column(term)) for term in subtract_cols]

    def sum_terms(extract_part: Callable[[Column], Column], data_type: str) -> Column:
        total = extract_part(first_term).try_cast(data_type)
        for op, term in operations:
            total = op(total, extract_part(term).try_cast(data_type)).try_cast(
                data_type
            )
        return total

    return coalesce(
        sum_terms(lambda amount: amount, _REDUCED_PRECISION_TYPE),
        _combine_parts(
            sum_terms(floor, _INTEGER_DECIMAL_TYPE),
            sum_terms(_fractional_part, _REDUCED_PRECISION_TYPE),
        ),
    )


def exact_difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return ``left - right``, preserving all 18 decimal places."""
    return exact_total([left], [right])


def exact_sum(amount: ColumnOrName) -> Column:
    """Aggregate function: return the exact sum of non-null amounts, regardless of row order."""
    integer_sum, remainder_sum = _partial_sums(as_column(amount))
    return when(integer_sum.isNull(), remainder_sum).otherwise(
        _combine_parts(integer_sum, remainder_sum)
    )


def mean_amount(amount: ColumnOrName) -> Column:
    """Aggregate function: return the mean of non-null amounts as a double, using the exact sum."""
    integer_sum, remainder_sum = _partial_sums(as_column(amount))
    overflow_fallback = integer_sum.cast("double") + remainder_sum.cast("double")
    return try_divide(
        coalesce(exact_sum(amount).cast("double"), overflow_fallback), count(amount)
    )


def to_unscaled(amount: ColumnOrName) -> Column:
    """Return the amount's unscaled integer value, which allows exact multiplication."""
    return replace(as_column(amount).try_cast("string"), lit(".")).cast(
        _INTEGER_DECIMAL_TYPE
    )


def _fractional_part(amount: Column) -> Column:
    return pmod(amount, lit(1))


def _partial_sums(amount: Column) -> tuple[Column, Column]:
    """Sum the integer parts of large amounts separately from the rest to avoid overflow."""
    is_large = ~amount.between(-_SAFE_SUM_LIMIT, _SAFE_SUM_LIMIT)
    return (
        try_sum(when(is_large, floor(amount))),
        try_sum(when(is_large, _fractional_part(amount)).otherwise(amount)),
    )


def _combine_parts(integer_part: Column, remainder: Column) -> Column:
    """Return ``integer_part + remainder``, computed on unscaled integers."""
    # Add the integer part in two halves: it may overflow on its own even when the total fits.
    unscaled_half = try_multiply(integer_part, lit(Decimal(10**_SCALE // 2)))
    unscaled_total = try_add(
        try_add(unscaled_half, to_unscaled(remainder)), unscaled_half
    )
    return concat(unscaled_total.cast("string"), lit(f"e-{_SCALE}")).try_cast(
        AMOUNT_TYPE
    )
