"""Row-level validation rules. A row fails when a rule evaluates to false; a null result passes.

Rules are plain column expressions, so any number of them can be evaluated in one scan.
"""

from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit


def not_null(column: str) -> Column:
    """Require the column to be non-null."""
    return col(column).isNotNull()


def not_empty_string(column: str, trim: bool = True) -> Column:
    """Require a non-empty string. With ``trim``, strings containing only spaces also fail."""
    return (F.trim(column) if trim else col(column)) != ""


def expression_is_true(expression: str, column: str | None = None) -> Column:
    """Require a SQL condition to hold. ``column``, if given, is prepended, e.g. to ``'>= 0'``."""
    return expr(expression if column is None else f"`{column}` {expression}")


def accepted_range(
    column: str, minimum: Any = None, maximum: Any = None, inclusive: bool = True
) -> Column:
    """Require the column to be within bounds, each a literal, ``Column`` or SQL expression.

    A bound that is omitted, or null for a row, is skipped while the other still applies.
    """
    value, in_range = col(column), lit(True)
    if minimum is not None:
        in_range &= (
            value >= _bound_to_column(minimum)
            if inclusive
            else value > _bound_to_column(minimum)
        )
    if maximum is not None:
        in_range &= (
            value <= _bound_to_column(maximum)
            if inclusive
            else value < _bound_to_column(maximum)
        )
    return in_range


def _bound_to_column(bound: Any) -> Column:
    return expr(bound) if isinstance(bound, str) else lit(bound)
