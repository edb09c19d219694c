"""Small helpers for building column expressions."""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, col, isnotnull, lit, transform, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> Column:
    """Return the column with this literal name, even if it contains dots or backticks."""
    return col(sql_name(name))


def sql_name(name: str) -> str:
    """Quote the name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Quote the text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def all_not_null(columns: Sequence[ColumnOrName]) -> Column:
    """Return whether all of the columns are non-null."""
    return reduce(operator.and_, map(isnotnull, columns), lit(True))


def case_when(selector: ColumnOrName, cases: Mapping[Any, Any]) -> Column:
    """Build a CASE expression that defaults to null. Only the matching branch is evaluated."""
    selector = as_column(selector)
    (first_value, first_result), *other_cases = cases.items()
    case_expr = when(selector == first_value, first_result)
    for value, result in other_cases:
        case_expr = case_expr.when(selector == value, result)
    return case_expr


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once per row even if referenced repeatedly."""
    return transform(array(expr), func)[0]
