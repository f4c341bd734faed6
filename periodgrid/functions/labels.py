"""Expressions that classify rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when


def first_matching_label(**conditions: Column) -> Column:
    """Return the name of the first true condition. Chain ``.otherwise(...)`` to set a default."""
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr
