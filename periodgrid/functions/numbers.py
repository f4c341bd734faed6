"""Numeric expressions. Money is summed as a decimal, so totals do not depend on row order."""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    from_json,
    lit,
    nanvl,
    tanh,
    when,
    zeroifnull,
)

MONEY_TYPE = "decimal(28,2)"
CENT = Decimal("0.01")
DECIMAL_REGEX = r"\A-?[0-9]{1,12}(\.[0-9]{1,2})?\z"


def to_money(amount: Column | str) -> Column:
    """Cast an amount to the reporting money type, treating null as 0."""
    return zeroifnull(amount).cast(MONEY_TYPE)


def to_double(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is not positive."""
    return when(
        to_double(denominator) > 0, to_double(numerator) / to_double(denominator)
    )


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents, for arithmetic that is slow or inexact on decimals."""
    return (amount * 100).cast("long")


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact integer quotient of ``dividend / divisor``, truncated toward zero."""
    return call_function("div", dividend, divisor)


def deterministic_sum(value: Column) -> Column:
    """Sum doubles in fixed point, so that rounding does not depend on row order."""
    return F.sum(value.cast("decimal(38,16)")).cast("double")


def array_literal(values: list, data_type: str = "array<double>") -> Column:
    """Build a constant, possibly nested array as a single literal in the query plan rather than one per element."""
    return from_json(lit(json.dumps(values)), data_type)


def null_if_nan(value: Column | str) -> Column:
    return nanvl(value, lit(None).cast("double"))


def parse_amount(text: Column) -> Column:
    """Parse a plain decimal with up to 12 integer digits and 2 decimal places. Return null for any other input."""
    return when(text.rlike(DECIMAL_REGEX), text.try_cast("decimal(18,2)"))


def normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF to within 0.0002 (Page, 1977)."""
    return (1 + tanh(0.7978845608 * (z + 0.044715 * F.pow(z, 3)))) / 2
