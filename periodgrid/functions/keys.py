"""Expressions for normalizing manually entered codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, trim, upper


def normalize_key(code: Column | str) -> Column:
    """Uppercase a code and trim surrounding spaces. Tabs are part of the code and are preserved."""
    return upper(trim(code))


def trim_to_null(text: Column | str) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))
