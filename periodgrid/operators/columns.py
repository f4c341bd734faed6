"""Operators that standardize column names, data types and missing values."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from periodgrid.functions.dates import parse_iso_moment
from periodgrid.functions.numbers import null_if_nan
from periodgrid.periods import Period


def quoted_col(name: str) -> Column:
    """Return a backtick-quoted column reference, so dots in the name are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def rename_columns(rows: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Rename columns all at once, so that two names can be swapped. Missing columns are ignored."""
    return rows.toDF(*(names.get(name, name) for name in rows.columns))


def project_columns(rows: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``names``, in mapping order."""
    return rows.select(*(quoted_col(old).alias(new) for old, new in names.items()))


def cast_columns(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns. Casting to an integer type truncates the fractional part."""
    return rows.withColumns(
        {name: quoted_col(name).cast(dtype) for name, dtype in types.items()}
    )


def coerce_date(
    rows: DataFrame,
    name: str = "date",
    parse: Callable[[Column], Column] = parse_iso_moment,
) -> DataFrame:
    """Convert a column, if present, to a date. Unparseable strings become null; times are dropped.

    Strings are expected to be yyyy-MM-dd with an optional time. Pass ``parse`` for other formats.
    """
    dtype = dict(rows.dtypes).get(name)
    if dtype is None:
        return rows
    if dtype != "string":
        return cast_columns(rows, {name: "date"})
    return rows.withColumn(name, parse(quoted_col(name)))


def nan_to_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in all float and double columns."""
    float_dtypes = {
        name: dtype for name, dtype in rows.dtypes if dtype in ("float", "double")
    }
    return rows.withColumns(
        {
            name: null_if_nan(quoted_col(name)).cast(dtype)
            for name, dtype in float_dtypes.items()
        }
    )


def fill_zero(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Replace null and NaN with 0 in the named columns. Non-numeric columns are ignored."""
    return rows.fillna(0, subset=list(names))


def filter_rows(rows: DataFrame, period: Period, **values: object) -> DataFrame:
    """Keep the rows dated in ``period`` whose named columns equal the given values exactly."""
    conditions = (quoted_col(name) == value for name, value in values.items())
    return rows.filter(
        reduce(lambda left, right: left & right, conditions, period.contains("date"))
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
