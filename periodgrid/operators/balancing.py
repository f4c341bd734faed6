"""Iterative proportional fitting of a sparse table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from periodgrid.functions.numbers import to_double
from periodgrid.storage import stage

ITERATIONS_PER_PLAN = 4


def rake_to_margins(
    cells: DataFrame,
    row_key: str,
    column_key: str,
    seed_col: str,
    target_col: str,
    sweeps: int,
) -> DataFrame:
    """Add ``balanced`` by alternately scaling the positive ``seed_col`` to the row and column totals of ``target_col``.

    Each cell is its seed times a row factor times a column factor, and either set of factors determines the
    other. Cells are therefore staged once, and iterations pass on only the factors, as DataFrames of any size.
    """
    cells = stage(cells, "cells")

    def compute_factors(key: str, other_factors: DataFrame) -> DataFrame:
        other_key, other_factor_col = other_factors.columns
        scale_factor = to_double(F.sum(target_col)) / F.sum(
            to_double(seed_col) * col(other_factor_col)
        )
        return (
            cells.join(other_factors, other_key)
            .groupBy(key)
            .agg(scale_factor.alias(f"{key}_factor"))
        )

    row_factors, column_factors = (
        cells.select(key, lit(1.0).alias(f"{key}_factor")).distinct()
        for key in (row_key, column_key)
    )
    for remaining_iterations in reversed(range(sweeps)):
        row_factors = compute_factors(row_key, column_factors)
        if remaining_iterations % ITERATIONS_PER_PLAN == 0:
            row_factors = stage(row_factors, "factors")
        column_factors = compute_factors(column_key, row_factors)
    balanced = (
        to_double(seed_col) * col(f"{row_key}_factor") * col(f"{column_key}_factor")
    )
    return (
        cells.join(row_factors, row_key)
        .join(column_factors, column_key)
        .select(*cells.columns, balanced.alias("balanced"))
    )
