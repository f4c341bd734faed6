"""Multiplicative rate models, fitted with one aggregation per factor."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit

from periodgrid.functions.numbers import safe_divide, deterministic_sum
from periodgrid.operators.joins import lookup
from periodgrid.storage import materialize


@dataclass(frozen=True)
class RateModel:
    """A base rate multiplied by one factor from each table. The tables stay distributed, so they may be large."""

    base: float
    factors: Sequence[DataFrame] = ()

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted rate as ``output_col``. Keys not seen in training default to a factor of 1."""
        predictions = df.withColumn(output_col, lit(self.base))
        for factor_df in self.factors:
            keys = [key for key in factor_df.columns if key != "_factor"]
            scaled_rate = col(output_col) * coalesce("_factor", lit(1.0))
            predictions = (
                lookup(predictions, factor_df, keys)
                .withColumn(output_col, scaled_rate)
                .drop("_factor")
            )
        return predictions


def credibility_weighted_ratio(
    observed: Column, expected: Column, credibility: float
) -> Column:
    """Return observed / expected, smoothed towards 1 by adding ``credibility`` to both terms."""
    return (greatest(observed, lit(0)) + credibility) / (
        greatest(expected, lit(0)) + credibility
    )


def fit_rates(
    df: DataFrame,
    observed_col: str,
    exposure_col: str,
    factor_keys: Sequence[Sequence[str]],
    credibility: float,
) -> RateModel:
    """Model ``observed_col`` per unit of ``exposure_col``, fitting each factor to the residuals of earlier ones.

    ``df`` is scanned once per factor, so pass materialized aggregates rather than raw rows.
    """
    base_rate = df.select(
        greatest(safe_divide(F.sum(observed_col), F.sum(exposure_col)), lit(0.0))
    ).first()[0]
    model = RateModel(base_rate)
    for keys in factor_keys:
        factor = credibility_weighted_ratio(
            F.sum(observed_col),
            deterministic_sum(col("_rate") * col(exposure_col)),
            credibility,
        )
        factor_df = (
            model.predict(df, "_rate").groupBy(*keys).agg(factor.alias("_factor"))
        )
        model = RateModel(base_rate, [*model.factors, materialize(factor_df)])
    return model
