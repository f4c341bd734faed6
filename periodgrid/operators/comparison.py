"""Dense year-over-year comparison for arbitrary keys and measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from periodgrid.operators.aggregates import sum_by
from periodgrid.operators.columns import union_by_name
from periodgrid.operators.grid import densify
from periodgrid.operators.prior_year import LeapDayPolicy, add_prior_measures
from periodgrid.periods import Period


def build_comparison_grid(
    facts: DataFrame,
    dimensions: Sequence[DataFrame],
    measures: Sequence[str],
    period: Period,
    leap_day: LeapDayPolicy = LeapDayPolicy.DROP,
    plan: DataFrame | None = None,
) -> DataFrame:
    """Return current and prior-year totals for each date in ``period`` and combination of dimension members.

    ``facts`` must contain ``date``, the dimension keys and ``measures``. ``plan`` has the same date
    and key columns, and its other columns are summed as additional measures. Aggregation runs on the
    sparse data, so the dense grid is joined only once.
    """
    grain = ["date", *(key for dimension in dimensions for key in dimension.columns)]
    filtered = facts.filter(period.spanning(period.year_earlier()).contains()).select(
        *grain, *measures
    )
    combined = add_prior_measures(filtered, measures, leap_day.next_year())
    if plan is not None:
        combined = union_by_name(combined, plan)
    totals = sum_by(
        combined.filter(period.contains()),
        grain,
        [name for name in combined.columns if name not in grain],
    )
    return densify(totals, dimensions, period)
