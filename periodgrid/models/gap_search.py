"""Greedy search for the business segments that drive a revenue variance."""

from __future__ import annotations

from datetime import date
from functools import reduce
from itertools import combinations
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    dayname,
    grouping,
    isnull,
    lit,
    signum,
    struct,
    when,
)

from periodgrid.functions.dates import trunc_to_month
from periodgrid.functions.numbers import to_double, to_cents, to_money, safe_divide
from periodgrid.operators.aggregates import sum_by
from periodgrid.operators.columns import union_by_name
from periodgrid.operators.prior_year import (
    LeapDayPolicy,
    get_prior_column_names,
    add_prior_measures,
)
from periodgrid.periods import DEFAULT_AS_OF, Period, financial_year_of
from periodgrid.plans.activity import (
    ACTUAL_MEASURES,
    BUDGET_MEASURES,
    SERVICE_KEYS,
    get_activity_lines,
    get_budget_lines,
)
from periodgrid.session import get_shuffle_partitions
from periodgrid.sources.tables import Source, Tables, open_tables
from periodgrid.storage import materialize

DIMENSIONS = ["clinic_key", "modality_key", "ex_serial", "weekday", "month"]
SEGMENT_KEYS = ["comparison", *DIMENSIONS]
AMOUNT_COLUMNS = ["revenue", "baseline"]
BASELINE_COLUMNS = ["baseline_exams", "baseline"]
MEASURES = [*ACTUAL_MEASURES, *BASELINE_COLUMNS]


def variance_driver_search(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    length: int = 5,
    depth: int = 3,
) -> DataFrame:
    """Find up to ``length`` segments that best explain each year-to-date revenue gap: to budget and to prior year.

    A segment filters on up to ``depth`` of clinic, modality, exam, weekday and month; null matches any value.
    Each step selects the segment that most exceeds its proportional share of the remaining gap and excludes
    it from later steps. Every driver therefore has the sign of the gap, and the search stops once the gap is
    explained. The last row of each comparison is the remainder, so the rows sum to the total gap.

    ``volume_effect`` is the change in exam volume at baseline prices; ``price_effect`` is the rest of the gap.
    Budgets are not set per exam, so the exam dimension only applies to the prior-year comparison.
    """
    cells = _build_gap_cells(
        open_tables(spark, source), Period(financial_year_of(as_of).first, as_of)
    )
    directions = dict(cells.groupBy("comparison").agg(signum(F.sum("gap"))).collect())
    remaining_cells, drivers = cells, []
    for step in range(1, length + 1):
        best_segments = [
            row
            for row in _find_best_segments(remaining_cells, depth)
            if row.direction == directions[row.comparison]
        ]
        drivers += best_segments
        if not best_segments or step == length:
            break
        # Materialize the remaining cells so each step reuses the same compiled query on a smaller input.
        remaining_cells = materialize(
            remaining_cells.filter(~reduce(or_, map(_matches_segment, best_segments)))
        )

    price_group_keys = [
        "comparison",
        _assign_segment(cells, drivers).alias("segment"),
        "modality_key",
        "ex_serial",
    ]
    gap = to_money(col("revenue") - col("baseline"))
    exam_delta = col("exams") - col("baseline_exams")
    # Exams absent from the baseline have no baseline price, so attribute their entire gap to volume.
    volume_effect = coalesce(
        exam_delta * safe_divide("baseline", "baseline_exams"),
        when(exam_delta != 0, gap),
    )
    effects = sum_by(cells, price_group_keys, MEASURES).withColumn(
        "volume_effect", to_money(volume_effect)
    )
    totals = sum_by(effects, ["comparison", "segment"], [*MEASURES, "volume_effect"])
    breakdown_cols = (
        "exams",
        "baseline_exams",
        "volume_effect",
        to_money(gap - col("volume_effect")).alias("price_effect"),
    )
    return totals.select(
        "comparison", "segment.*", *AMOUNT_COLUMNS, gap.alias("gap"), *breakdown_cols
    ).orderBy("comparison", "rank")


def _assign_segment(cells: DataFrame, drivers: list[Row]) -> Column:
    """Return the rank and dimension values of each cell's first matching driver, defaulting to the remainder."""
    dtypes = dict(cells.dtypes)
    branches = []
    for comparison in ("budget", "prior_year"):
        remainder = Row(comparison=comparison, **dict.fromkeys(DIMENSIONS))
        for rank, segment in enumerate(
            [*(row for row in drivers if row.comparison == comparison), remainder], 1
        ):
            values = (
                lit(segment[name]).cast(dtypes[name]).alias(name) for name in DIMENSIONS
            )
            branches.append(
                when(
                    _matches_segment(segment), struct(lit(rank).alias("rank"), *values)
                )
            )
    return coalesce(*branches)


def _build_gap_cells(tables: Tables, period: Period) -> DataFrame:
    """Aggregate exams, revenue and their baselines at the finest dimension grain for each comparison."""
    weekday = dayname("date")
    lines = get_activity_lines(
        tables, SERVICE_KEYS, period.spanning(period.year_earlier())
    ).withColumn("weekday", weekday)
    lines_with_prior = add_prior_measures(
        lines, ACTUAL_MEASURES, LeapDayPolicy.DROP.next_year()
    ).filter(period.contains())
    lines_with_prior = lines_with_prior.withColumnsRenamed(
        dict(zip(get_prior_column_names(ACTUAL_MEASURES), BASELINE_COLUMNS))
    )
    actuals = materialize(
        sum_by(
            lines_with_prior.withColumn("month", trunc_to_month()), DIMENSIONS, MEASURES
        )
    )
    budget = get_budget_lines(tables, SERVICE_KEYS, period).withColumns(
        {"weekday": weekday, "month": trunc_to_month()}
    )
    actuals_vs_budget = union_by_name(
        actuals.drop(*BASELINE_COLUMNS),
        budget.withColumnsRenamed(dict(zip(BUDGET_MEASURES, BASELINE_COLUMNS))),
    )
    budget_dimensions = [name for name in DIMENSIONS if name != "ex_serial"]
    comparisons = {
        "prior_year": actuals,
        "budget": sum_by(actuals_vs_budget, budget_dimensions, MEASURES),
    }
    cells = union_by_name(
        *(df.withColumn("comparison", lit(name)) for name, df in comparisons.items())
    )
    revenue, baseline = (to_cents(col(name)) for name in AMOUNT_COLUMNS)
    gap_cells = cells.withColumns(
        {"gap": revenue - baseline, "size": F.abs(revenue) + F.abs(baseline)}
    )
    # Repartition first, because the grouping sets expand each cell into roughly twenty rows.
    return materialize(
        gap_cells.repartition(get_shuffle_partitions(cells.sparkSession), *SERVICE_KEYS)
    )


def _find_best_segments(cells: DataFrame, depth: int) -> list[Row]:
    """Return the segment per comparison whose gap most exceeds its proportional share, in the total gap's ``direction``."""
    grouping_sets = [
        ["comparison", *dimensions]
        for count in range(1, depth + 1)
        for dimensions in combinations(DIMENSIONS, count)
        # Each exam has one modality, so grouping by both is redundant.
        if not {"ex_serial", "modality_key"} <= set(dimensions)
    ]
    segments = (
        cells.groupingSets(grouping_sets, *SEGMENT_KEYS)
        .agg(
            F.sum("gap").alias("gap"),
            F.sum("size").alias("size"),
            grouping("ex_serial").alias("any_exam"),
        )
        .filter("any_exam = 1 OR ex_serial IS NOT NULL")
    )
    totals = cells.groupBy("comparison").agg(
        F.sum("gap").alias("whole_gap"), F.sum("size").alias("whole_size")
    )
    share = col("size") / col("whole_size")
    direction = signum("whole_gap")
    gain = direction * (to_double("gap") - col("whole_gap") * share)
    # Break ties in favour of the segment that filters on the fewest dimensions.
    wildcard_count = sum(isnull(name).cast("int") for name in DIMENSIONS)
    return (
        segments.join(broadcast(totals), "comparison")
        .filter("size > 0 AND size < whole_size")
        .groupBy("comparison", direction.alias("direction"))
        .agg(
            F.max(
                struct(gain.alias("gain"), wildcard_count.alias("unfixed"), *DIMENSIONS)
            ).alias("best")
        )
        .select("comparison", "direction", "best.*")
        .filter("gain >= 1")
        .collect()
    )


def _matches_segment(segment: Row) -> Column:
    return reduce(
        and_,
        (
            col(name).eqNullSafe(segment[name])
            for name in SEGMENT_KEYS
            if segment[name] is not None
        ),
    )
