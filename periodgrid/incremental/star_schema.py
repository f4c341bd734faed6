"""The dashboard's star schema: two dimensions with stable surrogate keys, and a daily fact table.

Unlike the snapshot, it keeps rows with unlisted or null codes: every code becomes a dimension member.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from periodgrid.errors import PublishError
from periodgrid.functions.keys import normalize_key
from periodgrid.operators.columns import union_by_name
from periodgrid.operators.joins import lookup
from periodgrid.operators.ordered import order_by, sum_before
from periodgrid.periods import ALL_DATES, ONE_DAY, Period
from periodgrid.plans.activity import (
    ACTUAL_MEASURES,
    SERVICE_DAY_KEYS,
    clinic_list,
    modality_list,
)
from periodgrid.plans.figures import compute_daily_totals
from periodgrid.sinks.stepped import BucketedTable, Layout
from periodgrid.sources.tables import Source, open_tables
from periodgrid.storage import materialize, create_scratch_path, store

DIMENSION_SOURCES = {"clinic": clinic_list, "modality": modality_list}
SURROGATE_KEYS = [f"{name}_id" for name in DIMENSION_SOURCES]


def load_star_schema(
    spark: SparkSession, source: Source, target: str, period: Period = ALL_DATES
) -> DataFrame:
    """Upsert the dimensions in ``target``, overwrite the fact table, and return it joined to the dimensions.

    Surrogate keys never change, and the null code maps to key 0. Rerun the load if it is interrupted.
    """
    tables = open_tables(spark, source)
    daily_totals = totals_with_ids = materialize(
        compute_daily_totals(tables, period).select(*SERVICE_DAY_KEYS, *ACTUAL_MEASURES)
    )
    dimensions = {}
    for name, get_codes in DIMENSION_SOURCES.items():
        key_col = f"{name}_key"
        reference_codes = get_codes(tables).withColumn(key_col, normalize_key(key_col))
        dimensions[name] = _update_dimension(
            target, name, union_by_name(reference_codes, daily_totals.select(key_col))
        )
        totals_with_ids = lookup(totals_with_ids, dimensions[name], [key_col])
    fact = store(
        totals_with_ids.select("date", *SURROGATE_KEYS, *ACTUAL_MEASURES),
        target,
        "daily_fact",
    )

    denormalized = fact
    for name, dimension in dimensions.items():
        _validate_referential_integrity(fact, dimension, f"{name}_id")
        denormalized = denormalized.join(dimension, f"{name}_id")
    return denormalized.select(
        *SERVICE_DAY_KEYS, *SURROGATE_KEYS, *DIMENSION_SOURCES, *ACTUAL_MEASURES
    )


def dashboard_star_schema(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first_load_before: date = date(2023, 7, 1),
) -> DataFrame:
    """Load the dashboard's star schema with dates before ``first_load_before``, then reload it with all dates."""
    target = target or create_scratch_path(spark, "star")
    load_star_schema(spark, source, target, Period(last=first_load_before - ONE_DAY))
    return load_star_schema(spark, source, target)


def _update_dimension(target: str, name: str, codes: DataFrame) -> DataFrame:
    key_col, id_col = f"{name}_key", f"{name}_id"
    layout = Layout(
        f"{name}_dimension",
        f"{id_col} bigint, {key_col} string, {name} string",
        [id_col],
        filed_by=id_col,
    )
    dimension_table = BucketedTable(codes.sparkSession, target, layout)
    existing = dimension_table.read().drop(name)
    members = (
        union_by_name(codes, existing)
        .groupBy(key_col)
        .agg(F.min(name).alias(name), F.min(id_col).alias(id_col))
    )
    members = materialize(members.withColumn("is_new", isnull(id_col)))
    indexed_members = sum_before(
        *order_by(members, ["is_new"], [key_col]), lit(1), "place"
    )
    new_id = (existing.select(F.max(id_col)).first()[0] or 0) + col("place") + 1
    has_code = isnotnull(key_col)
    member_cols = {
        id_col: when(has_code, coalesce(id_col, new_id)).otherwise(0),
        name: when(has_code, col(name)),
    }
    dimension_table.upsert(
        indexed_members.withColumns(member_cols).select(*dimension_table.columns)
    )
    return dimension_table.read()


def _validate_referential_integrity(
    fact: DataFrame, dimension: DataFrame, id_col: str
) -> None:
    unique_ids = dimension.groupBy(id_col).count().filter("count = 1")
    if (
        not fact.select(id_col)
        .distinct()
        .join(unique_ids, id_col, "left_anti")
        .isEmpty()
    ):
        raise PublishError(
            f"some {id_col} in the fact does not have exactly one member"
        )
