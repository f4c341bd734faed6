"""Date parsing for extracts whose ``date`` column is a string in a source-specific format."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit

from periodgrid.functions.dates import parse_iso_moment
from periodgrid.operators.aggregates import count_table_rows, sum_by
from periodgrid.operators.columns import coerce_date, union_by_name
from periodgrid.sources.tables import Tables

log = logging.getLogger(__name__)

# Date parser for each extract. Unlisted extracts default to ISO format.
DateFormats = Mapping[str, Callable[[Column], Column]]


def parse_extract_dates(extracts: Tables, name: str, formats: DateFormats) -> DataFrame:
    """Return the named extract with its ``date`` column parsed. Unparseable values become null."""
    return coerce_date(extracts[name], parse=formats.get(name, parse_iso_moment))


def warn_on_invalid_dates(extracts: Tables, formats: DateFormats) -> dict[str, int]:
    """Log and return the number of unparseable dates per extract, since those rows match no reporting date."""
    string_date_extracts = [
        name for name, df in extracts.items() if ("date", "string") in df.dtypes
    ]
    invalid_dfs = {
        name: _flag_invalid_dates(extracts, name, formats).filter("unreadable")
        for name in string_date_extracts
    }
    counts = (
        dict(count_table_rows(invalid_dfs).filter("row_count > 0").collect())
        if invalid_dfs
        else {}
    )
    for name, count in counts.items():
        log.warning("%s has %d rows with an unreadable date", name, count)
    return counts


def summarize_by_date(
    extracts: Tables, formats: DateFormats, amount_col: str = "budget_revenue"
) -> DataFrame:
    """Count rows and unparseable dates per extract and parsed date, and sum ``amount_col`` where present."""
    warn_on_invalid_dates(extracts, formats)
    count_exprs = F.count("*").alias("row_count"), count_if("unreadable").alias(
        "unreadable_rows"
    )

    def summarize_extract(name: str) -> DataFrame:
        df = _flag_invalid_dates(extracts, name, formats).withColumn(
            "extract_name", lit(name)
        )
        measures = [amount_col] if amount_col in df.columns else []
        totals_df = sum_by(df, ["extract_name", "date"], measures, *count_exprs)
        return totals_df.select(
            "extract_name", "date", "row_count", "unreadable_rows", *measures
        )

    return union_by_name(*map(summarize_extract, extracts))


def _flag_invalid_dates(extracts: Tables, name: str, formats: DateFormats) -> DataFrame:
    df = parse_extract_dates(
        {name: extracts[name].withColumn("unreadable", isnotnull("date"))},
        name,
        formats,
    )
    return df.withColumn("unreadable", col("unreadable") & isnull("date"))
