"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    transform,
)

WORD_REGEX = r"[^\x20\x09-\x0D]+"
PACKED_COLUMN = "packed_row"


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_REGEX), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it inside a loop."""
    return transform(array(value), lambda x: body(x))[0]


def pack_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack the input columns into a struct and add ``working_cols``, avoiding name collisions."""
    return df.select(
        struct("*").alias(PACKED_COLUMN),
        *(value.alias(name) for name, value in working_cols.items()),
    )


def unpack_columns(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the packed columns. Each result column replaces the column of the same name, or is appended."""
    packed_names = df.schema[PACKED_COLUMN].dataType.names
    restored_cols = [
        result_cols.get(name.lower(), col(PACKED_COLUMN)[name]).alias(name)
        for name in packed_names
    ]
    existing_names = {name.lower() for name in packed_names}
    return df.select(
        *restored_cols,
        *(
            value.alias(name)
            for name, value in result_cols.items()
            if name not in existing_names
        ),
    )
