"""Target table schemas and column constraints.

Parquet enforces neither NOT NULL nor string lengths, and a database rejects a whole batch for one invalid
row. Rows are therefore validated against the table definition before they are written.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    nullif,
    struct,
    when,
    zeroifnull,
)

from periodgrid.storage import Folder

ACCEPTED = "area=accepted"
QUARANTINE = "area=quarantine"


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` counts Unicode code points, including spaces."""

    name: str
    type: str
    max_length: int | None = None
    required: bool = False

    def is_broken(self) -> Column:
        violates_not_null = isnull(self.name) & lit(self.required)
        if self.max_length is None:
            return violates_not_null
        return violates_not_null | (zeroifnull(length(self.name)) > self.max_length)


@dataclass(frozen=True)
class ValidationResult:
    """Output locations and counts of the accepted and quarantined rows."""

    accepted: Folder
    quarantine: Folder
    n_accepted: int
    n_quarantined: int


@dataclass(frozen=True)
class TableDefinition:
    fields: Sequence[Field]

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    @property
    def limited_fields(self) -> list[Field]:
        return [
            field
            for field in self.fields
            if field.required or field.max_length is not None
        ]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns in order and cast them to their declared types. Raises if one is missing."""
        return df.select(
            *(
                col(field.name).cast(field.type).alias(field.name)
                for field in self.fields
            )
        )

    def violations(self) -> Column:
        """Return the comma-separated names of the columns that violate a constraint, or null for a valid row."""
        invalid_columns = (
            when(field.is_broken(), field.name) for field in self.limited_fields
        )
        return nullif(concat_ws(",", *invalid_columns), lit(""))

    def check(self, df: DataFrame) -> DataFrame:
        """Conform all rows to the schema and add a ``violations`` column."""
        return self.conform(df).withColumn("violations", self.violations())

    def divide(self, df: DataFrame, folder: Folder) -> ValidationResult:
        """Validate, count and write accepted and quarantined rows in one pass, replacing prior output in ``folder``."""
        folder.require_replaceable(ACCEPTED, QUARANTINE)
        partition_dirs = folder / ACCEPTED, folder / QUARANTINE
        for partition_dir in partition_dirs:
            partition_dir.require_replaceable()
        counts = Observation()
        validated_df = self.check(df).observe(
            counts, count("*").alias("all"), count("violations").alias("broken")
        )
        output_df = validated_df.withColumn(
            "area", when(isnull("violations"), "accepted").otherwise("quarantine")
        )
        writer = output_df.write.partitionBy("area").option(
            "partitionOverwriteMode", "static"
        )
        writer.mode("overwrite").parquet(folder.path)
        for partition_dir in partition_dirs:
            partition_dir.create()
        return ValidationResult(
            *partition_dirs,
            counts.get["all"] - counts.get["broken"],
            counts.get["broken"],
        )

    def accepted(self, df: DataFrame) -> DataFrame:
        """Return the conformed rows that satisfy all constraints."""
        return self.conform(df).filter(self.violations().isNull())

    def enforce(self, df: DataFrame) -> DataFrame:
        """Return the conformed rows. Evaluating the result raises on the first constraint violation."""
        message = concat(lit("a row breaks the limits of: "), self.violations())
        return self.conform(df).filter(
            assert_true(self.violations().isNull(), message).isNull()
        )

    def profile(self, df: DataFrame) -> DataFrame:
        """Report each constrained column's length limit, null count, violation count and maximum observed length."""

        def build_column_stats(field: Field) -> Column:
            max_observed_length = (
                lit(None) if field.max_length is None else F.max(length(field.name))
            )
            return struct(
                lit(field.name).alias("column_name"),
                lit(field.max_length).cast("int").alias("max_length"),
                count_if(isnull(field.name)).alias("null_rows"),
                count_if(field.is_broken()).alias("bad_rows"),
                max_observed_length.cast("int").alias("longest"),
            )

        stats_df = df.agg(
            array(*map(build_column_stats, self.limited_fields)).alias("findings")
        )
        return stats_df.select(inline("findings"))
