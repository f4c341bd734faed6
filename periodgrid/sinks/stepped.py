"""Partitioned Parquet tables updated in recoverable, idempotent steps.

A step rewrites only the affected partitions. Their new contents are staged first and then copied into
the table, so an interrupted step is completed by the next one, and an already committed step is skipped.
Concurrent writers are not supported. The directory layout is:

    rows/month=.../   data files, readable by any Parquet tool; or rows/bucket=.../
    done/<step>       one commit marker per completed step
    staged/...        staged output of a step in progress
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    shiftright,
    when,
)
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from periodgrid.functions.dates import to_local_date, trunc_to_month
from periodgrid.operators.columns import union_by_name
from periodgrid.operators.skew import required_partitions
from periodgrid.periods import date_literal
from periodgrid.storage import Folder, ScratchFolder, materialize, store

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Ranges of 2 ** 16 consecutive serial numbers are assigned round-robin to this many buckets.
BUCKETS = 16_384
RUN_BITS = 16

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Layout:
    """A table's name, schema, non-null key columns and partition source column (``filed_by``)."""

    name: str
    schema: str
    keys: Sequence[str]
    filed_by: str = "date"


def collect_distinct_months(df: DataFrame, date_col: str = "date") -> list[date | None]:
    """Collect the distinct months of a date or timestamp column. Low cardinality makes this safe for the driver."""
    return [
        row[0]
        for row in df.select(trunc_to_month(to_local_date(date_col)))
        .distinct()
        .collect()
    ]


def in_months(months: Collection[date | None], month: Column) -> Column:
    """Build a predicate that tests whether ``month`` is in ``months`` and allows partition pruning."""
    return _null_safe_isin(month, months, date_literal)


def _null_safe_isin(
    column: Column, values: Collection, to_literal: Callable[[object], Column]
) -> Column:
    in_values = column.isin(
        [to_literal(value) for value in values if value is not None]
    )
    return in_values | column.isNull() if None in values else in_values


class TransactionalTable(ABC):
    """A table defined by ``layout`` and stored under ``folder``. Opening it recovers any interrupted step."""

    partition: StructField

    def __init__(self, spark: SparkSession, folder: str, layout: Layout) -> None:
        self.spark = spark
        self.layout = layout
        self.schema = StructType.fromDDL(layout.schema)
        self.columns = self.schema.fieldNames()
        if self.partition.name not in self.columns:
            self.schema.add(self.partition)
        table_dir = Folder(spark, folder) / layout.name
        self._rows = table_dir / "rows"
        self._done = table_dir / "done"
        self._staged = table_dir / "staged"
        self._recover()

    @abstractmethod
    def partition_of_row(self) -> Column:
        """Return the partition expression. Its cardinality must be low enough to collect to the driver."""

    def partitions_of(self, df: DataFrame) -> list:
        return [
            row[0] for row in df.select(self.partition_of_row()).distinct().collect()
        ]

    def exists(self) -> bool:
        """Return whether any step has been committed. Files from an incomplete initial load do not count."""
        return self._done.exists()

    def is_done(self, step: str) -> bool:
        return (self._done / step).exists()

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the table, optionally restricted to ``partitions``."""
        if not self.exists():
            return self.spark.createDataFrame([], self.layout.schema).limit(0)
        df = self.spark.read.schema(self.schema).parquet(self._rows.path)
        if partitions is not None:
            df = df.filter(
                _null_safe_isin(col(self.partition.name), partitions, self._literal)
            )
        return df.select(*self.columns)

    def load(
        self, df: DataFrame, *steps: str, sizes: Mapping[object, int] | None = None
    ) -> None:
        """Overwrite the partitions present in ``df`` and mark ``steps`` as committed.

        ``df`` must not be derived from this table, so that the load is safe to retry. ``sizes`` optionally estimates
        each partition's row count, to bound how much one task sorts and writes. It never affects the stored data.
        """
        self._recover()
        self._write_partitions(df, sizes)
        for step in steps:
            self._done.mark(step)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Transform,
        step: str | None = None,
        reach: Transform | None = None,
    ) -> None:
        """Union ``changes_df`` with the existing rows of the affected partitions, apply ``merge_fn`` and write back.

        Pass ``step`` if repeating the merge would double-count. If ``merge_fn`` combines rows across
        partitions, ``reach`` must return the existing rows that the changes may be combined with.
        """
        self._change(
            changes_df,
            lambda existing_df, new_df: merge_fn(union_by_name(existing_df, new_df)),
            step,
            reach,
        )

    def upsert(
        self,
        changes_df: DataFrame,
        step: str | None = None,
        delete_when: Column | None = None,
    ) -> None:
        """Insert or replace rows by key. A change that matches ``delete_when`` deletes its key instead."""
        keys = list(self.layout.keys)

        def apply_changes(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return union_by_name(
                existing_df.join(new_df, keys, "left_anti"),
                new_df if delete_when is None else new_df.filter(~delete_when),
            )

        def get_matched_rows(new_df: DataFrame) -> DataFrame:
            return self.read().join(new_df, keys, "left_semi")

        # Unless the partition derives from a key column, a row can move, so its old partition must be rewritten too.
        self._change(
            changes_df,
            apply_changes,
            step,
            None if self.layout.filed_by in keys else get_matched_rows,
        )

    def _recover(self) -> None:
        for name in self._staged.names():
            step = name.rpartition(".")[0]
            if (self._staged / name / "ready").exists() and not self.is_done(step):
                self._copy_in(self._staged / name, step)

    def _change(
        self,
        changes_df: DataFrame,
        apply_changes: Callable[[DataFrame, DataFrame], DataFrame],
        step: str | None,
        reach: Transform | None,
    ) -> None:
        step = step or uuid.uuid4().hex
        self._recover()
        if self.is_done(step):
            return
        if not self.exists():
            self.load(apply_changes(self.read(), changes_df), step)
            return

        changes_df = materialize(changes_df)
        affected_partitions = self.partitions_of(
            union_by_name(changes_df, reach(changes_df)) if reach else changes_df
        )
        updated_df = self._with_partition(
            apply_changes(self.read(affected_partitions), changes_df)
        ).withColumn("_is_row", lit(True))
        # One placeholder row per affected partition distinguishes emptied partitions from unchanged ones.
        partition_col = explode(array(*map(self._literal, affected_partitions))).alias(
            self.partition.name
        )
        placeholders_df = self.spark.range(1, numPartitions=1).select(partition_col)
        staging_dir = ScratchFolder(self._staged, step)
        union_by_name(updated_df, placeholders_df).write.parquet(
            (staging_dir / "contents").path
        )
        staging_dir.mark("ready")
        self._copy_in(staging_dir, step)
        staging_dir.remove()

    def _copy_in(self, staging_dir: Folder, step: str) -> None:
        name = self.partition.name
        schema = StructType(list(self.schema)).add("_is_row", "boolean")
        staged_df = self.spark.read.schema(schema).parquet(
            (staging_dir / "contents").path
        )
        self._write_partitions(staged_df.filter("_is_row"))
        empty_partitions_df = (
            staged_df.groupBy(name)
            .agg(count("_is_row").alias("rows"))
            .filter("rows = 0")
        )
        for value, _ in empty_partitions_df.collect():
            partition_dir = f"{name}={NULL_PARTITION if value is None else value}"
            store(
                staged_df.limit(0).drop(name, "_is_row"), self._rows.path, partition_dir
            )
        self._done.mark(step)

    def _literal(self, partition: object) -> Column:
        return lit(None if partition is None else str(partition)).cast(
            self.partition.dataType
        )

    def _with_partition(self, df: DataFrame) -> DataFrame:
        with_partition_df = df.withColumn(self.partition.name, self.partition_of_row())
        return with_partition_df.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )

    def _in_tasks_by_size(
        self, df: DataFrame, sizes: Mapping[object, int]
    ) -> DataFrame:
        """Allocate dedicated tasks to each table partition by size. Unlisted partitions are hashed across all tasks."""
        key_hash = F.hash(*self.layout.keys)
        task_id_exprs = []
        num_tasks = 0
        for partition, size in sizes.items():
            num_splits = max(required_partitions(size), 1)
            in_partition = col(self.partition.name).eqNullSafe(self._literal(partition))
            task_id_exprs.append(
                when(in_partition, num_tasks + pmod(key_hash, lit(num_splits)))
            )
            num_tasks += num_splits
        return df.repartitionById(num_tasks, coalesce(*task_id_exprs, key_hash))

    def _write_partitions(
        self, df: DataFrame, sizes: Mapping[object, int] | None = None
    ) -> None:
        """Write one file per small partition and split large ones across tasks, by ``sizes`` or else by bytes."""
        name = self.partition.name
        with_partition_df = self._with_partition(df)
        balanced_df = (
            self._in_tasks_by_size(with_partition_df, sizes)
            if sizes
            else with_partition_df.hint("rebalance", name)
        )
        writer = balanced_df.write.partitionBy(name)
        overwrite_mode = "dynamic" if self.exists() else "static"
        writer.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        ).parquet(self._rows.path)


class MonthlyTable(TransactionalTable):
    """A table partitioned by the month of a date or timestamp, for measures that are updated and read by period."""

    partition = StructField("month", DateType())

    def partition_of_row(self) -> Column:
        return trunc_to_month(to_local_date(self.layout.filed_by))


class BucketedTable(TransactionalTable):
    """A table bucketed by serial number, for state that is looked up by key. Recent serials share a few buckets."""

    partition = StructField("bucket", IntegerType())

    def partition_of_row(self) -> Column:
        return pmod(shiftright(self.layout.filed_by, RUN_BITS), lit(BUCKETS))
