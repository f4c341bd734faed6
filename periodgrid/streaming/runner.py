"""Helpers for starting streaming queries and awaiting their termination."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from periodgrid.sinks.stepped import BucketedTable, Layout, MonthlyTable
from periodgrid.sources.tables import ParquetFolder
from periodgrid.storage import create_scratch_path, store


@dataclass(frozen=True)
class Pace:
    """Trigger settings. By default a job processes all available data and stops; ``every_seconds`` keeps it polling."""

    files_per_batch: int | None = None
    every_seconds: int | None = None


AVAILABLE_NOW = Pace()


class StreamJob:
    """A named streaming job with its source, target and checkpoint locations."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        source: str,
        target: str | None,
        trigger: Pace,
    ) -> None:
        self.spark = spark
        self.name = name
        self.tables = ParquetFolder(spark, source)
        self.target = target or create_scratch_path(spark, name)
        self.pace = trigger

    def stream(self, table_name: str) -> DataFrame:
        return self.tables.stream(table_name, self.pace.files_per_batch)

    def table(self, layout: Layout) -> MonthlyTable:
        return MonthlyTable(self.spark, self.target, layout)

    def state(self, layout: Layout) -> BucketedTable:
        return BucketedTable(self.spark, self.target, layout)

    def run(self, writer: DataStreamWriter) -> None:
        """Start the streaming query and block until it terminates. Raises if a batch fails."""
        if self.pace.every_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.pace.every_seconds} seconds")
        query = writer.option(
            "checkpointLocation", f"{self.target}/checkpoints/{self.name}"
        ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


class BatchLog:
    """A log of rows that later batches may need. Writes are idempotent: a replayed batch overwrites its partition."""

    def __init__(self, job: StreamJob, name: str, schema: str) -> None:
        self._spark = job.spark
        self._path = f"{job.target}/{name}"
        self._schema = schema

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch's rows and read them back from storage."""
        return store(df, self._path, f"batch={batch_id}")

    def read(self) -> DataFrame:
        """Read the rows of all logged batches."""
        return (
            self._spark.read.schema(f"{self._schema}, batch bigint")
            .parquet(self._path)
            .drop("batch")
        )
