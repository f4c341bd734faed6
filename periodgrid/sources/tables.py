"""Access to a job's input tables by name."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from periodgrid.sources.schemas import SCHEMAS

Tables = Mapping[str, DataFrame]
Source = str | Tables


class ParquetFolder(Mapping[str, DataFrame]):
    """A directory in which each table is a file or subdirectory named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream, picking up new files regardless of their modification time."""
        # Open the table as a batch read first, so a mistyped path raises instead of producing an empty stream.
        reader = self.spark.readStream.schema(self[name].schema).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a single-file path, but accepts a glob that matches it.
        return reader.parquet(f"{self.path}/{{{name}.parquet}}")


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Return the tables in ``source``, which is either a Parquet directory or a mapping of existing DataFrames."""
    return source if isinstance(source, Mapping) else ParquetFolder(spark, source)


def merge_sources(*sources: Tables) -> Tables:
    """Merge several sources into one namespace. Later sources take precedence when table names conflict."""
    return ChainMap(*reversed(sources))
