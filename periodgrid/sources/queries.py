"""Named source queries, with one SQL file per result set."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from string import Formatter

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from periodgrid.sources.tables import Tables
from periodgrid.storage import store

log = logging.getLogger(__name__)

QueryRunner = Callable[[str], DataFrame]


def spark_sql_runner(
    spark: SparkSession, tables: Tables, parameters: Mapping[str, object]
) -> QueryRunner:
    """Return a Spark SQL runner that binds ``{name}`` from ``tables`` and ``:name`` from ``parameters``."""

    def run_query(sql: str) -> DataFrame:
        referenced_tables = {name for _, name, _, _ in Formatter().parse(sql) if name}
        return spark.sql(
            sql,
            args=dict(parameters),
            **{name: tables[name] for name in referenced_tables},
        )

    return run_query


def read_query_files(files: Iterable[Path]) -> dict[str, str]:
    """Return each file's SQL, keyed by the file name up to its first dot."""
    return {
        file.name.partition(".")[0]: file.read_text(encoding="utf-8-sig")
        for file in files
    }


def run_query_files(
    files: Iterable[Path], run_query: QueryRunner
) -> dict[str, DataFrame]:
    """Run each file's query. All files are read first, so the job fails fast if one is missing."""
    return {name: run_query(sql) for name, sql in read_query_files(files).items()}


def warn_if_empty(df: DataFrame, name: str) -> DataFrame:
    """Log a warning if ``df`` is empty, which is valid but usually means that an upstream load failed."""
    if df.isEmpty():
        log.warning("%s has no rows", name)
    return df


def stage_tables(
    spark: SparkSession, tables: Tables, staging_dir: str
) -> dict[str, DataFrame]:
    """Snapshot every table to ``staging_dir``, so later steps see stable data without querying the source again.

    Tables are written concurrently, because a small one would otherwise leave the cluster idle.
    """

    def stage_table(name: str) -> DataFrame:
        return warn_if_empty(store(tables[name], staging_dir, name), name)

    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(stage_table), name)
            for name in tables
        }
    return {name: future.result() for name, future in futures.items()}
