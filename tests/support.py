"""Helpers for building small input tables and comparing results."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from periodgrid.sources.schemas import SCHEMAS

# Maps each Spark SQL type to its Arrow type and a converter for test literals.
ARROW_TYPES = {
    "bigint": (pa.int64(), int),
    "int": (pa.int32(), int),
    "double": (pa.float64(), float),
    "string": (pa.string(), str),
    "date": (pa.date32(), lambda value: date.fromisoformat(str(value))),
    "timestamp_ntz": (
        pa.timestamp("us"),
        lambda value: datetime.fromisoformat(str(value)),
    ),
    "decimal(18,2)": (pa.decimal128(18, 2), lambda value: Decimal(str(value))),
}


def data_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def make_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build a source table from tuples in schema order, filling omitted trailing columns with nulls."""
    columns = {}
    for position, column_ddl in enumerate(SCHEMAS[table_name].split(", ")):
        column, sql_type = column_ddl.split()
        arrow_type, convert = ARROW_TYPES[sql_type]
        values = [row[position] if position < len(row) else None for row in rows]
        columns[column] = pa.array(
            [None if value is None else convert(value) for value in values], arrow_type
        )
    return pa.table(columns)


def append_source_file(
    source_dir: Path | str, table_name: str, rows: Sequence[tuple]
) -> None:
    """Append rows to a source table as a new Parquet part file."""
    table_dir = Path(source_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):04}.parquet",
    )


def write_source(source_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all source tables and return the directory path. Unspecified tables are written empty."""
    for table_name in SCHEMAS:
        append_source_file(source_dir, table_name, tables.pop(table_name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(source_dir)


def run_sql(sql: str, source_dir: str) -> pa.Table:
    """Run a DuckDB query with the source tables registered as views."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(source_dir) / f"{table_name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal ignoring row order, with a tolerance for floating-point columns only."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    float_columns = [field.name for field in schema if pa.types.is_floating(field.type)]
    sort_keys = [
        (column, "ascending")
        for column in sorted(schema.names, key=float_columns.__contains__)
    ]
    actual, expected = (
        table.cast(schema).sort_by(sort_keys) for table in (actual, expected)
    )
    for column in schema.names:
        if column in float_columns:
            assert (
                actual[column].is_null().equals(expected[column].is_null())
            ), f"nulls differ in {column}"
            np.testing.assert_allclose(
                actual[column], expected[column], rtol=1e-9, atol=1e-9, err_msg=column
            )
        elif not actual[column].equals(expected[column]):
            actual_row, expected_row = next(
                pair
                for pair in zip(actual.to_pylist(), expected.to_pylist())
                if _values_differ(column, *pair)
            )
            raise AssertionError(
                f"{column} differs:\n     got {actual_row}\nexpected {expected_row}"
            )


def _values_differ(column: str, left: Mapping, right: Mapping) -> bool:
    return left[column] != right[column]


def assert_matches_sql(df: DataFrame, sql: str, source_dir: str) -> None:
    assert_same_rows(df.toArrow(), run_sql(sql, source_dir))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples (nulls last), converting dates and timestamps to ISO strings."""

    def normalize_value(value: object) -> object:
        return str(value) if isinstance(value, date) else value

    rows = [
        tuple(map(normalize_value, row))
        for row in df.select(*(columns or ["*"])).collect()
    ]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopping(owner: type, method: str, moment: str) -> Iterator[None]:
    """Inject a failure just ``"before"`` or ``"after"`` the first call to a method and expect the block to raise."""
    original_method = getattr(owner, method)

    def inject_failure(*args):
        if moment == "after":
            original_method(*args)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        monkeypatch.setattr(owner, method, inject_failure)
        yield
