"""Helpers for running Python functions inside Spark tasks with bounded memory."""

from __future__ import annotations

import io
import threading
import zipfile
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from periodgrid.storage import Folder, create_scratch_path

PACKAGE_DIR = Path(__file__).resolve().parents[1]
ARCHIVE_NAME = f"{PACKAGE_DIR.name}-workers.zip"
ROWS_PER_CHUNK = 256
# By default Spark sends 10,000 full texts per batch, buffered by both the executor and the Python worker.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if any(file.endswith(ARCHIVE_NAME) for file in sc.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    module.relative_to(PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        sc.addPyFile(
            Folder(spark, create_scratch_path(spark, "package")).write(
                ARCHIVE_NAME, buffer.getvalue()
            )
        )


def set_if_unset(spark: SparkSession, key: str, value: int) -> None:
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
    read_first: bool = False,
) -> DataFrame:
    """Stream each partition through ``func`` as Arrow batches, which are small unless the session sets their size.

    With ``read_first``, a worker buffers its whole partition, compressed, before producing output. Use it for
    bounded partitions with large input and output, where a socket that is full in both directions can stall.
    """
    spark = df.sparkSession
    ship_package(spark)
    set_if_unset(spark, BATCH_BYTES_SETTING, BATCH_BYTES)
    return df.mapInArrow(
        lambda batches: func(_buffer_compressed(batches) if read_first else batches),
        schema,
    )


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    read_first: bool = False,
) -> DataFrame:
    """Stream each partition through ``func`` as tuples, converting only a few rows to Python objects at a time."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for row in func(row for batch in batches for row in iter_tuples(batch)):
            buffer.append(row)
            if len(buffer) == ROWS_PER_CHUNK:
                yield build_record_batch(zip(*buffer), arrow_schema)
                buffer = []
        if buffer:
            yield build_record_batch(zip(*buffer), arrow_schema)

    return map_batches(
        df.toDF(*(f"field_{idx}" for idx in range(len(df.columns)))),
        process_partition,
        schema,
        read_first,
    )


def iter_tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    for start in range(0, batch.num_rows, ROWS_PER_CHUNK):
        yield from zip(
            *(
                column.to_pylist()
                for column in batch.slice(start, ROWS_PER_CHUNK).columns
            )
        )


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def build_record_batch(columns: Iterable, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(columns, schema)],
        schema=schema,
    )


def _buffer_compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    slices = (
        batch.slice(start, ROWS_PER_CHUNK)
        for batch in batches
        for start in range(0, batch.num_rows, ROWS_PER_CHUNK)
    )
    compressed_batches = deque(map(_compress_batch, slices))
    pa.default_memory_pool().release_unused()
    while compressed_batches:
        yield from pa.ipc.open_stream(
            compressed_batches.popleft(),
            options=pa.ipc.IpcReadOptions(use_threads=False),
        )


def _compress_batch(batch: pa.RecordBatch) -> bytes:
    sink = io.BytesIO()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue()
