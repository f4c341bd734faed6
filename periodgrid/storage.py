"""Shared storage for intermediate results, and file system helpers.

All access goes through the Hadoop FileSystem API, so any location that Spark can write to is supported.
"""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from periodgrid.errors import MissingSettingError, PublishError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SPARK_OUTPUT_PATTERN = re.compile(
    r"part-\d+.*|_SUCCESS|_temporary|\.spark-staging-.*|\..*\.crc"
)


class Folder:
    """A location on the cluster's shared storage."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def mark(self, name: str) -> None:
        """Create an empty marker file in this directory."""
        self._files.createNewFile((self / name)._path)

    def write(self, name: str, content: bytes) -> str:
        """Write a small new file to this directory and return its URI."""
        file = self / name
        stream = self._files.create(file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return file.uri()

    def names(self) -> set[str]:
        """Return the names of the direct children, or an empty set if the directory does not exist."""
        if not self.exists():
            return set()
        return {
            status.getPath().getName() for status in self._files.listStatus(self._path)
        }

    def require_replaceable(self, *allowed_entries: str) -> None:
        """Raise ``PublishError`` if the directory contains anything but ``allowed_entries`` and Spark output files."""
        if not all(
            map(SPARK_OUTPUT_PATTERN.fullmatch, self.names() - set(allowed_entries))
        ):
            raise PublishError(f"{self.path} holds other files and is left alone")

    def uri(self) -> str:
        """Return the fully qualified URI, for checking whether two paths refer to the same location."""
        return self._files.makeQualified(self._path).toString()


class ScratchFolder(Folder):
    """A new, uniquely named directory under ``parent``. The library only ever deletes directories of this type."""

    def __init__(self, parent: Folder, label: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{label}.{uuid.uuid4().hex}")
        self.create()

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise MissingSettingError(f"missing setting: {SHARED_FOLDER_SETTING}")
        folder = tempfile.mkdtemp(prefix="periodgrid-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_path(spark: SparkSession, label: str) -> str:
    """Create a directory on shared storage and return its path. It is deleted when the Spark application exits."""
    folder = ScratchFolder(Folder(spark, get_shared_folder(spark)), label)
    folder.remove_at_exit()
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage, so the result is computed once and survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``rows`` as Parquet to ``folder/name``, overwriting any previous output, and read it back."""
    table_dir = Folder(rows.sparkSession, folder) / name
    table_dir.require_replaceable()
    rows.write.mode("overwrite").parquet(table_dir.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(table_dir.path)


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Like `materialize`, but write Parquet, which is more compact and allows column pruning downstream."""
    return store(rows, create_scratch_path(rows.sparkSession, label), label)
