"""CSV exports in the RFC 4180 dialect, which spreadsheets and other tools read without loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from periodgrid.storage import Folder

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "escape": '"',
    "lineSep": "\n",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(rows: DataFrame, folder: str, name: str) -> str:
    """Write ``rows`` as CSV files to ``folder/name``, overwriting any previous export, and return the path.

    Refuses to overwrite a directory that contains anything other than a previous export.
    """
    destination = Folder(rows.sparkSession, folder) / name
    destination.require_replaceable()
    rows.write.mode("overwrite").options(**CSV_OPTIONS).csv(destination.path)
    return destination.path


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export, failing on a header mismatch or malformed record. Empty strings are read as null."""
    strict_options = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**CSV_OPTIONS, **strict_options).csv(path)
