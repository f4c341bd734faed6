"""A Parquet table in the Spark catalog with atomic full overwrites.

New data is staged in a separate directory before the table location is switched to it, so a failure at any
point leaves either the old or the new data. Concurrent writers are not supported. Directory layout:

    even/, odd/      one holds the published data, the other the previous or staged data
    published/<n>    one commit marker per version; the highest version determines the active directory
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from periodgrid.errors import PublishError
from periodgrid.sinks.definition import (
    ACCEPTED,
    ValidationResult,
    Field,
    TableDefinition,
)
from periodgrid.storage import Folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CatalogTable:
    """An external table stored at ``location``. ``name`` may be database-qualified."""

    spark: SparkSession
    name: str
    definition: TableDefinition
    location: str

    def create_if_absent(self) -> None:
        """Create the table or point it at the published data. Raise if it already exists at an unrelated location."""
        self._home.require_replaceable("even", "odd", "published")
        current_version = self._version()
        active_dir, inactive_dir = (
            self._side(version) / ACCEPTED
            for version in (current_version, current_version + 1)
        )
        if not self.spark.catalog.tableExists(self.name):
            active_dir.create()
            columns = ", ".join(map(_column_ddl, self.definition.fields))
            self.spark.sql(
                f"CREATE TABLE {self.name} ({columns}) USING parquet LOCATION {{at}}",
                at=active_dir.uri(),
            )
            return
        table_metadata = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.name}"
        ).collect()
        locations = [
            Folder(self.spark, row.data_type).uri()
            for row in table_metadata
            if row.col_name == "Location"
        ]
        if locations == [inactive_dir.uri()]:
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {{at}}", at=active_dir.uri()
            )
        elif locations != [active_dir.uri()]:
            raise PublishError(
                f"table {self.name} already exists, but not at {self.location}"
            )

    def prepare(self, df: DataFrame) -> ValidationResult:
        """Validate and stage the next version for `publish`. Staged rows are not visible to readers."""
        self.create_if_absent()
        return self.definition.divide(df, self._side(self._version() + 1))

    def publish(self, validation_result: ValidationResult) -> bool:
        """Commit the accepted rows. If there are none, return False and leave the table unchanged."""
        if not validation_result.n_accepted:
            log.warning("nothing to publish; %s keeps its rows", self.name)
            return False
        (self._home / "published").mark(str(self._version() + 1))
        self.create_if_absent()
        return True

    def replace(self, df: DataFrame) -> bool:
        """Overwrite all rows, keeping the table definition. Raise if any row violates its constraints."""
        validation_result = self.prepare(df)
        if validation_result.n_quarantined:
            raise PublishError(
                f"the rows in {validation_result.quarantine.path} break the limits of {self.name}"
            )
        return self.publish(validation_result)

    def published_folder(self) -> str:
        """Return the path of the published data, for readers that do not share this catalog."""
        return (self._side(self._version()) / ACCEPTED).path

    def read(self) -> DataFrame:
        return self.definition.conform(self.spark.table(self.name))

    @property
    def _home(self) -> Folder:
        return Folder(self.spark, self.location)

    def _version(self) -> int:
        return max(
            (
                int(name)
                for name in (self._home / "published").names()
                if name.isdigit()
            ),
            default=0,
        )

    def _side(self, version: int) -> Folder:
        return self._home / ("odd" if version % 2 else "even")


def _column_ddl(field: Field) -> str:
    sql_type = (
        field.type if field.max_length is None else f"varchar({field.max_length})"
    )
    return f"`{field.name}` {sql_type}{' NOT NULL' if field.required else ''}"
