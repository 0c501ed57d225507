"""A table registered in the session catalog and partitioned by event date."""

import json
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedgauge.plans.checkpoints import materialize, resolve_output_folder, unique_name
from feedgauge.session import configured
from feedgauge.sources.filesystem import (
    list_entries,
    ensure_folder,
    find_folders_containing,
    list_partition_values,
)
from feedgauge.sources.schemas import SchemaMismatch, enforce_schema

# ``insertInto`` ignores the writer option and would overwrite the whole table without this setting.
_DYNAMIC_OVERWRITE = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
# Under the table location: the root for relocated partitions, and the marker for a committed folder.
_MOVED, _IN_USE = "_moved", "_in_use"


def _location_clause(location: str) -> str:
    escaped = location.replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped}'"


@dataclass(frozen=True)
class CatalogTable:
    """A catalog table that validates data against its declared schema before every write."""

    spark: SparkSession
    name: str
    schema: StructType

    def read(self) -> DataFrame:
        return enforce_schema(
            self.spark.table(self.name), self.schema, self.name, exact=True
        )

    def dates(self) -> set[date]:
        """Return the partition dates registered by completed writes."""
        partitions = self.spark.sql(
            "SHOW PARTITIONS IDENTIFIER(?)", [self.name]
        ).collect()
        return {
            date.fromisoformat(row.partition.partition("=")[2]) for row in partitions
        }

    def append(self, df: DataFrame) -> None:
        self._arranged(df).write.insertInto(self.name)

    def replace_dates(self, df: DataFrame) -> None:
        """Overwrite only the date partitions present in ``df``."""
        with configured(df.sparkSession, _DYNAMIC_OVERWRITE):
            self._arranged(df).write.insertInto(self.name, overwrite=True)

    def replace_date(self, day: date, df: DataFrame) -> None:
        """Overwrite the partition for ``day`` with its rows in ``df``, even if there are none.

        ``df`` is materialized first, so a failure computing it leaves the existing data intact.
        """
        self.spark.sql(
            f"INSERT OVERWRITE TABLE IDENTIFIER(:name) PARTITION (event_date = DATE '{day}') "
            f"SELECT * EXCEPT (event_date) FROM {{rows}} WHERE event_date = DATE '{day}'",
            args={"name": self.name},
            rows=self._arranged(materialize(df)),
        )

    def new_folder(self, day: date) -> str:
        """Return an unused folder path for relocating the partition for ``day``."""
        parent = f"{self._location()}/{_MOVED}/{day}"
        return (
            f"{parent}/{max(map(int, list_entries(self.spark, parent)), default=0) + 1}"
        )

    def move_date(self, day: date, folder: str) -> None:
        """Point the partition for ``day`` at a ``new_folder`` path. Later appends also go there."""
        ensure_folder(self.spark, f"{folder}/{_IN_USE}")
        alter_table = "ALTER TABLE IDENTIFIER(?)"
        partition = f"PARTITION (event_date = DATE '{day}')"
        self.spark.sql(
            f"{alter_table} ADD IF NOT EXISTS {partition} {_location_clause(folder)}",
            [self.name],
        )
        self.spark.sql(
            f"{alter_table} {partition} SET {_location_clause(folder)}", [self.name]
        )

    def recover(self) -> None:
        """Register the partitions found at the table location, including relocated ones."""
        location = self._location()
        if list_partition_values(self.spark, location, "event_date"):
            self.spark.catalog.recoverPartitions(self.name)
        for day in list_entries(self.spark, f"{location}/{_MOVED}"):
            parent = f"{location}/{_MOVED}/{day}"
            if committed_versions := find_folders_containing(
                self.spark, parent, _IN_USE
            ):
                self.move_date(
                    date.fromisoformat(day),
                    f"{parent}/{max(committed_versions, key=int)}",
                )

    def _location(self) -> str:
        metadata = self.spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(?) AS JSON", [self.name]
        )
        return json.loads(metadata.first()[0])["location"]

    def _arranged(self, df: DataFrame) -> DataFrame:
        validated = enforce_schema(df, self.schema, f"Rows for {self.name}", exact=True)
        return validated.select(self.spark.table(self.name).columns).hint(
            "rebalance", "event_date"
        )


def create_table_if_absent(
    spark: SparkSession,
    name: str | None,
    schema: StructType,
    location: str | None = None,
) -> CatalogTable:
    """Return a catalog table, creating it if it does not exist.

    Existing partitions at ``location`` are recovered, so a session without a persistent metastore
    can resume from the previous run. With neither a name nor a location, a new table is created in
    shared storage for a trial run. A table with a different schema or partitioning raises
    ``SchemaMismatch``, since overwriting one date could delete the others.
    """
    if name is None:
        name, location = unique_name("trial"), location or resolve_output_folder(
            spark, None, "table"
        )
    table = CatalogTable(spark, name, schema)
    if not spark.catalog.tableExists(name):
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(?) ({schema.toDDL()}) USING parquet "
            "OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (event_date) "
            + (_location_clause(ensure_folder(spark, location)) if location else ""),
            [name],
        )
        if location:
            table.recover()
    enforce_schema(spark.table(name), schema, name, exact=True)
    partition_columns = [
        column.name for column in spark.catalog.listColumns(name) if column.isPartition
    ]
    if partition_columns != ["event_date"]:
        raise SchemaMismatch(
            f"{name} must be partitioned by event_date alone, not {partition_columns}"
        )
    return table
