"""A partitioned table stored as plain files that any Parquet reader can open."""

import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedgauge.plans.joins import fits_broadcast
from feedgauge.plans.sizing import limit_task_size, repartition_by_counts
from feedgauge.sources.filesystem import (
    list_entries,
    find_folders_containing,
    list_partition_values,
)
from feedgauge.sources.literals import create_empty_frame
from feedgauge.sources.schemas import enforce_schema

# Spark includes the same UUID in the name of every file produced by one write.
_WRITE_ID_PATTERN = re.compile(r"part-\d+-([0-9a-f-]{36})")
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def get_partition_values(
    df: DataFrame, partition_column: str = "event_date"
) -> list[str]:
    """Return the distinct values of a partition column, formatted as in folder names."""
    values = (
        df.select(partition_column)
        .distinct()
        .select(F.col(partition_column).cast("string"))
    )
    return [value for (value,) in values.collect()]


def count_rows_per_partition(
    df: DataFrame, partition_column: str = "event_date"
) -> dict:
    """Return the row count for each value of a partition column."""
    return dict(df.groupBy(partition_column).count().collect())


@dataclass(frozen=True)
class FolderTable:
    """A Parquet table at ``path``, partitioned by ``key`` and optionally by ``subkey``.

    Key values must be dates, integers or simple strings that need no escaping. The first write
    creates the table; until then, reads return an empty DataFrame.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str = "event_date"
    subkey: str | None = None
    order_by: tuple[str, ...] = ()

    def partitions(self) -> list[str]:
        return list_partition_values(self.spark, self.path, self.key)

    def partitions_with(self, subvalue: int) -> list[str]:
        """Return the partition values that have a subpartition for ``subvalue``."""
        folders = find_folders_containing(
            self.spark, self.path, f"{self.subkey}={subvalue}"
        )
        return [
            name.partition("=")[2]
            for name in folders
            if name.startswith(f"{self.key}=")
        ]

    def writes(self, value: str) -> int:
        """Count the distinct writes that have files in a partition."""
        return len(
            set(
                _WRITE_ID_PATTERN.findall(
                    " ".join(list_entries(self.spark, self._folder(value)))
                )
            )
        )

    def read(self, partition_values: Iterable | None = None) -> DataFrame:
        """Read the whole table or only the given partitions, skipping file listing for the rest."""
        selected = set(self.partitions())
        if partition_values is not None:
            selected &= set(map(str, partition_values))
        if not selected:
            return create_empty_frame(self.spark, self.schema)
        folders = (
            [self.path]
            if partition_values is None
            else map(self._folder, sorted(selected))
        )
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*folders).select(self.schema.names)

    def append(self, df: DataFrame) -> None:
        self._append(self._writer(df))

    def append_distinct(
        self, df: DataFrame, split_column: Column | None = None
    ) -> None:
        """Deduplicate and append rows not already in their partition, using null-safe equality.

        A single range shuffle handles both deduplication and file layout. A low-cardinality
        ``split_column``, such as the hour of day, controls how large partitions are split into files.
        """
        df = enforce_schema(df, self.schema, self.path, exact=True)
        range_key = F.struct(
            *self._partitioning, *([] if split_column is None else [split_column])
        )
        row_counts = count_rows_per_partition(
            df.select(range_key.alias("cell")), "cell"
        )
        partition_values = {
            _NULL_PARTITION_VALUE if value is None else str(value)
            for value, *_ in row_counts
        }
        total_rows = sum(row_counts.values())
        if partition_values.intersection(self.partitions()):
            existing = self.read(partition_values)
            row_hash = F.xxhash64(*df.columns)
            incoming_hashes = df.select(row_hash.alias("_mark"))
            if fits_broadcast(incoming_hashes, total_rows):
                existing = existing.join(
                    F.broadcast(incoming_hashes),
                    row_hash == F.col("_mark"),
                    "left_semi",
                )
            df = df.subtract(existing)
        sort_columns = [*self._partitioning, *self.order_by]
        other_columns = [name for name in df.columns if name not in sort_columns]
        with limit_task_size(df.sparkSession, total_rows):
            repartitioned = repartition_by_counts(
                df.select(*sort_columns, *other_columns), range_key, row_counts
            )
            deduplicated = (
                repartitioned.distinct()
                .select(df.columns)
                .sortWithinPartitions(*sort_columns)
            )
            self._append(deduplicated.write.partitionBy(*self._partitioning))

    def append_missing(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Append rows that have no match on ``key_columns`` in the target partitions."""
        if self.partitions():
            df = df.join(
                self.read(get_partition_values(df, self.key)),
                list(key_columns),
                "left_anti",
            )
        self.append(df)

    def replace(
        self, df: DataFrame, covering: Iterable = (), subvalue: int | None = None
    ) -> None:
        """Overwrite the partitions present in ``df`` and preserve the others.

        ``covering`` lists partitions that ``df`` fully replaces, limited to subpartition ``subvalue``
        if given. Any whose files are unchanged after the write received no rows and are truncated.
        """
        covered_partitions = set(map(str, covering)).intersection(self.partitions())
        folders = [self._folder(value, subvalue) for value in covered_partitions]
        old_files = {folder: list_entries(self.spark, folder) for folder in folders}
        writer = (
            self._writer(df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(self.path)
        for folder, files in old_files.items():
            if list_entries(self.spark, folder) == files:
                empty_df = create_empty_frame(self.spark, self.schema).drop(self.key)
                empty_df.write.mode("overwrite").parquet(folder)

    def _folder(self, value: str, subvalue: int | None = None) -> str:
        folder = f"{self.path}/{self.key}={value}"
        return folder if subvalue is None else f"{folder}/{self.subkey}={subvalue}"

    @property
    def _partitioning(self) -> list[str]:
        return [self.key, self.subkey] if self.subkey else [self.key]

    def _append(self, writer: DataFrameWriter) -> None:
        """Append with a unique attempt ID to avoid committing files left by a killed write."""
        attempt_options = {
            "mapreduce.job.application.attempt.id": uuid.uuid4().int % 2**31
        }
        writer.mode("append").options(**attempt_options).parquet(self.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Build a writer, rebalanced so small partitions get one file and large ones span many tasks."""
        return (
            enforce_schema(df, self.schema, self.path, exact=True)
            .hint("rebalance", self.key)
            .sortWithinPartitions(*self._partitioning, *self.order_by)
            .write.partitionBy(*self._partitioning)
        )
