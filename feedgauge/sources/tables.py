"""Read the input tables in batch or streaming mode and validate their schemas.

A ``source`` is either a directory of ``<table>.parquet`` files or directories, or
``catalog:<database>`` for tables in the session's catalog. Event tables are returned with an
``event_date`` column, derived from ``time`` if missing. Large tables should be partitioned by
that column: date filters then prune partitions, whereas Spark cannot skip Parquet row groups using
the statistics of a timestamp without a time zone.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedgauge.functions.dates import event_date
from feedgauge.sources.filesystem import is_file
from feedgauge.sources.schemas import (
    EVENT_TABLES,
    TABLES,
    enforce_schema,
    add_event_date_field,
)

CATALOG_PREFIX = "catalog:"
# Approximate micro-batch size limit, so a stream with a large backlog checkpoints periodically.
BYTES_PER_BATCH = 2**40


def _is_event_table(name: str) -> bool:
    return "time" in TABLES[name].names


def _get_declared_schema(df: DataFrame, name: str) -> StructType:
    has_event_date = _is_event_table(name) and "event_date" in df.columns
    return add_event_date_field(TABLES[name]) if has_event_date else TABLES[name]


def _validate_table(df: DataFrame, name: str) -> DataFrame:
    validated_df = enforce_schema(df, _get_declared_schema(df, name), name)
    if _is_event_table(name) and "event_date" not in validated_df.columns:
        return validated_df.withColumn("event_date", event_date())
    return validated_df


def open_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table from a source without schema validation."""
    if source.startswith(CATALOG_PREFIX):
        return spark.table(f"{source.removeprefix(CATALOG_PREFIX)}.{name}")
    return spark.read.parquet(f"{source}/{name}.parquet")


def scan_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read an input table, raising ``SchemaMismatch`` unless it has the declared columns."""
    return _validate_table(open_table(spark, source, name), name)


def read_feed(spark: SparkSession, source: str) -> DataFrame:
    return scan_table(spark, source, "feed_actions")


def read_messages(spark: SparkSession, source: str) -> DataFrame:
    return scan_table(spark, source, "message_actions")


def read_events(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    """Read the feed and message tables."""
    return read_feed(spark, source), read_messages(spark, source)


def stream_table(
    spark: SparkSession, source: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, using its declared schema."""
    if files_per_batch:
        reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    # By default Spark skips a new file whose timestamp is a week behind the newest one.
    reader = reader.option("maxFileAge", "36500d")
    if source.startswith(CATALOG_PREFIX):
        return _validate_table(
            reader.table(f"{source.removeprefix(CATALOG_PREFIX)}.{name}"), name
        )
    path = f"{source}/{name}.parquet"
    existing_df = spark.read.parquet(path)
    reader = reader.schema(
        enforce_schema(
            existing_df, _get_declared_schema(existing_df, name), name
        ).schema
    )
    if is_file(spark, path):
        # The file stream source requires a directory or glob, so match a single file with a glob.
        path = f"{source}/{{{name}.parquet}}"
    return _validate_table(reader.parquet(path), name)


def stream_events(
    spark: SparkSession, source: str, files_per_batch: int | None = None
) -> list[DataFrame]:
    """Read the feed and message tables as streams."""
    return [stream_table(spark, source, name, files_per_batch) for name in EVENT_TABLES]


def run_sql(
    spark: SparkSession,
    source: str,
    query: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run SQL over the two event tables, binding ``:name`` markers to ``parameters``."""
    for name in EVENT_TABLES:
        scan_table(spark, source, name).createOrReplaceTempView(name)
    return spark.sql(query, args=dict(parameters or {}))
