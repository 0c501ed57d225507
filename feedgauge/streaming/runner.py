"""Run streaming queries that write to persisted tables.

Events can arrive weeks late and none may be dropped, so there is no watermark and state is never
evicted. State is keyed by user or post and stored on disk in RocksDB with changelog checkpointing,
so each micro-batch reads and writes only its own keys. Jobs that need the full event history look
it up in date-partitioned Parquet files instead, which are many times smaller.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedgauge.plans.sizing import get_task_size_settings
from feedgauge.session import configured
from feedgauge.sources.filesystem import list_entries
from feedgauge.sources.folder_table import FolderTable

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the keys for progress reports would cost a lookup for every write.
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def _run_query(
    stream: DataFrame,
    writer: DataStreamWriter,
    checkpoint_path: str,
    interval: str | None,
) -> None:
    """Process all available data and return, or run until stopped if ``interval`` is set."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with configured(
        stream.sparkSession,
        STATE_SETTINGS | get_task_size_settings(stream.sparkSession),
    ):
        query = (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_stream(
    changes: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None = None,
) -> None:
    """Pass each micro-batch's changed rows to ``write_batch``, which must be idempotent."""
    entries = list_entries(changes.sparkSession, folder)
    if "table" in entries and "progress" not in entries:
        raise FileExistsError(
            f"{folder} has a table but no progress, so rows would count twice"
        )
    writer = changes.writeStream.outputMode("update").foreachBatch(write_batch)
    _run_query(changes, writer, f"{folder}/progress", interval)


def append_by_date(
    stream: DataFrame, path: str, interval: str | None = None
) -> DataFrame:
    """Append each row exactly once to a table partitioned by event date, using Spark's file sink.

    Rows are range-partitioned, so a date with a few late rows gets one file and a full date many.
    """
    repartitioned_df = stream.repartitionByRange(
        "event_date", F.xxhash64(*stream.columns)
    )
    writer = (
        repartitioned_df.writeStream.format("parquet")
        .partitionBy("event_date")
        .option("path", path)
    )
    _run_query(stream, writer, f"{path}/_progress", interval)
    return (
        stream.sparkSession.read.schema(stream.schema)
        .parquet(path)
        .select(stream.columns)
    )


def append_distinct_by_date(
    stream: DataFrame, path: str, interval: str | None = None
) -> DataFrame:
    """Append deduplicated events to a table partitioned by event date.

    Events are deduplicated against the target table, so a replayed batch adds only missing rows.
    """
    table = FolderTable(
        stream.sparkSession, path, stream.schema, order_by=("user_id", "time")
    )
    hour = F.hour("time")
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: table.append_distinct(batch_df, hour)
    )
    _run_query(stream, writer, f"{path}/_progress", interval)
    return table.read()
