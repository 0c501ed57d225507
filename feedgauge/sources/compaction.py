"""Compact small files in date partitions without exposing duplicate or missing rows.

Each partition is copied to a new folder and its row count is verified before its location is
switched in one atomic catalog update. The old files are no longer part of the table but are not
deleted: running queries can still read them, and retention policies can remove them later.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from feedgauge.functions.dates import date_literal
from feedgauge.operators.filters import filter_dates
from feedgauge.plans.checkpoints import materialize
from feedgauge.plans.sizing import SCAN_BYTES
from feedgauge.session import configured
from feedgauge.sources.catalog_table import CatalogTable
from feedgauge.sources.filesystem import count_rows_per_file

# Each batch of dates is copied concurrently and then committed, so a restart redoes at most one batch.
DATES_PER_BATCH = 16

# Output files are built from whole input splits, so splits must not exceed the target file size.
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def get_file_stats(table: CatalogTable) -> DataFrame:
    """Return total ``rows``, ``files`` and ``bytes`` per date, ignoring files with no rows."""
    file_columns = ["_metadata.file_path", "_metadata.file_size"]
    return materialize(
        table.spark.table(table.name)
        .groupBy("event_date", *file_columns)
        .count()
        .groupBy("event_date")
        .agg(
            *map(
                F.expr,
                ("sum(count) AS rows", "count(*) AS files", "sum(file_size) AS bytes"),
            )
        )
    )


def _copy_partition(
    table: CatalogTable, day: date, num_files: int
) -> tuple[str, list[int]]:
    """Copy a date partition to a new folder and return its path and per-file row counts.

    Rows are streamed from the old files to the new ones in stored order, so no task buffers them.
    """
    partition_df = filter_dates(table.read(), [day]).drop("event_date")
    folder = table.new_folder(day)
    partition_df.coalesce(num_files).write.parquet(folder)
    return folder, count_rows_per_file(table.spark, folder)


def _rewrite(table: CatalogTable, partition_stats: list[Row]) -> dict[date, int]:
    """Rewrite each partition into ``needed`` files and return the non-empty file count per date.

    Each copy's row count must match ``rows`` in ``partition_stats``. Partitions are recounted only
    on a mismatch or if their files changed during the copy, so that rows appended since the stats
    were collected are not lost.
    """
    file_counts = {row.event_date: row.needed for row in partition_stats}
    expected_counts = {row.event_date: row.rows for row in partition_stats}
    files_before = set(filter_dates(table.read(), list(file_counts)).inputFiles())
    with ThreadPoolExecutor(len(file_counts)) as pool:
        copies = dict(
            zip(
                file_counts,
                pool.map(
                    lambda day: _copy_partition(table, day, file_counts[day]),
                    file_counts,
                ),
            )
        )
    copied_counts = {day: sum(counts) for day, (_, counts) in copies.items()}
    table.spark.catalog.refreshTable(table.name)
    current_df = filter_dates(table.read(), list(file_counts))
    if copied_counts != expected_counts or set(current_df.inputFiles()) != files_before:
        expected_counts = dict(current_df.groupBy("event_date").count().collect())
    for day, (folder, _) in copies.items():
        if copied_counts[day] != expected_counts.get(day):
            raise RuntimeError(
                f"The copy of {day} has other rows than the table; it is not used"
            )
        table.move_date(day, folder)
    return {
        day: sum(row_count > 0 for row_count in counts)
        for day, (_, counts) in copies.items()
    }


def compact(table: CatalogTable, target_file_bytes: int) -> DataFrame:
    """Rewrite partitions with more files than their size requires and return stats for all dates."""
    file_stats = get_file_stats(table).withColumn(
        "needed", F.ceil(F.col("bytes") / target_file_bytes)
    )
    to_compact = sorted(file_stats.filter("files > needed").collect())
    new_file_counts = {}
    with configured(
        table.spark, {_MAX_PARTITION_BYTES_KEY: str(min(target_file_bytes, SCAN_BYTES))}
    ):
        for start in range(0, len(to_compact), DATES_PER_BATCH):
            new_file_counts |= _rewrite(
                table, to_compact[start : start + DATES_PER_BATCH]
            )
    file_count_map = F.map_from_arrays(
        F.array(*map(date_literal, new_file_counts)),
        F.lit(list(new_file_counts.values())),
    )
    files_after = F.coalesce(
        file_count_map.cast("map<date, bigint>")[F.col("event_date")], "files"
    )
    return file_stats.filter(F.isnotnull("event_date")).select(
        "event_date",
        "rows",
        F.col("files").alias("files_before"),
        files_after.alias("files_after"),
    )
