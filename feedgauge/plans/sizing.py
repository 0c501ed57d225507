"""Task sizing for operations that hold in-memory state per user, post or event.

An event takes under ten bytes in Parquet or in a shuffle of counts, but over a hundred in a hash
table or a sort. Spark sizes tasks by stored bytes, so by default one task would hold gigabytes.
"""

import math
from collections.abc import Mapping
from contextlib import AbstractContextManager
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from feedgauge.plans.checkpoints import materialize
from feedgauge.session import configured, get_size_setting_bytes

SCAN_BYTES = 16 * 2**20
SHUFFLE_PARTITION_BYTES = 8 * 2**20
ROWS_PER_TASK = 1_000_000
# Fewer rows do not justify the overhead of a separate task and output file.
MIN_ROWS_PER_TASK = 50_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def get_task_size_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap input bytes per task, preserving any lower session limits."""
    limits = {
        "spark.sql.files.maxPartitionBytes": SCAN_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLE_PARTITION_BYTES,
    }
    return {
        name: str(min(limit, get_size_setting_bytes(spark, name, limit)))
        for name, limit in limits.items()
    }


def limit_task_size(spark: SparkSession, rows: int) -> AbstractContextManager[None]:
    """Return a context manager that caps task size and scales shuffle partitions with ``rows``."""
    num_partitions = max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), math.ceil(rows / ROWS_PER_TASK)
    )
    return configured(
        spark,
        get_task_size_settings(spark) | {_SHUFFLE_PARTITIONS_KEY: str(num_partitions)},
    )


def materialize_with_bounded_tasks(result: DataFrame, events: DataFrame) -> DataFrame:
    """Materialize a small ``result``, sizing tasks by the row count of its input ``events``."""
    with limit_task_size(result.sparkSession, events.count()):
        return materialize(result)


def repartition_by_counts(
    rows: DataFrame, cell: Column, row_counts: Mapping[Row, int]
) -> DataFrame:
    """Range-partition rows evenly on the struct key ``cell``, adding the partition ID as ``_task``.

    Per-key ``row_counts`` replace the sampling pass that makes ``repartitionByRange`` compute its
    input twice. They are broadcast, so key cardinality must not grow with the row count. A key can
    span any number of partitions, but identical rows are co-located. Null keys go to partition 0.
    """
    spark = rows.sparkSession
    total_rows = sum(row_counts.values())
    rows_per_task = max(
        MIN_ROWS_PER_TASK,
        math.ceil(total_rows / int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))),
    )
    sorted_keys = sorted(
        row_counts, key=lambda key: [(value is not None, value) for value in key]
    )
    sizes = [row_counts[key] for key in sorted_keys]
    offsets = [0, *accumulate(sizes)][:-1]
    schema = (
        rows.select(cell.alias("_cell"))
        .schema.add("_start", "long")
        .add("_size", "long")
    )
    ranges = spark.createDataFrame(
        pa.table([sorted_keys, offsets, sizes], schema=to_arrow_schema(schema))
    )

    join_conditions = [
        cell[name] == ranges["_cell"][name] for name in schema["_cell"].dataType.names
    ]
    position = F.col("_start") + F.pmod(F.xxhash64(*rows.columns), "_size")
    return (
        rows.join(F.broadcast(ranges), join_conditions, "left")
        .select((position / rows_per_task).cast("int").alias("_task"), *rows.columns)
        .repartitionById(max(1, math.ceil(total_rows / rows_per_task)), "_task")
    )
