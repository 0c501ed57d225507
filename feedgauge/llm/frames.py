"""DataFrame utilities shared by the corpus operators."""

import json
from collections.abc import Callable, Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.columns import ColumnOrName, as_column
from feedgauge.plans.checkpoints import Counted, materialize
from feedgauge.plans.joins import salted_join

BROADCAST_BYTES = 32 * 2**20

# monotonically_increasing_id stores the row number in these low bits and the partition ID above.
_ROW_BITS = 33


def wrap_columns(rows: DataFrame, **working_cols: ColumnOrName) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with working columns."""
    aliased_cols = [
        as_column(column).alias(name) for name, column in working_cols.items()
    ]
    return rows.select(F.struct("*").alias("row"), *aliased_cols)


def unwrap_columns(wrapped_df: DataFrame, **output_cols: ColumnOrName) -> DataFrame:
    """Unnest the ``row`` struct and append the output columns, replacing any of the same name."""
    retained_names = [
        name
        for name in wrapped_df.schema["row"].dataType.names
        if name.lower() not in output_cols
    ]
    aliased_cols = [
        as_column(column).alias(name) for name, column in output_cols.items()
    ]
    original_cols = [F.col("row").getField(name).alias(name) for name in retained_names]
    return wrapped_df.select("row", *aliased_cols).select(*original_cols, *output_cols)


def _is_broadcastable(table: Counted, row_bytes: int) -> bool:
    return table.rows * row_bytes <= BROADCAST_BYTES


def with_join_hint(table: Counted, row_bytes: int) -> DataFrame:
    """Add a broadcast hint if the table is small enough. Assumes the join keys are not skewed."""
    return (
        F.broadcast(table.frame) if _is_broadcastable(table, row_bytes) else table.frame
    )


def join_lookup(
    rows: DataFrame, table: Counted, key: str, row_bytes: int = 64
) -> DataFrame:
    """Left-join a lookup table with unique keys: broadcast if small, otherwise salt hot keys."""
    if _is_broadcastable(table, row_bytes):
        return rows.join(F.broadcast(table.frame), key, "left")
    return salted_join(rows, table.frame, key, varied=F.spark_partition_id())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside a lambda.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def constant_array(values: Iterable[int]) -> Column:
    """Build a literal array of longs, passing all values to the JVM in a single call."""
    return F.from_json(
        F.lit(json.dumps([int(value) for value in values])), "array<long>"
    )


def with_global_position(df: DataFrame, *order: ColumnOrName) -> Counted:
    """Sort and checkpoint a DataFrame, adding a zero-based global ``position`` column.

    Rows are numbered within each range partition and offset by the sizes of the preceding
    partitions, so only one count per partition is collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    checkpointed_df = materialize(
        sorted_df.withColumn("position", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("position", _ROW_BITS).cast("int")
    sizes = dict(checkpointed_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(n, 0) for n in range(max(sizes, default=0) + 1)),
    ]
    local_position = F.col("position").bitwiseAND(2**_ROW_BITS - 1)
    position = constant_array(offsets)[partition_id] + local_position
    return Counted(checkpointed_df.withColumn("position", position), offsets[-1])


def get_partition_count(df: DataFrame, min_partitions: int = 1) -> int:
    """Return the session's shuffle partition count or ``min_partitions``, whichever is larger."""
    return max(
        min_partitions, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
