"""Ranks and positions within groups that may be far too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.hashing import shard
from feedgauge.plans.joins import broadcast_if_small

HASH_BUCKETS = 1024

_RANGES_PER_DOUBLING = 1024
_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    name: str = "place",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1.

    Up to the window group limit threshold, Spark applies the limit per task before the shuffle.
    Above it, the limit is first applied per hash shard for the same effect.
    """

    def take_top_n(rows: DataFrame, keys: Sequence) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return rows.withColumn(name, row_number).filter(F.col(name) <= limit)

    if limit > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        df = take_top_n(df, [*by, shard(HASH_BUCKETS, *df.columns)])
    return take_top_n(df, by)


def with_positions(
    df: DataFrame, by: Sequence[str], key: str, max_groups: int
) -> DataFrame:
    """Add a zero-based ``position`` per group, in an order determined only by the unique ``key``.

    Rows are numbered within hash shards, then offset by the total size of the preceding shards.
    ``df`` is scanned twice.
    """
    sharded = df.withColumn("shard", shard(HASH_BUCKETS, key))
    running_window = Window.partitionBy(*by).orderBy("shard")
    offsets = (
        sharded.groupBy(*by, "shard")
        .count()
        .select(
            *by,
            "shard",
            (F.sum("count").over(running_window) - F.col("count")).alias("offset")
        )
    )
    shard_row_number = F.row_number().over(
        Window.partitionBy(*by, "shard").orderBy(key)
    )
    return (
        sharded.join(
            broadcast_if_small(offsets, max_groups * HASH_BUCKETS), [*by, "shard"]
        )
        .withColumn("position", F.col("offset") + shard_row_number - 1)
        .drop("shard", "offset")
    )


def value_bucket(value: Column) -> Column:
    """Map a value to an order-preserving logarithmic bucket, without sampling the data."""
    min_exponent = -1075
    bucket_index = F.rint((F.log2(F.abs(value)) - min_exponent) * _RANGES_PER_DOUBLING)
    return F.coalesce(F.signum(value) * bucket_index, F.lit(0.0))


def exact_medians(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Compute the ``count`` and exact ``median`` per group. ``value_col`` must not contain nulls.

    Values are counted in narrow buckets, and only the buckets containing the median are sorted.
    ``df`` is scanned twice.
    """

    def count_preceding(keys: Sequence[str], order_by: str) -> Column:
        return F.sum("count").over(Window.partitionBy(*keys).orderBy(order_by)) - F.col(
            "count"
        )

    contains_median = "2 * offset <= total AND total <= 2 * (offset + count)"
    bucketed = df.withColumn("range", value_bucket(F.col(value_col)))
    keys = [*by, "range"]
    group_total = F.sum("count").over(Window.partitionBy(*by))
    position_columns = {"offset": count_preceding(by, "range"), "total": group_total}
    buckets = bucketed.groupBy(keys).count().withColumns(position_columns)
    return (
        bucketed.groupBy(*keys, value_col)
        .count()
        .join(buckets.filter(contains_median).drop("count"), keys)
        .withColumn("offset", F.col("offset") + count_preceding(keys, value_col))
        .filter(contains_median)
        .groupBy(*by)
        .agg(F.max("total").alias("count"), F.avg(value_col).alias("median"))
    )
