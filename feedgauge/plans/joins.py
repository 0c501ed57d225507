"""Join helpers that broadcast only inputs known to be small and salt hot keys to handle skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.hashing import shard
from feedgauge.plans.checkpoints import Counted, materialize
from feedgauge.session import get_size_setting_bytes

# DataFrames up to this size are broadcast even when automatic broadcast joins are disabled.
TINY_BYTES = 256 * 2**10
HOT_KEY_SHARE = 0.001
SALT_BUCKETS = 256

_FIELD_BYTES = 8


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return max(
        TINY_BYTES,
        get_size_setting_bytes(spark, "spark.sql.autoBroadcastJoinThreshold"),
    )


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """Return whether ``max_rows`` rows of numbers, dates and short strings fit the broadcast threshold.

    Spark checks the threshold against its own size estimates, which are far too high for aggregates
    of large tables.
    """
    row_bytes = _FIELD_BYTES * (len(df.columns) + 1)
    return max_rows * row_bytes <= _get_broadcast_threshold(df.sparkSession)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``max_rows`` rows fit the threshold; otherwise return ``df`` as is."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def salted_join_keep_salt(
    rows: DataFrame, lookup: DataFrame, key: str, varied: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Left-join ``lookup`` using a salted sort-merge join, keeping the ``salt`` column.

    ``lookup`` can be any size but must be unique on ``by`` and ``key``. Hot keys are those in more
    than ``HOT_KEY_SHARE`` of the rows, so there are at most ``1 / HOT_KEY_SHARE``. Only their rows
    are salted, by hashing ``varied``, and only their lookup rows are replicated. ``varied`` should
    vary among rows with the same key.
    """
    is_hot_key = F.col(key).isin(rows.stat.freqItems([key], HOT_KEY_SHARE).first()[0])
    salted = rows.withColumn(
        "salt", F.when(is_hot_key, shard(SALT_BUCKETS, varied)).otherwise(0)
    )
    salts = F.sequence(F.lit(0), F.when(is_hot_key, SALT_BUCKETS - 1).otherwise(0))
    replicated_lookup = lookup.withColumn("salt", F.explode(salts)).hint("merge")
    return salted.join(replicated_lookup, [*by, key, "salt"], "left")


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, varied: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Run ``salted_join_keep_salt`` and drop ``salt``, which only helps a downstream aggregation."""
    return salted_join_keep_salt(rows, lookup, key, varied, by).drop("salt")


def lookup_join(
    rows: DataFrame, lookup: Counted, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Left-join ``lookup`` to skewed rows, broadcasting it if small and salting otherwise."""
    if fits_broadcast(lookup.frame, lookup.rows):
        return rows.join(F.broadcast(lookup.frame), [*by, key], "left")
    return salted_join(
        materialize(rows), lookup.frame, key, F.xxhash64(*rows.columns), by
    )


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the default parallelism, for small DataFrames with expensive per-row work."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)
