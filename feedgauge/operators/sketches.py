"""Approximate distinct counts using compact, mergeable HyperLogLog (HLL) sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.columns import ColumnOrName
from feedgauge.functions.dates import week_start
from feedgauge.functions.labels import DIMENSIONS
from feedgauge.operators.audience import LONGEST_WINDOW, WINDOW_DAYS
from feedgauge.operators.filters import filter_signed_in
from feedgauge.operators.profiles import with_labels
from feedgauge.operators.slices import SLICE, by_dimension
from feedgauge.sources.literals import explode_literals

# 2**14 registers take at most 16 kB and give a standard error of 0.8%.
LOG2_REGISTERS = 14


def _merged_estimate(sketches: ColumnOrName) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))


def audience_sketches(feed: DataFrame) -> DataFrame:
    """Build one HLL sketch of active users per date and OS."""
    return (
        filter_signed_in(feed)
        .filter(F.isnotnull("os"))
        .groupBy("event_date", "os")
        .agg(F.hll_sketch_agg("user_id", LOG2_REGISTERS).alias("sketch"))
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches into one per date and OS. The merge is idempotent."""
    return sketches.groupBy("event_date", "os").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )


def rolling_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and four-week active users for each date and OS with a sketch."""
    with_offsets = explode_literals(sketches, "days_since", range(LONGEST_WINDOW))
    windows = explode_literals(with_offsets, "days", list(WINDOW_DAYS.values())).filter(
        "days_since < days"
    )
    estimates = windows.groupBy(
        F.date_add("event_date", "days_since").alias("event_date"), "os", "days"
    ).agg(_merged_estimate("sketch").alias("users"))
    window_aggs = [
        F.max(F.when(F.col("days") == days, F.col("users"))).alias(name)
        for name, days in WINDOW_DAYS.items()
    ]
    return (
        estimates.groupBy("event_date", "os")
        .agg(*window_aggs)
        .filter(F.isnotnull("dau"))
    )


def weekly_reach(messages: DataFrame) -> DataFrame:
    """Count messages and estimate distinct senders, receivers and pairs per week and slice."""
    id_columns = {
        "senders": F.col("user_id"),
        "receivers": F.col("receiver_id"),
        "pairs": F.xxhash64("user_id", "receiver_id"),
    }
    sketches = (
        with_labels(filter_signed_in(messages).filter(F.isnotnull("receiver_id")))
        .groupBy(week_start("event_date").alias("week_start"), *DIMENSIONS)
        .agg(
            F.count("*").alias("messages"),
            *[
                F.hll_sketch_agg(ids, LOG2_REGISTERS).alias(name)
                for name, ids in id_columns.items()
            ],
        )
    )
    estimates = [_merged_estimate(name).alias(name) for name in id_columns]
    return (
        by_dimension(sketches)
        .groupBy("week_start", *SLICE)
        .agg(F.sum("messages").alias("messages"), *estimates)
    )
