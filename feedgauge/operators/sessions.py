"""Sessionization of feed events. A session ends after more than 30 minutes of user inactivity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.actions import count_actions, sum_columns
from feedgauge.operators.filters import filter_signed_in

GAP_MINUTES = 30
SESSION_COLUMNS = (
    "user_id",
    "session_start",
    "session_end",
    "row_count",
    "views",
    "likes",
)


def session_fragments(feed: DataFrame) -> DataFrame:
    """Pre-aggregate events into one session fragment per user and 30-minute tumbling window.

    A user's events in one window always share a session, so even the busiest account is reduced to
    48 rows a day before any sort.
    """
    time_bucket = F.expr(
        f"(time - TIMESTAMP_NTZ '0001-01-01') DIV INTERVAL {GAP_MINUTES} MINUTES"
    )
    return (
        filter_signed_in(feed)
        .groupBy("user_id", time_bucket)
        .agg(
            F.min("time").alias("session_start"),
            F.max("time").alias("session_end"),
            F.count("*").alias("row_count"),
            *count_actions(),
        )
        .select(*SESSION_COLUMNS)
    )


def merge_sessions(fragments: DataFrame) -> DataFrame:
    """Merge fragments or complete sessions that overlap or are at most ``GAP_MINUTES`` apart."""
    window = Window.partitionBy("user_id").orderBy("session_start")
    max_prior_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = F.col("session_start") - max_prior_end > F.expr(
        f"INTERVAL {GAP_MINUTES} MINUTES"
    )
    return (
        fragments.withColumn("after_gap", exceeds_gap)
        .withColumn("session", F.count_if("after_gap").over(window))
        .groupBy("user_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *sum_columns("row_count", "views", "likes"),
        )
        .select(*SESSION_COLUMNS)
    )
