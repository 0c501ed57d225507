"""Per-user activity metrics for the feed and the messenger.

Sender, receiver and feed counts are unioned and aggregated once. This is equivalent to a
zero-filled full outer join but needs one shuffle, and hot user keys are pre-aggregated map-side.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.actions import action_flags, count_actions, sum_columns
from feedgauge.operators.filters import filter_signed_in

MESSAGE_METRICS = ("messages_sent", "messages_received", "users_sent", "users_received")
METRICS = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)
DAILY_KEYS = ("event_date",)


def action_counts(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count likes and views per key."""
    return filter_signed_in(feed).groupBy(*keys).agg(*count_actions())


def union_events_with_counts(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union both event tables, adding count columns for feed rows, likes, views and messages."""
    feed_events = feed.select("*", F.lit(1).alias("feed_rows"), *action_flags())
    message_events = messages.withColumn("messages", F.lit(1))
    return filter_signed_in(
        feed_events.unionByName(message_events, allowMissingColumns=True)
    )


def count_message_pairs(
    messages: DataFrame, by: Sequence[str] = DAILY_KEYS
) -> DataFrame:
    """Count ``messages`` per ``user_id`` and ``receiver_id`` pair, including null receivers."""
    pairs = filter_signed_in(messages).groupBy(*by, "user_id", "receiver_id")
    return pairs.agg(F.count("*").alias("messages"))


def _endpoint_struct(user_col: str, **counts: Column) -> Column:
    metrics = [
        counts.get(name, F.lit(0)).cast("long").alias(name) for name in MESSAGE_METRICS
    ]
    return F.struct(F.col(user_col).alias("user_id"), *metrics)


def _explode_pair_endpoints(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Explode each distinct pair into partial metric rows for its sender and receiver."""
    message_count = F.col("messages")
    sender = _endpoint_struct(
        "user_id", messages_sent=message_count, users_sent=F.isnotnull("receiver_id")
    )
    receiver = _endpoint_struct(
        "receiver_id", messages_received=message_count, users_received=F.lit(1)
    )
    return filter_signed_in(pairs.select(*by, F.inline(F.array(sender, receiver))))


def message_stats(messages: DataFrame, by: Sequence[str] = DAILY_KEYS) -> DataFrame:
    """Count messages and distinct contacts in each direction for every sender or receiver."""
    endpoints = _explode_pair_endpoints(count_message_pairs(messages, by), by)
    return endpoints.groupBy(*by, "user_id").agg(*sum_columns(*MESSAGE_METRICS))


def sender_stats(messages: DataFrame, by: Sequence[str] = DAILY_KEYS) -> DataFrame:
    """Return ``message_stats`` for users who sent at least one message."""
    return message_stats(messages, by).filter(F.col("messages_sent") > 0)


def merge_activity(
    feed_counts: DataFrame, pairs: DataFrame, by: Sequence[str] = DAILY_KEYS
) -> DataFrame:
    """Aggregate partial feed counts and distinct message pair counts into per-user metrics."""
    combined = feed_counts.unionByName(
        _explode_pair_endpoints(pairs, by), allowMissingColumns=True
    )
    extra_metrics = [
        name for name in feed_counts.columns if name not in (*by, "user_id", *METRICS)
    ]
    return combined.groupBy(*by, "user_id").agg(*sum_columns(*METRICS, *extra_metrics))


def any_product_activity(
    feed: DataFrame, messages: DataFrame, by: Sequence[str] = DAILY_KEYS
) -> DataFrame:
    """Compute ``METRICS`` and ``feed_rows`` for every feed user, sender or receiver."""
    feed_counts = filter_signed_in(feed).select(
        *by, "user_id", *action_flags(), F.lit(1).alias("feed_rows")
    )
    return merge_activity(feed_counts, count_message_pairs(messages, by), by)


def cross_product_activity(
    feed: DataFrame, messages: DataFrame, dimensions: Sequence[str] = ()
) -> DataFrame:
    """Compute daily ``METRICS`` for users who both used the feed and sent messages.

    Feed counts are split by ``dimensions``, and each row repeats the user's full message counts.
    """
    join_keys = [*DAILY_KEYS, "user_id"]
    return action_counts(feed, [*join_keys, *dimensions]).join(
        sender_stats(messages), join_keys
    )


def message_only_users(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return messaging statistics for senders with no feed events."""
    senders = (
        filter_signed_in(messages)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("messages_sent"),
            F.count_distinct("receiver_id").alias("users_sent"),
            F.min("time").alias("first_sent"),
            F.max("time").alias("last_sent"),
        )
    )
    return senders.join(feed.select("user_id").distinct(), "user_id", "left_anti")


def product_overlap(activity: DataFrame) -> DataFrame:
    """Count daily users in four categories by whether they used the feed and sent messages."""
    used_feed = F.col("feed_rows") > 0
    has_sent = F.col("messages_sent") > 0
    return activity.groupBy("event_date").agg(
        F.count("*").alias("users"),
        F.count_if(used_feed & has_sent).alias("feed_and_sent"),
        F.count_if(used_feed & ~has_sent).alias("feed_only"),
        F.count_if(~used_feed & has_sent).alias("sent_only"),
        F.count_if(~used_feed & ~has_sent).alias("received_only"),
    )
