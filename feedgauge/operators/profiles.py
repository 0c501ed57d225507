"""User profiles derived from the attributes denormalized onto their events.

A profile is a (gender, age, os) tuple of labels. Ties between a user's rows with the same timestamp
are broken by taking the greatest tuple, compared by code point with a null os sorting first.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.actions import count_actions, sum_columns
from feedgauge.functions.dates import at_hour
from feedgauge.functions.labels import DIMENSIONS, OLD_MIN_AGE, age_band, gender_label
from feedgauge.operators.activity import METRICS, message_stats
from feedgauge.operators.filters import filter_signed_in


def with_labels(events: DataFrame, old_from: int = OLD_MIN_AGE) -> DataFrame:
    """Replace the gender code and the age with their labels, leaving the os unchanged."""
    return events.withColumns(
        {"gender": gender_label("gender"), "age": age_band("age", old_from=old_from)}
    )


def profile_observations(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union signed-in users' feed rows and sent messages into labelled profile observations."""
    columns = ["user_id", "event_date", "time", "loaded_at", *DIMENSIONS]
    from_feed = feed.select(*columns, F.lit(True).alias("in_feed"))
    from_messages = messages.select(*columns, F.lit(False).alias("in_feed"))
    return with_labels(filter_signed_in(from_feed.unionByName(from_messages)))


def distinct_profiles(observations: DataFrame) -> DataFrame:
    """Return each user's distinct feed profiles, falling back to messages if there are none.

    Can run incrementally: applying it to its output plus new observations equals a full recompute.
    """
    return (
        observations.select("user_id", *DIMENSIONS, "in_feed")
        .distinct()
        .withColumn("is_reader", F.max("in_feed").over(Window.partitionBy("user_id")))
        .filter(F.col("in_feed") == F.col("is_reader"))
        .drop("is_reader")
    )


def with_source(profiles: DataFrame) -> DataFrame:
    source = F.when(F.col("in_feed"), "feed").otherwise("message")
    return profiles.withColumn("source", source).drop("in_feed")


def user_profiles(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return ``distinct_profiles`` over all events, with each profile's ``source``."""
    return with_source(distinct_profiles(profile_observations(feed, messages)))


def profile_validity_by_arrival(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each profile with the load-time interval in which ``user_profiles`` would include it.

    ``known_from`` is the load time of the profile's first row. For profiles from messages,
    ``known_until`` is the load time of the user's first feed row.
    """
    profiles = (
        profile_observations(feed, messages)
        .groupBy("user_id", *DIMENSIONS, "in_feed")
        .agg(F.min("loaded_at").alias("known_from"))
    )
    in_feed = F.col("in_feed")
    first_feed_load = F.min(F.when(in_feed, F.col("known_from"))).over(
        Window.partitionBy("user_id")
    )
    return profiles.withColumn("known_until", F.when(~in_feed, first_feed_load)).drop(
        "in_feed"
    )


def attach_profiles(activity: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join activity to profiles, fanning out per profile; unmatched users get null labels."""
    return activity.join(profiles, "user_id", "left")


def activity_with_profile_as_of(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each user's six daily metrics with their latest profile on or before that date.

    Users with no profile as of that date are dropped. Events are pre-aggregated by user, date and
    profile, so each user's window partition scales with active days rather than event count.
    """
    keys = ["user_id", "event_date"]
    last_time = F.max("time").alias("time")
    daily_feed, daily_messages = (
        with_labels(filter_signed_in(events))
        .groupBy(*keys, *DIMENSIONS)
        .agg(last_time, *counts)
        for events, counts in ((feed, count_actions()), (messages, []))
    )
    observation = F.when(F.isnotnull("time"), F.struct("time", *DIMENSIONS))
    running_window = Window.partitionBy("user_id").orderBy("event_date")
    return (
        daily_feed.unionByName(daily_messages, allowMissingColumns=True)
        .unionByName(message_stats(messages), allowMissingColumns=True)
        .repartition("user_id")
        .groupBy(keys)
        .agg(F.max(observation).alias("latest"), *sum_columns(*METRICS))
        .withColumn("latest", F.max("latest").over(running_window))
        .filter(F.isnotnull("latest"))
        .select(*keys, *[f"latest.{name}" for name in DIMENSIONS], *METRICS)
    )


def profile_time_ranges(observations: DataFrame) -> DataFrame:
    """Return the first and last event time for each user and profile."""
    return observations.groupBy("user_id", *DIMENSIONS).agg(
        F.min("time").alias("first_seen"), F.max("time").alias("last_seen")
    )


def latest_profiles(time_ranges: DataFrame) -> DataFrame:
    """Merge time ranges per user, keeping the latest labels regardless of duplicates or order."""
    merged = time_ranges.groupBy("user_id").agg(
        F.max(F.struct("last_seen", *DIMENSIONS)).alias("latest"),
        F.min("first_seen").alias("first_seen"),
    )
    labels = [f"latest.{name}" for name in DIMENSIONS]
    return merged.select("user_id", *labels, "first_seen", "latest.last_seen")


def _differs_from_previous(window) -> Column:
    return ~F.lag("profile").over(window).eqNullSafe(F.col("profile"))


def _hourly_spans(observations: DataFrame) -> DataFrame:
    """Find spans of unchanged profile per user and hour; the last one has a null ``valid_to``.

    Each hour's distinct observations are collected in memory as a sorted array. Unlike a window,
    this deduplicates map-side before a single shuffle, so a burst of duplicates causes no skew.
    """

    def is_last_at_timestamp(observation: Column, index: Column) -> Column:
        return ~observation["time"].eqNullSafe(F.get("moments", index + 1)["time"])

    def is_span_start(observation: Column, index: Column) -> Column:
        previous = F.get("winners", index - 1)
        return ~observation.dropFields("time").eqNullSafe(previous.dropFields("time"))

    def build_span(start: Column, index: Column) -> Column:
        return F.struct(
            start["time"].alias("time"),
            start.dropFields("time").alias("profile"),
            F.get("starts", index + 1)["time"].alias("valid_to"),
            (index == 0).alias("opens_hour"),
        )

    return (
        observations.groupBy(
            "user_id", at_hour("event_date", F.hour("time")).alias("hour")
        )
        .agg(
            F.sort_array(F.collect_set(F.struct("time", *DIMENSIONS))).alias("moments")
        )
        .withColumn("winners", F.filter("moments", is_last_at_timestamp))
        .withColumn("starts", F.filter("winners", is_span_start))
        .select("user_id", "hour", F.inline(F.transform("starts", build_span)))
    )


def profile_spans(observations: DataFrame) -> DataFrame:
    """Build each user's SCD Type 2 profile history, where ``valid_to`` is the next span's start.

    Spans are computed per hour. Only an hour's first and last spans can cross its boundaries, so
    only those share a per-user window partition; the rest stay partitioned by hour to limit skew.
    """
    is_interior = ~F.col("opens_hour") & F.isnotnull("valid_to")
    spans = _hourly_spans(observations).withColumn(
        "lane", F.when(is_interior, F.col("hour"))
    )
    window = Window.partitionBy("user_id", "lane").orderBy("time")
    is_span_start = ~F.col("opens_hour") | _differs_from_previous(window)
    return (
        spans.withColumns(
            {
                "start": F.when(is_span_start, F.col("time")),
                "valid_to": F.coalesce("valid_to", F.lead("time").over(window)),
            }
        )
        .withColumn("valid_from", F.max("start").over(window))
        .groupBy("user_id", "lane", "valid_from", "profile")
        .agg(F.max_by("valid_to", "time").alias("valid_to"))
        .select("user_id", "valid_from", "valid_to", "profile.*")
    )
