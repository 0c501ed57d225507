"""Per-user tables: profiles, daily activity and conversation clusters."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedgauge.defaults import BATCH_STARTS, RUN_DATE
from feedgauge.functions.labels import DIMENSIONS
from feedgauge.operators import activity, profiles
from feedgauge.operators.clusters import conversation_clusters
from feedgauge.operators.filters import (
    iter_arrival_batches,
    filter_since,
    filter_yesterday,
)
from feedgauge.plans.checkpoints import resolve_output_folder
from feedgauge.sources.tables import read_events, read_messages
from feedgauge.streaming.profiles import CurrentProfiles


def user_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Return each user's distinct combinations of gender, age band and OS.

    Profiles come from feed events, falling back to messages for users with no feed activity.
    """
    return profiles.user_profiles(*read_events(spark, source))


def profile_history(spark: SparkSession, source: str) -> DataFrame:
    """Build an SCD Type 2 history of each user's age band, gender and OS."""
    return profiles.profile_spans(
        profiles.profile_observations(*read_events(spark, source))
    )


def current_profiles_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batch_starts: Sequence[date] = BATCH_STARTS,
    first_batch: int = 1,
) -> DataFrame:
    """Upsert each user's latest profile into a table so daily runs can avoid a full history scan.

    Events are batched by arrival date and upserted in order, starting at ``first_batch``.
    A late-arriving row with an older event time never overwrites a newer profile.
    """
    observations = profiles.profile_observations(*read_events(spark, source))
    table = CurrentProfiles(
        observations, resolve_output_folder(spark, output, "current_profiles")
    )
    for _, batch in iter_arrival_batches(observations, batch_starts, first_batch):
        table.upsert(batch)
    return table.read()


def message_only_users(spark: SparkSession, source: str) -> DataFrame:
    """Return users who have sent messages but have no feed activity."""
    return activity.message_only_users(*read_events(spark, source))


def message_stats_daily(
    spark: SparkSession, source: str, since: date | None = None
) -> DataFrame:
    """Count messages sent and received, and distinct receivers and senders, per user and date."""
    return activity.message_stats(filter_since(read_messages(spark, source), since))


def sender_stats_daily(
    spark: SparkSession, source: str, since: date | None = None
) -> DataFrame:
    """Return ``message_stats_daily`` for users who sent at least one message that day."""
    return activity.sender_stats(filter_since(read_messages(spark, source), since))


def activity_preview(
    spark: SparkSession, source: str, run_date: date = RUN_DATE, rows: int = 5
) -> DataFrame:
    """Preview the first rows of yesterday's sender stats, ordered by user ID, before a load."""
    daily_messages = filter_yesterday(read_messages(spark, source), run_date)
    return activity.sender_stats(daily_messages, by=()).orderBy("user_id").limit(rows)


def user_activity_daily(
    spark: SparkSession, source: str, since: date | None = None
) -> DataFrame:
    """Compute the six daily metrics for every feed user, sender and receiver."""
    feed, messages = (filter_since(df, since) for df in read_events(spark, source))
    return activity.any_product_activity(feed, messages).drop("feed_rows")


def user_activity_both(
    spark: SparkSession, source: str, since: date | None = None
) -> DataFrame:
    """Compute the six daily metrics for users who read the feed and sent a message that day."""
    feed, messages = (filter_since(df, since) for df in read_events(spark, source))
    return activity.cross_product_activity(feed, messages).select(
        "event_date", "user_id", *activity.METRICS
    )


def user_activity_profiled(
    spark: SparkSession, source: str, since: date | None = None
) -> DataFrame:
    """Return the metrics underlying the slices, with one row per date, user and profile."""
    events = read_events(spark, source)
    activity_df = activity.any_product_activity(
        *[filter_since(df, since) for df in events]
    )
    enriched_df = profiles.attach_profiles(activity_df, profiles.user_profiles(*events))
    return enriched_df.select("event_date", "user_id", *DIMENSIONS, *activity.METRICS)


def product_overlap_daily(
    spark: SparkSession, source: str, since: date | None = None
) -> DataFrame:
    """Count daily users by product usage, showing how the two slice jobs differ in coverage."""
    feed, messages = (filter_since(df, since) for df in read_events(spark, source))
    return activity.product_overlap(activity.any_product_activity(feed, messages))


def message_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster users into connected components based on two-way conversations.

    Randomizing an experiment by cluster keeps connected users in one group, which limits spillover.
    """
    return conversation_clusters(read_messages(spark, source))
