"""Streaming jobs that read the event tables and incrementally update a table in ``output``.

By default, a job processes all data that arrived since its last run and returns the table. With a
trigger ``interval`` such as ``"15 minutes"``, it keeps running. ``files_per_batch`` limits the
micro-batch size. Late data is never dropped, and restarting a job with the same ``output`` neither
loses nor duplicates rows.
"""

from pyspark.sql import DataFrame, SparkSession

from feedgauge.functions.labels import DIMENSIONS
from feedgauge.operators.activity import union_events_with_counts
from feedgauge.operators.experiments import GROUP_ARM_KEYS, Experiments
from feedgauge.operators.profiles import profile_observations
from feedgauge.plans.checkpoints import resolve_output_folder
from feedgauge.sources.filesystem import claim_folder
from feedgauge.sources.tables import scan_table, stream_events, stream_table
from feedgauge.streaming import events, metrics
from feedgauge.streaming.live_table import LiveTable
from feedgauge.streaming.profiles import KnownProfiles
from feedgauge.streaming.runner import append_distinct_by_date, run_stream

_COUNT_COLUMNS = ("likes", "views", "messages")


def _stream_to_table(
    kind: type[LiveTable],
    stream: DataFrame,
    output: str | None,
    interval: str | None,
    owner: str | None = None,
) -> DataFrame:
    folder = resolve_output_folder(stream.sparkSession, output, kind.name)
    if owner:
        claim_folder(stream.sparkSession, folder, owner)
    table = kind(stream, folder)
    run_stream(table.changes(stream), table.store, folder, interval)
    return table.read()


def stream_daily_kpis(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the daily report's seven KPIs as feed events arrive."""
    feed = stream_table(spark, source, "feed_actions", files_per_batch)
    stream = feed.select("event_date", "user_id", "post_id", "action")
    return _stream_to_table(metrics.DailyKpis, stream, output, interval)


def stream_user_activity(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each user's six daily metrics from the feed and message streams."""
    all_events = union_events_with_counts(
        *stream_events(spark, source, files_per_batch)
    )
    stream = all_events.select("event_date", "user_id", "receiver_id", *_COUNT_COLUMNS)
    return _stream_to_table(metrics.UserActivity, stream, output, interval)


def stream_hourly_slices(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update hourly slices so that metrics are available before the next daily load."""
    all_events = union_events_with_counts(
        *stream_events(spark, source, files_per_batch)
    )
    stream = all_events.select(
        "event_date", "user_id", "time", *DIMENSIONS, *_COUNT_COLUMNS
    )
    return _stream_to_table(metrics.HourlySlices, stream, output, interval).drop(
        "event_date"
    )


def stream_experiment_monitor(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each experiment's group sizes, CTRs and linearized test results.

    Experiment definitions are read at startup. Restarting with different definitions fails, as
    they would miss the events already consumed. Use a new ``output`` to reprocess all events.
    """
    experiments = Experiments.from_table(scan_table(spark, source, "experiments"))
    feed = stream_table(spark, source, "feed_actions", files_per_batch)
    stream = experiments.exposures(feed).select(*GROUP_ARM_KEYS, "user_id", "action")
    owner = f"experiments_{experiments.fingerprint()}"
    return _stream_to_table(metrics.ExperimentMonitor, stream, output, interval, owner)


def stream_ctr_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Monitor feed CTR over a one-hour sliding window and store low-CTR alerts for delivery."""
    feed = stream_table(spark, source, "feed_actions", files_per_batch)
    stream = feed.select("user_id", "time", "action")
    return _stream_to_table(metrics.CtrWindows, stream, output, interval).drop(
        "event_date"
    )


def stream_feed_dedup(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate and store feed events, including those from signed-out users."""
    stream = stream_table(spark, source, "feed_actions", files_per_batch).drop(
        "loaded_at"
    )
    folder = claim_folder(
        spark,
        resolve_output_folder(spark, output, "distinct_events"),
        "stream_feed_dedup",
    )
    return append_distinct_by_date(stream, folder, interval).drop("event_date")


def stream_like_attribution(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Attribute each like to its preceding view and compute the view-to-like delay."""
    feed = stream_table(spark, source, "feed_actions", files_per_batch)
    stream = feed.select("user_id", "post_id", "time", "action")
    return _stream_to_table(events.LikeAttribution, stream, output, interval).drop(
        "event_date"
    )


def stream_feed_sessions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Sessionize each user's feed events and count views and likes per session."""
    feed = stream_table(spark, source, "feed_actions", files_per_batch)
    stream = feed.select("user_id", "time", "action")
    return _stream_to_table(events.FeedSessions, stream, output, interval)


def stream_user_profiles(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each user's profiles so that the daily load can avoid a full history scan."""
    observations = profile_observations(*stream_events(spark, source, files_per_batch))
    stream = observations.select("user_id", *DIMENSIONS, "in_feed")
    return _stream_to_table(KnownProfiles, stream, output, interval)
