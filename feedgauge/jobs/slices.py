"""Jobs for the slice table: six feed and messenger metrics by gender, age band and OS."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from feedgauge.defaults import RUN_DATE
from feedgauge.operators import sketches, slices
from feedgauge.operators.filters import (
    filter_date_range,
    filter_dates,
    filter_yesterday,
)
from feedgauge.operators.profiles import profile_observations, user_profiles
from feedgauge.plans.checkpoints import materialize
from feedgauge.sources.catalog_table import create_table_if_absent
from feedgauge.sources.schemas import SLICES
from feedgauge.sources.tables import read_events, read_feed, read_messages, scan_table
from feedgauge.streaming.profiles import KnownProfiles


def _load_merged_profiles(
    feed: DataFrame, messages: DataFrame, folder: str
) -> DataFrame:
    """Merge stored profiles with those in the given events, which may not be stored yet."""
    observations = profile_observations(feed, messages)
    profile_store = KnownProfiles(observations, f"{folder}/{KnownProfiles.name}")
    if not profile_store.table.files.partitions():
        raise FileNotFoundError(f"stream_user_profiles has stored nothing in {folder}")
    return profile_store.read_with(observations)


def daily_slices(
    spark: SparkSession,
    source: str,
    run_date: date = RUN_DATE,
    profiles: str | None = None,
) -> DataFrame:
    """Compute yesterday's slices for all feed users, senders and receivers, without writing them.

    Users are counted once per historical profile; users with no profile are excluded. By default,
    profiles are derived from the full event history. It is much cheaper to set ``profiles`` to the
    output folder of ``stream_user_profiles``, whose profiles are merged with yesterday's.
    """
    events = read_events(spark, source)
    daily_events = [filter_yesterday(df, run_date) for df in events]
    profiles_df = (
        _load_merged_profiles(*daily_events, profiles)
        if profiles
        else user_profiles(*events)
    )
    return slices.slices_by_profile(*daily_events, profiles_df)


def daily_slices_load(
    spark: SparkSession,
    source: str,
    run_date: date = RUN_DATE,
    table: str | None = None,
    location: str | None = None,
    profiles: str | None = None,
) -> DataFrame:
    """Write yesterday's ``daily_slices`` to the slice table and return them.

    The table is created if absent. Only yesterday is overwritten, so the load is idempotent.
    """
    slices_df = daily_slices(spark, source, run_date, profiles)
    target = create_table_if_absent(spark, table, SLICES, location)
    target.replace_date(run_date - timedelta(1), slices_df)
    return filter_yesterday(target.read(), run_date)


def daily_slices_both(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute yesterday's slices for users who both read the feed and sent a message.

    Dimension values come from that day's feed events, with the ``old`` age band starting at 66.
    Rows with a null ``os`` are excluded.
    """
    daily_events = [filter_yesterday(df, run_date) for df in read_events(spark, source)]
    return slices.slices_of_both_products(*daily_events)


def slices_backfill(
    spark: SparkSession,
    source: str,
    table: str | None = None,
    location: str | None = None,
    start: date | None = None,
    end: date | None = None,
    days_per_step: int = 31,
) -> DataFrame:
    """Backfill the slice table's missing dates in the given range and return the table.

    Dates are committed in batches of ``days_per_step``, so a restart repeats at most one batch.
    """
    feed, messages = read_events(spark, source)
    target = create_table_if_absent(spark, table, SLICES, location)
    dates_df = feed.select("event_date").union(messages.select("event_date"))
    source_dates = {
        day for (day,) in filter_date_range(dates_df, start, end).distinct().collect()
    }
    missing_dates = sorted(source_dates - target.dates())
    profiles_df = user_profiles(feed, messages)
    if len(missing_dates) > days_per_step:
        profiles_df = materialize(profiles_df)
    for offset in range(0, len(missing_dates), days_per_step):
        batch_dates = missing_dates[offset : offset + days_per_step]
        events = filter_dates(feed, batch_dates), filter_dates(messages, batch_dates)
        target.replace_dates(slices.slices_by_profile(*events, profiles_df))
    return target.read()


def slices_scheduled_runs(
    spark: SparkSession,
    source: str,
    table: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Rebuild the slice table to match the output of the logged daily runs.

    Each date uses only the data available to its last successful run. Dates with no successful
    run are skipped.
    """
    slices_df = slices.slices_as_loaded(
        *read_events(spark, source), scan_table(spark, source, "etl_runs")
    )
    target = create_table_if_absent(spark, table, SLICES, location)
    target.replace_dates(slices_df)
    return target.read()


def slices_profile_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily slices using one point-in-time profile per user, so totals reconcile."""
    return slices.slices_as_of(*read_events(spark, source))


def slices_cube_weekly(spark: SparkSession, source: str) -> DataFrame:
    """Compute weekly feed users and CTR for every combination of dimensions, with subtotals."""
    return slices.weekly_cube(read_feed(spark, source))


def approx_slice_reach(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct receivers that each slice messaged per week.

    The slice table sums per-user counts, so it overcounts receivers with multiple senders.
    """
    return sketches.weekly_reach(read_messages(spark, source))
