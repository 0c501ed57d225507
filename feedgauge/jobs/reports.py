"""Jobs for the daily KPI report and related audience metrics."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from feedgauge.defaults import BATCH_STARTS, RUN_DATE
from feedgauge.functions.dates import DAYS_PER_WEEK
from feedgauge.operators import audience, funnel, kpis, sketches
from feedgauge.operators.filters import (
    iter_arrival_batches,
    filter_arrived_since,
    filter_days_ago,
    filter_since,
    filter_trailing_days,
)
from feedgauge.operators.slices import SLICE
from feedgauge.plans.checkpoints import materialize, resolve_output_folder
from feedgauge.plans.sizing import limit_task_size, materialize_with_bounded_tasks
from feedgauge.sources.delivery import deliver, deliver_message
from feedgauge.sources.merged_table import MergedTable
from feedgauge.sources.tables import read_events, read_feed, read_messages
from feedgauge.streaming.kpi_batches import BatchedKpis

# One week, plus one day for the week-over-week comparison.
REPORT_DAYS = DAYS_PER_WEEK + 1


def _format_report_date(run_date: date) -> str:
    return (run_date - timedelta(1)).isoformat()


def _build_kpi_report(spark: SparkSession, source: str, run_date: date) -> DataFrame:
    feed = filter_days_ago(read_feed(spark, source), run_date, *kpis.DAYS_AGO.values())
    return materialize_with_bounded_tasks(kpis.kpi_report(feed, run_date), feed)


def daily_kpis(
    spark: SparkSession, source: str, run_date: date = RUN_DATE, days: int = REPORT_DAYS
) -> DataFrame:
    """Return the seven feed KPIs for the ``days`` full days before ``run_date``, in date order."""
    recent_feed = filter_trailing_days(read_feed(spark, source), run_date, days)
    return kpis.daily_kpis(recent_feed).orderBy("event_date")


def kpi_report(
    spark: SparkSession,
    source: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Report yesterday's KPIs with their day-over-day and week-over-week changes.

    The report is written to ``output`` under its date, overwriting any earlier run for that date.
    """
    report = _build_kpi_report(spark, source, run_date)
    return deliver(report, output, "kpi_report", _format_report_date(run_date))


def kpi_report_message(
    spark: SparkSession,
    source: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Write the daily report as an eight-line chat message to a single text file in ``output``."""
    lines = materialize(
        kpis.format_report_lines(_build_kpi_report(spark, source, run_date))
    )
    deliver_message(lines, output, "kpi_message", _format_report_date(run_date))
    return lines


def kpi_series(
    spark: SparkSession,
    source: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Write the six KPI time series for the report's charts to ``output`` in date order."""
    recent_feed = filter_trailing_days(read_feed(spark, source), run_date, REPORT_DAYS)
    series = kpis.unpivot_metrics(
        materialize_with_bounded_tasks(kpis.daily_kpis(recent_feed), recent_feed),
        kpis.TRACKED_KPIS,
    )
    return deliver(
        series,
        output,
        "kpi_series",
        _format_report_date(run_date),
        ("event_date", "metric"),
    )


def kpi_period_changes(
    spark: SparkSession, source: str, since: date | None = None
) -> DataFrame:
    """Return the report's KPIs with day-over-day and week-over-week changes for every date."""
    feed = filter_since(read_feed(spark, source), since, DAYS_PER_WEEK)
    daily = materialize_with_bounded_tasks(kpis.daily_kpis(feed), feed)
    return filter_since(
        kpis.with_period_changes(kpis.unpivot_metrics(daily, kpis.TRACKED_KPIS)), since
    )


def kpi_report_by_segment(
    spark: SparkSession, source: str, since: date | None = None
) -> DataFrame:
    """Return KPIs and their changes by date and segment to show which segments drive a change."""
    feed = filter_since(read_feed(spark, source), since, DAYS_PER_WEEK)
    daily = materialize_with_bounded_tasks(kpis.segment_kpis(feed), feed)
    changes = kpis.with_period_changes(
        kpis.unpivot_metrics(daily, kpis.TRACKED_KPIS, SLICE), SLICE
    )
    return filter_since(changes, since)


def messenger_kpis(
    spark: SparkSession, source: str, since: date | None = None
) -> DataFrame:
    """Return daily message volume, active users and two-way conversations, with their changes."""
    daily = kpis.messenger_kpis(
        filter_since(read_messages(spark, source), since, DAYS_PER_WEEK)
    )
    changes = kpis.with_period_changes(
        kpis.unpivot_metrics(daily, daily.drop("event_date").columns)
    )
    return filter_since(changes, since)


def daily_kpis_late_merge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batch_starts: Sequence[date] = BATCH_STARTS,
    first_batch: int = 1,
) -> DataFrame:
    """Incrementally update the stored daily KPI table, accounting for late-arriving events.

    Events are batched by arrival date and merged in order, starting at ``first_batch``. Each merge
    is idempotent and overwrites only the event dates present in its batch.
    """
    feed = read_feed(spark, source)
    table = BatchedKpis(feed, resolve_output_folder(spark, output, "daily_kpis"))
    with limit_task_size(spark, feed.count()):
        for batch_id, batch in iter_arrival_batches(feed, batch_starts, first_batch):
            table.merge(batch, batch_id)
    return table.read()


def top_posts_daily(
    spark: SparkSession, source: str, places: int = 10, since: date | None = None
) -> DataFrame:
    """Return the most viewed posts per date, with their unique viewers and CTR."""
    return kpis.top_posts(filter_since(read_feed(spark, source), since), places)


def rolling_active_users(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact feed DAU, WAU and 28-day MAU per date, with new users and stickiness."""
    return audience.rolling_active_users(read_feed(spark, source))


def retention_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Compute feed retention by daily new-user cohort to distinguish lasting growth from spikes."""
    return audience.retention_cohorts(read_feed(spark, source))


def activation_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Compute the first-week activation funnel per daily cohort to show where new users drop off.

    The steps are a first view, a like, a sent message, and a reply from someone messaged after the
    like. Each step reports its user count, cohort conversion rate and median time to convert.
    """
    return funnel.activation_funnel(*read_events(spark, source))


def weekly_growth_accounting(spark: SparkSession, source: str) -> DataFrame:
    """Count new, retained, resurrected and churned feed users per week."""
    return audience.weekly_growth(read_feed(spark, source))


def approx_active_users(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Estimate DAU, WAU and 28-day MAU per OS from compact stored daily sketches.

    Only rows that arrived on or after ``since`` are sketched. The sketches are upserted by event
    date, so late-arriving rows are included and overlapping runs do not double-count users.
    """
    new_sketches = sketches.audience_sketches(
        filter_arrived_since(read_feed(spark, source), since)
    )
    folder = resolve_output_folder(spark, output, "audience_sketches")
    sketch_table = MergedTable(
        new_sketches, folder, sketches.merge_sketches, max_writes=1
    )
    sketch_table.upsert(new_sketches)
    return sketches.rolling_estimates(sketch_table.read())
