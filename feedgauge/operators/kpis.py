"""Daily feed and messenger KPIs, period-over-period changes and the KPI report."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.actions import count_actions, is_view
from feedgauge.functions.dates import days_before
from feedgauge.functions.formatting import format_metric
from feedgauge.functions.labels import DIMENSIONS
from feedgauge.functions.ratios import ratio, relative_change
from feedgauge.operators.activity import action_counts
from feedgauge.operators.filters import filter_days_ago, filter_signed_in
from feedgauge.operators.profiles import with_labels
from feedgauge.operators.ranking import top_per_group
from feedgauge.operators.slices import SLICE, by_dimension
from feedgauge.plans.checkpoints import materialize_counted
from feedgauge.plans.joins import broadcast_if_small

KPIS = ("dau", "likes", "views", "ctr", "lpu", "posts", "events")
TRACKED_KPIS = ("dau", "likes", "views", "ctr", "posts", "lpu")
# Offsets from the run date to the report date and its day-over-day and week-over-week baselines.
DAYS_AGO = {"now": 1, "dod": 2, "wow": 8}

# (label, KPI, number format) for each report line that shows changes, in display order.
REPORT_LINES = (
    ("DAU:", "dau", "count"),
    ("Likes:", "likes", "count"),
    ("Views:", "views", "count"),
    ("CTR:", "ctr", "percent"),
    ("Posts:", "posts", "count"),
    ("Likes per user:", "lpu", "decimal"),
)
CHANGES_TEXT = "%s (%s to day ago, %s to week ago)"
LABEL_WIDTH = 16


def kpi_summary(feed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate daily likes and views per user and per post.

    Summaries of separate batches can be unioned and still give exact distinct counts. Unpivoting
    the user and post ids doubles the rows, whereas two ``count_distinct`` calls would triple them.
    """
    keys = ["event_date", *by]
    entities = filter_signed_in(feed).unpivot(
        [*keys, "action"], ["user_id", "post_id"], "kind", "id"
    )
    return (
        entities.filter(F.isnotnull("id"))
        .groupBy(*keys, (F.col("kind") == "user_id").alias("is_user"), "id")
        .agg(*count_actions())
    )


def kpis_from_summary(
    summary: DataFrame, by: Sequence[str] = (), greatest: Sequence[str] = ()
) -> DataFrame:
    """Compute the seven KPIs per date, plus the maximum of each column in ``greatest``."""
    keys = ["event_date", *by]
    is_user = F.col("is_user")
    max_aggs = [F.max(name).alias(name) for name in greatest]
    sum_aggs = [
        F.sum(F.when(is_user, F.col(name)).otherwise(0)).alias(name)
        for name in ("likes", "views")
    ]
    entities = summary.groupBy(*keys, "is_user", "id").agg(*sum_aggs, *max_aggs)
    counts = entities.groupBy(*keys).agg(
        F.count_if(is_user).alias("dau"),
        F.count_if(~is_user).alias("posts"),
        *sum_aggs,
        *max_aggs,
    )
    return with_derived_kpis(counts).select(*keys, *KPIS, *greatest)


def with_derived_kpis(counts: DataFrame) -> DataFrame:
    """Derive CTR in percent, likes per user and events from ``dau``, ``likes`` and ``views``."""
    return counts.withColumns(
        {
            "ctr": ratio("likes", "views", scale=100),
            "lpu": ratio("likes", "dau"),
            "events": F.col("likes") + F.col("views"),
        }
    )


def daily_kpis(feed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute daily active users, likes, views, CTR (percent), likes per user, posts and events."""
    return kpis_from_summary(kpi_summary(feed, by), by)


def segment_kpis(feed: DataFrame) -> DataFrame:
    """Compute daily KPIs per slice, attributing each event by the labels on its own row."""
    summary = kpi_summary(with_labels(feed), DIMENSIONS).repartition("event_date", "id")
    return kpis_from_summary(by_dimension(summary), SLICE)


def unpivot_metrics(
    wide_df: DataFrame, metrics: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot metric columns into ``metric`` and ``value`` rows."""
    values = [F.col(name).cast("double").alias(name) for name in metrics]
    return wide_df.unpivot(["event_date", *by], values, "metric", "value")


def with_period_changes(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add relative day-over-day and week-over-week changes; null if the prior date is missing."""
    metric_window = Window.partitionBy(*by, "metric").orderBy(F.unix_date("event_date"))
    return series.withColumns(
        {
            name: relative_change(
                "value", F.max("value").over(metric_window.rangeBetween(-days, -days))
            )
            for name, days in (("day_change", 1), ("week_change", 7))
        }
    )


def kpi_report(feed: DataFrame, run_date: date, by: Sequence[str] = ()) -> DataFrame:
    """Return yesterday's KPIs with ``_dod`` and ``_wow`` changes, scanning only three dates."""
    daily = daily_kpis(filter_days_ago(feed, run_date, *DAYS_AGO.values()), by)
    day = F.col("event_date")
    kpi_struct = F.struct(*KPIS)
    period_aggs = [
        F.max(F.when(day == days_before(run_date, days), kpi_struct)).alias(name)
        for name, days in DAYS_AGO.items()
    ]
    changes = [
        relative_change(f"now.{kpi}", f"{period}.{kpi}").alias(f"{kpi}_{period}")
        for kpi in TRACKED_KPIS
        for period in ("dod", "wow")
    ]
    return (
        daily.groupBy(*by)
        .agg(*period_aggs)
        .filter(F.isnotnull("now"))
        .select(days_before(run_date, 1).alias("report_date"), *by, "now.*", *changes)
    )


def format_report_lines(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Format each ``kpi_report`` row as eight numbered lines of text."""
    values = {
        "Report for": F.col("report_date").cast("string"),
        "Events:": format_metric("events", "count"),
    }
    for label, kpi, style in REPORT_LINES:
        changes = [
            format_metric(f"{kpi}_{period}", "change") for period in ("dod", "wow")
        ]
        values[label] = F.format_string(
            CHANGES_TEXT, format_metric(kpi, style), *changes
        )
    lines = [
        F.concat(F.lit(label.ljust(LABEL_WIDTH)), value)
        for label, value in values.items()
    ]
    numbered_lines = report.select(
        *by, F.posexplode(F.array(lines)).alias("line_no", "line")
    )
    return numbered_lines.withColumn("line_no", F.col("line_no") + 1)


def _explode_conversation_endpoints(messages: DataFrame) -> DataFrame:
    """Emit one row per endpoint of each daily user pair, counting the pair on the lower id only."""
    sender = F.col("user_id")
    receiver = F.col("receiver_id")
    pairs = (
        filter_signed_in(messages)
        .groupBy(
            "event_date",
            F.least(sender, receiver).alias("low"),
            F.when(receiver.isNotNull(), F.greatest(sender, receiver)).alias("high"),
        )
        .agg(
            F.count("*").alias("messages"),
            F.count_if(sender > receiver).alias("from_high"),
        )
        .withColumn("from_low", F.col("messages") - F.col("from_high"))
    )
    endpoints = [
        F.struct(
            F.col(user).alias("user_id"),
            F.col(f"from_{user}").alias("sent"),
            F.expr(f"from_{partner} > 0").alias("received"),
            F.expr(f"{user} < {partner}").alias("is_talk"),
            F.expr(f"{user} < {partner} AND from_low > 0 AND from_high > 0").alias(
                "is_answered"
            ),
        )
        for user, partner in (("low", "high"), ("high", "low"))
    ]
    return filter_signed_in(pairs.select("event_date", F.inline(F.array(endpoints))))


def messenger_kpis(messages: DataFrame) -> DataFrame:
    """Count daily messages, senders, receivers and conversations (total and answered that day)."""
    users = (
        _explode_conversation_endpoints(messages)
        .groupBy("event_date", "user_id")
        .agg(
            F.sum("sent").alias("sent"),
            F.max("received").alias("received"),
            F.count_if("is_talk").alias("conversations"),
            F.count_if("is_answered").alias("answered"),
        )
    )
    daily = users.groupBy("event_date").agg(
        F.sum("sent").alias("messages"),
        F.count_if(F.col("sent") > 0).alias("senders"),
        F.count_if("received").alias("receivers"),
        F.sum("conversations").alias("conversations"),
        F.sum("answered").alias("answered"),
    )
    return daily.withColumn("messages_per_sender", ratio("messages", "senders"))


def top_posts(feed: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` most viewed posts for each date.

    Distinct viewers are counted in a second pass, for the top posts only. Counting them for every
    post would shuffle nearly every view.
    """
    keys = ["event_date", "post_id"]
    viewed_posts = action_counts(feed.filter(F.isnotnull("post_id")), keys).filter(
        F.col("views") > 0
    )
    order = [F.desc("views"), F.desc("likes"), F.asc("post_id")]
    top_ranked = materialize_counted(
        top_per_group(viewed_posts, ["event_date"], order, top_n)
    )
    return (
        filter_signed_in(feed.filter(is_view()))
        .join(broadcast_if_small(*top_ranked), keys)
        .groupBy("event_date", "place", "post_id", "views", "likes")
        .agg(F.count_distinct("user_id").alias("viewers"))
        .withColumn("ctr", ratio("likes", "views"))
    )
