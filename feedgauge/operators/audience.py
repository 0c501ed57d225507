"""Active user, retention and growth metrics for the feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.actions import sum_columns
from feedgauge.functions.dates import week_start
from feedgauge.functions.labels import DIMENSIONS
from feedgauge.functions.ratios import ratio
from feedgauge.operators.filters import filter_signed_in
from feedgauge.operators.profiles import with_labels
from feedgauge.operators.ranking import top_per_group

WINDOW_DAYS = {"dau": 1, "wau": 7, "mau": 28}
LONGEST_WINDOW = max(WINDOW_DAYS.values())


def active_days(feed: DataFrame) -> DataFrame:
    """Deduplicate to one row per user and date, which keeps per-user window partitions small."""
    return filter_signed_in(feed).select("user_id", "event_date").distinct()


def rolling_active_users(feed: DataFrame) -> DataFrame:
    """Count exact distinct users over trailing 1, 7 and 28-day windows for each active date.

    Only a user's latest active day contributes to a window. That makes the counts additive, so
    user-days can be aggregated before they are exploded across the windows.
    """
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    days_to_next_visit = F.datediff(
        F.lead("event_date").over(user_window), "event_date"
    )
    visits = active_days(feed).select(
        "event_date",
        F.least(days_to_next_visit, F.lit(LONGEST_WINDOW)).alias("stands_for"),
        F.lag("event_date").over(user_window).isNull().alias("is_first"),
    )
    exploded_counts = (
        visits.groupBy("event_date", "stands_for")
        .agg(F.count("*").alias("users"), F.count_if("is_first").alias("newcomers"))
        .withColumn(
            "days_since", F.explode(F.sequence(F.lit(0), F.col("stands_for") - 1))
        )
    )

    def trailing_sum(days: int, column: str):
        return F.sum(F.when(F.col("days_since") < days, F.col(column)))

    return (
        exploded_counts.groupBy(
            F.date_add("event_date", "days_since").alias("event_date")
        )
        .agg(
            *[
                trailing_sum(days, "users").alias(name)
                for name, days in WINDOW_DAYS.items()
            ],
            trailing_sum(1, "newcomers").alias("new_users"),
        )
        .filter(F.isnotnull("dau"))
        .withColumn("stickiness", ratio("dau", "mau"))
    )


def retention_cohorts(feed: DataFrame) -> DataFrame:
    """Compute day-N retention, with users grouped into cohorts by first active date."""
    first_day = F.min("event_date").over(Window.partitionBy("user_id"))
    counts = (
        active_days(feed)
        .withColumn("cohort_date", first_day)
        .groupBy(
            "cohort_date", F.datediff("event_date", "cohort_date").alias("day_offset")
        )
        .agg(F.count("*").alias("active_users"))
    )
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_date"))
    return counts.select(
        "cohort_date", "day_offset", cohort_users.alias("cohort_users"), "active_users"
    ).withColumn("retention", ratio("active_users", "cohort_users"))


def weekly_growth(feed: DataFrame) -> DataFrame:
    """Count new, retained, resurrected and churned users per week.

    Every week from the first to the last active week has a row, even if it had no activity.
    """
    weeks = filter_signed_in(feed).select(
        "user_id", week_start("event_date").alias("week_start")
    )
    user_window = Window.partitionBy("user_id").orderBy("week_start")
    gap_days = F.datediff("week_start", F.lag("week_start").over(user_window))
    counts = (
        weeks.distinct()
        .withColumn("away", gap_days)
        .groupBy("week_start")
        .agg(
            F.count("*").alias("users"),
            F.count_if(F.isnull("away")).alias("new_users"),
            F.count_if(F.col("away") == 7).alias("retained"),
            F.count_if(F.col("away") > 7).alias("resurrected"),
        )
    )
    count_cols = ("users", "new_users", "retained", "resurrected")
    week_window = Window.orderBy("week_start")
    fill_until = F.coalesce(F.lead("week_start").over(week_window) - 1, "week_start")
    return (
        counts.withColumn("until", fill_until)
        .withColumn(
            "week", F.expr("explode(sequence(week_start, until, INTERVAL 7 DAYS))")
        )
        .withColumns(
            {name: F.expr(f"if(week = week_start, {name}, 0)") for name in count_cols}
        )
        .select(F.col("week").alias("week_start"), *count_cols)
        .withColumn(
            "churned", F.lag("users", 1, 0).over(week_window) - F.col("retained")
        )
    )


def biggest_movers(feed: DataFrame, top_n: int) -> DataFrame:
    """Return each date's ``top_n`` segments by absolute week-over-week change in active users."""
    segments = (
        with_labels(filter_signed_in(feed))
        .groupBy("event_date", *DIMENSIONS)
        .agg(F.count_distinct("user_id").alias("active"))
    )
    both_weeks = segments.selectExpr(
        *DIMENSIONS,
        "stack(2, event_date, active, 0L, date_add(event_date, 7), 0L, active)"
        " AS (event_date, users, users_week_ago)",
    )
    date_window = Window.partitionBy("event_date")
    changes = (
        both_weeks.groupBy("event_date", *DIMENSIONS)
        .agg(*sum_columns("users", "users_week_ago"))
        .withColumn(
            "emptier",
            F.least(
                F.max("users").over(date_window),
                F.max("users_week_ago").over(date_window),
            ),
        )
        .filter(F.col("emptier") > 0)
        .withColumn("user_change", F.col("users") - F.col("users_week_ago"))
    )
    order = [F.abs("user_change").desc(), *map(F.asc_nulls_first, DIMENSIONS)]
    return top_per_group(changes, ["event_date"], order, top_n).select(
        "event_date", "place", *DIMENSIONS, "users", "users_week_ago", "user_change"
    )
