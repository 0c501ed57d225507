"""Data quality checks on raw events. The audits include both signed-in and anonymous rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.actions import count_actions, is_like, is_view, sum_columns
from feedgauge.functions.dates import at_hour, interval_to_seconds
from feedgauge.functions.ratios import ratio
from feedgauge.operators.filters import filter_signed_in
from feedgauge.plans.checkpoints import materialize, materialize_counted
from feedgauge.plans.joins import broadcast_if_small

# The hour at which the daily load processes the previous day's events.
LOAD_HOUR = 11


def _count_rows_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("copies")).otherwise(0))


def audit_events(events: DataFrame, target_col: str) -> DataFrame:
    """Count the rows failing each check per date. ``target_col`` is the post or receiver column."""
    dedup_keys = [name for name in events.columns if name != "loaded_at"]
    is_known_action = (
        is_like() | is_view() if "action" in events.columns else F.lit(True)
    )
    checks = {
        "null_users": F.isnull("user_id"),
        "null_targets": F.isnull(target_col),
        "unknown_actions": ~is_known_action.eqNullSafe(True),
        "null_attributes": F.isnull("gender") | F.isnull("age") | F.isnull("os"),
        "odd_genders": ~F.col("gender").isin(0, 1),
    }
    return (
        events.groupBy(dedup_keys)
        .agg(F.count("*").alias("copies"))
        .groupBy("event_date")
        .agg(
            F.sum("copies").alias("row_count"),
            *[
                _count_rows_where(is_invalid).alias(name)
                for name, is_invalid in checks.items()
            ],
            F.sum(F.col("copies") - 1).alias("surplus_rows"),
        )
    )


def audit_arrivals(events: DataFrame, load_hour: int = LOAD_HOUR) -> DataFrame:
    """Count, per date, rows that arrived after the daily load and users with only late rows."""
    is_late = F.col("loaded_at") > at_hour("event_date", F.lit(24 + load_hour))
    user_stats = events.groupBy("event_date", "user_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(is_late).alias("missed_rows"),
        F.count_if(F.col("loaded_at") < F.col("time")).alias("early_rows"),
        F.max(F.col("loaded_at") - F.col("time")).alias("delay"),
    )
    all_rows_late = F.isnotnull("user_id") & (
        F.col("missed_rows") == F.col("row_count")
    )
    return user_stats.groupBy("event_date").agg(
        *sum_columns("row_count", "missed_rows"),
        ratio(F.sum("missed_rows"), F.sum("row_count")).alias("missed_share"),
        F.count_if(all_rows_late).alias("missed_users"),
        *sum_columns("early_rows"),
        interval_to_seconds(F.max("delay")).alias("max_delay_seconds"),
    )


def classify_likes(feed: DataFrame) -> DataFrame:
    """Count, per date, the likes that occurred after, before or without a view of the same post.

    Both sides are pre-aggregated before the join: views to the earliest per user and post, and
    likes to one row per user, post and timestamp.
    """
    join_keys = ["user_id", "post_id"]
    actions = filter_signed_in(feed).filter(F.isnotnull("post_id"))
    likes = (
        actions.filter(is_like())
        .groupBy(*join_keys, "event_date", "time")
        .agg(F.count("*").alias("copies"))
    )
    views = (
        actions.filter(is_view())
        .groupBy(join_keys)
        .agg(F.min("time").alias("first_view"))
    )
    has_prior_view = (F.col("first_view") <= F.col("time")).eqNullSafe(True)
    return (
        likes.join(views, join_keys, "left")
        .groupBy("event_date")
        .agg(
            F.sum("copies").alias("likes"),
            _count_rows_where(has_prior_view).alias("viewed_before"),
            _count_rows_where(F.col("first_view") > F.col("time")).alias(
                "viewed_later"
            ),
            _count_rows_where(F.isnull("first_view")).alias("never_viewed"),
            F.count_distinct(F.when(~has_prior_view, F.col("user_id"))).alias(
                "unexplained_users"
            ),
        )
    )


def heavy_users(feed: DataFrame, median_multiplier: float) -> DataFrame:
    """Find users above a multiple of the daily median row count and report their impact on CTR.

    Spark's exact median keeps one counter per distinct row count. A date with N rows has fewer
    than sqrt(2N) distinct counts.
    """
    user_stats = materialize(
        filter_signed_in(feed)
        .groupBy("event_date", "user_id")
        .agg(F.count("*").alias("row_count"), *count_actions())
    )
    daily_stats = materialize_counted(
        user_stats.groupBy("event_date").agg(
            F.median("row_count").alias("median_rows"),
            *[
                F.sum(name).alias(f"day_{name}")
                for name in ("row_count", "likes", "views")
            ],
        )
    )
    return (
        user_stats.join(broadcast_if_small(*daily_stats), "event_date")
        .filter(F.col("row_count") > median_multiplier * F.col("median_rows"))
        .select(
            "event_date",
            "user_id",
            "row_count",
            "median_rows",
            ratio("row_count", "day_row_count").alias("row_share"),
            ratio("likes", "views").alias("user_ctr"),
            ratio("day_likes", "day_views").alias("day_ctr"),
            ratio(F.expr("day_likes - likes"), F.expr("day_views - views")).alias(
                "ctr_without"
            ),
        )
    )
