"""First-week activation funnel for new users: first view, like, message sent, reply received."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.actions import is_like, is_view
from feedgauge.functions.ratios import ratio
from feedgauge.operators.filters import filter_signed_in
from feedgauge.operators.ranking import exact_medians
from feedgauge.plans.checkpoints import materialize
from feedgauge.sources.literals import explode_literals

FUNNEL_HOURS = 168
STEPS = 4


def _join_next_step(
    previous_step: DataFrame, events: DataFrame, *keys: str
) -> DataFrame:
    """Find the first event after ``previous_step`` in the funnel window, per user and ``keys``."""
    join_keys = [
        name for name in ("user_id", "partner") if name in previous_step.columns
    ]
    return materialize(
        events.join(previous_step, join_keys)
        .filter(f"time > reached AND time - began <= INTERVAL {FUNNEL_HOURS} HOURS")
        .groupBy("user_id", "began", *keys)
        .agg(F.min("time").alias("reached"))
    )


def activation_funnel(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute ``users``, conversion rate and median time to convert per first-view date and step.

    Each step joins events to one row per user, or per user and partner, and takes the earliest
    time. Events are never collected per user, and Spark can split a join skewed by a very active
    account.
    """
    feed = filter_signed_in(feed).select("user_id", "action", "time")
    messages = messages.filter(F.col("user_id") != F.col("receiver_id"))
    first_views = (
        feed.filter(is_view()).groupBy("user_id").agg(F.min("time").alias("began"))
    )
    viewed = materialize(first_views.withColumn("reached", F.col("began")))
    liked = _join_next_step(viewed, feed.filter(is_like()))
    outgoing = messages.selectExpr("user_id", "receiver_id AS partner", "time")
    incoming = messages.selectExpr(
        "receiver_id AS user_id", "user_id AS partner", "time"
    )
    sent_per_partner = _join_next_step(liked, outgoing, "partner")
    sent = sent_per_partner.groupBy("user_id", "began").agg(
        F.min("reached").alias("reached")
    )
    received_reply = _join_next_step(sent_per_partner, incoming)

    def time_to_step(step: int, users: DataFrame) -> DataFrame:
        seconds = "double(cast(reached - began AS decimal(20, 6))) AS seconds"
        return users.selectExpr(
            "date(began) AS cohort_date", f"{step} AS step", seconds
        )

    keys = ["cohort_date", "step"]
    durations = (
        time_to_step(1, viewed)
        .union(time_to_step(2, liked))
        .union(time_to_step(3, sent))
        .union(time_to_step(4, received_reply))
    )
    cohorts = (
        time_to_step(1, viewed)
        .groupBy("cohort_date")
        .agg(F.count("*").alias("cohort_users"))
    )
    user_count = F.zeroifnull("count")
    return (
        explode_literals(cohorts, "step", range(1, STEPS + 1))
        .join(exact_medians(durations, keys, "seconds"), keys, "left")
        .select(
            *keys,
            user_count.alias("users"),
            ratio(user_count, "cohort_users").alias("conversion"),
            F.col("median").alias("median_seconds"),
        )
    )
