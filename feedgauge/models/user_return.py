"""Predict the probability that a feed user returns within a week.

A logistic regression is trained on a feature snapshot from one week before the cutoff, whose
outcomes are known by the cutoff, and then applied to the snapshot at the cutoff.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.dates import DAYS_PER_WEEK, date_literal
from feedgauge.operators.filters import filter_date_range, filter_signed_in
from feedgauge.plans.checkpoints import materialize

LOOKBACK_DAYS = 14
# Round coefficients to this many decimals so results do not depend on summation order.
DECIMALS = 4


def _build_activity_bitmasks(
    feed: DataFrame, messages: DataFrame, cutoff: date
) -> DataFrame:
    """Build per-user bitmasks of the days with feed activity, sent messages and received messages.

    Bit 0 is the last day of the week starting at the cutoff, and higher bits are earlier days.
    """
    last_day = cutoff + timedelta(DAYS_PER_WEEK - 1)
    days_ago = F.datediff(date_literal(last_day), "event_date").alias("days_ago")
    day_bit = F.expr(
        f"if(days_ago < {2 * DAYS_PER_WEEK + LOOKBACK_DAYS}, shiftleft(1L, days_ago), 0L)"
    )
    feed_events = filter_date_range(feed, None, last_day).select(
        days_ago, F.lit("read").alias("role"), "user_id"
    )
    endpoints = [F.col("user_id").alias("sent"), F.col("receiver_id").alias("received")]
    message_events = filter_date_range(
        filter_signed_in(messages), None, last_day
    ).unpivot(days_ago, endpoints, "role", "user_id")
    masks = [
        F.bit_or(F.when(F.col("role") == role, day_bit).otherwise(0)).alias(role)
        for role in ("read", "sent", "received")
    ]
    first_read = F.expr("max(if(role = 'read', days_ago, NULL)) AS first_read")
    return (
        filter_signed_in(feed_events.unionByName(message_events))
        .groupBy("user_id")
        .agg(first_read, *masks)
    )


def _build_snapshot(bitmasks: DataFrame, weeks_back: int) -> DataFrame:
    """Build feed user features as of ``weeks_back`` weeks before the cutoff, with the outcome."""
    offset = (weeks_back + 1) * DAYS_PER_WEEK

    def extract_bits(mask: str, start: int, length: int) -> str:
        return f"(shiftright({mask}, {start}) & {2**length - 1})"

    # Idle days are the mask's trailing zeros; a sentinel bit caps the count at LOOKBACK_DAYS.
    recent_mask = (
        f"({extract_bits('read', offset, LOOKBACK_DAYS)} | {2**LOOKBACK_DAYS})"
    )
    return bitmasks.filter(F.col("first_read") >= offset).selectExpr(
        "user_id",
        f"bigint(bit_count({extract_bits('read', offset, DAYS_PER_WEEK)})) AS active_days",
        f"bit_count({extract_bits('read', offset + DAYS_PER_WEEK, DAYS_PER_WEEK)}) AS earlier_days",
        f"bit_count(({recent_mask} & -{recent_mask}) - 1) AS idle_days",
        f"first_read < {offset + DAYS_PER_WEEK} AS is_new",
        f"bit_count({extract_bits('sent', offset, DAYS_PER_WEEK)}) AS sending_days",
        f"bit_count({extract_bits('received', offset, DAYS_PER_WEEK)}) AS receiving_days",
        f"{extract_bits('read', offset - DAYS_PER_WEEK, DAYS_PER_WEEK)} > 0 AS returned",
    )


def _feature_columns() -> list[Column]:
    count_cols = ("active_days", "earlier_days", "sending_days", "receiving_days")
    raw_features = [
        F.col(name).cast("double") for name in ("active_days", "idle_days", "is_new")
    ]
    return [*map(F.log1p, count_cols), *raw_features]


def _fit_return_probability(examples: DataFrame) -> Column:
    """Fit the model and return it as a column expression, or a constant if a class is missing."""
    user_count, returned_count = examples.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(sum(if(returned, count, 0)), 0)"
    ).first()
    if not 0 < returned_count < user_count:
        return F.lit((returned_count + 1) / (user_count + 2))
    training = examples.withColumns(
        {
            "features": array_to_vector(F.array(_feature_columns())),
            "label": F.expr("double(returned)"),
        }
    )
    model = LogisticRegression(weightCol="count", regParam=1 / user_count).fit(training)
    weights = [
        round(float(weight), DECIMALS)
        for weight in (model.intercept, *model.coefficients)
    ]
    logit = sum(
        feature * weight
        for feature, weight in zip([F.lit(1), *_feature_columns()], weights)
    )
    return 1 / (1 + F.exp(-logit))


def predict_returns(feed: DataFrame, messages: DataFrame, cutoff: date) -> DataFrame:
    """Predict ``return_probability`` from rows before ``cutoff`` and include the actual outcome."""
    bitmasks = materialize(_build_activity_bitmasks(feed, messages, cutoff))
    training_snapshot = _build_snapshot(bitmasks, weeks_back=1).drop("user_id")
    # Features have low cardinality, so the optimizer iterates over grouped counts instead of users.
    examples = materialize(training_snapshot.groupBy(training_snapshot.columns).count())
    probability = _fit_return_probability(examples).alias("return_probability")
    current_snapshot = _build_snapshot(bitmasks, weeks_back=0)
    return current_snapshot.select("user_id", "active_days", "returned", probability)
