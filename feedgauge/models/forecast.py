"""Forecast hourly views by gender and age band.

A forecast is the expected total for the weekday times the share of daily views for the segment and
hour. Shares are pooled across days and totals across segments, which removes most of the noise a
seasonal naive forecast would carry over from last week. Where there is enough traffic, a weekly
seasonality factor for the segment and hour adjusts the result.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.actions import is_view, sum_columns
from feedgauge.functions.dates import DAYS_PER_WEEK, at_hour, date_literal
from feedgauge.functions.labels import AGE_BANDS, GENDERS
from feedgauge.operators.filters import filter_date_range, filter_signed_in
from feedgauge.operators.profiles import with_labels
from feedgauge.plans.checkpoints import materialize
from feedgauge.sources.literals import explode_literals, create_range_frame

HALF_LIFE_DAYS = 21
# Dates below this fraction of a typical day's views are ignored as spurious rows or outages.
FULL_DAY_SHARE = 0.5
# Weight, in days, of the overall daily level in each weekday's mean.
LEVEL_WEIGHT = 0.25
# View count at which a cell's observed weekday seasonality gets the same weight as the prior.
SEASONALITY_PRIOR_VIEWS = 10_000

_CELL_KEYS = ["gender", "age", "hour"]


def _build_hourly_grid(feed: DataFrame, cutoff: date) -> DataFrame:
    """Count views per cell and ``day`` offset from the cutoff, zero-filling missing cells."""
    views = filter_date_range(
        filter_signed_in(feed).filter(is_view()),
        None,
        cutoff + timedelta(DAYS_PER_WEEK - 1),
    )
    day_offset = F.datediff("event_date", date_literal(cutoff))
    counts = materialize(
        with_labels(views)
        .withColumns({"day": day_offset, "hour": F.hour("time")})
        .groupBy("day", *_CELL_KEYS)
        .agg(F.count("*").alias("views"))
    )
    two_weeks = create_range_frame(
        feed.sparkSession, "day", -DAYS_PER_WEEK, DAYS_PER_WEEK - 1
    )
    cells = counts.select("day").union(two_weeks).distinct()
    for name, values in zip(_CELL_KEYS, (GENDERS, AGE_BANDS, range(24))):
        cells = explode_literals(cells, name, values)
    filled = counts.unionByName(cells, allowMissingColumns=True).repartition("day")
    return filled.groupBy("day", *_CELL_KEYS).agg(*sum_columns("views"))


def forecast_hourly_views(feed: DataFrame, cutoff: date) -> DataFrame:
    """Forecast the week starting at ``cutoff`` from earlier data.

    The result also includes actual views and the views from one week earlier.
    """
    cell_window = Window.partitionBy(_CELL_KEYS)
    weekday_window = Window.partitionBy(
        *_CELL_KEYS, F.pmod("day", F.lit(DAYS_PER_WEEK))
    )
    past_total = F.when(
        F.col("day") < 0, F.sum("views").over(Window.partitionBy("day"))
    )
    # Weight dates by views so that near-empty dates cannot skew the typical total.
    typical_total = F.percentile("total", 0.25, F.coalesce("total", F.lit(0))).over(
        cell_window
    )
    is_full_day = F.col("total") >= FULL_DAY_SHARE * typical_total
    weight = F.when(is_full_day, F.pow(2, F.col("day") / HALF_LIFE_DAYS)).otherwise(0)

    def weighted_sum(column: str, window):
        return F.sum(F.expr(f"weight * coalesce({column}, 0)")).over(window)

    level = F.try_divide(
        weighted_sum("total", cell_window), weighted_sum("1", cell_window)
    )
    weekday_total = (weighted_sum("total", weekday_window) + LEVEL_WEIGHT * level) / (
        weighted_sum("1", weekday_window) + LEVEL_WEIGHT
    )
    share = F.try_divide(
        weighted_sum("views", cell_window), weighted_sum("total", cell_window)
    )
    seasonality = (weighted_sum("views", weekday_window) + SEASONALITY_PRIOR_VIEWS) / (
        share * weighted_sum("total", weekday_window) + SEASONALITY_PRIOR_VIEWS
    )
    views_week_ago = F.max("views").over(
        cell_window.orderBy("day").rangeBetween(-DAYS_PER_WEEK, -DAYS_PER_WEEK)
    )
    return (
        _build_hourly_grid(feed, cutoff)
        .withColumn("total", past_total)
        .withColumn("weight", weight)
        .withColumn(
            "forecast",
            F.coalesce(F.round(weekday_total * share * seasonality, 4), F.lit(0.0)),
        )
        .withColumn("views_week_ago", views_week_ago)
        .filter(F.col("day") >= 0)
        .withColumn(
            "hour_start", at_hour(F.date_add(date_literal(cutoff), "day"), "hour")
        )
        .select("gender", "age", "hour_start", "views", "views_week_ago", "forecast")
    )
