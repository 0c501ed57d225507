"""Row filters written to allow predicate pushdown."""

import operator
from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.dates import date_literal, days_before


def filter_signed_in(events: DataFrame) -> DataFrame:
    return events.filter(F.col("user_id").isNotNull())


def filter_groups(feed: DataFrame, groups: Iterable[int]) -> DataFrame:
    return feed.filter(F.col("exp_group").isin(list(groups)))


def filter_date_range(
    events: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Keep events from ``start`` to ``end`` inclusive; None leaves that side unbounded."""
    if start:
        events = events.filter(F.col("event_date") >= date_literal(start))
    if end:
        events = events.filter(F.col("event_date") <= date_literal(end))
    return events


def filter_since(
    events: DataFrame, since: date | None, lookback_days: int = 0
) -> DataFrame:
    """Keep events on or after ``since``, plus ``lookback_days`` of history for comparisons."""
    if since is None:
        return events
    return events.filter(F.col("event_date") >= days_before(since, lookback_days))


def filter_arrived_since(events: DataFrame, since: date | None) -> DataFrame:
    """Keep events loaded on or after ``since``, regardless of event date."""
    return (
        events.filter(F.col("loaded_at").cast("date") >= date_literal(since))
        if since
        else events
    )


def filter_dates(events: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Keep events on the given dates, adding a min/max range filter to prune the scan."""
    in_dates = F.col("event_date").isin([date_literal(day) for day in dates])
    pruned_events = filter_date_range(
        events, min(dates, default=None), max(dates, default=None)
    )
    return pruned_events.filter(in_dates)


def filter_days_ago(events: DataFrame, run_date: date, *offsets: int) -> DataFrame:
    """Keep events at the given day offsets before ``run_date``.

    Equality predicates are pushed down to ``time``; an IN list is not.
    """
    predicates = (
        F.col("event_date") == days_before(run_date, offset) for offset in offsets
    )
    return events.filter(reduce(operator.or_, predicates))


def filter_yesterday(events: DataFrame, run_date: date) -> DataFrame:
    return filter_days_ago(events, run_date, 1)


def filter_trailing_days(events: DataFrame, run_date: date, days: int) -> DataFrame:
    """Keep events from the ``days`` full days before ``run_date``."""
    start = days_before(run_date, days)
    end = days_before(run_date, 1)
    return events.filter(F.col("event_date").between(start, end))


def iter_arrival_batches(
    events: DataFrame, split_dates: Sequence[date], first_batch: int = 1
) -> Iterator[tuple[int, DataFrame]]:
    """Split events by ``loaded_at`` date into batches 1, 2, ..., yielding from ``first_batch``."""
    load_date = F.col("loaded_at").cast("date")
    periods = list(pairwise([None, *sorted(split_dates), None]))
    for batch_id, (start, end) in enumerate(
        periods[first_batch - 1 :], start=first_batch
    ):
        batch = filter_arrived_since(events, start)
        yield batch_id, batch.filter(load_date < date_literal(end)) if end else batch
