"""Experiments and their units.

A unit is one user in one traffic group of one experiment. It has ``in_control`` and
``in_treatment`` flags instead of a single arm, since an experiment may use one group for both arms.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.actions import action_flags, sum_columns
from feedgauge.functions.columns import ColumnOrName
from feedgauge.functions.dates import date_literal, days_before
from feedgauge.functions.ratios import ratio
from feedgauge.operators.activity import action_counts
from feedgauge.operators.filters import filter_signed_in
from feedgauge.plans.joins import broadcast_if_small

ARMS = ("control", "treatment")
EXPERIMENT_KEYS = ("experiment_id",)
GROUP_KEYS = ("experiment_id", "exp_group")
GROUP_ARM_KEYS = (*GROUP_KEYS, "in_control", "in_treatment")

# Pre-aggregate the feed when the average number of concurrent experiments exceeds this.
MANY_EXPERIMENTS_THRESHOLD = 8
# The date join key is the epoch day modulo this, which caps the rows for open-ended experiments.
_DAY_SLOTS = 1024
# Maximum number of gaps between experiments to prune from scans, longest first.
_MAX_SKIPPED_GAPS = 16


def in_arm(arm: str) -> Column:
    return F.col(f"in_{arm}")


def _day_slot(day: ColumnOrName) -> Column:
    return F.pmod(F.unix_date(day), F.lit(_DAY_SLOTS))


def _find_longest_gaps(
    periods: Sequence[tuple[date, date]],
) -> tuple[tuple[date, date], ...]:
    """Return the longest gaps with no running experiment as (previous end, next start) pairs."""
    periods = sorted(periods)
    running_max_ends = accumulate((end for _, end in periods), max)
    gaps = [(end, start) for end, (start, _) in zip(running_max_ends, periods[1:])]
    gaps = [(end, start) for end, start in gaps if (start - end).days > 1]
    return tuple(sorted(gaps, key=lambda gap: gap[0] - gap[1])[:_MAX_SKIPPED_GAPS])


@dataclass(frozen=True)
class Experiments:
    """Experiment definitions, with statistics used for scan pruning and broadcast decisions.

    ``day_slots`` is the experiments' total duration in days, each capped at ``_DAY_SLOTS``.
    """

    table: DataFrame
    count: int
    day_slots: int
    first_date: date
    last_date: date
    lowest_group: int
    highest_group: int
    pauses: tuple[tuple[date, date], ...] = ()

    @classmethod
    def from_table(cls, table: DataFrame) -> "Experiments":
        """Build from a table of ids, date ranges and arm groups, collecting its statistics."""
        group_cols = [f"{arm}_group" for arm in ARMS]
        table = table.select("experiment_id", "start_date", "end_date", *group_cols)
        count, periods, *bounds = table.agg(
            F.count("*"),
            F.collect_set(F.struct("start_date", "end_date")),
            F.expr(
                f"sum(least(abs(datediff(end_date, start_date)) + 1, {_DAY_SLOTS}))"
            ),
            F.min("start_date"),
            F.max("end_date"),
            F.min(F.least(*group_cols)),
            F.max(F.greatest(*group_cols)),
        ).collect()[0]
        bounds = bounds if count else (0, date.max, date.min, 0, 0)
        return cls(table, count, *bounds, _find_longest_gaps(periods))

    @classmethod
    def comparing(
        cls,
        spark: SparkSession,
        start: date,
        end: date,
        pairs: Sequence[tuple[int, int]],
    ) -> "Experiments":
        """One experiment over the given dates for each (control, treatment) pair."""
        rows = [
            F.struct(
                F.lit(experiment_id).cast("long"), F.lit(control), F.lit(treatment)
            )
            for experiment_id, (control, treatment) in enumerate(pairs)
        ]
        table = spark.range(0, 1, numPartitions=1).select(
            F.inline(F.array(rows)).alias(
                "experiment_id", "control_group", "treatment_group"
            ),
            date_literal(start).alias("start_date"),
            date_literal(end).alias("end_date"),
        )
        slots = len(pairs) * min(abs(end - start).days + 1, _DAY_SLOTS)
        return cls(
            table,
            len(pairs),
            slots,
            start,
            end,
            min(map(min, pairs)),
            max(map(max, pairs)),
        )

    def fingerprint(self) -> str:
        """Return a hash that changes whenever an experiment is added, removed or redefined."""
        return self.table.selectExpr("hex(ifnull(bit_xor(xxhash64(*)), 0))").first()[0]

    def small(self, df: DataFrame, rows_per_experiment: int = 1) -> DataFrame:
        """Broadcast ``df`` if it is small enough, given ``rows_per_experiment`` as an upper bound."""
        return broadcast_if_small(df, self.count * rows_per_experiment)

    def complete(self, results: DataFrame, zero: Sequence[str] = ()) -> DataFrame:
        """Left-join ``results`` to all experiments, filling nulls in ``zero`` columns with 0."""
        spine = self.table.select("experiment_id")
        return spine.join(self.small(results), "experiment_id", "left").fillna(
            0, list(zero)
        )

    def exposures(self, feed: DataFrame) -> DataFrame:
        """Join feed rows to every experiment that covers their date and group."""
        group = F.col("exp_group")
        groups = self.table.withColumn(
            "exp_group",
            F.explode(F.array_distinct(F.array("control_group", "treatment_group"))),
        ).withColumns({f"in_{arm}": group == F.col(f"{arm}_group") for arm in ARMS})
        pruned_feed = feed.filter(group.between(self.lowest_group, self.highest_group))
        return self._join_by_date(pruned_feed, groups, ["exp_group"], lead_days=0)

    def during(self, events: DataFrame, lead_days: int = 0) -> DataFrame:
        """Join events of any group to experiments running then or starting within ``lead_days``."""
        return self._join_by_date(events, self.table, [], lead_days)

    def units(self, feed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Aggregate likes, views and CTR per unit and any additional ``by`` columns.

        When many experiments run concurrently, the feed is pre-aggregated by user and date before
        the join fans it out. Otherwise that extra shuffle would cost more than it saves.
        """
        days = min((self.last_date - self.first_date).days + 1, _DAY_SLOTS)
        if self.day_slots > MANY_EXPERIMENTS_THRESHOLD * days:
            actions = action_counts(
                feed, sorted({"user_id", "exp_group", "event_date", *by})
            )
        else:
            actions = feed.select("*", *action_flags())
        return (
            self.exposures(actions)
            .groupBy(*GROUP_ARM_KEYS, "user_id", *by)
            .agg(*sum_columns("likes", "views"))
            .withColumn("ctr", ratio("likes", "views"))
        )

    def _join_by_date(
        self,
        events: DataFrame,
        periods: DataFrame,
        join_keys: list[str],
        lead_days: int,
    ) -> DataFrame:
        """Run a date range join as a hash join on day slot, limiting the candidates per event."""
        day = F.col("event_date")
        range_start = F.date_sub("start_date", lead_days)
        days = F.sequence(
            range_start, F.least("end_date", F.date_add(range_start, _DAY_SLOTS - 1))
        )
        calendar = (
            periods.filter(range_start <= F.col("end_date"))
            .withColumn("slot", F.explode(days))
            .withColumn("slot", _day_slot("slot"))
        )
        max_rows = len(ARMS) * (self.day_slots + self.count * lead_days)
        first_day = days_before(self.first_date, lead_days)
        last_day = date_literal(self.last_date)
        for prev_end, next_start in self.pauses:
            resume_date = days_before(next_start, lead_days)
            events = events.filter(
                (day <= date_literal(prev_end)) | (day >= resume_date)
            )
        return (
            filter_signed_in(events)
            .filter(day.between(first_day, last_day))
            .withColumn("slot", _day_slot(day))
            .join(broadcast_if_small(calendar, max_rows), ["slot", *join_keys])
            .filter(day.between(range_start, F.col("end_date")))
        )


def outcome_cells(units: DataFrame, keys: Sequence[str] = GROUP_ARM_KEYS) -> DataFrame:
    """Count ``users`` per combination of ``keys``, like count and view count.

    Units in a cell are interchangeable, so this reduces millions of units to thousands of
    cells.
    """
    return units.groupBy(*keys, "likes", "views").agg(F.count("*").alias("users"))
