"""Metric tables updated incrementally from the event streams.

Distinct counts are exact: the first occurrence of each value adds 1 to a running sum.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.actions import action_flags, count_actions, sum_columns
from feedgauge.functions.dates import at_hour, event_date
from feedgauge.functions.hashing import shard
from feedgauge.functions.labels import DIMENSIONS
from feedgauge.functions.ratios import ratio
from feedgauge.operators.activity import METRICS
from feedgauge.operators.experiments import ARMS, EXPERIMENT_KEYS, GROUP_ARM_KEYS
from feedgauge.operators.filters import filter_signed_in
from feedgauge.operators.kpis import KPIS, with_derived_kpis
from feedgauge.operators.profiles import with_labels
from feedgauge.operators.ratio_metrics import ACTION_MOMENTS, linearized_from_sums
from feedgauge.operators.slices import SLICE, by_dimension
from feedgauge.plans.checkpoints import materialize
from feedgauge.plans.joins import broadcast_if_small
from feedgauge.plans.sizing import limit_task_size
from feedgauge.sources.folder_table import FolderTable, get_partition_values
from feedgauge.streaming.live_table import LiveTable

# Alert on windows that reach the minimum views with under one like per ALERT_VIEWS_PER_LIKE views.
ALERT_MIN_VIEWS = 50
ALERT_VIEWS_PER_LIKE = 20

_USER_HOUR_KEYS = ["event_date", "hour_start", "user_id"]
_HOURLY_COUNTS = ("views", "likes", "messages_sent")
_SERIES_PER_MONTH = 64


def _add_distinct_member_counts(
    counts: DataFrame, members: DataFrame, *counter_exprs: str
) -> DataFrame:
    """Deduplicate ``members``, add the ``counter_exprs`` columns and union with ``counts``."""
    distinct_members = members.dropDuplicates().selectExpr("*", *counter_exprs)
    return counts.unionByName(distinct_members, allowMissingColumns=True)


class DailyKpis(LiveTable):
    """The seven feed KPIs, one row per date."""

    name = "live_kpis"

    def changes(self, events: DataFrame) -> DataFrame:
        signed_in_events = filter_signed_in(events)
        members = signed_in_events.selectExpr(
            "event_date", "stack(2, 1, user_id, 0, post_id) AS (dau, id)"
        )
        counts = signed_in_events.select("event_date", *action_flags())
        daily_totals = (
            _add_distinct_member_counts(counts, members.dropna(), "1 - dau AS posts")
            .groupBy("event_date")
            .agg(*sum_columns("dau", "posts", "likes", "views"))
        )
        return with_derived_kpis(daily_totals).select("event_date", *KPIS)

    def store(self, changes: DataFrame, batch_id: int) -> None:
        self.table.files.replace(changes)

    def read(self) -> DataFrame:
        return self.table.files.read()


class UserActivity(LiveTable):
    """The six activity metrics per date and user, from ``union_events_with_counts``."""

    name = "live_activity"
    keys = ("event_date", "user_id")

    def changes(self, events: DataFrame) -> DataFrame:
        message_pairs = events.select("event_date", "user_id", "receiver_id").dropna()
        user_counts = _add_distinct_member_counts(
            events, message_pairs, "1 AS pairs"
        ).selectExpr(
            "event_date",
            "stack(2, user_id, views, likes, 0, messages, 0, pairs,"
            f" receiver_id, 0, 0, messages, 0, pairs, 0) AS (user_id, {', '.join(METRICS)})",
        )
        return (
            filter_signed_in(user_counts)
            .groupBy(*self.keys)
            .agg(*sum_columns(*METRICS))
        )


class HourlySlices(LiveTable):
    """Users, views, likes and messages sent per hour and slice, from ``union_events_with_counts``.

    ``folder/user_hours`` stores every batch's counts by user, hour and labels, to identify users new
    to a slice. Each row records the last ``batch`` that updated it, making replays idempotent.
    Rows are partitioned by ``series`` (month and slice shard); only changed partitions are rewritten.
    """

    name = "live_slices"
    keys = ("series", "event_date", "hour_start", *SLICE)
    partition = "series"
    max_writes = 1

    def __init__(self, events: DataFrame, folder: str):
        super().__init__(events, folder)
        spark = events.sparkSession
        schema = self._summary(self.changes(events), 0).schema
        self._user_hours = FolderTable(
            spark, f"{folder}/user_hours", schema, subkey="batch"
        )

    def changes(self, events: DataFrame) -> DataFrame:
        hourly_events = with_labels(events).withColumn(
            "hour_start", at_hour("event_date", F.hour("time"))
        )
        return hourly_events.drop("time").withColumnRenamed("messages", "messages_sent")

    def _summary(self, changes: DataFrame, batch_id: int) -> DataFrame:
        counts = changes.groupBy(*_USER_HOUR_KEYS, *DIMENSIONS).agg(
            *sum_columns(*_HOURLY_COUNTS)
        )
        return counts.withColumn("batch", F.lit(batch_id))

    def _added(self, summaries: DataFrame, batch_id: int) -> DataFrame:
        """Compute per-slice deltas from a batch's summary and its users' earlier summaries."""
        is_current_batch = F.col("batch") == batch_id
        month = F.trunc("event_date", "month").cast("string")
        return (
            by_dimension(summaries.repartition(*_USER_HOUR_KEYS))
            .groupBy(*_USER_HOUR_KEYS, *SLICE)
            .agg(
                F.max("batch").alias("batch"),
                F.bool_and(is_current_batch).cast("int").alias("users"),
                *[
                    F.sum(F.when(is_current_batch, F.col(name))).alias(name)
                    for name in _HOURLY_COUNTS
                ],
            )
            .filter(is_current_batch)
            .groupBy("event_date", "hour_start", *SLICE, "batch")
            .agg(*sum_columns("users", *_HOURLY_COUNTS))
            .withColumn(
                "series", F.concat_ws("_", month, shard(_SERIES_PER_MONTH, *SLICE))
            )
        )

    def to_rows(self, changes: DataFrame) -> DataFrame:
        return self._added(self._summary(changes, 0), 0)

    def store(self, changes: DataFrame, batch_id: int) -> None:
        spark = changes.sparkSession
        row_count = changes.count()
        user_hours = replace(self._user_hours, spark=spark)
        with limit_task_size(spark, row_count):
            user_hours.replace(self._summary(changes, batch_id))
            summaries = user_hours.read(user_hours.partitions_with(batch_id))
            current_df = summaries.filter(F.col("batch") == batch_id)
            batch_keys = broadcast_if_small(
                current_df.select(_USER_HOUR_KEYS), row_count
            )
            previous_df = summaries.filter(F.col("batch") < batch_id).join(
                batch_keys, _USER_HOUR_KEYS, "left_semi"
            )
            deltas = materialize(
                self._added(
                    current_df.unionByName(previous_df) if batch_id else current_df,
                    batch_id,
                )
            )
        count_exprs = [
            F.expr(f"if(min(batch) < {batch_id}, sum({name}), max({name})) AS {name}")
            for name in ("users", *_HOURLY_COUNTS)
        ]
        self.table.upsert(
            deltas.unionByName(
                self.table.read(get_partition_values(deltas, self.partition))
            )
            .groupBy(*self.keys)
            .agg(*count_exprs, F.max("batch").alias("batch"))
            .filter(F.col("batch") == batch_id)
        )

    def read(self) -> DataFrame:
        return super().read().drop("series", "batch")


class ExperimentMonitor(LiveTable):
    """Group sizes, CTRs and the linearized test per experiment, from ``Experiments.exposures``.

    Each batch retracts its users' previous totals from the experiment sums and adds the new ones.
    Writes alternate between two slot partitions, so a replayed batch reads the same starting sums.
    """

    name = "live_experiments"
    partition = "experiment_id"

    def __init__(self, events: DataFrame, folder: str):
        super().__init__(events, folder)
        sums = self._added_sums(self.changes(events)).withColumn("slot", F.lit(0))
        self._sums = FolderTable(
            events.sparkSession, f"{folder}/sums", sums.schema, "slot"
        )

    def changes(self, events: DataFrame) -> DataFrame:
        deltas = events.select(
            *GROUP_ARM_KEYS, "user_id", F.lit(1).alias("rows"), *action_flags()
        )
        user_totals = deltas.groupBy(*GROUP_ARM_KEYS, "user_id").agg(
            *[F.sum(name).alias(f"all_{name}") for name in ("rows", "likes", "views")]
        )
        return user_totals.unionByName(deltas, allowMissingColumns=True)

    def _added_sums(self, changes: DataFrame) -> DataFrame:
        terms = ACTION_MOMENTS.of(ARMS[0]).terms() | ACTION_MOMENTS.of(ARMS[1]).terms()
        signed_terms = (
            changes.groupBy(*GROUP_ARM_KEYS, "user_id")
            .agg(
                *sum_columns(
                    "rows", "likes", "views", "all_rows", "all_likes", "all_views"
                )
            )
            .selectExpr(
                *GROUP_ARM_KEYS,
                "stack(2, 1, all_likes, all_views,"
                " -int(all_rows > rows), all_likes - likes, all_views - views)"
                " AS (sign, likes, views)",
            )
            .selectExpr(
                *EXPERIMENT_KEYS,
                *[f"sign * {term} AS {name}" for name, term in terms.items()],
            )
        )
        return signed_terms.groupBy(*EXPERIMENT_KEYS).agg(*sum_columns(*terms))

    def to_rows(self, changes: DataFrame) -> DataFrame:
        return linearized_from_sums(self._added_sums(changes), EXPERIMENT_KEYS)

    def store(self, changes: DataFrame, batch_id: int) -> None:
        slot = batch_id % 2
        deltas = self._added_sums(changes)
        sums = (
            deltas.unionByName(self._sums.read([1 - slot]).drop("slot"))
            .groupBy(*EXPERIMENT_KEYS)
            .agg(*sum_columns(*deltas.drop(*EXPERIMENT_KEYS).columns))
        )
        self._sums.replace(sums.withColumn("slot", F.lit(slot)))
        self.table.files.replace(
            linearized_from_sums(self._sums.read([slot]), EXPERIMENT_KEYS)
        )

    def read(self) -> DataFrame:
        return self.table.files.read()


class CtrWindows(LiveTable):
    """CTR over one-hour windows sliding every 15 minutes, with alerts stored in ``folder/alerts``.

    An alert is retracted if late-arriving likes raise its window's CTR to the threshold or above.
    """

    name = "live_ctr"
    keys = ("event_date", "window_start")
    max_writes = 1

    def __init__(self, events: DataFrame, folder: str):
        super().__init__(events, folder)
        self.alerts = FolderTable(
            events.sparkSession, f"{folder}/alerts", self.table.files.schema
        )

    def changes(self, events: DataFrame) -> DataFrame:
        windowed_events = filter_signed_in(events).groupBy(
            F.window("time", "60 minutes", "15 minutes")
        )
        window_start = F.col("window.start")
        return windowed_events.agg(*count_actions()).select(
            event_date(window_start).alias("event_date"),
            window_start.alias("window_start"),
            "views",
            "likes",
        )

    def to_rows(self, changes: DataFrame) -> DataFrame:
        likes, views = F.col("likes"), F.col("views")
        should_alert = (views >= ALERT_MIN_VIEWS) & (
            ALERT_VIEWS_PER_LIKE * likes < views
        )
        return changes.withColumns(
            {"ctr": ratio(likes, views, scale=100), "alert": should_alert}
        )

    def fold(self, versions: DataFrame) -> DataFrame:
        return self.to_rows(super().fold(versions))

    def store(self, changes: DataFrame, batch_id: int) -> None:
        changes = materialize(changes)
        super().store(changes, batch_id)
        affected_dates = get_partition_values(changes)
        self.alerts.replace(
            self.table.read(affected_dates).filter("alert"), covering=affected_dates
        )
