"""Event-level tables updated from the feed stream: attributed likes and sessions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.actions import is_like, is_view
from feedgauge.functions.dates import event_date, interval_to_seconds
from feedgauge.operators.filters import filter_signed_in
from feedgauge.operators.sessions import (
    SESSION_COLUMNS,
    merge_sessions,
    session_fragments,
)
from feedgauge.plans.checkpoints import Counted, materialize, materialize_counted
from feedgauge.plans.joins import broadcast_if_small
from feedgauge.plans.sizing import limit_task_size
from feedgauge.sources.folder_table import (
    FolderTable,
    get_partition_values,
    count_rows_per_partition,
)
from feedgauge.streaming.live_table import LiveTable

ATTRIBUTION_WINDOW = "INTERVAL 1 HOUR"

_USER_POST_KEYS = ["user_id", "post_id"]


def _like_delay_seconds() -> Column:
    return interval_to_seconds(F.col("like_time") - F.col("view_time"))


class LikeAttribution(LiveTable):
    """Attribute each like to the user's latest view of that post in the preceding hour.

    ``folder/moments`` stores every batch's likes and views, partitioned by date. Each batch is
    combined with earlier events for the same users and posts, and upserts the likes it may affect.
    A like's count and view time never decrease, so the maximum across versions is current.
    """

    name = "attributed_likes"
    keys = ("event_date", "user_id", "post_id", "like_time")

    def __init__(self, events: DataFrame, folder: str):
        super().__init__(events, folder)
        spark = events.sparkSession
        schema = self._stamped(self.changes(events), 0).schema
        self._moments = FolderTable(spark, f"{folder}/moments", schema, subkey="batch")

    def changes(self, events: DataFrame) -> DataFrame:
        return (
            filter_signed_in(events)
            .filter(F.isnotnull("post_id") & (is_like() | is_view()))
            .select(
                *_USER_POST_KEYS,
                "time",
                is_like().alias("liked"),
                F.lit(True).alias("fresh"),
            )
        )

    def _stamped(self, changes: DataFrame, batch_id: int) -> DataFrame:
        partition_columns = {"event_date": event_date(), "batch": F.lit(batch_id)}
        return changes.drop("fresh").withColumns(partition_columns)

    def to_rows(self, changes: DataFrame) -> DataFrame:
        running_window = Window.partitionBy(*_USER_POST_KEYS).orderBy("time")
        latest_times = {
            f"latest_{flag}": F.max(F.when(F.col(flag), F.col("time"))).over(
                running_window
            )
            for flag in ("view", "fresh")
        }
        return (
            changes.repartition(*_USER_POST_KEYS)
            .groupBy(*_USER_POST_KEYS, "time")
            .agg(
                F.count_if("liked").alias("like_rows"),
                F.bool_or(~F.col("liked")).alias("view"),
                F.bool_or("fresh").alias("fresh"),
            )
            .withColumns(latest_times)
            .filter(
                f"like_rows > 0 AND (fresh OR time - latest_fresh <= {ATTRIBUTION_WINDOW})"
            )
            .selectExpr(
                "date(time) AS event_date",
                *_USER_POST_KEYS,
                "time AS like_time",
                "like_rows",
                f"if(time - latest_view <= {ATTRIBUTION_WINDOW}, latest_view, NULL) AS view_time",
            )
            .withColumn("delay_seconds", _like_delay_seconds())
        )

    def store(self, changes: DataFrame, batch_id: int) -> None:
        batch_events = self._stamped(changes, batch_id)
        partition_counts = count_rows_per_partition(batch_events)
        row_count = sum(partition_counts.values())
        nearby_dates = {
            day + timedelta(offset)
            for day in partition_counts
            if day
            for offset in (-1, 0, 1)
        }
        with limit_task_size(changes.sparkSession, row_count):
            if set(map(str, nearby_dates)).intersection(self._moments.partitions()):
                previous_events = (
                    self._moments.read(nearby_dates)
                    .filter(F.col("batch") < batch_id)
                    .join(
                        broadcast_if_small(changes.select(_USER_POST_KEYS), row_count),
                        _USER_POST_KEYS,
                        "left_semi",
                    )
                    .withColumn("fresh", F.lit(False))
                )
                changes = changes.unionByName(previous_events.select(changes.columns))
            super().store(changes, batch_id)
            self._moments.replace(batch_events)

    def fold(self, versions: DataFrame) -> DataFrame:
        return super().fold(versions).withColumn("delay_seconds", _like_delay_seconds())


class FeedSessions(LiveTable):
    """User sessions, partitioned by end date.

    A late event can extend a session or merge two, across any number of dates, so each batch is
    merged with its users' stored sessions. Sessions only grow, so one contained in another is stale.
    """

    name = "sessions"
    partition = "end_date"

    def changes(self, events: DataFrame) -> DataFrame:
        return events

    def to_rows(self, changes: DataFrame) -> DataFrame:
        return self._stamped(merge_sessions(session_fragments(changes)), 0)

    def _stamped(self, sessions: DataFrame, batch_id: int) -> DataFrame:
        return sessions.withColumns(
            {"end_date": event_date("session_end"), "batch": F.lit(batch_id)}
        )

    def fold(self, versions: DataFrame) -> DataFrame:
        user_window = Window.partitionBy("user_id").orderBy(
            "session_start", F.desc("row_count")
        )
        max_previous_end = F.max("session_end").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return versions.withColumn("reached", max_previous_end).filter(
            "(session_end <= reached) IS NOT TRUE"
        )

    def _within_reach(self, fragments: Counted, batch_id: int) -> DataFrame:
        """Return the users' stored sessions that could merge with the fragments.

        These either end within a day of a fragment, or end later and span multiple dates.
        """
        date_array = F.array(
            [event_date("session_end") + offset for offset in (-1, 0, 1)]
        )
        nearby_dates = get_partition_values(
            fragments.frame.select(F.explode(date_array).alias("event_date"))
        )
        candidate_dates = [
            day
            for day in self.table.files.partitions()
            if nearby_dates and day >= min(nearby_dates)
        ]
        ends_nearby = F.col("end_date").cast("string").isin(nearby_dates)
        user_ids = broadcast_if_small(
            fragments.frame.select("user_id").distinct(), fragments.rows
        )
        return self.table.current(
            self.table.versions(candidate_dates)
            .filter(ends_nearby | (event_date("session_start") < F.col("end_date")))
            .filter(F.col("batch") < batch_id)
            .join(user_ids, "user_id", "left_semi")
        ).select(*SESSION_COLUMNS)

    def store(self, changes: DataFrame, batch_id: int) -> None:
        fragments = materialize_counted(session_fragments(changes))
        existing_df = materialize(self._within_reach(fragments, batch_id))
        merged_df = merge_sessions(fragments.frame.unionByName(existing_df))
        self.table.upsert(
            self._stamped(
                merged_df.join(existing_df, existing_df.columns, "left_anti"), batch_id
            )
        )

    def read(self) -> DataFrame:
        return super().read().select(*SESSION_COLUMNS)
