"""Incrementally updated profile tables, so that daily loads avoid scanning the full history."""

from pyspark.sql import DataFrame

from feedgauge.functions.hashing import shard
from feedgauge.functions.labels import DIMENSIONS
from feedgauge.operators.profiles import (
    distinct_profiles,
    latest_profiles,
    profile_time_ranges,
    with_source,
)
from feedgauge.plans.checkpoints import materialize, materialize_counted
from feedgauge.plans.joins import broadcast_if_small
from feedgauge.sources.merged_table import MergedTable
from feedgauge.streaming.live_table import LiveTable

USER_SHARDS = 8


def _add_shard_column(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("shard", shard(USER_SHARDS, "user_id"))


class KnownProfiles(LiveTable):
    """``distinct_profiles`` over all observations so far. Each batch writes only new profiles."""

    name = "known_profiles"
    partition = "shard"

    def changes(self, events: DataFrame) -> DataFrame:
        return _add_shard_column(
            events.select("user_id", *DIMENSIONS, "in_feed").dropDuplicates()
        )

    def fold(self, versions: DataFrame) -> DataFrame:
        return _add_shard_column(distinct_profiles(versions))

    def read(self) -> DataFrame:
        return with_source(distinct_profiles(self.table.versions()))

    def read_with(self, observations: DataFrame) -> DataFrame:
        """Return the stored profiles merged with ``observations``, without persisting the result."""
        combined_df = self.table.versions().unionByName(
            observations, allowMissingColumns=True
        )
        return with_source(distinct_profiles(combined_df))


class CurrentProfiles:
    """The latest profile for each user. Upserts write only new or changed rows."""

    def __init__(self, observations: DataFrame, folder: str):
        self.table = MergedTable(
            _add_shard_column(profile_time_ranges(observations)),
            folder,
            lambda versions: _add_shard_column(latest_profiles(versions)),
            key="shard",
        )

    def upsert(self, observations: DataFrame) -> None:
        time_ranges, row_count = materialize_counted(
            _add_shard_column(profile_time_ranges(observations))
        )
        user_ids = broadcast_if_small(time_ranges.select("user_id"), row_count)
        existing_df = materialize(
            self.table.current(
                self.table.versions().join(user_ids, "user_id", "left_semi")
            )
        )
        self.table.upsert(
            self.table.current(existing_df.unionByName(time_ranges)).subtract(
                existing_df
            )
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("shard")
