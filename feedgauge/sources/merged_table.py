"""A keyed merge-on-read table whose upserts append only the changed rows."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.plans.checkpoints import materialize
from feedgauge.sources.folder_table import FolderTable, get_partition_values

Reducer = Callable[[DataFrame], DataFrame]

# A partition is compacted to its current rows once it has files from more than this many writes.
MAX_WRITES = 32


def make_max_reducer(keys: Sequence[str]) -> Reducer:
    """Build a reducer that takes the max per key, for non-decreasing columns like running counts."""

    def max_per_key(versions: DataFrame) -> DataFrame:
        max_aggs = [
            F.max(name).alias(name) for name in versions.columns if name not in keys
        ]
        return versions.groupBy(*keys).agg(*max_aggs)

    return max_per_key


class MergedTable:
    """Row versions with the schema of ``template``, stored in ``folder/table`` and partitioned by ``key``.

    ``reducer`` merges versions into current rows and must be insensitive to order and duplicates,
    so a write can be safely retried after a failure at any point. With ``max_writes=1`` the files
    contain only current rows, which suits tables with small partitions.
    """

    def __init__(
        self,
        template: DataFrame,
        folder: str,
        reducer: Reducer,
        key: str = "event_date",
        max_writes: int | None = None,
    ):
        self._fold = reducer
        self._max_writes = max_writes or MAX_WRITES
        self.files, self._spare = (
            FolderTable(template.sparkSession, f"{folder}/{name}", template.schema, key)
            for name in ("table", "spare")
        )

    def versions(self, keys: Iterable | None = None) -> DataFrame:
        return self.files.read(keys).unionByName(self._spare.read(keys))

    def current(self, versions: DataFrame) -> DataFrame:
        return self._fold(versions).select(self.files.schema.names)

    def read(self, keys: Iterable | None = None) -> DataFrame:
        return self.current(self.versions(keys))

    def upsert(self, updates: DataFrame) -> None:
        if not self.files.partitions():
            self.files.append(updates)
            return
        updates = materialize(updates)
        self.files.append(updates)
        updated_partitions = get_partition_values(updates, self.files.key)
        if to_compact := [
            key
            for key in updated_partitions
            if self.files.writes(key) > self._max_writes
        ]:
            self._rewrite(to_compact)

    def _rewrite(self, keys: list[str]) -> None:
        """Compact partitions. The overwrite is not atomic, so a backup covers reads until it ends."""
        current = materialize(self.read(keys))
        self._spare.append(current)
        self.files.replace(current)
        self._spare.replace(current.limit(0), covering=keys)
