"""Base class for persisted tables that are updated incrementally from a stream."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from feedgauge.sources.merged_table import MergedTable, make_max_reducer


class LiveTable(ABC):
    """A table stored in a directory called ``name``, holding running counts per ``keys`` by default.

    ``events`` is the input stream, or any DataFrame with the same schema.
    """

    name: str
    keys: tuple[str, ...]
    partition = "event_date"
    max_writes: int | None = None

    def __init__(self, events: DataFrame, folder: str):
        template_df = self.to_rows(self.changes(events))
        self.table = MergedTable(
            template_df, folder, self.fold, self.partition, self.max_writes
        )

    @abstractmethod
    def changes(self, events: DataFrame) -> DataFrame:
        """Build the streaming plan that emits each micro-batch's changed rows in update mode."""

    def to_rows(self, changes: DataFrame) -> DataFrame:
        return changes

    def fold(self, versions: DataFrame) -> DataFrame:
        return make_max_reducer(self.keys)(versions)

    def store(self, changes: DataFrame, batch_id: int) -> None:
        self.table.upsert(self.to_rows(changes))

    def read(self) -> DataFrame:
        return self.table.read()
