"""Compute daily KPIs from numbered batches that may be replayed or applied out of order.

A ledger table stores each batch's summary, partitioned by date. Applying a batch overwrites its
summary and recomputes the affected dates, so it is safe to retry after a failure at any point.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.operators.kpis import kpi_summary, kpis_from_summary
from feedgauge.sources.folder_table import FolderTable


def _summarize_batch(feed: DataFrame, batch_id: int) -> DataFrame:
    return kpi_summary(feed).withColumn("batch", F.lit(batch_id))


def _compute_kpis(summaries: DataFrame) -> DataFrame:
    return kpis_from_summary(summaries, greatest=["batch"]).withColumnRenamed(
        "batch", "last_batch"
    )


class BatchedKpis:
    """The seven daily KPIs in ``folder/table``, with each date's highest batch ID as ``last_batch``."""

    def __init__(self, feed: DataFrame, folder: str):
        spark = feed.sparkSession
        template_df = _summarize_batch(feed, 0)
        self._ledger = FolderTable(
            spark, f"{folder}/ledger", template_df.schema, subkey="batch"
        )
        self._result = FolderTable(
            spark, f"{folder}/table", _compute_kpis(template_df).schema
        )

    def merge(self, feed: DataFrame, batch_id: int) -> None:
        previous_dates = self._ledger.partitions_with(batch_id)
        self._ledger.replace(
            _summarize_batch(feed, batch_id), covering=previous_dates, subvalue=batch_id
        )
        if affected_dates := self._ledger.partitions_with(batch_id):
            self._result.replace(
                _compute_kpis(self._ledger.read(affected_dates)),
                covering=affected_dates,
            )

    def read(self) -> DataFrame:
        return self._result.read()
