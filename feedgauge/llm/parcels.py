"""Shuffle many small integer records as packed binary blocks (parcels) instead of one row each.

A corpus has about as many shingles as words, and one Spark row per shingle would be several times
the size of the text. A parcel stores one batch's records for one bucket in columnar form, using the
minimum byte width for the value range. With more buckets than ``fan_out``, parcels are split again
in an additional shuffle, so they stay large regardless of the bucket count.
"""

import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from feedgauge.llm.arrays import split_by_weight, find_equal_runs

Records = dict[str, np.ndarray]

# An extra shuffle rewrites every record, so it is only worthwhile once headers dominate parcel size.
FAN_OUT = 8192
# Maximum records unpacked at a time when splitting parcels. A larger parcel is unpacked on its own.
RECORDS_PER_BATCH = 2**19

_HEADER = struct.Struct("<qI")


def _pack(values: np.ndarray) -> bytes:
    min_value = values.min()
    offsets = (values - min_value).view("<u8")
    byte_width = (int(offsets.max()).bit_length() + 7) // 8
    byte_planes = offsets.view(np.uint8).reshape(-1, 8)[:, :byte_width].T
    return _HEADER.pack(min_value, len(values)) + byte_planes.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    min_value, count = _HEADER.unpack_from(packed)
    byte_planes = np.frombuffer(packed, np.uint8, offset=_HEADER.size).reshape(
        -1, count
    )
    offsets = np.zeros((count, 8), np.uint8)
    offsets[:, : len(byte_planes)] = byte_planes.T
    return offsets.view("<i8").ravel() + min_value


@dataclass(frozen=True)
class BucketPartitioner:
    """Partition records with 64-bit ``columns`` into buckets by ``address(records) % buckets``."""

    columns: tuple[str, ...]
    address: Callable[[Records], np.ndarray]
    buckets: int
    fan_out: int = FAN_OUT

    @property
    def schema(self) -> str:
        return ", ".join(["bucket long", *(f"{name} binary" for name in self.columns)])

    @property
    def _spans(self) -> list[int]:
        """The number of buckets a parcel covers at each shuffle stage."""
        spans = [1]
        while spans[0] * self.fan_out < self.buckets:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def parcels(self, records: Records, span: int | None = None) -> pa.Table:
        bucket_ids = self.address(records) % self.buckets // (span or self._spans[0])
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(self.buckets)), kind="stable"
        )
        starts, sizes = find_equal_runs(bucket_ids[order])
        arrays = {"bucket": pa.array(bucket_ids[order[starts]], pa.int64())}
        for name in self.columns:
            values = records[name][order]
            packed = [
                _pack(values[start : start + size])
                for start, size in zip(starts, sizes)
            ]
            arrays[name] = pa.array(packed, pa.binary())
        return pa.table(arrays)

    def records(self, parcels: pa.Table | pa.RecordBatch) -> Records:
        return {
            name: np.concatenate(
                [np.empty(0, np.int64), *map(_unpack, parcels[name].to_pylist())]
            )
            for name in self.columns
        }

    def repacked(self, parcels: pa.RecordBatch, span: int) -> Iterator[pa.RecordBatch]:
        """Repack the records into parcels that each cover ``span`` buckets."""
        sizes = [
            _HEADER.unpack_from(packed.as_buffer())[1]
            for packed in parcels[self.columns[0]]
        ]
        for start, end in split_by_weight(np.array(sizes), RECORDS_PER_BATCH):
            yield from self.parcels(self.records(parcels[start:end]), span).to_batches()

    def _split(
        self, parcels_df: DataFrame, input_span: int, output_span: int
    ) -> DataFrame:
        """Split parcels batch by batch, since a group can hold nearly all of a map task's input."""

        def repack_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from self.repacked(batch, output_span)

        salted = parcels_df.withColumn(
            "salt", F.spark_partition_id() % input_span
        ).groupBy("bucket", "salt")
        return salted.applyInArrow(repack_batches, self.schema)

    def by_bucket(self, parcels_df: DataFrame) -> GroupedData:
        for input_span, output_span in zip(self._spans, self._spans[1:]):
            parcels_df = self._split(parcels_df, input_span, output_span)
        return self.one_task_each(parcels_df)

    def one_task_each(self, df: DataFrame) -> GroupedData:
        """Group by ``bucket``, one per partition. Hash partitioning would give some tasks several."""
        df = df.withColumn("bucket", F.col("bucket").cast("int"))
        return df.repartitionById(self.buckets, "bucket").groupBy("bucket")
