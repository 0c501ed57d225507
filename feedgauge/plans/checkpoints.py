"""Checkpoint intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class Counted(NamedTuple):
    """A checkpointed DataFrame and its row count."""

    frame: DataFrame
    rows: int

    def renamed(self, **new_names: str) -> "Counted":
        columns = [new_names.get(column, column) for column in self.frame.columns]
        return Counted(self.frame.toDF(*columns), self.rows)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it on the SparkContext if needed.

    Only a local session may leave it unconfigured, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="feedgauge-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output_root: str | None, name: str
) -> str:
    """Return ``output_root/name``, or a unique path in shared storage for a trial run with no root."""
    if output_root is None:
        return f"{get_shared_folder(spark)}/{unique_name(name)}"
    return f"{output_root.rstrip('/')}/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to compute it once and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_counted(df: DataFrame) -> Counted:
    checkpointed = materialize(df)
    return Counted(checkpointed, checkpointed.count())
