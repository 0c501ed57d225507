"""Prepare embeddings for the vector operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.columns import ColumnOrName
from feedgauge.llm.arrays import flatten_list_array
from feedgauge.plans.checkpoints import materialize

# Approximate number of vector components per block. Each task holds two blocks.
BLOCK_VALUES = 2**19


def is_finite(vector: ColumnOrName) -> Column:
    """Check that a vector and its components are non-null and finite. Spark sorts NaN highest."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < np.inf), F.lit(False)
    )


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if the vector is not finite."""
    quantized = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(is_finite(vector), quantized)


def deduplicate_embeddings(embeddings: DataFrame) -> DataFrame:
    """Deduplicate embeddings by ``vec_id`` and checkpoint them as ``id`` and ``vector``.

    Non-finite vectors become null and rows with a null ``vec_id`` are dropped. For duplicate IDs,
    the lexicographically greatest vector is kept.
    """
    vector = F.when(is_finite("embedding"), F.col("embedding"))
    vectors = embeddings.select(
        F.col("vec_id").cast("long").alias("id"), vector.alias("vector")
    )
    return materialize(
        vectors.dropna(subset="id").groupBy("id").agg(F.max("vector").alias("vector"))
    )


def get_max_dimension(vectors: DataFrame) -> int:
    return vectors.selectExpr("greatest(max(size(vector)), 1)").first()[0]


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return an int64 or float64 matrix with one row per vector, zero-padded to ``width``."""
    values, lengths = flatten_list_array(vectors)
    matrix = np.zeros(
        (len(lengths), width), np.int64 if values.dtype.kind == "i" else np.float64
    )
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix
