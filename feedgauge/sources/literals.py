"""Small DataFrames of literals, built in the query plan so no Python worker is needed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_range_frame(
    spark: SparkSession, column: str, first: int, last: int
) -> DataFrame:
    """Return a DataFrame of the integers from ``first`` to ``last``, inclusive."""
    return spark.range(first, last + 1, numPartitions=1).select(
        F.col("id").cast("int").alias(column)
    )


def explode_literals(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Replicate each row once per literal in a short list, storing the literal in ``column``."""
    return df.withColumn(column, F.explode(F.lit(list(values))))


def create_empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns)
