"""Read the corpus tables from a directory of Parquet tables or from ``catalog:<database>``."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedgauge.sources.schemas import enforce_schema
from feedgauge.sources.tables import open_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"

DOCUMENT_COLUMNS = [column.split()[0] for column in DOCUMENTS_SCHEMA.split(",")]


def distribute_package(spark: SparkSession) -> None:
    """Let a local session's Python workers import this package even if it is not installed."""
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        sc.environment.setdefault(
            "PYTHONPATH", str(Path(__file__).resolve().parents[2])
        )


def _open(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    distribute_package(spark)
    return open_table(spark, source, table_name)


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    return enforce_schema(
        _open(spark, source, "documents"),
        StructType.fromDDL(DOCUMENTS_SCHEMA),
        "documents",
    )


def read_pages(spark: SparkSession, source: str) -> DataFrame:
    return enforce_schema(
        _open(spark, source, "pages"), StructType.fromDDL(PAGES_SCHEMA), "pages"
    )


def read_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Read the ``vec_id`` and ``embedding`` (array of floats or doubles) columns."""
    return _open(spark, source, "embeddings").select("vec_id", "embedding")
