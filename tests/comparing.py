"""Compare Spark and DuckDB results, ignoring row order and allowing a floating-point tolerance."""

import math
from datetime import date
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from feedgauge.jobs.shared_sql import LIKES, VIEWS


def run_duckdb(query: str, source: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(query).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*sorted_table.to_pydict().values()))


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-12)
    return left == right


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_matches_sql(actual: DataFrame, query: str, source: str) -> None:
    assert_same_table(actual.toArrow(), run_duckdb(query, source))


def query_group_user_metrics(
    source: str, start_date: date, end_date: date, group: int
) -> pd.DataFrame:
    """Return per-user likes, views and CTR for one experiment group over a date range."""
    query = f"""
        SELECT user_id, {LIKES} AS likes, {VIEWS} AS views, likes / nullif(views, 0) AS ctr
        FROM feed_actions
        WHERE time::DATE BETWEEN '{start_date}' AND '{end_date}' AND exp_group = {group} AND user_id NOTNULL
        GROUP BY user_id ORDER BY user_id"""
    return run_duckdb(query, source).to_pandas()
