from datetime import date

import numpy as np
import pytest

from feedgauge.jobs import (
    experiments,
    experiments_sql,
    reports,
    reports_sql,
    slices,
    slices_sql,
)
from tests.building import append_rows, view
from tests.comparing import run_duckdb

parametrize_all_sizes = pytest.mark.parametrize(
    "tables", ["large_tables", "odd_tables", "empty_tables"]
)


def assert_close_to_exact(approx_df, exact_sql, source, metric_cols):
    exact = run_duckdb(exact_sql, source).to_pandas()
    join_keys = [name for name in exact.columns if name not in metric_cols]
    merged = exact.merge(
        approx_df.toArrow().to_pandas(), "outer", join_keys, suffixes=("", "_estimate")
    )
    for name in metric_cols:
        error = (merged[f"{name}_estimate"] - merged[name]).abs()
        assert (error <= np.maximum(0.04 * merged[name], 1)).all()


@parametrize_all_sizes
def test_approx_active_users_are_close_to_exact_counts(spark, request, tables):
    source = request.getfixturevalue(tables)
    approx_df = reports.approx_active_users(spark, source)
    metric_cols = ["dau", "wau", "mau"]
    assert_close_to_exact(
        approx_df, reports_sql.EXACT_ACTIVE_USERS_BY_OS, source, metric_cols
    )


@parametrize_all_sizes
def test_approx_reach_is_close_to_exact_counts(spark, request, tables):
    source = request.getfixturevalue(tables)
    approx_df = slices.approx_slice_reach(spark, source)
    metric_cols = ["senders", "receivers", "pairs"]
    assert_close_to_exact(approx_df, slices_sql.EXACT_WEEKLY_REACH, source, metric_cols)


def test_new_and_late_rows_are_merged_into_stored_sketches(spark, tmp_path):
    output = str(tmp_path / "output")
    initial_rows = [view(1, "2023-01-09"), view(2, "2023-01-09")]
    reports.approx_active_users(
        spark, append_rows(tmp_path / "old", feed_actions=initial_rows), output
    )
    late_row = view(4, "2023-01-09", loaded_at="2023-01-14")
    previously_loaded_row = view(5, "2023-01-09")
    new_source = append_rows(
        tmp_path / "new",
        feed_actions=[view(2), view(3), late_row, previously_loaded_row],
    )
    for _ in range(2):
        estimates = reports.approx_active_users(
            spark, new_source, output, since=date(2023, 1, 14)
        )
        assert [row[2:] for row in sorted(estimates.collect())] == [
            (3, 3, 3),
            (2, 4, 4),
        ]


@parametrize_all_sizes
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, tables
):
    source = request.getfixturevalue(tables)
    units = run_duckdb(experiments_sql.USER_CTR, source).to_pandas()
    unpivoted = units.melt(
        ["experiment_id", "exp_group"], ["ctr", "views"], "metric"
    ).dropna()
    groups = dict(
        iter(unpivoted.groupby(["experiment_id", "exp_group", "metric"]).value)
    )
    quantiles = experiments.approx_ctr_quantiles(spark, source).collect()
    assert len(quantiles) == 6 * len(groups)
    for row in quantiles:
        values = groups[row[:3]]
        min_rank = (values < row.value).sum() + 1
        max_rank = (values <= row.value).sum()
        target_rank = len(values) * row.percentile / 100
        tolerance = 0.001 * len(values) + 1
        assert row.users == len(values)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )
