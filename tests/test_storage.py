"""Tests for table writes under retries, restarts and invalid input."""

from datetime import date, timedelta
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedgauge.defaults import RUN_DATE
from feedgauge.jobs import comparisons, reports, slices, streams, users
from feedgauge.jobs.reports_sql import ALL_DAILY_KPIS, KPIS_WITH_LAST_BATCH
from feedgauge.jobs.slices_sql import (
    ALL_DAILY_SLICES,
    SLICES_AS_LOADED,
    YESTERDAYS_SLICES,
)
from feedgauge.jobs.users_sql import CURRENT_PROFILES
from feedgauge.plans.checkpoints import unique_name
from feedgauge.sources import compaction
from feedgauge.sources.catalog_table import CatalogTable, create_table_if_absent
from feedgauge.sources.schemas import (
    FEED_ACTIONS,
    SLICES,
    SchemaMismatch,
    add_event_date_field,
)
from feedgauge.sources.tables import read_feed
from tests.building import append_rows, like, make_message, make_edge_case_events, view
from tests.comparing import assert_matches_sql
from tests.measuring import counted_rows


@pytest.fixture
def table():
    return unique_name("test")


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


def append_file(spark, base_dir: Path, rows: list[dict]) -> str:
    """Append rows to a partitioned feed table, one file per date, and return its location."""
    feed_df = read_feed(
        spark, append_rows(base_dir / unique_name("tables"), feed_actions=rows)
    )
    feed_df.write.mode("append").partitionBy("event_date").parquet(
        str(base_dir / "stored")
    )
    return str(base_dir / "stored")


@pytest.mark.parametrize(
    "job",
    [
        slices.daily_slices_load,
        reports.kpi_report,
        comparisons.ab_report,
        streams.stream_feed_dedup,
    ],
)
def test_job_fails_on_feed_schema_mismatch(spark, small_tables, tmp_path, job):
    invalid_df = (
        read_feed(spark, small_tables)
        .drop("os")
        .withColumn("age", F.col("age").cast("string"))
    )
    invalid_df.write.parquet(f"{tmp_path}/feed_actions.parquet")
    with pytest.raises(
        SchemaMismatch, match="age should be int but is string; os .* missing"
    ):
        job(spark, str(tmp_path))


def test_slices_count_users_per_profile_and_sender_receiver_pairs(spark, tmp_path):
    feed = [view(1)] * 3 + [view(1, "2022-12-01", os="Android")]
    messages = [
        make_message(2, 9, gender=1, os=None),
        make_message(3, 9, gender=1, os=None),
    ]
    source = append_rows(tmp_path, feed_actions=feed, message_actions=messages)
    rows = slices.daily_slices(spark, source).collect()
    assert {row.dimension_value: (row.views, row.users_sent) for row in rows} == {
        "female": (6, 0),
        "male": (0, 2),
        "adult": (6, 2),
        "iOS": (3, 0),
        "Android": (3, 0),
    }


def test_daily_load_overwrites_only_target_partition(
    spark, small_tables, empty_tables, table
):
    day_before = RUN_DATE - timedelta(1)
    for run_date in (RUN_DATE, day_before, RUN_DATE):
        slices.daily_slices_load(spark, small_tables, run_date, table)
    both_days_sql = (
        f"FROM ({ALL_DAILY_SLICES}) WHERE event_date IN ('2023-01-13', '2023-01-14')"
    )
    assert_matches_sql(
        spark.table(table).select(SLICES.names), both_days_sql, small_tables
    )

    slices.daily_slices_load(spark, empty_tables, day_before, table)
    assert_matches_sql(
        spark.table(table).select(SLICES.names), YESTERDAYS_SLICES, small_tables
    )


def test_daily_load_preserves_existing_partition_on_corrupt_input(
    spark, tmp_path, table
):
    source = append_rows(tmp_path, feed_actions=[view(1)])
    slices.daily_slices_load(spark, source, table=table)
    # Simulate a corrupt Parquet file in the source table.
    (tmp_path / "feed_actions.parquet" / "part-1.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception, match="part-1.parquet"):
        slices.daily_slices_load(spark, source, table=table)
    spark.catalog.refreshTable(table)
    assert spark.table(table).count() == 3


def test_daily_load_with_stored_profiles_needs_only_previous_day(
    spark, odd_tables, tmp_path
):
    feed, messages = (
        [row for row in rows if row["time"].date() == date(2023, 1, 14)]
        for rows in make_edge_case_events()
    )
    daily_source = append_rows(
        tmp_path / "tables", feed_actions=feed, message_actions=messages
    )
    with pytest.raises(FileNotFoundError):
        slices.daily_slices_load(spark, daily_source, profiles=str(tmp_path))
    streams.stream_user_profiles(spark, odd_tables, str(tmp_path))
    loaded_df = slices.daily_slices_load(spark, daily_source, profiles=str(tmp_path))
    assert_matches_sql(loaded_df, YESTERDAYS_SLICES, odd_tables)


def test_interrupted_backfill_resumes_without_rewriting_completed_partitions(
    spark, small_tables, tmp_path, monkeypatch
):
    location = tmp_path / "analyst's slices"
    replace_dates = CatalogTable.replace_dates

    def replace_then_fail(self, df):
        replace_dates(self, df)
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(CatalogTable, "replace_dates", replace_then_fail)
        slices.slices_backfill(
            spark, small_tables, location=str(location), days_per_step=12
        )
    committed_files = list_data_files(location)
    assert len(committed_files) == 12

    stored_df = slices.slices_backfill(
        spark, small_tables, location=str(location), days_per_step=12
    )
    assert_matches_sql(stored_df, ALL_DAILY_SLICES, small_tables)
    assert committed_files < list_data_files(location)


def test_replayed_runs_preserve_other_partitions(spark, small_tables, table):
    slices.slices_backfill(
        spark, small_tables, table, start=date(2023, 1, 2), end=date(2023, 1, 4)
    )
    expected_sql = f"""
        FROM ({SLICES_AS_LOADED}) UNION ALL
        FROM ({ALL_DAILY_SLICES}) WHERE event_date IN ('2023-01-02', '2023-01-03')"""
    for _ in range(2):
        stored_df = slices.slices_scheduled_runs(spark, small_tables, table)
        assert_matches_sql(stored_df, expected_sql, small_tables)
    assert (
        spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"
    )


def test_kpi_report_overwrites_only_target_report_date(
    spark, small_tables, empty_tables, tmp_path
):
    def read_report_dates() -> list[str]:
        return sorted(pd.read_parquet(tmp_path / "kpi_report").report_date.astype(str))

    for run_date in (RUN_DATE, RUN_DATE - timedelta(1), RUN_DATE):
        reports.kpi_report(spark, small_tables, run_date, str(tmp_path))
    assert read_report_dates() == ["2023-01-13", "2023-01-14"]
    assert (
        reports.kpi_report(spark, empty_tables, RUN_DATE, str(tmp_path)).collect() == []
    )
    assert read_report_dates() == ["2023-01-13"]


def test_kpi_message_writes_single_file_with_ordered_lines(spark, tmp_path):
    feed = [view(1), view(2), view(2, post_id=2), like(2), view(1, "2023-01-13")]
    source = append_rows(tmp_path / "tables", feed_actions=feed)
    for _ in range(2):
        reports.kpi_report_message(spark, source, output=str(tmp_path))
    (file,) = list_data_files(tmp_path / "kpi_message")
    assert file.read_text().splitlines() == [
        "Report for      2023-01-14",
        "Events:         4",
        "DAU:            2 (+100.00% to day ago, n/a to week ago)",
        "Likes:          1 (n/a to day ago, n/a to week ago)",
        "Views:          3 (+200.00% to day ago, n/a to week ago)",
        "CTR:            33.33% (n/a to day ago, n/a to week ago)",
        "Posts:          2 (+100.00% to day ago, n/a to week ago)",
        "Likes per user: 0.50 (n/a to day ago, n/a to week ago)",
    ]


def test_kpi_series_is_written_in_date_order(spark, small_tables, tmp_path):
    reports.kpi_series(spark, small_tables, output=str(tmp_path))
    (file,) = list_data_files(tmp_path)
    dates = pd.read_parquet(file).event_date
    assert len(dates) == 48 and dates.is_monotonic_increasing


def test_late_merge_is_idempotent(spark, odd_tables, tmp_path):
    for first_batch in (3, 1):
        stored_df = reports.daily_kpis_late_merge(
            spark, odd_tables, str(tmp_path), first_batch=first_batch
        )
    assert_matches_sql(stored_df, KPIS_WITH_LAST_BATCH, odd_tables)


def test_late_merge_does_not_double_count_after_batch_split(
    spark, small_tables, tmp_path
):
    for batch_starts in ([], [date(2023, 1, 8), date(2023, 1, 15)]):
        stored_df = reports.daily_kpis_late_merge(
            spark, small_tables, str(tmp_path), batch_starts
        )
    assert_matches_sql(stored_df, KPIS_WITH_LAST_BATCH, small_tables)


def test_profile_upsert_ignores_batch_order_and_uncommitted_files(
    spark, odd_tables, tmp_path
):
    users.current_profiles_upsert(spark, odd_tables, str(tmp_path), first_batch=3)
    # Simulate a truncated file left by an interrupted write.
    staging_dir = (
        tmp_path / "current_profiles" / "table" / "_temporary" / "0" / "_temporary"
    )
    staging_dir.mkdir(parents=True)
    (staging_dir / "part-0.parquet").write_bytes(b"PAR1")
    stored_df = users.current_profiles_upsert(spark, odd_tables, str(tmp_path))
    assert_matches_sql(stored_df, CURRENT_PROFILES, odd_tables)


def test_profile_upsert_writes_only_changed_users(spark, tmp_path):
    def upsert_and_count_rows(rows: list[dict]) -> int:
        source = append_rows(tmp_path / "tables", feed_actions=rows)
        users.current_profiles_upsert(spark, source, str(tmp_path), batch_starts=[])
        return len(pd.read_parquet(tmp_path / "current_profiles" / "table"))

    assert upsert_and_count_rows([view(user_id) for user_id in range(500)]) == 500
    assert upsert_and_count_rows([view(1)]) == 500
    assert upsert_and_count_rows([view(1, "2023-01-15")]) == 501


def test_unpartitioned_table_is_rejected_and_left_unchanged(spark, odd_tables, table):
    slices.daily_slices(spark, odd_tables).write.saveAsTable(table)
    with pytest.raises(SchemaMismatch, match="partitioned by event_date"):
        slices.slices_scheduled_runs(spark, odd_tables, table)
    assert_matches_sql(spark.table(table), YESTERDAYS_SLICES, odd_tables)


def test_daily_slices_include_new_users_when_profiles_are_stale(spark, tmp_path):
    source = append_rows(
        tmp_path / "tables", feed_actions=[view(1, "2023-01-01", os="Android")]
    )
    streams.stream_user_profiles(spark, source, str(tmp_path))
    append_rows(tmp_path / "tables", feed_actions=[view(1), view(2, gender=1)])
    slices_df = slices.daily_slices(spark, source, profiles=str(tmp_path))
    assert_matches_sql(slices_df, YESTERDAYS_SLICES, source)


def test_kpi_message_is_not_written_for_empty_day(spark, empty_tables, tmp_path):
    assert (
        reports.kpi_report_message(spark, empty_tables, output=str(tmp_path)).collect()
        == []
    )
    assert not list_data_files(tmp_path)


def test_compaction_scans_table_once_and_rereads_only_fragmented_partitions(
    spark, tmp_path
):
    fragmented_rows = [view(1)] * 50
    single_file_rows = [view(1, "2023-01-01")] * 300
    append_file(spark, tmp_path, fragmented_rows + single_file_rows)
    location = append_file(spark, tmp_path, fragmented_rows)
    feed_table = create_table_if_absent(
        spark, None, add_event_date_field(FEED_ACTIONS), location
    )
    with counted_rows(spark) as row_counts:
        report = sorted(compaction.compact(feed_table, 2**20).collect())
    assert [row[1:] for row in report] == [(300, 1, 1), (100, 2, 1)]
    assert row_counts["read"] <= 400 + 100 + 2 * len(report)
