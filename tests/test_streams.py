"""Tests that streams match batch results regardless of arrival order, batching and restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from time import monotonic, sleep

import pandas as pd
import pyarrow.parquet as pq
import pytest

from feedgauge.jobs import streams, streams_sql
from feedgauge.plans import sizing
from feedgauge.session import configured
from feedgauge.sources import merged_table
from feedgauge.sources.folder_table import FolderTable
from tests.building import append_rows, make_experiment, like, view
from tests.comparing import assert_matches_sql
from tests.measuring import counted_rows


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    """Limit shuffle partitions to reduce the number of state stores.

    Each stream start opens one state store per shuffle partition and stateful operator.
    """
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def fail_after_writes(monkeypatch, *write_numbers: int) -> None:
    """Inject a failure after each of the given table writes (numbered from 1) completes."""
    write_counter = count(1)

    def inject_failure(write):
        def write_then_fail(*args, **kwargs):
            write(*args, **kwargs)
            if next(write_counter) in write_numbers:
                raise RuntimeError("stopped by the test")

        return write_then_fail

    monkeypatch.setattr(FolderTable, "replace", inject_failure(FolderTable.replace))
    monkeypatch.setattr(FolderTable, "append", inject_failure(FolderTable.append))


def test_output_files_stay_bounded_across_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merged_table, "MAX_WRITES", 2)
    for _ in range(6):
        source = append_rows(tmp_path / "tables", feed_actions=[view(1), view(2)])
    stored_df = streams.stream_user_activity(
        spark, source, str(tmp_path), files_per_batch=1
    )
    assert [row.views for row in stored_df.collect()] == [6, 6]
    files = list((tmp_path / "live_activity").rglob("*.parquet"))
    assert len({file.parent for file in files}) == 2
    assert sum(pq.read_metadata(file).num_rows for file in files) <= 2 * 2


def test_restart_with_changed_experiments_is_rejected(spark, tmp_path):
    experiments = [
        make_experiment(exp_id, "2023-01-01", "2023-01-31", 1, 2) for exp_id in (1, 2)
    ]
    source = append_rows(
        tmp_path / "tables", feed_actions=[view(1)], experiments=experiments[:1]
    )
    streams.stream_experiment_monitor(spark, source, str(tmp_path))
    append_rows(tmp_path / "tables", experiments=experiments[1:])
    with pytest.raises(FileExistsError, match="its own folder"):
        streams.stream_experiment_monitor(spark, source, str(tmp_path))


def test_batch_rewrites_only_affected_partitions(spark, tmp_path):
    input_dir = tmp_path / "tables"
    output_dir = str(tmp_path / "output")

    def list_files(day: str) -> list[Path]:
        return list(
            Path(output_dir, "live_kpis", "table", f"event_date={day}").glob(
                "*.parquet"
            )
        )

    rows = [view(1, "2023-01-01"), view(1, "2023-01-02")]
    streams.stream_daily_kpis(
        spark, append_rows(input_dir, feed_actions=rows), output_dir
    )
    day1_files = list_files("2023-01-01")
    day2_files = list_files("2023-01-02")
    streams.stream_daily_kpis(
        spark, append_rows(input_dir, feed_actions=rows[:1]), output_dir
    )
    assert (
        list_files("2023-01-02") == day2_files != []
        and list_files("2023-01-01") != day1_files
    )


def test_existing_table_without_checkpoint_is_rejected(spark, small_tables, tmp_path):
    (tmp_path / "live_kpis" / "table").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="count twice"):
        streams.stream_daily_kpis(spark, small_tables, str(tmp_path))


def test_running_stream_picks_up_new_files(spark, tmp_path):
    input_dir = tmp_path / "tables"
    output_dir = str(tmp_path / "output")
    source = append_rows(input_dir, feed_actions=[view(1)])
    commits_dir = Path(output_dir, "live_kpis", "progress", "commits")

    def wait_for_batch(batch_id: int) -> None:
        deadline = monotonic() + 120
        while not (
            job.done()
            or (commits_dir / str(batch_id)).exists()
            or monotonic() > deadline
        ):
            sleep(0.1)

    append_rows(tmp_path / "later", feed_actions=[view(1), view(2)])
    (staged_file,) = (tmp_path / "later" / "feed_actions.parquet").iterdir()
    with ThreadPoolExecutor() as pool:
        job = pool.submit(
            streams.stream_daily_kpis, spark, source, output_dir, interval="1 second"
        )
        try:
            wait_for_batch(0)
            (input_dir / "feed_actions.parquet" / "later.parquet").hardlink_to(
                staged_file
            )
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert job.result().select("dau", "views").collect() == [(2, 3)]


def test_late_events_merge_and_extend_multi_day_sessions(spark, tmp_path):
    input_dir = tmp_path / "tables"
    output_dir = str(tmp_path / "output")
    times = [
        datetime(2022, 12, 31, 23, 30) + timedelta(minutes=30 * step)
        for step in range(400)
    ]
    batches = [times[1:100] + times[101:], [times[100]], [times[0]], [times[3]]]
    for batch, expected_sessions in zip(batches, (2, 1, 1, 1)):
        source = append_rows(input_dir, feed_actions=[view(1, time) for time in batch])
        sessions_df = streams.stream_feed_sessions(spark, source, output_dir)
        assert sessions_df.count() == expected_sessions
        assert_matches_sql(sessions_df, streams_sql.FEED_SESSIONS, source)


def test_late_view_updates_like_attribution_across_midnight(spark, tmp_path):
    input_dir = tmp_path / "tables"
    output_dir = str(tmp_path / "output")
    for event, delay in (
        (like(1, "2023-01-02 00:10"), None),
        (view(1, "2023-01-01 23:10"), 3600),
    ):
        likes_df = streams.stream_like_attribution(
            spark, append_rows(input_dir, feed_actions=[event]), output_dir
        )
        assert [row.delay_seconds for row in likes_df.collect()] == [delay]


def test_likes_are_attributed_across_batches_without_state_store(spark, tmp_path):
    input_dir = tmp_path / "tables"
    output_dir = tmp_path / "output"
    like_event = like(1, "2023-01-02 00:10")
    view_event = view(1, "2023-01-01 23:30")
    for rows in (
        [view_event, like_event],
        [like_event],
        [view(1, "2023-01-03")],
        [view(1, "2023-01-02 00:10")],
    ):
        source = append_rows(input_dir, feed_actions=rows)
        likes_df = streams.stream_like_attribution(spark, source, str(output_dir))
        assert_matches_sql(likes_df, streams_sql.ATTRIBUTED_LIKES, source)
    assert not list(output_dir.rglob("state"))


def test_ctr_alerts_are_written_then_retracted_when_late_likes_arrive(spark, tmp_path):
    input_dir = tmp_path / "tables"
    output_dir = str(tmp_path / "output")
    for rows, expected_alerts in (([view(1)] * 60 + [like(1)] * 2, 4), ([like(1)], 0)):
        streams.stream_ctr_alerts(
            spark, append_rows(input_dir, feed_actions=rows), output_dir
        )
        assert len(pd.read_parquet(f"{output_dir}/live_ctr/alerts")) == expected_alerts


def test_dedup_drops_redelivered_events_without_state_store(spark, tmp_path):
    input_dir = tmp_path / "tables"
    output_dir = tmp_path / "output"
    for user_id, loaded_at in enumerate(("2023-01-15", "2023-03-01")):
        rows = [
            view(None, os=None, loaded_at=loaded_at),
            *[view(user_id, loaded_at=loaded_at)] * 2,
        ]
        source = append_rows(input_dir, feed_actions=rows)
        stored_df = streams.stream_feed_dedup(spark, source, str(output_dir))
        assert_matches_sql(stored_df, streams_sql.DISTINCT_EVENTS, source)
    assert not list(output_dir.rglob("state"))


def test_dedup_reads_new_events_once_to_count_and_once_to_write(spark, tmp_path):
    source = append_rows(tmp_path / "tables", feed_actions=[*map(view, range(100))])
    with counted_rows(spark) as row_counts:
        streams.stream_feed_dedup(spark, source, str(tmp_path))
    assert row_counts["read"] == 2 * 100


def test_dedup_writes_balanced_files_for_skewed_user(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 200)
    monkeypatch.setattr(sizing, "MIN_ROWS_PER_TASK", 10)
    skewed_rows = [view(1, post_id=post_id) for post_id in range(1000)]
    late_rows = [view(2, f"2023-01-10 {hour}:00") for hour in range(10, 20)]
    source = append_rows(
        tmp_path / "tables", feed_actions=skewed_rows + late_rows + skewed_rows
    )
    stored_df = streams.stream_feed_dedup(spark, source, str(tmp_path))
    assert_matches_sql(stored_df, streams_sql.DISTINCT_EVENTS, source)
    late_rows_per_file, skewed_rows_per_file = (
        [
            pq.read_metadata(file).num_rows
            for file in tmp_path.rglob(f"event_date={day}/*.parquet")
        ]
        for day in ("2023-01-10", "2023-01-14")
    )
    assert late_rows_per_file == [10] and max(skewed_rows_per_file) < 150


def test_dedup_handles_empty_batches_and_null_or_edge_case_timestamps(spark, tmp_path):
    input_dir = tmp_path / "tables"
    output_dir = str(tmp_path / "output")
    times = [None, "1969-12-31 23:59", "2023-03-12 02:30", "9999-12-31 23:59"]
    edge_case_rows = [
        view(user_id, time, os=None) for user_id in (None, 1) for time in times
    ]
    for rows in ([], edge_case_rows * 2, [], [*edge_case_rows, view(2, None)]):
        source = append_rows(input_dir, feed_actions=rows)
        stored_df = streams.stream_feed_dedup(spark, source, output_dir)
        assert_matches_sql(stored_df, streams_sql.DISTINCT_EVENTS, source)


def test_hourly_slices_deduplicate_users_across_batches_without_state_store(
    spark, tmp_path
):
    input_dir = tmp_path / "tables"
    output_dir = tmp_path / "output"
    for rows in ([view(1), view(2, age=70)], [like(1, os="Android"), view(3)]):
        source = append_rows(input_dir, feed_actions=rows)
        stored_df = streams.stream_hourly_slices(spark, source, str(output_dir))
    assert_matches_sql(stored_df, streams_sql.HOURLY_SLICES, source)
    assert (
        len(pd.read_parquet(output_dir / "live_slices" / "table")) == stored_df.count()
    )
    assert not list(output_dir.rglob("state"))
