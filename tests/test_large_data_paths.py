"""Test query plans and fallbacks that only matter at scale by forcing them on small datasets."""

import random
import re
from contextlib import contextmanager
from datetime import datetime, timedelta
from unittest import mock

import pytest
from pyspark.sql import functions as F

from feedgauge.cli import discover_jobs
from feedgauge.jobs import comparisons, experiments, reports, slices, users_sql
from feedgauge.operators import clusters
from feedgauge.operators.ranking import top_per_group, with_positions
from feedgauge.plans import joins
from feedgauge.plans.checkpoints import materialize_counted, get_shared_folder
from feedgauge.sources.tables import read_feed, read_messages
from tests.building import append_rows, make_experiment, view
from tests.comparing import assert_matches_sql, assert_same_table


@contextmanager
def nothing_is_small(spark):
    with mock.patch.object(joins, "TINY_BYTES", -1):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        try:
            yield
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
            spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_open_ended_experiment_includes_events_years_apart(spark, tmp_path):
    rows = [
        view(1, datetime(2023, 1, 1) + timedelta(days))
        for days in (-1024, 0, 1024, 5000)
    ]
    end_dates = ["2023-01-07", "9999-12-31"]
    experiment_rows = [
        make_experiment(exp_id, "2023-01-01", end, 1, 2)
        for exp_id, end in enumerate(end_dates)
    ]
    units = experiments.user_ctr(
        spark, append_rows(tmp_path, feed_actions=rows, experiments=experiment_rows)
    )
    assert dict(units.select("experiment_id", "views").collect()) == {0: 1, 1: 3}


def test_date_partitions_between_experiments_are_pruned(spark, tmp_path):
    days = ["2023-01-01", "2023-01-05", "2023-01-09"]
    experiment_rows = [
        make_experiment(exp_id, day, day, 1, 2) for exp_id, day in enumerate(days[::2])
    ]
    source = append_rows(
        tmp_path / "in",
        feed_actions=[view(1, d) for d in days],
        experiments=experiment_rows,
    )
    writer = read_feed(spark, source).write.partitionBy("event_date")
    writer.parquet(f"{tmp_path}/feed_actions.parquet")
    (tmp_path / "experiments.parquet").symlink_to(f"{source}/experiments.parquet")
    # Add a deliberately corrupt file so the job fails if it scans this partition.
    (tmp_path / "feed_actions.parquet" / f"event_date={days[1]}" / "torn").write_bytes(
        b"no table"
    )
    assert experiments.user_ctr(spark, str(tmp_path)).count() == 2


def test_subsamples_are_unchanged_when_broadcast_is_disabled(spark, medium_tables):
    expected = comparisons.aa_pvalues(spark, medium_tables, replicates=250).toArrow()
    with nothing_is_small(spark):
        actual = comparisons.aa_pvalues(spark, medium_tables, replicates=250).toArrow()
    assert_same_table(actual, expected)


def test_sampled_positions_are_never_broadcast(spark, medium_tables):
    with mock.patch.object(joins, "fits_broadcast", return_value=False):
        plan = get_final_plan(
            comparisons.aa_pvalues(spark, medium_tables, replicates=250)
        )
    assert re.findall(r"(\w+Join) [^\n]*position", plan) == ["ShuffledHashJoin"]


@pytest.mark.parametrize(
    "setting, rows", [("1m", 2**16), ("2097152b", 2**17), ("-1", 2**14)]
)
def test_broadcast_threshold_is_read_from_session_config(spark, setting, rows):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", setting)
    ids = session.range(1)
    assert joins.fits_broadcast(ids, rows) and not joins.fits_broadcast(ids, rows + 1)


def test_cluster_requires_shared_checkpoint_dir():
    session = mock.Mock()
    session.sparkContext.master = "yarn"
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
    session.conf.get.return_value = "hdfs:///shared/"
    assert get_shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_lookup_join_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 7, id) AS key")
    lookup = materialize_counted(
        spark.range(20_000).selectExpr("id AS key", "-id AS negated")
    )
    with nothing_is_small(spark):
        joined = joins.lookup_join(skewed_df, lookup, "key").withColumn(
            "task", F.spark_partition_id()
        )
        actual = joined.toPandas()
    assert sorted(actual.id) == list(range(30_000))
    assert (actual.negated == -actual.key).equals(actual.key < 20_000)
    assert actual.task.value_counts().max() < 30_000 / 6


def test_graph_contraction_matches_reference_sql(spark, medium_tables):
    with nothing_is_small(spark):
        actual = clusters.conversation_clusters(read_messages(spark, medium_tables))
        assert_matches_sql(actual, users_sql.CONVERSATION_CLUSTERS, medium_tables)


def test_graph_contraction_converges_on_large_dataset(spark, large_tables):
    messages = read_messages(spark, large_tables)
    actual = (
        clusters.conversation_clusters(messages)
        .select("user_id", "cluster_id")
        .collect()
    )
    edges = set(
        map(
            tuple,
            messages.select("user_id", "receiver_id").dropna().distinct().collect(),
        )
    )
    mutual_edges = [(a, b) for a, b in edges if (b, a) in edges]
    min_labels = {user: user for user, _ in actual}
    while active_edges := [
        (a, b) for a, b in mutual_edges if min_labels[b] < min_labels[a]
    ]:
        for a, b in active_edges:
            min_labels[a] = min(min_labels[a], min_labels[min_labels[b]])
    assert dict(actual) == min_labels


def test_chain_and_star_graphs_converge_in_few_iterations(spark):
    chain = random.Random(0).sample(range(2000), 2000)
    edges = [*zip(chain, chain[1:]), *((-1, leaf) for leaf in range(5000, 6000))]
    graph = spark.createDataFrame(edges, "low long, high long")
    with mock.patch.object(
        clusters, "_leaders", wraps=clusters._leaders
    ) as leaders_spy:
        sizes = clusters.connected_components(graph).groupBy("label").count()
    assert sorted(row["count"] for row in sizes.collect()) == [1001, 2000]
    assert leaders_spy.call_count < 20


def test_plan_size_estimates_do_not_compound_across_iterations(spark):
    chain = spark.range(60).selectExpr("id AS low", "id + 1 AS high")
    estimates = []

    def record_size_and_materialize(df):
        estimates.append(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        return materialize_counted(df)

    with mock.patch.object(
        clusters, "materialize_counted", record_size_and_materialize
    ):
        assert (
            clusters.connected_components(chain).select("label").distinct().count() == 1
        )
    assert len(estimates) > 6 and max(estimates) < 2**64


def test_positions_are_contiguous_within_each_group(spark):
    df = spark.range(5000).selectExpr("id", "id < 4000 AS part")
    numbered = with_positions(df, ["part"], "id", max_groups=2).toPandas()
    for _, group in numbered.groupby("part"):
        assert sorted(group.position) == list(range(len(group)))


@pytest.mark.parametrize("places", [3, 1500])
def test_top_per_group_below_and_above_group_limit_threshold(spark, places):
    df = spark.range(10_000).selectExpr("id", "id % 2 AS part")
    top = top_per_group(df, ["part"], [F.asc("id")], places).toPandas()
    assert sorted(top.id) == list(range(2 * places))
    assert (top.place == top.id // 2 + 1).all()


@pytest.mark.parametrize(
    "job",
    [
        *(
            job
            for job in discover_jobs().values()
            if job.__module__ == experiments.__name__
        ),
        comparisons.linearization_report,
        comparisons.sample_exact,
        comparisons.ab_segment_tests,
        comparisons.experiment_sample_size,
        reports.kpi_report_by_segment,
        reports.rolling_active_users,
        slices.slices_cube_weekly,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_scans_feed_once_without_python_udfs_or_nested_loop_joins(
    spark, small_tables, job
):
    plan = get_final_plan(job(spark, small_tables))
    assert (
        len(re.findall(r"FileScan parquet \[user_id[^]]*(action|exp_group)", plan)) <= 1
    )
    assert not re.search("EvalPython|CartesianProduct|NestedLoopJoin", plan)
