"""Clusters of users who are linked by two-way conversations."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.hashing import seeded_hash
from feedgauge.plans.checkpoints import Counted, materialize, materialize_counted
from feedgauge.plans.joins import lookup_join

# Use at most one task per this many links, so the small final iterations have little overhead.
_LINKS_PER_TASK = 10_000


def _symmetrize_links(links: DataFrame, *extra_cols: str) -> DataFrame:
    return links.selectExpr(
        "stack(2, low, high, high, low) AS (node, neighbour)", *extra_cols
    )


def _leaders(links: DataFrame, seed: int) -> DataFrame:
    """Label each node with its leader: the first of itself and its neighbours in seeded order.

    Seed 0 orders by id, which contracts any clique, or any star centred on its smallest node, in
    one iteration. Other seeds give a pseudorandom order.
    """

    def priority(column: str):
        return seeded_hash(seed, column) if seed else F.col(column)

    node_if_first = F.when(priority("node") < priority("neighbour"), F.col("node"))
    return (
        _symmetrize_links(links)
        .withColumn("label", node_if_first.otherwise(F.col("neighbour")))
        .groupBy("node")
        .agg(F.min_by("label", priority("label")).alias("label"))
    )


def _relabel(rows: DataFrame, column: str, labels: Counted) -> DataFrame:
    """Replace the node ids in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    joined = lookup_join(rows, labels.renamed(node=column, label="new_label"), column)
    return joined.withColumn(column, F.coalesce("new_label", column)).drop("new_label")


def _contract_graph(links: DataFrame, seed: int) -> tuple[Counted, Counted]:
    """Run one contraction iteration, returning each node's leader and the links between leaders.

    The links are cached so that Spark plans with their actual size. A checkpoint inherits its
    plan's size estimate, which the two joins cube; after a dozen iterations the estimate would have
    millions of digits, and computing it would take longer than processing the data.
    """
    cached_links = links.select("low", "high").persist()
    try:
        num_partitions = math.ceil(cached_links.count() / _LINKS_PER_TASK) or 1
        leaders = materialize_counted(
            _leaders(cached_links, seed).coalesce(num_partitions)
        )
        contracted_links = _relabel(
            _relabel(cached_links, "low", leaders), "high", leaders
        )
        return leaders, materialize_counted(
            contracted_links.filter("low != high")
            .selectExpr("least(low, high) AS low", "greatest(low, high) AS high")
            .distinct()
            .coalesce(num_partitions)
        )
    finally:
        cached_links.unpersist()


def connected_components(links: DataFrame) -> DataFrame:
    """Assign each ``node`` in the ``(low, high)`` links a ``label`` identifying its component.

    Each iteration merges every node into a leader. Random leaders shrink any graph by a constant
    factor, so even a long chain takes a logarithmic number of iterations (randomized contraction,
    Bögeholz et al. 2020). The final labels are then propagated back through the iterations.
    """
    leader_stack, num_links = [], None
    while num_links != 0:
        leaders, (links, num_links) = _contract_graph(links, seed=len(leader_stack))
        leader_stack.append(leaders)
    labels = leader_stack.pop()
    for leaders in reversed(leader_stack):
        labels = Counted(
            materialize(_relabel(leaders.frame, "label", labels)), leaders.rows
        )
    return labels.frame


def conversation_clusters(messages: DataFrame) -> DataFrame:
    """Return the cluster id, cluster size and direct link count of every sender and receiver."""
    id_cols = ["user_id", "receiver_id"]
    is_reciprocal = F.expr("any(user_id < receiver_id) AND any(user_id > receiver_id)")
    pairs = materialize(
        messages.dropna("all", subset=id_cols)
        .groupBy(F.least(*id_cols).alias("low"), F.greatest(*id_cols).alias("high"))
        .agg(is_reciprocal.alias("linked"))
    )
    labels = connected_components(pairs.filter("linked").drop("linked"))
    members = materialize(
        _symmetrize_links(pairs, "linked")
        .unionByName(labels, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.coalesce(F.max("label"), F.col("node")).alias("label"),
            F.count_if("linked").alias("partners"),
        )
    )
    clusters = materialize_counted(
        members.filter("partners > 0")
        .groupBy("label")
        .agg(F.min("node").alias("smallest"), F.count("*").alias("size"))
    )
    return lookup_join(members, clusters, "label").selectExpr(
        "node AS user_id",
        "coalesce(smallest, node) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
        "partners",
    )
