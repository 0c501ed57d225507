"""Aggregate per-block similarity links into one row per item with its component and link count.

Exact duplicates are collapsed before the join, and each join task emits a link count and a
spanning tree edge per item instead of pairs. This avoids O(n^2) rows for n similar items.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.frames import join_lookup
from feedgauge.operators.clusters import connected_components
from feedgauge.plans.checkpoints import Counted, materialize, materialize_counted

LINK_COUNTS_SCHEMA = "id long, root long, links long"


class LinkAccumulator:
    """Track link counts and union-find roots within one task.

    ``copies`` is the number of identical records that each item represents.
    """

    def __init__(self, ids: np.ndarray, copies: np.ndarray):
        self._ids, self._copies = ids, copies
        self._links = np.zeros(len(ids), np.int64)
        self._root = np.arange(len(ids))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between the items at these indices. Each link must be added only once."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        while (roots_differ := self._root[left] != self._root[right]).any():
            left = self._root[left[roots_differ]]
            right = self._root[right[roots_differ]]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while (self._root != self._root[self._root]).any():
                self._root = self._root[self._root]

    def rows(self) -> pa.Table:
        """Return each linked item with its link count and ``root``, the smallest reachable ID."""
        min_ids = self._ids.copy()
        np.minimum.at(min_ids, self._root, self._ids)
        table = pa.table(
            {"id": self._ids, "root": min_ids[self._root], "links": self._links}
        )
        return table.filter(pa.array(self._links > 0))


def group_exact_duplicates(items: DataFrame) -> DataFrame:
    """Replace ``fingerprint`` with its group's smallest ID (``first``) and size (``copies``).

    Items with a null fingerprint are treated as unique. ``items`` is scanned twice.
    """
    duplicate_groups = materialize_counted(
        items.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return materialize(
        join_lookup(items, duplicate_groups, "fingerprint", row_bytes=72)
        .withColumns(
            {
                "first": F.coalesce("first", "id"),
                "copies": F.coalesce("copies", F.lit(1)),
            }
        )
        .drop("fingerprint")
    )


def _find_min_roots(root_edges: Counted) -> Counted:
    """Map each ``root`` in ``root_edges`` to the ``smallest`` root in its connected component."""
    components = connected_components(root_edges.frame)
    max_rows = 2 * root_edges.rows
    min_roots = components.groupBy("label").agg(F.min("node").alias("smallest"))
    joined = join_lookup(components, Counted(min_roots, max_rows), "label")
    return Counted(joined.selectExpr("node AS root", "smallest"), max_rows)


def assign_components(items: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to items, using the link counts of their ``first`` IDs.

    Each item takes the smallest root assigned by any task and adds edges to its other roots.
    Connected components runs only on those edges, so iterations do not grow with group size.
    """
    link_counts = materialize(link_counts.withColumnRenamed("id", "first"))
    link_totals = materialize_counted(
        link_counts.groupBy("first").agg(
            F.sum("links").alias("links"), F.min("root").alias("root")
        )
    )
    root_edges = materialize_counted(
        join_lookup(
            link_counts.selectExpr("first", "root AS high"), link_totals, "first"
        )
        .selectExpr("root AS low", "high")
        .filter("low != high")
        .distinct()
    )
    components = link_totals.frame
    if root_edges.rows:
        components = join_lookup(
            components, _find_min_roots(root_edges), "root"
        ).selectExpr("first", "links", "coalesce(smallest, root) AS root")
    return join_lookup(
        items, Counted(components, link_totals.rows), "first"
    ).withColumns(
        {
            "n_links": F.zeroifnull("links") + F.col("copies") - 1,
            "component_id": F.coalesce("root", "first"),
        }
    )
