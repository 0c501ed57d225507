"""Exact set similarity join using a token-group matrix (Li, Yu and Koudas 2021).

Similar sets are partitioned into groups of bounded size, and the matrix records each group's token
union. A set's overlap with the union is an upper bound on its overlap with any member, so a group is
searched only for queries whose bound reaches the threshold. Pruning has two steps. First, a prefix
filter looks up the query's rarest tokens in the matrix, since a group with none of them cannot reach
the threshold. The query is then compared with the full union of each remaining group.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.hashing import shard
from feedgauge.llm.arrays import (
    split_by_weight,
    find_equal_runs,
    flatten_list_array,
    lengths_to_run_ids,
    concat_ranges,
    lengths_to_offsets,
)
from feedgauge.llm.frames import join_lookup, with_join_hint, with_global_position
from feedgauge.llm.links import LINK_COUNTS_SCHEMA, LinkAccumulator
from feedgauge.plans.checkpoints import Counted, materialize_counted

# Maximum sets per group for sets of up to 512 tokens; one eighth of this up to 4,096, and so on.
SETS_PER_GROUP = 1024

_SMALL_SET = 512
_TIER_STEP = 8
_TIERS = 16
# Each matrix column is split into bands whose groups contain about this many sets in total.
_SETS_PER_BAND = 2**19
# Query load per task, measured in full groups.
_QUERY_GROUPS = 4
_TOKENS_PER_BATCH = 2**17
# Columns with more postings than this use dense matrix multiplication instead of posting lists.
_DENSE_POSTINGS_THRESHOLD = 32


class _GroupIndex:
    """Inverted index from each token in a group's union to the members that contain it."""

    def __init__(self, tokens: np.ndarray, lengths: np.ndarray):
        order = np.argsort(tokens)
        self._members = len(lengths)
        self._holders = lengths_to_run_ids(lengths)[order]
        self._starts, self._counts = find_equal_runs(tokens[order])
        self.union = tokens[order[self._starts]]
        self._dense = np.flatnonzero(self._counts > _DENSE_POSTINGS_THRESHOLD)
        self._matrix = np.zeros((len(self._dense), self._members), np.float32)
        self._matrix[
            lengths_to_run_ids(self._counts[self._dense]), self._holders_of(self._dense)
        ] = 1

    def _holders_of(self, columns: np.ndarray) -> np.ndarray:
        return self._holders[
            concat_ranges(self._starts[columns], self._counts[columns])
        ]

    def find(
        self, tokens: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query index and column index of each query token found in the union."""
        columns = np.minimum(np.searchsorted(self.union, tokens), len(self.union) - 1)
        in_union = self.union[columns] == tokens
        return lengths_to_run_ids(lengths)[in_union], columns[in_union]

    def overlaps(
        self, query_indices: np.ndarray, columns: np.ndarray, num_queries: int
    ) -> np.ndarray:
        """Return the intersection size of every query-member pair."""
        is_dense = self._counts[columns] > _DENSE_POSTINGS_THRESHOLD
        query_matrix = np.zeros((num_queries, len(self._dense)), np.float32)
        query_matrix[
            query_indices[is_dense], np.searchsorted(self._dense, columns[is_dense])
        ] = 1
        query_indices = query_indices[~is_dense]
        columns = columns[~is_dense]
        flat_indices = np.repeat(
            query_indices * self._members, self._counts[columns]
        ) + self._holders_of(columns)
        sparse_overlaps = np.bincount(
            flat_indices, minlength=num_queries * self._members
        )
        return sparse_overlaps.reshape(num_queries, self._members) + (
            query_matrix @ self._matrix
        ).astype(np.int64)


def _search_group(sets: pa.Table, threshold: Fraction, with_members: bool) -> pa.Table:
    """Match queries from other groups to this group's members, plus a self-join if ``with_members``."""
    sets = sets.sort_by("visits")
    num_members = len(sets) - int(sets["visits"].to_numpy().sum())
    (tokens, lengths), sizes = (
        flatten_list_array(sets["tokens"]),
        sets["size"].to_numpy(),
    )
    offsets = lengths_to_offsets(lengths)
    first_query = 0 if with_members else num_members
    index = _GroupIndex(tokens[: offsets[num_members]], lengths[:num_members])
    accumulator = LinkAccumulator(sets["id"].to_numpy(), sets["copies"].to_numpy())
    numerator = threshold.numerator
    denominator = threshold.denominator
    for batch_range in split_by_weight(
        np.maximum(lengths[first_query:], _SMALL_SET), _TOKENS_PER_BATCH
    ):
        start = first_query + batch_range[0]
        end = first_query + batch_range[1]
        query_indices, columns = index.find(
            tokens[offsets[start] : offsets[end]], lengths[start:end]
        )
        is_candidate = (
            denominator * np.bincount(query_indices, minlength=end - start)
            >= numerator * sizes[start:end]
        )
        candidates = start + np.flatnonzero(is_candidate)
        token_mask = is_candidate[query_indices]
        overlaps = index.overlaps(
            lengths_to_offsets(is_candidate)[query_indices[token_mask]],
            columns[token_mask],
            len(candidates),
        )
        is_link = denominator * overlaps >= numerator * (
            sizes[candidates, None] + sizes[:num_members] - overlaps
        )
        left, right = np.nonzero(
            is_link & (candidates[:, None] > np.arange(num_members))
        )
        accumulator.add(candidates[left], right)
    return accumulator.rows()


def _partition_sets(sets_df: DataFrame, sets_per_group: int) -> Counted:
    """Sort sets so that similar ones are adjacent, then split them into consecutive groups."""
    tier = F.greatest(
        F.ceil(F.log(float(_TIER_STEP), F.col("size") / _SMALL_SET)), F.lit(0)
    )
    tiered_df = sets_df.withColumns(
        {"tier": tier, "frequency": F.expr("frequency DIV 8")}
    )
    ordered_df, num_sets = with_global_position(
        tiered_df, "tier", "frequency", "family", "size", "id"
    )
    capacity = F.ceil(sets_per_group / F.pow(float(_TIER_STEP), "tier"))
    group_start = F.col("position") - F.col("position") % capacity
    return Counted(
        ordered_df.withColumn("group", group_start * _TIERS + F.col("tier")), num_sets
    )


def _compute_token_unions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group_ids = batch["group"].to_numpy()
        for start, count in zip(*find_equal_runs(group_ids)):
            members = batch.slice(start, count).sort_by("size")
            tokens, lengths = flatten_list_array(members["tokens"])
            first_indices = np.sort(np.unique(tokens, return_index=True)[1])
            min_sizes = np.repeat(members["size"].to_numpy(), lengths)[first_indices]
            group_column = np.full(len(first_indices), group_ids[start])
            yield pa.record_batch(
                {
                    "token": tokens[first_indices],
                    "group": group_column,
                    "shortest": min_sizes,
                }
            )


def build_token_group_matrix(grouped_sets: Counted) -> DataFrame:
    """For each ``token`` and ``band``, list the groups and their minimum set size with that token."""
    return (
        grouped_sets.frame.select("group", "size", "tokens")
        .mapInArrow(_compute_token_unions, "token long, group long, shortest long")
        .repartition("token")
        .groupBy(
            "token",
            shard(math.ceil(grouped_sets.rows / _SETS_PER_BAND) or 1, "group").alias(
                "band"
            ),
        )
        .agg(F.collect_list(F.struct("group", "shortest")).alias("cells"))
    )


def _find_candidate_groups(grouped_sets: Counted, threshold: Fraction) -> Counted:
    """Find earlier groups that may hold a match for each set; later ones are covered by symmetry."""
    candidate_predicate = (
        "cell.group < home AND "
        f"{threshold.numerator} * cell.shortest <= {threshold.denominator} * size"
    )
    return materialize_counted(
        grouped_sets.frame.selectExpr(
            "id",
            "size",
            "group AS home",
            "explode(slice(tokens, 1, int(probes))) AS token",
        )
        .join(build_token_group_matrix(grouped_sets).hint("merge"), "token")
        .selectExpr(
            "id",
            "size",
            "band",
            f"filter(cells, cell -> {candidate_predicate}).group AS groups",
        )
        .filter("size(groups) > 0")
        .groupBy("id", "size", "band")
        .agg(F.array_distinct(F.flatten(F.collect_set("groups"))).alias("groups"))
        .select("id", "size", F.explode("groups").alias("group"))
    )


def join_similar_sets(
    sets_df: DataFrame, threshold: Fraction, sets_per_group: int = SETS_PER_GROUP
) -> DataFrame:
    """Count links in ``find_candidate_sets`` output with Jaccard similarity >= ``threshold``.

    To handle skew, a group with many queries is replicated across several tasks, each of which
    processes a subset of the queries.
    """
    grouped_sets = _partition_sets(sets_df, sets_per_group)
    candidates = _find_candidate_groups(grouped_sets, threshold)
    query_load = F.sum(F.greatest("size", F.lit(_SMALL_SET))) / (
        _QUERY_GROUPS * sets_per_group * _SMALL_SET
    )
    skewed_groups = materialize_counted(
        candidates.frame.groupBy("group")
        .agg(F.ceil(query_load).alias("parts"))
        .filter("parts > 1")
    )
    members_df = grouped_sets.frame.select("group", "id", "size", "copies", "tokens")
    candidates_df = with_join_hint(
        Counted(candidates.frame.select("id", "group"), candidates.rows), row_bytes=24
    )
    combined_df = members_df.withColumn("visits", F.lit(False)).unionByName(
        members_df.drop("group")
        .join(candidates_df, "id")
        .withColumn("visits", F.lit(True))
    )
    salt_expr = "if(visits, array(pmod(xxhash64(id), parts)), sequence(0, parts - 1))"

    def search_salted_group(key: tuple, table: pa.Table) -> pa.Table:
        return _search_group(table, threshold, with_members=key[1].as_py() == 0)

    return (
        join_lookup(combined_df, skewed_groups, "group", row_bytes=24)
        .fillna({"parts": 1})
        .withColumn("part", F.explode(F.expr(salt_expr)))
        .groupBy("group", "part")
        .applyInArrow(search_salted_group, LINK_COUNTS_SCHEMA)
    )
