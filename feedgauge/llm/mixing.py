"""Mix sources to target weights with hash-threshold histograms.

Each source's target is split into full passes and a remainder. The remainder is filled by sampling
documents whose hash is below a threshold. To find the threshold, sizes are summed by source and
hash prefix, and only the bucket where the cumulative sum crosses the remainder is refined with
more bits, until it holds one document. Documents are never sorted, and samples are nested: with
the same seed, a larger budget includes everything selected by a smaller one.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.columns import ColumnOrName, as_column
from feedgauge.functions.hashing import seeded_hash
from feedgauge.llm.frames import (
    join_lookup,
    with_global_position,
    unwrap_columns,
    wrap_columns,
)
from feedgauge.plans.checkpoints import Counted, materialize, materialize_counted

Weights = Mapping[str | None, float] | Sequence[float]

BUCKET_BITS = 12

_HASH_BITS = 60


def _get_source_weight(weights: Weights) -> Column:
    """Look up a source's weight by name (for a mapping) or by ``position`` (for a sequence)."""
    if (
        min(weights.values() if isinstance(weights, Mapping) else weights, default=-1)
        < 0
    ):
        raise ValueError("Give at least one weight, and no negative one")
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(name), w) for name, w in weights.items()
        ]
        return F.coalesce(*cases, F.lit(0)).cast("double")
    weight_idx = (F.col("position") % len(weights)).cast("int")
    return F.lit([float(weight) for weight in weights])[weight_idx]


def _compute_budget_per_weight(
    sources: DataFrame, volume: float, limit: Column
) -> float:
    """Compute the budget per unit of weight after redistributing the excess from capped sources.

    Each iteration caps the sources that reach their limit and redistributes the remaining budget.
    This is Newton's method on a concave piecewise linear function, so it converges exactly in a
    few steps. The driver collects only one row per distinct weight, regardless of source count.
    """
    unit_budget, weight = 0.0, F.col("weight")
    while True:
        is_capped = (weight > 0) & (limit <= weight * unit_budget)
        totals = (
            sources.groupBy("weight")
            .agg(
                F.sum("source_size").alias("size"),
                F.sum(F.when(is_capped, limit).otherwise(0)).alias("given"),
                F.count_if(~is_capped).alias("open"),
            )
            .collect()
        )
        remaining_budget = volume * sum(row.size for row in totals) - sum(
            row.given for row in totals
        )
        remaining_weight = math.fsum(row.weight * row.open for row in totals)
        if not remaining_weight or remaining_budget / remaining_weight <= unit_budget:
            return unit_budget
        unit_budget = remaining_budget / remaining_weight


def _compute_targets(
    sources: DataFrame, weight: Column, volume: float, max_passes: int
) -> Counted:
    """Compute each source's ``target``, split into full ``passes`` and a remainder (``wanted``)."""
    ranked, num_sources = with_global_position(
        sources, F.col("source").asc_nulls_last()
    )
    weighted = ranked.withColumn("weight", weight)
    limit = F.col("source_size") * max_passes
    allocation = F.col("weight") * _compute_budget_per_weight(weighted, volume, limit)
    targets = (
        weighted.select(
            "key", "source_size", F.least(limit, allocation).alias("target")
        )
        .withColumn("goal", F.round("target").cast("long"))
        .selectExpr(
            "* EXCEPT (goal)",
            "goal DIV greatest(source_size, 1) AS passes",
            "goal % greatest(source_size, 1) AS wanted",
        )
    )
    return Counted(targets, num_sources)


def _compute_hash_thresholds(df: DataFrame, bucket_bits: int) -> DataFrame:
    """Find the hash threshold per source that brings the sampled size closest to ``wanted``."""
    cumulative_size = F.sum("size").over(Window.partitionBy("key").orderBy("bucket"))
    for shift in [*range(_HASH_BITS - bucket_bits, 0, -bucket_bits), 0]:
        bucket = F.shiftright("hash", shift)
        boundary = materialize_counted(
            df.groupBy("key", "wanted", bucket.alias("bucket"))
            .agg(
                *map(
                    F.expr,
                    ("sum(size) AS size", "min(hash) AS low", "max(hash) AS top"),
                )
            )
            .withColumn("wanted", F.col("wanted") - (cumulative_size - F.col("size")))
            .filter("wanted >= 0 AND wanted < size")
        )
        if boundary.frame.filter("low < top").isEmpty():
            break
        boundary_lookup = Counted(
            boundary.frame.select("key", "bucket", "wanted"), boundary.rows
        )
        joined = join_lookup(df.select("key", "hash", "size"), boundary_lookup, "key")
        df = materialize(joined.filter(bucket == F.col("bucket")).drop("bucket"))
    return boundary.frame.selectExpr(
        "key", "low + int(2 * wanted >= size) AS threshold"
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    size: ColumnOrName,
    volume: float = 1.0,
    max_passes: int = 1,
    seed: int = 0,
    bucket_bits: int = BUCKET_BITS,
) -> DataFrame:
    """Add each document's number of ``copies`` in the mix, plus ``source_size`` and ``target``.

    The budget is ``volume`` times the total size. ``weights`` is either a mapping from source to
    weight, defaulting to 0, or a sequence assigned round-robin to sources in code point order,
    nulls last. Targets are capped at ``max_passes`` times the source size, and the excess is
    redistributed by weight. Documents are never split, so a source deviates from its rounded
    target by at most half a document.

    A null ``source`` is treated as a separate source. Documents with a null or non-positive size
    get zero copies. Rows with the same source and ``doc_id``, including null, are counted
    individually but sampled together. Empty input yields empty output, and input columns with the
    same names as the outputs are overwritten.
    """
    weight = _get_source_weight(weights)
    keyed = wrap_columns(
        documents,
        source="source",
        key=F.xxhash64("source", F.isnull("source")),
        hash=F.shiftrightunsigned(seeded_hash(seed, "doc_id"), 64 - _HASH_BITS),
        size=F.greatest(as_column(size).cast("long"), F.lit(0)),
    )
    doc_sizes = materialize(keyed.drop("row"))
    sources = doc_sizes.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    targets = _compute_targets(sources, weight, volume, max_passes)
    thresholds = _compute_hash_thresholds(
        join_lookup(doc_sizes, targets, "key").filter("size > 0"), bucket_bits
    )
    plan = Counted(targets.frame.join(thresholds, "key", "left"), targets.rows)
    copies = F.expr("int(if(size > 0, passes + int(hash < threshold), 0))")
    return unwrap_columns(
        join_lookup(keyed, plan, "key"),
        source_size="source_size",
        target="target",
        copies=copies,
    )


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index."""
    return df.filter("copies > 0").withColumn(
        "copy", F.expr("explode(sequence(0, copies - 1))")
    )
