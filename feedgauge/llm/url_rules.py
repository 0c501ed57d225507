"""Mine class association rules over URL tokens to identify pages that should be blocked.

FP-growth finds the itemsets that are frequent among blocked URLs and counts them across all
labelled URLs. An itemset is kept if it meets the support and confidence thresholds and has higher
confidence than its subsets (Liu, Hsu and Ma 1998). URLs are matched to rules through an inverted
index keyed by each rule's rarest token.

Conditional pattern bases are stored as rows of weighted paths, so no task holds a whole FP-tree,
and recursion stops at the maximum rule length. Spark's built-in FP-growth has no length limit: one
long, frequent URL would produce 2 ** length itemsets.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.actions import sum_columns
from feedgauge.functions.columns import ColumnOrName
from feedgauge.llm.addresses import url_host, url_path, url_query
from feedgauge.llm.frames import join_lookup
from feedgauge.plans.checkpoints import Counted, materialize, materialize_counted

# Minimum blocked URLs per rule. A relative threshold would miss small sites in a large corpus.
MIN_EXAMPLES = 3
MIN_CONFIDENCE = 0.9
MAX_RULE_TOKENS = 3

_TOKEN_PATTERN = r"\p{L}{1,40}"
_RULE_BYTES = 256


def tokenize_url(url: ColumnOrName) -> Column:
    """Return a URL's sorted distinct tokens, prefixed with ``host:``, ``path:`` or ``query:``."""

    def extract_tokens(prefix: str, part: Column) -> Column:
        words = F.regexp_extract_all(F.lower(part), F.lit(_TOKEN_PATTERN), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    parts = {"host": url_host(url), "path": url_path(url), "query": url_query(url)}
    return F.sort_array(
        F.array_distinct(F.concat(*[extract_tokens(*part) for part in parts.items()]))
    )


def join_matching_rules(df: DataFrame, rules: Counted) -> DataFrame:
    """Join each row to every ``rule`` whose ``items`` are a subset of the row's ``tokens``."""
    rule = F.struct(*rules.frame.drop("anchor").columns)
    rule_list = F.collect_list(rule).alias("listed")
    index = materialize_counted(rules.frame.groupBy("anchor").agg(rule_list))
    exploded = df.withColumn("anchor", F.explode("tokens"))
    return (
        join_lookup(
            exploded,
            index,
            "anchor",
            _RULE_BYTES * (1 + rules.rows // max(index.rows, 1)),
        )
        .withColumn("rule", F.explode("listed"))
        .filter("size(array_except(rule.items, tokens)) = 0")
        .drop("listed")
    )


def _build_conditional_bases(extended: DataFrame, extendable: Counted) -> DataFrame:
    """For each extendable pattern (``suffix``), collect more frequent co-occurring ``tokens``."""
    node = F.expr("struct(seen, token, pattern, seen - support AS clean)")
    return (
        join_lookup(extended, extendable, "pattern", _RULE_BYTES)
        .filter("seen IS NOT NULL")
        .groupBy("basket", "blocked", "labelled")
        .agg(F.sort_array(F.collect_list(node), asc=False).alias("path"))
        .select("*", F.posexplode("path").alias("depth", "node"))
        .filter("depth > 0")
        .withColumn("tokens", F.expr("slice(path.token, 1, depth)"))
        .groupBy(F.col("node.pattern").alias("suffix"), "node.clean", "tokens")
        .agg(*sum_columns("blocked", "labelled"))
    )


def _materialize_baskets(bases: DataFrame) -> DataFrame:
    return materialize(bases.withColumn("basket", F.monotonically_increasing_id()))


def _mine_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Find bounded-length itemsets in at least ``min_count`` blocked URLs, with their rarest token.

    A token that excludes none of an itemset's unblocked URLs cannot raise its confidence or that of
    any superset. These branches contain only redundant rules and are pruned.
    """
    bases = baskets.selectExpr("*", "string(NULL) AS suffix", "bigint(NULL) AS clean")
    counts_by_length = []
    while True:
        extended = bases.withColumn("token", F.explode("tokens")).drop("tokens")
        extended = extended.withColumn("pattern", F.concat_ws(" ", "suffix", "token"))
        counts = materialize(
            extended.groupBy("pattern", "clean")
            .agg(F.sum("blocked").alias("support"), F.sum("labelled").alias("seen"))
            .filter(F.col("support") >= min_count)
            .filter("clean IS NULL OR seen - support < clean")
            .drop("clean")
        )
        counts_by_length.append(counts)
        extendable = counts.filter("support < seen")
        if len(counts_by_length) == MAX_RULE_TOKENS or not (
            row_count := extendable.count()
        ):
            break
        bases = _materialize_baskets(
            _build_conditional_bases(extended, Counted(extendable, row_count))
        )
    return reduce(DataFrame.unionByName, counts_by_length).selectExpr(
        "sort_array(split(pattern, ' ')) AS items",
        "substring_index(pattern, ' ', 1) AS anchor",
        "support",
        "support / seen AS confidence",
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.0,
    min_confidence: float = MIN_CONFIDENCE,
) -> Counted:
    """Mine rules that predict the ``blocked`` label from the ``url`` column.

    Each rule has ``items``, an ``anchor`` (its index key), ``support`` (the number of matching
    blocked URLs) and ``confidence``. Rows with a null label are ignored, duplicate rows are counted
    separately, and too few blocked URLs yield no rules. The minimum support is ``MIN_EXAMPLES`` or
    the ``min_support`` fraction of all labelled URLs, whichever is greater.
    """
    baskets = _materialize_baskets(
        labelled_urls.select(tokenize_url("url").alias("tokens"), "blocked")
        .filter("blocked IS NOT NULL")
        .groupBy("tokens")
        .agg(F.count_if("blocked").alias("blocked"), F.count("*").alias("labelled"))
    )
    totals = baskets.agg(*sum_columns("labelled")).first()
    min_count = max(MIN_EXAMPLES, math.ceil(min_support * totals.labelled))
    candidates = _mine_frequent_itemsets(baskets, min_count)
    strong_rules = materialize_counted(
        candidates.filter(F.col("confidence") >= min_confidence)
    )
    redundant_rules = (
        join_matching_rules(
            strong_rules.frame.selectExpr("items AS tokens", "confidence"), strong_rules
        )
        .filter("size(rule.items) < size(tokens) AND rule.confidence >= confidence")
        .selectExpr("tokens AS items")
    )
    return materialize_counted(
        strong_rules.frame.join(redundant_rules, "items", "anti")
    )
