"""Classify URLs using an allow/block list of hosts and paths, falling back to mined rules."""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.columns import ColumnOrName
from feedgauge.llm.addresses import url_host, url_path
from feedgauge.llm.frames import join_lookup, let, unwrap_columns, wrap_columns
from feedgauge.llm.url_rules import join_matching_rules, tokenize_url
from feedgauge.plans.checkpoints import Counted, materialize_counted

ALLOW, BLOCK = "allow", "block"


class UrlListEntry(NamedTuple):
    """An allow or block verdict for paths starting with ``path`` on a host and its subdomains."""

    verdict: str
    host: str
    path: str


def match_list_entry(url: ColumnOrName, list_entries: Sequence[UrlListEntry]) -> Column:
    """Return the longest entry matching a URL, or null if none does. Block entries win ties."""
    sorted_entries = sorted(
        list_entries,
        key=lambda entry: (-len(entry.host + entry.path), entry.verdict != BLOCK),
    )
    entries = F.from_json(
        F.lit(json.dumps([entry._asdict() for entry in sorted_entries])),
        "array<struct<verdict: string, host: string, path: string>>",
    )

    def matches_url(entry: Column, parts: Column) -> Column:
        in_domain = parts["host"].endswith(F.concat(F.lit("."), entry["host"]))
        return in_domain & parts["path"].startswith(entry["path"])

    dotted_host = F.concat(F.lit("."), url_host(url))
    url_parts = F.struct(dotted_host.alias("host"), url_path(url).alias("path"))
    return let(
        url_parts,
        lambda parts: F.get(
            F.filter(entries, lambda entry: matches_url(entry, parts)), 0
        ),
    )


def label_by_host_words(pages_df: DataFrame, blocked_words: Sequence[str]) -> DataFrame:
    """Weakly label unreviewed URLs as ``blocked`` if the host contains one of ``blocked_words``."""
    blocked_tokens = F.lit([f"host:{word}" for word in blocked_words]).cast(
        "array<string>"
    )
    return pages_df.select(
        "url", F.arrays_overlap(tokenize_url("url"), blocked_tokens).alias("blocked")
    )


def classify_urls(
    pages_df: DataFrame, list_entries: Sequence[UrlListEntry], mined_rules: Counted
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, matching list ``rule``, ``verdict`` and ``mined_rule``.

    A matching list entry takes precedence. Otherwise the URL is blocked if a mined rule matches, and
    ``mined_rule`` holds the items of the highest-confidence rule, with ties broken by support and
    then by item order. A null URL, or one without ``://``, has an empty host and path and is
    allowed. Duplicate rows are preserved, empty input yields empty output, and existing columns with
    the same names as the outputs are replaced.
    """
    parsed_df = wrap_columns(
        pages_df,
        entry=match_list_entry("url", list_entries),
        tokens=tokenize_url("url"),
    )
    parsed_df = parsed_df.withColumn("basket", F.xxhash64("tokens"))
    best_rules = materialize_counted(
        join_matching_rules(
            parsed_df.filter("entry IS NULL").select("basket", "tokens").distinct(),
            mined_rules,
        )
        .groupBy("basket")
        .agg(
            F.expr(
                "min(struct(-rule.confidence, -rule.support, rule.items)).items AS mined"
            )
        )
    )
    mined_rule = F.when(F.isnull("entry"), F.col("mined"))
    return unwrap_columns(
        join_lookup(parsed_df, best_rules, "basket", row_bytes=256),
        host=url_host("row.url"),
        path=url_path("row.url"),
        rule=F.concat("entry.host", "entry.path"),
        verdict=F.coalesce(
            "entry.verdict", F.when(mined_rule.isNull(), ALLOW).otherwise(BLOCK)
        ),
        mined_rule=mined_rule,
    )
