"""Identify languages by Bayesian fusion of text likelihoods and source metadata.

The posterior is the product of the text likelihood, the likelihood of the language declared in
the markup, and a per-host prior. The prior is the language distribution of the host's other rows,
smoothed hierarchically: host toward domain, domain toward suffix, and suffix toward the corpus
distribution with the suffix's national language boosted. The text likelihood dominates for long
texts, while the metadata decides for short ones.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.columns import ColumnOrName
from feedgauge.llm.addresses import host_domain, host_suffix
from feedgauge.llm.frames import join_lookup, let, unwrap_columns, wrap_columns
from feedgauge.llm.language_model import UNKNOWN, LanguageModel
from feedgauge.plans.checkpoints import Counted, materialize_counted

# Probability that a declared language is correct.
DECLARED_ACCURACY = 0.85
# Prior odds multiplier for a country suffix's language, before any of its pages are observed.
SUFFIX_ODDS = 10.0
# Pseudo-count, in rows, that each level of the prior gives to its parent level.
SMOOTHING = 5.0
MIN_CONFIDENCE = 0.5

# Country-code TLDs, keyed by the majority language of their pages.
NATIONAL_SUFFIXES = {
    "de": ("at", "ch", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})\b"""
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
)


def declared_language(html: ColumnOrName) -> Column:
    """Extract the ``<html lang>`` code without its region, or an empty string if it is missing."""
    return F.lower(F.regexp_extract(html, _HTML_LANG_PATTERN, 1))


def visible_text(html: ColumnOrName) -> Column:
    """Strip tags, scripts, styles, comments and character references from HTML."""
    return F.regexp_replace(html, _MARKUP_PATTERN, " ")


def _normalize(weights: Column) -> Column:
    return let(
        weights,
        lambda arr: F.aggregate(
            arr,
            F.lit(0.0),
            lambda a, b: a + b,
            lambda total: F.transform(arr, lambda w: w / total),
        ),
    )


def _multiply_and_normalize(left: Column, right: Column) -> Column:
    return _normalize(F.zip_with(left, right, lambda a, b: a * b))


def _compute_row_posterior(
    log_likelihoods: Column, declared: Column, classes: Sequence[str]
) -> Column:
    """Compute the posterior from a row's text and declared language only; null without text."""
    bonus = math.log(
        DECLARED_ACCURACY / (1 - DECLARED_ACCURACY) * max(len(classes) - 1, 1)
    )
    scores = F.zip_with(
        log_likelihoods,
        F.lit(list(classes)),
        lambda score, lang: score + F.when(lang == declared, bonus).otherwise(0.0),
    )
    return _normalize(
        let(
            scores,
            lambda arr: F.transform(arr, lambda score: F.exp(score - F.array_max(arr))),
        )
    )


def _aggregate_votes(votes: DataFrame, num_classes: int) -> tuple[Counted, list[float]]:
    """Return a per-host lookup of host, domain and suffix vote totals, and the corpus totals."""

    def sum_votes(column: str) -> Column:
        return F.array(
            *[F.zeroifnull(F.sum(F.col(column)[idx])) for idx in range(num_classes)]
        )

    def aggregate_level(df: DataFrame, column: str, *keys: str) -> Counted:
        return materialize_counted(
            df.groupBy(*keys).agg(sum_votes(column).alias(f"{keys[-1]}_mix"))
        )

    hosts = aggregate_level(votes, "vote", "suffix", "domain", "host")
    domains = aggregate_level(hosts.frame, "host_mix", "suffix", "domain")
    suffixes = aggregate_level(domains.frame, "domain_mix", "suffix")
    row_bytes = 64 + 16 * num_classes
    parent_totals = join_lookup(domains.frame, suffixes, "suffix", row_bytes).drop(
        "suffix"
    )
    host_totals = join_lookup(
        hosts.frame.drop("suffix"),
        Counted(parent_totals, domains.rows),
        "domain",
        row_bytes,
    )
    corpus_totals = suffixes.frame.agg(sum_votes("suffix_mix")).first()[0]
    return Counted(host_totals.drop("domain"), hosts.rows), corpus_totals


def _compute_prior(corpus_totals: Sequence[float], classes: Sequence[str]) -> Column:
    suffix_matches = [
        F.col("country").isin(*NATIONAL_SUFFIXES.get(lang, ())) for lang in classes
    ]
    boost = F.array(
        *[F.when(is_match, SUFFIX_ODDS).otherwise(1.0) for is_match in suffix_matches]
    )
    prior = _multiply_and_normalize(
        F.lit([total + 1 for total in corpus_totals]), boost
    )
    for level in ("suffix_mix", "domain_mix", "host_mix"):
        other_votes = F.zip_with(
            level, "vote", lambda total, vote: F.greatest(total - vote, F.lit(0.0))
        )
        prior = _normalize(
            F.zip_with(other_votes, prior, lambda n, parent: n + SMOOTHING * parent)
        )
    return prior


def fuse_evidence(
    df: DataFrame,
    classes: Sequence[str],
    log_likelihoods: ColumnOrName,
    host: ColumnOrName,
    declared: ColumnOrName | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Add each row's most probable ``language``, its ``confidence`` and an ``accepted`` flag.

    ``log_likelihoods`` must come from a ``LanguageModel`` with the same ``classes``. A row is
    accepted if its language is known and has a posterior of at least ``min_confidence``. Text that
    matches no known language is labelled ``und``. Text that is null, empty or has no letters is
    labelled ``und`` with confidence 0. Ties are broken by language name.

    A null or unknown declared language is ignored, and rows without a host are grouped as one
    host. Duplicate rows each count toward their host's prior. Empty input yields empty output, and
    input columns with the same names as the outputs are overwritten. ``df`` is scanned twice.
    """
    host = F.coalesce(host, F.lit(""))
    votes = wrap_columns(
        df,
        scores=log_likelihoods,
        declared=F.lit("") if declared is None else declared,
        country=host_suffix(host),
        suffix=F.xxhash64(host_suffix(host)),
        domain=F.xxhash64(host_suffix(host), host_domain(host)),
        host=F.xxhash64(host),
    ).withColumn(
        "vote", _compute_row_posterior(F.col("scores"), F.col("declared"), classes)
    )
    host_totals, corpus_totals = _aggregate_votes(votes, len(classes))
    fused = join_lookup(
        votes, host_totals, "host", row_bytes=96 + 24 * len(classes)
    ).withColumn(
        "posterior",
        F.explode(
            F.array(
                _multiply_and_normalize(
                    F.col("vote"), _compute_prior(corpus_totals, classes)
                )
            )
        ),
    )
    confidence = F.array_max("posterior")
    best_idx = F.array_position("posterior", confidence).cast("int") - 1
    language = F.coalesce(F.get(F.lit(list(classes)), best_idx), F.lit(UNKNOWN))
    return unwrap_columns(
        fused,
        language=language,
        confidence=F.zeroifnull(confidence),
        accepted=(language != UNKNOWN) & (confidence >= min_confidence),
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Keep the accepted documents in ``languages``, which defaults to all known languages.

    A document's ``source`` is used as its host. The input ``lang`` is not used as evidence and is
    overwritten with the identified language.
    """
    identified = fuse_evidence(
        wrap_columns(documents, text="text", source="source"),
        model.classes,
        model.log_likelihoods("text"),
        host="source",
        min_confidence=min_confidence,
    )
    is_requested = F.col("language").isin(
        list(model.languages if languages is None else languages)
    )
    filtered = identified.filter(F.col("accepted") & is_requested)
    return unwrap_columns(
        filtered.withColumn("row", F.col("row").withField("lang", F.col("language")))
    )
