"""Replace PII with format-preserving pseudonyms, using only Spark SQL functions.

Each validated value is encoded as a mixed-radix number, passed through a keyed Feistel permutation
and rendered in its original format. Equal values therefore get the same pseudonym across documents
and runs, distinct values never collide, and no lookup table is stored or shuffled.
"""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.feistel import permute
from feedgauge.llm.frames import let, unwrap_columns, wrap_columns
from feedgauge.llm.personal_formats import (
    FORMATS,
    PII_PREFILTER_PATTERN,
    Format,
    interleave,
)

KINDS = tuple(fmt.name for fmt in FORMATS)

_SPANS_TYPE = "array<struct<kind: string, start: int, length: int>>"


def _detect_kind(value: Column, formats: Sequence[Format]) -> Column:
    """Return the name of the first format that fully matches and validates the value, or null."""
    matches = [(value.rlike(f"^(?:{fmt.pattern})$"), fmt) for fmt in formats]
    return F.coalesce(
        *[
            F.when(is_match, F.when(f.is_valid(value), f.name))
            for is_match, f in matches
        ]
    )


def _build_replacement(
    value: Column,
    kind: Column,
    formats: Sequence[Format],
    key_digest: str,
    inverse: bool,
) -> Column:
    def dispatch_by_kind(build_expr: Callable[[Format], Column]) -> Column:
        return F.coalesce(
            *[F.when(kind == fmt.name, build_expr(fmt)) for fmt in formats]
        )

    symbols = dispatch_by_kind(lambda fmt: fmt.symbols(value).cast("array<long>"))
    permuted = let(
        dispatch_by_kind(lambda fmt: fmt.radices(value).cast("array<long>")),
        lambda radices: permute(
            symbols, radices, F.concat(F.lit(key_digest), kind), inverse
        ),
    )
    rendered = let(
        permuted,
        lambda new_symbols: dispatch_by_kind(
            lambda fmt: fmt.render(value, new_symbols)
        ),
    )
    return F.when(kind.isNotNull(), rendered).otherwise(value)


def _spans(segments: Column, values: Column, kinds: Column) -> Column:
    """Return the spans of valid values. Offsets are prefix sums, found by doubling in O(n log n)."""

    def scan_step(sums: Column, power: Column) -> Column:
        stride = F.pow(F.lit(2), power).cast("int")
        return F.transform(
            sums, lambda x, idx: x + F.zeroifnull(F.get(sums, idx - stride))
        )

    def build_span(end: Column, idx: Column) -> Column:
        return F.struct(kinds[idx], end - F.length(values[idx]), F.length(values[idx]))

    lengths = F.transform(
        values, lambda value, idx: F.length(segments[idx]) + F.length(value)
    )
    powers = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
    spans = F.transform(F.aggregate(powers, lengths, scan_step), build_span).cast(
        _SPANS_TYPE
    )
    return F.filter(spans, lambda span: span["kind"].isNotNull())


def _rewrite(
    documents_df: DataFrame, key: str, kinds: Sequence[str], column: str, inverse: bool
) -> DataFrame:
    if not key or not kinds or set(kinds) - set(KINDS):
        raise ValueError(f"Give a key and some of the kinds {', '.join(KINDS)}")
    formats = [fmt for fmt in FORMATS if fmt.name in kinds]
    key_digest = hashlib.sha256(key.encode()).hexdigest()
    pattern = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(fmt.pattern for fmt in formats)})"
    text = F.col("text")
    segments = F.col("between")
    values = F.col("values")

    # Wrap each regex search in a generator so Catalyst does not inline it at every reference.
    def evaluate_once(value: Column) -> Column:
        return F.explode(F.array(value))

    matches = F.when(
        text.rlike(PII_PREFILTER_PATTERN), F.regexp_extract_all(text, F.lit(pattern), 0)
    )
    matches_df = (
        wrap_columns(documents_df, text=column)
        .withColumn("values", evaluate_once(F.coalesce(matches, F.array())))
        .withColumn(
            "between", evaluate_once(F.when(F.size(values) > 0, F.split(text, pattern)))
        )
        .withColumn(
            "kinds",
            evaluate_once(
                F.transform(values, lambda value: _detect_kind(value, formats))
            ),
        )
    )
    replacements = F.zip_with(
        values,
        "kinds",
        lambda value, kind: _build_replacement(
            value, kind, formats, key_digest, inverse
        ),
    )
    rewritten_text = F.when(segments.isNull(), text).otherwise(
        interleave(segments, replacements)
    )
    return unwrap_columns(
        matches_df.withColumn("row", F.col("row").withField(column, rewritten_text)),
        spans=_spans(segments, values, F.col("kinds")),
    )


def pseudonymize(
    documents_df: DataFrame,
    key: str,
    kinds: Sequence[str] = KINDS,
    column: str = "text",
) -> DataFrame:
    """Pseudonymize the PII in a text column and list the replacements in ``spans``.

    Each span has a ``kind``, a zero-based ``start`` and a ``length``, in characters. A pseudonym
    preserves the original value's length, separators and letter case, and passes the same
    validation. Values that differ only in separators, case or date format remain linkable. Values
    that fail validation are left unchanged.

    Rows are processed independently, so duplicates are preserved and empty input yields empty
    output. Null and empty texts are returned unchanged with no spans, and long texts are searched
    in full. Other columns pass through, except that an existing ``spans`` column is overwritten.

    Anyone with access to ``key`` or to the query plan, which contains its digest, can reverse this.
    """
    return _rewrite(documents_df, key, kinds, column, inverse=False)


def restore(
    documents_df: DataFrame,
    key: str,
    kinds: Sequence[str] = KINDS,
    column: str = "text",
) -> DataFrame:
    """Reverse ``pseudonymize``, given the same key and kinds."""
    return _rewrite(documents_df, key, kinds, column, inverse=True)
