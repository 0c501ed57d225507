"""Find and remove near-duplicate documents by the exact Jaccard similarity of word shingles."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.frames import with_join_hint, unwrap_columns, wrap_columns
from feedgauge.llm.links import group_exact_duplicates, assign_components
from feedgauge.llm.shingles import fingerprint_sets, find_candidate_sets
from feedgauge.llm.token_groups import SETS_PER_GROUP, join_similar_sets
from feedgauge.plans.checkpoints import materialize, materialize_counted

WIDTH = 5
THRESHOLD = 0.8


def _select_documents(
    documents: DataFrame, shingle_sets: DataFrame, is_selected: Column
) -> DataFrame:
    """Return the wrapped documents for the selected sets, with a ``rows`` count for duplicate IDs.

    Only duplicate or unselected IDs are joined to the texts, which avoids shuffling the texts as
    long as those IDs are few enough to broadcast.
    """
    duplicate_or_excluded = materialize_counted(
        shingle_sets.select(
            "id", "version", "rows", is_selected.alias("chosen")
        ).filter("rows > 1 OR NOT chosen")
    )
    return (
        wrap_columns(documents, id=F.col("doc_id").cast("long"))
        .join(with_join_hint(duplicate_or_excluded, row_bytes=40), "id", "left")
        .filter("chosen IS NULL OR (chosen AND version = xxhash64(row.text))")
    )


def _find_components(
    documents: DataFrame, width: int, threshold: float, group_sets: int
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word and a threshold above 0, up to 1"
        )
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    documents = documents.select("doc_id", "text").filter("doc_id IS NOT NULL")
    texts = documents.selectExpr(
        "bigint(doc_id) AS id", "xxhash64(text) AS version", "text"
    )
    canonical_version = F.min(F.struct("version", "size", "fingerprint"))
    shingle_sets = group_exact_duplicates(
        materialize(
            fingerprint_sets(texts, width)
            .groupBy("id")
            .agg(canonical_version.alias("own"), F.count("*").alias("rows"))
            .select("id", "rows", "own.*")
        )
    )
    is_canonical = F.col("id") == F.col("first")
    unique_docs = _select_documents(documents, shingle_sets, is_canonical).select(
        "id", "row.text"
    )
    candidates = find_candidate_sets(
        unique_docs, shingle_sets.filter(is_canonical), width, min_jaccard
    )
    return assign_components(
        shingle_sets, join_similar_sets(candidates, min_jaccard, group_sets)
    )


def jaccard_join(
    documents: DataFrame,
    width: int = WIDTH,
    threshold: float = THRESHOLD,
    group_sets: int = SETS_PER_GROUP,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``n_links`` for each ``doc_id``.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A document's shingle set
    holds its distinct sequences of ``width`` consecutive words; a shorter document forms a single
    shingle. Two documents are linked if their Jaccard similarity is at least ``threshold``, and
    ``component_id`` is the smallest ID in the connected component. There are no false negatives,
    regardless of text length or the number of matches.

    Null or blank text has no shingles and no links. Rows with a null ``doc_id`` are dropped. Rows
    that share a ``doc_id`` count as one document, using the text with the smallest hash. Other
    columns are ignored, and empty input yields empty output. The texts are scanned twice.
    """
    return _find_components(documents, width, threshold, group_sets).selectExpr(
        "id AS doc_id", "size AS n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = WIDTH, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the document with the smallest ID in each connected component, preserving all columns.

    Repeated rows are deduplicated. Rows with a null ``doc_id`` or no words are all kept.
    """
    components = materialize(
        _find_components(documents, width, threshold, SETS_PER_GROUP)
    )
    canonical_docs = _select_documents(
        documents, components, F.col("id") == F.col("component_id")
    )
    if not components.filter("rows > 1").isEmpty():
        deduplicated = canonical_docs.filter("rows IS NOT NULL").dropDuplicates(["id"])
        canonical_docs = canonical_docs.filter("rows IS NULL").unionByName(deduplicated)
    return unwrap_columns(canonical_docs)
