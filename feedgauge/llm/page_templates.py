"""Infer each site's page template from equivalence classes (Arasu and Garcia-Molina 2003).

Tokens that a template emits together occur equally often on every page, so tokens are grouped by
their occurrence vector across a site's pages. A class is kept if it is frequent and contains
markup. It is valid if its tokens have the same order and parent class on nearly all of its pages.
The valid classes form the template, and the content between their tokens is a slot.

Occurrence vectors are aggregated as linear hashes, so a site's pages are never collected on a
single node.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence, Set
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.llm.frames import join_lookup
from feedgauge.llm.page_parser import parse
from feedgauge.llm.texts import iter_text_chunks
from feedgauge.plans.checkpoints import Counted, materialize, materialize_counted

# Minimum fraction of a site's pages that must contain a token for it to be frequent. This limits
# each site to 20 pages' worth of frequent tokens.
MIN_SHARE = 0.05
MIN_PAGES = 3
# Text tokens have a higher threshold than tags, since a few articles may share a line by chance.
MIN_TEXT_PAGES = 6
MIN_AGREEMENT = 0.9

# A page's ordered tokens, plus the token, slot and length of each non-boilerplate text block.
_SEQUENCES_SCHEMA = (
    "site long, page long, tokens array<long>,"
    " texts array<long>, roles array<long>, chars array<long>"
)
_CELL_BYTES = 64

T = TypeVar("T")


def _tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        pages = [parse(html) for html in chunk["text"].to_pylist()]
        page_blocks = [
            [b for b in p.blocks if not p.elements[b.element].is_furniture]
            for p in pages
        ]
        list_data = {
            "tokens": [page.tokens for page in pages],
            "texts": [[block.token for block in blocks] for blocks in page_blocks],
            "roles": [
                [p.elements[b.element].role for b in blocks]
                for p, blocks in zip(pages, page_blocks)
            ],
            "chars": [
                [block.unlinked_chars for block in blocks] for blocks in page_blocks
            ],
        }
        columns = {
            name: pa.array(values, pa.list_(pa.int64()))
            for name, values in list_data.items()
        }
        yield pa.record_batch({"site": chunk["site"], "page": chunk["page"]} | columns)


def _find_frequent_classes(sequences_df: DataFrame) -> DataFrame:
    """Return each frequent token with its ``class_id`` and, for elements, text statistics.

    ``fresh`` is the element's unique characters per page. Each distinct non-link text is counted
    once, so notices and rotating ads contribute little. ``novelty`` is the ratio of the element's
    unique text to its total text.
    """
    occurrences_sql = """inline(concat(
        transform(tokens, t -> (t AS token, 1 AS uses, 0 AS pages, NULL AS role, NULL AS chars)),
        transform(array_distinct(tokens), t ->
            (t AS token, 0 AS uses, 1 AS pages, NULL AS role, NULL AS chars)),
        transform(texts, (t, i) ->
            (t AS token, 0 AS uses, 0 AS pages, roles[i] AS role, chars[i] AS chars))))"""
    # Fingerprint the occurrence vector with two sums weighted by 28-bit slices of the page hashes.
    vector_hash_sql = (
        "xxhash64(sum(uses * (page & 268435455)), sum(uses * (page >>> 36)), sum(uses))"
    )
    token_and_slot_sql = f"""inline(array(
        if(pages >= if(role IS NULL, {MIN_PAGES}, {MIN_TEXT_PAGES}),
            (token, (class_id, uses, pages, role IS NULL AS is_tag) AS own,
                0L AS fresh, 0L AS written), NULL),
        (role AS token, NULL AS own, chars AS fresh, chars * uses AS written)))"""
    token_stats_df = (
        sequences_df.selectExpr("site", "page", occurrences_sql)
        .groupBy("site", "token")
        .agg(
            F.expr(vector_hash_sql).alias("class_id"),
            *[F.sum(name).alias(name) for name in ("uses", "pages")],
            *[F.max(name).alias(name) for name in ("role", "chars")],
        )
        .selectExpr("site", token_and_slot_sql)
        .filter("token IS NOT NULL")
        .groupBy("site", "token")
        .agg(
            *[
                F.max(f"own.{name}").alias(name)
                for name in ("class_id", "uses", "pages", "is_tag")
            ],
            *[F.sum(name).alias(name) for name in ("fresh", "written")],
        )
        .filter("class_id IS NOT NULL")
    )
    page_counts = materialize_counted(
        sequences_df.groupBy("site").agg(F.count("*").alias("site_pages"))
    )
    return (
        join_lookup(token_stats_df, page_counts, "site", row_bytes=24)
        .filter(F.col("pages") >= MIN_SHARE * F.col("site_pages"))
        .withColumn(
            "tags", F.count_if("is_tag").over(Window.partitionBy("site", "class_id"))
        )
        .filter("tags > 0")
        .selectExpr(
            "site",
            "class_id",
            "token",
            "is_tag",
            "fresh / pages AS fresh",
            "uses > pages AND tags > 2 AS is_record",
            "fresh / greatest(written, 1) AS novelty",
        )
    )


def hash_class_layouts(
    tokens: Sequence[int],
    class_by_token: Mapping[int, int],
    text_tokens: Set[int] = frozenset(),
) -> dict[int, int | None]:
    """Return a hash of the token order and parent class for each class on a page.

    Classes with inconsistent ordering or nesting map to None. A class's ``text_tokens`` may appear
    inside a nested class, such as a static line between paragraphs.
    """
    tokens = [token for token in tokens if token in class_by_token]
    occurrences = defaultdict(list)
    for token in tokens:
        occurrences[class_by_token[token]].append(token)
    orders = {key: list(dict.fromkeys(seq)) for key, seq in occurrences.items()}
    invalid = {
        key
        for key, seq in orders.items()
        if seq * (len(occurrences[key]) // len(seq)) != occurrences[key]
    }
    parents, stack = {}, [0]
    for token in tokens:
        if (key := class_by_token[token]) in invalid:
            continue
        if token == orders[key][0]:
            parents.setdefault(key, stack[-1])
            stack.append(key)
        elif token in text_tokens and token != orders[key][-1]:
            continue
        while stack[-1] != key:
            invalid.add(stack.pop())
        if token == orders[key][-1]:
            stack.pop()
    return {
        key: None if key in invalid else hash((parents[key], *orders[key]))
        for key in orders
    }


def with_templates(df: DataFrame, entries: Counted) -> DataFrame:
    """Add a ``template`` column: an array of the ``entries`` for each row's ``site``, or null."""
    entry = F.struct(*entries.frame.drop("site").columns)
    template = F.collect_list(entry).alias("template")
    templates = materialize_counted(entries.frame.groupBy("site").agg(template))
    return join_lookup(
        df,
        templates,
        "site",
        _CELL_BYTES * (1 + entries.rows // max(templates.rows, 1)),
    )


def parse_templates_per_site(
    sites: pa.Array, templates: pa.Array, parse_fn: Callable[[list[dict]], T]
) -> Iterator[T]:
    """Yield each row's parsed template, calling ``parse_fn`` only once per site in a batch."""
    cache: dict[int, T] = {}
    for row_idx, site in enumerate(sites.to_pylist()):
        if site not in cache:
            cache[site] = parse_fn(templates[row_idx].as_py() or [])
        yield cache[site]


def _count_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def parse_template(entries: list[dict]) -> tuple[dict[int, int], set[int]]:
        text_tokens = {entry["token"] for entry in entries if not entry["is_tag"]}
        return {entry["token"]: entry["class_id"] for entry in entries}, text_tokens

    for batch in batches:
        templates = parse_templates_per_site(
            batch["site"], batch["template"], parse_template
        )
        counts = Counter(
            (site, *layout)
            for site, tokens, template in zip(
                batch["site"].to_pylist(), batch["tokens"], templates
            )
            for layout in hash_class_layouts(
                tokens.values.to_numpy().tolist(), *template
            ).items()
        )
        if counts:
            columns = [
                pa.array(column, pa.int64())
                for column in (*zip(*counts), counts.values())
            ]
            yield pa.record_batch(
                columns, names=["site", "class_id", "layout", "pages"]
            )


def infer_templates(pages_df: DataFrame) -> Counted:
    """Infer template tokens from pages with a ``site``, a ``page`` hash and HTML in ``text``.

    Each output row has the ``site``, the ``token``, its slot's unique characters per page
    (``fresh``), their fraction of the slot's text (``novelty``), and whether the token is part of a
    repeating structure such as comments or teasers (``is_record``).
    """
    sequences_df = materialize(
        pages_df.select("site", "page", "text").mapInArrow(_tokenize, _SEQUENCES_SCHEMA)
    )
    classes = materialize_counted(_find_frequent_classes(sequences_df))
    class_tokens = Counted(
        classes.frame.select("site", "token", "class_id", "is_tag"), classes.rows
    )
    valid_classes_df = (
        with_templates(sequences_df.select("site", "tokens"), class_tokens)
        .mapInArrow(_count_layouts, "site long, class_id long, layout long, pages long")
        .groupBy("site", "class_id", "layout")
        .agg(F.sum("pages").alias("pages"))
        .groupBy("site", "class_id")
        .agg(F.expr("max(if(layout IS NULL, 0, pages)) / sum(pages) AS agreement"))
        .filter(F.col("agreement") >= MIN_AGREEMENT)
    )
    templates_df = classes.frame.join(
        valid_classes_df, ["site", "class_id"], "left_semi"
    )
    return materialize_counted(templates_df.drop("class_id", "is_tag"))
