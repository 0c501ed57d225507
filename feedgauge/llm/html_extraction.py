"""Extract the main text of web pages, using per-site templates to remove boilerplate."""

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.addresses import url_host
from feedgauge.llm.frames import unwrap_columns, wrap_columns
from feedgauge.llm.page_parser import CONTAINERS, HEADINGS, Block, Page, parse
from feedgauge.llm.page_templates import (
    infer_templates,
    parse_templates_per_site,
    with_templates,
)

# The main element search descends into a container that exceeds this share of its parent's weight.
MAIN_SHARE = 0.6
# Sibling slots below this fraction of the main content's novelty are treated as notices or ads.
MIN_NOVELTY_SHARE = 0.5
# Weight of text in a repeated structure, such as a comment list, relative to body text.
RECORD_WEIGHT = 0.1
# Weight boost for <article> and <main> elements: a multiplier and a bonus in characters.
DECLARED_FACTOR, DECLARED_CHARS = 4.0, 200.0
# Outside an article, a block with a lower share of non-link text is treated as a menu entry.
MIN_UNLINKED_SHARE = 0.3


class Slot(NamedTuple):
    fresh: float
    is_record: bool
    novelty: float = 1.0


Template = Mapping[int, Slot]


def _compute_slot_weights(
    page: Page, blocks: list[Block], template: Template
) -> list[float]:
    """Weight each element by the amount of non-boilerplate text in its slot across the site.

    Elements without a template slot fall back to their non-link text on this page.
    """
    weights = [0.0] * len(page.elements)
    role_counts = Counter(
        page.elements[idx].role for idx in {block.element for block in blocks}
    )
    for block in blocks:
        role = page.elements[block.element].role
        if slot := template.get(role):
            discount = RECORD_WEIGHT if slot.is_record else 1
            weights[block.element] = slot.fresh * discount / role_counts[role]
        else:
            weights[block.element] += block.unlinked_chars
    return weights


def _find_main_element(page: Page, element_weights: list[float]) -> int:
    """Return the index of the main content element.

    Descends into dominant containers, stopping before it would exclude the article's paragraphs.
    """
    elements = page.elements
    subtree_weights = list(element_weights)
    heaviest_child: dict[int, tuple[float, int]] = {}
    has_semantic_tag, has_prose = set(), set()
    for idx in range(len(elements) - 1, 0, -1):
        element = elements[idx]
        weight = subtree_weights[idx]
        if element.tag in ("article", "main") and not element.is_furniture:
            weight = weight * DECLARED_FACTOR + DECLARED_CHARS
            has_semantic_tag.add(idx)
        if idx in has_semantic_tag:
            has_semantic_tag.add(element.parent)
        if element.tag in ("p", "h1") and element_weights[idx] > 0:
            has_prose.add(element.parent)
        if element.tag in CONTAINERS:
            heaviest_child[element.parent] = max(
                heaviest_child.get(element.parent, (0, 0)), (weight, idx)
            )
        subtree_weights[element.parent] += weight
    main_idx = 0
    while elements[main_idx].tag != "article" and main_idx in heaviest_child:
        weight, child = heaviest_child[main_idx]
        excludes_prose = main_idx in has_prose and child not in has_semantic_tag
        if excludes_prose or weight <= MAIN_SHARE * subtree_weights[main_idx]:
            break
        main_idx = child
    return main_idx


def _find_sibling_branches(page: Page, main_idx: int) -> dict[int, int]:
    """Map each element skipped on the path to ``main_idx`` to the root of its branch.

    The path starts at the nearest ``<article>`` or ``<main>``. Other articles are excluded.
    """
    ancestors, idx = set(), main_idx
    while idx > 0 and page.elements[idx].tag not in ("article", "main"):
        ancestors.add(idx := page.elements[idx].parent)
    branch_roots = {idx: idx for idx in ancestors}
    for idx, element in enumerate(page.elements):
        if (
            element.parent in branch_roots
            and idx != main_idx
            and element.tag != "article"
        ):
            branch_roots[idx] = (
                idx if element.parent in ancestors else branch_roots[element.parent]
            )
    return branch_roots


def _find_continuations(
    page: Page,
    blocks: list[Block],
    template: Template,
    main_idx: int,
    included: set[int],
) -> set[int]:
    """Return the element indices of sibling branches that continue the main article.

    A branch qualifies if it shares a slot with the article, or has non-boilerplate text outside a
    repeated structure: in a paragraph or heading, in a section, or anywhere under ``<main>``.
    """
    elements = page.elements
    roots = _find_sibling_branches(page, main_idx)
    if not roots:
        return set()
    main_roles = {
        elements[block.element].role for block in blocks if block.element in included
    }
    empty_slot = Slot(0.0, False)
    top_slot = max(
        (template.get(role, empty_slot) for role in main_roles), default=empty_slot
    )
    in_main = elements[min(roots)].tag == "main"

    def is_continuation(block: Block) -> bool:
        element = elements[block.element]
        root = elements[roots[block.element]]
        slot = template.get(element.role, empty_slot)
        is_novel = (
            block.unlinked_chars > 0
            and slot.novelty >= MIN_NOVELTY_SHARE * top_slot.novelty
        )
        is_prose = (
            in_main
            or root.tag == "section"
            or element.tag == "p"
            or element.tag in HEADINGS
        )
        return element.role in main_roles or (
            is_novel and is_prose and not slot.is_record
        )

    matched_roots = {
        roots[block.element]
        for block in blocks
        if block.element in roots and is_continuation(block)
    }
    return {idx for idx, root in roots.items() if root in matched_roots}


def extract_article(html: str | None, template: Template) -> str:
    """Extract one page's article text using its site's template, which may be empty."""
    page = parse(html)
    blocks = [
        block for block in page.blocks if not page.elements[block.element].is_furniture
    ]
    weights = _compute_slot_weights(page, blocks, template)
    main_idx = _find_main_element(page, weights)
    included = {main_idx}
    included.update(
        idx for idx, element in enumerate(page.elements) if element.parent in included
    )
    included |= _find_continuations(page, blocks, template, main_idx, included)
    blocks = [block for block in blocks if block.element in included]

    # An article repeated across a site looks like boilerplate, so only drop template text when
    # the slots outweigh it.
    boilerplate_chars = sum(
        len(block.text) for block in blocks if block.token in template
    )
    if boilerplate_chars < sum(weights[idx] for idx in included):
        blocks = [block for block in blocks if block.token not in template]

    def is_menu(block: Block) -> bool:
        element = page.elements[block.element]
        if element.tag in HEADINGS or block.unlinked_chars >= MIN_UNLINKED_SHARE * len(
            block.text
        ):
            return False
        is_link_only = element.role in template and template[element.role].fresh < 1
        return is_link_only or page.elements[main_idx].tag != "article"

    return " ".join(block.text for block in blocks if not is_menu(block))


def _extract_batch(html: pa.Array, sites: pa.Array, templates: pa.Array) -> pa.Array:
    def parse_template(entries: list[dict]) -> Template:
        return {
            entry["token"]: Slot(*(entry[name] for name in Slot._fields))
            for entry in entries
        }

    template_iter = parse_templates_per_site(sites, templates, parse_template)
    return pa.array(
        [extract_article(page.as_py(), next(template_iter)) for page in html],
        pa.string(),
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add each page's article as ``text``, extracted from ``html`` with a per-host template.

    The article is the template region whose slots hold most of the site's non-boilerplate text,
    plus any sibling branches that continue its body. Template boilerplate is removed, along with
    anything marked up as a menu, header, footer, sidebar, notice, ad, form or comment. Character
    references are decoded, whitespace is collapsed, and blocks are joined in document order with
    a single space.

    A host with too few pages has no template, so its pages are scored independently. Null or empty
    HTML yields empty text, malformed markup is closed where it ends, and pages are never truncated.
    Pages without a host are treated as one site. Duplicate rows are preserved, and empty input
    yields empty output. Other columns pass through, but an existing ``text`` column is overwritten.
    """
    keyed = wrap_columns(
        pages, site=F.xxhash64(url_host("url")), page=F.xxhash64("html"), text="html"
    )
    extract_udf = F.arrow_udf(_extract_batch, "string")
    templated = with_templates(keyed.select("row", "site"), infer_templates(keyed))
    return unwrap_columns(templated, text=extract_udf("row.html", "site", "template"))
