"""Extract article text from web pages by removing the site template and keeping the content of the main region.

The site template identifies fixed text, slots that hold rotating boilerplate or links, nested classes that are record
lists, and where the site's pages usually place their prose. This finds a short article even when it sits next to long
comments in unnamed elements.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from dealsift.llm.corpus import text_bytes
from dealsift.llm.furniture import HEADINGS
from dealsift.llm.page_outline import Block, Element, Outline
from dealsift.llm.site_templates import TemplateElement, infer_templates, extract_host
from dealsift.llm.words import chunk_batches
from dealsift.scaling.skew import skew_join

# The main region narrows to a child that holds at least this fraction of its prose.
DOMINANT_SHARE = 2 / 3
# Tags for body text and for list and table items. Their slots count as content regardless of how often a value
# repeats.
PROSE_TAGS = HEADINGS | {"blockquote", "caption", "figcaption", "figure", "p", "pre"}
ITEM_TAGS = frozenset({"dd", "dt", "li", "td", "th"})
LIST_TAGS = frozenset({"dl", "ol", "ul"})
RECORD_TAGS = frozenset({"article", "div"})
# Tags whose fixed text labels the content that follows.
LABEL_TAGS = HEADINGS | ITEM_TAGS | {"caption"}


def extract_main_text(
    pages_df: DataFrame, templates_df: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_chars`` for each input row (``page_id``, ``url``, ``html``).

    ``text`` is the full article including its headline, with blocks decoded, whitespace-normalized and joined by
    spaces in page order. ``templates_df`` is the output of ``infer_templates`` and is inferred from ``pages_df`` by
    default. If the host has no template, or the URL is null or has no host, extraction falls back to the page's own
    structure and element names.

    Null or empty HTML produces empty text, and truncated HTML produces whatever text it contains. Duplicate rows are
    preserved, and duplicate articles are never mistaken for a template. Other columns are ignored, and empty input
    produces empty output.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, "html"):
            template_cache, texts = {}, []
            for host, html, entries in zip(
                batch["host"].to_pylist(), batch["html"].to_pylist(), batch["parts"]
            ):
                if host not in template_cache:
                    template_cache[host] = {
                        fields["role"]: TemplateElement(**fields)
                        for fields in entries.as_py() or ()
                    }
                texts.append(
                    main_text(
                        Outline(html.decode(errors="replace")), template_cache[host]
                    )
                )
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    templates_df = infer_templates(pages_df) if templates_df is None else templates_df
    keyed_df = pages_df.select(
        col("page_id").cast("long"),
        "url",
        extract_host("url").alias("host"),
        text_bytes("html").alias("html"),
    )
    joined_df = skew_join(
        keyed_df, templates_df, ["host"], "left", row_key=["page_id", "url"]
    )
    extracted_df = joined_df.mapInArrow(
        extract_partition, "page_id long, url string, text string"
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def main_text(outline: Outline, template: Mapping[int, TemplateElement]) -> str:
    """Join the article's content blocks in order. If they contain no headline, start at the preceding one, if any."""
    candidates = [block for block in outline.blocks if not block.element.is_furniture]
    article_elements = set(_article_elements(outline, candidates, template))
    for element in outline.elements:
        if element.parent in article_elements:
            article_elements.add(element)
    content = _remove_template_blocks(candidates, article_elements, template)
    indices = [
        i for i, block in enumerate(content) if block.element in article_elements
    ]
    start, end = (indices[0], indices[-1] + 1) if indices else (0, 0)
    headline_indices = [
        i for i, block in enumerate(content[:end]) if block.element.tag == "h1"
    ]
    return " ".join(
        content[i].text
        for i in [*range(min([start, *headline_indices[-1:]]), start), *indices]
    )


def _is_template_text(block: Block, template: Mapping[int, TemplateElement]) -> bool:
    entry = template.get(block.element.role)
    return bool(entry and entry.fixed_texts) and block.token in entry.fixed_texts


def _is_link(block: Block) -> bool:
    return block.link_chars >= len(block.text) - block.text.count(" ")


def _remove_template_blocks(
    blocks: list[Block],
    article_elements: set[Element],
    template: Mapping[int, TemplateElement],
) -> list[Block]:
    """Drop template blocks, keeping content blocks and the fixed labels that precede them within the article."""
    lists_with_prose = {
        block.element.parent
        for block in blocks
        if block.element.tag in ITEM_TAGS and not _is_link(block)
    }
    content, should_keep = [], False
    for block in reversed(blocks):
        element = block.element
        entry = template.get(block.element.role)
        if _is_template_text(block, template):
            should_keep = element in article_elements and (
                element.tag in ITEM_TAGS or should_keep and element.tag in LABEL_TAGS
            )
            should_keep &= not _is_link(block)
        elif element.tag in ITEM_TAGS and element in article_elements:
            should_keep = element.in_article or element.parent in lists_with_prose
        else:
            should_keep = element.tag in PROSE_TAGS or not (
                entry.is_boilerplate if entry else _is_link(block)
            )
        if should_keep:
            content.append(block)
    return content[::-1]


def _article_elements(
    outline: Outline, blocks: list[Block], template: Mapping[int, TemplateElement]
) -> list[Element]:
    """Find the article's root elements by descending while one container dominates and no sibling continues its text.

    Equally sized regions are all kept, since none dominates. Prose length uses the site average where the template
    provides one.
    """
    own_chars: Counter[Element] = Counter()
    for block in blocks:
        own_chars[block.element] += (
            0 if _is_link(block) else len(block.text) - block.link_chars
        )
    subtree_chars = {}
    expected_chars = {}
    non_record_chars = {}
    for element in reversed(outline.elements):
        entry = template.get(element.role)
        child_chars = {
            child.role if child.role in template else child: expected_chars[child]
            for child in element.children
        }
        direct_chars = entry.own_chars if entry else own_chars[element]
        subtree_chars[element] = expected_chars[element] = direct_chars + sum(
            child_chars.values()
        )
        if entry:
            expected_chars[element] = (
                entry.chars
                if entry.repeats
                else max(entry.chars, subtree_chars[element])
            )
        non_record_chars[element] = direct_chars + sum(
            non_record_chars[child]
            for child in _non_repeating_children(element, template)
        )

    region, in_main = outline.elements[0], False
    while region.children and not region.in_article:
        best, in_main = (
            max(region.children, key=expected_chars.get),
            in_main or region.tag == "main",
        )
        has_unique_role = sum(child.role == best.role for child in region.children) == 1
        if not (
            has_unique_role
            and _is_container(best)
            and expected_chars[best] >= DOMINANT_SHARE * subtree_chars[region] > 0
        ):
            break
        siblings = [
            child
            for child in _non_repeating_children(region, template)
            if child is not best and non_record_chars[child]
        ]
        continuations = [
            child for child in siblings if in_main or child.tag == best.tag == "section"
        ]
        if continuations and not _contains_article(best):
            return [best, *continuations]
        region = best
    return [region]


def _is_container(element: Element) -> bool:
    return element.tag not in PROSE_TAGS and element.tag not in LIST_TAGS


def _non_repeating_children(
    element: Element, template: Mapping[int, TemplateElement]
) -> list[Element]:
    """Return the element's children, excluding repeated records such as comments and teasers.

    A record is a container whose class repeats and is nested in its parent's class. Without a template, it must
    repeat within this element.
    """
    if not element.children:
        return []
    parent_entry = template.get(element.role)
    role_counts = Counter(child.role for child in element.children)

    def is_record(child: Element) -> bool:
        entry = template.get(child.role)
        repeats = (
            entry.repeats and entry.parent_class == parent_entry.token_class
            if entry
            else role_counts[child.role] > 1
        )
        return repeats and child.tag in RECORD_TAGS

    return [child for child in element.children if not is_record(child)]


def _contains_article(element: Element) -> bool:
    """Return whether this subtree contains an article element, which delimits the text on its own."""
    subtree = [element]
    for node in subtree:
        subtree.extend(node.children)
    return any(node.in_article and not node.is_furniture for node in subtree)
