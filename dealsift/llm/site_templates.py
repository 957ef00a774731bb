"""Infers a site's page template from token equivalence classes (based on Arasu and Garcia-Molina, 2003).

A token is an element or a text block, distinguished by its DOM path. Its occurrence vector holds its count on each
page of the host. Tokens with the same vector come from the same part of the template and form an equivalence class.
Vectors are compared by an additive hash, so a host's pages are never shuffled to one task. Only its frequent tokens
are, and their number is at most ``1 / MIN_PAGE_SHARE`` times the token count of an average page.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealsift.llm.corpus import text_bytes, working_space
from dealsift.llm.page_outline import Outline
from dealsift.llm.words import chunk_batches
from dealsift.scaling.skew import skew_join
from dealsift.sources.scratch import materialize

MIN_PAGES = 4
MIN_PAGE_SHARE = 0.02
# A slot is boilerplate if its share of texts recurring across articles, or its link density, reaches these thresholds.
MAX_RECURRING_SHARE = 0.8
MAX_LINK_SHARE = 0.6
# Multiple recurring texts with a mean length below this are treated as field values rather than boilerplate.
MIN_NOTICE_CHARS = 24

_NO_PARENT = 0
_TEMPLATE_ELEMENT_FIELDS = (
    "role long, token_class int, parent_class int, repeats boolean, fixed_texts array<long>, is_boilerplate boolean, "
    "own_chars double, chars double"
)


class TemplateElement(NamedTuple):
    """A template element whose equivalence class is nested in ``parent_class``.

    ``fixed_texts`` holds the tokens of the element's static template text. The rest of its content is its slot.
    ``own_chars`` is the mean number of non-recurring prose characters per page in that slot. ``chars`` also includes
    descendant slots, counting a list of records as a single record.
    """

    role: int
    token_class: int
    parent_class: int | None
    repeats: bool
    fixed_texts: list[int]
    is_boilerplate: bool
    own_chars: float
    chars: float


class _Token(NamedTuple):
    """A frequent token. The last four fields describe an element's direct child text blocks."""

    token: int
    parent: int
    is_text: bool
    pages: int
    occurrences: int
    vector_hash: int
    recurs: bool
    recurring_share: float | None
    link_share: float | None
    new_chars: int | None
    holds_values: bool | None

    @property
    def vector(self) -> tuple[int, int, int]:
        return self.pages, self.occurrences, self.vector_hash


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    host = regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    return nullif(lower(host), lit(""))


def infer_templates(pages_df: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Return ``(host, parts)`` per host with at least ``min_pages`` rows, using all pages. See ``TemplateElement``."""
    schema = StructType.fromDDL(
        f"host string, parts array<struct<{_TEMPLATE_ELEMENT_FIELDS}>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def infer_host_template(host_tokens: pa.Table) -> pa.Table:
        elements = build_template_tree(
            [_Token(**row) for row in host_tokens.select(_Token._fields).to_pylist()]
        )
        template = {
            "host": host_tokens["host"][0].as_py(),
            "parts": [element._asdict() for element in elements],
        }
        return pa.Table.from_pylist([template], arrow_schema)

    with working_space(pages_df.sparkSession) as persist_result:
        tokens_df = materialize(_build_occurrence_vectors(pages_df))
        hosts_df = tokens_df.where(col("parent") == _NO_PARENT).select(
            "host", col("pages").alias("host_pages")
        )
        frequent_df = skew_join(
            tokens_df.where(col("pages") >= min_pages),
            hosts_df,
            ["host"],
            row_key=["token"],
        )
        frequent_df = frequent_df.where(
            col("pages") >= MIN_PAGE_SHARE * col("host_pages")
        )
        enriched_df = frequent_df.join(
            _compute_slot_statistics(tokens_df), ["host", "token"], "left"
        )
        return persist_result(
            enriched_df.groupBy("host").applyInArrow(infer_host_template, schema)
        )


def build_template_tree(tokens: list[_Token]) -> list[TemplateElement]:
    """Build the template top-down from the valid equivalence classes of a host's frequent tokens.

    A class is valid if it contains markup and is fully nested in one element of an enclosing class. Tokens with the
    same vector but different parents match by coincidence and form separate classes. A frequent text whose vector
    differs from its element's would break that nesting, so it is treated as quoted content and stays in the slot.
    The same applies to a text seen with only one article.
    """
    by_parent = defaultdict(list)
    for token in sorted(tokens):
        by_parent[token.parent].append(token)

    class_ids: dict[tuple, int] = {}
    bfs_order = [(root, 0, None, False) for root in by_parent[_NO_PARENT]]
    for parent, token_class, parent_class, _ in bfs_order:
        for child in (child for child in by_parent[parent.token] if not child.is_text):
            if child.vector == parent.vector:
                bfs_order.append((child, token_class, parent_class, False))
            else:
                nested_class = class_ids.setdefault(
                    (parent.token, child.vector), len(class_ids) + 1
                )
                bfs_order.append(
                    (child, nested_class, token_class, child.occurrences > child.pages)
                )

    elements: dict[int, TemplateElement] = {}
    for element, token_class, parent_class, repeats in reversed(bfs_order):
        children = by_parent[element.token]
        fixed = [
            text.token
            for text in children
            if text.is_text and text.recurs and text.vector == element.vector
        ]
        is_boilerplate = (
            element.recurring_share or 0
        ) >= MAX_RECURRING_SHARE and not element.holds_values
        is_boilerplate |= (element.link_share or 0) >= MAX_LINK_SHARE
        own_chars = 0.0 if is_boilerplate else (element.new_chars or 0) / element.pages
        child_chars = [
            elements[child.token].chars * child.pages
            for child in children
            if not child.is_text
        ]
        chars = own_chars + sum(child_chars) / (
            element.occurrences if repeats else element.pages
        )
        elements[element.token] = TemplateElement(
            element.token,
            token_class,
            parent_class,
            repeats,
            fixed,
            is_boilerplate,
            own_chars,
            chars,
        )
    return list(reversed(elements.values()))


def _tokenize_page(html: str) -> list[tuple]:
    """Return ``(token, parent, count, chars, link_chars, is_prose, story)`` per distinct token; elements have 0 chars.

    ``story`` is a hash of the page's text excluding marked boilerplate, so duplicates of an article share it.
    """
    outline = Outline(html)
    tokens = [block.token for block in outline.blocks]
    content_hash = (
        sum(
            token
            for token, block in zip(tokens, outline.blocks)
            if not block.element.is_furniture
        )
        % 2**31
    )
    counts = Counter(
        (e.role, e.parent.role if e.parent else _NO_PARENT) for e in outline.elements
    )
    rows = [
        (*role_and_parent, count, 0, 0, False, content_hash)
        for role_and_parent, count in counts.items()
    ]
    counts = Counter(tokens)
    for token, (element, text, link_chars) in dict(zip(tokens, outline.blocks)).items():
        rows.append(
            (
                token,
                element.role,
                counts[token],
                len(text),
                link_chars,
                not element.is_furniture,
                content_hash,
            )
        )
    return rows


def _build_occurrence_vectors(pages_df: DataFrame) -> DataFrame:
    """Aggregate to one row per host and token. ``recurs`` flags tokens seen with more than one article."""
    fields = "token long, parent long, count int, chars int, link_chars int, is_prose boolean, story int"
    token_list_type = pa.list_(pa.struct(to_arrow_schema(StructType.fromDDL(fields))))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "html"):
            decoded_pages = (
                html.decode(errors="replace") for html in chunk["html"].to_pylist()
            )
            tokens = pa.array(map(_tokenize_page, decoded_pages), token_list_type)
            page_keys = chunk.select(["host", "page"]).take(
                tokens.value_parent_indices()
            )
            yield page_keys.append_column("found", tokens.flatten())

    keyed_df = pages_df.select(
        extract_host("url").alias("host"),
        xxhash64("page_id", "html").alias("page"),
        text_bytes("html").alias("html"),
    )
    tokens_df = keyed_df.where(isnotnull("host")).mapInArrow(
        tokenize, f"host string, page long, found struct<{fields}>"
    )
    token_groups = tokens_df.select("host", "page", "found.*").groupBy(
        "host", "token", "parent"
    )
    return token_groups.agg(
        (F.max("chars") > 0).alias("is_text"),
        F.count("*").alias("pages"),
        F.sum("count").alias("occurrences"),
        F.sum(F.hash("page", "count")).alias("vector_hash"),
        (F.min("story") != F.max("story")).alias("recurs"),
        *[F.max(name).alias(name) for name in ("chars", "link_chars", "is_prose")],
    )


def _compute_slot_statistics(tokens_df: DataFrame) -> DataFrame:
    is_unique_prose = col("is_prose") & ~col("recurs")
    slot_groups = tokens_df.where("is_text").groupBy(
        "host", col("parent").alias("token")
    )
    return slot_groups.agg(
        (F.sum(when(col("recurs"), col("occurrences"))) / F.sum("occurrences")).alias(
            "recurring_share"
        ),
        (F.sum("link_chars") / F.sum("chars")).alias("link_share"),
        F.sum(
            when(
                is_unique_prose, (col("chars") - col("link_chars")) * col("occurrences")
            )
        ).alias("new_chars"),
        ((F.count("*") > 1) & (avg("chars") < MIN_NOTICE_CHARS)).alias("holds_values"),
    )
