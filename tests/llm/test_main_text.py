"""Test article extraction from synthetic pages, using site templates and per-page HTML structure."""

from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from dealsift.llm.main_text import extract_main_text, main_text
from dealsift.llm.page_outline import Outline
from dealsift.llm.site_templates import infer_templates
from tests.llm.corpus import (
    LONG_TEXT,
    sort_by_repr,
    generate_text,
    table,
    with_conflicting_columns,
)


def pages(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())
    )


def make_page_without_semantic_markup(seed):
    """Return ``(html, article_text)`` with no semantic markup. Some pages have comments far longer than the article."""
    paragraphs = [
        generate_text(f"{seed} {index}", 5 if seed % 5 == 0 else 70)
        for index in range(1 + seed % 4)
    ]
    paragraphs += ["A line that many articles quote."] * (seed % 2)
    menu = "".join(
        f"<li><a href='/{item}'>{generate_text(seed + item, 1)}</a>"
        for item in range(5)
    )
    comments = "".join(
        f"<div class=c><p>{generate_text(f'c {seed} {n}', 25)}</p></div>"
        for n in range(seed % 7)
    )
    body = "<div class=x>Read more with our offer.</div>".join(
        f"<p>{text}</p>" for text in paragraphs
    )
    html = f"""<html><body><div>The Daily Example</div><div><ul>{menu}</ul></div>
        <div><div><h1>Story {seed}</h1><div class=y>{generate_text(seed % 3, 9)}</div>{body}</div>
        <div>{comments}</div></div>
        <div><p>{generate_text("terms of use", 200)}</p></div></body></html>"""
    return html, " ".join([f"Story {seed}", *paragraphs])


@pytest.mark.parametrize(
    "html, text",
    [
        ("plain &lt;text&gt; &#233;\n\t&amp;amp; 1 < 2", "plain <text> é &amp; 1 < 2"),
        (
            "<P>un<b>broken</b><br>line<p>next<ul><li>one<li>two</ul>",
            "unbroken line next one two",
        ),
        (
            '<title>t</title><script>a="</p>"</script><!-- <p>c --><style>p{}</style><p title="a>b">x',
            "x",
        ),
        (
            "<nav>n</nav><article><header><h1>T</h1></header><p>a<span class=ad>b</span></p><aside>s</aside>",
            "T a",
        ),
        (
            "<article><p>a</p><form>f</form><div id=comments><article>long remark</article></div><p>b<a hr",
            "a b",
        ),
        (
            "<body class=has-sidebar><form><main><p>a <a href=x>link</a></p><p hidden>h</p></main></form>",
            "a link",
        ),
        (
            "<div>Site</div><div><h1>T</h1><div><p>a long article body</div></div>",
            "T a long article body",
        ),
        (
            "<div id=site-header><h1>Site</h1></div><div><h2 id=social-life>Social life</h2><p>a",
            "Social life a",
        ),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<nav>only furniture</nav><script>never closed", ""),
    ],
    ids=range(10),
)
def test_extracts_main_text_without_template(html, text):
    assert main_text(Outline(html), {}) == text


@pytest.mark.parametrize(
    "html, text",
    [
        (
            '<div class="layout sidebar-right"><div>{body}</div><div class=sidebar>{long}</div></div>',
            "{body}",
        ),
        ("<form id=page><div class=content>{body}</div></form>", "{body}"),
        (
            "<h1>T</h1><p>By</p><div class=content-sidebar-wrap><div>{body}</div><aside>s</aside></div>",
            "T By {body}",
        ),
        (
            '<article><h1>T</h1><p>By</p><div class="article-body share-enabled">{body}</div></article>',
            "T By {body}",
        ),
        ("<div class=sidebar-left><h1>T</h1>{body}</div>", "T {body}"),
        (
            "<nav><a href=/>never closed</a><article><h1>T</h1>{body}</article>",
            "T {body}",
        ),
        ("<article><article><h2>T</h2>{body}</article></article>", "T {body}"),
        (
            "<article><h1>T</h1><p>short</p></article><div class=comments-area>{long}</div>",
            "T short",
        ),
        (
            "<div>{body}</div><div class=comment-list><article>{long}</article></div>",
            "{body}",
        ),
        (
            "<article>{body}<div id=related-work><p>a</div><section id=all-comments><p>b</section></article>",
            "{body} a",
        ),
        (
            "<main>{body}<section id=market-share><h2>Market share</h2><p>a</section></main>",
            "{body} Market share a",
        ),
        ("<div id=cookie-notice>{body}</div>", ""),
    ],
    ids=range(12),
)
def test_tag_class_and_id_names_are_only_boilerplate_hints(html, text):
    body = generate_text(1, 60)
    site_header = (
        "<header><h1>Site</h1><p>A tagline</p></header><nav><a href=/>Home</a></nav>"
    )
    page = (
        site_header
        + html.format(body=f"<p>{body}</p>", long=f"<p>{generate_text(2, 300)}</p>")
        + "<footer>Terms</footer>"
    )
    assert main_text(Outline(page), {}) == text.format(body=body)


def test_site_template_extracts_articles_when_per_page_heuristics_fail(spark):
    cases = [make_page_without_semantic_markup(seed) for seed in range(30)]
    pages_df = pages(
        spark,
        [
            (n, f"https://user@News.Example:80/{n}", html)
            for n, (html, _) in enumerate(cases)
        ],
    )
    templates_df = infer_templates(pages_df)
    ((host, parts),) = templates_df.collect()
    assert host == "news.example" and sum(len(part.fixed_texts) for part in parts) == 3
    assert {part.parent_class for part in parts} == {None, 0} and len(
        {part.token_class for part in parts}
    ) == 5

    assert [
        row.text for row in sorted(extract_main_text(pages_df, templates_df).collect())
    ] == [text for _, text in cases]
    assert not any(main_text(Outline(html), {}) == text for html, text in cases)


def make_edge_case_layouts(seed):
    """Return ``(html, article_text)`` pairs where element names or repetition make content look like boilerplate."""
    title = f"Story {seed}"
    body = generate_text(seed, 90)
    ending = generate_text(f"end {seed}", 6)
    story = f"<h1>{title}</h1><p>{body}</p>"
    ending_html = f"<p>{ending}</p>"
    text = f"{title} {body}"
    full_text = f"{title} {body} {ending}"
    sidebar = f"<div class=sidebar><p>{generate_text(f'side {seed}', 120)}</p></div>"
    comments = "".join(
        f"<div class=c><p>{generate_text(f'c {seed} {n}', 9)}</p></div>"
        for n in range(2)
    )
    spice = ["salt", "pepper"][seed % 2]
    stage = ["Seed", "Bridge", "Angel"][seed % 3]
    facts = f"<h2>Ingredients</h2><ul><li>{spice}<li>egg</ul><table><tr><th>Round<td>{stage}</table><div>{stage}</div>"
    related_links = f"<h2>More</h2><div class=y><a href=/{seed}>{generate_text(f'more {seed}', 4)}</a></div>"
    return [
        (
            f'<div class="layout sidebar-right"><article>{story}</article>{sidebar}</div>',
            text,
        ),
        (
            f'<p>Welcome</p><div class="content-sidebar-wrap"><div>{story}</div>{sidebar}</div>',
            text,
        ),
        (f"<form><div>{story}</div>{sidebar}<button>Send</button></form>", text),
        (
            f'<article class="post comments-open">{story}</article><div id=comments>{ending_html}</div>',
            text,
        ),
        (
            f"<article>{story}<section id=related-work>{ending_html}</section><div id=related-posts>{ending_html}</div>",
            full_text,
        ),
        (
            f"<div>{story}<div id=social-impact><h2>Its impact</h2>{ending_html}</div></div>",
            f"{text} Its impact {ending}",
        ),
        (
            f"<article>{story}{facts}</article>",
            f"{text} Ingredients {spice} egg Round {stage} {stage}",
        ),
        (
            f"<main><section id=a>{story}</section><section id=z>{ending_html}</section><div>{comments}</div></main>",
            full_text,
        ),
        (
            f"<article>{story}<ul><li><a href=/x>{ending}</a></ul></article>{related_links}",
            full_text,
        ),
        (f"<article>{story}<article>{ending_html}</article></article>", text),
        (f"<div><p>{ending}</p></div><div><p>{ending}</p></div>", f"{ending} {ending}"),
    ]


def test_name_heuristics_and_templates_preserve_article_content(spark):
    cases = [
        (
            f"https://{layout_id}.of-{n_pages}.example/{seed}",
            f"<body><nav><a href=/>Home</a></nav>{html}</body>",
            text,
        )
        for n_pages in (1, 3, 30)
        for seed in range(n_pages)
        for layout_id, (html, text) in enumerate(make_edge_case_layouts(seed))
    ]
    actual = extract_main_text(
        pages(spark, [(n, url, html) for n, (url, html, _) in enumerate(cases)])
    ).collect()
    assert {row.url: row.text for row in actual} == {
        url: text for url, _, text in cases
    }


def test_token_classes_match_reference_occurrence_vectors(spark):
    html_pages = [make_page_without_semantic_markup(seed)[0] for seed in range(30)]
    outlines = [Outline(html) for html in html_pages]
    role_counts = [
        Counter(element.role for element in outline.elements) for outline in outlines
    ]
    parents = {
        e.role: e.parent and e.parent.role
        for outline in outlines
        for e in outline.elements
    }
    vectors = {
        role: tuple(page_counts[role] for page_counts in role_counts)
        for role in parents
    }

    def find_enclosing_role(role):
        """Return the role of the nearest ancestor with a different occurrence vector."""
        return (
            find_enclosing_role(parents[role])
            if vectors.get(parents[role]) == vectors[role]
            else parents[role]
        )

    expected = defaultdict(set)
    actual = defaultdict(set)
    for role in parents:
        expected[find_enclosing_role(role), vectors[role]].add(role)
    ((_, parts),) = infer_templates(
        pages(spark, [(n, "//a.example", html) for n, html in enumerate(html_pages)])
    ).collect()
    for part in parts:
        actual[part.token_class].add(part.role)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, expected.values())
    )
    assert all(
        find_enclosing_role(part.role) in actual.get(part.parent_class, [None])
        for part in parts
    )


def test_handles_edge_case_pages_and_duplicate_articles(spark):
    duplicate_html = "<article><h1>Same</h1><p>story</p></article>"
    cases = [
        (page_id, "http://copies.example/", duplicate_html, "Same story")
        for page_id in (1, 1, 2, 3, 4, None)
    ]
    cases += [
        (5, None, duplicate_html, "Same story"),
        (6, "no url", "", ""),
        (7, "http://a.example", None, ""),
    ]
    cases += [(8, "http://a.example", f"<p>🚀 {LONG_TEXT}", f"🚀 {LONG_TEXT}")]
    actual = extract_main_text(pages(spark, [case[:3] for case in cases])).collect()
    assert sort_by_repr(actual) == sort_by_repr(
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).collect() == []
