"""Slow, simple reference implementation of card extraction for tests, using a full DOM tree and character scans."""

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import groupby
from urllib.parse import urlsplit

from dealsift import rules


@dataclass
class Node:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    def walk(self):
        for child in self.children:
            yield child
            if isinstance(child, Node):
                yield from child.walk()

    def select(self, *tags, classes=""):
        nodes = [
            node
            for node in self.walk()
            if isinstance(node, Node) and (not tags or node.tag in tags)
        ]
        return [
            node
            for node in nodes
            if re.search(classes, node.attributes.get("class", "").lower())
        ]

    def text(self, separator):
        return separator.join(
            fragment.strip()
            for fragment in self.walk()
            if isinstance(fragment, str) and fragment.strip()
        )

    def first_text(self, tag):
        return next((node.text("") for node in self.select(tag)), None)

    def first_time(self):
        return next(
            (node.attributes.get("datetime") for node in self.select("time")), None
        )


class TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.path = [Node("", {})]
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attributes):
        node = Node(
            tag, {name: (value or "").strip() for name, value in reversed(attributes)}
        )
        self.path[-1].children.append(node)
        if tag not in ("br", "img", "meta", "link", "hr", "input"):
            self.path.append(node)

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.path) if node.tag == tag]
        if depths:
            del self.path[depths[-1] :]

    def handle_comment(self, _):
        self.path[-1].children.append(None)

    def handle_data(self, text):
        siblings = self.path[-1].children
        if self.path[-1].tag not in ("script", "style"):
            siblings.append(
                siblings.pop() + text
                if siblings and isinstance(siblings[-1], str)
                else text
            )


def is_whole_word(text, start, end):
    return not any(
        char.isalnum() or char == "_"
        for char in text[max(start - 1, 0) : start] + text[end : end + 1]
    )


def find_first_keyword(text, keywords, default):
    text = text.lower()
    matches = (
        (keyword, match)
        for keyword in keywords
        for match in re.finditer(re.escape(keyword.lower()), text)
    )
    return next(
        (keyword for keyword, match in matches if is_whole_word(text, *match.span())),
        default,
    )


def strip_suffix(text, separator, suffix):
    head, matched_separator, tail = text.rpartition(separator)
    return (
        head if matched_separator and tail.strip().lower() == suffix.lower() else text
    )


def extract_amount(text):
    for number_match in re.finditer("[0-9][0-9,.]*", text):
        prefix, suffix = (
            text[: number_match.start()].rstrip(),
            text[number_match.end() :].lstrip(),
        )
        for currency in ("us$", "usd", "inr", "rs.", "rs", "₹", "$"):
            start = len(prefix) - len(currency)
            if prefix.lower().endswith(currency) and (
                len(currency) == 1 or is_whole_word(prefix, start, len(prefix))
            ):
                units = [
                    suffix[: len(unit)]
                    for unit in ("mn", "bn", "cr", "lakh", "million", "billion")
                    if suffix.lower().startswith(unit)
                ]
                return " ".join([prefix[start:], number_match[0], *units])
    return "Undisclosed"


def investors(text):
    def extract_names(trigger):
        sentence = "".join(re.findall(f"(?i){trigger}([^.\n]*)", text)[:1]).strip(
            " \t:-–—"
        )
        tokens = [
            "," if token.lower() == "and" else token
            for token in re.findall(r"\w+|\W", sentence)
        ]
        return ", ".join(
            filter(
                None, (" ".join(name.split()) for name in "".join(tokens).split(","))
            )
        )

    return next(filter(None, map(extract_names, rules.INVESTOR_TRIGGERS)), "Unknown")


def extract_page_records(page, articles_only=False):
    """Yield one record per card on the page, with every field the queries extract."""
    root = TreeBuilder(page["html"]).path[0]
    fallback_cards = (
        []
        if articles_only
        else root.select("div", "section", classes="card|story|article|result")
    )
    published_meta_attrs = [
        node.attributes
        for node in root.select("meta")
        if node.attributes.get("property") == "article:published_time"
    ]
    title = root.first_text("title")
    page_time = root.first_time()
    for position, card in enumerate(root.select("article") or fallback_cards, 1):
        text = card.text(" ")
        h2 = card.first_text("h2")
        h3 = card.first_text("h3")
        href = next(
            (
                link.attributes["href"]
                for link in card.select("a")
                if "href" in link.attributes
            ),
            None,
        )
        url = page["base_url"] if href is None else href
        if not re.match("https?://", url):
            url = "{0.scheme}://{0.netloc}/".format(
                urlsplit(page["base_url"])
            ) + url.removeprefix("/")
        tags = [
            node.text(" ") for node in card.select(classes="tag|category|label|badge")
        ]
        url_keywords = [
            word
            for word in re.findall("[a-z0-9]+", url.lower())
            if word in rules.URL_SECTOR_WORDS
        ]
        sectors = [tag for tag in tags if 1 < len(tag) < 51] + [
            w.upper() if len(w) == 2 else w.capitalize() for w in url_keywords
        ]
        text_dates = re.findall(
            r"\b[A-Z][a-z][a-z]\s+\d\d?,\s+\d{4}\b", text
        ) + re.findall(r"\b\d\d?\s+[A-Z][a-z]+\s+\d{4}\b", text)
        date_candidates = [("card_time", card.first_time()), ("page_time", page_time)]
        date_candidates += [
            ("meta", attrs.get("content")) for attrs in published_meta_attrs[:1]
        ] + [("text", text_date) for text_date in text_dates]
        date_source, date_published = next(
            (candidate for candidate in date_candidates if candidate[1]), ("none", None)
        )
        name = strip_suffix(
            strip_suffix(h2 or h3 or title or "", "|", page["source"]), "-", "Funding"
        )
        yield page | {
            "card_pos": position,
            "card_text": text,
            "h2": h2,
            "h3": h3,
            "page_title": title,
            "href": href,
            "startup_name": " ".join(name.split()) or "Unknown",
            "funding_amount": extract_amount(text),
            "funding_round": find_first_keyword(
                text, rules.FUNDING_ROUNDS, "Undisclosed"
            ),
            "sector": [*sectors, "Unknown"][0],
            "investor_names": investors(text),
            "city": find_first_keyword(text, rules.CITIES, "Unknown"),
            "date_published": date_published,
            "found_in": date_source,
            "article_url": url,
        }


def extract_all_records(pages):
    return [
        record
        for page in pages
        if page["status"] == 200
        for record in extract_page_records(page)
    ]


def crawls(pages):
    """Return each crawl's counts and extracted records (``found``), keyed by run ID and role."""
    summaries = {}
    sorted_pages = sorted(
        pages,
        key=lambda page: (
            page["run_id"],
            page["crawl_role"],
            page["page_no"],
            page["fetch_id"],
        ),
    )
    for (run_id, role), crawl_pages in groupby(
        sorted_pages, lambda page: (page["run_id"], page["crawl_role"])
    ):
        crawl_pages = list(crawl_pages)
        if role == "browser":
            records = [
                r | {"source": f"browser-{r['source']}"}
                for page in crawl_pages
                for r in extract_page_records(page, True)
            ]
        else:
            crawl_pages = crawl_pages[
                : next(
                    (
                        n
                        for n, page in enumerate(crawl_pages, 1)
                        if page["status"] in (403, 429)
                    ),
                    None,
                )
            ]
            records = extract_all_records(crawl_pages)
        statuses = [page["status"] for page in crawl_pages]
        summaries[run_id, role] = crawl_pages[0] | {
            "attempted": len(crawl_pages),
            "successful": statuses.count(200),
            "blocked": statuses.count(403) + statuses.count(429),
            "failed": sum(status not in (200, 403, 429) for status in statuses),
            "records": len(records),
            "found": records,
        }
    return summaries


def runs(pages, roles):
    """Yield the crawl selected for each run from the given roles, with its extracted records (``found``)."""
    crawl_summaries = crawls([page for page in pages if page["crawl_role"] in roles])
    empty_crawl = {
        "source": None,
        "attempted": 0,
        "successful": 0,
        "blocked": 0,
        "records": 0,
        "found": [],
    }
    for run_id in sorted({run_id for run_id, _ in crawl_summaries}):
        primary = crawl_summaries.get((run_id, "primary"), empty_crawl)
        reason = (
            "blocked"
            if primary["blocked"]
            else "too_few" if primary["records"] < 5 else "ok"
        )
        attempted_crawls = (
            [primary]
            if reason == "ok"
            else [primary, crawl_summaries.get((run_id, "fallback"), empty_crawl)]
        )
        selected_crawl = crawl_summaries.get((run_id, "browser"), attempted_crawls[-1])
        attempted, successful = (
            sum(crawl[metric] for crawl in attempted_crawls)
            for metric in ("attempted", "successful")
        )
        yield selected_crawl | {
            "run_id": run_id,
            "used_role": "primary" if reason == "ok" else "fallback",
            "reason": reason,
            "source_used": selected_crawl["source"],
            "pages_attempted": attempted,
            "pages_successful": successful,
            "pages_failed": attempted - successful,
        }


def snapshots(pages, roles):
    return [
        record | {"pos": pos}
        for run in runs(pages, roles)
        for pos, record in enumerate(run["found"], 1)
    ]
