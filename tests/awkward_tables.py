"""Small input tables covering edge cases: nulls, duplicates, ties, hot keys, unusual whitespace and malformed text.

All names, addresses and corrupted values are synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta

from dealsift.schemas import INPUT_TABLES
from dealsift.sources.tables import table_path
from tests.support import write_parquet

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
# WIDE_A sorts before ROCKET by code point, but after it by UTF-16 code unit.
WIDE_A = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"
ROCKET = "\N{ROCKET}"
BLANKS = [None, "", " "]

SITES = [
    {
        "source": "wire",
        "base_url": "https://wire.example/deals",
        "fallback_source": "desk",
    },
    {
        "source": "desk",
        "base_url": "http://energy.desk.example:8080?q=raises",
        "fallback_source": None,
    },
    {
        "source": "c++ (post)",
        "base_url": "https://post.example/topic/",
        "fallback_source": "wire",
    },
]
NAMES = [
    *["Acme"] * 6,
    "ACME",
    f" Acme{NBSP}",
    "Acme  Labs",
    "acme labs",
    'Bolt "One", Inc.',
    "Bolt\\",
    "Cafe\r\nBar",
    "सेवा",
    "Unknown",
    "Unknown Startup",
    "N/A",
    "#1",
    *BLANKS,
]
AMOUNTS = [
    "US$ 5 Mn",
    "$2.675 Mn",
    "Rs. 50 crore",
    "Rs.50 crore",
    "USD 1.2 Billion",
    "₹ 50 Lakh",
    "INR 1,000",
    "$1.2.3",
    "5 million dollars",
    "approx. $5",
    "$.5",
    "$0.125",
    "₹2 lakh crore",
    "€5",
    "Undisclosed",
    *BLANKS,
]
STAGES = [
    "Seed",
    "Seed",
    "Seed",
    "Series A",
    "series a",
    "Angel",
    "Bridge",
    "Undisclosed",
    ROCKET,
    WIDE_A,
    *BLANKS,
]
TAGS = [
    "FinTech",
    "Retail",
    "Gen-AI",
    "ai_ml",
    "éai",
    "hospitality",
    "EV charging",
    "developer tools",
    *BLANKS,
]
SECTORS = [
    *["Fintech"] * 5,
    "fintech",
    "SaaS",
    "Other",
    "Media",
    ROCKET,
    WIDE_A,
    *BLANKS,
]
CITIES = [
    "Pune",
    "Pune",
    "Pune",
    f"\tBengaluru{WIDE_SPACE}",
    "bengaluru",
    "Delhi  NCR",
    "NCR",
    "Unknown",
    *BLANKS,
]
PRIORITIES = ["High", "High", "HIGH", "Medium", "low", "Unknown", *BLANKS]
FUNDS = [
    "Alpha",
    "Alpha",
    " ALPHA",
    f"Beta{NBSP}",
    "Gamma  Fund",
    "Société",
    "Unknown",
    "n/a",
    "",
    WIDE_A,
    ROCKET,
]
DATES = [
    "2026-04-03",
    "2026-4-3T1:2:3Z",
    "03/04/2026",
    f"APR{NBSP} 3, 2026",
    " 3 april 2026\n",
    "04/13/2026",
    "2026-04-03T23:30:00-0800",
    "2026-04-03T10:00:00.000Z",
    "2026-04-03 10:00:00",
    "2026-04-03T24:00:00",
    "30/02/2026",
    "1/2/26",
    "Sept 3, 2026",
    "0999-01-01",
    "0000-01-01",
    "2027-01-01",
    "soon",
    *BLANKS,
]
# Because of DST transitions in New York, the first local time does not exist and the last is ambiguous.
TIMESTAMPS = [
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 3, 8, 23, 59, 59, 999999),
    datetime(2026, 11, 1, 1, 30, 0, 500),
]
JSON_VALUES = [
    5,
    5.0,
    2.5,
    -1e-07,
    True,
    None,
    "5",
    "",
    [],
    [1.0, {"b": None, "a": 'q"\\'}],
    {"z": "é", "a": 1},
]
MALFORMED_FILES = [
    None,
    "",
    " \n",
    "[",
    "[{}] x",
    "[1][2]",
    "[1],2",
    "[1,]",
    "[NaN]",
    "[01]",
    "{}",
    "null",
    "7",
    " [ ] ",
]
MALFORMED_FILES += [
    '""',
    "[1],[2]",
    "[1]]",
    "['a']",
    '["\t"]',
    "[1.0,]",
    "{1.0: 2}",
    '{"error": [1]}',
]
MARKUP = [
    "<article>",
    "<ARTICLE data-x='>'>",
    "</article>",
    "</article >",
    '<div class="Story">',
    "<section class=result>",
    "</div>",
    "</section>",
    "<div>",
    "<p>",
    "</p>",
    "</span>",
    "<br>",
    "<br/>",
    '<img class="tag" alt="Pune">',
    "<h2>Acme <b>Pay</b></h2>",
    "<h2> </h2>",
    "<h2>Bolt - funding | WIRE</h2>",
    "<h3>| C++ (post)</h3>",
    "<h3>Zed\n\tLabs",
    '<a href=" /x?a=1&amp;b=2 ">',
    "<a href=''>",
    "<a href>",
    "<a name=top>",
    "<a HREF=ai-y>",
    '<a href="//h/saas">',
    "</a>",
    '<a href="https://news.example/1">',
    '<i class="badge">*</i>',
    '<em class="a Label">Gen <u>AI</u></em>',
    f'<b class="tags">{"x" * 51}</b>',
    '<time datetime=" 2026-04-03 ">then</time>',
    "<time>now</time>",
    '<meta property="article:published_time" content="3 April 2026">',
    "<title>Deals &amp; more</title>",
    "<!-- <article> $9 Bn -->",
    '<script>var a = "<article>led by x</p>";</script>',
    "<style>article{}</style>",
    " raised &#8377;40 crore in a pre-series b ",
    " investors, got US$&nbsp;5.5Mn. ",
    " seedling Ventures, a SEED deal ",
    " in Pune-based Suratgarh, MUMBAI ",
    " fuelled by: Sand AND Bandit,, and Co - ",
    " led by. Backed by A\nB ",
    " on Apr 3,  2026 ",
    " 13 April 2026 ",
    " a < b ",
]


def _to_json(value, **options):
    """Serialize to JSON without zero-padded exponents, matching DuckDB. Other number formats are tested separately."""
    return json.dumps(value, **options).replace("e-07", "e-7")


class _RowGenerator(random.Random):
    """Random row generator. Small value pools make duplicate keys and ties common."""

    def url(self):
        article_url = f"https://news.example/{self.randrange(60)}"
        variants = [
            f"{article_url}/?utm=1",
            f"{article_url}#top",
            article_url.replace("https://", "http://www."),
        ]
        return self.choice(
            [article_url] * 5
            + variants
            + [SITES[0]["base_url"]] * 3
            + ["https://", *BLANKS]
        )

    def investors(self):
        large_syndicate = (
            [f"Fund {i}" for i in range(70)] if self.random() < 0.02 else []
        )
        linked_pair = [
            f"Link {start + offset}"
            for start in [self.randrange(25)]
            for offset in (0, 1)
        ]
        return self.choice(
            [
                None,
                ",".join(linked_pair),
                ",".join(self.choices(FUNDS, k=self.randrange(5)) + large_syndicate),
            ]
        )

    def raw_record(self):
        pools = {
            "startup_name": NAMES,
            "funding_amount": AMOUNTS,
            "funding_round": STAGES,
            "sector": TAGS,
        }
        pools |= {
            "city": CITIES,
            "date_published": DATES,
            "source": ["wire", "wire", "desk", "Desk", *BLANKS],
        }
        record = {name: self.choice(pool) for name, pool in pools.items()}
        if self.random() < 0.01:
            record["startup_name"] = "x" * 301
        return record | {"investor_names": self.investors(), "article_url": self.url()}

    def document(self):
        document = {
            name: value
            for name, value in self.raw_record().items()
            if self.random() < 0.85
        }
        extra_keys = [
            "funding_amount",
            "City",
            "loaded_at",
            "extra",
            "",
            'a"b.c',
            "article_url",
        ]
        return document | {self.choice(extra_keys): self.choice(JSON_VALUES)}

    def snapshot(self):
        elements = [
            self.document() if self.random() < 0.9 else self.choice(JSON_VALUES)
            for _ in range(12)
        ]
        return _to_json(
            elements, indent=self.choice([None, 2]), ensure_ascii=self.random() < 0.5
        )

    def lead(self, lead_id):
        return {
            "id": lead_id,
            "startup_name": self.choice(NAMES) or "",
            "funding_amount_raw": self.choice(AMOUNTS),
            "funding_amount_usd_mn": self.choice(
                [None, 0.0, -2.5, 0.125, 0.99, 1.0, 2.675, 10.0, 10.01, 1e7, 1e-05]
            ),
            "funding_round": self.choice(STAGES),
            "sector": self.choice(SECTORS),
            "investor_names": self.investors(),
            "city": self.choice(CITIES),
            "date_published": self.choice(
                [
                    None,
                    date(2026, 4, 3),
                    date(2026, 5, 1) - timedelta(self.randrange(400)),
                ]
            ),
            "days_since_funding": self.choice([None, -2, 7, 8, 30, 31, 90, 91]),
            "date_was_estimated": self.choice([None, True, False, False]),
            "article_url": self.choice(
                [self.url(), None, f"https://old.example/{lead_id}", f"old/{lead_id}"]
            ),
            "source": self.choice(["wire", *BLANKS]),
            "lead_score": self.choice([None, -1, 0, 4, 5, 7, 7, 7, 10, 11]),
            "lead_priority": self.choice(PRIORITIES),
            "scraped_at": self.choice([None, *TIMESTAMPS]),
        }

    def staged_line(self, index):
        lead_id = f"new {self.randrange(150)}"
        line = {
            name: None if value is None else str(value)
            for name, value in _RowGenerator(lead_id).lead(lead_id).items()
        }
        line |= {
            "startup_name": "Acme",
            "days_since_funding": self.choice(["7.0", " -2.5 ", "1e2", "NaN", *BLANKS]),
        }
        line["date_was_estimated"] = self.choice(
            ["True", " TRUE", "1", "1.0", "no", *BLANKS]
        )
        if self.random() < 0.1:
            line["date_published"] = self.choice(
                ["2026-02-30", "2026-4-3", " 2026-04-03 ", "soon"]
            )
        invalid_values = [
            ("id", ""),
            ("id", "lead 3"),
            ("id", "new 1"),
            ("startup_name", None),
            ("city", ROCKET * 101),
        ]
        invalid_values += [
            ("lead_score", "3000000000"),
            ("lead_score", "7d"),
            ("funding_amount_usd_mn", "1e999"),
        ]
        valid_values = [
            ("city", ROCKET * 100),
            ("lead_score", "2147483647.9"),
            ("funding_amount_usd_mn", "+.5"),
        ]
        overrides = (
            [self.choice(invalid_values + valid_values)] if self.random() < 0.08 else []
        )
        return (
            line
            | dict(overrides)
            | {"line_id": index - 20, "load_id": self.randrange(50)}
        )

    def request(self, index):
        filters = {
            "sector": SECTORS,
            "funding_round": STAGES,
            "city": CITIES,
            "lead_priority": PRIORITIES,
        }
        return {
            name: self.choice(pool) if self.random() < 0.3 else None
            for name, pool in filters.items()
        } | {
            "request_id": index,
            "requested_at": TIMESTAMPS[0],
            "route": self.choice(["list", "list", "lookup", "health"]),
            "lead_id": self.choice(
                ["lead 1", "lead 1", "lead 1 ", "LEAD 2", f"lead {index}", None]
            ),
            "min_score": self.choice(
                [
                    None,
                    None,
                    "",
                    "0",
                    " +5",
                    "6.9",
                    "7up",
                    "-9",
                    "high",
                    "99",
                    "2147483648",
                ]
            ),
            "page": self.choice([None, None, "0", "2", "3", "7", "last", "2000000000"]),
            "page_size": self.choice([None, "0", "3", "7", "500", "all"]),
        }

    def page(self, index):
        site = self.choice(SITES[:1] + SITES)
        return {
            "fetch_id": 1000 - index * 7,
            "run_id": self.choice([0, self.randrange(20), self.randrange(20)]),
            "crawl_role": self.choice(
                ["primary"] * 8 + ["fallback"] * 6 + ["browser", "probe"]
            ),
            "source": site["source"],
            "base_url": site["base_url"],
            "page_no": self.randint(1, 5),
            "status": self.choice([200] * 10 + [403, 429, 500, None]),
            "fetched_at": TIMESTAMPS[0]
            + timedelta(
                minutes=30 * self.randrange(-4, 30), microseconds=self.randrange(2)
            ),
            "html": (
                "".join(self.choices(MARKUP, k=self.randrange(70)))
                if self.random() < 0.95
                else None
            ),
        }


def generate_edge_case_rows(seed=7):
    """Generate rows for every input table, keyed by table name."""
    generator = _RowGenerator(seed)
    records = [
        {
            "record_id": 500 - i,
            "batch_id": generator.choice([0, generator.randrange(30)]),
            "scraped_at": generator.choice(TIMESTAMPS),
        }
        | generator.raw_record()
        for i in range(600)
    ]
    requests = [generator.request(i) for i in range(150)]
    contents = (
        [generator.snapshot() for _ in range(25)]
        + MALFORMED_FILES
        + ["[1, null]", "[{}]"]
    )
    urls = [
        SITES[0]["base_url"],
        "",
        *(f"https://news.example/{i}" for i in range(0, 90, 2)),
    ]
    return {
        "news_sites": SITES,
        "fetched_pages": [generator.page(i) for i in range(200)],
        "raw_records": records + records[:30] + records[:1] * 50,
        "raw_files": [
            {
                "file_id": i,
                "written_at": generator.choice(TIMESTAMPS),
                "content": content,
            }
            for i, content in enumerate(contents + contents[:2])
        ],
        "raw_archive": [
            {
                "article_url": url,
                "doc": _to_json(generator.document()) if url else "{}",
                "loaded_at": generator.choice(TIMESTAMPS),
            }
            for url in urls
        ],
        "stored_leads": [
            generator.lead(f"lead {suffix}")
            for suffix in [*range(300), "1 ", WIDE_A, ROCKET]
        ],
        "cleaned_leads": [
            generator.lead(f"clean {i}") | {"scraped_at": generator.choice(TIMESTAMPS)}
            for i in range(120)
        ],
        "staged_leads": [generator.staged_line(i) for i in range(300)],
        "search_requests": requests + requests[:10],
        "imported_leads": [generator.lead(f"imported {i}") for i in range(100)],
        "retold_records": records[:200] + records[:10],
    }


def write_edge_case_tables(folder, seed=7):
    for name, rows in generate_edge_case_rows(seed).items():
        write_parquet(table_path(folder, name), INPUT_TABLES[name], rows)
