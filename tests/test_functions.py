"""Unit tests for column functions. The malformed values are synthetic test data."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, concat, lit, lower, struct, when

from dealsift.functions import (
    amounts,
    categories,
    dates,
    documents,
    names,
    numbers,
    text,
)
from dealsift.session import session_settings
from tests.awkward_tables import NBSP, WIDE_SPACE
from tests.support import assert_column_results, evaluate_column_function

# Maps each raw amount to its expected values under the (current, legacy) rules.
AMOUNT_CASES = {
    "US$ 5 Mn": (5.0, 5.0),
    "$1.2 Bn": (1200.0, 1200.0),
    "₹ 120 Cr": (14.4, 14.4),
    "INR 1,000": (120.0, 120.0),
    "$2.675 Mn": (2.67, 2.67),
    "$500,000": (500000.0, 500000.0),
    "Rs. 50 crore": (6.0, None),
    "Rs.50 crore": (6.0, 0.06),
    "R,s.50": (6.0, 0.06),
    "USD 1.2 Billion": (1200.0, None),
    "5 million dollars": (None, 0.6),
    **dict.fromkeys(
        [
            "₹ 50 Lakh",
            "€5 million",
            "$1.2.3",
            "approx. $5",
            "$" + "9" * 400,
            "n/a",
            "",
            None,
        ],
        (None, None),
    ),
}
SECTOR_CASES = {
    "health insurance": ("Fintech", "Fintech"),
    " Enterprise Software": ("SaaS", "SaaS"),
    "Gen-AI": ("AI/ML", "AI/ML"),
    "retail": ("E-commerce", "AI/ML"),
    "supply chain": ("Logistics", "AI/ML"),
    "Blockchain": ("Other", "AI/ML"),
    "hospitality": ("Travel", "Healthtech"),
    "developer tools": ("Other", "Mobility"),
    **dict.fromkeys(["Crypto", "", None], ("Other", "Other")),
}


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.mark.parametrize("legacy", [False, True])
def test_converts_amounts_to_usd_millions(spark, either_mode, legacy):
    expected = {
        raw_amount: values[legacy] for raw_amount, values in AMOUNT_CASES.items()
    }
    assert_column_results(
        spark,
        lambda raw: amounts.to_usd_millions(
            amounts.normalize_amount(raw, legacy), legacy=legacy
        ),
        expected,
    )


def test_exchange_rate_is_configurable(spark):
    assert_column_results(
        spark,
        lambda amount: amounts.to_usd_millions(amount, crore_rate=0.1),
        {"₹30 cr": 3.0, "$30": 30.0},
    )


@pytest.mark.parametrize("legacy", [False, True])
def test_categorizes_sectors(spark, legacy):
    expected = {tag: values[legacy] for tag, values in SECTOR_CASES.items()}
    assert_column_results(
        spark,
        lambda tag: categories.categorize_sector(lower(tag), legacy=legacy),
        expected,
    )


def test_normalizes_cities(spark):
    cases = {
        f"{NBSP}Bengaluru\t": "Bangalore",
        "bengaluru": "bengaluru",
        "Delhi NCR": "Delhi",
        WIDE_SPACE: "Unknown",
        None: "Unknown",
    }
    assert_column_results(
        spark, lambda city: categories.normalize_city(text.strip(city)), cases
    )


def test_parses_news_dates(spark, either_mode):
    valid_dates = [
        "2024-01-15T01:00:00+05:30",
        "2024-01-15t23:0:0z",
        "2024-1-15",
        "JANUARY  15, 2024",
        " 15 jan 2024\n",
        "1/15/2024",
    ]
    invalid_dates = [
        "2024-01-15T10:00:00.000Z",
        "2024-01-15 10:00:00",
        "2024-01-15T10:60:00",
        "31/02/2024",
        "1/2/24",
    ]
    invalid_dates += [
        "Janu 15, 2024",
        "Jan 15,2024",
        "0000-01-15",
        "२०२४-01-15",
        "",
        None,
    ]
    cases = dict.fromkeys(valid_dates, date(2024, 1, 15)) | dict.fromkeys(invalid_dates)
    assert_column_results(
        spark,
        dates.read_news_date,
        cases | {"03/04/2024": date(2024, 4, 3), "May 1, 2024": date(2024, 5, 1)},
    )


def test_parses_numbers_from_strings(spark, either_mode):
    number_cases = {" +.5 ": 0.5, "7.": 7.0, "1E3": 1000.0} | dict.fromkeys(
        ["1e999", "NaN", "Infinity", "7d", "0x10", "1 2", "."]
    )
    assert_column_results(spark, numbers.read_number, number_cases)
    leading_integer_cases = {
        "7up": 7,
        " -6.9": -6,
        "+007": 7,
        "2147483647": 2147483647,
    } | dict.fromkeys(["2147483648", "x7", "- 1", ""])
    assert_column_results(spark, numbers.read_leading_integer, leading_integer_cases)


def test_rounding_uses_exact_binary_value(spark):
    def compute_value(step):
        return step / 200 * 0.12 if step % 3 == 0 else step / 200

    step = col("id")
    value = when(step % 3 == 0, step / 200 * 0.12).otherwise(step / 200)
    rounded_df = spark.range(-999, 30_000).select(
        step,
        numbers.format_two_decimals(value),
        numbers.format_two_decimals_half_up(value),
    )
    for step, half_even, half_up in rounded_df.collect():
        assert half_even == f"{compute_value(step):.2f}"
        assert half_up == str(
            Decimal(compute_value(step)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )


def test_plain_decimal_uses_shortest_round_trip_representation(spark):
    rng = random.Random(1)
    values = [
        5.0,
        14.4,
        500000.0,
        1e7,
        1e-7,
        0.1 + 0.2,
        -2.5,
        *(rng.random() * 10 ** rng.randint(-9, 12) for _ in range(100)),
    ]
    assert evaluate_column_function(spark, numbers.plain_decimal, values, "double") == [
        f"{Decimal(repr(v)).normalize():f}" for v in values
    ]


def test_normalizes_company_investor_and_article_keys(spark):
    assert_column_results(
        spark,
        names.company_key,
        {f" ACME{NBSP} Labs\n": "acme labs", "Unknown  startup": None, " ": None},
    )
    assert_column_results(
        spark,
        names.investor_list,
        {f"B  b,{NBSP}a ,,UNKNOWN, A": ["b  b", "a"], "": [], None: None},
    )
    assert_column_results(
        spark,
        names.article_address,
        {"https://www.a.example/x//?q=/#y": "a.example/x", "HTTP://a/": "HTTP://a"},
    )


def test_json_parsing_preserves_value_types_and_number_formatting(spark):
    cases = {
        "-17": ("number", "-17"),
        "-0": ("number", "-0"),
        "5.0": ("number", "5.0"),
        "2.50": ("number", "2.50"),
        "-1e-07": ("number", "-1e-07"),
        "1" + "0" * 50: ("number", "1" + "0" * 50),
        '"5"': ("string", "5"),
        r'"a\"1,\\ 2]\n"': ("string", 'a"1,\\ 2]\n'),
        '"null"': ("string", "null"),
        "null": ("null", None),
        "true": ("boolean", "true"),
        "{}": ("object", "{}"),
        '[ 1.0 , "2" ]': ("array", '[1.0,"2"]'),
        '{"b": 1E+2, "a": {"é": []}}': ("object", '{"a":{"é":[]},"b":1E+2}'),
    }

    def parse_type_and_text(raw_json):
        value = documents.parse_document(concat(lit('{"x": '), raw_json, lit(" }")))[
            "x"
        ]
        return struct(documents.value_type(value), documents.value_text(value))

    assert_column_results(spark, parse_type_and_text, cases)


def test_parses_large_json_document_without_truncation(spark):
    document = '{"a": "' + '\\"' * 200_000 + '", "b": [' + '"s", ' * 100_000 + "1.50]}"
    parsed_df = spark.createDataFrame([(document,)], "doc string").withColumn(
        "doc", documents.parse_document(col("doc"))
    )
    fields = parsed_df.select(*documents.field_texts("doc", ["a", "b"])).first()
    assert fields.a == '"' * 200_000 and fields.b.endswith('"s",1.50]')
