"""Parse monetary amounts from news text and convert them to millions of US dollars."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract,
    regexp_substr,
    replace,
    when,
)

from dealsift import rules
from dealsift.functions.numbers import finite_or_null, format_two_decimals
from dealsift.functions.text import case_when

# Lowercase patterns for currency symbols and names (besides ISO codes), and for unit suffixes.
CURRENCY_PATTERNS = {
    "USD": r"\$|dollar",
    "INR": r"₹|rupee|(?<!\p{L})rs(?!\p{L})",
    "EUR": "€",
    "GBP": "£|pound",
}
UNIT_MULTIPLIERS = {
    "k|thousand": 1e3,
    "lakh|lac": 1e5,
    "m|mn|million": 1e6,
    "cr|crore": 1e7,
    "b|bn|billion": 1e9,
}
# Below this threshold, a number with no suffix has an implied unit: crores for rupees, millions for other currencies.
MIN_UNABBREVIATED_AMOUNT = 10_000


def normalize_amount(raw_amount: Column, legacy: bool = False) -> Column:
    """Lowercase an amount and remove commas. Also remove the dot in 'rs.' unless ``legacy`` is set."""
    normalized = replace(lower(raw_amount), lit(","))
    return normalized if legacy else replace(normalized, lit("rs."), lit("rs"))


def to_usd_millions(
    normalized: Column, crore_rate: float = rules.USD_MN_PER_CRORE, legacy: bool = False
) -> Column:
    """Convert the output of ``normalize_amount`` to USD millions, rounded to two decimals, or null if unparseable.

    Dollar amounts are treated as millions unless marked as billions, and rupee amounts as crores. Lakhs and other
    currencies return null. The legacy rules do not recognize 'usd' and treat any 'rs' as rupees, even in 'dollars'.
    """
    contains = normalized.contains
    is_usd = contains("$") if legacy else contains("$") | contains("usd")
    is_inr = (
        contains("₹")
        | contains("inr")
        | (contains("rs") if legacy else normalized.rlike(r"(?<!\p{L})rs"))
    )
    rate = when(
        is_usd, when(contains("bn") | contains("billion"), 1000.0).otherwise(1.0)
    )
    rate = rate.when(is_inr & (contains("cr") | ~contains("lakh")), crore_rate)
    number = regexp_substr(normalized, lit("[0-9.]+")).try_cast("double")
    return format_two_decimals(rate * number).try_cast("double")


def to_usd_millions_with_rates(
    normalized: Column, rates: Mapping[str, float] = rules.USD_RATES
) -> Column:
    """Convert the output of ``normalize_amount`` from any currency in ``rates`` to USD millions; null unless positive.

    Unlike ``to_usd_millions``, which follows the lead table's rules, this supports thousands, lakhs, millions of
    rupees and unabbreviated numbers, and does not round.
    """
    number_pattern = r"\A[^0-9]*+([0-9]++(?:\.[0-9]++)?+)(?!\.[0-9])"
    number = regexp_extract(normalized, number_pattern, 1).try_cast("double")
    currency_matches = {
        code: normalized.rlike(f"{code.lower()}|{CURRENCY_PATTERNS.get(code, '(?!)')}")
        for code in rates
    }
    multipliers = [
        (normalized.rlike(rf"(?U){number_pattern}\s*+(?:{unit})s?\b"), factor)
        for unit, factor in UNIT_MULTIPLIERS.items()
    ]
    multipliers += [
        (number >= MIN_UNABBREVIATED_AMOUNT, 1.0),
        (currency_matches.get("INR", lit(False)), 1e7),
    ]
    rate = case_when(
        (currency_matches[code], float(value)) for code, value in rates.items()
    )
    return finite_or_null(
        when(number > 0, number * case_when(multipliers, 1e6) * rate / 1e6)
    )
