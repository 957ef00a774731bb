"""Number parsing and formatting. These functions never raise on malformed text, with or without ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    regexp_substr,
    try_divide,
    when,
)

_NUMBER = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
_LEADING_INTEGER = r"\A *[+-]?[0-9]+"
_FULL_PRECISION_FORMAT = "0." + "#" * 340


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def read_number(text: Column) -> Column:
    """Parse the entire text as a finite decimal number, ignoring surrounding spaces. Return null if it is invalid."""
    return finite_or_null(when(text.rlike(_NUMBER), text.try_cast("double")))


def read_leading_integer(text: Column) -> Column:
    """Parse the leading 32-bit integer ('7up' is 7, '6.9' is 6), or return null if there is none."""
    return regexp_substr(text, lit(_LEADING_INTEGER)).try_cast("int")


def format_two_decimals(number: Column) -> Column:
    """Format a number with two decimal places, rounding its exact binary value half to even.

    ``round`` and ``bround`` use the shortest decimal representation instead, so they round 2.675, which is
    stored as 2.67499..., up to 2.68.
    """
    return call_function("format_number", number, lit("0.00"))


def format_two_decimals_half_up(number: Column) -> Column:
    """Like ``format_two_decimals``, but round ties away from zero. Only odd eighths are exact ties in binary."""
    is_tie = F.abs(number) % 0.25 == 0.125
    return format_two_decimals(
        when(is_tie, F.round(number, 2)).when(number == 0, 0.0).otherwise(number)
    )


def plain_decimal(number: Column) -> Column:
    """Format a number without an exponent or trailing zeros: 5, 14.4, 500000."""
    return when(number == 0, "0").otherwise(
        call_function("format_number", number, lit(_FULL_PRECISION_FORMAT))
    )


def divide_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def zero_if_null(number: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))
