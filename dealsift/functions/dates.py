"""Date and wall-clock timestamp expressions. All results are independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    datediff,
    extract,
    find_in_set,
    lit,
    lower,
    make_dt_interval,
    minute,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    trim,
    when,
)

from dealsift import rules
from dealsift.functions.text import case_when

MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

_YEAR = "(?<year>(?!0000)[0-9]{4})"
_MONTH = "(?<month>0?[1-9]|1[0-2])"
_MONTH_NAME = "(?<month>{})".format(
    "|".join([*MONTHS, *(month[:3] for month in MONTHS)])
)
_DAY = "(?<day>[0-9]{1,2})"
_TIME = "(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"
_OFFSET = "(?:Z|[+-](?:[01][0-9]|2[0-3]):?[0-5][0-9])"
_WHITESPACE = r"\p{IsWhite_Space}"

# Date formats used by news sites.
_YEAR_FIRST = f"{_YEAR}-{_MONTH}-{_DAY}(?:T{_TIME}{_OFFSET}?)?"
_DAY_FIRST = f"{_DAY}/{_MONTH}/{_YEAR}"
_MONTH_FIRST = f"{_MONTH}/{_DAY}/{_YEAR}"
_NAMED_MONTH_FIRST = f"{_MONTH_NAME}{_WHITESPACE}++{_DAY},{_WHITESPACE}++{_YEAR}"
_NAMED_DAY_FIRST = f"{_DAY}{_WHITESPACE}++{_MONTH_NAME}{_WHITESPACE}++{_YEAR}"

_ISO_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def timestamp_ntz_literal(timestamp: datetime | Column) -> Column:
    """Convert a ``datetime`` to a ``timestamp_ntz`` literal. Columns are returned unchanged.

    Calling ``lit`` directly would shift a ``datetime`` from the system time zone to the session time zone.
    """
    return (
        timestamp
        if isinstance(timestamp, Column)
        else lit(timestamp.isoformat()).cast("timestamp_ntz")
    )


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which is affected by DST gaps in the session time zone."""
    return timestamp - make_dt_interval(
        mins=minute(timestamp), secs=extract(lit("SECOND"), timestamp)
    )


def truncate_to_second(timestamp: Column) -> Column:
    """Drop the fractional seconds from a timestamp."""
    return timestamp - make_dt_interval(secs=extract(lit("SECOND"), timestamp) % 1)


def read_news_date(text: Column) -> Column:
    """Parse a date in any supported news format, ignoring case. Return null for unrecognized or invalid dates.

    Any time and UTC offset are validated but never shift the date. Ambiguous slash-separated dates are
    parsed as day-first.
    """

    def anchor_pattern(pattern: str) -> str:
        return rf"(?is)\A{_WHITESPACE}*+{pattern}{_WHITESPACE}*+\z"

    def to_iso(pattern: str, month: str = "${month}") -> Column:
        """Reformat the text as year-month-day. All three parts are empty if the pattern does not match."""
        return regexp_replace(
            text, rf"{anchor_pattern(pattern)}|\A.*", "${year}-" + month + "-${day}"
        )

    def named_month_to_iso(pattern: str) -> Column:
        month_abbreviations = lit(",".join(month[:3] for month in MONTHS))
        month = find_in_set(
            lower(regexp_extract(text, "[A-Za-z]{3}", 0)), month_abbreviations
        )
        return replace(to_iso(pattern, "M"), lit("M"), month.cast("string"))

    # Branch on the separator so most values are tested against only one pattern.
    cases = [
        (text.contains("-"), to_iso(_YEAR_FIRST)),
        (
            text.contains("/"),
            when(text.rlike(anchor_pattern(_DAY_FIRST)), to_iso(_DAY_FIRST)).otherwise(
                to_iso(_MONTH_FIRST)
            ),
        ),
        (
            text.rlike(anchor_pattern(_NAMED_MONTH_FIRST)),
            named_month_to_iso(_NAMED_MONTH_FIRST),
        ),
        (
            text.rlike(anchor_pattern(_NAMED_DAY_FIRST)),
            named_month_to_iso(_NAMED_DAY_FIRST),
        ),
    ]
    return nullif(case_when(cases), lit("--")).try_cast("date")


def parse_iso_date(text: Column) -> Column:
    """Parse a yyyy-mm-dd date, ignoring surrounding spaces. Return null if invalid."""
    return when(text.rlike(rf"\A *{_ISO_DATE} *\z"), trim(text).try_cast("date"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse a 'yyyy-mm-dd hh:mm:ss' timestamp, ignoring surrounding spaces. Return null if invalid."""
    pattern = rf"\A *{_ISO_DATE} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} *\z"
    return when(text.rlike(pattern), trim(text).try_cast("timestamp_ntz"))


def age_in_days(published: Column | str, as_of: date | Column) -> Column:
    """Return the days from publication to ``as_of``: negative for future dates, ``UNKNOWN_AGE`` for null dates."""
    return coalesce(datediff(lit(as_of), published), lit(rules.UNKNOWN_AGE))
