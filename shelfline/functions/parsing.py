"""Parse raw strings into typed values, returning null for invalid input.

Spark's casts accept more than the feeds allow (tabs around a number, text after a date), and its
pattern parsers throw an exception internally on every mismatch. Each parser therefore validates
the format before converting. None depends on ANSI mode or the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_replace, try_to_date, when

# Sentinel values for zero and unknown stock counts.
OUT_OF_STOCK_MARKER = "wala"
UNKNOWN_STOCK_MARKERS = ("null", "N/A")

# Characters to strip from monetary amounts, such as currency symbols and thousands separators.
NON_NUMERIC_PATTERN = "[^0-9.]"

_YEAR = "(?!0000)[0-9]{4}"
_MONTH = "0?[1-9]|1[0-2]"
_DAY_ABOVE_12 = "1[3-9]|2[0-9]|3[01]"
_YEAR_MONTH_DAY = _YEAR + "-[0-9]{1,2}-[0-9]{1,2}"

_INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_ISO_DATE_PATTERN = rf"^{_YEAR_MONTH_DAY}\z"
_ISO_TIMESTAMP_PATTERN = rf"^{_YEAR_MONTH_DAY} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\z"
_NAMED_MONTH_DATE_PATTERN = rf"^[0-9]{{1,2}}-[A-Za-z]{{3}}-{_YEAR}\z"
# Days 1-12 exist in every month, so a slash-separated date is ambiguous exactly when both leading
# numbers are valid months. Otherwise the number above 12 must be the day.
_AMBIGUOUS_SLASH_DATE_PATTERN = rf"^({_MONTH})/({_MONTH})/({_YEAR})\z"
_UNAMBIGUOUS_SLASH_DATE_PATTERN = (
    rf"^(?:({_MONTH})/({_DAY_ABOVE_12})|({_DAY_ABOVE_12})/({_MONTH}))/({_YEAR})\z"
)


def _parse_finite_number(text: Column) -> Column:
    number = text.try_cast("double")
    return when(F.abs(number) < float("inf"), number)


def whole_number(text: Column) -> Column:
    """Parse a 64-bit integer, allowing a sign and surrounding spaces."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def decimal_number(text: Column) -> Column:
    """Parse a finite decimal number, allowing a sign, an exponent and surrounding spaces."""
    return when(text.rlike(_DECIMAL_PATTERN), _parse_finite_number(text))


def money_amount(text: Column) -> Column:
    """Parse a monetary amount, ignoring currency, thousands separators and any minus sign."""
    return _parse_finite_number(regexp_replace(text, NON_NUMERIC_PATTERN, ""))


def stock_count(text: Column) -> Column:
    """Parse an integer stock count, mapping the out-of-stock marker to zero."""
    return when(text == OUT_OF_STOCK_MARKER, 0).otherwise(whole_number(text))


def iso_date(text: Column) -> Column:
    """Parse a year-month-day date. Zero-padding is optional for the month and day."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def iso_timestamp(text: Column) -> Column:
    """Parse a year-month-day date followed by one space and HH:MM:SS as ``timestamp_ntz``."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def moment(value: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def mixed_date(text: Column) -> Column:
    """Parse 2026-1-25, 25-Jan-2026, 1/25/2026 or 25/1/2026. Ambiguous dates return null."""
    slash_date = regexp_replace(
        text, _UNAMBIGUOUS_SLASH_DATE_PATTERN, "$5-$1$4-$2$3"
    ).try_cast("date")
    return (
        when(
            text.contains("/"),
            when(text.rlike(_UNAMBIGUOUS_SLASH_DATE_PATTERN), slash_date),
        )
        .when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))
        .when(text.rlike(_NAMED_MONTH_DATE_PATTERN), try_to_date(text, "d-MMM-yyyy"))
    )


def is_ambiguous_date(text: Column) -> Column:
    """Check whether a date is valid both month-first and day-first, even if the two are equal."""
    return (
        text.isNotNull()
        & text.contains("/")
        & text.rlike(_AMBIGUOUS_SLASH_DATE_PATTERN)
    )


def parse_date_candidates(text: Column) -> tuple[Column, Column]:
    """Return the month-first and day-first interpretations of an ambiguous date."""
    return (
        regexp_replace(text, _AMBIGUOUS_SLASH_DATE_PATTERN, "$3-$1-$2").try_cast(
            "date"
        ),
        regexp_replace(text, _AMBIGUOUS_SLASH_DATE_PATTERN, "$3-$2-$1").try_cast(
            "date"
        ),
    )
