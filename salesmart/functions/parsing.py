"""Strict parsers for untrusted strings. Each returns null for malformed input.

Spark's casts are lenient: they trim whitespace, and accept `2025` as a date and `1d` as a number.
The format is therefore validated with a regex first, and the cast only rejects out-of-range values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.numbers import is_finite

# Regex patterns for the accepted formats.
_INTEGER = r"-?\d+"
_DECIMAL = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_YEAR = r"(?!0000)\d{4}"
_DATE = _YEAR + r"-\d{2}-\d{2}"
_TIMESTAMP = _DATE + r"(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)?"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse digits with an optional minus sign as `data_type`; null on overflow."""
    return F.when(_matches_pattern(text, _INTEGER), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number as a double."""
    number = text.try_cast("double")
    return F.when(_matches_pattern(text, _DECIMAL) & is_finite(number), number)


def parse_year(text: Column) -> Column:
    """Parse a four-digit year as a timestamp at midnight on 1 January."""
    return F.when(_matches_pattern(text, _YEAR), text.try_cast("timestamp_ntz"))


def parse_date(text: Column) -> Column:
    """Parse a valid yyyy-MM-dd date as a timestamp at midnight."""
    return F.when(_matches_pattern(text, _DATE), text.try_cast("timestamp_ntz"))


def parse_timestamp(text: Column) -> Column:
    """Parse a date, optionally followed by a space or T and HH:mm:ss with up to six decimals."""
    return F.when(_matches_pattern(text, _TIMESTAMP), text.try_cast("timestamp_ntz"))
