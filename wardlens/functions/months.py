"""Helpers for reporting months in ``YYYY/MM`` format and UTC dates.

Months are compared as integers, so results do not depend on the session time zone.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.columns import ColumnLike, as_column

MONTH_PATTERN = "[0-9]{4}/(0[1-9]|1[0-2])"
SECONDS_PER_DAY = 86_400


def parse_month(month: str) -> tuple[int, int]:
    """Parse a ``YYYY/MM`` string into (year, month), raising ``ValueError`` if it is malformed."""
    if not re.fullmatch(MONTH_PATTERN, month):
        raise ValueError(f"a month is written YYYY/MM, not {month!r}")
    return int(month[:4]), int(month[5:])


def index_of(month: str) -> int:
    """Compute :func:`month_index` in Python for a ``YYYY/MM`` string."""
    year, month_number = parse_month(month)
    return year * 12 + month_number - 1


def previous_month(month: str) -> str:
    """Return the calendar month before a ``YYYY/MM`` string, in the same format."""
    year, month_offset = divmod(index_of(month) - 1, 12)
    return f"{year:04d}/{month_offset + 1:02d}"


def is_valid_month(text: ColumnLike) -> Column:
    """Check whether the whole string is a valid ``YYYY/MM``; even a trailing newline fails."""
    return as_column(text).rlike(rf"\A{MONTH_PATTERN}\z")


def extract_year(month: ColumnLike) -> Column:
    """Extract the year from a valid ``YYYY/MM`` value."""
    return F.substring(month, 1, 4).try_cast("int")


def extract_month(month: ColumnLike) -> Column:
    """Extract the month number, 1 to 12, from a valid ``YYYY/MM`` value."""
    return F.substring(month, 6, 2).try_cast("int")


def month_index(month: ColumnLike) -> Column:
    """Convert a valid ``YYYY/MM`` value to an integer that increases by one each calendar month."""
    return extract_year(month) * 12 + extract_month(month) - 1


def format_month_index(index: ColumnLike) -> Column:
    """Format a :func:`month_index` as ``YYYY/MM``, preserving nulls."""
    index = as_column(index)
    year = F.floor(index / 12).cast("string")
    month = (index % 12 + 1).cast("string")
    return F.concat(F.lpad(year, 4, "0"), F.lit("/"), F.lpad(month, 2, "0"))


def to_utc_date(timestamp: ColumnLike) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def date_to_month_index(date: ColumnLike) -> Column:
    """Return the :func:`month_index` of the month containing a date."""
    return F.year(date) * 12 + F.month(date) - 1
