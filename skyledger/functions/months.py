"""Calendar month helpers.

Arithmetic uses a month index: the number of months since January of year 0. Unlike a date, it can
represent any year found in the source data, and year rollover needs no special case.
"""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    substring,
    unix_seconds,
    when,
)

# Source data is published six to seven weeks after month end.
PUBLISH_LAG_MONTHS = 2

_SECONDS_PER_DAY = 86_400


def parse_month(text: str) -> int:
    """Parse a YYYY-MM string into a month index."""
    match = re.fullmatch(r"([0-9]{4})-(0[1-9]|1[0-2])", text)
    if not match:
        raise ValueError(f"expected a month as YYYY-MM, got {text!r}")
    return int(match[1]) * 12 + int(match[2]) - 1


def format_month(index: int) -> str:
    """Format a month index as YYYY-MM."""
    return f"{index // 12:04d}-{index % 12 + 1:02d}"


def date_to_month_index(day: date) -> int:
    """Convert a date to its month index."""
    return day.year * 12 + day.month - 1


def latest_published_month(as_of_date: date) -> int:
    """Return the index of the latest month expected to be published by `as_of_date`."""
    return date_to_month_index(as_of_date) - PUBLISH_LAG_MONTHS


def month_index(year_col: str = "year", month_col: str = "month") -> Column:
    """Compute the month index from year and month columns."""
    return col(year_col).cast("bigint") * 12 + col(month_col).cast("bigint") - 1


def label_to_month_index(label_col: str) -> Column:
    """Convert a YYYY-MM column to a month index."""
    year = substring(label_col, 1, 4)
    month = substring(label_col, 6, 2)
    return year.cast("bigint") * 12 + month.cast("bigint") - 1


def year_of(index: Column) -> Column:
    """Extract the year from a month index."""
    return floor(index / 12).cast("int")


def month_of(index: Column) -> Column:
    """Extract the month (1 to 12) from a month index."""
    return (pmod(index, lit(12)) + 1).cast("int")


def month_label(index: Column) -> Column:
    """Format a month index column as YYYY-MM, preserving nulls."""
    return when(
        index.isNotNull(), format_string("%04d-%02d", year_of(index), month_of(index))
    )


def load_month() -> Column:
    """Return the month of the landing partition a row was loaded from, as YYYY-MM."""
    return concat("ingest_year", lit("-"), "ingest_month").alias("load_month")


def month_key() -> Column:
    """Return the source month of a download or acquisition event, as YYYY-MM."""
    return concat("year", lit("-"), "month").alias("month_key")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
