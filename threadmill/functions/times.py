"""Date and time arithmetic on timezone-naive (``timestamp_ntz``) values.

``date_trunc``, ``date_format`` and ``unix_micros`` convert through the session time zone, which shifts
timestamps that fall in a daylight saving gap. These expressions avoid that conversion.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    day,
    expr,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    replace,
    rpad,
    trunc,
    when,
    year,
)

from threadmill.functions import ColumnOrName, as_column

# Month abbreviations used in job arguments and as store hash names.
MONTH_NAMES = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)

MICROS_PER_SECOND = 1_000_000


def parse_month_numbers(names: str | Iterable[str]) -> list[int]:
    """Parse month names, given as a list or as ``"JAN,FEB"``, into sorted, distinct month numbers (1-12)."""
    raw_names = names.split(",") if isinstance(names, str) else names
    months = {name.strip().upper() for name in raw_names} - {""}
    if not months:
        raise ValueError("name at least one month")
    if unknown := months.difference(MONTH_NAMES):
        raise ValueError(
            f"unknown months {sorted(unknown)}; choose from {', '.join(MONTH_NAMES)}"
        )
    return sorted(MONTH_NAMES.index(name) + 1 for name in months)


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return trunc(as_column(timestamp).cast("date"), "month")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate the timestamp to the hour."""
    return make_timestamp_ntz(
        year(timestamp),
        month(timestamp),
        day(timestamp),
        hour(timestamp),
        lit(0),
        lit(0),
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    return micros_between(expr("timestamp_ntz'1970-01-01'"), timestamp)


def format_time(timestamp: ColumnOrName) -> Column:
    """Format the timestamp as in the data dumps (``yyyy-MM-ddTHH:mm:ss.SSS``), truncating to milliseconds."""
    text = replace(as_column(timestamp).cast("string"), lit(" "), lit("T"))
    return rpad(
        when(text.contains("."), text).otherwise(concat(text, lit("."))), 23, "0"
    )
