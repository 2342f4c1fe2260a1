"""Calendar period and deadline helpers, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    floor,
    format_string,
    greatest,
    lit,
    make_dt_interval,
    quarter,
    substring,
    weekday,
)

_FRIDAY = 4


def month_of(day: Column) -> Column:
    """Return the month label of a date or ``timestamp_ntz``, such as ``2025-03``."""
    return substring(day.cast("date").cast("string"), 1, 7)


def quarter_of(day: Column) -> Column:
    """Return the quarter label of a date, such as ``2025Q1``."""
    year = substring(day.cast("string"), 1, 4)
    return concat(year, lit("Q"), quarter(day).cast("string"))


def month_index(day: Column) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(day) * 12 + F.month(day) - 1


def quarter_index(day: Column) -> Column:
    """Return a sequential index that increases by one per calendar quarter."""
    return F.year(day) * 4 + quarter(day) - 1


def format_month_index(number: Column) -> Column:
    """Format a :func:`month_index` column as ``yyyy-MM``."""
    return format_string("%04d-%02d", floor(number / 12), number % 12 + 1)


def start_of_epoch() -> Column:
    """Return the Unix epoch (1970-01-01 00:00:00) as a ``timestamp_ntz``."""
    return lit("1970-01-01").cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from one ``timestamp_ntz`` to a later one."""
    return (end - start).cast("bigint")


def elapsed_days(end: Column, start: Column) -> Column:
    """Like ``datediff`` for ``timestamp_ntz``, but counts 24-hour periods, rounded down."""
    seconds = seconds_between(start.cast("timestamp_ntz"), end.cast("timestamp_ntz"))
    return floor(seconds / 86_400).cast("int")


def five_business_days_after(moment: Column) -> Column:
    """Add five business days (Monday to Friday) to ``moment``, preserving the time of day."""
    days_past_friday = greatest(weekday(moment) - _FRIDAY, lit(0))
    return moment + make_dt_interval(7 - days_past_friday)


def parse_month_index(label: str) -> int:
    """Parse a ``yyyy-MM`` label into its :func:`month_index`."""
    year, month = label.split("-")
    return int(year) * 12 + int(month) - 1


def label_of_month(number: int) -> str:
    """Format a month index as ``yyyy-MM``. Inverse of :func:`parse_month_index`."""
    return f"{number // 12:04d}-{number % 12 + 1:02d}"


def month_range(start: str, end: str) -> tuple[str, ...]:
    """Return the month labels from ``start`` to ``end``, inclusive."""
    return tuple(
        map(label_of_month, range(parse_month_index(start), parse_month_index(end) + 1))
    )
