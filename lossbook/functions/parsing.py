"""Strict parsing of exported strings into dates, numbers and booleans.

Invalid input becomes null and never fails a job, regardless of ANSI mode or session time zone.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, lit, lower, when

ISO_DATE = "yyyy-MM-dd"
ISO_TIMESTAMP = "yyyy-MM-dd HH:mm:ss"

_DATE_FIELDS = {"yyyy": "(?!0000)[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}"}
_TIME_FIELDS = {"HH": "(?:[01][0-9]|2[0-3])", "mm": "[0-5][0-9]", "ss": "[0-5][0-9]"}
_FIELDS = _DATE_FIELDS | _TIME_FIELDS

# Format tokens that cannot be literal separators: a run of one letter other than T, or of quotes.
_LETTER_RUN = re.compile(r"([^\W\d_T]|')\1*")

# Stricter than Spark's cast, which also accepts "7d", "NaN" and "Infinity".
_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def parse_date(text: Column, formats: Sequence[str] = (ISO_DATE,)) -> Column:
    """Parse ``text`` with the first format that matches it exactly, or return null.

    A format contains ``yyyy``, ``MM`` and ``dd``, and optionally ``HH``, ``mm`` and ``ss``, in any
    order with literal separators. ``T`` is the only letter allowed as a separator. If any format
    has a time component, the result is a ``timestamp_ntz``. Invalid dates and times do not roll
    over.
    """
    has_time = has_time_of_day(formats)
    return coalesce(
        *[_parse_as(text, date_format, has_time) for date_format in formats]
    )


def has_time_of_day(formats: Sequence[str]) -> bool:
    """Return whether any format has a time component. Raise ValueError on unsupported formats."""
    if not formats:
        raise ValueError("At least one date format is needed")
    for date_format in formats:
        fields = sorted(
            match[0] for match in _LETTER_RUN.finditer(_unquote_format(date_format))
        )
        if len(fields) < len(_DATE_FIELDS) or fields != sorted(
            list(_FIELDS)[: len(fields)]
        ):
            raise ValueError(
                "A date format needs yyyy, MM and dd once each, and can add only HH, mm and ss;"
                f" got {date_format!r}"
            )
    return any("HH" in date_format for date_format in formats)


def _unquote_format(date_format: str) -> str:
    return date_format.replace("'T'", "T")


def _parse_as(text: Column, date_format: str, has_time: bool) -> Column:
    fmt = _unquote_format(date_format)
    regex = re.sub("|".join(_FIELDS), lambda match: _FIELDS[match[0]], re.escape(fmt))

    def extract_field(field: str) -> Column:
        return (
            text.substr(fmt.index(field) + 1, len(field)) if field in fmt else lit("00")
        )

    iso_text = (
        text if fmt == ISO_DATE else concat_ws("-", *map(extract_field, _DATE_FIELDS))
    )
    if has_time:
        # A filter re-evaluates ``text`` for each extracted field, so cast ISO input directly.
        reformatted = concat_ws(
            " ", iso_text, concat_ws(":", *map(extract_field, _TIME_FIELDS))
        )
        iso_text = text if fmt in (ISO_DATE, ISO_TIMESTAMP) else reformatted
    parsed = iso_text.try_cast("timestamp_ntz" if has_time else "date")
    return when(text.rlike(rf"\A{regex}\z"), parsed)


def parse_number(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation, or return null."""
    number = when(text.rlike(_NUMBER), text.try_cast("double"))
    return when(F.abs(text.try_cast("double")) < float("inf"), number)


def parse_flag(text: Column) -> Column:
    """Parse ``true`` (case-insensitive) and ``1`` as true, and all else, even null, as false."""
    return coalesce(lower(text).isin("true", "1"), lit(False))
