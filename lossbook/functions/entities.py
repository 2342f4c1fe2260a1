"""Extraction of names and euro amounts from free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    when,
)

from lossbook.functions.text import WORD_END, WORD_START, null_to_empty

MAX_ENTITIES_PER_REPORT = 5

# Patterns for a capitalized whole word of three or more ASCII letters and for a currency-prefixed
# amount. The leading lookahead avoids the more expensive lookbehind at most positions.
_CAPITALIZED_TERM = "(?=[A-Z])" + WORD_START + "[A-Z][a-zA-Z]{2,}" + WORD_END
_EURO_MENTION = r"(?U)(?:EUR|€)\s?[\d,.]+"

# Maximum number of decimal digits a double is guaranteed to preserve.
_MAX_AMOUNT_DIGITS = 15


def capitalized_terms(text: Column, count: int = MAX_ENTITIES_PER_REPORT) -> Column:
    """Extract the first ``count`` capitalized words, including duplicates."""
    return F.slice(
        regexp_extract_all(null_to_empty(text), lit(_CAPITALIZED_TERM), 0), 1, count
    )


def euro_mentions(text: Column) -> Column:
    """Extract every euro amount verbatim, such as ``EUR 7,300.`` or ``€12.500``."""
    return regexp_extract_all(null_to_empty(text), lit(_EURO_MENTION), 0)


def key_entities(text: Column, count: int = MAX_ENTITIES_PER_REPORT) -> Column:
    """Extract up to ``count`` distinct entities: capitalized terms first, then euro amounts."""
    entities = concat(capitalized_terms(text, count), euro_mentions(text))
    return F.slice(array_distinct(entities), 1, count)


def euro_amount(mention: Column) -> Column:
    """Parse a :func:`euro_mentions` match as a double, accepting comma or dot separators.

    The last comma or dot followed by one or two digits is the decimal separator; all others are
    thousands separators or trailing punctuation. Returns null unless there are 1 to 15 digits,
    all of them ASCII.
    """
    digits = regexp_replace(mention, r"\P{Nd}", "")
    decimal_places = length(regexp_extract(mention, r"[,.]([0-9]{1,2})[,.]*+\z", 1))
    is_valid = digits.rlike(rf"\A[0-9]{{1,{_MAX_AMOUNT_DIGITS}}}\z")
    return when(is_valid, digits.try_cast("double") / F.pow(10.0, decimal_places))
