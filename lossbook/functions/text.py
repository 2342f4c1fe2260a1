"""Normalization of manually entered labels, and shared word-boundary patterns for text matching."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    initcap,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    trim,
    upper,
    when,
)

from lossbook.functions.literals import text_literals, translate

# The characters with Unicode's White_Space property.
ASCII_WHITE_SPACE = " \t\n\v\f\r"
WHITE_SPACE = ASCII_WHITE_SPACE + (
    "\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value placeholders written by spreadsheets and export tools.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A Unicode letter, digit or underscore. U+10000 is already a letter, but listing it explicitly
# makes Java's lookbehind step by code point instead of splitting surrogate pairs.
WORD_CHARACTER = "[\\p{L}\\p{N}_\U00010000]"
WORD_START = f"(?<!{WORD_CHARACTER})"
WORD_END = f"(?!{WORD_CHARACTER})"


def null_if_missing(text: Column, markers: tuple[str, ...] = MISSING_MARKERS) -> Column:
    """Replace values that exactly match a missing-value marker with null."""
    return when(~text.isin(*text_literals(markers)), text)


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` removes only spaces.

    Trimming slows down as the character set grows, so ASCII text uses the smaller ASCII set.
    """
    is_ascii = octet_length(text) == length(text)
    return btrim(text, when(is_ascii, ASCII_WHITE_SPACE).otherwise(WHITE_SPACE))


def canonicalize(text: Column, vocabulary: Iterable[str]) -> Column:
    """Map ``text`` to its vocabulary spelling, ignoring case. Unknown values pass through."""
    canonical_terms = {term.lower(): term for term in vocabulary}
    return coalesce(translate(lower(text), canonical_terms), text)


def title_case(text: Column) -> Column:
    """Convert each run of letters to title case, as in ``Back-Office``.

    ``initcap`` only splits words on spaces, so a temporary space is inserted before each run.
    """
    spaced = regexp_replace(text, r"\p{L}+", " $0")
    return regexp_replace(initcap(spaced), r" (?=\p{L})", "")


def normalize_code(code: Column) -> Column:
    """Trim and uppercase a short code, such as a region code."""
    return upper(trim(code))


def words(text: Column, min_letters: int = 1) -> Column:
    """Tokenize into lowercase runs of at least ``min_letters`` letters, preserving order."""
    return regexp_extract_all(
        lower(null_to_empty(text)), lit(rf"\p{{L}}{{{min_letters},}}"), 0
    )
