"""Optimized keyword matching for long texts, with the same results as a plain regex search."""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column

from lossbook.functions.text import WORD_CHARACTER, WORD_END, WORD_START

_WORD_ESCAPES = {
    r"\w": WORD_CHARACTER,
    r"\b": f"(?:{WORD_START}(?={WORD_CHARACTER})|(?<={WORD_CHARACTER}){WORD_END})",
}

# These regexes apply to the keyword patterns themselves, not to the input text.
_WORD_BEFORE_GAP = re.compile(r"(?:^|(?<=\.\*\\b\())(\([a-z|]+\)|[a-z]+)\\b\.\*(?=\\b)")
_ADVANCED_SYNTAX = re.compile(r"[\[{]|\(\?|\\[^bwsd]")
_INNERMOST_GROUP = re.compile(r"\([^()]*\)")
_LEADING_ALTERNATION = re.compile(r"\(([a-z |]+)\)(?![?*])")
_NOT_LITERAL = re.compile(r"\\.|.[?*]|[^a-z ]")


def has_whole_word_match(text: Column, pattern: str) -> Column:
    """Return whether the regex matches with no word character on either side.

    A dot matches anything but a line feed. A much faster substring prefilter rules out most rows
    before the regex runs.
    """
    is_simple = not _ADVANCED_SYNTAX.search(pattern)
    regex = _expand_word_escapes(
        _bound_wildcard_gaps(pattern) if is_simple else pattern
    )
    matches = text.rlike(f"(?Ud){WORD_START}(?:{regex}){WORD_END}")
    return (
        reduce(or_, map(text.contains, _extract_prefilter_literals(pattern))) & matches
        if is_simple
        else matches
    )


def _extract_prefilter_literals(pattern: str) -> list[str]:
    """Return literal substrings, at least one of which occurs in every match.

    For example, ``mis-?sold|gdpr`` yields ``sold`` and ``gdpr``.
    """
    top_level = pattern
    while _INNERMOST_GROUP.search(top_level):
        top_level = _INNERMOST_GROUP.sub(".", top_level)
    leading_group = _LEADING_ALTERNATION.match(pattern)
    if leading_group and "|" not in top_level:
        return leading_group[1].split("|")
    return [max(_NOT_LITERAL.split(branch), key=len) for branch in top_level.split("|")]


def _bound_wildcard_gaps(pattern: str) -> str:
    r"""Stop the wildcard in ``first\b.*\bsecond`` at the next occurrence of the first word.

    Matching from its last occurrence is equivalent, so the same texts match in linear time.
    Otherwise, backtracking multiplies the run time by the text length for each wildcard.
    """
    return _WORD_BEFORE_GAP.sub(r"\1\\b(?:(?!(?=\1)\\b\1\\b).)*?", pattern)


def _expand_word_escapes(pattern: str) -> str:
    """Expand word escapes, since Java's also match marks such as emoji variation selectors."""
    return re.sub(r"\\.", lambda match: _WORD_ESCAPES.get(match[0], match[0]), pattern)
