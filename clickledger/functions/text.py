"""Matching and cleaning of usernames, event names and property values."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# With this flag, a dot matches any character except a line feed, including a carriage return.
_UNIX_LINES = "(?d)"
_REGEX_METACHARS_EXCEPT_DOT = frozenset(r"\^$|?*+()[]{}")

# An @, an optional character, then one or more letters, digits or underscores.
COMPANY_PATTERN = r"@.?[\p{L}\p{N}_]+"
# One or more ASCII letters or characters from the Thai Unicode block.
THAI_OR_LATIN = r"[\x{0E00}-\x{0E7F}a-zA-Z]+"


def matches(text: Column, pattern: str) -> Column:
    """Return whether the regex matches anywhere in ``text``.

    This predicate runs on every log row, and a substring search is much cheaper than a regex.
    Literal patterns therefore use ``contains``, and patterns whose only metacharacters are dots
    are prefiltered on their longest literal substring before the regex is evaluated.
    """
    if _REGEX_METACHARS_EXCEPT_DOT.intersection(pattern):
        return text.rlike(_UNIX_LINES + pattern)
    has_literal = F.contains(text, F.lit(max(pattern.split("."), key=len)))
    return (
        has_literal & text.rlike(_UNIX_LINES + pattern)
        if "." in pattern
        else has_literal
    )


def matches_any(text: Column, patterns: Iterable[str]) -> Column:
    """Return whether any pattern matches, or false if ``patterns`` is empty."""
    return reduce(
        operator.or_, (matches(text, pattern) for pattern in patterns), F.lit(False)
    )


def matches_domain_or_word(username: Column, patterns: Iterable[str]) -> Column:
    """Return whether any pattern matches the account's domain or a whole word in the username.

    This avoids false positives: ``aaa`` should match aaa@x.example but not isaaac@x.example.
    """
    bounded_patterns = (
        p if "@" in p else rf"(?<!\p{{L}})(?:{p})(?!\p{{L}})" for p in patterns
    )
    return matches_any(username, bounded_patterns)


def first_matching_pattern(text: Column, patterns: Iterable[str]) -> Column:
    """Return the first pattern that matches, or null if none do."""
    match_exprs = [F.when(matches(text, pattern), pattern) for pattern in patterns]
    return F.coalesce(*match_exprs, F.lit(None).cast("string"))


def extract_company(username: Column) -> Column:
    """The first word of the e-mail domain in lower case, or null: bo@My-firm.example gives my."""
    match = F.regexp_substr(username, F.lit(_UNIX_LINES + COMPANY_PATTERN))
    return F.lower(F.replace(match, F.lit("@"), F.lit("")))


def has_company(username: Column) -> Column:
    """Return whether ``extract_company`` would find a company, without extracting it."""
    return username.rlike(_UNIX_LINES + COMPANY_PATTERN.removesuffix("+"))


def email_domain(username: Column) -> Column:
    """Return the lowercased substring after the last @."""
    return F.lower(F.substring_index(username, "@", -1))


def keep_thai_latin(text: Column) -> Column:
    """Keep only Thai characters and ASCII letters, e.g. 'Plan A-1' becomes 'PlanA'."""
    # Concatenating the matches is about 6x as fast as removing the rest with regexp_replace.
    return F.array_join(F.regexp_extract_all(text, F.lit(THAI_OR_LATIN), 0), "")
