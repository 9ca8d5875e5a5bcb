"""LIKE patterns the way the service builds them from user text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Drops a backslash in front of an ordinary character and keeps the escapes
# \%, \_ and \\ as they are, scanning left to right so pairs stay intact.
_DROP_LONE_ESCAPES = r"\\([^%_\\])|(\\[%_\\])"


def clean_like_text(text: Column) -> Column:
    """Search text made safe for Spark's LIKE without changing its meaning.

    ``%`` and ``_`` stay wildcards, as the service does not escape them. A
    backslash before an ordinary character means that character, so it is
    dropped; Spark would otherwise refuse the pattern.
    """
    return F.regexp_replace(text, _DROP_LONE_ESCAPES, "$1$2")


def contains_pattern(text: Column) -> Column:
    """``%text%`` for a substring search."""
    return F.concat(F.lit("%"), clean_like_text(text), F.lit("%"))


def pattern_grams(pattern: Column) -> Column:
    """Pieces of at most three characters that every text matching a LIKE pattern
    contains. Escaped characters and wildcards end a piece."""
    plain = F.filter(F.split(pattern, r"(?s)\\.|[%_]"), lambda s: F.length(s) > 0)
    return F.array_distinct(F.flatten(F.transform(plain, lambda s: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(s) - 2, F.lit(1))), lambda i: F.substring(s, i, F.lit(3))))))


def text_grams(text: Column) -> Column:
    """All pieces of one to three characters of a text."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    return F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(
        *[F.substring(text, i, F.lit(n)) for n in (1, 2, 3)]))))


def title_contains(title: Column, text: Column) -> Column:
    """Case-insensitive substring match, wildcards in ``text`` kept."""
    return F.like(F.lower(title), F.lower(contains_pattern(text)))


def matches_whole(value: Column, pattern: str) -> Column:
    """Case-sensitive LIKE on the whole value."""
    return value.like(pattern)
