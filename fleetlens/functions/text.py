"""String column transforms shared by the trace and inventory jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts: ASCII blanks, the four
# information separators, NEL, no-break space and the Unicode space block.
WHITESPACE_CLASS = (r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

# The same set as literal characters, for engines that trim by character list.
WHITESPACE_CHARS = "".join(chr(c) for c in [
    9, 10, 11, 12, 13, 32, 0x1C, 0x1D, 0x1E, 0x1F, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000])


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: str | Column) -> Column:
    """Remove all leading and trailing white space (tabs and newlines too).

    Spark's ``trim`` only removes spaces, so a regex is used instead.
    """
    return F.regexp_replace(_col(c), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\\z", "")


def is_prompt(c: str | Column = "input") -> Column:
    """True when the text holds anything besides white space (null is false)."""
    return F.coalesce(F.length(strip_edges(c)) > 0, F.lit(False))


def collapse_spaces(c: str | Column) -> Column:
    """Lower-cased, edge-stripped text with inner white-space runs collapsed to one space."""
    return F.regexp_replace(F.lower(strip_edges(c)), f"{WHITESPACE_CLASS}+", " ")


def norm_upper(c: str | Column) -> Column:
    """``upper(trim(c))``: the canonical form of status codes."""
    return F.upper(F.trim(_col(c)))


def norm_lower(c: str | Column) -> Column:
    """``lower(trim(c))``: the canonical form of severity and rating names."""
    return F.lower(F.trim(_col(c)))


def contains_any(c: str | Column, phrases: list[str]) -> Column:
    """True when lower(c) contains one of ``phrases`` (given in lower case); null stays false."""
    low = F.lower(_col(c))
    test = F.lit(False)
    for p in phrases:
        test = test | F.coalesce(low.contains(p), F.lit(False))
    return test


def contains_word(c: str | Column, word: str) -> Column:
    """True when lower(c) holds ``word`` bounded by non-alphanumerics or the text ends."""
    import re
    pattern = r"(^|[^\p{L}\p{N}])" + re.escape(word.lower()) + r"([^\p{L}\p{N}]|$)"
    return F.coalesce(F.lower(_col(c)).rlike(pattern), F.lit(False))


def word_count(c: str | Column) -> Column:
    """Number of white-space separated tokens; blank or null text gives 0."""
    stripped = strip_edges(c)
    return F.when(F.coalesce(F.length(stripped), F.lit(0)) == 0, F.lit(0)).otherwise(
        F.size(F.split(stripped, f"{WHITESPACE_CLASS}+")))
