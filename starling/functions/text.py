"""Title and entity text handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of each title token before dictionary matching.
TOKEN_EDGE_CHARS = ',.;:!?"()`'
# Kept characters: U+0020 to U+005F (space, digits, upper case, most ASCII punctuation) and a-z.
KEPT_CHARS = r"\x20-\x5Fa-z"
# A slash, one or more characters outside the kept set, and a slash.
TITLE_JUNK_PATTERN = rf"/[^{KEPT_CHARS}]+/"
# Any run of characters outside the kept set.
ENTITY_JUNK_PATTERN = rf"[^{KEPT_CHARS}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip U+0020 spaces (and nothing else) from both ends."""
    return F.trim(_col(c))


def clean_title(c: Column | str) -> Column:
    """Remove every slash-delimited run of characters outside U+0020-U+005F and a-z."""
    return F.regexp_replace(_col(c), TITLE_JUNK_PATTERN, "")


def clean_entity_text(c: Column | str) -> Column:
    """Remove every character outside U+0020-U+005F and a-z (accents, non-ASCII, backtick, braces...)."""
    return F.regexp_replace(_col(c), ENTITY_JUNK_PATTERN, "")


def title_tokens(c: Column | str) -> Column:
    """Split on white space runs, strip edge punctuation from each token and drop empty tokens.

    Null or empty text gives an empty array.
    """
    parts = F.split(F.coalesce(_col(c), F.lit("")), r"\s+")
    stripped = F.transform(parts, lambda t: F.btrim(t, F.lit(TOKEN_EDGE_CHARS)))
    return F.filter(stripped, lambda t: t != F.lit(""))
