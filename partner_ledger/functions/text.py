"""Text expressions: HTML escaping and case-insensitive search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters HTML-escaped in inserted values, with their entities.
HTML_ENTITIES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;"))


def html_escape(value: Column) -> Column:
    """Escape a value for insertion into HTML; ``&`` first so entities stay intact."""
    out = value.cast("string")
    for char, entity in HTML_ENTITIES:
        out = F.replace(out, F.lit(char), F.lit(entity))
    return out


def contains_ci(value: Column, term: str) -> Column:
    """True when the lower-cased ``term`` is a substring of the lower-cased value."""
    if term == "":
        return F.lit(True)
    return F.coalesce(F.lower(value).contains(term.lower()), F.lit(False))


def same_name(value: Column) -> Column:
    """A name's key: equal for names that differ only in case, white space at the ends and repeated white space."""
    return F.lower(F.trim(F.regexp_replace(value, r"\s+", " ")))
