"""Text normalisation of sheet headers and payload keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace sees it: Unicode White_Space plus the
# information separators U+001C..U+001F.  Spark's trim() removes plain spaces only.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
_RUN_WS = r"(?U)[\s\x{1C}-\x{1F}]+"

# Characters that become '_' in payload keys.
_KEY_SEPARATORS = " .-/\\()%№,"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode-aware (no regex)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def normalize_header(c: Column) -> Column:
    """Header text with no-break spaces turned into spaces, trimmed, runs of white
    space collapsed to one space.  NULL gives the empty string; case is kept."""
    spaced = F.translate(c, "\u00a0\u202f", "  ")
    return F.coalesce(F.regexp_replace(strip_ws(spaced), _RUN_WS, " "), F.lit(""))


def snake_key(c: Column) -> Column:
    """Payload key of a column name: trimmed, separators to '_', runs of '_'
    collapsed, '_' stripped at both ends, lower-cased.  Idempotent."""
    s = F.translate(strip_ws(c), _KEY_SEPARATORS, "_" * len(_KEY_SEPARATORS))
    s = F.regexp_replace(s, "_+", "_")
    s = F.regexp_replace(s, "^_+|_+$", "")
    return F.lower(s)
