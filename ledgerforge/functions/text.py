"""Text helpers with the exact trimming and blank rules the ledgers need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: every character up to U+3000 that Unicode classes as
# white space (ASCII spaces, tabs and line breaks, the no-break space, the
# typographic spaces and the ideographic space U+3000 of Chinese text).
WHITE_SPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def trim_ws(col: Column | str) -> Column:
    """Trim all Unicode white space from both ends (null stays null)."""
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(WHITE_SPACE))


def rtrim_spaces(col: Column | str) -> Column:
    """Drop trailing ASCII spaces, as SQL text comparison does."""
    return F.rtrim(F.col(col) if isinstance(col, str) else col)


def is_blank_ws(col: Column | str) -> Column:
    """True for null or text made only of white space."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (trim_ws(c) == F.lit(""))


def is_blank_spaces(col: Column | str) -> Column:
    """True for null, empty or only ASCII spaces (tabs and U+3000 count as content)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (F.length(F.rtrim(c)) == 0)


def ascii_alnum(col: Column) -> Column:
    """Keep only the characters A-Z, a-z and 0-9."""
    return F.regexp_replace(col, r"[^A-Za-z0-9]", "")


def integer_text(col: Column | str) -> Column:
    """Integer value of text trimmed of white space; null when not an integer."""
    t = trim_ws(col)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))
