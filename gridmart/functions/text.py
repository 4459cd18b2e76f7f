"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that counts as whitespace when cleaning feeds: the ASCII
# controls tab to carriage return, the four information separators, space,
# next-line, no-break space, ogham space, the en-quad to hair-space block,
# line and paragraph separators, narrow no-break, medium mathematical and
# ideographic space.
WHITESPACE_CODE_POINTS = (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D,
    0x1C, 0x1D, 0x1E, 0x1F,
    0x20,
    0x85,
    0xA0,
    0x1680,
    0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008, 0x2009, 0x200A,
    0x2028, 0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(chr(c) for c in WHITESPACE_CODE_POINTS)


def _is_stripped(c: Column) -> Column:
    """Whether text begins and ends with a visible ASCII character. Nearly all values do, and
    looking at both ends costs a small part of comparing them with every kind of whitespace."""
    return F.substring(c, 1, 1).between("!", "~") & F.substring(c, -1, 1).between("!", "~")


def strip_text(col: Column | str) -> Column:
    """Strip leading and trailing whitespace of any kind, keeping case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(_is_stripped(c), c).otherwise(F.btrim(c, F.lit(WHITESPACE)))


def clean_text(col: Column | str) -> Column:
    """Strip whitespace and turn the empty result into NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(_is_stripped(c), c).otherwise(F.nullif(F.btrim(c, F.lit(WHITESPACE)), F.lit("")))
