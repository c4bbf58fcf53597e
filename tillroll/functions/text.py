"""Text normalisation.

Spark's ``trim`` removes only the ASCII space, so leading and trailing tabs,
no-break spaces and other Unicode white space would survive it.
``strip_space`` removes every character Python's ``str.strip`` removes:
Unicode white space plus the four ASCII separators 0x1C-0x1F.  It uses
``btrim`` with that character set, a single linear pass per value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points of Unicode white space as str.isspace defines it, in order.
WHITE_SPACE_CODE_POINTS = (
    [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WHITE_SPACE = "".join(chr(c) for c in WHITE_SPACE_CODE_POINTS)


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.btrim(c, F.lit(WHITE_SPACE))


def clean_description(c: Column | str) -> Column:
    """Description as cleaning stores it: stripped and upper-cased."""
    return F.upper(strip_space(c))


def clean_stock_code(c: Column | str) -> Column:
    """Stock code as cleaning stores it: upper-cased only, padding kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(c)
