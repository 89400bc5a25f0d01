"""Column expressions for parsing delimited text strictly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters at or below U+0020: controls, tab, CR, LF and space.  A
# byte-order mark (U+FEFF) is deliberately not among them.
EDGE_CONTROL_CHARS = "".join(chr(code) for code in range(0x21))
_DECIMAL_INTEGER = r"^[+-]?[0-9]+\z"


def trim_control(col: Column) -> Column:
    """Strip leading and trailing characters at or below U+0020."""
    return F.trim(col, F.lit(EDGE_CONTROL_CHARS))


def is_decimal_integer(col: Column) -> Column:
    """True when the text is an optional sign followed by decimal digits only."""
    return F.coalesce(col.rlike(_DECIMAL_INTEGER), F.lit(False))


def strict_integer(col: Column, type_name: str = "bigint") -> Column:
    """Decimal integer text as ``type_name``; NULL unless exact and within range.

    ``try_cast`` alone would accept surrounding spaces, so the text is checked
    against the strict pattern first.
    """
    return F.when(is_decimal_integer(col), col.try_cast(type_name))


def split_fields(line: Column, sep: str) -> Column:
    """Split on a literal one-character separator, keeping empty fields."""
    pattern = "\\" + sep if sep in ".|*+?()[]{}^$\\" else sep
    return F.split(line, pattern, -1)
