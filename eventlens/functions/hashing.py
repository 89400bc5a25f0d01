"""String hashes used as bitmap positions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Visitor bitmap: 2^29 bit positions, string hash multiplier 61.
BITMAP_BITS = 1 << 29
HASH_MULTIPLIER = 61


def bitmap_offset(text: Column, multiplier: int = HASH_MULTIPLIER, size: int = BITMAP_BITS) -> Column:
    """Polynomial string hash: ``h = (h * multiplier + code(c)) mod size`` per character.

    Reducing at every step keeps intermediate values below ``size * multiplier``,
    well inside a long.
    """
    return F.aggregate(
        F.split(text, ""), F.lit(0).cast("long"),
        lambda h, c: F.pmod(h * F.lit(multiplier) + F.ascii(c).cast("long"), F.lit(size).cast("long")))
