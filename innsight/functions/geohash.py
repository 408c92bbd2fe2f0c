"""Geohash cells: short names of the rectangles that repeated halving cuts the globe into."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
CELL_CHARS = "0123456789bcdefghjkmnpqrstuvwxyz"


def _strip(degrees: Column, limit: int, bits: int) -> Column:
    """Which of ``2 ** bits`` equal strips from ``-limit`` to ``limit`` holds ``degrees``; null outside.

    A value on an edge belongs to the strip above it, and the upper limit to the last strip.
    """
    width = 2 * limit / 2 ** bits
    near = F.floor((degrees + limit) / width)
    # The sum may round a value just below an edge onto it; the edges themselves are exact.
    strip = F.when(degrees < near * width - limit, near - 1).otherwise(near)
    return F.when(degrees.between(-limit, limit), F.least(strip, F.lit(2 ** bits - 1)))


def geohash(lng: Column | str, lat: Column | str, length: int = 4) -> Column:
    """The geohash of a position with ``length`` characters (up to 12).

    Null when a coordinate is null, not a number, or outside its range.
    """
    lng, lat = (F.col(c) if isinstance(c, str) else c for c in (lng, lat))
    bits = 5 * length
    strips = _strip(lng, 180, bits - bits // 2), _strip(lat, 90, bits // 2)
    # Binary digits read in base 4 leave a gap after each, where the other coordinate's digits go.
    x, y = (F.conv(F.bin(s), 4, 10).cast("long") for s in strips)
    cell = y * 2 + x if bits % 2 else x * 2 + y
    return F.translate(F.lpad(F.conv(cell.cast("string"), 10, 32), length, "0"), BASE_32, CELL_CHARS)
