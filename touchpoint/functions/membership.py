"""Telling rows that a join may need from those it surely does not, before anything is shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of the filter that ``possibly_among`` broadcasts by default: 2 MB, whatever the tables hold.
FILTER_BITS = 1 << 24
_BITMAP_BITS = 1 << 15


def unused_prefix(df: DataFrame) -> str:
    """A prefix that no column of ``df`` begins with, for columns beside its own."""
    return "_" * (1 + max((len(c) - len(c.lstrip("_")) for c in df.columns), default=0))


def possibly_among(rows: DataFrame, key: str, wanted: DataFrame, flag: str, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``rows`` with a boolean column ``flag``, false only where ``key`` is surely not in the first column of ``wanted``.

    One bit stands for each hash, so long texts that no join needs stay where
    they are. In the worst case all bits are set and every row is moved.
    """
    bit = lambda value: F.pmod(F.xxhash64(value), F.lit(filter_bits))
    bitmap, place, bits = (f"{unused_prefix(rows)}{name}" for name in ("bitmap", "place", "bits"))
    set_bits = wanted.select(bit(F.col(f"`{wanted.columns[0]}`")).alias(place))
    number, inside = F.floor(F.col(place) / _BITMAP_BITS), F.col(place) % _BITMAP_BITS
    bitmaps = set_bits.groupBy(number.alias(bitmap)).agg(F.bitmap_construct_agg(inside).alias(bits))
    placed = rows.withColumn(place, bit(F.col(f"`{key}`"))).withColumn(bitmap, number)
    byte = F.conv(F.hex(F.substring(bits, (inside / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (inside % 8).cast("int")) == 1, F.lit(False))
    return placed.join(F.broadcast(bitmaps), bitmap, "left").withColumn(flag, found).drop(bitmap, place, bits)
