"""Filters that drop most rows of a large table before a join shuffles it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a filter in bits: 32 MB at most, however many keys there are.
FILTER_BITS = 1 << 28


def maybe_among(df: DataFrame, column: str, keys: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """The rows of ``df`` whose ``column`` occurs in that of ``keys``, and a few others.

    This is a Bloom filter with one hash.  Each key sets a bit in bitmaps that
    are broadcast, so rows are tested where they are read.  The share of other
    rows that pass is about the number of keys over ``bits``; an exact join has
    to follow.  Nulls never pass.
    """
    place = F.pmod(F.xxhash64(column), F.lit(bits)) + 1
    bitmaps = (keys.filter(F.col(column).isNotNull()).select(place.alias("_place"))
               .groupBy(F.bitmap_bucket_number("_place").alias("_bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bitmap")))
    position = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bitmap", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (position % 8).cast("int")) == 1
    return (df.filter(F.col(column).isNotNull())
            .join(F.broadcast(bitmaps), (F.bitmap_bucket_number(place) == F.col("_bucket")) & is_set, "left_semi"))
