"""Leaving out most rows that a join would drop, before they are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulae.llm.stored import free_names

#: With so many bits for each key, one in 16 other rows passes.
BITS_PER_KEY = 16
#: 32 MB of bitmaps; with more keys than fill these, more other rows pass.
MOST_BITS = 1 << 28


def probably_among(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``rows`` whose ``column`` is in ``keys``, and a few others; a join must follow.

    The keys' hashes are bits of bitmaps, which are small enough to broadcast
    however many keys there are.  NULL keys don't pass.  ``keys`` should be a
    stored table, as it is read twice.
    """
    bits = max(1, min(MOST_BITS, BITS_PER_KEY * keys.count()))
    place, number, bitmap = free_names(rows, "place", "number", "bitmap")

    def hashed(df: DataFrame) -> DataFrame:
        return df.where(F.col(column).isNotNull()).withColumn(place, F.pmod(F.xxhash64(column), F.lit(bits)) + 1)

    in_bitmap = F.bitmap_bit_position(place)
    # Dealt out by bitmap first, so that single keys are shuffled and not unfinished bitmaps.
    dealt = hashed(keys.select(column)).select(F.bitmap_bucket_number(place).alias(number), in_bitmap.alias(place)).repartition(number)
    bitmaps = dealt.groupBy(number).agg(F.bitmap_construct_agg(place).alias(bitmap))
    byte = F.conv(F.hex(F.substr(F.col(bitmap), F.floor(in_bitmap / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (in_bitmap % 8).cast("int")) == 1
    return hashed(rows).join(F.broadcast(bitmaps), (F.bitmap_bucket_number(place) == F.col(number)) & is_set, "left_semi").drop(place)
