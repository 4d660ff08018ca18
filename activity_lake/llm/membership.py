"""Leave rows out of a shuffle when their key is surely not among some others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter, 4 MB in all, and of each of its rows, which Spark's bitmaps fix.
SLOTS = 1 << 25
ROW_SLOTS = 1 << 15


def with_listed(rows: DataFrame, key: str, listed: DataFrame) -> DataFrame:
    """``rows`` with the column ``listed``, false only where ``key`` is not in the table ``listed``.

    Both tables have the long column ``key``. The filter is one bit for each hash
    value, so its size is fixed, and with very many keys more rows count as listed.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(SLOTS))
    part, place = F.floor(slot / ROW_SLOTS), (slot % ROW_SLOTS).cast("int")
    bitmaps = listed.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(place.cast("long")).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    found = F.coalesce(F.getbit(byte, place % 8) == 1, F.lit(False))
    return rows.join(F.broadcast(bitmaps), part == F.col("_part"), "left").select(*rows.columns, found.alias("listed"))


def without_listed(rows: DataFrame, listed: DataFrame, on: list[str]) -> DataFrame:
    """The anti-join of ``rows`` with ``listed``; ``on`` begins with a long column.

    Only rows that may be among the listed ones are shuffled.
    """
    marked = with_listed(rows, on[0], listed)
    kept = marked.filter("listed").join(listed, on, "left_anti")
    return marked.filter("not listed").unionByName(kept.select(*marked.columns)).drop("listed")
