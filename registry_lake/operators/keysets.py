"""Keeping or dropping the rows of a large table whose key is in a set of keys.

The keys set bits in a bitmap, which is broadcast. Rows whose bit is clear
cannot match and are settled where the table is read. Only the others, those
that match and a few that pass by chance, are shuffled to compare their keys.
So the plan is the same for a batch of ten saves and of a billion.

The bitmap has 16 bits for each key, one megabyte at least and 128 at most.
Beyond some 60 million keys more rows pass by chance; the comparison sorts
them out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.schema import KEY

LEAST_BITS = 1 << 23
MOST_BITS = 1 << 30
BITS_PER_KEY = 16


def bits_for(keys: int) -> int:
    """The size of a bitmap for so many keys, a power of two."""
    return min(MOST_BITS, max(LEAST_BITS, 1 << (keys * BITS_PER_KEY).bit_length()))


def may_match(df: DataFrame, keys: DataFrame, key: str = KEY, keys_column: str | None = None,
              measured: int | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` may be in ``keys``; rows with a null key go.

    The parameters are those of :func:`keep_keys`.
    """
    marked, may = _marked(df, keys, key, keys_column or key, measured)
    return marked.where(F.col(may)).drop(may)


def keep_keys(df: DataFrame, keys: DataFrame, key: str = KEY, keys_column: str | None = None,
              measured: int | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in ``keys``.

    ``keys_column`` names the column of ``keys`` when it is not ``key``.
    ``measured`` may give an already known bound on the number of distinct
    keys, which are counted else.
    """
    column = keys_column or key
    rows, found = may_match(df, keys, key, column, measured), _distinct(keys, column)
    return rows.join(found, rows[key] == found["_set_key"], "left_semi")


def drop_keys(df: DataFrame, keys: DataFrame, key: str = KEY, keys_column: str | None = None,
              bound: DataFrame | None = None, measured: int | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not in ``keys`` (null keys are kept).

    ``bound`` may be any frame whose keys include those of ``keys`` and are
    cheaper to read, such as the raw keys of a save batch before its payloads
    are parsed. ``df`` is read once for the rows that stay where they are, and
    once for those to compare.
    """
    column = keys_column or key
    marked, may = _marked(df, keys if bound is None else bound, key, column, measured)
    rest, found = marked.where(F.col(may)), _distinct(keys, column)
    rest = rest.join(found, rest[key] == found["_set_key"], "left_anti")
    return marked.where(~F.col(may)).unionByName(rest).drop(may)


def _distinct(keys: DataFrame, column: str) -> DataFrame:
    return keys.select(F.col(column).alias("_set_key")).where(F.col("_set_key").isNotNull()).distinct()


def unused_name(name: str, df: DataFrame) -> str:
    """``name``, with more underscores where ``df`` has such a column."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name = "_" + name
    return name


def _marked(df: DataFrame, keys: DataFrame, key: str, keys_column: str,
            measured: int | None) -> tuple[DataFrame, str]:
    """``df`` and the name of a new column: whether the row's key may match."""
    bits = bits_for(keys.count() if measured is None else measured)
    types = df.schema[key].dataType, keys.schema[keys_column].dataType
    slot, bucket, bitmap, may = (unused_name(name, df) for name in ("_slot", "_bucket", "_bitmap", "_may"))

    def slot_of(value: Column) -> Column:
        # hashes differ between types, so both sides take the type in which they are compared
        value = F.coalesce(value, *[F.lit(None).cast(t) for t in types])
        return F.pmod(F.xxhash64(value), F.lit(bits)) + 1

    bitmaps = keys.where(F.col(keys_column).isNotNull()).select(slot_of(F.col(keys_column)).alias(slot)) \
        .groupBy(F.bitmap_bucket_number(slot).alias(bucket)) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias(bitmap))
    position = F.bitmap_bit_position(slot)
    byte = F.substring(bitmap, (position / 8).cast("int") + 1, F.lit(1))
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int")) == 1
    joined = df.withColumn(slot, slot_of(F.col(key))).join(
        F.broadcast(bitmaps), F.bitmap_bucket_number(slot) == F.col(bucket), "left")
    return joined.withColumn(may, F.col(key).isNotNull() & F.coalesce(is_set, F.lit(False))) \
        .drop(slot, bucket, bitmap), may
