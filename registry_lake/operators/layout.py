"""Reading the bucket layout from its listing (the inventory).

The inventory is a DataFrame with one row per object: ``key``, ``size``,
``last_modified`` (and optionally ``content_type``, ``storage_class``). It comes
from :func:`registry_lake.sources.store.list_objects` or from a stored listing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.functions.keys import (
    DOCUMENT_PREFIX, RESERVED_PREFIXES, document_id, document_key, legacy_metadata_key,
    legacy_pdf_key, top_level)
from registry_lake.schema import KEY


def _legacy_folder(key, reserved: Iterable[str]):
    """The legacy folder a key lies in, or null (root-level files, reserved prefixes)."""
    top = top_level(key)
    return F.when((top != "") & ~top.isin(*reserved), top)


def legacy_folders(inventory: DataFrame, reserved: Iterable[str] = RESERVED_PREFIXES) -> DataFrame:
    """Distinct top-level folders that hold legacy records.

    A folder is the text before the first ``/`` of a key that has one, when it
    is non-empty and not a reserved name (exact, case-sensitive). A bare marker
    ``tmp/`` makes ``tmp`` a folder. Names are never cast to numbers.
    """
    reserved = tuple(reserved)
    return (inventory
            .select(_legacy_folder(F.col("key"), reserved).alias(KEY))
            .where(F.col(KEY).isNotNull())
            .distinct())


def legacy_keys(folders: DataFrame) -> DataFrame:
    """Metadata and PDF keys of each legacy folder, whether or not they exist."""
    return folders.select(KEY, legacy_metadata_key(KEY).alias("metadata_key"),
                          legacy_pdf_key(KEY).alias("pdf_key"))


def document_ids(inventory: DataFrame) -> DataFrame:
    """Distinct record ids that have a copied PDF, read from document key names."""
    return (inventory
            .where(F.col("key").startswith(DOCUMENT_PREFIX))
            .select(document_id("key").alias(KEY))
            .where(F.col(KEY).isNotNull())
            .distinct())


def exact_document_ids(inventory: DataFrame) -> DataFrame:
    """Distinct ids whose document key is listed exactly, not in a folder below."""
    return document_ids(inventory.where(F.col("key") == document_key(document_id("key"))))


def limit_folders(folders: DataFrame, n: int) -> DataFrame:
    """The first ``n`` folders in listing order, ranked 1..n.

    Listing order is ascending byte order of ``folder + '/'``, so ``12345P-``
    precedes ``12345P``. Folders are ranked without gathering them in one task:
    see :func:`rank_in_order`.
    """
    if n < 0:
        raise ValueError(f"limit must not be negative: {n}")
    order = F.concat(F.col(KEY), F.lit("/"))
    ranked = rank_in_order(folders.select(KEY, order.alias("_order")), "_order")
    return ranked.where(F.col("rank") <= n).select(F.col("rank").cast("int"), KEY)


def rank_in_order(df: DataFrame, order: str) -> DataFrame:
    """``df`` with ``rank`` (1-based, bigint) by ascending ``order``, whose values are distinct.

    Rows are range-partitioned and sorted within each partition; each row's
    rank is its position in its partition plus the number of rows in all
    earlier partitions. Only one count per partition reaches the driver. The
    partitioned rows are checkpointed to the shared checkpoint folder so that
    the counts and the ranks read the same partitions.
    """
    sorted_rows = df.repartitionByRange(F.col(order)).sortWithinPartitions(order)
    sorted_rows = sorted_rows.withColumn("_part", F.spark_partition_id()) \
        .withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    sizes = sorted(tuple(r) for r in sorted_rows.groupBy("_part").count().collect())
    offsets, total = [], 0
    for part, count in sizes:
        offsets.append((part, total))
        total += count
    spark = df.sparkSession
    starts = spark.createDataFrame(offsets, "_part int, _start bigint")
    # monotonically_increasing_id holds the row's position in its partition in its low 33 bits
    position = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    ranked = sorted_rows.join(F.broadcast(starts), "_part")
    return ranked.select(*df.columns, (F.col("_start") + position + 1).alias("rank"))


def cleanup_plan(inventory: DataFrame, reserved: Iterable[str] = RESERVED_PREFIXES,
                 *more: str) -> DataFrame:
    """Every listed object inside a legacy folder: key, partida_registral, size, and ``more``.

    The folder is read from the key itself, so ``123`` never claims ``1234/...``
    and nested keys such as ``{folder}/scans/x.png`` belong to their folder.
    """
    reserved = tuple(reserved)
    return (inventory
            .select("key", _legacy_folder(F.col("key"), reserved).alias(KEY), "size", *more)
            .where(F.col(KEY).isNotNull()))


def storage_area(key, reserved: Iterable[str] = RESERVED_PREFIXES):
    """``(root)`` for root-level files, the reserved prefix, or ``legacy``."""
    top = top_level(key)
    return (F.when(top.isNull(), F.lit("(root)"))
            .when(top.isin(*tuple(reserved)), top)
            .otherwise(F.lit("legacy")))


def prefix_storage_summary(inventory: DataFrame,
                           reserved: Iterable[str] = RESERVED_PREFIXES) -> DataFrame:
    """Objects, bytes and age range per area of the bucket."""
    return (inventory
            .groupBy(storage_area(F.col("key"), reserved).alias("area"))
            .agg(F.count(F.lit(1)).alias("objects"),
                 F.sum("size").cast("bigint").alias("bytes"),
                 F.min("last_modified").alias("oldest"),
                 F.max("last_modified").alias("newest")))
