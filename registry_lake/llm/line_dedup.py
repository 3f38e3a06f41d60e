"""Finding lines that many documents share, without moving any text.

A line is compared by its key: the line without white space at its ends, A-Z
in lower case. Hashes of keys are range-partitioned together with the document,
so a line found in a third of all documents spreads over many tasks, and sorted
by document and position. One pass over each sorted partition then tells which
lines to drop. Lines whose run of equal hashes crosses partitions, at most one
per partition, are counted beforehand.

The result is a compressed bitmap of kept lines per document that loses any.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from registry_lake.llm.scratch import Scratch
from registry_lake.llm.textcols import ascii_lower, trimmed


def version(text: Column) -> Column:
    """Tells texts apart that share a document id."""
    return F.hash(text)


def shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """(id, version, n_dropped, keep_bitmap) of every document that loses lines.

    A key of ``min_chars`` or more characters found in at least ``min_docs``
    documents loses all its lines, or all but the first by document and
    position with ``keep_first``. Bit i of the unpacked bitmap is set when line
    i stays; lines beyond it stay. Use :func:`keep_lines` to apply it. Null and
    empty texts have one empty line. Rows with a null id lose nothing. Equal
    rows are one document; different texts under one id are documents of
    their own.
    """
    scratch = Scratch(docs.sparkSession, "line-dedup")
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = (docs.where(F.col(id_col).isNotNull())
             .select(F.col(id_col).cast("long").alias("id"), version(text).alias("version"),
                     F.posexplode(F.split(text, "\n", -1)).alias("line", "text"))
             .withColumn("text", ascii_lower(trimmed(F.col("text"))))
             .where(F.length("text") >= min_chars)
             .select(F.xxhash64("text").alias("key"), "id", F.expr(
                 "shiftleft(cast(version as long), 32) | line").alias("place")))
    # Kept, as range partitioning reads its input twice; then checkpointed, so
    # that all later steps see the same partitions.
    lines = scratch.keep(lines, "lines").repartitionByRange("key", "id").sortWithinPartitions("key", "id", "place") \
        .checkpoint()
    dropped = lines.mapInArrow(_dropped_lines(min_docs, keep_first, *_crossing(lines, min_docs)),
                               "id long, place long")
    lost = dropped.distinct().select(
        "id", F.expr("cast(shiftright(place, 32) as int)").alias("version"),
        F.expr("cast(place & 4294967295 as long)").alias("line"))
    found = lost.groupBy("id", "version").agg(F.count(F.lit(1)).alias("n_dropped"),
                                              F.collect_list("line").alias("lines"))
    return scratch.keep(found.select(F.col("id").alias(id_col), "version", "n_dropped",
                                     _bitmap("lines").alias("keep_bitmap")), "bitmaps")


def _crossing(lines: DataFrame, min_docs: int) -> tuple[set[int], dict[int, int]]:
    """Shared keys that lie in several partitions; per partition, the key it continues."""
    ranges = sorted(lines.groupBy(F.spark_partition_id().alias("part"))
                    .agg(F.min("key"), F.max("key")).collect())
    continued = {part: low for (_, _, high), (part, low, _) in zip(ranges, ranges[1:])
                 if low == high}
    keys = lines.sparkSession.createDataFrame([(k,) for k in set(continued.values())], "key long")
    counts = (lines.join(F.broadcast(keys), "key", "left_semi").select("key", "id", F.expr(
        "shiftright(place, 32)")).distinct().groupBy("key").count())
    return {row[0] for row in counts.where(F.col("count") >= min_docs).collect()}, continued


def _dropped_lines(min_docs: int, keep_first: bool, crossing: set[int],
                   continued: dict[int, int]):
    crossing = np.array(sorted(crossing), np.int64)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begun = continued.get(TaskContext.get().partitionId())
        shared = None
        waiting = np.zeros((3, 0), np.int64)
        for batch in batches:
            key, doc, place = rows = np.concatenate(
                [waiting, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            if not len(key):
                continue
            starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            another = np.append(True, (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])
                                | (place[1:] >> 32 != place[:-1] >> 32))
            drop = np.add.reduceat(another.astype(np.int64), starts) >= min_docs
            drop |= np.isin(key[starts], crossing) | (key[starts] == shared if shared is not None
                                                      else False)
            chosen = np.repeat(drop, np.diff(np.append(starts, len(key))))
            if keep_first:
                first = starts[(key[starts] != shared if shared is not None else True)
                               & (key[starts] != begun if begun is not None else True)]
                chosen[first] = False
            # The last run may go on: it waits while it is in too few documents.
            shared, waiting = (int(key[-1]), rows[:, :0]) if drop[-1] else (None, rows[:, starts[-1]:])
            yield pa.RecordBatch.from_arrays([pa.array(doc[chosen]), pa.array(place[chosen])],
                                             ["id", "place"])
    return stream


@F.pandas_udf(BinaryType())
def _bitmap(lines: pd.Series) -> pd.Series:
    def pack(dropped) -> bytes:
        keep = np.ones(int(max(dropped)) // 8 * 8 + 8, bool)
        keep[np.asarray(dropped, np.int64)] = False
        return zlib.compress(np.packbits(keep).tobytes())
    return lines.map(pack)


@F.pandas_udf(StringType())
def keep_lines(text: pd.Series, bitmap: pd.Series) -> pd.Series:
    """The lines of ``text`` that its bitmap keeps; null without a bitmap."""
    def cut(text: str | None, bitmap: bytes | None) -> str | None:
        if bitmap is None:
            return None
        lines = (text or "").split("\n")
        keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[:len(lines)].tolist()
        return "\n".join([x for x, k in zip(lines, keep) if k] + lines[len(keep):])
    return pd.Series([cut(*x) for x in zip(text, bitmap)], dtype=object)
