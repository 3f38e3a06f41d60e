"""Keeping the curated table current from the save feed, read as a stream.

The table is kept as a log. Each micro-batch writes only its own winning
saves, as records with the ``seq`` that produced them, to ``deltas/<batch>``
(and its rejected saves to ``quarantine/<batch>``); it never reads or rewrites
the table, so a micro-batch costs in proportion to its saves, not to the table.
Readers see the newest snapshot, or the initial table, merged with every later
delta: per key the row with the largest ``seq`` wins, rows that predate the
stream lose to any save, and keys no save touched keep their rows, repeats
included. A late arrival with a smaller ``seq`` therefore never replaces a
newer row, and a redelivered save changes nothing. Every ``compact_every``
micro-batches the merged view is written as ``snapshots/<batch>`` so that
readers merge only a bounded number of deltas.

Exactly-once across restarts: a micro-batch's files are named by its batch id.
When the query restarts from its checkpoint, Spark replays an uncommitted batch
with the same id and the same input; the replay leaves complete files as they
are and writes the others anew. A delta or snapshot is visible only once its
``_SUCCESS`` marker exists, so readers always see whole micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.functions.records import record_from_json
from registry_lake.operators.ingest import DOC, FAILURES
from registry_lake.operators.keysets import drop_keys, keep_keys
from registry_lake.operators.saves import classify_saves, save_rejects, winning_saves
from registry_lake.schema import KEY, RECORD_COLUMNS

SEQ = "_seq"
COMPACT_EVERY = 20


def _complete(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids of the complete parts (with ``_SUCCESS``) under ``folder``, oldest first."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if name.isdigit() and fs.exists(marker):
            out.append(int(name))
    return sorted(out)


def read_feed(spark: SparkSession, path: str, schema, batch_bytes: int = 1 << 30) -> DataFrame:
    """The save feed at ``path`` as a stream: a folder of Parquet files, or one file.

    A micro-batch takes files up to ``batch_bytes`` in all, and one file at least.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if hpath.getFileSystem(conf).getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def batch_winners(batch: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Each key's winning save in a batch, as a record with its ``_seq``."""
    won = winning_saves(batch, classified)
    return won.select(*record_from_json(F.col(DOC), F.col(KEY)), F.col("seq").alias(SEQ))


def merge_deltas(base: DataFrame, deltas: DataFrame) -> DataFrame:
    """``base`` (record columns plus ``_seq``, null before the stream) with ``deltas`` applied.

    For each key in ``deltas`` one row wins: the one with the largest ``_seq``
    among the deltas and the base rows that carry a ``_seq``. Other base rows
    are kept as they are. Only the base rows of touched keys meet the deltas;
    the rest of the base is filtered where it is read.
    """
    delta_keys = deltas.select(KEY)
    untouched = drop_keys(base, delta_keys)
    contenders = keep_keys(base, delta_keys).where(F.col(SEQ).isNotNull())
    candidates = deltas.select(*RECORD_COLUMNS, SEQ).unionByName(
        contenders.select(*RECORD_COLUMNS, SEQ))
    winner = F.max_by(F.struct(*RECORD_COLUMNS, SEQ), SEQ).alias("_w")
    winners = candidates.groupBy(KEY).agg(winner).select("_w.*")
    return untouched.select(*RECORD_COLUMNS, SEQ).unionByName(winners)


def table_view(spark: SparkSession, table_root: str, initial: DataFrame,
               upto: int | None = None, snapshots_before: int | None = None) -> DataFrame:
    """The table as of batch ``upto`` (default: the newest complete batch), with ``_seq``.

    Only snapshots older than ``snapshots_before`` are used when it is given,
    so that a snapshot being rewritten is never its own input.
    """
    newest = upto
    if snapshots_before is not None:
        newest = snapshots_before - 1 if newest is None else min(newest, snapshots_before - 1)
    snapshots = [s for s in _complete(spark, f"{table_root}/snapshots")
                 if newest is None or s <= newest]
    if snapshots:
        start = snapshots[-1]
        base = spark.read.parquet(f"{table_root}/snapshots/{start}")
    else:
        start = -1
        base = initial.select(*RECORD_COLUMNS, F.lit(None).cast("bigint").alias(SEQ))
    deltas = [d for d in _complete(spark, f"{table_root}/deltas")
              if d > start and (upto is None or d <= upto)]
    if not deltas:
        return base
    paths = [f"{table_root}/deltas/{d}" for d in deltas]
    return merge_deltas(base, spark.read.parquet(*paths))


def _new_rejects(rejects: DataFrame, table_root: str, batch_id: int) -> DataFrame:
    """``rejects`` without the saves that an earlier micro-batch has quarantined."""
    spark = rejects.sparkSession
    earlier = [f"{table_root}/quarantine/{b}" for b in _complete(spark, f"{table_root}/quarantine")
               if b < batch_id]
    if not earlier:
        return rejects
    return rejects.join(spark.read.parquet(*earlier).select("seq"), "seq", "left_anti") \
        .select(*rejects.columns)


def _apply_batch(initial: DataFrame, table_root: str, compact_every: int):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The delta is written last: once it is complete, so is the quarantine.
        if batch_id not in _complete(spark, f"{table_root}/deltas"):
            classified = classify_saves(batch).drop(FAILURES).persist()
            _new_rejects(save_rejects(batch, classified), table_root, batch_id) \
                .write.mode("overwrite").option("compression", "zstd") \
                .parquet(f"{table_root}/quarantine/{batch_id}")
            batch_winners(batch, classified).write.mode("overwrite").option("compression", "zstd") \
                .parquet(f"{table_root}/deltas/{batch_id}")
            classified.unpersist()
        if (batch_id + 1) % compact_every == 0 \
                and batch_id not in _complete(spark, f"{table_root}/snapshots"):
            snapshot = table_view(spark, table_root, initial, upto=batch_id,
                                  snapshots_before=batch_id)
            snapshot.write.mode("overwrite").option("compression", "zstd") \
                .parquet(f"{table_root}/snapshots/{batch_id}")
    return run


def start_streaming_upsert(spark: SparkSession, saves_stream: DataFrame, initial: DataFrame,
                           table_root: str, checkpoint: str, available_now: bool = True,
                           compact_every: int = COMPACT_EVERY):
    """Start the query that folds ``saves_stream`` into the log under ``table_root``."""
    writer = (saves_stream.writeStream
              .foreachBatch(_apply_batch(initial, table_root, compact_every))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_table(spark: SparkSession, table_root: str, initial: DataFrame) -> DataFrame:
    """The table after every complete micro-batch: the twelve record columns."""
    return table_view(spark, table_root, initial).select(*RECORD_COLUMNS)


def quarantine(spark: SparkSession, table_root: str) -> DataFrame:
    """Every quarantined save once, however often it was delivered or replayed."""
    return spark.read.parquet(f"{table_root}/quarantine/*")
