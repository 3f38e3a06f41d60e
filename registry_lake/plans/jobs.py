"""Jobs over a lake folder that write: each takes ``(spark, lake_dir)`` and returns a DataFrame.

Output tables go to a fresh run folder under the session's shared checkpoint
folder (``spark.checkpoint.dir``); object writes go to a store root that
defaults to a fresh folder there too. Pass your own locations in production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.functions.keys import legacy_metadata_key
from registry_lake.operators import ingest, saves, status
from registry_lake.operators.ingest import FAILURES
from registry_lake.operators.keysets import keep_keys
from registry_lake.plans import migration, sql
from registry_lake.schema import KEY
from registry_lake.sources.index import present_lists, read_index, write_index
from registry_lake.sources.lake import Lake


def write_index_copy(spark: SparkSession, lake_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the curated records as ZSTD Parquet to a new directory and read them back."""
    out = output_dir or f"{migration.new_run_dir(spark, 'index')}/curated"
    write_index(Lake(spark, lake_dir).index, out)
    return present_lists(read_index(spark, out))


def upsert_records(spark: SparkSession, lake_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the save feed to the curated table, writing a new table and the rejected saves."""
    run_dir = migration.new_run_dir(spark, "upsert")
    out = output_dir or f"{run_dir}/curated"
    _upsert(Lake(spark, lake_dir), run_dir, out)
    return present_lists(read_index(spark, out))


def _upsert(lake: Lake, run_dir: str, out: str) -> DataFrame:
    """Writes the new table to ``out`` and the rejects to the run folder; the classified saves."""
    # Each save is parsed and checked once; the staged result feeds both outputs.
    staged = f"{run_dir}/classified"
    saves.classify_saves(lake.saves).drop(FAILURES).write.option("compression", "zstd") \
        .parquet(staged)
    classified = lake.spark.read.parquet(staged)
    saves.save_rejects(lake.saves, classified).write.option("compression", "zstd") \
        .parquet(f"{run_dir}/rejects")
    write_index(saves.upsert_records(lake.index, lake.saves, classified), out)
    return classified


def load_batch(spark: SparkSession, lake_dir: str, root: str | None = None,
               output_dir: str | None = None) -> DataFrame:
    """Apply the save feed and store the uploaded PDFs; per id touched, whether it is complete.

    The new curated table goes to ``output_dir``, the rejected saves to the run
    folder and the PDFs to the store at ``root``. Ids whose saves or uploads
    were all rejected are listed too. Loading a batch again changes nothing.
    """
    lake = Lake(spark, lake_dir)
    run_dir = migration.new_run_dir(spark, "load")
    out = output_dir or f"{run_dir}/curated"
    classified = _upsert(lake, run_dir, out)
    stored = migration.save_documents(spark, lake.uploads, root or f"{run_dir}/store", run_dir) \
        .where(F.col("error").isNull()).select(KEY, "upload_id")
    won = classified.where(F.col(ingest.REASON).isNull()).groupBy(KEY).agg(F.max("seq").alias("seq"))
    touched = lake.saves.select(KEY).union(lake.uploads.select(KEY)).where(F.col(KEY).isNotNull()) \
        .distinct()
    found = status.record_complete(touched.withColumn("request_id", F.col(KEY)),
                                   read_index(spark, out), lake.inventory)
    has_document = F.col("has_document") | F.col("upload_id").isNotNull()
    return (found.withColumnRenamed("request_id", KEY).join(won, KEY, "left")
            .join(stored, KEY, "left")
            .select(KEY, "seq", "upload_id", "has_metadata", has_document.alias("has_document"),
                    (F.col("has_metadata") & has_document).alias("complete")))


def metadata_rejects(spark: SparkSession, lake_dir: str, run_dir: str | None = None) -> DataFrame:
    """Legacy folders whose metadata cannot become a record, written as a quarantine table.

    The ingest is staged once in the run folder; the clean records go to
    ``curated`` and the rejects, with their first reason, to ``rejects`` beside
    it. Returns the written rejects.
    """
    lake = Lake(spark, lake_dir)
    run_dir = run_dir or migration.new_run_dir(spark, "ingest")
    staged = f"{run_dir}/ingest"
    ingest.ingest_legacy(lake.inventory, lake.metadata_files).write \
        .option("compression", "zstd").parquet(staged)
    ingested = spark.read.parquet(staged)
    write_index(ingest.accepted(ingested), f"{run_dir}/curated")
    ingest.rejected(ingested).write.option("compression", "zstd").parquet(f"{run_dir}/rejects")
    return spark.read.parquet(f"{run_dir}/rejects")


def register_table(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Register the curated table for SQL and describe its columns."""
    return sql.register_lake_table(spark, lake_dir)


def sql_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Caller SQL over the registered nested table (by default: every entry page, flattened)."""
    return sql.sql_query(spark, lake_dir)


def sql_entries_per_office(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per office through Spark SQL: records, ids, entries, pages and flagged entries."""
    return sql.sql_entries_per_office(spark, lake_dir)


def read_objects(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The legacy metadata bytes of every requested id, from the stored bodies.

    One row per distinct non-null requested id, as typed; a missing object
    gives found=false and null content.
    """
    lake = Lake(spark, lake_dir)
    ids = lake.requests.where(F.col(KEY).isNotNull()).select(KEY).distinct()
    wanted = ids.select(KEY, legacy_metadata_key(KEY).alias("key"))
    bodies = keep_keys(lake.metadata_files.select(F.col("key").alias("_key"), "body"),
                       wanted.select(F.col("key").alias("_key")), "_key")
    joined = wanted.join(bodies, wanted["key"] == bodies["_key"], "left")
    return joined.select(KEY, "key", F.col("_key").isNotNull().alias("found"),
                         F.col("body").alias("content"))


def write_objects(spark: SparkSession, lake_dir: str, root: str | None = None) -> DataFrame:
    """Write every legacy metadata body at its key under ``root``; status per object."""
    root = root or f"{migration.new_run_dir(spark, 'objects')}/store"
    objects = Lake(spark, lake_dir).metadata_files.select("key", F.col("body").alias("content"))
    return migration.write_objects(spark, objects, root)


def save_documents(spark: SparkSession, lake_dir: str, root: str | None = None,
                   uri_root: str | None = None) -> DataFrame:
    """Store each id's latest uploaded PDF at its document key; status per id."""
    root = root or f"{migration.new_run_dir(spark, 'documents')}/store"
    return migration.save_documents(spark, Lake(spark, lake_dir).uploads, root, uri_root=uri_root)


def migrate_layout_dry_run(spark: SparkSession, lake_dir: str,
                           output_dir: str | None = None) -> DataFrame:
    """Migrate without touching the bucket: the table is written to a local folder only."""
    lake = Lake(spark, lake_dir)
    out = output_dir or f"{migration.new_run_dir(spark, 'dry-run')}/curated"
    result = migration.migrate_layout(spark, lake.inventory, lake.metadata_files, None, out,
                                      dry_run=True)
    result.preview.show(truncate=False)
    return migration.records_view(result)


def verify_and_cleanup(spark: SparkSession, lake_dir: str, root: str | None = None,
                       dry_run: bool = True) -> DataFrame:
    """Both verification checks, and deletion of legacy folders only on a pass without dry run."""
    lake = Lake(spark, lake_dir)
    return migration.verify_and_cleanup(spark, lake.inventory, lake.index, root, dry_run).report


def streaming_upsert_records(spark: SparkSession, lake_dir: str,
                             run_dir: str | None = None) -> DataFrame:
    """Fold the save feed, read as a stream, into the curated table; the final table.

    The stream's checkpoint and the table versions live in ``run_dir``; running
    again with the same ``run_dir`` resumes where the last run stopped.
    """
    from registry_lake.sources.lake import RECORD_SAVES
    from registry_lake.streaming.upsert import current_table, read_feed, start_streaming_upsert

    lake = Lake(spark, lake_dir)
    run_dir = run_dir or migration.new_run_dir(spark, "stream")
    stream = read_feed(spark, lake.path(RECORD_SAVES), lake.saves.schema)
    query = start_streaming_upsert(spark, stream, lake.index, f"{run_dir}/table",
                                   f"{run_dir}/checkpoint")
    query.awaitTermination()
    query.stop()
    return present_lists(current_table(spark, f"{run_dir}/table", lake.index))
