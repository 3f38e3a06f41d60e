"""Migrating the folder-per-record layout, then verifying it and cleaning up.

Every side effect is split in two: a *plan* DataFrame that says what will be
done, written to the run folder before anything is touched, and an *apply*
step that runs the I/O in Spark tasks and writes a status table once.
Summaries are counted from the written status tables, never by re-running the
I/O. Written tables also cut lineage, so a lost executor recomputes from them
rather than from the start.

Run folders live under the session's shared checkpoint folder
(``spark.checkpoint.dir``) unless a folder is given.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.functions.keys import RESERVED_PREFIXES, document_key, legacy_pdf_key
from registry_lake.operators import ingest, layout
from registry_lake.operators.keysets import drop_keys
from registry_lake.operators.quality import preview_records
from registry_lake.operators.reconcile import verification_report
from registry_lake.schema import KEY, RECORD_COLUMNS
from registry_lake.session import checkpoint_root
from registry_lake.sources import store
from registry_lake.sources.index import present_lists, read_index, write_index


def new_run_dir(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A fresh, uniquely named folder for one run's tables."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{(base or checkpoint_root(spark) + '/runs').rstrip('/')}/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Writes a step of a job to a new folder and returns it as read back."""
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def store_tables(spark: SparkSession, root: str, run_dir: str | None = None,
                 reserved=RESERVED_PREFIXES, inventory: DataFrame | None = None
                 ) -> tuple[DataFrame, DataFrame]:
    """The listing of the store at ``root`` and its legacy metadata files (key, body, error).

    Both are written to the run folder, so the store is listed and read once. A
    file that cannot be read has a null body and tells the ``error``; the
    others are read all the same. ``inventory``, a listing made elsewhere,
    saves listing the store.
    """
    run_dir = run_dir or new_run_dir(spark, "store")
    if inventory is None:
        inventory = store.list_objects(spark, root)
    inventory = write_table(inventory.select("key", "size", "last_modified"), f"{run_dir}/listing")
    keys = layout.legacy_keys(layout.legacy_folders(inventory, reserved)) \
        .select(F.col("metadata_key").alias("key"))
    found = store.read_objects(inventory.join(keys, "key", "left_semi"), root)
    bodies = write_table(found, f"{run_dir}/metadata")
    return inventory, bodies.where(F.col("found") | F.col("error").isNotNull()).select(
        "key", F.col("content").alias("body"), "error")


# -- documents ---------------------------------------------------------------

def copy_plan(folders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per legacy folder: src (its legacy PDF), dst (its document key), and whether src is listed."""
    plan = folders.select(KEY, legacy_pdf_key(KEY).alias("src"), document_key(KEY).alias("dst"))
    listed = inventory.select(F.col("key").alias("src"), F.lit(True).alias("_listed"))
    return (plan.join(listed, "src", "left")
            .select(KEY, "src", "dst", F.coalesce("_listed", F.lit(False)).alias("listed")))


def apply_copies(plan: DataFrame, root: str) -> DataFrame:
    """Copy each listed src to its dst; unlisted sources are failures with a message.

    Returns partida_registral, src, dst, copied, error.
    """
    todo = plan.where(F.col("listed"))
    copied = store.copy_objects(todo.select("src", "dst", KEY), root) \
        .select(F.col("tag").alias(KEY), "src", "dst", "copied", "error")
    skipped = plan.where(~F.col("listed")).select(
        KEY, "src", "dst", F.lit(False).alias("copied"),
        F.concat(F.lit("source not listed: "), F.col("src")).alias("error"))
    return copied.unionByName(skipped)


def copy_documents(spark: SparkSession, inventory: DataFrame, root: str,
                   run_dir: str | None = None, folders: DataFrame | None = None,
                   reserved=RESERVED_PREFIXES) -> DataFrame:
    """Copy every legacy folder's PDF to its document key; the written status table."""
    run_dir = run_dir or new_run_dir(spark, "copy")
    if folders is None:
        folders = layout.legacy_folders(inventory, reserved)
    plan = write_table(copy_plan(folders, inventory), f"{run_dir}/copy_plan")
    return write_table(apply_copies(plan, root), f"{run_dir}/copy_status")


def save_documents(spark: SparkSession, uploads: DataFrame, root: str,
                   run_dir: str | None = None, uri_root: str | None = None) -> DataFrame:
    """Store each id's latest non-empty upload at its document key as ``application/pdf``.

    The winner per id is the upload with the largest upload_id among those with
    content. Ids whose uploads all lack content report an error, and so do
    uploads without an id.
    """
    run_dir = run_dir or new_run_dir(spark, "documents")
    # An upload is told by its id and bytes, so that repeated upload ids do no harm.
    upload = F.when(F.col("content").isNotNull(), F.struct(
        F.col("upload_id"), F.xxhash64("content").alias("digest"), F.col(KEY).alias("id")))
    outline = write_table(uploads.select(KEY, upload.alias("upload")), f"{run_dir}/uploads")
    winners = outline.groupBy(KEY).agg(F.max("upload").alias("upload"))
    plan = write_table(winners.select(KEY, "upload", document_key(KEY).alias("key")),
                       f"{run_dir}/save_plan")
    losers = write_table(outline.where(F.col("upload").isNotNull()).join(
        plan.select("upload"), "upload", "left_anti").distinct(), f"{run_dir}/superseded")

    # Bytes go from where they are read straight to the store, but for those that may be superseded.
    latest = drop_keys(uploads.select(KEY, "content", upload.alias("upload"))
                       .where(F.col("content").isNotNull() & F.col(KEY).isNotNull()), losers, "upload")
    objects = latest.select(document_key(KEY).alias("key"), "content",
                            F.lit("application/pdf").alias("content_type"))
    written = write_table(store.write_objects(objects, root, uri_root=uri_root),
                          f"{run_dir}/written").dropDuplicates(["key"])
    upload_id = F.col("upload.upload_id")
    status = plan.join(written.drop("content_type"), "key", "left").select(
        KEY, "key", upload_id.alias("upload_id"), "size", F.lit("application/pdf").alias("content_type"),
        "uri", F.when(F.col(KEY).isNull(), F.lit("no record id"))
        .when(F.col("upload").isNull(), F.lit("no upload with content"))
        .otherwise(F.col("error")).alias("error"))
    return write_table(status, f"{run_dir}/save_status")


def write_objects(spark: SparkSession, objects: DataFrame, root: str,
                  run_dir: str | None = None) -> DataFrame:
    """Write each (key, content) at the exact key under ``root``; the written status table."""
    run_dir = run_dir or new_run_dir(spark, "write")
    return write_table(store.write_objects(objects, root), f"{run_dir}/write_status")


# -- cleanup -----------------------------------------------------------------

def delete_legacy_objects(spark: SparkSession, inventory: DataFrame, root: str,
                          run_dir: str | None = None, reserved=RESERVED_PREFIXES) -> DataFrame:
    """Delete every object inside each legacy folder; per folder, planned and deleted counts.

    The plan is written before anything is deleted. Folder names that are
    empty or contain ``..`` are refused: their objects stay planned and are
    never deleted. Every folder that held a planned object is deleted after the
    objects, deepest first, and only when it is empty. A failure in one folder
    does not stop the others. The counts per folder are written as a table.
    """
    run_dir = run_dir or new_run_dir(spark, "cleanup")
    plan = write_table(layout.cleanup_plan(inventory, reserved), f"{run_dir}/delete_plan")
    allowed = plan.where((F.col(KEY) != "") & ~F.col(KEY).contains(".."))
    objects = allowed.where(~F.col("key").endswith("/"))
    done = write_table(store.delete_objects(objects.select("key"), root), f"{run_dir}/delete_status/objects")
    # Folders go after the objects, deepest first, one pass per depth: those listed
    # as markers and those that exist only through the objects inside them.
    parts = F.split(F.col("key"), "/")
    parents = F.transform(F.sequence(F.lit(1), F.size(parts) - 1),
                          lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")))
    markers = allowed.select(F.explode(parents).alias("key")).distinct().withColumn(
        "_depth", F.size(F.split(F.col("key"), "/")))
    depths = sorted((r[0] for r in markers.select("_depth").distinct().collect()), reverse=True)
    for depth in depths:
        level = markers.where(F.col("_depth") == depth).select("key")
        done = done.unionByName(write_table(store.delete_objects(level, root),
                                       f"{run_dir}/delete_status/markers-{depth}"))
    joined = plan.join(done, "key", "left")
    return write_table(joined.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("planned_objects"),
        F.count_if(F.coalesce(F.col("deleted"), F.lit(False))).alias("deleted_objects")),
        f"{run_dir}/folder_status")


@dataclass
class Verification:
    report: DataFrame
    passed: bool
    deleted: DataFrame | None


class VerificationFailed(RuntimeError):
    """Raised after the report is written when a verification check fails."""


def verify_and_cleanup(spark: SparkSession, inventory: DataFrame, index: DataFrame,
                       root: str | None = None, dry_run: bool = True,
                       run_dir: str | None = None, raise_on_failure: bool = False,
                       reserved=RESERVED_PREFIXES) -> Verification:
    """Check every legacy folder has a record and a copied PDF; delete them only on a pass.

    Both checks are always reported, and the report is written before any
    deletion. Deletion needs ``dry_run=False`` and a store ``root``.
    """
    run_dir = run_dir or new_run_dir(spark, "verify")
    folders = layout.legacy_folders(inventory, reserved)
    report = write_table(verification_report(folders, index, inventory), f"{run_dir}/report")
    passed = bool(report.select("passed").first()["passed"])
    deleted = None
    if passed and not dry_run:
        if root is None:
            raise ValueError("deleting needs the store root")
        deleted = delete_legacy_objects(spark, inventory, root, run_dir, reserved)
        count = deleted.agg(F.coalesce(F.sum("deleted_objects"), F.lit(0))).first()[0]
    else:
        count = 0
    result = report.withColumn("deleted_objects", F.lit(int(count)).cast("bigint"))
    result = write_table(result, f"{run_dir}/result")
    if raise_on_failure and not passed:
        raise VerificationFailed(f"verification failed; report in {run_dir}/result")
    return Verification(result, passed, deleted)


# -- migration ---------------------------------------------------------------

@dataclass
class Migration:
    table_dir: str
    records: DataFrame
    rejects: DataFrame
    copies: DataFrame | None
    summary: DataFrame
    preview: DataFrame


def migration_summary(folders: DataFrame, ingested: DataFrame,
                      copies: DataFrame | None) -> DataFrame:
    """Folders, metadata ok and failed, PDFs copied and failed, and total failures."""
    copied = failed = 0
    if copies is not None:
        counts = copies.agg(F.count_if("copied").alias("ok"),
                            F.count_if(~F.col("copied")).alias("failed")).first()
        copied, failed = counts["ok"], counts["failed"]
    n_folders = folders.count()
    meta = ingested.agg(F.count_if(F.col(ingest.REASON).isNull()).alias("metadata_ok"),
                        F.count_if(F.col(ingest.REASON).isNotNull()).alias("metadata_failed"))
    return meta.select(F.lit(n_folders).cast("bigint").alias("folders"), "metadata_ok",
                       "metadata_failed", F.lit(copied).cast("bigint").alias("pdfs_copied"),
                       F.lit(failed).cast("bigint").alias("pdfs_failed"),
                       (F.col("metadata_failed") + F.lit(failed)).cast("bigint")
                       .alias("total_failures"))


def migrate_layout(spark: SparkSession, inventory: DataFrame, metadata_files: DataFrame,
                   root: str | None, output_dir: str | None = None, *, replace: bool = True,
                   dry_run: bool = False, skip_pdfs: bool = False, limit: int | None = None,
                   index_dir: str | None = None, run_dir: str | None = None,
                   reserved=RESERVED_PREFIXES) -> Migration:
    """Ingest all legacy metadata into a new curated table and copy each legacy PDF.

    The curated table is written as ZSTD Parquet to a new directory
    (``output_dir``, created when absent); with ``replace=False`` and an
    ``index_dir`` the new records are upserted into the existing table instead
    of replacing it. Rejects, the copy status and the summary are written to
    the run folder. A dry run writes the table to ``output_dir`` only, copies
    nothing and touches nothing in the store. ``limit`` keeps the first folders
    in listing order before any is read.
    """
    run_dir = run_dir or new_run_dir(spark, "migrate")
    table_dir = output_dir or f"{run_dir}/curated"
    folders = layout.legacy_folders(inventory, reserved)
    if limit is not None:
        folders = layout.limit_folders(folders, limit).select(KEY)
    folders = write_table(folders, f"{run_dir}/folders")
    staged = write_table(ingest.ingest_legacy(inventory, metadata_files, reserved, folders=folders),
                    f"{run_dir}/ingest")
    records = ingest.accepted(staged)
    if not replace and index_dir is not None:
        current = read_index(spark, index_dir)
        kept = drop_keys(current, records.select(KEY), bound=folders)
        records = kept.select(*RECORD_COLUMNS).unionByName(records)
    if dry_run:
        _replace_local_table(spark, records, table_dir)
    else:
        write_index(records, table_dir)
    written = read_index(spark, table_dir)
    rejects = write_table(ingest.rejected(staged), f"{run_dir}/rejects")
    copies = None
    if not dry_run and not skip_pdfs:
        if root is None:
            raise ValueError("copying PDFs needs the store root")
        copies = copy_documents(spark, inventory, root, run_dir, folders=folders)
    summary = write_table(migration_summary(folders, staged, copies), f"{run_dir}/summary")
    preview = preview_records(ingest.accepted(staged))
    return Migration(table_dir, written, rejects, copies, summary, preview)


def _replace_local_table(spark: SparkSession, records: DataFrame, table_dir: str) -> None:
    """Write a dry-run table, replacing an earlier dry-run table in the same folder."""
    records.select(*RECORD_COLUMNS).write.mode("overwrite").option("compression", "zstd") \
        .parquet(table_dir)


def resume_migration(spark: SparkSession, inventory: DataFrame, metadata_files: DataFrame,
                     index: DataFrame, root: str | None, output_dir: str | None = None,
                     run_dir: str | None = None, copy_pdfs: bool = True,
                     reserved=RESERVED_PREFIXES) -> Migration:
    """Add only legacy folders not yet in the curated table, keeping every existing row.

    Folders already present are neither read nor replaced, and only PDFs whose
    document key is not yet listed are copied, so a rerun on its own output
    adds no rows and copies nothing.
    """
    run_dir = run_dir or new_run_dir(spark, "resume")
    table_dir = output_dir or f"{run_dir}/curated"
    folders = layout.legacy_folders(inventory, reserved)
    todo = write_table(folders.join(index.select(KEY), KEY, "left_anti"), f"{run_dir}/folders")
    staged = write_table(ingest.ingest_legacy(inventory, metadata_files, reserved, folders=todo),
                    f"{run_dir}/ingest")
    merged = index.select(*RECORD_COLUMNS).unionByName(ingest.accepted(staged))
    write_index(merged, table_dir)
    rejects = write_table(ingest.rejected(staged), f"{run_dir}/rejects")
    copies = None
    if copy_pdfs:
        if root is None:
            raise ValueError("copying PDFs needs the store root")
        plan = copy_plan(folders, inventory)
        listed = inventory.select(F.col("key").alias("dst"), F.lit(True).alias("_done"))
        pending = (plan.join(listed, "dst", "left").where(F.col("_done").isNull())
                   .select(KEY, "src", "dst", "listed"))
        pending = write_table(pending, f"{run_dir}/copy_plan")
        copies = write_table(apply_copies(pending, root), f"{run_dir}/copy_status")
    summary = write_table(migration_summary(todo, staged, copies), f"{run_dir}/summary")
    return Migration(table_dir, read_index(spark, table_dir), rejects, copies, summary,
                     preview_records(ingest.accepted(staged)))


def records_view(migration: Migration) -> DataFrame:
    """The migrated table with its list columns as JSON text."""
    return present_lists(migration.records)
