"""Read-only jobs over a lake folder: each takes ``(spark, lake_dir)`` and returns a DataFrame.

``lake_dir`` holds the lake's Parquet tables (see :mod:`registry_lake.sources.lake`).
Report parameters default to a fixed reporting instant and the store root, so
results repeat; pass your own to report at another instant or for another bucket.
Where a result carries record rows, the three list columns are given as JSON
text with every nested field written, nulls included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.functions.keys import document_key, linked_output_key, object_uri, output_key
from registry_lake.operators import ingest, layout, quality, reconcile, saves, status
from registry_lake.sources.index import index_keys as stored_keys
from registry_lake.sources.index import present_lists
from registry_lake.sources.lake import (
    LOOKUP_REQUESTS, RECORD_SAVES, REGISTRY_RECORDS, Lake)
from registry_lake.schema import KEY

# The instant reports are measured from, and the store root URIs are built on.
DEFAULT_AS_OF = "2025-01-01T00:00:00+00:00"
DEFAULT_ROOT = "s3://registry-lake"
# Freshness window of fresh_objects: two days.
LISTING_TTL = 172_800


def _folders(lake: Lake) -> DataFrame:
    return layout.legacy_folders(lake.inventory)


def _ingested(lake: Lake) -> DataFrame:
    return ingest.ingest_legacy(lake.inventory, lake.metadata_files)


# -- legacy metadata ---------------------------------------------------------

def read_legacy_metadata(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every legacy folder whose metadata file becomes a clean typed record."""
    return present_lists(ingest.accepted(_ingested(Lake(spark, lake_dir))))


def metadata_rejects(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every legacy folder whose metadata cannot become a record, with the first reason."""
    return ingest.rejected(_ingested(Lake(spark, lake_dir)))


class InvalidRecords(RuntimeError):
    """Raised by a strict validation after its report is written."""


def validate_records(spark: SparkSession, lake_dir: str, strict: bool = False,
                     output_dir: str | None = None) -> DataFrame:
    """Per legacy folder: is its metadata a valid record, and if not why.

    In strict mode the report is written to ``output_dir`` first and the run
    then fails when any folder is invalid.
    """
    report = quality.validation_report(_ingested(Lake(spark, lake_dir)))
    if not strict:
        return report
    if output_dir is None:
        raise ValueError("a strict validation writes its report; give output_dir")
    report.write.mode("errorifexists").option("compression", "zstd").parquet(output_dir)
    written = spark.read.parquet(output_dir)
    invalid = written.where(~F.col("is_valid")).count()
    if invalid:
        raise InvalidRecords(f"{invalid} legacy folders are invalid; report in {output_dir}")
    return written


def diagnose_columns(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every wrongly typed value of every bad_type metadata file, by path."""
    return quality.diagnose_columns(_ingested(Lake(spark, lake_dir)))


def field_type_census(spark: SparkSession, lake_dir: str) -> DataFrame:
    """JSON keys and value types of legacy metadata, top level and inside list elements."""
    return quality.field_type_census(Lake(spark, lake_dir).metadata_files)


def office_ingest_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per registry office: clean legacy records, their entries, and those with a PDF."""
    lake = Lake(spark, lake_dir)
    records = ingest.accepted(_ingested(lake))
    return quality.office_ingest_summary(records, status.documented_ids(lake.inventory))


def preview_records(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The first three ingested records by id, as JSON with nulls."""
    return quality.preview_records(ingest.accepted(_ingested(Lake(spark, lake_dir))))


# -- layout ------------------------------------------------------------------

def legacy_folders(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Top-level folders holding legacy records."""
    return _folders(Lake(spark, lake_dir))


def document_ids(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Record ids with a copied PDF, read from document key names."""
    return layout.document_ids(Lake(spark, lake_dir).inventory)


def limit_folders(spark: SparkSession, lake_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` legacy folders in listing order."""
    return layout.limit_folders(_folders(Lake(spark, lake_dir)), n)


def legacy_keys(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Metadata and PDF keys of every legacy folder."""
    return layout.legacy_keys(_folders(Lake(spark, lake_dir)))


def cleanup_plan(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every object cleanup would delete, with its legacy folder."""
    return layout.cleanup_plan(Lake(spark, lake_dir).inventory)


def prefix_storage_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Objects, bytes and age range per area of the bucket."""
    return layout.prefix_storage_summary(Lake(spark, lake_dir).inventory)


def object_uri_listing(spark: SparkSession, lake_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Every listed object's full URI under the store root."""
    return Lake(spark, lake_dir).inventory.select("key", object_uri(root, "key").alias("uri"))


def list_objects(spark: SparkSession, lake_dir: str, prefix: str = "documents/partida_") -> DataFrame:
    """Listed objects whose key starts with ``prefix`` (plain text; empty lists everything)."""
    inventory = Lake(spark, lake_dir).inventory
    if prefix:
        inventory = inventory.where(F.col("key").startswith(prefix))
    return inventory.select("key", "size", "last_modified")


# -- keys and manifests ------------------------------------------------------

def document_keys(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The document key of every curated record."""
    ids = Lake(spark, lake_dir).index.select(KEY).distinct()
    return ids.select(KEY, document_key(KEY).alias("document_key"))


def output_keys(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each request's derived-output key under its prefix, and its linked-output key."""
    requests = Lake(spark, lake_dir).requests
    return requests.select("request_id", output_key(F.col("output_prefix"), KEY).alias("output_key"),
                           linked_output_key(KEY).alias("linked_output_key"))


def download_manifest(spark: SparkSession, lake_dir: str, as_of=DEFAULT_AS_OF,
                      root: str = DEFAULT_ROOT) -> DataFrame:
    """A time-limited download of every curated record's PDF."""
    return status.download_manifest(Lake(spark, lake_dir).index, root, as_of)


def upload_manifest(spark: SparkSession, lake_dir: str, as_of=DEFAULT_AS_OF,
                    root: str = DEFAULT_ROOT) -> DataFrame:
    """A time-limited upload slot for every curated record lacking a fresh linked output."""
    lake = Lake(spark, lake_dir)
    return status.upload_manifest(lake.index, lake.inventory, root, as_of)


# -- probes ------------------------------------------------------------------

def fresh_objects(spark: SparkSession, lake_dir: str, as_of=DEFAULT_AS_OF,
                  ttl: int = LISTING_TTL) -> DataFrame:
    """Every listed object flagged fresh or stale."""
    return status.fresh_objects(Lake(spark, lake_dir).inventory, as_of, ttl)


def metadata_exists(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per request: does the curated table hold exactly that id."""
    lake = Lake(spark, lake_dir)
    return status.metadata_exists(lake.requests, lake.index)


def document_exists(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per request: is the PDF at the document key."""
    lake = Lake(spark, lake_dir)
    return status.document_exists(lake.requests, lake.inventory)


def record_complete(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per request: curated record, PDF, and both."""
    lake = Lake(spark, lake_dir)
    return status.record_complete(lake.requests, lake.index, lake.inventory)


def objects_exist(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per request: existence, size and age of its four related objects."""
    lake = Lake(spark, lake_dir)
    return status.objects_exist(lake.requests, lake.inventory)


def object_last_modified(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per request: the modification time of its derived output, or null."""
    lake = Lake(spark, lake_dir)
    return status.object_last_modified(lake.requests, lake.inventory)


def suggest_ids(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stored ids that requested ids without a record were probably meant to be."""
    lake = Lake(spark, lake_dir)
    return status.suggest_ids(lake.requests, lake.index)


def recent_outputs(spark: SparkSession, lake_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per request: a fresh derived output under the requested prefix."""
    lake = Lake(spark, lake_dir)
    return status.recent_outputs(lake.requests, lake.inventory, as_of)


def recent_linked_outputs(spark: SparkSession, lake_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per request: a fresh linked output within the request's own ttl."""
    lake = Lake(spark, lake_dir)
    return status.recent_linked_outputs(lake.requests, lake.inventory, as_of)


def completeness_report(spark: SparkSession, lake_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How many curated records have their PDF and a fresh linked output."""
    lake = Lake(spark, lake_dir)
    return status.completeness_report(lake.index, lake.inventory, as_of)


def records_without_document(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Curated records missing their PDF, and whether a legacy PDF could supply it."""
    lake = Lake(spark, lake_dir)
    return status.records_without_document(lake.index, lake.inventory, _folders(lake))


def pending_outputs(spark: SparkSession, lake_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per output prefix, complete records still lacking a fresh output."""
    lake = Lake(spark, lake_dir)
    return status.pending_outputs(lake.index, lake.inventory, as_of)


# -- reconciliation ----------------------------------------------------------

def missing_in_index(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Legacy folders with no curated record."""
    lake = Lake(spark, lake_dir)
    return reconcile.missing_in_index(_folders(lake), lake.index)


def missing_documents(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Legacy folders whose PDF has not been copied."""
    lake = Lake(spark, lake_dir)
    return reconcile.missing_documents(_folders(lake), layout.document_ids(lake.inventory))


def sample_missing(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Up to five missing ids per failed verification check."""
    lake = Lake(spark, lake_dir)
    folders = _folders(lake)
    return reconcile.sample_missing(
        reconcile.missing_in_index(folders, lake.index),
        reconcile.missing_documents(folders, layout.document_ids(lake.inventory)))


def verification_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Counts of both verification checks and whether they pass."""
    lake = Lake(spark, lake_dir)
    return reconcile.verification_report(_folders(lake), lake.index, lake.inventory)


def orphan_documents(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Copied documents whose id has no curated record."""
    lake = Lake(spark, lake_dir)
    return reconcile.orphan_documents(_folders(lake), lake.index, lake.inventory)


def cleanup_losses(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Objects that cleanup would destroy for good, as nothing outside the folders replaces them."""
    lake = Lake(spark, lake_dir)
    return reconcile.cleanup_losses(lake.inventory, lake.index)


def record_drift(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Fields in which curated records differ from their legacy metadata."""
    lake = Lake(spark, lake_dir)
    return reconcile.record_drift(ingest.accepted(_ingested(lake)), lake.index)


def orphan_outputs(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Derived outputs whose id has no curated record."""
    lake = Lake(spark, lake_dir)
    return reconcile.orphan_outputs(lake.index, lake.inventory)


# -- curated table -----------------------------------------------------------

def read_index(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The curated table exactly as stored."""
    return present_lists(Lake(spark, lake_dir).index)


def index_keys(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Distinct ids of the curated table, reading only the key column."""
    return stored_keys(spark, Lake(spark, lake_dir).path(REGISTRY_RECORDS))


def profile_records(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per record: null fields, list lengths and raw_response length."""
    return quality.profile_records(Lake(spark, lake_dir).index)


def column_null_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per top-level column: rows, nulls and empty values."""
    return quality.column_null_counts(Lake(spark, lake_dir).index)


def page_list_profile(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per record: first entry and card with pages, and their page counts."""
    return quality.page_list_profile(Lake(spark, lake_dir).index)


def explode_asientos(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One row per registry entry."""
    return quality.explode_asientos(Lake(spark, lake_dir).index)


def explode_pages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One row per page reference of every entry and card."""
    return quality.explode_pages(Lake(spark, lake_dir).index)


def records_with_fichas(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Records with record cards, and their first card."""
    return quality.records_with_fichas(Lake(spark, lake_dir).index)


def duplicate_keys_in_index(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Ids stored more than once, exact repeats told from conflicts."""
    return quality.duplicate_keys_in_index(Lake(spark, lake_dir).index)


def decode_raw_response(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every stored raw_response decoded as JSON, or kept as text."""
    return quality.decode_raw_response(Lake(spark, lake_dir).index.select(KEY, "raw_response"))


def results_as_strings(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every cell of the curated table as text, nulls kept."""
    return quality.results_as_strings(Lake(spark, lake_dir).index)


def lookup_records(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The stored record of every requested id, raw_response decoded."""
    lake = Lake(spark, lake_dir)
    return present_lists(quality.lookup_records(lake.requests, lake.index))


def approx_distinct_ids(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Estimated distinct ids of the save feed, the curated table and the requests."""
    lake = Lake(spark, lake_dir)
    return quality.approx_distinct_ids({
        RECORD_SAVES: lake.saves, REGISTRY_RECORDS: lake.index, LOOKUP_REQUESTS: lake.requests})


# -- the save feed -----------------------------------------------------------

def latest_saves(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The winning save per record id, as a typed record with its seq and saved_at."""
    return present_lists(saves.latest_saves(Lake(spark, lake_dir).saves))


def save_rejects(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every save that cannot be applied, with the reason."""
    return saves.save_rejects(Lake(spark, lake_dir).saves)


def index_change_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per id a batch of saves touches: inserted or replaced."""
    lake = Lake(spark, lake_dir)
    return saves.index_change_report(lake.index, lake.saves)


def overwrite_losses(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stored fields that the save feed would blank, since a save replaces the whole record."""
    lake = Lake(spark, lake_dir)
    return saves.overwrite_losses(lake.index, lake.saves)


def upsert_history(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every replacement of a record across the save feed: who overwrote what."""
    lake = Lake(spark, lake_dir)
    return saves.upsert_history(lake.index, lake.saves)


def normalize_records(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per save payload: present and unknown fields, busqueda_id and raw_response normalised."""
    return saves.normalize_report(Lake(spark, lake_dir).saves)


def assign_key(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per save: the caller's key overriding the payload's, and rejection without one."""
    return saves.assign_key_report(Lake(spark, lake_dir).saves)


def conform_schema(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every valid save payload as a typed twelve-column record row."""
    return present_lists(saves.conform_saves(Lake(spark, lake_dir).saves))


def encode_raw_response(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per save payload: the JSON type of raw_response and its stored text."""
    return saves.raw_response_report(Lake(spark, lake_dir).saves)


# -- further reports ---------------------------------------------------------

def office_name_variants(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Office spellings that differ only by case or blanks, to plan a normalisation."""
    return quality.office_name_variants(Lake(spark, lake_dir).index)


def output_freshness_by_prefix(spark: SparkSession, lake_dir: str,
                               as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per output prefix: fresh, stale and orphaned derived outputs."""
    lake = Lake(spark, lake_dir)
    return status.output_freshness_by_prefix(lake.index, lake.inventory, as_of)


def save_feed_lag(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per source: how late saves arrive, to size the streaming upsert's micro-batches."""
    return saves.save_feed_lag(Lake(spark, lake_dir).saves)
