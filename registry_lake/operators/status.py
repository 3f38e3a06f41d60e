"""Existence, completeness and freshness of records, documents and derived outputs.

Per-request probes join each request to the listing on the exact object key.
The listing (or the curated table) is first cut down to the requested keys
where it is read (:mod:`registry_lake.operators.keysets`), and a key that many
requests share is joined by broadcast apart from the rest
(:mod:`registry_lake.operators.skew`). Table-wide reports instead tag every id
with the sources it occurs in (curated table, documents, outputs, legacy
folders), union the tags and group once by id, so each report is a single
partially aggregated shuffle however the ids are distributed.

Freshness: an object is fresh when ``as_of - last_modified <= ttl``. The bound
is inclusive to the microsecond, a timestamp after ``as_of`` is fresh, and a
missing object is never fresh.
"""

from __future__ import annotations

import datetime as dt
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.functions.keys import (
    DOCUMENT_PREFIX, DOCUMENT_SUFFIX, LINKED_PREFIX, OUTPUT_PREFIXES, document_key,
    legacy_metadata_key, legacy_pdf_key, object_uri, output_id, output_key, top_level)
from registry_lake.operators.layout import document_ids
from registry_lake.operators.keysets import keep_keys
from registry_lake.operators.skew import KeyStats, balanced_join, key_stats
from registry_lake.schema import KEY

# Default freshness window of a derived output: 365 days.
DEFAULT_OUTPUT_TTL = 31_536_000
# Lifetime of a document download link: 7 days.
DOCUMENT_URL_EXPIRY = 604_800
# Lifetime of an output upload slot: 1 day.
OUTPUT_URL_EXPIRY = 86_400

_MAX_TTL = 9_000_000_000_000  # seconds; keeps ttl * 1e6 inside 64 bits


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def fresh(last_modified: Column, as_of, ttl) -> Column:
    """``as_of - last_modified <= ttl`` in exact microseconds; false when not listed."""
    ttl = F.lit(ttl) if not isinstance(ttl, Column) else ttl
    bound = F.least(ttl.cast("bigint"), F.lit(_MAX_TTL)) * F.lit(1_000_000)
    age = F.unix_micros(_ts(as_of)) - F.unix_micros(last_modified)
    return F.when(last_modified.isNull(), F.lit(False)).otherwise(age <= bound)


def _listing(inventory: DataFrame, *cols: str) -> DataFrame:
    return inventory.select(F.col("key").alias("_key"), *[F.col(c).alias("_" + c) for c in cols])


def _probe(requests: DataFrame, key: Column, inventory: DataFrame, *cols: str) -> DataFrame:
    """Requests with ``_probe`` (the probed key), the listing's ``_key`` and ``_<col>`` values.

    Listing columns are null when the key is not listed.
    """
    probed = requests.withColumn("_probe", key)
    stats = key_stats(probed, F.col("_probe"))
    listing = _requested(_listing(inventory, *cols), probed.select(F.col("_probe").alias("_key")),
                         stats)
    return balanced_join(probed, listing, F.col("_probe"), "_key", "left", stats=stats)


def _requested(listing: DataFrame, keys: DataFrame, stats: KeyStats) -> DataFrame:
    """Listing rows whose ``_key`` is requested, filtered where the listing is read."""
    return keep_keys(listing, keys, key="_key", measured=stats.distinct)


def _index_ids(index: DataFrame) -> DataFrame:
    return index.select(KEY).distinct()


def metadata_exists(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Per request: whether the curated table holds exactly that id."""
    stats = key_stats(requests, F.col(KEY))
    stored = keep_keys(index.select(KEY), requests.select(KEY), measured=stats.distinct)
    hits = _index_ids(stored).select(F.col(KEY).alias("_id"), F.lit(True).alias("_hit"))
    joined = balanced_join(requests, hits, F.col(KEY), "_id", "left", stats=stats)
    return joined.select("request_id", KEY,
                         F.coalesce(F.col("_hit"), F.lit(False)).alias("has_metadata"))


def document_exists(requests: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per request: whether ``documents/partida_{id}.pdf`` is listed, byte for byte."""
    docs = inventory.where(F.col("key").startswith(DOCUMENT_PREFIX))
    probed = _probe(requests, document_key(KEY), docs)
    return probed.select("request_id", F.col("_key").isNotNull().alias("has_document"))


def record_complete(requests: DataFrame, index: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per request: has_metadata, has_document and complete (both)."""
    meta = metadata_exists(requests, index).select("request_id", "has_metadata")
    doc = document_exists(requests, inventory)
    joined = meta.join(doc, "request_id")
    return joined.select("request_id", "has_metadata", "has_document",
                         (F.col("has_metadata") & F.col("has_document")).alias("complete"))


def objects_exist(requests: DataFrame, inventory: DataFrame) -> DataFrame:
    """Four probes per request: legacy metadata, legacy PDF, document and derived output."""
    kinds = F.array(
        F.struct(F.lit("metadata").alias("kind"), legacy_metadata_key(KEY).alias("key")),
        F.struct(F.lit("legacy_pdf").alias("kind"), legacy_pdf_key(KEY).alias("key")),
        F.struct(F.lit("document").alias("kind"), document_key(KEY).alias("key")),
        F.struct(F.lit("output").alias("kind"),
                 output_key(F.col("output_prefix"), KEY).alias("key")))
    probes = requests.select("request_id", F.inline(kinds))
    stats = key_stats(probes, F.col("key"))
    listing = _listing(inventory, "size", "last_modified")
    listing = _requested(listing, probes.select(F.col("key").alias("_key")), stats)
    joined = balanced_join(probes, listing, F.col("key"), "_key", "left", stats=stats)
    return joined.select("request_id", "kind", "key",
                         F.col("_key").isNotNull().alias("exists"),
                         F.col("_size").alias("size"), F.col("_last_modified").alias("last_modified"))


def object_last_modified(requests: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per request: its output key and that object's modification time, or null."""
    probed = _probe(requests, output_key(F.col("output_prefix"), KEY), inventory, "last_modified")
    return probed.select("request_id", F.col("_probe").alias("output_key"),
                         F.col("_last_modified").alias("last_modified"))


def recent_outputs(requests: DataFrame, inventory: DataFrame, as_of,
                   default_ttl: int = DEFAULT_OUTPUT_TTL) -> DataFrame:
    """Per request: a derived output under the requested prefix within the ttl."""
    probed = _probe(requests, output_key(F.col("output_prefix"), KEY), inventory, "last_modified")
    ttl = F.coalesce(F.col("ttl_seconds"), F.lit(default_ttl))
    return probed.select("request_id", fresh(F.col("_last_modified"), as_of, ttl).alias("fresh"))


def recent_linked_outputs(requests: DataFrame, inventory: DataFrame, as_of) -> DataFrame:
    """Per request: a linked output within the request's ttl; null when no ttl is given."""
    probed = _probe(requests, output_key(LINKED_PREFIX, F.col(KEY)), inventory, "last_modified")
    ok = fresh(F.col("_last_modified"), as_of, F.col("ttl_seconds"))
    return probed.select("request_id",
                         F.when(F.col("ttl_seconds").isNotNull(), ok).alias("fresh"))


def fresh_objects(inventory: DataFrame, as_of, ttl: int) -> DataFrame:
    """Every listed object flagged fresh or stale against ``ttl`` back from ``as_of``."""
    return inventory.select("key", fresh(F.col("last_modified"), as_of, ttl).alias("fresh"))


# -- table-wide reports ------------------------------------------------------

def _between(text: Column, head: str, tail: str) -> Column:
    return F.when(text.startswith(head) & text.endswith(tail),
                  text.substr(F.lit(len(head) + 1), F.length(text) - (len(head) + len(tail))))


def documented_ids(inventory: DataFrame) -> DataFrame:
    """Ids whose exact document key ``documents/partida_{id}.pdf`` is listed: id, size."""
    docs = inventory.where(F.col("key").startswith(DOCUMENT_PREFIX)
                           & F.col("key").endswith(DOCUMENT_SUFFIX))
    return docs.select(_between(F.col("key"), DOCUMENT_PREFIX, DOCUMENT_SUFFIX).alias(KEY),
                       "key", "size")


def output_objects(inventory: DataFrame, prefixes=OUTPUT_PREFIXES) -> DataFrame:
    """Listed derived outputs: key, prefix, partida_registral, last_modified."""
    prefixes = tuple(prefixes)
    top = top_level(F.col("key"))
    # Plain prefixes reach the scan, a computed folder name does not.
    listed = reduce(Column.__or__, [F.col("key").startswith(f"{p}/") for p in prefixes])
    outs = inventory.where(listed).select("key", top.alias("prefix"), "last_modified")
    record_id = reduce(lambda acc, p: acc.when(F.col("prefix") == p, output_id(p, F.col("key"))),
                       prefixes[1:], F.when(F.col("prefix") == prefixes[0],
                                            output_id(prefixes[0], F.col("key"))))
    return (outs.select("key", "prefix", record_id.alias(KEY), "last_modified")
            .where(F.col(KEY).isNotNull()))


def legacy_pdf_ids(inventory: DataFrame) -> DataFrame:
    """Ids whose legacy PDF ``{id}/partida_{id}.pdf`` is listed."""
    folder = top_level(F.col("key"))
    return (inventory.where(F.col("key").endswith(".pdf"))
            .select(folder.alias(KEY), "key")
            .where(F.col("key") == legacy_pdf_key(F.col(KEY)))
            .select(KEY))


def id_flags(**sources: DataFrame) -> DataFrame:
    """One row per id with one boolean per source: whether the id occurs in it.

    Each source is a DataFrame with a ``partida_registral`` column; null ids
    are ignored. The tags are unioned and grouped once by id.
    """
    names = list(sources)
    parts = [df.where(F.col(KEY).isNotNull())
             .select(KEY, *[F.lit(n == name).alias(n) for n in names])
             for name, df in sources.items()]
    union = reduce(DataFrame.unionByName, parts)
    return union.groupBy(KEY).agg(*[F.bool_or(n).alias(n) for n in names])


def fresh_output_ids(inventory: DataFrame, prefix: str, as_of, ttl: int) -> DataFrame:
    outs = output_objects(inventory, (prefix,))
    return outs.where(fresh(F.col("last_modified"), as_of, ttl)).select(KEY)


def completeness_report(index: DataFrame, inventory: DataFrame, as_of,
                        ttl: int = DEFAULT_OUTPUT_TTL) -> DataFrame:
    """One row: index ids, with document, with fresh linked output, with both,
    and document ids without a record."""
    flags = id_flags(
        index=index.select(KEY),
        document=documented_ids(inventory).select(KEY),
        linked=fresh_output_ids(inventory, LINKED_PREFIX, as_of, ttl),
        named=document_ids(inventory))
    idx = F.col("index")
    return flags.agg(
        F.count_if(idx).alias("index_ids"),
        F.count_if(idx & F.col("document")).alias("with_document"),
        F.count_if(idx & F.col("linked")).alias("with_fresh_linked"),
        F.count_if(idx & F.col("document") & F.col("linked")).alias("with_both"),
        F.count_if(F.col("named") & ~idx).alias("documents_without_record"))


def records_without_document(index: DataFrame, inventory: DataFrame,
                             folders: DataFrame) -> DataFrame:
    """Curated ids whose document key is not listed, with legacy folder and PDF flags."""
    flags = id_flags(index=index.select(KEY), document=documented_ids(inventory).select(KEY),
                     folder=folders.select(KEY), legacy_pdf=legacy_pdf_ids(inventory))
    return (flags.where(F.col("index") & ~F.col("document"))
            .select(KEY, F.col("folder").alias("in_legacy"),
                    F.col("legacy_pdf").alias("has_legacy_pdf")))


def pending_outputs(index: DataFrame, inventory: DataFrame, as_of,
                    ttl: int = DEFAULT_OUTPUT_TTL, prefixes=OUTPUT_PREFIXES) -> DataFrame:
    """Per prefix, complete records (curated and documented) without a fresh output."""
    prefixes = tuple(prefixes)
    complete = (id_flags(index=index.select(KEY), document=documented_ids(inventory).select(KEY))
                .where(F.col("index") & F.col("document")).select(KEY))
    wanted = complete.select(KEY, F.explode(F.array(*[F.lit(p) for p in prefixes])).alias("prefix"))
    outs = output_objects(inventory, prefixes).select("prefix", KEY, "last_modified")
    joined = wanted.join(outs, ["prefix", KEY], "left")
    return (joined.where(~fresh(F.col("last_modified"), as_of, ttl))
            .select("prefix", KEY, "last_modified"))


def download_manifest(index: DataFrame, root: str, as_of,
                      expiry: int = DOCUMENT_URL_EXPIRY) -> DataFrame:
    """A time-limited GET of every curated record's PDF; existence is not checked."""
    expires = _ts(as_of) + F.make_dt_interval(secs=F.lit(expiry))
    return _index_ids(index).select(
        KEY, document_key(KEY).alias("key"), object_uri(root, document_key(KEY)).alias("uri"),
        F.lit("GET").alias("method"), F.lit("application/pdf").alias("content_type"),
        expires.alias("expires_at"))


def upload_manifest(index: DataFrame, inventory: DataFrame, root: str, as_of,
                    ttl: int = DEFAULT_OUTPUT_TTL, expiry: int = OUTPUT_URL_EXPIRY,
                    prefix: str = LINKED_PREFIX) -> DataFrame:
    """A time-limited PUT slot for each curated record lacking a fresh output: the work list."""
    pending = _index_ids(index).join(fresh_output_ids(inventory, prefix, as_of, ttl), KEY, "left_anti")
    key = output_key(prefix, F.col(KEY))
    expires = _ts(as_of) + F.make_dt_interval(secs=F.lit(expiry))
    return pending.select(
        KEY, key.alias("key"), object_uri(root, key).alias("uri"), F.lit("PUT").alias("method"),
        F.lit("application/json").alias("content_type"), expires.alias("expires_at"))


def output_freshness_by_prefix(index: DataFrame, inventory: DataFrame, as_of,
                               ttl: int = DEFAULT_OUTPUT_TTL,
                               prefixes=OUTPUT_PREFIXES) -> DataFrame:
    """Per output prefix: outputs that are fresh, stale, and orphaned (no curated record)."""
    outs = output_objects(inventory, prefixes)
    ids = _index_ids(index).select(F.col(KEY).alias("_id"), F.lit(True).alias("_known"))
    joined = outs.join(ids, outs[KEY] == ids["_id"], "left")
    is_fresh = fresh(F.col("last_modified"), as_of, ttl)
    return joined.groupBy("prefix").agg(
        F.count(F.lit(1)).alias("outputs"),
        F.count_if(is_fresh).alias("fresh"),
        F.count_if(~is_fresh).alias("stale"),
        F.count_if(F.col("_known").isNull()).alias("orphaned"))


def _loose_id(record_id: str) -> Column:
    """An id without surrounding blanks, in upper case (A-Z only), without leading zeros."""
    trimmed = F.btrim(F.col(record_id), F.lit(" \t\n\r"))
    upper = F.translate(trimmed, string.ascii_lowercase, string.ascii_uppercase)
    return F.ltrim(upper, F.lit("0"))


def suggest_ids(requests: DataFrame, index: DataFrame) -> DataFrame:
    """For requested ids without a record, the stored ids they were probably meant to be.

    Ids are alike when they differ by surrounding blanks, letter case or leading
    zeros only. ``requests`` counts how often the id was asked for as typed.
    """
    asked = (requests.where(F.col(KEY).isNotNull()).groupBy(F.col(KEY).alias("requested_id"))
             .agg(F.count(F.lit(1)).alias("requests")))
    known = keep_keys(index.select(F.col(KEY).alias("requested_id")), asked, "requested_id")
    asked = asked.join(known, "requested_id", "left_anti") \
        .withColumn("_loose", _loose_id("requested_id")).where(F.col("_loose") != "")
    stored = keep_keys(index.select(KEY, _loose_id(KEY).alias("_loose")), asked, "_loose").distinct()
    return asked.join(stored, "_loose").select("requested_id", KEY, "requests")
