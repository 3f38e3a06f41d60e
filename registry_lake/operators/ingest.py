"""Loose JSON payloads to typed records, with a reason for every payload that fails.

A payload is accepted when it is valid UTF-8 (for raw bytes), holds exactly
one strict JSON object, and passes the type rules of
:mod:`registry_lake.functions.records`. The first failing check names the
reason: ``unreadable``, ``malformed`` or ``bad_type``; a legacy folder without
a metadata file is ``missing``.

Payloads are parsed on the JVM: once as a variant, and once for the exact text
of the values that a variant would alter. Each stage below is a separate
projection so that both are reused by the type checks and the record builder.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.functions.json import (
    keep_last_of_repeated_keys, starts_object, texts_of, unwrap_strict, wrap_for_strict_parse)
from registry_lake.functions.keys import RESERVED_PREFIXES, top_level
from registry_lake.functions.records import (
    FAILURE_TYPE, TEXT_FIELDS, TEXTS, record_failures, record_from_json)
from registry_lake.operators.keysets import may_match
from registry_lake.operators.layout import legacy_folders
from registry_lake.operators.partitioning import spread
from registry_lake.schema import KEY, RECORD_COLUMNS

DOC = "_doc"
REASON = "reason"
FAILURES = "_failures"

# So many folders outside a given list, at most, are broadcast to drop their metadata.
MOST_OTHERS = 100_000


def parse_payloads(df: DataFrame, payload: str, binary: bool = False,
                   keep: Iterable[str] | None = None, check_types: bool = True) -> DataFrame:
    """Adds the parsed object ``_doc`` (a variant, or null) and the failure ``reason``.

    ``_texts`` holds the exact text of values that a variant would alter.

    ``reason`` is null for an accepted payload. ``_failures`` lists every
    wrongly typed value as (path, expected, found). Without ``check_types``
    only readability and strict JSON are checked and ``_failures`` is empty.
    """
    keep = list(df.columns if keep is None else keep)
    keep_last_of_repeated_keys(df.sparkSession)
    if binary:
        text = F.col(payload).cast("string")
        valid = F.coalesce(F.is_valid_utf8(text), F.lit(False))
        staged = df.select(*keep, valid.alias("_readable"), text.alias("_text"))
        readable = F.col("_readable")
    else:
        staged = df.select(*keep, F.col(payload).alias("_text"))
        readable = F.lit(True)
    wrapped = staged.select(
        *keep, readable.alias("_readable"),
        F.when(readable & starts_object(F.col("_text")),
               wrap_for_strict_parse(F.col("_text"))).alias("_wrapped"),
        F.when(readable, texts_of(F.col("_text"), *TEXT_FIELDS)).alias(TEXTS))
    parsed = wrapped.select(*keep, "_readable", TEXTS,
                            unwrap_strict(F.col("_wrapped")).alias(DOC))
    failures = (F.when(F.col(DOC).isNotNull(), record_failures(DOC)) if check_types
                else F.array().cast(FAILURE_TYPE))
    checked = parsed.select(*keep, "_readable", TEXTS, DOC, failures.alias(FAILURES))
    reason = (F.when(~F.col("_readable"), F.lit("unreadable"))
              .when(F.col(DOC).isNull(), F.lit("malformed"))
              .when(F.size(FAILURES) > 0, F.lit("bad_type")))
    # The results leave through a one-row generator. Catalyst pushes no filter
    # on generated columns below it; a pushed filter would inline the parse and
    # run it twice, the first time before the input is spread over the cluster.
    result = F.array(F.struct(F.col(DOC).alias(DOC), F.col(TEXTS).alias(TEXTS),
                              F.col(FAILURES).alias(FAILURES), reason.alias(REASON)))
    return checked.select(*keep, F.inline(result))


def build_records(parsed: DataFrame, key: Column, keep: Iterable[str] = ()) -> DataFrame:
    """The twelve record columns built from ``_doc``, plus ``keep`` columns and ``reason``.

    Rows with a reason carry whatever the payload held; callers keep only
    accepted rows as records.
    """
    return parsed.select(*keep, *record_from_json(F.col(DOC), key), REASON)


def legacy_metadata(metadata_files: DataFrame, reserved: Iterable[str] = RESERVED_PREFIXES) -> DataFrame:
    """Metadata bodies of legacy folders: ``_folder``, ``key``, ``body``.

    A folder's metadata file is exactly ``{folder}/metadata.json``.
    """
    reserved = tuple(reserved)
    folder = top_level(F.col("key"))
    return (metadata_files
            .where(F.col("key").endswith("/metadata.json"))
            .select(folder.alias("_folder"), "key", "body")
            .where((F.col("key") == F.concat(F.col("_folder"), F.lit("/metadata.json")))
                   & (F.col("_folder") != "") & ~F.col("_folder").isin(*reserved)))


def _read_records(meta: DataFrame) -> DataFrame:
    """Per metadata body: ``_folder``, the record columns but the key, ``reason`` and ``_failures``."""
    parsed = parse_payloads(spread(meta), "body", binary=True, keep=["_folder"])
    return build_records(parsed, F.col("_folder"), keep=["_folder", FAILURES]).drop(KEY)


def ingest_legacy(inventory: DataFrame, metadata_files: DataFrame,
                  reserved: Iterable[str] = RESERVED_PREFIXES,
                  folders: DataFrame | None = None) -> DataFrame:
    """One row per legacy folder: the record columns, ``reason`` and ``_failures``.

    ``reason`` is null when the folder's metadata became a record, else the
    first that applies: missing, unreadable, malformed, bad_type. A null body,
    of a file that is there but could not be fetched, is unreadable. The record's
    key is the folder name, whatever the payload holds. Payloads are parsed
    where they are read and only the typed result is shuffled to meet the
    folder list. With ``folders``, only their metadata is parsed, and a few others by chance.
    Then keys alone are shuffled to meet the list, and records stay where they are parsed.
    """
    meta = legacy_metadata(metadata_files, reserved)
    if folders is None:
        folders = legacy_folders(inventory, reserved)
        records = _read_records(meta)
        joined = folders.join(records, folders[KEY] == records["_folder"], "left")
    else:
        folders = folders.select(KEY)
        meta = may_match(meta, folders.select(F.col(KEY).alias("_folder")), "_folder")
        keys = meta.select(F.col("_folder").alias(KEY))
        others = keys.join(folders, KEY, "left_anti").distinct()
        if others.limit(MOST_OTHERS + 1).count() <= MOST_OTHERS:
            others = F.broadcast(others)
        records = _read_records(meta).withColumn(KEY, F.col("_folder")).join(others, KEY, "left_anti")
        joined = records.unionByName(folders.join(keys, KEY, "left_anti"), allowMissingColumns=True)
    reason = F.when(F.col("_folder").isNull(), F.lit("missing")).otherwise(F.col(REASON))
    ok = reason.isNull()
    cols = [F.col(KEY)] + [F.when(ok, F.col(c)).alias(c) for c in RECORD_COLUMNS[1:]]
    return joined.select(*cols, reason.alias(REASON), F.col(FAILURES))


def accepted(ingested: DataFrame) -> DataFrame:
    """The records of an ingest: rows without a failure reason, twelve columns."""
    return ingested.where(F.col(REASON).isNull()).select(*RECORD_COLUMNS)


def rejected(ingested: DataFrame) -> DataFrame:
    """The rejects of an ingest: partida_registral, reason."""
    return ingested.where(F.col(REASON).isNotNull()).select(KEY, REASON)
