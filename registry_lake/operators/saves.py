"""The save feed: validating saves, choosing the winner per key, and the upsert.

A save is one ``record_saves`` row (``seq``, ``partida_registral``,
``payload``, ``saved_at``, ...); rows with equal ``seq`` are redeliveries of one
save. The caller's key always wins over any key in the payload. A save is
valid when its key is not null and its payload is one strict JSON object that
passes the record type rules. For each key the valid save with the largest
``seq`` wins, whatever the arrival order; its payload replaces the stored row
whole, with defaults for the fields it omits.

The winner is chosen with ``max_by`` over the parsed payload: partial
aggregation keeps one candidate per key per task before the shuffle, so a key
that takes a large share of the feed costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registry_lake.functions.records import (
    TEXTS, encode_raw_response, record_from_json, stringify_busqueda_id)
from registry_lake.functions.json import field, json_type
from registry_lake.operators.ingest import DOC, FAILURES, REASON, parse_payloads
from registry_lake.operators.keysets import drop_keys, keep_keys
from registry_lake.operators.partitioning import spread
from registry_lake.schema import KEY, LIST_COLUMNS, RECORD_COLUMNS, RECORD_SCHEMA

SAVE_COLUMNS = ["seq", KEY, "payload", "saved_at"]

# Stretches of the feed in which the saves of one key are ordered apart.
STRETCHES = 1_000


def distinct_saves(saves: DataFrame) -> DataFrame:
    """One row per ``seq``: redelivered copies collapse into one save."""
    return saves.select(*SAVE_COLUMNS).dropDuplicates(["seq"])


def classify_saves(saves: DataFrame, deduplicate: bool = False,
                   check_types: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Saves with the parsed payload ``_doc``, ``_failures`` and ``reason``.

    ``reason`` is null for a valid save, else the first that applies: no_key,
    malformed, bad_type. ``keep`` names further columns of ``saves`` to carry along.
    """
    src = distinct_saves(saves) if deduplicate else spread(saves.select(*SAVE_COLUMNS, *keep))
    parsed = parse_payloads(src, "payload", keep=["seq", KEY, "saved_at", *keep],
                            check_types=check_types)
    reason = F.when(F.col(KEY).isNull(), F.lit("no_key")).otherwise(F.col(REASON))
    return parsed.select("seq", KEY, "saved_at", DOC, TEXTS, FAILURES, reason.alias(REASON), *keep)


def save_rejects(saves: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """One row per distinct invalid save: seq, partida_registral, saved_at, reason.

    ``classified`` may carry the result of :func:`classify_saves` to reuse.
    """
    classified = classify_saves(saves) if classified is None else classified
    bad = classified.where(F.col(REASON).isNotNull()).select("seq", KEY, "saved_at", REASON)
    return bad.dropDuplicates(["seq"])


def winning_saves(saves: DataFrame, classified: DataFrame | None = None,
                  keep: Sequence[str] = ()) -> DataFrame:
    """Per key with a valid save: the winning ``seq``, its ``saved_at`` and parsed payload.

    ``keep`` names further columns of ``classified`` to take from the winner.
    """
    classified = classify_saves(saves) if classified is None else classified
    valid = classified.where(F.col(REASON).isNull())
    winner = F.max_by(F.struct("seq", "saved_at", DOC, TEXTS, *keep), "seq")
    return (valid.groupBy(KEY)
            .agg(winner.alias("_w"))
            .select(KEY, "_w.seq", "_w.saved_at", "_w." + DOC, "_w." + TEXTS,
                    *[f"_w.{c}" for c in keep]))


def latest_saves(saves: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """The record built from each key's winning save, plus that save's seq and saved_at."""
    won = winning_saves(saves, classified)
    return won.select(*record_from_json(F.col(DOC), F.col(KEY)), "seq", "saved_at")


def upsert_records(index: DataFrame, saves: DataFrame,
                   classified: DataFrame | None = None) -> DataFrame:
    """The curated table after applying a batch of saves.

    Rows whose key has a valid save are replaced by exactly one row built from
    the winning save; all other rows stay unchanged, repeats included.
    """
    latest = latest_saves(saves, classified).select(*RECORD_COLUMNS)
    kept = drop_keys(index, latest.select(KEY), bound=saves.select(KEY))
    return kept.select(*RECORD_COLUMNS).unionByName(latest)


def index_change_report(index: DataFrame, saves: DataFrame) -> DataFrame:
    """Per key with a valid save: inserted or replaced, rows before, winning seq, saves."""
    valid = classify_saves(saves).where(F.col(REASON).isNull())
    won = valid.groupBy(KEY).agg(F.max("seq").alias("seq"),
                                 F.count_distinct("seq").alias("saves"))
    # Rows are counted for every id the batch names; ids without a valid save
    # fall away in the join below. The ids come from the raw feed, unparsed.
    touched = keep_keys(index.select(KEY), saves.select(KEY))
    before = touched.groupBy(KEY).agg(F.count(F.lit(1)).alias("rows_before"))
    joined = won.join(before, KEY, "left")
    rows_before = F.coalesce(F.col("rows_before"), F.lit(0)).cast("bigint")
    change = F.when(rows_before == 0, F.lit("inserted")).otherwise(F.lit("replaced"))
    return joined.select(KEY, change.alias("change"), rows_before.alias("rows_before"),
                         "seq", F.col("saves").cast("bigint").alias("saves"))


def _is_blank(name: str) -> Column:
    """Whether a record column says nothing: null, an empty list, ``''`` or an empty JSON object."""
    column = F.col(name)
    if name in LIST_COLUMNS:
        empty = F.size(column) == 0
    elif name == "raw_response":
        empty = column.rlike(r"^(|[\t\n\r ]*\{[\t\n\r ]*\}[\t\n\r ]*)\z")
    elif RECORD_SCHEMA[name].dataType.simpleString() == "string":
        empty = column == ""
    else:
        empty = F.lit(False)
    return column.isNull() | empty


def overwrite_losses(index: DataFrame, saves: DataFrame) -> DataFrame:
    """Stored fields that a batch of saves would blank, with the save that does it.

    A save replaces the whole record, so a partial one drops what it leaves
    out. One row per id and field where a stored row holds a value and the
    winning save's record is blank.
    """
    fields = RECORD_COLUMNS[1:]
    won = winning_saves(saves, classify_saves(saves, keep=["source"]), keep=["source"])
    won = won.select(*record_from_json(F.col(DOC), F.col(KEY)), "seq", "saved_at", "source")
    after = won.select(KEY, "seq", "saved_at", "source", F.array(*[
        _is_blank(c) for c in fields]).alias("_blank"))
    before = keep_keys(index, saves.select(KEY)).groupBy(KEY).agg(
        F.array(*[F.bool_or(~_is_blank(c)) for c in fields]).alias("_held"))
    lost = F.filter(F.arrays_zip(F.array(*map(F.lit, fields)).alias("field"), "_held", "_blank"),
                    lambda f: f["_held"] & f["_blank"])
    return after.join(before, KEY).select(KEY, F.explode(lost).alias("_lost"), "seq", "saved_at",
                                          "source") \
        .select(KEY, F.col("_lost.field").alias("field"), "seq", "saved_at", "source")


def upsert_history(index: DataFrame, saves: DataFrame) -> DataFrame:
    """Every save that replaced a record, with the save it replaced (null: the stored record).

    Valid saves take effect in ``seq`` order. Each is compared with the save
    before it in its own stretch of the feed; the first of a stretch then meets
    the last of the key's previous one. So a key with a large share of the feed
    is never ordered in one task. Saves without a ``seq`` are left out.
    """
    low, high = saves.agg(F.min("seq"), F.max("seq")).first()
    width = ((high or 0) - (low or 0)) / STRETCHES + 1
    stretch = F.floor((F.col("seq").cast("double") - (low or 0)) / width)
    save = F.struct("seq", "saved_at", "source")
    valid = (classify_saves(saves, keep=["source"])
             .where(F.col(REASON).isNull() & F.col("seq").isNotNull())
             .select(KEY, "seq", "saved_at", "source").dropDuplicates(["seq"])
             .select(KEY, stretch.alias("stretch"), save.alias("save")))
    # A stored record comes before all saves.
    stored = keep_keys(index.select(KEY), saves.select(KEY)).distinct().select(
        KEY, F.lit(None).cast("bigint").alias("stretch"),
        F.lit(None).cast(valid.schema["save"].dataType).alias("save"))
    within = Window.partitionBy(KEY, "stretch").orderBy("save.seq")
    whole = within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = valid.unionByName(stored).select(
        KEY, "stretch", "save", F.lag("save").over(within).alias("before"),
        (F.row_number().over(within) == 1).alias("first"),
        F.struct(F.last("save").over(whole).alias("save")).alias("last"))
    # Firsts of a key share a group; every other save stays with its stretch.
    across = Window.partitionBy(KEY, "first", F.when(~F.col("first"), F.col("stretch"))) \
        .orderBy(F.col("save.seq").asc_nulls_first())
    rows = rows.withColumn("earlier", F.lag("last").over(across)).where(
        F.col("save").isNotNull() & (~F.col("first") | F.col("earlier").isNotNull()))
    replaced = F.when(F.col("first"), F.col("earlier.save")).otherwise(F.col("before"))
    return rows.select(KEY, "save", replaced.alias("replaced")).select(
        "save.seq", KEY, "save.saved_at", "save.source",
        *[F.col(f"replaced.{c}").alias(f"replaced_{c}") for c in ("seq", "saved_at", "source")])


def conform_saves(saves: DataFrame) -> DataFrame:
    """One typed record row per distinct valid save, with its seq; no deduplication by key."""
    valid = classify_saves(saves, deduplicate=True).where(F.col(REASON).isNull())
    return valid.select("seq", *record_from_json(F.col(DOC), F.col(KEY)))


def _object_saves(saves: DataFrame) -> DataFrame:
    """Distinct saves whose payload is exactly one JSON object (types unchecked)."""
    return classify_saves(saves, deduplicate=True, check_types=False).where(F.col(DOC).isNotNull())


def _top_level_keys(doc):
    return F.map_keys(F.try_variant_get(doc, "$", "map<string,variant>"))


def normalize_report(saves: DataFrame) -> DataFrame:
    """Per distinct save with an object payload: present and unknown top-level fields,
    ``busqueda_id`` stringified and ``raw_response`` serialised."""
    record_fields = F.array(*[F.lit(c) for c in RECORD_COLUMNS[1:]])
    keys = _top_level_keys(F.col(DOC))
    present = F.array_sort(F.filter(keys, lambda k: F.array_contains(record_fields, k)))
    unknown = F.array_sort(F.filter(
        keys, lambda k: ~F.array_contains(record_fields, k) & (k != F.lit(KEY))))
    return _object_saves(saves).select(
        "seq", present.alias("present_fields"), unknown.alias("unknown_fields"),
        stringify_busqueda_id(field(F.col(DOC), "busqueda_id")).alias("busqueda_id"),
        encode_raw_response(field(F.col(DOC), "raw_response")).alias("raw_response"))


def assign_key_report(saves: DataFrame) -> DataFrame:
    """Per distinct save: the payload's own key, the caller's key, whether it changed,
    and whether the save is rejected for lacking a caller key."""
    classified = classify_saves(saves, deduplicate=True, check_types=False)
    own = field(F.col(DOC), KEY)
    payload_key = F.when(json_type(own) == "string", F.try_variant_get(own, "$", "string"))
    out = classified.select("seq", payload_key.alias("payload_key"), KEY)
    changed = F.col("payload_key").isNotNull() & ~F.col("payload_key").eqNullSafe(F.col(KEY))
    return out.select("seq", "payload_key", KEY, changed.alias("key_changed"),
                      F.col(KEY).isNull().alias("rejected"))


def raw_response_report(saves: DataFrame) -> DataFrame:
    """Per distinct save with an object payload: the JSON type of ``raw_response``
    and its stored text."""
    value = field(F.col(DOC), "raw_response")
    kind = json_type(value)
    raw_type = (F.when(value.isNull(), F.lit("absent"))
                .when(kind.isin("integer", "decimal"), F.lit("number"))
                .otherwise(kind))
    return _object_saves(saves).select("seq", raw_type.alias("raw_type"),
                                       encode_raw_response(value).alias("raw_response"))


def save_feed_lag(saves: DataFrame, late_after_seconds: int = 3600,
                  accuracy: int = 10_000) -> DataFrame:
    """Per source: saves, late arrivals and the spread of arrival lag in seconds.

    Lag is ``received_at - saved_at`` in seconds, one per delivered row (a
    redelivery is a separate, later arrival). ``late_saves`` counts lags over
    ``late_after_seconds``. Quantiles are approximate, with rank error about
    ``1 / accuracy``; they merge across tasks, so a source holding most of the
    feed costs no more than any other.
    """
    lag = (F.unix_micros("received_at") - F.unix_micros("saved_at")) / F.lit(1_000_000)
    return (saves.select("source", lag.alias("lag"))
            .groupBy("source")
            .agg(F.count(F.lit(1)).alias("saves"),
                 F.count_if(F.col("lag") > late_after_seconds).alias("late_saves"),
                 F.percentile_approx("lag", 0.5, accuracy).alias("p50_lag_seconds"),
                 F.percentile_approx("lag", 0.99, accuracy).alias("p99_lag_seconds"),
                 F.max("lag").alias("max_lag_seconds")))
