"""Profiling, validation and flattening of curated records and legacy metadata.

Every report runs over whole tables. Nested fields are reached as
``asientos.codActo`` (array field extraction), which lets the Parquet reader
prune the struct columns it does not need.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registry_lake.functions.json import json_type, keep_last_of_repeated_keys, strict_json
from registry_lake.operators.ingest import DOC, FAILURES, REASON, parse_payloads
from registry_lake.operators.partitioning import spread
from registry_lake.operators.keysets import keep_keys
from registry_lake.operators.skew import balanced_join, key_stats
from registry_lake.schema import KEY, LIST_COLUMNS, RECORD_COLUMNS, RECORD_SCHEMA


def _size(c) -> F.Column:
    """List length, null for a null list."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNotNull(), F.size(c))


def profile_records(index: DataFrame) -> DataFrame:
    """Per record: null top-level fields, list lengths and raw_response length in characters."""
    nulls = reduce(lambda a, b: a + b,
                   [F.col(c).isNull().cast("int") for c in RECORD_COLUMNS[1:]])
    return index.select(KEY, nulls.alias("null_fields"),
                        _size("asientos").alias("n_asientos"), _size("fichas").alias("n_fichas"),
                        _size("folios").alias("n_folios"),
                        F.length("raw_response").alias("raw_response_chars"))


def column_null_counts(index: DataFrame) -> DataFrame:
    """Per top-level column: table rows, null values and empty values, in one pass."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in RECORD_SCHEMA.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.ArrayType):
            empty = F.size(c) == 0
        elif isinstance(f.dataType, T.StringType):
            empty = c == ""
        else:
            empty = F.lit(False)
        aggs.append(F.count_if(c.isNull()).alias(f"n_{f.name}"))
        aggs.append(F.count_if(F.coalesce(empty, F.lit(False))).alias(f"e_{f.name}"))
    counts = index.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("null_rows"),
                     F.col(f"e_{c}").alias("empty_rows")) for c in RECORD_COLUMNS]
    return counts.select("rows", F.inline(F.array(*rows))).select(
        "column_name", F.col("rows").cast("bigint").alias("rows"),
        F.col("null_rows").cast("bigint"), F.col("empty_rows").cast("bigint"))


def _object_entries(value, path: str):
    """(path, field, json_type) of every key of a variant object."""
    entries = F.try_variant_get(value, "$", "map<string,variant>")
    return F.transform(F.map_entries(entries),
                       lambda e: F.struct(F.lit(path).alias("path"), e["key"].alias("field"),
                                          json_type(e["value"]).alias("json_type")))


def field_type_census(metadata_files: DataFrame) -> DataFrame:
    """Keys and JSON value types at top level and inside every entry, card and leaf.

    Counts all occurrences and the bodies holding at least one. Each body, one
    row of ``metadata_files``, is summed up in itself, so that the shuffle moves
    a row per kind of field and task, however many files there are.
    """
    parsed = parse_payloads(spread(metadata_files.select("body")), "body", binary=True,
                            keep=[], check_types=False).where(F.col(DOC).isNotNull())
    parts = [_object_entries(F.col(DOC), "$")]
    for name in LIST_COLUMNS:
        elements = F.try_variant_get(F.col(DOC), "$." + name, "array<variant>")
        objects = F.filter(F.coalesce(elements, F.array().cast("array<variant>")),
                           lambda e: json_type(e) == "object")
        parts.append(F.flatten(F.transform(objects, lambda e: _object_entries(e, f"$.{name}[*]"))))

    def marked(entries):
        # In sorted order, an entry unlike the one before it is the body's first of its kind.
        return F.transform(entries, lambda e, i: F.struct(e["path"].alias("path"), e["field"].alias(
            "field"), e["json_type"].alias("json_type"), F.when(
                (i > 0) & (e == F.get(entries, i - 1)), 0).otherwise(1).alias("first")))

    # Bound to a variable, the entries are built once, not once per entry.
    entries = F.transform(F.array(F.sort_array(F.concat(*parts))), marked)
    return parsed.select(F.inline(F.flatten(entries))).groupBy("path", "field", "json_type").agg(
        F.count(F.lit(1)).alias("occurrences"), F.sum("first").alias("records"))


def _first_with_pages(items: str):
    """(pos, pages) of the first element whose listPag is non-empty, or nulls."""
    pages = F.transform(F.col(f"{items}.listPag"), lambda p: F.coalesce(F.size(p), F.lit(0)))
    pos = F.array_position(F.transform(pages, lambda n: n > 0), True)
    found = F.when(pos > 0, pos.cast("int"))
    return found, F.when(found.isNotNull(), F.element_at(pages, found))


def page_list_profile(index: DataFrame) -> DataFrame:
    """Per record: the first entry and first card with a non-empty page list, and its length."""
    a_pos, a_pages = _first_with_pages("asientos")
    f_pos, f_pages = _first_with_pages("fichas")
    return index.select(KEY, a_pos.alias("asiento_pos"), a_pages.cast("int").alias("asiento_pages"),
                        f_pos.alias("ficha_pos"), f_pages.cast("int").alias("ficha_pages"))


def explode_asientos(index: DataFrame) -> DataFrame:
    """One row per entry with its 1-based position, key fields and page count."""
    fields = ["codActo", "descActo", "letraRubro", "numPag", "fechaInscripcion"]
    pages = F.transform(F.col("asientos.listPag"), lambda p: F.size(p))
    zipped = F.arrays_zip(*[F.col(f"asientos.{f}").alias(f) for f in fields],
                          pages.alias("pages"), F.col("asientos.listPag").alias("_lp"))
    exploded = index.select(KEY, F.posexplode(zipped).alias("pos", "e"))
    return exploded.select(
        KEY, (F.col("pos") + 1).cast("int").alias("position"),
        *[F.col(f"e.{f}").alias(f) for f in fields],
        F.when(F.col("e._lp").isNotNull(), F.col("e.pages")).cast("int").alias("pages"))


def explode_pages(index: DataFrame) -> DataFrame:
    """One row per page reference of every entry and card, with both positions."""
    out = []
    for source, items in (("asiento", "asientos"), ("ficha", "fichas")):
        lists = index.select(KEY, F.posexplode(F.col(f"{items}.listPag")).alias("ip", "lp"))
        pages = lists.select(KEY, "ip", F.posexplode("lp").alias("pp", "p"))
        out.append(pages.select(KEY, F.lit(source).alias("source"),
                                (F.col("ip") + 1).cast("int").alias("item_pos"),
                                (F.col("pp") + 1).cast("int").alias("page_pos"),
                                F.col("p.pagina").alias("pagina"),
                                F.col("p.nroPagRef").alias("nroPagRef")))
    return out[0].unionByName(out[1])


def records_with_fichas(index: DataFrame) -> DataFrame:
    """Records with record cards, and the fields of the first card."""
    first = F.try_element_at(F.col("fichas"), F.lit(1))
    return (index.where(F.size("fichas") > 0)
            .select(KEY, F.size("fichas").alias("n_fichas"),
                    first["numFicha"].alias("numFicha"), first["fichaBis"].alias("fichaBis"),
                    first["idImgFicha"].alias("idImgFicha"), first["numPag"].alias("numPag"),
                    _size(first["listPag"]).alias("first_listpag_pages")))


def duplicate_keys_in_index(index: DataFrame) -> DataFrame:
    """Ids stored more than once, with their row count and number of distinct rows.

    Only rows of repeated ids are compared whole; the full-row grouping never
    touches ids stored once.
    """
    repeated = (index.groupBy(KEY).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= 2).select(KEY))
    rows = keep_keys(index, repeated)
    distinct_rows = rows.groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return distinct_rows.groupBy(KEY).agg(F.sum("_n").cast("bigint").alias("rows"),
                                          F.count(F.lit(1)).alias("distinct_rows"))


def approx_distinct_ids(tables: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Per table: an estimate of distinct non-null ids (HyperLogLog++, within rsd)."""
    parts = [df.agg(F.approx_count_distinct(KEY, rsd).cast("double").alias("approx_ids"))
             .select(F.lit(name).alias("table_name"), "approx_ids")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def results_as_strings(df: DataFrame) -> DataFrame:
    """Every cell as text: lists as JSON with every field, nulls kept as null."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            cols.append(F.to_json(c, {"ignoreNullFields": "false"}).alias(f.name))
        else:
            cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


def preview_records(records: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` records with the smallest ids in byte order, ranked, as JSON with nulls."""
    top = records.orderBy(KEY).limit(n)
    rank = F.row_number().over(Window.orderBy(KEY)).cast("int")
    as_json = F.to_json(F.struct(*RECORD_COLUMNS), {"ignoreNullFields": "false"})
    return top.select(rank.alias("rank"), KEY, as_json.alias("json"))


def decode_raw_response(df: DataFrame, column: str = "raw_response") -> DataFrame:
    """``column`` decoded as a JSON value when it is exactly one, else the original text.

    Adds ``is_json`` (null for null text). The result column is a variant.
    """
    others = [c for c in df.columns if c != column]
    keep_last_of_repeated_keys(df.sparkSession)
    staged = df.select(*others, F.col(column).alias("_text"),
                       strict_json(F.col(column)).alias("_json"))
    decoded = F.coalesce(F.col("_json"), F.col("_text").cast("variant"))
    is_json = F.when(F.col("_text").isNotNull(), F.col("_json").isNotNull())
    return staged.select(*others, decoded.alias(column), is_json.alias("is_json"))


def lookup_records(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Every stored row whose id equals a requested id exactly, raw_response decoded."""
    stats = key_stats(requests, F.col(KEY))
    stored = keep_keys(index, requests.select(KEY), measured=stats.distinct) \
        .withColumnRenamed(KEY, "_id")
    joined = balanced_join(requests.select("request_id", KEY), stored, F.col(KEY), "_id", "inner",
                           stats=stats)
    decoded = decode_raw_response(joined.drop("_id")).drop("is_json")
    return decoded.select("request_id", *RECORD_COLUMNS)


def office_ingest_summary(records: DataFrame, documented: DataFrame) -> DataFrame:
    """Per office (exact text): clean records, entries they hold, and those with a PDF."""
    docs = documented.select(KEY).distinct().withColumn("_doc", F.lit(True))
    joined = records.select(KEY, "oficina_registral", "asientos").join(docs, KEY, "left")
    return joined.groupBy("oficina_registral").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.coalesce(F.size("asientos"), F.lit(0))).cast("bigint").alias("entries"),
        F.count_if(F.col("_doc").isNotNull()).alias("with_document"))


def validation_report(ingested: DataFrame) -> DataFrame:
    """Per legacy folder: whether its metadata is a valid record, and if not why."""
    return ingested.select(KEY, F.col(REASON).isNull().alias("is_valid"), REASON)


def diagnose_columns(ingested: DataFrame) -> DataFrame:
    """Every wrongly typed value of bad_type folders: path, expected and found type."""
    bad = ingested.where(F.col(REASON) == "bad_type")
    return bad.select(KEY, F.inline(FAILURES)).select(KEY, "path", "expected", "found")


def office_name_variants(index: DataFrame) -> DataFrame:
    """Office names that differ only by case or surrounding blanks, with records per spelling.

    One row per spelling of a name that has two or more spellings: the
    normalised name (blanks trimmed, upper case), the spelling as stored, its
    records and distinct ids. Grouping is by spelling first, so a large office
    costs one partially aggregated row per task.
    """
    spellings = (index.where(F.col("oficina_registral").isNotNull())
                 .groupBy("oficina_registral")
                 .agg(F.count(F.lit(1)).alias("records"),
                      F.count_distinct(KEY).alias("distinct_ids"))
                 .withColumn("office", F.upper(F.trim(F.col("oficina_registral")))))
    variants = spellings.groupBy("office").agg(F.count(F.lit(1)).alias("_spellings"))
    return (spellings.join(variants.where(F.col("_spellings") >= 2), "office", "left_semi")
            .select("office", F.col("oficina_registral").alias("spelling"), "records",
                    "distinct_ids"))
