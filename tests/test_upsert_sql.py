"""Upsert, its streaming form, and SQL over the registered table."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from registry_lake.operators import saves as S
from registry_lake.plans import jobs, reports
from registry_lake.schema import KEY, RECORD_SCHEMA_NULLABLE
from registry_lake.sources.lake import Lake


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_replaces_whole_rows_and_keeps_others(spark):
    rows = [("A", "1", "LIMA"), ("A", "1", "LIMA"), ("B", "2", "CUSCO")]
    index = spark.createDataFrame([r + (None,) * 9 for r in rows], RECORD_SCHEMA_NULLABLE)
    # made-up save feed: a later save omits a field, an earlier one arrives last
    feed = spark.createDataFrame(
        [(2, "A", '{"oficina_registral": "PIURA"}'), (1, "A", '{"busqueda_id": 9}'),
         (3, "C", '{"total_pages": 2}'), (4, "B", '{"total_pages": "x"}'),
         (5, None, "{}"), (3, "C", '{"total_pages": 2}')],
        "seq bigint, partida_registral string, payload string").withColumn(
        "saved_at", F.timestamp_micros(F.col("seq")))
    latest = {r[KEY]: r for r in S.latest_saves(feed).collect()}
    assert latest["A"].oficina_registral == "PIURA" and latest["A"].busqueda_id is None
    assert latest["C"].seq == 3 and "B" not in latest
    result = S.upsert_records(index, feed)
    got = {(r[KEY], r.oficina_registral, r.total_pages) for r in result.collect()}
    assert got == {("A", "PIURA", None), ("B", "CUSCO", None), ("C", None, 2)}
    assert result.count() == 3
    # applying the same batch again changes nothing
    again = S.upsert_records(result, feed)
    assert _rows(again.select(KEY, "oficina_registral", "total_pages")) == \
        _rows(result.select(KEY, "oficina_registral", "total_pages"))
    report = {r[KEY]: (r.change, r.rows_before, r.seq, r.saves)
              for r in S.index_change_report(index, feed).collect()}
    assert report == {"A": ("replaced", 2, 2, 2), "C": ("inserted", 0, 3, 1)}


def test_streaming_upsert_equals_batch_upsert(spark, data_dir):
    lake = f"{data_dir}/sf0.01"
    batch = jobs.upsert_records(spark, lake)
    streamed = jobs.streaming_upsert_records(spark, lake)
    assert _rows(streamed) == _rows(batch)


def test_sql_entries_per_office_matches_dataframe(spark, data_dir):
    lake = f"{data_dir}/sf0.01"
    cols = jobs.register_table(spark, lake).collect()
    assert [c.col_name for c in cols][:2] == ["partida_registral", "busqueda_id"]
    assert "nroPagTotalAiento:string" in cols[5].data_type
    count = spark.sql("SELECT count(*) FROM registry.partidas").first()[0]
    assert count == pq.read_metadata(f"{lake}/registry_records.parquet").num_rows
    index = Lake(spark, lake).index
    entries = index.select("oficina_registral", F.explode("asientos").alias("a"))
    want = entries.groupBy("oficina_registral").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum(F.coalesce(F.size("a.listPag"), F.lit(0))).alias("pages"),
        F.count_if(F.col("a.esSARP")).alias("sarp"))
    want = {r.oficina_registral: (r.entries, r.pages, r.sarp) for r in want.collect()}
    got = {r.oficina_registral: (r.entries, r.pages, r.sarp_entries)
           for r in jobs.sql_entries_per_office(spark, lake).collect()}
    assert {k: v for k, v in got.items() if v[0]} == want


def test_office_summary_counts_clean_records(spark, data_dir):
    lake = f"{data_dir}/sf0.01"
    summary = reports.office_ingest_summary(spark, lake)
    total = summary.agg(F.sum("records")).first()[0]
    assert total == reports.read_legacy_metadata(spark, lake).count()
