"""Round trips and brute-force checks of queries that have no SQL statement of their result."""

import json
import os

import pyarrow.parquet as pq
import pytest

from registry_lake.plans import jobs, migration, reports
from registry_lake.sources.index import present_lists
from registry_lake.sources.lake import Lake
from tests import model


@pytest.fixture(scope="module")
def lake_path(data_dir):
    return f"{data_dir}/sf0.01"


def _stored(path):
    return pq.read_table(f"{path}/registry_records.parquet").to_pylist()


def _as_json_lists(row):
    out = dict(row)
    for c in ("asientos", "fichas", "folios"):
        out[c] = None if row[c] is None else json.loads(row[c])
    return out


def _canonical(row):
    return json.dumps(row, sort_keys=True, default=str)


def _same_rows(got, want):
    return sorted(map(_canonical, got)) == sorted(map(_canonical, want))


def test_read_write_index_and_strings_round_trip(spark, lake_path):
    stored = _stored(lake_path)
    read = [_as_json_lists(r.asDict()) for r in reports.read_index(spark, lake_path).collect()]
    assert _same_rows(read, stored)
    written = [_as_json_lists(r.asDict()) for r in jobs.write_index_copy(spark, lake_path).collect()]
    assert _same_rows(written, stored)
    text = [r.asDict() for r in reports.results_as_strings(spark, lake_path).collect()]
    for row in text:
        assert all(v is None or isinstance(v, str) for v in row.values())
    as_values = [dict(_as_json_lists(r), total_pages=None if r["total_pages"] is None
                      else int(r["total_pages"]),
                      is_sarp=None if r["is_sarp"] is None else r["is_sarp"] == "true")
                 for r in text]
    assert _same_rows(as_values, stored)


def test_read_index_of_a_missing_table_is_empty(spark, scratch):
    from registry_lake.sources.index import read_index

    df = read_index(spark, os.path.join(scratch, "nothing-here"))
    assert df.count() == 0 and len(df.columns) == 12


def test_approx_distinct_ids_within_five_percent(spark, lake_path):
    exact = {}
    for name in ("record_saves", "registry_records", "lookup_requests"):
        ids = pq.read_table(f"{lake_path}/{name}.parquet").column("partida_registral").to_pylist()
        exact[name] = len({i for i in ids if i is not None})
    for row in reports.approx_distinct_ids(spark, lake_path).collect():
        assert abs(row.approx_ids - exact[row.table_name]) <= 0.05 * exact[row.table_name]


def test_lookup_records_returns_every_match(spark, lake_path):
    stored = _stored(lake_path)
    requests = pq.read_table(f"{lake_path}/lookup_requests.parquet").to_pylist()
    want = sorted((q["request_id"], r["partida_registral"], r["busqueda_id"])
                  for q in requests for r in stored
                  if q["partida_registral"] is not None
                  and q["partida_registral"] == r["partida_registral"])
    got = sorted((r.request_id, r.partida_registral, r.busqueda_id)
                 for r in reports.lookup_records(spark, lake_path).collect())
    assert got == want


def test_preview_is_the_three_smallest_records(spark, data_dir, lake_path):
    keys = pq.read_table(f"{lake_path}/bucket_objects.parquet").column("key").to_pylist()
    bodies = {r["key"]: r["body"]
              for r in pq.read_table(f"{lake_path}/metadata_files.parquet").to_pylist()}
    clean = {k: v[1] for k, v in model.ingest(keys, bodies).items() if v[0] is None}
    first = sorted(clean, key=lambda k: k.encode())[:3]
    rows = reports.preview_records(spark, lake_path).collect()
    assert [(r.rank, r.partida_registral) for r in rows] == list(enumerate(first, start=1))
    for row in rows:
        got = json.loads(row.json)
        want = clean[row.partida_registral]
        assert set(got) == set(model.COLUMNS)
        assert all(model._same(got[c], want[c]) for c in model.COLUMNS if c != "raw_response")


def test_save_documents_stores_the_last_upload(spark, lake_path, scratch):
    uploads = pq.read_table(f"{lake_path}/document_uploads.parquet").to_pylist()
    winners = {}
    for u in uploads:
        if u["content"] is not None and (u["partida_registral"] not in winners
                                         or u["upload_id"] > winners[u["partida_registral"]]["upload_id"]):
            winners[u["partida_registral"]] = u
    status = {r.partida_registral: r for r in jobs.save_documents(spark, lake_path, scratch).collect()}
    assert status.keys() == {u["partida_registral"] for u in uploads}
    for key, row in status.items():
        if key in winners:
            assert row.upload_id == winners[key]["upload_id"] and row.error is None
            with open(os.path.join(scratch, row.key), "rb") as f:
                assert f.read() == winners[key]["content"]
        else:
            assert row.upload_id is None and row.error is not None


def test_saving_documents_moves_no_bytes_of_single_uploads(spark, scratch):
    # made-up uploads: one id holds half of them, and one upload is repeated
    rows = [(i, "A" if i % 2 else f"B{i}", f"{i}".encode()) for i in range(60)] + [(58, "B58", b"58")] * 2
    uploads = spark.createDataFrame(rows + [(60, "A", None), (61, None, b"x"), (62, "C", None)],
                                    "upload_id long, partida_registral string, content binary")
    status = migration.save_documents(spark, uploads, f"{scratch}/store", f"{scratch}/run")
    found = {r.partida_registral: (r.upload_id, r.size, r.error is None) for r in status.collect()}
    assert status.count() == len(found) == 33
    assert found["A"] == (59, 2, True) and found["B58"] == (58, 2, True) and found["C"] == (None, None, False)
    assert found[None][2] is False
    with open(f"{scratch}/store/documents/partida_A.pdf", "rb") as f:
        assert f.read() == b"59"
    for table in ("uploads", "save_plan", "superseded", "written", "save_status"):
        assert "binary" not in dict(spark.read.parquet(f"{scratch}/run/{table}").dtypes).values()


def test_resume_keeps_rows_and_adds_missing_folders(spark, lake_path):
    lake = Lake(spark, lake_path)
    stored = _stored(lake_path)
    result = migration.resume_migration(spark, lake.inventory, lake.metadata_files, lake.index,
                                        None, copy_pdfs=False)
    rows = [_as_json_lists(r.asDict()) for r in present_lists(result.records).collect()]
    known = {r["partida_registral"] for r in stored}
    new = [r for r in rows if r["partida_registral"] not in known]
    assert len(rows) == len(stored) + len(new)
    clean = {r.partida_registral for r in reports.read_legacy_metadata(spark, lake_path).collect()}
    assert {r["partida_registral"] for r in new} == clean - known


def test_save_feed_lag_matches_exact_figures(spark, lake_path):
    rows = pq.read_table(f"{lake_path}/record_saves.parquet").to_pylist()
    by_source = {}
    for r in rows:
        lag = (r["received_at"] - r["saved_at"]).total_seconds()
        by_source.setdefault(r["source"], []).append(lag)
    for row in reports.save_feed_lag(spark, lake_path).collect():
        lags = sorted(by_source[row.source])
        assert row.saves == len(lags)
        assert row.late_saves == sum(1 for x in lags if x > 3600)
        assert row.max_lag_seconds == pytest.approx(lags[-1])
        for q, got in ((0.5, row.p50_lag_seconds), (0.99, row.p99_lag_seconds)):
            # the estimate is a value of the data within a small rank error
            rank = sum(1 for x in lags if x <= got) / len(lags)
            assert abs(rank - q) <= 0.01 + 1 / len(lags)
