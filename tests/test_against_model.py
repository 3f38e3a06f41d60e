"""Legacy ingest and the save feed, checked row by row against the plain-Python model."""

import json

import pyarrow.parquet as pq
import pytest

from registry_lake.plans import reports
from tests import model

LAKES = ["sf0.01", "odd"]


def _same_record(got: dict, want: dict) -> bool:
    for c in model.COLUMNS:
        g, w = got[c], want[c]
        if c in ("asientos", "fichas", "folios"):
            if not model._same(None if g is None else json.loads(g), w):
                return False
        elif c == "raw_response":
            if g != w and not model.same_json(g, w):
                return False
        elif g != w:
            return False
    return True


@pytest.fixture(scope="module", params=LAKES)
def lake(request, data_dir):
    path = f"{data_dir}/{request.param}"
    keys = pq.read_table(f"{path}/bucket_objects.parquet").column("key").to_pylist()
    bodies = {r["key"]: r["body"] for r in pq.read_table(f"{path}/metadata_files.parquet").to_pylist()}
    saves = [(r["seq"], r["partida_registral"], r["payload"], r["saved_at"])
             for r in pq.read_table(f"{path}/record_saves.parquet").to_pylist()]
    return path, model.ingest(keys, bodies), saves


def test_records_and_rejects(spark, lake):
    path, expected, _ = lake
    rejects = {r.partida_registral: r.reason for r in reports.metadata_rejects(spark, path).collect()}
    assert rejects == {k: v[0] for k, v in expected.items() if v[0] is not None}
    records = {r.partida_registral: r.asDict()
               for r in reports.read_legacy_metadata(spark, path).collect()}
    clean = {k: v[1] for k, v in expected.items() if v[0] is None}
    assert records.keys() == clean.keys()
    assert all(_same_record(records[k], clean[k]) for k in clean)
    # records and rejects together hold every folder exactly once
    assert len(records) + len(rejects) == len(expected)


def test_validate_records(spark, lake):
    path, expected, _ = lake
    found = [tuple(r) for r in reports.validate_records(spark, path).collect()]
    assert len(found) == len(expected)
    assert set(found) == {(k, v[0] is None, v[0]) for k, v in expected.items()}


def test_diagnose_columns(spark, lake):
    path, expected, _ = lake
    got = sorted(tuple(r) for r in reports.diagnose_columns(spark, path).collect())
    want = sorted((k, *f) for k, v in expected.items() if v[0] == "bad_type" for f in v[2])
    assert got == want


def test_latest_saves(spark, lake):
    path, _, saves = lake
    want = model.winners(saves)
    got = {r.partida_registral: r.asDict() for r in reports.latest_saves(spark, path).collect()}
    assert got.keys() == want.keys()
    for key, (seq, saved_at, record) in want.items():
        assert got[key]["seq"] == seq
        assert _same_record(got[key], record)


def test_save_rejects(spark, lake):
    path, _, saves = lake
    want = {}
    for seq, key, payload, _ in saves:
        reason = model.save_reason(key, payload)
        if reason:
            want[seq] = reason
    got = {r.seq: r.reason for r in reports.save_rejects(spark, path).collect()}
    assert got == want


def test_field_type_census(spark, lake, data_dir):
    path, _, _ = lake
    occurrences, bodies = {}, {}
    for row in pq.read_table(f"{path}/metadata_files.parquet").to_pylist():
        try:
            obj = model.parse_object(row["body"].decode("utf-8"))
        except UnicodeDecodeError:
            continue
        if obj is None:
            continue
        found = [("$", k, model.json_type(v)) for k, v in obj.items()]
        for name in ("asientos", "fichas", "folios"):
            if isinstance(obj.get(name), list):
                found += [(f"$.{name}[*]", k, model.json_type(v))
                          for e in obj[name] if isinstance(e, dict) for k, v in e.items()]
        for f in found:
            occurrences[f] = occurrences.get(f, 0) + 1
            bodies.setdefault(f, set()).add(row["key"])
    got = {(r.path, r.field, r.json_type): (r.occurrences, r.records)
           for r in reports.field_type_census(spark, path).collect()}
    assert got == {f: (n, len(bodies[f])) for f, n in occurrences.items()}


def _object_payloads(saves):
    out = {}
    for seq, key, payload, _ in saves:
        obj = model.parse_object(payload)
        out[seq] = (key, obj)
    return out


def test_normalize_and_encode_reports(spark, lake):
    path, _, saves = lake
    payloads = _object_payloads(saves)
    fields = [c for c in model.COLUMNS if c != "partida_registral"]
    got = {r.seq: r for r in reports.normalize_records(spark, path).collect()}
    want = {seq: obj for seq, (_, obj) in payloads.items() if obj is not None}
    assert got.keys() == want.keys()
    for seq, obj in want.items():
        row = got[seq]
        assert row.present_fields == sorted(k for k in obj if k in fields)
        assert row.unknown_fields == sorted(k for k in obj if k not in fields and k != "partida_registral")
        b = obj.get("busqueda_id")
        assert row.busqueda_id == (b if isinstance(b, str) else str(b) if model.json_type(b) == "integer" else None)
    kinds = {"integer": "number", "decimal": "number"}
    encoded = {r.seq: r for r in reports.encode_raw_response(spark, path).collect()}
    assert encoded.keys() == want.keys()
    for seq, obj in want.items():
        raw = obj.get("raw_response")
        kind = "absent" if "raw_response" not in obj else kinds.get(model.json_type(raw), model.json_type(raw))
        assert encoded[seq].raw_type == kind
        expected = ("{}" if kind == "absent" else raw if kind == "string"
                    else json.dumps(raw) if kind == "object" else None)
        assert encoded[seq].raw_response == expected or model.same_json(encoded[seq].raw_response, expected)


def test_assign_key_report(spark, lake):
    path, _, saves = lake
    got = {r.seq: r for r in reports.assign_key(spark, path).collect()}
    payloads = _object_payloads(saves)
    assert got.keys() == payloads.keys()
    for seq, (key, obj) in payloads.items():
        own = obj.get("partida_registral") if obj is not None else None
        own = own if isinstance(own, str) else None
        row = got[seq]
        assert (row.payload_key, row.partida_registral, row.rejected) == (own, key, key is None)
        assert row.key_changed == (own is not None and own != key)


def test_conform_schema_and_change_report(spark, lake):
    path, _, saves = lake
    valid = {}
    for seq, key, payload, _ in saves:
        if model.save_reason(key, payload) is None:
            valid[seq] = model.build_record(model.parse_object(payload), key)
    got = {r.seq: r.asDict() for r in reports.conform_schema(spark, path).collect()}
    assert got.keys() == valid.keys()
    assert all(_same_record(got[s], valid[s]) for s in valid)

    index_keys = pq.read_table(f"{path}/registry_records.parquet").column("partida_registral").to_pylist()
    by_key = {}
    for seq, rec in valid.items():
        by_key.setdefault(rec["partida_registral"], set()).add(seq)
    report = {r.partida_registral: (r.change, r.rows_before, r.seq, r.saves)
              for r in reports.index_change_report(spark, path).collect()}
    want = {}
    for key, seqs in by_key.items():
        before = index_keys.count(key)
        want[key] = ("inserted" if before == 0 else "replaced", before, max(seqs), len(seqs))
    assert report == want


def test_office_summary(spark, lake, data_dir):
    path, expected, _ = lake
    listed = set(pq.read_table(f"{path}/bucket_objects.parquet").column("key").to_pylist())
    want = {}
    for folder, (reason, rec, _) in expected.items():
        if reason is None:
            office = rec["oficina_registral"]
            r, e, d = want.get(office, (0, 0, 0))
            want[office] = (r + 1, e + len(rec["asientos"] or []),
                            d + (f"documents/partida_{folder}.pdf" in listed))
    got = {r.oficina_registral: (r.records, r.entries, r.with_document)
           for r in reports.office_ingest_summary(spark, path).collect()}
    assert got == want


def test_decode_and_page_profile(spark, lake):
    path, _, _ = lake
    rows = pq.read_table(f"{path}/registry_records.parquet").to_pylist()
    def canon(text):
        return None if text is None else json.dumps(json.loads(text), sort_keys=True)

    decoded = sorted(((r.partida_registral, r.is_json,
                       None if r.raw_response is None else canon(r.raw_response.toJson()))
                      for r in reports.decode_raw_response(spark, path).collect()), key=repr)
    want = []
    for r in rows:
        text = r["raw_response"]
        if text is None:
            want.append((r["partida_registral"], None, None))
            continue
        ok, value = model.parse_value(text)
        want.append((r["partida_registral"], ok, canon(json.dumps(value if ok else text))))
    want.sort(key=repr)
    assert len(decoded) == len(want)
    for g, w in zip(decoded, want):
        assert g[:2] == w[:2] and model.same_json(g[2], w[2]), (g, w)

    def first(items):
        for i, item in enumerate(items or []):
            pages = (item or {}).get("listPag")
            if pages:
                return i + 1, len(pages)
        return None, None

    profile = sorted((tuple(r) for r in reports.page_list_profile(spark, path).collect()), key=repr)
    assert profile == sorted(((r["partida_registral"], *first(r["asientos"]), *first(r["fichas"]))
                              for r in rows), key=repr)
