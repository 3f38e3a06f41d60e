"""What upserts and cleanup overwrite or destroy, on small rows made up for the tests."""

import datetime as dt
import json
import random

from registry_lake.functions.json import _same_json
from registry_lake.operators.saves import overwrite_losses, upsert_history
from registry_lake.plans import jobs
from registry_lake.schema import RECORD_SCHEMA_NULLABLE

SAVES = "seq long, partida_registral string, payload string, saved_at timestamp, source string"


def _at(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(minutes=n)


def _record(key, **values):
    return tuple({"partida_registral": key, **values}.get(f.name) for f in RECORD_SCHEMA_NULLABLE)


def test_history_equals_saves_applied_one_by_one(spark):
    random.seed(5)
    feed = []
    for seq in random.sample(range(10 ** 15), 400):
        key = random.choice(["hot", "hot", "hot", "a", "b", "new", None])
        feed.append((seq, key, random.choice(["{}", "{}", "{bad"]), _at(seq % 1000), f"s{seq % 3}"))
    held = {"hot": None, "a": None, "unsaved": None}
    index = spark.createDataFrame([_record(k) for k in [*held, "a"]], RECORD_SCHEMA_NULLABLE)
    expected = []
    for seq, key, payload, at, source in sorted(feed):
        if key is None or payload != "{}":
            continue
        if key in held:
            expected.append((seq, key, at, source, *(held[key] or (None,) * 3)))
        held[key] = (seq, at, source)
    redelivered = random.sample(feed + feed[:50], 450)
    got = upsert_history(index, spark.createDataFrame(redelivered, SAVES)).collect()
    assert sorted(map(tuple, got)) == expected


def test_history_of_an_empty_feed(spark):
    index = spark.createDataFrame([_record("a")], RECORD_SCHEMA_NULLABLE)
    assert upsert_history(index, spark.createDataFrame([], SAVES)).collect() == []


def test_partial_saves_blank_stored_fields(spark):
    index = spark.createDataFrame([
        _record("a", busqueda_id="1", area_registral=" ", total_pages=0, raw_response="{ }"),
        _record("a", is_sarp=False), _record("b", busqueda_id="", raw_response='{"x": 1}', fichas=[]),
        _record("c", busqueda_id="9")], RECORD_SCHEMA_NULLABLE)
    saves = spark.createDataFrame([
        (1, "a", '{"busqueda_id": "2"}', _at(1), "s"), (2, "a", '{"total_pages": 0}', _at(2), "t"),
        (2, "a", '{"total_pages": 0}', _at(2), "t"), (3, "b", "{}", _at(3), "s"),
        (4, "c", "{bad", _at(4), "s"), (5, "new", "{}", _at(5), "s")], SAVES)
    got = {tuple(r) for r in overwrite_losses(index, saves).collect()}
    assert got == {("a", f, 2, _at(2), "t") for f in ("busqueda_id", "area_registral", "is_sarp")} \
        | {("b", "raw_response", 3, _at(3), "s")}


def test_json_values_are_compared_by_value():
    assert _same_json('{"a": 1, "b": [1.50, "\\u0041"]}', '{"b":[15e-1,"A"],"a":1.0}')
    assert _same_json('{"a": 1, "a": 2}', '{"a": 2}')
    assert not _same_json("[true]", "[1]")
    assert not _same_json("9007199254740993", "9007199254740992")
    assert not _same_json("[1] x", "[1]") and _same_json("text", "text")
    assert not _same_json("NaN ", "NaN") and not _same_json(None, "null") and _same_json(None, None)


def test_loading_a_batch_again_changes_nothing(spark, scratch, tmp_path):
    pdf = b"%PDF-1.4 made up"
    tables = {
        "registry_records": spark.createDataFrame([_record("kept"), _record("old")],
                                                  RECORD_SCHEMA_NULLABLE),
        "record_saves": spark.createDataFrame([
            (1, "old", "{}", _at(1), "s"), (2, "new", json.dumps({"total_pages": 2}), _at(2), "s"),
            (3, "bad", "{", _at(3), "s"), (4, None, "{}", _at(4), "s")], SAVES),
        "document_uploads": spark.createDataFrame([
            (1, "new", pdf), (2, "new", pdf), (3, "bad", pdf), (4, "old", None), (5, "pdf only", pdf)],
            "upload_id long, partida_registral string, content binary"),
        "bucket_objects": spark.createDataFrame([("documents/partida_old.pdf", 3, _at(0))],
                                                "key string, size long, last_modified timestamp")}
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/{name}.parquet")
    for _ in range(2):
        got = jobs.load_batch(spark, scratch, root=str(tmp_path)).collect()
        assert {tuple(r) for r in got} == {
            ("old", 1, None, True, True, True), ("new", 2, 2, True, True, True),
            ("bad", None, 3, False, True, False), ("pdf only", None, 5, False, True, False)}
    assert (tmp_path / "documents/partida_new.pdf").read_bytes() == pdf
