"""Strict JSON parsing, JSON types and the record type rules, on made-up payloads."""

import json

import pytest
from pyspark.sql import functions as F

from registry_lake.functions.json import json_type, keep_last_of_repeated_keys, strict_json
from registry_lake.operators.ingest import parse_payloads, build_records
from registry_lake.schema import RECORD_COLUMNS
from tests import model

MALFORMED = ["", "   \n", "{bad", "null", "[]", "3", '"text"', "{'a': 1}",
             '{"a": 1} junk', '{"a": 1}\n{"a": 1}', "﻿{}", '{"a": NaN}', '{"a": 01}',
             '{"a": "x\ty"}', '{"a": 1,}']


def _classify(spark, payloads):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, p string")
    parsed = parse_payloads(df, "p", keep=["i"])
    return {r.i: r for r in build_records(parsed, F.lit("K"), keep=["i", "_failures"]).collect()}


def test_malformed_payloads_are_rejected(spark):
    got = _classify(spark, MALFORMED)
    for i, text in enumerate(MALFORMED):
        assert got[i].reason == "malformed", text
        assert model.parse_object(text) is None


def test_white_space_and_repeated_keys(spark):
    payloads = [' \n{"total_pages": 1, "total_pages": 2}\t', '{"busqueda_id": 123}']
    got = _classify(spark, payloads)
    assert got[0].reason is None and got[0].total_pages == 2
    assert got[1].busqueda_id == "123"


def test_absent_is_not_null(spark):
    got = _classify(spark, ['{"asientos": null, "raw_response": null}', "{}"])
    assert got[0].asientos is None and got[0].raw_response is None
    assert got[1].asientos == [] and got[1].fichas == [] and got[1].folios == []
    assert got[1].raw_response == "{}" and got[1].is_sarp is None


def test_raw_response_forms(spark):
    payloads = ['{"raw_response": {"z": 1, "a": "Ñ"}}', '{"raw_response": "not json"}',
                '{"raw_response": [1]}']
    got = _classify(spark, payloads)
    assert json.loads(got[0].raw_response) == {"z": 1, "a": "Ñ"}
    assert "Ñ" in got[0].raw_response
    assert got[1].raw_response == "not json"
    assert got[2].reason == "bad_type"


@pytest.mark.parametrize("payload,path,found", [
    ('{"total_pages": "3"}', "total_pages", "string"),
    ('{"total_pages": 3000000000}', "total_pages", "integer"),
    ('{"total_pages": 3.0}', "total_pages", "decimal"),
    ('{"asientos": [{"codActo": 7}]}', "asientos[0].codActo", "integer"),
    ('{"asientos": [{"listPag": ["1"]}]}', "asientos[0].listPag[0]", "string"),
    ('{"asientos": {}}', "asientos", "object"),
    ('{"is_sarp": "N"}', "is_sarp", "string"),
    ('{"fichas": [null, {"numPag": true}]}', "fichas[1].numPag", "boolean"),
])
def test_wrong_types_are_named_by_path(spark, payload, path, found):
    row = _classify(spark, [payload])[0]
    assert row.reason == "bad_type"
    assert [(f.path, f.found) for f in row._failures] == [(path, found)]
    assert model.failures(json.loads(payload))[0][0] == path


def test_full_entry_round_trips_and_unknown_keys_drop(spark):
    entry = {k: ("x" if v == model.STRING else 1 if v == model.INT else True)
             for k, v in model.ASIENTO.items() if k != "listPag"}
    entry["listPag"] = [{"pagina": "1", "nroPagRef": None}]
    payloads = [json.dumps({"asientos": [entry, {"CODACTO": "X"}], "debug": {"a": 1}})]
    row = _classify(spark, payloads)[0]
    assert row.reason is None
    assert row.asientos[0].asDict(recursive=True) == entry
    assert all(v is None for v in row.asientos[1].asDict().values())


def test_json_types(spark):
    texts = ['"s"', "1", "-0", "1.5", "1e3", "3.0", "12345678901234567890", "true", "null",
             "{}", "[]"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    keep_last_of_repeated_keys(spark)
    out = df.select("t", json_type(strict_json(F.col("t"))).alias("k")).collect()
    assert {r.t: r.k for r in out} == {t: model.json_type(json.loads(t)) for t in texts}


def test_record_columns_order():
    assert RECORD_COLUMNS == model.COLUMNS


def test_long_deep_and_wide_values_are_kept(spark):
    payloads = ['{"busqueda_id": "' + "x" * 21_000_000 + '"}',
                '{"other": ' + "[" * 1_100 + "]" * 1_100 + "}",
                '{"busqueda_id": ' + "1" * 41 + "}",
                '{"busqueda_id": 12345678901234567890.0}',
                '{"raw_response": {"z": 1, "a": {"y": "\u00d1", "b": null}}}']
    got = _classify(spark, payloads)
    assert [got[i].reason for i in range(5)] == [None, None, None, "bad_type", None]
    assert len(got[0].busqueda_id) == 21_000_000 and got[2].busqueda_id == "1" * 41
    assert [tuple(f) for f in got[3]._failures] == [("busqueda_id", "string", "decimal")]
    assert got[4].raw_response == '{"z":1,"a":{"y":"\u00d1","b":null}}'
