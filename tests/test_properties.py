"""Property tests: generated payloads are classified and built exactly as the model does.

All payloads here are made up by the generators below.
"""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from registry_lake.operators import saves as S
from registry_lake.operators.ingest import build_records, parse_payloads
from registry_lake.schema import KEY, RECORD_SCHEMA_NULLABLE
from tests import model

TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=8)
INTS = st.one_of(st.integers(-3, 3), st.sampled_from([2 ** 31 - 1, 2 ** 31, -2 ** 31, -2 ** 31 - 1,
                                                      2 ** 63, 10 ** 30]))
FLOATS = st.floats(allow_nan=False, allow_infinity=False, width=32)
SCALARS = st.one_of(st.none(), st.booleans(), INTS, FLOATS, TEXT)
ANY = st.recursive(SCALARS, lambda kids: st.one_of(
    st.lists(kids, max_size=3), st.dictionaries(TEXT, kids, max_size=3)), max_leaves=6)


def _typed_value(rule):
    if rule == model.STRING:
        return TEXT
    if rule == model.INT:
        return INTS
    if rule == model.BOOL:
        return st.booleans()
    return st.lists(st.one_of(st.none(), _entry(rule[0])), max_size=3)


def _entry(fields):
    names = sorted(fields)
    return st.dictionaries(
        st.sampled_from(names + [n.upper() for n in names[:2]]),
        st.sampled_from(names).flatmap(lambda n: st.one_of(_typed_value(fields[n]), SCALARS)),
        max_size=6)


def _field_value(name):
    rule = model.RECORD[name]
    if name == "raw_response":
        good = st.one_of(TEXT, st.dictionaries(TEXT, ANY, max_size=3))
    elif name == "busqueda_id":
        good = st.one_of(TEXT, INTS)
    else:
        good = _typed_value(rule)
    return st.one_of(good, good, SCALARS, st.lists(SCALARS, max_size=2))


PAYLOADS = st.lists(st.sampled_from(sorted(model.RECORD) + ["debug", "partida_registral"]),
                    unique=True, max_size=7).flatmap(
    lambda names: st.fixed_dictionaries({n: _field_value(n) if n in model.RECORD else ANY
                                         for n in names}))


def _same(got, want) -> bool:
    for c in model.COLUMNS:
        g, w = got[c], want[c]
        if c == "raw_response":
            if g != w and not model.same_json(g, w):
                return False
        elif not model._same(g, w):
            return False
    return True


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(PAYLOADS, min_size=20, max_size=40), st.booleans())
def test_generated_payloads_match_the_model(spark, payloads, ascii_only):
    texts = [json.dumps(p, ensure_ascii=ascii_only) for p in payloads]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, p string")
    parsed = parse_payloads(df, "p", keep=["i"])
    rows = build_records(parsed, F.lit("K"), keep=["i", "_failures"]).collect()
    for row in rows:
        reason, obj, fails = model.classify(texts[row.i], binary=False)
        assert row.reason == reason, texts[row.i]
        assert sorted(tuple(f) for f in (row._failures or [])) == sorted(fails), texts[row.i]
        if reason is None:
            got = row.asDict(recursive=True)
            assert _same(got, model.build_record(obj, "K")), texts[row.i]


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["A", "B", "C", "D"]),
                          st.fixed_dictionaries({"total_pages": st.one_of(st.integers(0, 9), TEXT)})),
                min_size=2, max_size=12))
def test_batch_upsert_equals_sequential_upserts(spark, saves):
    rows = [(seq, key, json.dumps(p)) for seq, (key, p) in enumerate(saves)]
    feed = spark.createDataFrame(rows, "seq bigint, partida_registral string, payload string") \
        .withColumn("saved_at", F.timestamp_micros(F.col("seq")))
    empty = spark.createDataFrame([], RECORD_SCHEMA_NULLABLE)
    cut = len(rows) // 2
    first, second = feed.where(F.col("seq") < cut), feed.where(F.col("seq") >= cut)
    stepwise = S.upsert_records(S.upsert_records(empty, first), second)
    at_once = S.upsert_records(empty, feed)
    assert _key_pages(stepwise) == _key_pages(at_once)
    assert at_once.count() == at_once.select(KEY).distinct().count()


def _key_pages(df):
    return sorted(df.select(KEY, "total_pages").collect())


def _mutate(text: str, how: int, cut: int) -> str:
    if how == 0:
        return text
    if how == 1:
        return text[: cut % (len(text) + 1)]
    if how == 2:
        return text + " x"
    if how == 3:
        return text.replace('"', "'")
    if how == 4:
        return "﻿" + text
    if how == 5:
        return text + "\n" + text
    return " \t" + text + "\r\n"


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(ANY, st.integers(0, 6), st.integers(0, 50)), min_size=20, max_size=40))
def test_strict_parse_accepts_exactly_python_json(spark, cases):
    from registry_lake.functions.json import keep_last_of_repeated_keys, strict_json

    texts = [_mutate(json.dumps(value), how, cut) for value, how, cut in cases]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    keep_last_of_repeated_keys(spark)
    got = {r.i: r.ok for r in df.select(
        "i", strict_json(F.col("t")).isNotNull().alias("ok")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == model.parse_value(text)[0], repr(text)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 10 ** 9), st.integers(-3, 3), st.integers(-10 ** 6, 10 ** 6)),
                min_size=10, max_size=30))
def test_freshness_matches_exact_arithmetic(spark, cases):
    import datetime as dt

    from registry_lake.operators.status import fresh

    as_of = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i, (ttl, edge, jitter) in enumerate(cases):
        # timestamps at, just around, or well away from the ttl boundary
        micros = -ttl * 1_000_000 + (edge if abs(edge) < 3 else jitter)
        rows.append((i, ttl, as_of + dt.timedelta(microseconds=micros)))
    df = spark.createDataFrame(rows, "i int, ttl bigint, lm timestamp")
    got = {r.i: r.f for r in df.select("i", fresh(F.col("lm"), as_of, F.col("ttl")).alias("f")).collect()}
    for i, ttl, lm in rows:
        age = (as_of - lm) // dt.timedelta(microseconds=1)
        assert got[i] == (age <= ttl * 1_000_000), (ttl, lm)
