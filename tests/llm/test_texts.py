"""Tokens, fingerprints, mixing and quality against plain versions."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from registry_lake.llm import bpe, fingerprints, mixing, quality, queries
from registry_lake.llm.shingles import shingle_sets


@pytest.fixture(scope="module")
def plain():
    return bpe.TreeTokenizer(queries.ranks_file())._codec


@pytest.mark.parametrize("leaf", [3, 17, 64])
def test_joined_halves_equal_the_whole(plain, leaf):
    codec = bpe.TreeTokenizer(queries.ranks_file(), leaf=leaf)
    rng = random.Random(leaf)
    parts = ["a", "the", "ing", " ", "  ", "\n", "'", "'re", "'s", "1", "é", "日本", "!!", "\u00a0", "🙂"]
    for _ in range(400):
        some = rng.sample(parts, rng.randrange(1, len(parts)))
        text = "".join(rng.choice(some) for _ in range(rng.randrange(0, 150)))
        ids = codec.encode(text)
        assert ids.tolist() == plain.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_token_columns(spark, odd_docs, no_docs, plain):
    path = queries.ranks_file()
    ids = bpe.encode_column(F.col("text"), path)
    for r in odd_docs.select("text", ids.alias("ids"), bpe.decode_column(ids, path).alias("back")) \
            .collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == plain.encode_ordinary(r.text or "")
        assert bytes(r.back).decode() == (r.text or "")
    assert no_docs.select(ids).count() == 0


def test_fingerprints(odd_docs, small_docs):
    texts = [r.text for r in small_docs.collect()] + [r.text for r in odd_docs.collect()]
    sets = list(shingle_sets(pa.array(texts, pa.string())))
    prints = [fingerprints.pack(s) for s in sets]
    shown = odd_docs.select("text", fingerprints.fingerprint("text").alias("f")).collect()
    assert [r.f for r in shown] == prints[-len(shown):]
    for a in range(0, len(sets), 5):
        assert fingerprints.resemblance(prints[a], prints[a]) == 1
        assert abs(fingerprints.distinct_shingles(prints[a]) - len(sets[a])) <= 0.4 * len(sets[a])
        for b in range(1, len(sets), 7):
            union, both = np.union1d(sets[a], sets[b]), np.intersect1d(sets[a], sets[b])
            true = len(both) / len(union) if len(union) else 1
            assert abs(fingerprints.resemblance(prints[a], prints[b]) - true) < 0.2
            assert fingerprints.merge(prints[a], prints[b]) == fingerprints.pack(union)
    half = fingerprints.pack(sets[0][::2])
    assert fingerprints.containment(half, prints[0]) > 0.8


def test_mix_meets_targets(spark, data_dir, odd_docs, no_docs):
    docs = queries.documents(spark, os.path.join(data_dir, "sf0.01"))
    weights = mixing.cycling_weights(docs, queries.MIX_WEIGHTS)
    mix = mixing.mix_sources(docs, weights).toPandas()
    assert len(mix) == docs.count() and mix["copies"].between(0, 2).all()
    assert abs(mix.groupby("source")["target"].first().sum() - 1.5 * mix["size"].sum()) < 1
    mix["taken"] = mix["copies"] * mix["size"]
    for _, rows in mix.groupby("source"):
        assert abs(rows["taken"].sum() - rows["target"].iloc[0]) <= rows["size"].max()
        assert rows["target"].iloc[0] <= 2 * rows["source_size"].iloc[0] + 1e-6
    again = mixing.mix_sources(docs.repartition(3), weights).toPandas()
    assert dict(zip(again["doc_id"], again["copies"])) == dict(zip(mix["doc_id"], mix["copies"]))
    for rows in (odd_docs, no_docs):
        odd = mixing.mix_sources(rows, mixing.cycling_weights(rows, (1.0, 2.0)))
        assert odd.count() == rows.count()
        taken = mixing.mixed(rows, mixing.cycling_weights(rows, (1.0, 2.0)))
        assert taken.columns == rows.columns
        taken.collect()


def test_documents_without_an_id_are_mixed_in(spark):
    rows = [(None, "a b"), (None, "a b"), (None, "c"), (4, "d"), (4, "e f g")]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, source string")
    taken = mixing.mixed(docs, mixing.cycling_weights(docs, (1.0,)), share=2.0).collect()
    assert sorted(r.text for r in taken) == sorted(2 * [text for _, text in rows])


def test_tree_of_groups_meets_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP", 20)
    monkeypatch.setattr(mixing, "FAN_IN", 3)
    docs = spark.createDataFrame([(i, "w " * (i % 17), f"s{i % 3}") for i in range(900)],
                                 "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs, mixing.cycling_weights(docs, (3.0, 1.0, 2.0))).toPandas()
    assert len(mix) == 900
    for _, rows in mix.groupby("source"):
        assert abs((rows["copies"] * rows["size"]).sum() - rows["target"].iloc[0]) <= 16


def test_rounding_keeps_chances():
    chances, sizes = np.array([0.2, 0.5, 0.7, 0.35]), np.array([3, 10, 1, 6])
    total = np.zeros(4)
    for seed in range(4000):
        one = chances.copy()
        mixing.pivotal_rounding(one, sizes, np.arange(4), np.random.default_rng(seed), True)
        assert set(one) <= {0.0, 1.0}
        total += one
    assert np.abs(total / 4000 - chances).max() < 0.04


def test_quality_on_held_out_labels(spark, data_dir):
    lake = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(os.path.join(lake, "labels.parquet")).select(
        "doc_id", (F.col("quality") == 1).alias("good"))
    found = queries.document_quality(spark, lake).join(labels, "doc_id").toPandas()
    assert (found["keep"] == found["good"]).mean() > 0.98
    assert found["keep"][found["good"]].mean() > 0.99


def test_quality_of_odd_rows(odd_docs, no_docs):
    found = quality.score_quality(odd_docs)
    assert found.count() == odd_docs.count()
    assert all(r.quality == 0.5 and r.keep for r in found.where("trim(text) = '' or text is null")
               .collect())
    assert quality.score_quality(no_docs).count() == 0


def test_digests(spark, data_dir, plain):
    lake = os.path.join(data_dir, "sf0.001")
    texts = {r.doc_id: r.text for r in queries.documents(spark, lake).collect()}
    for r in queries.document_tokens(spark, lake).collect():
        ids = np.array(plain.encode_ordinary(texts[r.doc_id]), "<u4")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_pipeline_stages_take_any_columns_and_ids(spark, data_dir):
    import corpus_pipeline

    names = "quality keep _copy _copies _id _slot _may _key _bucket _bitmap _row _doc _set_key".split()
    texts = [" ".join(f"word{i * k % 97}" for i in range(1, 120)) + f" end {k}." for k in range(1, 9)]
    texts += texts[:2] + [texts[3] + " more", None, ""]
    docs = spark.createDataFrame([(f"urn:{i}", t, "en", "s", len(t or ""), *[i] * len(names))
                                  for i, t in enumerate(texts)],
                                 f"doc_id string, text string, lang string, source string, n_chars long, "
                                 + ", ".join(f"{n} int" for n in names))
    for docs_in in (docs, docs.withColumn("doc_id", F.substring("doc_id", 5, 9).cast("long"))):
        rows = set(map(tuple, docs_in.collect()))
        for name, stage in corpus_pipeline.STAGES[:-1]:
            left = stage(spark, docs_in, data_dir)
            assert left.columns == docs_in.columns
            found = list(map(tuple, left.collect()))
            assert found and set(found) <= rows, name
            if name == "exact_dedup":
                assert {r[5] for r in found} == set(range(len(texts))) - {8, 9, 12}
            if name == "near_dedup":
                # "urn:10" comes before "urn:3"
                similar = 3 if isinstance(found[0][0], str) else 10
                assert {r[5] for r in found} == set(range(len(texts))) - {8, 9, similar}
