"""Copies, near copies and shared lines against plain Python versions."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from registry_lake.llm import exact_dedup, line_dedup, ngram_join

SPACES = " \t\n\x0b\f\r"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def groups(texts):
    """Smallest id reachable over links between distinct ids."""
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    changed = True
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in pairs:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return {i: (len(sets[i]), group[i]) for i in texts}


@pytest.mark.parametrize("block, exact", [(ngram_join.BLOCK, False), (300, False), (300, True)])
def test_near_copies_match_all_pairs(small_docs, block, exact):
    texts = {r.doc_id: r.text for r in small_docs.select("doc_id", "text").collect()}
    found = {r.doc_id: (r.n_shingles, r.component_id)
             for r in ngram_join.ngram_join(small_docs, block=block, exact=exact).collect()}
    assert found == groups(texts)


def test_a_chain_of_links_is_one_group_in_any_blocks(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(100 - k, " ".join(words[k:k + 40])) for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for block in (ngram_join.BLOCK, 80):
        found = ngram_join.ngram_join(docs, block=block)
        assert {r.component_id for r in found.collect()} == {81}


def test_near_copies_of_odd_rows(odd_docs, no_docs):
    found = ngram_join.ngram_join(odd_docs).collect()
    assert len(found) == odd_docs.count()
    texts = {r.doc_id: r.text for r in odd_docs.where("doc_id is not null").collect()}
    want = groups(texts)
    assert all((r.n_shingles, r.component_id) == want[r.doc_id] for r in found if r.doc_id is not None)
    assert ngram_join.ngram_join(no_docs).count() == 0
    kept = ngram_join.without_near_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == {None} | {g for i, (_, g) in want.items() if g == i}


def test_near_copies_go_whatever_the_type_of_ids(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(words[i:i + 50])) for i in range(3)] + [(9, "else")]
    for kind in ("int", "long"):
        docs = spark.createDataFrame(rows, f"doc_id {kind}, text string")
        assert {r.doc_id for r in ngram_join.without_near_copies(docs).collect()} == {0, 9}


def test_near_copies_whose_ids_repeat_or_are_words(spark):
    words = [f"w{i}" for i in range(60)]
    near = [" ".join(words[i:i + 50]) for i in range(3)]
    other = " ".join(f"v{i}" for i in range(50))
    rows = [("urn:5", near[0]), ("urn:5", other), ("urn:3", near[1]), ("urn:7", other + " end"),
            (None, near[2]), (None, "alone"), ("urn:9", "")]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    found = sorted(ngram_join.ngram_join(docs).select("doc_id", "component_id").collect(),
                   key=lambda r: (r.doc_id or "", r.component_id or ""))
    assert [tuple(r) for r in found] == [
        (None, None), (None, "urn:3"), ("urn:3", "urn:3"), ("urn:5", "urn:3"), ("urn:5", "urn:5"),
        ("urn:7", "urn:5"), ("urn:9", "urn:9")]


def test_rows_compared_grow_with_texts_that_share_boilerplate(spark, monkeypatch):
    compared = []
    compare = ngram_join._compare

    def counted(rows, tasks, *rest):
        compared[-1] += tasks.count()
        return compare(rows, tasks, *rest)

    monkeypatch.setattr(ngram_join, "_compare", counted)
    footer = " ".join(f"footer{i}" for i in range(60))
    for texts in (100, 400):
        # Made-up texts: half of each is the footer; every tenth has a near copy.
        rows = [(i, " ".join(f"w{i - i % 10 // 9}x{k}" for k in range(60)) + f" {i} " + footer)
                for i in range(texts)]
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        compared.append(0)
        found = ngram_join.ngram_join(docs, block=1000)
        assert {(r.doc_id, r.component_id) for r in found.collect()} == {
            (i, i - i % 10 // 9) for i in range(texts)}
    assert compared == [20, 80]


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_copies(small_docs, odd_docs, no_docs):
    for docs in (small_docs, odd_docs):
        rows = [r for r in docs.collect()]
        same = defaultdict(list)
        for r in rows:
            if r.doc_id is not None:
                same[normal(r.text)].append(r.doc_id)
        found = exact_dedup.exact_dedup(docs).collect()
        want = sorted((i, min(ids), len(ids)) for ids in same.values() for i in ids)
        assert sorted((r.doc_id, r.keep_id, r.group_size) for r in found
                      if r.doc_id is not None) == want
        kept = [r.doc_id for r in found if r.kept and r.doc_id is not None]
        assert sorted(kept) == sorted(min(ids) for ids in same.values())
        left = exact_dedup.without_copies(docs)
        assert left.columns == docs.columns
        assert sorted(r.doc_id for r in left.collect() if r.doc_id is not None) == sorted(kept)
        assert left.where("doc_id is null").count() == docs.where("doc_id is null").count()
    assert exact_dedup.exact_dedup(no_docs).count() == 0


def test_texts_that_share_an_id_are_told_apart(spark):
    long = " ".join(f"w{i}" for i in range(50))
    rows = [(3, long), (5, long), (5, "other"), (5, "other"), (5, None), (None, long), (None, "other")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    want = {(3, long), (5, "other"), (5, None), (None, long), (None, "other")}
    left = [tuple(r) for r in exact_dedup.without_copies(docs).collect()]
    assert len(left) == len(want) and set(left) == want
    near = docs.union(spark.createDataFrame([(5, long + " end")], docs.schema))
    left = [tuple(r) for r in ngram_join.without_near_copies(near).collect()]
    assert len(left) == len(want) and set(left) == want


def without_lines(texts, least):
    key = lambda line: lower(line.strip(SPACES))
    docs = defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            docs[key(line)].add((i, text))
    return {(i, "\n".join(x for x in (text or "").split("\n")
                          if not key(x) or len(docs[key(x)]) < least)) for i, text in texts}


@pytest.mark.parametrize("least", [2, 10])
def test_shared_lines(small_docs, odd_docs, least):
    for docs in (small_docs, odd_docs.where("doc_id is not null")):
        docs = docs.select("doc_id", "text").withColumn("version", line_dedup.version(
            F.coalesce("text", F.lit(""))))
        lost = line_dedup.shared_lines(docs, min_docs=least)
        found = docs.join(lost, ["doc_id", "version"], "left").select("doc_id", F.coalesce(
            line_dedup.keep_lines(F.col("text"), F.col("keep_bitmap")), "text", F.lit("")))
        assert {tuple(r) for r in found.collect()} == without_lines(
            [(r.doc_id, r.text) for r in docs.collect()], least)


def test_first_line_can_stay_and_crossing_keys_are_counted(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = spark.createDataFrame([(i, f"Common\nown {i}\n common") for i in range(400)],
                                 "doc_id long, text string")
    lost = line_dedup.shared_lines(docs, keep_first=True)
    dropped = {r.doc_id: r.n_dropped for r in lost.collect()}
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert dropped == {i: 1 if i == 0 else 2 for i in range(400)}
    assert line_dedup.shared_lines(docs.where("false")).count() == 0


def test_digests_of_texts_without_an_id_or_with_a_shared_one(spark):
    from registry_lake.llm.queries import with_digests
    start = "x" * 300
    rows = [(None, start + "a"), (None, start + "b"), (5, start + "a"), (5, start + "b"), (6, "c")]
    found = with_digests(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text_sha256) for r in found) == sorted(
        (i or 0, hashlib.sha256(text.encode()).hexdigest()) for i, text in rows)


def test_digest_of_copies(spark, data_dir):
    from registry_lake.llm.queries import copied_documents, documents
    lake = f"{data_dir}/sf0.001"
    texts = {r.doc_id: r.text for r in documents(spark, lake).collect()}
    for r in copied_documents(spark, lake).collect():
        assert r.text_sha256 == hashlib.sha256(normal(texts[r.doc_id]).encode()).hexdigest()
