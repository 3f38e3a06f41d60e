"""Source divergence, licence notices and filter interactions against plain Python versions."""

import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from registry_lake.llm import divergence, filter_audit, license_notices, queries


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def gap(p, q):
    return (p - q) ** 2 // (p + q)


def divergences(rows, min_docs, top=10):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        sources = {s: n for (l, s), n in counts.items() if l == lang}

        def shares(n):
            size = sum(n[t] for t in kept)
            return {t: 1 + 10**9 * (n[t] + 2) // (size + 2 * len(kept)) for t in kept}

        whole = shares(sum(sources.values(), Counter()))
        share = {s: shares(n) for s, n in sources.items()}
        for s, p in share.items():
            pairs = [(o, sum(gap(p[t], q[t]) for t in kept)) for o, q in share.items() if o != s]
            terms = [(t, gap(p[t], whole[t])) for t in kept if sources[s][t] and p[t] > whole[t]]
            for part, values, most in (("pair", pairs, None), ("term", terms, top)):
                values.sort(key=lambda x: (-x[1], x[0].encode()))
                for rank, (item, value) in enumerate(values[:most], 1):
                    yield lang, s, part, item, value, rank


@pytest.mark.parametrize("min_docs", [1, 2, 10, 1000])
def test_divergence(small_docs, odd_docs, min_docs):
    docs = [odd_docs.selectExpr("*", "if(doc_id % 2 = 0, 'x', null) as lang")]
    for docs in docs + [small_docs] * (min_docs > 2):
        found = sorted(map(tuple, divergence.source_divergence(docs, min_docs).collect()))
        rows = [(r.lang, r.source, r.text) for r in docs.collect()]
        assert found == sorted(divergences(rows, min_docs))


def test_divergence_of_no_documents(no_docs):
    assert divergence.source_divergence(no_docs.selectExpr("*", "'x' as lang")).count() == 0


def test_tree_sums_equal_those_of_all_pairs():
    random = np.random.default_rng(1)
    rows = sorted({tuple((s, int(random.integers(3, 6))) for s in range(6) if random.random() < .6)
                   or ((0, 3),) for _ in range(80)})
    zeros, times = np.arange(1, 7) * 2, random.integers(1, 9, len(rows))
    want = defaultdict(int)
    for row, n in zip(rows, times.tolist()):
        for i, (a, p) in enumerate(row):
            for b, q in row[i + 1:]:
                x, y = int(zeros[a]), int(zeros[b])
                want[a, b] += n * (gap(p, q) - gap(p, y) - gap(x, q) + gap(x, y))
    nodes = np.array([node for row in rows for node in row])
    a, b, sums = divergence.tree_corrections(
        np.array([len(r) for r in rows]), nodes[:, 0], nodes[:, 1], zeros[nodes[:, 0]], times)
    assert dict(zip(zip(a.tolist(), b.tolist()), sums.tolist())) == want


def spans(text):
    automaton = license_notices.seed_automaton([*queries.LICENSE_PHRASES, *license_notices.NOTICES])
    return license_notices.notice_spans(license_notices.WORD.findall(lower(text)), automaton)


# The notices below are made up for the test, with deliberate misspellings.
@pytest.mark.parametrize("text, labels", [
    ("Releasd under the MIT Licence.", {"mit"}),
    ("x Under the Apache\nLicence, Version 2.0", {"apache-2"}),
    ("under the GNU General Publc License, version 3.", {"gpl-3"}),
    ("under the GNU General Public License, version 4.", set()),
    ("GNU Lesser General Public License version 2.1", {"lgpl-2.1"}),
    ("All  right reserved", {"all-rights-reserved"}),
    ("Released under the BSD license", set()),
    ("the general public reserved all seats, version 3", set()),
    ("Permission is hereby granted, free of charge, to any person obtaning a copy", {"mit"}),
    ("", set()),
])
def test_misspelt_notices(text, labels):
    assert {s["label"] for s in spans(text)} == labels


def test_every_notice_is_found_after_as_many_edits_as_it_allows():
    random = np.random.default_rng(2)
    for notice in license_notices.NOTICES:
        for _ in range(20):
            words = list(notice.words)
            inner = [m.start() for m in re.finditer(r"(?<=\w)\w(?=\w)", notice.words)]
            for at in random.choice(inner, notice.errors, replace=False):
                words[at] = random.choice(["", "q", words[at] + "q"])
            found = spans(f"some words {''.join(words)} {notice.version} more")
            assert notice.label in {s["label"] for s in found}, "".join(words)


def test_places_of_exact_phrases(spark, odd_docs, no_docs):
    text = "CC-BY-NC: cc by nc by nc. acc by nc; Apache License, Version 2.0 under the MIT license"
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(99, text)], "a long, b string"))
    found = license_notices.find_notices(docs, queries.LICENSE_PHRASES).collect()
    assert len(found) == docs.count()
    words = {(r.doc_id, r.n_words) for r in found}
    assert words == {(r.doc_id, len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(r.text))))
                     for r in docs.collect()}
    places = [(s.label, s.start, s.end) for r in found if r.doc_id == 99 for s in r.spans]
    assert places == [("cc-by-nc", 0, 3), ("cc-by-nc", 3, 6), ("apache-2", 11, 15), ("mit", 16, 20)]
    assert license_notices.find_notices(no_docs).count() == 0


def interactions(docs, labels):
    good, toxic = ({i for i, *marks in labels if i is not None and marks[k] == 1} for k in (0, 1))
    rows, first = [], {}
    for i, source, text in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    for i, source, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": i is not None and first[text] < i}
        rows.append((source or "", {f for f in fails if fails[f]}, i in good, i in toxic))
    for part in {r[0] for r in rows}:
        found, total = [], Counter()
        for order in permutations("ABCDE"):
            left = [r for r in rows if r[0] == part]
            gone = []
            for step, name in enumerate(order, 1):
                removed = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                alone = sum(r[0] == part and r[1] == {name} for r in rows)
                found.append(("".join(order), step, len(left), len(removed), sum(name in r[1] for r in gone),
                              alone, sum(r[2] for r in removed), sum(r[3] for r in removed)))
                total[name] += len(removed)
                gone += removed
        for row in found:
            yield part, *row, total[row[0][row[1] - 1]]


def test_filter_interactions(spark, small_docs, odd_docs, no_docs):
    marks = [(i, i % 3 % 2, i % 5 % 2) for i in range(0, 200, 2)] + [(0, 1, 1), (6, None, 1), (None, 1, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    for docs in (small_docs, odd_docs):
        cells = filter_audit.failure_cells(docs, labels, filter_audit.text_failures())
        found = sorted(map(tuple, filter_audit.filter_interactions(cells, "ABCDE").collect()))
        rows = [(r.doc_id, r.source, r.text) for r in docs.collect()]
        assert found == sorted(interactions(rows, marks))
    none = filter_audit.failure_cells(no_docs, labels, filter_audit.text_failures())
    assert filter_audit.filter_interactions(none, "ABCDE").count() == 0
