"""Finding credentials in texts with a trigram index.

From each rule's regular expression follows which character trigrams a matching
text must contain, as a Boolean query: all of one of several sets. The index
holds, for the trigrams that occur in queries, the documents that contain them.
Intersecting its postings yields the candidates of each rule, whose texts are
then searched. A rule without mandatory trigrams searches every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.llm.scratch import Scratch
from registry_lake.operators.keysets import may_match


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``group`` has ``least`` or more characters are secrets."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


# Kinds in the order in which findings at the same place are listed.
RULES = (
    SecretRule("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
                         r"([A-Za-z0-9+/_.=-]+)", group=2, least=6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)

# Alternatives of a pattern that are told apart; beyond, a query gets coarser.
_MOST_STRINGS = 32


def trigram_query(pattern: str, step: int = 1) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, one of which every match of ``pattern`` contains whole.

    An empty set means that a match need not contain any trigram. With a
    ``step`` of 3, trigrams stand side by side in a string and still cover it:
    a third of the lookups finds nearly the same candidates.
    """
    runs = _strings(re._parser.parse(pattern))
    sets = {frozenset(run[i:i + 3] for run in alternative if len(run) > 2
                      for i in (*range(0, len(run) - 2, step), len(run) - 3))
            for alternative in runs}
    return sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)


def _strings(parsed) -> list[tuple[str, ...]]:
    """For each alternative, the literal strings that a match contains, in lower case.

    The last string of an alternative is still open: the next literal extends it.
    """
    found: list[tuple[str, ...]] = [("",)]
    for kind, value in parsed:
        kind = str(kind)
        if kind == "LITERAL":
            parts = [(chr(value).lower(),)]
        elif kind == "SUBPATTERN":
            parts = _strings(value[-1])
        elif kind == "BRANCH":
            parts = [run for branch in value[1] for run in _strings(branch)]
        elif kind == "MAX_REPEAT" and value[0] == 0 and value[1] == 1:
            parts = [("",), *_strings(value[2])]
        elif kind == "MAX_REPEAT" and value[0] > 0:
            parts = [(*run, "") for run in _strings(value[2])]
        elif kind == "IN" and all(str(k) == "LITERAL" for k, _ in value) and len(value) <= 5:
            parts = [(chr(c).lower(),) for _, c in value]
        else:
            parts = [("", "")]
        if len(found) * len(parts) > _MOST_STRINGS:
            parts = [("", "")]
        found = [(*a[:-1], a[-1] + b[0], *b[1:]) for a, b in product(found, parts)]
    return found


def _matches(text: Column, rule: SecretRule) -> Column:
    """Spans (start, order, end, kind) of a rule's matches, in code points."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    gaps = F.split(text, rule.pattern, -1)
    order = [r.kind for r in RULES].index(rule.kind) if rule in RULES else len(RULES)
    none = F.expr("cast(array() as array<struct<start:int,order:int,end:int,kind:string>>)")

    def step(state, pair):
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"),
                        F.lit(rule.kind).alias("kind"))
        right = F.length(F.regexp_extract(pair["match"], rule.pattern, rule.group)) >= rule.least
        return F.struct(end.alias("at"), F.when(right, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(found)), found,
                       lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step,
                        lambda state: state["spans"])
    return F.when(text.rlike(rule.pattern), spans).otherwise(none)


def _postings(rows: DataFrame, trigrams: list[str]) -> DataFrame:
    """The index: (trigram, id) for every document that contains one of ``trigrams``."""
    lower = rows.select("id", F.lower("text").alias("text"))
    held = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(i))
                                     for i, t in enumerate(trigrams)]))
    return lower.select("id", F.explode(held).alias("trigram"))


def find_secrets(docs: DataFrame, rules: Iterable[SecretRule] = RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per row of ``docs`` its id and ``spans``: (start, order, end, kind), sorted.

    Starts and ends count code points; the end is exclusive. Matches of one rule
    do not overlap, those of different rules may. Null and empty texts have no
    spans. Rows that repeat an id are reported once with the spans of all of
    them; a null id is an id of its own, searched in full. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "secrets")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    queries = {rule: trigram_query(rule.pattern, step=3) for rule in rules}
    everywhere = [rule for rule, query in queries.items() if frozenset() in query]
    indexed = [rule for rule in queries if rule not in everywhere]
    spans = rows.select("id", _all(F.col("text"), everywhere).alias("spans"))
    if indexed:
        trigrams = sorted(set().union(*(s for rule in indexed for s in queries[rule])))
        number = {t: i for i, t in enumerate(trigrams)}
        held = _postings(rows, trigrams).groupBy("id").agg(F.collect_set("trigram").alias("held"))

        def asked(rule: SecretRule) -> Column:
            alternatives = [F.size(F.array_intersect("held", F.array(
                *[F.lit(number[t]) for t in sorted(s)]))) == len(s) for s in queries[rule]]
            return F.greatest(*alternatives, F.lit(False))

        wanted = F.array_compact(F.array(*[F.when(asked(r), F.lit(i)) for i, r in enumerate(indexed)]))
        candidates = scratch.keep(held.select("id", wanted.alias("rules"))
                                  .where(F.size("rules") > 0), "candidates")
        texts = may_match(rows, candidates, "id").join(candidates.hint("merge"), "id")
        searched = F.flatten(F.array(*[
            F.when(F.array_contains("rules", i), _matches(F.col("text"), rule))
            .otherwise(F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>"))
            for i, rule in enumerate(indexed)]))
        unnamed = rows.where("id is null").select("id", _all(F.col("text"), indexed).alias("spans"))
        spans = spans.union(texts.select("id", searched.alias("spans"))).union(unnamed)
    found = spans.groupBy("id").agg(F.collect_list("spans").alias("spans"))
    return found.select(F.col("id").alias(id_col), F.array_sort(
        F.array_distinct(F.flatten("spans"))).alias("spans"))


def _all(text: Column, rules: list[SecretRule]) -> Column:
    empty = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    return F.flatten(F.array(empty, *[_matches(text, rule) for rule in rules]))


def joined(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-separated."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
