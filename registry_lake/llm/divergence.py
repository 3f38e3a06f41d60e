"""Auditing how differently the sources of a language use words.

Two sources diverge by the squared difference of their shares of each term over
the sum of these shares, in exact integer arithmetic. Most terms occur in few
sources, so a pair's sum over all terms starts from the terms that neither
source has, and only terms that occur correct it:

1. For terms of one source, from how many terms it has with each count.
2. For terms of both, from a frequent-pattern tree. A term's row, its nonzero
   counts in the order of sources, is a path from the root. Terms with equal
   rows are one path with a multiplicity, and paths with a common beginning
   share its nodes. A node is paired with each of its ancestors once, for all
   terms that pass through both.

Paths are sorted over the whole table, so each task builds its own part of the
tree from neighbouring paths; a node cut in two by a border only counts twice,
each time with the terms on its side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registry_lake.llm.scratch import Scratch
from registry_lake.llm.shingles import text_buffer

# Shares are in billionths.
SCALE = 1_000_000_000

# Bytes of terms: letters in lower case and all beyond ASCII. Others become blanks.
_TERM_BYTES = np.full(256, 0x20, np.uint8)
_TERM_BYTES[65:91] = _TERM_BYTES[97:123] = range(97, 123)
_TERM_BYTES[128:] = range(128, 256)

# Bytes of text whose terms are counted together.
POOL = 1 << 25


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10,
                      lang_col: str = "lang", source_col: str = "source",
                      text_col: str = "text") -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` ranks all other sources of the language by their divergence
    over all terms. Part ``term`` ranks up to ``top_terms`` terms that the
    source uses more than its language does, by their divergence from the
    language. Ranks start at 1 with the largest value; ties go by item.

    A term is a run of letters and other characters beyond ASCII, with A-Z in
    lower case, that at least ``min_docs`` documents of the language have. Null
    texts, languages and sources are empty strings. A source without terms has
    the smallest share of each; in a language without terms all divergences are
    0. Repeated rows and ids are documents of their own. Other columns are
    ignored.
    """
    scratch = Scratch(docs.sparkSession, "divergence")
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in (
        (lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    terms = scratch.keep(_common_terms(docs, min_docs), "terms")
    counts = terms.select("lang", "term", "total", F.inline("counts"))
    sources = scratch.keep(_source_sizes(docs, terms, counts), "sources")
    pairs = _absent_terms(sources).unionByName(_single_terms(counts, sources)) \
        .unionByName(_shared_terms(terms, sources, scratch))
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return _ranked(pairs, "pair").unionByName(
        _ranked(_typical_terms(counts, sources), "term", top_terms))


def _common_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """(lang, term, total, counts): occurrences by source of terms with enough documents."""
    found = docs.mapInArrow(
        _count_terms, "lang string, source string, term string, n long, docs long")
    found = found.where("term != ''").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return found.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("total"),
        F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts")) \
        .where(F.col("docs") >= min_docs).drop("docs")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by source, for ``POOL`` bytes at a time."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch["text"].nbytes
        if size >= POOL:
            yield from _counted(pa.Table.from_batches(held))
            held, size = [], 0
    if held:
        yield from _counted(pa.Table.from_batches(held))


def _counted(docs: pa.Table) -> Iterator[pa.RecordBatch]:
    data, offsets = text_buffer(docs["text"])
    texts = pa.Array.from_buffers(pa.string(), len(docs), [
        None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(_TERM_BYTES[data])])
    words = pc.ascii_split_whitespace(texts)
    terms = words.flatten().dictionary_encode()
    term, width = terms.indices.to_numpy().astype(np.int64), max(1, len(terms.dictionary))
    doc = np.repeat(np.arange(len(docs)), words.value_lengths().to_numpy())

    langs, sources = (docs[c].combine_chunks().dictionary_encode() for c in ("lang", "source"))
    group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
    found, n = np.unique(group[doc] * width + term, return_counts=True)
    once = np.unique(doc * width + term)
    _, in_docs = np.unique(group[once // width] * width + once % width, return_counts=True)
    group = found // width
    yield pa.RecordBatch.from_arrays(
        [langs.dictionary.take(pa.array(group // len(sources.dictionary))),
         sources.dictionary.take(pa.array(group % len(sources.dictionary))),
         terms.dictionary.take(pa.array(found % width)), pa.array(n, pa.int64()),
         pa.array(in_docs, pa.int64())], ["lang", "source", "term", "n", "docs"])


def _source_sizes(docs: DataFrame, terms: DataFrame, counts: DataFrame) -> DataFrame:
    """(lang, source, size, lang_size, terms, zero) of each source, terms or not.

    ``zero`` is the source's share of a term that it does not have.
    """
    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    langs = terms.groupBy("lang").agg(F.sum("total").alias("lang_size"),
                                      F.count(F.lit(1)).alias("terms"))
    return (docs.select("lang", "source").distinct()
            .join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
            .fillna(0, ["size", "lang_size", "terms"])
            .withColumn("zero", share(F.lit(0), F.col("size"), F.col("terms"))))


def share(n: Column, size: Column, terms: Column) -> Column:
    """The smoothed share of a term with ``n`` of ``size`` occurrences, in billionths."""
    wide = ((n + 2).cast("decimal(19,0)") * SCALE, F.greatest(size + terms * 2, F.lit(1)))
    return F.call_function("div", wide[0], wide[1].cast("decimal(19,0)")) + 1


def _gap(p, q) -> Column:
    """The divergence of two shares for one term."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _absent_terms(sources: DataFrame) -> DataFrame:
    """What each pair of sources would sum up to if it had none of the terms."""
    others = sources.select("lang", F.col("source").alias("item"), F.col("zero").alias("other"))
    return sources.join(others, "lang").where("source != item").select(
        "lang", "source", "item", (F.col("terms") * _gap(F.col("zero"), F.col("other"))).alias("value"))


def _single_terms(counts: DataFrame, sources: DataFrame) -> DataFrame:
    """Corrections of each pair for terms of one source, as if the other had none of them."""
    alike = counts.groupBy("lang", "source", "n").agg(F.count(F.lit(1)).alias("times"))
    alike = alike.join(sources, ["lang", "source"]).withColumn(
        "share", share(F.col("n"), F.col("size"), F.col("terms")))
    others = sources.select("lang", F.col("source").alias("item"), F.col("zero").alias("other"))
    more = _gap(F.col("share"), F.col("other")) - _gap(F.col("zero"), F.col("other"))
    one_way = alike.join(others, "lang").where("source != item").groupBy("lang", "source", "item").agg(
        F.sum(F.col("times") * more).alias("value"))
    return _both_ways(one_way)


def _shared_terms(terms: DataFrame, sources: DataFrame, scratch: Scratch) -> DataFrame:
    """Corrections of each pair for terms that both sources have."""
    paths = terms.where(F.size("counts") > 1).groupBy("lang", "counts").agg(
        F.count(F.lit(1)).alias("times"))
    # Sources and sizes of a language are few next to its terms; the optimizer sees their size.
    sizes = sources.groupBy("lang", "terms").agg(F.map_from_entries(F.collect_list(F.struct(
        "source", F.struct("size", "zero")))).alias("sizes"))

    def node(count: Column) -> Column:
        source = F.col("sizes")[count["source"]]
        return F.struct(count["source"].alias("source"), source["zero"].alias("zero"),
                        share(count["n"], source["size"], F.col("terms")).alias("share"))

    paths = scratch.keep(paths.join(sizes, "lang").select(
        "lang", "times", F.transform("counts", node).alias("path")), "paths")
    return _both_ways(paths.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
                      .mapInArrow(_tree_corrections, "lang string, source string, item string, value long"))


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.select("lang", "value", F.inline(F.array(
        F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))))


def _typical_terms(counts: DataFrame, sources: DataFrame) -> DataFrame:
    shares = counts.join(sources, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"),
        share(F.col("n"), F.col("size"), F.col("terms")).alias("p"),
        share(F.col("total"), F.col("lang_size"), F.col("terms")).alias("q"))
    return shares.where("p > q").select(
        "lang", "source", "item", _gap(F.col("p"), F.col("q")).alias("value"))


def _ranked(values: DataFrame, part: str, top: int | None = None) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = values.withColumn("rank", F.row_number().over(order))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")


def _tree_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per language and pair of sources that meet on a path of the batch."""
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        codes = langs.indices.to_numpy()
        for start in np.flatnonzero(np.diff(codes, prepend=-1)).tolist():
            rows = batch.slice(start, int(np.searchsorted(codes, codes[start], "right")) - start)
            nodes = rows["path"].flatten()
            names = nodes.field("source").dictionary_encode()
            a, b, value = tree_corrections(
                rows["path"].value_lengths().to_numpy(), names.indices.to_numpy().astype(np.int64),
                nodes.field("share").to_numpy(), nodes.field("zero").to_numpy(),
                rows["times"].to_numpy())
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(langs.dictionary[codes[start]], len(a)),
                 names.dictionary.take(pa.array(a)), names.dictionary.take(pa.array(b)),
                 pa.array(value)], ["lang", "source", "item", "value"])


def tree_corrections(lengths: np.ndarray, sources: np.ndarray, shares: np.ndarray,
                     zeros: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sums (ancestor's source, node's source, correction) over the tree of sorted paths.

    Path i has ``lengths[i]`` nodes, which follow one another in ``sources``,
    ``shares`` and ``zeros``, and stands for ``times[i]`` terms.
    """
    ends = np.cumsum(lengths)
    row = np.repeat(np.arange(len(lengths)), lengths)
    depth = np.arange(len(row)) - (ends - lengths)[row]
    grid = np.full((3, len(lengths), lengths.max()), -1, np.int64)
    grid[:, row, depth] = sources, shares, zeros
    source, share_of, zero = grid

    # A node is new where the path so far differs from that of the row above.
    same = np.logical_and.accumulate((source[1:] == source[:-1]) & (share_of[1:] == share_of[:-1]), axis=1)
    begins = np.vstack([np.ones((1, source.shape[1]), bool), ~same])
    terms = np.zeros_like(source)
    for d in range(source.shape[1]):
        first = np.flatnonzero(begins[:, d])
        terms[first, d] = np.add.reduceat(times, first)
    new = begins & (source >= 0)

    width = int(sources.max()) + 1
    keys, values = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for up in range(1, source.shape[1]):
        i, d = np.nonzero(new[:, up:])
        above, below = (i, d), (i, d + up)
        p, q, p0, q0 = share_of[above], share_of[below], zero[above], zero[below]
        more = _gaps(p, q) - _gaps(p, q0) - _gaps(p0, q) + _gaps(p0, q0)
        found, place = np.unique(source[above] * width + source[below], return_inverse=True)
        sums = np.zeros(len(found), np.int64)
        np.add.at(sums, place, more * terms[below])
        keys.append(found)
        values.append(sums)
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.zeros(len(found), np.int64)
    np.add.at(sums, place, np.concatenate(values))
    return found // width, found % width, sums


def _gaps(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)
