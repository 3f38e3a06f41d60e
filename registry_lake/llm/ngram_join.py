"""Joining documents whose word shingles overlap: Jaccard similarity of 0.75 or more.

The join is a product of the document by n-gram incidence matrix with its
transpose, computed in blocks of rows that can hold similar documents:

1. Documents with equal shingle sets are one row of the matrix.
2. A sketch of each set, its smallest hashes, tells which rows can have a
   partner at all: nearly all n-grams of a text occur nowhere else. Rows that
   share one of their rarest repeated n-grams form a cluster.
3. Texts that only share boilerplate can form a large cluster. It is formed
   anew from the full sets: an n-gram ties two rows only where the sizes of the
   sets leave room for enough others in common.
4. Within a cluster, rows are multiplied with the rows whose size permits
   enough overlap; overlap counts are summed over the full sets and pairs below
   the bound that follows from their sizes are discarded.

The result names each document's group, so links within a group are never
listed pair by pair: once a row is linked, it is not compared again.
Clusters still too large for a task are cut into blocks that share a pivot row,
and rows outside the cluster's largest group then meet every block.

Sketches miss a link with a tiny probability (see ``SHARED``). The exact mode
takes full sets from the start and misses none, at the cost of a shuffle of
every shingle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.llm.components import connected_components
from registry_lake.llm.rowkeys import with_row_key
from registry_lake.llm.scratch import Scratch
from registry_lake.llm.shingles import shingle_sets
from registry_lake.operators.keysets import drop_keys, may_match

# Two sets link when 100 * |A and B| >= SIMILARITY * |A or B|.
SIMILARITY = 75

# Hashes in a sketch. Linked sets share three quarters of their sketches on
# average; fewer than SHARED of them is less likely than 1 in 10 million for a
# pair at the very threshold, and impossible for sets smaller than a sketch.
SKETCH = 64
SHARED = 0.4

# Shingles compared in one task: 16 MB of hashes.
BLOCK = 2_000_000


def ngram_join(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               block: int = BLOCK, exact: bool = False) -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that links lead to, the row's own
    included. A text without words (empty, null) has no shingles and no links.
    A text of fewer than five words has one shingle, the whole sequence. Ids
    have any type that can be ordered. Rows that repeat an id are documents of
    their own; a null id has a null component unless a row with an id is in its
    group. Other columns are ignored. ``exact`` rules out any missed link.
    """
    rows, key = with_row_key(docs, id_col, text_col)
    found = _groups(rows.select(F.col(key).cast("long").alias("id"), F.col(text_col).alias("text")),
                    block, exact)
    if key == id_col:
        kind = docs.schema[id_col].dataType
        return found.select(F.col("id").cast(kind).alias(id_col), F.col("n").alias("n_shingles"),
                            F.col("component").cast(kind).alias("component_id"))
    named = found.join(rows.select(F.col(key).alias("id"), F.col(id_col).alias("name")), "id")
    least = named.groupBy("component").agg(F.min("name").alias("component_id"))
    return named.join(least, "component").select(
        F.col("name").alias(id_col), F.col("n").alias("n_shingles"), "component_id")


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        exact: bool = False) -> DataFrame:
    """``docs`` with the row of the smallest id of every group of linked texts; null ids stay."""
    rows, key = with_row_key(docs, id_col, text_col)
    texts = rows.where(F.col(id_col).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(text_col).alias("text"))
    others = Scratch(docs.sparkSession, "near-copies").keep(
        _groups(texts, BLOCK, exact).where("id != component").select("id"), "others")
    return drop_keys(rows, others.hint("merge"), key, "id").select(*docs.columns)


def _groups(rows: DataFrame, block: int, exact: bool) -> DataFrame:
    """(id, n, component) for ``rows`` (id, text), whose ids are distinct."""
    scratch = Scratch(rows.sparkSession, "ngram-join")
    size = None if exact else SKETCH
    sketches = scratch.keep(_sketched(rows, size), "sketches")
    filled = sketches.where("n > 0")
    sets = filled.groupBy("key").agg(F.min("id").alias("rep"))
    reps = scratch.keep(filled.join(sets, "key").where("id = rep")
                        .select("rep", "n", "sketch", "key"), "sets")

    members = _clusters(reps, size, scratch, "clusters")
    if not exact:
        members = _refined(rows, members, scratch, block)
    links = _links_within(rows, members, scratch, block)
    groups = connected_components(links, scratch, "groups")

    named = reps.select("key", "rep").join(groups, F.col("rep") == F.col("node"), "left") \
        .select("key", F.coalesce("component", "rep").alias("component"))
    return (sketches.select("id", "n", F.when(F.col("n") > 0, F.col("key")).alias("key"))
            .join(named, "key", "left")
            .select("id", "n", F.coalesce("component", "id").alias("component")))


def _sketched(rows: DataFrame, size: int | None) -> DataFrame:
    """(id, n, key, sketch): the set's size, its digest and its ``size`` smallest hashes, or all."""
    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, smallest = [], [], []
            for shingles in shingle_sets(batch["text"]):
                sizes.append(len(shingles))
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                smallest.append(shingles[:size].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(smallest, pa.list_(pa.int64()))], ["id", "n", "key", "sketch"])

    return rows.select("id", "text").mapInArrow(
        sketches, "id long, n long, key binary, sketch array<long>")


def _clusters(sets: DataFrame, size: int | None, scratch: Scratch, name: str) -> DataFrame:
    """(rep, cluster, n) for the sets that may be linked to another one."""
    found = connected_components(_candidates(sets, size), scratch, name)
    members = found.select(F.col("node").alias("rep"), F.col("component").alias("cluster")) \
        .union(found.select("component", "component").distinct())
    return scratch.keep(members.join(sets.select("rep", "n"), "rep"), f"{name}-members")


def _refined(rows: DataFrame, members: DataFrame, scratch: Scratch, block: int) -> DataFrame:
    """``members`` with clusters of more than ``block`` shingles formed anew from full sets."""
    large = members.groupBy("cluster").agg(F.sum("n").alias("size")).where(F.col("size") > block)
    loose = scratch.keep(members.join(large, "cluster").select("rep"), "loose")
    count = loose.count()
    if not count:
        return members
    texts = may_match(rows, loose, "id", "rep", count).join(loose, F.col("id") == F.col("rep"))
    full = scratch.keep(_sketched(texts, None).select(F.col("id").alias("rep"), "n", "sketch"), "full")
    return members.join(large, "cluster", "left_anti") \
        .unionByName(_clusters(full, None, scratch, "refined"))


def _candidates(sets: DataFrame, size: int | None) -> DataFrame:
    """Edges (a, b) that connect all sets which may be linked.

    Rarity is the same for all sets, so of the n-grams two linked sets share,
    the rarest is among the first of both. How many come first follows from the
    overlap that a link needs: three quarters of the larger set, six sevenths
    of the smaller. Every set is tied to the smallest one that also has a given
    n-gram among its first, if one of them can be the smaller set of a link.
    """
    grams = sets.select("rep", "n", F.explode("sketch").alias("gram"))
    repeated = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    # below this size, the sketches of linked sets are the whole sets
    whole = F.lit(True) if size is None else F.col("n") <= size * SIMILARITY // 100
    sketched = int(SKETCH * SHARED)

    def spare(percent: int, of: int):
        needed = F.when(whole, F.ceil(F.col("n") * percent / of)).otherwise(sketched)
        return (F.size("grams") - needed).cast("int")

    rarest = (grams.join(repeated, "gram")
              .groupBy("rep", "n").agg(F.sort_array(F.collect_list(F.struct("df", "gram")))
                                       .alias("grams"))
              .withColumn("larger", spare(SIMILARITY, 100))
              .withColumn("smaller", spare(2 * SIMILARITY, 100 + SIMILARITY))
              .where("larger >= 0")
              .select("rep", "smaller",
                      F.posexplode(F.expr("slice(grams, 1, larger + 1).gram")).alias("place", "gram")))
    first = rarest.where("place <= smaller").groupBy("gram").agg(F.min("rep").alias("first"))
    return rarest.join(first, "gram").where("rep != first") \
        .select(F.col("rep").alias("a"), F.col("first").alias("b"))


def _links_within(rows: DataFrame, members: DataFrame, scratch: Scratch,
                  block: int) -> DataFrame:
    """Edges (a, b) that connect exactly the linked sets of each cluster."""
    sizes = members.groupBy("cluster").agg(
        F.ceil(F.sum("n") / block).cast("int").alias("blocks"))
    placed = scratch.keep(members.join(sizes, "cluster").withColumn(
        "block", F.pmod(F.xxhash64("rep"), "blocks").cast("int")), "placed")
    pivots = placed.where("rep = cluster and blocks > 1").select(
        "rep", "n", "cluster", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"))
    tasks = placed.select("rep", "n", "cluster", "block").union(pivots).distinct()
    links = scratch.keep(_compare(rows, tasks, scratch, block), "links")
    large = placed.where("blocks > 1")
    if large.isEmpty():
        return links
    # Rows outside the largest group of a cluster meet every block of it.
    groups = connected_components(links, scratch, "within")
    large = large.join(groups, F.col("rep") == F.col("node"), "left") \
        .withColumn("part", F.coalesce("component", "rep"))
    largest = large.groupBy("cluster", "part").agg(F.sum("n").alias("size")) \
        .groupBy("cluster").agg(F.max_by("part", F.struct("size", "part")).alias("largest"))
    large = scratch.keep(large.join(largest, "cluster").select(
        "rep", "n", "cluster", "block", "blocks", (F.col("part") != F.col("largest")).alias("rest")),
        "apart")
    chunks = large.where("rest").groupBy("cluster").agg(
        F.ceil(F.sum("n") / block).cast("int").alias("chunks"))
    large = large.join(chunks, "cluster")
    here = large.select("rep", "n", "cluster", "block",
                        F.explode(F.expr("sequence(0, chunks - 1)")).alias("chunk"))
    there = large.where("rest").select(
        "rep", "n", "cluster", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"),
        F.expr("cast(pmod(xxhash64(rep, 1), chunks) as int)").alias("chunk"))
    across = here.union(there).distinct() \
        .select("rep", "n", F.struct("cluster", "chunk").alias("cluster"), "block")
    return links.union(_compare(rows, across, scratch, block))


def _compare(rows: DataFrame, tasks: DataFrame, scratch: Scratch, block: int) -> DataFrame:
    """Edges between linked sets that meet in a task (cluster, block).

    Small clusters share a task; large ones have tasks of their own.
    """
    count, total = tasks.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    tasks = tasks.select("rep", F.xxhash64("cluster", "block").alias("task"))
    texts = may_match(rows, tasks, "id", "rep", count)
    sets = (texts.join(tasks, F.col("id") == F.col("rep")).select("id", "task", "text")
            .mapInArrow(_full_sets, "id long, task long, shingles binary"))
    bins = max(1, -(-total * 4 // block))
    return (sets.groupBy(F.pmod("task", F.lit(bins)).alias("bin"))
            .applyInArrow(_link_tasks, "a long, b long"))


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingles = pa.array([s.tobytes() for s in shingle_sets(batch["text"])], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["id"], batch["task"], shingles],
                                         ["id", "task", "shingles"])


def _link_tasks(table: pa.Table) -> pa.Table:
    table = table.sort_by([("task", "ascending"), ("id", "ascending")])
    ids, tasks = table["id"].to_numpy(), table["task"].to_numpy()
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"]]
    cuts = np.flatnonzero(np.diff(tasks)) + 1
    a, b = [], []
    for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ids)]):
        for i, j in linked_rows(sets[start:end]):
            a.append(ids[start + i])
            b.append(ids[start + j])
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def linked_rows(sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Pairs (row, linked row) that connect the rows of each linked group.

    Rows that can't be linked are told apart first; the others are ordered by
    size. A row is multiplied with the rows not yet in a group whose size is
    within the bound; those linked join its group and wait for their own turn.
    """
    sizes = np.array([len(s) for s in sets])
    _, grams = np.unique(np.concatenate(sets), return_inverse=True)
    parts = _parts(sizes, grams)
    order = np.lexsort((sizes, parts))
    bounds = np.cumsum(sizes)[:-1]
    pieces = np.split(grams, bounds)
    grams = np.concatenate([pieces[i] for i in order])
    sizes = sizes[order]
    ends = np.cumsum(sizes)
    starts = ends - sizes
    has = np.zeros(grams.max(initial=0) + 1, np.int32)
    cuts = np.flatnonzero(np.diff(parts[order], prepend=-1, append=-1))
    for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        free = np.arange(start, end)
        while len(free) > 1:
            waiting, free = [int(free[0])], free[1:]
            while waiting and len(free):
                row = waiting.pop()
                low = np.searchsorted(sizes[free], -(-sizes[row] * SIMILARITY // 100))
                high = np.searchsorted(sizes[free], sizes[row] * 100 // SIMILARITY, "right")
                if low == high:
                    continue
                near = free[low:high]
                own = grams[starts[row]:ends[row]]
                has[own] = 1
                overlap = _overlaps(has, grams, starts, ends, near)
                has[own] = 0
                linked = 100 * overlap >= SIMILARITY * (sizes[row] + sizes[near] - overlap)
                for other in near[linked].tolist():
                    yield int(order[row]), int(order[other])
                    waiting.append(other)
                free = np.concatenate([free[:low], near[~linked], free[high:]])


def _parts(sizes: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Per row a number that it has in common with all rows it may be linked to.

    Rows are tied by their rarest n-grams, as in ``_candidates``.
    """
    counts = np.bincount(grams)
    by_count = np.argsort(counts, kind="stable")
    rarity = np.empty(len(counts), np.int64)
    rarity[by_count] = np.arange(len(counts))
    counts = counts[by_count]
    rows = np.repeat(np.arange(len(sizes)), sizes)
    grams = np.sort(rows * len(counts) + rarity[grams]) - rows * len(counts)
    place = np.arange(len(grams)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    larger = sizes - -(-sizes * SIMILARITY // 100)
    smaller = sizes - -(-sizes * 2 * SIMILARITY // (100 + SIMILARITY))
    first = (place <= larger[rows]) & (counts[grams] > 1)
    ties = np.zeros(len(counts), bool)
    ties[grams[first & (place <= smaller[rows])]] = True
    first &= ties[grams]
    rows, grams = rows[first], grams[first]
    parts = np.arange(len(sizes))
    while True:
        least = np.full(len(counts), len(sizes))
        np.minimum.at(least, grams, parts[rows])
        lower = parts.copy()
        np.minimum.at(lower, rows, least[grams])
        lower = lower[lower]
        if np.array_equal(lower, parts):
            return parts
        parts = lower


def _overlaps(has, grams, starts, ends, near) -> np.ndarray:
    """How many n-grams of each row in ``near`` are marked in ``has``."""
    if near[-1] - near[0] + 1 == len(near):
        span = grams[starts[near[0]]:ends[near[-1]]]
        return np.add.reduceat(has[span], starts[near] - starts[near[0]])
    return np.array([has[grams[starts[i]:ends[i]]].sum() for i in near])
