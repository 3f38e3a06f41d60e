"""Scoring text quality without labelled examples.

Simple heuristics vote on each document: too many symbols, shouting, the same
words over and over, separators instead of sentences, no sentences at all. Each
may abstain, and they overlap. How far each can be trusted is estimated by
expectation-maximisation from how often they agree, over the votes of all
documents. The resulting probabilities label a bounded sample, on which a
linear scorer over hashed character trigrams is trained; it scores every
document, also those on which the heuristics are silent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from registry_lake.llm.scratch import Scratch
from registry_lake.llm.shingles import text_buffer, word_hashes

# Documents the scorer is trained on, those with the smallest hashed ids.
SAMPLE = 5_000
DIMENSIONS = 2_048
LENGTHS = 12

# Documents with a lower estimated probability of good quality are rejected.
KEEP_FROM = 0.5

HEURISTICS = ("symbols", "doubled", "shouting", "separators", "repetition", "vocabulary",
              "prose")
BAD, GOOD, SILENT = 0, 1, 2

# Bytes looked at together.
_CHUNK = 1 << 20


def _bytes(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS = _bytes("!#$%&*@^~<>{}[]|\\=+_")
_SEPARATORS = _bytes("|")
_UPPER = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LOWER = _bytes("abcdefghijklmnopqrstuvwxyz")
_STOPS = _bytes(".,;:?")


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    totals = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=totals[1:])
    return totals[offsets[1:]] - totals[offsets[:-1]]


def _repeats(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Marks words that repeat the word before them in the same text."""
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    again[first[:-1][np.diff(first) > 0]] = False
    return again


def votes(texts: pa.Array) -> np.ndarray:
    """The vote of each heuristic (columns) on each text (rows)."""
    data, offsets = text_buffer(texts)
    words, first = word_hashes(texts)
    n = np.maximum(np.diff(first), 1)
    count = lambda table: _sums(table[data], offsets)
    lower, upper = count(_LOWER), count(_UPPER)
    again = _repeats(words, first)
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(first[:-1], first[1:])])
    twin = np.zeros(len(data), bool)
    twin[1:] = (data[1:] == data[:-1]) & _SYMBOLS[data[1:]]
    doubled = _sums(twin, offsets)
    bad = {
        "symbols": count(_SYMBOLS) > 0.25 * n,
        "doubled": doubled > 0.2 * n,
        "shouting": upper > 0.4 * np.maximum(upper + lower, 1),
        "separators": count(_SEPARATORS) > 0.2 * n,
        "repetition": _sums(again, first) > 0.2 * n,
        "vocabulary": (n > 20) & (distinct < 2 * np.sqrt(n)),
    }
    prose = (count(_STOPS) > 0.05 * n) & (count(_SYMBOLS) < 0.05 * n) \
        & (upper < 0.3 * (upper + lower)) & (distinct > 2.5 * np.sqrt(n))
    out = np.full((len(texts), len(HEURISTICS)), SILENT, np.int8)
    for k, name in enumerate(HEURISTICS):
        if name in bad:
            out[bad[name], k] = BAD
        else:
            out[prose, k] = GOOD
    out[np.diff(first) == 0] = SILENT
    return out


@dataclass
class LabelModel:
    """How common good texts are, and how often each heuristic's votes are right."""

    prior: float
    accuracy: np.ndarray

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """The probability that texts with these votes are good; silence says nothing."""
        weight = np.log(self.accuracy) - np.log(1 - self.accuracy)
        odds = np.log(self.prior) - np.log(1 - self.prior) \
            + (patterns == GOOD) @ weight - (patterns == BAD) @ weight
        return 1 / (1 + np.exp(-odds))


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> LabelModel:
    """Expectation-maximisation over distinct vote patterns and their frequencies.

    Every heuristic starts out as right nine times in ten. A heuristic that
    others contradict loses weight, one that they confirm gains it.
    """
    model = LabelModel(0.8, np.full(patterns.shape[1], 0.9))
    for _ in range(rounds):
        good = model.posterior(patterns)
        right = (counts * good) @ (patterns == GOOD) + (counts * (1 - good)) @ (patterns == BAD)
        cast = counts @ (patterns != SILENT)
        prior = counts @ good / max(counts.sum(), 1)
        model = LabelModel(float(np.clip(prior, 0.05, 0.95)),
                           np.clip((right + 9) / (cast + 10), 0.55, 0.99))
    return model


def _slots(data: np.ndarray) -> np.ndarray:
    """The dimension of the character trigram at each place."""
    x = data.astype(np.uint32)
    grams = x[:-2] | x[1:-1] << np.uint32(8) | x[2:] << np.uint32(16)
    return (grams * np.uint32(2654435761)) >> np.uint32(32 - DIMENSIONS.bit_length() + 1)


def features(texts: pa.Array) -> np.ndarray:
    """Per text, the root of each trigram's share, its length class, and repeated words.

    Short texts have few trigrams; the length class lets the scorer allow for that.
    """
    data, offsets = text_buffer(texts)
    words, first = word_hashes(texts)
    out = np.zeros((len(texts), DIMENSIONS + LENGTHS + 1), np.float32)
    for row, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        counts = np.zeros(DIMENSIONS)
        for at in range(start, end - 2, _CHUNK):
            counts += np.bincount(_slots(data[at:min(end, at + _CHUNK + 2)]), minlength=DIMENSIONS)
        out[row, :DIMENSIONS] = np.sqrt(counts / max(counts.sum(), 1))
    n = np.maximum(np.diff(first), 1)
    length = np.minimum(np.log2(n).astype(int), LENGTHS - 1)
    out[np.arange(len(texts)), DIMENSIONS + length] = 1
    out[:, -1] = _sums(_repeats(words, first), first) / n
    return out


def train_scorer(inputs: np.ndarray, targets: np.ndarray, rounds: int = 1_000,
                 rate: float = 4.0, decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic regression on probabilities, by accelerated gradient descent."""
    weights, targets = np.zeros(inputs.shape[1], np.float32), targets.astype(np.float32)
    speed = np.zeros_like(weights)
    for _ in range(rounds if len(inputs) else 0):
        ahead = weights + 0.9 * speed
        error = score(inputs, ahead) - targets
        speed = 0.9 * speed - rate * (inputs.T @ error / len(inputs) + decay * ahead)
        weights = weights + speed
    return weights


def score(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(inputs @ weights, -50, 50)))


def fit_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                sample: int = SAMPLE) -> np.ndarray:
    """Weights of the scorer, from the votes on all ``docs`` and a sample of ``sample`` texts."""
    scratch = Scratch(docs.sparkSession, "quality")
    # Ids of any type; only their hashes matter here.
    number = F.when(F.col(id_col).isNotNull(), F.xxhash64(id_col))
    rows = docs.select(number.alias("id"), F.col(text_col).alias("text"))
    voted = scratch.keep(rows.mapInArrow(_votes, "id long, pattern int"), "votes")
    # at most one row per combination of votes
    table = voted.groupBy("pattern").count().collect()
    codes = np.array([r[0] for r in table], np.int64)
    model = fit_label_model(_unpacked(codes), np.array([r[1] for r in table], float))
    chosen = voted.where("id is not null").orderBy("id").limit(sample)
    chosen = scratch.keep(chosen.select("id").distinct(), "sample")
    taught = rows.join(F.broadcast(chosen), "id", "left_semi") \
        .mapInArrow(_examples, "pattern int, features binary").toArrow()
    inputs = np.frombuffer(b"".join(taught["features"].to_pylist()), np.float32) \
        .reshape(-1, DIMENSIONS + LENGTHS + 1)
    return train_scorer(inputs, model.posterior(_unpacked(taught["pattern"].to_numpy())))


def quality_column(text, weights: np.ndarray):
    """The estimated probability that a text is good; 0.5 for null texts and those without words."""
    @F.arrow_udf(DoubleType())
    def quality(texts: pa.Array) -> pa.Array:
        wordless = np.diff(word_hashes(texts)[1]) == 0
        return pa.array(np.where(wordless, 0.5, score(features(texts), weights)), pa.float64())
    return quality(text)


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with two more columns, ``quality`` (0 to 1) and ``keep``.

    ``keep`` is false below :data:`KEEP_FROM`. Null texts and texts without
    words say nothing: their quality is 0.5 and they stay. Rows with a null id
    are scored but not learnt from; repeated rows have equal scores. Columns of
    ``docs`` that have the new names are replaced.
    """
    quality = quality_column(F.col(text_col), fit_quality(docs, id_col, text_col))
    return docs.withColumn("quality", quality).withColumn("keep", F.col("quality") >= KEEP_FROM)


def good_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`score_quality` would keep, all columns as they are."""
    return docs.where(quality_column(F.col(text_col), fit_quality(docs, id_col, text_col)) >= KEEP_FROM)


def _packed(texts: pa.Array) -> np.ndarray:
    return votes(texts).astype(np.int64) @ 3 ** np.arange(len(HEURISTICS))


def _unpacked(codes: np.ndarray) -> np.ndarray:
    return codes[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(_packed(batch["text"]), pa.int32())], ["id", "pattern"])


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = pa.array([row.tobytes() for row in features(batch["text"])], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array(_packed(batch["text"]), pa.int32()), rows], ["pattern", "features"])
