"""Finding short licence notices in texts, misspelt ones included.

A notice of which up to k characters may differ is cut into k + 1 seeds. Edits
can't touch all of them, so at least one stands in the text unchanged. One pass
over a text finds all seeds of all notices; only around a seed does a regular
expression with bounded errors look for its notice.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.llm.scratch import Scratch
from registry_lake.llm.textcols import ascii_lower

# Words are of digits, lower-case letters and all characters beyond ASCII.
WORD = regex.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# A seed has at least so many characters, and a notice at most so many errors.
SEED = 10
MOST_ERRORS = 5

SPANS = "array<struct<label string, notice string, start int, end int, errors int>>"


@dataclass(frozen=True)
class Notice:
    """Lower-case words that stand for a licence.

    ``words`` may differ from the text in up to ``errors`` characters that are
    inserted, left out or replaced; ``version`` follows them exactly.
    """

    label: str
    words: str
    version: str = ""
    exact: bool = False

    @property
    def errors(self) -> int:
        return 0 if self.exact else min(MOST_ERRORS, max(0, len(self._body) // SEED - 1))

    @property
    def _body(self) -> str:
        return f" {self.words} "

    @cached_property
    def pattern(self) -> regex.Pattern:
        tail = f"{regex.escape(self.version)} " if self.version else ""
        return regex.compile(f"(?b)(?:{regex.escape(self._body)}){{e<={self.errors}}}{tail}")

    def seeds(self) -> Iterator[tuple[str, int]]:
        """The parts of the notice and where each begins."""
        size, parts = len(self._body), self.errors + 1
        for i in range(parts):
            start, end = size * i // parts, size * (i + 1) // parts
            yield self._body[start:end], start

    def find(self, text: str, start: int) -> regex.Match | None:
        """The notice where it may begin at ``start``, give or take its errors."""
        end = start + len(self._body) + len(self.version) + 1 + self.errors
        return self.pattern.search(text, max(0, start - self.errors), end)


# Opening or characteristic words of widely used licences.
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    Notice("mit", "released under the mit license"),
    Notice("mit", "licensed under the mit license"),
    Notice("apache-2", "under the apache license version", "2"),
    Notice("gpl-2", "gnu general public license version", "2"),
    Notice("gpl-3", "gnu general public license version", "3"),
    Notice("lgpl-2.1", "gnu lesser general public license version", "2 1"),
    Notice("lgpl-3", "gnu lesser general public license version", "3"),
    Notice("agpl-3", "gnu affero general public license version", "3"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification"),
    Notice("mpl-2", "subject to the terms of the mozilla public license v", "2 0"),
    Notice("mpl-2", "mozilla public license version", "2 0"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain"),
    Notice("boost-1", "boost software license version", "1 0"),
    Notice("cc0", "waived all copyright and related or neighboring rights"),
    Notice("cc-by", "creative commons attribution", "4 0"),
    Notice("cc-by-sa", "creative commons attribution sharealike"),
    Notice("cc-by-nc", "creative commons attribution noncommercial"),
    Notice("cc-by-nd", "creative commons attribution noderivatives"),
    Notice("all-rights-reserved", "all rights reserved"),
)


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, n_words (long) and ``spans`` of notices by position.

    A span tells the label and words of a notice, where it starts and ends in
    words, counted from 0, the end exclusive, and how many characters differ.
    Words are runs of letters, digits and characters beyond ASCII, A-Z in lower
    case. Exact notices are found wherever they stand, others once where they
    overlap themselves. A null text has no words. Repeated rows and null ids
    are kept as they are. Other columns are ignored.
    """
    Scratch(docs.sparkSession, "notices")
    kind = docs.schema[id_col].dataType.simpleString()
    notices = tuple(notices)
    return docs.select(F.col(id_col).alias("id"), ascii_lower(F.col(text_col)).alias("text")) \
        .mapInArrow(lambda batches: _scan(batches, notices), f"id {kind}, n_words long, spans {SPANS}") \
        .withColumnRenamed("id", id_col)


def _scan(batches: Iterator[pa.RecordBatch], notices: tuple[Notice, ...]) -> Iterator[pa.RecordBatch]:
    automaton = seed_automaton(notices)
    spans_type = pa.list_(pa.struct([("label", pa.string()), ("notice", pa.string()), (
        "start", pa.int32()), ("end", pa.int32()), ("errors", pa.int32())]))
    for batch in batches:
        sizes, spans = [], []
        for text in batch["text"]:
            words = WORD.findall(text.as_py() or "")
            sizes.append(len(words))
            spans.append(notice_spans(words, automaton))
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(sizes, pa.int64()), pa.array(spans, spans_type)],
            ["id", "n_words", "spans"])


def seed_automaton(notices: Sequence[Notice]) -> ahocorasick.Automaton:
    """Finds the seeds of all notices in one pass; each leads to its notices and offsets."""
    places: dict[str, list] = {}
    for notice in notices:
        for seed, offset in notice.seeds():
            places.setdefault(seed, []).append((notice, offset + len(seed) - 1))
    automaton = ahocorasick.Automaton()
    for seed, found in places.items():
        automaton.add_word(seed, found)
    automaton.make_automaton()
    return automaton


def notice_spans(words: list[str], automaton: ahocorasick.Automaton) -> list[dict]:
    text = f" {' '.join(words)} "
    found, done = [], {}
    for at, places in automaton.iter(text):
        for notice, offset in places:
            if not notice.exact and at < done.get(notice, 0):
                continue
            match = notice.find(text, at - offset)
            if match:
                done[notice] = match.end()
                found.append((match, notice))
    if not found:
        return []
    # Where the blank before each word stands; edits may add blanks at a match's ends.
    blanks = list(accumulate((len(word) + 1 for word in words), initial=0))
    spans = []
    for match, notice in found:
        inner = match.group()
        first = match.start() + len(inner) - len(inner.lstrip())
        last = match.end() - len(inner) + len(inner.rstrip()) - 1
        spans.append({"label": notice.label, "notice": notice.words,
                      "start": bisect_right(blanks, first) - 1, "end": bisect_right(blanks, last),
                      "errors": sum(match.fuzzy_counts)})
    return sorted(spans, key=lambda s: (s["start"], s["end"], s["label"], s["notice"]))
