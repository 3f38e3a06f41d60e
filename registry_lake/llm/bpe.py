"""Byte-level BPE encoding and decoding of whole texts as a tree reduction.

A text is encoded in halves, and the halves of halves, down to short leaves.
Encodings are joined by encoding a window around the cut again. The window
grows until the tokens outside it are certain to stay:

- The split pattern never puts a character and the white space after it into
  one match, so the text before and after such a place is split independently.
- Within one match, a token sequence is the encoding of its bytes exactly when
  every two neighbours encode to themselves. So it is enough that the window's
  first and last tokens agree with their neighbours outside.

Very long texts, and very long runs without white space, therefore cost little
more than their length. Decoding concatenates the bytes of halves.
"""

from __future__ import annotations

import base64
import functools
import re

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

# How texts are split before byte pairs are merged.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

LEAF = 16_384

# A blank or line end after another character: the split pattern always cuts here.
_CERTAIN_CUT = re.compile(r"(?<=\S)[ \n]")


class TreeTokenizer:
    """Encodes and decodes with the ranks of a tiktoken file, without special tokens."""

    def __init__(self, ranks_file: str, pattern: str = SPLIT_PATTERN, leaf: int = LEAF):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._codec = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks,
                                        special_tokens={})
        self._pattern = regex.compile(pattern)
        self._leaf = leaf
        self._lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self._lengths[rank] = len(token)

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= self._leaf:
            return self._codec.encode_to_numpy(text, disallowed_special=())
        cut = len(text) // 2
        left, right = self.encode(text[:cut]), self.encode(text[cut:])
        start, end = self._window(text, cut)
        before = left[:len(left) - self._tokens(left[::-1], text[start:cut])]
        after = right[self._tokens(right, text[cut:end]):]
        return np.concatenate([before, self._encode_window(text[start:end]), after])

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self._leaf:
            return self._codec.decode_bytes(ids.tolist())
        cut = len(ids) // 2
        return self.decode(ids[:cut]) + self.decode(ids[cut:])

    def _window(self, text: str, cut: int) -> tuple[int, int]:
        """The nearest certain cuts around ``cut``, or the ends of the text."""
        reach, start, end = 64, None, None
        while start is None or end is None:
            low, high = max(0, cut - reach), min(len(text), cut + reach)
            if start is None:
                found = [m.start() for m in _CERTAIN_CUT.finditer(text, low, cut)]
                start = found[-1] if found else 0 if low == 0 else None
            if end is None:
                found = _CERTAIN_CUT.search(text, cut, high)
                end = found.start() if found else len(text) if high == len(text) else None
            reach *= 4
        return start, end

    def _tokens(self, ids: np.ndarray, text: str) -> int:
        """How many of the first ``ids`` make up the bytes of ``text``."""
        size = len(text.encode())
        if not size:
            return 0
        return int(np.searchsorted(np.cumsum(self._lengths[ids[:size]]), size)) + 1

    def _encode_window(self, text: str) -> np.ndarray:
        if len(text) <= self._leaf:
            return self._codec.encode_to_numpy(text, disallowed_special=())
        return np.concatenate([self._encode_match(m[0].encode())
                               for m in self._pattern.finditer(text)])

    def _encode_match(self, data: bytes) -> np.ndarray:
        """The tokens of one match of the split pattern."""
        if len(data) <= self._leaf:
            return np.array(self._codec._encode_single_piece(data), np.uint32)
        cut = len(data) // 2
        left, right = self._encode_match(data[:cut]), self._encode_match(data[cut:])
        i = j = 1
        while True:
            window = self.decode(np.concatenate([left[len(left) - i:], right[:j]]))
            middle = np.array(self._codec._encode_single_piece(window), np.uint32)
            left_holds = i == len(left) or self._stable(left[-i - 1], middle[0])
            right_holds = j == len(right) or self._stable(middle[-1], right[j])
            if left_holds and right_holds:
                return np.concatenate([left[:len(left) - i], middle, right[j:]])
            i = i if left_holds else min(2 * i, len(left))
            j = j if right_holds else min(2 * j, len(right))

    def _stable(self, a: int, b: int) -> bool:
        """Whether two neighbouring tokens are the encoding of their bytes."""
        pair = [int(a), int(b)]
        return self._codec._encode_single_piece(self._codec.decode_bytes(pair)) == pair


@functools.cache
def tokenizer(ranks_file: str) -> TreeTokenizer:
    """One tokenizer per file and Python process."""
    return TreeTokenizer(ranks_file)


def encode_column(text, ranks_file: str):
    """Token ids of a text column as little-endian unsigned 32-bit integers.

    A null text is empty and has no tokens. ``ranks_file`` is a path that every
    executor can open.
    """
    @F.arrow_udf(BinaryType())
    def encode(texts: pa.Array) -> pa.Array:
        codec = tokenizer(ranks_file)
        return pa.array([codec.encode(t.as_py() or "").astype("<u4").tobytes() for t in texts],
                        pa.binary())
    return encode(text)


def decode_column(ids, ranks_file: str):
    """The bytes that a column made by :func:`encode_column` stands for; null ids are empty."""
    @F.arrow_udf(BinaryType())
    def decode(rows: pa.Array) -> pa.Array:
        codec = tokenizer(ranks_file)
        return pa.array([codec.decode(np.frombuffer(r.as_py() or b"", "<u4")) for r in rows],
                        pa.binary())
    return decode(ids)
