"""Word shingles of many texts at once, as 64-bit hashes.

A word is a run of bytes other than ASCII white space, with A-Z in lower case.
All words of an Arrow batch are hashed together: a word's hash is the
difference of two prefix sums of a polynomial over its bytes, so the work is a
few array passes whatever the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS_PER_SHINGLE = 5

# Bytes hashed at a time; bounds the memory of the prefix sums.
_CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (an invertible mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()
_PLACES = mix(np.arange(1001, 1001 + WORDS_PER_SHINGLE, dtype=np.uint64)) | np.uint64(1)
_powers = _inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the base and of its inverse modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        def powers(base: int) -> np.ndarray:
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            return np.cumprod(steps, dtype=np.uint64)
        _powers, _inverses = powers(_BASE), powers(pow(_BASE, -1, 1 << 64))
    return _powers, _inverses


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offset of each text in them."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1]
    start, end = int(offsets[0]), int(offsets[-1])
    return np.frombuffer(data, np.uint8)[start:end], offsets.astype(np.int64) - start


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the offset of each text's first word."""
    data, offsets = text_buffer(texts)
    starts, hashes, at = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while at < len(data):
        end = _chunk_end(data, offsets, at)
        part = data[at:end]
        inside = ~_SPACE[part]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        edges = offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, end)] - at
        first[edges] = inside[edges]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        last[edges - 1] = inside[edges - 1]
        first, last = np.flatnonzero(first), np.flatnonzero(last) + 1
        powers, inverses = _power_tables(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_VALUES[part] * powers[:len(part)], out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * inverses[first]))
        starts.append(first + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def _chunk_end(data: np.ndarray, offsets: np.ndarray, at: int) -> int:
    """An end near ``at + _CHUNK`` that cuts no word: after white space or between texts."""
    end = at + _CHUNK
    if end >= len(data):
        return len(data)
    edge = offsets[np.searchsorted(offsets, end, "right") - 1]
    spaces = np.flatnonzero(_SPACE[data[at:end]])
    best = max(int(edge), at + int(spaces[-1]) + 1 if len(spaces) else at)
    if best > at:
        return best
    while end < len(data):
        spaces = np.flatnonzero(_SPACE[data[end:end + _CHUNK]])
        if len(spaces):
            end += int(spaces[0]) + 1
            break
        end += _CHUNK
    return int(min(end, len(data), offsets[np.searchsorted(offsets, at, "right")]))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its shingles of five words.

    A text of fewer words has one shingle, the whole sequence; a null text or
    one without words has none.
    """
    words, offsets = word_hashes(texts)
    n = WORDS_PER_SHINGLE
    sums = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for j in range(n):
        sums += words[j:len(sums) + j] * _PLACES[j]
    sums = mix(sums)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if end - start >= n:
            yield np.unique(sums[start:end - n + 1])
        elif end > start:
            few = np.sum(words[start:end] * _PLACES[:end - start], dtype=np.uint64)
            yield mix(np.array([few + np.uint64(end - start)], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
