"""Document fingerprints: the smallest hashes of a text's word shingles.

A fingerprint holds the ``SIZE`` smallest distinct shingle hashes of a text, or
all of them when there are fewer. Fingerprints of parts merge into that of the
whole, and two of them estimate how alike two texts are (resemblance), how much
of one is in the other (containment) and how many distinct shingles a text has,
without the texts. The standard error of resemblance is below 0.045.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from registry_lake.llm.shingles import shingle_sets

SIZE = 128


def pack(hashes: np.ndarray) -> str:
    """The text form of sorted distinct hashes; equal sets have equal forms."""
    return base64.b64encode(hashes[:SIZE].astype(">u8").tobytes()).decode()


def unpack(fingerprint: str | None) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint or ""), ">u8").astype(np.uint64)


def merge(a: str | None, b: str | None) -> str:
    """The fingerprint of two parts together."""
    return pack(np.union1d(unpack(a), unpack(b)))


def _shared(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Of the smallest hashes of both sets together, how many are in both, and how many there are."""
    union = np.union1d(a, b)
    if len(a) >= SIZE or len(b) >= SIZE:
        # beyond the end of a full fingerprint, what its text holds is unknown
        union = union[union <= min(x[-1] for x in (a, b) if len(x) >= SIZE)]
    both = np.intersect1d(a, b, assume_unique=True)
    return int(np.searchsorted(both, union[-1], "right")) if len(union) else 0, len(union)


def resemblance(a: str | None, b: str | None) -> float:
    """Estimated shared part of all distinct shingles; 1 for equal fingerprints."""
    if (a or "") == (b or ""):
        return 1.0
    both, union = _shared(unpack(a), unpack(b))
    return both / union if union else 0.0


def distinct_shingles(a: str | None) -> float:
    """Estimated number of distinct shingles; exact below ``SIZE``."""
    hashes = unpack(a)
    if len(hashes) < SIZE:
        return float(len(hashes))
    return (SIZE - 1) * 2.0 ** 64 / float(hashes[-1])


def containment(a: str | None, b: str | None) -> float:
    """Estimated part of the shingles of ``a`` that are in ``b``; 1 when ``a`` has none."""
    first, second = distinct_shingles(a), distinct_shingles(b)
    if not first:
        return 1.0
    alike = resemblance(a, b)
    return min(1.0, alike / (1 + alike) * (first + second) / first)


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprints of a text column. A null text, or one without words, has an empty one."""
    return pa.array([pack(s) for s in shingle_sets(texts)], pa.string())


def _pairwise(measure):
    @F.arrow_udf(DoubleType())
    def column(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([measure(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())
    return column


resemblance_column = _pairwise(resemblance)
containment_column = _pairwise(containment)


@F.arrow_udf(DoubleType())
def distinct_shingles_column(a: pa.Array) -> pa.Array:
    return pa.array([distinct_shingles(x) for x in a.to_pylist()], pa.float64())


@F.arrow_udf(StringType())
def merge_column(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([merge(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.string())
