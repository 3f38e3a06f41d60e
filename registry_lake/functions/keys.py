"""Object key expressions of the bucket layout.

Layout of the bucket:

- ``documents/partida_{id}.pdf``: the current PDF of a record.
- ``{prefix}/{prefix}_ocr_{id}.json``: a derived output; ``linked`` is the one named prefix.
- ``{id}/metadata.json`` and ``{id}/partida_{id}.pdf``: a legacy folder's metadata and PDF.

Keys are built with ``concat``, which yields null for a null part, never the
text ``null``. Ids are opaque text and are never cast to numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DOCUMENT_PREFIX = "documents/partida_"
DOCUMENT_SUFFIX = ".pdf"
LINKED_PREFIX = "linked"
OUTPUT_PREFIXES = ("linked", "ocr", "tables")
# Top-level names that never hold legacy records: job runs, the curated
# table, documents, SQL results and the derived-output families.
RESERVED_PREFIXES = ("runs", "curated", "documents", "athena-results", "linked", "ocr", "tables")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def document_key(record_id) -> Column:
    return F.concat(F.lit(DOCUMENT_PREFIX), _col(record_id), F.lit(DOCUMENT_SUFFIX))


def output_key(prefix, record_id) -> Column:
    """``{prefix}/{prefix}_ocr_{id}.json``; a ``str`` prefix is a literal, a Column is read per row."""
    prefix = F.lit(prefix) if isinstance(prefix, str) else prefix
    return F.concat(prefix, F.lit("/"), prefix, F.lit("_ocr_"), _col(record_id), F.lit(".json"))


def linked_output_key(record_id) -> Column:
    return output_key(LINKED_PREFIX, record_id)


def legacy_metadata_key(folder) -> Column:
    return F.concat(_col(folder), F.lit("/metadata.json"))


def legacy_pdf_key(folder) -> Column:
    folder = _col(folder)
    return F.concat(folder, F.lit("/partida_"), folder, F.lit(".pdf"))


def object_uri(root: str, key) -> Column:
    """Full URI of a key under a store root, the key kept byte for byte."""
    return F.concat(F.lit(root.rstrip("/") + "/"), _col(key))


def top_level(key) -> Column:
    """Text before the first ``/``; null for keys without one (root-level files)."""
    key = _col(key)
    return F.when(key.contains("/"), F.substring_index(key, "/", 1))


def document_id(key) -> Column:
    """Record id named by a document key, or null when the key is not one.

    The key must start with ``documents/partida_``; its last segment must start
    with ``partida_`` and end with ``.pdf``, and the id is the text between.
    """
    key = _col(key)
    last = F.substring_index(key, "/", -1)
    ok = key.startswith(DOCUMENT_PREFIX) & last.startswith("partida_") & last.endswith(DOCUMENT_SUFFIX)
    return F.when(ok, _between(last, len("partida_"), len(DOCUMENT_SUFFIX)))


def _between(text: Column, head: int, tail: int) -> Column:
    """``text`` without its first ``head`` and last ``tail`` characters."""
    return text.substr(F.lit(head + 1), F.length(text) - (head + tail))


def output_id(prefix: str, key) -> Column:
    """Record id named by an output key of ``prefix``, or null when the key is not one."""
    key = _col(key)
    head = f"{prefix}/{prefix}_ocr_"
    ok = key.startswith(head) & key.endswith(".json")
    return F.when(ok, _between(key, len(head), len(".json")))
