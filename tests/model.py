"""A plain-Python model of record ingest, used to check the Spark jobs row by row.

It reads the payloads with Python's ``json`` module and applies the record
type rules one value at a time. It is slow and single-threaded on purpose:
it shares no code with the library.
"""

from __future__ import annotations

import json
import math

STRING, INT, BOOL = "string", "int", "boolean"
PAGE = {"pagina": STRING, "nroPagRef": STRING}
ASIENTO = {
    "codActo": STRING, "codRubro": STRING, "aaTitu": STRING, "numTitu": STRING,
    "descActo": STRING, "nsAsiento": STRING, "nsAsiePlaca": STRING, "numPlaca": STRING,
    "fgExonPub": STRING, "fgExonJud": STRING, "numPag": INT, "idImgAsiento": INT,
    "letraRubro": STRING, "nombreRubro": STRING, "fechaInscripcion": STRING, "numRef": STRING,
    "numPagRef": STRING, "listPag": [PAGE], "nroPagTotalAiento": STRING, "refNumPart": STRING,
    "oficRegId": STRING, "regPubId": STRING, "areaRegId": STRING, "numPartida": STRING,
    "esSARP": BOOL,
}
FICHA = {"numFicha": STRING, "fichaBis": STRING, "idImgFicha": INT, "numPag": INT, "listPag": [PAGE]}
FOLIO = {"nuFoja": STRING, "nuTomo": STRING, "idImgFolio": INT, "nsCade": INT, "nroPagRef": STRING}
RECORD = {
    "busqueda_id": STRING, "oficina_registral": STRING, "area_registral": STRING,
    "total_pages": INT, "asientos": [ASIENTO], "fichas": [FICHA], "folios": [FOLIO],
    "raw_response": "raw", "scraped_at": STRING, "is_sarp": BOOL, "sarp_source": STRING,
}
COLUMNS = ["partida_registral", *RECORD]
RESERVED = ("runs", "curated", "documents", "athena-results", "linked", "ocr", "tables")


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def parse_object(text: str):
    """The object held by ``text`` under strict JSON, or None."""
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def parse_value(text: str):
    """(True, value) when ``text`` is exactly one strict JSON value, else (False, None)."""
    try:
        return True, json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return False, None


def json_type(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "integer"
    if isinstance(value, float):
        return "decimal"
    if isinstance(value, str):
        return "string"
    if isinstance(value, dict):
        return "object"
    return "array"


def failures(obj: dict) -> list[tuple[str, str, str]]:
    """Every wrongly typed value as (path, expected, found)."""
    out = []

    def check(value, rule, path):
        if value is None:
            return
        found = json_type(value)
        if rule == STRING:
            if found != "string":
                out.append((path, "string", found))
        elif rule == INT:
            if found != "integer" or not -2 ** 31 <= value < 2 ** 31:
                out.append((path, "int", found))
        elif rule == BOOL:
            if found != "boolean":
                out.append((path, "boolean", found))
        elif rule == "raw":
            if found not in ("string", "object"):
                out.append((path, "string or object", found))
        elif rule == "busqueda":
            if found not in ("string", "integer"):
                out.append((path, "string", found))
        else:
            if found != "array":
                out.append((path, "array", found))
                return
            fields = rule[0]
            for i, element in enumerate(value):
                epath = f"{path}[{i}]"
                if element is None:
                    continue
                if not isinstance(element, dict):
                    out.append((epath, "struct", json_type(element)))
                    continue
                for name, sub in fields.items():
                    if name in element:
                        check(element[name], sub, f"{epath}.{name}")

    for name, rule in RECORD.items():
        if name in obj:
            check(obj[name], "busqueda" if name == "busqueda_id" else rule, name)
    return out


def _typed(value, rule):
    if value is None:
        return None
    if isinstance(rule, list):
        return [None if e is None else {k: _typed(e.get(k), r) for k, r in rule[0].items()}
                for e in value]
    return value


def build_record(obj: dict, key: str) -> dict:
    """The twelve record values built from a valid payload."""
    rec = {"partida_registral": key}
    for name, rule in RECORD.items():
        if name not in obj:
            rec[name] = [] if isinstance(rule, list) else ("{}" if name == "raw_response" else None)
            continue
        value = obj[name]
        if name == "raw_response":
            rec[name] = json.dumps(value, ensure_ascii=False) if isinstance(value, dict) else value
        elif name == "busqueda_id":
            rec[name] = None if value is None else str(value)
        else:
            rec[name] = _typed(value, rule)
    return rec


def classify(body: bytes | str | None, binary: bool = True):
    """(reason, record-or-None, failures) for one payload; reason None when clean."""
    if binary:
        try:
            text = body.decode("utf-8")
        except UnicodeDecodeError:
            return "unreadable", None, []
    else:
        text = body
    obj = parse_object(text)
    if obj is None:
        return "malformed", None, []
    fails = failures(obj)
    if fails:
        return "bad_type", obj, fails
    return None, obj, []


def legacy_folders(keys) -> set[str]:
    out = set()
    for key in keys:
        if "/" in key:
            top = key.split("/", 1)[0]
            if top and top not in RESERVED:
                out.add(top)
    return out


def ingest(keys, metadata: dict[str, bytes]):
    """Per legacy folder: (reason, record, failures)."""
    result = {}
    for folder in legacy_folders(keys):
        body = metadata.get(f"{folder}/metadata.json")
        if body is None:
            result[folder] = ("missing", None, [])
            continue
        reason, obj, fails = classify(body)
        result[folder] = (reason, build_record(obj, folder) if reason is None else None, fails)
    return result


def winners(saves):
    """Per key: (seq, saved_at, record) of the valid save with the largest seq."""
    best = {}
    for seq, key, payload, saved_at in saves:
        if key is None:
            continue
        reason, obj, _ = classify(payload, binary=False)
        if reason is not None:
            continue
        if key not in best or seq > best[key][0]:
            best[key] = (seq, saved_at, build_record(obj, key))
    return best


def save_reason(key, payload):
    if key is None:
        return "no_key"
    return classify(payload, binary=False)[0]


def same_json(a, b) -> bool:
    """Compare two JSON texts (or None) as JSON values; non-JSON text compares as text."""
    if a is None or b is None:
        return a is b
    ok_a, va = parse_value(a)
    ok_b, vb = parse_value(b)
    if ok_a and ok_b:
        return _same(va, vb)
    return a == b


def _same(a, b) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) \
            and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-12) or a == b
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_same(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b
