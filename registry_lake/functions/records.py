"""Column expressions that type-check a JSON payload and build a record from it.

Both are generated from ``RECORD_SCHEMA``, down to the page lists, so the
rules and the stored types cannot drift apart. The checks are generated as one
Spark SQL expression and handed to the JVM in a single call; building the same
tree Column by Column costs tens of thousands of round trips from Python.

Type rules for a present, non-null value: string fields need strings
(``busqueda_id`` also integers), int fields need integers within the 32-bit
signed range, booleans need true or false, the three lists and ``listPag`` need
arrays whose elements are objects (or null), and ``raw_response`` needs an
object or a string. Unknown keys are never errors. The payload's own key is not
checked: the caller's key always replaces it.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registry_lake.functions.json import field, json_type, json_type_sql
from registry_lake.schema import KEY, LIST_COLUMNS, RECORD_SCHEMA

FAILURE_TYPE = "array<struct<path:string,expected:string,found:string>>"

# The column that holds the exact text of values a variant would alter.
TEXTS = "_texts"
TEXT_FIELDS = ("busqueda_id", "raw_response")

# A number written without fraction or exponent.
_INTEGER = "^-?[0-9]+$"

_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1
_NO_FAILURES = f"CAST(array() AS {FAILURE_TYPE})"


def _sql_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _failure(path: str, expected: str, found: str) -> str:
    return (f"array(named_struct('path', {path}, 'expected', {_sql_text(expected)}, "
            f"'found', {found}))")


def _let(value: str, var: str, body: str) -> str:
    """``body`` with ``var`` bound to ``value``, evaluated once (one-element transform)."""
    return f"element_at(transform(array({value}), {var} -> {body}), 1)"


def _expected_name(dtype: T.DataType) -> str:
    if isinstance(dtype, T.StringType):
        return "string"
    if isinstance(dtype, T.IntegerType):
        return "int"
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    raise TypeError(f"no JSON rule for {dtype}")


def _rule(f: T.StructField, top: bool) -> str:
    """Name of the type rule of a field: string, int, boolean, list, busqueda or raw."""
    if top and f.name == "busqueda_id":
        return "busqueda"
    if top and f.name == "raw_response":
        return "raw"
    if isinstance(f.dataType, T.ArrayType):
        return "list"
    return _expected_name(f.dataType)


def _level_failures(obj: str, struct: T.StructType, path: str, depth: int,
                    top: bool = False) -> str:
    """SQL for every failing value among the keys of the object ``obj`` (a variant).

    One block serves a whole level: it walks the keys present, looks each
    known key's rule up in a literal map, and checks the value's JSON type.
    A list value descends into its elements; a value that fails is reported
    once and not searched further. ``path`` is the SQL text of the path prefix.
    """
    fields = [f for f in struct.fields if not (top and f.name == KEY)]
    rules = "map(" + ", ".join(f"{_sql_text(f.name)}, {_sql_text(_rule(f, top))}"
                               for f in fields) + ")"
    x, k, r = f"x{depth}", f"k{depth}", f"r{depth}"
    key_path = f"concat({path}, {x}.key)"
    lists = [f for f in fields if isinstance(f.dataType, T.ArrayType)]
    if lists:
        branches = " ".join(
            f"WHEN {_sql_text(f.name)} THEN "
            f"{_element_failures(f'{x}.value', f.dataType.elementType, key_path, depth + 1)}"
            for f in lists)
        descend = f"CASE {x}.key {branches} END"
    else:
        descend = _NO_FAILURES

    def check(ok: str, expected: str) -> str:
        return f"IF({ok}, {_NO_FAILURES}, {_failure(key_path, expected, k)})"

    not_integer = f"IF({k} = 'integer', 'decimal', {k})"
    in_int_range = (f"try_variant_get({x}.value, '$', 'bigint') "
                    f"BETWEEN {_INT_MIN} AND {_INT_MAX}")
    body = (f"CASE WHEN {k} IS NULL OR {k} = 'null' THEN {_NO_FAILURES} "
            f"WHEN {r} = 'string' THEN {check(_in(k, 'string'), 'string')} "
            f"WHEN {r} = 'busqueda' THEN IF({k} = 'string' OR {_integer_text()}, {_NO_FAILURES}, "
            f"{_failure(key_path, 'string', not_integer)}) "
            f"WHEN {r} = 'raw' THEN {check(_in(k, 'string', 'object'), 'string or object')} "
            f"WHEN {r} = 'int' THEN {check(_in(k, 'integer') + ' AND ' + in_int_range, 'int')} "
            f"WHEN {r} = 'boolean' THEN {check(_in(k, 'boolean'), 'boolean')} "
            f"WHEN {k} <> 'array' THEN {_failure(key_path, 'array', k)} "
            f"ELSE {descend} END")
    typed = _let(json_type_sql(f"{x}.value", f"s{depth}"), k, body)
    present = (f"filter(map_entries(try_variant_get({obj}, '$', 'map<string,variant>')), "
               f"{x} -> map_contains_key({rules}, {x}.key))")
    return (f"flatten(transform({present}, {x} -> "
            f"{_let(f'element_at({rules}, {x}.key)', r, typed)}))")


def _integer_text() -> str:
    return f"coalesce({TEXTS}.busqueda_id RLIKE {_sql_text(_INTEGER)}, false)"


def _in(kind: str, *names: str) -> str:
    return f"{kind} IN ({', '.join(_sql_text(n) for n in names)})"


def _element_failures(value: str, struct: T.StructType, path: str, depth: int) -> str:
    """SQL for every failing value inside the elements of the list ``value``."""
    e, i, t = f"e{depth}", f"i{depth}", f"t{depth}"
    element_path = f"concat({path}, '[', CAST({i} AS STRING), ']')"
    inner = _level_failures(e, struct, f"concat({element_path}, '.')", depth)
    body = (f"CASE WHEN {t} = 'null' THEN {_NO_FAILURES} "
            f"WHEN {t} <> 'object' THEN {_failure(element_path, 'struct', t)} "
            f"ELSE {inner} END")
    return (f"flatten(transform(try_variant_get({value}, '$', 'array<variant>'), "
            f"({e}, {i}) -> {_let(json_type_sql(e, f's{depth}e'), t, body)}))")


def _exact_failures_sql(doc: str) -> str:
    return _level_failures(f"`{doc}`", RECORD_SCHEMA, "''", 0, top=True)


# Allowed variant schemas per field, as regular expressions over the text of
# schema_of_variant. A list's elements merge into one schema per field, so one
# pass over the merged schema of the whole payload covers every element.
_ALLOWED = {
    "string": "(STRING|VOID)[,>]",
    "int": "(BIGINT|VOID)[,>]",
    "boolean": "(BOOLEAN|VOID)[,>]",
    "list": "ARRAY<OBJECT<|(ARRAY<VOID>|VOID)[,>]",
    # numbers are told apart by their text
    "busqueda_id": "(STRING|BIGINT|VOID|DECIMAL\\([0-9]+,[0-9]+\\)|DOUBLE)[,>]",
    "raw_response": "OBJECT<|(STRING|VOID)[,>]",
}


def _field_rules() -> dict[str, str]:
    """Rule name per field name, over every level of the schema."""
    rules: dict[str, str] = {}

    def visit(struct: T.StructType, top: bool) -> None:
        for f in struct.fields:
            if top and f.name == KEY:
                continue
            if top and f.name in ("busqueda_id", "raw_response"):
                rule = f.name
            elif isinstance(f.dataType, T.ArrayType):
                rule = "list"
                visit(f.dataType.elementType, False)
            else:
                rule = _expected_name(f.dataType)
            if rules.setdefault(f.name, rule) != rule:
                raise ValueError(f"field {f.name} has two type rules")
    visit(RECORD_SCHEMA, True)
    return rules


def _violation_pattern() -> str:
    by_rule: dict[str, list[str]] = {}
    for name, rule in _field_rules().items():
        by_rule.setdefault(rule, []).append(name)
    alternatives = [f"(?:{'|'.join(sorted(names))}): (?!{_ALLOWED[rule]})"
                    for rule, names in sorted(by_rule.items())]
    # One shared prefix: at most positions the scan fails on its first character.
    return f"(?:<|, )(?:{'|'.join(alternatives)})"


def _int_ranges_sql(doc: str) -> str:
    """SQL: every int value of the payload (known to be an integer) is within 32 bits."""
    def in_range(x: str) -> str:
        return f"coalesce({x} BETWEEN {_INT_MIN} AND {_INT_MAX}, true)"
    checks = []
    for f in RECORD_SCHEMA.fields:
        if isinstance(f.dataType, T.IntegerType):
            checks.append(in_range(f"try_variant_get(`{doc}`, '$.{f.name}', 'bigint')"))
        elif isinstance(f.dataType, T.ArrayType):
            ints = [e.name for e in f.dataType.elementType.fields
                    if isinstance(e.dataType, T.IntegerType)]
            if not ints:
                continue
            shape = ",".join(f"{n}:bigint" for n in ints)
            cond = " AND ".join(in_range(f"x.{n}") for n in ints)
            checks.append(f"coalesce(forall(try_variant_get(`{doc}`, '$.{f.name}', "
                          f"'array<struct<{shape}>>'), x -> {cond}), true)")
    return " AND ".join(checks)


@functools.lru_cache(maxsize=None)
def record_failures_sql(doc: str) -> str:
    """SQL for all type failures of the payload object in column ``doc``.

    A payload whose merged schema shows only allowed types, and whose integers
    fit 32 bits, has no failures; only other payloads are searched value by
    value, which names every failing value with its path.
    """
    clean = (f"NOT (schema_of_variant(`{doc}`) RLIKE {_sql_text(_violation_pattern())}) "
             f"AND {_int_ranges_sql(doc)} AND ({TEXTS}.busqueda_id IS NULL OR {_integer_text()} "
             f"OR try_variant_get(`{doc}`, '$.busqueda_id', 'variant') IS NULL "
             f"OR schema_of_variant(try_variant_get(`{doc}`, '$.busqueda_id', 'variant')) = 'STRING')")
    return f"CASE WHEN {clean} THEN {_NO_FAILURES} ELSE {_exact_failures_sql(doc)} END"


def record_failures(doc: str) -> Column:
    """Every wrongly typed value of the payload in column ``doc``, as (path, expected, found)."""
    return F.expr(record_failures_sql(doc))


def encode_raw_response(value: Column) -> Column:
    """Stored text of a payload's ``raw_response`` (a variant; SQL NULL when absent).

    Absent gives ``'{}'``, an object its JSON text with keys in order, a string
    itself; null and other types give null. The text comes from the payload's
    ``_texts``.
    """
    return (F.when(value.isNull(), F.lit("{}"))
            .when(json_type(value).isin("string", "object"), F.col(TEXTS)["raw_response"]))


def stringify_busqueda_id(value: Column) -> Column:
    """``busqueda_id`` as text: a string as is, an integer with all its digits, else null."""
    text = F.col(TEXTS)["busqueda_id"]
    return F.when((json_type(value) == "string") | text.rlike(_INTEGER), text)


def record_from_json(doc: Column, key: Column) -> list[Column]:
    """The twelve record columns built from a valid payload object and its ``_texts``.

    ``key`` replaces any key the payload holds. Absent lists become empty
    lists and an absent ``raw_response`` becomes ``'{}'``; an explicit null
    stays null. Fields match by exact name and unknown keys are dropped at
    every level.
    """
    cols = []
    for f in RECORD_SCHEMA.fields:
        if f.name == KEY:
            cols.append(key.alias(KEY))
            continue
        value = field(doc, f.name)
        if f.name in LIST_COLUMNS:
            typed = F.try_variant_get(doc, "$." + f.name, f.dataType.simpleString())
            col = F.when(value.isNull(), F.array().cast(f.dataType)).otherwise(typed)
        elif f.name == "raw_response":
            col = encode_raw_response(value)
        elif f.name == "busqueda_id":
            col = stringify_busqueda_id(value)
        else:
            col = F.try_variant_get(doc, "$." + f.name, f.dataType.simpleString())
        cols.append(col.alias(f.name))
    return cols
