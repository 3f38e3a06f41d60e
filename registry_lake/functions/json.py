"""Strict JSON parsing and JSON type tests as Column expressions.

The parser's options reject single quotes, control characters in strings,
leading zeros and NaN, as strict JSON does, and lift its limits on the length
of strings and numbers. Values nested deeper than ``MAX_DEPTH`` count as
malformed, which keeps the parser's recursion within a thread's stack. To
demand exactly one value with only white space
around it, the text is parsed inside a two-element array whose second element
is a fixed marker string: the parse succeeds with the marker in second place
and nothing after it only when the text itself is one complete value.

A repeated key keeps its last value. Spark rejects such payloads unless the
session says otherwise: call :func:`keep_last_of_repeated_keys` first.
"""

from __future__ import annotations

import json
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

# A marker no real document contains; it closes the array the text is parsed in.
_END_MARKER = "registry-lake:end-of-json:5f0c2a9e4b7d4c1f8e3a6b2d9c0e1f47"

MAX_DEPTH = 5_000

_STRICT = {
    "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
    "maxStringLen": str(2 ** 31 - 1), "maxNumLen": str(2 ** 31 - 1),
    "maxNestingDepth": str(MAX_DEPTH),
}

_WHITESPACE = "[\\t\\n\\r ]"

_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def keep_last_of_repeated_keys(spark: SparkSession) -> None:
    """Lets this session's JSON parser take a repeated key as its last value."""
    spark.conf.set(_DUPLICATE_KEYS_CONF, "true")


def wrap_for_strict_parse(text: Column) -> Column:
    """The text parsed inside ``[text, marker]``; feed the result to :func:`unwrap_strict`."""
    wrapped = F.concat(F.lit("["), text, F.lit(f',"{_END_MARKER}"]'))
    return F.from_json(wrapped, "variant", _STRICT)


def texts_of(text: Column, *names: str) -> Column:
    """Struct of top-level values as text: strings unquoted, others as JSON, keys in order.

    A variant sorts the keys of objects and keeps 38 digits of a number; this
    text has all of them. Absent keys and nulls are null.
    """
    return F.from_json(text, ", ".join(f"{name} string" for name in names), _STRICT)


def unwrap_strict(wrapped: Column) -> Column:
    """The value parsed by :func:`wrap_for_strict_parse` when the text was exactly one value."""
    complete = ((F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END_MARKER))
                & F.try_variant_get(wrapped, "$[2]", "variant").isNull())
    return F.when(complete, F.variant_get(wrapped, "$[0]", "variant"))


def strict_json(text: Column) -> Column:
    """The text as a variant when it is exactly one strict JSON value, else null."""
    return let(wrap_for_strict_parse(text), unwrap_strict)


def starts_object(text: Column) -> Column:
    """True when the first character after white space is ``{``."""
    return text.rlike(f"^{_WHITESPACE}*\\{{")


def strict_json_object(text: Column) -> Column:
    """The text as a variant when it is exactly one strict JSON object, else null."""
    return F.when(starts_object(text), strict_json(text))


def let(value: Column, body) -> Column:
    """``body(v)`` with ``v`` bound to ``value``, evaluated once.

    Spark removes repeated subexpressions in generated code but not inside
    lambda functions; binding through a one-element ``transform`` keeps an
    expensive value from being recomputed by each use.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


_DECIMAL_INTEGER = "^DECIMAL\\\\((19|[2-9][0-9]|[1-9][0-9]{2,}),0\\\\)$"


def json_type_sql(value: str, var: str = "s") -> str:
    """SQL for the JSON type of a variant; see :func:`json_type`."""
    s = var
    case = (f"CASE WHEN {s} IS NULL THEN CAST(NULL AS STRING) "
            f"WHEN {s} = 'STRING' THEN 'string' "
            f"WHEN {s} IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT') THEN 'integer' "
            f"WHEN {s} = 'BOOLEAN' THEN 'boolean' "
            f"WHEN {s} = 'VOID' THEN 'null' "
            f"WHEN startswith({s}, 'OBJECT') THEN 'object' "
            f"WHEN startswith({s}, 'ARRAY') THEN 'array' "
            f"WHEN {s} RLIKE '{_DECIMAL_INTEGER}' THEN 'integer' "
            f"ELSE 'decimal' END")
    return f"element_at(transform(array(schema_of_variant({value})), {s} -> {case}), 1)"


def json_type(value) -> Column:
    """JSON type of a variant: string, integer, decimal, boolean, null, object or array.

    ``integer`` is a number written without fraction or exponent. The variant
    parser keeps integers that fit 64 bits as BIGINT and wider ones as
    DECIMAL(p,0) with p of 19 or more; a written fraction of zeros such as
    ``3.0`` becomes a narrower DECIMAL(p,0), which is a decimal here. SQL NULL
    (an absent key) gives null. Takes a column name or a Column.
    """
    if isinstance(value, str):
        return F.expr(json_type_sql(f"`{value}`"))
    return let(F.schema_of_variant(value), _type_of_schema_col)


def _type_of_schema_col(schema: Column) -> Column:
    return (F.when(schema.isNull(), F.lit(None).cast("string"))
            .when(schema == "STRING", "string")
            .when(schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "integer")
            .when(schema == "BOOLEAN", "boolean")
            .when(schema == "VOID", "null")
            .when(schema.startswith("OBJECT"), "object")
            .when(schema.startswith("ARRAY"), "array")
            .when(schema.rlike(_DECIMAL_INTEGER.replace("\\\\", "\\")), "integer")
            .otherwise("decimal"))


def field(value: Column, name: str) -> Column:
    """The value of key ``name`` of a variant object; SQL NULL when the key is absent."""
    return F.try_variant_get(value, "$." + _path_step(name), "variant")


def _path_step(name: str) -> str:
    if name.replace("_", "a").isalnum():
        return name
    return "['" + name.replace("'", "\\'") + "']"


def _number(text: str) -> tuple[Decimal]:
    """A number by its exact value; the tuple tells it from a boolean."""
    return (Decimal(text),)


def _not_json(text: str):
    raise ValueError(f"not JSON: {text}")


def _same_json(a: str | None, b: str | None) -> bool:
    if a is None or b is None:
        return a is b
    try:
        first, second = (json.loads(text, parse_int=_number, parse_float=_number,
                                    parse_constant=_not_json) for text in (a, b))
        return first == second
    except (ValueError, ArithmeticError, RecursionError):
        return a == b


@F.pandas_udf(BooleanType())
def same_json(a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether two texts hold equal JSON values; texts that are not JSON are compared as they are.

    Key order, spacing and escapes do not matter, numbers count by value and a
    repeated key has its last value. Nulls equal each other only.
    """
    return pd.Series([_same_json(*pair) for pair in zip(a, b)], dtype=bool)
