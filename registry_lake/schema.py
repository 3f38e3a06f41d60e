"""The curated record schema, declared once.

A registry record (a *partida*) is one row of twelve columns. Three of them are
lists of structs (entries, record cards and ledger leaves), and entries and
cards carry a second level of nesting, the page list ``listPag``. Everything is
nullable except the key. The SQL DDL is derived from this one ``StructType``.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "partida_registral"

PAGE = T.StructType([
    T.StructField("pagina", T.StringType()),
    T.StructField("nroPagRef", T.StringType()),
])

# Entry (asiento) fields in stored order. ``nroPagTotalAiento`` keeps the
# spelling of the stored field name.
ASIENTO = T.StructType([
    T.StructField("codActo", T.StringType()),
    T.StructField("codRubro", T.StringType()),
    T.StructField("aaTitu", T.StringType()),
    T.StructField("numTitu", T.StringType()),
    T.StructField("descActo", T.StringType()),
    T.StructField("nsAsiento", T.StringType()),
    T.StructField("nsAsiePlaca", T.StringType()),
    T.StructField("numPlaca", T.StringType()),
    T.StructField("fgExonPub", T.StringType()),
    T.StructField("fgExonJud", T.StringType()),
    T.StructField("numPag", T.IntegerType()),
    T.StructField("idImgAsiento", T.IntegerType()),
    T.StructField("letraRubro", T.StringType()),
    T.StructField("nombreRubro", T.StringType()),
    T.StructField("fechaInscripcion", T.StringType()),
    T.StructField("numRef", T.StringType()),
    T.StructField("numPagRef", T.StringType()),
    T.StructField("listPag", T.ArrayType(PAGE)),
    T.StructField("nroPagTotalAiento", T.StringType()),
    T.StructField("refNumPart", T.StringType()),
    T.StructField("oficRegId", T.StringType()),
    T.StructField("regPubId", T.StringType()),
    T.StructField("areaRegId", T.StringType()),
    T.StructField("numPartida", T.StringType()),
    T.StructField("esSARP", T.BooleanType()),
])

# Record card (ficha) fields in stored order.
FICHA = T.StructType([
    T.StructField("numFicha", T.StringType()),
    T.StructField("fichaBis", T.StringType()),
    T.StructField("idImgFicha", T.IntegerType()),
    T.StructField("numPag", T.IntegerType()),
    T.StructField("listPag", T.ArrayType(PAGE)),
])

# Ledger leaf (folio) fields in stored order.
FOLIO = T.StructType([
    T.StructField("nuFoja", T.StringType()),
    T.StructField("nuTomo", T.StringType()),
    T.StructField("idImgFolio", T.IntegerType()),
    T.StructField("nsCade", T.IntegerType()),
    T.StructField("nroPagRef", T.StringType()),
])

RECORD_SCHEMA = T.StructType([
    T.StructField(KEY, T.StringType(), nullable=False),
    T.StructField("busqueda_id", T.StringType()),
    T.StructField("oficina_registral", T.StringType()),
    T.StructField("area_registral", T.StringType()),
    T.StructField("total_pages", T.IntegerType()),
    T.StructField("asientos", T.ArrayType(ASIENTO)),
    T.StructField("fichas", T.ArrayType(FICHA)),
    T.StructField("folios", T.ArrayType(FOLIO)),
    T.StructField("raw_response", T.StringType()),
    T.StructField("scraped_at", T.StringType()),
    T.StructField("is_sarp", T.BooleanType()),
    T.StructField("sarp_source", T.StringType()),
])

RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]
LIST_COLUMNS = ["asientos", "fichas", "folios"]
NESTED_TYPES = {"asientos": ASIENTO, "fichas": FICHA, "folios": FOLIO}

# Same columns, all nullable: the shape of rows read back from Parquet.
RECORD_SCHEMA_NULLABLE = T.StructType(
    [T.StructField(f.name, f.dataType, True) for f in RECORD_SCHEMA.fields])


def record_ddl() -> str:
    """Column list of the record table in Spark's DDL form."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in RECORD_SCHEMA.fields)
