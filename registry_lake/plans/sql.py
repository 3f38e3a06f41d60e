"""The curated table in Spark SQL.

The table is registered as an external Parquet table over the table's
location, so dropping or replacing the definition never deletes data. Caller
SQL is in Spark's dialect: ``inline(asientos)`` or ``LATERAL VIEW
explode(asientos)`` flatten the entries, and arrays index from 0 with ``a[0]``
(or from 1 with ``element_at``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from registry_lake.schema import record_ddl
from registry_lake.session import checkpoint_root
from registry_lake.sources.lake import REGISTRY_RECORDS, Lake

DEFAULT_DATABASE = "registry"
DEFAULT_TABLE = "partidas"

# Per office: rows, distinct ids, entries, pages inside entries and entries
# flagged esSARP. A null list counts 0.
ENTRIES_PER_OFFICE_SQL = """
SELECT oficina_registral,
       count(*) AS records,
       count(DISTINCT partida_registral) AS distinct_ids,
       CAST(sum(IF(asientos IS NULL, 0, size(asientos))) AS BIGINT) AS entries,
       CAST(sum(IF(asientos IS NULL, 0,
                   aggregate(asientos, 0L,
                             (acc, a) -> acc + IF(a.listPag IS NULL, 0, size(a.listPag)))))
            AS BIGINT) AS pages,
       CAST(sum(IF(asientos IS NULL, 0, size(filter(asientos, a -> a.esSARP)))) AS BIGINT)
            AS sarp_entries
FROM {table}
GROUP BY oficina_registral
"""

# A caller query over the nested table: every entry with its pages, flattened.
ENTRY_PAGES_SQL = """
SELECT p.partida_registral, p.oficina_registral, e.pos + 1 AS entry_pos, e.a.codActo,
       e.a.descActo, pg.pagina, pg.nroPagRef
FROM {table} p
LATERAL VIEW posexplode(p.asientos) e AS pos, a
LATERAL VIEW inline(e.a.listPag) pg
"""


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def register_table(spark: SparkSession, location: str, database: str = DEFAULT_DATABASE,
                   table: str = DEFAULT_TABLE, database_location: str | None = None) -> str:
    """Create the database when missing and (re)create an external table over ``location``.

    A previous external definition of the same name is dropped, which keeps its
    files. A managed table of that name is refused, because dropping it would
    delete its data. Returns the qualified table name.
    """
    name = qualified(database, table)
    where = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    if spark.catalog.tableExists(f"{database}.{table}"):
        kind = spark.catalog.getTable(f"{database}.{table}").tableType
        if kind == "MANAGED":
            raise ValueError(f"{name} is a managed table; dropping it would delete its data")
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} ({record_ddl()}) USING parquet "
              f"OPTIONS (compression 'zstd') LOCATION '{location}'")
    return name


def table_columns(spark: SparkSession, name: str) -> DataFrame:
    """The registered table's columns in stored order: position, col_name, data_type."""
    fields = spark.table(name).schema.fields
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    schema = T.StructType([T.StructField("position", T.IntegerType()),
                           T.StructField("col_name", T.StringType()),
                           T.StructField("data_type", T.StringType())])
    return spark.createDataFrame(rows, schema)


def _catalog_location(spark: SparkSession, database: str) -> str:
    return f"{checkpoint_root(spark)}/catalog/{database}.db"


def register_lake_table(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Register the lake's curated table and describe its columns.

    The database folder is placed under the session's shared checkpoint folder.
    """
    location = Lake(spark, lake_dir).path(REGISTRY_RECORDS)
    name = register_table(spark, location,
                          database_location=_catalog_location(spark, DEFAULT_DATABASE))
    return table_columns(spark, name)


def sql_query(spark: SparkSession, lake_dir: str, sql: str = ENTRY_PAGES_SQL) -> DataFrame:
    """Run caller SQL against the registered curated table; the text ``{table}`` names it."""
    location = Lake(spark, lake_dir).path(REGISTRY_RECORDS)
    name = register_table(spark, location,
                          database_location=_catalog_location(spark, DEFAULT_DATABASE))
    return spark.sql(sql.replace("{table}", name))


def sql_entries_per_office(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per office through SQL: records, distinct ids, entries, entry pages, flagged entries."""
    return sql_query(spark, lake_dir, ENTRIES_PER_OFFICE_SQL)

