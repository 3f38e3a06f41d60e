"""Reading and writing the curated record table.

The table is a directory of ZSTD-compressed Parquet files. Every write goes to a
new directory: overwriting the directory a plan is reading would destroy its
input, so callers write a new version and point readers at it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.schema import KEY, RECORD_COLUMNS, RECORD_SCHEMA_NULLABLE


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The curated table as stored; a location with no table gives zero rows, full schema."""
    try:
        return spark.read.schema(RECORD_SCHEMA_NULLABLE).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], RECORD_SCHEMA_NULLABLE)
        raise


def index_keys(spark: SparkSession, path: str) -> DataFrame:
    """Distinct record ids, reading only the key column; a missing table is an error."""
    return spark.read.parquet(path).select(KEY).distinct()


def write_index(records: DataFrame, path: str) -> str:
    """Write records as the curated table (ZSTD Parquet) into a new directory.

    Refuses a directory that already holds files. Every file holds one range of
    keys, in order, so the statistics of files and row groups lead a lookup of
    one key to the file, or the two, that can hold it. Parent folders are
    created as needed.
    """
    records.select(*RECORD_COLUMNS).repartitionByRange(KEY).sortWithinPartitions(KEY) \
        .write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return path


def present_lists(df: DataFrame) -> DataFrame:
    """The three list columns as JSON text with every nested field written, nulls included."""
    cols = []
    for name in df.columns:
        if name in ("asientos", "fichas", "folios"):
            cols.append(F.to_json(F.col(name), {"ignoreNullFields": "false"}).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)
