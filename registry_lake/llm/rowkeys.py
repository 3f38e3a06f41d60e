"""Telling rows apart where document ids repeat or are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from registry_lake.operators.keysets import unused_name
from registry_lake.operators.layout import rank_in_order


def with_row_key(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, str]:
    """``docs`` and the name of a column with another whole number in every row.

    It is ``id_col`` if ids are whole numbers, distinct, and none is null. Else
    it is a new column that numbers the rows by id, null first, and then by text.
    """
    if isinstance(docs.schema[id_col].dataType, IntegralType):
        unclear = docs.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n")) \
            .where(F.col(id_col).isNull() | (F.col("_n") > 1))
        if unclear.isEmpty():
            return docs, id_col
    key = unused_name("_row", docs)
    rows = docs.select(F.struct(*docs.columns).alias("_doc"),
                       F.struct(F.col(id_col), F.xxhash64(text_col)).alias("_order"))
    return rank_in_order(rows, "_order").select("_doc.*", F.col("rank").alias(key)), key
