"""Intermediate tables of one job, kept in the folder all executors share.

Writing a step and reading it back cuts its lineage: a lost executor costs the
tasks it ran, not the whole job, and later steps see the step's true size, so
the optimizer can choose between broadcasting and shuffling it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from registry_lake.session import checkpoint_root

# Rows of text per Arrow batch: about 4 MB of typical documents.
TEXT_ROWS_PER_BATCH = 1000


class Scratch:
    """A fresh folder under the checkpoint folder that holds one job's steps."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex}"
        self._made: dict[str, str] = {}
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXT_ROWS_PER_BATCH))

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Writes ``df`` and returns it as read back from the shared folder."""
        path = f"{self.root}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        self._made[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Removes steps that this object wrote and no later step reads."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self._made.pop(name))
            path.getFileSystem(conf).delete(path, True)
