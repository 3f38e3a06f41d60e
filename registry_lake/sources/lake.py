"""The lake's tables, read from one folder of Parquet tables.

A lake folder holds one Parquet table per name: the bucket listing
(``bucket_objects``), the bodies of legacy metadata files (``metadata_files``),
the curated record table (``registry_records``), the feed of record saves
(``record_saves``), lookup requests (``lookup_requests``) and PDF uploads
(``document_uploads``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from registry_lake.sources.index import read_index

BUCKET_OBJECTS = "bucket_objects"
METADATA_FILES = "metadata_files"
REGISTRY_RECORDS = "registry_records"
RECORD_SAVES = "record_saves"
LOOKUP_REQUESTS = "lookup_requests"
DOCUMENT_UPLOADS = "document_uploads"


def table_path(lake_dir: str, name: str) -> str:
    return f"{lake_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    if name == REGISTRY_RECORDS:
        return read_index(spark, table_path(lake_dir, name))
    return spark.read.parquet(table_path(lake_dir, name))


class Lake:
    """Accessors for the tables of one lake folder."""

    def __init__(self, spark: SparkSession, lake_dir: str):
        self.spark = spark
        self.lake_dir = lake_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.lake_dir, name)

    def path(self, name: str) -> str:
        return table_path(self.lake_dir, name)

    @property
    def inventory(self) -> DataFrame:
        """The bucket listing: key, size, last_modified, content_type, storage_class."""
        return self.table(BUCKET_OBJECTS)

    @property
    def metadata_files(self) -> DataFrame:
        return self.table(METADATA_FILES)

    @property
    def index(self) -> DataFrame:
        return self.table(REGISTRY_RECORDS)

    @property
    def saves(self) -> DataFrame:
        return self.table(RECORD_SAVES)

    @property
    def requests(self) -> DataFrame:
        return self.table(LOOKUP_REQUESTS)

    @property
    def uploads(self) -> DataFrame:
        return self.table(DOCUMENT_UPLOADS)
