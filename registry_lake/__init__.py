"""Spark-native curation and querying of nested property-registry records.

The package turns loose JSON into a fixed nested Parquet schema, upserts and
looks up records in bulk, reports which records lack a document or a fresh
derived output, profiles and validates the data, migrates a folder-per-record
bucket layout and reconciles it before cleanup, and exposes the table to SQL.
Every operation is a DataFrame transformation; side effects on the object store
run inside Spark tasks and report a status table.
"""

from registry_lake.schema import KEY, RECORD_COLUMNS, RECORD_SCHEMA

__all__ = ["KEY", "RECORD_COLUMNS", "RECORD_SCHEMA"]
