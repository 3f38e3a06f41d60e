"""The reports return what their SQL states, compared in DuckDB over the same tables."""

import collections
import datetime as dt

import duckdb
import pytest

from registry_lake.plans import jobs, reports
from registry_lake.plans.reports_sql import REPORTS_SQL

TABLES = ["bucket_objects", "metadata_files", "registry_records", "record_saves",
          "lookup_requests", "document_uploads"]

# Reports whose function has another name than their SQL.
FUNCTIONS = {"document_key": reports.document_keys, "output_key": reports.output_keys,
             "object_uri": reports.object_uri_listing}


def _plain(value):
    if isinstance(value, dt.datetime) and value.tzinfo:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (bytearray, memoryview)):
        return bytes(value)
    return value


def _counted(rows):
    return collections.Counter(tuple(_plain(v) for v in r) for r in rows)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/sf0.01/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(REPORTS_SQL))
def test_report_equals_its_sql(spark, data_dir, duck, name):
    report = FUNCTIONS.get(name) or getattr(reports, name, None) or getattr(jobs, name)
    got = report(spark, f"{data_dir}/sf0.01").collect()
    assert _counted(got) == _counted(duck.execute(REPORTS_SQL[name]).fetchall())
