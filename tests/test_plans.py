"""Physical plans: the work stays on the JVM and filters and pruning reach the scan."""

import re

import pytest
from pyspark.sql import functions as F

from registry_lake.operators import ingest, layout, quality, status
from registry_lake.operators import saves as S
from registry_lake.plans import reports
from registry_lake.schema import KEY, RECORD_SCHEMA_NULLABLE
from registry_lake.sources.index import read_index, write_index
from registry_lake.sources.lake import Lake

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas",
                "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["read_legacy_metadata", "latest_saves", "record_complete",
                                  "completeness_report", "field_type_census", "lookup_records"])
def test_no_python_stage(spark, data_dir, name):
    plan = _plan(getattr(reports, name)(spark, f"{data_dir}/sf0.01"))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_key_filter_reaches_the_scan(spark, data_dir):
    index = Lake(spark, f"{data_dir}/sf0.01").index
    plan = _plan(index.where(F.col(KEY) == "00000007"))
    assert "PushedFilters: [IsNotNull(partida_registral), EqualTo(partida_registral,00000007)]" in plan


def test_nested_fields_are_pruned(spark, data_dir):
    plan = _plan(reports.explode_asientos(spark, f"{data_dir}/sf0.01"))
    schema = plan[plan.index("ReadSchema: "):].split("\n")[0]
    assert "fichas" not in schema and "folios" not in schema and "raw_response" not in schema
    assert "codActo" in schema and "aaTitu" not in schema


def test_upsert_leaves_the_rows_of_other_keys_where_they_are(spark, data_dir):
    lake = Lake(spark, f"{data_dir}/sf0.01")
    plans = [_plan(S.upsert_records(lake.index, lake.saves.limit(n))) for n in (1, 1000)]
    # rows whose bit is clear come straight from the table's scan, past the broadcast bitmap
    stays = plans[0][plans[0].index("Union"):]
    stays = stays[:stays.index("FileScan parquet")]
    assert "BroadcastHashJoin" in stays and "Exchange" not in stays
    few, many = ([re.match(r"[ :+*-]*(\(\d+\) )?\w+", line)[0] for line in plan.split("\n") if line] for plan in plans)
    assert few == many


def test_the_type_census_shuffles_no_file_keys(spark, data_dir):
    plan = _plan(quality.field_type_census(Lake(spark, f"{data_dir}/sf0.01").metadata_files))
    shuffles = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 1 and "key" not in shuffles[0]


def test_every_file_of_the_curated_table_holds_one_range_of_keys(spark, scratch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(f"{i * 7919 % 1000:08d}",) + (None,) * 11 for i in range(1000)]
    write_index(spark.createDataFrame(rows, RECORD_SCHEMA_NULLABLE).repartition(5), f"{scratch}/table")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = read_index(spark, f"{scratch}/table").groupBy(F.input_file_name()).agg(F.min(KEY), F.max(KEY))
    ranges = sorted((low, high) for _, low, high in files.collect())
    assert len(ranges) > 1 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_the_prefixes_of_outputs_reach_the_scan(spark, data_dir):
    plan = _plan(status.output_objects(Lake(spark, f"{data_dir}/sf0.01").inventory))
    assert "StringStartsWith(key,linked/)" in plan


def test_compared_records_are_not_broadcast(spark, data_dir):
    plan = re.sub(r"#\d+", "", _plan(reports.record_drift(spark, f"{data_dir}/sf0.01")))
    assert f"SortMergeJoin [{KEY}], [{KEY}], Inner" in plan


def test_metadata_of_given_folders_is_not_shuffled_before_it_is_parsed(spark, data_dir):
    lake = Lake(spark, f"{data_dir}/sf0.01")
    folders = layout.legacy_folders(lake.inventory).where(F.col(KEY) < "002")
    found = ingest.ingest_legacy(lake.inventory, lake.metadata_files, folders=folders)
    assert "LeftSemi" not in _plan(found)
    assert sorted(found.select(KEY).collect()) == sorted(folders.collect())


def _shuffled_columns(node) -> set[str]:
    own = {c.split("#")[0] for c in node.output().mkString(",").split(",")} if node.nodeName() == "Exchange" else set()
    children = node.children()
    return own.union(*(_shuffled_columns(children.apply(i)) for i in range(children.size())))


def test_records_of_given_folders_are_not_shuffled(spark, data_dir):
    lake = Lake(spark, f"{data_dir}/sf0.01")
    large = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in large}
    try:
        for name, value in large.items():
            spark.conf.set(name, value)
        found = ingest.ingest_legacy(lake.inventory, lake.metadata_files,
                                     folders=layout.legacy_folders(lake.inventory))
        shuffled = _shuffled_columns(found._jdf.queryExecution().executedPlan())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert KEY in shuffled and "asientos" not in shuffled


@pytest.mark.parametrize("most_others", [0, 100])
def test_given_folders_get_the_rows_of_a_whole_ingest(spark, monkeypatch, most_others):
    monkeypatch.setattr(ingest, "MOST_OTHERS", most_others)
    # as if the metadata of every other folder passed by chance
    monkeypatch.setattr(ingest, "may_match", lambda df, *_: df)
    bodies = [("A", b'{"total_pages": 3}'), ("A", b'{"total_pages": 4}'), ("B", b"{bad"), ("C", b"{}"),
              ("D", None), ("unlisted", b"{}")]
    metadata = spark.createDataFrame([(f"{f}/metadata.json", b) for f, b in bodies], "key string, body binary")
    inventory = spark.createDataFrame([(f"{f}/notes.txt",) for f in "ABCDE"], "key string")
    folders = spark.createDataFrame([(f,) for f in "ABDE"], f"{KEY} string")

    def rows(df):
        return sorted(map(str, df.collect()))
    found = ingest.ingest_legacy(inventory, metadata, folders=folders)
    assert rows(found) == rows(ingest.ingest_legacy(inventory, metadata).where(F.col(KEY) != "C"))
    assert sorted((r[KEY], r.total_pages, r.reason) for r in found.collect() if r[KEY] != "A") == [
        ("B", None, "malformed"), ("D", None, "unreadable"), ("E", None, "missing")]
