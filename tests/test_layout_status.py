"""Key layout, reconciliation and freshness on small made-up listings."""

import datetime as dt

from pyspark.sql import functions as F

from registry_lake.operators import layout, status

UTC = dt.timezone.utc
AS_OF = dt.datetime(2025, 1, 1, tzinfo=UTC)


def _inventory(spark, keys, when=AS_OF):
    rows = [(k, 1, when) for k in keys]
    return spark.createDataFrame(rows, "key string, size bigint, last_modified timestamp")


def test_legacy_folders_skip_reserved_and_root_files(spark):
    inv = _inventory(spark, ["40817P-/metadata.json", "runs/run1/x", "55126P-/a.pdf",
                             "linked/linked_ocr_1.json", "athena-results/q.csv", "README.txt",
                             "tmp/", "/odd"])
    got = {r[0] for r in layout.legacy_folders(inv).collect()}
    assert got == {"40817P-", "55126P-", "tmp"}


def test_limit_follows_listing_byte_order(spark):
    inv = _inventory(spark, ["40817P/a", "40817P-/a", "00001/a"])
    got = [tuple(r) for r in layout.limit_folders(layout.legacy_folders(inv), 2).collect()]
    assert got == [(1, "00001"), (2, "40817P-")]


def test_cleanup_plan_never_crosses_folders(spark):
    inv = _inventory(spark, ["123/a.pdf", "1234/b.pdf", "1234/scans/p1.png", "documents/x.pdf"])
    plan = {(r.key, r.partida_registral) for r in layout.cleanup_plan(inv).collect()}
    assert plan == {("123/a.pdf", "123"), ("1234/b.pdf", "1234"), ("1234/scans/p1.png", "1234")}


def test_document_ids_only_from_exact_names(spark):
    inv = _inventory(spark, ["documents/partida_1.pdf", "documents/partida_2.PDF",
                             "documents/archive/partida_3.pdf", "documents/partida_4tmp.pdf.part",
                             "documents/partida_P-5.pdf"])
    assert {r[0] for r in layout.document_ids(inv).collect()} == {"1", "P-5"}


def test_freshness_bound_is_inclusive_to_the_microsecond(spark):
    ttl = 172_800
    edge = AS_OF - dt.timedelta(seconds=ttl)
    rows = [("edge", edge), ("over", edge - dt.timedelta(microseconds=1)),
            ("future", AS_OF + dt.timedelta(days=1))]
    inv = spark.createDataFrame([(k, 1, t) for k, t in rows],
                                "key string, size bigint, last_modified timestamp")
    got = {r.key: r.fresh for r in status.fresh_objects(inv, AS_OF, ttl).collect()}
    assert got == {"edge": True, "over": False, "future": True}


def test_recent_outputs_per_request(spark):
    inv = _inventory(spark, ["linked/linked_ocr_A.json", "ocr/ocr_ocr_B.json"],
                     AS_OF - dt.timedelta(days=1))
    requests = spark.createDataFrame(
        [(1, "A", "linked", None), (2, "A", "LINKED", None), (3, "B", "ocr", 0),
         (4, None, "ocr", None), (5, "C", "ocr", None), (6, "A", None, 86_400)],
        "request_id bigint, partida_registral string, output_prefix string, ttl_seconds bigint")
    got = {r.request_id: r.fresh for r in status.recent_outputs(requests, inv, AS_OF).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False, 5: False, 6: False}
    linked = {r.request_id: r.fresh
              for r in status.recent_linked_outputs(requests, inv, AS_OF).collect()}
    assert linked == {1: None, 2: None, 3: False, 4: None, 5: None, 6: True}


def test_metadata_exists_on_empty_index(spark):
    requests = spark.createDataFrame([(1, "A"), (2, None)], "request_id bigint, partida_registral string")
    index = spark.createDataFrame([], "partida_registral string")
    got = status.metadata_exists(requests, index).select("has_metadata").collect()
    assert [r[0] for r in got] == [False, False]
    assert status.metadata_exists(requests, index).where(F.col("has_metadata")).count() == 0


def test_limits_rank_over_many_partitions(spark):
    # made-up folder names
    names = [f"{i:05d}" for i in range(0, 400, 3)] + ["40817P", "40817P-"]
    inv = _inventory(spark, [f"{n}/a" for n in names])
    folders = layout.legacy_folders(inv).repartition(5)
    everything = sorted(tuple(r) for r in layout.limit_folders(folders, 1000).collect())
    assert sorted(tuple(r) for r in layout.limit_folders(folders, 100).collect()) == everything[:100]
    assert [r[0] for r in everything] == list(range(1, len(names) + 1))
    assert [r[1] for r in everything] == sorted(names, key=lambda n: (n + "/").encode())
