"""The streaming upsert over several micro-batches, stopped and restarted.

The save feed of the sf0.01 lake is cut into files in arrival order; the
stream reads one file per micro-batch.
"""

import os

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from registry_lake.operators import saves as S
from registry_lake.sources.index import present_lists
from registry_lake.sources.lake import Lake
from registry_lake.streaming.upsert import (
    current_table, quarantine, read_feed, start_streaming_upsert)


def _rows(df):
    return sorted((tuple(r) for r in present_lists(df).collect()), key=repr)


def _write_parts(feed, folder, parts):
    ordered = feed.withColumn("_part", F.ntile(parts).over(Window.orderBy("received_at", "seq")))
    for i in range(1, parts + 1):
        (ordered.where(F.col("_part") == i).drop("_part").coalesce(1)
         .write.parquet(os.path.join(folder, f"part-{i:02d}")))
    return [os.path.join(folder, f"part-{i:02d}") for i in range(1, parts + 1)]


def _run(spark, feed_dir, schema, index, root, compact_every):
    stream = read_feed(spark, feed_dir, schema, batch_bytes=1)
    query = start_streaming_upsert(spark, stream, index, f"{root}/table", f"{root}/checkpoint",
                                   compact_every=compact_every)
    query.awaitTermination()
    query.stop()


def _move_in(part, feed_dir):
    for name in os.listdir(part):
        if name.endswith(".parquet"):
            os.replace(os.path.join(part, name), os.path.join(feed_dir, os.path.basename(part) + ".parquet"))


@pytest.mark.parametrize("compact_every", [2, 20])
def test_restarts_give_the_batch_result(spark, data_dir, scratch, compact_every):
    lake = Lake(spark, f"{data_dir}/sf0.01")
    feed, index = lake.saves, lake.index
    parts = _write_parts(feed, os.path.join(scratch, "parts"), 4)
    feed_dir = os.path.join(scratch, "feed")
    os.makedirs(feed_dir)
    root = os.path.join(scratch, "run")

    for part in parts[:2]:
        _move_in(part, feed_dir)
    _run(spark, feed_dir, feed.schema, index, root, compact_every)
    for part in parts[2:]:
        _move_in(part, feed_dir)
    _run(spark, feed_dir, feed.schema, index, root, compact_every)

    # forget the last commit: the restart replays that micro-batch
    commits = os.path.join(root, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    _run(spark, feed_dir, feed.schema, index, root, compact_every)

    expected = S.upsert_records(index, feed)
    assert _rows(current_table(spark, f"{root}/table", index)) == _rows(expected)
    if compact_every == 2:
        assert sorted(os.listdir(os.path.join(root, "table", "snapshots"))) == ["1", "3"]
    quarantined = sorted(r.seq for r in quarantine(spark, f"{root}/table").collect())
    assert quarantined == sorted(r.seq for r in S.save_rejects(feed).collect())
