"""Object store I/O, migration, verification and cleanup on a real folder tree.

The tree is made up for the test: a few legacy folders with metadata files and
PDF bytes, plus reserved areas.
"""

import json
import os

import pyarrow as pa

from registry_lake.plans import migration
from registry_lake.sources.index import read_index

FULL = {"partida_registral": "IGNORED", "busqueda_id": 7, "oficina_registral": "LIMA",
        "total_pages": 3, "asientos": [], "raw_response": {"foo": "bar"}}


def _tree(root):
    files = {
        "00708079/metadata.json": json.dumps(FULL).encode(),
        "00708079/partida_00708079.pdf": b"%PDF-1.4 one",
        "00708079/_note.txt": b"",
        "40817P-/metadata.json": b"{bad",
        "40817P-/partida_40817P-.pdf": b"%PDF-1.4 two",
        "AAA/notes.txt": b"no metadata here",
        "runs/run1/log.txt": b"x",
        "curated/old.parquet": b"x",
    }
    for key, data in files.items():
        path = os.path.join(root, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)
    os.makedirs(os.path.join(root, "tmp"))
    return files


def test_command_line_exit_status(spark, data_dir, scratch):
    from registry_lake.plans import cli

    lake = f"{data_dir}/sf0.001"
    # sf0.001 has legacy folders missing from the curated table, so the gate fails
    assert cli.main(["verify", "--lake", lake]) == 1
    assert cli.main(["validate", "--lake", lake, "--strict",
                     "--output-dir", os.path.join(scratch, "report")]) == 1
    assert spark.read.parquet(os.path.join(scratch, "report")).count() > 0


def test_command_line_stream_resumes(spark, data_dir, scratch):
    from registry_lake.plans import cli

    lake = f"{data_dir}/sf0.001"
    run_dir = os.path.join(scratch, "stream")
    assert cli.main(["stream", "--lake", lake, "--run-dir", run_dir]) == 0
    deltas = sorted(os.listdir(os.path.join(run_dir, "table", "deltas")))
    # a second run over the same feed finds nothing new and writes no delta
    assert cli.main(["stream", "--lake", lake, "--run-dir", run_dir]) == 0
    assert sorted(os.listdir(os.path.join(run_dir, "table", "deltas"))) == deltas


def _target(descriptor):
    try:
        return os.readlink(f"/proc/self/fd/{descriptor}")
    except FileNotFoundError:
        return None
