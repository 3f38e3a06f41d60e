"""Migrating and cleaning up a bucket of which only the root is known.

The bucket is a small folder tree made up for the test.
"""

import os

import pytest

from registry_lake.plans import cli


def _put(root, **files):
    for key, data in files.items():
        path = os.path.join(root, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)


def _files(root):
    return {os.path.relpath(os.path.join(folder, f), root) for folder, _, names in os.walk(root)
            for f in names if not os.path.relpath(folder, root).startswith("curated")}


def test_verify_command_fails_when_a_check_fails(spark, scratch):
    _put(scratch, **{"A/metadata.json": b"{}"})
    assert cli.main(["migrate", "--store", scratch]) == 0
    assert cli.main(["verify", "--store", scratch, "--delete"]) == 1
    assert _files(scratch) == {"A/metadata.json"}
