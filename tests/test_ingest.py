"""Loading jobs against plain-Python references and on hand-made files."""

from __future__ import annotations

import os
import random
import subprocess
import sys
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute
from visitlens.plans import ingest


def _rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


LARGE_FILE = """
from pyspark.sql import SparkSession, functions as F
from visitlens.sources import drop_files

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
record = "concat('{\\"session_id\\":\\"s', i, '\\",\\"utm_source\\":\\"', repeat('x', 1000), '\\"}')"
records = F.expr(f"array_join(transform(sequence(1, 200000), i -> {record}), ',')")
body = F.concat(F.lit('{"sessions":['), records, F.lit("]}")).alias("body")
files = spark.range(1).select(F.lit("d/large.json").alias("file_name"), F.current_timestamp().alias("arrived_at"), body)
found = drop_files.aligned_records(files, "session").agg(F.count("session_id"), F.max("position"), F.min(F.length("utm_source")))
print("found", *found.first())
"""


def test_a_very_large_drop_file_loads():
    """A body of 200 MB made up for the test, more than one variant holds; it needs a larger heap than the other tests."""
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": "--driver-memory 8g pyspark-shell", "PYTHONPATH": os.pathsep.join(filter(None, sys.path))}
    out = subprocess.run([sys.executable, "-c", LARGE_FILE], env=env, capture_output=True, text=True, check=True).stdout
    assert "found 200000 199999 1000" in out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_insert_modes_match_sequential_reference(spark, sf001, odd, which):
    folder = sf001 if which == "sf0.01" else odd
    files = _rows(folder, "drop_files")
    stored = {r["session_id"] for r in _rows(folder, "ga_sessions")}
    expected = brute.insert_ignore(files, stored)
    got = {r.session_id: r.file_name for r in ingest.insert_ignore_sessions(spark, folder).collect()}
    assert got == expected
    strict = {r.file_name: (r.accepted, r.conflicts) for r in ingest.insert_strict_sessions(spark, folder).collect()}
    assert strict == brute.insert_strict(files, stored)


@pytest.mark.parametrize("at_once", [200_000, 3])
def test_strict_mode_takes_files_one_after_the_other(spark, monkeypatch, at_once):
    monkeypatch.setattr(ingest, "DECIDED_AT_ONCE", at_once)
    rng = random.Random(8)
    files = [(f"f{i:02}", rng.randrange(9), {f"k{rng.randrange(25)}" for _ in range(rng.randint(1, 3))}) for i in range(25)]
    taken, refused = set(), set()
    for name, _, keys in sorted(files, key=lambda f: (f[1], f[0])):
        if taken & keys:
            refused.add(name)
        else:
            taken |= keys
    rows = [(key, name, at) for name, at, keys in files for key in keys]
    found = ingest.refused_files(spark.createDataFrame(rows, "session_id string, file_name string, arrived_at int"))
    assert sorted(r.file_name for r in found.collect()) == sorted(refused)


def test_strict_mode_decides_a_long_chain_of_files(spark):
    """Every file repeats a key of the one before it, so every other one is refused."""
    rows = [(f"k{i + j}", f"f{i:04}", i) for i in range(1000) for j in (0, 1)]
    found = ingest.refused_files(spark.createDataFrame(rows, "session_id string, file_name string, arrived_at int"))
    assert sorted(r.file_name for r in found.collect()) == [f"f{i:04}" for i in range(1, 1000, 2)]
