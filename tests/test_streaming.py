"""Streams: exactly-once loading of a drop folder and live hit counts, across restarts."""

from __future__ import annotations

import os
import threading
import time

import pytest
from pyspark.sql import functions as F

from visitlens.config import SegmentLists
from visitlens.schemas import HIT_SCHEMA, SESSION_COLUMNS
from visitlens.sources.store import TableStore
from visitlens.streaming import drop_folder
from visitlens.streaming.drop_folder import load_report, run_drop_folder, seed_sessions
from visitlens.streaming.hit_counts import current_labels, run_hit_counts


def _write(folder, name, body, mtime):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(body)
    os.utime(path, (mtime, mtime))


def test_drop_folder_loads_each_file_once(spark, scratch):
    # Made-up drop files for the test.
    drop = os.path.join(scratch, "new_data")
    store = TableStore(f"file:{scratch}/store")
    stored = spark.createDataFrame([("old",)], "session_id string")
    seed_sessions(spark, store, stored.select("session_id", *[F.lit(None).alias(c) for c in SESSION_COLUMNS[1:]]))
    _write(drop, "a.json", '{"sessions": [{"session_id": "s1"}, {"session_id": "old"}], "hits": [{"session_id": "s1", "hit_number": 1}]}', 1_700_000_000)
    _write(drop, "b.json", '{"sessions": [{"session_id": "s1", "visit_number": 2}], "hits": [{"session_id": "s1", "hit_number": 2}]}', 1_700_000_100)
    _write(drop, "bad.json", '{"sessions": [{"session_id": "s2", "utm_term": "x"}]}', 1_700_000_200)
    _write(drop, "empty.json", "", 1_700_000_300)
    _write(drop, "skip.txt", "{}", 1_700_000_400)

    def run():
        run_drop_folder(
            spark, drop, store, f"file:{scratch}/ck", relative_to=f"file:{scratch}",
            archive_dir=f"file:{scratch}/archive", max_files_per_trigger=1,
        )

    run()
    report = {r.file_name: tuple(r)[1:] for r in load_report(spark, store).collect()}
    assert report == {
        "new_data/a.json": ("loaded", 2, 1, 1, 1),
        "new_data/b.json": ("loaded", 1, 1, 0, 1),
        "new_data/bad.json": ("rejected", 1, 0, 0, 0),
        "new_data/empty.json": ("rejected", 0, 0, 0, 0),
    }
    assert os.listdir(drop) == ["skip.txt"]  # every file read was archived in this run
    run()
    _write(drop, "c.json", '{"hits": [{"session_id": "old", "hit_number": 9}]}', 1_700_000_500)
    run()
    sessions = store.read(spark, "sessions")
    assert sessions.count() == sessions.select("session_id").distinct().count() == 2
    hits = store.read(spark, "hits").orderBy("id").collect()
    assert [(h.session_id, h.hit_number, h.id) for h in hits] == [("s1", 1, 1), ("s1", 2, 2), ("old", 9, 3)]
    assert load_report(spark, store).count() == 5


def test_empty_files_are_found_while_others_are_archived(spark, scratch):
    # Made-up drop files for the test.
    drop, archive = os.path.join(scratch, "new_data"), os.path.join(scratch, "archive")
    os.makedirs(archive)
    for i in range(1500):
        _write(drop, f"{i}.json", "{}", 1_700_000_000)
    _write(os.path.join(drop, "sub"), "empty.json", "", 1_700_000_000)

    def move():
        for i in range(1500):
            os.rename(os.path.join(drop, f"{i}.json"), os.path.join(archive, f"{i}.json"))
            time.sleep(0.0005)

    mover = threading.Thread(target=move)
    mover.start()
    try:
        while mover.is_alive():
            found = drop_folder.empty_files(spark, f"file:{drop}", f"file:{scratch}")
            assert [r.file_name for r in found.collect()] == ["new_data/sub/empty.json"]
    finally:
        mover.join()


def test_a_drain_lists_the_folder_once_whatever_its_batches(spark, scratch, monkeypatch):
    # Made-up drop files for the test.
    drop = os.path.join(scratch, "new_data")
    for i in range(3):
        _write(drop, f"{i}.json", "{}", 1_700_000_000 + i)
    _write(drop, "empty.json", "", 1_700_000_009)
    listed = []
    find = drop_folder.empty_files
    monkeypatch.setattr(drop_folder, "empty_files", lambda *args: listed.append(1) or find(*args))
    store = TableStore(f"file:{scratch}/store")
    run_drop_folder(spark, drop, store, f"file:{scratch}/ck", relative_to=f"file:{scratch}", max_files_per_trigger=1)
    assert len(listed) == 1
    assert {r.file_name: r.status for r in load_report(spark, store).collect()} == {
        "new_data/0.json": "loaded", "new_data/1.json": "loaded", "new_data/2.json": "loaded", "new_data/empty.json": "rejected",
    }


def test_hit_counts_survive_restart(spark, scratch):
    lists = SegmentLists.defaults()
    rows = [("s1", "sub_submit_success"), ("s1", "x"), ("s2", None), (None, "sub_submit_success")]
    more = [("s1", "sub_submit_success"), ("s3", "SUB_SUBMIT_SUCCESS"), ("s2", "sub_call_number_click")]
    src = f"file:{scratch}/hits"

    def wave(data):
        df = spark.createDataFrame([(s, a) for s, a in data], "session_id string, event_action string")
        full = df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in HIT_SCHEMA.fields])
        full.write.mode("append").parquet(src)
        stream = spark.readStream.schema(HIT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
        run_hit_counts(spark, stream, lists.target_action, f"file:{scratch}/counts", f"file:{scratch}/ck")

    wave(rows)
    wave(more)
    got = {r.session_id: (r.hits, r.target_hits, r.converted) for r in current_labels(spark, f"file:{scratch}/counts").collect()}
    assert got == {"s1": (3, 2, True), "s2": (2, 1, True), "s3": (1, 0, False)}


def test_replayed_batch_changes_nothing(spark, scratch):
    # Made-up drop files for the test.
    from visitlens.streaming.drop_folder import load_drop_batch

    store = TableStore(f"file:{scratch}/store")
    stored = spark.createDataFrame([("old",)], "session_id string")
    seed_sessions(spark, store, stored.select("session_id", *[F.lit(None).alias(c) for c in SESSION_COLUMNS[1:]]))
    files = spark.createDataFrame(
        [
            ("d/a.json", "2024-01-01 00:00:00", '{"sessions": [{"session_id": "n1"}], "hits": [{"session_id": "n1"}, {"session_id": "old"}]}'),
            ("d/b.json", "2024-01-02 00:00:00", '{"sessions": [{"session_id": "n1"}, {"session_id": "x", "bad": 1}]}'),
        ],
        "file_name string, arrived_at string, body string",
    ).withColumn("arrived_at", F.to_timestamp("arrived_at"))
    load_drop_batch(spark, files, store, 1)
    first = (store.read(spark, "sessions").count(), store.read(spark, "hits").count(), load_report(spark, store).count())
    load_drop_batch(spark, files, store, 1)
    again = (store.read(spark, "sessions").count(), store.read(spark, "hits").count(), load_report(spark, store).count())
    assert first == again == (2, 2, 2)
    assert {r.id for r in store.read(spark, "hits").collect()} == {1, 2}


def test_hit_counts_keep_running_on_an_interval(spark, scratch):
    lists = SegmentLists.defaults()
    src = f"file:{scratch}/hits"
    df = spark.createDataFrame([("s1", "sub_submit_success"), ("s1", "x")], "session_id string, event_action string")
    full = df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in HIT_SCHEMA.fields])
    full.write.parquet(src)
    stream = spark.readStream.schema(HIT_SCHEMA).parquet(src)
    query = run_hit_counts(spark, stream, lists.target_action, f"file:{scratch}/counts", f"file:{scratch}/ck", every="1 second")
    try:
        query.processAllAvailable()
        full.write.mode("append").parquet(src)
        query.processAllAvailable()
    finally:
        query.stop()
    got = {r.session_id: (r.hits, r.target_hits) for r in current_labels(spark, f"file:{scratch}/counts").collect()}
    assert got == {"s1": (4, 2)}


def test_files_that_arrive_late_are_loaded(spark, scratch):
    # Made-up drop files for the test.
    drop, store = os.path.join(scratch, "new_data"), TableStore(f"file:{scratch}/store")
    run = lambda: run_drop_folder(spark, drop, store, f"file:{scratch}/ck", relative_to=f"file:{scratch}")
    _write(drop, "new.json", '{"sessions": [{"session_id": "s1"}]}', 1_700_000_000)
    run()
    _write(drop, "late.json", '{"sessions": [{"session_id": "s2"}]}', 1_700_000_000 - 30 * 86_400)
    run()
    assert {r.file_name: r.sessions_inserted for r in load_report(spark, store).collect()} == {"new_data/new.json": 1, "new_data/late.json": 1}


@pytest.mark.parametrize("per_batch", [1, 5])
def test_result_does_not_depend_on_batches(spark, scratch, per_batch):
    """Files that arrive at one time, in several folders, with records of one visit; made up for the test."""
    store = TableStore(f"file:{scratch}/store")
    stored = spark.createDataFrame([("old",)], "session_id string")
    seed_sessions(spark, store, stored.select("session_id", *[F.lit(None).alias(c) for c in SESSION_COLUMNS[1:]]))

    def load():
        run_drop_folder(spark, f"file:{scratch}/drop", store, f"file:{scratch}/ck", relative_to=f"file:{scratch}/drop", max_files_per_trigger=per_batch)

    for name in "edcba":
        folder = os.path.join(scratch, "drop", "late" if name in "ac" else "new")
        _write(folder, f"{name}.json", f'{{"sessions": [{{"session_id": "s", "utm_source": "{name}"}}, {{"session_id": "old"}}]}}', 1_700_000_000)
        if per_batch == 1:  # each file is loaded before the next, earlier one comes
            load()
    load()
    sessions = {(r.session_id, r.utm_source) for r in store.read(spark, "sessions").collect()}
    assert sessions == {("old", None), ("s", "a")}
    inserted = {r.file_name: r.sessions_inserted for r in load_report(spark, store).collect()}
    assert inserted == {"late/a.json": 1, "late/c.json": 0, "new/b.json": 0, "new/d.json": 0, "new/e.json": 0}
