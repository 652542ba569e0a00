"""Loading a drop folder of JSON files, once or as files keep arriving.

The folder is read as a file stream, so the stream's checkpoint records which
files were taken: a file is read once across stops and restarts. Each
micro-batch is loaded by ``load_drop_batch``, which validates every file whole
before writing any of it and writes all of the batch's rows under its batch id.
A replayed batch overwrites its own partition, and readers only see batches
whose commit marker exists, so a crash between writes never shows half a batch.

Of the records under one session_id, the first by (arrived_at, file_name,
position) counts, in whichever batch it is loaded: a later batch that holds an
earlier record displaces the stored one. So the tables don't depend on how the
files fell into batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlens.operators.dedup import keep_first
from visitlens.operators.joins import join_small
from visitlens.plans.ingest import MAX_BROADCAST_KEYS, drop_hits_with_ids
from visitlens.schemas import HIT_COLUMNS, SESSION_COLUMNS
from visitlens.sources import drop_files
from visitlens.sources.store import BATCH_COLUMN, ORIGIN, SESSION_SCHEMA, TableStore
from visitlens.workspace import materialise

# Columns of the binaryFile source.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# By default the file source skips files a week older than the newest one taken.
MAX_FILE_AGE = "36500d"

#: Spark looks up the files of every batch again, by default with a task for each, and archives them one by one.
MANY_FILES = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "64", "spark.sql.streaming.fileSource.cleaner.numThreads": "16"}

#: Beginning of the names of files that the loader itself puts into the folder for a moment.
OWN_FILE = "end-of-run-"

REPORT_COLUMNS = ["file_name", "status", "sessions_offered", "hits_offered", "sessions_inserted", "hits_inserted"]


def seed_sessions(spark: SparkSession, store: TableStore, sessions: DataFrame) -> None:
    """Store the initial sessions as batch 0, once."""
    store.create_if_absent(spark)
    if store.committed_batches(spark).where(F.col(BATCH_COLUMN) == 0).limit(1).count():
        return
    values = {f.name: F.col(f.name) if f.name in SESSION_COLUMNS else F.lit(None) for f in SESSION_SCHEMA.fields}
    rows = sessions.select(*[v.cast(SESSION_SCHEMA[name].dataType).alias(name) for name, v in values.items()], F.lit(0).cast("long").alias(BATCH_COLUMN))
    store.write_batch(rows, "sessions")
    store.commit(spark, 0, 0)


def sessions_to_store(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """The candidates to store, one for each session_id; ``_owner`` is the origin of the stored session it displaces.

    ``stored`` holds one row of session_id and ORIGIN per key. Initial sessions
    stay; any other gives way to a record that comes before it.
    """
    first = materialise(keep_first(candidates, "session_id", ORIGIN, [*SESSION_COLUMNS, *ORIGIN]))
    same_key = join_small(stored, first.select("session_id"), "session_id", "left_semi", MAX_BROADCAST_KEYS)
    owners = same_key.select("session_id", F.struct(*ORIGIN).alias("_owner"))
    earlier = F.col("_owner.file_name").isNotNull() & (F.struct(*ORIGIN) < F.col("_owner"))
    return first.join(owners, "session_id", "left").where(F.col("_owner").isNull() | earlier)


def load_drop_batch(spark: SparkSession, files: DataFrame, store: TableStore, batch_id: int) -> None:
    """Load one batch of drop files (file_name, arrived_at, body) into the store.

    Valid files insert their new sessions (initial ones stay, then the first
    record in (arrived_at, file_name, position) order wins) and append all their
    hits with increasing ids; rejected files write nothing but their report row.
    """
    # Each body is parsed once per batch; every step below reads the parsed rows.
    parsed = drop_files.file_verdicts(files).drop("_obj").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        now = F.current_timestamp()
        this_batch = F.lit(batch_id).cast("long").alias(BATCH_COLUMN)
        stored = store.read(spark, "sessions", before_batch=batch_id).select("session_id", *ORIGIN)
        # Written, as the tables it is derived from are written to below.
        new_sessions = materialise(sessions_to_store(drop_files.aligned_records(files, "session", parsed), stored))
        displaced = new_sessions.where("_owner is not null").select("session_id", "_owner.file_name", "_owner.position")
        sessions_out = new_sessions.select(*SESSION_COLUMNS, now.alias("created_at"), *ORIGIN, this_batch)

        base = store.max_hit_id(spark, batch_id)
        hits = drop_hits_with_ids(files, base, parsed)
        hits_out = hits.select("id", *HIT_COLUMNS, now.alias("created_at"), F.lit(batch_id).cast("long").alias(BATCH_COLUMN))

        verdicts = parsed.drop("_session_recs", "_hit_recs")
        inserted = new_sessions.groupBy("file_name").agg(F.count(F.lit(1)).cast("int").alias("_ins"))
        loaded = F.col("reason").isNull()
        report = verdicts.join(inserted, "file_name", "left").select(
            "file_name",
            F.when(loaded, F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"),
            "sessions_offered",
            "hits_offered",
            F.when(loaded, F.coalesce(F.col("_ins"), F.lit(0))).otherwise(F.lit(0)).cast("int").alias("sessions_inserted"),
            F.when(loaded, F.col("hits_offered")).otherwise(F.lit(0)).cast("int").alias("hits_inserted"),
            "reason",
            "arrived_at",
            F.lit(batch_id).cast("long").alias(BATCH_COLUMN),
        )
        total_hits = verdicts.where(loaded).agg(F.sum("hits_offered")).first()[0] or 0
        store.write_batch(sessions_out, "sessions")
        store.write_batch(displaced.select("*", this_batch), "displaced")
        store.write_batch(hits_out, "hits")
        store.write_batch(report, "reports")
        store.commit(spark, batch_id, base + int(total_hits))
    finally:
        parsed.unpersist()


def drop_folder_stream(
    spark: SparkSession,
    folder: str,
    relative_to: str,
    archive_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of (file_name, arrived_at, body) over the '*.json' files below ``folder``.

    Files are taken however late they arrive. Spark archives a taken file when
    it starts a later batch.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", "*.json")
    reader = reader.option("maxFileAge", MAX_FILE_AGE).option("recursiveFileLookup", True)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return drop_files.from_binary_files(reader.load(folder), relative_to)


def run_drop_folder(
    spark: SparkSession,
    folder: str,
    store: TableStore,
    checkpoint: str,
    relative_to: str,
    archive_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
) -> StreamingQuery | None:
    """Drain the folder: load every file not yet taken, archive it, then stop.

    Does nothing when no new file exists. Safe to run again at any time. With
    ``every`` (such as '1 minute') the loader keeps running, taking new files
    at that interval, and the running query is returned instead; files are then
    archived when later ones come.
    """
    store.create_if_absent(spark)

    def start(**trigger) -> StreamingQuery:
        swept = False

        def each_batch(batch: DataFrame, epoch_id: int) -> None:
            nonlocal swept
            # A drain takes the files that are there when it starts, and archives none of
            # them before its second batch, so the first batch finds all empty ones.
            if every or not swept:
                report_empty_files(batch.sparkSession, folder, store, relative_to)
                swept = True
            # File order is applied inside the load through explicit order keys.
            if not batch.isEmpty():
                load_drop_batch(batch.sparkSession, batch, store, epoch_id + 1)

        stream = drop_folder_stream(spark, folder, relative_to, archive_dir, max_files_per_trigger)
        return stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint).trigger(**trigger).start()

    def drain() -> StreamingQuery:
        with _settings(spark, MANY_FILES):
            query = start(availableNow=True)
            query.awaitTermination()
        return query

    if every:
        return start(processingTime=every)
    query = drain()
    took_files = any(s.startOffset != s.endOffset for p in query.recentProgress for s in p.sources)
    if archive_dir and took_files:
        # The files of the last batch are archived once another batch starts.
        with _empty_file(spark, f"{folder.rstrip('/')}/{OWN_FILE}{uuid.uuid4().hex}.json"):
            drain()
    return None


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold for as long as the block runs."""
    previous = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def _empty_file(spark: SparkSession, name: str) -> Iterator[None]:
    """A new empty file that is there for as long as the block runs."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(path, False).close()
    try:
        yield
    finally:
        fs.delete(path, False)


def empty_files(spark: SparkSession, folder: str, relative_to: str) -> DataFrame | None:
    """(file_name, arrived_at, body='') of the zero-length '*.json' files below a folder; None if there are none.

    File scans skip empty files, so they are found by listing, the same
    metadata operation a file source performs to discover its files.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    rows = []
    folders = [root]
    while folders:
        # One listing for each folder: it passes over files that are archived meanwhile.
        for file in fs.listStatus(folders.pop()):
            if file.isDirectory():
                folders.append(file.getPath())
            elif file.getLen() == 0:
                name = file.getPath().getName()
                if name.endswith(".json") and not name.startswith(OWN_FILE):
                    rows.append((file.getPath().toString(), file.getModificationTime()))
    if not rows:
        return None
    return spark.createDataFrame(rows, "path string, mtime long").select(
        drop_files.relative_name(F.col("path"), relative_to).alias("file_name"),
        F.timestamp_millis("mtime").alias("arrived_at"),
        F.lit("").alias("body"),
    )


def report_empty_files(spark: SparkSession, folder: str, store: TableStore, relative_to: str) -> None:
    """Report empty files not reported yet as rejected, in a batch of their own.

    The stream takes empty files without rows and archives them with a later
    batch, so the folder is swept in every batch. Sweep batches take negative
    ids; they hold no sessions and no hits.
    """
    empties = empty_files(spark, folder, relative_to)
    if empties is None:
        return
    new = empties.join(store.read(spark, "reports").select("file_name"), "file_name", "left_anti")
    if new.isEmpty():
        return
    done = store.committed_batches(spark).agg(F.min(BATCH_COLUMN)).first()[0]
    batch_id = min(int(done or 0), 0) - 1
    load_drop_batch(spark, new, store, batch_id)


def load_report(spark: SparkSession, store: TableStore) -> DataFrame:
    """One row per file read so far: status, records offered, and rows inserted that are still there."""
    lost = store.read(spark, "displaced").groupBy("file_name").agg(F.count(F.lit(1)).cast("int").alias("_lost"))
    report = store.read(spark, "reports").join(lost, "file_name", "left")
    return report.withColumn("sessions_inserted", F.col("sessions_inserted") - F.coalesce("_lost", F.lit(0))).select(*REPORT_COLUMNS)


def quarantined_files(spark: SparkSession, store: TableStore) -> DataFrame:
    """Rejected files with their reason."""
    return store.read(spark, "reports").where(F.col("status") == "rejected").select("file_name", "reason", "arrived_at")
