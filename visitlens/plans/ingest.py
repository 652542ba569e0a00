"""Loading jobs: CSV exports, JSON drop files, and the stored tables they feed.

The loaders keep two rules of the sessions table: a session_id is stored once
(the stored row wins, then the earliest record), and a file loads whole or not
at all. Hits are appended as they come, each with a new increasing id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from visitlens.operators.dedup import keep_first
from visitlens.operators.ids import assign_ids, group_offsets
from visitlens.operators.joins import join_small
from visitlens.schemas import HIT_COLUMNS, SESSION_COLUMNS
from visitlens.sources import csv_export, drop_files
from visitlens.sources.tables import SOURCE_FILE, SOURCE_ROW, read_table, with_stored_order
from visitlens.workspace import materialise

# Load order of drop files.
FILE_ORDER = ["arrived_at", "file_name"]


def _drop_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drop_files")


def _csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "session_csv_lines")


# CSV exports ------------------------------------------------------------------------


def parse_session_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed session rows of the CSV export lines, matched to each file's header by name."""
    return csv_export.parse_session_csv(_csv_lines(spark, data_dir))


def csv_reject_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV lines that cannot be loaded: wrong field count, or a value of the wrong type."""
    return csv_export.csv_reject_lines(_csv_lines(spark, data_dir))


# Most candidate keys broadcast against the stored keys in one load.
MAX_BROADCAST_KEYS = 1_000_000


def drop_stored(candidates: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Candidates (one row per session_id) whose key is not among the stored keys.

    A load offers few keys against a large stored table. An anti-join cannot
    broadcast its left side, so the stored keys that clash are found first with
    a semi-join that broadcasts the (size-checked) candidate keys, and only
    those few clashes are anti-joined away.
    """
    # Candidates are few but costly to derive (parsing, first-record choice):
    # write them once so the size check and the joins read the written rows.
    candidates = materialise(candidates)
    keys = candidates.select("session_id")
    clashing = join_small(stored_keys.select("session_id"), keys, "session_id", "left_semi", MAX_BROADCAST_KEYS)
    return candidates.join(clashing.distinct(), "session_id", "left_anti")


def new_csv_sessions(parsed: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Parsed CSV sessions to insert: non-null keys not stored, first line of each key.

    Files load in file_name order, lines in line_number order.
    """
    candidates = parsed.where(F.col("session_id").isNotNull())
    first = keep_first(candidates, "session_id", ["file_name", "line_number"], SESSION_COLUMNS)
    return drop_stored(first, stored_keys)


# Drop files -------------------------------------------------------------------------


def split_drop_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session and hit record of the read drop files, with its file, position and keys."""
    recs = drop_files.split_records(_drop_files(spark, data_dir))
    return recs.select("file_name", "kind", "position", "keys", "session_id")


def drop_unknown_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record keys that name no column of the record's table."""
    return drop_files.unknown_keys(_drop_files(spark, data_dir))


def quarantine_drop_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read drop files that must be rejected whole, with the first reason that applies."""
    return drop_files.quarantine(_drop_files(spark, data_dir))


def align_drop_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session records of valid drop files as typed rows of the sessions schema."""
    return drop_files.aligned_records(_drop_files(spark, data_dir), "session").drop("arrived_at")


def align_drop_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit records of valid drop files as typed rows of the hits schema."""
    return drop_files.aligned_records(_drop_files(spark, data_dir), "hit").drop("arrived_at")


def first_new_sessions(candidates: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Candidates to insert: first record of each key in file order, unless the key is stored."""
    cols = SESSION_COLUMNS + ["file_name", "arrived_at", "position"]
    first = keep_first(candidates, "session_id", FILE_ORDER + ["position"], cols)
    return drop_stored(first, stored_keys)


def insert_ignore_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-file sessions whose key is new: the stored row wins, then the first record."""
    candidates = drop_files.aligned_records(_drop_files(spark, data_dir), "session")
    stored = read_table(spark, data_dir, "ga_sessions").select("session_id")
    return first_new_sessions(candidates, stored).select(*SESSION_COLUMNS, "file_name")


#: Most rows of files in conflict that are decided in one pass over them, on the driver.
DECIDED_AT_ONCE = 200_000


def _refused(conflicts: list[Row]) -> set[str]:
    """Files refused when all are taken in load order; ``conflicts`` are (arrived_at, file_name, session_id)."""
    keys: dict[tuple, set[str]] = {}
    for row in conflicts:
        keys.setdefault((row.arrived_at, row.file_name), set()).add(row.session_id)
    taken: set[str] = set()
    refused = set()
    for order in sorted(keys):
        if taken.isdisjoint(keys[order]):
            taken |= keys[order]
        else:
            refused.add(order[1])
    return refused


def refused_files(occurrences: DataFrame) -> DataFrame:
    """(file_name) of the files that repeat a key of an earlier file that is itself accepted.

    ``occurrences`` holds (session_id, file_name, arrived_at), once each. Only
    files that share keys matter. While they are many, each round accepts those
    that come first under all their keys, refuses those that share a key with
    them, and leaves the others; a bounded rest is decided in one pass, so a long
    chain of files takes no more rounds than a short one.
    """
    spark = occurrences.sparkSession
    shared = occurrences.groupBy("session_id").agg(F.count(F.lit(1)).alias("_files")).where("_files > 1").select("session_id")
    open_files = materialise(occurrences.join(shared, "session_id", "left_semi"))
    refused = spark.createDataFrame([], "file_name string")
    order = F.struct("arrived_at", "file_name")
    while open_files.limit(DECIDED_AT_ONCE + 1).count() > DECIDED_AT_ONCE:
        first = open_files.groupBy("session_id").agg(F.min(order).alias("_first"))
        placed = open_files.join(first, "session_id")
        accepted = placed.groupBy("file_name").agg(F.min(F.col("_first") == order).alias("_wins")).where("_wins").select("file_name")
        accepted = materialise(open_files.join(accepted, "file_name", "left_semi").select("file_name", "session_id"))
        touched = open_files.join(accepted.select("session_id"), "session_id", "left_semi").select("file_name").distinct()
        lost = materialise(touched.join(accepted, "file_name", "left_anti"))
        refused = refused.union(lost)
        open_files = materialise(open_files.join(accepted.select("file_name").union(lost).distinct(), "file_name", "left_anti"))
    rest = _refused(open_files.select("arrived_at", "file_name", "session_id").collect())
    return refused.union(spark.createDataFrame([(name,) for name in sorted(rest)], "file_name string"))


def strict_file_decisions(candidates: DataFrame, stored_keys: DataFrame, files: DataFrame) -> DataFrame:
    """Strict mode: accept a file only if none of its session keys repeats an earlier one.

    A key repeats if it is stored, in an earlier accepted file, or earlier in the
    same file. ``files`` holds (file_name, arrived_at) of the valid files.
    Returns (file_name, accepted, conflicts).
    """
    occ = candidates.select("file_name", "arrived_at", "position", "session_id")
    offered = occ.select("session_id").distinct()
    clashing = join_small(stored_keys, offered, "session_id", "left_semi", MAX_BROADCAST_KEYS).distinct()
    stored_hit = occ.join(clashing.withColumn("_stored", F.lit(True)), "session_id", "left")
    # Records that clash before any cross-file decision: stored keys, or a key
    # seen earlier in the same file.
    first_in_file = occ.groupBy("file_name", "session_id").agg(F.min("position").alias("_first_pos"))
    rec = stored_hit.join(first_in_file, ["file_name", "session_id"]).select(
        "file_name",
        "arrived_at",
        "position",
        "session_id",
        (F.coalesce(F.col("_stored"), F.lit(False)) | (F.col("position") > F.col("_first_pos"))).alias("_static"),
    )
    rec = materialise(rec)
    clashes = rec.where("_static").select("file_name").distinct()
    clean = rec.join(clashes, "file_name", "left_anti").select("session_id", "file_name", "arrived_at")
    refused = clashes.union(refused_files(clean)).withColumn("_refused", F.lit(True))
    state = materialise(files.select("file_name", "arrived_at").join(refused, "file_name", "left"))
    # Conflicts: records whose key is stored, earlier in the file, or in an
    # earlier accepted file.
    accepted = state.where("_refused is null").select("file_name")
    owners = clean.join(accepted, "file_name", "left_semi").groupBy("session_id").agg(F.min(F.struct("arrived_at", "file_name")).alias("_owner"))
    in_conflict = F.col("_static") | F.coalesce(F.col("_owner") < F.struct("arrived_at", "file_name"), F.lit(False))
    counted = rec.join(owners, "session_id", "left").groupBy("file_name").agg(F.count_if(in_conflict).cast("int").alias("conflicts"))
    return state.join(counted, "file_name", "left").select(
        "file_name", F.col("_refused").isNull().alias("accepted"), F.coalesce("conflicts", F.lit(0)).cast("int").alias("conflicts")
    )


def insert_strict_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict-mode session load: any repeated session key makes its whole file fail."""
    files_df = _drop_files(spark, data_dir)
    # Parsed once and written: the decision rounds read the verdicts many times.
    verdicts = materialise(drop_files.file_verdicts(files_df).drop("_obj"))
    valid = verdicts.where(F.col("reason").isNull()).select("file_name", "arrived_at")
    candidates = drop_files.aligned_records(files_df, "session", verdicts)
    stored = read_table(spark, data_dir, "ga_sessions").select("session_id")
    return strict_file_decisions(candidates, stored, valid)


# Stored tables ----------------------------------------------------------------------


def hits_with_ids(hits_scan: DataFrame, base: int = 0) -> DataFrame:
    """Every row of a hits scan with a dense id following stored order (file, row)."""
    ordered = with_stored_order(hits_scan, HIT_COLUMNS)
    per_file = ordered.groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("_n"))
    offsets = group_offsets(per_file, [SOURCE_FILE], [SOURCE_FILE], "_n")
    return assign_ids(ordered, offsets, [SOURCE_FILE], SOURCE_ROW, base).select("id", *HIT_COLUMNS)


def drop_hits_with_ids(files: DataFrame, base: int, verdicts: DataFrame | None = None) -> DataFrame:
    """Hits of valid drop files with ids after ``base``, increasing in load order.

    Rejected files count zero hits, so they take no ids.
    """
    verdicts = verdicts if verdicts is not None else drop_files.file_verdicts(files)
    n = F.when(F.col("reason").isNull(), F.col("hits_offered")).otherwise(F.lit(0)).cast("long")
    per_file = verdicts.select("file_name", "arrived_at", n.alias("_n"))
    offsets = group_offsets(per_file, ["file_name"], FILE_ORDER, "_n")
    hits = drop_files.aligned_records(files, "hit", verdicts)
    return assign_ids(hits, offsets, ["file_name"], "position", base)
