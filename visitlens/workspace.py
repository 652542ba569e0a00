"""Where jobs keep the tables, checkpoints and models they write.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
so that every executor can read what another wrote and lineage can be cut with
a written table. Each run takes a fresh sub-folder, so runs never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder of the cluster; fails clearly when none is configured."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``SparkContext.checkpoint`` use the configured shared folder."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{shared_root(spark)}/visitlens/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in any store that Spark reads."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where))


def path_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files below a path."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(where).getLength()


def files_stamp(spark: SparkSession, paths: list[str]) -> str:
    """Changes whenever a file below the paths is added, removed or rewritten; reads no file."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return str(files.agg(F.sum(each)).first()[0])


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where a derived table is costly to compute but read several times
    (iterations, size checks, repeated scans); the write also cuts its lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
