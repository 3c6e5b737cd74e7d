"""Spark session settings the library relies on, and shared-folder helpers."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: UTC clock so that dates of timestamps are stable,
# adaptive execution for runtime re-planning of joins and skewed partitions, and
# short batches of rows for Python, whose memory otherwise grows with whole texts.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}

# Folders this process made: its own checkpoint folder, and stored copies.
_own_folder: list[str] = []
_copies: list[str] = []


def build_session(master: str | None = None, app_name: str = "barwise",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_conf(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job tables.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). A session in one local process may leave it unset and
    gets a temporary folder of its own; on a cluster it must be set.
    """
    found = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found
    if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        raise RuntimeError("spark.checkpoint.dir is not set on this session")
    if not _own_folder:
        _own_folder.append(tempfile.mkdtemp(prefix="barwise-"))
    return _own_folder[0]


def new_job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint directory for one run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut the lineage of ``df`` by writing it as Parquet to a fresh folder below
    the shared checkpoint folder and reading it back, so that later steps reuse
    it instead of recomputing it (and a lost executor does not send the job
    back to the raw tables). Unlike an RDD checkpoint the plan runs once, and
    the stored copy is columnar, so readers prune columns and push filters.
    ``release_copies`` removes the copies once their readers are done."""
    spark = df.sparkSession
    path = new_job_folder(spark, name)
    df.write.parquet(path)
    _copies.append(path)
    return spark.read.schema(df.schema).parquet(path)


def release_copies(spark: SparkSession) -> int:
    """Remove every copy ``materialize`` made in this process and return their
    number. Frames that still read them fail afterwards, so call it when the
    results are written."""
    removed = 0
    while _copies:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_copies.pop())
        removed += path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return removed
