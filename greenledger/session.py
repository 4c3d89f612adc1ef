"""Session settings and the shared work folder.

Jobs that write intermediate tables (staged reloads, versioned merges,
partitioned stores, CSV exports read back) put them under the shared folder
the cluster names in ``spark.checkpoint.dir``, never in a machine-local
temporary folder.  Only a local-mode session without that setting gets a
private temporary folder, as tests and single-machine runs need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "greenledger", **conf: str) -> SparkSession:
    """A session with adaptive execution, UTC timestamps and no web UI."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Read from the session; set only when unset and the session is local.  A
    cluster session without one is an error, since a local folder would not be
    shared by the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="greenledger-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path for ``name`` under the checkpoint folder (not yet created)."""
    return f"{checkpoint_dir(spark).rstrip('/')}/greenledger/{name}-{uuid.uuid4().hex[:12]}"


_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet; Spark then removes the shuffle files behind it, which nothing reads again."""
    conf = df.sparkSession.conf
    before = conf.get(_SHUFFLE_CLEANUP, "false")
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_SHUFFLE_CLEANUP, before)


def written_copy(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh work folder and read it back, so that every later use sees the same rows."""
    path = work_dir(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
