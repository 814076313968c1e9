"""Session helpers: building a session for command-line use and locating the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "sensilab", master: str | None = None) -> SparkSession:
    """A session with the settings every job here assumes: AQE on, UTC session time zone."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs write their outputs, stream checkpoints and lineage cuts below it, so every executor
    sees the same files. The folder must be set on the session (or its SparkContext).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local[") or sc.master == "local":
        # Driver and executors are one process here, so a folder of this machine is shared.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sensilab-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/sensilab/{job}/{uuid.uuid4().hex}"


def table(spark: SparkSession, table_dir: str, name: str):
    """Read one table ``<table_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{table_dir.rstrip('/')}/{name}.parquet")


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and continue from the written copy.

    Used where an expensive intermediate (a gap fill, a parsed message table) feeds several
    branches of a plan: each branch then reads the files instead of recomputing the lineage, and
    a lost executor costs a re-read rather than a recomputation."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
