"""Session construction and the shared work folder.

Jobs that persist intermediate tables (keyed table loads, snapshots, streaming checkpoints) write
under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``. It is read from the
session. Only a session on a single machine may do without it and gets a temporary folder; a job on a
cluster never falls back to a machine-local one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "contrail", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume: AQE on, UTC, no UI."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``)."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root and spark.conf.get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
        root = sc.getCheckpointDir()
    if not root and sc.master.split("[")[0] == "local":
        # A single-machine session: its own disk is the only one there is.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="contrail-ckpt-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that store tables need a shared folder "
            "(set spark.checkpoint.dir for the cluster)"
        )
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` stored under the shared checkpoint folder, for results that are read more than once."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused folder under the shared checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/contrail/{name}/{uuid.uuid4().hex}"
