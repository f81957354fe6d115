"""Session settings the jobs rely on, and where they keep shared files.

All times are UTC: every job pins ``spark.sql.session.timeZone`` so that dates,
hours and zone-less summary times mean the same on any cluster.

Jobs that write zones, stream checkpoints or lineage cuts keep them under the
shared folder the cluster names in ``spark.checkpoint.dir``. Only a local
session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "parley.lake.root"


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def build_session(master: str = "local[*]", app_name: str = "parley", **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE on, UTC, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Whether driver and executors are one process on one machine."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder. A
    local session with neither gets a new folder, which also becomes its
    checkpoint folder; on a cluster a missing setting is an error, since a
    machine-local folder is not visible to every executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "parley keeps zones, stream progress and lineage cuts there"
        )
    folder = tempfile.mkdtemp(prefix="parley-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def lake_root(spark: SparkSession) -> str:
    """Root of the raw, processed and transformed zones.

    ``parley.lake.root`` when set, else a folder under the shared checkpoint folder.
    """
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return f"{shared_dir(spark)}/parley-lake"


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/parley-runs/{name}-{uuid.uuid4().hex[:12]}"
