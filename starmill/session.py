"""Session helpers: a tuned local session and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid
import zlib

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "starmill") -> SparkSession:
    """A local session with adaptive execution on and the UI off.

    On a cluster, use the session the platform gives you; every function in
    this package reads its settings from whatever session it is handed.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir`` (or the folder already given
    to ``setCheckpointDir``). Only a local session without one gets a fresh
    temporary folder, which becomes its checkpoint folder too.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not path:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmill-"))
        path = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def history_dir(spark: SparkSession, job: str, root: str) -> str:
    """The folder under the shared folder where a job keeps its state for one folder of raw tables."""
    return f"{shared_dir(spark)}/histories/{job}-{zlib.crc32(root.rstrip('/').encode()):08x}"
