"""Where jobs write their outputs and checkpoints.

The root is the session setting ``spark.faultline.workspace`` when present, else a
``faultline`` folder under the cluster's checkpoint directory
(``spark.checkpoint.dir``), which on a cluster names a shared file system. Only
when neither is set in a local session (a test, say) does the job create a
private folder and make it the checkpoint directory; on a cluster an unset
checkpoint directory is an error.

Every run writes into a new folder of its own, so nothing a job writes ever
replaces earlier output; restartable jobs use a stable folder keyed by their
input instead.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_KEY = "spark.faultline.workspace"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a private folder only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        # Executors on other machines cannot see this machine's temporary folders.
        raise RuntimeError("set spark.checkpoint.dir to a folder on a file system shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="faultline-ckpt-"))
    return sc.getCheckpointDir()


def stored_copy(df: DataFrame) -> DataFrame:
    """``df`` written once to the checkpoint directory and read from there.

    Plans that read one input twice would otherwise compute it twice; the
    stored copy also cuts the lineage, so a lost executor recomputes nothing
    upstream of it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def workspace_root(spark: SparkSession) -> str:
    root = spark.conf.get(WORKSPACE_KEY, None)
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/") + "/faultline"
    return checkpoint_dir(spark).rstrip("/") + "/faultline"


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty output folder for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{workspace_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def stable_dir(spark: SparkSession, job: str, *key: str) -> str:
    """A folder that is the same for every run of ``job`` over the same ``key``."""
    digest = hashlib.sha1("\x00".join(key).encode("utf-8")).hexdigest()[:16]
    return f"{workspace_root(spark)}/{job}/{digest}"
