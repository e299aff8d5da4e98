"""Session helpers: time zone pinning and job output folders.

Jobs never invent machine-local folders on a cluster. Output that a job must
keep (reports, staging copies, stream checkpoints) goes under the shared folder
named by ``spark.checkpoint.dir``. Only in local mode, when that setting is
missing, does a fresh temporary folder stand in for it.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def pin_utc(spark: SparkSession) -> None:
    """Make calendar functions (year, month, date_format) read instants in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a fresh local folder only in local mode."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} must name a shared folder on a cluster (master={master})"
            )
        root = tempfile.mkdtemp(prefix="quarry-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def output_folder(spark: SparkSession, job: str) -> str:
    """The fixed output folder of ``job`` under the shared root; each run replaces or adds to it."""
    return os.path.join(shared_root(spark), "quarry", "outputs", job)


def input_folder(spark: SparkSession, job: str, root: str) -> str:
    """The fixed folder of a long-lived job over the tables in ``root``, so that a new start resumes it."""
    return os.path.join(output_folder(spark, job), hashlib.md5(root.encode()).hexdigest()[:12])


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root (never reused)."""
    return os.path.join(shared_root(spark), "quarry", job, uuid.uuid4().hex)


def unique_name(prefix: str) -> str:
    """A catalog-safe name that no earlier run has used."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
