"""Working folders for jobs that write tables.

Jobs write their outputs and cut long lineages under the shared folder the
cluster names in ``spark.checkpoint.dir``, so that lost executors never lose
written results. A session without that setting only gets a private folder
when it runs in local mode.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (set for local sessions if unset)."""
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if base:
        return base
    base = sc.getCheckpointDir()
    if base:
        return base
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    base = tempfile.mkdtemp(prefix="basketlens-")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir() or base


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "basketlens", job, uuid.uuid4().hex)
