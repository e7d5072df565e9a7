"""Location of intermediate tables.

Jobs that store intermediate results (event tables, stream checkpoints,
correction state) put them under the shared folder that the cluster names in
``spark.checkpoint.dir``, so that every executor sees them and they survive
the loss of an executor.  The folder is only chosen here when the session
leaves it unset and runs in local mode (tests, a laptop); on a cluster an
unset folder is an error rather than a silent fall-back to a machine-local
path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set for local sessions if missing."""
    root = spark.conf.get(_CONF_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{_CONF_KEY} is not set: name a folder on shared storage for "
                "intermediate tables and checkpoints"
            )
        root = tempfile.mkdtemp(prefix="claimflow-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique path under the checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/claimflow/{purpose}/{uuid.uuid4().hex}"


def named_folder(spark: SparkSession, name: str) -> str:
    """The path under the checkpoint folder where a job keeps its output from run to run."""
    return f"{checkpoint_root(spark)}/claimflow/{name}"
