"""Shared working folders for jobs that write intermediate or output tables.

Jobs never use a machine-local temporary folder: on a cluster every executor
must see the files. They take a fresh sub-folder of the checkpoint folder that
the cluster names in ``spark.checkpoint.dir``. Only when the session has none
(a local test session) is a local one created and registered.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder. A local session without one gets a temporary one; on a cluster that is an error."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root and not sc.master.startswith("local[") and sc.master != "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="velado-checkpoints-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/velado/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder and read back, so that later steps repeat none of its work."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
