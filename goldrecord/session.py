"""Session helpers: table loading and the shared work folder.

Jobs that publish snapshots or cut lineage write under the folder the cluster
names in `spark.checkpoint.dir` (or the SparkContext checkpoint folder). Only a
local session without either setting gets a fresh folder of its own, since
there the machine's disk is the whole cluster's disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder all executors share before running jobs")
        root = tempfile.mkdtemp(prefix="goldrecord-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/goldrecord/{job}-{uuid.uuid4().hex[:12]}"
