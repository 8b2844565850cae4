"""Session-level helpers: where durable state goes and how lineage is cut.

Iterative jobs (catalog steps, assignment rounds, passes) cut their lineage
with reliable checkpoints or written tables under the folder the cluster names
in ``spark.checkpoint.dir``. That folder must be on shared storage, so a lost
executor never takes state with it. Only a local-mode session without the
setting gets a private temporary folder, which is what tests use.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or a directory set on the SparkContext).
    In local mode with nothing set, a fresh temporary folder is created and
    registered; on a real cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            # getCheckpointDir() returns a per-application subfolder.
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; iterative matching needs a "
                "folder on shared storage for its state"
            )
        root = tempfile.mkdtemp(prefix="skymesh-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's written tables, under the checkpoint root.

    ``skymesh.work.dir`` overrides the location. Each call returns a new
    sub-folder, so concurrent or repeated runs never overwrite each other.
    """
    base = spark.conf.get("skymesh.work.dir", None) or (
        checkpoint_root(spark).rstrip("/") + "/skymesh-work"
    )
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


class Scratch:
    """Written tables of one job run, under one fresh shared folder.

    ``save`` writes a DataFrame as Parquet and reads it back, which cuts the
    lineage with a single job (a reliable checkpoint would compute the plan
    twice) and gives the optimizer real file sizes for its join choices.
    """

    def __init__(self, spark: SparkSession, name: str, path: str | None = None):
        self.spark = spark
        self.path = (path or work_dir(spark, name)).rstrip("/")
        self._n = 0

    def save(self, df: DataFrame, label: str) -> DataFrame:
        self._n += 1
        target = f"{self.path}/{self._n:04d}-{label}"
        df.write.mode("overwrite").parquet(target)
        return self.spark.read.parquet(target)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or an object
    store), asked through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def written_once(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``; it is built and written unless an earlier run has finished it."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
