"""Where jobs write: folders in storage that the driver and every executor share.

The root is ``spark.checkpoint.dir`` as set on the session.  Where it is unset,
it is a folder under ``spark.sql.warehouse.dir``, which Spark shares as well.
"""

from __future__ import annotations

import posixpath
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

PACKAGE_FOLDER = "triagelake"
CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, or else one under its warehouse directory.

    A cluster without ``spark.checkpoint.dir`` whose warehouse lies on a local disk has no
    shared folder to write to, which is an error.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_SETTING, None) or spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    root = posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    path = sc._jvm.org.apache.hadoop.fs.Path(root)
    scheme = path.getFileSystem(sc._jsc.hadoopConfiguration()).getUri().getScheme()
    if scheme == "file" and not (sc.master == "local" or sc.master.startswith("local[")):
        raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder that all executors share; {root} is on a local disk")
    sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder name for one run of ``job``; nothing is created yet."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return posixpath.join(checkpoint_root(spark), PACKAGE_FOLDER, job, f"{stamp}-{uuid.uuid4().hex[:12]}")


def write_and_read(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet in a fresh run folder and read it back.

    The result has no lineage: a lost executor costs no recomputation, and several
    later steps share one evaluation.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
