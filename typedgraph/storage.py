"""Working storage for multi-step jobs.

Iterative jobs (components, breadth-first search, message passing) and jobs
that must write their results (CSV, GraphML, store tables) need a folder
that every executor can reach.  That folder is the one the cluster names in
``spark.checkpoint.dir``.  A session without that setting gets a folder under
its warehouse (``spark.sql.warehouse.dir``), which executors share as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up on first use."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this call, under the checkpoint root.

    The folder itself is not created; writers create it.
    """
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


# Attribute set on frames returned by ``materialize``: the folder written.
_WRITTEN_PATH = "_typedgraph_written_path"


def materialize(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint root and read it back.

    This cuts the lineage (a lost executor re-reads the files instead of
    re-running earlier rounds) and gives the optimizer true sizes for the
    next round's join choices.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path, compression=compression)
    out = spark.read.parquet(path)
    setattr(out, _WRITTEN_PATH, path)
    return out


def release(df: DataFrame) -> None:
    """Delete the folder behind a frame returned by ``materialize`` in this run.

    Iterative jobs call this on rounds that a later round has replaced, so the
    checkpoint folder holds only what the final result still reads.  Frames
    that did not come from ``materialize`` are left alone.
    """
    path = getattr(df, _WRITTEN_PATH, None)
    if path is None:
        return
    setattr(df, _WRITTEN_PATH, None)
    sc = df.sparkSession.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(sc._jsc.hadoopConfiguration()).delete(jpath, True)


def publish(spark: SparkSession, written: str, target: str) -> None:
    """Rename a folder that this run has written to ``target``; fails if that exists.

    On file systems that rename folders in one step (HDFS and local ones), what
    the folder holds appears whole or not at all.
    """
    sc = spark.sparkContext
    source, goal = (sc._jvm.org.apache.hadoop.fs.Path(p) for p in (written, target))
    fs = goal.getFileSystem(sc._jsc.hadoopConfiguration())
    if fs.exists(goal) or not fs.rename(source, goal):
        raise FileExistsError(f"cannot publish to {target}: it exists already, or the file system refused")


def refuse_existing(spark: SparkSession, *paths: str) -> None:
    """Fail if one of the paths exists, before a job writes anything."""
    sc = spark.sparkContext
    for path in paths:
        goal = sc._jvm.org.apache.hadoop.fs.Path(path)
        if goal.getFileSystem(sc._jsc.hadoopConfiguration()).exists(goal):
            raise FileExistsError(f"output exists already: {path}")
