"""Session helpers: the shared folder for checkpoints and job outputs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "postlens.output.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the session names none, a folder under ``spark.sql.warehouse.dir``, which
    is shared too, is registered instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    current = sc.getCheckpointDir()
    if current:
        return current
    root = _join(spark.conf.get("spark.sql.warehouse.dir"), "postlens-checkpoints")
    sc.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs: ``postlens.output.dir`` or a folder beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured
    return _join(checkpoint_root(spark), "postlens-output")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of a stateful job (a warehouse load, a stream)."""
    return _join(output_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a folder of tables."""
    return _join(tables_dir, f"{name}.parquet")


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    named = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return named.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), named


def _join(base: str, leaf: str) -> str:
    if ":" in base:
        return base.rstrip("/") + "/" + leaf
    return os.path.join(base, leaf)


def stored(df):
    """Write ``df`` to the shared folder and read it back.

    Unlike a checkpoint's, the size of the files is known to Spark, so a join
    with a small table is broadcast before the other side is shuffled.
    """
    path = new_run_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df):
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder.

    Used for tables that several later steps read (clean posts, KPI posts), so
    they are computed once and survive the loss of an executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
