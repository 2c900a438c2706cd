"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

from desklens.sources.files import Location

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, ready for checkpoints.

    Only a local session may fall back on a temporary folder: on a cluster, what one machine keeps
    on its own disk is lost with it. A folder made here is removed when the application ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        if shared_dir is None and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        app_dir = Location(spark, shared_dir or tempfile.gettempdir()).temporary_child(
            "desklens"
        )
        sc.setCheckpointDir(app_dir.path)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """Create an empty directory in shared storage that is deleted on application exit."""
    return _shared_folder(spark).temporary_child(purpose)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return an unused path inside a new ``scratch_folder``."""
    return (scratch_folder(spark, purpose) / "data").path


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch Parquet table that survives executor loss, and read it back.

    Downstream queries see consistent rows, benefit from column and partition pruning, and plan
    joins using the actual table size. The table's directory is created here and deleted on
    application exit.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "scratch")
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` reliably, preserving partitioning and row order, unlike ``materialize``."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def _shared_folder(spark: SparkSession) -> Location:
    return Location(
        spark, spark.conf.get(_CHECKPOINT_DIR_KEY, None) or checkpoint_folder(spark)
    )
