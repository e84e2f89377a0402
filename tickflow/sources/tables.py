"""Table access and the shared working folder of a job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_path(data_dir: str, name: str) -> str:
    """The table's file as a one-file glob, which a file stream source can list."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's intermediate outputs and stream checkpoints.

    It lies under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
    so every executor and a restarted driver can reach it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for their outputs"
        )
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
