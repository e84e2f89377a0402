"""Output of micro-batches: each is written once, into a partition of its own."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def query_of_batch(batch: DataFrame) -> str:
    """Id of the streaming query whose micro-batch is being handled; it lasts as long as the query's checkpoint."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"


def batch_path(path: str, query: str, batch_id: int) -> str:
    """Where ``write_batch`` puts a micro-batch of a query."""
    return f"{path}/query={query}/batch_id={int(batch_id)}"


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch of a query into its own ``query`` and ``batch_id`` partition, once.

    The files appear in one step, by renaming their folder, and a replayed batch that
    is already there is left alone: a stream that reads ``path`` sees each row once. A query
    that starts anew, with another checkpoint, adds its batches to those of earlier ones."""
    jvm = df.sparkSession._jvm
    target = jvm.org.apache.hadoop.fs.Path(batch_path(path, query_of_batch(df), batch_id))
    files = target.getFileSystem(df.sparkSession._jsc.hadoopConfiguration())
    if files.exists(target):
        return
    staged = f"{path}/_staged/{uuid.uuid4().hex}"
    df.write.format(fmt).save(staged)
    files.mkdirs(target.getParent())
    if not files.rename(jvm.org.apache.hadoop.fs.Path(staged), target):
        raise OSError(f"cannot publish micro-batch {batch_id} under {path}")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Everything written by ``write_batch`` under ``path``, without the query and batch ids."""
    return spark.read.parquet(path).drop("query", "batch_id")
