"""Cutting the lineage of intermediate results so that lost executors do not repeat finished work."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, named by `spark.checkpoint.dir`.

    Only a session with a local master, whose executors share the driver's disk, may
    leave it unset.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if context.master != "local" and not context.master.startswith("local["):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="corpus-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def cut(df: DataFrame) -> DataFrame:
    """`df`, computed once and read from a checkpoint from then on."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


#: Parquet looks at the size of what it holds after a hundred rows only, unless told to look after each.
LARGE_ROWS = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}


def store(df: DataFrame, large_rows: bool = False) -> DataFrame:
    """Like `cut`, but as Parquet, which takes less room for large results; the files stay for the folder's owner to clear.

    With `large_rows`, for rows of megabytes, tasks write and read few rows at once, however many they have."""
    path = f"{shared_folder(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.options(**LARGE_ROWS if large_rows else {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
