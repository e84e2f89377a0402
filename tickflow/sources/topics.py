"""Topic sources.

A topic is read either from a Kafka broker or from a dump of its records with the
Kafka source schema (``offset, partition, timestamp, ..., value``). Dumps are read
as batch tables or replayed as streams, in micro-batches cut by offset or by time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import DataStreamReader

from tickflow.model import TOPIC_SCHEMA


def read_topic_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of topic-dump files, oldest file first."""
    reader = spark.readStream.schema(TOPIC_SCHEMA).option("latestFirst", "false").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def stage_replay(records: DataFrame, path: str, batch: Column) -> str:
    """Write records to ``path``, one file per value of the whole number ``batch``, so
    that a file stream with ``maxFilesPerTrigger=1`` replays them in that order.

    All files are written in one job, each by one task: choose ``batch`` so that a
    micro-batch fits a task. A file stream takes files by modification time, which
    is set afterwards; the file system must allow that, as HDFS and local disks do.
    Records whose ``batch`` is null come first."""
    (
        records.withColumn("replay_batch", F.coalesce(batch.cast("bigint"), F.lit(-1)))
        .repartition("replay_batch")
        .sortWithinPartitions("replay_batch", "partition", "offset")
        .write.partitionBy("replay_batch")
        .parquet(path)
    )
    spark = records.sparkSession
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/replay_batch=*/*.parquet")
    system = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
    files = [status.getPath() for status in system.globStatus(pattern)]
    files.sort(key=lambda file: int(file.getParent().getName().partition("=")[2]))
    for at, file in enumerate(files):
        system.setTimes(file, 1_000_000_000_000 + at, -1)
    return path


def read_message_folder(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a folder of JSON message lines, one message per line, as ``value``."""
    return spark.read.text(path)


def kafka_stream_reader(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    fail_on_data_loss: bool = False,
    extra_options: dict | None = None,
) -> DataStreamReader:
    """A Kafka stream reader for one topic. ``load()`` needs the Kafka connector on
    the classpath; the returned reader yields the topic-dump schema."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(bool(fail_on_data_loss)).lower())
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    for k, v in (extra_options or {}).items():
        reader = reader.option(k, v)
    return reader
