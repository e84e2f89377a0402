"""Streaming queries over the feed's tables, one function per question.

Each function replays a topic table as a stream (``<data_dir>/<table>.parquet``),
runs the streaming job to the end of the available input with a checkpoint under
the session's shared checkpoint folder, and returns what the job wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickflow.model import DEFAULT_SPECS
from tickflow.operators.ticks import decode_tick_messages
from tickflow.sources.tables import read_table, table_path, work_dir
from tickflow.sources.topics import read_topic_stream, stage_replay
from tickflow.streaming import jobs
from tickflow.streaming.alerts import current_episodes, zscore_alerts_job

# Records per micro-batch when replaying the tick topic like the live job.
LIVE_RECORDS_PER_BATCH = 100
# Broker time that each micro-batch covers in the replay used to measure late drops:
# no more than the watermark delay, as ticks come some ten seconds to a few minutes late.
LATE_REPORT_SECONDS = 10


def stream_decode_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tick topic decoded as a stream and written out as typed ticks."""
    out = work_dir(spark, "stream_decode_ticks")
    with jobs.state_partitions(spark):
        q = jobs.decode_ticks_job(read_topic_stream(spark, table_path(data_dir, "tick_messages")),
                                  f"{out}/ticks", f"{out}/checkpoint")
        jobs.await_all(q)
    return spark.read.parquet(f"{out}/ticks").select("partition", "offset", "symbol", "price", "timestamp")


def stream_provisional_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early window statistics upserted by key as the stream runs."""
    out = work_dir(spark, "stream_provisional_stats")
    ticks = decode_tick_messages(read_topic_stream(spark, table_path(data_dir, "tick_messages")))
    with jobs.state_partitions(spark):
        q = jobs.provisional_stats_job(ticks, out, f"{out}/checkpoint", DEFAULT_SPECS)
        jobs.await_all(q)
    return jobs.current_provisional_stats(spark, out)


def _load(spark, data_dir, name):
    out = work_dir(spark, name)
    with jobs.state_partitions(spark):
        q = jobs.load_job(read_topic_stream(spark, table_path(data_dir, "zscore_messages")),
                          read_table(spark, data_dir, "window_specs"), out, f"{out}/checkpoint")
        jobs.await_all(q)
    return out


def stream_load_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows after the z-score topic is loaded as a stream."""
    out = _load(spark, data_dir, "stream_load_zscores")
    return jobs.stored_rows(spark, out)


def records_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records in each micro-batch of the z-score load stream."""
    out = _load(spark, data_dir, "records_per_batch")
    return jobs.batch_log(spark, out)


def stream_upsert_zscore_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents merged with the z-score topic read as a stream (one document
    per window, instant and symbol; the latest publication wins)."""
    out = work_dir(spark, "stream_upsert_zscore_documents")
    window_specs = read_table(spark, data_dir, "window_specs")
    with jobs.state_partitions(spark):
        q = jobs.document_updates_job(read_topic_stream(spark, table_path(data_dir, "zscore_messages")),
                                      window_specs, out, f"{out}/checkpoint")
        jobs.await_all(q)
    return jobs.current_documents(spark, read_table(spark, data_dir, "zscore_documents"), window_specs, out)


def stream_zscore_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes of extreme scores after the z-score topic is read as a stream."""
    out = work_dir(spark, "stream_zscore_alerts")
    q = zscore_alerts_job(read_topic_stream(spark, table_path(data_dir, "zscore_messages")),
                          read_table(spark, data_dir, "window_specs"), out, f"{out}/checkpoint")
    jobs.await_all(q)
    return current_episodes(spark, out)


def _replay(spark, data_dir, name, batch):
    out = work_dir(spark, name)
    stage_replay(read_table(spark, data_dir, "tick_messages"), f"{out}/replay", batch)
    return out, read_topic_stream(spark, f"{out}/replay", max_files_per_trigger=1)


def stream_late_ticks(spark: SparkSession, data_dir: str, batch_seconds: int = LATE_REPORT_SECONDS) -> DataFrame:
    """Tick contributions the streaming statistics job dropped behind its watermark,
    with the watermark each micro-batch ran with. The tick topic is replayed by broker
    time over all its partitions, ``batch_seconds`` per micro-batch. Ticks are dropped
    behind the watermark of the micro-batches before the last, so those that are late by
    less than two micro-batches may still count: keep them well below the lateness to be
    reported. The run time grows with the number of micro-batches. Input rows count
    each of the job's two reads."""
    batch = F.floor(F.unix_micros("timestamp") / (batch_seconds * 1_000_000))
    out, stream = _replay(spark, data_dir, "stream_late_ticks", batch)
    with jobs.state_partitions(spark):
        q = jobs.moving_stats_job(decode_tick_messages(stream), f"{out}/moving", f"{out}/checkpoint", DEFAULT_SPECS)
        jobs.await_all(q)
    rows = jobs.batch_progress(q)
    schema = "batch_id BIGINT, input_rows BIGINT, late_rows_dropped BIGINT, watermark STRING"
    report = spark.createDataFrame(
        [(r["batch_id"], r["input_rows"], r["late_rows_dropped"], r["watermark"]) for r in rows], schema
    )
    return report.select(
        "batch_id", "input_rows", "late_rows_dropped",
        F.to_timestamp("watermark", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX").alias("watermark"),
    )


def rate_limited_stats_replay(spark: SparkSession, data_dir: str,
                              records_per_batch: int = LIVE_RECORDS_PER_BATCH) -> DataFrame:
    """Replay the tick topic in offset order, at most so many records of each topic
    partition per micro-batch, and compute statistics as the live job does: open
    windows are republished as they change and upserted by key."""
    batch = F.floor(F.col("offset") / records_per_batch)
    out, stream = _replay(spark, data_dir, "rate_limited_stats_replay", batch)
    with jobs.state_partitions(spark):
        q = jobs.provisional_stats_job(decode_tick_messages(stream), out, f"{out}/checkpoint", DEFAULT_SPECS)
        jobs.await_all(q)
    return jobs.current_provisional_stats(spark, out)


__all__ = [
    "stream_decode_ticks", "stream_provisional_stats", "stream_load_zscores", "records_per_batch",
    "stream_late_ticks", "rate_limited_stats_replay", "stream_upsert_zscore_documents",
    "stream_zscore_alerts",
]
