"""Live alerts: episodes of extreme z-scores, kept current and published as they change."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions import encode_json
from tickflow.operators.envelopes import decode_zscore_messages, flatten_zscores
from tickflow.operators.episodes import EPISODE_KEY, EXTREME, extreme_scores, join_episodes
from tickflow.sources.keyed_tables import KeyedTable
from tickflow.streaming.jobs import _start, write_batch

ALERT_COLUMNS = ["symbol", "window", "started_at", "ended_at", "n_instants", "peak_zscore"]


def episode_table(spark: SparkSession, path: str) -> KeyedTable:
    """The stored episodes, in parts of the day that they started on."""
    return KeyedTable(spark, path, EPISODE_KEY, "unix_micros(started_at) div 86400000000")


def zscore_alerts_job(zscore_records: DataFrame, window_specs: DataFrame, out_dir: str, checkpoint: str, threshold: float = EXTREME,
                      trigger: dict | None = None, send: Callable[[DataFrame], None] | None = None) -> StreamingQuery:
    """Group a stream of z-score envelopes into episodes of extreme scores.

    Each micro-batch's extreme scores are joined with the stored episodes of their symbols and
    windows. New and changed episodes are published as JSON messages, to ``send``, such as
    ``sinks.kafka_topic``, or else to the folder ``out_dir/alerts``, and then take the place of those that they
    were joined from in the keyed table ``out_dir/episodes``. An episode holds its instants, one for each slide of its
    window while scores stay extreme. So messages may come in any order, late or twice, and a replayed micro-batch
    finds nothing to change."""
    flat = flatten_zscores(decode_zscore_messages(zscore_records)).select("timestamp", "symbol", "window", "zscore_price")

    def update(batch: DataFrame, batch_id: int) -> None:
        table = episode_table(batch.sparkSession, f"{out_dir}/episodes")
        fresh = extreme_scores(batch, window_specs, threshold).persist(StorageLevel.MEMORY_AND_DISK)
        stored = table.read()
        if stored is None:
            changed = joined = join_episodes(fresh)
        else:
            stored = stored.join(fresh.select("symbol", "window").distinct(), ["symbol", "window"], "left_semi").select(fresh.columns)
            joined = join_episodes(fresh.unionByName(stored))
            changed = joined.exceptAll(stored)
        changed = changed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if changed.isEmpty():
                return
            messages = changed.withColumn("n_instants", F.size("instants").cast("bigint")).select(encode_json(*ALERT_COLUMNS).alias("value"))
            if send:
                send(messages)
            else:
                write_batch(messages, f"{out_dir}/alerts", batch_id, fmt="text")
            if stored is not None:  # episodes that now belong to one that began earlier
                gone = stored.join(joined, EPISODE_KEY, "left_anti").withColumn("instants", F.expr("cast(array() as array<timestamp>)"))
                changed = changed.unionByName(gone)
            table.merge(changed, gone="size(instants) = 0")
        finally:
            changed.unpersist()
            fresh.unpersist()

    return _start(flat.writeStream.foreachBatch(update).outputMode("append"), checkpoint, trigger)


def current_episodes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The episodes so far: symbol, window, started_at, ended_at, n_instants, peak_zscore."""
    episodes = episode_table(spark, f"{out_dir}/episodes").read()
    if episodes is None:
        return spark.createDataFrame([], "symbol STRING, window STRING, started_at TIMESTAMP, ended_at TIMESTAMP, n_instants BIGINT, peak_zscore DOUBLE")
    return episodes.withColumn("n_instants", F.size("instants").cast("bigint")).select(ALERT_COLUMNS)
