"""Sinks: JSON message folders, per-window result stores, Kafka topics and MongoDB collections.

Result stores are Parquet folders partitioned by window label, so reading one
label prunes every other partition at the scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

STORE_SCHEMA = "timestamp TIMESTAMP, symbol STRING, zscore_price DOUBLE, collection STRING, window STRING"


def write_message_folder(messages: DataFrame, path: str, mode: str = "append") -> None:
    """Write the ``value`` column as JSON lines, one message per line."""
    messages.select(F.col("value").cast("string")).write.mode(mode).text(path)


def write_by_window(rows: DataFrame, path: str, batch_id: int | None = None) -> None:
    """Store rows under one partition per window label (and per id of the micro-batch or
    load when given). Partitions are overwritten dynamically, so writing the same batch twice
    leaves one copy."""
    parts = ["window"]
    if batch_id is not None:
        rows = rows.withColumn("batch_id", F.lit(int(batch_id)))
        parts.append("batch_id")
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def read_window_store(spark: SparkSession, path: str, label: str | None = None) -> DataFrame:
    """Rows of a per-window store, optionally one label only (a partition-pruned read).

    The schema is declared so that labels such as ``1h`` stay text."""
    df = (
        spark.read.schema(STORE_SCHEMA + ", batch_id BIGINT")
        .option("basePath", path)
        .parquet(path)
    )
    if label is not None:
        df = df.where(F.col("window") == label)
    return df.select("timestamp", "symbol", "window", "zscore_price", "collection")


def kafka_topic(bootstrap_servers: str, topic: str) -> Callable[[DataFrame], None]:
    """An output for jobs that publish messages: sends their ``value`` column, unkeyed.

    A micro-batch replayed after a failure is sent again."""

    def send(messages: DataFrame) -> None:
        options = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}
        messages.select("value").write.format("kafka").options(**options).save()

    return send


def mongodb_collections(connection_uri: str, database: str, collections: list[str]) -> Callable[[DataFrame], None]:
    """An output for load jobs: upserts each row into the one of ``collections`` that its
    ``collection`` column names."""

    def send(rows: DataFrame) -> None:
        for name in collections:
            chosen = rows.where(F.col("collection") == name).drop("collection", "batch_id")
            options = mongodb_writer_options(connection_uri, database, name)
            chosen.write.format("mongodb").options(**options).mode("append").save()

    return send


def mongodb_writer_options(connection_uri: str, database: str, collection: str) -> dict:
    """Options of the MongoDB Spark connector (10.x) for one collection. Documents
    are upserted on their id fields so that a replayed batch adds nothing."""
    return {
        "connection.uri": connection_uri,
        "database": database,
        "collection": collection,
        "operationType": "update",
        "idFieldList": "window,timestamp,symbol",
        "upsertDocument": "true",
    }
