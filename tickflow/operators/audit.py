"""Feed audits of a tick topic: health per symbol, late arrivals, arrival lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tickflow.model import WATERMARK_DELAY_SECONDS
from tickflow.operators.ticks import is_valid_tick

# Offsets per chunk when computing running maxima along a topic partition.
CHUNK_OFFSETS = 1 << 16


def feed_quality(decoded: DataFrame) -> DataFrame:
    """Per decoded symbol (null symbols form one group): message counts, unusable
    fields, distinct valid instants and the valid time range."""
    valid = is_valid_tick()
    price = F.col("price")
    valid_ts = F.when(valid, F.col("timestamp"))
    return decoded.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(valid, 1)).alias("n_valid"),
        F.count(F.when(price.isNull(), 1)).alias("n_null_price"),
        F.count(F.when(F.isnan(price), 1)).alias("n_nan_price"),
        F.count(F.when(F.col("timestamp").isNull(), 1)).alias("n_null_timestamp"),
        F.countDistinct(valid_ts).alias("n_instants"),
        F.min(valid_ts).alias("first_ts"),
        F.max(valid_ts).alias("last_ts"),
    )


def late_ticks(decoded: DataFrame, allowed_seconds: float = WATERMARK_DELAY_SECONDS,
               chunk_offsets: int = CHUNK_OFFSETS) -> DataFrame:
    """Valid ticks whose event time is more than ``allowed_seconds`` behind the
    greatest event time of valid ticks at smaller offsets of their partition.

    A running maximum along a whole topic partition would put the partition in
    one task. Instead offsets are cut into fixed chunks: each chunk's maximum is
    an ordinary aggregate, the maximum of all earlier chunks comes from the small
    per-chunk table, and the running maximum inside a chunk is a window over at
    most ``chunk_offsets`` rows. Output: partition, offset, symbol, timestamp,
    lateness_seconds.
    """
    v = decoded.where(is_valid_tick()).select(
        "partition", "offset", "symbol", "timestamp",
        F.unix_micros("timestamp").alias("t_us"),
        F.floor(F.col("offset") / F.lit(int(chunk_offsets))).cast("bigint").alias("chunk"),
    )
    chunk_max = v.groupBy("partition", "chunk").agg(F.max("t_us").alias("chunk_max"))
    before = Window.partitionBy("partition").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_max.select("partition", "chunk", F.max("chunk_max").over(before).alias("carry_us"))
    inside = Window.partitionBy("partition", "chunk").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    ran = v.withColumn("run_us", F.max("t_us").over(inside)).join(carry, ["partition", "chunk"], "left")
    prior = F.greatest(F.col("run_us"), F.col("carry_us"))
    lateness = (prior - F.col("t_us")) / F.lit(1_000_000.0)
    return (
        ran.withColumn("lateness_seconds", lateness)
        .where(F.col("lateness_seconds") > F.lit(float(allowed_seconds)))
        .select("partition", "offset", "symbol", "timestamp", "lateness_seconds")
    )


def arrival_lag_quantiles(decoded: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per symbol: exact count of valid ticks and approximate 50th, 90th and 99th
    percentiles of arrival lag (broker time minus event time, seconds).

    ``percentile_approx`` keeps mergeable sketches, so a busy symbol is summarised
    per task and never gathered in one place; rank error is about 1/accuracy."""
    lag = (F.unix_micros("logged_at") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (
        decoded.where(is_valid_tick())
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("symbol", "n", F.col("q")[0].alias("lag_p50"), F.col("q")[1].alias("lag_p90"),
                F.col("q")[2].alias("lag_p99"))
    )

