"""Scoring ticks against published window statistics.

Ticks and statistics entries meet in an inner equi-join on symbol and exact
event time. Statistics grow with the data, so no side is broadcast by hint; the
planner picks the strategy from measured sizes. After the join both collapse
steps group on keys that contain the join keys, so they reuse the join's
partitioning and add no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickflow.functions import encode_json
from tickflow.model import MIN_STD
from tickflow.operators.stats import guarded_zscore


def pair_ticks_with_stats(ticks: DataFrame, entries: DataFrame, min_std: float = MIN_STD) -> DataFrame:
    """Every (tick, statistics entry) pair with the same symbol and timestamp, scored.

    ``ticks``: valid ticks with symbol, timestamp, price (other columns prefixed
    ``tick_``); ``entries``: usable statistics entries with timestamp, symbol,
    window, avg_price, std_price (other columns prefixed ``stats_``)."""
    t = ticks.select(
        "symbol", "timestamp", "price", *[F.col(c).alias(f"tick_{c}") for c in ticks.columns
                                          if c not in ("symbol", "timestamp", "price")]
    )
    s = entries.select(
        "symbol", "timestamp", "window", "avg_price", "std_price",
        *[F.col(c).alias(f"stats_{c}") for c in entries.columns
          if c not in ("symbol", "timestamp", "window", "avg_price", "std_price")],
    )
    joined = t.join(s, ["symbol", "timestamp"], "inner")
    return joined.withColumn(
        "zscore_price", guarded_zscore(F.col("price"), F.col("avg_price"), F.col("std_price"), min_std)
    )


def collapse_scores(scores: DataFrame) -> DataFrame:
    """Largest signed score per (timestamp, symbol, window)."""
    return scores.groupBy("timestamp", "symbol", "window").agg(F.max("zscore_price").alias("zscore_price"))


def nest_zscores(flat: DataFrame) -> DataFrame:
    """One envelope per (timestamp, symbol): zscores sorted by label."""
    entry = F.struct("window", "zscore_price")
    return flat.groupBy("timestamp", "symbol").agg(F.array_sort(F.collect_list(entry)).alias("zscores"))


def encode_zscores(envelopes: DataFrame) -> DataFrame:
    """Add ``value``, the JSON z-score message {timestamp, symbol, zscores}."""
    return envelopes.withColumn("value", encode_json("timestamp", "symbol", "zscores"))
