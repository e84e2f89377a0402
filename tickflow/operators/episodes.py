"""Episodes: runs of extreme scores of one symbol and window, close enough in time to belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tickflow.functions import is_finite

EPISODE_KEY = ["symbol", "window", "started_at"]
# A z-score of this magnitude or more is extreme.
EXTREME = 3.0


def extreme_scores(flat: DataFrame, window_specs: DataFrame, threshold: float = EXTREME) -> DataFrame:
    """Each extreme instant as an episode of its own, for the labels in ``window_specs``.

    ``flat`` has timestamp, symbol, window and zscore_price. Columns: those of ``join_episodes``."""
    lengths = window_specs.groupBy(F.col("label").alias("window")).agg(F.max("length_seconds").alias("seconds"))
    score = F.col("zscore_price")
    extreme = flat.dropna(subset=["timestamp", "symbol"]).where(is_finite(score) & (F.abs(score) >= threshold)).join(lengths, "window")
    best = extreme.groupBy("symbol", "window", "seconds", "timestamp").agg(F.max_by(score, F.struct(F.abs(score), score)).alias("peak_zscore"))
    return best.select("symbol", "window", "seconds", F.col("timestamp").alias("started_at"), F.col("timestamp").alias("ended_at"),
                       F.array("timestamp").alias("instants"), "peak_zscore")


def _joined(episodes: DataFrame, *within) -> DataFrame:
    key = ["symbol", "window", "seconds", *within]
    order = Window.partitionBy(*key).orderBy("started_at", "ended_at")
    reached = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.unix_micros("started_at") - F.unix_micros(reached) >= F.col("seconds") * 1_000_000, F.lit(True))
    numbered = episodes.withColumn("_apart", apart.cast("int")).withColumn("_number", F.sum("_apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    peak = F.col("peak_zscore")
    return numbered.groupBy(*key, "_number").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("instants")))).alias("instants"),
        F.max_by(peak, F.struct(F.abs(peak), peak)).alias("peak_zscore"),
    ).drop("_number", *within)


def join_episodes(episodes: DataFrame) -> DataFrame:
    """Episodes of one symbol and window that are less than the window's length apart, made one.

    Columns: symbol, window, seconds (the window's length), started_at, ended_at, instants (distinct, in order) and
    peak_zscore, the score of greatest magnitude and the positive one on a tie. Joining is a union of sets, so neither
    order nor repetition matters. Days are joined first, so that a task holds no symbol's whole history of scores."""
    by_day = _joined(episodes.withColumn("_day", F.to_date("started_at")), "_day")
    return _joined(by_day)
