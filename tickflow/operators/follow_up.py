"""What became of the scores: their way through the flow, and how prices moved after them."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickflow.functions import correlation, is_finite
from tickflow.operators.asof import latest_at
from tickflow.operators.documents import latest_per_key
from tickflow.operators.ticks import is_valid_tick

KEY = ["timestamp", "symbol", "window"]


def trace_scores(ticks: DataFrame, stats_entries: DataFrame, zscore_entries: DataFrame, documents: DataFrame) -> DataFrame:
    """When each (timestamp, symbol, window) passed each stage: tick_at, stats_at and zscore_at, the earliest broker
    times, and n_documents, its stored documents.

    The first three tables are decoded and carry ``logged_at``. All four are stacked and shuffled once, on symbol
    and timestamp, since a tick stands for every window that ends at it."""
    time, none = "timestamp", F.lit(None).cast("timestamp")

    def rows(df: DataFrame, window, **found) -> DataFrame:
        stages = {"tick_at": none, "stats_at": none, "zscore_at": none, "documents": F.lit(0)} | found
        return df.select("symbol", time, window.alias("window"), *[value.alias(name) for name, value in stages.items()])

    label, logged = F.col("window"), F.col("logged_at")
    keyed = [df.dropna(subset=KEY) for df in (stats_entries, zscore_entries, documents)]
    stacked = (
        rows(ticks.where(is_valid_tick()), F.lit(None).cast("string"), tick_at=logged)
        .unionByName(rows(keyed[0], label, stats_at=logged))
        .unionByName(rows(keyed[1], label, zscore_at=logged))
        .unionByName(rows(keyed[2], label, documents=F.lit(1)))
        .repartition("symbol", time)
    )
    per_window = stacked.groupBy("symbol", time, "window").agg(
        *[F.min(stage).alias(stage) for stage in ("tick_at", "stats_at", "zscore_at")], F.sum("documents").alias("n_documents")
    )
    # The row without a window holds the ticks of the instant.
    entry = F.struct("window", "stats_at", "zscore_at", "n_documents")
    instants = per_window.groupBy("symbol", time).agg(F.min("tick_at").alias("tick_at"), F.collect_list(entry).alias("entries"))
    found = instants.select(time, "symbol", "tick_at", F.inline("entries")).where("window is not null")
    return found.select(*KEY, "tick_at", "stats_at", "zscore_at", "n_documents")


def signal_backtest(documents: DataFrame, prices: DataFrame, window_specs: DataFrame) -> DataFrame:
    """Per window label: how the price changed over the next window length after high and after low scores.

    Of each (window, timestamp, symbol) the latest stored score counts. ``prices`` has one positive price per symbol
    and timestamp. The change is from the latest price within the window length before the score to the latest within the
    same length after it; scores lacking either are left out.
    Output: window, n_scores, mean_change_high, mean_change_low, correlation."""
    lengths = window_specs.groupBy(F.col("label").alias("window")).agg(F.max("length_seconds").alias("seconds"))
    scores = latest_per_key(documents).where(is_finite(F.col("zscore_price"))).join(lengths, "window")
    start, end = F.unix_micros("timestamp"), F.unix_micros("timestamp") + F.col("seconds") * 1_000_000
    points = scores.select("symbol", "window", "timestamp", "zscore_price", "seconds", F.explode(F.array(start, end)).alias("us"))
    points = points.withColumn("ends", F.col("us") > F.unix_micros("timestamp")).withColumn("at", F.timestamp_micros("us")).drop("us")
    found = latest_at(points, prices.select("symbol", "timestamp", F.col("price").alias("value")), "symbol")
    found = found.where(F.unix_micros("found.timestamp") > F.unix_micros("at") - F.col("seconds") * 1_000_000)
    price = F.col("found.value")
    pairs = found.groupBy("window", "timestamp", "symbol", "zscore_price").agg(
        F.max(F.when(~F.col("ends"), price)).alias("start"), F.max(F.when(F.col("ends"), price)).alias("end")
    )
    change, score = F.col("change"), F.col("zscore_price")
    return pairs.where("start is not null and end is not null").withColumn("change", F.col("end") / F.col("start") - 1).groupBy("window").agg(
        F.count("*").alias("n_scores"), F.avg(F.when(score > 0, change)).alias("mean_change_high"),
        F.avg(F.when(score < 0, change)).alias("mean_change_low"), correlation("zscore_price", "change").alias("correlation"),
    )
