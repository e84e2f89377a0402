"""Open, high, low and close prices over windows that do not overlap."""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, functions as F

from tickflow.model import DEFAULT_SPECS

CANDLE_COLUMNS = ["timestamp", "symbol", "window", "open_price", "high_price", "low_price", "close_price", "n_ticks"]


def _end_of(seconds: Column) -> Column:
    """The end of the window of so many seconds that holds ``t_us``."""
    length = seconds * 1_000_000
    return (F.col("t_us") - F.pmod("t_us", length) + length).alias("end_us")


def _merged() -> list[Column]:
    """First, last, extreme and counted values of rows that hold the same of shorter spans."""
    return [F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"), F.min("low").alias("low"), F.sum("n").alias("n")]


def price_candles(ticks: DataFrame, lengths: dict[str, int] | None = None) -> DataFrame:
    """One candle per symbol, label and span [end - length, end) with ticks, stamped with its end.

    ``ticks`` hold one price per symbol and timestamp; ``lengths`` maps labels to whole seconds and defaults to the
    lengths of the default windows. Ends are multiples of the length since the epoch. Ticks are reduced once, to the
    longest span that divides all lengths; candles of every length are merged from those."""
    lengths = lengths or {s.label: s.length_seconds for s in DEFAULT_SPECS}
    timed = ticks.withColumn("t_us", F.unix_micros("timestamp"))
    at = F.struct("t_us", "price")
    tick = timed.select("symbol", "t_us", at.alias("first"), at.alias("last"), F.col("price").alias("high"), F.col("price").alias("low"), F.lit(1).alias("n"))
    short = tick.groupBy("symbol", _end_of(F.lit(gcd(*lengths.values())))).agg(*_merged())
    spans = F.array(*[F.struct(F.lit(label).alias("window"), F.lit(seconds).cast("bigint").alias("seconds")) for label, seconds in lengths.items()])
    long = short.withColumn("t_us", F.col("first.t_us")).select("*", F.inline(spans))
    candles = long.groupBy("symbol", "window", _end_of(F.col("seconds"))).agg(*_merged())
    return candles.select(
        F.timestamp_micros("end_us").alias("timestamp"), "symbol", "window", F.col("first.price").alias("open_price"),
        F.col("high").alias("high_price"), F.col("low").alias("low_price"), F.col("last.price").alias("close_price"), F.col("n").alias("n_ticks"),
    )
