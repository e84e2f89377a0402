"""Whether other symbols follow a leading one, and with what delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickflow.functions import correlation

MINUTE = 60_000_000


def busiest_symbol(candles: DataFrame) -> str | None:
    """The symbol with the most ticks, of equals the first in code-point order; None without candles."""
    most = candles.groupBy("symbol").agg(F.sum("n_ticks").alias("n")).orderBy(F.desc("n"), "symbol").first()
    return most and most.symbol


def minute_changes(candles: DataFrame) -> DataFrame:
    """symbol, end_us and change: each one-minute candle's close against that of the minute before.

    Both closes must exist and be above 0. Each candle goes to its own minute and to the next one, so a symbol's
    minutes spread over tasks instead of being sorted in one."""
    end = F.unix_micros("timestamp")
    own = F.struct(end.alias("end_us"), F.col("close_price").alias("now"), F.lit(None).cast("double").alias("before"))
    following = F.struct((end + MINUTE).alias("end_us"), F.lit(None).cast("double").alias("now"), F.col("close_price").alias("before"))
    halves = candles.where("close_price > 0").select("symbol", F.inline(F.array(own, following)))
    pairs = halves.groupBy("symbol", "end_us").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    return pairs.where("now is not null and before is not null").select("symbol", "end_us", (F.col("now") / F.col("before") - 1).alias("change"))


def lead_lag_correlations(candles: DataFrame, lead_symbol: str | None, max_lag: int = 5) -> DataFrame:
    """How the changes of every other symbol go with those of ``lead_symbol``, up to ``max_lag`` minutes earlier or later.

    ``candles`` are one-minute candles. At a positive lag the symbol follows. Symbols and lags without a pair of
    changes are left out. Output: lead_symbol, symbol, lag_minutes, n_pairs, correlation (null if either side has one value
    only) and beta, the slope on the lead's changes (null if those have one value only)."""
    changes = minute_changes(candles)
    lags = F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag))).alias("lag_minutes")
    lead = changes.where(F.col("symbol") == F.lit(lead_symbol)).select("end_us", F.col("change").alias("led"), lags)
    lead = lead.withColumn("end_us", F.col("end_us") + F.col("lag_minutes") * MINUTE)
    pairs = changes.where(F.col("symbol") != F.lit(lead_symbol)).join(lead, "end_us")
    slope = F.when(F.min("led") < F.max("led"), F.regr_slope("change", "led"))
    return pairs.groupBy("symbol", "lag_minutes").agg(
        F.count("*").alias("n_pairs"), correlation("led", "change").alias("correlation"), slope.alias("beta"),
    ).select(F.lit(lead_symbol).cast("string").alias("lead_symbol"), "symbol", "lag_minutes", "n_pairs", "correlation", "beta")
