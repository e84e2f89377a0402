"""Windows whose live statistics missed late ticks, restated with them.

A live job drops a tick from each window that its watermark has already passed. The
watermark of a message is the greatest event time logged before it, in the order of the
whole topic, less the allowed delay. That running maximum is computed in parallel: the log
is cut into ranges, each task runs along its own range, and the maxima of earlier ranges,
one number a range, are added afterwards. Only late ticks are then handled one by one; all others
enter an affected window together, as its statistics without them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, functions as F

from tickflow.model import DEFAULT_SPECS, WATERMARK_DELAY_SECONDS
from tickflow.operators.stats import MICROS, combine_pieces, of_windows, window_statistics
from tickflow.operators.ticks import decode_tick_messages, is_valid_tick

LOG_ORDER = ["timestamp", "partition", "offset"]
NOTHING = np.iinfo(np.int64).min


def with_log_maximum(messages: DataFrame, materialize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The ticks of a topic: symbol, price, timestamp and earlier_us, the greatest event time (epoch microseconds) of
    all messages logged before, null for the first. ``materialize`` stores a table and reads it back."""

    def run_along(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, highest = TaskContext.get().partitionId(), NOTHING
        for batch in batches:
            times = pc.fill_null(batch.column("t_us"), NOTHING).to_numpy()
            reached = np.maximum.accumulate(np.r_[highest, times])
            before, highest = reached[:-1], reached[-1]
            added = [pa.array(before, mask=before == NOTHING), pa.array(np.full(len(before), part))]
            columns = [batch.column(name) for name in ("symbol", "price", "timestamp", "t_us")]
            yield pa.RecordBatch.from_arrays([*columns, *added], names=["symbol", "price", "timestamp", "t_us", "before_us", "part"])

    # Decoding comes after the ranges, which are found by reading the messages once more.
    ordered = messages.select(*LOG_ORDER, "value").repartitionByRange(*LOG_ORDER).sortWithinPartitions(*LOG_ORDER)
    ticks = decode_tick_messages(ordered).select("symbol", "price", "timestamp", F.unix_micros("timestamp").alias("t_us"))
    ran = materialize(ticks.mapInArrow(
        run_along, "symbol STRING, price DOUBLE, timestamp TIMESTAMP, t_us BIGINT, before_us BIGINT, part BIGINT"
    ))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ran.groupBy("part").agg(F.max("t_us").alias("t_us")).select("part", F.max("t_us").over(earlier).alias("carried_us"))
    return ran.join(F.broadcast(carried), "part").select("symbol", "price", "timestamp", F.greatest("before_us", "carried_us").alias("earlier_us"))


def _windows_of_tick(spec) -> Column:
    """The label of one spec and the ends of its windows that hold a tick at ``t_us``."""
    length, slide = (F.lit(int(seconds) * MICROS) for seconds in (spec.length_seconds, spec.slide_seconds))
    t = F.col("t_us")
    first, last = t - length + slide - F.pmod(t - length, slide), t - F.pmod(t, slide)
    return F.struct(F.lit(spec.label).alias("window"), F.when(first <= last, F.sequence(first + length, last + length, slide)).alias("ends"))


def late_windows(ticks: DataFrame, specs=DEFAULT_SPECS, delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Windows with late ticks: timestamp (end), symbol, window, n_late, statistics without the late ticks
    (live_avg_price, live_std_price, null when none is left) and with all (avg_price, std_price).

    ``ticks`` come from ``with_log_maximum``. A tick is late for a window whose end is not after its watermark."""
    valid = ticks.where(is_valid_tick()).withColumn("t_us", F.unix_micros("timestamp"))
    watermark = F.col("earlier_us") - delay_seconds * MICROS
    behind = F.coalesce(watermark > F.col("t_us"), F.lit(False))
    single = (
        valid.where(behind)
        .select("symbol", "price", watermark.alias("watermark"), F.inline(F.array(*map(_windows_of_tick, specs))))
        .select("symbol", "price", "watermark", "window", F.explode("ends").alias("end_us"))
        .select("symbol", "window", "end_us", F.lit(True).alias("member"), F.lit(1).cast("bigint").alias("n"), F.col("price").alias("mean"),
                F.lit(0.0).alias("var"), F.col("price").alias("lo"), F.col("price").alias("hi"), F.lit(None).cast("double").alias("head"),
                (F.col("end_us") <= F.col("watermark")).alias("late"))
    )
    affected = single.where("late").select("symbol", "window", "end_us").distinct()
    others = (
        window_statistics(valid.where(~behind), specs, only=affected)
        .select("symbol", "end_us", F.inline("windows"))
        .select("symbol", "window", "end_us", F.lit(True).alias("member"), "n", "mean", "var", "lo", "hi",
                F.lit(None).cast("double").alias("head"), F.lit(False).alias("late"))
    )
    pieces = of_windows(single, affected).unionByName(others)
    # Late pieces count for the restated statistics only, all others for the live ones too.
    pieces = pieces.withColumn("live", F.explode(F.when(F.col("late"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))))
    found = combine_pieces(pieces, ["symbol", "window", "end_us", "live"])
    live, n = F.col("live"), F.max(F.when(~F.col("live"), F.col("n")))
    both = found.groupBy("symbol", "window", "end_us").agg(
        (n - F.coalesce(F.max(F.when(live, F.col("n"))), F.lit(0))).alias("n_late"),
        *[F.max(F.when(live, F.col(c))).alias(f"live_{c}") for c in ("avg_price", "std_price")],
        *[F.max(F.when(~live, F.col(c))).alias(c) for c in ("avg_price", "std_price")],
    )
    return both.select(F.timestamp_micros("end_us").alias("timestamp"), "symbol", "window", "n_late",
                       "live_avg_price", "live_std_price", "avg_price", "std_price")
