"""As-of lookups: for each point in time, the latest value at or before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

# Seconds of one key that a task goes through at once.
SLICE_SECONDS = 300


def latest_at(points: DataFrame, values: DataFrame, key: str, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Each row of ``points`` with ``found``, the (timestamp, value) of its key's latest row in ``values`` at or before
    its ``at``, or null.

    ``points`` has ``key`` and ``at`` beside other columns; ``values`` has ``key``, ``timestamp`` and ``value``.
    Both are sorted together within slices of time, so a busy key spreads over many tasks. What earlier
    slices end with is one row a slice, and is carried over per key. A row without key or ``at`` finds nothing."""
    rest = [c for c in points.columns if c not in (key, "at")]
    carried = F.struct(*rest).alias("point") if rest else F.struct(F.lit(True)).alias("point")
    nothing = F.lit(None)
    asked = points.select(key, F.col("at"), carried, nothing.cast(f"struct<timestamp: timestamp, value: {values.schema['value'].dataType.simpleString()}>").alias("held"))
    given = values.select(key, F.col("timestamp").alias("at"), nothing.cast(asked.schema["point"].dataType).alias("point"), F.struct("timestamp", "value").alias("held"))
    rows = asked.unionByName(given).withColumn("slice", F.expr(f"unix_micros(at) div {slice_seconds * 1_000_000}"))
    # At equal times values come before points.
    within = Window.partitionBy(key, "slice").orderBy("at", F.col("held").isNull())
    rows = rows.withColumn("own", F.last("held", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0)))
    ends = rows.groupBy(key, "slice").agg(F.max("held").alias("end"))
    before = Window.partitionBy(key).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(F.col(key).alias("_key"), F.col("slice").alias("_slice"), F.last("end", ignorenulls=True).over(before).alias("earlier"))
    asked = rows.where("point is not null")
    found = asked.join(ends, (F.col(key) == F.col("_key")) & (F.col("slice") == F.col("_slice")), "left")
    return found.select(key, "at", *[F.col("point")[c].alias(c) for c in rest], F.coalesce("own", "earlier").alias("found"))
