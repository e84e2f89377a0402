"""Rows that a streaming query keeps between micro-batches, as files beside its checkpoint.

Each micro-batch stores its new rows in one pass over its input. Every few micro-batches these take in the earlier rows
that are still needed, so that a query has few files. That suits state of many small rows, which is written and read in
bulk here instead of row by row.

A micro-batch has the watermark that earlier ones set: the greatest event time less the delay, of the input that
is behind if there are several. What lies up to it is final, and given once. As in Spark's own operators, rows still count
if they come after the watermark of the micro-batch before, since what they belong to is not given yet.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from tickflow.streaming.batches import batch_path, query_of_batch, write_batch

# Before any event time.
NEVER = -(2**62)


# Micro-batches whose rows lie apart before they are put together.
MOST_PARTS = 8
# An instant that no watermark reaches.
END_OF_TIME = "9999-12-31 23:59:59"


def with_last_batch(rows: DataFrame, source: DataFrame) -> DataFrame:
    """The streaming ``rows``, which have a watermark, and some that are all null, for ``foreachBatch`` to leave out.

    These come from a count by event time. For a query that has one, Spark runs one more micro-batch when the watermark has moved
    and no input follows, in which the last rows become final. The lowest watermark of a query holds, so it is enough to
    count the records of ``source``, the stream that ``rows`` are made from, at an instant that is never reached: they are not decoded for it."""
    timed = source.select(F.lit(END_OF_TIME).cast("timestamp").alias("timestamp")).withWatermark("timestamp", "0 seconds")
    counts = timed.groupBy(F.window("timestamp", "1 hour")).count()
    return rows.unionByName(counts.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema]))


@dataclass
class Kept:
    """What is known after a micro-batch. Times are microseconds."""

    rows: DataFrame  # with ``is_new``, which tells the rows of this micro-batch
    closed: int  # all up to this time was given before
    final: int  # all up to this time is final now
    late: int
    is_first: bool
    any_new: bool


class KeptRows:
    """The kept rows and watermarks of one query, under ``path``. Handling a micro-batch again gives the same."""

    def __init__(self, path: str, delay: str):
        self.path, self.delay = path, delay
        self._made: set[int] = set()

    def add(self, new: DataFrame, batch_id: int, latest: list[Column], needed: Callable[[int], Column],
            late: Callable[[int], Column]) -> Kept:
        """Store the ``new`` rows of a micro-batch.

        ``latest`` has an aggregate of the new rows for each input, its greatest event time. Given the time up to which all
        is closed, ``needed`` tells which earlier rows stay and ``late`` how many contributions of a new row are lost."""
        spark, query = new.sparkSession, query_of_batch(new)
        seen, closed, parts, earlier = [None] * len(latest), NEVER, [], None
        if batch_id:
            seen, closed, parts = spark.read.parquet(batch_path(f"{self.path}/watermarks", query, batch_id - 1)).first()
            files = [batch_path(f"{self.path}/rows", query, part) for part in parts]
            earlier = spark.read.parquet(*files).where(needed(closed)).withColumn("is_new", F.lit(False))
        delay = F.unix_micros(F.timestamp_micros(F.lit(0)) + F.expr(f"INTERVAL {self.delay}"))
        final = NEVER if None in seen else max(closed, min(seen))
        rows, before = new.withColumn("is_new", F.lit(True)), parts
        if len(parts) >= MOST_PARTS:
            rows, earlier, parts = earlier.unionByName(rows), None, []
        write_batch(rows, f"{self.path}/rows", batch_id)
        stored = spark.read.parquet(batch_path(f"{self.path}/rows", query, batch_id))
        lost, *now = stored.where("is_new").agg(F.sum(late(closed)), *[time - delay for time in latest]).first()
        seen = [max((t for t in times if t is not None), default=None) for times in zip(seen, now)]
        parts = [*parts, batch_id]
        mark = [F.array(*map(F.lit, seen)).cast("array<bigint>"), F.lit(final).cast("bigint"), F.array(*map(F.lit, parts)).cast("array<bigint>")]
        write_batch(spark.range(1).coalesce(1).select(*[c.alias(name) for c, name in zip(mark, ("seen", "closed", "parts"))]),
                    f"{self.path}/watermarks", batch_id)
        self._forget(new, query, batch_id, {*before, *parts})
        every = stored if earlier is None else earlier.unionByName(stored)
        return Kept(every, closed, final, int(lost or 0), not batch_id, any(t is not None for t in now))

    def _forget(self, df: DataFrame, query: str, batch_id: int, needed: set[int]) -> None:
        """Delete the rows that this run stored and neither the next micro-batch nor a replay of this one reads."""
        self._made.add(batch_id)
        for part in self._made - needed:
            old = df.sparkSession._jvm.org.apache.hadoop.fs.Path(batch_path(f"{self.path}/rows", query, part))
            old.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(old, True)
        self._made &= needed
