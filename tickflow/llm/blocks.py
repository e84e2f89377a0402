"""Comparing all members of groups of any size in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members compared with as many others at once.
BLOCK = 256


def compare_blocks(
    members: DataFrame, group: str, key: str, columns: list[str], compare: Callable[[list[tuple], bool], pa.RecordBatch], schema: str
) -> DataFrame:
    """What `compare` makes of the members of each group, every pair meeting exactly once.

    A group is cut into blocks of about `BLOCK` members by a hash of `key`. `compare`
    gets rows (second, key, *columns) and whether only pairs that differ in `second`
    count, which is so when two blocks meet; else it gets one block. Groups of one
    member are left out.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("_blocks"), F.count("*").alias("_size"))
    placed = members.join(sizes.where("_size > 1"), group).withColumn("_own", F.pmod(F.xxhash64(key), "_blocks").cast("int"))
    placed = placed.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    pair = F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other")).alias("_pair")
    across, second = (F.col("_own") != F.col("_other")).alias("_across"), (F.col("_own") > F.col("_other")).alias("_second")
    ordered = placed.select(pair, across, second, key, *columns).repartition("_pair").sortWithinPartitions("_pair")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, held = None, []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if row[:2] != pair:
                    if len(held) > 1:
                        yield compare(held, pair[1])
                    pair, held = row[:2], []
                held.append(row[2:])
        if len(held) > 1:
            yield compare(held, pair[1])

    return ordered.mapInArrow(run, schema)
