"""Stored tables that take keyed merges on plain files.

A table folder holds ``data/<merge>/part=<number>/*.parquet`` and, for each version, one
small file in ``versions`` that names the folder of every part. A merge rewrites only the
parts that its rows fall into, into a folder of its own, and then adds the next version's
file in one step: readers see the table before the merge or after it, and a merge that
breaks off leaves no trace in either. Files of older versions stay, so that running readers can finish;
the folder's owner may delete those that the latest version does not name.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType


class KeyedTable:
    """A table with one row for each value of ``keys``.

    ``part`` is a SQL expression over the keys that gives a whole number, such as the day of a
    timestamp. It should split the table so that one merge touches few parts."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], part: str):
        self.spark, self.path, self.keys, self.part = spark, path.rstrip("/"), list(keys), part
        self._hadoop = spark._jvm.org.apache.hadoop.fs

    def _files(self, path: str):
        at = self._hadoop.Path(path)
        return at, at.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _latest(self) -> tuple[int, dict]:
        """Number and content of the latest version; 0 for a table that has none yet."""
        folder, files = self._files(f"{self.path}/versions")
        names = [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []
        number = max((int(name) for name in names if name.isdigit()), default=0)
        if not number:
            return 0, {"schema": None, "parts": {}}
        stream = files.open(self._hadoop.Path(folder, f"{number:012d}"))
        try:
            return number, json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _publish(self, number: int, content: dict) -> None:
        staged, files = self._files(f"{self.path}/staged-{uuid.uuid4().hex}")
        target = self._hadoop.Path(f"{self.path}/versions/{number:012d}")
        files.mkdirs(target.getParent())
        stream = files.create(staged, False)
        stream.write(bytearray(json.dumps(content).encode()))
        stream.close()
        if files.exists(target) or not files.rename(staged, target):
            files.delete(staged, False)
            raise RuntimeError(f"another merge into {self.path} made version {number} first; repeat this one")

    def _read(self, content: dict, parts=None) -> DataFrame | None:
        if content["schema"] is None:
            return None
        schema = StructType.fromJson(content["schema"])
        chosen = [f"{self.path}/data/{folder}/part={part}" for part, folder in content["parts"].items()
                  if parts is None or part in parts]
        return self._rows(schema, *chosen) if chosen else self.spark.createDataFrame([], schema)

    def _rows(self, schema: StructType, *paths: str) -> DataFrame:
        """The rows of data folders, without the number of their part."""
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*paths)

    def read(self) -> DataFrame | None:
        """The latest version, or None if nothing was merged yet."""
        return self._read(self._latest()[1])

    def _write(self, rows: DataFrame, folder: str) -> list[str]:
        """Store rows by part under a new folder of ``data`` and return the parts that it has."""
        path, files = self._files(f"{self.path}/data/{folder}")
        rows.withColumn("part", F.expr(self.part).cast("bigint")).hint("rebalance", "part").write.partitionBy("part").parquet(str(path))
        return [name.partition("=")[2] for name in (status.getPath().getName() for status in files.listStatus(path)) if name.startswith("part=")]

    def merge(self, rows: DataFrame, order: list[str] = (), gone: str = "false") -> DataFrame:
        """Put ``rows`` in place of stored rows with equal keys, leave all others as they are, and return the table.

        With ``order``, columns that tell how new a row is, the greatest one of each key stays, be it
        stored or among ``rows``, and at equal ``order`` the one merged now. A row for which the SQL condition
        ``gone`` holds removes its key instead. Merging the same rows again changes nothing. Merges into one
        table must not run at once: the one that ends last fails and can be repeated."""
        number, content = self._latest()
        run = uuid.uuid4().hex
        columns = rows.columns
        touched = self._write(rows, f"{run}-new")
        new = self._rows(rows.schema, f"{self.path}/data/{run}-new")
        both = new.withColumn("_merge", F.lit(1))
        stored = self._read(content, touched)
        if stored is not None:
            both = both.unionByName(stored.withColumn("_merge", F.lit(0)))
        newest = F.max_by(F.struct(*columns), F.struct(*order, "_merge")).alias("row")
        merged = both.groupBy(*self.keys).agg(newest).select("row.*").where(f"not coalesce({gone}, false)")
        parts = {part: folder for part, folder in content["parts"].items() if part not in touched}
        parts |= {part: run for part in self._write(merged, run)}
        self._publish(number + 1, {"schema": json.loads(rows.schema.json()), "parts": parts})
        path, files = self._files(f"{self.path}/data/{run}-new")
        files.delete(path, True)
        return self.read()


def stats_table(spark: SparkSession, path: str) -> KeyedTable:
    """A stored statistics table: one row per window end, symbol and label, in parts of an hour."""
    return KeyedTable(spark, path, ["timestamp", "symbol", "window"], "unix_micros(timestamp) div 3600000000")
