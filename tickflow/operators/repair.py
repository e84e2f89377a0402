"""Repairing stored scores from the tick topic after an outage."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, functions as F

from tickflow.model import WindowSpec
from tickflow.operators.documents import DOC_COLUMNS, keyed_documents

KEY = ["window", "timestamp", "symbol"]


def repaired_scores(right: DataFrame, documents: DataFrame, earliest_us: int | None, specs: Iterable[WindowSpec]) -> DataFrame:
    """One row per (window, timestamp, symbol) that has a recomputed score in ``right`` or a stored document.

    The recomputed score counts, unless there is none, or the window begins before ``earliest_us``, the time of the
    topic's first tick, and a score is stored: older ticks may have left the topic, so the stored score stays.
    Output: window, timestamp, symbol, zscore_price, n_documents, and stored_zscore_price, doc_id and collection of the
    document with the greatest doc_id. Both inputs are stacked and shuffled once."""
    recomputed = right.select(*KEY, F.col("zscore_price").alias("right"), F.lit(0).alias("n"))
    held = keyed_documents(documents).select(*KEY, "doc_id", "collection", F.col("zscore_price").alias("stored"), F.lit(1).alias("n"))
    keyed = recomputed.unionByName(held, allowMissingColumns=True).groupBy(*KEY).agg(
        F.max("right").alias("right"), F.max_by("stored", "doc_id").alias("stored_zscore_price"), F.max("doc_id").alias("doc_id"),
        F.max_by("collection", "doc_id").alias("collection"), F.sum("n").alias("n_documents"),
    )
    length = F.coalesce(*[F.when(F.col("window") == s.label, F.lit(s.length_seconds * 1_000_000)) for s in specs])
    cut_off = F.col("stored_zscore_price").isNotNull() & (F.unix_micros("timestamp") - length < F.lit(earliest_us))
    stays = F.col("right").isNull() | F.coalesce(cut_off, F.lit(False))
    score = F.when(stays, F.col("stored_zscore_price")).otherwise(F.col("right"))
    return keyed.select(*KEY, score.alias("zscore_price"), "stored_zscore_price", "n_documents", "doc_id", "collection")


def as_documents(repaired: DataFrame, documents: DataFrame, specs: Iterable[WindowSpec]) -> DataFrame:
    """The documents to store after a repair: one per key, and those without timestamp or symbol as they are.

    A document that is new gets an id made of its key, so that a repeated repair writes the same one. ``loose_id`` is
    null for the former and tells the latter apart, which have no key but their content."""
    seconds = F.lpad(F.lower(F.hex(F.unix_timestamp("timestamp"))), 8, "0")
    new_id = F.concat(seconds, F.left(F.md5(F.to_json(F.struct(*KEY))), F.lit(16)))
    destination = F.coalesce("collection", *[F.when(F.col("window") == s.label, F.lit(s.collection)) for s in specs])
    keyed = repaired.select(F.coalesce("doc_id", new_id).alias("doc_id"), destination.alias("collection"), *KEY, "zscore_price")
    loose = documents.where("timestamp is null or symbol is null").select(*DOC_COLUMNS)
    return keyed.withColumn("loose_id", F.lit(None).cast("string")).unionByName(loose.withColumn("loose_id", F.md5(F.to_json(F.struct(*DOC_COLUMNS)))))
