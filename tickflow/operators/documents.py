"""Stored z-score documents: reads, previews, compaction, summaries and upserts.

Documents are ``doc_id, collection, window, timestamp, symbol, zscore_price``.
Every reduction here is a mergeable aggregate (``min``, ``max_by``), so a hot
symbol or label collapses map-side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickflow.operators.routing import routes
from tickflow.operators.scoring import nest_zscores

DOC_COLUMNS = ["doc_id", "collection", "window", "timestamp", "symbol", "zscore_price"]


def read_window(docs: DataFrame, label: str = "30s") -> DataFrame:
    """Documents of one window label (exact text)."""
    return docs.where(F.col("window") == F.lit(label)).select(*DOC_COLUMNS)


def preview_window(docs: DataFrame, label: str = "30s", n: int = 5) -> DataFrame:
    """The first ``n`` documents of a label by timestamp, symbol, doc_id (nulls last).

    A top-n: each task keeps its best ``n`` rows, so only ``n`` per task move."""
    order = [F.col(c).asc_nulls_last() for c in ("timestamp", "symbol", "doc_id")]
    return read_window(docs, label).orderBy(*order).limit(int(n))


def compact_documents(docs: DataFrame) -> DataFrame:
    """Drop copies written by replayed batches: one document (smallest doc_id) per
    group of documents equal in every other column, nulls equal to nulls."""
    content = ["collection", "window", "timestamp", "symbol", "zscore_price"]
    return docs.groupBy(*content).agg(F.min("doc_id").alias("doc_id")).select(*DOC_COLUMNS)


def keyed_documents(docs: DataFrame) -> DataFrame:
    """Documents with a timestamp and a symbol."""
    return docs.where(F.col("timestamp").isNotNull() & F.col("symbol").isNotNull())


def latest_per_key(docs: DataFrame) -> DataFrame:
    """One document per (window, timestamp, symbol): the greatest doc_id."""
    best = F.max_by(F.struct("doc_id", "zscore_price", "collection"), F.col("doc_id"))
    return (
        keyed_documents(docs)
        .groupBy("window", "timestamp", "symbol")
        .agg(best.alias("d"))
        .select("window", "timestamp", "symbol", "d.doc_id", "d.zscore_price", "d.collection")
    )


def latest_zscores_per_symbol(docs: DataFrame) -> DataFrame:
    """Most recent document per (window, symbol), ties broken by the greatest doc_id."""
    best = F.max_by(F.struct("timestamp", "zscore_price", "doc_id"), F.struct("timestamp", "doc_id"))
    return (
        keyed_documents(docs)
        .groupBy("window", "symbol")
        .agg(best.alias("d"))
        .select("window", "symbol", "d.timestamp", "d.zscore_price", "d.doc_id")
    )


def stored_zscore_summary(docs: DataFrame) -> DataFrame:
    """Per (window, symbol): instants scored and the range and mean of stored scores,
    after keeping one document per (window, timestamp, symbol)."""
    kept = latest_per_key(docs)
    return kept.groupBy("window", "symbol").agg(
        F.count(F.lit(1)).alias("n_instants"),
        F.count("zscore_price").alias("n_scored"),
        F.min("zscore_price").alias("min_zscore"),
        F.max("zscore_price").alias("max_zscore"),
        F.avg("zscore_price").alias("mean_zscore"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def nest_documents(docs: DataFrame) -> DataFrame:
    """Rebuild one envelope per (timestamp, symbol) from flat documents; each label
    keeps its largest non-null score (null when all are null)."""
    flat = (
        keyed_documents(docs)
        .groupBy("timestamp", "symbol", "window")
        .agg(F.max("zscore_price").alias("zscore_price"))
    )
    return nest_zscores(flat)


def upsert_documents(docs: DataFrame, new_entries: DataFrame, window_specs: DataFrame) -> DataFrame:
    """Merge newly published z-score entries into stored documents, one row per
    (window, timestamp, symbol).

    Stored rows keep their greatest doc_id; new entries replace stored ones, the
    last in (broker time, partition, offset, position) order winning. Only routed
    labels are kept and each row takes its label's collection. One aggregation:
    stored and new rows share a version struct whose first field ranks new above
    stored. Output: window, timestamp, symbol, zscore_price, collection."""
    stored = keyed_documents(docs).select(
        "window", "timestamp", "symbol", "zscore_price",
        F.struct(
            F.lit(0).alias("src"),
            F.lit(None).cast("timestamp").alias("logged_at"),
            F.lit(None).cast("int").alias("partition"),
            F.lit(None).cast("bigint").alias("offset"),
            F.lit(None).cast("int").alias("pos"),
            F.col("doc_id"),
        ).alias("version"),
    )
    fresh = new_entries.where(F.col("timestamp").isNotNull() & F.col("symbol").isNotNull()).select(
        "window", "timestamp", "symbol", "zscore_price",
        F.struct(
            F.lit(1).alias("src"),
            F.col("logged_at"),
            F.col("partition"),
            F.col("offset"),
            F.col("pos"),
            F.lit(None).cast("string").alias("doc_id"),
        ).alias("version"),
    )
    merged = (
        stored.unionByName(fresh)
        .groupBy("window", "timestamp", "symbol")
        .agg(F.max_by("zscore_price", "version").alias("zscore_price"))
    )
    return merged.join(routes(window_specs), "window", "inner").select(
        "window", "timestamp", "symbol", "zscore_price", "collection"
    )
