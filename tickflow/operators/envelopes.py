"""Statistics and z-score envelopes: decoding, flattening and envelope checks.

Envelopes are decoded with declared nested schemas. A value that is not a
complete JSON object decodes to nulls; nothing is dropped or repaired here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickflow.functions import message_text, with_decoded
from tickflow.model import STATS_SCHEMA, ZSCORE_SCHEMA


def decode_stats_messages(messages: DataFrame) -> DataFrame:
    """partition, offset, logged_at, timestamp, symbol, windows (entries in message order)."""
    keep = ["partition", "offset", F.col("timestamp").alias("logged_at")]
    return with_decoded(messages, keep, message_text("value"), STATS_SCHEMA)


def decode_zscore_messages(messages: DataFrame) -> DataFrame:
    """partition, offset, logged_at, timestamp, symbol, zscores (entries in message order)."""
    keep = ["partition", "offset", F.col("timestamp").alias("logged_at")]
    return with_decoded(messages, keep, message_text("value"), ZSCORE_SCHEMA)


def flatten_entries(envelopes: DataFrame, array_col: str, fields: list[str]) -> DataFrame:
    """One row per array entry with its 0-based position ``pos``; null or empty
    arrays give no rows. Other columns are carried along."""
    keep = [c for c in envelopes.columns if c != array_col]
    return envelopes.select(*keep, F.posexplode(array_col).alias("pos", "e")).select(
        *keep, "pos", *[F.col("e")[f].alias(f) for f in fields]
    )


def flatten_stats(envelopes: DataFrame) -> DataFrame:
    """partition, offset, logged_at, timestamp, symbol, pos, window, avg_price, std_price."""
    return flatten_entries(envelopes, "windows", ["window", "avg_price", "std_price"])


def flatten_zscores(envelopes: DataFrame) -> DataFrame:
    """partition, offset, logged_at, timestamp, symbol, pos, window, zscore_price."""
    return flatten_entries(envelopes, "zscores", ["window", "zscore_price"])


def usable_stats_entries(flat: DataFrame) -> DataFrame:
    """Entries that can score ticks: the message has timestamp and symbol and the
    entry has window, avg_price and std_price."""
    return flat.where(
        F.col("timestamp").isNotNull()
        & F.col("symbol").isNotNull()
        & F.col("window").isNotNull()
        & F.col("avg_price").isNotNull()
        & F.col("std_price").isNotNull()
    )


def stale_stats_entries(envelopes: DataFrame) -> DataFrame:
    """Envelopes whose ``windows`` repeat a label, the mark of early results appended
    with stale values: partition, offset, timestamp, symbol, window, n_entries.

    Counted inside each message with array functions, so no shuffle is needed."""
    labels = F.filter(F.transform("windows", lambda e: e["window"]), lambda l: l.isNotNull())
    counts = F.transform(
        F.array_distinct(labels),
        lambda l: F.struct(
            l.alias("window"),
            F.size(F.filter("windows", lambda e: e["window"] == l)).cast("bigint").alias("n_entries"),
        ),
    )
    return (
        envelopes.select("partition", "offset", "timestamp", "symbol", F.explode(counts).alias("c"))
        .where(F.col("c.n_entries") > 1)
        .select("partition", "offset", "timestamp", "symbol", "c.window", "c.n_entries")
    )


def latest_stats(flat: DataFrame) -> DataFrame:
    """Per (timestamp, symbol, window) the entry of the latest message by (broker time,
    partition, offset) and, inside it, the last one, with these four columns.

    ``max`` merges map-side, so repeated publications of a key collapse before the
    shuffle."""
    version = F.struct("logged_at", "partition", "offset", "pos", "avg_price", "std_price")
    latest = usable_stats_entries(flat).groupBy("timestamp", "symbol", "window").agg(F.max(version).alias("v"))
    return latest.select("timestamp", "symbol", "window", "v.*")


def current_stats(flat: DataFrame) -> DataFrame:
    """Consumer-side upsert of repeatedly published statistics: the values of
    ``latest_stats``. Output: timestamp, symbol, window, avg_price, std_price."""
    return latest_stats(flat).select("timestamp", "symbol", "window", "avg_price", "std_price")


def stats_vs_recomputed(published: DataFrame, recomputed: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Audit of a statistics topic: every published (timestamp, symbol, window), at
    its latest version, beside the statistics recomputed from the ticks.

    ``published``: timestamp, symbol, window, avg_price, std_price (one row per key,
    as ``current_stats`` returns); ``recomputed``: flat statistics of the same
    windows. A key with no ticks behind it has null recomputed values. ``agrees``
    is true when both values match within ``tolerance`` relative to the price.
    Output: timestamp, symbol, window, published_avg, published_std, recomputed_avg,
    recomputed_std, avg_diff, std_diff, agrees."""
    p = published.select(
        "timestamp", "symbol", "window",
        F.col("avg_price").alias("published_avg"), F.col("std_price").alias("published_std"),
    )
    r = recomputed.select(
        "timestamp", "symbol", "window",
        F.col("avg_price").alias("recomputed_avg"), F.col("std_price").alias("recomputed_std"),
    )
    j = p.join(r, ["timestamp", "symbol", "window"], "left")
    avg_diff = F.abs(F.col("published_avg") - F.col("recomputed_avg"))
    std_diff = F.abs(F.col("published_std") - F.col("recomputed_std"))
    scale = F.greatest(F.lit(1.0), F.abs(F.col("recomputed_avg")))
    agrees = F.coalesce((avg_diff <= F.lit(tolerance) * scale) & (std_diff <= F.lit(tolerance) * scale), F.lit(False))
    return j.select(
        "timestamp", "symbol", "window", "published_avg", "published_std", "recomputed_avg", "recomputed_std",
        avg_diff.alias("avg_diff"), std_diff.alias("std_diff"), agrees.alias("agrees"),
    )
