"""Batch queries over the feed's tables, one function per question.

Every function takes a session and the folder holding the tables
(``<data_dir>/<table>.parquet``) and returns a DataFrame. Functions whose job
publishes or stores results write them under a fresh folder beneath the
session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickflow.model import DEFAULT_SPECS, specs_from_table
from tickflow.operators import audit, documents, envelopes, follow_up, quotes, stats, ticks
from tickflow.operators.routing import unrouted
from tickflow.operators.scoring import collapse_scores, pair_ticks_with_stats
from tickflow.plans import jobs
from tickflow.sources.sinks import read_window_store, write_by_window
from tickflow.sources.tables import read_table, work_dir


def _ticks(spark, data_dir) -> DataFrame:
    return ticks.decode_tick_messages(read_table(spark, data_dir, "tick_messages"))


def _valid_ticks(spark, data_dir) -> DataFrame:
    return ticks.valid_ticks(_ticks(spark, data_dir))


def _stats_envelopes(spark, data_dir) -> DataFrame:
    return envelopes.decode_stats_messages(read_table(spark, data_dir, "stats_messages"))


def _zscore_envelopes(spark, data_dir) -> DataFrame:
    return envelopes.decode_zscore_messages(read_table(spark, data_dir, "zscore_messages"))


def _usable_entries(spark, data_dir) -> DataFrame:
    return envelopes.usable_stats_entries(envelopes.flatten_stats(_stats_envelopes(spark, data_dir)))


# Tick topic ---------------------------------------------------------------


def decode_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ticks, one per message, nulls kept."""
    return _ticks(spark, data_dir).select("partition", "offset", "symbol", "price", "timestamp")


def quarantine_bad_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that do not yield a valid tick, with a reason."""
    return ticks.quarantine_bad_ticks(read_table(spark, data_dir, "tick_messages"))


def dedup_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One valid tick per symbol and instant, the first logged."""
    return ticks.dedup_ticks(read_table(spark, data_dir, "tick_messages"))


def clean_tick_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned tick topic republished as canonical messages."""
    out = work_dir(spark, "clean_tick_topic")
    return jobs.clean_tick_topic_job(read_table(spark, data_dir, "tick_messages"), out).select(
        "symbol", "timestamp", "price", "value"
    )


def feed_quality_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol health of the tick topic."""
    return audit.feed_quality(_ticks(spark, data_dir))


def late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks more than 10 s behind earlier ticks of their partition."""
    return audit.late_ticks(_ticks(spark, data_dir))


def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate arrival-lag percentiles per symbol."""
    return audit.arrival_lag_quantiles(_ticks(spark, data_dir))


# Moving statistics -------------------------------------------------------


def moving_stats_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat statistics for the six default windows."""
    return stats.moving_stats(_valid_ticks(spark, data_dir), DEFAULT_SPECS)


def _moving_stats_one(label: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return stats.moving_stats(_valid_ticks(spark, data_dir), stats.single_spec(label))

    run.__name__ = f"moving_stats_{label}"
    run.__doc__ = f"Flat statistics for the {label} window."
    return run


moving_stats_30s = _moving_stats_one("30s")
moving_stats_1m = _moving_stats_one("1m")
moving_stats_5m = _moving_stats_one("5m")
moving_stats_15m = _moving_stats_one("15m")
moving_stats_30m = _moving_stats_one("30m")
moving_stats_1h = _moving_stats_one("1h")


def moving_stats_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat statistics for every spec of the window configuration table."""
    specs = specs_from_table(read_table(spark, data_dir, "window_specs"))
    return stats.moving_stats(_valid_ticks(spark, data_dir), specs)


def publish_moving_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics envelopes, published as JSON messages."""
    out = work_dir(spark, "publish_moving_stats")
    return jobs.moving_stats_job(_valid_ticks(spark, data_dir), out).select(
        "timestamp", "symbol", "windows", "value"
    )


# Z-scores ---------------------------------------------------------------


def zscores_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of ticks at window ends, six default windows."""
    return stats.window_zscores(_valid_ticks(spark, data_dir), DEFAULT_SPECS)


def zscores_30s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of ticks at 5-second boundaries against the preceding 30 s."""
    return stats.window_zscores(_valid_ticks(spark, data_dir), stats.single_spec("30s"))


def zscores_per_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (tick message, statistics entry) pair at the same instant and symbol."""
    t = _valid_ticks(spark, data_dir).select("symbol", "timestamp", "price", "partition", "offset")
    e = _usable_entries(spark, data_dir).select(
        "timestamp", "symbol", "window", "avg_price", "std_price", "partition", "offset", "pos"
    )
    return pair_ticks_with_stats(t, e).select(
        "tick_partition", "tick_offset", "stats_partition", "stats_offset",
        F.col("stats_pos").alias("pos"),
        "timestamp", "symbol", "window", "price", "avg_price", "std_price", "zscore_price",
    )


def zscores_vs_given_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat z-scores against the published statistics, signed maximum per key."""
    t = _valid_ticks(spark, data_dir).select("symbol", "timestamp", "price")
    e = _usable_entries(spark, data_dir).select("timestamp", "symbol", "window", "avg_price", "std_price")
    return collapse_scores(pair_ticks_with_stats(t, e)).select("timestamp", "symbol", "window", "zscore_price")


def publish_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score envelopes against the published statistics, published as JSON."""
    out = work_dir(spark, "publish_zscores")
    t = _valid_ticks(spark, data_dir).select("symbol", "timestamp", "price")
    e = _usable_entries(spark, data_dir).select("timestamp", "symbol", "window", "avg_price", "std_price")
    return jobs.zscore_job(t, e, out).select("timestamp", "symbol", "zscores", "value")


# Statistics topic ---------------------------------------------------------


def decode_stats_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed statistics envelopes, one per message."""
    return _stats_envelopes(spark, data_dir).select("partition", "offset", "timestamp", "symbol", "windows")


def flatten_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per statistics entry."""
    return envelopes.flatten_stats(_stats_envelopes(spark, data_dir)).select(
        "partition", "offset", "pos", "timestamp", "symbol", "window", "avg_price", "std_price"
    )


def stale_stats_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelopes that repeat a window label."""
    return envelopes.stale_stats_entries(_stats_envelopes(spark, data_dir))


def upsert_provisional_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current statistics table after upserting every publication in order."""
    out = work_dir(spark, "upsert_provisional_stats")
    return jobs.upsert_stats_job(read_table(spark, data_dir, "stats_messages"), f"{out}/current").select(
        "timestamp", "symbol", "window", "avg_price", "std_price"
    )


def stats_vs_recomputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published statistics (latest version per key) beside the statistics recomputed
    from the tick topic over the configured windows."""
    published = envelopes.current_stats(envelopes.flatten_stats(_stats_envelopes(spark, data_dir)))
    specs = specs_from_table(read_table(spark, data_dir, "window_specs"))
    recomputed = stats.moving_stats(_valid_ticks(spark, data_dir), specs, only=published)
    return envelopes.stats_vs_recomputed(published, recomputed)


# Z-score topic ----------------------------------------------------------


def decode_zscore_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed z-score envelopes, one per message."""
    return _zscore_envelopes(spark, data_dir).select("partition", "offset", "timestamp", "symbol", "zscores")


def flatten_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per z-score entry."""
    return envelopes.flatten_zscores(_zscore_envelopes(spark, data_dir)).select(
        "partition", "offset", "pos", "timestamp", "symbol", "window", "zscore_price"
    )


def unrouted_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score entries whose label has no destination."""
    flat = envelopes.flatten_zscores(_zscore_envelopes(spark, data_dir))
    return unrouted(flat, read_table(spark, data_dir, "window_specs")).select(
        "partition", "offset", "pos", "timestamp", "symbol", "window", "zscore_price"
    )


def load_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows after loading every z-score message into per-window destinations."""
    out = work_dir(spark, "load_zscores")
    env = _zscore_envelopes(spark, data_dir).select("timestamp", "symbol", "zscores")
    stored = jobs.load_job(env, read_table(spark, data_dir, "window_specs"), f"{out}/store")
    return stored.select("timestamp", "symbol", "window", "zscore_price", "collection")


# Stored documents -------------------------------------------------------


def _docs(spark, data_dir):
    return read_table(spark, data_dir, "zscore_documents")


def read_window(spark: SparkSession, data_dir: str, label: str = "30s") -> DataFrame:
    """Stored documents of one label."""
    return documents.read_window(_docs(spark, data_dir), label)


def preview_window(spark: SparkSession, data_dir: str, label: str = "30s", n: int = 5) -> DataFrame:
    """First few stored documents of one label, stable order."""
    return documents.preview_window(_docs(spark, data_dir), label, n)


def compact_zscore_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents without replayed copies."""
    return documents.compact_documents(_docs(spark, data_dir))


def stored_zscore_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label and symbol: instants scored, range and mean of scores."""
    return documents.stored_zscore_summary(_docs(spark, data_dir))


def latest_zscores_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most recent stored score per label and symbol."""
    return documents.latest_zscores_per_symbol(_docs(spark, data_dir))


def nest_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelopes rebuilt from stored documents."""
    return documents.nest_documents(_docs(spark, data_dir))


def upsert_zscore_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents merged with newly published z-score entries."""
    out = work_dir(spark, "upsert_zscore_documents")
    new = envelopes.flatten_zscores(_zscore_envelopes(spark, data_dir))
    merged = documents.upsert_documents(_docs(spark, data_dir), new, read_table(spark, data_dir, "window_specs"))
    write_by_window(merged, f"{out}/store")
    return read_window_store(spark, f"{out}/store").select(
        "window", "timestamp", "symbol", "zscore_price", "collection"
    )


# Follow-up --------------------------------------------------------------


def restate_late_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows whose live statistics missed late ticks, with and without them."""
    out = work_dir(spark, "restate_late_windows")
    return jobs.restate_late_windows_job(read_table(spark, data_dir, "tick_messages"), f"{out}/stats", f"{out}/work")


def store_price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, high, low and close prices per symbol for the six window lengths."""
    out = work_dir(spark, "store_price_candles")
    return jobs.candles_job(read_table(spark, data_dir, "tick_messages"), f"{out}/store", f"{out}/work")


def trace_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each score passed each stage of the flow, from tick to stored document."""
    return follow_up.trace_scores(_ticks(spark, data_dir), envelopes.flatten_stats(_stats_envelopes(spark, data_dir)),
                                  envelopes.flatten_zscores(_zscore_envelopes(spark, data_dir)), _docs(spark, data_dir))


def zscore_signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How prices moved over the next window length after high and after low scores."""
    return jobs.backtest_job(_docs(spark, data_dir), read_table(spark, data_dir, "tick_messages"),
                             read_table(spark, data_dir, "window_specs"), work_dir(spark, "zscore_signal_backtest"))


def lead_lag_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How one-minute price changes of each symbol go with those of the busiest one, up to five minutes apart."""
    return jobs.lead_lag_job(read_table(spark, data_dir, "tick_messages"), work_dir(spark, "lead_lag_correlations"))


def repair_zscore_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored scores after a repair from the tick topic, beside those stored before."""
    out = work_dir(spark, "repair_zscore_documents")
    repaired = jobs.repair_job(_docs(spark, data_dir), read_table(spark, data_dir, "tick_messages"), f"{out}/store", f"{out}/work")
    return repaired.drop("doc_id", "collection")


# Quotes ---------------------------------------------------------------


def normalize_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted quote responses as typed rows."""
    return quotes.normalize_quotes(read_table(spark, data_dir, "quote_responses"))


def rejected_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected quote responses with a reason."""
    return quotes.rejected_quotes(read_table(spark, data_dir, "quote_responses"))


def ingest_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks ingested from quote responses (rejects quarantined, ticks published)."""
    out = work_dir(spark, "ingest_ticks")
    result = jobs.ingest_job(read_table(spark, data_dir, "quote_responses"), out)
    return result.ticks.select("symbol", "timestamp", "price", "seq")


def quotes_to_stored_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole flow in batch, from quote responses to stored per-window documents."""
    out = work_dir(spark, "quotes_to_stored_zscores")
    return jobs.whole_flow_job(
        read_table(spark, data_dir, "quote_responses"), read_table(spark, data_dir, "window_specs"), out
    )


__all__ = [
    "decode_ticks", "quarantine_bad_ticks", "dedup_ticks", "clean_tick_topic",
    "feed_quality_per_symbol", "late_ticks", "arrival_lag_quantiles",
    "moving_stats_all", "moving_stats_30s", "moving_stats_1m", "moving_stats_5m",
    "moving_stats_15m", "moving_stats_30m", "moving_stats_1h", "moving_stats_custom",
    "publish_moving_stats", "zscores_from_ticks", "zscores_30s", "zscores_per_tick",
    "zscores_vs_given_stats", "publish_zscores", "decode_stats_envelopes", "flatten_stats",
    "stale_stats_entries", "upsert_provisional_stats", "stats_vs_recomputed", "decode_zscore_envelopes",
    "flatten_zscores", "unrouted_zscores", "load_zscores", "read_window", "preview_window",
    "compact_zscore_documents", "stored_zscore_summary", "latest_zscores_per_symbol",
    "nest_zscores", "upsert_zscore_documents", "normalize_quotes", "rejected_quotes",
    "ingest_ticks", "quotes_to_stored_zscores", "restate_late_windows", "store_price_candles", "trace_scores",
    "zscore_signal_backtest", "lead_lag_correlations", "repair_zscore_documents",
]
