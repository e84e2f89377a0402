"""Batch jobs: the four stages of the price pipeline and the whole flow.

Each job reads its inputs, writes its outputs under a folder it is given, and
returns DataFrames read back from what it wrote. Anything used by more than one
sink is written once as Parquet and read back, so a second sink never recomputes
it and a lost executor only repeats the stage that was running.

    quotes --ingest--> ticks --stats--> statistics envelopes
    ticks + statistics --scoring--> z-score envelopes --load--> per-window store
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from tickflow.functions import with_decoded
from tickflow.model import DEFAULT_SPECS, MIN_STD, STATS_SCHEMA, TICK_INTERVAL_MS, specs_from_table
from tickflow.operators.candles import price_candles
from tickflow.operators.envelopes import (
    latest_stats,
    decode_stats_messages,
    decode_zscore_messages,
    flatten_stats,
    flatten_zscores,
    usable_stats_entries,
)
from tickflow.operators.follow_up import signal_backtest
from tickflow.operators.lead_lag import busiest_symbol, lead_lag_correlations
from tickflow.operators.quotes import classify_quotes, quotes_to_ticks
from tickflow.operators.repair import as_documents, repaired_scores
from tickflow.operators.restate import late_windows, with_log_maximum
from tickflow.operators.routing import check_routed, route
from tickflow.operators.scoring import collapse_scores, encode_zscores, nest_zscores, pair_ticks_with_stats
from tickflow.operators.stats import encode_stats, stats_envelopes, window_zscores
from tickflow.operators.ticks import clean_ticks, decode_tick_messages, decode_tick_text, dedup_ticks, encode_ticks, valid_ticks
from tickflow.sources.keyed_tables import KeyedTable, stats_table
from tickflow.sources.sinks import read_window_store, write_by_window, write_message_folder


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _text_messages(spark, path: str) -> DataFrame:
    return spark.read.text(path)


@dataclass
class IngestResult:
    ticks: DataFrame
    rejects: DataFrame
    messages_path: str


def ingest_job(responses: DataFrame, out_dir: str, interval_ms: int = TICK_INTERVAL_MS) -> IngestResult:
    """Validate raw quote responses, quarantine rejects with a reason, floor receipt
    time to the tick grid, keep one tick per symbol and instant (smallest seq) and
    publish ticks as JSON messages under ``out_dir/ticks``."""
    accepted = F.col("reason").isNull()
    classified = classify_quotes(responses).select(
        "seq", "received_at", "status", F.when(~accepted, F.col("body")).alias("body"), "symbol", "price", "reason",
        accepted.alias("accepted"),
    )
    # Written once, so that neither output parses the bodies again; each reads its own partition.
    classified.write.partitionBy("accepted").parquet(f"{out_dir}/classified")
    written = responses.sparkSession.read.schema(classified.schema).parquet(f"{out_dir}/classified")
    rejects = written.where("not accepted").select("seq", "status", "body", "reason")
    quotes = written.where("accepted").select("seq", "received_at", "symbol", "price")
    ticks = materialize(quotes_to_ticks(quotes, interval_ms), f"{out_dir}/tick_table")
    write_message_folder(encode_ticks(ticks), f"{out_dir}/ticks", mode="errorifexists")
    return IngestResult(ticks=ticks, rejects=rejects, messages_path=f"{out_dir}/ticks")


def clean_tick_topic_job(messages: DataFrame, out_dir: str) -> DataFrame:
    """Republish a tick topic cleaned (valid, one per symbol and instant, canonical
    JSON) under ``out_dir/ticks``. Returns the published messages decoded:
    symbol, timestamp, price, value."""
    write_message_folder(clean_ticks(messages), f"{out_dir}/ticks", mode="errorifexists")
    spark = messages.sparkSession
    return decode_tick_text(_text_messages(spark, f"{out_dir}/ticks"), keep_value=True)


def moving_stats_job(ticks: DataFrame, out_dir: str, specs=DEFAULT_SPECS) -> DataFrame:
    """Statistics envelopes of valid ticks, published once as JSON under
    ``out_dir/stats``. Returns the published envelopes decoded: timestamp,
    symbol, windows, value."""
    write_message_folder(encode_stats(stats_envelopes(ticks, specs)), f"{out_dir}/stats", mode="errorifexists")
    msgs = _text_messages(ticks.sparkSession, f"{out_dir}/stats")
    return with_decoded(msgs, ["value"], F.col("value"), STATS_SCHEMA).select(
        "timestamp", "symbol", "windows", "value"
    )


def zscore_job(ticks: DataFrame, stats_entries: DataFrame, out_dir: str, min_std: float = MIN_STD,
               console_rows: int = 20, keep_table: bool = True) -> DataFrame | None:
    """Score valid ticks against statistics entries, keep the largest signed score per
    (timestamp, symbol, window), nest and publish JSON envelopes under
    ``out_dir/zscores``. The same rows go to a console sink from the written table.
    Returns timestamp, symbol, zscores, value (nothing when ``keep_table`` is off
    and the messages are the only output)."""
    scored = pair_ticks_with_stats(ticks.select("symbol", "timestamp", "price"), stats_entries, min_std)
    envelopes = encode_zscores(nest_zscores(collapse_scores(scored)))
    if not keep_table and not console_rows:
        write_message_folder(envelopes, f"{out_dir}/zscores", mode="errorifexists")
        return None
    written = materialize(envelopes, f"{out_dir}/zscore_table")
    write_message_folder(written, f"{out_dir}/zscores", mode="errorifexists")
    if console_rows:
        written.write.format("console").option("numRows", int(console_rows)).option(
            "truncate", "false"
        ).mode("append").save()
    return written


def load_job(envelopes: DataFrame, window_specs: DataFrame, store: str, fail_on_unrouted: bool = False,
             run_id: int | None = None) -> DataFrame:
    """Flatten z-score envelopes and add each routed label's rows to its own
    partition of ``store``; unrouted labels are dropped (or raise on request).
    A load keeps what others stored. Repeating it with its ``run_id`` changes
    nothing; without one, every call is a load of its own.
    Returns the stored rows read back: timestamp, symbol, window, zscore_price, collection."""
    flat = flatten_zscores(envelopes).select("timestamp", "symbol", "window", "zscore_price")
    if fail_on_unrouted:
        check_routed(flat, window_specs)
    write_by_window(route(flat, window_specs), store, time.time_ns() if run_id is None else run_id)
    return read_window_store(envelopes.sparkSession, store)


def stats_entries_from_folder(spark, path: str) -> DataFrame:
    """Usable statistics entries decoded from a folder of JSON envelopes."""
    msgs = _text_messages(spark, path).select(
        F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"), F.col("value"),
    )
    return usable_stats_entries(flatten_stats(decode_stats_messages(msgs))).select(
        "timestamp", "symbol", "window", "avg_price", "std_price"
    )


def zscore_envelopes_from_folder(spark, path: str) -> DataFrame:
    msgs = _text_messages(spark, path).select(
        F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"), F.col("value"),
    )
    return decode_zscore_messages(msgs).select("timestamp", "symbol", "zscores")


def whole_flow_job(responses: DataFrame, window_specs: DataFrame, out_dir: str, specs=None) -> DataFrame:
    """Raw quote responses to stored per-window z-score documents, each stage
    linked to the next through its published JSON folder.

    ``specs`` default to the routed rows of ``window_specs``. Returns the stored
    rows: window, timestamp, symbol, zscore_price, collection."""
    spark = responses.sparkSession
    specs = specs or specs_from_table(window_specs, routed_only=True)
    ingest = ingest_job(responses, f"{out_dir}/ingest")
    ticks = valid_ticks(decode_tick_text(_text_messages(spark, ingest.messages_path)))
    moving_stats_job(ticks, f"{out_dir}/moving", specs)
    entries = stats_entries_from_folder(spark, f"{out_dir}/moving/stats")
    zscore_job(ticks, entries, f"{out_dir}/scoring", console_rows=0, keep_table=False)
    envelopes = zscore_envelopes_from_folder(spark, f"{out_dir}/scoring/zscores")
    stored = load_job(envelopes, window_specs, f"{out_dir}/store")
    return stored.select("window", "timestamp", "symbol", "zscore_price", "collection")


def upsert_stats_job(stats_messages: DataFrame, table: str) -> DataFrame:
    """Merge repeatedly published statistics into the keyed table at ``table``, which keeps the latest
    version of each key over all calls. Repeating a call changes nothing. Returns the current table."""
    stored = stats_table(stats_messages.sparkSession, table)
    latest = latest_stats(flatten_stats(decode_stats_messages(stats_messages)))
    return stored.merge(latest, order=["logged_at", "partition", "offset", "pos"])


def restate_late_windows_job(tick_messages: DataFrame, table: str, work: str, specs=DEFAULT_SPECS) -> DataFrame:
    """Find every window whose live statistics missed late ticks, and put its full statistics in place of
    those in the keyed table at ``table``, whose other windows stay as they are. ``work`` is a new folder for what
    the job stores on its way. Returns the restated windows, as ``late_windows`` gives them."""
    spark = tick_messages.sparkSession
    ticks = with_log_maximum(tick_messages, lambda df: materialize(df, f"{work}/ticks"))
    restated = materialize(late_windows(ticks, specs), f"{work}/restated")
    stats_table(spark, table).merge(restated.select("timestamp", "symbol", "window", "avg_price", "std_price"))
    return restated


def candles_job(tick_messages: DataFrame, store: str, work: str, lengths: dict[str, int] | None = None,
                send: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Price candles of a tick topic, each label's in a destination of its own: the keyed table ``store/<label>`` or,
    with ``send``, such as ``sinks.mongodb_collections``, the collection ``price-candle-<label>``.
    A repeated run leaves one document per candle. Returns the candles of this run."""
    spark = tick_messages.sparkSession
    candles = materialize(price_candles(dedup_ticks(tick_messages), lengths), f"{work}/candles")
    if send:
        send(candles.withColumn("collection", F.concat(F.lit("price-candle-"), "window")))
        return candles
    for label in lengths or [spec.label for spec in DEFAULT_SPECS]:
        day = "unix_micros(timestamp) div 86400000000"
        KeyedTable(spark, f"{store}/{label}", ["timestamp", "symbol", "window"], day).merge(candles.where(F.col("window") == label))
    return candles


def backtest_job(documents: DataFrame, tick_messages: DataFrame, window_specs: DataFrame, work: str) -> DataFrame:
    """``signal_backtest`` over the topic's first logged prices above 0, which are stored once under ``work``."""
    prices = dedup_ticks(tick_messages).where("price > 0").select("symbol", "timestamp", "price")
    return signal_backtest(documents, materialize(prices, f"{work}/prices"), window_specs)


def repair_job(documents: DataFrame, tick_messages: DataFrame, store: str, work: str, specs=DEFAULT_SPECS) -> DataFrame:
    """Recompute all scores from the tick topic, and merge them with the stored ``documents`` into one keyed table for each
    label, ``store/<label>``: missing scores are added, stale ones corrected, copies of a key made one.

    Repairing what ``repaired_documents`` reads from the store changes nothing. ``work`` is a new folder for what the job
    stores on its way. Returns the scores as ``repaired_scores`` gives them."""
    ticks = materialize(valid_ticks(decode_tick_messages(tick_messages)).select("symbol", "timestamp", "price"), f"{work}/ticks")
    earliest = ticks.agg(F.unix_micros(F.min("timestamp"))).first()[0]
    repaired = materialize(repaired_scores(window_zscores(ticks, specs), documents, earliest, specs), f"{work}/repaired")
    rows = as_documents(repaired, documents, specs)
    for (label,) in rows.select("window").distinct().collect():  # as many as there are destinations
        _document_table(documents.sparkSession, store, label).merge(rows.where(F.col("window").eqNullSafe(label)))
    return repaired


def _document_table(spark, store: str, label: str | None) -> KeyedTable:
    return KeyedTable(spark, f"{store}/{label}", ["timestamp", "symbol", "loose_id"], "coalesce(unix_micros(timestamp) div 86400000000, -1)")


def repaired_documents(spark, store: str, label: str) -> DataFrame:
    """The documents of one label after ``repair_job``."""
    return _document_table(spark, store, label).read().drop("loose_id")


def lead_lag_job(tick_messages: DataFrame, work: str, lead_symbol: str | None = None, max_lag: int = 5) -> DataFrame:
    """``lead_lag_correlations`` over the topic's one-minute candles, which are stored once under ``work``.

    Without ``lead_symbol``, the symbol with the most ticks leads."""
    candles = materialize(price_candles(dedup_ticks(tick_messages), {"1m": 60}), f"{work}/candles")
    return lead_lag_correlations(candles, lead_symbol or busiest_symbol(candles), max_lag)
