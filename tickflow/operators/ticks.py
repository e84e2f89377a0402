"""Tick messages: decoding, validity, quarantine and de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickflow.functions import encode_json, is_finite, message_text, with_decoded
from tickflow.model import TICK_SCHEMA


def decode_tick_messages(messages: DataFrame) -> DataFrame:
    """Decode topic records into ticks, one row per record, nothing dropped.

    Output: partition, offset, logged_at (broker time), symbol, price, timestamp.
    A quoted or missing price is null, ``"NaN"`` is NaN, a bad timestamp is null
    and a value that is not a JSON object gives nulls.
    """
    keep = ["partition", "offset", F.col("timestamp").alias("logged_at")]
    return with_decoded(messages, keep, message_text("value"), TICK_SCHEMA)


def is_valid_tick(symbol="symbol", price="price", timestamp="timestamp"):
    """A usable tick has a symbol, an event time and a finite price."""
    return F.col(symbol).isNotNull() & F.col(timestamp).isNotNull() & is_finite(F.col(price))


def valid_ticks(decoded: DataFrame) -> DataFrame:
    """Decoded ticks that can enter statistics and scoring."""
    return decoded.where(is_valid_tick())


def quarantine_reason():
    """Why a decoded tick is unusable, naming the first failed check; null when valid."""
    price = F.col("price")
    return (
        F.when(F.col("value").isNull(), F.lit("null value"))
        .when(
            F.col("symbol").isNull() & price.isNull() & F.col("timestamp").isNull(),
            F.lit("not a tick object"),
        )
        .when(F.col("symbol").isNull(), F.lit("missing symbol"))
        .when(F.col("timestamp").isNull(), F.lit("missing or bad timestamp"))
        .when(price.isNull(), F.lit("missing or non-numeric price"))
        .when(~is_finite(price), F.lit("non-finite price"))
    )


def quarantine_bad_ticks(messages: DataFrame) -> DataFrame:
    """Records that do not yield a usable tick, with their text and a reason.

    Output: partition, offset, value, reason. Every record is either a valid tick
    or here, never both.
    """
    keep = ["partition", "offset", message_text("value").alias("value")]
    decoded = with_decoded(messages, keep, message_text("value"), TICK_SCHEMA)
    return (
        decoded.withColumn("reason", quarantine_reason())
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", "value", "reason")
    )


def first_logged(decoded_valid: DataFrame) -> DataFrame:
    """One tick per (symbol, timestamp): the record first in (broker time, partition,
    offset) order, wherever its copies sit in the topic.

    ``min_by`` is a mergeable aggregate, so each task reduces its records before
    the shuffle and a symbol with many copies costs one row per task and key.
    """
    order = F.struct("logged_at", "partition", "offset")
    first = F.min_by(F.struct("price", "partition", "offset"), order)
    return (
        decoded_valid.groupBy("symbol", "timestamp")
        .agg(first.alias("f"))
        .select("symbol", "timestamp", "f.price", "f.partition", "f.offset")
    )


def dedup_ticks(messages: DataFrame) -> DataFrame:
    """Valid ticks of a tick topic, one per symbol and event instant."""
    return first_logged(valid_ticks(decode_tick_messages(messages)))


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Add ``value``: the canonical JSON message {symbol, price, timestamp}."""
    return ticks.withColumn("value", encode_json("symbol", "price", "timestamp"))


def clean_ticks(messages: DataFrame) -> DataFrame:
    """De-duplicated valid ticks re-encoded as canonical messages.

    Output: symbol, timestamp, price, value."""
    return encode_ticks(dedup_ticks(messages).select("symbol", "timestamp", "price"))


def decode_tick_text(text_messages: DataFrame, keep_value: bool = False) -> DataFrame:
    """Ticks from a folder of JSON lines (column ``value``): symbol, price, timestamp
    (and the message text as ``value`` when ``keep_value``)."""
    keep = ["value"] if keep_value else []
    return with_decoded(text_messages, keep, F.col("value"), TICK_SCHEMA)
