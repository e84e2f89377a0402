"""Raw quote responses: validation, quarantine and conversion into ticks.

A response is accepted when the request succeeded (status 200) and its body is a
JSON object whose ``symbol`` is a JSON string and whose ``price`` is a JSON string
or number that reads as a finite decimal. The body is parsed once into a Spark
variant, so JSON types are checked exactly and everything stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickflow.functions import finite_decimal, floor_to_grid, parse_value
from tickflow.model import TICK_INTERVAL_MS

# JSON types (as ``schema_of_variant`` names them) a price may have.
PRICE_TYPES = r"^(STRING|DOUBLE|FLOAT|BIGINT|INT|SMALLINT|TINYINT|DECIMAL\(.*\))$"


def classify_quotes(responses: DataFrame) -> DataFrame:
    """Every response with its parsed ``symbol`` and ``price`` and a ``reason`` that is
    null for accepted responses and names the first failed check otherwise."""
    # Only successful responses are parsed: error pages can be long and are rejected anyway.
    variant = F.when(F.col("status") == 200, parse_value(F.col("body")))
    parsed_body = responses.select("*", F.inline(F.array(F.struct(variant.alias("_v")))))
    body = F.col("_v")
    body_type = F.schema_of_variant(body)
    sym = F.try_variant_get(body, "$.symbol", "variant")
    price = F.try_variant_get(body, "$.price", "variant")
    sym_type = F.schema_of_variant(sym)
    price_type = F.schema_of_variant(price)
    price_text = F.try_variant_get(body, "$.price", "string")
    parsed = finite_decimal(price_text)
    reason = (
        F.when(F.col("status").isNull() | F.col("body").isNull(), F.lit("request failed"))
        .when(F.col("status") != 200, F.concat(F.lit("http status "), F.col("status").cast("string")))
        .when(body.isNull(), F.lit("body is not JSON"))
        .when(~body_type.startswith("OBJECT"), F.lit("body is not a JSON object"))
        .when(sym.isNull() | (sym_type == "VOID"), F.lit("missing symbol"))
        .when(sym_type != "STRING", F.lit("symbol is not a string"))
        .when(price.isNull() | (price_type == "VOID"), F.lit("missing price"))
        .when(~price_type.rlike(PRICE_TYPES), F.lit("price is not a string or number"))
        .when(parsed.isNull(), F.lit("price is not a finite number"))
    )
    return parsed_body.select(
        *responses.columns,
        F.try_variant_get(body, "$.symbol", "string").alias("symbol"),
        parsed.alias("price"),
        reason.alias("reason"),
    )


def normalize_quotes(responses: DataFrame) -> DataFrame:
    """Accepted responses as typed rows: seq, received_at, symbol, price."""
    return (
        classify_quotes(responses)
        .where(F.col("reason").isNull())
        .select("seq", "received_at", "symbol", "price")
    )


def rejected_quotes(responses: DataFrame) -> DataFrame:
    """Rejected responses, copied unchanged, with the reason: seq, status, body, reason."""
    return (
        classify_quotes(responses)
        .where(F.col("reason").isNotNull())
        .select("seq", "status", "body", "reason")
    )


def quotes_to_ticks(accepted: DataFrame, interval_ms: int = TICK_INTERVAL_MS) -> DataFrame:
    """Floor receipt time to the tick grid and keep one tick per symbol and instant,
    the one with the smallest ``seq`` (adjacent or not).

    Output: symbol, timestamp, price, seq."""
    floored = accepted.withColumn("timestamp", floor_to_grid(F.col("received_at"), interval_ms))
    first = F.min_by(F.struct("price", "seq"), F.col("seq"))
    return (
        floored.groupBy("symbol", "timestamp")
        .agg(first.alias("f"))
        .select("symbol", "timestamp", "f.price", "f.seq")
    )


def ingest_ticks(responses: DataFrame, interval_ms: int = TICK_INTERVAL_MS) -> DataFrame:
    """Raw responses to ticks (see ``quotes_to_ticks``)."""
    return quotes_to_ticks(normalize_quotes(responses), interval_ms)
