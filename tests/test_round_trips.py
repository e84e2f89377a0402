"""Queries without reference SQL, checked by exact round trips against queries that have it."""

from pyspark.sql import functions as F

from tickflow.model import STATS_SCHEMA, TICK_SCHEMA, ZSCORE_SCHEMA
from tickflow.plans import queries
from tickflow.streaming import queries as streaming


def _same(a, b):
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_published_statistics_decode_back_and_flatten_to_the_flat_statistics(spark, sf_small):
    env = queries.publish_moving_stats(spark, sf_small)
    decoded = env.select(F.from_json("value", STATS_SCHEMA, {"timeZone": "UTC"}).alias("d")).select("d.*")
    _same(decoded, env.select("timestamp", "symbol", "windows"))
    _same(env.select("timestamp", "symbol", F.inline("windows")), queries.moving_stats_all(spark, sf_small))


def test_published_zscores_decode_back_and_flatten_to_the_flat_scores(spark, sf_small):
    env = queries.publish_zscores(spark, sf_small)
    decoded = env.select(F.from_json("value", ZSCORE_SCHEMA, {"timeZone": "UTC"}).alias("d")).select("d.*")
    _same(decoded, env.select("timestamp", "symbol", "zscores"))
    _same(env.select("timestamp", "symbol", F.inline("zscores")), queries.zscores_vs_given_stats(spark, sf_small))


def test_cleaned_ticks_decode_back_to_the_deduplicated_ticks(spark, sf_small):
    clean = queries.clean_tick_topic(spark, sf_small)
    decoded = clean.select(F.from_json("value", TICK_SCHEMA, {"timeZone": "UTC"}).alias("d")).select(
        "d.symbol", "d.timestamp", "d.price"
    )
    _same(decoded, clean.select("symbol", "timestamp", "price"))
    _same(clean.select("symbol", "timestamp", "price"),
          queries.dedup_ticks(spark, sf_small).select("symbol", "timestamp", "price"))


def test_nested_documents_flatten_to_every_kept_key(spark, odd_dir):
    nested = queries.nest_zscores(spark, odd_dir)
    keys = nested.select("timestamp", "symbol", F.inline("zscores")).select("timestamp", "symbol", "window")
    docs = spark.read.parquet(f"{odd_dir}/zscore_documents.parquet")
    kept = docs.where(F.col("timestamp").isNotNull() & F.col("symbol").isNotNull()).select(
        "timestamp", "symbol", "window").distinct()
    _same(keys, kept)
    assert nested.groupBy("timestamp", "symbol").count().where("count > 1").count() == 0


def test_decoded_envelopes_flatten_to_the_flat_entries(spark, odd_dir):
    env = queries.decode_stats_envelopes(spark, odd_dir)
    flat = env.select("partition", "offset", F.posexplode("windows").alias("pos", "e")).select(
        "partition", "offset", "pos", "e.window", "e.avg_price", "e.std_price")
    _same(flat, queries.flatten_stats(spark, odd_dir).select(
        "partition", "offset", "pos", "window", "avg_price", "std_price"))
    z = queries.decode_zscore_envelopes(spark, odd_dir)
    assert z.count() == spark.read.parquet(f"{odd_dir}/zscore_messages.parquet").count()


def test_records_per_batch_account_for_every_message(spark, sf_small):
    log = streaming.records_per_batch(spark, sf_small)
    total = log.agg(F.sum("records")).first()[0]
    assert total == spark.read.parquet(f"{sf_small}/zscore_messages.parquet").count()
