"""Decoding, validation, scoring guard, routing, documents and audits."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickflow.model import DOCUMENT_SCHEMA, QUOTE_SCHEMA
from tickflow.operators import audit, documents, envelopes, quotes, ticks
from tickflow.operators.routing import UnroutedLabelError, check_routed, route, unrouted
from tickflow.operators.scoring import collapse_scores, pair_ticks_with_stats
from tickflow.operators.stats import guarded_zscore
from tickflow.sources.sinks import read_window_store, write_by_window

from tests.ticks_fixture import at, tick_json, topic_df


def test_tick_decoding_is_permissive(spark):
    # Made-up message bodies covering every decoding rule.
    bodies = [
        '{"symbol":"A","price":50.0,"timestamp":"2024-01-01T00:00:30.000Z"}',
        '{"symbol":"A","price":"1.5","timestamp":"2024-01-01T00:00:30.000Z"}',
        '{"symbol":"A","timestamp":"2024-01-01T00:00:30.000Z"}',
        '{"symbol":"A","price":"NaN","timestamp":"2024-01-01T00:00:30.000Z"}',
        '{"symbol":"A","price":1.0,"timestamp":"x"}',
        '{"symbol":"A","price":1.0,"timestamp":"2024-01-01T07:00:05.100+07:00","extra":[1,2]}',
        "oops",
        "",
        None,
    ]
    rows = ticks.decode_tick_messages(topic_df(spark, bodies)).orderBy("offset").collect()
    assert len(rows) == len(bodies)
    assert (rows[0].symbol, rows[0].price, rows[0].timestamp) == ("A", 50.0, at(30))
    assert rows[1].price is None and rows[1].symbol == "A"
    assert rows[2].price is None
    assert rows[3].price != rows[3].price
    assert rows[4].timestamp is None and rows[4].price == 1.0
    assert rows[5].timestamp == dt.datetime(2024, 1, 1, 0, 0, 5, 100000)
    for r in rows[6:]:
        assert (r.symbol, r.price, r.timestamp) == (None, None, None)


def test_every_message_is_valid_or_quarantined(spark, odd_dir):
    msgs = spark.read.parquet(f"{odd_dir}/tick_messages.parquet")
    valid = ticks.valid_ticks(ticks.decode_tick_messages(msgs)).select("partition", "offset")
    bad = ticks.quarantine_bad_ticks(msgs)
    assert bad.where(F.col("reason").isNull()).count() == 0
    assert valid.join(bad, ["partition", "offset"]).count() == 0
    assert valid.count() + bad.count() == msgs.count()


def test_dedup_keeps_first_logged_copy_even_when_not_adjacent(spark):
    bodies = [tick_json("A", 0, 1), tick_json("A", 1, 2), tick_json("A", 0, 3), tick_json("B", 0, 4)]
    logged = [at(100), at(101), at(99), at(102)]
    got = {(r.symbol, r.price) for r in ticks.dedup_ticks(topic_df(spark, bodies, logged=logged)).collect()}
    assert got == {("A", 3.0), ("A", 2.0), ("B", 4.0)}


def quote_rows(spark, bodies, statuses=None):
    # Made-up poller responses.
    rows = [(i, at(i * 0.05), (statuses or {}).get(i, 200), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, QUOTE_SCHEMA)


def test_quote_validation(spark):
    bodies = [
        '{"symbol":"A","price":"1.5e2"}',
        '{"symbol":" a ","price":12}',
        '{"symbol":"A"}',
        '{"symbol":"A","price":"abc"}',
        '{"symbol":"A","price":"NaN"}',
        '{"symbol":"A","price":"Infinity"}',
        '{"symbol":"A","price":"1,5"}',
        '{"symbol":"A","price":null}',
        '{"symbol":5,"price":"1"}',
        "<html>busy</html>",
        None,
        '{"symbol":"A","price":"2"}',
        '{\n  "symbol": "B",\n  "price": " 7.25 "\n}',
    ]
    df = quote_rows(spark, bodies, statuses={11: 429})
    ok = {r.seq: (r.symbol, r.price) for r in quotes.normalize_quotes(df).collect()}
    assert ok == {0: ("A", 150.0), 1: (" a ", 12.0), 12: ("B", 7.25)}
    bad = quotes.rejected_quotes(df).collect()
    assert sorted(r.seq for r in bad) == [2, 3, 4, 5, 6, 7, 8, 9, 10, 11]
    assert all(r.reason for r in bad)


def test_floor_and_smallest_seq_per_instant(spark):
    rows = [
        (1, dt.datetime(2024, 1, 1, 0, 0, 5, 199999), 200, '{"symbol":"A","price":"1"}'),
        (2, dt.datetime(2024, 1, 1, 0, 0, 5, 200000), 200, '{"symbol":"A","price":"2"}'),
        (3, dt.datetime(2024, 1, 1, 0, 0, 5, 150000), 200, '{"symbol":"A","price":"3"}'),
    ]
    got = sorted((r.timestamp, r.price, r.seq) for r in quotes.ingest_ticks(spark.createDataFrame(rows, QUOTE_SCHEMA)).collect())
    assert got == [
        (dt.datetime(2024, 1, 1, 0, 0, 5, 100000), 1.0, 1),
        (dt.datetime(2024, 1, 1, 0, 0, 5, 200000), 2.0, 2),
    ]


def test_zscore_guard_is_strict_and_absolute(spark):
    df = spark.createDataFrame([(2.0, 1.0, 0.0001), (2.0, 1.0, 0.0002), (2.0, 1.0, 0.0)], "p DOUBLE, a DOUBLE, s DOUBLE")
    got = [r.z for r in df.select(guarded_zscore(F.col("p"), F.col("a"), F.col("s")).alias("z")).collect()]
    assert got[0] == 0.0 and got[1] == pytest.approx(5000.0) and got[2] == 0.0


def test_signed_maximum_of_duplicate_scores(spark):
    t = spark.createDataFrame([("A", at(5), -4.0), ("A", at(5), 2.0)], "symbol STRING, timestamp TIMESTAMP, price DOUBLE")
    s = spark.createDataFrame([(at(5), "A", "30s", 1.0, 1.0)],
                              "timestamp TIMESTAMP, symbol STRING, window STRING, avg_price DOUBLE, std_price DOUBLE")
    pairs = pair_ticks_with_stats(t, s)
    assert sorted(r.zscore_price for r in pairs.collect()) == [-5.0, 1.0]
    assert collapse_scores(pairs).first().zscore_price == 1.0


def zscore_envelopes(spark, bodies):
    return envelopes.decode_zscore_messages(topic_df(spark, bodies))


SPECS_DDL = "label STRING, length_seconds BIGINT, slide_seconds BIGINT, collection STRING"


def test_routing_drops_or_rejects_unknown_labels_and_skips_empty_envelopes(spark, scratch_dir):
    bodies = [
        '{"timestamp":"2024-01-01T00:00:30.000Z","symbol":"A","zscores":[{"window":"30s","zscore_price":3.0},{"window":"2h","zscore_price":1.0}]}',
        '{"timestamp":"2024-01-01T00:00:35.000Z","symbol":"A","zscores":[]}',
        '{"timestamp":"2024-01-01T00:00:40.000Z","symbol":"A"}',
        "garbage",
    ]
    specs = spark.createDataFrame([("30s", 30, 5, "price-zscore-30s"), ("2h", 7200, None, None)], SPECS_DDL)
    flat = envelopes.flatten_zscores(zscore_envelopes(spark, bodies))
    assert flat.count() == 2
    routed = route(flat, specs)
    assert [(r.window, r.collection) for r in routed.collect()] == [("30s", "price-zscore-30s")]
    assert [r.window for r in unrouted(flat, specs).collect()] == ["2h"]
    with pytest.raises(UnroutedLabelError):
        check_routed(flat, specs)
    store = f"{scratch_dir}/store"
    rows = routed.select("timestamp", "symbol", "window", "zscore_price", "collection")
    write_by_window(rows, store, batch_id=7)
    write_by_window(rows, store, batch_id=7)
    back = read_window_store(spark, store, "30s")
    assert back.count() == 1
    assert "PartitionFilters: [isnotnull(window" in back._jdf.queryExecution().executedPlan().toString()


def docs(spark, rows):
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)


def test_document_maintenance(spark):
    # Made-up stored documents, one written twice by a replayed batch.
    rows = [
        ("a1", "price-zscore-30s", "30s", at(5), "A", 1.0),
        ("a2", "price-zscore-30s", "30s", at(5), "A", 1.0),
        ("a3", "price-zscore-30s", "30s", at(10), "A", None),
        ("a4", "price-zscore-1m", "1m", at(10), "A", -2.0),
        ("a5", "price-zscore-30s", "30s", None, "A", 9.0),
        ("a6", "price-zscore-30s", "30s", at(10), "A ", 4.0),
    ]
    d = docs(spark, rows)
    assert sorted(r.doc_id for r in documents.compact_documents(d).collect()) == ["a1", "a3", "a4", "a5", "a6"]
    latest = {(r.window, r.symbol): (r.doc_id, r.zscore_price) for r in documents.latest_zscores_per_symbol(d).collect()}
    assert latest[("30s", "A")] == ("a3", None)
    assert latest[("30s", "A ")] == ("a6", 4.0)
    summary = {(r.window, r.symbol): r for r in documents.stored_zscore_summary(d).collect()}
    s = summary[("30s", "A")]
    assert (s.n_instants, s.n_scored, s.min_zscore, s.max_zscore) == (2, 1, 1.0, 1.0)
    nested = {(r.timestamp, r.symbol): sorted(r.zscores) for r in documents.nest_documents(d).collect()}
    assert nested[(at(10), "A")] == [("1m", -2.0), ("30s", None)]
    assert [r.doc_id for r in documents.preview_window(d, "30s", 2).collect()] == ["a1", "a2"]


def test_upsert_replaces_stored_documents_and_is_idempotent(spark, scratch_dir):
    d = docs(spark, [("a1", "price-zscore-30s", "30s", at(5), "A", 1.0)])
    new = envelopes.flatten_zscores(zscore_envelopes(spark, [
        '{"timestamp":"2024-01-01T00:00:05.000Z","symbol":"A","zscores":[{"window":"30s","zscore_price":7.0}]}',
        '{"timestamp":"2024-01-01T00:00:05.000Z","symbol":"A","zscores":[{"window":"30s","zscore_price":8.0}]}',
        '{"timestamp":"2024-01-01T00:00:10.000Z","symbol":"A","zscores":[{"window":"2h","zscore_price":1.0}]}',
    ]))
    specs = spark.createDataFrame([("30s", 30, 5, "price-zscore-30s"), ("2h", 7200, None, None)], SPECS_DDL)
    once = documents.upsert_documents(d, new, specs)
    assert [(r.window, r.zscore_price, r.collection) for r in once.collect()] == [("30s", 8.0, "price-zscore-30s")]
    once.select(F.lit("x").alias("doc_id"), "collection", "window", "timestamp", "symbol", "zscore_price") \
        .write.parquet(f"{scratch_dir}/store")
    again = documents.upsert_documents(spark.read.parquet(f"{scratch_dir}/store"), new, specs)
    assert again.exceptAll(once).count() == 0 and once.exceptAll(again).count() == 0


def test_late_ticks_carry_the_running_maximum_across_chunks(spark, sf_small):
    decoded = ticks.decode_tick_messages(spark.read.parquet(f"{sf_small}/tick_messages.parquet"))
    small_chunks = audit.late_ticks(decoded, chunk_offsets=7)
    one_chunk = audit.late_ticks(decoded, chunk_offsets=1 << 40)
    assert small_chunks.count() == one_chunk.count() > 0
    assert small_chunks.exceptAll(one_chunk).count() == 0


def test_arrival_lag_quantiles_within_rank_error(spark, sf_small):
    decoded = ticks.decode_tick_messages(spark.read.parquet(f"{sf_small}/tick_messages.parquet"))
    q = {r.symbol: r for r in audit.arrival_lag_quantiles(decoded).collect()}
    lags = (
        ticks.valid_ticks(decoded)
        .select("symbol", ((F.unix_micros("logged_at") - F.unix_micros("timestamp")) / 1e6).alias("lag"))
        .toPandas()
    )
    for sym, grp in lags.groupby("symbol"):
        values = sorted(grp["lag"])
        n = len(values)
        assert q[sym].n == n
        for qq, got in ((0.5, q[sym].lag_p50), (0.9, q[sym].lag_p90), (0.99, q[sym].lag_p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            target = -(-qq * n // 1)
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_stale_entries_counted_inside_each_message(spark):
    bodies = [
        '{"timestamp":"2024-01-01T00:00:30.000Z","symbol":"A","windows":['
        '{"window":"30s","avg_price":1.0,"std_price":0.0},{"window":"30s","avg_price":2.0,"std_price":0.5},'
        '{"window":"1m","avg_price":1.0,"std_price":0.0},{"avg_price":1.0}]}',
    ]
    got = [(r.window, r.n_entries) for r in envelopes.stale_stats_entries(
        envelopes.decode_stats_messages(topic_df(spark, bodies))).collect()]
    assert got == [("30s", 2)]


def test_published_statistics_audit(spark):
    from tickflow.operators.stats import moving_stats
    from tests.ticks_fixture import ticks_df

    recomputed = moving_stats(ticks_df(spark))
    one = recomputed.where((F.col("symbol") == "A") & (F.col("window") == "30s")).limit(3)
    wrong = one.limit(1).withColumn("avg_price", F.col("avg_price") + 1.0).withColumn("timestamp", F.lit(at(7200)))
    published = one.unionByName(wrong)
    audit_rows = envelopes.stats_vs_recomputed(published, recomputed).collect()
    assert len(audit_rows) == 4
    assert sum(r.agrees for r in audit_rows) == 3
    missing = [r for r in audit_rows if not r.agrees]
    assert missing[0].recomputed_avg is None
