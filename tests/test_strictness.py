"""Messages that only look right, loads that repeat, and replayed micro-batches. All messages are made up for the tests."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tickflow.model import WindowSpec, specs_from_table
from tickflow.operators.envelopes import decode_stats_messages, decode_zscore_messages
from tickflow.operators.quotes import classify_quotes
from tickflow.operators.stats import moving_stats
from tickflow.operators.ticks import decode_tick_messages
from tickflow.plans.jobs import load_job, upsert_stats_job
from tickflow.streaming.jobs import read_batches, write_batch

GOOD = "2025-03-03T01:00:00.000Z"


def topic(spark, *values):
    rows = [(n, 0, datetime(2025, 3, 3), 0, "t", None, v.encode()) for n, v in enumerate(values)]
    return spark.createDataFrame(rows, "offset BIGINT, partition INT, timestamp TIMESTAMP, timestampType INT, topic STRING, key BINARY, value BINARY")


def test_ticks_with_doubtful_fields_have_nulls(spark):
    body = '{"symbol":"S","price":%s,"timestamp":%s}'
    values = [body % ("1.5", f'"{GOOD}"'), body % ("1.5", "1740963600"), body % ("1.5", '"12:30"'), body % ('"Infinity"', f'"{GOOD}"'),
              body % ('"-INF"', f'"{GOOD}"'), body % ("1.5", f'"{GOOD}"') + " junk", body % ("1.5", '"2025-03-03T08:00:00+07:00"')]
    rows = decode_tick_messages(topic(spark, *values)).orderBy("offset").collect()
    assert [r.price for r in rows] == [1.5, 1.5, 1.5, None, None, None, 1.5]
    assert [r.timestamp is not None for r in rows] == [True, False, False, True, True, False, True]
    assert rows[0].timestamp == rows[6].timestamp and rows[5].symbol is None


def test_envelopes_with_doubtful_fields_have_nulls(spark):
    entry = '{"timestamp":"%s","symbol":"S","windows":[{"window":"1m","avg_price":"Infinity","std_price":1.0}]}'
    stats = decode_stats_messages(topic(spark, entry % GOOD, entry % "12:30", entry % GOOD + "]")).orderBy("offset").collect()
    assert stats[0].windows[0].avg_price is None and stats[0].windows[0].std_price == 1.0
    assert stats[1].timestamp is None and stats[1].symbol == "S" and stats[2].symbol is None
    scores = decode_zscore_messages(topic(spark, '{"timestamp":"%s","symbol":"S","zscores":[{"window":"1m","zscore_price":"-INF"}]}' % GOOD)).first()
    assert scores.zscores[0].zscore_price is None


def test_quote_with_text_after_the_object_is_rejected(spark):
    good = '{"symbol":"S","price":"1.5"}'
    rows = spark.createDataFrame([(1, datetime(2025, 3, 3), 200, good), (2, datetime(2025, 3, 3), 200, good + " junk")], "seq BIGINT, received_at TIMESTAMP, status INT, body STRING")
    assert [r.reason for r in classify_quotes(rows).orderBy("seq").collect()] == [None, "body is not JSON"]


@pytest.mark.parametrize("junk", ["}", '},"x":1', ',"x":1', ",{}", "]", "],[{}", ',{"_checksum":1}]', " x", "\n{}"])
def test_a_message_is_one_object_and_nothing_else(spark, junk):
    tick = '{"symbol":"S","price":1.5,"timestamp":"%s"}' % GOOD
    stats = '{"timestamp":"%s","symbol":"S","windows":[{"window":"1m","avg_price":1.0,"std_price":1.0}]}' % GOOD
    scores = '{"timestamp":"%s","symbol":"S","zscores":[{"window":"1m","zscore_price":1.0}]}' % GOOD
    for decode, body in ((decode_tick_messages, tick), (decode_stats_messages, stats), (decode_zscore_messages, scores)):
        rows = decode(topic(spark, body, f" {body}\n", body + junk)).orderBy("offset").collect()
        assert [(r.symbol, r.timestamp is not None) for r in rows] == [("S", True), ("S", True), (None, False)]
    quotes = [(n, datetime(2025, 3, 3), 200, '{"symbol":"S","price":"1.5"}' + end) for n, end in enumerate(("", " ", junk))]
    rows = classify_quotes(spark.createDataFrame(quotes, "seq BIGINT, received_at TIMESTAMP, status INT, body STRING")).orderBy("seq")
    assert [r.reason is None for r in rows.collect()] == [True, True, False]


def test_window_label_may_hold_quotes(spark):
    ticks = spark.createDataFrame([("S", 1.0, datetime(2025, 3, 3, 1))], "symbol STRING, price DOUBLE, timestamp TIMESTAMP")
    label = "it's \\ odd"
    assert {r.window for r in moving_stats(ticks, (WindowSpec(label, 10, 10),)).collect()} == {label}
    with pytest.raises(ValueError):
        specs_from_table(spark.createDataFrame([(None, 10, 10, "c")], "label STRING, length_seconds BIGINT, slide_seconds BIGINT, collection STRING"))


def test_loads_add_up_and_a_repeated_load_changes_nothing(spark, scratch_dir):
    specs = spark.createDataFrame([("1m", 60, 10, "c")], "label STRING, length_seconds BIGINT, slide_seconds BIGINT, collection STRING")

    def load(symbol, run):
        row = spark.range(1).select(F.lit(datetime(2025, 3, 3)).alias("timestamp"), F.lit(symbol).alias("symbol"), F.expr("array(named_struct('window', '1m', 'zscore_price', 1.0D))").alias("zscores"))
        return sorted(r.symbol for r in load_job(row, specs, f"{scratch_dir}/store", run_id=run).collect())

    assert [load("A", 1), load("B", 2), load("B", 2)] == [["A"], ["A", "B"], ["A", "B"]]


def test_statistics_upsert_keeps_earlier_keys(spark, scratch_dir):
    entry = '{"timestamp":"%s","symbol":"%s","windows":[{"window":"1m","avg_price":1.0,"std_price":1.0}]}'
    upsert_stats_job(topic(spark, entry % (GOOD, "A")), f"{scratch_dir}/t")
    for _ in range(2):
        found = upsert_stats_job(topic(spark, entry % (GOOD, "B")), f"{scratch_dir}/t")
        assert sorted(r.symbol for r in found.collect()) == ["A", "B"]


def test_a_reader_sees_a_replayed_micro_batch_once(spark, scratch_dir):
    def seen():
        stream = spark.readStream.option("recursiveFileLookup", "true").text(f"{scratch_dir}/up")
        query = stream.writeStream.foreachBatch(lambda df, n: write_batch(df, f"{scratch_dir}/down", n)).option("checkpointLocation", f"{scratch_dir}/c").trigger(availableNow=True).start()
        query.awaitTermination()
        return read_batches(spark, f"{scratch_dir}/down").count()

    batch = spark.createDataFrame([("a",), ("b",)], "value STRING")
    write_batch(batch, f"{scratch_dir}/up", 0, fmt="text")
    assert seen() == 2
    write_batch(batch, f"{scratch_dir}/up", 0, fmt="text")
    assert seen() == 2
