"""Streaming jobs: late data, early results, restarts and replayed batches."""

import os
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickflow.model import DEFAULT_SPECS, TOPIC_SCHEMA, WindowSpec
from tickflow.operators.stats import moving_stats
from tickflow.streaming import jobs
from tickflow.streaming.queries import stream_late_ticks

from tests.ticks_fixture import SERIES, at, ticks_df

SPEC_30S = (WindowSpec("30s", 30, 5),)
TICK_DDL = "symbol STRING, price DOUBLE, timestamp TIMESTAMP"


def write_batches(folder, batches):
    """One Parquet file per micro-batch, with rising modification times."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches):
        pdf = pd.DataFrame(
            {"symbol": [r[0] for r in rows], "price": [float(r[2]) for r in rows],
             "timestamp": pd.to_datetime([at(r[1]) for r in rows]).astype("datetime64[us]")}
        )
        path = os.path.join(folder, f"batch-{i:04d}.parquet")
        pdf.to_parquet(path, index=False)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def tick_stream(spark, folder):
    return spark.readStream.schema(TICK_DDL).option("maxFilesPerTrigger", 1).parquet(folder)


def ends_and_means(df):
    return sorted((int((r.timestamp - at(0)).total_seconds()), r.windows[0].avg_price) for r in df.collect())


def test_late_contributions_are_dropped_per_window(spark, scratch_dir):
    # Made-up batches: the third arrives behind the watermark set by the first.
    batches = [
        [("S", 0, 10), ("S", 60, 20)],
        [("S", 61, 30)],
        [("S", 1, 1000), ("S", 40, 40)],
        [("~", 7200, 0)],
    ]
    write_batches(f"{scratch_dir}/in", batches)
    q = jobs.moving_stats_job(tick_stream(spark, f"{scratch_dir}/in"), f"{scratch_dir}/out",
                              f"{scratch_dir}/ck", SPEC_30S)
    jobs.await_all(q)
    got = ends_and_means(jobs.read_batches(spark, f"{scratch_dir}/out/stats_table").where("symbol = 'S'"))
    expected = [(e, 10.0) for e in (5, 10, 15, 20, 25, 30)] + [(55, 40.0), (60, 40.0), (65, 30.0), (70, 30.0)]
    expected += [(e, 25.0) for e in (75, 80, 85, 90)]
    assert got == expected
    assert jobs.late_rows_dropped(q) == 8


def test_early_results_replace_those_of_open_windows(spark, scratch_dir):
    for number, row in enumerate([("S", 0, 10), ("S", 1, 20)]):
        write_batches(f"{scratch_dir}/in/{number}", [[row]])
        stream = spark.readStream.schema(TICK_DDL).option("recursiveFileLookup", "true").parquet(f"{scratch_dir}/in")
        jobs.await_all(jobs.provisional_stats_job(stream, scratch_dir, f"{scratch_dir}/ck", SPEC_30S))
        current = jobs.current_provisional_stats(spark, scratch_dir).where(F.col("timestamp") == F.lit(at(5)))
        assert [r.avg_price for r in current.collect()] == [[10.0], [15.0]][number]


def test_progress_is_reported_in_a_second_session(spark, scratch_dir):
    write_batches(f"{scratch_dir}/in", [[("S", 0, 10)]])
    q = jobs.provisional_stats_job(tick_stream(spark.newSession(), f"{scratch_dir}/in"), scratch_dir, f"{scratch_dir}/ck", SPEC_30S)
    jobs.await_all(q)
    assert [batch["input_rows"] for batch in jobs.batch_progress(q)][:1] == [1] and jobs.late_rows_dropped(q) == 0


def test_a_new_checkpoint_adds_to_an_old_output_folder(spark, scratch_dir):
    from tests.ticks_fixture import topic_df

    specs = spark.createDataFrame([("30s", 30, 5, "c")], "label STRING, length_seconds BIGINT, slide_seconds BIGINT, collection STRING")
    body = '{{"timestamp":"2025-03-03T01:00:00.000Z","symbol":"{}","zscores":[{{"window":"30s","zscore_price":1.0}}]}}'
    for symbol in "AB":
        topic_df(spark, [body.format(symbol)]).write.parquet(f"{scratch_dir}/{symbol}")
        stream = spark.readStream.schema(TOPIC_SCHEMA).parquet(f"{scratch_dir}/{symbol}")
        jobs.await_all(jobs.load_job(stream, specs, f"{scratch_dir}/out", f"{scratch_dir}/ck-{symbol}"))
        jobs.await_all(jobs.document_updates_job(stream, specs, f"{scratch_dir}/out", f"{scratch_dir}/ck2-{symbol}"))
    assert sorted(r.symbol for r in jobs.stored_rows(spark, f"{scratch_dir}/out").collect()) == ["A", "B"]
    assert sorted(r.symbol for r in jobs.read_batches(spark, f"{scratch_dir}/out/updates").collect()) == ["A", "B"]


def test_state_lies_in_rocksdb_unless_the_session_names_a_store(spark, scratch_dir):
    write_batches(f"{scratch_dir}/in", [[("S", 0, 10)]])
    for name, chosen in (("default", None), ("named", jobs.ROCKS_DB.replace("RocksDB", "HDFSBacked"))):
        if chosen:
            spark.conf.set(jobs.STATE_STORE, chosen)
        try:
            ticks = tick_stream(spark, f"{scratch_dir}/in")
            jobs.await_all(jobs.provisional_stats_job(ticks, f"{scratch_dir}/{name}", f"{scratch_dir}/ck/{name}", SPEC_30S))
        finally:
            spark.conf.unset(jobs.STATE_STORE)
        started = spark.read.text(f"{scratch_dir}/ck/{name}/offsets/0").where(F.col("value").contains(chosen or jobs.ROCKS_DB))
        assert started.count() == 1
    assert jobs.STATE_STORE not in spark.conf.getAll


def test_stream_resumes_from_its_checkpoint_and_equals_batch(spark, scratch_dir):
    ordered = sorted(SERIES, key=lambda r: r[1])
    first = [[r] for r in ordered[:5]]
    rest = [[r] for r in ordered[5:]] + [[("~", 7200, 0)]]
    write_batches(f"{scratch_dir}/in", first)
    q = jobs.moving_stats_job(tick_stream(spark, f"{scratch_dir}/in"), f"{scratch_dir}/out", f"{scratch_dir}/ck")
    jobs.await_all(q)
    folder = f"{scratch_dir}/in"
    for i, rows in enumerate(rest, start=len(first)):
        pdf = pd.DataFrame({"symbol": [r[0] for r in rows], "price": [float(r[2]) for r in rows],
                            "timestamp": pd.to_datetime([at(r[1]) for r in rows]).astype("datetime64[us]")})
        path = os.path.join(folder, f"batch-{i:04d}.parquet")
        pdf.to_parquet(path, index=False)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    q = jobs.moving_stats_job(tick_stream(spark, f"{scratch_dir}/in"), f"{scratch_dir}/out", f"{scratch_dir}/ck")
    jobs.await_all(q)
    streamed = jobs.read_batches(spark, f"{scratch_dir}/out/stats_table").where("symbol != '~'")
    flat = streamed.select("timestamp", "symbol", F.inline("windows"))
    batch = moving_stats(ticks_df(spark))
    assert flat.count() == batch.count() == 96
    j = flat.alias("s").join(batch.alias("b"), ["timestamp", "symbol", "window"])
    assert j.count() == 96
    assert j.where(F.abs(F.col("s.std_price") - F.col("b.std_price")) > 1e-9).count() == 0


def test_replayed_batch_replaces_its_own_output(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k INT, v STRING")
    jobs.write_batch(df, f"{scratch_dir}/t", 3)
    jobs.write_batch(df, f"{scratch_dir}/t", 3)
    jobs.write_batch(df.limit(1), f"{scratch_dir}/t", 4)
    assert jobs.read_batches(spark, f"{scratch_dir}/t").count() == 3


@pytest.mark.parametrize("trigger_batches", [1, 3])
def test_zscore_stream_is_independent_of_batch_split(spark, scratch_dir, trigger_batches):
    from tickflow.operators.scoring import collapse_scores, pair_ticks_with_stats

    rows = sorted(SERIES, key=lambda r: r[1]) + [("~", 7200, 0), ("~", 14400, 0)]
    n = len(rows)
    size = -(-n // trigger_batches)
    write_batches(f"{scratch_dir}/ticks", [rows[i:i + size] for i in range(0, n, size)])
    stats = moving_stats(ticks_df(spark))
    marker = spark.createDataFrame([(at(7200), "~", "30s", 0.0, 0.0), (at(14400), "~", "30s", 0.0, 0.0)],
                                   "timestamp TIMESTAMP, symbol STRING, window STRING, avg_price DOUBLE, std_price DOUBLE")
    stats.unionByName(marker).coalesce(1).write.parquet(f"{scratch_dir}/stats")
    stats_stream = spark.readStream.schema(stats.schema).parquet(f"{scratch_dir}/stats")
    q = jobs.zscore_job(tick_stream(spark, f"{scratch_dir}/ticks"), stats_stream, f"{scratch_dir}/out",
                        f"{scratch_dir}/ck", console_rows=0)
    jobs.await_all(q)
    got = jobs.read_batches(spark, f"{scratch_dir}/out/zscore_table").where("symbol != '~'")
    flat = got.select("timestamp", "symbol", F.inline("zscores"))
    expected = collapse_scores(pair_ticks_with_stats(ticks_df(spark), stats))
    assert flat.count() == expected.count() == 10
    j = flat.alias("a").join(expected.alias("b"), ["timestamp", "symbol", "window"])
    assert j.where(F.abs(F.col("a.zscore_price") - F.col("b.zscore_price")) > 1e-9).count() == 0
    assert j.count() == 10


def test_dedup_stream_resumes_without_lost_or_repeated_ticks(spark, scratch_dir):
    from tickflow.operators.ticks import dedup_ticks

    from tests.ticks_fixture import tick_json

    # Made-up topic records: copies of a tick arrive in different micro-batches.
    bodies = [tick_json("A", t, 10 + t) for t in range(0, 40, 2)] + [tick_json("A", 10, 99), tick_json("B", 5, 1)]
    records = [(i, 0, at(100 + i), 0, "price-ticks", None, b.encode()) for i, b in enumerate(bodies)]
    records.append((len(records), 0, at(100 + len(records)), 0, "price-ticks", None,
                    tick_json("~", 7200, 1).encode()))
    folder = f"{scratch_dir}/in"

    def write(i, rows):
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)

    chunks = [records[0:8], records[8:16], records[16:]]

    def stream():
        return spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)

    write(0, chunks[0])
    jobs.await_all(jobs.dedup_ticks_job(stream(), f"{scratch_dir}/out", f"{scratch_dir}/ck"))
    write(1, chunks[1])
    write(2, chunks[2])
    jobs.await_all(jobs.dedup_ticks_job(stream(), f"{scratch_dir}/out", f"{scratch_dir}/ck"))
    got = spark.read.parquet(f"{scratch_dir}/out").where("symbol != '~'")
    expected = dedup_ticks(spark.createDataFrame(records, TOPIC_SCHEMA)).where("symbol != '~'")
    assert got.count() == expected.count() == 21
    assert got.select("symbol", "timestamp", "price").exceptAll(expected.select("symbol", "timestamp", "price")).count() == 0


def test_late_ticks_are_reported_across_topic_partitions(spark, scratch_dir):
    # A made-up topic: the third hour brings one tick of the first hour, on another topic partition.
    rows = [(1, 0, 10, 10), (2, 0, 3000, 3000), (1, 1, 3700, 3700), (2, 1, 7210, 20), (3, 0, 7300, 7300)]
    body = '{{"symbol":"S","price":1.0,"timestamp":"{}"}}'
    records = [(o, p, at(logged), 0, "ticks", None, body.format(at(t).strftime("%Y-%m-%dT%H:%M:%S.000Z")).encode()) for o, p, logged, t in rows]
    ddl = "offset BIGINT, partition INT, timestamp TIMESTAMP, timestampType INT, topic STRING, key BINARY, value BINARY"
    spark.createDataFrame(records, ddl).write.parquet(f"{scratch_dir}/tick_messages.parquet")
    report = stream_late_ticks(spark, scratch_dir, batch_seconds=3600).orderBy("batch_id").collect()
    by_batch = [r.late_rows_dropped for r in report if r.input_rows]
    # The late tick misses its windows of all six specs that ended by the watermark that the first hour set, 10 s behind 3,000 s.
    expected = sum(end <= 2990 for s in DEFAULT_SPECS for end in range(-7200, 7200)
                   if (end - s.length_seconds) % s.slide_seconds == 0 and end - s.length_seconds <= 20 < end)
    assert by_batch == [0, 0, expected] and expected > 0


def test_ticks_that_are_minutes_late_are_reported(spark, scratch_dir):
    # A made-up topic: after two ticks in time come three that are one, two and three minutes late.
    rows = [(1, 660, 660), (2, 670, 670), (3, 681, 621), (4, 682, 562), (5, 683, 503)]
    body = '{{"symbol":"S{}","price":1.0,"timestamp":"{}"}}'
    records = [(o, 0, at(logged), 0, "ticks", None, body.format(o, at(t).strftime("%Y-%m-%dT%H:%M:%S.000Z")).encode()) for o, logged, t in rows]
    spark.createDataFrame(records, TOPIC_SCHEMA).write.parquet(f"{scratch_dir}/tick_messages.parquet")
    report = stream_late_ticks(spark, scratch_dir).orderBy("batch_id").collect()
    # They miss their windows that ended by 650 s, 10 s behind the newest tick of the micro-batches before the last.
    expected = sum(end <= 650 for s in DEFAULT_SPECS for t in (621, 562, 503) for end in range(t + 1, t + s.length_seconds + 1)
                   if (end - s.length_seconds) % s.slide_seconds == 0)
    assert [r.late_rows_dropped for r in report if r.input_rows] == [0, 0, expected] and expected > 0


def test_live_flow_stores_scores_until_it_is_stopped(spark, scratch_dir):
    # Made-up quotes, one a second, then two far later ones that close all windows.
    seconds = [*range(41), 7200, 14400]
    rows = [(n, at(s), 200, f'{{"symbol":"S","price":"{100 + s % 7}"}}') for n, s in enumerate(seconds)]
    ddl = "seq BIGINT, received_at TIMESTAMP, status INT, body STRING"
    spark.createDataFrame(rows, ddl).write.parquet(f"{scratch_dir}/quotes")
    specs = spark.createDataFrame([("30s", 30, 5, "short")], "label STRING, length_seconds INT, slide_seconds INT, collection STRING")
    quotes = spark.readStream.schema(ddl).parquet(f"{scratch_dir}/quotes")
    flow = jobs.whole_flow_job(quotes, specs, SPEC_30S, f"{scratch_dir}/flow", f"{scratch_dir}/ck", trigger={"processingTime": "1 second"})
    try:
        assert len(flow.queries) == 5 and all(q.isActive for q in flow.queries)
        until = time.monotonic() + 120
        while flow.stored.count() < 8 and time.monotonic() < until:
            time.sleep(1)
        assert sorted((r.timestamp - at(0)).total_seconds() for r in flow.stored.collect()) == [5, 10, 15, 20, 25, 30, 35, 40]
    finally:
        flow.stop()
    assert not any(q.isActive for q in flow.queries)


def state_rows(query):
    return max((op.numRowsTotal for p in query.recentProgress for op in p.stateOperators), default=0)


@pytest.mark.parametrize("job", [jobs.moving_stats_job, jobs.provisional_stats_job])
def test_windows_are_made_of_stored_panes(spark, scratch_dir, job):
    # Made-up ticks of one hour, in two micro-batches that share panes, and one far later.
    ticks = [("S", 2 * n, n % 7) for n in range(1800)]
    write_batches(f"{scratch_dir}/in", [ticks[::2] + [("S", 7, 3)], ticks[1::2][-5:], [("~", 7200, 0)]])
    q = job(tick_stream(spark, f"{scratch_dir}/in"), f"{scratch_dir}/out", f"{scratch_dir}/ck")
    jobs.await_all(q)
    # The ticks lie in some 2,000 windows.
    assert state_rows(q) <= 3
    if job is jobs.moving_stats_job:
        got = jobs.read_batches(spark, f"{scratch_dir}/out/stats_table").select("timestamp", "symbol", F.inline("windows"))
    else:
        got = jobs.current_provisional_stats(spark, f"{scratch_dir}/out")
    expected = moving_stats(spark.read.schema(TICK_DDL).parquet(f"{scratch_dir}/in").where("symbol = 'S'"))
    both = got.where("symbol = 'S'").alias("a").join(expected.alias("b"), ["timestamp", "symbol", "window"])
    same = both.where("abs(a.avg_price - b.avg_price) < 1e-9 AND abs(a.std_price - b.std_price) < 1e-9")
    assert same.count() == expected.count() == got.where("symbol = 'S'").count() > 1000


def test_ticks_and_scores_wait_in_files_for_the_watermark(spark, scratch_dir):
    from tests.ticks_fixture import tick_json, topic_df

    # Made-up ticks of three minutes and statistics of the same instants.
    seconds = [*range(180), 7200, 14400]
    topic_df(spark, [tick_json("S", t, t) for t in seconds]).write.parquet(f"{scratch_dir}/topic")
    topic = spark.readStream.schema(TOPIC_SCHEMA).parquet(f"{scratch_dir}/topic")
    dedup = jobs.dedup_ticks_job(topic, f"{scratch_dir}/ticks", f"{scratch_dir}/ck/ticks")
    write_batches(f"{scratch_dir}/in", [[("S", t, t) for t in seconds]])
    entries = tick_stream(spark, f"{scratch_dir}/in").selectExpr("timestamp", "symbol", "'30s' AS window", "price - 1 AS avg_price", "2D AS std_price")
    score = jobs.zscore_job(tick_stream(spark, f"{scratch_dir}/in"), entries, f"{scratch_dir}/out", f"{scratch_dir}/ck/scores", console_rows=0)
    jobs.await_all(dedup, score)
    assert state_rows(dedup) <= 3 and state_rows(score) <= 3
    assert spark.read.parquet(f"{scratch_dir}/ticks").count() == 181
    scores = jobs.read_batches(spark, f"{scratch_dir}/out/zscore_table").select(F.inline("zscores"))
    assert [tuple(r) for r in scores.groupBy("window", "zscore_price").count().collect()] == [("30s", 0.5, 181)]


@pytest.mark.parametrize("name", ["statistics", "scores"])
def test_messages_are_decoded_once_and_waiting_rows_are_stored_once(spark, scratch_dir, name):
    # Made-up ticks; each decoding of a record adds to the count.
    write_batches(f"{scratch_dir}/in", [[("S", t, t) for t in [*range(180), 7200, 14400]]])
    decoded = spark.sparkContext.accumulator(0)

    def counted(price):
        decoded.add(1)
        return price

    # Spark may repeat what is deterministic in a filter and in its output.
    decode = F.udf(counted, "double").asNondeterministic()
    source = tick_stream(spark, f"{scratch_dir}/in")
    ticks = source.withColumn("price", decode("price"))
    if name == "statistics":
        kept = f"{scratch_dir}/ck/windows/rows"
        q = jobs.moving_stats_job(ticks, f"{scratch_dir}/out", f"{scratch_dir}/ck", SPEC_30S, source=source)
    else:
        kept = f"{scratch_dir}/ck/instants/rows"
        entries = ticks.selectExpr("timestamp", "symbol", "'30s' AS window", "price AS avg_price", "2D AS std_price")
        q = jobs.zscore_job(source, entries, f"{scratch_dir}/out", f"{scratch_dir}/ck", console_rows=0, source=source)
    jobs.await_all(q)
    assert decoded.value == 182
    stored = spark.read.parquet(kept).groupBy("batch_id").count().collect()
    assert [r.batch_id for r in stored] == [0] and stored[0]["count"] > 30
