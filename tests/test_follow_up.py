"""Keyed tables, restated windows, candles, as-of lookups and alerts, on made-up rows."""

import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tickflow.model import DEFAULT_SPECS, DOCUMENT_SCHEMA, TOPIC_SCHEMA, WindowSpec
from tickflow.operators.asof import latest_at
from tickflow.operators.candles import price_candles
from tickflow.operators.follow_up import trace_scores
from tickflow.operators.restate import late_windows
from tickflow.plans.jobs import candles_job, lead_lag_job, repair_job, repaired_documents, restate_late_windows_job, upsert_stats_job
from tickflow.sources.keyed_tables import KeyedTable, stats_table
from tickflow.streaming.alerts import current_episodes, zscore_alerts_job
from tickflow.streaming.jobs import await_all

from tests.frames import shuffled_rows
from tests.ticks_fixture import at, tick_json, ticks_df, topic_df


def seconds(instant):
    return None if instant is None else (instant - at(0)).total_seconds()


def files_of(table):
    return {part: folder for part, folder in table._latest()[1]["parts"].items()}


def test_a_merge_replaces_rows_by_key_and_leaves_other_parts_alone(spark, scratch_dir):
    table = KeyedTable(spark, f"{scratch_dir}/t", ["k"], "k div 10")
    rows = lambda *values: spark.createDataFrame(values, "k BIGINT, v STRING, age INT")
    assert table.read() is None
    table.merge(rows((1, "a", 5), (2, "b", 5), (11, "c", 5)))
    before = files_of(table)
    held = table.read()
    for _ in range(2):
        found = table.merge(rows((1, "new", 6), (2, None, 4), (3, "d", 1)), order=["age"])
        assert sorted(map(tuple, found.collect())) == [(1, "new", 6), (2, "b", 5), (3, "d", 1), (11, "c", 5)]
    assert files_of(table)["1"] == before["1"] and files_of(table)["0"] != before["0"]
    assert held.count() == 3  # a reader of the first version is not disturbed
    assert table.merge(rows((1, None, 0), (11, None, 0)), gone="v is null").count() == 2
    assert table.merge(rows((2, None, 0), (3, None, 0)), gone="v is null").count() == 0


def test_a_merge_that_breaks_off_or_comes_second_changes_nothing(spark, scratch_dir, monkeypatch):
    table = KeyedTable(spark, f"{scratch_dir}/t", ["k"], "0")
    row = lambda v: spark.createDataFrame([(1, v)], "k INT, v INT")
    table.merge(row(1))
    monkeypatch.setattr(KeyedTable, "_latest", lambda self: (0, {"schema": None, "parts": {}}))
    with pytest.raises(RuntimeError):
        table.merge(row(2))
    monkeypatch.undo()
    assert [r.v for r in table.read().collect()] == [1]


def test_stored_statistics_have_one_row_per_key_after_many_runs(spark, scratch_dir):
    entry = '{{"timestamp":"2025-03-03T01:00:00.000Z","symbol":"S","windows":[{{"window":"1m","avg_price":{}.0,"std_price":1.0}}]}}'
    for price in (1, 3, 2):  # the last message comes from an earlier offset
        upsert_stats_job(topic_df(spark, [entry.format(price)], start_offset=price, logged=[at(price)]), f"{scratch_dir}/t")
    assert [r.avg_price for r in stats_table(spark, f"{scratch_dir}/t").read().collect()] == [3.0]


def test_restated_windows_equal_a_walk_through_the_log(spark, scratch_dir):
    rng = random.Random(6)
    log = []  # (logged, partition, symbol, event time, price)
    for n in range(400):
        late = rng.choice((0, 0, 0, 5, 12, 60, 400))
        log.append((3000 + n // 3, n % 2, rng.choice("AB"), 3000 + n // 3 - late, float(rng.randint(1, 9))))
    rows = [(n, p, at(logged), 0, "t", None, tick_json(s, t, price).encode()) for n, (logged, p, s, t, price) in enumerate(log)]
    rows.append((999, 0, at(3050), 0, "t", None, b'{"timestamp":"2024-01-01T00:52:00.000Z"}'))  # no tick, but it moves the watermark
    specs = (*DEFAULT_SPECS[:3], WindowSpec("gap", 7, 20))

    ordered, highest, windows = sorted(rows, key=lambda r: (r[2], r[1], r[0])), None, {}
    for offset, *_ in ordered:
        if offset == 999:
            highest = max(highest, 3120)
            continue
        _, _, symbol, t, price = log[offset]
        for s in specs:
            for end in range(t + 1, t + s.length_seconds + 1):
                if (end - s.length_seconds) % s.slide_seconds == 0:
                    late = highest is not None and end <= highest - 10
                    windows.setdefault((end, symbol, s.label), []).append((price, late))
        highest = t if highest is None else max(highest, t)
    expected = {key: held for key, held in windows.items() if any(late for _, late in held)}

    stored = spark.createDataFrame([(at(3000), "Z", "30s", 1.0, 2.0), (at(0), "A", "1m", 3.0, 4.0)], "timestamp TIMESTAMP, symbol STRING, window STRING, avg_price DOUBLE, std_price DOUBLE")
    stats_table(spark, f"{scratch_dir}/stats").merge(stored)
    messages = spark.createDataFrame(rows, TOPIC_SCHEMA).repartition(5)
    found = restate_late_windows_job(messages, f"{scratch_dir}/stats", f"{scratch_dir}/work", specs).collect()
    assert {(seconds(r.timestamp), r.symbol, r.window) for r in found} == set(expected) and len(found) == len(expected) > 50
    for r in found:
        held = expected[seconds(r.timestamp), r.symbol, r.window]
        live = [price for price, late in held if not late]
        assert r.n_late == len(held) - len(live)
        assert r.avg_price == pytest.approx(sum(p for p, _ in held) / len(held))
        assert r.live_avg_price == (pytest.approx(sum(live) / len(live)) if live else None)
        assert (r.live_std_price is None) == (not live)
    table = stats_table(spark, f"{scratch_dir}/stats").read()
    assert table.count() == len(found) + 2 and table.join(stored, stored.columns, "left_semi").count() == 2


def test_short_candles_merge_into_long_ones_and_repeated_runs_add_nothing(spark, scratch_dir):
    rng = random.Random(7)
    series = [("A", t, rng.randint(1, 99)) for t in rng.sample(range(4000), 300)] + [("B", -5, 3)]
    found = price_candles(ticks_df(spark, series)).collect()
    expected = []
    for s in DEFAULT_SPECS:
        length = s.length_seconds
        for (symbol, start), held in groupby(sorted(series, key=lambda r: (r[0], r[1])), key=lambda r: (r[0], r[1] // length)):
            prices = [price for _, _, price in held]
            expected.append(((start + 1) * length, symbol, s.label, prices[0], max(prices), min(prices), prices[-1], len(prices)))
    assert sorted((seconds(r[0]), *r[1:]) for r in found) == sorted(expected)

    topic = topic_df(spark, [tick_json(*row) for row in series])
    for run in (1, 2):
        candles_job(topic, f"{scratch_dir}/store", f"{scratch_dir}/{run}")
    stored = [KeyedTable(spark, f"{scratch_dir}/store/{s.label}", ["timestamp"], "0").read() for s in DEFAULT_SPECS]
    assert [df.count() for df in stored] == [sum(row[2] == s.label for row in expected) for s in DEFAULT_SPECS]


def test_latest_value_at_each_point(spark):
    rng = random.Random(8)
    values = [(k, t, rng.random()) for k in "ab" for t in rng.sample(range(2000), 40)]
    points = [(n, rng.choice(["a", "b", "none", None]), rng.choice([None, *range(2100)])) for n in range(300)]
    asked = spark.createDataFrame([(n, k, None if t is None else at(t)) for n, k, t in points], "n INT, key STRING, at TIMESTAMP")
    given = spark.createDataFrame([(k, at(t), v) for k, t, v in values], "key STRING, timestamp TIMESTAMP, value DOUBLE")
    found = {r.n: r.found and (seconds(r.found.timestamp), r.found.value) for r in latest_at(asked, given, "key", slice_seconds=60).collect()}
    for n, key, t in points:
        held = [(u, v) for k, u, v in values if t is not None and k == key and u <= t]
        assert found[n] == max(held, default=None)
    assert len(found) == len(points)


def test_a_trace_shuffles_the_stacked_rows_once(spark, scratch_dir):
    at_, key = "logged_at TIMESTAMP", "timestamp TIMESTAMP, symbol STRING, window STRING"
    spark.createDataFrame([], f"{at_}, timestamp TIMESTAMP, symbol STRING, price DOUBLE").write.parquet(f"{scratch_dir}/ticks")
    spark.createDataFrame([], f"{at_}, {key}").write.parquet(f"{scratch_dir}/entries")
    ticks, entries = spark.read.parquet(f"{scratch_dir}/ticks"), spark.read.parquet(f"{scratch_dir}/entries")
    plan = trace_scores(ticks, entries, entries, entries)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def episodes_of(entries, lengths):
    """(symbol, window, start, end, instants, peak) by walking through the sorted scores."""
    best = {}
    for symbol, label, t, z in entries:
        if label in lengths and abs(z) >= 3:
            best[symbol, label, t] = max(best.get((symbol, label, t), 0), z, key=lambda v: (abs(v), v))
    out = []
    for (symbol, label, t), z in sorted(best.items()):
        if out and out[-1][:2] == [symbol, label] and t - out[-1][3] < lengths[label]:
            out[-1][3:] = [t, out[-1][4] + 1, max(out[-1][5], z, key=lambda v: (abs(v), v))]
        else:
            out.append([symbol, label, t, t, 1, z])
    return sorted(map(tuple, out))


@pytest.mark.parametrize("order", ["in order", "shuffled", "backwards"])
def test_alerts_are_the_same_in_any_order_and_over_restarts(spark, scratch_dir, order):
    rng = random.Random(9)
    lengths = {"30s": 30, "5m": 300}
    specs = spark.createDataFrame([(k, v, None, None) for k, v in lengths.items()], "label STRING, length_seconds BIGINT, slide_seconds BIGINT, collection STRING")
    entries = [(rng.choice("AB"), rng.choice(["30s", "5m", "x"]), rng.randrange(0, 4000, 10), rng.choice([-3.0, 3.0, 2.9, 4.5, -4.5])) for _ in range(160)]
    entries += entries[:20]  # delivered again
    entries.sort(key=lambda e: e[2] if order == "in order" else -e[2] if order == "backwards" else rng.random())
    body = '{{"timestamp":"{}","symbol":"{}","zscores":[{{"window":"{}","zscore_price":{}}}]}}'
    values = [body.format((at(t)).strftime("%Y-%m-%dT%H:%M:%S.000Z"), s, w, z) for s, w, t, z in entries]
    for part in range(3):
        chunk = values[part * 60 : part * 60 + 60]
        topic_df(spark, chunk, start_offset=part * 60).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        # The last run has lost its checkpoint and reads everything again.
        checkpoint = f"{scratch_dir}/{'new' if part == 2 else 'ck'}"
        stream = spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/in")
        await_all(zscore_alerts_job(stream, specs, f"{scratch_dir}/out", checkpoint))
        found = sorted((r[0], r[1], seconds(r[2]), seconds(r[3]), *r[4:]) for r in current_episodes(spark, f"{scratch_dir}/out").collect())
        assert found == episodes_of(entries[: part * 60 + 60], lengths)
    published = spark.read.option("recursiveFileLookup", "true").text(f"{scratch_dir}/out/alerts")
    latest = {tuple(r) for r in published.select(F.json_tuple("value", "symbol", "window", "started_at", "ended_at", "n_instants")).collect()}
    now = current_episodes(spark, f"{scratch_dir}/out").select(
        "symbol", "window", *[F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'") for c in ("started_at", "ended_at")], F.col("n_instants").cast("string"))
    assert {tuple(r) for r in now.collect()} <= latest


def test_a_symbol_that_copies_the_lead_two_minutes_later_is_found(spark, scratch_dir):
    rng = random.Random(10)
    prices = [rng.randint(50, 99) for _ in range(40)]
    lead = [("L", 60 * m + s, p) for m, p in enumerate(prices) for s in (1, 30)]
    late = [("F", 60 * (m + 2) + 5, 2 * p) for m, p in enumerate(prices)]
    flat = [("C", 60 * m, 7) for m in range(20)] + [("Z", 60 * m, 0) for m in range(20)]
    topic = topic_df(spark, [tick_json(*row) for row in lead + late + flat])
    found = {(r.symbol, r.lag_minutes): r for r in lead_lag_job(topic, f"{scratch_dir}/a").collect()}
    assert {r.lead_symbol for r in found.values()} == {"L"} and {s for s, _ in found} == {"F", "C"}
    assert found["F", 2].correlation == pytest.approx(1) and found["F", 2].beta == pytest.approx(1) and found["F", 2].n_pairs == 39
    assert all(abs(r.correlation) < 0.9 for (s, lag), r in found.items() if s == "F" and lag != 2)
    assert found["C", 0].correlation is None and found["C", 0].beta == 0 and found["C", 0].n_pairs == 19
    assert lead_lag_job(topic.limit(0), f"{scratch_dir}/b").count() == 0


def test_a_repair_adds_and_corrects_scores_and_repeating_it_changes_nothing(spark, scratch_dir):
    topic = topic_df(spark, [tick_json("A", t, p) for t, p in ((100, 1), (110, 3), (130, 5), (160, 9))])
    documents = spark.createDataFrame([
        ("1", "price-zscore-30s", "30s", at(130), "A", 8.0), ("2", "price-zscore-30s", "30s", at(130), "A", 7.0),  # stale, and twice
        ("3", "price-zscore-1m", "1m", at(130), "A", 6.0),  # began before the first tick that is left
        ("4", "price-zscore-1m", "1m", at(10), "B", 5.0), ("5", "price-zscore-1m", "1m", None, "B", 4.0), ("6", "price-zscore-1m", "1m", None, "B", 4.0),
    ], DOCUMENT_SCHEMA)
    scores = lambda df: {(r.window, seconds(r.timestamp), r.symbol): r for r in df.collect()}
    first = scores(repair_job(documents, topic, f"{scratch_dir}/store", f"{scratch_dir}/1"))
    assert (first["30s", 130, "A"].zscore_price, first["30s", 130, "A"].stored_zscore_price, first["30s", 130, "A"].n_documents) == (pytest.approx(3 / 2**0.5), 7.0, 2)
    assert first["1m", 130, "A"].zscore_price == 6.0 and first["1m", 10, "B"].zscore_price == 5.0
    assert first["1m", 160, "A"].n_documents == 0 and first["1m", 160, "A"].zscore_price == pytest.approx(3.0)
    labels = {label for label, _, _ in first}
    stored = lambda: [tuple(r) for label in sorted(labels) for r in repaired_documents(spark, f"{scratch_dir}/store", label).orderBy("doc_id").collect()]
    before = stored()
    assert len(before) == len(first) + 2 and all(row[0] and row[1] for row in before)
    held = spark.createDataFrame(before, DOCUMENT_SCHEMA)
    again = scores(repair_job(held, topic, f"{scratch_dir}/store", f"{scratch_dir}/2"))
    assert {k: r.zscore_price for k, r in again.items()} == {k: r.zscore_price for k, r in first.items()} and stored() == before


def test_restating_few_windows_shuffles_ticks_and_not_all_windows(spark):
    on_time = spark.range(2000).select(F.lit("S").alias("symbol"), F.col("id").cast("double").alias("price"),
                                       F.timestamp_seconds(F.col("id") * 10).alias("timestamp"), F.lit(None).cast("bigint").alias("earlier_us"))
    late = spark.sql("select 'S' symbol, 5000D price, timestamp_seconds(10001) timestamp, 10100000000L earlier_us")
    found = late_windows(on_time.unionByName(late), (WindowSpec("1h", 3600, 10),))
    # Windows end every 10 s; the watermark is 89 s after the late tick.
    rows = {int(r.timestamp.timestamp()): r for r in found.collect()}
    assert sorted(rows) == list(range(10010, 10100, 10))
    assert rows[10010].n_late == 1 and rows[10010].live_avg_price == pytest.approx(820.5)
    assert rows[10010].avg_price == pytest.approx((820.5 * 360 + 5000) / 361)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as when the affected windows are many
    try:
        assert shuffled_rows(found.select("*")) < 5 * 2000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
