"""Moving statistics and z-scores at window ends."""

import random

import pytest
from pyspark.sql import functions as F

from tickflow.model import DEFAULT_SPECS, WindowSpec
from tickflow.operators.scoring import nest_zscores
from tickflow.operators.stats import moving_stats, nest_stats, stats_envelopes, window_zscores

from tests.frames import shuffled_rows
from tests.ticks_fixture import at, ticks_df


def test_hand_checked_series_counts(spark):
    flat = moving_stats(ticks_df(spark))
    assert flat.count() == 96
    assert nest_stats(flat).count() == 67
    z = window_zscores(ticks_df(spark))
    assert z.count() == 10
    assert nest_zscores(z).count() == 5


EXPECTED = {
    ("A", 10, "30s"): 0.0, ("A", 10, "1m"): 0.0,
    ("A", 20, "30s"): 2.121320, ("A", 20, "1m"): 2.121320,
    ("A", 30, "30s"): 3.0, ("A", 30, "1m"): 3.0,
    ("A", 60, "30s"): 2.0, ("A", 60, "1m"): 1.870829, ("A", 60, "15m"): 1.870829,
    ("B", 5, "30s"): 0.0,
}


def test_hand_checked_zscores(spark):
    got = {(r.symbol, int((r.timestamp - at(0)).total_seconds()), r.window): r.zscore_price
           for r in window_zscores(ticks_df(spark)).collect()}
    assert set(got) == set(EXPECTED)
    for k, v in EXPECTED.items():
        assert got[k] == pytest.approx(v, abs=1e-6)


def test_window_stats_of_hand_checked_series(spark):
    rows = {(r.symbol, int((r.timestamp - at(0)).total_seconds()), r.window): r
            for r in moving_stats(ticks_df(spark)).collect()}
    r = rows[("A", 20, "30s")]
    assert r.avg_price == pytest.approx(15.0) and r.std_price == pytest.approx(7.0710678, abs=1e-6)
    r = rows[("A", 60, "1m")]
    assert r.avg_price == pytest.approx(35.0) and r.std_price == pytest.approx(18.708287, abs=1e-6)
    # A one-tick window has deviation 0.0, and a flat one exactly 0.0.
    assert rows[("A", 5, "30s")].std_price == 0.0
    assert rows[("B", 5, "30s")].std_price == 0.0


def brute_force(spark, ticks, specs):
    """F.window per spec over every tick: the textbook plan."""
    out = None
    for s in specs:
        w = F.window("timestamp", f"{s.length_seconds} seconds", f"{s.slide_seconds} seconds")
        part = ticks.groupBy(w.alias("w"), "symbol").agg(
            F.avg("price").alias("avg_price"), F.coalesce(F.stddev_samp("price"), F.lit(0.0)).alias("std_price")
        ).select(F.col("w.end").alias("timestamp"), "symbol", F.lit(s.label).alias("window"),
                 "avg_price", "std_price")
        out = part if out is None else out.unionByName(part)
    return out


def random_ticks(spark, n=3000, seed=7, base_price=100000.0):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        sym = rnd.choice(["X", "Y", "Z"])
        t = rnd.randrange(0, 4 * 3600 * 10) / 10.0
        rows.append((sym, base_price + rnd.gauss(0, 3), at(t)))
    return spark.createDataFrame(rows, "symbol STRING, price DOUBLE, timestamp TIMESTAMP")


def _joined(a, b):
    return a.alias("a").join(b.alias("b"), ["timestamp", "symbol", "window"], "full_outer")


def test_panes_equal_sliding_windows(spark):
    ticks = random_ticks(spark)
    mine = moving_stats(ticks, DEFAULT_SPECS)
    ref = brute_force(spark, ticks, DEFAULT_SPECS)
    j = _joined(mine, ref)
    assert j.where(F.col("a.avg_price").isNull() | F.col("b.avg_price").isNull()).count() == 0
    worst = j.select(
        F.max(F.abs(F.col("a.avg_price") - F.col("b.avg_price"))).alias("da"),
        F.max(F.abs(F.col("a.std_price") - F.col("b.std_price"))).alias("ds"),
    ).first()
    assert worst.da < 1e-7 and worst.ds < 1e-7


def test_windows_shorter_than_their_slide_leave_gaps(spark):
    ticks = spark.createDataFrame([("S", float(t), at(t)) for t in range(20)], "symbol STRING, price DOUBLE, timestamp TIMESTAMP")
    rows = sorted((int((r.timestamp - at(0)).total_seconds()), r.avg_price)
                  for r in moving_stats(ticks, (WindowSpec("g", 5, 10),)).collect())
    assert rows == [(5, 2.0), (15, 12.0)]


def test_custom_specs_with_uneven_slides(spark):
    specs = (WindowSpec("odd", 45, 20), WindowSpec("2h", 7200, 10))
    ticks = random_ticks(spark, n=800, seed=3)
    mine = moving_stats(ticks, specs)
    ref = brute_force(spark, ticks, specs)
    assert mine.count() == ref.count()
    j = _joined(mine, ref)
    assert j.where(F.abs(F.col("a.std_price") - F.col("b.std_price")) > 1e-7).count() == 0


def test_price_shift_keeps_deviation_and_symbols_are_independent(spark):
    ticks = random_ticks(spark, n=1500, seed=11, base_price=50.0)
    shifted = ticks.withColumn("price", F.col("price") + 1000.0)
    a = moving_stats(ticks)
    b = moving_stats(shifted)
    j = _joined(a, b)
    assert j.where(F.abs(F.col("b.avg_price") - F.col("a.avg_price") - 1000.0) > 1e-6).count() == 0
    assert j.where(F.abs(F.col("b.std_price") - F.col("a.std_price")) > 1e-6).count() == 0
    only_x = moving_stats(ticks.where("symbol = 'X'"))
    assert only_x.exceptAll(a.where("symbol = 'X'")).count() == 0


def test_zscores_equal_join_of_ticks_with_windows(spark):
    """The fused scoring equals scoring each tick against the window ending at it."""
    from tickflow.operators.scoring import collapse_scores, pair_ticks_with_stats

    rnd = random.Random(5)
    rows = [(rnd.choice("PQ"), 10 + rnd.gauss(0, 1), at(rnd.randrange(0, 7200) * 5 / 10.0))
            for _ in range(3000)]
    ticks = spark.createDataFrame(rows, "symbol STRING, price DOUBLE, timestamp TIMESTAMP")
    fused = window_zscores(ticks)
    joined = collapse_scores(pair_ticks_with_stats(ticks, moving_stats(ticks)))
    assert fused.count() == joined.count() > 0
    j = fused.alias("a").join(joined.alias("b"), ["timestamp", "symbol", "window"])
    assert j.count() == fused.count()
    assert j.where(F.abs(F.col("a.zscore_price") - F.col("b.zscore_price")) > 1e-6).count() == 0


@pytest.mark.parametrize("chosen", [False, True])
def test_long_windows_with_short_slides_shuffle_panes_and_not_windows(spark, chosen):
    ticks = spark.createDataFrame([("S", float(t % 7), at(10 * t)) for t in range(300)], "symbol STRING, price DOUBLE, timestamp TIMESTAMP")
    specs = (WindowSpec("2h", 7200, 10),)
    only = ticks.select("timestamp", "symbol", F.lit("2h").alias("window")) if chosen else None
    stats = moving_stats(ticks, specs, only=only)
    assert stats.count() == (299 if chosen else 1019)
    assert shuffled_rows(stats) <= 4 * 300


def test_windows_over_the_edges_of_stretches_are_whole(spark):
    ticks = spark.createDataFrame(
        [(symbol, float(t % 11), at(600 * t - 86400)) for t in range(300) for symbol in "ST"],
        "symbol STRING, price DOUBLE, timestamp TIMESTAMP")
    specs = (WindowSpec("5h", 18000, 700), WindowSpec("10m", 600, 600))
    j = _joined(moving_stats(ticks, specs), brute_force(spark, ticks, specs))
    assert j.where("a.std_price is null or b.std_price is null or abs(a.std_price - b.std_price) > 1e-9 "
                   "or abs(a.avg_price - b.avg_price) > 1e-9").count() == 0


def test_envelopes_shuffle_panes_and_not_windows(spark):
    ticks = spark.createDataFrame([("S", float(t % 7), at(10 * t)) for t in range(300)], "symbol STRING, price DOUBLE, timestamp TIMESTAMP")
    specs = (WindowSpec("2h", 7200, 10), WindowSpec("1m", 60, 10))
    envelopes = stats_envelopes(ticks, specs)
    assert [len(r.windows) for r in envelopes.orderBy("timestamp").collect()] == [2] * 305 + [1] * 714
    assert shuffled_rows(envelopes) <= 4 * 300
