"""Sliding-window statistics of ticks and z-scores of ticks at window ends.

A window spec ``(label, L, S)`` covers ``[e - L, e)`` for every end ``e`` with
``e - L`` a multiple of ``S`` since the epoch. The window's statistics are the
mean and sample standard deviation of its prices (``0.0`` for one tick); empty
windows give no row.

Statistics alone, which give a row for every window, are made where a stretch of panes lies
(see ``stretches``): only panes are shuffled. The rest of this text is about scores.

Plan shape (the pane technique of Li et al., "No pane, no gain", SIGMOD Record
2005). Each spec tiles its windows with panes of width gcd(L, S): 5 s for the
30 s window, 600 s for the hour. Ticks are reduced per symbol into the panes of
every distinct width (count, mean, population variance, min, max, and the
highest price of a tick exactly at the pane start); that is one mergeable
aggregate, so a busy symbol is combined map-side before the shuffle. Each pane
is expanded to the L/S windows that contain it and shuffled once on
``(symbol, end)``. A group holds at most L/gcd(L, S) panes, so no group grows
with the data.

The exact window variance is the sum of pane variances plus the spread of pane
means around the window mean (Chan et al.); a flat window gives exactly 0.0.

Scoring needs no join. A tick at exactly ``e`` is the head of the pane that
starts at ``e``, which is outside ``[e - L, e)``. So that pane also emits a score
row for the window ending at its start, and the same aggregation that computes
the window's mean and deviation scores the highest head price. The largest
signed z-score of ticks sharing an instant is the z-score of the highest price.
"""

from __future__ import annotations

from math import gcd, sqrt

from pyspark.sql import Column, DataFrame, Window, functions as F

from tickflow.functions import encode_json
from tickflow.model import DEFAULT_SPECS, MIN_STD, WindowSpec
from tickflow.operators.stretches import common_pane_seconds, window_moments_by_end

MICROS = 1_000_000


def pane_width_seconds(s: WindowSpec) -> int:
    return gcd(int(s.length_seconds), int(s.slide_seconds))


# Specs with at least this many windows per pane are also tiled with blocks.
BLOCK_MIN_WINDOWS_PER_PANE = 32


def block_width_seconds(s: WindowSpec) -> int | None:
    """Width of the blocks of ``b`` slides that tile the middle of a long window, or
    None when the window covers few slides. A window is then made of whole blocks
    plus panes at its two edges, about L/(S b) + 2 S b / g pieces instead of L/g;
    ``b`` minimises that count."""
    length, slide = int(s.length_seconds), int(s.slide_seconds)
    if length // slide < BLOCK_MIN_WINDOWS_PER_PANE:
        return None
    g = pane_width_seconds(s)
    b = max(2, round(sqrt(length * g / (2.0 * slide * slide))))
    return slide * b


def ticks_to_panes(ticks: DataFrame, widths_us, *more: Column) -> DataFrame:
    """Per (symbol, width_us, pane_us): n, mean, var (population), lo, hi and head,
    the highest price of a tick exactly at the pane start, for each pane width, and ``more`` aggregates."""
    us = F.unix_micros("timestamp")
    widths = F.array(*[F.lit(int(w)).cast("bigint") for w in sorted(set(widths_us))])
    per_width = ticks.select("symbol", "price", "timestamp", us.alias("t_us"), F.explode(widths).alias("width_us"))
    start = F.col("t_us") - F.pmod(F.col("t_us"), F.col("width_us"))
    return (
        per_width.withColumn("pane_us", start)
        .groupBy("symbol", "width_us", "pane_us")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("price").alias("mean"),
            F.var_pop("price").alias("var"),
            F.min("price").alias("lo"),
            F.max("price").alias("hi"),
            F.max(F.when(F.col("t_us") == F.col("pane_us"), F.col("price"))).alias("head"),
            *more,
        )
    )


def _floor_div(x: str, d: int) -> str:
    """floor(x / d) for integers, exact for any sign."""
    return f"((({x}) - pmod({x}, {d})) div {d})"


def _ceil_div(x: str, d: int) -> str:
    """ceil(x / d) for integers, exact for any sign."""
    return f"((({x}) + pmod(-({x}), {d})) div {d})"


def _quoted(text: str) -> str:
    """A SQL string literal that stands for `text`."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _range(label: str, slide: int, length: int, k_lo: str, k_hi: str, member: bool) -> str:
    return (
        f"named_struct('window', {_quoted(label)}, 'slide_us', CAST({slide} AS BIGINT), 'len_us', CAST({length} AS BIGINT), "
        f"'k_lo', CAST({k_lo} AS BIGINT), 'k_hi', CAST({k_hi} AS BIGINT), 'member', {str(member).lower()})"
    )


def _window_ranges_sql(specs, with_scores: bool) -> str:
    """SQL for the window ranges of one reduced row of width ``width_us`` starting at
    ``pane_us``: an array of (window, slide_us, len_us, k_lo, k_hi, member) whose
    windows end at ``k * slide_us + len_us`` for k in [k_lo, k_hi].

    Window starts ``k*S`` contain the piece ``[p, p + w)`` when ``k*S <= p`` and
    ``k*S + L >= p + w``. A pane of a spec covers the windows that contain it,
    except, for blocked specs, the windows that contain its whole block (the block
    row stands for it there). A block covers the windows that contain it whole.
    When scoring, a pane also covers the window ending at its start. The specs are
    known when the plan is built, so every bound is arithmetic on constants.
    """
    by_width: dict[int, list[str]] = {}
    for s in specs:
        length, slide = int(s.length_seconds) * MICROS, int(s.slide_seconds) * MICROS
        g = pane_width_seconds(s) * MICROS
        b = block_width_seconds(s)
        k_hi = _floor_div("pane_us", slide)
        k_lo = _ceil_div(f"pane_us + {g} - {length}", slide)
        if b is None:
            entries = [_range(s.label, slide, length, k_lo, k_hi, True)]
        else:
            block = f"(pane_us - pmod(pane_us, {b * MICROS}))"
            kb_hi = _floor_div(block, slide)
            kb_lo = _ceil_div(f"{block} + {b * MICROS} - {length}", slide)
            entries = [
                _range(s.label, slide, length, k_lo, f"least({k_hi}, {kb_lo} - 1)", True),
                _range(s.label, slide, length, f"greatest({k_lo}, {kb_hi} + 1)", k_hi, True),
            ]
            by_width.setdefault(b * MICROS, []).append(
                _range(s.label, slide, length, _ceil_div(f"pane_us + {b * MICROS} - {length}", slide),
                       _floor_div("pane_us", slide), True)
            )
        if with_scores:
            k0 = f"((pane_us - {length}) div {slide})"
            ends_here = f"head IS NOT NULL AND pmod(pane_us - {length}, {slide}) = 0"
            entries.append(_range(s.label, slide, length, k0, f"if({ends_here}, {k0}, {k0} - 1)", False))
        by_width.setdefault(g, []).extend(entries)
    cases = " ".join(f"WHEN width_us = {w} THEN array({', '.join(e)})" for w, e in sorted(by_width.items()))
    return f"CASE {cases} END"


def window_pieces(ticks: DataFrame, specs=DEFAULT_SPECS, with_scores: bool = False) -> DataFrame:
    """The reduced rows that make up each window: symbol, window, end_us, member, n, mean, var, lo, hi, head.

    A row with ``member`` false holds, when ``with_scores``, the ticks exactly at the window's end."""
    specs = tuple(specs)
    if not specs:
        raise ValueError("at least one window spec is required")
    widths = [pane_width_seconds(s) * MICROS for s in specs]
    widths += [block_width_seconds(s) * MICROS for s in specs if block_width_seconds(s) is not None]
    panes = ticks_to_panes(ticks, widths)
    cols = ["symbol", "n", "mean", "var", "lo", "hi", "head"]
    ranges = (
        panes.select(*cols, F.explode(F.expr(_window_ranges_sql(specs, with_scores))).alias("r"))
        .where(F.col("r.k_lo") <= F.col("r.k_hi"))
    )
    return ranges.select(
        *cols, "r.window", "r.member", "r.slide_us", "r.len_us",
        F.explode(F.sequence("r.k_lo", "r.k_hi")).alias("k"),
    ).select(*cols, "window", "member", (F.col("k") * F.col("slide_us") + F.col("len_us")).alias("end_us"))


def of_windows(pieces: DataFrame, only: DataFrame) -> DataFrame:
    """The pieces of the windows in ``only`` (symbol, window, end_us)."""
    keys = only.select(
        F.col("symbol").alias("k_symbol"), F.col("window").alias("k_window"), F.col("end_us").alias("k_end")
    ).distinct()
    cond = (
        (pieces["symbol"] == keys["k_symbol"])
        & (pieces["end_us"] == keys["k_end"])
        & (pieces["window"] == keys["k_window"])
    )
    return pieces.join(keys, cond, "left_semi")


def combine_pieces(pieces: DataFrame, key: list[str]) -> DataFrame:
    """``key`` with n, avg_price, std_price and head_price of the ticks behind its pieces."""
    w = Window.partitionBy(*key)
    member = F.col("member")
    n = F.when(member, F.col("n"))
    total = F.sum(n).over(w)
    mu = F.try_divide(F.sum(F.when(member, F.col("n") * F.col("mean"))).over(w), total)
    with_mu = pieces.withColumn("mu", mu)
    spread = F.when(
        member, F.col("n") * F.col("var") + F.col("n") * F.pow(F.col("mean") - F.col("mu"), 2)
    )
    grouped = with_mu.groupBy(*key).agg(
        F.sum(n).alias("n"),
        F.max("mu").alias("mu"),
        F.sum(spread).alias("m2"),
        F.min(F.when(member, F.col("lo"))).alias("lo"),
        F.max(F.when(member, F.col("hi"))).alias("hi"),
        F.max(F.when(~member, F.col("head"))).alias("head_price"),
    )
    flat = F.col("lo") == F.col("hi")
    avg = F.when(flat, F.col("lo")).otherwise(F.col("mu"))
    std = (
        F.when(flat | (F.col("n") <= 1), F.lit(0.0))
        .otherwise(F.sqrt(F.greatest(F.col("m2"), F.lit(0.0)) / (F.col("n") - 1)))
    )
    return grouped.select(
        *key,
        F.coalesce(F.col("n"), F.lit(0)).alias("n"),
        avg.alias("avg_price"),
        std.alias("std_price"),
        "head_price",
    )


def window_moments(ticks: DataFrame, specs=DEFAULT_SPECS, with_scores: bool = False,
                   only: DataFrame | None = None) -> DataFrame:
    """Per (symbol, window label, end_us): n, avg_price, std_price and, when
    ``with_scores``, head_price, the highest price of a tick exactly at the end.

    ``ticks`` must hold valid ticks (symbol, price, timestamp). Rows with n = 0
    exist only when scoring (a tick at an end whose window is empty). ``only``
    (symbol, window, end_us) restricts the result to those windows: a semi-join
    on (symbol, end_us), the partitioning the pane rows already have, so only the
    key side moves.
    """
    # One shuffle of the pane rows; the window sums, the aggregate and a
    # later nesting by (symbol, end) all reuse this partitioning.
    pieces = window_pieces(ticks, specs, with_scores).repartition("symbol", "end_us")
    if only is not None:
        pieces = of_windows(pieces, only)
    return combine_pieces(pieces, ["symbol", "window", "end_us"])


def guarded_zscore(price: Column, avg: Column, std: Column, min_std: float = MIN_STD) -> Column:
    """``(price - avg) / std`` when ``std > min_std`` (strictly), else 0.0."""
    return F.when(std > F.lit(min_std), (price - avg) / std).otherwise(F.lit(0.0))


def window_statistics(ticks: DataFrame, specs=DEFAULT_SPECS, only: DataFrame | None = None) -> DataFrame:
    """Per symbol and window end: symbol, end_us and ``windows``, the moments of each window with ticks that ends
    there, sorted by label. ``only`` (symbol, window, end_us) restricts the result to those windows."""
    specs = tuple(specs)
    if not specs:
        raise ValueError("at least one window spec is required")
    return window_moments_by_end(ticks_to_panes(ticks, [common_pane_seconds(specs) * MICROS]), specs, only)


def _average(w: Column) -> Column:
    return F.when(w["lo"] == w["hi"], w["lo"]).otherwise(w["mean"]).alias("avg_price")


def _deviation(w: Column) -> Column:
    """The sample standard deviation, exactly 0.0 for a flat window."""
    spread = F.sqrt(w["n"] * w["var"] / (w["n"] - 1))
    return F.when((w["lo"] == w["hi"]) | (w["n"] <= 1), F.lit(0.0)).otherwise(spread).alias("std_price")


def moving_stats(ticks: DataFrame, specs=DEFAULT_SPECS, only: DataFrame | None = None) -> DataFrame:
    """Flat window statistics: timestamp (window end), symbol, window, avg_price, std_price.

    ``only`` (timestamp, symbol, window) limits the result to those windows."""
    if only is not None:
        only = only.select("symbol", "window", F.unix_micros("timestamp").alias("end_us"))
    return flat_statistics(window_statistics(ticks, specs, only))


def flat_statistics(nested: DataFrame) -> DataFrame:
    """One row per window of ``window_statistics``: timestamp (window end), symbol, window, avg_price, std_price."""
    w = F.col("w")
    return nested.select("symbol", "end_us", F.explode("windows").alias("w")).select(
        F.timestamp_micros("end_us").alias("timestamp"), "symbol", w["window"].alias("window"), _average(w), _deviation(w)
    )


def window_zscores(ticks: DataFrame, specs=DEFAULT_SPECS, min_std: float = MIN_STD) -> DataFrame:
    """Z-score of every tick that sits exactly on a window end, against that window
    (which excludes it), largest signed score per (timestamp, symbol, window).

    Output: timestamp, symbol, window, zscore_price."""
    m = window_moments(ticks, specs, with_scores=True)
    scored = m.where((F.col("n") > 0) & F.col("head_price").isNotNull())
    return scored.select(
        F.timestamp_micros("end_us").alias("timestamp"),
        "symbol",
        "window",
        guarded_zscore(F.col("head_price"), F.col("avg_price"), F.col("std_price"), min_std).alias(
            "zscore_price"
        ),
    )


def stats_envelopes(ticks: DataFrame, specs=DEFAULT_SPECS) -> DataFrame:
    """One envelope per (timestamp, symbol): every window ending there, sorted by
    label, as the task that made them has them together. Output: timestamp, symbol, windows."""
    return nested_envelopes(window_statistics(ticks, specs))


def nested_envelopes(nested: DataFrame) -> DataFrame:
    """The envelopes of ``window_statistics``: timestamp, symbol, windows."""
    entries = F.transform("windows", lambda w: F.struct(w["window"].alias("window"), _average(w), _deviation(w)))
    return nested.select(F.timestamp_micros("end_us").alias("timestamp"), "symbol", entries.alias("windows"))


def nest_stats(flat: DataFrame) -> DataFrame:
    """One envelope per (timestamp, symbol): windows sorted by label."""
    entry = F.struct("window", "avg_price", "std_price")
    return flat.groupBy("timestamp", "symbol").agg(F.array_sort(F.collect_list(entry)).alias("windows"))


def encode_stats(envelopes: DataFrame) -> DataFrame:
    """Add ``value``, the JSON statistics message {timestamp, symbol, windows}."""
    return envelopes.withColumn("value", encode_json("timestamp", "symbol", "windows"))


def single_spec(label: str, specs=DEFAULT_SPECS) -> tuple[WindowSpec, ...]:
    return tuple(s for s in specs if s.label == label)
