"""Statistics of every sliding window, made by the task that holds its stretch of time.

A window may cover hundreds of slides, so that sending each pane to every window that
contains it costs many times the panes themselves. Here panes of one width, which divides
every length and slide, are grouped by symbol and stretch instead. A stretch is at least as long as
the longest window, and its windows are those that end in it, so a pane goes to two stretches at
most and windows that end at one instant are together. Panes of 2, 4, 8... widths are merged from pairs, and a window from those that its length is the
sum of. Merging keeps means and squared deviations, never differences of running sums, so
precision doesn't suffer. A group's memory follows from the stretch, not from the number of ticks.
"""

from __future__ import annotations

from math import gcd

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

MICROS = 1_000_000
#: A stretch has at least so many seconds: few stretches mean few copies of panes and few groups.
MIN_STRETCH_SECONDS = 4 * 3600
#: The windows that end at one instant: number, mean, population variance and range of the prices of each.
WINDOWS = "ARRAY<STRUCT<window: STRING, n: BIGINT, mean: DOUBLE, var: DOUBLE, lo: DOUBLE, hi: DOUBLE>>"


def common_pane_seconds(specs) -> int:
    """The greatest width that divides every length and slide."""
    return gcd(*(int(seconds) for s in specs for seconds in (s.length_seconds, s.slide_seconds)))


def _merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Count, mean, sum of squared deviations, lowest and highest price of two sets of ticks together, for each column."""
    n = a[0] + b[0]
    share, apart = b[0] / np.maximum(n, 1), b[1] - a[1]
    return np.stack([
        n, a[1] + apart * share, a[2] + b[2] + (apart * share) * (apart * a[0]), np.minimum(a[3], b[3]), np.maximum(a[4], b[4])
    ])


def _windows_of_stretch(panes: pa.Table, begin: int, stretch: int, width: int, specs) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each spec the ends of its windows that end within the stretch and hold ticks, and their moments."""
    longest = max(int(s.length_seconds) for s in specs) * MICROS
    merged = np.zeros((5, (stretch + longest) // width))
    merged[3], merged[4] = np.inf, -np.inf
    n, mean, var, lo, hi = (panes.column(name).to_numpy() for name in ("n", "mean", "var", "lo", "hi"))
    grid = begin - longest
    cells, moments = (panes.column("pane_us").to_numpy() - grid) // width, np.stack([n, mean, n * var, lo, hi])
    while len(cells):
        # A pane may come in parts, one for each time that ticks were added to it.
        each, first = np.unique(cells, return_index=True)
        merged[:, each] = _merged(merged[:, each], moments[:, first])
        cells, moments = np.delete(cells, first), np.delete(moments, first, axis=1)
    starts, at, found = [], [], []
    for s in specs:
        length, slide = int(s.length_seconds) * MICROS, int(s.slide_seconds) * MICROS
        first = begin - length
        starts.append(np.arange(first + -first % slide, first + stretch, slide))
        at.append((starts[-1] - grid) // width)
        found.append(None)
    panes_in = [int(s.length_seconds) * MICROS // width for s in specs]
    size = 1
    while True:
        for i, whole in enumerate(panes_in):
            if whole & size:
                part = merged[:, at[i]]
                found[i] = part if found[i] is None else _merged(found[i], part)
                at[i] = at[i] + size
        if 2 * size > max(panes_in):
            break
        merged = _merged(merged[:, :-size], merged[:, size:])
        size *= 2
    windows = []
    for s, start, moments in zip(specs, starts, found):
        held = moments[0] > 0
        moments = moments[:, held]
        moments[2] /= moments[0]
        windows.append((start[held] + int(s.length_seconds) * MICROS, moments))
    return windows


def window_moments_by_end(panes: DataFrame, specs, only: DataFrame | None = None) -> DataFrame:
    """Per symbol and window end with ticks: symbol, end_us and ``windows``, an array of (window, n, mean, var, lo, hi)
    sorted by label.

    ``panes`` (symbol, pane_us, n, mean, var, lo, hi) have the width ``common_pane_seconds(specs)``; a pane may have several rows, for different ticks.
    ``only`` (symbol, window, end_us) restricts the result to those windows."""
    specs = sorted(specs, key=lambda s: s.label)
    width = common_pane_seconds(specs) * MICROS
    longest = max(int(s.length_seconds) for s in specs) * MICROS
    stretch = -(-max(longest, MIN_STRETCH_SECONDS * MICROS) // width) * width
    schema = f"symbol STRING, end_us BIGINT, windows {WINDOWS}"

    def of_stretch(key: tuple, panes: pa.Table, wanted: pa.Table | None = None) -> pa.Table:
        found = []
        if panes.num_rows and (wanted is None or wanted.num_rows):
            with np.errstate(over="ignore", invalid="ignore"):
                found = _windows_of_stretch(panes, key[1].as_py() * stretch, stretch, width, specs)
        if wanted is not None:
            for i, (ends, moments) in enumerate(found):
                asked = np.isin(ends, wanted.filter(pc.equal(wanted.column("window"), specs[i].label)).column("end_us").to_numpy())
                found[i] = ends[asked], moments[:, asked]
        ends = np.concatenate([ends for ends, _ in found] or [np.zeros(0, np.int64)])
        moments = np.concatenate([moments for _, moments in found] or [np.zeros((5, 0))], axis=1)
        label = np.repeat(np.arange(len(found)), [len(ends) for ends, _ in found])
        order = np.argsort(ends, kind="stable")
        each, first = np.unique(ends[order], return_index=True)
        labels = pa.array([s.label for s in specs], pa.string()).take(pa.array(label[order], pa.int64()))
        n, *others = moments[:, order]
        entries = pa.StructArray.from_arrays(
            [labels, pa.array(n.astype(np.int64)), *map(pa.array, others)], names=["window", "n", "mean", "var", "lo", "hi"]
        )
        nested = pa.ListArray.from_arrays(pa.array(np.append(first, len(ends)), pa.int32()), entries)
        symbols = pa.array([key[0].as_py()], pa.string()).take(pa.array(np.zeros(len(each), np.int64)))
        return pa.table({"symbol": symbols, "end_us": pa.array(each, pa.int64()), "windows": nested})

    def stretch_of(at: Column) -> Column:
        return F.round((at - F.pmod(at, F.lit(stretch))) / stretch).cast("bigint")

    # A pane belongs to the stretches in which the windows end that can hold it.
    first, last = (stretch_of(F.col("pane_us") + ahead) for ahead in (width, longest))
    spread = panes.select("symbol", "pane_us", "n", "mean", "var", "lo", "hi", F.explode(F.sequence(first, last)).alias("stretch"))
    groups = spread.groupBy("symbol", "stretch")
    if only is None:
        return groups.applyInArrow(lambda key, panes: of_stretch(key, panes), schema)
    # New names, since both sides may come from the same ticks.
    keys = only.select(F.col("symbol").alias("key_symbol"), stretch_of(F.col("end_us")).alias("key_stretch"), "window", "end_us").dropna()
    return groups.cogroup(keys.groupBy("key_symbol", "key_stretch")).applyInArrow(of_stretch, schema)
