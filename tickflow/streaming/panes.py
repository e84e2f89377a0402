"""Window statistics of a tick stream, made of panes that are kept between micro-batches.

A tick lies in some forty windows, but in one pane of the width that divides every length and slide. So
each micro-batch reduces its ticks to panes, and windows are made of panes when they are asked for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tickflow.operators.stats import MICROS, ticks_to_panes
from tickflow.operators.stretches import common_pane_seconds, window_moments_by_end
from tickflow.streaming.kept import Kept, KeptRows


class PaneStore:
    """The panes of one query. Windows are nested by symbol and end, as in ``window_moments_by_end``."""

    def __init__(self, path: str, specs, delay: str):
        self.specs, self.store = tuple(specs), KeptRows(path, delay)

    def add(self, ticks: DataFrame, batch_id: int) -> Kept:
        """Take in the valid ticks (symbol, price, timestamp) of a micro-batch."""
        longest = max(int(s.length_seconds) for s in self.specs) * MICROS
        latest = F.max(F.unix_micros("timestamp")).alias("latest_us")
        panes = ticks_to_panes(ticks, [common_pane_seconds(self.specs) * MICROS], latest).drop("width_us", "head")
        return self.store.add(panes, batch_id, [F.max("latest_us")], lambda closed: F.col("pane_us") > closed - longest, self._missed)

    def _missed(self, closed: int) -> Column:
        """In how many windows that end by ``closed`` the ticks of a pane lie, each tick counted."""
        missed = F.lit(0)
        for s in self.specs:
            length, slide = int(s.length_seconds) * MICROS, int(s.slide_seconds) * MICROS
            number = lambda end: F.floor((end - length - F.pmod(end - length, F.lit(slide))) / slide)
            last = F.least(F.col("pane_us") + length, F.lit(closed))
            missed += F.when(last > F.col("pane_us"), number(last) - number(F.col("pane_us"))).otherwise(0)
        return missed * F.col("n")

    def final_windows(self, kept: Kept) -> DataFrame | None:
        """Windows that became final in a micro-batch; None if there can be none."""
        if kept.final <= kept.closed:
            return None
        panes = kept.rows.where(F.col("pane_us") < kept.final)
        return window_moments_by_end(panes, self.specs).where(F.col("end_us").between(kept.closed + 1, kept.final))

    def changed_windows(self, kept: Kept) -> DataFrame | None:
        """Windows that got ticks in a micro-batch, final or not; None if it had no ticks."""
        if not kept.any_new:
            return None
        only = None
        if not kept.is_first:
            new = window_moments_by_end(kept.rows.where("is_new"), self.specs)
            only = new.select("symbol", "end_us", F.explode("windows.window").alias("window"))
        return window_moments_by_end(kept.rows, self.specs, only).where(F.col("end_us") > kept.closed)
