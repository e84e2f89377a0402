"""Routing z-scores to per-window destinations.

Destinations come from the window configuration table (label -> collection).
The table is tiny and fixed, so routing is a join the planner broadcasts after
checking its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def routes(window_specs: DataFrame) -> DataFrame:
    """label -> collection for routed labels (non-null collection); a label listed
    twice keeps its smallest collection name."""
    return (
        window_specs.where(F.col("collection").isNotNull())
        .groupBy(F.col("label").alias("window"))
        .agg(F.min("collection").alias("collection"))
    )


def route(rows: DataFrame, window_specs: DataFrame) -> DataFrame:
    """Rows whose window label has a destination, with its ``collection``."""
    return rows.join(routes(window_specs), "window", "inner")


def unrouted(rows: DataFrame, window_specs: DataFrame) -> DataFrame:
    """Rows whose window label (null included) has no destination."""
    r = routes(window_specs).select(F.col("window").alias("routed_label"))
    return rows.join(r, rows["window"] == r["routed_label"], "left_anti")


class UnroutedLabelError(ValueError):
    pass


def check_routed(rows: DataFrame, window_specs: DataFrame) -> None:
    """Raise when some row's label has no destination (for jobs that must not drop)."""
    bad = unrouted(rows, window_specs).select("window").distinct().limit(10).collect()
    if bad:
        raise UnroutedLabelError(f"labels without a destination: {[r['window'] for r in bad]}")
