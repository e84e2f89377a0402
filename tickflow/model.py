"""Record schemas, window specifications and the job defaults.

Every operator in the package reads and writes these record shapes, so a job
that starts from a topic, a folder or a table sees the same columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

# Schema of a tick message body (symbol, price, event time).
TICK_SCHEMA = "symbol STRING, price DOUBLE, timestamp TIMESTAMP"

# One statistics envelope: every window ending at one instant for one symbol.
STATS_ENTRY = "STRUCT<window: STRING, avg_price: DOUBLE, std_price: DOUBLE>"
STATS_SCHEMA = f"timestamp TIMESTAMP, symbol STRING, windows ARRAY<{STATS_ENTRY}>"

# One z-score envelope: the scores of every window ending at one instant.
ZSCORE_ENTRY = "STRUCT<window: STRING, zscore_price: DOUBLE>"
ZSCORE_SCHEMA = f"timestamp TIMESTAMP, symbol STRING, zscores ARRAY<{ZSCORE_ENTRY}>"

# A record as a Kafka source returns it (and as topic dumps store it).
TOPIC_SCHEMA = (
    "offset BIGINT, partition INT, timestamp TIMESTAMP, timestampType INT, "
    "topic STRING, key BINARY, value BINARY"
)

# Raw responses of the quote poller.
QUOTE_SCHEMA = "seq BIGINT, received_at TIMESTAMP, status INT, body STRING"

# Stored result documents (the union of the per-window collections).
DOCUMENT_SCHEMA = (
    "doc_id STRING, collection STRING, window STRING, timestamp TIMESTAMP, "
    "symbol STRING, zscore_price DOUBLE"
)

# A standard deviation at or below this is treated as flat: the z-score is 0.0.
MIN_STD = 1e-4
# Allowed event-time lateness of ticks and statistics.
WATERMARK_DELAY = "10 seconds"
WATERMARK_DELAY_SECONDS = 10
# Grid that receipt times are floored to when quotes become ticks.
TICK_INTERVAL_MS = 100
# Slide used for a window whose slide is not configured.
DEFAULT_SLIDE_SECONDS = 10


@dataclass(frozen=True)
class WindowSpec:
    """A sliding event-time window: ``[end - length, end)`` with ``end - length``
    a multiple of ``slide`` seconds since the epoch, labelled ``label``."""

    label: str
    length_seconds: int
    slide_seconds: int = DEFAULT_SLIDE_SECONDS
    collection: str | None = None

    def __post_init__(self):
        if self.length_seconds <= 0 or self.slide_seconds <= 0:
            raise ValueError(f"window {self.label!r}: length and slide must be positive")


# The six windows of the price feed: label, length and slide in seconds, and the
# destination collection of each label's z-scores.
DEFAULT_SPECS: tuple[WindowSpec, ...] = (
    WindowSpec("30s", 30, 5, "price-zscore-30s"),
    WindowSpec("1m", 60, 10, "price-zscore-1m"),
    WindowSpec("5m", 300, 50, "price-zscore-5m"),
    WindowSpec("15m", 900, 120, "price-zscore-15m"),
    WindowSpec("30m", 1800, 300, "price-zscore-30m"),
    WindowSpec("1h", 3600, 600, "price-zscore-1h"),
)


def specs_from_table(df: DataFrame, routed_only: bool = False) -> tuple[WindowSpec, ...]:
    """Read window specs from a configuration table
    ``(label, length_seconds, slide_seconds, collection)``.

    The table is configuration, not data, so it is read on the driver. A null slide
    means the default slide; a row without a label or length is an error.
    """
    rows = df.select("label", "length_seconds", "slide_seconds", "collection").collect()
    if any(r["label"] is None or r["length_seconds"] is None for r in rows):
        raise ValueError("a window specification has no label or no length")
    out = []
    for r in sorted(rows, key=lambda r: r["label"]):
        if routed_only and r["collection"] is None:
            continue
        slide = r["slide_seconds"] if r["slide_seconds"] is not None else DEFAULT_SLIDE_SECONDS
        out.append(WindowSpec(r["label"], int(r["length_seconds"]), int(slide), r["collection"]))
    return tuple(out)
