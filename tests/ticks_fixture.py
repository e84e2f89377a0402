"""Small hand-checkable tick series used by several tests (made up for the tests)."""

import datetime as dt

BASE = dt.datetime(2024, 1, 1)

# (symbol, seconds after BASE, price)
SERIES = [
    ("A", 0, 10.0), ("A", 10, 20.0), ("A", 20, 30.0), ("A", 30, 40.0), ("A", 30, 50.0),
    ("A", 31, 60.0), ("A", 60, 70.0),
    ("B", 0, 5.0), ("B", 3, 5.0), ("B", 5, 9.0),
]

TICK_DDL = "symbol STRING, price DOUBLE, timestamp TIMESTAMP"


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def ticks_df(spark, series=SERIES):
    return spark.createDataFrame([(s, float(p), at(t)) for s, t, p in series], TICK_DDL)


def tick_json(symbol, seconds, price):
    return f'{{"symbol":"{symbol}","price":{price},"timestamp":"{at(seconds).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3]}Z"}}'


def topic_df(spark, bodies, start_offset=0, logged=None):
    """Topic records (Kafka source schema) holding the given message bodies."""
    rows = []
    for i, b in enumerate(bodies):
        ts = logged[i] if logged else at(i)
        rows.append((start_offset + i, 0, ts, 0, "price-ticks", None, None if b is None else b.encode()))
    from tickflow.model import TOPIC_SCHEMA

    return spark.createDataFrame(rows, TOPIC_SCHEMA)
