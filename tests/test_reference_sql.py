"""Each batch query equals its reference SQL, evaluated by DuckDB on the same tables."""

import pytest

from tickflow.plans import queries
from tickflow.streaming import queries as streaming_queries
from tickflow.plans.reference_sql import BY_QUERY

from tests.frames import assert_same_rows, duck

KEYS = {
    "decode_ticks": ["partition", "offset"],
    "dedup_ticks": ["symbol", "timestamp"],
    "flatten_stats": ["partition", "offset", "pos"],
    "flatten_zscores": ["partition", "offset", "pos"],
    "unrouted_zscores": ["partition", "offset", "pos"],
    "zscores_per_tick": ["tick_partition", "tick_offset", "stats_partition", "stats_offset", "pos"],
    "feed_quality_per_symbol": ["symbol"],
    "late_ticks": ["partition", "offset"],
    "normalize_quotes": ["seq"],
    "ingest_ticks": ["symbol", "timestamp"],
    "compact_zscore_documents": ["doc_id"],
    "read_window": ["doc_id"],
    "preview_window": ["doc_id"],
    "latest_zscores_per_symbol": ["window", "symbol"],
    "stored_zscore_summary": ["window", "symbol"],
    "stale_stats_entries": ["partition", "offset", "window"],
    "load_zscores": ["timestamp", "symbol", "window", "zscore_price", "collection"],
    "upsert_provisional_stats": ["timestamp", "symbol", "window"],
    "quotes_to_stored_zscores": ["window", "timestamp", "symbol"],
    "upsert_zscore_documents": ["window", "timestamp", "symbol"],
    "stream_decode_ticks": ["partition", "offset"],
    "stream_load_zscores": ["timestamp", "symbol", "window", "zscore_price", "collection"],
    "stream_upsert_zscore_documents": ["window", "timestamp", "symbol"],
    "zscore_signal_backtest": ["window"],
    "lead_lag_correlations": ["symbol", "lag_minutes"],
    "stream_zscore_alerts": ["symbol", "window", "started_at"],
}
DEFAULT_KEY = ["timestamp", "symbol", "window"]


def query(name):
    return getattr(queries, name, None) or getattr(streaming_queries, name)


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_query_matches_reference_sql(spark, sf_mid, name):
    expected = duck(sf_mid).execute(BY_QUERY[name]).df()
    assert len(expected) > 0
    actual = query(name)(spark, sf_mid).toPandas()
    assert_same_rows(actual, expected, key=KEYS.get(name, DEFAULT_KEY))


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_query_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    expected = duck(odd_dir).execute(BY_QUERY[name]).df()
    actual = query(name)(spark, odd_dir).toPandas()
    assert_same_rows(actual, expected, key=KEYS.get(name, DEFAULT_KEY))
