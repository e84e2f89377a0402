"""Reference SQL (DuckDB dialect) for the batch queries, used to test them.

Each constant states what one query returns, written independently of the Spark
plan: windows are found by integer arithmetic on every tick rather than by panes,
and JSON is read with DuckDB's own functions. Tables are views named after
themselves (``tick_messages``, ``stats_messages``, ...); the session is UTC.
"""

from __future__ import annotations

from tickflow.model import DEFAULT_SPECS

# Tick messages decoded: a quoted price is null except "NaN"; bad timestamps are null.
DECODED_TICKS = """
decoded AS (
  SELECT partition, "offset", "timestamp" AS logged_at,
    CASE WHEN json_type(v, '$.symbol') = 'VARCHAR' THEN json_extract_string(v, '$.symbol') END AS symbol,
    CASE WHEN json_type(v, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'UHUGEINT')
           THEN CAST(json_extract(v, '$.price') AS DOUBLE)
         WHEN json_type(v, '$.price') = 'VARCHAR' AND json_extract_string(v, '$.price') = 'NaN'
           THEN CAST('NaN' AS DOUBLE) END AS price,
    CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR'
           THEN TRY_CAST(json_extract_string(v, '$.timestamp') AS TIMESTAMPTZ) END AS ts
  FROM (
    SELECT *, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                   THEN decode(value) END AS v
    FROM tick_messages)
),
valid AS (
  SELECT * FROM decoded
  WHERE symbol IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL AND isfinite(price)
)"""

DECODE_TICKS = f"""
WITH {DECODED_TICKS}
SELECT partition, "offset", symbol, price, ts AS "timestamp" FROM decoded
"""

DEDUP_TICKS = f"""
WITH {DECODED_TICKS}
SELECT symbol, ts AS "timestamp",
       arg_min(price, (logged_at, partition, "offset")) AS price,
       arg_min(partition, (logged_at, partition, "offset")) AS partition,
       arg_min("offset", (logged_at, partition, "offset")) AS "offset"
FROM valid GROUP BY symbol, ts
"""


def _specs_values(specs) -> str:
    return ", ".join(
        f"('{s.label}', CAST({int(s.length_seconds)} AS BIGINT), CAST({int(s.slide_seconds)} AS BIGINT))"
        for s in specs
    )


def _window_stats(specs_cte: str) -> str:
    """Window statistics over every tick: a tick at epoch microsecond x lies in the
    windows with start k*S <= x and k*S + L > x."""
    return f"""
specs AS ({specs_cte}),
member AS (
  SELECT v.symbol, v.price, s.label,
         ((epoch_us(v.ts) // (s.slide * 1000000)) - i) * s.slide * 1000000 + s.len * 1000000 AS end_us
  FROM valid v CROSS JOIN specs s,
       range(0, CAST(ceil(s.len / s.slide) AS BIGINT) + 1) AS r(i)
  WHERE ((epoch_us(v.ts) // (s.slide * 1000000)) - i) * s.slide * 1000000 + s.len * 1000000 > epoch_us(v.ts)
),
stats AS (
  SELECT symbol, label, end_us, count(*) AS n, avg(price) AS avg_price,
         coalesce(stddev_samp(price), 0.0) AS std_price
  FROM member GROUP BY symbol, label, end_us
)"""


def moving_stats_sql(specs) -> str:
    return f"""
WITH {DECODED_TICKS},
{_window_stats("SELECT * FROM (VALUES " + _specs_values(specs) + ") AS t(label, len, slide)")}
SELECT make_timestamp(end_us) AS "timestamp", symbol, label AS "window", avg_price, std_price FROM stats
"""


def zscores_sql(specs) -> str:
    return f"""
WITH {DECODED_TICKS},
{_window_stats("SELECT * FROM (VALUES " + _specs_values(specs) + ") AS t(label, len, slide)")}
SELECT make_timestamp(s.end_us) AS "timestamp", s.symbol, s.label AS "window",
       max(CASE WHEN s.std_price > 0.0001 THEN (v.price - s.avg_price) / s.std_price ELSE 0.0 END) AS zscore_price
FROM stats s JOIN valid v ON v.symbol = s.symbol AND epoch_us(v.ts) = s.end_us
GROUP BY 1, 2, 3
"""


MOVING_STATS_ALL = moving_stats_sql(DEFAULT_SPECS)
MOVING_STATS_BY_LABEL = {s.label: moving_stats_sql([s]) for s in DEFAULT_SPECS}
MOVING_STATS_CUSTOM = f"""
WITH {DECODED_TICKS},
{_window_stats("SELECT label, length_seconds AS len, coalesce(slide_seconds, 10) AS slide FROM window_specs")}
SELECT make_timestamp(end_us) AS "timestamp", symbol, label AS "window", avg_price, std_price FROM stats
"""
ZSCORES_FROM_TICKS = zscores_sql(DEFAULT_SPECS)
ZSCORES_30S = zscores_sql([s for s in DEFAULT_SPECS if s.label == "30s"])

# Statistics topic decoded and flattened.
STATS_ENTRIES = """
stats_raw AS (
  SELECT partition, "offset", "timestamp" AS logged_at,
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS v
  FROM stats_messages
),
stats_env AS (
  SELECT partition, "offset", logged_at,
         CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR'
              THEN TRY_CAST(json_extract_string(v, '$.timestamp') AS TIMESTAMPTZ) END AS ts,
         CASE WHEN json_type(v, '$.symbol') = 'VARCHAR' THEN json_extract_string(v, '$.symbol') END AS symbol,
         CASE WHEN json_type(v, '$.windows') = 'ARRAY' THEN json_extract(v, '$.windows') END AS w
  FROM stats_raw
),
entries AS (
  SELECT partition, "offset", logged_at, ts, symbol, i - 1 AS pos,
         json_extract_string(w, '$[' || (i - 1) || '].window') AS "window",
         TRY_CAST(json_extract(w, '$[' || (i - 1) || '].avg_price') AS DOUBLE) AS avg_price,
         TRY_CAST(json_extract(w, '$[' || (i - 1) || '].std_price') AS DOUBLE) AS std_price
  FROM stats_env, range(1, CAST(json_array_length(w) AS BIGINT) + 1) AS r(i)
  WHERE w IS NOT NULL
),
usable AS (
  SELECT * FROM entries
  WHERE ts IS NOT NULL AND symbol IS NOT NULL AND "window" IS NOT NULL
    AND avg_price IS NOT NULL AND std_price IS NOT NULL
)"""

FLATTEN_STATS = f"""
WITH {STATS_ENTRIES}
SELECT partition, "offset", CAST(pos AS INTEGER) AS pos, ts AS "timestamp", symbol, "window", avg_price, std_price
FROM entries
"""

ZSCORES_VS_GIVEN_STATS = f"""
WITH {DECODED_TICKS}, {STATS_ENTRIES}
SELECT u.ts AS "timestamp", u.symbol, u."window",
       max(CASE WHEN u.std_price > 0.0001 THEN (v.price - u.avg_price) / u.std_price ELSE 0.0 END) AS zscore_price
FROM usable u JOIN valid v ON v.symbol = u.symbol AND v.ts = u.ts
GROUP BY 1, 2, 3
"""

ZSCORES_PER_TICK = f"""
WITH {DECODED_TICKS}, {STATS_ENTRIES}
SELECT v.partition AS tick_partition, v."offset" AS tick_offset, u.partition AS stats_partition,
       u."offset" AS stats_offset, CAST(u.pos AS INTEGER) AS pos, u.ts AS "timestamp", u.symbol, u."window",
       v.price, u.avg_price, u.std_price,
       CASE WHEN u.std_price > 0.0001 THEN (v.price - u.avg_price) / u.std_price ELSE 0.0 END AS zscore_price
FROM usable u JOIN valid v ON v.symbol = u.symbol AND v.ts = u.ts
"""

UPSERT_PROVISIONAL_STATS = f"""
WITH {STATS_ENTRIES}
SELECT ts AS "timestamp", symbol, "window",
       arg_max(avg_price, (logged_at, partition, "offset", pos)) AS avg_price,
       arg_max(std_price, (logged_at, partition, "offset", pos)) AS std_price
FROM usable GROUP BY 1, 2, 3
"""

FEED_QUALITY_PER_SYMBOL = f"""
WITH {DECODED_TICKS}
SELECT symbol, count(*) AS n_messages,
  count(*) FILTER (WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(price)) AS n_valid,
  count(*) FILTER (WHERE price IS NULL) AS n_null_price,
  count(*) FILTER (WHERE isnan(price)) AS n_nan_price,
  count(*) FILTER (WHERE ts IS NULL) AS n_null_timestamp,
  count(DISTINCT ts) FILTER (WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(price)) AS n_instants,
  min(ts) FILTER (WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(price)) AS first_ts,
  max(ts) FILTER (WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(price)) AS last_ts
FROM decoded GROUP BY symbol
"""

LATE_TICKS = f"""
WITH {DECODED_TICKS},
run AS (
  SELECT partition, "offset", symbol, ts,
         max(epoch_us(ts)) OVER (PARTITION BY partition ORDER BY "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_us
  FROM valid
)
SELECT partition, "offset", symbol, ts AS "timestamp", (prior_us - epoch_us(ts)) / 1e6 AS lateness_seconds
FROM run WHERE (prior_us - epoch_us(ts)) / 1e6 > 10
"""

# Quote responses: accepted when status is 200, the body is an object, the symbol
# a JSON string and the price a JSON string or number reading as a finite decimal.
QUOTES_CLASSIFIED = r"""
q AS (
  SELECT seq, received_at, status, body,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
  FROM quote_responses
),
qc AS (
  SELECT *,
    CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN json_extract_string(j, '$.symbol') END AS symbol,
    CASE WHEN json_type(j, '$.price') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'UHUGEINT')
         THEN json_extract_string(j, '$.price') END AS price_text
  FROM q
),
qp AS (
  SELECT *, CASE WHEN regexp_matches(price_text, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                 THEN TRY_CAST(trim(price_text) AS DOUBLE) END AS price
  FROM qc
),
accepted AS (
  SELECT seq, received_at, symbol, price FROM qp
  WHERE status = 200 AND j IS NOT NULL AND symbol IS NOT NULL AND price IS NOT NULL AND isfinite(price)
)"""

NORMALIZE_QUOTES = f"""
WITH {QUOTES_CLASSIFIED}
SELECT seq, received_at, symbol, price FROM accepted
"""

INGEST_TICKS = f"""
WITH {QUOTES_CLASSIFIED},
floored AS (
  SELECT symbol, make_timestamp(epoch_us(received_at) - epoch_us(received_at) % 100000) AS ts, price, seq
  FROM accepted
)
SELECT symbol, ts AS "timestamp", arg_min(price, seq) AS price, min(seq) AS seq FROM floored GROUP BY 1, 2
"""

# Stored documents.
COMPACT_ZSCORE_DOCUMENTS = """
SELECT min(doc_id) AS doc_id, collection, "window", "timestamp", symbol, zscore_price
FROM zscore_documents GROUP BY ALL
"""

READ_WINDOW_30S = """SELECT * FROM zscore_documents WHERE "window" = '30s'"""

PREVIEW_WINDOW_30S = """
SELECT * FROM zscore_documents WHERE "window" = '30s'
ORDER BY "timestamp" ASC NULLS LAST, symbol ASC NULLS LAST, doc_id ASC NULLS LAST LIMIT 5
"""

LATEST_ZSCORES_PER_SYMBOL = """
SELECT "window", symbol, arg_max("timestamp", ("timestamp", doc_id)) AS "timestamp",
       arg_max_null(zscore_price, ("timestamp", doc_id)) AS zscore_price,
       arg_max(doc_id, ("timestamp", doc_id)) AS doc_id
FROM zscore_documents WHERE "timestamp" IS NOT NULL AND symbol IS NOT NULL
GROUP BY 1, 2
"""

STORED_ZSCORE_SUMMARY = """
WITH kept AS (
  SELECT "window", "timestamp", symbol, arg_max_null(zscore_price, doc_id) AS zscore_price
  FROM zscore_documents WHERE "timestamp" IS NOT NULL AND symbol IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT "window", symbol, count(*) AS n_instants, count(zscore_price) AS n_scored,
       min(zscore_price) AS min_zscore, max(zscore_price) AS max_zscore, avg(zscore_price) AS mean_zscore,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM kept GROUP BY 1, 2
"""

# Z-score topic decoded and flattened.
ZSCORE_ENTRIES = """
z_raw AS (
  SELECT partition, "offset", "timestamp" AS logged_at,
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS v
  FROM zscore_messages
),
z_env AS (
  SELECT partition, "offset", logged_at,
         CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR'
              THEN TRY_CAST(json_extract_string(v, '$.timestamp') AS TIMESTAMPTZ) END AS ts,
         CASE WHEN json_type(v, '$.symbol') = 'VARCHAR' THEN json_extract_string(v, '$.symbol') END AS symbol,
         CASE WHEN json_type(v, '$.zscores') = 'ARRAY' THEN json_extract(v, '$.zscores') END AS z
  FROM z_raw
),
z_entries AS (
  SELECT partition, "offset", logged_at, ts, symbol, i - 1 AS pos,
         json_extract_string(z, '$[' || (i - 1) || '].window') AS "window",
         TRY_CAST(json_extract(z, '$[' || (i - 1) || '].zscore_price') AS DOUBLE) AS zscore_price
  FROM z_env, range(1, CAST(json_array_length(z) AS BIGINT) + 1) AS r(i)
  WHERE z IS NOT NULL
)"""

FLATTEN_ZSCORES = f"""
WITH {ZSCORE_ENTRIES}
SELECT partition, "offset", CAST(pos AS INTEGER) AS pos, ts AS "timestamp", symbol, "window", zscore_price
FROM z_entries
"""

LOAD_ZSCORES = f"""
WITH {ZSCORE_ENTRIES}
SELECT e.ts AS "timestamp", e.symbol, e."window", e.zscore_price, s.collection
FROM z_entries e JOIN window_specs s ON s.label = e."window" AND s.collection IS NOT NULL
"""

UNROUTED_ZSCORES = f"""
WITH {ZSCORE_ENTRIES}
SELECT partition, "offset", CAST(pos AS INTEGER) AS pos, ts AS "timestamp", symbol, "window", zscore_price
FROM z_entries e
WHERE NOT EXISTS (SELECT 1 FROM window_specs s WHERE s.collection IS NOT NULL AND s.label = e."window")
"""

STALE_STATS_ENTRIES = f"""
WITH {STATS_ENTRIES}
SELECT partition, "offset", ts AS "timestamp", symbol, "window", count(*) AS n_entries
FROM entries WHERE "window" IS NOT NULL
GROUP BY partition, "offset", ts, symbol, "window" HAVING count(*) > 1
"""

# Whole flow: ingested ticks, windows of every routed spec, scored at window ends.
QUOTES_TO_STORED_ZSCORES = f"""
WITH {QUOTES_CLASSIFIED},
floored AS (
  SELECT symbol, make_timestamp(epoch_us(received_at) - epoch_us(received_at) % 100000) AS ts, price, seq
  FROM accepted
),
valid AS (SELECT symbol, ts, arg_min(price, seq) AS price FROM floored GROUP BY 1, 2),
{_window_stats("SELECT label, length_seconds AS len, coalesce(slide_seconds, 10) AS slide, collection "
               "FROM window_specs WHERE collection IS NOT NULL")}
SELECT s.label AS "window", make_timestamp(s.end_us) AS "timestamp", s.symbol,
       CASE WHEN s.std_price > 0.0001 THEN (v.price - s.avg_price) / s.std_price ELSE 0.0 END AS zscore_price,
       w.collection
FROM stats s JOIN valid v ON v.symbol = s.symbol AND epoch_us(v.ts) = s.end_us
JOIN window_specs w ON w.label = s.label
"""

# Stored documents merged with newly published entries, new over stored.
UPSERT_ZSCORE_DOCUMENTS = f"""
WITH {ZSCORE_ENTRIES},
routes AS (SELECT label, min(collection) AS collection FROM window_specs
           WHERE collection IS NOT NULL GROUP BY label),
stored AS (
  SELECT "window", "timestamp" AS ts, symbol, arg_max_null(zscore_price, doc_id) AS zscore_price
  FROM zscore_documents WHERE "timestamp" IS NOT NULL AND symbol IS NOT NULL GROUP BY 1, 2, 3
),
fresh AS (
  SELECT "window", ts, symbol, arg_max_null(zscore_price, (logged_at, partition, "offset", pos)) AS zscore_price
  FROM z_entries WHERE ts IS NOT NULL AND symbol IS NOT NULL GROUP BY 1, 2, 3
),
merged AS (
  SELECT coalesce(f."window", s."window") AS "window", coalesce(f.ts, s.ts) AS ts,
         coalesce(f.symbol, s.symbol) AS symbol,
         CASE WHEN f."window" IS NOT NULL THEN f.zscore_price ELSE s.zscore_price END AS zscore_price
  FROM fresh f FULL OUTER JOIN stored s ON f."window" = s."window" AND f.ts = s.ts AND f.symbol = s.symbol
)
SELECT m."window", m.ts AS "timestamp", m.symbol, m.zscore_price, r.collection
FROM merged m JOIN routes r ON r.label = m."window"
"""

# The watermark of a message: the greatest event time logged before it, less ten seconds.
RESTATE_LATE_WINDOWS = f"""
WITH {DECODED_TICKS},
logged AS (
  SELECT *, max(epoch_us(ts)) OVER (ORDER BY logged_at, partition, "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000000 AS watermark
  FROM decoded
),
specs AS (SELECT * FROM (VALUES {_specs_values(DEFAULT_SPECS)}) AS t(label, len, slide)),
member AS (
  SELECT v.symbol, v.price, v.watermark, s.label,
         ((epoch_us(v.ts) // (s.slide * 1000000)) - i) * s.slide * 1000000 + s.len * 1000000 AS end_us
  FROM logged v CROSS JOIN specs s, range(0, CAST(ceil(s.len / s.slide) AS BIGINT) + 1) AS r(i)
  WHERE v.symbol IS NOT NULL AND v.ts IS NOT NULL AND v.price IS NOT NULL AND isfinite(v.price)
    AND ((epoch_us(v.ts) // (s.slide * 1000000)) - i) * s.slide * 1000000 + s.len * 1000000 > epoch_us(v.ts)
),
marked AS (SELECT *, coalesce(end_us <= watermark, false) AS late FROM member)
SELECT make_timestamp(end_us) AS "timestamp", symbol, label AS "window", count(*) FILTER (late) AS n_late,
       avg(price) FILTER (NOT late) AS live_avg_price,
       CASE WHEN count(*) FILTER (NOT late) > 0 THEN coalesce(stddev_samp(price) FILTER (NOT late), 0.0) END AS live_std_price,
       avg(price) AS avg_price, coalesce(stddev_samp(price), 0.0) AS std_price
FROM marked GROUP BY symbol, label, end_us HAVING count(*) FILTER (late) > 0
"""

STORE_PRICE_CANDLES = f"""
WITH {DECODED_TICKS},
ticks AS (SELECT symbol, epoch_us(ts) AS us, arg_min(price, (logged_at, partition, "offset")) AS price FROM valid GROUP BY ALL),
specs AS (SELECT label, len * 1000000 AS len FROM (VALUES {_specs_values(DEFAULT_SPECS)}) AS t(label, len, slide))
SELECT make_timestamp((us // len + 1) * len) AS "timestamp", symbol, label AS "window", arg_min(price, us) AS open_price,
       max(price) AS high_price, min(price) AS low_price, arg_max(price, us) AS close_price, count(*) AS n_ticks
FROM ticks CROSS JOIN specs GROUP BY us // len, len, symbol, label
"""

TRACE_SCORES = f"""
WITH {DECODED_TICKS}, {STATS_ENTRIES}, {ZSCORE_ENTRIES},
ticks AS (SELECT symbol, ts, min(logged_at) AS tick_at FROM valid GROUP BY ALL),
held AS (
  SELECT ts, symbol, "window", logged_at AS stats_at, NULL AS zscore_at, 0 AS n FROM entries
  UNION ALL SELECT ts, symbol, "window", NULL, logged_at, 0 FROM z_entries
  UNION ALL SELECT "timestamp", symbol, "window", NULL, NULL, 1 FROM zscore_documents
)
SELECT h.ts AS "timestamp", h.symbol, h."window", any_value(t.tick_at) AS tick_at, min(stats_at) AS stats_at,
       min(zscore_at) AS zscore_at, CAST(sum(n) AS BIGINT) AS n_documents
FROM held h LEFT JOIN ticks t ON t.symbol = h.symbol AND t.ts = h.ts
WHERE h.ts IS NOT NULL AND h.symbol IS NOT NULL AND h."window" IS NOT NULL
GROUP BY h.ts, h.symbol, h."window"
"""

ZSCORE_SIGNAL_BACKTEST = f"""
WITH {DECODED_TICKS},
prices AS (
  SELECT * FROM (SELECT symbol, epoch_us(ts) AS us, arg_min(price, (logged_at, partition, "offset")) AS price FROM valid GROUP BY ALL)
  WHERE price > 0
),
scores AS (
  SELECT d.*, epoch_us(d.ts) AS us, s.length_seconds * 1000000 AS len
  FROM (SELECT "window", "timestamp" AS ts, symbol, arg_max_null(zscore_price, doc_id) AS z FROM zscore_documents
        WHERE "timestamp" IS NOT NULL AND symbol IS NOT NULL GROUP BY ALL) d
  JOIN window_specs s ON s.label = d."window" WHERE z IS NOT NULL AND isfinite(z)
),
started AS (
  SELECT s.*, s.us + s.len AS until, p.price AS start_price FROM scores s ASOF JOIN prices p ON p.symbol = s.symbol AND s.us >= p.us
  WHERE p.us > s.us - s.len
),
moved AS (
  SELECT s."window", s.z, p.price / s.start_price - 1 AS change FROM started s ASOF JOIN prices p ON p.symbol = s.symbol AND s.until >= p.us
  WHERE p.us > s.us
)
SELECT "window", count(*) AS n_scores, avg(change) FILTER (z > 0) AS mean_change_high, avg(change) FILTER (z < 0) AS mean_change_low,
       CASE WHEN count(DISTINCT z) > 1 AND count(DISTINCT change) > 1 THEN corr(z, change) END AS correlation
FROM moved GROUP BY "window"
"""

LEAD_LAG_CORRELATIONS = f"""
WITH {DECODED_TICKS},
ticks AS (SELECT symbol, epoch_us(ts) AS us, arg_min(price, (logged_at, partition, "offset")) AS price FROM valid GROUP BY ALL),
lead AS (SELECT symbol FROM ticks GROUP BY symbol ORDER BY count(*) DESC, encode(symbol) LIMIT 1),
closes AS (SELECT symbol, us // 60000000 AS minute, arg_max(price, us) AS price FROM ticks GROUP BY ALL),
changes AS (
  SELECT now.symbol, now.minute, now.price / before.price - 1 AS change
  FROM closes now JOIN closes before ON before.symbol = now.symbol AND before.minute = now.minute - 1 WHERE now.price > 0 AND before.price > 0
)
SELECT l.symbol AS lead_symbol, c.symbol, CAST(c.minute - l.minute AS INTEGER) AS lag_minutes, count(*) AS n_pairs,
       CASE WHEN count(DISTINCT l.change) > 1 AND count(DISTINCT c.change) > 1 THEN corr(c.change, l.change) END AS correlation,
       CASE WHEN count(DISTINCT l.change) > 1 THEN regr_slope(c.change, l.change) END AS beta
FROM changes l JOIN lead USING (symbol) JOIN changes c ON c.symbol <> l.symbol AND c.minute BETWEEN l.minute - 5 AND l.minute + 5
GROUP BY ALL
"""

REPAIR_ZSCORE_DOCUMENTS = f"""
WITH right_scores AS ({ZSCORES_FROM_TICKS}), {DECODED_TICKS},
lengths AS (SELECT * FROM (VALUES {_specs_values(DEFAULT_SPECS)}) AS t("window", len, slide)),
stored AS (
  SELECT "window", "timestamp", symbol, arg_max_null(zscore_price, doc_id) AS z, count(*) AS n
  FROM zscore_documents WHERE "timestamp" IS NOT NULL AND symbol IS NOT NULL GROUP BY ALL
)
SELECT "window", "timestamp", symbol,
       CASE WHEN r.symbol IS NULL OR (s.z IS NOT NULL AND epoch_us("timestamp") - len * 1000000 < (SELECT min(epoch_us(ts)) FROM valid))
            THEN s.z ELSE r.zscore_price END AS zscore_price,
       s.z AS stored_zscore_price, coalesce(s.n, 0) AS n_documents
FROM right_scores r FULL JOIN stored s USING ("window", "timestamp", symbol) LEFT JOIN lengths USING ("window")
"""

ZSCORE_ALERTS = f"""
WITH {ZSCORE_ENTRIES},
extreme AS (
  SELECT symbol, "window", ts, any_value(s.length_seconds) AS len, arg_max(zscore_price, (abs(zscore_price), zscore_price)) AS z
  FROM z_entries JOIN window_specs s ON s.label = "window"
  WHERE ts IS NOT NULL AND symbol IS NOT NULL AND isfinite(zscore_price) AND abs(zscore_price) >= 3 GROUP BY symbol, "window", ts
),
apart AS (SELECT *, coalesce(epoch_us(ts) - lag(epoch_us(ts)) OVER w >= len * 1000000, true) AS first FROM extreme WINDOW w AS (PARTITION BY symbol, "window" ORDER BY ts)),
numbered AS (SELECT *, count(*) FILTER (first) OVER (PARTITION BY symbol, "window" ORDER BY ts) AS episode FROM apart)
SELECT symbol, "window", min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_instants, arg_max(z, (abs(z), z)) AS peak_zscore
FROM numbered GROUP BY symbol, "window", episode
"""

# Query name -> reference SQL.
BY_QUERY = {
    "decode_ticks": DECODE_TICKS,
    "dedup_ticks": DEDUP_TICKS,
    "moving_stats_all": MOVING_STATS_ALL,
    **{f"moving_stats_{label}": sql for label, sql in MOVING_STATS_BY_LABEL.items()},
    "moving_stats_custom": MOVING_STATS_CUSTOM,
    "zscores_from_ticks": ZSCORES_FROM_TICKS,
    "zscores_30s": ZSCORES_30S,
    "flatten_stats": FLATTEN_STATS,
    "zscores_vs_given_stats": ZSCORES_VS_GIVEN_STATS,
    "zscores_per_tick": ZSCORES_PER_TICK,
    "upsert_provisional_stats": UPSERT_PROVISIONAL_STATS,
    "feed_quality_per_symbol": FEED_QUALITY_PER_SYMBOL,
    "late_ticks": LATE_TICKS,
    "normalize_quotes": NORMALIZE_QUOTES,
    "ingest_ticks": INGEST_TICKS,
    "compact_zscore_documents": COMPACT_ZSCORE_DOCUMENTS,
    "read_window": READ_WINDOW_30S,
    "preview_window": PREVIEW_WINDOW_30S,
    "latest_zscores_per_symbol": LATEST_ZSCORES_PER_SYMBOL,
    "stored_zscore_summary": STORED_ZSCORE_SUMMARY,
    "flatten_zscores": FLATTEN_ZSCORES,
    "load_zscores": LOAD_ZSCORES,
    "unrouted_zscores": UNROUTED_ZSCORES,
    "stale_stats_entries": STALE_STATS_ENTRIES,
    "quotes_to_stored_zscores": QUOTES_TO_STORED_ZSCORES,
    "upsert_zscore_documents": UPSERT_ZSCORE_DOCUMENTS,
    "restate_late_windows": RESTATE_LATE_WINDOWS,
    "store_price_candles": STORE_PRICE_CANDLES,
    "trace_scores": TRACE_SCORES,
    "zscore_signal_backtest": ZSCORE_SIGNAL_BACKTEST,
    "lead_lag_correlations": LEAD_LAG_CORRELATIONS,
    "repair_zscore_documents": REPAIR_ZSCORE_DOCUMENTS,
    "stream_zscore_alerts": ZSCORE_ALERTS,
    # Streams replayed as one micro-batch return the rows of their batch queries.
    "stream_decode_ticks": DECODE_TICKS,
    "stream_provisional_stats": MOVING_STATS_ALL,
    "stream_load_zscores": LOAD_ZSCORES,
    "stream_upsert_zscore_documents": UPSERT_ZSCORE_DOCUMENTS,
}
