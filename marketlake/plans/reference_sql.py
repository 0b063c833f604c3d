"""Plain-SQL statements of what several queries return.

Each constant states one query's result over the store's tables registered
as views under their names (standard SQL with DuckDB functions). The test
suite runs them with DuckDB and compares with the Spark plans.
"""

# Visible version per candle key: newest created_at, then the greatest values.
VISIBLE_CANDLES_SQL = """
SELECT event_id, symbol, interval, timestamp, open, high, low, close, volume, source, created_at,
       reconciliation_status
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY symbol, interval, timestamp, source
    ORDER BY created_at DESC, event_id DESC, open DESC, high DESC, low DESC, close DESC, volume DESC,
             reconciliation_status DESC NULLS LAST) AS rn
  FROM candle_log) v
WHERE rn = 1
"""

CURRENT_CANDLES_SQL = VISIBLE_CANDLES_SQL

DUPLICATE_CANDLE_KEYS_SQL = """
WITH per AS (
  SELECT symbol, interval, source, count(*) AS rows, count(DISTINCT timestamp) AS distinct_keys
  FROM candle_log GROUP BY ALL),
whole AS (
  SELECT symbol, interval, source, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM candle_log) GROUP BY ALL)
SELECT per.symbol, per.interval, per.source, rows, distinct_keys, rows - distinct_keys AS duplicates,
       rows - distinct_rows AS exact_repeats, rows = distinct_keys AS passed
FROM per JOIN whole USING (symbol, interval, source)
"""

OHLC_VIOLATION_ROWS_SQL = f"""
WITH v AS ({VISIBLE_CANDLES_SQL}),
e AS (
  SELECT symbol, interval, timestamp, source, event_id,
         list_filter([CASE WHEN low > open THEN 'low > open' END,
                      CASE WHEN low > close THEN 'low > close' END,
                      CASE WHEN high < open THEN 'high < open' END,
                      CASE WHEN high < close THEN 'high < close' END,
                      CASE WHEN volume < 0 THEN 'volume is negative' END], lambda x: x IS NOT NULL) AS errors
  FROM v)
SELECT * FROM e WHERE len(errors) > 0
"""

CANDLE_FRESHNESS_SQL = """
WITH clock AS (SELECT max(created_at) AS as_of FROM candle_log),
latest AS (SELECT symbol, interval, source, max(timestamp) AS latest FROM candle_log GROUP BY ALL)
SELECT symbol, interval, source, latest,
       round_even((epoch_us(as_of) - epoch_us(latest)) / 60000000.0, 2) AS age_minutes,
       (epoch_us(as_of) - epoch_us(latest)) / 60000000.0 <= 10.0 AS passed
FROM latest, clock
"""

LATEST_CANDLES_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol, interval, source ORDER BY timestamp DESC) AS INTEGER)
         AS rank
  FROM ({VISIBLE_CANDLES_SQL}) v) r
WHERE rank <= 100
"""

PREFER_SOURCE_SQL = f"""
WITH v AS ({VISIBLE_CANDLES_SQL}),
series AS (SELECT symbol, interval, bool_or(source = 'reconciled') AS has_rec FROM v GROUP BY ALL)
SELECT v.event_id, v.symbol, v.interval, v.timestamp, v.open, v.high, v.low, v.close, v.volume, v.source,
       v.created_at, v.reconciliation_status, NOT s.has_rec AS used_fallback
FROM v JOIN series s USING (symbol, interval)
WHERE (s.has_rec AND v.source = 'reconciled') OR (NOT s.has_rec AND v.source = 'yahoo_finance')
"""

_PAIRS = f"""
WITH v AS ({VISIBLE_CANDLES_SQL}),
raw AS (SELECT * FROM v WHERE source = 'yahoo_finance'),
calc AS (SELECT * FROM v WHERE source = 'spark_streaming'),
pairs AS (
  SELECT coalesce(r.symbol, c.symbol) AS symbol, coalesce(r.interval, c.interval) AS interval,
         coalesce(r.timestamp, c.timestamp) AS timestamp,
         r.event_id AS r_id, r.open AS r_o, r.high AS r_h, r.low AS r_l, r.close AS r_c, r.volume AS r_v,
         c.event_id AS c_id, c.open AS c_o, c.high AS c_h, c.low AS c_l, c.close AS c_c, c.volume AS c_v,
         r.symbol IS NOT NULL AS has_r, c.symbol IS NOT NULL AS has_c
  FROM raw r FULL OUTER JOIN calc c ON r.symbol = c.symbol AND r.interval = c.interval
                                   AND r.timestamp = c.timestamp),
classified AS (
  SELECT symbol, interval, timestamp,
         CASE WHEN has_r THEN r_id ELSE c_id END AS event_id,
         CASE WHEN has_r THEN r_o ELSE c_o END AS open,
         CASE WHEN has_r THEN r_h ELSE c_h END AS high,
         CASE WHEN has_r THEN r_l ELSE c_l END AS low,
         CASE WHEN has_r THEN r_c ELSE c_c END AS close,
         CASE WHEN has_r THEN r_v ELSE c_v END AS volume,
         CASE WHEN has_r AND has_c THEN
                CASE WHEN abs(r_o - c_o) <= 0.01 + 1e-9 AND abs(r_h - c_h) <= 0.01 + 1e-9
                      AND abs(r_l - c_l) <= 0.01 + 1e-9 AND abs(r_c - c_c) <= 0.01 + 1e-9
                      AND ((r_v = 0 AND c_v = 0) OR abs(r_v - c_v) <= 0.05 * greatest(abs(r_v), abs(c_v), 1.0))
                     THEN 'matched' ELSE 'corrected' END
              WHEN has_r THEN 'raw_only' ELSE 'calculated_only' END AS reconciliation_status
  FROM pairs),
marked AS (
  SELECT *, coalesce(regexp_full_match(symbol, '[A-Z0-9.-]+')
                     AND NOT (open < 0 OR high < 0 OR low < 0 OR close < 0 OR volume < 0), false) AS emitted
  FROM classified)
"""

RECONCILE_HISTORY_SQL = _PAIRS + """
SELECT event_id, symbol, interval, timestamp, open, high, low, close, volume, 'reconciled' AS source,
       (SELECT max(created_at) FROM candle_log) AS created_at, reconciliation_status
FROM marked WHERE emitted
"""

RECONCILIATION_COUNTS_SQL = _PAIRS + """
SELECT symbol, interval, CAST(timezone('UTC', timestamp) AS DATE) AS day,
       count_if(emitted AND reconciliation_status = 'matched') AS matched,
       count_if(emitted AND reconciliation_status = 'corrected') AS corrected,
       count_if(emitted AND reconciliation_status = 'raw_only') AS raw_only,
       count_if(emitted AND reconciliation_status = 'calculated_only') AS calculated_only,
       count_if(NOT emitted) AS missing
FROM marked GROUP BY ALL
"""

RECONCILIATION_COVERAGE_SQL = f"""
WITH v AS ({VISIBLE_CANDLES_SQL}),
raw AS (SELECT * FROM v WHERE source = 'yahoo_finance'),
calc AS (SELECT * FROM v WHERE source = 'spark_streaming'),
s AS (
  SELECT coalesce(r.symbol, c.symbol) AS symbol, coalesce(r.interval, c.interval) AS interval,
         count(r.symbol) AS official, count_if(r.symbol IS NOT NULL AND c.symbol IS NULL) AS raw_only
  FROM raw r FULL OUTER JOIN calc c USING (symbol, interval, timestamp) GROUP BY ALL)
SELECT symbol, interval, official, raw_only,
       CASE WHEN official > 0 THEN (official - raw_only) / official END AS coverage
FROM s
"""

SESSION_COVERAGE_SQL = f"""
WITH v AS ({VISIBLE_CANDLES_SQL}),
o AS (SELECT * FROM v WHERE source = 'yahoo_finance'),
r AS (SELECT * FROM v WHERE source = 'reconciled'),
s AS (
  SELECT o.symbol, o.interval, CAST(timezone('UTC', o.timestamp) AS DATE) AS day, count(*) AS official,
         count(r.symbol) AS reconciled
  FROM o LEFT JOIN r USING (symbol, interval, timestamp) GROUP BY ALL)
SELECT *, reconciled / official AS ratio, reconciled / official >= 0.99 AS passed FROM s
"""

FEATURE_MATRIX_SQL = """
WITH best AS (
  SELECT symbol, interval, timestamp, feature_name,
         arg_max(feature_value, (computed_at, feature_value)) AS v
  FROM feature_log GROUP BY ALL),
bars AS (SELECT symbol, interval, timestamp, max(computed_at) AS computed_at FROM feature_log GROUP BY ALL)
SELECT b.symbol, b.interval, b.timestamp, b.computed_at,
""" + ",\n".join(
    f"       max(CASE WHEN f.feature_name = '{n}' THEN f.v END) AS {n}"
    for n in ("return_1", "return_5", "log_return_1", "candle_body", "upper_wick", "lower_wick", "ema_9",
              "ema_21", "rsi_14", "atr_14", "rolling_std_10", "relative_volume", "vwap",
              "context_spy_return_1", "context_qqq_return_1")) + """
FROM bars b LEFT JOIN best f USING (symbol, interval, timestamp)
GROUP BY ALL
"""

LATEST_FEATURE_ROWS_SQL = """
SELECT * FROM (
  SELECT symbol, timestamp, interval, feature_name, feature_value, computed_at,
         CAST(row_number() OVER (PARTITION BY symbol, interval
              ORDER BY timestamp DESC, computed_at DESC, feature_name ASC, feature_value DESC) AS INTEGER) AS rank
  FROM feature_log) r
WHERE rank <= 100
"""

NORMALIZE_VENDOR_BARS_SQL = """
SELECT symbol, interval, ts AS timestamp, fetched_at AS created_at,
       symbol || strftime(timezone('UTC', ts), '%Y%m%d%H%M%S') AS event_id,
       Open AS open, High AS high, Low AS low, Close AS close, Volume AS volume, 'yahoo_finance' AS source,
       coalesce(regexp_full_match(symbol, '[A-Z0-9.-]+') AND interval IN ('1m', '5m', '15m', '30m', '1h', '1d')
                AND Open IS NOT NULL AND isfinite(Open) AND Open >= 0
                AND High IS NOT NULL AND isfinite(High) AND High >= 0
                AND Low IS NOT NULL AND isfinite(Low) AND Low >= 0
                AND Close IS NOT NULL AND isfinite(Close) AND Close >= 0
                AND Volume IS NOT NULL AND isfinite(Volume) AND Volume >= 0, false) AS valid
FROM vendor_bars
"""

SELECT_SYMBOLS_SQL = """
SELECT symbol, upper(trim(symbol)) AS wanted_symbol FROM instruments
WHERE upper(trim(symbol)) IN ('ORBT', 'SPY', 'QQQ')
"""

BAR_SHAPE_SQL = f"""
WITH p AS ({PREFER_SOURCE_SQL}),
n AS (SELECT *, count(*) OVER (PARTITION BY symbol, interval ORDER BY timestamp
                               ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS n FROM p)
SELECT symbol, interval, timestamp,
       CASE WHEN n >= 2 THEN abs(close - open) END AS candle_body,
       CASE WHEN n >= 2 THEN high - greatest(open, close) END AS upper_wick,
       CASE WHEN n >= 2 THEN least(open, close) - low END AS lower_wick
FROM n
"""

VWAP_SERIES_SQL = f"""
WITH p AS ({PREFER_SOURCE_SQL}),
w AS (SELECT *, count(*) OVER f AS n, sum((high + low + close) / 3 * volume) OVER f AS pv,
             sum(volume) OVER f AS vs
      FROM p WINDOW f AS (PARTITION BY symbol, interval ORDER BY timestamp
                          ROWS BETWEEN 49 PRECEDING AND CURRENT ROW))
SELECT symbol, interval, timestamp, CASE WHEN n >= 2 AND vs > 0 THEN pv / vs END AS vwap FROM w
"""

RELATIVE_VOLUME_SERIES_SQL = f"""
WITH p AS ({PREFER_SOURCE_SQL}),
w AS (SELECT *, count(*) OVER (PARTITION BY symbol, interval ORDER BY timestamp
                               ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS n,
             avg(volume) OVER (PARTITION BY symbol, interval ORDER BY timestamp
                               ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS m
      FROM p)
SELECT symbol, interval, timestamp, CASE WHEN n >= 2 AND m > 0 THEN volume / m END AS relative_volume FROM w
"""

STATUS_AUDIT_SQL = _PAIRS + f""",
rec AS (SELECT * FROM ({VISIBLE_CANDLES_SQL}) v WHERE source = 'reconciled')
SELECT rec.symbol, rec.interval, rec.timestamp, rec.reconciliation_status AS stored_status,
       m.reconciliation_status AS recomputed_status,
       coalesce(rec.reconciliation_status = m.reconciliation_status, false) AS status_agrees,
       coalesce(m.open = rec.open AND m.high = rec.high AND m.low = rec.low AND m.close = rec.close
                AND m.volume = rec.volume, false) AS values_agree
FROM rec LEFT JOIN (SELECT * FROM marked WHERE emitted) m USING (symbol, interval, timestamp)
"""

BAR_RETURNS_SQL = f"""
WITH p AS ({PREFER_SOURCE_SQL}),
w AS (SELECT *, count(*) OVER (PARTITION BY symbol, interval ORDER BY timestamp
                               ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS n,
             lag(close) OVER (PARTITION BY symbol, interval ORDER BY timestamp) AS c1,
             lag(close, 5) OVER (PARTITION BY symbol, interval ORDER BY timestamp) AS c5
      FROM p)
SELECT symbol, interval, timestamp,
       CASE WHEN n >= 2 THEN CASE WHEN c1 = 0 THEN 0.0 ELSE (close - c1) / c1 END END AS return_1,
       CASE WHEN n >= 6 AND c5 <> 0 THEN (close - c5) / c5 END AS return_5,
       CASE WHEN n >= 2 THEN CASE WHEN c1 <= 0 THEN 0.0 WHEN close > 0 THEN ln(close / c1) END END
         AS log_return_1
FROM w
"""

ROLLING_VOLATILITY_SQL = f"""
WITH p AS ({PREFER_SOURCE_SQL}),
r AS (SELECT *, lag(close) OVER (PARTITION BY symbol, interval ORDER BY timestamp) AS c1,
             count(*) OVER (PARTITION BY symbol, interval ORDER BY timestamp
                            ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS n
      FROM p),
s AS (SELECT *, CASE WHEN c1 <> 0 THEN (close - c1) / c1 END AS ret,
             CASE WHEN c1 = 0 THEN 1 ELSE 0 END AS zero_prev FROM r),
w AS (SELECT *, stddev_pop(ret) OVER f AS sd, max(zero_prev) OVER f AS z
      FROM s WINDOW f AS (PARTITION BY symbol, interval ORDER BY timestamp
                          ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT symbol, interval, timestamp, CASE WHEN n >= 2 AND z = 0 THEN sd END AS rolling_std_10 FROM w
"""

MARKET_CONTEXT_SQL = f"""
WITH p AS ({PREFER_SOURCE_SQL}),
c AS (SELECT *, row_number() OVER (PARTITION BY symbol, interval ORDER BY timestamp DESC) AS r
      FROM p WHERE symbol IN ('SPY', 'QQQ')),
two AS (SELECT symbol, interval, count(*) AS k, max(timestamp) AS ts,
               max(CASE WHEN r = 1 THEN close END) AS cur, max(CASE WHEN r = 2 THEN close END) AS prev
        FROM c WHERE r <= 2 GROUP BY ALL)
SELECT interval, 'context_' || lower(symbol) || '_return_1' AS feature_name, ts AS timestamp,
       (cur - prev) / prev AS feature_value
FROM two WHERE k = 2 AND prev > 0
"""

CANDLES_IN_WINDOW_SQL = f"""
WITH d AS (SELECT max(CAST(timezone('UTC', timestamp) AS DATE)) AS day FROM candle_log)
SELECT v.* FROM ({VISIBLE_CANDLES_SQL}) v, d
WHERE timezone('UTC', v.timestamp) >= CAST(d.day AS TIMESTAMP)
  AND timezone('UTC', v.timestamp) < CAST(d.day AS TIMESTAMP) + INTERVAL 1 DAY
"""

ROLLUP_CANDLES_SQL = f"""
WITH one AS (SELECT * FROM ({VISIBLE_CANDLES_SQL}) v WHERE interval = '1m'),
t AS (SELECT * FROM (VALUES ('5m', 5), ('15m', 15), ('30m', 30), ('1h', 60), ('1d', 1440)) t(label, minutes)),
x AS (SELECT one.*, t.label, make_timestamp(epoch_us(one.timestamp)
                     - epoch_us(one.timestamp) % (CAST(t.minutes AS BIGINT) * 60000000)) AS win
      FROM one, t)
SELECT symbol || strftime(win, '%Y%m%d%H%M%S') AS event_id, symbol, label AS interval, win AS timestamp,
       arg_min(open, timestamp) AS open, max(high) AS high, min(low) AS low, arg_max(close, timestamp) AS close,
       sum(volume) AS volume, source, count(*) AS bar_count
FROM x GROUP BY symbol, source, label, win
"""

MISSING_BARS_SQL = f"""
WITH v AS (SELECT * FROM ({VISIBLE_CANDLES_SQL}) v WHERE interval IN ('1m', '5m', '15m', '30m', '1h')),
m AS (SELECT *, CASE interval WHEN '1m' THEN 1 WHEN '5m' THEN 5 WHEN '15m' THEN 15 WHEN '30m' THEN 30
                              ELSE 60 END * CAST(60000000 AS BIGINT) AS step,
             CAST(timezone('UTC', timestamp) AS DATE) AS day FROM v),
d AS (SELECT symbol, interval, source, day, step, min(epoch_us(timestamp)) AS lo, max(epoch_us(timestamp)) AS hi
      FROM m GROUP BY ALL),
g AS (SELECT symbol, interval, source, unnest(range(lo, hi + 1, step)) AS us FROM d)
SELECT g.symbol, g.interval, g.source, make_timestamp(g.us) AS timestamp
FROM g ANTI JOIN m ON g.symbol = m.symbol AND g.interval = m.interval AND g.source = m.source
                  AND g.us = epoch_us(m.timestamp)
"""

_LOADED = f"""
WITH p AS ({PREFER_SOURCE_SQL}),
l AS (SELECT *, count(*) OVER f AS n, list(close) OVER f AS c,
             lag(close) OVER (PARTITION BY symbol, interval ORDER BY timestamp) AS c1
      FROM p WINDOW f AS (PARTITION BY symbol, interval ORDER BY timestamp
                          ROWS BETWEEN 49 PRECEDING AND CURRENT ROW))
"""

EMA_SERIES_SQL = _LOADED + """
SELECT symbol, interval, timestamp,
       CASE WHEN n >= 9 THEN list_reduce(c[2:], lambda e, x: (x - e) * (2.0 / 10) + e, c[1]) END AS ema_9,
       CASE WHEN n >= 21 THEN list_reduce(c[2:], lambda e, x: (x - e) * (2.0 / 22) + e, c[1]) END AS ema_21
FROM l
"""

RSI_SERIES_SQL = _LOADED + """,
d AS (SELECT *, list_transform(range(1, n), lambda i: greatest(c[i + 1] - c[i], 0.0)) AS g,
             list_transform(range(1, n), lambda i: greatest(c[i] - c[i + 1], 0.0)) AS lo FROM l),
s AS (SELECT *,
        list_reduce(g[15:], lambda a, x: (a * 13 + x) / 14, list_reduce(g[1:14], lambda a, x: a + x, 0.0) / 14)
          AS ag,
        list_reduce(lo[15:], lambda a, x: (a * 13 + x) / 14, list_reduce(lo[1:14], lambda a, x: a + x, 0.0) / 14)
          AS al
      FROM d WHERE n >= 15)
SELECT l.symbol, l.interval, l.timestamp,
       CASE WHEN s.al = 0 THEN 100.0 WHEN s.al IS NOT NULL THEN 100.0 - 100.0 / (1 + s.ag / s.al) END AS rsi_14
FROM l LEFT JOIN s USING (symbol, interval, timestamp)
"""

ATR_SERIES_SQL = f"""
WITH p AS ({PREFER_SOURCE_SQL}),
t AS (SELECT *, lag(close) OVER (PARTITION BY symbol, interval ORDER BY timestamp) AS c1,
             count(*) OVER (PARTITION BY symbol, interval ORDER BY timestamp
                            ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS n
      FROM p),
r AS (SELECT *, CASE WHEN c1 IS NOT NULL THEN greatest(high - low, abs(high - c1), abs(low - c1)) END AS tr FROM t),
l AS (SELECT *, list(tr) FILTER (WHERE tr IS NOT NULL) OVER (PARTITION BY symbol, interval ORDER BY timestamp
                                  ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) AS trs FROM r)
SELECT symbol, interval, timestamp,
       CASE WHEN n >= 15 THEN list_reduce(trs[15:], lambda a, x: (a * 13 + x) / 14,
                                          list_reduce(trs[1:14], lambda a, x: a + x, 0.0) / 14) END AS atr_14
FROM l
"""

def _utc_time(text: str) -> str:
    """SQL parsing message time text: zoned spellings as given, zone-less ones as UTC
    (whatever the session zone)."""
    return (f"(CASE WHEN regexp_matches({text}, '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') "
            f"THEN TRY_CAST({text} AS TIMESTAMPTZ) "
            f"ELSE timezone('UTC', TRY_CAST({text} AS TIMESTAMP)) END)")


# Tick messages as the candle builder counts them: a JSON object with a string
# symbol, a numeric price and a parseable time; nothing else is checked.
_COUNTED_TICKS = f"""
parsed AS (
  SELECT msg_offset, msg_timestamp, value,
         CASE WHEN json_valid(value) THEN json_type(value) END AS kind
  FROM tick_messages),
ticks AS (
  SELECT msg_offset, msg_timestamp, date_trunc('minute', msg_timestamp) AS batch,
         json_extract_string(value, '$.symbol') AS symbol,
         {_utc_time("json_extract_string(value, '$.timestamp')")} AS ts,
         CAST(json_extract(value, '$.price') AS DOUBLE) AS price,
         CASE WHEN json_type(value, '$.volume') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN CAST(json_extract(value, '$.volume') AS DOUBLE) END AS volume
  FROM parsed
  WHERE kind = 'OBJECT' AND json_type(value, '$.symbol') = 'VARCHAR'
    AND json_type(value, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    AND json_type(value, '$.timestamp') = 'VARCHAR'
    AND {_utc_time("json_extract_string(value, '$.timestamp')")} IS NOT NULL)
"""

# Tick messages as the archive stores them.
_STORED_TICKS = f"""
parsed AS (
  SELECT *, CASE WHEN json_valid(value) THEN json_type(value) END AS kind FROM tick_messages),
stored AS (
  SELECT msg_offset,
         json_extract_string(value, '$.event_id') AS event_id,
         json_extract_string(value, '$.symbol') AS symbol,
         {_utc_time("json_extract_string(value, '$.timestamp')")} AS timestamp,
         {_utc_time("json_extract_string(value, '$.ingestion_timestamp')")} AS ingestion_timestamp,
         CAST(json_extract(value, '$.price') AS DOUBLE) AS price,
         CASE WHEN json_type(value, '$.volume') <> 'NULL' THEN CAST(json_extract(value, '$.volume') AS DOUBLE) END
           AS volume,
         CASE WHEN json_type(value, '$.bid') <> 'NULL' THEN CAST(json_extract(value, '$.bid') AS DOUBLE) END AS bid,
         CASE WHEN json_type(value, '$.ask') <> 'NULL' THEN CAST(json_extract(value, '$.ask') AS DOUBLE) END AS ask,
         json_extract_string(value, '$.source') AS source
  FROM parsed
  WHERE kind = 'OBJECT'
    AND json_type(value, '$.event_id') = 'VARCHAR' AND json_type(value, '$.symbol') = 'VARCHAR'
    AND json_type(value, '$.source') = 'VARCHAR'
    AND json_type(value, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    AND json_type(value, '$.timestamp') = 'VARCHAR' AND json_type(value, '$.ingestion_timestamp') = 'VARCHAR'
    AND {_utc_time("json_extract_string(value, '$.timestamp')")} IS NOT NULL
    AND {_utc_time("json_extract_string(value, '$.ingestion_timestamp')")} IS NOT NULL
    AND coalesce(json_type(value, '$.volume'), 'NULL') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
    AND coalesce(json_type(value, '$.bid'), 'NULL') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
    AND coalesce(json_type(value, '$.ask'), 'NULL') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT'))
"""

ARCHIVE_TICKS_SQL = "WITH " + _STORED_TICKS + """
SELECT *, strftime(timezone('UTC', timestamp), '%Y') AS year, strftime(timezone('UTC', timestamp), '%m') AS month,
       strftime(timezone('UTC', timestamp), '%d') AS day
FROM stored
"""

INGESTION_LATENCY_SQL = "WITH " + _STORED_TICKS + """,
lat AS (SELECT symbol, (epoch_us(ingestion_timestamp) - epoch_us(timestamp)) / 1e6 AS l FROM stored)
SELECT symbol, count(*) AS ticks, quantile_cont(l, 0.5) AS p50, quantile_cont(l, 0.95) AS p95,
       max(l) AS max_latency, quantile_cont(l, 0.95) <= 5 AS passed
FROM lat GROUP BY symbol
"""

TICK_FRESHNESS_SQL = "WITH " + _STORED_TICKS + """,
s AS (SELECT symbol, CAST(timezone('UTC', timestamp) AS DATE) AS day, epoch_us(timestamp) AS u FROM stored),
b AS (SELECT *, epoch_us(CAST(day AS TIMESTAMP) + INTERVAL '13 hours 30 minutes') AS o,
             epoch_us(CAST(day AS TIMESTAMP) + INTERVAL 20 HOUR) AS c FROM s),
inside AS (SELECT *, u - lag(u) OVER (PARTITION BY symbol, day ORDER BY u) AS g FROM b WHERE u >= o AND u <= c)
SELECT symbol, day, make_timestamp(min(u)) AS first_tick, make_timestamp(max(u)) AS last_tick,
       greatest(coalesce(max(g), 0), min(u) - min(o), min(c) - max(u)) / 1e6 AS max_gap_seconds,
       greatest(coalesce(max(g), 0), min(u) - min(o), min(c) - max(u)) / 1e6 <= 120 AS passed
FROM inside GROUP BY symbol, day
"""

REPLAY_CANDLES_SQL = "WITH " + _COUNTED_TICKS + """,
iv AS (SELECT * FROM (VALUES ('1m', 1), ('5m', 5)) t(label, minutes)),
x AS (SELECT ticks.*, label,
             make_timestamp(epoch_us(ts) - epoch_us(ts) % (CAST(minutes AS BIGINT) * 60000000)) AS win
      FROM ticks, iv)
SELECT symbol || strftime(win, '%Y%m%d%H%M%S') AS event_id, symbol, label AS interval, win AS timestamp,
       arg_min(price, (ts, msg_offset)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, msg_offset)) AS close, coalesce(sum(volume), 0.0) AS volume,
       'spark_streaming' AS source, count(*) AS tick_count
FROM x GROUP BY symbol, label, win
"""

# Watermark rules of the live candle job: one micro-batch per arrival minute; the
# watermark before a batch is the greatest tick time of earlier batches minus 10 s.
_STREAM_RULES = "WITH " + _COUNTED_TICKS + """,
b AS (SELECT batch, max(ts) AS bmax FROM ticks GROUP BY batch),
w AS (SELECT batch, epoch_us(max(bmax) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
                    - 10000000 AS wm FROM b),
iv AS (SELECT * FROM (VALUES ('1m', 1), ('5m', 5)) t(label, minutes)),
x AS (SELECT ticks.*, w.wm, label, minutes, CAST(minutes AS BIGINT) * 60000000 AS step,
             epoch_us(ts) - epoch_us(ts) % (CAST(minutes AS BIGINT) * 60000000) AS win_us
      FROM ticks JOIN w USING (batch), iv),
y AS (SELECT *, make_timestamp(win_us) AS win, coalesce(win_us + step <= wm, false) AS late FROM x)
"""

STREAM_CANDLES_SQL = _STREAM_RULES + """
SELECT symbol || strftime(win, '%Y%m%d%H%M%S') AS event_id, symbol, label AS interval, win AS timestamp,
       arg_min(price, (ts, msg_offset)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, msg_offset)) AS close, coalesce(sum(volume), 0.0) AS volume,
       'spark_streaming' AS source, (SELECT max(msg_timestamp) FROM ticks) AS created_at
FROM y
WHERE NOT late AND win_us + step <= (SELECT epoch_us(max(ts)) - 10000000 FROM ticks)
GROUP BY symbol, label, win
"""

LATE_TICK_DROPS_SQL = _STREAM_RULES + """
SELECT symbol, label AS interval, count(*) AS ticks, count_if(late) AS dropped,
       max(CASE WHEN late THEN (wm - epoch_us(ts)) / 1e6 END) AS max_lateness_seconds
FROM y GROUP BY symbol, label
"""

INGEST_VENDOR_TICKS_SQL = """
WITH q AS (
  SELECT *, CASE WHEN id IS NOT NULL AND id <> '' THEN id WHEN symbol IS NOT NULL THEN symbol ELSE '' END AS sym,
         TRY_CAST(coalesce(time, '0') AS DECIMAL(38, 6)) AS ms
  FROM vendor_quotes WHERE price IS NOT NULL),
t AS (SELECT *, ms IS NOT NULL AS converted, make_timestamp(CAST(trunc(ms * 1000) AS BIGINT)) AS ts FROM q),
r AS (SELECT *, list_filter([CASE WHEN NOT converted THEN 'conversion: time is not a number' END,
                             CASE WHEN converted AND NOT regexp_full_match(sym, '[A-Z0-9.-]+') THEN 'pattern:symbol' END,
                             CASE WHEN converted AND price < 0 THEN 'range:price' END,
                             CASE WHEN converted AND volume < 0 THEN 'range:volume' END,
                             CASE WHEN converted AND bid < 0 THEN 'range:bid' END,
                             CASE WHEN converted AND ask < 0 THEN 'range:ask' END], lambda x: x IS NOT NULL) AS rules
      FROM t)
SELECT recv_seq, CASE WHEN len(rules) = 0 THEN 'published' ELSE 'rejected' END AS status,
       CASE WHEN converted THEN sym || strftime(ts, '%Y%m%d%H%M%S') END AS event_id,
       CASE WHEN converted THEN sym END AS symbol, CASE WHEN converted THEN ts END AS timestamp,
       CASE WHEN converted THEN received_at END AS ingestion_timestamp,
       CASE WHEN converted THEN price END AS price, CASE WHEN converted THEN volume END AS volume,
       CASE WHEN converted THEN bid END AS bid, CASE WHEN converted THEN ask END AS ask,
       CASE WHEN converted THEN 'yahoo_finance' END AS source,
       CASE WHEN len(rules) > 0 THEN array_to_string(rules, '; ') END AS reason
FROM r
"""

_BAR_CANDLE = """
  symbol || strftime(timezone('UTC', ts), '%Y%m%d%H%M%S') AS event_id, symbol, interval, ts AS timestamp,
  Open AS open, High AS high, Low AS low, Close AS close, Volume AS volume, 'yahoo_finance' AS source"""

_BAR_VALID = """
  coalesce(regexp_full_match(symbol, '[A-Z0-9.-]+')
           AND Open IS NOT NULL AND isfinite(Open) AND Open >= 0 AND High IS NOT NULL AND isfinite(High) AND High >= 0
           AND Low IS NOT NULL AND isfinite(Low) AND Low >= 0 AND Close IS NOT NULL AND isfinite(Close) AND Close >= 0
           AND Volume IS NOT NULL AND isfinite(Volume) AND Volume >= 0, false)"""

FETCH_RECENT_BARS_SQL = f"""
WITH clock AS (SELECT max(fetched_at) AS as_of FROM vendor_bars WHERE interval = '1m'),
recent AS (
  SELECT b.*, c.as_of FROM vendor_bars b, clock c
  WHERE b.interval = '1m' AND b.fetched_at <= c.as_of AND b.ts >= c.as_of - INTERVAL 6 MINUTE AND b.ts < c.as_of),
newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC, Open DESC, High DESC,
                                              Low DESC, Close DESC, Volume DESC) AS rn FROM recent) r WHERE rn = 1)
SELECT {_BAR_CANDLE}, as_of AS created_at, {_BAR_VALID} AS valid
FROM newest
"""

BACKFILL_BARS_SQL = f"""
WITH span AS (
  SELECT CAST(CAST(timezone('UTC', min(ts)) AS DATE) AS TIMESTAMP) AS start_ts,
         CAST(CAST(timezone('UTC', max(ts)) AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY AS end_ts
  FROM vendor_bars WHERE interval = '1m'),
clock AS (SELECT max(fetched_at) AS created FROM vendor_bars),
picked AS (
  SELECT b.* FROM vendor_bars b, span s
  WHERE b.interval = '1m' AND timezone('UTC', b.ts) >= s.start_ts AND timezone('UTC', b.ts) < s.end_ts),
newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC, Open DESC, High DESC,
                                              Low DESC, Close DESC, Volume DESC) AS rn FROM picked) r WHERE rn = 1)
SELECT {_BAR_CANDLE}, c.created AS created_at, {_BAR_VALID} AS valid,
       s.start_ts + to_days(CAST(floor(epoch(timezone('UTC', ts) - s.start_ts) / 604800) * 7 AS INTEGER))
         AS chunk_start,
       least(s.start_ts + to_days(CAST(floor(epoch(timezone('UTC', ts) - s.start_ts) / 604800) * 7 + 7 AS INTEGER)),
             s.end_ts) AS chunk_end
FROM newest, span s, clock c
"""

DEDUPE_TICK_STREAM_SQL = "WITH " + _COUNTED_TICKS.replace(
    "         CAST(json_extract(value, '$.price') AS DOUBLE) AS price,",
    f"""         CAST(json_extract(value, '$.price') AS DOUBLE) AS price,
         CASE WHEN json_type(value, '$.event_id') = 'VARCHAR' THEN json_extract_string(value, '$.event_id') END
           AS event_id,
         CASE WHEN json_type(value, '$.source') = 'VARCHAR' THEN json_extract_string(value, '$.source') END AS source,
         CASE WHEN json_type(value, '$.ingestion_timestamp') = 'VARCHAR'
              THEN {_utc_time("json_extract_string(value, '$.ingestion_timestamp')")} END
           AS ingestion_timestamp,
         CASE WHEN json_type(value, '$.bid') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN CAST(json_extract(value, '$.bid') AS DOUBLE) END AS bid,
         CASE WHEN json_type(value, '$.ask') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN CAST(json_extract(value, '$.ask') AS DOUBLE) END AS ask,""") + """,
b AS (SELECT batch, max(ts) AS bmax FROM ticks GROUP BY batch),
w AS (SELECT batch, max(bmax) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                    - INTERVAL 10 SECOND AS wm FROM b)
SELECT min(msg_offset) AS msg_offset, event_id, symbol, ts AS timestamp, ingestion_timestamp, price, volume, bid, ask,
       source
FROM ticks JOIN w USING (batch)
WHERE wm IS NULL OR ts >= wm
GROUP BY event_id, symbol, ts, ingestion_timestamp, price, volume, bid, ask, source
"""

QUALITY_REPORT_SQL = f"""
WITH clock AS (SELECT max(created_at) AS as_of FROM candle_log),
syms AS (SELECT DISTINCT upper(trim(symbol)) AS symbol FROM instruments WHERE active),
p AS ({PREFER_SOURCE_SQL.replace("FROM candle_log) v", "FROM candle_log WHERE interval = '1m') v")}),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, interval ORDER BY timestamp DESC) AS r
                       FROM p) x WHERE r <= 100),
bad AS (SELECT *, (low > open OR low > close OR high < open OR high < close OR volume < 0) AS broken FROM top),
per AS (SELECT symbol, bool_or(used_fallback) AS used_fallback, count(*) AS actual,
               count(*) - count(DISTINCT timestamp) AS duplicates, max(timestamp) AS latest,
               count_if(broken) AS ohlc_failures,
               list(event_id ORDER BY timestamp DESC) FILTER (WHERE broken) AS ids
        FROM bad GROUP BY symbol),
j AS (SELECT s.symbol, coalesce(per.used_fallback, true) AS used_fallback, coalesce(actual, 0) AS actual,
             coalesce(duplicates, 0) AS duplicates,
             (epoch_us(c.as_of) - epoch_us(latest)) / 60000000.0 AS age, coalesce(ohlc_failures, 0) AS fails,
             coalesce(ids[1:10], []) AS sample_ids
      FROM syms s LEFT JOIN per USING (symbol), clock c)
SELECT symbol, used_fallback, actual, actual >= 1 AS completeness_passed, duplicates,
       duplicates = 0 AS uniqueness_passed, round_even(age, 2) AS age_minutes,
       coalesce(age <= 10, false) AS freshness_passed, fails AS ohlc_failures, fails = 0 AS ohlc_passed,
       sample_ids,
       actual >= 1 AND duplicates = 0 AND coalesce(age <= 10, false) AND fails = 0 AS all_passed
FROM j
"""


_NUMBER_TYPES = "('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')"
_JSON_TYPE = {"string": "'VARCHAR'", "time": "'VARCHAR'", "object": "'OBJECT'"}


def _contract_valid(contract) -> str:
    """SQL condition: the message ``value`` obeys every rule of a contract."""
    keys = ", ".join(f"'{f.name}'" for f in contract.fields)
    parts = ["json_valid(value)", "json_type(value) = 'OBJECT'",
             f"list_has_all([{keys}], json_keys(value))"]
    for f in contract.fields:
        t = f"json_type(value, '$.{f.name}')"
        text = f"json_extract_string(value, '$.{f.name}')"
        num = f"CAST(json_extract(value, '$.{f.name}') AS DOUBLE)"
        want = _NUMBER_TYPES if f.kind == "number" else f"({_JSON_TYPE[f.kind]})"
        if f.required:
            parts.append(f"coalesce({t}, 'NULL') <> 'NULL' AND {t} IN {want}")
        elif f.nullable:
            parts.append(f"coalesce({t}, 'NULL') IN ('NULL', {want[1:-1]})")
        else:
            parts.append(f"({t} IS NULL OR {t} IN {want})")
        if f.non_empty:
            parts.append(f"coalesce(length({text}) > 0, true)")
        if f.pattern:
            parts.append(f"coalesce(regexp_full_match({text}, '[A-Z0-9.-]+'), true)")
        if f.enum:
            allowed = ", ".join(f"'{e}'" for e in f.enum)
            parts.append(f"coalesce({text} IN ({allowed}), true)")
        if f.kind == "number":
            rng = [f"isfinite({num})"]
            if f.minimum is not None:
                rng.append(f"{num} >= {f.minimum}")
            if f.maximum is not None:
                rng.append(f"{num} <= {f.maximum}")
            parts.append(f"coalesce({t} NOT IN {_NUMBER_TYPES} OR ({' AND '.join(rng)}), true)")
        if f.kind == "time":
            parts.append(f"coalesce({t} <> 'VARCHAR' OR {_utc_time(text)} IS NOT NULL, true)")
    return "coalesce(" + "\n  AND ".join(parts) + ", false)"


def _contract_columns(contract, defaults: dict[str, str] | None = None) -> str:
    defaults = defaults or {}
    cols = []
    for f in contract.fields:
        text = f"json_extract_string(value, '$.{f.name}')"
        if f.kind == "string":
            expr = text
        elif f.kind == "time":
            expr = _utc_time(text)
        elif f.kind == "number":
            expr = f"CASE WHEN json_type(value, '$.{f.name}') <> 'NULL' THEN CAST(json_extract(value, '$.{f.name}') AS DOUBLE) END"
        else:
            expr = f"CAST(json_extract(value, '$.{f.name}') AS VARCHAR)"
        if f.name in defaults:
            expr = f"coalesce({expr}, {defaults[f.name]})"
        cols.append(f"CASE WHEN valid THEN {expr} END AS {f.name}")
    return ",\n       ".join(cols)


def _validate_sql(contract, topic: str, defaults: dict[str, str] | None = None) -> str:
    return f"""
WITH src AS (SELECT msg_offset, CASE WHEN json_valid(value) THEN value END AS value
             FROM trading_messages WHERE topic = '{topic}'),
m AS (SELECT msg_offset, value, {_contract_valid(contract)} AS valid FROM src)
SELECT msg_offset, valid,
       {_contract_columns(contract, defaults)}
FROM m
"""


def _contracts():
    from marketlake.operators import contracts

    return contracts


VALIDATE_SIGNALS_SQL = _validate_sql(_contracts().SIGNAL, "market.signals", {"features": "'{}'"})
VALIDATE_ORDERS_SQL = _validate_sql(_contracts().ORDER, "market.orders", {"strategy": "''"})
VALIDATE_TRADES_SQL = _validate_sql(_contracts().TRADE, "market.trades")
VALIDATE_POSITIONS_SQL = _validate_sql(_contracts().POSITION, "market.positions")

LATEST_POSITIONS_SQL = f"""
WITH v AS ({VALIDATE_POSITIONS_SQL})
SELECT symbol, quantity, average_entry_price, current_price, unrealized_pnl, updated_at, msg_offset
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY updated_at DESC, msg_offset DESC) AS rn
      FROM v WHERE valid) r
WHERE rn = 1
"""

SINK_CANDLE_TOPICS_SQL = f"""
WITH src AS (SELECT msg_offset, topic, CASE WHEN json_valid(value) THEN value END AS value FROM candle_messages),
m AS (SELECT msg_offset, topic, value, {_contract_valid(_contracts().CANDLE)} AS valid FROM src)
SELECT msg_offset,
       CASE topic WHEN 'market.candles.calculated' THEN 'calculated' WHEN 'market.candles.reconciled' THEN 'reconciled'
                  ELSE 'raw' END AS zone,
       valid,
       {_contract_columns(_contracts().CANDLE)}
FROM m
"""


def _contract_labels(contract) -> str:
    """SQL list of the labels of every rule a message ``value`` breaks (sorted)."""
    keys = ", ".join(f"'{f.name}'" for f in contract.fields)
    rules = []
    for f in contract.fields:
        t = f"json_type(value, '$.{f.name}')"
        text = f"json_extract_string(value, '$.{f.name}')"
        num = f"CAST(json_extract(value, '$.{f.name}') AS DOUBLE)"
        want = _NUMBER_TYPES if f.kind == "number" else f"({_JSON_TYPE[f.kind]})"
        absent = f"coalesce({t}, 'NULL') = 'NULL'"
        if f.required:
            rules.append(f"CASE WHEN {absent} THEN 'missing:{f.name}' END")
        elif not f.nullable:
            rules.append(f"CASE WHEN {t} = 'NULL' THEN 'type:{f.name}' END")
        rules.append(f"CASE WHEN NOT {absent} AND {t} NOT IN {want} THEN 'type:{f.name}' END")
        is_text = f"{t} = 'VARCHAR'"
        if f.non_empty:
            rules.append(f"CASE WHEN {is_text} AND length({text}) = 0 THEN 'empty:{f.name}' END")
        if f.pattern:
            rules.append(f"CASE WHEN {is_text} AND NOT regexp_full_match({text}, '[A-Z0-9.-]+') "
                         f"THEN 'pattern:{f.name}' END")
        if f.enum:
            allowed = ", ".join(f"'{e}'" for e in f.enum)
            rules.append(f"CASE WHEN {is_text} AND {text} NOT IN ({allowed}) THEN 'enum:{f.name}' END")
        if f.kind == "number":
            bad = [f"NOT isfinite({num})"]
            if f.minimum is not None:
                bad.append(f"{num} < {f.minimum}")
            if f.maximum is not None:
                bad.append(f"{num} > {f.maximum}")
            rules.append(f"CASE WHEN {t} IN {_NUMBER_TYPES} AND ({' OR '.join(bad)}) THEN 'range:{f.name}' END")
        if f.kind == "time":
            rules.append(f"CASE WHEN {is_text} AND {_utc_time(text)} IS NULL THEN 'time:{f.name}' END")
    unknown = (f"list_transform(list_filter(json_keys(value), lambda k: NOT list_contains([{keys}], k)), "
               f"lambda k: 'unknown_key:' || k)")
    found = f"list_sort(list_concat(list_filter([{', '.join(rules)}], lambda x: x IS NOT NULL), {unknown}))"
    return f"CASE WHEN value IS NULL OR json_type(value) <> 'OBJECT' THEN ['malformed'] ELSE {found} END"


def _checked_messages_sql() -> str:
    c = _contracts()
    routed = ", ".join(f"'{t}'" for t in c.TOPIC_ENTITY)
    parts = []
    for entity, contract in c.CONTRACTS.items():
        topics = [t for t, e in c.TOPIC_ENTITY.items() if e == entity]
        where = (f"topic NOT IN ({routed})" if entity == "candle"
                 else "topic IN (" + ", ".join(f"'{t}'" for t in topics) + ")")
        parts.append(f"SELECT msg_offset, topic, msg_timestamp, raw, '{entity}' AS entity, "
                     f"{_contract_labels(contract)} AS violations FROM src WHERE {where}")
    src = ("src AS (SELECT msg_offset, topic, msg_timestamp, value AS raw, "
           "CASE WHEN json_valid(value) THEN value END AS value FROM ("
           "SELECT msg_offset, topic, value, msg_timestamp FROM tick_messages UNION ALL "
           "SELECT msg_offset, topic, value, msg_timestamp FROM candle_messages UNION ALL "
           "SELECT msg_offset, topic, value, msg_timestamp FROM trading_messages) u)")
    return f"WITH {src},\nchecked AS (\n" + "\nUNION ALL\n".join(parts) + ")"


CONTRACT_VIOLATIONS_SQL = _checked_messages_sql() + """
SELECT msg_offset, topic, entity, violations FROM checked
"""

REJECT_RATES_SQL = _checked_messages_sql() + """,
d AS (SELECT *, CAST(timezone('UTC', msg_timestamp) AS DATE) AS day,
             row_number() OVER (PARTITION BY topic, raw ORDER BY msg_offset) > 1 AS repeat FROM checked)
SELECT topic, day, count(*) AS messages, count_if(len(violations) > 0) AS rejected, count_if(repeat) AS repeated,
       count_if(len(violations) > 0) / count(*) AS reject_rate
FROM d GROUP BY topic, day
"""


def _over(sql: str, bars: str) -> str:
    """The same per-bar statement over another set of bars (in place of the preferred candles)."""
    return sql.replace(PREFER_SOURCE_SQL, bars)


CONTEXT_ASOF_FEATURES_SQL = f"""
WITH p AS ({PREFER_SOURCE_SQL}),
c AS (SELECT symbol, interval, timestamp, (close - c1) / c1 AS ret
      FROM (SELECT *, lag(close) OVER (PARTITION BY symbol, interval ORDER BY timestamp) AS c1
            FROM p WHERE symbol IN ('SPY', 'QQQ')) x
      WHERE c1 > 0),
spy AS (SELECT interval, timestamp, ret FROM c WHERE symbol = 'SPY'),
qqq AS (SELECT interval, timestamp, ret FROM c WHERE symbol = 'QQQ'),
n AS (SELECT symbol, interval, timestamp,
             count(*) OVER (PARTITION BY symbol, interval ORDER BY timestamp
                            ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS n FROM p)
SELECT n.symbol, n.interval, n.timestamp,
       CASE WHEN n.n >= 2 THEN s.ret END AS context_spy_return_1,
       CASE WHEN n.n >= 2 THEN q.ret END AS context_qqq_return_1
FROM n ASOF LEFT JOIN spy s ON n.interval = s.interval AND n.timestamp >= s.timestamp
       ASOF LEFT JOIN qqq q ON n.interval = q.interval AND n.timestamp >= q.timestamp
"""

_BAR_FEATURE_SQLS = ("BAR_RETURNS_SQL", "BAR_SHAPE_SQL", "EMA_SERIES_SQL", "RSI_SERIES_SQL", "ATR_SERIES_SQL",
                     "ROLLING_VOLATILITY_SQL", "RELATIVE_VOLUME_SERIES_SQL", "VWAP_SERIES_SQL")
_BAR_FEATURES = ("return_1", "return_5", "log_return_1", "candle_body", "upper_wick", "lower_wick", "ema_9",
                 "ema_21", "rsi_14", "atr_14", "rolling_std_10", "relative_volume", "vwap")


def _wide_features(bars: str) -> str:
    """All thirteen bar features per bar of ``bars``, one column each."""
    parts = [f"({_over(globals()[name], bars)}) f{i}" for i, name in enumerate(_BAR_FEATURE_SQLS)]
    joined = parts[0] + "".join(f"\n  JOIN {p} USING (symbol, interval, timestamp)" for p in parts[1:])
    return f"SELECT * FROM {joined}"


FEATURE_HISTORY_SQL = f"""
WITH wide AS ({_wide_features(PREFER_SOURCE_SQL)}),
ctx AS ({CONTEXT_ASOF_FEATURES_SQL}),
allf AS (SELECT * FROM wide LEFT JOIN ctx USING (symbol, interval, timestamp))
SELECT symbol, interval, timestamp, feature_name, feature_value
FROM (UNPIVOT allf ON {", ".join(_BAR_FEATURES)}, context_spy_return_1, context_qqq_return_1
      INTO NAME feature_name VALUE feature_value)
"""

_PREFERRED_1M = PREFER_SOURCE_SQL.replace("FROM candle_log) v", "FROM candle_log WHERE interval = '1m') v")
_NEWEST_50_ACTIVE = f"""
SELECT * FROM (
  SELECT p.*, row_number() OVER (PARTITION BY symbol, interval ORDER BY timestamp DESC) AS recent
  FROM ({_PREFERRED_1M}) p
  WHERE symbol IN (SELECT upper(trim(symbol)) FROM instruments WHERE active)) x
WHERE recent <= 50
"""

GENERATE_FEATURES_SQL = f"""
WITH wide AS ({_wide_features(_NEWEST_50_ACTIVE)}),
loaded AS (SELECT symbol, interval, max(timestamp) AS newest, count(*) AS n FROM ({_NEWEST_50_ACTIVE}) b
           GROUP BY ALL HAVING count(*) >= 2),
snap AS (SELECT w.* FROM wide w JOIN loaded l ON w.symbol = l.symbol AND w.interval = l.interval
                                           AND w.timestamp = l.newest),
own AS (SELECT symbol, timestamp, interval, feature_name, feature_value
        FROM (UNPIVOT snap ON {", ".join(_BAR_FEATURES)} INTO NAME feature_name VALUE feature_value)),
ctx AS ({_over(MARKET_CONTEXT_SQL, _PREFERRED_1M)}),
ctx_rows AS (SELECT l.symbol, l.newest AS timestamp, l.interval, c.feature_name, c.feature_value
             FROM loaded l JOIN ctx c ON l.interval = c.interval)
SELECT *, (SELECT max(created_at) FROM candle_log) AS computed_at
FROM (SELECT * FROM own UNION ALL SELECT * FROM ctx_rows) r
"""

RECONCILE_WINDOW_SQL = _PAIRS.replace(
    f"v AS ({VISIBLE_CANDLES_SQL}),",
    f"""v AS (SELECT x.* FROM ({VISIBLE_CANDLES_SQL}) x,
            (SELECT CAST(max(CAST(timezone('UTC', timestamp) AS DATE)) AS TIMESTAMP) AS day FROM candle_log) d
          WHERE x.interval IN ('1m', '5m') AND timezone('UTC', x.timestamp) >= d.day
            AND timezone('UTC', x.timestamp) < d.day + INTERVAL 1 DAY),""") + """
SELECT event_id, symbol, interval, timestamp, open, high, low, close, volume, 'reconciled' AS source,
       (SELECT max(created_at) FROM candle_log) AS created_at, reconciliation_status
FROM marked WHERE emitted
"""

HEALTH_VERDICT_SQL = f"""
WITH o AS (SELECT CAST(count(*) AS DOUBLE) AS v FROM ({OHLC_VIOLATION_ROWS_SQL}) a),
c AS (SELECT sum(reconciled) / sum(official) AS v FROM ({SESSION_COVERAGE_SQL}) b),
g AS (SELECT max(max_gap_seconds) AS v FROM ({TICK_FRESHNESS_SQL}) t),
p AS (SELECT v FROM (WITH {_STORED_TICKS}
      SELECT quantile_cont((epoch_us(ingestion_timestamp) - epoch_us(timestamp)) / 1e6, 0.95) AS v FROM stored) q),
checks AS (
  SELECT 'ohlc_violations' AS "check", v AS value, CAST(0.0 AS DOUBLE) AS target, coalesce(v <= 0.0, false) AS passed FROM o
  UNION ALL SELECT 'reconciled_coverage', v, CAST(0.99 AS DOUBLE), coalesce(v >= 0.99, false) FROM c
  UNION ALL SELECT 'max_tick_gap_seconds', v, CAST(120.0 AS DOUBLE), coalesce(v <= 120.0, false) FROM g
  UNION ALL SELECT 'ingestion_p95_seconds', v, CAST(5.0 AS DOUBLE), coalesce(v <= 5.0, false) FROM p)
SELECT * FROM checks
UNION ALL SELECT 'all', CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), bool_and(passed) FROM checks
"""

RESTART_CANDLE_STREAM_SQL = STREAM_CANDLES_SQL

FEATURE_VECTOR_SQL = """
WITH newest AS (SELECT symbol, interval, max(timestamp) AS ts FROM feature_log GROUP BY ALL),
best AS (
  SELECT f.symbol, f.interval, f.timestamp, f.feature_name,
         arg_max(f.feature_value, (f.computed_at, f.feature_value)) AS v
  FROM feature_log f JOIN newest n ON f.symbol = n.symbol AND f.interval = n.interval AND f.timestamp = n.ts
  GROUP BY ALL)
SELECT symbol, interval, timestamp, map_from_entries(list((feature_name, v))) AS features
FROM best GROUP BY ALL
"""

RECONCILE_WINDOW_REPORT_SQL = RECONCILE_WINDOW_SQL.rsplit("\nSELECT event_id, symbol, interval, timestamp", 1)[0] + """,
c AS (SELECT count_if(emitted AND reconciliation_status = 'matched') AS matched,
             count_if(emitted AND reconciliation_status = 'corrected') AS corrected,
             count_if(emitted AND reconciliation_status = 'raw_only') AS raw_only,
             count_if(emitted AND reconciliation_status = 'calculated_only') AS calculated_only,
             count_if(NOT emitted) AS missing, count_if(reconciliation_status <> 'calculated_only') AS official
      FROM marked)
SELECT * EXCLUDE (official), CASE WHEN official > 0 THEN (official - raw_only) / official END AS coverage
FROM c
"""

DEDUPE_COUNTS_SQL = DEDUPE_TICK_STREAM_SQL.split("\nSELECT min(msg_offset)")[0] + """,
g AS (SELECT count(*) AS n, count_if(wm IS NOT NULL AND ts < wm) AS late_n
      FROM ticks JOIN w USING (batch)
      GROUP BY event_id, symbol, ts, ingestion_timestamp, price, volume, bid, ask, source)
SELECT sum(n) AS ticks, sum(late_n) AS dropped_late, sum(greatest(n - late_n - 1, 0)) AS dropped_repeats FROM g
"""
