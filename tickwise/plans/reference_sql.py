"""Reference SQL (DuckDB dialect) for the batch jobs, used by the tests as an
independent statement of what each job returns.

The tables are registered as views under their own names.  ``VALID_QUOTES``
restates quote decoding and the raw-table rules in SQL: DuckDB's JSON reader
is more lenient than the decoder (it takes bare NaN/Infinity, trailing
commas and repeated keys), so those cases are refused explicitly.
"""

# Quote messages that decode and pass the raw table's rules, one row per delivery.
VALID_QUOTES = r"""
msgs AS (
  SELECT src_partition, src_offset, arrival_ts, value
  FROM topic_log
  WHERE topic = 'stock-raw-data'
    AND json_valid(value)
    AND NOT regexp_matches(value, '[:,\[]\s*-?(NaN|Infinity)\s*[,}\]]')
    AND NOT regexp_matches(value, ',\s*[}\]]')
),
objs AS (
  SELECT * FROM msgs
  WHERE json_type(value) = 'OBJECT'
    AND len(json_keys(value)) = len(list_distinct(json_keys(value)))
    AND len(list_filter(json_keys(value), lambda k: k NOT IN
        ('symbol','timestamp','open','high','low','close','volume','dataType','avgPrice','totalVolume'))) = 0
    AND coalesce(json_type(value, '$.symbol'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(value, '$.timestamp'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(value, '$.dataType'), 'NULL') IN ('NULL', 'VARCHAR')
),
typed AS (
  SELECT src_partition, src_offset, arrival_ts, value,
         json_extract_string(value, '$.symbol') AS symbol,
         json_extract_string(value, '$.timestamp') AS "timestamp",
         json_extract_string(value, '$.dataType') AS data_type,
         list_transform(['open','high','low','close','volume'], lambda f: struct_pack(
            t := coalesce(json_type(value, '$.' || f), 'NULL'),
            s := json_extract_string(value, '$.' || f))) AS nums
  FROM objs
),
numbers AS (
  SELECT *,
    list_transform(nums, lambda n: CASE
        WHEN n.t = 'NULL' THEN 0.0
        WHEN n.t IN ('UBIGINT','BIGINT','DOUBLE') THEN TRY_CAST(n.s AS DOUBLE)
        WHEN n.t = 'VARCHAR' AND regexp_matches(n.s, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
          THEN TRY_CAST(n.s AS DOUBLE)
        ELSE NULL END) AS d
  FROM typed
),
decoded AS (
  SELECT src_partition, src_offset, arrival_ts, value, symbol, "timestamp", data_type,
         d[1] AS "open", d[2] AS high, d[3] AS low, d[4] AS "close",
         CASE WHEN nums[5].t = 'NULL' THEN 0
              WHEN regexp_matches(nums[5].s, '^[+-]?[0-9]+$') THEN TRY_CAST(nums[5].s AS BIGINT)
              ELSE TRY_CAST(trunc(d[5]) AS BIGINT) END AS volume
  FROM numbers
  WHERE list_bool_and(list_transform(d, lambda x: x IS NOT NULL AND isfinite(x)))
),
quotes AS (
  SELECT * FROM decoded
  WHERE volume IS NOT NULL
    AND symbol IS NOT NULL AND length(symbol) BETWEEN 1 AND 10
    AND "timestamp" IS NOT NULL
    AND data_type IS NOT NULL AND length(data_type) <= 20
)
"""

WINDOWS = r"""
windows AS (
  SELECT symbol, time_bucket(INTERVAL 10 MINUTE, arrival_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
         arg_min("timestamp", (arrival_ts, src_partition, src_offset)) AS "timestamp",
         avg("close") AS avg_price, CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS quotes
  FROM quotes GROUP BY 1, 2
)
"""

# Per symbol and arrival window, first-arrival label, mean close, total volume; one row per label.
SYMBOL_WINDOW_SUMMARY = "WITH " + VALID_QUOTES + "," + WINDOWS + r"""
SELECT symbol, "timestamp", '10m' AS window_size, avg_price, total_volume
FROM windows
QUALIFY row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY window_start DESC) = 1
"""

# Every arrival window keyed by its start.
WINDOW_METRICS = "WITH " + VALID_QUOTES + "," + WINDOWS + r"""
SELECT symbol, window_start, '10m' AS window_size, "timestamp", avg_price, total_volume FROM windows
"""

# Per symbol and arrival window, the first-arrival label and the mean close.
WINDOW_AVG_PRICE = "WITH " + VALID_QUOTES + "," + WINDOWS + r"""
SELECT symbol, window_start, "timestamp", avg_price FROM windows
"""

# Per symbol and arrival window, the first-arrival label and the 64-bit volume sum.
WINDOW_TOTAL_VOLUME = "WITH " + VALID_QUOTES + "," + WINDOWS + r"""
SELECT symbol, window_start, "timestamp", total_volume FROM windows
"""

# Per symbol and arrival window, the timestamp text of the first arrival.
WINDOW_FIRST_LABEL = "WITH " + VALID_QUOTES + "," + WINDOWS + r"""
SELECT symbol, window_start, "timestamp" FROM windows
"""

# Windows whose volume does not fit 32 bits, with the wrapped value.
VOLUME_OVERFLOW_WINDOWS = "WITH " + VALID_QUOTES + "," + WINDOWS + r"""
SELECT symbol, window_start, "timestamp", total_volume,
       CAST(CASE WHEN total_volume % 4294967296 < 0 THEN total_volume % 4294967296 + 4294967296
                 ELSE total_volume % 4294967296 END
            - CASE WHEN (CASE WHEN total_volume % 4294967296 < 0 THEN total_volume % 4294967296 + 4294967296
                              ELSE total_volume % 4294967296 END) >= 2147483648 THEN 4294967296 ELSE 0 END AS INTEGER)
         AS wrapped_volume
FROM windows WHERE total_volume NOT BETWEEN -2147483648 AND 2147483647
"""

# The last-arriving valid quote per (symbol, timestamp).
LATEST_PER_KEY = "WITH " + VALID_QUOTES + r"""
SELECT symbol, "timestamp",
       arg_max("open", (arrival_ts, src_partition, src_offset)) AS "open",
       arg_max(high, (arrival_ts, src_partition, src_offset)) AS high,
       arg_max(low, (arrival_ts, src_partition, src_offset)) AS low,
       arg_max("close", (arrival_ts, src_partition, src_offset)) AS "close",
       arg_max(volume, (arrival_ts, src_partition, src_offset)) AS volume,
       arg_max(data_type, (arrival_ts, src_partition, src_offset)) AS data_type,
       max(arrival_ts) AS arrival_ts,
       arg_max(src_partition, (arrival_ts, src_partition, src_offset)) AS src_partition,
       arg_max(src_offset, (arrival_ts, src_partition, src_offset)) AS src_offset
FROM quotes GROUP BY 1, 2
"""

# Each symbol's most recently arrived valid quote.
LATEST_QUOTE_PER_SYMBOL = "WITH " + VALID_QUOTES + r"""
SELECT symbol,
       arg_max("timestamp", (arrival_ts, src_partition, src_offset)) AS "timestamp",
       arg_max("close", (arrival_ts, src_partition, src_offset)) AS "close",
       arg_max(volume, (arrival_ts, src_partition, src_offset)) AS volume,
       max(arrival_ts) AS arrival_ts
FROM quotes GROUP BY 1
"""

# Per symbol and UTC arrival day: deliveries, mean close, volume, last close.
DAILY_SYMBOL_ACTIVITY = "WITH " + VALID_QUOTES + r"""
SELECT symbol, CAST(timezone('UTC', arrival_ts) AS DATE) AS arrival_day, count(*) AS deliveries,
       avg("close") AS avg_close, CAST(sum(volume) AS BIGINT) AS total_volume,
       arg_max("close", (arrival_ts, src_partition, src_offset)) AS last_close
FROM quotes GROUP BY 1, 2
"""

# Per topic and partition: message count, offset and arrival ranges, gaps.
PARTITION_OFFSETS = r"""
SELECT topic, src_partition, count(*) AS messages, min(src_offset) AS min_offset, max(src_offset) AS max_offset,
       min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival,
       max(src_offset) - min(src_offset) + 1 - count(*) AS gaps
FROM topic_log GROUP BY 1, 2
"""

# Per symbol: deliveries, distinct message texts, distinct timestamp texts.
DUPLICATE_DELIVERY_REPORT = "WITH " + VALID_QUOTES + r"""
SELECT symbol, count(*) AS deliveries, count(DISTINCT value) AS distinct_values,
       count(DISTINCT "timestamp") AS distinct_keys
FROM quotes GROUP BY 1
"""

# Per symbol listed or quoted: listing, activity and arrival range.
SYMBOL_COVERAGE = "WITH " + VALID_QUOTES + r""",
activity AS (SELECT symbol, count(*) AS deliveries, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
             FROM quotes GROUP BY 1)
SELECT coalesce(w.symbol, a.symbol) AS symbol, w.symbol IS NOT NULL AS on_watchlist, w.active,
       coalesce(a.deliveries, 0) AS deliveries, a.first_arrival, a.last_arrival
FROM watchlist w FULL OUTER JOIN activity a ON w.symbol = a.symbol
"""

# The stored raw table against the last-arriving quote per key in the log.
RAW_TABLE_RECONCILE = "WITH " + VALID_QUOTES + r""",
lk AS (
  SELECT symbol, "timestamp",
         arg_max("open", (arrival_ts, src_partition, src_offset)) AS o,
         arg_max(high, (arrival_ts, src_partition, src_offset)) AS h,
         arg_max(low, (arrival_ts, src_partition, src_offset)) AS l,
         arg_max("close", (arrival_ts, src_partition, src_offset)) AS c,
         arg_max(volume, (arrival_ts, src_partition, src_offset)) AS v,
         arg_max(data_type, (arrival_ts, src_partition, src_offset)) AS dt
  FROM quotes GROUP BY 1, 2)
SELECT coalesce(s.symbol, lk.symbol) AS symbol, coalesce(s."timestamp", lk."timestamp") AS "timestamp",
       s.close_price AS stored_close, s.volume AS stored_volume, lk.c AS log_close, lk.v AS log_volume,
       CASE WHEN lk.symbol IS NULL THEN 'only_stored' WHEN s.symbol IS NULL THEN 'only_log'
            WHEN s.open_price = lk.o AND s.high_price = lk.h AND s.low_price = lk.l AND s.close_price = lk.c
                 AND s.volume = lk.v AND s.data_type = lk.dt THEN 'same' ELSE 'changed' END AS status
FROM stock_raw_data s FULL OUTER JOIN lk ON s.symbol = lk.symbol AND s."timestamp" = lk."timestamp"
"""

# Per UTC arrival day of quote messages: arrived, accepted, rejected.
REJECT_SUMMARY = "WITH " + VALID_QUOTES + r""",
days AS (SELECT CAST(timezone('UTC', arrival_ts) AS DATE) AS arrival_day, count(*) AS messages
         FROM topic_log WHERE topic = 'stock-raw-data' GROUP BY 1),
ok AS (SELECT CAST(timezone('UTC', arrival_ts) AS DATE) AS arrival_day, count(*) AS accepted FROM quotes GROUP BY 1)
SELECT d.arrival_day, d.messages, coalesce(ok.accepted, 0) AS accepted, d.messages - coalesce(ok.accepted, 0) AS rejected
FROM days d LEFT JOIN ok USING (arrival_day)
"""

# Newest stored value per symbol and indicator type.
INDICATOR_LATEST_PER_SYMBOL = r"""
SELECT symbol, indicator_type, max("timestamp") AS "timestamp",
       arg_max(value, "timestamp") AS value, arg_max(id, "timestamp") AS id
FROM stock_indicators GROUP BY 1, 2
"""

# Stored analytics against window results recomputed from the log.
ANALYTICS_RECONCILE = "WITH " + VALID_QUOTES + "," + WINDOWS + r""",
fresh AS (
  SELECT symbol, "timestamp", '10m' AS window_size, avg_price, total_volume FROM windows
  QUALIFY row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY window_start DESC) = 1)
SELECT coalesce(s.symbol, n.symbol) AS symbol, coalesce(s."timestamp", n."timestamp") AS "timestamp",
       coalesce(s.window_size, n.window_size) AS window_size,
       s.avg_price AS stored_avg_price, s.total_volume AS stored_total_volume,
       n.avg_price AS new_avg_price, n.total_volume AS new_total_volume,
       CASE WHEN n.symbol IS NULL THEN 'only_stored' WHEN s.symbol IS NULL THEN 'only_new'
            WHEN s.total_volume = n.total_volume
                 AND abs(s.avg_price - n.avg_price) <= 1e-9 * greatest(abs(s.avg_price), abs(n.avg_price))
            THEN 'same' ELSE 'changed' END AS status
FROM stock_analytics s FULL OUTER JOIN fresh n
  ON s.symbol = n.symbol AND s."timestamp" = n."timestamp" AND s.window_size = n.window_size
"""


def _instant(col: str) -> str:
    """SQL for a quote timestamp's instant: the exact spellings the jobs
    accept, calendar-checked, no offset meaning UTC; NULL otherwise."""
    local = f"replace(substr({col}, 1, 19), 'T', ' ')"
    return rf"""(CASE WHEN regexp_matches({col},
        '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,9}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?$')
      AND strftime(try_strptime({local}, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = {local}
    THEN CAST(try_strptime(
      CASE WHEN regexp_matches({col}, '[+-][0-9]{{2}}:[0-9]{{2}}$') THEN replace({col}, 'T', ' ')
           ELSE regexp_replace(replace({col}, 'T', ' '), 'Z$', '') || '+00:00' END,
      ['%Y-%m-%d %H:%M:%S%z', '%Y-%m-%d %H:%M:%S.%f%z', '%Y-%m-%d %H:%M:%S.%n%z']) AS TIMESTAMPTZ) END)"""


TIMED = r""",
timed AS (SELECT * FROM (SELECT *, """ + _instant('"timestamp"') + r""" AS instant FROM quotes) WHERE instant IS NOT NULL)
"""

LATEST_KEYS = r""",
lk AS (
  SELECT symbol, "timestamp",
         arg_max("open", (arrival_ts, src_partition, src_offset)) AS "open",
         arg_max(high, (arrival_ts, src_partition, src_offset)) AS high,
         arg_max(low, (arrival_ts, src_partition, src_offset)) AS low,
         arg_max("close", (arrival_ts, src_partition, src_offset)) AS "close",
         arg_max(volume, (arrival_ts, src_partition, src_offset)) AS volume,
         arg_max(data_type, (arrival_ts, src_partition, src_offset)) AS data_type,
         max((arrival_ts, src_partition, src_offset)) AS pos
  FROM quotes GROUP BY 1, 2)
"""

SUMMARY_CTE = r""",
summary AS (
  SELECT symbol, "timestamp", '10m' AS window_size, avg_price, total_volume FROM windows
  QUALIFY row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY window_start DESC) = 1)
"""

# Each valid quote with its epoch-aligned 10-minute arrival window.
TUMBLING_WINDOW = "WITH " + VALID_QUOTES + r"""
SELECT src_partition, src_offset, symbol,
       time_bucket(INTERVAL 10 MINUTE, arrival_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       time_bucket(INTERVAL 10 MINUTE, arrival_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 10 MINUTE AS window_end
FROM quotes
"""

# Per arrival window: label, smallest timestamp text, and whether a later window reuses the label.
WINDOW_LABEL_AUDIT = "WITH " + VALID_QUOTES + r""",
w AS (
  SELECT symbol, time_bucket(INTERVAL 10 MINUTE, arrival_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
         arg_min("timestamp", (arrival_ts, src_partition, src_offset)) AS "timestamp",
         min("timestamp") AS min_timestamp
  FROM quotes GROUP BY 1, 2)
SELECT symbol, window_start, "timestamp", min_timestamp, "timestamp" = min_timestamp AS label_is_min,
       max(window_start) OVER (PARTITION BY symbol, "timestamp") > window_start AS superseded
FROM w
"""

# The label-keyed window summary of active watchlist symbols.
WATCHLIST_WINDOW_SUMMARY = "WITH " + VALID_QUOTES + "," + WINDOWS + SUMMARY_CTE + r"""
SELECT * FROM summary WHERE symbol IN (SELECT symbol FROM watchlist WHERE active)
"""

# Accepted quote messages of active watchlist symbols.
SYMBOL_WATCHLIST = "WITH " + VALID_QUOTES + r"""
SELECT src_partition, src_offset, symbol, "timestamp", "close", volume
FROM decoded WHERE volume IS NOT NULL AND symbol IN (SELECT symbol FROM watchlist WHERE active)
"""

# The label-keyed analytics rows derived from every window.
ANALYTICS_LABEL_RESOLVE = "WITH " + VALID_QUOTES + "," + WINDOWS + SUMMARY_CTE + r"""
SELECT * FROM summary
"""

# stock_analytics after applying the window averages.
AVG_PRICE_UPSERT = "WITH " + VALID_QUOTES + "," + WINDOWS + SUMMARY_CTE + r"""
SELECT coalesce(s.symbol, a.symbol) AS symbol, coalesce(s."timestamp", a."timestamp") AS "timestamp",
       coalesce(s.window_size, a.window_size) AS window_size,
       CASE WHEN s.symbol IS NOT NULL THEN s.avg_price ELSE a.avg_price END AS avg_price,
       CASE WHEN a.symbol IS NOT NULL THEN a.total_volume ELSE 0 END AS total_volume
FROM stock_analytics a FULL OUTER JOIN summary s
  ON a.symbol = s.symbol AND a."timestamp" = s."timestamp" AND a.window_size = s.window_size
"""

# stock_analytics after applying the window volumes.
VOLUME_UPSERT = "WITH " + VALID_QUOTES + "," + WINDOWS + SUMMARY_CTE + r"""
SELECT coalesce(s.symbol, a.symbol) AS symbol, coalesce(s."timestamp", a."timestamp") AS "timestamp",
       coalesce(s.window_size, a.window_size) AS window_size,
       CASE WHEN a.symbol IS NOT NULL THEN a.avg_price ELSE 0 END AS avg_price,
       CASE WHEN s.symbol IS NOT NULL THEN s.total_volume ELSE a.total_volume END AS total_volume
FROM stock_analytics a FULL OUTER JOIN summary s
  ON a.symbol = s.symbol AND a."timestamp" = s."timestamp" AND a.window_size = s.window_size
"""

# stock_analytics after applying both metrics.
ANALYTICS_MERGE = "WITH " + VALID_QUOTES + "," + WINDOWS + SUMMARY_CTE + r"""
SELECT coalesce(s.symbol, a.symbol) AS symbol, coalesce(s."timestamp", a."timestamp") AS "timestamp",
       coalesce(s.window_size, a.window_size) AS window_size,
       coalesce(s.avg_price, a.avg_price, 0) AS avg_price, coalesce(s.total_volume, a.total_volume, 0) AS total_volume
FROM stock_analytics a FULL OUTER JOIN summary s
  ON a.symbol = s.symbol AND a."timestamp" = s."timestamp" AND a.window_size = s.window_size
"""

# stock_raw_data after upserting the last-arriving valid quote per key.
RAW_QUOTE_UPSERT = "WITH " + VALID_QUOTES + LATEST_KEYS + r"""
SELECT coalesce(lk.symbol, r.symbol) AS symbol, coalesce(lk."timestamp", r."timestamp") AS "timestamp",
       CASE WHEN lk.symbol IS NOT NULL THEN lk."open" ELSE r.open_price END AS open_price,
       CASE WHEN lk.symbol IS NOT NULL THEN lk.high ELSE r.high_price END AS high_price,
       CASE WHEN lk.symbol IS NOT NULL THEN lk.low ELSE r.low_price END AS low_price,
       CASE WHEN lk.symbol IS NOT NULL THEN lk."close" ELSE r.close_price END AS close_price,
       CASE WHEN lk.symbol IS NOT NULL THEN lk.volume ELSE r.volume END AS volume,
       CASE WHEN lk.symbol IS NOT NULL THEN lk.data_type ELSE r.data_type END AS data_type
FROM stock_raw_data r FULL OUTER JOIN lk ON r.symbol = lk.symbol AND r."timestamp" = lk."timestamp"
"""

# Per symbol and 10-minute window of the quote's own time: count, mean close, volume.
EVENT_TIME_WINDOW_SUMMARY = "WITH " + VALID_QUOTES + TIMED + r"""
SELECT symbol, time_bucket(INTERVAL 10 MINUTE, instant, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       '10m' AS window_size, count(*) AS quotes, avg("close") AS avg_price, CAST(sum(volume) AS BIGINT) AS total_volume
FROM timed GROUP BY 1, 2
"""

DAILY = r""",
daily AS (
  SELECT symbol, CAST(timezone('UTC', instant) AS DATE) AS day,
         arg_max("close", (instant, arrival_ts, src_partition, src_offset)) AS "close"
  FROM timed GROUP BY 1, 2)
"""

# Last close per symbol and UTC day of the quote's own time.
DAILY_CLOSE = "WITH " + VALID_QUOTES + TIMED + DAILY + r"""
SELECT symbol, day, "close" FROM daily
"""

RSI_CTE = r""",
moves AS (
  SELECT symbol, day, row_number() OVER w - 1 AS i, "close" - lag("close") OVER w AS x
  FROM daily WINDOW w AS (PARTITION BY symbol ORDER BY day)),
r AS (
  SELECT symbol, max(day) AS day, max(i) AS i, avg(greatest(x, 0)) AS g, avg(greatest(-x, 0)) AS l
  FROM moves WHERE i BETWEEN 1 AND 14 GROUP BY symbol HAVING count(*) = 14
  UNION ALL
  SELECT m.symbol, m.day, m.i, (r.g * 13 + greatest(m.x, 0)) / 14, (r.l * 13 + greatest(-m.x, 0)) / 14
  FROM r JOIN moves m ON m.symbol = r.symbol AND m.i = r.i + 1),
rsi AS (SELECT symbol, day, 100 * g / (g + l) AS rsi FROM r WHERE g + l > 0)
"""

# Wilder 14-period RSI per symbol and day from the daily closes.
RSI = "WITH RECURSIVE " + VALID_QUOTES + TIMED + DAILY + RSI_CTE + r"""
SELECT symbol, day, rsi FROM rsi
"""

# Each symbol's RSI on its greatest day with a value.
LATEST_COMPUTED_RSI = "WITH RECURSIVE " + VALID_QUOTES + TIMED + DAILY + RSI_CTE + r"""
SELECT symbol, max(day) AS day, arg_max(rsi, day) AS rsi FROM rsi GROUP BY 1
"""

# Per symbol: parsed quotes, those later than 600 s after their own time, the worst lag.
LATE_ARRIVAL_PROFILE = "WITH " + VALID_QUOTES + TIMED + r"""
SELECT symbol, count(*) AS quotes,
       CAST(sum(CASE WHEN (epoch_us(arrival_ts) - epoch_us(instant)) / 1e6 > 600 THEN 1 ELSE 0 END) AS BIGINT) AS late_quotes,
       max((epoch_us(arrival_ts) - epoch_us(instant)) / 1e6) AS max_lag_seconds
FROM timed GROUP BY 1
"""

# Instants stored under two or more timestamp spellings of one symbol.
TIMESTAMP_SPELLING_CONFLICTS = "WITH " + VALID_QUOTES + r""",
keys AS (SELECT DISTINCT symbol, "timestamp" FROM quotes),
keyed AS (SELECT * FROM (SELECT symbol, "timestamp", """ + _instant('"timestamp"') + r""" AS instant FROM keys)
          WHERE instant IS NOT NULL)
SELECT symbol, instant, list_sort(list("timestamp")) AS spellings, CAST(count(*) AS INTEGER) AS n_spellings
FROM keyed GROUP BY 1, 2 HAVING count(*) >= 2
"""

# Daily open/high/low/close/volume per symbol over the last-arriving quote of each key.
DAILY_OHLCV_BARS = "WITH " + VALID_QUOTES + LATEST_KEYS + r""",
tk AS (SELECT * FROM (SELECT *, """ + _instant('"timestamp"') + r""" AS instant FROM lk) WHERE instant IS NOT NULL)
SELECT symbol, CAST(timezone('UTC', instant) AS DATE) AS day,
       arg_min("open", (instant, pos)) AS "open", max(high) AS high, min(low) AS low,
       arg_max("close", (instant, pos)) AS "close", CAST(sum(volume) AS BIGINT) AS volume, count(*) AS quotes
FROM tk GROUP BY 1, 2
"""

# Distinct symbols quoted per arrival window (exact).
FEED_BREADTH = "WITH " + VALID_QUOTES + r"""
SELECT time_bucket(INTERVAL 10 MINUTE, arrival_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       CAST(count(DISTINCT symbol) AS DOUBLE) AS approx_symbols
FROM quotes GROUP BY 1
"""

# Computed RSI days with no stored RSI row for the symbol and day.
INDICATOR_GAP_REPORT = "WITH RECURSIVE " + VALID_QUOTES + TIMED + DAILY + RSI_CTE + r"""
SELECT r.symbol, r.day, r.rsi AS computed_rsi
FROM rsi r
WHERE NOT EXISTS (SELECT 1 FROM stock_indicators s WHERE s.indicator_type = 'RSI' AND s.symbol = r.symbol
                  AND s."timestamp" = strftime(r.day, '%Y-%m-%d'))
"""

# Each window of the quote's own time against the mean volume at that time of day on earlier dates.
RELATIVE_VOLUME = "WITH " + VALID_QUOTES + TIMED + r""",
sums AS (
  SELECT symbol, time_bucket(INTERVAL 10 MINUTE, instant, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
         TRY_CAST(sum(volume) AS BIGINT) AS total_volume
  FROM timed GROUP BY 1, 2),
usual AS (
  SELECT a.symbol, a.window_start, any_value(a.total_volume) AS total_volume, count(b.total_volume) AS earlier_days,
         avg(b.total_volume) AS usual_volume
  FROM sums a LEFT JOIN sums b ON a.symbol = b.symbol AND b.window_start < a.window_start
    AND (epoch_us(a.window_start) - epoch_us(b.window_start)) % 86400000000 = 0
  GROUP BY 1, 2)
SELECT *, total_volume / nullif(usual_volume, 0) AS relative_volume FROM usual
"""

# Correlation of daily log returns over the days that two symbols share.
RETURN_CORRELATION = "WITH " + VALID_QUOTES + TIMED + DAILY + r""",
shared AS (
  SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, a.day, a."close" AS close_a, b."close" AS close_b
  FROM daily a JOIN daily b ON a.day = b.day AND a.symbol < b.symbol WHERE a."close" > 0 AND b."close" > 0),
steps AS (
  SELECT symbol_a, symbol_b, ln(close_a / lag(close_a) OVER w) AS ra, ln(close_b / lag(close_b) OVER w) AS rb
  FROM shared WINDOW w AS (PARTITION BY symbol_a, symbol_b ORDER BY day))
SELECT symbol_a, symbol_b, count(*) AS returns,
       CASE WHEN max(ra) - min(ra) >= 1e-9 AND max(rb) - min(rb) >= 1e-9 THEN corr(ra, rb) END AS correlation
FROM steps WHERE ra IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
"""

# The upserted raw table with one row per symbol and instant.
RAW_QUOTE_INSTANT_MERGE = "WITH " + VALID_QUOTES + LATEST_KEYS + ", merged AS (" + RAW_QUOTE_UPSERT.split(LATEST_KEYS)[1] + r"""),
dated AS (SELECT m.*, lk.pos, """ + _instant('m."timestamp"') + r""" AS quote_ts
          FROM merged m LEFT JOIN lk ON m.symbol = lk.symbol AND m."timestamp" = lk."timestamp"),
ranked AS (SELECT *, row_number() OVER (PARTITION BY symbol, quote_ts ORDER BY pos DESC NULLS LAST, "timestamp" DESC) AS place,
                  count(*) OVER (PARTITION BY symbol, quote_ts) AS merged_rows
           FROM dated WHERE quote_ts IS NOT NULL)
SELECT symbol, quote_ts, "timestamp", open_price, high_price, low_price, close_price, volume, data_type, merged_rows
FROM ranked WHERE place = 1
"""
