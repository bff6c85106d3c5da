"""DuckDB SQL equivalents of the queries in ``live``."""

from tickloom.plans.shared_sql import DECODED, bucket, indicators

_WINDOWED = f"""(
    SELECT seq, symbol, price, ts, delivery_start, {bucket("ts", 30)} AS window_start,
           window_start + INTERVAL 30 SECOND AS window_end
    FROM {DECODED} WHERE ts IS NOT NULL)"""

_KEYED_TICKS = f"(SELECT * FROM {_WINDOWED} WHERE symbol IS NOT NULL)"

_WITH_LATE_FLAG = f"""(
    SELECT *, coalesce(window_end + INTERVAL 1 MINUTE <= max(ts) OVER (
                  ORDER BY delivery_start
                  RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING), false) AS late
    FROM {_WINDOWED})"""

STREAM_WINDOW_AVERAGE = f"""
SELECT window_start, window_end, symbol, avg(price) AS avg_price FROM {_WINDOWED} GROUP BY ALL
"""

STREAM_SLIDING_AVERAGE = f"""
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, symbol,
       count(*) AS ticks, avg(price) AS avg_price
FROM (SELECT symbol, price, {bucket("ts", 10)} - to_seconds(unnest([0, 10, 20])) AS window_start
      FROM {_WINDOWED})
GROUP BY window_start, symbol
"""

STREAM_WINDOW_CHANGELOG = f"""
SELECT delivery_start, window_start, symbol, (sum(count(*)) OVER so_far)::BIGINT AS ticks,
       sum(sum(price)) OVER so_far / sum(count(price)) OVER so_far AS avg_price
FROM {_WITH_LATE_FLAG} WHERE NOT late GROUP BY delivery_start, window_start, symbol
WINDOW so_far AS (PARTITION BY window_start, symbol ORDER BY delivery_start)
"""

STREAM_LATE_TICKS = f"""
SELECT seq, symbol, price, ts, window_end, delivery_start FROM {_WITH_LATE_FLAG} WHERE late
"""

STREAM_CLOSED_WINDOWS = f"""
WITH kept AS (SELECT * FROM {_KEYED_TICKS} WHERE price > 0)
SELECT window_start, window_end, symbol, count(*) AS ticks, avg(price) AS avg_price
FROM kept WHERE window_end <= (SELECT max(ts) - INTERVAL 1 MINUTE FROM kept) GROUP BY ALL
"""

STREAM_FEED_SESSIONS = f"""
WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY symbol ORDER BY ts) + INTERVAL 60 SECOND AS opens
    FROM {_KEYED_TICKS}),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY symbol ORDER BY ts) AS stretch FROM marked)
SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS ticks, avg(price) AS avg_price
FROM numbered GROUP BY symbol, stretch
HAVING last_ts + INTERVAL 120 SECOND <= (SELECT date_trunc('millisecond', max(ts)) FROM marked)
"""

STREAM_PRICE_ALERTS = f"""
SELECT * FROM (
    SELECT symbol, date_trunc('minute', ts) AS minute_start, min(price) AS low_price,
           max(price) AS high_price, high_price / low_price - 1 AS swing
    FROM {_KEYED_TICKS} WHERE price > 0 GROUP BY 1, 2)
JOIN (SELECT symbol, count(DISTINCT watchlist_id) AS watchers FROM watchlists GROUP BY symbol)
USING (symbol) WHERE swing >= 0.005
"""

STREAM_LATEST_PRICES = f"""
SELECT symbol, seq, ts, price FROM {_KEYED_TICKS} WHERE price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, seq DESC) = 1
"""

STREAM_INDICATORS = f"""
WITH in_order AS (
    SELECT * FROM {_KEYED_TICKS}
    QUALIFY delivery_start = min(delivery_start)
                             OVER (PARTITION BY symbol ORDER BY ts DESC, seq DESC))
SELECT seq, symbol, ts, price, sma_5, volatility FROM {indicators("in_order")}
"""
