"""DuckDB SQL equivalents of the queries in ``dashboard``."""

from tickloom.plans.shared_sql import (
    NORMALIZED_TICKS,
    LATEST_200,
    LATEST_200_PER_SYMBOL,
    QUESTIONS,
    TICKS,
    bucket,
    normalize_ticks_sql,
    indicators,
)


def _last_price(symbol_expr: str) -> str:
    return f"last(price ORDER BY ts, seq) FILTER (symbol = {symbol_expr} AND isfinite(price))"


MARKET_SNAPSHOT = f"""
SELECT seq, symbol, ts, strftime(ts, '%H:%M:%S') AS time_label, price, volume,
       sma_5, price_return, volatility
FROM {indicators(normalize_ticks_sql(LATEST_200))}
"""

DASHBOARD_PRICE_CHART = (
    f"SELECT seq, symbol, ts, time_label, price, sma_5 FROM ({MARKET_SNAPSHOT})"
)

DASHBOARD_VOLUME_CHART = (
    f"SELECT seq, symbol, ts, time_label, volume FROM ({MARKET_SNAPSHOT})"
)

DASHBOARD_VOLATILITY_CHART = f"""
SELECT seq, symbol, ts, time_label, volatility FROM ({MARKET_SNAPSHOT})
"""

DASHBOARD_TILES = f"""
SELECT upper(label) AS symbol, label, shown AS price, format('${{:,.2f}}', shown) AS price_text,
       as_of
FROM (SELECT label, coalesce({_last_price("upper(label)")}, 0) AS shown, max(ts) AS as_of
      FROM (SELECT *, unnest(['Bitcoin', 'Ethereum', 'Solana']) AS label FROM {LATEST_200})
      GROUP BY label)
"""

NEWEST_TICK = f"SELECT * FROM {LATEST_200} ORDER BY ts DESC, seq DESC LIMIT 1"

SNAPSHOT_PER_SYMBOL = f"""
SELECT symbol, count(*) AS ticks, min(ts) AS first_ts, max(ts) AS last_ts,
       last(filled_price ORDER BY ts, seq) AS latest_price, avg(price) AS mean_price,
       last(sma_5 ORDER BY ts, seq) AS sma_5, last(volatility ORDER BY ts, seq) AS volatility
FROM {indicators(LATEST_200_PER_SYMBOL)} GROUP BY symbol
"""

WATCHLIST_PRICES = f"""
SELECT watchlist_id, symbol, slot, coalesce(price, 0) AS price, ts AS price_ts,
       ts IS NOT NULL AS found, format('${{:,.2f}}', coalesce(price, 0)) AS price_text
FROM (SELECT watchlist_id, symbol, min(slot) AS slot FROM watchlists
      WHERE symbol IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT * FROM {NORMALIZED_TICKS} WHERE price IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, seq DESC) = 1)
USING (symbol)
"""

PRICE_BOARD = f"""
SELECT minute_start, coalesce(last_value(bitcoin IGNORE NULLS) OVER so_far, 0) AS bitcoin,
       coalesce(last_value(ethereum IGNORE NULLS) OVER so_far, 0) AS ethereum,
       coalesce(last_value(solana IGNORE NULLS) OVER so_far, 0) AS solana
FROM (SELECT date_trunc('minute', ts) AS minute_start, {_last_price("'BITCOIN'")} AS bitcoin,
             {_last_price("'ETHEREUM'")} AS ethereum, {_last_price("'SOLANA'")} AS solana
      FROM {TICKS} WHERE ts IS NOT NULL GROUP BY 1)
WINDOW so_far AS (ORDER BY minute_start)
"""

CHART_PRICE_SERIES = f"""
SELECT seq, symbol, {bucket("ts", 900)} AS bucket_start, ts,
       strftime(ts, '%H:%M:%S') AS time_label, price, sma_5
FROM {indicators(NORMALIZED_TICKS)} WHERE price IS NOT NULL
QUALIFY 1 IN (row_number() OVER (PARTITION BY symbol, bucket_start ORDER BY ts, seq),
              row_number() OVER (PARTITION BY symbol, bucket_start ORDER BY ts DESC, seq DESC),
              row_number() OVER (PARTITION BY symbol, bucket_start ORDER BY price, ts, seq),
              row_number() OVER (PARTITION BY symbol, bucket_start ORDER BY price DESC, ts, seq))
"""

VOLUME_SERIES = f"""
WITH hourly AS (
    SELECT symbol, date_trunc('hour', ts) AS hour_start, count(*) AS ticks,
           last(volume ORDER BY ts, seq) AS volume, max(volume) AS max_volume
    FROM {NORMALIZED_TICKS} WHERE isfinite(volume) AND volume >= 0 GROUP BY 1, 2)
SELECT this.*, this.volume / nullif(earlier.volume, 0) - 1 AS volume_change
FROM hourly this LEFT JOIN hourly earlier
  ON this.symbol = earlier.symbol AND this.hour_start = earlier.hour_start + INTERVAL 1 HOUR
"""

DASHBOARD_AS_OF_QUESTION = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY ts, seq) AS place FROM {TICKS} WHERE ts IS NOT NULL),
asked AS (
    SELECT question_id, newest FROM {QUESTIONS}
    ASOF LEFT JOIN (SELECT ts, max(place) AS newest FROM numbered GROUP BY ts) ON asked_at >= ts)
SELECT question_id, count(seq)::INT AS slice_ticks, count(DISTINCT symbol)::INT AS slice_symbols,
       min(ts) AS oldest_ts, max(ts) AS newest_ts,
       coalesce({_last_price("'BITCOIN'")}, 0) AS bitcoin,
       coalesce({_last_price("'ETHEREUM'")}, 0) AS ethereum,
       coalesce({_last_price("'SOLANA'")}, 0) AS solana,
       avg(price) FILTER (symbol = 'BITCOIN' AND isfinite(price)) AS bitcoin_mean
FROM asked LEFT JOIN numbered ON place BETWEEN newest - 199 AND newest GROUP BY question_id
"""
