"""DuckDB SQL equivalents of the queries in ``risk``."""

from tickloom.plans.shared_sql import (
    NORMALIZED_TICKS,
    MINUTE_RETURNS,
    TRADABLE_TICKS,
    indicators,
)

_CORRELATION = """
    CASE WHEN count(DISTINCT a.minute_return) > 1 AND count(DISTINCT b.minute_return) > 1
    THEN corr(a.minute_return, b.minute_return) END"""

DAILY_VOLATILITY_RANKING = f"""
SELECT *, (row_number() OVER (PARTITION BY tick_day
                              ORDER BY mean_volatility DESC, symbol))::INT AS risk_rank
FROM (SELECT ts::DATE AS tick_day, symbol, count(*) AS readings,
             avg(volatility) AS mean_volatility, max(volatility) AS max_volatility
      FROM {indicators(NORMALIZED_TICKS)} WHERE volatility IS NOT NULL GROUP BY ALL)
"""

MAX_DRAWDOWN = f"""
WITH ticks AS (
    SELECT *, max(price) OVER series AS peak, row_number() OVER series AS place
    FROM {TRADABLE_TICKS} WINDOW series AS (PARTITION BY symbol ORDER BY ts, seq)),
troughs AS (
    SELECT * FROM ticks WHERE price < peak
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY 1 - price / peak DESC, place) = 1)
SELECT symbol, coalesce(1 - low.price / low.peak, 0) AS max_drawdown,
       min(ticks.ts) FILTER (ticks.price = low.peak) AS peak_ts, low.peak AS peak_price,
       low.ts AS trough_ts, low.price AS trough_price,
       min(ticks.ts) FILTER (ticks.price >= low.peak AND ticks.place > low.place) AS recovered_ts
FROM ticks LEFT JOIN troughs low USING (symbol) GROUP BY symbol, low.price, low.peak, low.ts
"""

BITCOIN_BETA = f"""
WITH moves AS {MINUTE_RETURNS}
SELECT a.symbol, count(*) AS shared_minutes,
       CASE WHEN count(DISTINCT b.minute_return) > 1
            THEN regr_slope(a.minute_return, b.minute_return) END AS beta,
       {_CORRELATION} AS correlation
FROM moves a JOIN moves b USING (minute_start)
WHERE a.symbol <> 'BITCOIN' AND b.symbol = 'BITCOIN' GROUP BY a.symbol HAVING shared_minutes >= 10
"""

WATCHLIST_CORRELATIONS = f"""
WITH moves AS {MINUTE_RETURNS},
pairs AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(DISTINCT watchlist_id) AS lists
    FROM watchlists a JOIN watchlists b USING (watchlist_id) WHERE a.symbol < b.symbol GROUP BY ALL)
SELECT symbol_a, symbol_b, lists, count(*) AS shared_minutes, {_CORRELATION} AS correlation
FROM pairs JOIN moves a ON a.symbol = symbol_a
JOIN moves b ON b.symbol = symbol_b AND a.minute_start = b.minute_start
GROUP BY symbol_a, symbol_b, lists HAVING shared_minutes >= 10
"""

COMOVEMENT_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS partner
    FROM ({WATCHLIST_CORRELATIONS}) WHERE correlation >= 0.8),
reach AS (
    SELECT symbol, symbol AS reached FROM links
    UNION
    SELECT reach.symbol, partner FROM reach JOIN links ON links.symbol = reached)
SELECT * FROM (SELECT symbol, min(reached) AS group_symbol, count(*) AS group_size
               FROM reach GROUP BY symbol)
JOIN (SELECT symbol, count(*) AS links FROM links GROUP BY symbol) USING (symbol)
"""

BACKTEST_TREND_RULE = f"""
WITH closes AS (
    SELECT symbol, date_trunc('minute', ts) AS minute_start, last(price ORDER BY ts, seq) AS price
    FROM {TRADABLE_TICKS} GROUP BY ALL
), signals AS (
    SELECT symbol, sma_length, minute_start + INTERVAL 1 MINUTE AS minute_start,
           count(*) OVER recent = sma_length
           AND price > 1.000000001 * avg(price) OVER recent AS held
    FROM closes, (VALUES (5), (20), (60)) AS lengths(sma_length)
    WINDOW recent AS (
        PARTITION BY symbol, sma_length ORDER BY closes.minute_start ROWS sma_length - 1 PRECEDING)
), positions AS (
    SELECT *, lag(CASE WHEN held THEN minute_start END) OVER (
        PARTITION BY symbol, sma_length ORDER BY minute_start) + INTERVAL 1 MINUTE AS held_until
    FROM {MINUTE_RETURNS} JOIN signals USING (symbol, minute_start))
SELECT symbol, sma_length, count(*) AS minutes, count(*) FILTER (held) AS held_minutes,
       count(*) FILTER (held AND held_until IS DISTINCT FROM minute_start) AS trades,
       coalesce(product(1 + minute_return) FILTER (held), 1) AS rule_growth,
       product(1 + minute_return) AS hold_growth
FROM positions GROUP BY ALL
"""
