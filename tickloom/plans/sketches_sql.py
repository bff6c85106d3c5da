"""DuckDB SQL for the exact values that the queries in ``sketches`` estimate or summarize."""

from tickloom.plans.shared_sql import (
    NORMALIZED_TICKS,
    DECODED,
    MINUTE_RETURNS,
    TRADABLE_TICKS,
)

APPROX_HOT_SYMBOLS = f"""
SELECT symbol, count(*) AS messages, (sum(count(*)) OVER ())::BIGINT AS total_messages
FROM {DECODED} WHERE json_type(tick, 'symbol') = 'VARCHAR' GROUP BY symbol
QUALIFY 100 * messages >= total_messages
"""

SORTED_DAILY_PRICES = f"""
SELECT symbol, ts::DATE AS tick_day, list(price ORDER BY price) AS sorted
FROM {TRADABLE_TICKS} GROUP BY ALL
"""

SORTED_MINUTE_RETURNS = f"""
SELECT symbol, list(minute_return ORDER BY minute_return) AS sorted
FROM {MINUTE_RETURNS} GROUP BY symbol HAVING count(*) >= 20
"""

SORTED_ARRIVAL_LAGS = f"""
SELECT source, list_sort(list(epoch_us(logged_at) - epoch_us(ts))) AS sorted
FROM {DECODED} WHERE ts IS NOT NULL GROUP BY source
"""

EXACT_ACTIVE_SYMBOLS = f"""
WITH quoted AS (
    SELECT date_trunc('hour', ts) AS quoted_in, symbol, count(*) AS ticks
    FROM {NORMALIZED_TICKS} GROUP BY ALL)
SELECT hour_start, (sum(ticks) FILTER (quoted_in = hour_start))::BIGINT AS ticks,
       count(*) FILTER (quoted_in = hour_start) AS hour_symbols,
       count(DISTINCT symbol) AS day_symbols
FROM (SELECT DISTINCT quoted_in AS hour_start FROM quoted)
JOIN quoted ON quoted_in BETWEEN hour_start - INTERVAL 23 HOUR AND hour_start GROUP BY hour_start
"""
