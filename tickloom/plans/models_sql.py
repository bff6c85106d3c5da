"""DuckDB SQL that computes the exact inputs to the models in ``models``."""

from tickloom.plans.shared_sql import MINUTE_RETURNS, TICKS, TRADABLE_TICKS

DAILY_POINTS = f"""
SELECT symbol, ts::DATE AS tick_day, min(ts) AS first_ts,
       list(epoch_us(ts) ORDER BY seq) AS micros, list(price ORDER BY seq) AS prices
FROM {TRADABLE_TICKS} GROUP BY ALL HAVING count(DISTINCT ts) >= 5
"""

FORECAST_EXAMPLES = f"""
SELECT *, lag(minute_return, 1) OVER series AS lag_1, lag(minute_return, 2) OVER series AS lag_2,
       lag(minute_return, 3) OVER series AS lag_3,
       minute_start::DATE >= (SELECT max(ts)::DATE - 1 FROM {TICKS}) AS is_test
FROM {MINUTE_RETURNS} WINDOW series AS (PARTITION BY symbol ORDER BY minute_start)
QUALIFY lag(minute_start, 3) OVER series = minute_start - INTERVAL 3 MINUTE
"""

RISK_FEATURES = f"""
SELECT symbol, median(move) AS typical_move,
       coalesce(ln(1 + avg(volume) FILTER (isfinite(volume) AND volume >= 0)), 0) AS log_volume
FROM (SELECT *, abs(price / lag(price) OVER (PARTITION BY symbol ORDER BY ts, seq) - 1) AS move
      FROM {TRADABLE_TICKS})
GROUP BY symbol HAVING count(*) >= 6
"""
