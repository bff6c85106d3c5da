"""DuckDB SQL equivalents of the queries in ``history``."""

from tickloom.plans.shared_sql import (
    NORMALIZED_TICKS,
    TICKS,
    TRADABLE_TICKS,
    bucket,
    indicators,
)

MOVING_AVERAGE = (
    f"SELECT seq, symbol, ts, price, sma_5 FROM {indicators(NORMALIZED_TICKS)}"
)

PRICE_RETURNS = f"""
SELECT seq, symbol, ts, price, filled_price, price_return, strict_return FROM {indicators(NORMALIZED_TICKS)}
"""

ROLLING_VOLATILITY = (
    f"SELECT seq, symbol, ts, volatility FROM {indicators(NORMALIZED_TICKS)}"
)

TRAILING_TIME_AVERAGE = f"""
SELECT seq, symbol, ts, price, count(*) OVER span AS span_ticks, avg(price) OVER span AS avg_price,
       min(price) OVER span AS min_price, max(price) OVER span AS max_price
FROM {TRADABLE_TICKS} WINDOW span AS (PARTITION BY symbol ORDER BY ts RANGE INTERVAL 5 MINUTE PRECEDING)
"""

TIME_WEIGHTED_AVERAGE = f"""
WITH stretches AS (
    SELECT *, least(lead(ts) OVER (PARTITION BY symbol ORDER BY ts, seq),
                    ts + INTERVAL 60 SECOND) AS until
    FROM {TRADABLE_TICKS}),
parts AS (
    SELECT *, epoch_us(least(until, hour_start + INTERVAL 1 HOUR))
              - epoch_us(greatest(ts, hour_start)) AS micros
    FROM (SELECT *, date_trunc('hour', ts) + to_hours(unnest([0, 1])) AS hour_start FROM stretches))
SELECT symbol, hour_start, sum(micros) / 1e6 AS covered_seconds,
       sum(price * micros) / sum(micros) AS weighted_price
FROM parts WHERE micros > 0 GROUP BY ALL
"""

SMA_CROSSOVERS = f"""
SELECT seq, symbol, ts, price, sma_5, CASE WHEN price > sma_5 THEN 'up' ELSE 'down' END AS direction
FROM {indicators(NORMALIZED_TICKS)} WHERE abs(price - sma_5) > 1e-9 * abs(sma_5)
QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol ORDER BY ts, seq)
"""

WINDOW_AVERAGE = f"""
SELECT {bucket("ts", 30)} AS window_start, window_start + INTERVAL 30 SECOND AS window_end, symbol,
       count(*) AS ticks, avg(price) FILTER (isfinite(price)) AS avg_price
FROM {TICKS} WHERE ts IS NOT NULL GROUP BY window_start, symbol
"""

WINDOW_AVERAGE_ROLLUP = f"""
SELECT window_seconds, time_bucket(to_seconds(window_seconds), ts) AS window_start, symbol,
       count(*) AS ticks, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM (SELECT *, unnest([300, 3600, 86400]) AS window_seconds FROM {NORMALIZED_TICKS})
WHERE price IS NOT NULL GROUP BY ALL
"""

PRICE_CANDLES = f"""
SELECT symbol, {bucket("ts", 300)} AS bar_start, count(*) AS ticks,
       first(price ORDER BY ts, seq) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY ts, seq) AS close_price,
       last(volume ORDER BY ts, seq) FILTER (isfinite(volume)) AS volume
FROM {TRADABLE_TICKS} GROUP BY 1, 2
"""

TOP_MOVERS = f"""
SELECT hour_start, CASE WHEN price_change > 0 THEN 'gain' ELSE 'loss' END AS side,
       (row_number() OVER (PARTITION BY hour_start, side
                           ORDER BY abs(price_change) DESC, symbol))::INT AS place,
       symbol, open_price, close_price, price_change
FROM (SELECT symbol, date_trunc('hour', ts) AS hour_start,
             first(price ORDER BY ts, seq) AS open_price,
             last(price ORDER BY ts, seq) AS close_price,
             close_price / open_price - 1 AS price_change
      FROM {TRADABLE_TICKS} GROUP BY 1, 2)
WHERE price_change <> 0 QUALIFY place <= 5
"""

LATEST_PRICES = f"""
SELECT symbol, last(price ORDER BY ts, seq) FILTER (price IS NOT NULL) AS price,
       max(ts) FILTER (price IS NOT NULL) AS price_ts,
       last(seq ORDER BY ts, seq) FILTER (price IS NOT NULL) AS price_seq,
       ((SELECT epoch_us(max(ts)) FROM price_ticks) - epoch_us(price_ts)) / 1e6 AS seconds_behind,
       max(ts) AS last_tick_ts
FROM {NORMALIZED_TICKS} GROUP BY symbol
"""

MEAN_PRICES = f"""
SELECT symbol, count(*) AS ticks, count(price) AS priced_ticks, avg(price) AS mean_price,
       min(price) AS min_price, max(price) AS max_price, min(ts) AS first_ts, max(ts) AS last_ts
FROM {NORMALIZED_TICKS} GROUP BY symbol
"""

PRICE_IN_BITCOIN = f"""
WITH base AS (
    SELECT ts AS quote_ts, max_by(price, seq) AS quote_price
    FROM {TRADABLE_TICKS} WHERE symbol = 'BITCOIN' GROUP BY ts)
SELECT seq, symbol, ts, price,
       CASE WHEN ts <= quote_ts + INTERVAL 60 SECOND THEN quote_ts END AS base_ts,
       CASE WHEN base_ts IS NOT NULL THEN quote_price END AS base_price,
       price / base_price AS relative_price
FROM {TRADABLE_TICKS} ASOF LEFT JOIN base ON ts >= quote_ts WHERE symbol <> 'BITCOIN'
"""
