"""DuckDB SQL equivalents of the queries in ``quality``."""

from tickloom.plans.shared_sql import NORMALIZED_TICKS, TRADABLE_TICKS

FEED_GAPS = f"""
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
       (epoch_us(gap_end) - epoch_us(gap_start)) // 15000000 - 1 AS missed_polls
FROM (SELECT symbol, lag(ts) OVER (PARTITION BY symbol ORDER BY ts) AS gap_start, ts AS gap_end
      FROM {NORMALIZED_TICKS})
WHERE gap_seconds >= 75
"""

UNCHANGED_QUOTE_RUNS = f"""
SELECT symbol, first(seq ORDER BY ts, seq) AS first_seq, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) AS ticks, price
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts, seq)
                - row_number() OVER (PARTITION BY symbol, price, volume ORDER BY ts, seq) AS stretch
      FROM {TRADABLE_TICKS})
GROUP BY symbol, price, volume, stretch HAVING ticks >= 5
"""

PRICE_SPIKES = f"""
SELECT seq, symbol, ts, price, baseline, price / baseline - 1 AS deviation
FROM (SELECT *, median(price) OVER (series ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS baseline,
             lag(ts, 5) OVER series AS earliest
      FROM {TRADABLE_TICKS} WINDOW series AS (PARTITION BY symbol ORDER BY ts, seq))
WHERE ts <= earliest + INTERVAL 5 MINUTE AND abs(deviation) > 0.05
"""
