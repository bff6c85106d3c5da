"""DuckDB SQL equivalents of the queries in ``lake``."""

from tickloom.plans.shared_sql import (
    DECODED,
    TICKS,
    bucket,
    normalize_ticks_sql,
    indicators,
)

LAKE_SQL_RECENT_TICKS = f"""
SELECT seq, (row_number() OVER (ORDER BY ts DESC NULLS LAST, seq DESC))::INT AS recency,
       event_time, symbol, price, volume, source, ts
FROM {TICKS} QUALIFY recency <= 200
"""

OBJECT_STORE_CATALOG = f"""
SELECT ts::DATE AS tick_day, source, count(*) AS ticks, count(DISTINCT symbol) AS symbols,
       min(seq) AS min_seq, max(seq) AS max_seq, max(ts) AS last_ts
FROM {TICKS} GROUP BY ALL
"""

CLEAN_TICKS = f"""
SELECT seq, symbol, ts, price, volume,
       CASE WHEN symbol IS NULL THEN 'no_symbol' WHEN ts IS NULL THEN 'no_time'
            WHEN price IS NULL OR NOT isfinite(price) OR price <= 0 THEN 'bad_price'
            WHEN seq > min(seq) OVER (PARTITION BY symbol, ts, price, volume, source)
            THEN 'duplicate' ELSE 'ok' END AS verdict
FROM (SELECT * REPLACE (nullif(upper(trim(symbol, ' ')), '') AS symbol) FROM {TICKS})
"""

MERGE_TOPIC_BACKFILL = f"""
SELECT *, false AS inserted FROM {TICKS}
UNION ALL
SELECT seq, event_time, symbol, price, volume, source, ts, true
FROM {DECODED} WHERE seq NOT IN (SELECT seq FROM price_ticks)
"""

EXPIRE_OLD_TICKS = f"""
SELECT CASE WHEN ts < TIMESTAMP '2025-02-28' THEN 'archived' ELSE 'kept' END AS tier, symbol,
       {bucket("ts", 3600)} AS hour_start, count(*) AS ticks, count(price) AS priced_ticks,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM (SELECT symbol, ts, CASE WHEN isfinite(price) THEN price END AS price FROM {TICKS})
GROUP BY ALL
"""

REFRESH_INDICATORS = f"""
WITH merged AS ({MERGE_TOPIC_BACKFILL})
SELECT seq, symbol, ts, price, sma_5, volatility FROM {indicators(normalize_ticks_sql("merged"))}
"""

UPSERT_WINDOW_AVERAGES = f"""
SELECT {bucket("ts", 30)} AS window_start, symbol,
       CASE WHEN bool_and(inserted) THEN 'insert' ELSE 'update' END AS change,
       count(*) FILTER (inserted) AS new_ticks, count(*) AS ticks,
       avg(price) FILTER (isfinite(price)) AS avg_price
FROM ({MERGE_TOPIC_BACKFILL}) WHERE ts IS NOT NULL GROUP BY 1, 2 HAVING new_ticks > 0
"""

# The compaction report without its file counts, which depend on the cluster.
TICKS_PER_DAY = f"""
SELECT ts::DATE AS tick_day, count(*) AS ticks, count(DISTINCT seq) AS distinct_seq,
       count(DISTINCT symbol) AS symbols, min(ts) AS first_ts, max(ts) AS last_ts
FROM {TICKS} GROUP BY ALL
"""
