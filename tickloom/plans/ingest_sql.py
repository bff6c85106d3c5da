"""DuckDB SQL equivalents of the queries in ``ingest``."""

from tickloom.plans.shared_sql import DECODED, MESSAGES

_LAST_MIDNIGHT = f"(SELECT date_trunc('day', max(logged_at)) FROM {MESSAGES})"

STREAM_INGEST = (
    f"SELECT seq, event_time, symbol, price, volume, source, ts FROM {DECODED}"
)

STREAM_INGEST_RESTART = f"""
SELECT run_no, count(*) FILTER (first_run = run_no) AS rows_added, count(seq) AS table_rows,
       count(DISTINCT seq) AS distinct_seq, count(price) AS priced_rows, count(ts) AS timed_rows
FROM (VALUES (1), (2), (3)) runs(run_no)
LEFT JOIN (SELECT *, CASE WHEN logged_at < {_LAST_MIDNIGHT} THEN 1 ELSE 3 END AS first_run
           FROM {DECODED}) ON first_run <= run_no
GROUP BY run_no
"""

STREAM_FROM_LATEST = f"""
SELECT seq, symbol, price, ts FROM {DECODED} WHERE logged_at >= {_LAST_MIDNIGHT}
"""

QUARANTINE_MESSAGES = f"""
SELECT seq, topic_partition, logged_at, payload_bytes,
       CASE WHEN tick IS NULL AND payload_bytes > 0 THEN 'not_object'
            WHEN price IS NULL AND json_type(tick, 'price') <> 'NULL' THEN 'bad_price'
            WHEN volume IS NULL AND json_type(tick, 'volume') <> 'NULL' THEN 'bad_volume'
            WHEN ts IS NULL AND event_time IS NOT NULL THEN 'bad_time' END AS reason
FROM {DECODED} WHERE reason IS NOT NULL
"""

STREAM_DEDUPE_TICKS = f"""
SELECT DISTINCT symbol, ts, price, volume, source
FROM {DECODED} WHERE symbol IS NOT NULL AND ts IS NOT NULL
"""
