"""Shared DuckDB SQL fragments. All timestamps are timezone-naive UTC."""


def utc(column: str) -> str:
    """Return SQL converting a column to naive UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({column}))"


def bucket(column: str, seconds: int) -> str:
    """Return SQL that floors a timestamp to the start of its epoch-aligned time bucket."""
    return f"time_bucket(INTERVAL {seconds} SECOND, {column}, TIMESTAMP '1970-01-01')"


def indicators(ticks: str) -> str:
    """Return a subquery that adds moving average, return and volatility columns to ``ticks``."""
    return f"""(
    SELECT *, CASE WHEN count(price) OVER five = 5 THEN avg(price) OVER five END AS sma_5,
           CASE WHEN count(price_return) OVER five = 5
                THEN stddev_samp(price_return) OVER five END AS volatility
    FROM (SELECT *, filled_price / nullif(lag(filled_price) OVER series, 0) - 1 AS price_return,
                 price / nullif(lag(price) OVER series, 0) - 1 AS strict_return
          FROM (SELECT *, last_value(price IGNORE NULLS)
                          OVER (PARTITION BY symbol ORDER BY ts, seq) AS filled_price
                FROM {ticks})
          WINDOW series AS (PARTITION BY symbol ORDER BY ts, seq))
    WINDOW five AS (PARTITION BY symbol ORDER BY ts, seq ROWS 4 PRECEDING))"""


def normalize_ticks_sql(ticks: str) -> str:
    """Return a subquery that drops ticks with a null symbol or ts and nulls non-finite prices."""
    return f"""(
    SELECT * REPLACE (CASE WHEN isfinite(price) THEN price END AS price)
    FROM {ticks} WHERE symbol IS NOT NULL AND ts IS NOT NULL)"""


TICKS = f"(SELECT * REPLACE ({utc('ts')} AS ts) FROM price_ticks)"
NORMALIZED_TICKS = normalize_ticks_sql(TICKS)
TRADABLE_TICKS = f"(SELECT * FROM {NORMALIZED_TICKS} WHERE price > 0)"
LATEST_200 = (
    f"(SELECT * FROM {TICKS} WHERE ts IS NOT NULL ORDER BY ts DESC, seq DESC LIMIT 200)"
)
LATEST_200_PER_SYMBOL = f"""(
    SELECT * FROM {NORMALIZED_TICKS}
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, seq DESC) <= 200)"""

QUESTIONS = f"(SELECT * REPLACE ({utc('asked_at')} AS asked_at) FROM analyst_questions)"

MINUTE_RETURNS = f"""(
    WITH closes AS (
        SELECT symbol, date_trunc('minute', ts) AS minute_start,
               last(price ORDER BY ts, seq) AS price
        FROM {TRADABLE_TICKS} GROUP BY ALL)
    SELECT this.symbol, this.minute_start, this.price / earlier.price - 1 AS minute_return
    FROM closes this JOIN closes earlier
      ON this.symbol = earlier.symbol
     AND this.minute_start = earlier.minute_start + INTERVAL 1 MINUTE
    WHERE abs(this.price / earlier.price - 1) <= 0.5)"""

MESSAGES = f"""(
    SELECT *, CASE WHEN json_type(document) = 'OBJECT' THEN document END AS tick
    FROM (SELECT seq, topic_partition, {utc("logged_at")} AS logged_at,
                 octet_length(payload)::INT AS payload_bytes,
                 try(decode(payload)) AS payload_text,
                 CASE WHEN json_valid(payload_text) THEN payload_text END AS document
          FROM tick_messages))"""

_ISO_TIME = r"[\d-]{10}T[\d:]{8}(\.\d+)?"

DECODED = rf"""(
    SELECT *, tick ->> 'event_time' AS event_time, tick ->> 'symbol' AS symbol,
           CASE WHEN json_type(tick, 'price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (tick ->> 'price')::DOUBLE END AS price,
           CASE WHEN json_type(tick, 'volume') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (tick ->> 'volume')::DOUBLE END AS volume,
           tick ->> 'source' AS source,
           regexp_replace(event_time, '(T\d\d:\d\d)([Z+-]|$)', '\1:00\2') AS full_time,
           CASE WHEN regexp_full_match(full_time, '{_ISO_TIME}') THEN full_time || 'Z'
                WHEN regexp_full_match(full_time, '{_ISO_TIME}(Z|[+-][\d:]+)') THEN full_time
           END AS zoned_time,
           {utc("try_cast(zoned_time AS TIMESTAMPTZ)")} AS ts,
           {bucket("logged_at", 43200)} AS delivery_start
    FROM {MESSAGES})"""
