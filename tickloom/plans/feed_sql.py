"""DuckDB SQL equivalents of the queries in ``feed``."""

from tickloom.plans.shared_sql import indicators, utc

_REQUESTS = (
    f"(SELECT * REPLACE ({utc('requested_at')} AS requested_at) FROM quote_requests)"
)

_RESPONSES = f"""(
    SELECT DISTINCT * REPLACE ({utc("fetched_at")} AS fetched_at),
           CASE WHEN error IS NULL AND http_status < 400 AND try(json_type(body)) = 'OBJECT'
                THEN body END AS readable
    FROM quote_responses)"""

_COINS = f"""(
    SELECT poll_id, fetched_at, upper(unnest(json_keys(readable))) AS symbol,
           generate_subscripts(json_keys(readable), 1)::INT AS coin_no,
           unnest(json_extract(readable, '$.*')) AS figures
    FROM {_RESPONSES})"""

_VALIDATED_QUOTES = f"""(
    SELECT *, count(*) FILTER (verdict <> 'ok') OVER (
               PARTITION BY poll_id ORDER BY coin_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0 AS after_bad
    FROM (SELECT *, try_cast(figures ->> 'usd' AS DOUBLE) AS price,
                 CASE WHEN json_exists(figures, 'usd_24h_vol')
                      THEN try_cast(figures ->> 'usd_24h_vol' AS DOUBLE) ELSE 0 END AS volume,
                 CASE WHEN price IS NULL THEN 'bad_price'
                      WHEN volume IS NULL THEN 'bad_volume' ELSE 'ok' END AS verdict
          FROM {_COINS}))"""

_PUBLISHED = (
    f"(SELECT * FROM {_VALIDATED_QUOTES} WHERE verdict = 'ok' AND NOT after_bad)"
)

FETCH_QUOTES = f"""
SELECT poll_id, coalesce(array_to_string(ids, ','), '') AS ids_param,
       coalesce(currency, 'usd') AS currency,
       CASE WHEN fetched_at IS NULL THEN 'unanswered'
            WHEN error IS NOT NULL OR http_status IS NULL THEN 'failed'
            WHEN http_status >= 400 THEN 'http_error' ELSE 'ok' END AS outcome,
       fetched_at, http_status, CASE WHEN outcome = 'ok' THEN body END AS body
FROM quote_requests LEFT JOIN {_RESPONSES} USING (poll_id)
"""

PUBLISH_QUOTES = f"""
SELECT poll_id, coin_no, strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f') AS event_time,
       symbol, price, volume, 'price_api' AS source
FROM {_PUBLISHED}
"""

STREAM_PRODUCER = (
    f"SELECT * FROM ({PUBLISH_QUOTES}) SEMI JOIN quote_requests USING (poll_id)"
)

VALIDATE_QUOTES = f"""
SELECT poll_id, coin_no, symbol, verdict, CASE WHEN verdict = 'ok' THEN price END AS price,
       CASE WHEN verdict = 'ok' THEN volume END AS volume, after_bad
FROM {_VALIDATED_QUOTES}
"""

QUOTES_TO_DASHBOARD = f"""
WITH ticks AS (
    SELECT symbol, price, fetched_at AS ts, row_number() OVER (ORDER BY poll_id, coin_no) AS seq
    FROM {_PUBLISHED}),
recent AS (SELECT * FROM ticks ORDER BY ts DESC, seq DESC LIMIT 200),
figures AS (
    SELECT symbol, count(*) AS slice_ticks, last(price ORDER BY ts, seq) AS latest_price,
           avg(price) AS mean_price, last(sma_5 ORDER BY ts, seq) AS sma_5,
           last(volatility ORDER BY ts, seq) AS volatility
    FROM {indicators("recent")} GROUP BY symbol)
SELECT * REPLACE (coalesce(slice_ticks, 0) AS slice_ticks)
FROM (SELECT symbol, count(*) AS stored_ticks FROM ticks GROUP BY symbol)
LEFT JOIN figures USING (symbol)
"""

POLL_HEALTH = f"""
WITH polls AS (
    SELECT *, CASE WHEN fetched_at IS NULL THEN 'unanswered'
                   WHEN error IS NOT NULL OR http_status IS NULL THEN 'failed'
                   WHEN http_status = 429 THEN 'rate_limited'
                   WHEN http_status >= 400 THEN 'http_errors'
                   WHEN readable IS NULL THEN 'unreadable' ELSE 'readable' END AS outcome,
           lag(requested_at) OVER (PARTITION BY producer_id ORDER BY requested_at) AS previous_at
    FROM {_REQUESTS} LEFT JOIN {_RESPONSES} USING (poll_id))
SELECT producer_id, date_trunc('hour', requested_at) AS hour_start, count(*) AS polls,
       count(*) FILTER (outcome = 'unanswered') AS unanswered,
       count(*) FILTER (outcome = 'failed') AS failed,
       count(*) FILTER (outcome = 'rate_limited') AS rate_limited,
       count(*) FILTER (outcome = 'http_errors') AS http_errors,
       count(*) FILTER (outcome = 'unreadable') AS unreadable,
       count(*) FILTER (outcome = 'readable') AS readable,
       count(*) FILTER (requested_at < previous_at + INTERVAL 15 SECOND) AS too_soon,
       avg(epoch_us(fetched_at) - epoch_us(requested_at)) / 1e6 AS mean_latency_s
FROM polls GROUP BY 1, 2
"""

MISSING_COINS = f"""
WITH asked AS (
    SELECT *, NOT list_contains(json_keys(readable), coin_id) AS missed
    FROM (SELECT producer_id, requested_at, readable, unnest(list_distinct(ids)) AS coin_id
          FROM {_REQUESTS} JOIN {_RESPONSES} USING (poll_id) WHERE readable IS NOT NULL))
SELECT coin_id, count(*) AS asked_polls, count(*) FILTER (missed) AS missed_polls,
       count(DISTINCT producer_id) FILTER (missed) AS producers,
       min(requested_at) FILTER (missed) AS first_missed_at,
       max(requested_at) FILTER (missed) AS last_missed_at
FROM asked GROUP BY coin_id HAVING missed_polls > 0
"""

QUOTE_AGE = f"""
SELECT symbol, count(*) AS quotes, count(updated) AS dated_quotes,
       count(DISTINCT updated) AS distinct_updates,
       avg(age_s) AS mean_age_s, max(age_s) AS max_age_s
FROM (SELECT symbol, CASE WHEN json_type(figures, 'last_updated_at') IN ('BIGINT', 'UBIGINT')
                          THEN (figures ->> 'last_updated_at')::HUGEINT END AS updated,
             (epoch_us(fetched_at) - updated * 1000000) / 1e6 AS age_s
      FROM {_COINS})
GROUP BY symbol
"""

PACE_QUOTE_REQUESTS = """
WITH RECURSIVE polls AS MATERIALIZED (
    SELECT poll_id, producer_id, epoch_us(requested_at) AS asked,
           least(greatest(coalesce(epoch_us(fetched_at) - asked, 10000000), 0), 10000000) AS lasts,
           row_number() OVER (PARTITION BY producer_id ORDER BY requested_at, poll_id) AS turn
    FROM quote_requests LEFT JOIN (SELECT DISTINCT poll_id, fetched_at FROM quote_responses)
    USING (poll_id)
), sent AS (
    SELECT *, asked AS leaves FROM polls WHERE turn = 1
    UNION ALL
    SELECT polls.*, greatest(polls.asked, sent.leaves + sent.lasts + 15000000)
    FROM sent JOIN polls ON polls.producer_id = sent.producer_id AND polls.turn = sent.turn + 1)
SELECT poll_id, producer_id, make_timestamp(leaves) AS send_at,
       make_timestamp(leaves + lasts) AS done_at, leaves - asked AS wait_us
FROM sent
"""
