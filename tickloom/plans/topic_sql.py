"""DuckDB SQL equivalents of the queries in ``topic``."""

from tickloom.plans.shared_sql import DECODED, MESSAGES


def _json_kind(value: str) -> str:
    return f"""CASE WHEN json_type({value}) = 'VARCHAR' THEN 'string'
        WHEN json_type({value}) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        ELSE lower(json_type({value})) END"""


DECODE_MESSAGES = (
    f"SELECT seq, event_time, symbol, price, volume, source, ts FROM {DECODED}"
)

INSPECT_MESSAGES = rf"""
SELECT seq, payload_bytes,
       CASE WHEN coalesce(payload_bytes, 0) = 0 THEN 'missing'
            ELSE coalesce({_json_kind("document")}, 'invalid') END AS json_kind,
       array_to_string(list_sort(list_distinct(json_keys(tick))), ',') AS member_names,
       regexp_replace(document, '[\r\n]+', ' ', 'g') AS rendered
FROM {MESSAGES}
"""

MESSAGE_FIELD_CENSUS = f"""
SELECT *, member_name IN ('event_time', 'symbol', 'source') AND json_kind IN ('string', 'null')
          OR member_name IN ('price', 'volume') AND json_kind IN ('number', 'null') AS fits_schema
FROM (SELECT member_name, {_json_kind("member_value")} AS json_kind, count(*) AS messages,
             min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
      FROM (SELECT seq, logged_at, member_name, last(member_value ORDER BY place) AS member_value
            FROM (SELECT seq, logged_at, unnest(json_keys(tick)) AS member_name,
                         generate_subscripts(json_keys(tick), 1) AS place,
                         unnest(json_extract(tick, '$.*')) AS member_value
                  FROM {MESSAGES})
            GROUP BY ALL)
      GROUP BY 1, 2)
"""

RECONCILE_TOPIC_TABLE = f"""
WITH marked AS (SELECT *, seq IN (SELECT seq FROM price_ticks) AS in_table FROM {MESSAGES}),
states AS (
    SELECT *, CASE WHEN in_table THEN 'stored'
                   WHEN logged_at < max(logged_at) FILTER (in_table)
                                    OVER (PARTITION BY topic_partition) THEN 'skipped'
                   ELSE 'pending' END AS state
    FROM marked)
SELECT topic_partition, date_trunc('hour', logged_at) AS hour_start, count(*) AS messages,
       count(*) FILTER (state = 'stored') AS stored,
       count(*) FILTER (state = 'skipped') AS skipped,
       count(*) FILTER (state = 'pending') AS pending,
       min(seq) FILTER (state = 'skipped') AS first_skipped_seq
FROM states GROUP BY 1, 2
"""
