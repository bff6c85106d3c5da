"""DuckDB reference SQL for the queries in ``analyst``."""

from tickloom.plans.shared_sql import (
    NORMALIZED_TICKS,
    LATEST_200,
    LATEST_200_PER_SYMBOL,
    QUESTIONS,
    TRADABLE_TICKS,
    normalize_ticks_sql,
)


def _mean_price_lines_sql(ticks: str) -> str:
    """Build SQL for ``SYMBOL MEAN`` lines, computing the mean in fixed-point units of 1e-22."""
    return f"""(
    SELECT symbol, symbol || ' ' || (millionths::DECIMAL(32, 0) * 0.000001)::VARCHAR AS line
    FROM (SELECT symbol,
                 sum(replace(price::VARCHAR::DECIMAL(38, 22)::VARCHAR, '.', '')::HUGEINT) AS total,
                 count(*) * 10000000000000000::HUGEINT AS divisor,
                 sign(total) * ((2 * abs(total) + divisor) // (2 * divisor)) AS millionths
          FROM {ticks} WHERE price IS NOT NULL GROUP BY symbol))"""


_CONTEXT = "coalesce(string_agg(line, chr(10) ORDER BY symbol), '')"
_PROMPT = "'Analyze these prices: ' || context || '. User Question: ' || coalesce(question, '')"
_TEMPLATE = "'Bitcoin is trading around ${:,.0f}.'"

MARKET_CONTEXT = f"""
SELECT * FROM (SELECT count(*)::INT AS context_symbols, {_CONTEXT} AS context
               FROM {_mean_price_lines_sql(normalize_ticks_sql(LATEST_200))}),
     (SELECT coalesce(last(price ORDER BY ts, seq)
                      FILTER (symbol = 'BITCOIN' AND isfinite(price)), 0) AS base_price,
             max(ts) AS as_of
      FROM {LATEST_200})
WHERE as_of IS NOT NULL
"""

ANALYST_PROMPTS = f"""
SELECT question_id, {_PROMPT} AS prompt FROM analyst_questions, ({MARKET_CONTEXT})
"""

ANALYST_ANSWERS = f"""
SELECT question_id,
       CASE WHEN coalesce(demo_mode, true) THEN 'demo' WHEN has_key THEN 'model'
            ELSE 'no_key' END AS mode,
       CASE WHEN mode = 'demo' THEN format({_TEMPLATE}, base_price)
            WHEN mode = 'model' AND coalesce(length(question), 0) <= 4000
            THEN md5({_PROMPT}) END AS answer,
       CASE WHEN mode = 'no_key' THEN 'Please provide an API Key.'
            WHEN answer IS NULL THEN 'Error: too long' END AS error
FROM analyst_questions, ({MARKET_CONTEXT})
"""

MODEL_ANSWER_CACHE = f"""
SELECT min(question_id) AS first_question_id, count(*) AS questions, answer, error
FROM ({ANALYST_ANSWERS}) JOIN analyst_questions USING (question_id)
WHERE mode = 'model' GROUP BY coalesce(question, ''), answer, error
"""

STREAM_TEMPLATE_ANSWERS = f"""
SELECT question_id, coalesce(quote, 0) AS price, price_ts,
       format({_TEMPLATE}, coalesce(quote, 0)) AS answer
FROM {QUESTIONS}
ASOF LEFT JOIN (SELECT ts AS price_ts, max_by(price, seq) AS quote FROM {NORMALIZED_TICKS}
                WHERE symbol = 'BITCOIN' AND price IS NOT NULL GROUP BY ts) ON asked_at >= price_ts
WHERE coalesce(demo_mode, true)
"""

WATCHLIST_PROMPTS = f"""
SELECT question_id, count(line)::INT AS context_symbols, {_CONTEXT} AS context, {_PROMPT} AS prompt
FROM analyst_questions
LEFT JOIN (SELECT DISTINCT watchlist_id, symbol FROM watchlists) USING (watchlist_id)
LEFT JOIN {_mean_price_lines_sql(LATEST_200_PER_SYMBOL)} USING (symbol)
GROUP BY question_id, question
"""

QUESTION_SYMBOL_PRICES = rf"""
WITH mentions AS (
    SELECT DISTINCT question_id, asked_at,
           upper(unnest(regexp_extract_all(question, '[\pL\p{{Nd}}-]+'))) AS word
    FROM {QUESTIONS}),
quotes AS (SELECT symbol, ts, max_by(price, seq) AS price FROM {TRADABLE_TICKS} GROUP BY symbol, ts)
SELECT question_id, word AS symbol, this.price, this.ts AS price_ts,
       earlier.price AS earlier_price, this.price / earlier.price - 1 AS price_change
FROM mentions
ASOF LEFT JOIN quotes this ON word = this.symbol AND asked_at >= this.ts
ASOF LEFT JOIN quotes earlier ON word = earlier.symbol AND asked_at - INTERVAL 1 HOUR >= earlier.ts
WHERE word IN (SELECT symbol FROM price_ticks)
"""
