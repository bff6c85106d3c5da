"""Answer templates, LLM prompts and market context for the analyst."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.defaults import BASE_SYMBOL, RECENT_TICKS, TRACKED_COINS
from tickloom.functions.clock import HOUR, shift_time
from tickloom.functions.numbers import (
    format_dollars,
    exact_mean_text,
    finite,
    relative_change,
)
from tickloom.operators.dashboard import last_price_or_zero
from tickloom.operators.joins import lookup, price_as_of
from tickloom.operators.prices import deduplicate_watchlist_entries
from tickloom.operators.ticks import (
    normalize_ticks,
    get_latest_ticks,
    get_latest_ticks_per_group,
    filter_tradable_ticks,
)
from tickloom.workspace import materialize

# Prompt and response templates.
PROMPT = "Analyze these prices: {context}. User Question: {question}"
TEMPLATE_ANSWER = "{coin} is trading around {price}."
MISSING_KEY_ERROR = "Please provide an API Key."

DEMO, NO_KEY, MODEL = "demo", "no_key", "model"

# Tokens consist of letters, digits and hyphens, matching the format of coin IDs.
_WORD_PATTERN = r"[\p{L}\p{Nd}-]+"


@dataclass(frozen=True)
class Briefing:
    """Market context for the analyst: formatted mean prices and the base coin's price."""

    context: str
    base_price: float

    def prompt(self, question: str) -> str:
        """Build the prompt for a single question."""
        return PROMPT.format(context=self.context, question=question)


def answer_mode() -> Column:
    """Return the answer mode. Demo mode is the default and takes precedence over an API key."""
    is_demo = F.coalesce("demo_mode", F.lit(True))
    return F.when(is_demo, DEMO).when(F.col("has_key"), MODEL).otherwise(NO_KEY)


def prompt_text(context: Column, question: Column) -> Column:
    """Build the prompt column. Questions are inserted verbatim; a null question is treated as empty."""
    template = PROMPT.format(context="%s", question="%s")
    return F.format_string(template, context, F.coalesce(question, F.lit("")))


def template_answer(price: Column) -> Column:
    """Format the answer used when no model is called. It reports only the base coin's price."""
    template = TEMPLATE_ANSWER.format(coin=TRACKED_COINS[BASE_SYMBOL], price="%s")
    return F.format_string(template, format_dollars(price, decimals=0))


def _format_mean_price() -> Column:
    """Aggregate a small set of one symbol's ticks into ``SYMBOL MEAN``; null if none has a price."""
    return F.concat(
        "symbol", F.lit(" "), exact_mean_text(F.collect_list(finite(F.col("price"))))
    )


def _aggregate_context() -> Column:
    """Aggregate the group's lines into one string, sorted by symbol."""
    lines = F.sort_array(F.collect_list(F.struct("symbol", "line")))
    return F.array_join(lines["line"], "\n")


def summarize_market(ticks: DataFrame, limit: int = RECENT_TICKS) -> DataFrame:
    """Summarize the latest ``limit`` ticks in one row; the result is empty if there are no ticks."""
    return (
        get_latest_ticks(ticks, limit)
        .groupBy("symbol")
        .agg(
            _format_mean_price().alias("line"),
            F.when(
                F.col("symbol") == BASE_SYMBOL, last_price_or_zero(BASE_SYMBOL)
            ).alias("base_price"),
            F.max("ts").alias("as_of"),
        )
        .agg(
            F.count("line").cast("int").alias("context_symbols"),
            _aggregate_context().alias("context"),
            F.coalesce(F.max("base_price"), F.lit(0.0)).alias("base_price"),
            F.max("as_of").alias("as_of"),
        )
        .filter(F.col("as_of").isNotNull())
    )


def collect_market_summary(
    ticks: DataFrame, limit: int = RECENT_TICKS
) -> Briefing | None:
    """Collect the market summary (at most ``limit`` lines) to the driver for reuse across questions."""
    rows = summarize_market(ticks, limit).select("context", "base_price").collect()
    return Briefing(*rows[0]) if rows else None


def build_market_prompts(
    questions: DataFrame, ticks: DataFrame, limit: int = RECENT_TICKS
) -> DataFrame:
    """Build each question's prompt from the market summary; returns no rows if there are no ticks."""
    context = summarize_market(ticks, limit).select("context").scalar()
    prompt = prompt_text(context, F.col("question"))
    return questions.filter(context.isNotNull()).select(
        "question_id", prompt.alias("prompt")
    )


def _filter_by_symbols(ticks: DataFrame, symbols_df: DataFrame) -> DataFrame:
    """Semi-join ticks to ``symbols_df``. A small symbol set is broadcast, which avoids shuffling other ticks."""
    distinct_symbols = materialize(
        symbols_df.select("symbol").distinct(), "wanted-symbols"
    )
    return lookup(ticks, distinct_symbols, ["symbol"], "left_semi")


def build_watchlist_prompts(
    questions: DataFrame,
    watchlists: DataFrame,
    ticks: DataFrame,
    limit: int = RECENT_TICKS,
) -> DataFrame:
    """Build each question's prompt from the mean prices of the symbols on the user's watchlist.

    Each mean covers that symbol's latest ``limit`` ticks. The context is built once per watchlist
    referenced by a question, and its size is bounded by that of the resulting prompt.
    """
    watchlist_ids = questions.select("watchlist_id").distinct()
    entries = lookup(
        deduplicate_watchlist_entries(watchlists),
        watchlist_ids,
        ["watchlist_id"],
        "inner",
    )
    lines = (
        get_latest_ticks_per_group(
            _filter_by_symbols(normalize_ticks(ticks), entries), ["symbol"], limit
        )
        .filter(F.col("price").isNotNull())
        .groupBy("symbol")
        .agg(_format_mean_price().alias("line"))
    )
    contexts = (
        lookup(entries, lines, ["symbol"], "inner")
        .groupBy("watchlist_id")
        .agg(
            F.count("*").cast("int").alias("context_symbols"),
            _aggregate_context().alias("context"),
        )
    )
    return (
        lookup(questions, contexts, ["watchlist_id"])
        .fillna({"context_symbols": 0, "context": ""})
        .withColumn("prompt", prompt_text(F.col("context"), F.col("question")))
        .select("question_id", "context_symbols", "context", "prompt")
    )


def get_mentioned_coin_prices(
    questions: DataFrame, ticks: DataFrame, lookback_seconds: int = HOUR
) -> DataFrame:
    """Return each mentioned coin's price as of the question time and ``lookback_seconds`` earlier."""
    tokens = F.array_distinct(
        F.transform(
            F.regexp_extract_all("question", F.lit(_WORD_PATTERN), 0),
            lambda token: F.upper(token),
        )
    )
    candidates = questions.select(
        "question_id", "asked_at", F.explode(tokens).alias("symbol")
    )
    mentions = materialize(
        lookup(candidates, ticks.select("symbol").distinct(), ["symbol"], "left_semi"),
        "mentions",
    )
    is_current = F.col("is_current")
    probe_ts = F.when(is_current, F.col("asked_at")).otherwise(
        shift_time("asked_at", -lookback_seconds)
    )
    probes = mentions.withColumn("is_current", F.explode(F.lit([True, False]))).select(
        "question_id", "symbol", is_current, probe_ts.alias("at")
    )
    quotes = _filter_by_symbols(filter_tradable_ticks(ticks), mentions)
    return (
        price_as_of(probes, quotes, "at", "question_id", by_symbol=True)
        .groupBy("question_id", "symbol")
        .agg(
            F.max(F.when(is_current, F.col("quote_price"))).alias("price"),
            F.max(F.when(is_current, F.col("quote_ts"))).alias("price_ts"),
            F.max(F.when(~is_current, F.col("quote_price"))).alias("earlier_price"),
        )
        .withColumn(
            "price_change", relative_change(F.col("price"), F.col("earlier_price"))
        )
    )
