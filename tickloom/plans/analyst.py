"""Queries that answer user questions or build the context and prompts for those answers."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import analyst
from tickloom.operators import prompts
from tickloom.plans.offline import offline_limits
from tickloom.plans.outputs import QueryOutputs
from tickloom.sources import datasets
from tickloom.sources.language_model import (
    ChatCompletionsClient,
    DigestClient,
    LanguageModel,
)
from tickloom.streaming import answers

MODEL_URL_SETTING = "spark.tickloom.model.url"
MODEL_NAME_SETTING = "spark.tickloom.model.name"

# Maximum question length accepted by the dry-run model.
MAX_QUESTION_CHARACTERS = 4000


def _dry_run_model(
    spark: SparkSession, briefing: prompts.Briefing | None
) -> LanguageModel:
    preamble_length = len(briefing.prompt("")) if briefing else 0
    client = DigestClient(preamble_length + MAX_QUESTION_CHARACTERS)
    return LanguageModel(client, "digest", **offline_limits(spark))


def _generate_answers(
    spark: SparkSession,
    data_dir: str,
    briefing: prompts.Briefing | None,
    model: LanguageModel,
) -> DataFrame:
    table = QueryOutputs(spark, "analyst").table("answers")
    analyst.answer_questions(
        datasets.questions(spark, data_dir), briefing, model, table
    )
    return table.read(spark, analyst.ANSWERS_SCHEMA)


def analyst_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each question to the template, a missing-key error or a dry-run model."""
    briefing = prompts.collect_market_summary(datasets.ticks(spark, data_dir))
    return _generate_answers(spark, data_dir, briefing, _dry_run_model(spark, briefing))


def live_model_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the questions with the hosted model set in the session config.

    If ``spark.tickloom.model.url`` is unset, no requests are sent and questions routed to the
    model get an error explaining why.
    """
    client = ChatCompletionsClient(spark.conf.get(MODEL_URL_SETTING, None))
    model = LanguageModel(client, spark.conf.get(MODEL_NAME_SETTING, "default"))
    briefing = prompts.collect_market_summary(datasets.ticks(spark, data_dir))
    return _generate_answers(spark, data_dir, briefing, model)


def model_answer_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send each distinct prompt to a dry-run model once, using a persistent cache."""
    briefing = prompts.collect_market_summary(datasets.ticks(spark, data_dir))
    cache = QueryOutputs(spark, "analyst").table("cache")
    return analyst.answer_with_cache(
        datasets.questions(spark, data_dir),
        briefing,
        _dry_run_model(spark, briefing),
        cache,
    )


def stream_template_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the demo questions as a stream, using the BITCOIN price as of each question's time."""
    outputs = QueryOutputs(spark, "template-answers")
    table = outputs.table("answers")
    answers.start_template_answers(
        datasets.read_question_stream(spark, data_dir),
        datasets.get_tick_table(data_dir),
        table,
        outputs.run,
    ).awaitTermination()
    return table.read(spark, answers.TEMPLATE_ANSWER_SCHEMA)


def market_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analyst's market context from the mean prices of the latest 200 ticks."""
    return prompts.summarize_market(datasets.ticks(spark, data_dir))


def analyst_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each question's prompt for review or cost estimation before calling a model."""
    return prompts.build_market_prompts(
        datasets.questions(spark, data_dir), datasets.ticks(spark, data_dir)
    )


def watchlist_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each question's prompt with mean prices limited to the user's watchlist."""
    return prompts.build_watchlist_prompts(
        datasets.questions(spark, data_dir),
        datasets.watchlists(spark, data_dir),
        datasets.ticks(spark, data_dir),
    )


def question_symbol_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mentioned coin's price and one-hour change as of the question's time."""
    return prompts.get_mentioned_coin_prices(
        datasets.questions(spark, data_dir), datasets.ticks(spark, data_dir)
    )
