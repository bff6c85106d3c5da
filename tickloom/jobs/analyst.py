"""Jobs that answer user questions using a template or a language model.

Model answers are committed in batches, so an interrupted run loses only the current batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.prompts import (
    DEMO,
    MISSING_KEY_ERROR,
    MODEL,
    NO_KEY,
    Briefing,
    answer_mode,
    prompt_text,
    template_answer,
)
from tickloom.sources.language_model import LanguageModel
from tickloom.sources.tables import Table, create_empty_df
from tickloom.workspace import portions

ANSWERS_SCHEMA = "question_id bigint, mode string, answer string, error string"
CACHE_SCHEMA = "prompt_id string, answer string, error string, tried_at timestamp"
DISTINCT_ANSWERS_SCHEMA = (
    "first_question_id bigint, questions bigint, answer string, error string"
)


def answer_questions(
    questions: DataFrame,
    briefing: Briefing | None,
    model: LanguageModel,
    answers_table: Table,
) -> None:
    """Append a row to ``answers_table`` for each question not already in it.

    Only questions routed to the model leave the JVM. If ``briefing`` is None, no ticks have been
    stored yet and the questions are left for a later run.
    """
    if briefing is None:
        return
    existing_answers = answers_table.read(questions.sparkSession, ANSWERS_SCHEMA)
    pending_questions = questions.join(existing_answers, "question_id", "left_anti")
    answers_table.append(_build_direct_answers(pending_questions, briefing))
    model_questions = pending_questions.filter(answer_mode() == MODEL)
    for batch in portions(
        model_questions, F.xxhash64("question_id"), model.calls_per_commit
    ):
        answers_table.append(_fetch_model_answers(batch, briefing, model))


def route_and_answer_questions(
    questions: DataFrame, briefing: Briefing, model: LanguageModel
) -> DataFrame:
    """Return an answer or error per question. The model is called each time the result is evaluated."""
    model_answers = _fetch_model_answers(
        questions.filter(answer_mode() == MODEL), briefing, model
    )
    return _build_direct_answers(questions, briefing).unionByName(model_answers)


def _build_direct_answers(questions: DataFrame, briefing: Briefing) -> DataFrame:
    mode = answer_mode()
    return questions.filter(mode != MODEL).select(
        "question_id",
        mode.alias("mode"),
        F.when(mode == DEMO, template_answer(F.lit(briefing.base_price))).alias(
            "answer"
        ),
        F.when(mode == NO_KEY, MISSING_KEY_ERROR).alias("error"),
    )


def _fetch_model_answers(
    questions: DataFrame, briefing: Briefing, model: LanguageModel
) -> DataFrame:
    results = model.complete(_with_prompt(questions, briefing), "question_id")
    return results.select("question_id", F.lit(MODEL).alias("mode"), "answer", "error")


def answer_with_cache(
    questions: DataFrame, briefing: Briefing | None, model: LanguageModel, cache: Table
) -> DataFrame:
    """Return one answer per distinct question text routed to the model.

    The model is called only for prompts with no answer in ``cache``. Failures are also stored,
    and are retried on the next run.
    """
    spark = questions.sparkSession
    if briefing is None:
        return create_empty_df(spark, DISTINCT_ANSWERS_SCHEMA)
    prompts = (
        questions.filter(answer_mode() == MODEL)
        .groupBy(F.coalesce("question", F.lit("")).alias("question"))
        .agg(
            F.min("question_id").alias("first_question_id"),
            F.count("*").alias("questions"),
        )
        .transform(_with_prompt, briefing)
        .withColumn(
            "prompt_id", F.sha2(F.concat_ws("\n", F.lit(model.name), "prompt"), 256)
        )
    )
    cached_answers = cache.read(spark, CACHE_SCHEMA).filter(F.col("answer").isNotNull())
    cache_misses = prompts.join(cached_answers, "prompt_id", "left_anti")
    for batch in portions(
        cache_misses, F.xxhash64("prompt_id"), model.calls_per_commit
    ):
        batch_results = model.complete(batch, "prompt_id")
        cache.append(batch_results.withColumn("tried_at", F.current_timestamp()))
    preferred_result = F.max_by(
        F.struct("answer", "error"), F.struct(F.col("answer").isNotNull(), "tried_at")
    )
    results = (
        cache.read(spark, CACHE_SCHEMA)
        .groupBy("prompt_id")
        .agg(preferred_result.alias("outcome"))
    )
    return prompts.join(results, "prompt_id").select(
        "first_question_id", "questions", "outcome.*"
    )


def _with_prompt(questions: DataFrame, briefing: Briefing) -> DataFrame:
    return questions.withColumn(
        "prompt", prompt_text(F.lit(briefing.context), F.col("question"))
    )
