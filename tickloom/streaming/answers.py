"""Streaming job that generates template answers for incoming questions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.defaults import BASE_SYMBOL
from tickloom.functions.clock import DAY, MICROS_PER_SECOND, timestamp_literal
from tickloom.operators.joins import price_as_of
from tickloom.operators.prompts import DEMO, answer_mode, template_answer
from tickloom.operators.ticks import filter_priced_ticks
from tickloom.sources.tables import Table
from tickloom.streaming.run import Commit, StreamRun

TEMPLATE_ANSWER_SCHEMA = (
    "question_id bigint, price double, price_ts timestamp, answer string"
)


def _get_effective_quotes(
    quotes: DataFrame, start_micros: int, end_micros: int
) -> DataFrame:
    """Return the quotes in effect at any point in the given range of epoch microseconds.

    Older files are skipped unless there is no quote in the 24 hours before ``start_micros``.
    """
    ts = F.col("ts")
    prior_quotes = quotes.filter(ts <= timestamp_literal(start_micros))
    for candidates in (
        prior_quotes.filter(
            ts >= timestamp_literal(start_micros - DAY * MICROS_PER_SECOND)
        ),
        prior_quotes,
    ):
        opening_micros = candidates.agg(F.unix_micros(F.max(ts))).first()[0]
        if opening_micros is not None:
            return quotes.filter(
                ts.between(
                    timestamp_literal(opening_micros), timestamp_literal(end_micros)
                )
            )
    return quotes.filter(ts <= timestamp_literal(end_micros))


def start_template_answers(
    questions: DataFrame, ticks: Table, answers: Table, run: StreamRun
) -> StreamingQuery:
    """Answer streaming demo questions with the base symbol's price as of ``asked_at``."""

    def answer_batch(batch: DataFrame, commit: Commit) -> None:
        asked_at = F.unix_micros("asked_at")
        start_micros, end_micros = batch.agg(F.min(asked_at), F.max(asked_at)).first()
        if start_micros is None:
            return
        priced_ticks = filter_priced_ticks(
            ticks.read(batch.sparkSession, schemas.TICKS)
        )
        quotes = _get_effective_quotes(
            priced_ticks.filter(F.col("symbol") == BASE_SYMBOL),
            start_micros,
            end_micros,
        )
        price = F.coalesce("quote_price", F.lit(0.0))
        answer_rows = price_as_of(batch, quotes, "asked_at", "question_id").select(
            "question_id",
            price.alias("price"),
            F.col("quote_ts").alias("price_ts"),
            template_answer(price).alias("answer"),
        )
        commit.append(answer_rows, answers)

    demo_questions = questions.filter(answer_mode() == DEMO).select(
        "question_id", "asked_at"
    )
    return run.to_batches(demo_questions, answer_batch)
