"""CLI commands, one per job. Each returns a DataFrame to show, a streaming query to await, or None."""

from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.cli.options import UsageError
from tickloom.console import print_rows
from tickloom.defaults import POLL_SECONDS
from tickloom.jobs import analyst, maintenance, producer
from tickloom.jobs.derived_tables import IndicatorTable, WindowTable
from tickloom.jobs.end_to_end import run_pipeline
from tickloom.jobs.retention import TickArchive
from tickloom.operators.dashboard import Dashboard
from tickloom.operators.lake import summarize_ticks, run_sql
from tickloom.operators.messages import decode_prices, find_uningested_messages
from tickloom.operators.prompts import Briefing, collect_market_summary
from tickloom.plans.catalog import all_queries
from tickloom.sources import tick_tables
from tickloom.sources.feed import HttpTransport, PriceFeed
from tickloom.sources.lakehouse import Lakehouse
from tickloom.sources.language_model import ChatCompletionsClient, LanguageModel
from tickloom.sources.tables import FolderTable, Table
from tickloom.sources.topics import read_parquet_stream
from tickloom.streaming import answers, late, prices, windows
from tickloom.streaming.ingest import (
    start_deduplicated_ingest,
    start_ingest,
    start_inspection,
    start_validated_ingest,
)
from tickloom.streaming.producer import create_polling_stream, start_producer
from tickloom.streaming.run import StreamRun

Job = Callable[[SparkSession, Namespace], DataFrame | StreamingQuery | None]


class Command(NamedTuple):
    """A job with its required options, optional options and overrides of the shared defaults."""

    job: Job
    required: Sequence[str]
    optional: Sequence[str]
    defaults: Mapping[str, str]


COMMANDS: dict[str, Command] = {}

_STREAM_OPTION_NAMES = ("topic", "checkpoint")
_TRIGGER_OPTION_NAMES = ("trigger", "once", "start")
_FEED_OPTION_NAMES = ("timeout", "max-in-flight")
_MODEL_OPTION_NAMES = ("limit", "model-url", "model", "key-variable", "max-in-flight")
_OUTPUT_OPTION_NAMES = ("output", "max-rows")
_IMMEDIATE_TRIGGER = "0 seconds"


def command(
    *required: str, optional: Sequence[str] = (), **defaults: str
) -> Callable[[Job], Job]:
    """Register the decorated function as a CLI command named after it."""

    def register(job: Job) -> Job:
        COMMANDS[job.__name__.replace("_", "-")] = Command(
            job, required, optional, defaults
        )
        return job

    return register


def _require_table(spark: SparkSession, args: Namespace, option: str) -> Table:
    """Return an input table, raising if it is missing so that a typo cannot empty an output table."""
    table = getattr(args, option)
    if not table.exists(spark):
        raise UsageError(f"--{option} names a table that does not exist")
    return table


def _read_input(
    spark: SparkSession, args: Namespace, option: str, schema: str
) -> DataFrame:
    return _require_table(spark, args, option).read(spark, schema)


def _require_tick_table(spark: SparkSession, args: Namespace) -> Table:
    tick_tables.require_seq_column(spark, args.table)
    return _require_table(spark, args, "table")


def _ticks(spark: SparkSession, args: Namespace) -> DataFrame:
    return _require_tick_table(spark, args).read(spark, schemas.TICKS)


def _build_stream_run(args: Namespace) -> StreamRun:
    return StreamRun(args.checkpoint, None if args.once else args.trigger, args.start)


def _build_price_feed(args: Namespace) -> PriceFeed:
    return PriceFeed(HttpTransport(args.url), args.timeout, args.max_in_flight)


def _build_language_model(args: Namespace) -> LanguageModel:
    client = ChatCompletionsClient(args.model_url, args.key_variable)
    return LanguageModel(client, args.model, args.max_in_flight)


def _load_briefing(spark: SparkSession, args: Namespace) -> Briefing | None:
    return collect_market_summary(
        Dashboard.refresh(spark, args.table, args.limit).recent, args.limit
    )


@command(
    "url",
    "responses",
    *_STREAM_OPTION_NAMES,
    optional=("coins", "source", *_FEED_OPTION_NAMES, *_TRIGGER_OPTION_NAMES),
    trigger=f"{POLL_SECONDS} seconds",
)
def produce(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Poll the price feed on every trigger and publish its quotes."""
    polls = create_polling_stream(spark, args.coins)
    return start_producer(
        polls,
        _build_price_feed(args),
        args.responses,
        args.topic,
        _build_stream_run(args),
        args.source,
    )


@command("url", "requests", "responses", optional=("pause", *_FEED_OPTION_NAMES))
def fetch(spark: SparkSession, args: Namespace) -> None:
    """Send a table of requests to the price feed, pausing after each, and log the responses."""
    requests = _read_input(spark, args, "requests", schemas.REQUEST_SCHEMA)
    producer.fetch_responses(
        requests, _build_price_feed(args), args.responses, args.pause
    )


@command("responses", "topic", optional=["source"])
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the quotes in a table of responses."""
    responses = _read_input(spark, args, "responses", schemas.RESPONSE_SCHEMA)
    producer.publish_responses(responses, args.topic, args.source)


@command("responses", "target", "quarantine", optional=["source"])
def validate(spark: SparkSession, args: Namespace) -> None:
    """Write valid quotes from the responses to the target table and quarantine invalid ones."""
    responses = _read_input(spark, args, "responses", schemas.RESPONSE_SCHEMA)
    producer.split_and_write_quotes(
        responses, args.target, args.quarantine, args.source
    )


@command("table", "topic")
def republish(spark: SparkSession, args: Namespace) -> None:
    """Republish the stored ticks to the topic."""
    producer.republish_ticks(_ticks(spark, args), args.topic)


@command(
    *_STREAM_OPTION_NAMES,
    "table",
    optional=("quarantine", "distinct-within", "by-day", *_TRIGGER_OPTION_NAMES),
)
def ingest(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Stream the topic into a tick table."""
    topic = args.topic
    table = args.table
    run = _build_stream_run(args)
    if args.quarantine and args.distinct_within:
        raise UsageError("--quarantine and --distinct-within exclude each other")
    if args.quarantine:
        return start_validated_ingest(
            spark, topic, table, args.quarantine, run, args.by_day
        )
    if args.distinct_within:
        return start_deduplicated_ingest(
            spark, topic, table, run, args.distinct_within, args.by_day
        )
    return start_ingest(spark, topic, table, run, args.by_day)


@command(
    *_STREAM_OPTION_NAMES,
    optional=("table", *_TRIGGER_OPTION_NAMES),
    trigger=_IMMEDIATE_TRIGGER,
)
def inspect(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Print the topic's messages without assuming a schema."""
    return start_inspection(spark, args.topic, args.table, _build_stream_run(args))


@command(
    *_STREAM_OPTION_NAMES,
    optional=("table", "window", "slide", "delay", "final", *_TRIGGER_OPTION_NAMES),
    trigger=_IMMEDIATE_TRIGGER,
)
def averages(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Stream windowed average prices to a table or the console."""
    if args.final and not args.table:
        raise UsageError("--final needs --table")
    start_query = (
        windows.start_final_averages if args.final else windows.start_live_averages
    )
    windowing = windows.Windowing(args.window, args.slide, args.delay)
    return start_query(
        spark, args.topic, args.table, _build_stream_run(args), windowing
    )


@command(
    *_STREAM_OPTION_NAMES,
    "table",
    "report",
    optional=("window", "delay", *_TRIGGER_OPTION_NAMES),
)
def late_ticks(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Capture the late ticks that the windowed average drops."""
    return late.start_late_ticks(
        spark,
        args.topic,
        args.table,
        args.report,
        _build_stream_run(args),
        args.window,
        args.delay,
    )


@command(*_STREAM_OPTION_NAMES, "table", optional=_TRIGGER_OPTION_NAMES)
def sessions(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Record session windows of uninterrupted quotes for each symbol."""
    return windows.start_feed_sessions(
        spark, args.topic, args.table, _build_stream_run(args)
    )


@command(*_STREAM_OPTION_NAMES, "watchlists", "table", optional=_TRIGGER_OPTION_NAMES)
def alerts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain a table of price alerts for the coins on users' watchlists."""
    watchlists = _read_input(spark, args, "watchlists", schemas.WATCHLIST_SCHEMA)
    return windows.start_price_alerts(
        spark, args.topic, watchlists, args.table, _build_stream_run(args)
    )


@command(
    *_STREAM_OPTION_NAMES, "table", optional=("compact-every", *_TRIGGER_OPTION_NAMES)
)
def current_prices(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain a table of each symbol's current price."""
    run = _build_stream_run(args)
    return prices.start_current_prices(
        spark, args.topic, args.table, run, args.compact_every
    )


@command("table", optional=_OUTPUT_OPTION_NAMES)
def show_prices(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the table that `current-prices` keeps."""
    return prices.get_price_table(_require_table(spark, args, "table")).read(spark)


@command("table", optional=_OUTPUT_OPTION_NAMES)
def show_alerts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the table written by `alerts`."""
    return windows.get_alert_table(_require_table(spark, args, "table")).read(spark)


@command(*_STREAM_OPTION_NAMES, "table", optional=("length", *_TRIGGER_OPTION_NAMES))
def indicators(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Store each incoming tick with its moving average and volatility."""
    return prices.start_indicators(
        spark, args.topic, args.table, _build_stream_run(args), args.length
    )


@command("table", optional=("limit", "length"))
def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Print the dashboard's tiles and chart data."""
    snapshot = Dashboard.refresh(spark, args.table, args.limit, args.length)
    if snapshot.recent.isEmpty():
        print("No ticks have been stored yet.")
        return
    print_rows(snapshot.tiles())
    for chart in (
        snapshot.price_chart(),
        snapshot.volume_chart(),
        snapshot.volatility_chart(),
    ):
        print_rows(chart.orderBy("ts", "seq"))


@command(
    "responses",
    *_STREAM_OPTION_NAMES,
    "table",
    optional=("source", "limit", "length", *_OUTPUT_OPTION_NAMES),
)
def end_to_end(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish responses, ingest them and report metrics per symbol."""
    responses = _read_input(spark, args, "responses", schemas.RESPONSE_SCHEMA)
    return run_pipeline(
        responses,
        args.topic,
        args.table,
        args.checkpoint,
        args.source,
        args.limit,
        args.length,
    )


@command("question", "table", optional=(*_MODEL_OPTION_NAMES, *_OUTPUT_OPTION_NAMES))
def ask(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer one question using the model if --model-url is given, otherwise the template."""
    briefing = _load_briefing(spark, args)
    if briefing is None:
        raise UsageError("no ticks have been stored yet")
    question_df = spark.range(1).select(
        F.col("id").alias("question_id"),
        F.lit(args.model_url is None).alias("demo_mode"),
        F.lit(True).alias("has_key"),
        F.lit(args.question).alias("question"),
    )
    return analyst.route_and_answer_questions(
        question_df, briefing, _build_language_model(args)
    )


@command("questions", "table", "answers", optional=_MODEL_OPTION_NAMES)
def answer(spark: SparkSession, args: Namespace) -> None:
    """Answer the questions that have no answer yet."""
    questions = _read_input(spark, args, "questions", schemas.QUESTION_SCHEMA)
    analyst.answer_questions(
        questions,
        _load_briefing(spark, args),
        _build_language_model(args),
        args.answers,
    )


@command(
    "questions",
    "table",
    "cache",
    optional=(*_MODEL_OPTION_NAMES, *_OUTPUT_OPTION_NAMES),
)
def answer_cached(spark: SparkSession, args: Namespace) -> DataFrame:
    """Send each distinct prompt to the model once, caching the answers for later runs."""
    questions = _read_input(spark, args, "questions", schemas.QUESTION_SCHEMA)
    return analyst.answer_with_cache(
        questions, _load_briefing(spark, args), _build_language_model(args), args.cache
    )


@command(
    "inbox",
    "checkpoint",
    "table",
    "answers",
    optional=("trigger", "once"),
    start="earliest",
)
def answer_stream(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Answer demo questions from the template as they arrive."""
    questions = read_parquet_stream(spark, args.inbox, schemas.QUESTION_SCHEMA)
    return answers.start_template_answers(
        questions, args.table, args.answers, _build_stream_run(args)
    )


@command("table", "target", "quarantine")
def clean(spark: SparkSession, args: Namespace) -> None:
    """Split a tick table into a clean table and a quarantine table."""
    maintenance.clean_table(
        spark, _require_tick_table(spark, args), args.target, args.quarantine
    )


@command("topic", "table", optional=["distinct"])
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a tick table with missing messages from the topic."""
    maintenance.merge_messages(args.topic.read(spark), args.table, args.distinct)


@command("table", "target", optional=("rows-per-file", *_OUTPUT_OPTION_NAMES))
def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact a tick table into large files, partitioned by day."""
    maintenance.compact_by_day(
        spark, _require_tick_table(spark, args), args.target, args.rows_per_file
    )
    return maintenance.build_partition_report(spark, args.target)


@command("table", "archive", "before")
def expire(spark: SparkSession, args: Namespace) -> None:
    """Move a catalog table's old ticks to an hourly archive; print the folders now unused."""
    table = _require_table(spark, args, "table")
    for folder in TickArchive(args.archive).expire(spark, table, args.before):
        print(folder)


@command("archive", optional=_OUTPUT_OPTION_NAMES)
def show_archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the archive written by `expire`."""
    return TickArchive(_require_table(spark, args, "archive")).read(spark)


@command("table", "target")
def adopt(spark: SparkSession, args: Namespace) -> None:
    """Migrate a table without message sequence numbers to a tick table."""
    maintenance.migrate_table(spark, _require_table(spark, args, "table"), args.target)


@command("inbox", "warehouse", optional=_OUTPUT_OPTION_NAMES)
def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load new tick files from a folder into the warehouse's catalog."""
    lakehouse = Lakehouse(args.warehouse, table_format=args.format)
    table = maintenance.load_into_lakehouse(spark, FolderTable(args.inbox), lakehouse)
    return summarize_ticks(table.read(spark, schemas.TICKS))


@command("table", "target", "ledger", optional=["length"])
def build_indicators(spark: SparkSession, args: Namespace) -> None:
    """Build a table with the moving average and volatility for every stored tick."""
    ticks = _ticks(spark, args)
    IndicatorTable(args.target, args.ledger, args.length).build(ticks)


@command("topic", "target", "ledger", optional=["length"])
def update_indicators(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update an indicator table with the topic's new and late ticks."""
    ticks = decode_prices(args.topic.read(spark))
    IndicatorTable(args.target, args.ledger, args.length).add(ticks)


@command("table", "target", "ledger", optional=["window"])
def build_averages(spark: SparkSession, args: Namespace) -> None:
    """Build a table of windowed averages from the stored ticks."""
    ticks = _ticks(spark, args)
    WindowTable(args.target, args.ledger, args.window).build(ticks)


@command("topic", "table", "target", "ledger", optional=["window"])
def update_averages(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table of windowed averages with the topic's new and late ticks.

    --table must still contain exactly the ticks that the averages were built from.
    """
    messages = find_uningested_messages(args.topic.read(spark), _ticks(spark, args))
    WindowTable(args.target, args.ledger, args.window).add(decode_prices(messages))


@command("table", "statement", optional=("parameters", *_OUTPUT_OPTION_NAMES))
def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL statement against a tick table, exposed as `ticks`."""
    return run_sql(spark, args.table, args.statement, args.parameters)


@command("name", "data", optional=_OUTPUT_OPTION_NAMES)
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query against a data folder."""
    return all_queries()[args.name](spark, args.data)
