"""Readers for the six tables in a data directory, each a ``NAME.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.sources.tables import FolderTable
from tickloom.sources.topics import FolderTopic, read_parquet_stream


def _path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def get_tick_table(data_dir: str) -> FolderTable:
    """Return the table of stored ticks."""
    return FolderTable(_path(data_dir, "price_ticks"))


def topic(data_dir: str) -> FolderTopic:
    """Return the tick message topic."""
    return FolderTopic(_path(data_dir, "tick_messages"))


def ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored ticks. The result is empty until the first ingest creates the table."""
    return get_tick_table(data_dir).read(spark, schemas.TICKS)


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages currently retained in the topic."""
    return topic(data_dir).read(spark)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quote requests that producers sent to the price feed."""
    return spark.read.schema(schemas.REQUEST_SCHEMA).parquet(
        _path(data_dir, "quote_requests")
    )


def read_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quote requests as a stream."""
    return read_parquet_stream(
        spark, _path(data_dir, "quote_requests"), schemas.REQUEST_SCHEMA
    )


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded price feed responses, which may contain duplicates."""
    return spark.read.schema(schemas.RESPONSE_SCHEMA).parquet(
        _path(data_dir, "quote_responses")
    )


def watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user watchlists, one row per entry."""
    return spark.read.schema(schemas.WATCHLIST_SCHEMA).parquet(
        _path(data_dir, "watchlists")
    )


def questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the questions that users submitted to the analyst."""
    return spark.read.schema(schemas.QUESTION_SCHEMA).parquet(
        _path(data_dir, "analyst_questions")
    )


def read_question_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the analyst questions as a stream."""
    return read_parquet_stream(
        spark, _path(data_dir, "analyst_questions"), schemas.QUESTION_SCHEMA
    )
