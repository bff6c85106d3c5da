"""Output locations for queries that write data."""

from pyspark.sql import SparkSession

from tickloom.sources.tables import FolderTable
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.run import StreamRun
from tickloom.workspace import make_unique_path


class QueryOutputs:
    """The tables, topic and checkpoint for one query run, stored in a new shared directory."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.folder = make_unique_path(spark, label)
        self.topic = FolderTopic(f"{self.folder}/topic")
        self.run = StreamRun.catch_up(f"{self.folder}/checkpoint")

    def table(self, name: str) -> FolderTable:
        """Return this run's output table with the given name."""
        return FolderTable(f"{self.folder}/{name}")
