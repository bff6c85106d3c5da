"""Replay archived messages through a streaming job in their original arrival order.

A replay shows what a job would have emitted, dropped or stored before it runs on the live topic.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.functions.clock import DAY, floor_time, timestamp_literal
from tickloom.sources.tables import FolderTable
from tickloom.sources.topics import FolderTopic
from tickloom.workspace import make_unique_path


@dataclass(frozen=True)
class Replay:
    """Replays archived messages, unchanged, into a target topic.

    Timestamps are in epoch microseconds.
    """

    archive: DataFrame
    topic: FolderTopic

    def last_day_start(self) -> int:
        """Return the start of the day of the latest message, or 0 if the archive is empty."""
        day_start = F.unix_micros(floor_time(F.max("logged_at"), DAY))
        return self.archive.agg(day_start).first()[0] or 0

    def deliver(self, since: int | None = None, until: int | None = None) -> None:
        """Replay the messages logged from ``since`` (inclusive) to ``until`` (exclusive)."""
        messages = self.archive
        if since is not None:
            messages = messages.filter(F.col("logged_at") >= timestamp_literal(since))
        if until is not None:
            messages = messages.filter(F.col("logged_at") < timestamp_literal(until))
        self.topic.restore(messages)

    def by_period(
        self, period_seconds: int, start_job: Callable[[], StreamingQuery]
    ) -> None:
        """Replay the archive one period at a time, running the job to completion after each.

        The job is restarted for each period, so state carries over only through its checkpoint.
        """
        spark = self.archive.sparkSession
        period = F.unix_micros(floor_time("logged_at", period_seconds))
        # Stage the archive partitioned by period to avoid rescanning it for each one.
        staging_table = FolderTable(make_unique_path(spark, "deliveries"))
        staging_table.replace_partitions(
            self.archive.withColumn("period", period), "period"
        )
        for period_start in sorted(
            staging_table.partition_values(spark, "period"), key=int
        ):
            self.topic.restore(
                staging_table.read_partition(
                    spark, schemas.MESSAGE_SCHEMA, "period", period_start
                )
            )
            start_job().awaitTermination()
