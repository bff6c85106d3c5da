"""Poll scheduling that keeps each producer within the feed's rate limit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.defaults import POLL_SECONDS, REQUEST_TIMEOUT_SECONDS
from tickloom.functions.clock import MICROS_PER_SECOND, micros_between
from tickloom.operators.series import Series, running_max, running_sum
from tickloom.workspace import materialize

POLL_ORDER = ("requested_at", "poll_id")


def build_request_schedule(
    requests: DataFrame,
    responses: DataFrame,
    pause_seconds: float = POLL_SECONDS,
    timeout_seconds: float = REQUEST_TIMEOUT_SECONDS,
) -> DataFrame:
    """Return ``(poll_id, producer_id, send_at, done_at, wait_us)`` for every request.

    A producer sends one request at a time and pauses after each. A poll's duration is its
    recorded latency, capped at the timeout, or the full timeout if there is no response.

    Delays are propagated without iteration. A running sum of earlier durations and pauses gives
    the producer's busy time before each poll. The send time is that busy time plus the running
    maximum of (request time - busy time), up to and including the current poll.
    """
    pause, timeout = (
        F.lit(round(seconds * MICROS_PER_SECOND))
        for seconds in (pause_seconds, timeout_seconds)
    )
    latency = F.coalesce(micros_between("requested_at", "fetched_at"), timeout)
    fetch_times = responses.select("poll_id", "fetched_at").distinct()
    joined = requests.join(fetch_times, "poll_id", "left")
    duration = F.least(F.greatest(latency, F.lit(0)), timeout).alias("lasts")
    polls = materialize(joined.select("producer_id", *POLL_ORDER, duration), "polls")

    requested_at_us = F.unix_micros("requested_at")
    busy_us = F.zeroifnull("busy")
    send_at_us = F.col("idle") + busy_us
    return (
        Series(polls, ["producer_id"], POLL_ORDER)
        .split()
        .running(before=True, busy=running_sum(F.col("lasts") + pause))
        .running(idle=running_max(requested_at_us - busy_us))
        .to_frame()
        .select(
            "poll_id",
            "producer_id",
            F.timestamp_micros(send_at_us).alias("send_at"),
            F.timestamp_micros(send_at_us + F.col("lasts")).alias("done_at"),
            (send_at_us - requested_at_us).alias("wait_us"),
        )
    )
