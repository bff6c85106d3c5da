"""Price feed client that sends a DataFrame of requests through a pluggable transport."""

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.defaults import (
    CALLS_PER_COMMIT,
    CURRENCY,
    MAX_IN_FLIGHT,
    REQUEST_TIMEOUT_SECONDS,
)

REPLY_SCHEMA = (
    "poll_id bigint, ids_param string, currency string, fetched_at timestamp, http_status int, "
    "body string, error string"
)


@dataclass(frozen=True)
class QuoteRequest:
    """A single poll request. ``attachment`` holds the optional input column of the same name."""

    poll_id: int
    ids_param: str
    currency: str
    attachment: Any = None

    @property
    def params(self) -> Mapping[str, str]:
        """The feed's query parameters for price, 24-hour volume and update time."""
        return {
            "ids": self.ids_param,
            "vs_currencies": self.currency,
            "include_last_updated_at": "true",
            "include_24hr_vol": "true",
        }


@dataclass(frozen=True)
class Reply:
    """The response or error for a request, with its fetch timestamp."""

    fetched_at: datetime
    http_status: int | None = None
    body: str | None = None
    error: str | None = None


# Takes a request and a timeout in seconds. Returns None if there is no response, and may raise.
Transport = Callable[[QuoteRequest, float], Reply | None]


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _wait_until(deadline: float) -> None:
    if (remaining := deadline - time.monotonic()) > 0:
        time.sleep(remaining)


@dataclass(frozen=True)
class HttpTransport:
    """Sends each request as an HTTP GET to ``url``."""

    url: str

    def __call__(self, request: QuoteRequest, timeout: float) -> Reply:
        separator = "&" if "?" in self.url else "?"
        request_url = f"{self.url}{separator}{urllib.parse.urlencode(request.params)}"
        try:
            response = urllib.request.urlopen(request_url, timeout=timeout)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            body = response.read().decode("utf-8", errors="replace")
        return Reply(_now(), response.status, body)


def with_recorded_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Left-join each request to its recorded response, for use by ``replay_recording``."""
    recorded_df = responses.dropDuplicates(["poll_id"]).select(
        "poll_id",
        F.struct("fetched_at", "http_status", "body", "error").alias("attachment"),
    )
    return requests.join(recorded_df, "poll_id", "left")


def replay_recording(request: QuoteRequest, timeout: float) -> Reply | None:
    """Return the request's recorded response, if any. Used as an offline transport."""
    return Reply(**request.attachment) if request.attachment else None


@dataclass(frozen=True)
class PriceFeed:
    """Wraps a transport with timeout, concurrency and batch size limits."""

    transport: Transport
    timeout: float = REQUEST_TIMEOUT_SECONDS
    max_in_flight: int = MAX_IN_FLIGHT
    calls_per_commit: int = CALLS_PER_COMMIT

    def send(self, requests: DataFrame, delay_seconds: float = 0) -> DataFrame:
        """Return one row per request with its response or error. Failed requests are not retried.

        Requests are sent every time the result is evaluated, so write it out before reading it.
        Each of the ``max_in_flight`` tasks sends one request at a time. If ``delay_seconds`` is
        set, a task's producers run round-robin, and each waits that long after each of its polls.
        """
        schema = StructType.fromDDL(REPLY_SCHEMA)
        arrow_schema = to_arrow_schema(schema)

        def send_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            next_poll_at: dict[int | None, float] = {}
            for batch in batches:
                rows = batch.to_pylist()
                for row in rows:
                    producer_id = row.pop("producer_id", None)
                    _wait_until(next_poll_at.get(producer_id, 0))
                    row |= self._exchange(QuoteRequest(**row))
                    next_poll_at[producer_id] = time.monotonic() + delay_seconds
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
            # Wait out the final delays too, since send() may be called again immediately.
            _wait_until(max(next_poll_at.values(), default=0))

        columns = [
            "poll_id",
            F.concat_ws(",", "ids").alias("ids_param"),
            F.coalesce("currency", F.lit(CURRENCY)).alias("currency"),
            *(["attachment"] if "attachment" in requests.columns else []),
        ]
        if delay_seconds:
            producer_window = Window.partitionBy("producer_id").orderBy(
                "requested_at", "poll_id"
            )
            partitioned_df = requests.repartition(self.max_in_flight, "producer_id")
            ranked_df = partitioned_df.withColumn(
                "turn", F.row_number().over(producer_window)
            )
            prepared_df = ranked_df.sortWithinPartitions("turn").select(
                "producer_id", *columns
            )
        else:
            prepared_df = requests.select(*columns).repartition(
                self.max_in_flight, "poll_id"
            )
        return prepared_df.mapInArrow(send_partition, schema)

    def _exchange(self, request: QuoteRequest) -> dict[str, Any]:
        try:
            reply = self.transport(request, self.timeout)
        except Exception as exc:
            reply = Reply(_now(), error=f"{type(exc).__name__}: {exc}")
        return vars(reply) if reply else {}
