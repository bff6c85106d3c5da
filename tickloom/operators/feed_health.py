"""Price feed health reports: poll outcomes, missing coins and quote staleness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.defaults import POLL_SECONDS
from tickloom.functions import json_text
from tickloom.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    floor_time,
    micros_between,
    seconds_between,
)
from tickloom.functions.evaluation import with_pushdown_barrier
from tickloom.operators.bars import with_lagged_values
from tickloom.operators.quotes import (
    FIRST_ERROR_STATUS,
    UPDATED_AT_FIELD,
    coins,
    get_successful_responses,
)

_TOO_MANY_REQUESTS = 429
_OUTCOMES = (
    "unanswered",
    "failed",
    "rate_limited",
    "http_errors",
    "unreadable",
    "readable",
)


def _classify_responses(responses: DataFrame) -> DataFrame:
    status = F.col("http_status")
    outcome = (
        F.when(F.col("error").isNotNull() | status.isNull(), "failed")
        .when(status == _TOO_MANY_REQUESTS, "rate_limited")
        .when(status >= FIRST_ERROR_STATUS, "http_errors")
        .when(json_text.document_kind(F.col("body")) == "object", "readable")
        .otherwise("unreadable")
    )
    return responses.select(
        "poll_id", "fetched_at", outcome.alias("outcome")
    ).distinct()


def compute_hourly_poll_health(
    requests: DataFrame, responses: DataFrame, interval_seconds: int = POLL_SECONDS
) -> DataFrame:
    """Compute poll outcomes, latency and poll interval violations per producer and hour.

    Polls are pre-aggregated into time buckets one poll interval long. Every poll after the first
    in a bucket counts as ``too_soon``, and the first is compared with the previous bucket. As a
    result, only a producer's buckets are sorted, never its individual polls.
    """
    if HOUR % interval_seconds:
        raise ValueError(
            f"The pause must divide an hour, got {interval_seconds} seconds"
        )
    outcome = F.coalesce("outcome", F.lit("unanswered"))
    buckets = (
        requests.join(_classify_responses(responses), "poll_id", "left")
        .groupBy(
            "producer_id", floor_time("requested_at", interval_seconds).alias("slot")
        )
        .agg(
            F.count("*").alias("polls"),
            *[F.count_if(outcome == name).alias(name) for name in _OUTCOMES],
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
            F.sum(seconds_between("requested_at", "fetched_at")).alias("latency"),
        )
    )
    is_first_poll_early = (
        micros_between("previous_at", "first_at") < interval_seconds * MICROS_PER_SECOND
    )
    response_count = F.sum("polls") - F.sum("unanswered")
    return (
        with_lagged_values(
            buckets, "last_at", "slot", interval_seconds, ["previous_at"], "producer_id"
        )
        .withColumn(
            "too_soon", F.col("polls") - F.when(is_first_poll_early, 0).otherwise(1)
        )
        .groupBy("producer_id", floor_time("slot", HOUR).alias("hour_start"))
        .agg(
            *[F.sum(name).alias(name) for name in ("polls", *_OUTCOMES, "too_soon")],
            F.try_divide(F.sum("latency"), response_count).alias("mean_latency_s"),
        )
    )


def find_missing_coins(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Find coin IDs that were requested but are missing from an otherwise valid response."""
    returned_ids = with_pushdown_barrier(json_text.member_names(F.col("body")))
    parsed_responses = (
        get_successful_responses(responses)
        .select("poll_id", returned_ids.alias("answered"))
        .dropna()
    )
    requested_ids = F.array_distinct(F.array_compact("ids"))
    # Array differences take linear time, whereas a search per ID would be quadratic in long lists.
    outcomes = F.create_map(
        F.lit(True),
        F.array_except(requested_ids, "answered"),
        F.lit(False),
        F.array_intersect(requested_ids, "answered"),
    )
    is_missing = F.col("missed")
    return (
        requests.join(parsed_responses, "poll_id")
        .select(
            "producer_id",
            "requested_at",
            F.explode(outcomes).alias("missed", "coin_ids"),
        )
        .withColumn("coin_id", F.explode("coin_ids"))
        .groupBy("coin_id")
        .agg(
            F.count("*").alias("asked_polls"),
            F.count_if(is_missing).alias("missed_polls"),
            F.count_distinct(F.when(is_missing, F.col("producer_id"))).alias(
                "producers"
            ),
            F.min(F.when(is_missing, F.col("requested_at"))).alias("first_missed_at"),
            F.max(F.when(is_missing, F.col("requested_at"))).alias("last_missed_at"),
        )
        .filter(F.col("missed_polls") > 0)
    )


def compute_quote_ages(responses: DataFrame) -> DataFrame:
    """Compute the age of the feed's quotes at fetch time, per symbol."""
    age = (
        F.unix_micros("fetched_at")
        - F.col("updated").cast("double") * MICROS_PER_SECOND
    ) / MICROS_PER_SECOND
    return (
        coins(get_successful_responses(responses), UPDATED_AT_FIELD)
        .withColumn("updated", json_text.as_integer(F.col("figures")[UPDATED_AT_FIELD]))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("quotes"),
            F.count("updated").alias("dated_quotes"),
            F.count_distinct("updated").alias("distinct_updates"),
            F.avg(age).alias("mean_age_s"),
            F.max(age).alias("max_age_s"),
        )
    )
