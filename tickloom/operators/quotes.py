"""Parse price feed responses into ticks.

A response body maps coin ids to their quote fields:
``{"bitcoin": {"usd": 1.5, "usd_24h_vol": 20.25, "last_updated_at": 1741177664}}``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from tickloom.defaults import FEED_LABEL
from tickloom.functions import json_text
from tickloom.functions.clock import iso_text
from tickloom.functions.evaluation import with_pushdown_barrier

# Feed field names for a coin's price, trailing 24-hour volume and update time.
PRICE_FIELD = "usd"
VOLUME_FIELD = "usd_24h_vol"
UPDATED_AT_FIELD = "last_updated_at"

FIRST_ERROR_STATUS = 400


def get_successful_responses(responses: DataFrame) -> DataFrame:
    """Return ``(poll_id, fetched_at, body)`` for successful polls, deduplicated by ``poll_id``.

    Rows with the same ``poll_id`` are duplicates. Each task deduplicates before the shuffle.
    """
    return (
        responses.filter(
            F.col("error").isNull() & (F.col("http_status") < FIRST_ERROR_STATUS)
        )
        .select("poll_id", "fetched_at", "body")
        .dropDuplicates(["poll_id"])
    )


def _parse_quotes_by_coin(*fields: str) -> Column:
    schema = StructType([StructField(name, VariantType()) for name in fields])
    return json_text.parse_object_map(F.col("body"), schema)


def coins(responses: DataFrame, *fields: str) -> DataFrame:
    """Explode each parseable ``body`` into ``coin_no`` (1-based), ``symbol`` and ``figures``.

    ``figures`` holds the requested ``fields`` as variants, so a missing field (SQL null) can be
    distinguished from an explicit JSON null.
    """
    entries = F.posexplode(_parse_quotes_by_coin(*fields))
    return (
        responses.select("*", entries.alias("coin_no", "symbol", "figures"))
        .withColumns({"coin_no": F.col("coin_no") + 1, "symbol": F.upper("symbol")})
        .drop("body")
    )


def parse_and_validate_quotes(responses: DataFrame) -> DataFrame:
    """Return one row per coin in each parseable response, with its validation status.

    The price must be numeric. The volume defaults to 0 if missing and must otherwise be numeric.
    ``after_bad`` flags whether an earlier coin in the response failed validation. It is computed
    from the per-response array, so coins are never shuffled or sorted.
    """

    def parse_quote(entry: Column) -> Column:
        raw_volume = entry["value"][VOLUME_FIELD]
        volume = F.when(raw_volume.isNull(), 0.0).otherwise(
            json_text.as_number(raw_volume)
        )
        price = json_text.as_number(entry["value"][PRICE_FIELD])
        return F.struct(
            entry["key"].alias("id"), price.alias("price"), volume.alias("volume")
        )

    def is_valid_quote(coin: Column) -> Column:
        return coin["price"].isNotNull() & coin["volume"].isNotNull()

    coin = F.col("coin")
    is_valid = is_valid_quote(F.col("coin"))
    status = (
        F.when(is_valid, "ok")
        .when(coin["price"].isNull(), "bad_price")
        .otherwise("bad_volume")
    )
    entries = F.map_entries(_parse_quotes_by_coin(PRICE_FIELD, VOLUME_FIELD))
    return (
        get_successful_responses(responses)
        .withColumn("event_time", iso_text("fetched_at"))
        .withColumn("coins", with_pushdown_barrier(F.transform(entries, parse_quote)))
        .withColumn(
            "first_bad", F.array_position(F.transform("coins", is_valid_quote), False)
        )
        .select("*", F.posexplode("coins").alias("coins_before", "coin"))
        .select(
            "poll_id",
            (F.col("coins_before") + 1).alias("coin_no"),
            "fetched_at",
            "event_time",
            F.upper(coin["id"]).alias("symbol"),
            status.alias("verdict"),
            F.when(is_valid, coin["price"]).alias("price"),
            F.when(is_valid, coin["volume"]).alias("volume"),
            F.col("first_bad").between(1, F.col("coins_before")).alias("after_bad"),
        )
    )


def quotes_to_ticks(
    quotes: DataFrame, source: str = FEED_LABEL, keep_after_bad: bool = False
) -> DataFrame:
    """Convert valid quotes to ticks, using the response's fetch time as the timestamp.

    By default, quotes after the first invalid one in a response are dropped as unreliable.
    """
    valid_quotes = quotes.filter(F.col("verdict") == "ok")
    return (
        valid_quotes if keep_after_bad else valid_quotes.filter(~F.col("after_bad"))
    ).select(
        "poll_id",
        "coin_no",
        "event_time",
        "symbol",
        "price",
        "volume",
        F.lit(source).alias("source"),
        F.col("fetched_at").alias("ts"),
        "after_bad",
    )
