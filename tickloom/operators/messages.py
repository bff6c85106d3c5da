"""Tick serialization as one UTF-8 JSON object per message, for batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tickloom.functions import json_text
from tickloom.functions.clock import parse_iso
from tickloom.functions.evaluation import with_pushdown_barrier
from tickloom.functions.numbers import finite

# Schema of a tick message's JSON payload.
PAYLOAD_SCHEMA = StructType(
    [
        StructField("event_time", StringType()),
        StructField("symbol", StringType()),
        StructField("price", DoubleType()),
        StructField("volume", DoubleType()),
        StructField("source", StringType()),
    ]
)
FIELDS = tuple(PAYLOAD_SCHEMA.names)
NUMBER_FIELDS = tuple(
    field.name for field in PAYLOAD_SCHEMA if field.dataType == DoubleType()
)
TEXT_FIELDS = tuple(name for name in FIELDS if name not in NUMBER_FIELDS)


def payload_text() -> Column:
    """Decode the payload to a string; null if it is not valid UTF-8."""
    return json_text.decode_utf8(F.col("payload"))


def encode(ticks: DataFrame, key: Column) -> DataFrame:
    """Serialize ticks to ``(key, payload)`` messages. JSON has no NaN or infinity, so they become null."""
    values = [
        finite(F.col(name)).alias(name) if name in NUMBER_FIELDS else name
        for name in FIELDS
    ]
    payload = F.to_json(F.struct(*values), {"ignoreNullFields": "false"})
    return ticks.select(
        key.cast("string").alias("key"), payload.cast("binary").alias("payload")
    )


def _parse_payloads(
    messages: DataFrame, schema: StructType, keep: Sequence[str]
) -> DataFrame:
    text, fields = F.col("_text"), F.col("_fields")

    def extract_field(field: StructField) -> Column:
        is_numeric = field.dataType == DoubleType()
        return (
            json_text.get_last_numeric_field(text, fields, field.name)
            if is_numeric
            else fields[field.name]
        )

    return (
        messages.select(*keep, payload_text().alias("_text"))
        .withColumn(
            "_fields", with_pushdown_barrier(json_text.parse_fields(text, schema))
        )
        .withColumn(
            "_fields",
            with_pushdown_barrier(F.when(json_text.is_object(text, fields), fields)),
        )
        .select(*keep, *[extract_field(field).alias(field.name) for field in schema])
    )


def decode(
    messages: DataFrame, fields: Sequence[str] = FIELDS, keep: Sequence[str] = ("seq",)
) -> DataFrame:
    """Deserialize each message to exactly one tick with the ``keep`` columns, ``fields`` and ``ts``.

    A payload that is not a single UTF-8 JSON object yields null fields. A missing field or quoted
    number nulls only that field. ``ts`` is parsed from ``event_time``, and is added only if that
    field is requested. Unrequested fields are skipped, so selecting fewer speeds up parsing.
    """
    ticks = _parse_payloads(
        messages, StructType([PAYLOAD_SCHEMA[name] for name in fields]), keep
    )
    if "event_time" not in fields:
        return ticks
    return ticks.withColumn("ts", with_pushdown_barrier(parse_iso(F.col("event_time"))))


def decode_prices(messages: DataFrame, keep: Sequence[str] = ("seq",)) -> DataFrame:
    """Deserialize messages to the ``keep`` columns, ``symbol``, ``ts`` and ``price``."""
    ticks = decode(messages, ("event_time", "symbol", "price"), keep)
    return ticks.select(*keep, "symbol", "ts", "price")


def extract_string_field(messages: DataFrame, name: str) -> DataFrame:
    """Extract the field ``name``, dropping messages where it is not a JSON string.

    ``decode`` is more lenient: it returns values of other types as text.
    """
    values = _parse_payloads(
        messages, StructType([StructField(name, VariantType())]), keep=()
    )
    return values.withColumn(
        name, with_pushdown_barrier(json_text.as_string(F.col(name)))
    ).dropna()


def inspect(messages: DataFrame) -> DataFrame:
    """Return each payload's size, JSON type, field names and text, without assuming a schema."""
    text = F.col("_text")
    field_names = F.col("_names")
    json_type = F.col("_kind")
    size = F.length("payload")
    # Safe to replace: in valid JSON, raw line breaks only occur as whitespace between tokens.
    one_line = F.regexp_replace(text, r"[\r\n]+", " ")
    return (
        messages.withColumn("_text", payload_text())
        .withColumn("_names", json_text.member_names(text))
        .withColumn(
            "_kind",
            F.when(field_names.isNull(), json_text.document_kind(text)).otherwise(
                "object"
            ),
        )
        .select(
            "seq",
            size.alias("payload_bytes"),
            F.coalesce(
                json_type, F.when(size > 0, "invalid").otherwise("missing")
            ).alias("json_kind"),
            F.array_join(F.sort_array(field_names), ",").alias("member_names"),
            F.when(json_type.isNotNull(), one_line).alias("rendered"),
        )
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the decoded tick to each message, with an error ``reason`` if decoding lost data.

    Missing, null and unknown fields are not errors, and neither is a null or empty payload.
    Only messages with a null ``price``, ``volume`` or ``ts`` are reparsed to determine the cause.
    """
    raw_fields = F.col("_members")
    has_null_field = (
        F.col("price").isNull() | F.col("volume").isNull() | F.col("ts").isNull()
    )

    def is_non_numeric(name: str) -> Column:
        return ~json_text.get_member_type(raw_fields, name).isin("number", "null")

    reason = (
        F.when(raw_fields.isNull() & (F.length("payload") > 0), "not_object")
        .when(is_non_numeric("price"), "bad_price")
        .when(is_non_numeric("volume"), "bad_volume")
        .when(F.col("event_time").isNotNull() & F.col("ts").isNull(), "bad_time")
    )
    reparsed_fields = F.when(
        has_null_field, json_text.parse_quoted_members(payload_text())
    )
    return (
        decode(messages, keep=messages.columns)
        .withColumn("_members", with_pushdown_barrier(reparsed_fields))
        .withColumn("reason", F.when(has_null_field, reason))
        .drop("_members")
    )


def find_uningested_messages(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the messages whose ``seq`` is not in the ``stored`` table.

    A topic retains only a small part of the table's history. Its ``seq`` range is computed
    first so that the table scan can skip files outside that range.
    """
    min_seq, max_seq = messages.agg(F.min("seq"), F.max("seq")).first()
    stored_seqs = stored.select("seq").filter(F.col("seq").between(min_seq, max_seq))
    return messages.join(stored_seqs, "seq", "left_anti")
