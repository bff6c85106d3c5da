"""Schema profiling for topic messages and reconciliation against stored ticks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions import json_text
from tickloom.functions.clock import HOUR, floor_time
from tickloom.operators.joins import lookup
from tickloom.operators.messages import NUMBER_FIELDS, TEXT_FIELDS, payload_text
from tickloom.workspace import materialize


def profile_fields(messages: DataFrame) -> DataFrame:
    """Profile the topic's top-level fields and their JSON types to detect schema drift."""
    field_name = F.col("member_name")
    json_type = F.col("json_kind")
    matches_schema = (
        field_name.isin(*TEXT_FIELDS) & json_type.isin("string", "null")
    ) | (field_name.isin(*NUMBER_FIELDS) & json_type.isin("number", "null"))
    return (
        messages.select(
            "logged_at", F.explode(json_text.parse_quoted_members(payload_text()))
        )
        .groupBy(
            json_text.unquote_key(F.col("key")).alias("member_name"),
            json_text.get_json_type(F.col("value")).alias("json_kind"),
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("logged_at").alias("first_logged_at"),
            F.max("logged_at").alias("last_logged_at"),
        )
        .withColumn("fits_schema", matches_schema)
    )


def reconcile(messages: DataFrame, ticks: DataFrame) -> DataFrame:
    """Count stored, skipped and pending messages per topic partition and hour.

    A partition's watermark (``frontier``) is the arrival time of its latest stored message. A
    missing message counts as skipped if it arrived before the watermark, and as pending otherwise.
    """
    min_seq, max_seq = messages.agg(F.min("seq"), F.max("seq")).first()
    stored_seqs = ticks.filter(F.col("seq").between(min_seq, max_seq)).select(
        "seq", F.lit(True).alias("in_table")
    )
    flagged_messages = messages.select("seq", "topic_partition", "logged_at").join(
        stored_seqs, "seq", "left"
    )
    is_stored = F.col("in_table").isNotNull()
    # Materialize the watermarks so their size is known, avoiding a shuffle on a low-cardinality key.
    stored_by_partition = flagged_messages.filter(is_stored).groupBy("topic_partition")
    watermarks = materialize(
        stored_by_partition.agg(F.max("logged_at").alias("frontier")), "frontiers"
    )
    is_skipped = ~is_stored & (F.col("logged_at") < F.col("frontier")).eqNullSafe(True)
    return (
        lookup(flagged_messages, watermarks, ["topic_partition"])
        .groupBy("topic_partition", floor_time("logged_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(is_stored).alias("stored"),
            F.count_if(is_skipped).alias("skipped"),
            F.count_if(~is_stored & ~is_skipped).alias("pending"),
            F.min(F.when(is_skipped, F.col("seq"))).alias("first_skipped_seq"),
        )
    )
