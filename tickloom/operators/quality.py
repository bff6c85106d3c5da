"""Data quality checks for ticks: invalid rows, duplicates, feed gaps, stale quotes and price spikes."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.defaults import INDICATOR_LENGTH, POLL_SECONDS
from tickloom.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    timestamp_literal,
    micros_between,
    shift_time,
)
from tickloom.functions.numbers import relative_change
from tickloom.operators.series import Series, is_last_in_window, running_count
from tickloom.operators.ticks import (
    TICK_ORDER,
    is_tradable,
    filter_keyed_ticks,
    symbol_series,
    filter_tradable_ticks,
)
from tickloom.workspace import materialize

# Ticks that match on all of these columns are duplicates.
TICK_DEDUP_KEYS = ("ts", "symbol", "price", "volume", "source")


def with_verdict(ticks: DataFrame) -> DataFrame:
    """Trim and uppercase each tick's symbol, and add a data quality ``verdict``.

    The verdict is the first match among ``no_symbol``, ``no_time``, ``bad_price`` and
    ``duplicate``, otherwise ``ok``. The occurrence with the lowest ``seq`` is not a duplicate.
    Duplicates are processed as a series, so even a heavily skewed key is split across tasks.
    """
    normalized = ticks.withColumn(
        "symbol", F.upper(F.nullif(F.trim("symbol"), F.lit("")))
    )
    # Struct fields compare null-safely. The leading numeric key speeds up the sort.
    keys = {
        "micros": F.zeroifnull(F.unix_micros("ts")),
        "tick": F.struct(*TICK_DEDUP_KEYS),
    }
    dedup_series = Series(
        normalized.withColumns(keys).drop(*TICK_DEDUP_KEYS), list(keys), ["seq"]
    )
    verdict = (
        F.when(F.col("symbol").isNull(), "no_symbol")
        .when(F.col("ts").isNull(), "no_time")
        .when(~is_tradable(F.col("price")).eqNullSafe(True), "bad_price")
        .when(F.col("copy_no") > 1, "duplicate")
        .otherwise("ok")
    )
    return (
        dedup_series.split()
        .running(copy_no=running_count())
        .to_frame()
        .select("*", "tick.*")
        .select(*ticks.columns, verdict.alias("verdict"))
    )


def deduplicate_ticks(ticks: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Deduplicate ticks, keeping the lowest ``seq`` and computing ``extra_aggs`` for each group."""
    first_tick_aggs = F.min("seq").alias("seq"), F.min_by("event_time", "seq").alias(
        "event_time"
    )
    return ticks.groupBy(*TICK_DEDUP_KEYS).agg(*first_tick_aggs, *extra_aggs)


def unseen_ticks(
    ticks: DataFrame, stored: DataFrame, keep_own: bool = False
) -> DataFrame:
    """Return the ``ticks`` with no duplicate in ``stored``, scanning only their time range.

    Expects ticks with a symbol and timestamp. If ``keep_own`` is set, a stored row with the same
    ``seq`` does not count as a duplicate, because a retried batch is about to overwrite it.
    """
    min_ts_us, max_ts_us = ticks.agg(
        *(F.unix_micros(agg_fn("ts")) for agg_fn in (F.min, F.max))
    ).first()
    overlap = stored.filter(
        F.col("ts").between(timestamp_literal(min_ts_us), timestamp_literal(max_ts_us))
    )
    stored_keys = overlap.select(
        F.struct(*TICK_DEDUP_KEYS).alias("known"), F.col("seq").alias("known_seq")
    )
    is_duplicate = F.struct(*TICK_DEDUP_KEYS) == F.col("known")
    if keep_own:
        is_duplicate &= ~F.col("seq").eqNullSafe(F.col("known_seq"))
    return ticks.join(stored_keys, is_duplicate, "left_anti")


def find_feed_gaps(
    ticks: DataFrame, poll_seconds: int = POLL_SECONDS, min_missed: int = 4
) -> DataFrame:
    """Find gaps of at least ``min_missed`` consecutive missed polls in each symbol's series.

    Ticks are bucketed by the minimum gap length. A gap cannot fit inside one bucket, so only each
    bucket's first and last timestamps are shuffled and sorted.
    """
    min_gap_seconds = (min_missed + 1) * poll_seconds
    gap_us = micros_between("gap_start", "gap_end")
    buckets = filter_keyed_ticks(ticks).groupBy(
        "symbol", floor_time("ts", min_gap_seconds).alias("slot")
    )
    bucket_bounds = buckets.agg(
        F.min("ts").alias("gap_end"), F.max("ts").alias("last_ts")
    ).drop("slot")

    def add_gap_start(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("gap_start", F.lag("last_ts").over(window))

    return (
        Series(materialize(bucket_bounds, "slot-ends"), ["symbol"], ["last_ts"])
        .trailing(1, add_gap_start)
        .to_frame()
        .filter(gap_us >= min_gap_seconds * MICROS_PER_SECOND)
        .select(
            "symbol",
            "gap_start",
            "gap_end",
            (gap_us / MICROS_PER_SECOND).alias("gap_seconds"),
            (F.floor(gap_us / (poll_seconds * MICROS_PER_SECOND)) - 1).alias(
                "missed_polls"
            ),
        )
    )


def find_stale_quotes(ticks: DataFrame, min_ticks: int = INDICATOR_LENGTH) -> DataFrame:
    """Find runs of at least ``min_ticks`` ticks in which a symbol's price and volume are unchanged."""
    segments = symbol_series(filter_tradable_ticks(ticks)).split()
    runs = segments.transform(
        lambda df: _find_candidate_runs(df, segments.window, min_ticks)
    )
    return runs.stitched(_merge_runs).filter(F.col("ticks") >= min_ticks)


def _is_same_quote(window: WindowSpec, lag_offset: int) -> Column:
    price, volume = F.col("price"), F.col("volume")
    same_price = price.eqNullSafe(F.lag(price, lag_offset).over(window))
    return same_price & volume.eqNullSafe(F.lag(volume, lag_offset).over(window))


def _find_candidate_runs(
    ticks: DataFrame, window: WindowSpec, min_ticks: int
) -> DataFrame:
    """Return the first tick of each run that reaches ``min_ticks`` or may cross a segment boundary."""
    row_number = F.col("place")
    current_row = F.struct(row_number, "ts", "is_last")
    return (
        ticks.withColumns(
            {
                "place": F.row_number().over(window),
                "is_last": is_last_in_window(window),
                "starts": ~_is_same_quote(window, 1),
                "ends": ~_is_same_quote(window, -1),
            }
        )
        .filter(F.col("starts") | F.col("ends"))
        .withColumn(
            "last",
            F.when(F.col("ends"), current_row).otherwise(
                F.lead(current_row).over(window)
            ),
        )
        .filter("starts")
        .withColumn("ticks", F.col("last.place") - row_number + 1)
        .filter(
            (F.col("ticks") >= min_ticks) | (row_number == 1) | F.col("last.is_last")
        )
    )


def _merge_runs(runs: DataFrame, window: WindowSpec, is_first: Column) -> DataFrame:
    cumulative_frame = window.rowsBetween(Window.unboundedPreceding, 0)
    run_start = F.when(~F.col("continues"), F.struct(*TICK_ORDER))
    return (
        runs.withColumn("continues", is_first & _is_same_quote(window, 1))
        .withColumn("start", F.max(run_start).over(cumulative_frame))
        .groupBy(
            "symbol",
            F.col("start.seq").alias("first_seq"),
            F.col("start.ts").alias("first_ts"),
        )
        .agg(
            F.max("last.ts").alias("last_ts"),
            F.sum("ticks").alias("ticks"),
            F.max("price").alias("price"),
        )
    )


def detect_spikes(
    ticks: DataFrame,
    length: int = INDICATOR_LENGTH,
    threshold: float = 0.05,
    max_age_seconds: int = 5 * MINUTE,
) -> DataFrame:
    """Return the ticks whose relative deviation from the rolling median price exceeds ``threshold``.

    The median covers the previous ``length`` ticks. A tick is checked only if all of them are
    within ``max_age_seconds``, since the price may legitimately move during a gap.
    """

    def add_previous_prices(df: DataFrame, window: WindowSpec) -> DataFrame:
        is_recent = F.lag("ts", length).over(window) >= shift_time(
            "ts", -max_age_seconds
        )
        previous_prices = [
            F.lag("price", offset).over(window) for offset in range(1, length + 1)
        ]
        return df.withColumn(
            "earlier", F.when(is_recent, F.sort_array(F.array(*previous_prices)))
        )

    median_low = F.col("earlier")[(length - 1) // 2]
    median_high = F.col("earlier")[length // 2]
    return (
        symbol_series(filter_tradable_ticks(ticks))
        .trailing(length, add_previous_prices)
        .to_frame()
        .withColumn(
            "baseline", median_low if length % 2 else (median_low + median_high) / 2
        )
        .withColumn("deviation", relative_change(F.col("price"), F.col("baseline")))
        .filter(F.abs("deviation") > threshold)
        .select("seq", "symbol", "ts", "price", "baseline", "deviation")
    )
