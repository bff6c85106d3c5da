"""Exponential, time-windowed and time-weighted averages for irregularly spaced ticks."""

from collections.abc import Iterator
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.defaults import INDICATOR_LENGTH
from tickloom.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    micros_between,
    shift_time,
)
from tickloom.operators.cuts import SEGMENT
from tickloom.operators.series import (
    RunningAggregate,
    Segments,
    Series,
    running_max,
    running_min,
    running_sum,
)
from tickloom.operators.ticks import (
    normalize_ticks,
    symbol_series,
    filter_tradable_ticks,
)


def _solve_recurrence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``level`` with ``level + keep * previous level`` across a sorted partition."""
    prev_level = 0.0
    for batch in batches:
        decay = batch["keep"].to_numpy().copy()
        level = batch["level"].to_numpy().copy()
        # Prefix scan: each pass doubles the number of rows accumulated into every row.
        stride = 1
        while stride < len(level):
            level[stride:] += decay[stride:] * level[:-stride]
            decay[stride:] = decay[stride:] * decay[:-stride]
            stride *= 2
        level += decay * prev_level
        prev_level = level[-1] if len(level) else prev_level
        yield batch.set_column(
            batch.schema.get_field_index("level"), "level", pa.array(level)
        )


def _apply_recurrence(
    segments: Segments, decay: Column, increment: Column
) -> DataFrame:
    """Add ``level = increment + decay * previous level``, valid from a segment's first 0 decay."""
    df = segments.rows.withColumns({"keep": decay, "level": increment})
    sorted_df = df.sortWithinPartitions(*segments.segment_keys, *segments.order)
    return sorted_df.mapInArrow(_solve_recurrence, df.schema).drop("keep")


def compute_ema(ticks: DataFrame, span: int = INDICATOR_LENGTH) -> DataFrame:
    """Compute the exponential moving average over each symbol's full history as ``ema_<span>``.

    The EMA is seeded with the symbol's first price and forward-filled over ticks without a price.
    It is linear in its initial value, so the initial value for each segment of a long series can
    be derived exactly from one weighted sum per preceding segment.
    """
    alpha = 2 / (span + 1)
    segments = symbol_series(
        normalize_ticks(ticks).select("seq", "symbol", "ts", "price")
    ).split()
    running_window = segments.window.rowsBetween(Window.unboundedPreceding, 0)
    df = segments.rows.withColumn("prices_seen", F.count("price").over(running_window))
    if segments.has_cuts:
        # One row per segment of a split series, so the segment limit bounds the broadcast size.
        initial_levels = F.broadcast(
            _compute_segment_initial_levels(segments.cut_ones(), alpha)
        )
        df = df.join(initial_levels, segments.segment_keys, "left")
    else:
        df = df.withColumn("inherited", F.lit(None).cast("double"))
    price = F.col("price")
    prices_seen = F.col("prices_seen")
    initial_level = F.col("inherited")
    decay = F.when(price.isNull(), 1.0).when(prices_seen > 1, 1 - alpha).otherwise(0.0)
    first_ema = F.coalesce(price * alpha + initial_level * (1 - alpha), price)
    increment = (
        F.when(price.isNull(), 0.0)
        .when(prices_seen > 1, price * alpha)
        .otherwise(first_ema)
    )
    ema = F.when(prices_seen > 0, F.col("level")).otherwise(initial_level)
    return _apply_recurrence(replace(segments, rows=df), decay, increment).select(
        "seq", "symbol", "ts", "price", ema.alias(f"ema_{span}")
    )


def _compute_segment_initial_levels(segments: Segments, alpha: float) -> DataFrame:
    """Compute the EMA just before each segment, or null if the symbol has no earlier price."""
    price = F.col("price")
    later_prices = F.col("later_prices")
    following_window = segments.reversed().window.rowsBetween(
        Window.unboundedPreceding, -1
    )
    symbol_window = Window.partitionBy("symbol").orderBy(SEGMENT)
    earlier_prices = F.sum("prices").over(
        symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    segment_totals = (
        segments.rows.withColumn("later_prices", F.count(price).over(following_window))
        .groupBy("symbol", SEGMENT)
        .agg(
            F.count(price).alias("prices"),
            F.sum(price * alpha * F.pow(1 - alpha, later_prices)).alias("own_share"),
            F.max_by(price, F.when(price.isNotNull(), later_prices)).alias(
                "first_price"
            ),
        )
        .fillna(0.0, ["own_share", "first_price"])
        .withColumn("has_begun", earlier_prices > 0)
    )
    is_seeded = F.col("has_begun")
    segment_decay = F.pow(1 - alpha, "prices")
    decay = F.when(is_seeded, segment_decay).otherwise(0.0)
    increment = F.col("own_share") + F.when(is_seeded, 0.0).otherwise(
        segment_decay * F.col("first_price")
    )
    initial_level = F.when(is_seeded, F.lag("level").over(symbol_window))
    totals_by_symbol = Series(
        segment_totals, ["symbol"], [SEGMENT], is_short=True
    ).split()
    return _apply_recurrence(totals_by_symbol, decay, increment).select(
        "symbol", SEGMENT, initial_level.alias("inherited")
    )


def compute_trailing_time_average(
    ticks: DataFrame, seconds: int = 5 * MINUTE
) -> DataFrame:
    """For each tick, compute its symbol's price count, mean, min and max in the last ``seconds``.

    A sliding range frame would re-aggregate the whole window for every tick. Instead, time is split
    into panes of the window length. A tick's window is its current pane up to its offset, plus the
    previous pane from that offset on: one forward and one backward running aggregate.
    """
    window_micros = seconds * MICROS_PER_SECOND
    ts_micros = F.unix_micros("ts")
    offset = F.pmod(ts_micros, F.lit(window_micros))
    # Explode each tick into three roles, sorted at equal offsets to make both bounds inclusive.
    current_pane_role = 0
    output_role = 1
    next_pane_role = 2
    role = F.col("role")
    exploded_ticks = (
        filter_tradable_ticks(ticks)
        .withColumn(
            "role", F.explode(F.lit([current_pane_role, output_role, next_pane_role]))
        )
        .select(
            "seq",
            "symbol",
            "price",
            role,
            (
                ts_micros
                - offset
                + F.when(role == next_pane_role, window_micros).otherwise(0)
            ).alias("pane"),
            offset.alias("offset"),
        )
    )

    def build_aggregates(prefix: str, target_role: int) -> dict[str, RunningAggregate]:
        has_role = role == target_role
        price = F.col("price")
        return {
            f"{prefix}_ticks": running_sum(has_role.cast("int")),
            f"{prefix}_sum": running_sum(F.when(has_role, price).otherwise(0.0)),
            f"{prefix}_min": running_min(F.when(has_role, price)),
            f"{prefix}_max": running_max(F.when(has_role, price)),
        }

    tick_count = F.col("own_ticks") + F.col("earlier_ticks")
    return (
        Series(exploded_ticks, ["symbol", "pane"], ["offset", "role", "seq"])
        .split()
        .running(**build_aggregates("own", current_pane_role))
        .transform(lambda df: df.filter(role != current_pane_role))
        .reversed()
        .running(**build_aggregates("earlier", next_pane_role))
        .to_frame()
        .filter(role == output_role)
        .select(
            "seq",
            "symbol",
            F.timestamp_micros(F.col("pane") + F.col("offset")).alias("ts"),
            "price",
            tick_count.alias("span_ticks"),
            ((F.col("own_sum") + F.col("earlier_sum")) / tick_count).alias("avg_price"),
            F.least("own_min", "earlier_min").alias("min_price"),
            F.greatest("own_max", "earlier_max").alias("max_price"),
        )
    )


def compute_hourly_twap(ticks: DataFrame, max_age_seconds: int = MINUTE) -> DataFrame:
    """Compute each symbol's hourly time-weighted average price (TWAP).

    A price is valid until the symbol's next tick, for at most ``max_age_seconds``. An interval
    that crosses an hour boundary is split between the hours.
    """

    def add_interval_end(df: DataFrame, desc_window: WindowSpec) -> DataFrame:
        expiry = shift_time("ts", max_age_seconds)
        return df.withColumn("until", F.least(F.lag("ts").over(desc_window), expiry))

    hours = F.sequence(
        F.unix_micros(floor_time("ts", HOUR)),
        F.unix_micros("until") - 1,
        F.lit(HOUR * MICROS_PER_SECOND),
    )
    duration_micros = micros_between(
        F.greatest("ts", "hour_start"), F.least("until", shift_time("hour_start", HOUR))
    )
    desc_sort_keys = {
        "falling_ts": -F.unix_micros("ts"),
        "falling_seq": F.bitwise_not("seq"),
    }
    return (
        Series(
            filter_tradable_ticks(ticks).withColumns(desc_sort_keys),
            ["symbol"],
            list(desc_sort_keys),
        )
        .trailing(1, add_interval_end)
        .to_frame()
        .filter(F.col("until") > F.col("ts"))
        .withColumn("hour", F.explode(hours))
        .withColumn("hour_start", F.timestamp_micros("hour"))
        .groupBy("symbol", "hour_start")
        .agg(
            (F.sum(duration_micros) / MICROS_PER_SECOND).alias("covered_seconds"),
            (F.sum(F.col("price") * duration_micros) / F.sum(duration_micros)).alias(
                "weighted_price"
            ),
        )
    )
