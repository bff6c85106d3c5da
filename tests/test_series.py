"""Segmented windows must match unsegmented windows, and segment sizes must stay bounded."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    make_df,
    get_physical_plan,
    collect_rows,
    make_ticks_df,
)
from tickloom.operators import cuts
from tickloom.operators.indicators import with_indicators
from tickloom.operators.joins import lookup, price_as_of
from tickloom.operators.series import running_count, running_max, running_sum
from tickloom.operators.ticks import (
    TICK_ORDER,
    get_latest_ticks_per_group,
    symbol_series,
)
from tickloom.session import configured

SEGMENT_ROWS = 200


@pytest.fixture(autouse=True)
def small_segments(spark):
    with configured(spark, {cuts.SEGMENT_ROWS_SETTING: SEGMENT_ROWS}):
        yield


def make_reference_window(start, end):
    return Window.partitionBy("symbol").orderBy(*TICK_ORDER).rowsBetween(start, end)


def generate_skewed_rows(null_price_steps=range(0)):
    """Generate one hot symbol with half its ticks at one timestamp, plus several rare symbols."""
    rng = random.Random(5)

    def generate_price(step):
        return (
            None
            if step in null_price_steps or rng.random() < 0.1
            else float(rng.randrange(0, 50))
        )

    rows = [("HOT", step, generate_price(step)) for step in range(1500)]
    rows += [("HOT", 1200, generate_price(1200)) for _ in range(1500)]
    rows += [(f"RARE-{step % 9}", step, generate_price(step)) for step in range(300)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(
    ("unpriced", "reads_twice"),
    [
        pytest.param(range(0), False, id="lead-ins"),
        pytest.param(range(90, 990), True, id="gap"),
    ],
)
def test_segmented_trailing_windows_match_unsegmented(spark, unpriced, reads_twice):
    ticks = make_ticks_df(spark, generate_skewed_rows(unpriced))
    segmented = with_indicators(symbol_series(ticks))
    assert segmented.has_cuts
    assert ("Union" in get_physical_plan(segmented.rows)) == reads_twice
    unsegmented = with_indicators(symbol_series(ticks, is_short=True))
    assert_same_rows(segmented.to_frame(), unsegmented.to_frame())


@pytest.mark.parametrize("before", [False, True])
@pytest.mark.parametrize("backwards", [False, True])
def test_segmented_running_aggregates_match_unsegmented(spark, before, backwards):
    ticks = make_ticks_df(spark, generate_skewed_rows(range(900)))
    price = F.col("price")
    segments = symbol_series(ticks).split()
    actual = (segments.reversed() if backwards else segments).running(
        before=before,
        rank=running_count(),
        total=running_sum(price),
        peak=running_max(price),
    )
    window = (
        make_reference_window(int(before), Window.unboundedFollowing)
        if backwards
        else make_reference_window(Window.unboundedPreceding, -int(before))
    )
    aggregates = {"rank": F.sum(F.lit(1)), "total": F.sum(price), "peak": F.max(price)}
    expected = ticks.withColumns(
        {name: agg.over(window) for name, agg in aggregates.items()}
    )
    assert_same_rows(actual.to_frame(), expected)


def test_ticks_with_equal_timestamps_are_split_across_segments(spark):
    segments = symbol_series(make_ticks_df(spark, generate_skewed_rows())).padded(5)
    sizes = [
        size
        for *_, size in segments.rows.groupBy(*segments.segment_keys).count().collect()
    ]
    assert max(sizes) < 1.5 * SEGMENT_ROWS
    assert sum(sizes) < 1.1 * len(generate_skewed_rows())


def test_short_series_use_unsegmented_window(spark):
    ticks = make_ticks_df(
        spark, [(f"COIN-{step % 40}", step, 1.0) for step in range(2000)]
    )
    assert "Join" not in get_physical_plan(with_indicators(symbol_series(ticks)).rows)


def test_segment_count_is_bounded(spark):
    row_count = 4 * 10**12
    assert row_count / cuts.rows_per_segment(spark, row_count) <= cuts.MAX_SEGMENTS


@pytest.mark.parametrize("count", [3, 1200])
def test_returns_latest_ticks_per_symbol(spark, count):
    ticks = make_ticks_df(spark, generate_skewed_rows())
    later_count = F.count("*").over(make_reference_window(1, Window.unboundedFollowing))
    expected = (
        ticks.withColumn("later", later_count)
        .filter(F.col("later") < count)
        .drop("later")
    )
    assert_same_rows(get_latest_ticks_per_group(ticks, ["symbol"], count), expected)


def test_price_as_of_matches_linear_search(spark):
    rows = [row for row in generate_skewed_rows(range(90, 990)) if row[2] is not None]
    probe_keys = [
        (symbol, step - 5)
        for symbol in ("HOT", "RARE-1", "ABSENT")
        for step in range(1400)
    ]
    probes = make_df(
        spark,
        [
            (probe_id, symbol, at(seconds))
            for probe_id, (symbol, seconds) in enumerate(probe_keys)
        ],
        "probe_id bigint, symbol string, at timestamp",
    )
    newest_first = sorted(rows, key=lambda row: row[1])[::-1]

    def find_latest_quote(symbol, seconds):
        candidates = (
            row for row in newest_first if row[0] == symbol and row[1] <= seconds
        )
        _, quote_seconds, price = next(candidates, (None, None, None))
        return at(quote_seconds), price

    actual = price_as_of(
        probes, make_ticks_df(spark, rows), "at", "probe_id", by_symbol=True
    )
    expected = [
        (probe_id, *find_latest_quote(*key)) for probe_id, key in enumerate(probe_keys)
    ]
    assert collect_rows(actual, "probe_id", "quote_ts", "quote_price") == expected


def test_lookup_uses_skew_join_when_table_is_too_large_to_broadcast(spark):
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    skewed_df = spark.range(60_000).select(join_key, F.xxhash64("id").alias("load"))
    skew_join_conf = {
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(spark, skew_join_conf):
        joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 60_000
        assert "skew=true" in get_physical_plan(joined_df)
