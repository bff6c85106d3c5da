"""Jobs that rewrite or update tables must be idempotent."""

import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    collect_column,
    run_duckdb_query,
    make_messages_df,
    payload,
    collect_rows,
    make_ticks_df,
)
from tickloom import schemas
from tickloom.jobs import maintenance
from tickloom.jobs.derived_tables import IndicatorTable, WindowTable
from tickloom.operators.bars import compute_window_averages
from tickloom.operators.indicators import with_indicators
from tickloom.operators.quality import with_verdict
from tickloom.operators.ticks import normalize_ticks, symbol_series
from tickloom.plans.lake import compact_lake_by_day
from tickloom.plans.lake_sql import TICKS_PER_DAY
from tickloom.sources import datasets
from tickloom.sources.lakehouse import Lakehouse
from tickloom.sources.tables import FolderTable
from tickloom.streaming.ingest import start_ingest

DAY = 86400


@pytest.fixture
def growing_history(spark):
    """Five days of ticks in three batches. Later batches have late ticks, but none for day one."""
    rng = random.Random(11)

    def generate_ticks(count, first_day, symbols):
        prices = [None, None, 0.0, *range(1, 9)]
        times = range(first_day * DAY, 5 * DAY, DAY // 8)
        return [
            (rng.choice(symbols), rng.choice(times), rng.choice(prices))
            for _ in range(count)
        ]

    quiet_rows = [
        ("QUIET", step, 2.0 + step if step < 8 else None) for step in range(20)
    ]
    rows = quiet_rows + generate_ticks(180, 0, ["A", "B", None])
    rows += generate_ticks(50, 2, ["A", "NEW", None]) + generate_ticks(
        50, 3, ["A", "B", "NEW", "QUIET"]
    )
    all_ticks = make_ticks_df(spark, rows)
    seq = F.col("seq")
    return all_ticks, *map(
        all_ticks.where, (seq <= 200, seq.between(201, 250), seq > 240)
    )


def list_first_day_files(table):
    return sorted(Path(table.path, "tick_day=2024-01-01").iterdir())


def test_clean_table_is_idempotent(spark, odd_dir, table, side_table):
    source = datasets.get_tick_table(odd_dir)
    for _ in range(2):
        maintenance.clean_table(spark, source, table, side_table)
    clean_df = table.read(spark, schemas.TICKS)
    rejected_df = side_table.read(spark, schemas.TICKS)
    assert collect_rows(clean_df.union(rejected_df), "seq") == collect_rows(
        datasets.ticks(spark, odd_dir), "seq"
    )
    assert_same_rows(
        with_verdict(clean_df), clean_df.withColumn("verdict", F.lit("ok"))
    )


def test_backfill_inserts_only_missing_ticks(spark, topic, table, run):
    topic.restore(make_messages_df(spark, [payload("A", 1, 1)], first_seq=2))
    start_ingest(spark, topic, table, run).awaitTermination()
    messages = make_messages_df(spark, [payload("A", 0, price) for price in (7, 8, 9)])
    for batch in (messages.filter("seq < 3"), messages, messages):
        maintenance.merge_messages(batch, table)
    assert collect_column(table.read(spark, schemas.TICKS), "price") == [7.0, 1.0, 9.0]


def test_compaction_preserves_rows_without_duplicates(spark, odd_dir, any_table):
    source = datasets.get_tick_table(odd_dir)
    for rows_per_file in (10_000, 100):
        maintenance.compact_by_day(spark, source, any_table, rows_per_file)
    assert_same_rows(
        any_table.read(spark, schemas.TICKS), source.read(spark, schemas.TICKS)
    )
    report = maintenance.build_partition_report(spark, any_table)
    daily_stats = collect_rows(
        report, "tick_day", "ticks", "distinct_seq", "data_files"
    )
    assert [day for day, *_ in daily_stats] == [
        *(date(2024, 1, day) for day in (1, 2, 3)),
        None,
    ]
    for _, tick_count, distinct_seq_count, file_count in daily_stats:
        assert tick_count == distinct_seq_count
        assert tick_count / 100 <= file_count <= tick_count / 50 + 2


def test_compaction_report_matches_reference_sql(spark, folder):
    report = (
        compact_lake_by_day(spark, folder).filter("data_files >= 1").drop("data_files")
    )
    assert_same_rows(report, run_duckdb_query(folder, TICKS_PER_DAY))


def test_migration_assigns_unique_negative_sequence_numbers(spark, table, side_table):
    ticks = make_ticks_df(spark, [("A", 1, 1.0), ("A", 1, 1.0), (None, None, None)])
    table.append(ticks.drop("seq").withColumnRenamed("ts", "timestamp"))
    maintenance.migrate_table(spark, table, side_table)
    migrated_df = side_table.read(spark, schemas.TICKS)
    assert_same_rows(migrated_df.drop("seq"), ticks.drop("seq"))
    assert migrated_df.filter("seq < 0").select("seq").distinct().count() == 3


def test_lakehouse_load_copies_each_file_once(spark, table, tmp_path):
    lakehouse = Lakehouse(str(tmp_path / "warehouse"), "loaded", "parquet")
    for price in (1.0, 2.0):
        table.append(make_ticks_df(spark, [("A", 0, price)]))
        loaded_table = maintenance.load_into_lakehouse(spark, table, lakehouse)
    assert collect_rows(loaded_table.read(spark, schemas.TICKS), "price") == [
        (1.0,),
        (2.0,),
    ]
    assert (tmp_path / "warehouse" / "checkpoints").is_dir()


def test_incremental_indicator_table_matches_full_rebuild(
    spark, growing_history, table, side_table
):
    all_ticks, first_batch, second_batch, third_batch = growing_history
    indicator_table = IndicatorTable(table, side_table)
    indicator_table.build(first_batch)
    initial_files = list_first_day_files(table)
    for batch in (second_batch, third_batch, second_batch):
        indicator_table.add(batch)
    actual = indicator_table.read(spark)
    expected = with_indicators(symbol_series(normalize_ticks(all_ticks))).to_frame()
    assert_same_rows(actual, expected.select(*actual.columns))
    assert list_first_day_files(table) == initial_files


def test_late_tick_recomputes_only_affected_partitions(spark, table, side_table):
    prices = [[1, 2, 3, 4, 5, 6], [None] * 7, [7, 8, 9, 8], [7, 6], [5, 4, 3]]
    rows = [
        ("A", day * DAY, price)
        for day, day_prices in enumerate(prices)
        for price in day_prices
    ]
    ticks = make_ticks_df(spark, [("A", 60, 50.0), *rows])
    indicator_table = IndicatorTable(table, side_table)
    indicator_table.build(ticks.filter("seq > 1"))
    # Corrupt the last partition during the update so that any attempt to read it fails.
    [last_day_file] = Path(table.path, "tick_day=2024-01-05").glob("*.parquet")
    original_bytes = last_day_file.read_bytes()
    last_day_file.write_bytes(original_bytes[::-1])
    indicator_table.add(ticks.filter("seq = 1"))
    last_day_file.write_bytes(original_bytes)
    actual = indicator_table.read(spark)
    assert_same_rows(
        actual, with_indicators(symbol_series(ticks)).to_frame().select(*actual.columns)
    )


def test_incremental_window_table_matches_full_rebuild(
    spark, growing_history, table, side_table, monkeypatch
):
    def simulate_failure(*args):
        raise OSError("lost the cluster")

    all_ticks, first_batch, second_batch, third_batch = growing_history
    window_table = WindowTable(table, side_table)
    window_table.build(first_batch)
    initial_files = list_first_day_files(table)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="lost the cluster"
    ):
        patch.setattr(FolderTable, "replace_partitions", simulate_failure)
        window_table.add(second_batch)
    for batch in (second_batch, third_batch, second_batch):
        window_table.add(batch)
    columns = ("window_start", "symbol", "ticks", "avg_price")
    expected = compute_window_averages(all_ticks).select(*columns)
    assert_same_rows(window_table.read(spark).select(*columns), expected)
    assert list_first_day_files(table) == initial_files
