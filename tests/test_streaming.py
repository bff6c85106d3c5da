"""Tests for streaming jobs across micro-batches, restarts and crashes, using synthetic messages."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    START,
    assert_same_rows,
    at,
    collect_column,
    delete_last_commit,
    make_df,
    make_messages_df,
    payload,
    collect_rows,
    make_ticks_df,
)
from tickloom import schemas
from tickloom.jobs.maintenance import merge_messages
from tickloom.operators.indicators import indicator_schema, with_indicators
from tickloom.operators.messages import decode_prices
from tickloom.operators.ticks import symbol_series
from tickloom.sources.tables import COMMIT_COLUMN, FolderTable
from tickloom.sources.topics import LATEST, read_parquet_stream, open_topic
from tickloom.streaming import answers, ingest, late, prices, windows
from tickloom.streaming.run import StreamRun

DAY = 86400
# The second micro-batch closes the first window, so the tick priced at 999 arrives late.
MICRO_BATCHES = [
    [
        payload("A", 5, 100),
        payload("A", 20, 102),
        payload("A", 30, 110),
        payload(None, 10, 10),
    ],
    [payload("A", 25, 104), payload("A", 180, 120)],
    [
        payload("A", 15, 999),
        payload("A", 130, 115),
        b'{"event_time": "soon", "price": 1}',
    ],
]


@pytest.fixture
def play(spark, topic, run):
    """Return a helper that writes payload batches to the topic, restarting the job for each.

    The last batch is then replayed to simulate a crash between writing output and committing.
    """

    def run_batches(start_query, *batches):
        for batch_index, payloads in enumerate(batches):
            topic.restore(
                make_messages_df(spark, payloads, first_seq=100 * batch_index)
            )
            start_query().awaitTermination()
        delete_last_commit(run)
        start_query().awaitTermination()

    return run_batches


def test_ingest_writes_each_message_exactly_once(spark, topic, any_table, run, play):
    play(lambda: ingest.start_ingest(spark, topic, any_table, run), *MICRO_BATCHES)
    stored_prices = collect_column(any_table.read(spark, schemas.TICKS), "price")
    assert stored_prices == [100, 102, 110, 10, 104, 120, 999, 115, 1]


@pytest.mark.parametrize("layout", ["new", "new by day", "filled before"])
def test_backfill_recovers_messages_after_checkpoint_loss(
    spark, topic, any_table, run, layout
):
    def publish_batch(first_seq):
        payloads = [payload("A", 0, 1), payload("A", first_seq * DAY, 2), b"no time"]
        topic.restore(make_messages_df(spark, payloads, first_seq))

    def run_ingest(stream_run):
        ingest.start_ingest(
            spark, topic, any_table, stream_run, "day" in layout
        ).awaitTermination()

    def read_stored_seqs():
        return [
            seq for (seq,) in collect_rows(any_table.read(spark, schemas.TICKS), "seq")
        ]

    new_checkpoint_run = replace(run, checkpoint=f"{run.checkpoint}-anew", start=LATEST)
    publish_batch(1)
    if layout == "filled before":
        any_table.append(make_ticks_df(spark, []))
    run_ingest(run)
    publish_batch(4)
    run_ingest(new_checkpoint_run)
    publish_batch(7)
    run_ingest(new_checkpoint_run)
    delete_last_commit(new_checkpoint_run)
    run_ingest(new_checkpoint_run)
    assert read_stored_seqs() == [1, 2, 3, 7, 8, 9]
    merge_messages(topic.read(spark), any_table)
    assert read_stored_seqs() == [*range(1, 10)]
    assert len(any_table.partition_values(spark, "tick_day")) == 5 * ("day" in layout)


def test_start_position_applies_only_to_new_checkpoint(spark, topic, table, run, play):
    runs = iter([replace(run, start=LATEST), run, replace(run, start=LATEST), run])
    play(lambda: ingest.start_ingest(spark, topic, table, next(runs)), *MICRO_BATCHES)
    assert collect_column(table.read(spark, schemas.TICKS), "price") == [
        104,
        120,
        999,
        115,
        1,
    ]


def test_max_files_per_trigger_limits_batch_size(spark, topic, table, run):
    topic.restore(
        make_messages_df(spark, MICRO_BATCHES[0]).repartitionByRange(4, "seq")
    )
    rate_limited_topic = open_topic(f"{topic.path}?maxFilesPerTrigger=2")
    ingest.start_ingest(spark, rate_limited_topic, table, run).awaitTermination()
    batch_counts_df = (
        table.read(spark, f"seq bigint, {COMMIT_COLUMN} string", COMMIT_COLUMN)
        .groupBy(COMMIT_COLUMN)
        .count()
    )
    assert collect_column(batch_counts_df, "count", by=COMMIT_COLUMN) == [2, 2]


def test_stream_run_defaults_to_latest_offset_and_one_minute_trigger():
    assert StreamRun("folder") == StreamRun("folder", "1 minute", "latest")
    with pytest.raises(ValueError, match="starts at"):
        StreamRun("folder", start="yesterday")


def test_each_message_is_stored_or_quarantined(
    spark, topic, table, side_table, run, play
):
    invalid_payloads = [b"\xff\xfe", payload("A", 2, "7")]
    play(
        lambda: ingest.start_validated_ingest(spark, topic, table, side_table, run),
        [payload("A", 1, 1), invalid_payloads[0]],
        [invalid_payloads[1], b"{}"],
    )
    assert collect_rows(table.read(spark, schemas.TICKS), "seq") == [(0,), (101,)]
    assert (
        collect_column(side_table.read(spark, ingest.QUARANTINE_SCHEMA), "payload")
        == invalid_payloads
    )


def test_console_prints_all_messages_without_truncation(spark, topic, run, capsys):
    valid_payloads = [
        payload("A" * 500, 0, 1),
        *(payload("A", step, 1) for step in range(1498)),
    ]
    topic.restore(make_messages_df(spark, [b"no JSON", *valid_payloads]))
    ingest.start_inspection(spark, topic, None, run).awaitTermination()
    output = capsys.readouterr().out
    assert "Batch 0: 1500 rows" in output
    assert "invalid" in output and all(
        message.decode() in output for message in valid_payloads
    )


def test_ingest_deduplicates_across_restarts(spark, topic, any_table, run, play):
    reformatted_duplicate = (
        b'{"price": 1.0, "symbol": "A", "event_time": "2024-01-01T01:00:01+01:00"}'
    )
    play(
        lambda: ingest.start_deduplicated_ingest(spark, topic, any_table, run),
        [payload("A", 1, 1), payload("A", 1, 1), payload("A", 1, None)],
        [reformatted_duplicate, payload("A", 1, None), payload("A", 1, 2)],
    )
    stored_df = any_table.read(spark, ingest.DISTINCT_TICK_SCHEMA)
    assert collect_rows(stored_df, "price") == [(1.0,), (2.0,), (None,)]


def test_deduplication_horizon_bounds_state_without_data_loss(
    spark, topic, any_table, run, play
):
    future, epoch = (
        (datetime(year, 1, 1) - START).total_seconds() for year in (2035, 1970)
    )
    first_batch = [
        payload("A", seconds, 1) for seconds in (5, epoch - 1, epoch, epoch, future)
    ]
    second_batch = [
        *first_batch,
        payload("A", 6, None),
        payload("A", 6, None),
        payload("B", 5, 1),
    ]
    queries = []

    def start_query():
        queries.append(ingest.start_deduplicated_ingest(spark, topic, any_table, run))
        return queries[-1]

    play(start_query, first_batch, second_batch)
    assert queries[1].lastProgress.stateOperators[0].numRowsTotal == 1
    topic.restore(
        make_messages_df(
            spark, [*second_batch, payload("C", 5, 1), payload("C", 5, 1)], 200
        )
    )
    merge_messages(topic.read(spark), any_table, distinct=True)
    stored_rows = collect_rows(
        any_table.read(spark, schemas.TICKS), "seq", "event_time", "ts"
    )
    assert [seq for seq, *_ in stored_rows] == [0, 1, 2, 4, 105, 107, 208]
    assert all(event_time == ts.isoformat() for _, event_time, ts in stored_rows)


@pytest.mark.parametrize("job", ["tumbling", "sliding", "final", "sessions", "alerts"])
def test_pre_epoch_ticks_are_not_late_in_first_batch(spark, topic, table, run, job):
    timestamps = [
        datetime(1, 1, 2),
        datetime(1969, 12, 31, 23, 53),
        datetime(1970, 1, 1),
    ]
    old_payloads = [
        payload("A", (ts - START).total_seconds(), price)
        for ts in timestamps
        for price in (1, 2)
    ]
    topic.restore(make_messages_df(spark, [*old_payloads, payload("B", 0, 1)]))
    watchlists = make_df(spark, [(1, 1, "A")], schemas.WATCHLIST_SCHEMA)
    sliding_window = windows.Windowing(slide=10)
    start_query, args, time_column = {
        "tumbling": (windows.start_live_averages, (table, run), "window_start"),
        "sliding": (
            windows.start_live_averages,
            (table, run, sliding_window),
            "window_start",
        ),
        "final": (windows.start_final_averages, (table, run), "window_start"),
        "sessions": (windows.start_feed_sessions, (table, run), "first_ts"),
        "alerts": (
            windows.start_price_alerts,
            (watchlists, table, run),
            "minute_start",
        ),
    }[job]
    start_query(spark, topic, *args).awaitTermination()
    assert {(ts,) for ts in timestamps} <= set(
        collect_rows(table.read(spark, f"{time_column} timestamp"))
    )


def test_windows_of_any_length_are_aligned_to_the_epoch(spark):
    ticks = make_ticks_df(spark, [("A", 0, 1.0)])
    [(start,)] = collect_rows(
        windows.Windowing(7).aggregate(ticks, F.count("*")), "window_start"
    )
    assert start <= START and (start - datetime(1970, 1, 1)).total_seconds() % 7 == 0


def test_live_averages_emit_changed_windows_and_drop_late_ticks(
    spark, topic, table, run, play
):
    play(lambda: windows.start_live_averages(spark, topic, table, run), *MICRO_BATCHES)
    revisions_df = table.read(spark, windows.REVISION_SCHEMA, COMMIT_COLUMN)
    assert [
        row[1:]
        for row in collect_rows(
            revisions_df, COMMIT_COLUMN, "window_start", "avg_price"
        )
    ] == [
        (at(0), 10.0),
        (at(0), 101.0),
        (at(30), 110.0),
        (at(0), 102.0),
        (at(180), 120.0),
        (at(120), 115.0),
    ]
    current_df = windows.read_current_averages(spark, table)
    assert collect_column(current_df, "avg_price", by="window_start") == [
        10,
        102,
        110,
        115,
        120,
    ]
    since_micros = int((at(120) - datetime(1970, 1, 1)).total_seconds()) * 1_000_000
    assert collect_rows(
        windows.read_current_averages(spark, table, since_micros), "avg_price"
    ) == [(115,), (120,)]


def test_closed_windows_are_evicted_from_state(spark, topic, run):
    topic.restore(make_messages_df(spark, MICRO_BATCHES[0] + MICRO_BATCHES[1]))
    console_query = windows.start_live_averages(spark, topic, None, run)
    console_query.awaitTermination()
    assert console_query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_uses_rocksdb_state_store_on_cluster(spark, topic, table, run, monkeypatch):
    monkeypatch.setattr("tickloom.streaming.run.is_local", lambda session: False)
    for batch_index, payloads in enumerate(MICRO_BATCHES[:2]):
        topic.restore(make_messages_df(spark, payloads, first_seq=100 * batch_index))
        query = windows.start_live_averages(spark, topic, table, run)
        query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    current_df = windows.read_current_averages(spark, table)
    assert collect_column(current_df, "avg_price", by="window_start") == [
        10,
        102,
        110,
        120,
    ]


def test_late_ticks_match_those_dropped_by_windowed_average(
    spark, topic, table, side_table, run, play
):
    play(
        lambda: late.start_late_ticks(spark, topic, table, side_table, run),
        *MICRO_BATCHES,
    )
    assert collect_rows(
        table.read(spark, late.LATE_TICK_SCHEMA), "price", "window_end"
    ) == [(999.0, at(30))]
    report_df = side_table.read(spark, late.LATENESS_REPORT_SCHEMA, COMMIT_COLUMN)
    assert collect_column(report_df, "late_ticks", by=COMMIT_COLUMN) == [0, 0, 1]


def test_window_is_written_once_on_close(spark, topic, table, run, play):
    play(
        lambda: windows.start_final_averages(spark, topic, table, run),
        *MICRO_BATCHES[:2],
    )
    stored_df = table.read(spark, windows.AVERAGE_SCHEMA)
    closed_windows = [(at(0), 3, 102), (at(30), 1, 110)]
    assert (
        collect_rows(stored_df, "window_start", "ticks", "avg_price") == closed_windows
    )


def test_open_session_window_resumes_after_restart(spark, topic, table, run, play):
    play(
        lambda: windows.start_feed_sessions(spark, topic, table, run),
        [payload("A", 0, 1), payload("A", 60, None)],
        [payload("A", 120, 3), payload("A", 240, 4)],
    )
    assert collect_rows(table.read(spark, windows.SESSION_SCHEMA)) == [
        ("A", at(0), at(120), 3, 2.0)
    ]


def test_alert_is_updated_instead_of_duplicated(spark, topic, table, run, play):
    watchlists = make_df(
        spark, [(1, 1, "A"), (1, 2, "A"), (2, 1, "A")], schemas.WATCHLIST_SCHEMA
    )
    play(
        lambda: windows.start_price_alerts(spark, topic, watchlists, table, run),
        [
            payload("A", 1, 100),
            payload("A", 2, 125),
            payload("B", 1, 1),
            payload("B", 2, 9),
        ],
        [payload("A", 3, 150)],
    )
    assert collect_rows(windows.get_alert_table(table).read(spark)) == [
        ("A", at(0), 100, 150, 0.5, 2)
    ]


def test_late_tick_does_not_overwrite_current_price(spark, topic, any_table, run, play):
    play(
        lambda: prices.start_current_prices(spark, topic, any_table, run),
        [payload("A", DAY, 1), payload("B", 5, 2), payload("C", 5, 3)],
        [payload("A", 0, 9), payload("B", 5, -1), payload("C", 6, None)],
    )
    current_df = prices.get_price_table(any_table).read(spark)
    assert collect_rows(current_df, "symbol", "price") == [
        ("A", 1.0),
        ("B", -1.0),
        ("C", 3.0),
    ]


@pytest.mark.parametrize("job", ["prices", "alerts"])
def test_small_batch_writes_only_updated_symbols(spark, topic, table, run, job):
    symbols = [f"S{i}" for i in range(50)]
    watchlists = make_df(
        spark, [(1, 1, symbol) for symbol in symbols], schemas.WATCHLIST_SCHEMA
    )
    start_query, inputs, keyed_table = {
        "prices": (prices.start_current_prices, [topic], prices.get_price_table(table)),
        "alerts": (
            windows.start_price_alerts,
            [topic, watchlists],
            windows.get_alert_table(table),
        ),
    }[job]

    def run_and_collect():
        start_query(spark, *inputs, table, run).awaitTermination()
        return collect_rows(keyed_table.read(spark))

    topic.restore(
        make_messages_df(
            spark, [payload(symbol, n, n) for symbol in symbols for n in (1, 2)]
        )
    )
    before = run_and_collect()
    original_files = set(Path(table.path).rglob("*.parquet"))
    topic.restore(make_messages_df(spark, [payload("S0", 2, 3)], first_seq=500))
    after = run_and_collect()
    assert after[0] != before[0] and after[1:] == before[1:]
    delete_last_commit(run)
    assert run_and_collect() == after
    assert all(file.exists() for file in original_files)
    assert table.read(spark, keyed_table.schema).count() == 51


def test_compaction_bounds_price_table_size_across_checkpoints(
    spark, topic, any_table, run
):
    new_checkpoint_run = replace(run, checkpoint=f"{run.checkpoint}-anew", start=LATEST)
    for i, stream_run in enumerate([run] * 5 + [new_checkpoint_run] * 2):
        if i != 5:
            payloads = [payload("BUSY", i, i), payload(f"S{i}", 0, i)]
            topic.restore(make_messages_df(spark, payloads, first_seq=10 * i))
        prices.start_current_prices(
            spark, topic, any_table, stream_run, 2
        ).awaitTermination()
    current_prices = collect_rows(
        prices.get_price_table(any_table).read(spark), "symbol", "price"
    )
    assert current_prices == [("BUSY", 6), *((f"S{i}", i) for i in (0, 1, 2, 3, 4, 6))]
    assert len(any_table.partition_values(spark, "part")) == 4


def test_streaming_indicators_match_batch_results(spark, topic, table, run, play):
    ticks = [
        payload("A", step, None if 8 <= step < 30 else 50 + step % 7)
        for step in range(40)
    ]
    out_of_order = payload("A", 3, 999)
    play(
        lambda: prices.start_indicators(spark, topic, table, run),
        ticks[:28],
        [*ticks[28:], out_of_order],
    )
    actual_df = table.read(spark, indicator_schema())
    history_df = decode_prices(topic.read(spark)).filter("price IS DISTINCT FROM 999")
    expected_df = (
        with_indicators(symbol_series(history_df)).to_frame().select(*actual_df.columns)
    )
    assert_same_rows(actual_df, expected_df)
    assert FolderTable(run.checkpoint).read(spark, schemas.PRICES).count() <= 20


def test_each_question_is_answered_once_with_as_of_price(
    spark, table, side_table, run, tmp_path
):
    questions_table = FolderTable(str(tmp_path / "inbox"))
    table.append(
        make_ticks_df(spark, [("BITCOIN", 10, 1500.5), ("BITCOIN", 9 * DAY, 7.0)])
    )

    def answer_questions():
        questions = read_parquet_stream(
            spark, questions_table.path, schemas.QUESTION_SCHEMA
        )
        answers.start_template_answers(
            questions, table, side_table, run
        ).awaitTermination()

    for question_id, seconds in enumerate([0, 5 * DAY]):
        questions_table.append(
            make_df(
                spark,
                [(question_id, at(seconds), *[None] * 4)],
                schemas.QUESTION_SCHEMA,
            )
        )
        answer_questions()
    delete_last_commit(run)
    answer_questions()
    assert collect_rows(side_table.read(spark, answers.TEMPLATE_ANSWER_SCHEMA)) == [
        (0, 0.0, None, "Bitcoin is trading around $0."),
        (1, 1500.5, at(10), "Bitcoin is trading around $1,500."),
    ]
