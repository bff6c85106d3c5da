"""CLI tests covering the pipeline from feed responses to the dashboard."""

import shlex

import pytest

from tests.support import assert_same_rows, run_duckdb_query, collect_rows
from tickloom import cli
from tickloom.cli.commands import COMMANDS
from tickloom.cli.options import UsageError
from tickloom.plans import feed_sql, history_sql, ingest_sql
from tickloom.sources.tables import FolderTable

TICKS_ARGS = "--table {data}/price_ticks.parquet"
TOPIC_ARGS = "--topic {data}/tick_messages.parquet"
REQUESTS_ARGS = "--requests {data}/quote_requests.parquet"
WATCHLISTS_ARGS = "--watchlists {data}/watchlists.parquet"
RESPONSES_ARGS = "--responses {data}/quote_responses.parquet"
QUESTIONS_PATH = "{data}/analyst_questions.parquet"
RUN_ONCE_ARGS = "--checkpoint {tmp}/checkpoint --once"
STREAM_ARGS = f"{TOPIC_ARGS} {RUN_ONCE_ARGS} --start earliest"
DERIVED_TABLE_ARGS = "--target {out} --ledger {tmp}/ledger"
STORED_TABLE_ARGS = "--table {tmp}/kept"
STORED_TABLE_OUTPUT_ARGS = STORED_TABLE_ARGS + " --output {out}"
# Use an unknown URL scheme so that polling fails without network access.
UNREACHABLE_FEED_ARGS = "--url nowhere://feed"


@pytest.fixture
def tickloom(spark, odd_dir, tmp_path):
    def execute(command):
        argv = shlex.split(
            command.format(data=odd_dir, tmp=tmp_path, out=tmp_path / "out")
        )
        cli.execute(spark, cli.parse(argv))

    return execute


@pytest.fixture
def output(spark, tmp_path):
    return lambda schema: FolderTable(str(tmp_path / "out")).read(spark, schema)


def test_pipeline_from_responses_to_dashboard(tickloom, output, odd_dir, capsys):
    tickloom("dashboard --table {tmp}/ticks")
    assert "No ticks" in capsys.readouterr().out
    tickloom(f"publish {RESPONSES_ARGS} --topic {{tmp}}/topic --source mirror")
    tickloom(
        f"ingest --topic {{tmp}}/topic --table {{tmp}}/ticks {RUN_ONCE_ARGS} --start earliest"
    )
    tickloom("dashboard --table {tmp}/ticks --length 3")
    stdout = capsys.readouterr().out
    assert all(text in stdout for text in ("Ethereum", "sma_3", "volume", "volatility"))
    tickloom(
        "sql --table {tmp}/ticks --output {out} --parameters '[\"mirror\"]' "
        "--statement 'SELECT count(*) AS ticks FROM ticks WHERE source = ?'"
    )
    published_count = run_duckdb_query(odd_dir, feed_sql.PUBLISH_QUOTES).num_rows
    assert collect_rows(output("ticks bigint")) == [(published_count,)]


def test_producer_warns_on_failed_polls(tickloom, output, caplog):
    tickloom(
        f"produce {UNREACHABLE_FEED_ARGS} --responses {{out}} --topic {{tmp}}/topic {RUN_ONCE_ARGS}"
    )
    assert collect_rows(output("outcome string")) == [("failed",)]
    assert "unknown url type" in caplog.text


def test_query_output_persists_after_intermediate_table_cleanup(
    tickloom, output, odd_dir
):
    tickloom("query --name stream_ingest --data {data} --output {out}")
    expected = run_duckdb_query(odd_dir, ingest_sql.STREAM_INGEST).select(
        ["seq", "price"]
    )
    assert_same_rows(output("seq bigint, price double"), expected)


def test_query_without_output_prints_all_rows_unless_limited(tickloom, odd_dir, capsys):
    tickloom("query --name moving_average --data {data}")
    line_count = capsys.readouterr().out.count("\n|")
    assert (
        line_count
        == 1 + run_duckdb_query(odd_dir, history_sql.MOVING_AVERAGE).num_rows
        > 1200
    )
    tickloom("query --name mean_prices --data {data} --max-rows 3")
    assert capsys.readouterr().out.count("\n|") == 1 + 3


@pytest.mark.parametrize(
    "lines",
    [
        [
            f"fetch {UNREACHABLE_FEED_ARGS} {REQUESTS_ARGS} --responses {{out}} --pause 0.001"
        ],
        [f"validate {RESPONSES_ARGS} --target {{tmp}}/good --quarantine {{out}}"],
        [f"republish {TICKS_ARGS} --topic {{out}}"],
        [f"ingest {STREAM_ARGS} --table {{tmp}}/ticks --quarantine {{out}}"],
        [f"ingest {STREAM_ARGS} --table {{out}} --distinct-within '1 hour'"],
        [f"inspect {STREAM_ARGS} --table {{out}}"],
        [
            f"averages {STREAM_ARGS} --table {{out}} --final --window 60 --slide 20 --delay 5"
        ],
        [f"late-ticks {STREAM_ARGS} --table {{tmp}}/late --report {{out}}"],
        [f"sessions {STREAM_ARGS} --table {{out}}"],
        [f"ingest {STREAM_ARGS} --table {{out}} --by-day"],
        [
            f"alerts {STREAM_ARGS} {WATCHLISTS_ARGS} {STORED_TABLE_ARGS}",
            f"show-alerts {STORED_TABLE_OUTPUT_ARGS}",
        ],
        [
            f"current-prices {STREAM_ARGS} {STORED_TABLE_ARGS} --compact-every 5",
            f"show-prices {STORED_TABLE_OUTPUT_ARGS}",
        ],
        [f"indicators {STREAM_ARGS} --table {{out}} --length 3"],
        [
            f"end-to-end {RESPONSES_ARGS} --topic {{tmp}}/t --checkpoint {{tmp}}/c --table {{out}}"
        ],
        [f"ask --question 'Up or down?' {TICKS_ARGS} --output {{out}}"],
        [f"answer --questions {QUESTIONS_PATH} {TICKS_ARGS} --answers {{out}}"],
        [f"answer-cached --questions {QUESTIONS_PATH} {TICKS_ARGS} --cache {{out}}"],
        [
            f"answer-stream --inbox {QUESTIONS_PATH} {TICKS_ARGS} --answers {{out}} {RUN_ONCE_ARGS}"
        ],
        [f"clean {TICKS_ARGS} --target {{out}} --quarantine {{tmp}}/rejected"],
        [f"backfill {TOPIC_ARGS} --table {{out}}"],
        [f"compact {TICKS_ARGS} --target {{out}} --rows-per-file 500"],
        [
            f"compact {TICKS_ARGS} --target ageing_ticks",
            "expire --table ageing_ticks --archive {tmp}/archive --before 2025-02-28",
            "show-archive --archive {tmp}/archive --output {out}",
        ],
        [f"adopt {TICKS_ARGS} --target {{out}}"],
        ["load --inbox {data}/price_ticks.parquet --warehouse {out}"],
        [
            f"build-indicators {TICKS_ARGS} {DERIVED_TABLE_ARGS}",
            f"update-indicators {TOPIC_ARGS} {DERIVED_TABLE_ARGS}",
        ],
        [
            f"build-averages {TICKS_ARGS} {DERIVED_TABLE_ARGS}",
            f"update-averages {TOPIC_ARGS} {TICKS_ARGS} {DERIVED_TABLE_ARGS}",
        ],
    ],
    ids=lambda lines: lines[-1].split()[0],
)
def test_command_writes_output_table(tickloom, output, lines):
    for line in lines:
        tickloom(line)
    assert not output("seq bigint").isEmpty()


@pytest.mark.parametrize(
    "line",
    [
        "publish --responses {tmp}/mistyped --topic {out}",
        "clean --table {tmp}/mistyped --target {out} --quarantine {tmp}/rejected",
        f"averages {STREAM_ARGS} --final",
        f"ingest {STREAM_ARGS} --table {{out}} --quarantine {{tmp}}/bad --distinct-within '1 day'",
    ],
    ids=lambda line: line.split()[0],
)
def test_invalid_options_raise_usage_error(tickloom, tmp_path, line):
    with pytest.raises(UsageError):
        tickloom(line)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("name", COMMANDS)
def test_help_lists_required_options(name, capsys):
    with pytest.raises(SystemExit):
        cli.parse([name, "--help"])
    help_text = capsys.readouterr().out
    assert all(f"--{option}" in help_text for option in COMMANDS[name].required)


@pytest.mark.parametrize("option", ["--limit 0", "--length -1", "--format iceberg"])
def test_error_message_includes_invalid_value(option, capsys):
    with pytest.raises(SystemExit):
        cli.parse(f"dashboard --table lake/ticks {option}".split())
    assert option.split()[1] in capsys.readouterr().err.splitlines()[-1]


def test_storage_options_map_to_session_config():
    line = "dashboard --table lake.t --format iceberg --warehouse s3a://w --endpoint s.invalid"
    config = cli.build_session_config(
        cli.parse(f"{line} --region r --session-catalog hive".split())
    )
    assert config["spark.hadoop.fs.s3a.endpoint.region"] == "r"
    assert config["spark.sql.catalog.spark_catalog.type"] == "hive"
    assert config["spark.sql.catalog.lake.warehouse"] == "s3a://w"
    assert config["spark.hadoop.fs.s3a.endpoint"] == "s.invalid"
