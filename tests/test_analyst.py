"""Tests for question routing and model calls. All questions and API keys are synthetic."""

import io
import json
import urllib.request
from dataclasses import replace

import pytest

from tests.support import (
    at,
    run_duckdb_query,
    make_df,
    collect_records,
    collect_rows,
    make_ticks_df,
)
from tickloom import schemas
from tickloom.jobs import analyst
from tickloom.operators.prompts import Briefing, collect_market_summary
from tickloom.plans.analyst import live_model_answers
from tickloom.plans.analyst_sql import ANALYST_ANSWERS
from tickloom.sources.language_model import (
    API_KEY_ENV_VAR,
    ChatCompletionsClient,
    LanguageModel,
)

BRIEFING = Briefing("BITCOIN 1.500000", 42000.5)
FAKE_API_KEY = "made-up-key"


def make_questions_df(spark, rows):
    """Build a questions DataFrame from ``(demo_mode, has_key, question)`` tuples, with IDs from 1."""
    question_rows = [
        (question_id, at(0), None, *row) for question_id, row in enumerate(rows, 1)
    ]
    return make_df(spark, question_rows, schemas.QUESTION_SCHEMA)


def make_echo_model(call_counter, name="small", refused="refuse"):
    def client(model, messages):
        call_counter.add(1)
        [message] = messages
        if message["content"].endswith(refused):
            raise RuntimeError("overloaded")
        return f"{model} to {message['role']}: {message['content']}"

    return LanguageModel(client, name, max_in_flight=2)


def test_market_summary_aggregates_only_latest_ticks(spark):
    rows = [
        ("OLD", 0, 9),
        ("b", 1, 2),
        ("BITCOIN", 2, 1),
        ("BITCOIN", 3, 2),
        ("C", 3, None),
    ]
    assert collect_market_summary(make_ticks_df(spark, rows), limit=4) == Briefing(
        "BITCOIN 1.500000\nb 2.000000", 2.0
    )
    assert collect_market_summary(make_ticks_df(spark, [])) is None


def test_calls_model_once_per_model_routed_question(spark, any_table, calls):
    rows = [
        (None, True, "a"),
        (False, None, "b"),
        (False, True, "{c} %s"),
        (False, True, "refuse"),
    ]
    model = replace(make_echo_model(calls), calls_per_commit=1)
    for _ in range(2):
        analyst.answer_questions(
            make_questions_df(spark, rows), BRIEFING, model, any_table
        )
    prompt = "Analyze these prices: BITCOIN 1.500000. User Question: {c} %s"
    assert collect_rows(any_table.read(spark, analyst.ANSWERS_SCHEMA)) == [
        (1, "demo", "Bitcoin is trading around $42,000.", None),
        (2, "no_key", None, "Please provide an API Key."),
        (3, "model", f"small to user: {prompt}", None),
        (4, "model", None, "Error: overloaded"),
    ]
    assert calls.value == 2


def test_cached_prompts_are_resent_only_after_failure_or_model_change(
    spark, table, calls
):
    questions_df = make_questions_df(
        spark, [(False, True, text) for text in (None, "", "refuse", "")]
    )

    def run_with_cache(**model_kwargs):
        answers_df = analyst.answer_with_cache(
            questions_df, BRIEFING, make_echo_model(calls, **model_kwargs), table
        )
        return (
            collect_rows(answers_df, "first_question_id", "questions", "error"),
            calls.value,
        )

    assert run_with_cache() == ([(1, 3, None), (3, 1, "Error: overloaded")], 2)
    assert run_with_cache(refused="nothing") == ([(1, 3, None), (3, 1, None)], 3)
    assert run_with_cache() == ([(1, 3, None), (3, 1, None)], 3)
    assert run_with_cache(name="large") == (
        [(1, 3, None), (3, 1, "Error: overloaded")],
        5,
    )


def test_model_questions_return_error_without_endpoint(spark, odd_dir):
    error_fields = {"answer": None, "error": "Error: no model endpoint is configured"}
    expected = [
        row | error_fields if row["mode"] == "model" else row
        for row in collect_records(run_duckdb_query(odd_dir, ANALYST_ANSWERS))
    ]
    assert collect_records(live_model_answers(spark, odd_dir)) == expected


def test_chat_client_sends_api_key_and_returns_first_choice(monkeypatch):
    messages = [{"role": "user", "content": "Up or down?"}]

    def fake_urlopen(request, timeout):
        assert request.get_header("Authorization") == f"Bearer {FAKE_API_KEY}"
        assert json.loads(request.data) == {"model": "small", "messages": messages}
        choices = [{"message": {"content": text}} for text in ("Up.", "Down.")]
        return io.BytesIO(json.dumps({"choices": choices}).encode())

    monkeypatch.setenv(API_KEY_ENV_VAR, FAKE_API_KEY)
    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert (
        ChatCompletionsClient("https://model.invalid/chat")("small", messages) == "Up."
    )


def test_api_key_is_redacted_from_errors(monkeypatch):
    def failing_urlopen(request, timeout):
        raise OSError(f"{FAKE_API_KEY} was rejected")

    monkeypatch.setenv(API_KEY_ENV_VAR, FAKE_API_KEY)
    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    with pytest.raises(RuntimeError, match=r"^\*\*\* was rejected$"):
        ChatCompletionsClient("https://model.invalid/chat")("small", [])
