import random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    run_duckdb_query,
    split,
    text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    collect_column,
    get_physical_plan,
    collect_records,
    collect_rows,
)
from tickloom.llm import queries, queries_sql
from tickloom.llm.corpus import BROADCAST_KEYS_SETTING
from tickloom.llm.repeats import BUCKET_SIZE_SETTING, FAN_OUT_SETTING
from tickloom.llm.substring_dedup import remove_repeated_passages
from tickloom.session import configured


def brute_force_removed_positions(texts, window):
    seen, removed = set(), []
    for words in map(split, texts):
        removed.append(set())
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed[-1].update(range(start, start + window))
            seen.add(passage)
    return removed


@pytest.mark.parametrize(
    "window, settings",
    [
        (1, {}),
        (6, {BROADCAST_KEYS_SETTING: 0}),
        (6, {BUCKET_SIZE_SETTING: 3000, FAN_OUT_SETTING: 3}),
    ],
)
def test_removal_matches_brute_force(spark, window, settings):
    rng = random.Random(window)
    words = [
        "a",
        "A",
        "é",
        "a\x00",
        "eightchr",
        "eightchrs",
        "a-word-of-more-than-sixteen-bytes",
    ]
    texts = [
        "".join(
            word + rng.choice([" ", "\n", " \t"])
            for word in rng.choices(words, k=length)
        )
        for length in range(80)
    ]
    texts += (
        [f"{text(n, 5)} {text('hot', 30)}" for n in range(40)]
        + EDGE_CASE_TEXTS
        + ["ha " * 500]
    )
    docs = with_conflicting_columns(make_documents_df(spark, texts)).repartition(5)
    with configured(spark, settings):
        cleaned = remove_repeated_passages(docs, window)
    assert ("Broadcast" in get_physical_plan(cleaned)) == (
        BROADCAST_KEYS_SETTING not in settings
    )
    results = cleaned.select(
        "doc_id", "text", "n_words", "n_removed", "removed", "key"
    ).collect()
    assert len(results) == len(texts)
    for row, body, removed_positions in zip(
        sorted(results), texts, brute_force_removed_positions(texts, window)
    ):
        assert split(row.text) == [
            w for pos, w in enumerate(split(body)) if pos not in removed_positions
        ]
        assert (row.n_words, row.n_removed, row.key) == (
            len(split(body)),
            len(removed_positions),
            "extra",
        )
        assert [
            pos for start, end in row.removed for pos in range(start, end)
        ] == sorted(removed_positions)
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.removed, row.removed[1:])
        )
        assert removed_positions or row.text == body


def test_preserves_whitespace_around_remaining_words(spark):
    texts = ["p q r", " p q r\nkept\n\nlines p q r\tend p q r\n", "p  q\tr"]
    cleaned = remove_repeated_passages(make_documents_df(spark, texts), window=3)
    assert collect_column(cleaned, "text", by="doc_id") == [
        "p q r",
        " kept\n\nlines\tend\n",
        "",
    ]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [
        (None, "a b c"),
        (-7, "a b"),
        (-7, "a b"),
        (2**62, "x y 1"),
        (2**62, "x y 2"),
    ]
    cleaned = collect_rows(
        remove_repeated_passages(make_documents_df(spark, rows), 2),
        "doc_id",
        "n_removed",
    )
    assert cleaned == [(-7, 0), (-7, 0), (2**62, 0), (2**62, 2), (None, 2)]


def test_downstream_filter_does_not_reevaluate_udf(spark):
    filtered = remove_repeated_passages(make_documents_df(spark, ["a b"])).filter(
        "n_removed < n_words"
    )
    assert get_physical_plan(filtered).count("ArrowEvalPython") == 1


def test_handles_empty_input(spark):
    assert collect_records(remove_repeated_passages(make_documents_df(spark, []))) == []


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_duckdb_query(data_dir, queries_sql.SUBSTRING_DEDUP)
    assert_same_rows(queries.substring_dedup(spark, data_dir), expected)
