import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_rows
from tickloom.llm import queries
from tickloom.llm.token_counts import MergeTable, count_batch_tokens, with_token_counts


@pytest.fixture(scope="module")
def path():
    return queries.get_tokenizer_path(queries.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def table(path):
    return MergeTable.load(path)


@pytest.fixture(scope="module")
def library_count(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda body: len(tokenizer.encode(body or "", add_special_tokens=False))


EDGE_CASE_FRAGMENTS = (
    "'|'|s|t|re|ve|m|ll|d|l|S| | |\n|\t| |　|\x85|\x1c|0|½|=|é|aa|the|-".split("|")
)
fragment_strategy = st.sampled_from(
    [*EDGE_CASE_FRAGMENTS, "<|endoftext|>", "<|endof"]
) | st.characters(codec="utf-8")


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(fragment_strategy, max_size=25).map("".join), max_size=8))
def test_counts_match_reference_tokenizer(table, library_count, texts):
    (counts,) = count_batch_tokens([pa.array(texts, pa.string())], table)
    assert counts.to_pylist() == [library_count(body) for body in texts]


def test_handles_repeated_characters_long_words_and_unicode_scripts(
    table, library_count
):
    rng = random.Random(0)
    texts = [
        fragment * n
        for fragment in ("a", " ", "\n", "=", "0", "ab", "é", "😀")
        for n in range(70)
    ]
    texts.append("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=20_000)))
    code_points = [*range(0, 0xD800, 7), *range(0xE000, 0x34000, 7)]
    texts += [
        "".join(f"e{chr(p)}1{chr(p)}'s" for p in code_points[i::50]) for i in range(50)
    ]
    (counts,) = count_batch_tokens([pa.array(texts)], table)
    assert counts.to_pylist() == [library_count(body) for body in texts]


def test_handles_edge_case_rows_and_empty_input(spark, path, library_count):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    actual = with_token_counts(
        with_conflicting_columns(make_documents_df(spark, rows)), path
    )
    expected = [(doc_id, library_count(body)) for doc_id, body in rows]
    assert collect_rows(actual, "doc_id", "n_tokens") == expected
    assert collect_rows(with_token_counts(make_documents_df(spark, []), path)) == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        MergeTable.load(queries.get_tokenizer_path(queries.STORING_TOKENIZER))


def test_query_matches_reference_tokenizer(spark, data_dir, library_count):
    texts = collect_rows(queries.documents(spark, data_dir), "doc_id", "text")
    counts = [
        (doc_id, len(body.encode()), library_count(body)) for doc_id, body in texts
    ]
    expected = [(*row, row[2] > 1024) for row in counts]
    assert collect_rows(queries.token_counts(spark, data_dir)) == expected
