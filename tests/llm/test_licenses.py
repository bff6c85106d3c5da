import random
import re

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    run_duckdb_query,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from tickloom.llm import queries, queries_sql
from tickloom.llm.licenses import LICENSE_NOTICES, LicenseNotice, scan_licenses

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def edit_distance(source, target):
    prev_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        row = [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
        prev_row = row
    return prev_row[-1]


def brute_force_license_scan(body):
    words = list(WORD_PATTERN.finditer(body.encode().lower().decode()))
    matches = []
    word_spans = [
        (start, end)
        for start in range(len(words))
        for end in range(start + 1, len(words) + 1)
    ]
    span_texts = [
        " ".join(word[0] for word in words[start:end]) for start, end in word_spans
    ]
    for label, phrase, max_edits in LICENSE_NOTICES:
        candidates = [
            (edit_distance(span_text, phrase), *word_span)
            for word_span, span_text in zip(word_spans, span_texts)
            if abs(len(span_text) - len(phrase)) <= max_edits
        ]
        matched_positions = set()
        for edits, start, end in sorted(candidates):
            if (
                edits == 0
                or edits <= max_edits
                and not matched_positions & set(range(start, end))
            ):
                matched_positions |= set(range(start, end))
                char_span = words[start].start(), words[end - 1].end()
                matches.append((start, end, *char_span, label, phrase, edits))
    return sorted(matches)


def add_typos(rng, phrase, n_edits):
    chars = list(phrase)
    for _ in range(n_edits):
        pos = rng.randrange(len(chars) + 1)
        chars[pos : pos + rng.randrange(2)] = rng.choice(["", "x", "e", "é", "😀", " "])
    return "".join(
        rng.choice([" ", "-", ",\n"]) if c == " " else c for c in chars
    ).title()


def test_notices_match_brute_force(spark):
    # The misspelled notices are synthetic test data.
    rng = random.Random(0)
    texts = [
        rng.choice([" ", ". Ünï a ", ""]).join(
            add_typos(rng, notice.phrase, rng.randrange(notice.max_edits + 3))
            for notice in rng.choices(LICENSE_NOTICES, k=rng.randrange(1, 4))
        )
        for _ in range(250)
    ]
    scanned = (
        scan_licenses(make_documents_df(spark, texts))
        .select("doc_id", "notices")
        .collect()
    )
    actual = [[tuple(notice) for notice in row.notices] for row in sorted(scanned)]
    assert actual == [brute_force_license_scan(body) for body in texts]
    assert {notice[-1] for notices in actual for notice in notices} == {0, 1, 2, 3}


def test_labels_and_scores_for_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        f"{EDGE_CASE_TEXTS[-1]} CC BY-NC",
        "all rihgts reserved",
        "acc by cc bye",
    ]
    rows = [*enumerate(texts), (None, "cc_by"), (None, "cc_by")]
    scanned = scan_licenses(with_conflicting_columns(make_documents_df(spark, rows)))
    actual = collect_rows(scanned, "doc_id", "n_words", "labels", "score")
    assert actual[:3] == [(n, 0, [], 0) for n in range(3)]
    assert [row[1:] for row in actual[-5:]] == [
        (60_003, ["cc-by", "cc-by-nc"], 1),
        (3, ["reserved"], pytest.approx(17 / 19)),
        (4, [], 0),
        *[(2, ["cc-by"], 1)] * 2,
    ]


def test_custom_notices_allow_overlapping_matches(spark):
    scanned = scan_licenses(
        make_documents_df(spark, ["no no no no"]),
        [LicenseNotice("closed", "No, no!", 1)],
    )
    assert [notice.start_word for notice in scanned.first().notices] == [0, 1, 2]
    with pytest.raises(ValueError, match="more characters than edits"):
        scan_licenses(scanned, [LicenseNotice("vague", "ab", 2)])


def test_handles_empty_input(spark):
    assert collect_rows(scan_licenses(make_documents_df(spark, []))) == []


def test_query_matches_reference_sql_for_exact_phrases(spark, data_dir):
    expected = run_duckdb_query(data_dir, queries_sql.EXACT_LICENSE_PHRASES)
    actual = queries.license_scan(spark, data_dir).toArrow()
    assert_same_rows(actual.select(expected.column_names), expected)
    for base_labels, labels in collect_rows(actual, "base_labels", "labels"):
        assert not base_labels or set(base_labels.split(",")) <= set(labels.split(","))
