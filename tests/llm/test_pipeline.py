from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    text,
    with_conflicting_columns,
)
from tests.support import collect_rows
from tickloom.llm import queries
from tickloom.llm.corpus import stored


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None, None),
        *[(20, text(0, 30), None)] * 2,
    ]
    docs = make_documents_df(spark, rows)
    result = stage(spark, with_conflicting_columns(docs), data_dir)
    assert {doc_id for (doc_id,) in collect_rows(result, "doc_id")} <= {
        row[0] for row in rows
    }
    if stage is not corpus_pipeline.STAGES[-1][1]:
        assert result.dtypes == docs.dtypes
        assert set(collect_rows(result)) <= set(collect_rows(docs))
    assert collect_rows(stage(spark, make_documents_df(spark, []), data_dir)) == []


def test_stages_handle_injected_defects_and_preserve_clean_documents(spark, data_dir):
    docs = queries.documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    high_quality_docs = docs.join(labels.filter("quality = 1"), "doc_id").filter(
        "n_chars > 3000"
    )
    # Synthetic data: high-quality documents in reverse word order, plus corrupted copies of them.
    bodies = sorted({body for (body,) in collect_rows(high_quality_docs, "text")})
    words_a, words_b = (body.split(" ")[::-1] for body in (bodies[0], bodies[-1]))
    clean_id, exact_dup_id, near_dup_id, overlap_id, low_quality_id = range(
        10_000, 10_005
    )
    injected = {
        clean_id: words_a,
        exact_dup_id: words_a,
        near_dup_id: [*words_a[:100], "changed", *words_a[101:]],
        overlap_id: [*words_b, *words_a[50:110]],
        low_quality_id: [f"{word.upper()}!!" for word in words_b],
    }
    docs = docs.union(
        make_documents_df(
            spark, [(doc_id, " ".join(words)) for doc_id, words in injected.items()]
        )
    )
    results = []
    for name, stage in corpus_pipeline.STAGES:
        results.append(docs := stored(stage(spark, docs, data_dir), name))
    filtered, deduplicated, cleaned = (
        dict(collect_rows(result, "doc_id", "text")) for result in results[:3]
    )

    assert injected.keys() & filtered.keys() == {
        clean_id,
        exact_dup_id,
        near_dup_id,
        overlap_id,
    }
    assert injected.keys() & deduplicated.keys() == {clean_id, overlap_id}
    assert (cleaned[clean_id], cleaned[overlap_id]) == (
        " ".join(words_a),
        " ".join(words_b),
    )
    assert all(
        len(body) == n_chars
        for body, n_chars in collect_rows(results[2], "text", "n_chars")
    )
    mixed = collect_rows(results[3], "doc_id", "text")
    assert set(mixed) < set(cleaned.items()) and len(set(mixed)) < len(mixed)
    first_pieces = collect_rows(results[4].filter("piece = 0"), "doc_id")
    assert Counter(first_pieces) == Counter(row[:1] for row in mixed)


def test_pipeline_packs_copies_into_separate_sequences(spark, data_dir):
    placements = collect_rows(corpus_pipeline.run(spark, data_dir), "bin_id", "doc_id")
    assert (
        len(set(placements))
        == len(placements)
        > len({doc_id for _, doc_id in placements})
    )
