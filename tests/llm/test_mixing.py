import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_rows
from tickloom.llm.mixing import mix_sources, compute_sampling_rates


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["hot"] * 9000 + ["rare"] * 1000 + [None] * 4000
    return make_documents_df(
        spark, [(n, "ten bytes.", source) for n, source in enumerate(sources)]
    )


def test_sampling_rates_match_source_weights(docs):
    rates = compute_sampling_rates(docs, {"hot": 1, "rare": 3, "absent": 4}, epochs=2)
    assert collect_rows(rates, "source", "weight", "rate") == [
        ("hot", 0.25, pytest.approx(7 / 9)),
        ("rare", 0.75, pytest.approx(21)),
        (None, 0, 0),
    ]
    sqrt_weights = [
        weight
        for _, weight in collect_rows(compute_sampling_rates(docs), "source", "weight")
    ]
    assert sqrt_weights == pytest.approx([3 / 6, 1 / 6, 2 / 6])


def test_copy_counts_follow_poisson_distribution(docs):
    mixed = mix_sources(docs, {"hot": 4500, "rare": 3500, None: 6000})
    rows = collect_rows(mixed, "doc_id", "source", "copy", "n_copies")
    counts = Counter((doc_id, source) for doc_id, source, *_ in rows)
    assert all(copy < n == counts[doc_id, source] for doc_id, source, copy, n in rows)
    assert len(set(rows)) == len(rows)
    observed = Counter((source, n) for (_, source), n in counts.items())
    for source, size, rate in [
        ("hot", 9000, 0.5),
        ("rare", 1000, 3.5),
        (None, 4000, 1.5),
    ]:
        for n in range(1, 9):
            expected = size * math.exp(-rate) * rate**n / math.factorial(n)
            assert abs(observed[source, n] - expected) <= 4 * math.sqrt(expected) + 1


def test_order_is_shuffled_and_depends_only_on_seed(docs):
    def get_shuffled_ids(df, seed):
        return (
            mix_sources(df, seed=seed).select("doc_id").toArrow()["doc_id"].to_pylist()
        )

    ids = get_shuffled_ids(docs, 1)
    assert ids == get_shuffled_ids(docs.repartition(7), 1) != get_shuffled_ids(docs, 2)
    assert sum(a < b for a, b in zip(ids, ids[1:])) / len(ids) == pytest.approx(
        0.5, abs=0.02
    )
    assert sum(a == b for a, b in zip(ids, ids[1:])) < 10


def test_large_sampling_rate_generates_all_copies(spark):
    mixed = mix_sources(
        make_documents_df(spark, ["only"]), epochs=50_000, size=F.lit(1)
    )
    copies = collect_rows(mixed, "copy", "n_copies")
    assert copies == [(n, len(copies)) for n in range(len(copies))]
    assert abs(len(copies) - 50_000) < 4 * math.sqrt(50_000)


def test_samples_edge_case_rows_like_regular_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
        (60, "", "void"),
    ]
    mixed = mix_sources(
        with_conflicting_columns(make_documents_df(spark, rows)), epochs=20
    )
    actual = collect_rows(mixed, "doc_id", "text", "rate", "_table", "n_copies")
    assert {row[:4] for row in actual} == {
        (*row, "extra", "extra") for row in rows[:-1]
    }
    duplicate_copy_counts = [n for doc_id, *_, n in actual if doc_id == 50]
    assert len(duplicate_copy_counts) == 2 * duplicate_copy_counts[0]


def test_handles_empty_input_and_rejects_negative_weights(spark, docs):
    assert collect_rows(mix_sources(make_documents_df(spark, []))) == []
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(docs, {"hot": -1})
