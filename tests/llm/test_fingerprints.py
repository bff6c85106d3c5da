import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_unique_text,
    split,
    text,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan, collect_rows
from tickloom.llm import fingerprints
from tickloom.llm.fingerprints import (
    ScaledSketch,
    containment,
    jaccard,
    with_fingerprints,
)


def get_shingles(body):
    words = split((body or "").lower())
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def sketch_pairs(spark, pairs, sketch):
    df = make_df(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    return df.select("n", sketch.of("a").alias("a"), sketch.of("b").alias("b"))


def compute_similarity_metrics(spark, pairs, sketch):
    metrics = jaccard("a", "b").alias("jaccard"), containment("a", "b").alias(
        "containment"
    )
    return [
        row[1:]
        for row in collect_rows(
            sketch_pairs(spark, pairs, sketch).select("n", *metrics)
        )
    ]


def test_unsampled_sketch_gives_exact_jaccard_and_containment(spark):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        text(1, 40),
        text(1, 25).upper(),
        "ab c",
        "a bc",
        "la " * 30,
    ]
    pairs = [(a, b) for a in texts for b in texts]
    shingle_sets = [(get_shingles(a), get_shingles(b)) for a, b in pairs]
    expected = [(len(a & b) / len(a | b), len(a & b) / len(a)) for a, b in shingle_sets]
    assert (
        compute_similarity_metrics(spark, pairs, ScaledSketch(fraction=1)) == expected
    )


def test_sketch_keeps_hashes_below_threshold_or_falls_back_to_minimum(spark):
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (None, "x")]
        )
    )
    all_hashes = ScaledSketch(fraction=1).of("text")
    decoded = fingerprints.sketch_from_hex("fingerprint")
    df = with_fingerprints(docs).withColumns({"every": all_hashes, "read": decoded})
    actual = df.select("text", "every", "sketch", "read", "fingerprint").collect()
    assert len(actual) == len(EDGE_CASE_TEXTS) + 2
    for row in actual:
        assert len(row.every) == len(get_shingles(row.text))
        assert (
            row.sketch
            == row.read
            == ([h for h in row.every if h < 2**60] or [min(row.every)])
        )
        assert row.fingerprint == "".join(f"{value:016x}" for value in row.sketch)


def test_containment_detects_passage_in_100x_longer_text(spark):
    book = generate_unique_text("book", 80_000)
    contained = book[-800:]
    half_contained = book[500:900] + generate_unique_text("other", 400)
    pairs = [
        (" ".join(passage), " ".join(book))
        for passage in (contained, half_contained, generate_unique_text("other", 800))
    ]
    metrics = compute_similarity_metrics(spark, pairs, ScaledSketch())
    assert [containment_score for _, containment_score in metrics] == [
        1,
        pytest.approx(0.5, abs=0.15),
        0,
    ]
    assert all(jaccard_score < 0.02 for jaccard_score, _ in metrics)


def test_merged_sketches_equal_sketch_of_union(spark):
    sketch = ScaledSketch()
    word_lists = [generate_unique_text(n, 6 + n) for n in range(30)]
    pairs = [(" ".join(words[:5]), " ".join(words[1:])) for words in word_lists]
    merged = sketch_pairs(spark, pairs, sketch).select("n", sketch.merge("a", "b"))
    expected = with_fingerprints(
        make_documents_df(spark, [" ".join(words) for words in word_lists])
    )
    assert collect_rows(merged) == collect_rows(expected, "doc_id", "sketch")


def test_avoids_python_udfs_and_shuffles_and_handles_empty_input(spark, data_dir):
    plan = get_physical_plan(
        with_fingerprints(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert plan.count("regexp_extract_all") == 1
    assert collect_rows(with_fingerprints(make_documents_df(spark, []))) == []
