import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    run_duckdb_query,
    generate_unique_text,
    text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from tickloom.llm import queries, queries_sql, tiles
from tickloom.llm.corpus import BROADCAST_KEYS_SETTING, Corpus
from tickloom.llm.jaccard_join import (
    drop_near_duplicates,
    with_near_duplicate_components,
)
from tickloom.llm.pigeonhole import JaccardSimilarity, build_candidate_lists
from tickloom.session import configured

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_components(texts, shingle_words, threshold):
    shingle_sets = []
    for body in texts:
        words = (body or "").encode().lower().split()
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_words]) for start in starts}
        )
    components, link_counts = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and Fraction(overlap, len(left) + len(right) - overlap) >= Fraction(
            str(threshold)
        ):
            link_counts[i] += 1
            link_counts[j] += 1
            low, high = sorted((components[i], components[j]))
            components = [
                low if component == high else component for component in components
            ]
    return list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), components, link_counts)
    )


def generate_edit_chain(seed, n_words, count):
    """Yield texts, each with at most one word replaced, inserted or deleted from the last."""
    rng = random.Random(seed)
    words = generate_unique_text(seed, n_words)
    for _ in range(count):
        pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
        words[pos : pos + rng.randrange(2)] = generate_unique_text(
            rng.random(), rng.randrange(2)
        )
        yield rng.choice([" ", "\n"]).join(words).replace("w", rng.choice("wW"))


@pytest.fixture(scope="module")
def texts():
    # Cover sizes on both sides of the size-band boundaries.
    sizes = [1, 3, 5, 8, 11, 16, 20, 33, 36, 64, 68, 130, 259, 520]
    texts = [
        variant for size in sizes for variant in generate_edit_chain(size, size, 16)
    ]
    texts += [
        f"{text('boilerplate', 50)} {text(n, n % 12)}" for n in range(60)
    ] + EDGE_CASE_TEXTS * 2
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "length, threshold, block_sets",
    [(4, 0.85, 512), (5, 0.8, 3), (1, 0.4, 8), (2, 1.0, 512)],
)
def test_components_and_link_counts_match_brute_force(
    spark, texts, length, threshold, block_sets
):
    docs = with_conflicting_columns(make_documents_df(spark, texts)).repartition(4)
    components = with_near_duplicate_components(docs, length, threshold, block_sets)
    assert collect_rows(components, *RESULT_COLUMNS) == brute_force_components(
        texts, length, threshold
    )


@pytest.mark.parametrize("length, threshold, block_sets", [(5, 0.8, 2), (1, 0.6, 16)])
def test_keeps_lowest_doc_id_per_component(spark, texts, length, threshold, block_sets):
    deduplicated = drop_near_duplicates(
        make_documents_df(spark, texts), length, threshold, block_sets
    )
    components = {
        (component,)
        for _, _, component, _ in brute_force_components(texts, length, threshold)
    }
    assert collect_rows(deduplicated, "doc_id") == sorted(components)


@pytest.fixture
def verified(calls, monkeypatch):
    """Return an accumulator that counts the texts in all tiles passed to ``tiles._verify``."""

    def count_and_verify(tile, similarity, verify=tiles._verify):
        calls.add(len(tile))
        return verify(tile, similarity)

    monkeypatch.setattr(tiles, "_verify", count_and_verify)
    return calls


def generate_near_duplicates(count):
    words = generate_unique_text("original", 150)
    return [
        " ".join([*words[: n % 150], f"own{n}", *words[n % 150 + 1 :]])
        for n in range(count)
    ]


def test_deduplicates_large_near_duplicate_cluster_with_linear_work(spark, verified):
    cluster = generate_near_duplicates(1500)
    assert collect_rows(
        drop_near_duplicates(make_documents_df(spark, cluster), block_sets=50), "doc_id"
    ) == [(0,)]
    assert len(cluster) <= verified.value < 1.1 * len(cluster)


def test_counts_links_of_close_duplicates_without_pairwise_comparison(spark, verified):
    components = with_near_duplicate_components(
        make_documents_df(spark, generate_near_duplicates(600) * 2), block_sets=50
    )
    assert collect_rows(components, "component_id", "n_links") == [(0, 1199)] * 1200
    assert verified.value == 0


def test_components_match_brute_force_across_edit_distances(spark, monkeypatch):
    monkeypatch.setattr(tiles, "_SETS_PER_LOT", 16)
    rng, texts = random.Random(1), []
    for n in range(240):
        words = generate_unique_text("original", 100)
        for pos in rng.sample(range(100), n % 8):
            words[pos] = rng.choice(["", "other", f"own{n}"])
        texts.append(" ".join(words))
    components = with_near_duplicate_components(
        make_documents_df(spark, texts), 2, 0.8, block_sets=20
    )
    assert collect_rows(components, *RESULT_COLUMNS) == brute_force_components(
        texts, 2, 0.8
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        text(1, 20),
        text(1, 17),
        text(2, 200),
        text(2, 169),
        text(3, 140),
        text(3, 119),
    ]
    components = with_near_duplicate_components(
        make_documents_df(spark, texts), shingle_words=1, threshold=0.85
    )
    assert [row[1] for row in collect_rows(components, "doc_id", "component_id")] == [
        0,
        0,
        2,
        3,
        4,
        4,
    ]


def test_shared_boilerplate_alone_generates_no_candidates(spark):
    docs = make_documents_df(
        spark, [f"{text('same', 300)} {text(n, 200)}" for n in range(50)]
    )
    texts = Corpus.of(docs).texts()
    shingle_counts = texts.select("key", F.lit(496).cast("long").alias("n_shingles"))
    assert build_candidate_lists(
        shingle_counts, texts, JaccardSimilarity(5, Fraction(4, 5))
    ).isEmpty()


def test_handles_duplicate_and_null_ids(spark):
    text_a = text(1, 30)
    text_b = text(2, 30)
    text_c = text(3, 30)
    docs = make_documents_df(
        spark,
        [
            (5, text_a),
            (5, text_a),
            (5, text_b),
            (9, text_b),
            (None, text_a),
            (None, text_c),
        ],
    )
    assert collect_rows(
        with_near_duplicate_components(docs), "doc_id", "component_id", "n_links"
    ) == [
        *[(5, 5, 1)] * 3,
        (9, 5, 1),
        (None, 5, 1),
        (None, None, 0),
    ]
    with configured(spark, {BROADCAST_KEYS_SETTING: 0}):
        deduplicated = collect_rows(drop_near_duplicates(docs), "doc_id", "text")
    assert deduplicated == [*sorted([(5, text_a), (5, text_b)]), (None, text_c)]


def test_handles_empty_input(spark):
    assert (
        collect_rows(with_near_duplicate_components(make_documents_df(spark, []))) == []
    )


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_duckdb_query(data_dir, queries_sql.JACCARD_JOIN)
    assert_same_rows(queries.jaccard_join(spark, data_dir), expected)
