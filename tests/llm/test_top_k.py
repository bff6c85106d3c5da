import math
import random

import pytest

from tests.llm.support import run_duckdb_query, with_conflicting_columns
from tests.support import assert_same_rows, make_df, get_physical_plan, collect_rows
from tickloom.llm import queries, queries_sql
from tickloom.llm.top_k import BitSlicedIndex

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(rows, k):
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    for query_id, query in sorted(quantized.items()):
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in quantized.items()
            if vec_id != query_id
        )
        for rank, (neg_score, vec_id) in enumerate(scored[:k], 1):
            yield query_id, rank, vec_id, -neg_score


@pytest.mark.parametrize(
    "k, block_rows, block_queries", [(5, 4096, 2048), (3, 70, 40), (1, 2, 500)]
)
def test_search_matches_brute_force(spark, k, block_rows, block_queries):
    rng = random.Random(k)
    vectors = [[rng.gauss(0, 0.2) for _ in range(7)] for _ in range(100)]
    vectors += [[rng.choice([-0.004, 0.0, 0.004]) for _ in range(7)] for _ in range(40)]
    vectors += [vectors[0]] * 70 + [
        [0.0] * 7,
        [],
        [1.0],
        [-2.0] * 9,
        [1e6, -1e6] * 3,
        [-1e-9] * 7,
    ]
    vectors += [
        None,
        [None] * 7,
        [0.5, None],
        [math.nan] * 7,
        [1.0, math.inf],
        [-math.inf],
    ]
    rng.shuffle(vectors)
    rows = list(enumerate(vectors, -20))
    rows += rows[:10] + [(None, [9.0] * 7)]
    vectors_df = with_conflicting_columns(make_df(spark, rows, VECTORS_SCHEMA))
    result_df = BitSlicedIndex.build(vectors_df, block_rows=block_rows).search(
        vectors_df, k, block_queries
    )
    assert collect_rows(result_df) == list(brute_force_top_k(rows, k))


def test_search_handles_fewer_than_k_candidates_and_bigint_overflow(spark):
    vectors_df = make_df(
        spark, [(1, [1e12]), (2, [-1e12]), (3, [1e300])], VECTORS_SCHEMA
    )
    result_df = BitSlicedIndex.build(vectors_df).search(vectors_df, 5)
    assert collect_rows(result_df) == [(1, 1, 2, -(2**63)), (2, 1, 1, -(2**63))]


def test_search_is_empty_without_vectors_queries_or_candidates(spark):
    empty_df = make_df(spark, [], VECTORS_SCHEMA)
    single_df = make_df(spark, [(1, [1.0])], VECTORS_SCHEMA)
    for vectors_df, queries_df in [
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ]:
        assert (
            collect_rows(BitSlicedIndex.build(vectors_df).search(queries_df, 5)) == []
        )


def test_exact_top_k_matches_sql_without_cross_join(spark, data_dir):
    result_df = queries.exact_top_k(spark, data_dir)
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Cartesian", "Broadcast")
    )
    assert_same_rows(result_df, run_duckdb_query(data_dir, queries_sql.EXACT_TOP_K))
