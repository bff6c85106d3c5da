"""Tests for pairwise watchlist correlations and connected components."""

import random
from itertools import pairwise

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    make_df,
    collect_rows,
    make_ticks_df,
)
from tickloom import schemas
from tickloom.operators.components import connected_components
from tickloom.operators.correlations import compute_watchlist_correlations
from tickloom.plans.risk_sql import WATCHLIST_CORRELATIONS
from tickloom.sources import datasets


def test_correlations_match_sql_with_small_tiles_blocks_and_time_buckets(spark, folder):
    ticks_df = datasets.ticks(spark, folder)
    watchlists_df = datasets.watchlists(spark, folder)
    sizes = {"tile_symbols": 2, "block_size": 40, "stretch_minutes": 700}
    result_df = compute_watchlist_correlations(ticks_df, watchlists_df, **sizes)
    assert_same_rows(result_df, run_duckdb_query(folder, WATCHLIST_CORRELATIONS))


def test_correlations_across_time_buckets_match_numpy(spark):
    rng = np.random.default_rng(1)
    returns = rng.normal(0, 0.001, (2, 25_000)) + np.linspace(-0.001, 0.001, 25_000)
    closes = zip("AB", np.cumprod(1 + returns, axis=1).tolist())
    ticks = [
        (symbol, 60 * n, price)
        for symbol, prices in closes
        for n, price in enumerate(prices)
    ]
    # Two bursts of ticks, weeks apart, in which every return is exactly 0.25.
    ticks += [
        ("C", 60 * (start + n), 1.25**n) for start in (0, 24_000) for n in range(8)
    ]
    watchlists_df = make_df(
        spark, [(1, 1, symbol) for symbol in "ABC"], schemas.WATCHLIST_SCHEMA
    )
    assert collect_rows(
        compute_watchlist_correlations(make_ticks_df(spark, ticks), watchlists_df)
    ) == [
        (
            "A",
            "B",
            1,
            24_999,
            pytest.approx(np.corrcoef(returns[:, 1:])[0, 1], rel=1e-9),
        ),
        ("A", "C", 1, 14, None),
        ("B", "C", 1, 14, None),
    ]


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    nodes = random.Random(9).sample(range(1000), 300)
    path, (center, *leaves), cycle = nodes[:200], nodes[200:290], nodes[290:]
    edges = [
        *pairwise(path),
        *((center, leaf) for leaf in leaves),
        *pairwise([*cycle, cycle[0]]),
    ]
    degenerate_edges = [(-1, -1), (None, 5), edges[0], edges[0][::-1]]
    result_df = connected_components(
        make_df(spark, edges + degenerate_edges, "one int, other int")
    )
    components = (path, [center, *leaves], cycle)
    assert collect_rows(result_df) == sorted(
        (node, min(component)) for component in components for node in component
    )
