import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import with_conflicting_columns
from tests.support import make_df, collect_rows
from tickloom.llm import queries
from tickloom.llm.packing import (
    CAPACITY,
    MAX_PER_SOURCE,
    _pack_best_fit,
    pack_sequences,
)

LENGTHS_SCHEMA = "doc_id long, source string, text string, n_tokens long"


def pack_and_validate_bins(pieces, capacity, max_per_source):
    bins = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.bin_offset, piece.n_tokens)):
        assert piece.bin_offset == sum(
            previous.n_tokens for previous in bins[piece.bin_id]
        )
        bins[piece.bin_id].append(piece)
    for bin_pieces in bins.values():
        source_counts = Counter(
            piece.source for piece in bin_pieces if piece.source is not None
        )
        clusters = [piece.cluster for piece in bin_pieces if piece.cluster is not None]
        assert sum(piece.n_tokens for piece in bin_pieces) <= capacity
        assert max(source_counts.values(), default=0) <= max_per_source
        assert len(set(clusters)) == len(clusters)
    return bins


bitmask_strategy = st.sampled_from([0, 1, 2, 4, 8])


@given(
    st.lists(
        st.tuples(st.integers(0, 12), bitmask_strategy, bitmask_strategy), max_size=40
    ),
    st.integers(1, 3),
)
def test_assigns_each_piece_to_best_fitting_compatible_bin(pieces, max_per_source):
    bins = defaultdict(list)
    placements = _pack_best_fit(pieces, 12, max_per_source)
    for (length, source, cluster), (bin_id, offset) in zip(
        pieces, placements, strict=True
    ):
        candidate_loads = {
            candidate_id: sum(piece[0] for piece in bin_pieces)
            for candidate_id, bin_pieces in bins.items()
            if sum(piece[0] for piece in bin_pieces) + length <= 12
            and sum(piece[1] == source != 0 for piece in bin_pieces) < max_per_source
            and not any(piece[2] == cluster != 0 for piece in bin_pieces)
        }
        assert offset == max(candidate_loads.values(), default=0)
        assert (
            candidate_loads[bin_id] == offset if candidate_loads else bin_id not in bins
        )
        bins[bin_id].append((length, source, cluster))


@pytest.mark.parametrize("max_per_source, shard_pieces", [(1, 4096), (2, 50)])
def test_packs_each_token_once_and_respects_bin_constraints(
    spark, max_per_source, shard_pieces
):
    rng = random.Random(0)
    sources = ["hot", "hot", "a", "b", "c", None]
    sizes = [*(rng.randrange(90) for _ in range(300)), 100, 101, 2000, -1, None]
    rows = [
        (n, rng.choice(sources), rng.choice(["same", None, str(n)]), size)
        for n, size in enumerate(sizes)
    ]
    rows += rows[:20] * 2 + [(None, None, None, 250)] * 2
    docs = with_conflicting_columns(make_df(spark, rows, LENGTHS_SCHEMA))
    settings = {
        "capacity": 100,
        "max_per_source": max_per_source,
        "shard_pieces": shard_pieces,
    }
    pieces = pack_sequences(docs, **settings).collect()
    pack_and_validate_bins(pieces, 100, max_per_source)
    expected = [
        (doc_id, copy, start, min(max(size or 0, 0) - start, 100))
        for (doc_id, _, _, size), n_copies in Counter(rows).items()
        for copy in range(n_copies)
        for start in range(0, max(size or 0, 1), 100)
    ]
    spans = [
        (piece.doc_id, piece.copy, piece.token_start, piece.n_tokens)
        for piece in pieces
    ]
    assert Counter(spans) == Counter(expected)
    assert Counter(
        pack_sequences(docs.repartition(7), **settings).collect()
    ) == Counter(pieces)


def test_bin_utilization_is_high_with_skewed_sources(spark):
    rng = random.Random(1)
    sources = ["hot"] * 10 + [f"source {n}" for n in range(20)]
    rows = [
        (n, rng.choice(sources), str(n), int(rng.lognormvariate(6.5, 1)))
        for n in range(9000)
    ]
    pieces = pack_sequences(make_df(spark, rows, LENGTHS_SCHEMA)).collect()
    bins = pack_and_validate_bins(pieces, CAPACITY, MAX_PER_SOURCE)
    assert sum(row[-1] for row in rows) / (len(bins) * CAPACITY) > 0.99


def test_handles_empty_input(spark):
    assert collect_rows(pack_sequences(make_df(spark, [], LENGTHS_SCHEMA))) == []


def test_query_packs_all_tokens_with_high_utilization(spark, data_dir):
    pieces = queries.best_fit_packing(spark, data_dir).collect()
    bins = pack_and_validate_bins(pieces, CAPACITY, MAX_PER_SOURCE)
    packed_counts = Counter()
    for piece in pieces:
        packed_counts[piece.doc_id] += piece.n_tokens
    expected_counts = collect_rows(
        queries.token_counts(spark, data_dir), "doc_id", "n_tokens"
    )
    assert sorted(packed_counts.items()) == expected_counts
    assert packed_counts.total() / (len(bins) * CAPACITY) > 0.98
