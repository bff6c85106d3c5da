"""Pairwise return correlations for coins that share a watchlist.

Only pairs on a common watchlist are compared, which avoids a cross join of all coins.

Joining those pairs with the returns would shuffle a row per pair and minute. Instead the coins
are hashed into shards, and the pairs between two shards form a *block*. A block's task receives
each required series once, so even a coin on every watchlist is sent only once per shard. Each task
covers one time *chunk* (the ``stretch`` column), so task size does not grow with the history. The
per-chunk moments are merged afterwards.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import MINUTE
from tickloom.operators.bars import PERIODS_PER_CHUNK, minute_returns
from tickloom.operators.components import connected_components
from tickloom.operators.joins import lookup
from tickloom.operators.prices import deduplicate_watchlist_entries
from tickloom.session import get_parallelism
from tickloom.workspace import materialize

MIN_SHARED_MINUTES = 10
# Longer watchlists are self-joined in tiles of about this many symbols per side, one task each.
TILE_SYMBOLS = 256
# Approximate limit on pairs per block, returns per shard, and returns compared per batch.
BLOCK_SIZE = 1_000_000

_PAIR_KEYS = ("sparse", "dense")
# A pair's shared minute count, its two mean returns, and the sums of products of their deviations.
_MOMENTS = ("n", "x", "y", "xx", "yy", "xy")


def _pack_returns(returns: DataFrame, stretch_minutes: int) -> DataFrame:
    """Collect ``times`` and ``returns`` arrays, with a ``minutes`` count, per symbol and chunk."""
    minute = F.floor(F.unix_seconds("minute_start") / MINUTE)
    entries = F.sort_array(
        F.collect_list(F.struct(minute.alias("at"), "minute_return"))
    )
    return returns.groupBy(
        "symbol", F.floor(minute / stretch_minutes).alias("stretch")
    ).agg(
        F.count("*").alias("minutes"),
        entries["at"].alias("times"),
        entries["minute_return"].alias("returns"),
    )


def _build_watchlist_pairs(entries: DataFrame, tile_symbols: int) -> DataFrame:
    """Return ``(sparse, dense, lists)`` for each pair of symbols that share a watchlist.

    ``sparse`` is the symbol with fewer minutes. Each watchlist is split into tiles by symbol hash,
    and each pair of tiles is a separate join key, so a very large watchlist does not skew the join.
    """
    tile_counts = entries.groupBy("watchlist_id").agg(
        F.ceil(F.count("*") / tile_symbols).alias("tiles")
    )
    tiled = lookup(entries, tile_counts, ["watchlist_id"], "inner").select(
        "watchlist_id",
        F.struct("minutes", "symbol").alias("coin"),
        F.pmod(F.xxhash64("symbol"), F.col("tiles")).alias("own_tile"),
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other_tile"),
    )
    join_keys = ["watchlist_id", "tile_row", "tile_column"]
    # Entries are small but fan out into many pairs, so use a fixed, not size-based, partition count.
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = tiled.toDF("watchlist_id", "sparse", "tile_row", "tile_column").repartition(
        num_partitions, *join_keys
    )
    return (
        left.join(
            tiled.toDF("watchlist_id", "dense", "tile_column", "tile_row"), join_keys
        )
        .filter(F.col("sparse") < F.col("dense"))
        .groupBy(
            F.col("sparse.symbol").alias("sparse"), F.col("dense.symbol").alias("dense")
        )
        .agg(F.count("*").alias("lists"))
    )


def _block_id(pairs: DataFrame, series: DataFrame, block_size: int) -> Column:
    """Return a pair's block ID, with enough blocks to use all cores and fit each in memory."""
    pair_count_subquery = pairs.agg(F.count("*")).scalar()
    chunk_sizes = series.groupBy("stretch").agg(F.sum("minutes").alias("returns"))
    max_chunk_size, num_pairs = chunk_sizes.agg(
        F.zeroifnull(F.max("returns")), pair_count_subquery
    ).first()
    num_blocks = max(num_pairs / block_size, 2 * get_parallelism(pairs.sparkSession))
    num_shards = math.ceil(max(max_chunk_size / block_size, math.sqrt(2 * num_blocks)))
    sparse_shard, dense_shard = (
        F.pmod(F.xxhash64(key), F.lit(num_shards)) for key in ("sparse", "dense")
    )
    return F.least(sparse_shard, dense_shard) * num_shards + F.greatest(
        sparse_shard, dense_shard
    )


class _BlockReturns:
    """The packed returns of a block's coins, concatenated into flat arrays."""

    def __init__(self, series: pa.Table) -> None:
        self.sizes = series["minutes"].to_numpy()
        self.values = pc.list_flatten(series["returns"]).to_numpy()
        times = pc.list_flatten(series["times"]).to_numpy()
        # Each key encodes a coin and a time. The keys are sorted.
        self.stride = np.ptp(times) + 1
        self.keys = np.repeat(np.arange(len(series)), self.sizes) * self.stride + times

    def moments(self, sparse: np.ndarray, dense: np.ndarray) -> list[np.ndarray]:
        """Compute the ``_MOMENTS`` of each pair of coins."""
        sizes = self.sizes[sparse]
        pair_idx = np.repeat(np.arange(len(sparse)), sizes)
        sparse_idx = (
            np.arange(len(pair_idx))
            + (np.cumsum(self.sizes)[sparse] - np.cumsum(sizes))[pair_idx]
        )
        lookup_keys = self.keys[sparse_idx] + ((dense - sparse) * self.stride)[pair_idx]
        dense_idx = np.searchsorted(self.keys[:-1], lookup_keys)
        is_shared = self.keys[dense_idx] == lookup_keys
        pair_idx = pair_idx[is_shared]
        counts = np.bincount(pair_idx, minlength=len(sparse))

        def sum_by_pair(values: np.ndarray) -> np.ndarray:
            return np.bincount(pair_idx, values, len(sparse)).astype(float)

        def average_by_pair(indices: np.ndarray) -> np.ndarray:
            values = self.values[indices[is_shared]]
            first_values = np.zeros(len(sparse))
            # Shift by the first value so that the mean of a constant series is exact.
            first_values[counts > 0] = values[(np.cumsum(counts) - counts)[counts > 0]]
            return first_values + sum_by_pair(
                values - first_values[pair_idx]
            ) / np.maximum(counts, 1)

        means = average_by_pair(sparse_idx), average_by_pair(dense_idx)
        x = self.values[sparse_idx[is_shared]] - means[0][pair_idx]
        y = self.values[dense_idx[is_shared]] - means[1][pair_idx]
        return [
            counts.astype(float),
            *means,
            sum_by_pair(x * x),
            sum_by_pair(y * y),
            sum_by_pair(x * y),
        ]


def _merge_moments(moments: DataFrame) -> DataFrame:
    """Merge per-chunk moments into each pair's ``shared_minutes`` and ``correlation``."""
    # Shift the means by their minimum to avoid catastrophic cancellation.
    shifted_means = {
        name: F.col(name) - F.min(name).over(Window.partitionBy(*_PAIR_KEYS))
        for name in "xy"
    }
    n = F.col("n")

    def merge_comoment(col_a: str, col_b: str) -> Column:
        a, b = F.col(col_a), F.col(col_b)
        between_chunks = F.sum(n * a * b) - F.sum(n * a) * F.sum(n * b) / F.sum(n)
        return F.sum(col_a + col_b) + between_chunks

    denominator = F.sqrt(merge_comoment("x", "x") * merge_comoment("y", "y"))
    return (
        moments.filter(n > 0)
        .withColumns(shifted_means)
        .groupBy(*_PAIR_KEYS, "lists")
        .agg(
            F.sum(n).cast("bigint").alias("shared_minutes"),
            F.try_divide(merge_comoment("x", "y"), denominator).alias("correlation"),
        )
    )


def compute_watchlist_correlations(
    ticks: DataFrame,
    watchlists: DataFrame,
    min_minutes: int = MIN_SHARED_MINUTES,
    tile_symbols: int = TILE_SYMBOLS,
    block_size: int = BLOCK_SIZE,
    stretch_minutes: int = PERIODS_PER_CHUNK,
) -> DataFrame:
    """Compute the correlation of one-minute returns for each pair of coins on a common watchlist.

    Only the ticks of watched coins are aggregated, and coins with too few returns are dropped
    before pairs are generated. The correlation is null if either return series is constant over
    the shared minutes.
    """

    def compute_block_moments(pairs: pa.Table, series: pa.Table) -> pa.Table:
        returns = _BlockReturns(series)
        pairs = pairs.filter(pc.is_in(pairs["dense"], series["symbol"])).select(
            [*_PAIR_KEYS, "lists"]
        )
        sparse, dense = (
            pc.index_in(pairs[key], series["symbol"]).cast("int64").to_numpy()
            for key in _PAIR_KEYS
        )
        split_indices = 1 + np.flatnonzero(
            np.diff(np.cumsum(returns.sizes[sparse]) // block_size)
        )
        batch_moments = map(
            returns.moments,
            np.split(sparse, split_indices),
            np.split(dense, split_indices),
        )
        for name, arrays in zip(_MOMENTS, zip(*batch_moments)):
            pairs = pairs.append_column(name, list(arrays))
        return pairs

    watched_symbols = materialize(
        watchlists.select("symbol").distinct(), "watched-symbols"
    )
    returns = minute_returns(lookup(ticks, watched_symbols, ["symbol"], "left_semi"))
    series = materialize(_pack_returns(returns, stretch_minutes), "packed-returns")
    minute_counts = series.groupBy("symbol").agg(F.sum("minutes").alias("minutes"))
    eligible_symbols = minute_counts.filter(F.col("minutes") >= min_minutes)
    entries = lookup(
        deduplicate_watchlist_entries(watchlists), eligible_symbols, ["symbol"], "inner"
    )
    pairs = materialize(_build_watchlist_pairs(entries, tile_symbols), "watched-pairs")

    group_keys = ["block", "stretch"]
    block_pairs = pairs.withColumn("block", _block_id(pairs, series, block_size))
    active_chunks = series.select(F.col("symbol").alias("sparse"), "stretch")
    chunk_pairs = lookup(block_pairs, active_chunks, ["sparse"], "inner")
    required_symbols = chunk_pairs.select(
        *group_keys, F.explode(F.array(*_PAIR_KEYS)).alias("symbol")
    ).distinct()
    block_series = materialize(required_symbols, "needed-returns").join(
        series, ["symbol", "stretch"]
    )
    schema_fields = [
        "sparse string, dense string, lists bigint",
        *(f"{n} double" for n in _MOMENTS),
    ]
    cogrouped = chunk_pairs.groupBy(*group_keys).cogroup(
        block_series.groupBy(*group_keys)
    )
    return (
        _merge_moments(
            cogrouped.applyInArrow(compute_block_moments, ", ".join(schema_fields))
        )
        .filter(F.col("shared_minutes") >= min_minutes)
        .select(
            F.least(*_PAIR_KEYS).alias("symbol_a"),
            F.greatest(*_PAIR_KEYS).alias("symbol_b"),
            "lists",
            "shared_minutes",
            "correlation",
        )
    )


def find_correlated_groups(
    correlations: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Find connected components of coins linked by correlations of at least ``threshold``."""
    correlated_pairs = correlations.filter(F.col("correlation") >= threshold)
    edges = materialize(correlated_pairs.select("symbol_a", "symbol_b"), "links")
    degrees = (
        edges.select(F.explode(F.array("symbol_a", "symbol_b")).alias("symbol"))
        .groupBy("symbol")
        .agg(F.count("*").alias("links"))
    )
    members = connected_components(edges).toDF("symbol", "group_symbol")
    group_sizes = members.groupBy("group_symbol").agg(F.count("*").alias("group_size"))
    return (
        lookup(members, group_sizes, ["group_symbol"], "inner")
        .join(degrees, "symbol")
        .select("symbol", "group_symbol", "group_size", "links")
    )
