"""Exact verification of Jaccard join candidates without materializing the candidate pairs.

Sets that share a long posting list form a bucket, which is split into blocks of bounded size. A
tile contains the sets from two blocks that co-occur in some list. A single task compares their
actual shingles and returns only a link count and one edge per set.

A large group of near-duplicates would produce a quadratic number of tiles. To avoid this, each
block is first processed independently to find groups whose internal pairs need no comparison. The
largest such group in each list is marked as settled, and only pairs involving an unsettled set are
assigned to tiles.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import arrays
from tickloom.llm.corpus import get_distinct_join_keys, get_shuffle_partitions, stored
from tickloom.llm.pigeonhole import JaccardSimilarity
from tickloom.operators.components import connected_components
from tickloom.operators.joins import lookup

# Shingles per unit of block capacity, so larger sets take up more of a block.
_SHINGLES_PER_PLACE = 500
_MATRIX_COLUMNS = 4096
_SETS_PER_LOT = 1 << 16
_TILE = ("probe_block", "index_block")
_LINKS = "key long, root long, n_links long"
_CENTRAL = "key long, copies long, centre binary"


def _encode_shingles(
    tile: pa.Table, length: int
) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Return flattened shingle IDs, per-text set sizes and the unhashed shingle for each ID."""
    vocabulary: dict[bytes, int] = {}
    shingle_ids, sizes = [], []
    for text in tile["text"].cast(pa.large_binary()).to_pylist():
        words = text.lower().split()
        shifted = (words[shift:] for shift in range(min(length, len(words))))
        shingles = set(map(b" ".join, zip(*shifted)))
        shingle_ids += [
            vocabulary.setdefault(shingle, len(vocabulary)) for shingle in shingles
        ]
        sizes.append(len(shingles))
    return np.array(shingle_ids, np.int64), np.array(sizes, np.int64), list(vocabulary)


def _compute_intersection_sizes(
    shingles: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return pairwise intersection sizes of ``left`` and ``right``; not valid for self-pairs."""
    is_shared = np.bincount(shingles) > 1
    shared_mask = is_shared[shingles]
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[shared_mask]
    chunks, columns = np.divmod(
        np.cumsum(is_shared)[shingles[shared_mask]] - 1, _MATRIX_COLUMNS
    )
    overlap = np.zeros((len(left), len(right)), np.int64)
    for chunk in range(chunks.max(initial=-1) + 1):
        in_chunk = chunks == chunk
        incidence = np.zeros((len(sizes), columns[in_chunk].max() + 1), np.float32)
        incidence[set_indices[in_chunk], columns[in_chunk]] = 1
        overlap += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlap


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        np.minimum.at(roots, dst, roots[src])
        roots = roots[roots]
    return roots


def _verify(tile: pa.Table, similarity: JaccardSimilarity) -> pa.Table:
    """Return ``(key, root, n_links)`` for a tile's cross-group links.

    The larger set in each pair is on the probe side.
    """
    tile = tile.sort_by("key")
    keys, blocks, copies = (
        tile[name].to_numpy() for name in ("key", "block", "copies")
    )
    groups = tile["least"].to_numpy()
    shingles, sizes, _ = _encode_shingles(tile, similarity.words)
    left, right = (np.flatnonzero(blocks == tile[side].to_numpy()) for side in _TILE)
    overlap = _compute_intersection_sizes(shingles, sizes, left, right)
    union = sizes[left, None] + sizes[right] - overlap
    by_size = sizes * len(keys) + np.arange(len(keys))
    numerator, denominator = similarity.threshold.as_integer_ratio()
    linked = (overlap * denominator >= union * numerator) & (
        by_size[left, None] > by_size[right]
    )
    linked &= groups[left, None] != groups[right]
    n_links = np.zeros(len(keys), np.int64)
    n_links[left] += linked @ copies[right]
    n_links[right] += copies[left] @ linked
    src, dst = np.nonzero(linked)
    roots = keys[_find_component_roots(len(keys), left[src], right[dst])]
    return pa.table({"key": keys, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _find_central_sets(block: pa.Table, similarity: JaccardSimilarity) -> pa.Table:
    """Return the sets near a block's ``centre``, a digest of the shingles in most of its sets.

    A set is near if it is within half the maximum Jaccard distance for a link. By the triangle
    inequality, any two sets near the same centre are linked, even across blocks.
    """
    shingles, sizes, vocabulary = _encode_shingles(block, similarity.words)
    in_centre = 2 * np.bincount(shingles) > len(sizes)
    overlap = arrays.sum_segments(in_centre[shingles], arrays.lengths_to_offsets(sizes))
    numerator, denominator = ((1 + similarity.threshold) / 2).as_integer_ratio()
    is_near = overlap * denominator >= (sizes + in_centre.sum() - overlap) * numerator
    centre = xxhash.xxh3_128_digest(b"\n".join(sorted(compress(vocabulary, in_centre))))
    central_sets = block.select(["key", "copies"]).filter(is_near)
    return central_sets.append_column(
        "centre", pa.array([centre] * len(central_sets), pa.binary())
    )


def _build_diagonal_tiles(blocks: DataFrame) -> DataFrame:
    return blocks.select(
        "key", "block", *(F.col("block").alias(side) for side in _TILE)
    )


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the group ID column ``least``, defaulting to the set's own key if it has no group."""
    return rows.join(groups, "key", "left").withColumn(
        "least", F.coalesce("least", "key")
    )


def _assign_tiles(candidates: DataFrame) -> DataFrame:
    """Return each set's tile assignments as ``(key, block, probe_block, index_block)``.

    Pairs of settled sets need no comparison.
    """
    is_probe = F.col("is_probe")
    own = F.col("block")
    other = F.col("other")
    join_keys = ["list", "is_probe", "is_settled"]
    # Pair settled sets only with unsettled ones, and salt long lists to spread their blocks.
    match_flags = F.when(F.col("is_settled"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    salt = F.pmod(own, F.ceil(F.col("length") / _SETS_PER_LOT)).alias("lot")
    other_side = candidates.withColumn("is_settled", F.explode(match_flags))
    other_side = other_side.withColumn("is_probe", ~is_probe).groupBy(*join_keys, salt)
    tile_cols = (
        F.when(is_probe, a).otherwise(b) for a, b in ((own, other), (other, own))
    )
    return (
        lookup(
            candidates,
            other_side.agg(F.collect_set(own).alias("met")),
            join_keys,
            "inner",
        )
        .groupBy("key", "block", "is_probe", "lot")
        .agg(F.array_distinct(F.flatten(F.collect_list("met"))).alias("met"))
        .withColumn("other", F.explode("met"))
        .select(
            "key",
            "block",
            *(block.alias(name) for block, name in zip(tile_cols, _TILE))
        )
        .distinct()
    )


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return ``(key, least)`` for linked sets, where ``least`` is the component's minimum key."""
    return connected_components(links.select("key", "root").distinct()).toDF(
        "key", "least"
    )


@dataclass(frozen=True)
class CandidateVerifier:
    """Verifies the output of ``build_candidate_lists``, producing ``(key, root, n_links)`` rows.

    Each ``key`` is connected to its ``root`` by a path of links. ``sets`` holds the ``key``,
    ``n_shingles`` and ``copies`` of each distinct shingle set in ``texts``.
    """

    sets: DataFrame
    texts: DataFrame
    similarity: JaccardSimilarity
    block_sets: int

    def all_links(self, candidates: DataFrame) -> DataFrame:
        """Find every link exactly once, so a set's ``n_links`` sum to its total link count.

        Sets near the same centre form a clique, so their link counts are derived from its size.
        All other candidate pairs are compared.
        """
        candidates = stored(candidates, "candidates").withColumn(
            "is_settled", F.lit(False)
        )
        diagonal = _build_diagonal_tiles(self._blocks(candidates))
        central = self._per_tile(diagonal, _find_central_sets, _CENTRAL)
        aggs = F.min("key").alias("root"), F.sum("copies").alias("size")
        cliques = lookup(
            central, central.groupBy("centre").agg(*aggs), ["centre"], "inner"
        )
        links = stored(
            cliques.selectExpr("key", "root", "size - copies AS n_links"), "cliques"
        )
        return links.union(
            self._links_across(candidates, links.selectExpr("key", "root AS least"))
        )

    def spanning_links(self, candidates: DataFrame) -> DataFrame:
        """Verify only enough pairs to determine the components; ``n_links`` is not meaningful.

        Each block is first verified independently, along with its bucket's head. This connects a
        group of near-duplicates in time linear in its size, leaving only cross-group links to find.
        """
        candidates = stored(candidates, "candidates").withColumn(
            "is_settled", F.lit(False)
        )
        with_head = self._blocks(candidates).withColumn(
            "key", F.explode(F.array("key", "head"))
        )
        diagonal = (
            _build_diagonal_tiles(with_head)
            .distinct()
            .withColumn("least", F.col("key"))
        )
        links = self._per_tile(diagonal, _verify, _LINKS)
        return links.union(
            self._links_across(
                candidates, stored(find_connected_components(links), "groups")
            )
        )

    def _blocks(self, candidates: DataFrame) -> DataFrame:
        """Return ``(key, head, block)``, bucketing each set by the head of its longest list."""
        bucket_keys = ["head", "is_settled"]
        longest = F.min(F.struct((-F.col("length")).alias("rank"), *bucket_keys)).alias(
            "longest"
        )
        bucketed = candidates.groupBy("key").agg(longest).select("key", "longest.*")
        bucketed = bucketed.join(self.sets, "key")
        size = F.sum(F.ceil(F.col("n_shingles") / _SHINGLES_PER_PLACE))
        buckets = bucketed.groupBy(*bucket_keys).agg(
            F.ceil(size / self.block_sets).alias("parts")
        )
        block = F.xxhash64(*bucket_keys, F.pmod(F.xxhash64("key"), "parts")).alias(
            "block"
        )
        return lookup(bucketed, buckets, bucket_keys, "inner").select(
            "key", "head", block
        )

    def _links_across(self, candidates: DataFrame, groups: DataFrame) -> DataFrame:
        """Find links between sets in different groups, given ``(key, least)`` group assignments."""
        labelled = _with_group(candidates, groups)
        counts = labelled.groupBy("list", "least").count()
        largest = counts.groupBy("list").agg(
            F.max(F.struct("count", "least")).alias("largest")
        )
        flagged = lookup(labelled, largest, ["list"], "inner")
        flagged = flagged.withColumn(
            "is_settled", F.col("least") == F.col("largest.least")
        )
        candidates = stored(flagged.select(*candidates.columns), "candidates")
        blocks = stored(self._blocks(candidates).drop("head"), "blocks")
        members = _with_group(_assign_tiles(candidates.join(blocks, "key")), groups)
        return self._per_tile(members, _verify, _LINKS)

    def _per_tile(
        self,
        members: DataFrame,
        func: Callable[[pa.Table, JaccardSimilarity], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Join tile members to their texts and copy counts, then apply ``func`` to each tile."""
        members = stored(members, "tile-members")
        similarity = self.similarity
        texts = self.texts.select("key", "text").join(
            get_distinct_join_keys(members), "key", "left_semi"
        )
        rows = members.join(self.sets.select("key", "copies"), "key").join(texts, "key")
        # Tile sizes are skewed, so range partition to give each task a similar number of sets.
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        tiles = rows.repartitionByRange(num_partitions, *_TILE).groupBy(*_TILE)
        return stored(
            tiles.applyInArrow(lambda tile: func(tile, similarity), schema), "tiles"
        )
