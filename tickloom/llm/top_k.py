"""Exact top-k inner-product search on a bit-sliced index.

After Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic" (SIGMOD 2001). The vectors are
quantised and dealt into blocks. Slice ``i`` of an attribute is a bitmap of the rows whose value has
bit ``i`` set, so a few logical operations add the values of 64 rows. A query's scores are such a
sum of slices, and its best rows are found by going down that sum from the most significant slice.

Every block of queries meets every block of the index in a task, which passes on only the best ``k``
rows for each query. Neither side is broadcast or collected.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm import arrays
from tickloom.llm.corpus import stored
from tickloom.session import get_parallelism

QUANTIZATION_SCALE = 256
BLOCK_ROWS, BLOCK_QUERIES = 4096, 2048
_QUERY_BATCH_SIZE = 16
_TILES_PER_TASK = 32
_INT64_INFO = np.iinfo(np.int64)
_BLOCKS_SCHEMA = "block int, ids array<long>, lows array<long>, slices binary"
# The variant tells apart different query vectors that share an id.
_MATCHES_SCHEMA = "query_id long, variant long, vec_id long, score long"

Slices = list[np.ndarray]


def _quantize_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """The distinct ``(id, values)`` that take part."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # NaN compares as greater than any number.
    usable = (
        F.forall(scaled, lambda x: F.abs(x) < 2.0**62) & F.col("vec_id").isNotNull()
    )
    values = F.transform(scaled, lambda x: F.floor(x)).alias("values")
    return (
        vectors.filter(usable)
        .select(F.col("vec_id").cast("long").alias("id"), values)
        .distinct()
    )


def _assign_block_id(count: int) -> Column:
    return F.pmod(F.xxhash64("id", "values"), F.lit(count)).cast("int")


def _to_padded_matrix(lists: pa.Array, least_width: int = 1) -> np.ndarray:
    """The lists as rows, padded with zeros."""
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=least_width)), np.int64)
    matrix[arrays.places(lengths)] = lists.flatten().to_numpy()
    return matrix


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    """The last axis packed into 64-bit words."""
    padded = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64) * 64), bool)
    padded[..., : flags.shape[-1]] = flags
    return np.packbits(padded, axis=-1, bitorder="little").view("<u8")


def _unpack_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


def _build_bit_sliced_block(rows: pa.Table) -> pa.Table:
    """One row of the index. Each attribute is stored less its least value, so it has no sign."""
    rows = rows.sort_by("id")
    values = _to_padded_matrix(rows["values"].combine_chunks())
    lows = values.min(axis=0)
    unsigned = (values - lows).T
    n_slices = max(int(unsigned.max()).bit_length(), 1)
    slices = b"".join(
        _pack_bits(unsigned >> bit & 1).tobytes() for bit in range(n_slices)
    )
    ids = rows["id"].to_numpy()
    return pa.table(
        {"block": rows["block"][:1], "ids": [ids], "lows": [lows], "slices": [slices]}
    )


def _add_bit_sliced(left: Slices, right: Slices) -> Slices:
    """The sum of two bit-sliced numbers, least significant slice first."""
    total, carry = [], np.uint64(0)
    for one, other in zip_longest(left, right, fillvalue=np.uint64(0)):
        odd = one ^ other
        total.append(odd ^ carry)
        carry = one & other | odd & carry
    return [*total, carry] if carry.any() else total


def _sum_bit_sliced(terms: Slices) -> Slices:
    """The sum of the bit-sliced numbers that are stacked along the slices' first axis."""
    total: Slices = []
    while count := len(terms[0]):
        if count % 2:
            total = _add_bit_sliced(total, [each[-1] for each in terms])
        half = count // 2
        terms = _add_bit_sliced(
            [each[:half] for each in terms], [each[half : 2 * half] for each in terms]
        )
    return total


def _weighted_sums(operands: np.ndarray, weights: np.ndarray) -> Slices:
    """Each query's scores up to a constant, by shifting and adding.

    ``operands`` holds the attributes, then their complements for negative weights, then a zero.
    """
    n_attributes = weights.shape[1]
    magnitudes = np.abs(weights)
    signed = np.arange(n_attributes) + n_attributes * (weights < 0)
    n_bits = int(magnitudes.max()).bit_length()
    total = [np.zeros((len(weights), operands.shape[-1]), np.uint64)] * n_bits
    for bit in range(n_bits):
        is_set = magnitudes >> bit & 1
        picks = np.sort(np.where(is_set, signed, 2 * n_attributes))[
            :, : is_set.sum(axis=1).max()
        ]
        total[bit:] = _add_bit_sliced(
            total[bit:], _sum_bit_sliced([each[picks.T] for each in operands])
        )
    return total


def _top_k_mask(scores: Slices, candidates: np.ndarray, k: int) -> np.ndarray:
    """For each query, flags for its ``k`` best ``candidates``; ties go to the earlier row."""

    def count(bitmaps: np.ndarray) -> np.ndarray:
        return np.bitwise_count(bitmaps).sum(axis=1, keepdims=True, dtype=np.int64)

    certain = np.zeros_like(candidates)
    boundary = candidates
    for bitmap in reversed(scores):
        ahead = certain | boundary & bitmap
        all_fit = count(ahead) <= k
        certain = np.where(all_fit, ahead, certain)
        boundary = boundary & np.where(all_fit, ~bitmap, bitmap)
    # The rows still on the boundary agree in every slice, so their scores are exactly equal.
    tied = _unpack_bits(boundary)
    return _unpack_bits(certain) | tied & (
        tied.cumsum(axis=1, dtype=np.int32) <= k - count(certain)
    )


def _search_tile(tile: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
    ids, lows = (tile[name].flatten().to_numpy() for name in ("ids", "lows"))
    n_words = -(-len(ids) // 64)
    slices = np.frombuffer(tile["slices"][0].as_py(), "<u8").reshape(
        -1, len(lows), n_words
    )
    operands = np.concatenate([slices, ~slices, np.zeros_like(slices[:, :1])], axis=1)
    all_ones = 2 ** len(slices) - 1
    all_queries = tile["queries"].flatten()
    for first in range(0, len(all_queries), _QUERY_BATCH_SIZE):
        queries = all_queries[first : first + _QUERY_BATCH_SIZE]
        query_ids = queries.field("id").to_numpy()
        weights = _to_padded_matrix(queries.field("values"), len(lows))[:, : len(lows)]
        sums = _weighted_sums(operands, weights)
        query, row = np.nonzero(
            _top_k_mask(sums, _pack_bits(ids != query_ids[:, None]), k)
        )
        # In Python's integers, which cannot overflow.
        wide = weights.astype(object)
        scores = (
            wide @ lows.astype(object) + np.minimum(wide, 0).sum(axis=1) * all_ones
        )[query]
        word = row // 64
        shift = (row % 64).astype(np.uint64)
        for place, bitmap in enumerate(sums):
            scores += (bitmap[query, word] >> shift & 1).astype(object) << place
        scores = np.clip(scores, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        columns = [
            query_ids[query],
            queries.field("variant").take(query),
            ids[row],
            scores,
        ]
        yield pa.record_batch(columns, ["query_id", "variant", "vec_id", "score"])


@dataclass(frozen=True)
class BitSlicedIndex:
    """An index of ``(vec_id, embedding)``, each component ``x`` taken as ``floor(scale * x)``.

    In the index and among queries alike: a row takes no part if its id or vector is null, or if a
    component is null, not finite, or beyond 2**62 when scaled. Short and empty vectors count as
    padded with zeros. Repeated rows count once; different vectors under one id count each.
    """

    blocks: DataFrame
    n_blocks: int
    scale: float

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        scale: float = QUANTIZATION_SCALE,
        block_rows: int = BLOCK_ROWS,
    ) -> "BitSlicedIndex":
        """Index all ``vectors``, in blocks of about ``block_rows``, in the shared folder."""
        n_blocks = max(math.ceil(vectors.count() / block_rows), 1)
        grouped = (
            _quantize_vectors(vectors, scale)
            .withColumn("block", _assign_block_id(n_blocks))
            .groupBy("block")
        )
        return cls(
            stored(
                grouped.applyInArrow(_build_bit_sliced_block, _BLOCKS_SCHEMA), "slices"
            ),
            n_blocks,
            scale,
        )

    def search(
        self, queries: DataFrame, k: int, block_queries: int = BLOCK_QUERIES
    ) -> DataFrame:
        """``(query_id, rank, vec_id, score)``: each query's ``k`` highest integer inner products.

        Ties go to the smaller ``vec_id``, and rows with the query's own id are no candidates. With
        fewer candidates a query gets fewer rows, and none from an empty index. A score beyond the
        range of a bigint is given as that range's end.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        n_groups = max(math.ceil(queries.count() / block_queries), 1)
        query = F.struct("id", F.xxhash64("values").alias("variant"), "values")
        groups = _quantize_vectors(queries, self.scale).groupBy(
            _assign_block_id(n_groups).alias("group")
        )
        groups = groups.agg(F.collect_list(query).alias("queries"))
        n_tiles = n_groups * self.n_blocks
        tasks = max(
            n_tiles // _TILES_PER_TASK,
            min(n_tiles, 4 * get_parallelism(queries.sparkSession)),
        )

        def to_tiles(side: DataFrame, other: str, count: int) -> DataFrame:
            copies = side.withColumn(
                other, F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
            )
            return copies.repartition(tasks, "block", "group")

        def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for number in range(len(batch)):
                    yield pa.concat_batches(
                        list(_search_tile(batch.slice(number, 1), k))
                    )

        tiles = to_tiles(self.blocks, "group", n_groups).join(
            to_tiles(groups, "block", self.n_blocks).hint("merge"), ["block", "group"]
        )
        found = tiles.mapInArrow(search_tiles, _MATCHES_SCHEMA)
        best_first = Window.partitionBy("query_id", "variant").orderBy(
            F.desc("score"), "vec_id"
        )
        ranked = found.withColumn("rank", F.row_number().over(best_first))
        return ranked.filter(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )
