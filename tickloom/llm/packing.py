"""Best-fit bin packing of documents into training sequences, with conflict constraints.

Only lengths and identifiers are shuffled, never the text. Pieces are hash-partitioned into shards
of bounded size, which evens out skew from a hot source or a large duplicate cluster. Each shard is
then packed independently using best-fit decreasing.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.llm.corpus import replicate_rows, get_shuffle_partitions, stored

CAPACITY = 2048
# With a limit of one piece per source per bin, a hot source would force many half-empty bins.
MAX_PER_SOURCE = 3
PIECES_PER_SHARD = 4096
_SHARDS_PER_TASK = 64


@dataclass(slots=True)
class _Bin:
    """An open bin. Bitmap ``sources[i]`` marks the sources with more than ``i`` pieces in it."""

    number: int
    residual: int
    sources: list[int]
    clusters: int = 0

    def admits(self, source_mask: int, cluster_mask: int) -> bool:
        return not (self.sources[-1] & source_mask or self.clusters & cluster_mask)

    def add(self, length: int, source_mask: int, cluster_mask: int) -> None:
        self.residual -= length
        self.clusters |= cluster_mask
        level = next(
            i for i, bitmap in enumerate(self.sources) if not bitmap & source_mask
        )
        self.sources[level] |= source_mask


def _pack_best_fit(
    pieces: Iterable[tuple[int, int, int]], capacity: int, max_per_source: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin number and offset for each ``(length, source_mask, cluster_mask)`` piece."""
    sorted_bins = []
    get_residual = attrgetter("residual")
    n_bins = 0
    for length, source_mask, cluster_mask in pieces:
        candidate_indices = range(
            bisect_left(sorted_bins, length, key=get_residual), len(sorted_bins)
        )
        best_idx = next(
            (
                i
                for i in candidate_indices
                if sorted_bins[i].admits(source_mask, cluster_mask)
            ),
            None,
        )
        if best_idx is None:
            target_bin = _Bin(n_bins, capacity, [0] * max_per_source)
            n_bins = n_bins + 1
        else:
            target_bin = sorted_bins.pop(best_idx)
        yield target_bin.number, capacity - target_bin.residual
        target_bin.add(length, source_mask, cluster_mask)
        insort(sorted_bins, target_bin, key=get_residual)


def _assign_bitmasks(values: pa.ChunkedArray) -> list[int]:
    """Map each distinct value to a unique single-bit mask, and nulls to 0."""
    codes = values.combine_chunks().dictionary_encode().indices.to_pylist()
    return [0 if code is None else 1 << code for code in codes]


def _pack_shard(shard: pa.Table, capacity: int, max_per_source: int) -> pa.Table:
    shard = shard.sort_by([("n_tokens", "descending"), ("draw", "ascending")])
    pieces = zip(
        shard["n_tokens"].to_pylist(),
        _assign_bitmasks(shard["source"]),
        _assign_bitmasks(shard["cluster"]),
    )
    bin_numbers, offsets = np.array(
        list(_pack_best_fit(pieces, capacity, max_per_source)), np.int64
    ).T
    bin_ids = shard["shard"].to_numpy() << 32 | bin_numbers
    return shard.append_column("bin_id", [bin_ids]).append_column(
        "bin_offset", [offsets]
    )


def _split_into_pieces(items: DataFrame, capacity: int) -> DataFrame:
    """Split every copy of each item into pieces of at most ``capacity`` tokens."""
    piece_idx = F.col("number") % F.col("n_pieces")
    return replicate_rows(items, "n_rows", "number").select(
        "doc_id",
        F.call_function("div", "number", "n_pieces").alias("copy"),
        piece_idx.alias("piece"),
        (piece_idx * capacity).alias("token_start"),
        F.least(F.col("n_tokens") - piece_idx * capacity, F.lit(capacity)).alias(
            "n_tokens"
        ),
        "source",
        "cluster",
        F.xxhash64("doc_id", "n_tokens", "source", "cluster", "number").alias("draw"),
    )


def pack_sequences(
    docs: DataFrame,
    capacity: int = CAPACITY,
    max_per_source: int = MAX_PER_SOURCE,
    cluster: Column | str = "text",
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack all tokens of ``(doc_id, source, n_tokens)`` rows into bins of ``capacity`` tokens.

    Longer documents are split into full-size pieces and a remainder. Each piece is assigned to the
    fullest bin that has room, contains no piece from the same duplicate ``cluster``, and has fewer
    than ``max_per_source`` pieces from the same source. By default, identical texts form a cluster.

    Returns one row per piece: ``bin_id``, ``bin_offset``, ``doc_id``, ``copy``, ``piece``,
    ``token_start`` (in the document), ``n_tokens``, ``source`` and ``cluster`` (a hash). The result
    does not depend on the input's order or partitioning, and other columns are ignored.

    Null sources and clusters never conflict. A null, zero or negative length produces one empty
    piece. Duplicate rows and rows with null ids are all packed, and are numbered by ``copy``. Empty
    input returns an empty DataFrame.
    """
    if min(capacity, max_per_source, shard_pieces) < 1:
        raise ValueError("capacity, max_per_source and shard_pieces must be at least 1")
    doc_metadata = docs.select(
        "doc_id",
        F.col("source").cast("string").alias("source"),
        F.when(F.isnotnull(cluster), F.xxhash64(cluster)).alias("cluster"),
        F.greatest(F.col("n_tokens").cast("long"), F.lit(0)).alias("n_tokens"),
    )
    n_pieces = F.greatest(F.ceil(F.col("n_tokens") / capacity), F.lit(1))
    agg_exprs = n_pieces.alias("n_pieces"), (F.count("*") * n_pieces).alias("n_rows")
    items = stored(
        doc_metadata.groupBy(doc_metadata.columns).agg(*agg_exprs), "packing-items"
    )
    n_shards = math.ceil((items.agg(F.sum("n_rows")).first()[0] or 1) / shard_pieces)
    n_partitions = max(
        n_shards // _SHARDS_PER_TASK,
        min(n_shards, get_shuffle_partitions(docs.sparkSession)),
    )

    pieces = _split_into_pieces(items, capacity).withColumn(
        "shard", F.pmod("draw", F.lit(n_shards))
    )
    schema = (
        StructType(pieces.schema.fields[:])
        .add("bin_id", "long")
        .add("bin_offset", "long")
    )
    shards = pieces.repartition(n_partitions, "shard").groupBy("shard")
    packed = shards.applyInArrow(
        lambda shard: _pack_shard(shard, capacity, max_per_source), schema
    )
    return packed.select("bin_id", "bin_offset", *pieces.drop("draw", "shard").columns)
