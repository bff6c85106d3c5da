"""Candidate generation for a Jaccard join, based on partitioning the shingle universe.

Based on Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity
Joins" (VLDB 2015). Sets are grouped into bands by the bit length of their size, and each band
hash-partitions shingles into its own number of segments. Within its band, a set is added to an
inverted index under its subset in each segment and under that subset's one-deletion neighbours.

Each set probes for matches of equal or smaller size. If a match may differ by ``h`` shingles, the
set allocates ``h + 1`` probe units across its segments. A segment's first unit finds sets that are
identical in that segment, and its second finds those that differ there by one shingle. Any set
missed by every probe differs by more than ``h``. Units are allocated to the shortest posting lists,
which avoids probing on boilerplate.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm import arrays
from tickloom.llm.corpus import stored
from tickloom.llm.repeats import Occurrences, DuplicateHashSearch
from tickloom.operators.joins import lookup

_SHINGLE_BASE = 0xD1342543DE82EF95
_BANDS = 32
# Approximate number of signatures generated per shingle in a set.
_SIGNATURES_PER_SHINGLE = 1.5


def _bit_lengths(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match criterion: Jaccard similarity of ``words``-word shingles is at least ``threshold``."""

    words: int
    threshold: Fraction

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted distinct shingle hashes as a ragged ``(values, offsets)`` array."""
        words = arrays.Words.of(pc.ascii_lower(texts))
        shingle_counts = np.maximum(words.counts - self.words + 1, words.counts > 0)
        text_idx, position = arrays.places(shingle_counts)
        start_word = words.bounds[text_idx] + position
        end_word = np.minimum(start_word + self.words, words.bounds[text_idx + 1])
        hashes = arrays.mix64(
            arrays.hash_spans(words.hashes(), start_word, end_word, _SHINGLE_BASE)
        )
        offsets = arrays.lengths_to_offsets(shingle_counts)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        distinct_idx = arrays.find_run_offsets(text_idx, hashes)[:-1]
        return hashes[distinct_idx], np.searchsorted(distinct_idx, offsets)

    def segment_counts(self) -> list[int]:
        """Return the segment count per band, sized so a set can skip a third of its probe units."""
        max_diff_ratio = (1 - self.threshold) / self.threshold
        return [
            (3 * (int(max_diff_ratio * (2**band - 1)) + 1) + 3) // 4
            for band in range(_BANDS)
        ]

    def signatures(self, keys: np.ndarray, texts: pa.Array) -> Occurrences:
        """Return each set's subset hashes for its own band and the lower bands it probes.

        The lowest hash bit is 1 for one-deletion signatures. The slot is ``segment * 32 + drop``,
        where ``drop`` is the number of bands below the set's own.
        """
        shingles, offsets = self.shingle_sets(texts)
        sizes = np.diff(offsets)
        min_match_sizes = -(
            -sizes * self.threshold.numerator // self.threshold.denominator
        )
        n_bands = (_bit_lengths(sizes) - _bit_lengths(min_match_sizes) + 1) * (
            sizes > 0
        )
        # A view is a (set, band) pair, and a cell is a (view, segment) pair.
        view_set, view_drop = arrays.places(n_bands)
        view_band = _bit_lengths(sizes)[view_set] - view_drop
        n_segments = np.array(self.segment_counts())[view_band]
        cell_view, cell_segment = arrays.places(n_segments)

        view_idx, position = arrays.places(sizes[view_set])
        view_shingles = shingles[offsets[view_set][view_idx] + position]
        # The high bits determine the segment, so sorted shingles are also sorted by cell.
        segment_idx = (view_shingles >> 40).view(np.int64) * n_segments[view_idx] >> 24
        cell_idx = arrays.lengths_to_offsets(n_segments)[view_idx] + segment_idx
        cell_sizes = np.bincount(cell_idx, minlength=len(cell_view))
        subset_sums = arrays.sum_segments(
            view_shingles, arrays.lengths_to_offsets(cell_sizes), np.uint64
        )
        subset_sums += arrays.mix64(cell_segment * _BANDS + view_band[cell_view])

        # Each subset is followed by its one-deletion neighbours.
        signature_sums = np.repeat(subset_sums, cell_sizes + 1)
        neighbour_idx = np.arange(len(view_shingles)) + cell_idx + 1
        signature_sums[neighbour_idx] -= view_shingles
        full_hashes = arrays.mix64(signature_sums)
        hashes = full_hashes.astype(np.uint32) << 1
        hashes[neighbour_idx] |= 1
        keys_and_slots = (
            keys[view_set][cell_view],
            cell_segment * _BANDS + view_drop[cell_view],
        )
        return Occurrences(
            *(np.repeat(x, cell_sizes + 1) for x in keys_and_slots),
            full_hashes >> 32,
            hashes
        )

    def spare_units(self, size: Column, band_offset: Column) -> Column:
        """Return how many probe units a set can skip in the band ``band_offset`` below its own."""
        band = F.length(F.bin(size)) - band_offset
        max_match_size = F.least(size, (F.pow(F.lit(2), band) - 1).cast("long"))
        diff_ratio = (1 - self.threshold) / (1 + self.threshold)
        numerator = (size + max_match_size) * diff_ratio.numerator
        max_differences = F.call_function(
            "div", numerator, F.lit(diff_ratio.denominator)
        )
        return 2 * F.get(F.lit(self.segment_counts()), band.cast("int")) - (
            max_differences + 1
        )


def _filter_matching_signatures(bucket: Occurrences) -> np.ndarray:
    """Return row indices of shared signatures, excluding groups with only one-deletion signatures."""
    row_idx, offsets = bucket._replace(hashes=bucket.hashes >> 1).shared_runs()
    full_subset_counts = arrays.sum_segments(bucket.hashes[row_idx] & 1 == 0, offsets)
    return row_idx[np.repeat(full_subset_counts > 0, np.diff(offsets))]


def _find_shared_signatures(
    sets: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return ``(key, drop, segment, list)`` for shared signatures; others have no cost or matches."""
    n_shingles = sets.agg(F.sum("n_shingles")).first()[0] or 0
    search = DuplicateHashSearch(
        similarity.signatures, np.uint32, 2, _filter_matching_signatures
    )
    shared_signatures = search.run(texts, int(n_shingles * _SIGNATURES_PER_SHINGLE))
    return shared_signatures.select(
        "key",
        (F.col("slot") % _BANDS).alias("drop"),
        F.call_function("div", "slot", F.lit(_BANDS)).alias("segment"),
        (F.shiftleft("bucket", 32) + F.col("hash")).alias("list"),
    )


def _compute_lookup_costs(signatures: DataFrame, index: DataFrame) -> DataFrame:
    """Return the posting lists probed per segment and ``unit``; ``cost`` counts their other sets."""

    def make_probe(unit: int, list_id: Column) -> Column:
        return F.struct(F.lit(unit).alias("unit"), list_id.alias("list"))

    exact_probe = make_probe(1, F.col("list"))
    neighbour_probe = make_probe(2, F.col("list").bitwiseXOR(1))
    probes = F.when(
        F.col("list") % 2 == 0, F.array(exact_probe, neighbour_probe)
    ).otherwise(F.array(neighbour_probe))
    lookups = signatures.select("key", "drop", "segment", F.inline(probes))
    list_stats = index.groupBy("list").agg(
        F.count("*").alias("length"), F.min("key").alias("head")
    )
    has_self_match = (F.col("unit") == 1) & (F.col("drop") == 0)
    cost = F.col("length") - has_self_match.cast("long")
    return (
        lookup(lookups, list_stats, ["list"], "inner")
        .withColumn("cost", cost)
        .filter("cost > 0")
    )


def _prune_costly_lookups(
    lookups: DataFrame, sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Drop the lookups for each set's most expensive probe units, up to the number it can skip."""
    spare_units = similarity.spare_units(F.col("n_shingles"), F.col("drop")).alias(
        "spare"
    )
    lookups_with_sizes = lookups.repartition("key").join(
        sets.select("key", "n_shingles"), "key"
    )
    segment_costs = lookups_with_sizes.groupBy(
        "key", "drop", "segment", spare_units
    ).agg(
        F.sum(F.when(F.col("unit") == 1, F.col("cost")).otherwise(0)).alias("first"),
        F.sum(F.when(F.col("unit") == 2, F.col("cost")).otherwise(0)).alias("second"),
        F.collect_list(F.struct("unit", "list", "length", "head")).alias("lookups"),
    )
    # The second unit requires the first, so if it is cheaper, assign both their mean cost.
    mean_cost = (F.col("first") + F.col("second")) / 2
    unit_costs = F.create_map(
        F.lit(1), F.least("first", mean_cost), F.lit(2), F.greatest("second", mean_cost)
    )
    cost_window = Window.partitionBy("key", "drop").orderBy(
        F.desc("price"), "segment", F.desc("unit")
    )
    return (
        segment_costs.select("*", F.explode(unit_costs).alias("unit", "price"))
        .withColumn("rank", F.row_number().over(cost_window))
        .filter("rank > spare")
        .select(
            "key",
            F.inline(F.filter("lookups", lambda probe: probe["unit"] == F.col("unit"))),
        )
        .drop("unit")
    )


def build_candidate_lists(
    sets: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return each posting list's probes and members as ``(key, list, length, head, is_probe)``.

    ``sets`` holds the ``key`` and ``n_shingles`` of each row in ``texts``. For any matching pair,
    the larger set probes a list containing the smaller; equal-sized sets find each other.
    ``length`` is the number of sets in the list, and ``head`` is its minimum key.
    """
    signatures = stored(
        _find_shared_signatures(sets, texts, similarity), "shared-signatures"
    )
    index = signatures.filter("drop = 0").select("key", "list")
    probes = stored(
        _prune_costly_lookups(
            _compute_lookup_costs(signatures, index), sets, similarity
        ),
        "probes",
    )
    postings = lookup(index, probes.drop("key").distinct(), ["list"], "inner")
    return probes.withColumn("is_probe", F.lit(True)).unionByName(
        postings.withColumn("is_probe", F.lit(False))
    )
