"""Threshold-scaled document sketches, implemented with only Spark built-in functions.

A sketch keeps every shingle hash in a fixed lowest fraction of the hash range (Broder's MOD sketch,
also known as FracMinHash). All sketches therefore sample the same part of the hash space, and a
sketch grows with its document. Unlike fixed-size sketches, they can estimate the containment of a
paragraph in a whole book. The sketch of several texts is the union of their sketches.

If a text is so short that no hash falls below the threshold, its minimum hash is kept instead. Such
texts then match if they share that shingle, rather than always or never matching.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.corpus import sanitize_text

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda function references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


@dataclass(frozen=True)
class ScaledSketch:
    """Sketch configuration: keep about ``fraction`` of the distinct ``shingle_words``-word shingles.

    Text is lowercased and tokenized on ASCII whitespace. A text with fewer words than a shingle,
    or none, forms a single shingle; null text is treated as empty. A sketch is a sorted, non-empty
    array of non-negative bigints. Sketches are comparable only if built with the same settings.
    """

    shingle_words: int = 5
    fraction: float = 0.125

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.fraction <= 1:
            raise ValueError(
                "Shingles need a word or more, and the fraction must lie in (0, 1]"
            )

    def _retained(self, hashes: Column) -> Column:
        max_hash = int(self.fraction * 2**63) - 1

        def apply_threshold(all_hashes: Column) -> Column:
            retained = F.filter(all_hashes, lambda value: value <= max_hash)
            return F.sort_array(
                F.array_union(retained, F.array(F.array_min(all_hashes)))
            )

        return _evaluate_once(hashes, apply_threshold)

    def _shingle_hashes(self, words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            shingle = (
                F.get(words, start + offset) for offset in range(self.shingle_words)
            )
            return F.shiftrightunsigned(
                F.xxhash64(*shingle, F.lit(self.shingle_words)), 1
            )

        last_start = F.greatest(F.size(words) - self.shingle_words, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last_start), hash_shingle)

    def of(self, text: Column | str) -> Column:
        """Compute the sketch of a whole text."""
        words = F.regexp_extract_all(
            F.lower(sanitize_text(text)), F.lit(_WORD_PATTERN), 0
        )
        return self._retained(_evaluate_once(words, self._shingle_hashes))

    def merge(self, *sketches: Column | str) -> Column:
        """Merge the sketches of several texts into a sketch of the union of their shingles."""
        return self._retained(F.concat(*sketches))


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' shingle sets from their sketches."""

    def compute_similarity(intersection_size: Column) -> Column:
        return intersection_size / (F.size(left) + F.size(right) - intersection_size)

    return _evaluate_once(F.size(F.array_intersect(left, right)), compute_similarity)


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of ``query`` shingles contained in a ``reference`` of any size."""
    return F.size(F.array_intersect(query, reference)) / F.size(query)


def sketch_to_hex(sketch: Column | str) -> Column:
    """Serialize a sketch to a string with 16 hexadecimal digits per hash."""
    hex_hashes = F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0"))
    return F.lower(F.array_join(hex_hashes, ""))


def sketch_from_hex(fingerprint: Column | str) -> Column:
    """Parse a sketch serialized by ``sketch_to_hex``."""
    hex_hashes = F.regexp_extract_all(fingerprint, F.lit(".{16}"), 0)
    return F.transform(hex_hashes, lambda value: F.conv(value, 16, 10).cast("long"))


def with_fingerprints(
    docs: DataFrame, sketch: ScaledSketch = ScaledSketch()
) -> DataFrame:
    """Add the ``sketch`` of each ``text``, and its hex encoding as ``fingerprint``.

    Rows are sketched independently with no shuffle, so identical texts get identical fingerprints,
    and duplicate rows and null IDs are preserved. Null, empty and whitespace-only texts share one
    fingerprint. Empty input produces empty output.
    """
    return docs.withColumn("sketch", sketch.of("text")).withColumn(
        "fingerprint", sketch_to_hex("sketch")
    )
