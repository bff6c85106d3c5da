"""Substring deduplication using Rabin-Karp hashes over a sliding window of words."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.evaluation import with_pushdown_barrier
from tickloom.llm import arrays
from tickloom.llm.corpus import (
    Corpus,
    broadcast_if_small,
    stored,
    get_unique_column_name,
    sanitize_text,
)
from tickloom.llm.repeats import Occurrences, DuplicateHashSearch

WINDOW_WORDS = 20
_HASH_BASE = 0xD1342543DE82EF95
_BUCKET_BASE = 0xAF251AF3B0F025B5
# Only used to size the buckets. Single-letter words would make them three times as large.
_BYTES_PER_WORD = 6


def _hash_windows(window: int, keys: np.ndarray, texts: pa.Array) -> Occurrences:
    words = arrays.Words.of(texts)
    doc_indices, positions = arrays.places(np.maximum(words.counts - window + 1, 0))
    starts = words.bounds[doc_indices] + positions
    word_hashes = words.hashes()
    hashes = arrays.hash_spans(word_hashes, starts, starts + window, _HASH_BASE)
    buckets = arrays.hash_spans(
        arrays.mix64(word_hashes), starts, starts + window, _BUCKET_BASE
    )
    return Occurrences(keys[doc_indices], positions, arrays.mix64(buckets), hashes)


def _drop_first_occurrences(bucket: Occurrences) -> np.ndarray:
    indices, offsets = bucket.shared_runs()
    return np.delete(indices, offsets[:-1])


def _find_removal_intervals(texts: DataFrame, window: int) -> DataFrame:
    """Return ``(key, removed)``, merging adjacent or overlapping duplicate windows."""
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    search = DuplicateHashSearch(
        partial(_hash_windows, window), np.uint64, 1, _drop_first_occurrences
    )
    duplicates = search.run(texts, n_bytes // _BYTES_PER_WORD)
    starts = F.sort_array(F.collect_list(F.col("slot").cast("int")))

    def make_gap_predicate(offset: int):
        return lambda start, i: F.coalesce(
            F.abs(F.get("starts", i + offset) - start) > window, F.lit(True)
        )

    intervals = F.zip_with(
        F.filter("starts", make_gap_predicate(-1)),
        F.filter("starts", make_gap_predicate(1)),
        lambda first, last: F.struct(
            first.alias("start"), (last + window).alias("end")
        ),
    )
    starts_by_doc = duplicates.groupBy("key").agg(starts.alias("starts"))
    return starts_by_doc.select("key", intervals.alias("removed"))


def _remove_text_intervals(
    words: arrays.Words, row: int, intervals: list[dict]
) -> bytes:
    doc_slice = slice(words.bounds[row], words.bounds[row + 1])
    starts = words.starts[doc_slice]
    ends = words.ends[doc_slice]
    segments, offset = [], words.byte_bounds[row]
    for interval in intervals:
        start, end = interval["start"], interval["end"]
        # Also remove the whitespace before the interval, or after it if it starts the text.
        segments.append(words.data[offset : ends[start - 1] if start else starts[0]])
        offset = ends[end - 1] if start or end == len(starts) else starts[end]
    return b"".join([*segments, words.data[offset : words.byte_bounds[row + 1]]])


def _remove_batch_intervals(texts: pa.Array, removed: pa.Array) -> pa.Array:
    word_counts, deduped_texts = [], []
    for chunk in arrays.iter_chunks(texts):
        words = arrays.Words.of(texts[chunk])
        word_counts += words.counts.tolist()
        for row, intervals in enumerate(removed[chunk].to_pylist()):
            deduped_texts.append(
                _remove_text_intervals(words, row, intervals) if intervals else None
            )
    columns = [pa.array(word_counts, pa.int64()), pa.array(deduped_texts, pa.string())]
    return pa.StructArray.from_arrays(columns, ["n_words", "text"])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that duplicates an earlier one.

    Occurrences are ordered by ``doc_id``, then by start position, so the first occurrence of a
    passage is kept. Words are split on ASCII whitespace and compared exactly. Duplicates are
    detected on the original input, and whitespace between the remaining words is preserved.

    Adds ``n_words`` (of the input), ``n_removed``, and ``removed``: the maximal intervals
    ``[start, end)`` of removed words. Windows are compared by two independent hashes, giving a
    false positive rate below one window in 10**13 regardless of corpus size.

    All rows are returned. Null, empty or short texts are unchanged. Rows with the same id and text
    count as one document and get the same result. Different texts with the same id are ordered
    deterministically, and null ids sort last. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    corpus = Corpus.of(docs)
    intervals = stored(
        _find_removal_intervals(corpus.texts(), window), "removal-intervals"
    )
    intervals = broadcast_if_small(
        intervals, intervals.agg(F.sum(F.size("removed"))).first()[0] or 0
    )
    temp_col = get_unique_column_name(docs, "cut")
    remove_intervals_udf = F.arrow_udf(
        _remove_batch_intervals, "n_words long, text string"
    )
    removed = F.coalesce("removed", F.array())
    n_removed = F.aggregate(
        removed, F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )
    output_columns = {
        "text": F.coalesce(F.col(temp_col)["text"], "text"),
        "n_words": F.col(temp_col)["n_words"],
        "n_removed": n_removed,
        "removed": removed,
    }
    annotated = corpus.annotated(intervals)
    annotated = annotated.withColumn(
        temp_col,
        with_pushdown_barrier(remove_intervals_udf(sanitize_text(), "removed")),
    )
    return annotated.withColumns(output_columns).drop(temp_col)
