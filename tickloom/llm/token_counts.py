"""Vectorised token counting for a byte-level BPE tokenizer.

Each task splits its texts into pre-tokens and stores the distinct ones as a ragged array of
symbols. Each iteration merges the lowest-ranked pair of every pre-token at once, until no merges
apply. The remaining symbols are the tokens. No shuffle is required.
"""

import json
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tickloom.llm import arrays
from tickloom.llm.corpus import sanitize_text

# Bytes that map to themselves in a byte-level vocabulary; the rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Suffixes that form a single pre-token with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_LETTER, _NUMBER, _OTHER, _SPACE, _UNKNOWN = range(5)
_NO_MERGE = np.iinfo(np.uint32).max
_BATCH_BYTES, _MERGE_BYTES = 16 << 20, 256 << 10


class _PreTokenizer:
    """Splits bytes into runs of letters, numbers or other symbols, with an optional leading space."""

    def __init__(self) -> None:
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._classes = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)
        self._ascii = self._classes_of(np.arange(256)).tobytes()

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        # Classify each character once via ``tokenizers``, so results match its Unicode version.
        for code_point in np.unique(
            code_points[self._classes[code_points] == _UNKNOWN]
        ):
            class_matches = [
                len(self._split(prefix + chr(code_point))) == 1 for prefix in "a1!"
            ]
            self._classes[code_point] = (
                class_matches.index(True) if any(class_matches) else _SPACE
            )
        return self._classes[code_points]

    def _byte_classes(self, data: np.ndarray) -> np.ndarray:
        classes = np.frombuffer(bytearray(data).translate(self._ascii), np.uint8)
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        byte_widths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        classes[non_ascii] = np.repeat(self._classes_of(code_points), byte_widths)
        return classes

    def bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the pre-tokens in a buffer of concatenated texts."""
        classes = self._byte_classes(data)
        is_text_boundary = np.zeros(len(data) + 1, bool)
        is_text_boundary[text_offsets] = True
        is_start = is_text_boundary.copy()
        is_start[1:-1] |= classes[1:] != classes[:-1]

        # Split off a whitespace run's last character; a plain space joins the next pre-token.
        space_ends = (
            np.flatnonzero(
                (classes[:-1] == _SPACE) & is_start[1:-1] & ~is_text_boundary[1:-1]
            )
            + 1
        )
        is_plain_space = data[space_ends - 1] == 0x20
        last_char_starts = space_ends[~is_plain_space] - 1
        for _ in range(3):
            last_char_starts -= data[last_char_starts] & 0xC0 == 0x80
        space_ends = space_ends[is_plain_space]
        is_start[last_char_starts], is_start[space_ends - 1], is_start[space_ends] = (
            True,
            True,
            False,
        )

        apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, 1):
                matches = matches[~is_text_boundary[matches + offset]]
                matches = matches[data[matches + offset] == byte]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        return np.flatnonzero(is_start)


@dataclass(frozen=True)
class MergeTable:
    """A byte-level BPE vocabulary. A merge's rank is its position in ``pairs`` and ``merged``."""

    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    special_tokens: tuple[str, ...]

    @classmethod
    def load(cls, path: str) -> "MergeTable":
        """Load a ``tokenizers`` JSON file, rejecting settings that would give different counts."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model["type"], pre_tokenizer.get("type"), config["normalizer"])
            != ("BPE", "ByteLevel", None)
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(model.get(option) for option in unsupported_options)
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = model["vocab"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        triples = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in merges
        ]
        left, right, merged = np.array(triples, np.int64).reshape(-1, 3).T
        # Merging all occurrences of a pair at once is valid only if no earlier merge uses the result.
        creation_ranks = np.full(max(vocab.values()) + 1, -1)
        ranks = np.arange(len(merges))
        creation_ranks[merged] = ranks
        if (np.maximum(creation_ranks[left], creation_ranks[right]) >= ranks).any():
            raise ValueError(
                f"{path} uses a token in a merge before the merge that makes it"
            )
        unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        code_points = [
            0x100 + unprintable.index(byte) if byte in unprintable else byte
            for byte in range(256)
        ]
        byte_ids = np.array(
            [vocab[chr(code_point)] for code_point in code_points], np.int32
        )
        special_tokens = tuple(
            sorted((token["content"] for token in added_tokens), key=len, reverse=True)
        )
        return cls(
            byte_ids,
            pd.Index(left << 32 | right),
            merged.astype(np.int32),
            special_tokens,
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.uint32
        )

    def surviving_symbols(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the number of symbols in each pre-token after applying all merges."""
        data, offsets = arrays.get_text_buffers(pre_tokens)
        symbols = self.byte_ids[data]
        lengths = np.diff(offsets)
        counts = lengths.copy()
        active = np.arange(len(lengths))
        # Merge rank of each symbol paired with the next symbol in its pre-token.
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(active):
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            segment_ids = np.repeat(np.arange(len(active)), lengths)
            target_ranks = min_ranks[segment_ids]
            keep_mask = target_ranks != _NO_MERGE
            merge_indices = np.flatnonzero((ranks == target_ranks) & keep_mask)
            # Pairs overlap in a run of identical symbols, so merge every other pair from the left.
            overlaps = np.flatnonzero(np.diff(merge_indices) == 1) + 1
            run_lengths = np.diff(
                arrays.find_run_offsets(overlaps - np.arange(len(overlaps)))
            )
            merge_indices = np.delete(
                merge_indices, overlaps[arrays.places(run_lengths)[1] % 2 == 0]
            )

            symbols[merge_indices] = self.merged[ranks[merge_indices]]
            keep_mask[merge_indices + 1] = False
            lengths = lengths - np.bincount(
                segment_ids[merge_indices], minlength=len(active)
            )
            counts[active] = lengths
            is_active = min_ranks != _NO_MERGE
            # Compact the arrays, dropping finished pre-tokens and the right symbol of each merge.
            merge_indices -= (
                np.arange(len(merge_indices))
                + np.cumsum(lengths * ~is_active)[segment_ids[merge_indices]]
            )
            keep_indices = np.flatnonzero(keep_mask)
            symbols = symbols[keep_indices]
            ranks = ranks[keep_indices]
            active = active[is_active]
            lengths = lengths[is_active]
            offsets = arrays.lengths_to_offsets(lengths)
            stale = np.concatenate([merge_indices - 1, merge_indices])
            ranks[stale] = self._ranks(
                symbols[stale], symbols.take(stale + 1, mode="wrap")
            )
        return counts


def _count_ordinary_tokens(
    texts: pa.Array, merge_table: MergeTable, pre_tokenizer: _PreTokenizer
) -> np.ndarray:
    data, text_offsets = arrays.get_text_buffers(texts)
    offsets = pre_tokenizer.bounds(data, text_offsets)
    pre_tokens = arrays.to_binary_array(data, offsets).dictionary_encode()
    distinct = pre_tokens.dictionary
    counts = np.zeros(len(distinct), np.int32)
    for chunk in arrays.iter_chunks(distinct, _MERGE_BYTES):
        counts[chunk] = merge_table.surviving_symbols(distinct[chunk])
    segment_offsets = np.searchsorted(offsets, text_offsets)
    return arrays.sum_segments(counts[pre_tokens.indices.to_numpy()], segment_offsets)


def count_batch_tokens(
    batches: Iterator[pa.Array], merge_table: MergeTable
) -> Iterator[pa.Array]:
    """Yield the token counts for each batch of texts."""
    pre_tokenizer = _PreTokenizer()
    special_pattern = "|".join(map(re.escape, merge_table.special_tokens))
    for texts in batches:
        counts = np.zeros(len(texts), np.int64)
        for chunk in arrays.iter_chunks(texts, _BATCH_BYTES):
            if special_pattern:
                parts = pc.split_pattern_regex(texts[chunk], special_pattern)
                counts_with_special = (
                    _count_ordinary_tokens(parts.values, merge_table, pre_tokenizer) + 1
                )
                counts[chunk] = (
                    arrays.sum_segments(counts_with_special, parts.offsets.to_numpy())
                    - 1
                )
            else:
                counts[chunk] = _count_ordinary_tokens(
                    texts[chunk], merge_table, pre_tokenizer
                )
        yield pa.array(counts)


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the untruncated token count of ``text`` as encoded by ``tokenizers``.

    No BOS or EOS token is added, and a special token within a text counts as one token. The
    tokenizer file is read on the driver, and its merge table (about 1 MB) is sent to the executors.

    Rows are counted independently, so duplicate rows and null ids are preserved. Null or empty
    texts have 0 tokens. Empty input produces empty output.
    """
    merge_table = MergeTable.load(tokenizer_path)

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return count_batch_tokens(batches, merge_table)

    return docs.withColumn("n_tokens", count_tokens(sanitize_text()))
