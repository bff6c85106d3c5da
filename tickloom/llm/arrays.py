"""Batches of texts as flat NumPy arrays, for the steps that run inside tasks.

A ragged array is a flat array with ``bounds``: part ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, by the finaliser of SplitMix64."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of a ragged array whose parts have these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def places(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of a ragged array, the number of its part and its place in that part."""
    parts = np.repeat(np.arange(len(lengths)), lengths)
    return parts, np.arange(len(parts)) - lengths_to_offsets(lengths)[parts]


def sum_segments(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each part of a ragged array; 0 for an empty part."""
    sums = np.zeros(len(bounds) - 1, dtype)
    filled = bounds[:-1] < bounds[1:]
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=dtype)
    return sums


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs of consecutive rows that agree in all columns."""
    changes = np.zeros(len(columns[0]) + 1, bool)
    changes[[0, -1]] = True
    for column in columns:
        changes[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(changes)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts that are not null as a ragged array, without copying them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The parts of a ragged array of bytes as Arrow values, without copying them."""
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def iter_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Runs of whole texts of about ``size`` bytes, which bound the memory that a step needs."""
    if len(texts):
        _, bounds = get_text_buffers(texts)
        yield from (
            slice(*run)
            for run in pairwise(find_run_offsets(bounds[:-1] // size).tolist())
        )


def hash_spans(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int
) -> np.ndarray:
    """The Rabin-Karp hash of each ``values[start:end]``: a polynomial in an odd base, mod 2**64.

    A span's hash is the difference of two prefix sums, divided by the power at its start, so its
    cost does not depend on its length.
    """
    powers, inverses = (
        np.cumprod(np.full(len(values), factor, np.uint64))
        for factor in (base, pow(base, -1, 1 << 64))
    )
    prefixes = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers, out=prefixes[1:])
    return (prefixes[ends] - prefixes[starts]) * inverses[starts]


@dataclass(frozen=True)
class Words:
    """The words of some texts: the longest runs of anything but ASCII white space."""

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Find where each word starts and ends in the texts' bytes."""
        data, byte_bounds = get_text_buffers(texts)
        inside = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        joined = np.zeros(len(data) + 1, bool)
        joined[1:-1] = inside[1:] & inside[:-1]
        joined[byte_bounds] = False
        starts = np.flatnonzero(inside & ~joined[:-1])
        ends = np.flatnonzero(inside & ~joined[1:]) + 1
        return cls(
            data, byte_bounds, starts, ends, np.searchsorted(starts, byte_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word: the sum of the hashes of its pieces of eight bytes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight_bytes_at = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)

        def piece_hashes(at: np.ndarray, left: np.ndarray) -> np.ndarray:
            pieces = eight_bytes_at[at] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
            return mix64(pieces + left.view(np.uint64) * GOLDEN_RATIO_64)

        lengths = self.ends - self.starts
        hashes = piece_hashes(self.starts, lengths)
        longer = np.flatnonzero(lengths > 8)
        further = (lengths[longer] - 1) // 8
        word, piece = places(further)
        at = self.starts[longer][word] + 8 * (piece + 1)
        rest = piece_hashes(at, self.ends[longer][word] - at)
        hashes[longer] += sum_segments(rest, lengths_to_offsets(further), np.uint64)
        return hashes
