"""Distributed duplicate hash detection, at a scale of about one hash per word in the corpus.

One Spark row per hash would be several times the size of the corpus, so hashes are shuffled in
packed batches to buckets that fit in a task. A task sends only its first few occurrences of a hash
to the bucket, since the rest are known duplicates. This avoids bucket skew even when a hash appears
in a third of all documents. When there are too many buckets for a task to build reasonably sized
batches, the batches are repartitioned in several stages, as in a radix sort.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tickloom.llm import arrays
from tickloom.llm.corpus import get_shuffle_partitions

BUCKET_SIZE_SETTING = "spark.tickloom.hashesPerBucket"
FAN_OUT_SETTING = "spark.tickloom.hashFanOut"
_BUCKET_SIZE = 1_000_000
_FAN_OUT = 4096
_BUCKETS_PER_TASK = 4

# A batch with a null route contains known duplicates.
_HASH_BATCHES_SCHEMA = "route long, hashes binary, places binary"
_DUPLICATES_SCHEMA = "key long, slot long, bucket long, hash long"


class Occurrences(NamedTuple):
    """Hash occurrences, each with its document key and position (slot) in that document.

    Two occurrences are duplicates if they match on both ``buckets`` and ``hashes``. The bucket is
    derived from independent bits, so the false positive rate does not grow with the data.
    """

    keys: np.ndarray
    slots: np.ndarray
    buckets: np.ndarray
    hashes: np.ndarray

    def take(self, indices: np.ndarray) -> "Occurrences":
        """Select occurrences by index array or boolean mask."""
        return Occurrences(*(column[indices] for column in self))

    def shared_runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each duplicate group's indices, sorted by key and slot, as a ragged array."""
        order = np.argsort(self.hashes)
        sizes = np.diff(arrays.find_run_offsets(self.hashes[order]))
        indices = order[np.repeat(sizes > 1, sizes)]
        keys, slots, buckets, hashes = self.take(indices)
        indices = indices[np.lexsort((slots, keys, buckets, hashes))]
        sizes = np.diff(
            arrays.find_run_offsets(self.hashes[indices], self.buckets[indices])
        )
        return indices[np.repeat(sizes > 1, sizes)], arrays.lengths_to_offsets(
            sizes[sizes > 1]
        )


@dataclass(frozen=True)
class DuplicateHashSearch:
    """A configurable search for duplicate hashes.

    ``hash_texts(keys, texts)`` returns the occurrences in a batch of documents, with 64 random bits
    as ``buckets`` and values of ``hash_type`` as ``hashes``. The first ``witnesses`` occurrences of
    a hash are sent to its bucket, and all later ones are reported as duplicates. ``judge`` receives
    a whole bucket and returns the indices of any additional occurrences to report.
    """

    hash_texts: Callable[[np.ndarray, pa.Array], Occurrences]
    hash_type: type
    witnesses: int
    judge: Callable[[Occurrences], np.ndarray]

    def run(self, texts: DataFrame, estimated_hashes: int) -> DataFrame:
        """Return the duplicates in ``(key, text)`` rows as ``(key, slot, bucket, hash)``.

        ``estimated_hashes`` is the approximate total number of occurrences, used to size buckets.
        """
        spark = texts.sparkSession
        bucket_size = int(spark.conf.get(BUCKET_SIZE_SETTING, str(_BUCKET_SIZE)))
        fan_out = int(spark.conf.get(FAN_OUT_SETTING, str(_FAN_OUT)))
        n_partitions = get_shuffle_partitions(spark)
        min_buckets = min(_BUCKETS_PER_TASK * n_partitions, fan_out)
        n_buckets = max(math.ceil(estimated_hashes / bucket_size), min_buckets)
        n_tasks = max(n_buckets // _BUCKETS_PER_TASK, n_partitions)
        # A route covers ``width`` consecutive buckets, or a single bucket in the final stage.
        widths = [1]
        while widths[0] * fan_out < n_buckets:
            widths.insert(0, widths[0] * fan_out)

        def group_by_route(batches: DataFrame, width: int) -> GroupedData:
            # Salt each route to spread its batches over as many groups as it has buckets.
            salt = F.pmod(
                F.xxhash64("places"), F.nvl2("route", F.lit(width), F.lit(n_buckets))
            )
            task_id = ((F.zeroifnull("route") * width + salt) % n_tasks).cast("int")
            partitioned = batches.withColumns(
                {"lot": salt, "task": task_id}
            ).repartitionById(n_tasks, "task")
            return partitioned.groupBy("task", "route", "lot")

        # Sort so that a retried task produces the same batches.
        sorted_texts = texts.select("key", "text").sortWithinPartitions("key")
        batches = sorted_texts.mapInArrow(
            self._sender(n_buckets, widths[0]), _HASH_BATCHES_SCHEMA
        )
        for width, next_width in pairwise(widths):
            batches = group_by_route(batches, width).applyInArrow(
                self._forwarder(next_width), _HASH_BATCHES_SCHEMA
            )
        return group_by_route(batches, 1).applyInArrow(
            lambda group: self._report(group), _DUPLICATES_SCHEMA
        )

    def _sender(self, n_buckets: int, width: int) -> Callable:
        def hash_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = batch["key"].to_numpy()
                texts = batch["text"]
                for chunk in arrays.iter_chunks(texts):
                    occurrences = self.hash_texts(keys[chunk], texts[chunk])
                    buckets = (occurrences.buckets % n_buckets).view(np.int64)
                    yield from self._deal(
                        occurrences._replace(buckets=buckets), width
                    ).to_batches()

        return hash_partition

    def _forwarder(self, width: int) -> Callable:
        def reroute_batches(batches: pa.Table) -> pa.Table:
            if batches["route"].null_count:
                return batches.drop_columns(["lot", "task"])
            occurrences = self._unpack(batches)
            return self._deal(occurrences.take(np.lexsort(occurrences[::-1])), width)

        return reroute_batches

    def _deal(self, occurrences: Occurrences, width: int) -> pa.Table:
        indices, offsets = occurrences.shared_runs()
        routes = occurrences.buckets // width
        routes[indices[arrays.places(np.diff(offsets))[1] >= self.witnesses]] = -1
        order = np.sort(routes << 32 | np.arange(len(routes)))
        routes, occurrences = order >> 32, occurrences.take(order & 0xFFFFFFFF)
        offsets = arrays.find_run_offsets(routes)
        batch_starts = offsets[:-1]
        # Delta-encoded keys and slots are both small, so byte-transposing them yields mostly
        # long runs of zeros, which compress well.
        locations = np.stack(
            [
                np.diff(occurrences.keys, prepend=0),
                occurrences.slots,
                occurrences.buckets,
            ],
            axis=1,
        )
        locations[batch_starts, 0] = occurrences.keys[batch_starts]
        location_bytes = locations.view(np.uint8)
        compressor = zstandard.ZstdCompressor(level=1)
        spans = list(pairwise(offsets.tolist()))
        hashes = [occurrences.hashes[start:end].tobytes() for start, end in spans]
        compressed = [
            compressor.compress(location_bytes[start:end].T.tobytes())
            for start, end in spans
        ]
        return pa.table(
            {
                "route": pa.array(routes[batch_starts], mask=routes[batch_starts] < 0),
                "hashes": pa.array(hashes, pa.binary()),
                "places": pa.array(compressed, pa.binary()),
            }
        )

    def _unpack(self, batches: pa.Table) -> Occurrences:
        decompress = zstandard.ZstdDecompressor().decompress
        parts = []
        for compressed in batches["places"].to_pylist():
            location_bytes = np.frombuffer(decompress(compressed), np.uint8).reshape(
                3 * 8, -1
            )
            parts.append(locations := location_bytes.T.copy().view(np.int64))
            locations[:, 0] = locations[:, 0].cumsum()
        hashes = np.frombuffer(b"".join(batches["hashes"].to_pylist()), self.hash_type)
        return Occurrences(*np.concatenate(parts).T, hashes)

    def _report(self, batches: pa.Table) -> pa.Table:
        occurrences = self._unpack(batches)
        if not batches["route"].null_count:
            occurrences = occurrences.take(self.judge(occurrences))
        columns = [
            column.astype(np.int64)
            for column in occurrences.take(np.argsort(occurrences.keys))
        ]
        return pa.table(columns, ["key", "slot", "bucket", "hash"])
