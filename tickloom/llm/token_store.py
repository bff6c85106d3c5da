"""Binary token id store, with each document compressed independently using a shared dictionary.

Short documents compress poorly on their own, and a single compressed stream has no random access.
A Zstandard dictionary trained on token id arrays gives both good compression and single-seek reads.
A store is a directory containing:

``shard-NNNNNN.bin``  one Zstandard frame per document, sorted by ``doc_id`` across all shards
``dictionary.bin``    the compression dictionary
``index/``            Parquet: each frame's shard, byte offset and length, and token range
``shards/``           Parquet: each shard's global token offset and dictionary hash
``manifest.json``     the id dtype, end token id, and dictionary and tokenizer hashes; written last
"""

import hashlib
import json
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm import arrays
from tickloom.llm.corpus import sanitize_text
from tickloom.llm.token_ids import TokenEncoder
from tickloom.session import get_parallelism
from tickloom.sources import files

DICTIONARY_BYTES = 112 << 10
SAMPLE_DOCUMENTS = 4000
SAMPLE_TEXT_BYTES = 8 << 10
SHARD_TEXT_BYTES = 256 << 20
_COMPRESSION_LEVEL = 3
_READ_BYTES = 1 << 20
_FRAME_COLUMNS = ("shard", "offset", "n_bytes", "start", "n_tokens")


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path to an Arrow filesystem and a path within it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return FileSystem.from_uri("/" + rest.lstrip("/"))
    return FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else path)


def _read_file(path: str) -> bytes:
    fs, fs_path = _resolve_filesystem(path)
    with fs.open_input_file(fs_path) as source:
        return source.read()


def _write_file(path: str, content: bytes) -> None:
    fs, fs_path = _resolve_filesystem(path)
    with fs.open_output_stream(fs_path) as output:
        output.write(content)


def _sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def _train_dictionary(samples: list[bytes]) -> bytes:
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=256, d=6, level=_COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        # Training fails with too few samples, so fall back to a raw-content dictionary.
        return (bytes(8) + b"".join(samples))[:DICTIONARY_BYTES]
    return dictionary.as_bytes()


@dataclass(frozen=True)
class TokenStore:
    """A fully written token store. Its directory must be accessible to both Spark and Arrow."""

    path: str
    id_type: str
    end_id: int
    dictionary_sha256: str
    tokenizer_sha256: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_path: str,
        end_id: int,
        sample_documents: int = SAMPLE_DOCUMENTS,
        shard_text_bytes: int = SHARD_TEXT_BYTES,
    ) -> "TokenStore":
        """Tokenize each ``text`` in full, append ``end_id``, and write a store to a new ``path``.

        The dictionary is trained on at most ``sample_documents`` texts of up to 8 KiB, sampled by
        hash. A single shuffle range-partitions the texts by ``doc_id`` into shards of about
        ``shard_text_bytes``. Each shard is written to a temporary file and renamed on completion,
        so failed tasks are safe to retry.

        Every row produces a frame, including duplicates. A null text is treated as empty and
        encodes to just ``end_id``. Null ids sort last, and texts that share an id are ordered by
        hash. Empty input produces an empty store.
        """
        spark = docs.sparkSession
        if files.exists(spark, path):
            raise FileExistsError(path)
        tokenizer = Path(tokenizer_path).read_text(encoding="utf-8")
        encoder = TokenEncoder(tokenizer, end_id)
        texts = docs.select("doc_id", sanitize_text().alias("text"))
        text_bytes = F.octet_length("text")
        n_bytes, n_short = texts.agg(
            F.sum(text_bytes), F.count_if(text_bytes <= SAMPLE_TEXT_BYTES)
        ).first()

        row_hash = F.xxhash64("doc_id", "text")
        is_sampled = F.pmod(row_hash, F.lit(max(n_short, 1))) < sample_documents
        sample = texts.filter((text_bytes <= SAMPLE_TEXT_BYTES) & is_sampled).orderBy(
            row_hash
        )
        sample = sample.limit(sample_documents).toArrow()["text"].combine_chunks()
        dictionary = _train_dictionary(list(encoder.encode(sample)))

        hashes = _sha256(dictionary), _sha256(tokenizer.encode())
        store = cls(
            files.get_qualified_path(spark, path), encoder.id_type.str, end_id, *hashes
        )
        files.make_folder(spark, store.path)
        _write_file(f"{store.path}/dictionary.bin", dictionary)
        n_shards = max(
            math.ceil((n_bytes or 0) / shard_text_bytes), get_parallelism(spark)
        )
        store._write_shards(texts, n_shards, spark.sparkContext.broadcast(tokenizer))
        store._write_shard_list(spark)
        manifest = {
            name: value for name, value in asdict(store).items() if name != "path"
        }
        _write_file(
            f"{store.path}/manifest.json", json.dumps(manifest, indent=2).encode()
        )
        return store

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TokenStore":
        """Open the store at ``path``. Raises for an incomplete store, which has no manifest."""
        path = files.get_qualified_path(spark, path)
        return cls(path, **json.loads(_read_file(f"{path}/manifest.json")))

    def index(self, spark: SparkSession) -> DataFrame:
        """Return the frame index as ``(doc_id, shard, offset, n_bytes, start, n_tokens)``.

        ``start`` is the document's token offset within the whole store.
        """
        frames, shards = (
            spark.read.parquet(f"{self.path}/{name}") for name in ("index", "shards")
        )
        start = F.col("first_token") + F.col("start")
        return (
            frames.join(shards, "shard")
            .withColumn("start", start)
            .select("doc_id", *_FRAME_COLUMNS)
        )

    def read(self, entries: DataFrame, as_bytes: bool = False) -> DataFrame:
        """Add an ``ids`` column to the given ``index`` rows, reading only their frames.

        ``ids`` is an array, or packed little-endian uint32 values if ``as_bytes`` is set.
        """
        entries = entries.select("doc_id", *_FRAME_COLUMNS)
        ids_type = "binary" if as_bytes else "array<int>"
        schema = entries.withColumn("ids", F.lit(None).cast(ids_type)).schema

        def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            decompress = zstandard.ZstdDecompressor(self._dictionary()).decompress
            runs = chain.from_iterable(map(_group_adjacent_frames, batches))
            for shard, shard_runs in groupby(runs, key=itemgetter(0)):
                fs, fs_path = _resolve_filesystem(self._shard_path(shard))
                with fs.open_input_file(fs_path) as source:
                    for _, run in shard_runs:
                        offsets = arrays.lengths_to_offsets(run["n_bytes"].to_numpy())
                        data = source.read_at(offsets[-1], run["offset"][0].as_py())
                        buffers = [
                            decompress(data[start:end])
                            for start, end in pairwise(offsets)
                        ]
                        yield run.append_column(
                            "ids", self._id_column(buffers, as_bytes)
                        )

        # The index is much smaller than the shards, so partitioning by its size gives too few tasks.
        spark = entries.sparkSession
        n_partitions = max(spark.read.parquet(f"{self.path}/shards").count(), 1)
        partitioned = entries.repartitionByRange(n_partitions, "shard", "offset")
        return partitioned.sortWithinPartitions("shard", "offset").mapInArrow(
            read_frames, schema
        )

    def _shard_path(self, shard: int) -> str:
        return f"{self.path}/shard-{shard:06d}.bin"

    def _dictionary(self) -> zstandard.ZstdCompressionDict:
        dictionary = _read_file(f"{self.path}/dictionary.bin")
        if _sha256(dictionary) != self.dictionary_sha256:
            raise ValueError(
                f"The dictionary in {self.path} is not the one of its frames"
            )
        return zstandard.ZstdCompressionDict(dictionary)

    def _id_column(self, buffers: list[bytes], as_bytes: bool) -> pa.Array:
        ids = np.frombuffer(b"".join(buffers), self.id_type)
        offsets = (
            arrays.lengths_to_offsets(np.array([len(buffer) for buffer in buffers]))
            // ids.itemsize
        )
        if as_bytes:
            ids_uint32 = ids.astype("<u4")
            return arrays.to_binary_array(ids_uint32.view(np.uint8), 4 * offsets).cast(
                pa.binary()
            )
        return pa.ListArray.from_arrays(offsets, ids.astype(np.int32))

    def _write_shard(
        self, shard: int, batches: Iterable[pa.RecordBatch], encoder: TokenEncoder
    ) -> Iterator[pa.RecordBatch]:
        """Write one shard and yield its index entries, with ``start`` relative to the shard."""
        compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, self._dictionary(), write_checksum=True
        )
        fs, fs_path = _resolve_filesystem(self._shard_path(shard))
        temp_path = f"{fs_path}.{uuid.uuid4().hex}.draft"
        offset = 0
        start = 0
        with fs.open_output_stream(temp_path, buffer_size=_READ_BYTES) as output:
            for batch in batches:
                entries = np.zeros((len(batch), len(_FRAME_COLUMNS)), np.int64)
                for row, ids in enumerate(encoder.encode(batch["text"])):
                    frame, n_tokens = (
                        compressor.compress(ids),
                        len(ids) // encoder.id_type.itemsize,
                    )
                    output.write(frame)
                    entries[row] = shard, offset, len(frame), start, n_tokens
                    offset, start = offset + len(frame), start + n_tokens
                yield pa.record_batch(
                    [batch["doc_id"], *entries.T], ["doc_id", *_FRAME_COLUMNS]
                )
        fs.move(temp_path, fs_path)

    def _write_shards(
        self, texts: DataFrame, n_shards: int, tokenizer: Broadcast
    ) -> None:
        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if (first_batch := next(batches, None)) is not None:
                shard = TaskContext.get().partitionId()
                encoder = TokenEncoder(tokenizer.value, self.end_id)
                yield from self._write_shard(
                    shard, chain([first_batch], batches), encoder
                )

        sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
        partitioned = texts.repartitionByRange(
            n_shards, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        index_template = texts.select(
            "doc_id", *(F.lit(None).cast("long").alias(name) for name in _FRAME_COLUMNS)
        )
        partitioned.mapInArrow(write_partition, index_template.schema).write.parquet(
            f"{self.path}/index"
        )

    def _write_shard_list(self, spark: SparkSession) -> None:
        frames = spark.read.parquet(f"{self.path}/index")
        totals = frames.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
        # This unpartitioned window runs in a single task, but has only one row per shard.
        preceding_shards = Window.orderBy("shard").rowsBetween(
            Window.unboundedPreceding, -1
        )
        totals.select(
            "shard",
            F.zeroifnull(F.sum("shard_tokens").over(preceding_shards)).alias(
                "first_token"
            ),
            "shard_tokens",
            F.lit(self.dictionary_sha256).alias("dictionary_sha256"),
        ).write.parquet(f"{self.path}/shards")


def _group_adjacent_frames(
    entries: pa.RecordBatch,
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Group sorted index entries into ``(shard, run)`` pairs, one per bounded contiguous read."""
    shards, offsets, sizes = (
        entries[name].to_numpy() for name in ("shard", "offset", "n_bytes")
    )
    skipped_bytes = offsets - arrays.lengths_to_offsets(sizes)[:-1]
    run_offsets = arrays.find_run_offsets(
        shards, skipped_bytes, offsets // _READ_BYTES
    ).tolist()
    return (
        (int(shards[start]), entries[start:end]) for start, end in pairwise(run_offsets)
    )
