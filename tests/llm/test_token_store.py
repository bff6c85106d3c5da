import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    text,
    with_conflicting_columns,
)
from tests.support import collect_rows
from tickloom.llm import queries, token_ids
from tickloom.llm.token_store import TokenStore


def get_reference_token_ids(tokenizer_name, texts, end_id):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(t or "", add_special_tokens=False).ids + [end_id]
        for t in texts
    ]


def create_token_store(
    docs, store_dir, tokenizer_name=queries.STORING_TOKENIZER, end_id=2
):
    TokenStore.write(
        docs, str(store_dir), queries.get_tokenizer_path(tokenizer_name), end_id
    )
    return TokenStore.open(docs.sparkSession, str(store_dir))


@pytest.mark.parametrize(
    "name, end_id",
    [(queries.STORING_TOKENIZER, 2), (queries.COUNTING_TOKENIZER, 70_000)],
)
def test_edge_case_rows_round_trip_in_order(spark, tmp_path, name, end_id):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, -3),
        (40, "twice"),
        (40, "twice"),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows[::-1])).repartition(3)
    store = create_token_store(docs, tmp_path / "a 100% new store", name, end_id)
    expected_ids = get_reference_token_ids(name, [body for _, body in rows], end_id)
    starts = accumulate(map(len, expected_ids), initial=0)
    actual = collect_rows(
        store.read(store.index(spark)), "start", "doc_id", "n_tokens", "ids"
    )
    assert actual == [
        (start, row[0], len(ids), ids)
        for start, row, ids in zip(starts, rows, expected_ids)
    ]


@pytest.mark.parametrize("memory", [0, 500, 10**6])
def test_word_cache_does_not_change_token_ids(monkeypatch, memory):
    monkeypatch.setattr(token_ids, "_MEMORY_BYTES", memory)
    with open(
        queries.get_tokenizer_path(queries.STORING_TOKENIZER), encoding="utf-8"
    ) as file:
        encoder = token_ids.TokenEncoder(file.read(), end_id=2)
    texts = [
        f"{text(n % 3, n)} {body}" for n, body in enumerate(EDGE_CASE_TEXTS[1:-1] * 3)
    ]
    actual = [ids for body in texts for ids in encoder.encode(pa.array([body]))]
    expected_ids = get_reference_token_ids(queries.STORING_TOKENIZER, texts, 2)
    assert actual == [struct.pack(f"<{len(ids)}H", *ids) for ids in expected_ids]


def test_short_documents_compress_well_and_support_random_access(spark, tmp_path):
    texts = [f"{text(n % 7, 12)} number {n} {text(n % 5, 12)}" for n in range(600)]
    store_dir = tmp_path / "store"
    store = create_token_store(make_documents_df(spark, texts), store_dir)
    expected_ids = get_reference_token_ids(queries.STORING_TOKENIZER, texts, 2)
    subset = store.read(store.index(spark).filter("doc_id IN (3, 4, 9, 599)"))
    assert collect_rows(subset, "doc_id", "ids") == [
        (n, expected_ids[n]) for n in (3, 4, 9, 599)
    ]

    entry = store.index(spark).filter("doc_id = 300").first()
    frame = (store_dir / f"shard-{entry.shard:06d}.bin").read_bytes()[entry.offset :][
        : entry.n_bytes
    ]
    dictionary = zstandard.ZstdCompressionDict(
        (store_dir / "dictionary.bin").read_bytes()
    )
    serialised = struct.pack(f"<{len(expected_ids[300])}H", *expected_ids[300])
    assert zstandard.ZstdDecompressor(dictionary).decompress(frame) == serialised
    assert len(frame) < len(zstandard.compress(serialised)) / 2


def test_store_rejects_overwrite_and_mismatched_dictionary(spark, tmp_path):
    docs = make_documents_df(spark, ["one text"])
    store_dir = tmp_path / "store"
    store = create_token_store(docs, store_dir)
    with pytest.raises(FileExistsError):
        create_token_store(docs, store_dir)
    (store_dir / "dictionary.bin").write_bytes(b"another dictionary")
    with pytest.raises(PythonException, match="not the one"):
        store.read(store.index(spark)).collect()


def test_handles_empty_input(spark, tmp_path):
    store = create_token_store(make_documents_df(spark, []), tmp_path / "store")
    assert collect_rows(store.read(store.index(spark))) == []


def test_query_matches_reference_tokenizer(spark, data_dir):
    doc_ids, texts = zip(
        *collect_rows(queries.documents(spark, data_dir), "doc_id", "text")
    )
    expected_ids = get_reference_token_ids(queries.STORING_TOKENIZER, texts, 2)
    checksums = [zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) for ids in expected_ids]
    expected = zip(
        doc_ids,
        accumulate(map(len, expected_ids), initial=0),
        map(len, expected_ids),
        checksums,
    )
    actual = queries.token_id_files(spark, data_dir)
    assert collect_rows(actual, "doc_id", "start", "n_tokens", "ids_crc32") == list(
        expected
    )
