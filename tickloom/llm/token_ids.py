"""Encode texts as serialised arrays of token ids using the ``tokenizers`` library."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickloom.llm import arrays

_WORD_BATCH_BYTES = 12 << 20
_MEMORY_BYTES = 48 << 20
# The ``tokenizers`` library is fastest on short inputs.
_LIBRARY_BYTES = 512
_PROBE = " It's 12 3,\tof the\nsame  in to\r\n\x0b\x0c? ! "


class TokenEncoder:
    """Encodes texts without truncation, padding or added special tokens, then appends ``end_id``.

    A tokenizer that drops whitespace gives a word the same ids regardless of context. For such
    tokenizers, word encodings are kept in a bounded cache and only cache misses are tokenized.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_id = max([end_id, *self._tokenizer.get_vocab().values()])
        self.id_type = np.dtype("<u2" if max_id < 2**16 else "<u4")
        self._end = np.array([end_id], self.id_type).tobytes()
        encoded_text, *encoded_words = self._whole(pa.array([_PROBE, *_PROBE.split()]))
        self._drops_white_space = encoded_text == b"".join(encoded_words)
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield each text's token ids followed by ``end_id``, as little-endian ``id_type``."""
        encoded_texts = (
            self._by_word(texts) if self._drops_white_space else self._whole(texts)
        )
        return (encoded_text + self._end for encoded_text in encoded_texts)

    def _whole(self, texts: pa.Array) -> Iterator[bytes]:
        for chunk in arrays.iter_chunks(texts, _LIBRARY_BYTES):
            batch = texts[chunk].to_pylist()
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield np.array(encoding.ids, self.id_type).tobytes()

    def _each_word(self, words: pa.Array) -> pa.Array:
        ids = [np.zeros(0, self.id_type)]
        counts = np.zeros(len(words), np.int64)
        for chunk in arrays.iter_chunks(words, _LIBRARY_BYTES):
            batch = words[chunk].to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, self.id_type))
            counts[chunk] = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
        offsets = arrays.lengths_to_offsets(counts * self.id_type.itemsize)
        return arrays.to_binary_array(np.concatenate(ids).view(np.uint8), offsets)

    def _recalled(self, words: pa.Array) -> pa.Array:
        is_cache_miss = pc.is_null(
            cache_indices := pc.index_in(words, self._known_words)
        )
        new_words = words.filter(is_cache_miss).cast(pa.large_string())
        ids = pa.concat_arrays([self._known_ids, self._each_word(new_words)])
        new_indices = pa.array(
            np.arange(len(self._known_ids), len(ids), dtype=np.int32)
        )
        if self._known_words.nbytes + self._known_ids.nbytes < _MEMORY_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                ids,
            )
        return ids.take(pc.replace_with_mask(cache_indices, is_cache_miss, new_indices))

    def _by_word(self, texts: pa.Array) -> Iterator[bytes]:
        for chunk in arrays.iter_chunks(texts, _WORD_BATCH_BYTES):
            word_lists = pc.ascii_split_whitespace(texts[chunk])
            words = word_lists.values.dictionary_encode()
            data, offsets = arrays.get_text_buffers(
                self._recalled(words.dictionary).take(words.indices)
            )
            for start, end in pairwise(offsets[word_lists.offsets.to_numpy()].tolist()):
                yield data[start:end].tobytes()
