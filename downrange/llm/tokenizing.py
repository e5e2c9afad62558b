"""Encode batches of texts as token ids, using a tokenizer file from the `tokenizers` library."""

import os
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from downrange.llm.arrays import iter_blocks, lengths_to_offsets, to_utf8_bytes
from downrange.llm.words import Words

_ENCODE_BYTES = 256 << 10
_JOINED_BYTES = 4 << 10
_MEMO_BYTES = 96 << 20
_IDS = pa.large_list(pa.uint32())


class TextEncoder:
    """Encodes whole texts, without special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        chunks = [pa.array([], _IDS)]
        for block in iter_blocks([texts], _ENCODE_BYTES):
            strings = [text.decode(errors="replace") for text in to_utf8_bytes(block)]
            encodings = self.tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
            )
            chunks.append(
                pa.LargeListArray.from_arrays(
                    lengths_to_offsets(list(map(len, encodings))), ids
                )
            )
        return pa.concat_arrays(chunks)


class WordEncoder:
    """Matches `TextEncoder` output several times faster, for tokenizers that discard whitespace.

    With such tokenizers, a text's ids are the concatenation of its words' ids, so each distinct
    word is encoded once and cached. The cache is cleared when it exceeds its size limit.
    """

    def __init__(self, tokenizer_json: str):
        self.encoder = TextEncoder(tokenizer_json)
        self._forget()
        probe = pa.array([" One\ttwo,  three\n\nfour "])
        if self.encode(probe) != self.encoder.encode(probe):
            raise ValueError(
                "this tokenizer keeps white space, so it cannot encode word by word"
            )

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        words = Words.split(texts)
        dict_encoded = words.values().dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.LargeListArray.from_arrays(
            ids.offsets.take(words.offsets), ids.values
        )

    def _recall(self, words: pa.Array) -> pa.LargeListArray:
        if self.words.nbytes + self.ids.nbytes > _MEMO_BYTES:
            self._forget()
        # Build the hash table on the block's words, which are far fewer than the cached words.
        block_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(block_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[block_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.words) + np.arange(len(misses))
        batches = iter_blocks([words.take(misses)], _JOINED_BYTES, row_bytes=1)
        self.words = pa.chunked_array([*self.words.chunks, words.take(misses)])
        self.ids = pa.concat_arrays([self.ids, *map(self._encode_together, batches)])
        return self.ids.take(cache_indices)

    def _encode_together(self, words: pa.Array) -> pa.LargeListArray:
        """Encode words as one text to reduce tokenizer calls, then split the ids by word offset."""
        prefixed_words = [
            f" {word.decode(errors='replace')}" for word in to_utf8_bytes(words)
        ]
        encoding = self.encoder.tokenizer.encode(
            "".join(prefixed_words), add_special_tokens=False
        )
        token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        list_offsets = np.searchsorted(
            token_starts, lengths_to_offsets(list(map(len, prefixed_words)))
        )
        return pa.LargeListArray.from_arrays(
            list_offsets, pa.array(encoding.ids, pa.uint32())
        )

    def _forget(self) -> None:
        self.words, self.ids = pa.chunked_array([], pa.large_binary()), pa.array(
            [], _IDS
        )
