"""Split a block of texts into words without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from downrange.llm.arrays import (
    lengths_to_indices,
    list_sums,
    mix64,
    lengths_to_offsets,
    iter_slices,
    to_utf8_bytes,
)

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_SPACE = ord(" ")


@dataclass(frozen=True)
class Words:
    """The words of a block of texts in one buffer: word `i` is `data[starts[i]:stops[i]]`.

    Text `t` begins at byte `origins[t]` and holds the words from `offsets[t]` to `offsets[t + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    origins: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, separators: bytes = WHITE_SPACE, *, lower: bool = False
    ) -> "Words":
        """Split texts on the given ASCII separators. `lower` lowercases ASCII letters only."""
        utf8_texts = to_utf8_bytes(texts)
        table = bytes.maketrans(separators, b" " * len(separators))
        # The padding lets `hashes` read eight bytes from anywhere in the last word.
        joined = b" ".join([b"", *utf8_texts, b" " * 8]).translate(
            table.lower() if lower else table
        )
        data = np.frombuffer(joined, np.uint8)
        in_word = data != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        origins = lengths_to_offsets([len(text) + 1 for text in utf8_texts]) + 1
        return cls(
            data,
            boundaries[::2],
            boundaries[1::2],
            origins,
            np.searchsorted(boundaries[::2], origins),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def values(self) -> pa.LargeBinaryArray:
        """Return the words as an Arrow binary array."""
        offsets_buf = pa.py_buffer(lengths_to_offsets(self.stops - self.starts))
        data_buf = pa.py_buffer(self.data[self.data != _SPACE])
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), [None, offsets_buf, data_buf]
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each whole word. Different seeds give independent hashes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = np.empty(len(self.starts), np.uint64)
        for batch in iter_slices(len(hashes), 1 << 15):
            starts = self.starts[batch]
            stops = self.stops[batch]
            chunk_counts = (stops - starts + 7) >> 3
            word_idx, chunk_idx = lengths_to_indices(chunk_counts)
            chunk_starts = starts[word_idx] + 8 * chunk_idx
            chunk_sizes = np.minimum(stops[word_idx] - chunk_starts, 8)
            chunks = uint64_view[chunk_starts] << (64 - 8 * chunk_sizes).astype(
                np.uint64
            )
            position_salt = mix64(8 * chunk_idx + chunk_sizes + (seed << 40))
            hashes[batch] = list_sums(
                mix64(chunks ^ position_salt), lengths_to_offsets(chunk_counts)
            )
        return hashes
