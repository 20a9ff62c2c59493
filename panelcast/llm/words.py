"""Vectorized word tokenization and hashing of word spans for a batch of texts, with no per-word Python loop.

The letters A to Z are lowercased. Separators are ASCII, so tokenization operates directly on the UTF-8 bytes.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa

from panelcast.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_binary_array,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))


class Words:
    """A tokenized batch of texts, with words indexed consecutively from 0 across the batch.

    Text ``t`` covers the bytes ``data[text_bounds[t]:text_bounds[t + 1]]`` and the word indices from ``offsets[t]``
    to ``offsets[t + 1]`` (exclusive). Word ``w`` covers the bytes ``data[starts[w]:ends[w]]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        self._separators = separators
        self.data, self.text_bounds = from_binary_array(texts)
        is_word_byte = np.frombuffer(
            self.data.translate(bytes(code not in separators for code in range(256))),
            bool,
        )
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_bounds)

    def encode(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        word_bytes = np.frombuffer(
            self.data.lower().translate(None, self._separators), np.uint8
        )
        encoded = to_binary_array(
            word_bytes, lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hash_runs(self, span_starts: np.ndarray, span_ends: np.ndarray) -> np.ndarray:
        """Hash each word span ``[start, end)`` with a polynomial rolling hash, in constant time per span."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[span_ends] - prefix_sums[span_starts])
            * inverse_powers[span_starts]
        )

    def shingles(
        self, span_starts: np.ndarray, span_ends: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles and each span's offsets into them.

        A non-empty span shorter than ``width`` yields a single shingle.
        """
        starts, ends, offsets = sliding_windows(span_starts, span_ends, width)
        return self.hash_runs(starts, ends), offsets

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        n_words = len(self.starts)
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(
            self._hash_words() * np.cumprod(np.full(n_words, GOLDEN_GAMMA)),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.cumprod(np.full(n_words, _GOLDEN_GAMMA_INVERSE))

    def _hash_words(self) -> np.ndarray:
        """Hash each word in 8-byte chunks, shifting out any bytes read past the end of the word."""
        lengths = self.ends - self.starts
        n_chunks = (lengths + 7) >> 3
        offsets = lengths_to_offsets(n_chunks)
        chunk_idx = concat_ranges(0, n_chunks)
        strided_view = np.ndarray(
            len(self.data), "<u8", self.data.lower() + bytes(8), strides=(1,)
        )
        chunks = strided_view[np.repeat(self.starts, n_chunks) + 8 * chunk_idx]
        chunks[offsets[1:] - 1] <<= (8 * (-lengths & 7)).view(np.uint64)
        sums = np.add.reduceat(
            mix64(chunks + (chunk_idx + 1).view(np.uint64) * GOLDEN_GAMMA), offsets[:-1]
        )
        return mix64(sums + lengths.view(np.uint64))


def sliding_windows(
    span_starts: np.ndarray, span_ends: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and per-span offsets of all sliding windows of ``width`` words.

    A span shorter than ``width`` yields a single window, and an empty span yields none.
    """
    widths = np.minimum(span_ends - span_starts, width)
    counts = np.where(widths > 0, span_ends - span_starts - widths + 1, 0)
    starts = concat_ranges(span_starts, counts)
    return starts, starts + np.repeat(widths, counts), lengths_to_offsets(counts)
