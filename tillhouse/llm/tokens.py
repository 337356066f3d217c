"""Vectorized tokenization and hashing of text batches, with no per-token Python objects."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    get_lengths,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    mix64,
)

WHITE_SPACE = b" \t\n\v\f\r"
# Odd multiplier that reduces collisions when combining hashes: 2**64 divided by the golden ratio.
STRIDE = 0x9E3779B97F4A7C15

# Byte class lookup tables. A token is a run of bytes with the same nonzero class.
_WORDS = bytes(0 if byte in WHITE_SPACE else 1 for byte in range(256))
_WORDS_AND_SYMBOLS = bytes(
    2 if chr(byte) in string.punctuation else byte_class
    for byte, byte_class in enumerate(_WORDS)
)
_FIRST_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Tokens:
    """Ordered, ASCII-lowercased tokens for a batch of texts. Null texts have no tokens.

    Texts are split on ASCII whitespace. With ``split_symbols``, runs of ASCII punctuation become
    separate tokens. ``counts`` holds the number of tokens per text; ``starts`` and ``lengths``
    locate each token in ``written``, the byte buffer of the texts in their original case.
    """

    def __init__(self, texts: pa.Array, split_symbols: bool = False):
        joined = b" ".join(
            [b"", *texts.cast(pa.binary()).fill_null(b"").to_pylist(), b" " * 8]
        )
        table = _WORDS_AND_SYMBOLS if split_symbols else _WORDS
        byte_classes = np.frombuffer(joined.translate(table), np.uint8)
        is_boundary = byte_classes[1:] != byte_classes[:-1]
        self.starts = np.flatnonzero(is_boundary & (byte_classes[1:] != 0)) + 1
        self.lengths = (
            np.flatnonzero(is_boundary & (byte_classes[:-1] != 0)) + 1 - self.starts
        )
        self.counts = np.diff(
            np.searchsorted(self.starts, lengths_to_offsets(get_lengths(texts) + 1))
        )
        self.written = np.frombuffer(joined, np.uint8)
        self._eight_bytes_at = np.ndarray(
            len(joined) - 7, "<u8", joined.lower(), strides=(1,)
        )

    def heads(self, width: int) -> np.ndarray:
        """Return the first ``width`` bytes (at most 8) of each token, packed into a uint64."""
        return self._read(self.starts, np.minimum(self.lengths, width))

    def tails(self, width: int) -> np.ndarray:
        """Return the last ``width`` bytes (at most 8) of each token, packed into a uint64."""
        n_bytes = np.minimum(self.lengths, width)
        return self._read(self.starts + self.lengths - n_bytes, n_bytes)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full token."""
        hashes = mix64(self.heads(8) + self.lengths.view(np.uint64) * STRIDE)
        long_tokens = np.flatnonzero(self.lengths > 8)
        if len(long_tokens):
            extra_chunks = (self.lengths[long_tokens] - 1) // 8
            token_indices = np.repeat(long_tokens, extra_chunks)
            offsets = 8 * concat_ranges(1, extra_chunks)
            n_bytes = np.minimum(self.lengths[token_indices] - offsets, 8)
            chunk_hashes = mix64(
                self._read(self.starts[token_indices] + offsets, n_bytes)
            )
            chunk_hashes = mix64(chunk_hashes + offsets.view(np.uint64) * STRIDE)
            hashes[long_tokens] = mix64(
                hashes[long_tokens]
                + np.add.reduceat(chunk_hashes, lengths_to_offsets(extra_chunks)[:-1])
            )
        return hashes

    def _read(self, positions: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        return self._eight_bytes_at[positions] & _FIRST_BYTES[n_bytes]


def pad_sequences(
    values: np.ndarray, counts: np.ndarray, pad_width: int, filler: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Insert ``pad_width`` filler values around each sequence so that no window spans two texts.

    Returns the padded array and the positions of the original values in it.
    """
    positions = np.arange(len(values)) + pad_width * (
        lengths_to_row_indices(counts) + 1
    )
    padded = np.full(len(values) + pad_width * (len(counts) + 1), filler, values.dtype)
    padded[positions] = values
    return padded, positions


def ngram_hashes(
    hashes: np.ndarray, counts: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes and counts per text. A nonempty text under n tokens has one n-gram."""
    padded, _ = pad_sequences(hashes, counts, n - 1)
    n_windows = len(padded) - (n - 1)
    combined = np.zeros(n_windows, np.uint64)
    for shift in range(n):
        combined *= STRIDE
        combined += padded[shift : shift + n_windows]
    starts = lengths_to_offsets(counts + (n - 1))[:-1] + (n - 1)
    ngram_counts = np.maximum(counts - (n - 1), counts > 0)
    return mix64(combined[concat_ranges(starts, ngram_counts)]), ngram_counts
