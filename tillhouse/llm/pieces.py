"""SentencePiece encoding (using streaming Viterbi) and decoding.

The ``sentencepiece`` package reads the model file and applies its normalization rules.
Segmentation is implemented here and produces the same ids as that package.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_lengths,
    lengths_to_offsets,
)
from tillhouse.llm.frames import FULL_BATCH_CHUNK_SIZE, with_computed_columns
from tillhouse.llm.piece_vocabulary import SPACE, PieceVocabulary
from tillhouse.llm.viterbi import StreamingViterbi


def encode(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    text_column: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Tokenize each full text, adding ``token_ids`` (without BOS or EOS tokens) and ``n_tokens``.

    With ``verify``, ``round_trips`` indicates whether decoding reproduces the text. It is false if
    normalization changes the text, or if the text contains U+2581, SentencePiece's space marker.

    Null text gives null ids and empty text gives an empty array; both have 0 tokens. Rows are
    encoded independently, including duplicates. Existing output columns are overwritten and other
    columns pass through. Empty input gives empty output. Ties between unigram paths are broken in
    favor of the longer final piece. User-defined pieces are matched first, leftmost-longest.
    """
    encoder = PieceEncoder(vocabulary)

    def encode_chunk(chunk: pa.Array) -> list:
        texts = chunk.to_pylist()
        ids = encoder.encode(texts)
        if not verify:
            return [ids, get_lengths(ids)]
        round_trips = [
            decoded == text for decoded, text in zip(decode_ids(ids, vocabulary), texts)
        ]
        return [ids, get_lengths(ids), round_trips]

    schema = "token_ids array<int>, n_tokens long" + (
        ", round_trips boolean" if verify else ""
    )
    # Larger chunks benefit more from word deduplication.
    return with_computed_columns(
        docs,
        F.col(text_column).cast("string"),
        encode_chunk,
        schema,
        FULL_BATCH_CHUNK_SIZE,
    )


def decode(
    df: DataFrame, vocabulary: PieceVocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into the ``text`` column, overwriting it if present.

    A null array gives null and an empty array gives an empty string. Control ids are skipped. Null
    or out-of-range ids decode as the unknown piece. Invalid UTF-8 is replaced with U+FFFD.
    """
    return with_computed_columns(
        df, F.col(ids_column), lambda ids: [decode_ids(ids, vocabulary)], "text string"
    )


def decode_ids(ids: pa.Array, vocabulary: PieceVocabulary) -> list[str | None]:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    valid_ids = np.where(
        (flat_ids >= 0) & (flat_ids < len(vocabulary.surfaces)),
        flat_ids,
        vocabulary.unknown_id,
    )
    text_bytes = pc.binary_join(
        to_list_array(vocabulary.surfaces.take(valid_ids), get_lengths(ids)), b""
    )
    return [
        (
            None
            if text is None
            else text.decode(errors="replace").removeprefix(vocabulary.prefix)
        )
        for text in pc.if_else(ids.is_valid(), text_bytes, None).to_pylist()
    ]


class PieceEncoder:
    """Encodes texts within one task. Lookup tables are built lazily on the executor."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary = vocabulary

    def encode(self, texts: list[str | None]) -> pa.Array:
        """Encode texts. If no piece spans words, each distinct word is segmented only once."""
        normalize = self._normalizer.normalize
        normalized = [
            normalize(text or "").replace(SPACE, " ").encode() for text in texts
        ]
        buffer = b"".join(normalized)
        text_offsets = lengths_to_offsets([len(text) for text in normalized])
        is_boundary = np.zeros(len(buffer) + 1, bool)
        if self.vocabulary.keeps_words_apart:
            is_space = np.frombuffer(buffer, np.uint8) == ord(" ")
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        for start, end in self._symbol_spans(buffer, text_offsets):
            is_boundary[start:end] = False
            is_boundary[[start, end]] = True
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(
            np.frombuffer(buffer, np.uint8), np.diff(word_offsets)
        ).dictionary_encode()
        distinct_words = words.dictionary
        ids_by_word = self._with_symbols(
            distinct_words, self._encode_words(distinct_words)
        ).take(words.indices)
        is_null = pa.array([text is None for text in texts])
        token_offsets = ids_by_word.offsets.take(
            np.searchsorted(word_offsets, text_offsets)
        )
        return pa.ListArray.from_arrays(token_offsets, ids_by_word.values, mask=is_null)

    @cached_property
    def _normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.vocabulary.model)

    @cached_property
    def _viterbi(self) -> StreamingViterbi:
        return StreamingViterbi(self.vocabulary.lattice)

    def _symbol_spans(
        self, buffer: bytes, text_offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the byte spans of user-defined pieces. Matches never cross text boundaries."""
        if symbols_by_length := sorted(self.vocabulary.symbols, key=len, reverse=True):
            pattern = re.compile(b"|".join(map(re.escape, symbols_by_length)))
            for start, end in pairwise(text_offsets.tolist()):
                yield from (
                    match.span() for match in pattern.finditer(buffer, start, end)
                )

    def _with_symbols(self, words: pa.Array, encoded: pa.Array) -> pa.Array:
        """Replace the encoding of each word that is a user-defined piece with that piece's id."""
        if not (symbols := self.vocabulary.symbols):
            return encoded
        symbol_indices = pc.index_in(words, pa.array(list(symbols), words.type))
        symbol_ids = pa.array(
            [[token_id] for token_id in symbols.values()], encoded.type
        )
        return pc.coalesce(symbol_ids.take(symbol_indices), encoded)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word, storing ids by byte offset to leave room for byte fallback."""
        vocabulary = self.vocabulary
        word_offsets = lengths_to_offsets(get_lengths(words))
        buffer = pc.binary_join(to_list_array(words, [len(words)]), b"")[0].as_py()
        byte_values = np.frombuffer(buffer, np.uint8)
        char_offsets = np.flatnonzero(byte_values & 0xC0 != 0x80)
        code_points = np.frombuffer(buffer.decode().encode("utf-32-le"), "<i4")
        pieces = self._viterbi.segment(
            code_points, np.diff(np.searchsorted(char_offsets, word_offsets))
        )

        ids = np.full(len(byte_values), -1, np.int32)
        ids[char_offsets] = np.where(pieces > 0, vocabulary.ids[pieces], -1)
        char_widths = np.diff(char_offsets, append=len(byte_values))
        unknown_positions = np.flatnonzero(
            np.repeat(ids[char_offsets] == vocabulary.unknown_id, char_widths)
        )
        if len(vocabulary.byte_ids):
            ids[unknown_positions] = vocabulary.byte_ids[byte_values[unknown_positions]]
        else:
            ids[
                np.setdiff1d(
                    np.intersect1d(unknown_positions, unknown_positions + 1),
                    word_offsets,
                )
            ] = -1
        token_starts = np.flatnonzero(ids >= 0)
        return to_list_array(
            ids[token_starts], np.diff(np.searchsorted(token_starts, word_offsets))
        )
