"""Tests that streaming Viterbi tokenization matches ``sentencepiece`` and round-trips exactly."""

from __future__ import annotations

import random
from itertools import count, islice

import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.helpers import rows
from tests.llm.samples import generate_words, generate_prose
from tillhouse.llm.piece_vocabulary import load_vocabulary
from tillhouse.llm.pieces import PieceEncoder, decode, decode_ids, encode
from tillhouse.llm.viterbi import StreamingViterbi
from tillhouse.session import create_literal_df

FRAGMENTS = [
    " ",
    "     ",
    "a",
    "aaaa",
    "the",
    "ing",
    "tion",
    "=====",
    "\n",
    "é",
    "日本",
    "𝔘",
    "<s>",
]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
# Synthetic unigram vocabulary. Scores sum exactly in floating point, so rounding cannot affect ties.
UNIGRAMS = {
    "▁": -3,
    "a": -4,
    "b": -4,
    "ab": -3,
    "ba": -3,
    "aa": -5,
    "▁ab": -5.5,
    "abba": -5.75,
}
# Synthetic user-defined pieces. Some overlap, and one spans two words.
SPECIAL_TOKENS = ["<turn>", "<turn>user", "</turn>", "a▁the", "[*]", "日本"]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def byte_pairs(vocabulary):
    return PieceEncoder(vocabulary), SentencePieceProcessor(
        model_proto=vocabulary.model
    )


@pytest.fixture(scope="module", params=[{}, {"b▁a": -2}], ids=["words", "phrases"])
def unigrams(request, tmp_path_factory):
    proto = ModelProto(trainer_spec=TrainerSpec(model_type=TrainerSpec.UNIGRAM))
    proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece, score in (UNIGRAMS | request.param).items():
        proto.pieces.add(piece=piece, score=score)
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(proto.SerializeToString())
    return PieceEncoder(load_vocabulary(str(path))), SentencePieceProcessor(
        model_file=str(path)
    )


@given(st.lists(TEXTS, min_size=1, max_size=5))
@example([unit * length for unit in (" ", "a", "-", "ab") for length in range(80)])
def test_bpe_ids_match_sentencepiece(byte_pairs, texts):
    encoder, reference_encoder = byte_pairs
    ids = encoder.encode(texts)
    assert ids.to_pylist() == reference_encoder.encode(texts, num_threads=1)
    assert decode_ids(ids, encoder.vocabulary) == [
        text.replace("▁", " ") for text in texts
    ]


@given(
    st.lists(st.text("ab ?é", max_size=30) | st.text("ab", max_size=150), min_size=1)
)
@example(["ab" * length + suffix for length in range(50) for suffix in ("", "a", "ba")])
def test_unigram_ids_match_sentencepiece(unigrams, texts):
    encoder, reference_encoder = unigrams
    assert encoder.encode(texts).to_pylist() == reference_encoder.encode(
        texts, num_threads=1
    )


@pytest.fixture(scope="module")
def with_symbols(vocabulary, tmp_path_factory):
    proto = ModelProto.FromString(vocabulary.model)
    for symbol in SPECIAL_TOKENS:
        proto.pieces.add(piece=symbol, type=ModelProto.SentencePiece.USER_DEFINED)
    path = tmp_path_factory.mktemp("model") / "symbols.model"
    path.write_bytes(proto.SerializeToString())
    return PieceEncoder(load_vocabulary(str(path))), SentencePieceProcessor(
        model_file=str(path)
    )


SPECIAL_TOKEN_FRAGMENTS = st.sampled_from(
    [*FRAGMENTS, "<turn>", "</turn>", "user", "<tu", "rn>", "[*]", "a the"]
)


@given(
    st.lists(
        st.lists(SPECIAL_TOKEN_FRAGMENTS, max_size=20).map("".join),
        min_size=1,
        max_size=5,
    )
)
@example(["<tu", "rn>", "<turn>", "user", "<turn>users"])
def test_user_defined_pieces_are_not_split(with_symbols, texts):
    encoder, reference_encoder = with_symbols
    ids = encoder.encode(texts)
    assert ids.to_pylist() == reference_encoder.encode(texts, num_threads=1)
    assert decode_ids(ids, encoder.vocabulary) == texts


def test_unbounded_stream_emits_pieces_with_bounded_lookahead(vocabulary):
    rng = random.Random(0)
    lattice = vocabulary.lattice
    consumed = []

    def generate_code_points():
        for _ in count():
            for character in generate_words(rng, 1)[0]:
                consumed.append(character)
                yield ord(character)

    emitted = ""
    for piece in islice(StreamingViterbi(lattice).stream(generate_code_points()), 5000):
        emitted += lattice.nodes[piece]
        assert len(consumed) - len(emitted) <= 2 * lattice.max_length
    assert "".join(consumed).startswith(emitted)


def test_edge_case_rows_round_trip(spark, vocabulary):
    long_text = generate_prose(random.Random(1), 8000) + "x" * 100_000
    texts = [None, "", " ", "twice", "twice", "a\0b\r\n😀", long_text]
    input_rows = [(text, text, 0) for text in texts]
    docs = create_literal_df(
        spark, input_rows, "text string, kept string, n_tokens int"
    )
    encoded = encode(docs, vocabulary, verify=True).drop("text")
    decoded = decode(encoded, vocabulary).toArrow()
    assert decoded["text"].to_pylist() == decoded["kept"].to_pylist() == texts
    assert rows(decoded, "round_trips") == [(True,)] * len(texts)
    assert decoded["token_ids"].to_pylist()[:2] == [None, []]
    assert decoded["n_tokens"].to_pylist()[:4] == [0, 0, 1, 1]
    assert decode(encode(docs.limit(0), vocabulary), vocabulary).isEmpty()


def test_decode_handles_special_and_invalid_ids(vocabulary):
    lead_byte_id = int(vocabulary.byte_ids[0xE2])
    ids = pa.array([[1, 2], [None], [-5, 10**6], [lead_byte_id]], pa.list_(pa.int32()))
    assert decode_ids(ids, vocabulary) == ["", "⁇ ", "⁇  ⁇ ", "�"]
