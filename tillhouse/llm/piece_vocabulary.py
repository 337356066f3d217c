"""Load the vocabulary used for encoding and decoding from a SentencePiece model file."""

from __future__ import annotations

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tillhouse.llm.lattice import Lattice

# SentencePiece's marker for a space inside a piece.
SPACE = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"


@dataclass(frozen=True)
class PieceVocabulary:
    """Lookup tables from lattice nodes to token ``ids``, and from ids to bytes (``surfaces``).

    ``byte_ids`` is empty unless the model uses byte fallback for unknown characters. ``symbols``
    holds the ids of user-defined pieces, such as chat markers, which are never split or merged.
    """

    model: bytes
    lattice: Lattice
    ids: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    surfaces: pa.Array
    prefix: str
    keeps_words_apart: bool
    symbols: dict[bytes, int]


def load_vocabulary(path: str | None = None) -> PieceVocabulary:
    """Load a unigram or BPE model, defaulting to the one in the ``TOKENIZER_DIR`` directory.

    The file only needs to exist on the driver.
    """
    model_bytes = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    proto = ModelProto.FromString(model_bytes)
    piece_types = ModelProto.SentencePiece
    trainer = proto.trainer_spec
    if trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("Only unigram and byte-pair models are supported.")
    if trainer.treat_whitespace_as_suffix:
        raise ValueError("Models that put the space after a word are not supported.")

    ids = {}
    scores = {}
    byte_ids = {}
    symbols = {}
    surfaces = []
    for token_id, entry in enumerate(proto.pieces):
        if entry.type == piece_types.NORMAL:
            text = entry.piece.replace(SPACE, " ")
            ids[text], scores[text] = token_id, entry.score
            surfaces.append(text.encode())
        elif entry.type == piece_types.BYTE:
            byte = int(entry.piece.strip("<>"), 16)
            byte_ids[byte] = token_id
            surfaces.append(bytes([byte]))
        elif entry.type in (piece_types.UNKNOWN, piece_types.CONTROL):
            surfaces.append(
                trainer.unk_surface.encode()
                if entry.type == piece_types.UNKNOWN
                else b""
            )
        elif entry.type == piece_types.USER_DEFINED:
            surfaces.append(entry.piece.replace(SPACE, " ").encode())
            symbols[surfaces[-1]] = token_id
        else:
            raise ValueError(f"The unused piece {entry.piece!r} is not supported.")
    lattice = Lattice(scores, by_merges=trainer.model_type == TrainerSpec.BPE)
    return PieceVocabulary(
        model=model_bytes,
        lattice=lattice,
        ids=np.array(
            [ids.get(node, trainer.unk_id) for node in lattice.nodes], np.int32
        ),
        byte_ids=np.array([byte_ids[byte] for byte in sorted(byte_ids)], np.int32),
        unknown_id=trainer.unk_id,
        surfaces=pa.array(surfaces, pa.binary()),
        prefix=" " if proto.normalizer_spec.add_dummy_prefix else "",
        keeps_words_apart=not any(" " in piece.lstrip(" ") for piece in ids),
        symbols=symbols,
    )
