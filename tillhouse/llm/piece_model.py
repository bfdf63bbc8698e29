"""A SentencePiece model file, rebuilt on the `tokenizers` library."""

import re
import struct
from collections.abc import Iterator
from enum import IntEnum
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers

from tillhouse.llm.segments import SegmentEncoder
from tillhouse.llm.workers import bytes_and_offsets, lengths_to_offsets

SPACE_MARKER = "▁"

# Protobuf field numbers and model types of the SentencePiece file format.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_TYPE = 3
MARKER_AS_SUFFIX = 24
BYTE_FALLBACK = 35
UNKNOWN_SURFACE = 44
CHARACTER_MAP = 2
ADD_PREFIX = 3
COLLAPSE_SPACES = 4
MARK_SPACES = 5
UNIGRAM, BPE = 1, 2


class PieceKind(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceKind


def _read_varint(data: bytes, position: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(data[position : position + 10]):
        value |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            return value, position + index + 1
    raise ValueError("Not a SentencePiece model: a number is cut off")


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            length, position = (
                _read_varint(message, position)
                if wire_type == 2
                else ({1: 8, 5: 4}.get(wire_type), position)
            )
            if length is None or position + length > len(message):
                raise ValueError("Not a SentencePiece model: a field is malformed")
            value = message[position : position + length]
            position = position + length
        yield field_number, value


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_iter_proto_fields(message))
    (score,) = struct.unpack("<f", fields.get(PIECE_SCORE, bytes(4)))
    return Piece(
        fields[PIECE_TEXT].decode(),
        score,
        PieceKind(fields.get(PIECE_KIND, PieceKind.NORMAL)),
    )


class PieceModel:
    """A tokenizer built from a serialized SentencePiece unigram or BPE model."""

    def __init__(self, model_proto: bytes):
        fields = list(_iter_proto_fields(model_proto))
        trainer_spec, normalizer_spec = (
            dict(_iter_proto_fields(dict(fields).get(field, b"")))
            for field in (TRAINER, NORMALIZER)
        )
        self.pieces = [
            _parse_piece(message) for field, message in fields if field == PIECES
        ]
        model_type = trainer_spec.get(MODEL_TYPE, UNIGRAM)
        kinds = [piece.kind for piece in self.pieces]
        if PieceKind.UNKNOWN not in kinds:
            raise ValueError(
                "Not a SentencePiece model: it has no piece for unknown text"
            )
        if (
            model_type not in (UNIGRAM, BPE)
            or trainer_spec.get(MARKER_AS_SUFFIX)
            or not normalizer_spec.get(MARK_SPACES, True)
        ):
            raise ValueError(
                "Only unigram and BPE models that mark the space before a word are supported"
            )

        self._unknown_id = kinds.index(PieceKind.UNKNOWN)
        self._byte_fallback = bool(trainer_spec.get(BYTE_FALLBACK))
        self._prefix = " " if normalizer_spec.get(ADD_PREFIX, True) else ""
        self._collapses = bool(normalizer_spec.get(COLLAPSE_SPACES, True))
        self._normalizer = _normalizer(normalizer_spec)
        unknown_surface = trainer_spec.get(UNKNOWN_SURFACE, " ⁇ ".encode())
        self._surfaces = pa.array(
            [_piece_to_bytes(piece, unknown_surface) for piece in self.pieces],
            pa.large_binary(),
        )

        tokenizer = Tokenizer(self._unigram() if model_type == UNIGRAM else self._bpe())
        tokenizer.normalizer = normalizers.Replace(" ", SPACE_MARKER)
        tokenizer.add_tokens(
            [
                AddedToken(text)
                for text, _, kind in self.pieces
                if kind == PieceKind.USER_DEFINED
            ]
        )
        self._encoder = SegmentEncoder(tokenizer, self._cuts())

    def _unigram(self) -> models.Model:
        # Special pieces must never match input text, so prefix them with a space, which escaped input never contains.
        # Byte pieces must keep their names for byte fallback, so they get a penalty score instead.
        penalty_score = 100 * min(piece.score for piece in self.pieces) - 100
        scores = [
            (
                (text, penalty_score if kind == PieceKind.BYTE else score)
                if kind in (PieceKind.NORMAL, PieceKind.USER_DEFINED, PieceKind.BYTE)
                else (f" {text}", score)
            )
            for text, score, kind in self.pieces
        ]
        return models.Unigram(scores, self._unknown_id, self._byte_fallback)

    def _bpe(self) -> models.Model:
        """Build a BPE model that merges any two pieces whose concatenation is also a piece, ranked by its score.

        On equal scores the leftmost pair must win, so merges with a longer left piece are ranked first.
        """
        scores = {
            text: score for text, score, kind in self.pieces if kind == PieceKind.NORMAL
        }
        ranked_merges = sorted(
            (-score, -split, text[:split], text[split:])
            for text, score in scores.items()
            for split in range(1, len(text))
            if text[:split] in scores and text[split:] in scores
        )
        return models.BPE(
            {piece.text: piece_id for piece_id, piece in enumerate(self.pieces)},
            [merge[2:] for merge in ranked_merges],
            unk_token=self.pieces[self._unknown_id].text,
            fuse_unk=True,
            byte_fallback=self._byte_fallback,
        )

    def _cuts(self) -> np.ndarray:
        """Return a byte-pair mask of safe split points: character boundaries whose byte pair occurs in no piece."""
        can_split = np.ones((256, 256), bool)
        is_piece = np.zeros(256, bool)
        for piece, surface in zip(self.pieces, self._surfaces.to_pylist()):
            if piece.kind in (PieceKind.NORMAL, PieceKind.USER_DEFINED):
                is_piece[surface[0]] |= len(surface) == 1
                for pair in pairwise(surface):
                    can_split[pair] = False
        can_split[:, 0x80:0xC0] = False
        # Without byte fallback, a run of unknown characters is one token.
        return (
            can_split
            if self._byte_fallback
            else can_split & (is_piece[:, None] | is_piece)
        )

    def normalize(self, text: str) -> str:
        """Apply the model's normalization. The result matches an encode/decode round trip if no character is unknown."""
        return (
            self._normalizer.normalize_str(text) if self._normalizer else text
        ).replace(SPACE_MARKER, " ")

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        normalized = map(self.normalize, texts)
        return self._encoder.encode(
            pa.array(
                [text and self._prefix + text for text in normalized], pa.large_string()
            )
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of ids. Out-of-vocabulary ids map to the unknown token, and invalid UTF-8 bytes to U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.pieces)), ids, self._unknown_id)
        data, offsets = bytes_and_offsets(self._surfaces.take(ids))
        return [
            _decode_utf8(
                data[
                    offsets[start] + self._leading_spaces(ids[start:end]) : offsets[end]
                ].tobytes()
            )
            for start, end in pairwise(
                lengths_to_offsets(id_lists.value_lengths().fill_null(0))
            )
        ]

    def _leading_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces to strip: the dummy prefix, or all of them if the model collapses spaces."""
        count = 0
        for text in (
            self.pieces[piece_id].text
            for piece_id in ids
            if self.pieces[piece_id].kind != PieceKind.CONTROL
        ):
            count += text.startswith(SPACE_MARKER) and bool(
                self._prefix or self._collapses
            )
            if text != SPACE_MARKER or not self._collapses:
                break
        return count


def _normalizer(normalizer_spec: dict) -> normalizers.Normalizer | None:
    steps = (
        [normalizers.Precompiled(normalizer_spec[CHARACTER_MAP])]
        if normalizer_spec.get(CHARACTER_MAP)
        else []
    )
    if normalizer_spec.get(COLLAPSE_SPACES, True):
        steps += [
            normalizers.Replace(Regex(" {2,}"), " "),
            normalizers.Replace(Regex(rf"\A |[ {SPACE_MARKER}]+\z"), ""),
        ]
    return normalizers.Sequence(steps) if steps else None


def _piece_to_bytes(piece: Piece, unk_surface: bytes) -> bytes:
    if piece.kind == PieceKind.BYTE:
        return bytes.fromhex(piece.text[3:-1])
    return {PieceKind.UNKNOWN: unk_surface, PieceKind.CONTROL: b""}.get(
        piece.kind, piece.text.replace(SPACE_MARKER, " ").encode()
    )


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return re.sub(
            "[\udc80-\udcff]", "\ufffd", content.decode(errors="surrogateescape")
        )
