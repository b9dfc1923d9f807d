"""Parse a SentencePiece model file and build an equivalent tokenizer with the ``tokenizers`` library."""

import re
import struct
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

METASPACE = "▁"

# Enum values from SentencePiece's public model schema: piece types, then model types.
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
UNIGRAM, BPE = 1, 2

# Protobuf wire types, and the sizes in bytes of the two fixed-width types.
_VARINT, _DELIMITED = 0, 2
_WIRE_TYPE_WIDTHS = {1: 8, 5: 4}


def _read_varint(data: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while data[pos] & 0x80:
        value = value | (data[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | data[pos] << shift, pos + 1


class _Message:
    """A parsed protobuf message, with integer or raw byte values keyed by field number."""

    def __init__(self, data: bytes):
        self.fields: dict[int, list] = defaultdict(list)
        pos = 0
        while pos < len(data):
            tag, pos = _read_varint(data, pos)
            if tag & 7 == _VARINT:
                value, pos = _read_varint(data, pos)
            else:
                size, pos = (
                    _read_varint(data, pos)
                    if tag & 7 == _DELIMITED
                    else (_WIRE_TYPE_WIDTHS[tag & 7], pos)
                )
                (value,), pos = struct.unpack_from(f"{size}s", data, pos), pos + size
            self.fields[tag >> 3].append(value)

    def get(self, field_number: int, default):
        return (self.fields[field_number] or [default])[-1]

    def child(self, field_number: int) -> "_Message":
        return _Message(b"".join(self.fields[field_number]))


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and encoding/decoding settings of a model file. A piece's id is its index in ``pieces``."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    adds_leading_space: bool
    collapses_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a serialized model. Raises ValueError if it is corrupt or uses one of the rare unsupported options."""
        try:
            model = _Message(serialized)
            trainer = model.child(2)
            normalizer = model.child(3)
            pieces = [
                Piece(
                    entry.get(1, b"").decode(),
                    *struct.unpack("<f", entry.get(2, bytes(4))),
                    entry.get(3, NORMAL),
                )
                for entry in map(_Message, model.fields[1])
            ]
        except (LookupError, TypeError, struct.error) as error:
            raise ValueError("not a SentencePiece model") from error
        if not any(piece.kind == UNKNOWN for piece in pieces):
            raise ValueError("not a SentencePiece model: it has no unknown piece")
        algorithm = trainer.get(3, UNIGRAM)
        marks_word_ends = trainer.get(24, 0)
        escapes_spaces = normalizer.get(5, 1)
        if algorithm not in (UNIGRAM, BPE) or marks_word_ends or not escapes_spaces:
            raise ValueError(
                "only unigram and BPE models that mark the start of a word are supported"
            )
        return cls(
            pieces,
            algorithm,
            byte_fallback=bool(trainer.get(35, 0)),
            unknown_surface=trainer.get(44, " ⁇ ".encode()),
            character_map=normalizer.get(2, b""),
            adds_leading_space=bool(normalizer.get(3, 1)),
            collapses_spaces=bool(normalizer.get(4, 1)),
        )

    @property
    def encodes_words_alone(self) -> bool:
        """Whether encoding word by word is guaranteed to give the same ids, as no piece or rule spans two words."""
        spans_words = any(
            METASPACE in piece.text.lstrip(METASPACE) for piece in self.pieces
        )
        has_metaspace = any(
            piece.text == METASPACE and piece.kind == NORMAL for piece in self.pieces
        )
        return (
            self.adds_leading_space
            and has_metaspace
            and not (spans_words or self.character_map or self.collapses_spaces)
        )

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id."""
        special_surfaces = {CONTROL: b"", UNKNOWN: self.unknown_surface}
        return [
            (
                bytes.fromhex(text[3:5])
                if kind == BYTE
                else special_surfaces.get(kind, text.replace(METASPACE, " ").encode())
            )
            for text, _, kind in self.pieces
        ]

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer that matches SentencePiece's ids. Control strings like ``<s>`` encode as plain text."""
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        tokenizer.normalizer = self._normaliser()
        if symbols := self._user_symbols():
            tokenizer.pre_tokenizer = pre_tokenizers.Split(
                Regex("|".join(map(re.escape, symbols))), "isolated"
            )
        return tokenizer

    def _user_symbols(self) -> list[str]:
        """Return the user-defined symbols, longest first. These are never split."""
        return sorted(
            (piece.text for piece in self.pieces if piece.kind == USER_DEFINED),
            key=len,
            reverse=True,
        )

    def _normaliser(self) -> normalizers.Normalizer:
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.collapses_spaces:
            steps.append(
                normalizers.Replace(Regex(rf"\A +|(?<= ) +|[ {METASPACE}]+\z"), "")
            )
        if self.adds_leading_space:
            steps.append(normalizers.Prepend(METASPACE))
        return normalizers.Sequence([*steps, normalizers.Replace(" ", METASPACE)])

    def _spellings(self) -> list[str]:
        """Return the token strings. Those that must never match get a leading space, which normalized text lacks."""
        return [
            f" {text}" if kind in (UNKNOWN, CONTROL, UNUSED) else text
            for text, _, kind in self.pieces
        ]

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(UNKNOWN)

    def _unigram(self) -> models.Model:
        # Penalize byte pieces so that any other segmentation of literal text such as <0x41> scores higher.
        penalty_score = 10 * min(-1.0, *(piece.score for piece in self.pieces))
        scores = [
            penalty_score if kind == BYTE else score for _, score, kind in self.pieces
        ]
        return models.Unigram(
            list(zip(self._spellings(), scores)), self._unknown_id(), self.byte_fallback
        )

    def _bpe(self) -> models.Model:
        """Build the BPE model. The file stores no merges, so use every pair that forms a piece, ranked by its score."""
        tokens = self._spellings()
        scores = {text: score for text, score, kind in self.pieces if kind == NORMAL}
        merges = [
            (text[:split_pos], text[split_pos:])
            for text in sorted(scores, key=scores.get, reverse=True)
            for split_pos in range(1, len(text))
            if text[:split_pos] in scores and text[split_pos:] in scores
        ]
        vocab = {text: token_id for token_id, text in enumerate(tokens)}
        unk_options = {
            "unk_token": tokens[self._unknown_id()],
            "fuse_unk": True,
            "byte_fallback": self.byte_fallback,
        }
        return models.BPE(
            vocab, merges, **unk_options, ignore_merges=bool(self._user_symbols())
        )
