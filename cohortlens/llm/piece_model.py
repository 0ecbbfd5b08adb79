"""Parse a SentencePiece model file and rebuild its components with the tokenizers library."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import (
    AddedToken,
    Regex,
    Tokenizer,
    decoders,
    models,
    normalizers,
    pre_tokenizers,
)

METASPACE = "\N{LOWER ONE EIGHTH BLOCK}"

# Field numbers and enum values from the published schema, sentencepiece_model.proto.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_MODEL_TYPE = 3
_WHITESPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNK_SURFACE = 44
_CHARSMAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
UNIGRAM, BPE = 1, 2

# Protobuf wire types, and the byte sizes of the fixed-width types.
_VARINT, _DELIMITED = 0, 2
_WIRE_TYPE_SIZES = {1: 8, 5: 4}


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary and encoding settings of a unigram or BPE model. A piece's id is its index in ``pieces``."""

    pieces: tuple[Piece, ...]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> PieceModel:
        """Parse a serialized model, raising ValueError if it is corrupt or one of the rare unsupported types."""
        fields = list(_fields(serialized))
        trainer, normalizer = (
            dict(
                _fields(
                    b"".join(
                        value for field_number, value in fields if field_number == spec
                    )
                )
            )
            for spec in (_TRAINER_SPEC, _NORMALIZER_SPEC)
        )
        model = cls(
            pieces=tuple(
                _parse_piece(value)
                for field_number, value in fields
                if field_number == _PIECES
            ),
            algorithm=trainer.get(_MODEL_TYPE, UNIGRAM),
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK, False)),
            unknown_surface=trainer.get(
                _UNK_SURFACE, " \N{DOUBLE QUESTION MARK} ".encode()
            ).decode(),
            character_map=normalizer.get(_CHARSMAP, b""),
            add_dummy_prefix=bool(normalizer.get(_ADD_DUMMY_PREFIX, True)),
            remove_extra_spaces=bool(normalizer.get(_REMOVE_EXTRA_WHITESPACES, True)),
        )
        if len(model.ids_of(UNKNOWN)) != 1:
            raise ValueError(
                "Not a SentencePiece model: it needs exactly one piece for unknown text"
            )
        marks_word_starts = normalizer.get(
            _ESCAPE_WHITESPACES, True
        ) and not trainer.get(_WHITESPACE_AS_SUFFIX)
        if model.algorithm not in (UNIGRAM, BPE) or not marks_word_starts:
            raise ValueError(
                "Only unigram and BPE models that mark the start of words are supported"
            )
        characters = {
            character
            for piece in model.pieces
            if piece.kind == NORMAL
            for character in piece.text
        }
        if model.algorithm == BPE and not characters <= {
            piece.text for piece in model.pieces
        }:
            raise ValueError(
                "A BPE model can't be rebuilt if it merges characters that aren't pieces themselves"
            )
        return model

    def ids_of(self, kind: int) -> list[int]:
        return [
            piece_id for piece_id, piece in enumerate(self.pieces) if piece.kind == kind
        ]

    @property
    def keeps_words_apart(self) -> bool:
        """True if no piece or run of unknown characters can span a word and the whitespace that follows it."""
        has_space_piece = any(
            piece.text == METASPACE and piece.kind == NORMAL for piece in self.pieces
        )
        return has_space_piece and not any(
            METASPACE in piece.text.lstrip(METASPACE) for piece in self.pieces
        )

    def normaliser(self) -> normalizers.Normalizer:
        """Build the normalizer for whole texts: character mapping, extra space removal and the dummy prefix space."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.remove_extra_spaces:
            steps += [
                normalizers.Replace(Regex(" {2,}"), " "),
                normalizers.Replace(Regex(r"\A | \z"), ""),
            ]
        if self.add_dummy_prefix:
            steps.append(normalizers.Prepend(" "))
        return normalizers.Sequence(steps)

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer that encodes normalized text, or any span of its words, and decodes non-control ids."""
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            METASPACE, prepend_scheme="never", split=False
        )
        symbols = (
            self._spelling(piece) for piece in self.pieces if piece.kind == USER_DEFINED
        )
        tokenizer.add_tokens(
            [AddedToken(symbol, normalized=False) for symbol in symbols]
        )
        strip_prefix = decoders.Strip(
            METASPACE, left=int(self.add_dummy_prefix or self.remove_extra_spaces)
        )
        tokenizer.decoder = decoders.Sequence(
            [
                decoders.ByteFallback(),
                decoders.Fuse(),
                strip_prefix,
                decoders.Replace(METASPACE, " "),
            ]
        )
        return tokenizer

    def _spelling(self, piece: Piece) -> str:
        """Return the vocabulary string for a piece.

        Literal spaces never reach the model, so adding one to a piece prevents text such as ``<s>`` from matching it.
        """
        if piece.kind == UNKNOWN:
            return self.unknown_surface
        if piece.kind == USER_DEFINED:
            return piece.text.replace(METASPACE, " ")
        return f" {piece.text}" if piece.kind in (CONTROL, UNUSED) else piece.text

    def _unigram(self) -> models.Model:
        vocab = [(self._spelling(piece), piece.score) for piece in self.pieces]
        return models.Unigram(vocab, self.ids_of(UNKNOWN)[0], self.byte_fallback)

    def _bpe(self) -> models.Model:
        """Build the BPE model, deriving merges from the vocabulary because the file does not store them.

        Two pieces merge if their concatenation is also a piece, highest score first. SentencePiece breaks ties by
        merging the leftmost pair. Preferring the longer left piece is equivalent for runs of a single character,
        which is where ties occur.
        """
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        merges.sort(key=lambda pair: (-scores[pair[0] + pair[1]], -len(pair[0])))
        vocab = {
            self._spelling(piece): piece_id
            for piece_id, piece in enumerate(self.pieces)
        }
        return models.BPE(
            vocab,
            merges,
            unk_token=self.unknown_surface,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_fields(message))
    (score,) = struct.unpack("<f", fields.get(_PIECE_SCORE, bytes(4)))
    return Piece(
        fields.get(_PIECE_TEXT, b"").decode(), score, fields.get(_PIECE_TYPE, NORMAL)
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == _DELIMITED
                else (_WIRE_TYPE_SIZES.get(wire_type), pos)
            )
            if size is None or pos + size > len(message):
                raise ValueError("Not a SentencePiece model: a field is damaged")
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[start : start + 10]):
        value |= (byte & 0x7F) << (7 * i)
        if byte < 0x80:
            return value, start + i + 1
    raise ValueError("Not a SentencePiece model: a number is cut off")
