"""SentencePiece model parsing and single-pass Viterbi segmentation of normalised strings.

An Aho-Corasick automaton scans the string once. At each position its output links give every piece that ends there,
and each match relaxes the best score for that position.

A unigram model scores a piece by its log-probability. BPE scores are merge ranks, which cannot be meaningfully summed.
Instead, the BPE encoding is the unique segmentation in which every adjacent pair of pieces is unchanged by re-encoding,
so a transition scores 0 if it meets that constraint and is disallowed otherwise. In both cases the ids match those of
the sentencepiece library.
"""

import heapq
import math
import struct
from collections import defaultdict
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np

SPACE = "▁"

# Field numbers and enum values from the model file's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_KIND = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES = 3, 4
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6

# An unknown character scores this much below the rarest piece.
_UNKNOWN_PENALTY = 10.0


class PieceModel:
    """A unigram or BPE model. Others, and those with user-defined or unused pieces or suffixed spaces, are refused."""

    def __init__(self, source: bytes) -> None:
        model = _fields(source)
        trainer, normalizer = (
            _settings(b"".join(model[field_number]))
            for field_number in (_TRAINER, _NORMALIZER)
        )
        pieces = [_settings(piece) for piece in model[_PIECES]]
        texts = [piece[_PIECE_TEXT].decode() for piece in pieces]
        kinds = [piece.get(_PIECE_KIND, _NORMAL) for piece in pieces]
        model_kind = trainer.get(_MODEL_KIND, _UNIGRAM)
        is_supported = set(kinds) <= {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        } and not trainer.get(_SPACE_AS_SUFFIX)
        if model_kind not in (_UNIGRAM, _BPE) or not is_supported:
            raise ValueError(
                "expected a unigram or BPE model without suffixed spaces, user-defined or unused pieces"
            )

        self.is_bpe = model_kind == _BPE
        self.unknown_id = kinds.index(_UNKNOWN)
        self.adds_space = bool(normalizer.get(_ADD_DUMMY_PREFIX, 1))
        self.trims_spaces = bool(normalizer.get(_REMOVE_EXTRA_SPACES, 1))
        self.ids = {
            text: piece_id
            for piece_id, text in enumerate(texts)
            if kinds[piece_id] == _NORMAL
        }
        self.scores = {
            text: pieces[piece_id].get(_PIECE_SCORE, 0.0)
            for text, piece_id in self.ids.items()
        }
        self.byte_ids = {
            int(text[1:-1], 16): piece_id
            for piece_id, text in enumerate(texts)
            if kinds[piece_id] == _BYTE
        }

        surface_by_id = {
            piece_id: text.replace(SPACE, " ").encode()
            for text, piece_id in self.ids.items()
        }
        surface_by_id |= {
            piece_id: bytes([byte]) for byte, piece_id in self.byte_ids.items()
        }
        surface_by_id[self.unknown_id] = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
        self.surfaces = [
            surface_by_id.get(piece_id, b"") for piece_id in range(len(texts))
        ]

    def joinable_bytes(self) -> np.ndarray:
        """Return a mask of byte pairs that can occur inside a piece or character. Other pairs are safe split points."""
        joinable = np.zeros((256, 256), bool)
        joinable[:, 0x80:0xC0] = True
        for pair in {pair for piece in self.ids for pair in pairwise(piece.encode())}:
            joinable[pair] = True
        return joinable


class Segmenter:
    """Finds the best sequence of a model's pieces for a string."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._characters = {piece for piece in model.ids if len(piece) == 1}
        self._unknown_gain = (
            0.0 if model.is_bpe else min(model.scores.values()) - _UNKNOWN_PENALTY
        )
        self._may_follow = lru_cache(1 << 18)(self._survives_merging)
        self._automaton = ahocorasick.Automaton()
        for piece, score in model.scores.items():
            self._automaton.add_word(
                piece, (piece, len(piece), 0.0 if model.is_bpe else score)
            )
        self._automaton.make_automaton()

    def encode(self, text: str) -> list[int]:
        """Return the ids on the best path. Unknown characters use byte fallback if available, or the unknown id."""
        model = self._model
        backpointers = self._last_pieces(text)
        ids, end = [], len(text) - 1
        while piece := backpointers[end]:
            if piece in model.ids:
                ids.append(model.ids[piece])
            elif model.byte_ids:
                ids += [model.byte_ids[byte] for byte in reversed(piece.encode())]
            else:
                ids.append(model.unknown_id)
            end -= len(piece)
        return ids[::-1]

    def _last_pieces(self, text: str) -> list[str]:
        """Return the Viterbi backpointers: the last piece on the best path to each position.

        Ties go to the longest piece. A trailing '' is the sentinel for the start of the text.
        """
        matches = self._automaton.iter(text)
        if not self._characters.issuperset(text):
            unknown_positions = (
                pos
                for pos, character in enumerate(text)
                if character not in self._characters
            )
            unknown_matches = (
                (pos, (text[pos], 1, self._unknown_gain)) for pos in unknown_positions
            )
            matches = heapq.merge(matches, unknown_matches, key=lambda match: match[0])

        is_unigram = not self._model.is_bpe
        may_follow = self._may_follow
        best_scores = [-math.inf] * len(text) + [0.0]
        backpointers = [""] * (len(text) + 1)
        for end, (piece, length, piece_score) in matches:
            score = best_scores[end - length] + piece_score
            if score > best_scores[end] and (
                is_unigram or may_follow(backpointers[end - length], piece)
            ):
                best_scores[end], backpointers[end] = score, piece
        return backpointers

    def _survives_merging(self, prev_piece: str, piece: str) -> bool:
        return self._merge(prev_piece + piece) == (
            [prev_piece, piece] if prev_piece else [piece]
        )

    def _merge(self, text: str) -> list[str]:
        """Apply BPE merges to the characters of two pieces, best-ranked pair first; ties go to the leftmost pair."""
        scores, symbols = self._model.scores, list(text)
        while merges := [
            (-scores[a + b], pos)
            for pos, (a, b) in enumerate(pairwise(symbols))
            if a + b in scores
        ]:
            _, pos = min(merges)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return symbols


def _settings(message: bytes) -> dict:
    """Parse a protobuf message, keeping the last value of each field."""
    return {
        field_number: values[-1] for field_number, values in _fields(message).items()
    }


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of integers, floats and byte strings, keyed by field number."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        elif wire_type == 2:
            size, pos = _read_varint(message, pos)
            value, pos = message[pos : pos + size], pos + size
        elif wire_type == 5:
            value = struct.unpack_from("<f", message, pos)[0]
            pos = pos + 4
        else:
            raise ValueError("this is not a SentencePiece model file")
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (message[pos] & 0x7F) << shift
        pos, shift = pos + 1, shift + 7
        if message[pos - 1] < 0x80:
            return value, pos
