"""Tokenization as byte segmentation: each token id maps to bytes, and concatenating them reconstructs the text."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from foldsmith.llm import arrays
from foldsmith.llm.piece_model import SPACE
from foldsmith.llm.tokenizer import (
    ChunkCache,
    Encoded,
    EncodeStrings,
    load_json_tokenizer,
)

# Byte-level vocabularies map these bytes to the same code points, and the rest to consecutive code points from 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# The ideographic space (U+3000) is the highest whitespace code point in Unicode.
_WHITE_SPACE = [chr(code).encode() for code in range(0x3001) if chr(code).isspace()]
# Protobuf keeps a field's last value, so appending this disables add_dummy_prefix and remove_extra_whitespaces.
_PRESERVE_WHITESPACE_SPEC = b"\x1a\x04\x18\x00\x20\x00"
_CACHE_BYTES = 48 << 20


class TokenBytesEncoder:
    """An encoder for a byte-level BPE file or SentencePiece model that treats special token strings as plain text.

    No prefix space is added. If tokens cannot span word boundaries, only uncached words are passed to the tokenizer.
    """

    def __init__(self, source: bytes, is_json: bool) -> None:
        token_bytes, encode_strings, self._is_wordwise = (
            _load_byte_level_bpe if is_json else _load_sentencepiece
        )(source)
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self._cache = ChunkCache(encode_strings, _CACHE_BYTES)
        self.lengths = pc.binary_length(self._spellings).to_numpy()

    def encode(self, texts: pa.Array, words: arrays.Chunks) -> Encoded:
        """Encode a batch of texts to token ids. `words` must be the result of `split_before_spaces(texts)`."""
        if self._is_wordwise:
            return self._cache.encode(words)
        dict_array = texts.cast(pa.string()).dictionary_encode()
        return self._cache.encode(
            arrays.Chunks(
                dict_array.dictionary,
                dict_array.indices.to_numpy(),
                np.arange(len(texts) + 1),
            )
        )

    def spells(self, encoded: Encoded, texts: pa.Array) -> np.ndarray:
        """Return whether each text round-trips, i.e. its concatenated token bytes equal the original bytes."""
        ids, offsets = encoded
        data, token_offsets = arrays.get_text_buffers(self._spellings.take(ids))
        decoded = arrays.to_binary_array(data, token_offsets[offsets])
        return pc.equal(decoded, texts.cast(pa.binary())).to_numpy(zero_copy_only=False)


def split_before_spaces(texts: pa.Array) -> arrays.Chunks:
    """Split a batch of texts before every space that does not follow whitespace, preserving all bytes."""
    data, offsets = arrays.get_text_buffers(texts)
    space_indices = np.flatnonzero(data == ord(" "))
    is_start = np.zeros(len(data) + 1, bool)
    is_start[space_indices] = True
    preceding_bytes = np.zeros(len(space_indices), np.int32)
    for n_bytes in (1, 2, 3):
        preceding_bytes |= data.take(space_indices - n_bytes, mode="clip").astype(
            np.int32
        ) << 8 * (n_bytes - 1)
        whitespace_codes = [
            int.from_bytes(character)
            for character in _WHITE_SPACE
            if len(character) == n_bytes
        ]
        is_start[space_indices[np.isin(preceding_bytes, whitespace_codes)]] = False
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    words = arrays.to_binary_array(data, starts).view(pa.string()).dictionary_encode()
    return arrays.Chunks(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def _load_byte_level_bpe(source: bytes) -> tuple[list[bytes], EncodeStrings, bool]:
    config = json.loads(source)
    tokenizer = load_json_tokenizer(source)
    if (config.get("decoder") or {}).get("type") != "ByteLevel" or config["model"].get(
        "end_of_word_suffix"
    ):
        raise ValueError("the entries of a .json tokenizer must stand for plain bytes")
    tokenizer.encode_special_tokens = True
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(256 + n): byte for n, byte in enumerate(non_printable)
    }
    added_tokens = {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    token_bytes = [
        added_tokens.get(token_id)
        or bytes(map(char_to_byte.get, tokenizer.id_to_token(token_id) or ""))
        for token_id in range(max(tokenizer.get_vocab().values()) + 1)
    ]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    can_encode_by_word = (
        not config.get("normalizer")
        and (pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        == ("ByteLevel", True)
        and all(token["special"] for token in config["added_tokens"])
    )

    def encode(strings: list[str]) -> list[list[int]]:
        return [
            encoded.ids
            for encoded in tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]

    return token_bytes, encode, can_encode_by_word


def _load_sentencepiece(source: bytes) -> tuple[list[bytes], EncodeStrings, bool]:
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=source + _PRESERVE_WHITESPACE_SPEC
    )
    pieces = tokenizer.id_to_piece(list(range(tokenizer.vocab_size())))
    token_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if tokenizer.is_byte(token_id)
            else piece.replace(SPACE, " ").encode()
        )
        for token_id, piece in enumerate(pieces)
    ]
    can_encode_by_word = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)
    return (
        token_bytes,
        lambda strings: tokenizer.encode(strings, num_threads=1),
        can_encode_by_word,
    )
