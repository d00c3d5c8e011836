"""Run a pretrained tokenizer on Spark executors, producing the same token ids as its native library."""

import hashlib
import json
import os
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from foldsmith.llm.arrays import (
    Chunks,
    to_binary_array,
    split_at_byte_pairs,
    hash_strings,
    sizes_to_offsets,
    get_text_buffers,
)
from foldsmith.operators.lookup import check_collect_limit
from foldsmith.session import broadcast_with_worker_cache

ID_TYPE = np.dtype("<u4")

# The concatenated token ids of a batch of texts, and the per-text offsets into them.
Encoded = tuple[np.ndarray, np.ndarray]
EncodeStrings = Callable[[list[str]], list[list[int]]]

# Normalizers and pre-tokenizers that neither use context across whitespace nor pass whitespace to the model.
_LOWERCASE = {"type": "Lowercase"}
_WORDWISE_NORMALIZERS = [
    _LOWERCASE,
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_CHARACTER_CLASS_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORDWISE_SPLITTERS = [
    _CHARACTER_CLASS_SPLITTER,
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
]
# The steps above never split or modify a run of these letters.
_PLAIN_LETTERS = string.ascii_lowercase + "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"


def read_tokenizer_file(name: str, directory: str | None = None) -> bytes:
    """Read a tokenizer file's bytes from `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
    path = Path(directory or os.environ["TOKENIZER_DIR"], name)
    check_collect_limit(path.stat().st_size, f"the tokenizer {name}")
    return path.read_bytes()


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer backed by a Hugging Face tokenizers `.json` file or a SentencePiece `.model` file.

    No BOS or EOS tokens are added, and output is never truncated or padded. Executors need no local copy of the file.
    """

    source: bytes = field(repr=False)
    is_json: bool

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> Self:
        """Load the file `name` from `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
        if not name.endswith((".json", ".model")):
            raise ValueError(f"expected a .json or .model tokenizer file, not {name}")
        return cls(read_tokenizer_file(name, directory), name.endswith(".json"))

    @cached_property
    def version(self) -> str:
        """A SHA-256 digest of the tokenizer file and its library's name and version."""
        library = tokenizers if self.is_json else sentencepiece
        return hashlib.sha256(
            f"{library.__name__} {library.__version__}\n".encode() + self.source
        ).hexdigest()

    @cached_property
    def word_cutter(self) -> "WordCutter | None":
        """A `WordCutter` if word-by-word encoding is known to give the same ids for any whitespace, otherwise None."""
        if not self.is_json:
            return None
        config = json.loads(self.source)
        normalizer = config.get("normalizer")
        pre_tokenizer = config.get("pre_tokenizer") or {}
        normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
        first_pre_tokenizer, *other_pre_tokenizers = pre_tokenizer.get(
            "pretokenizers"
        ) or [pre_tokenizer]
        added_tokens = config.get("added_tokens", [])
        can_encode_by_word = (
            all(step in _WORDWISE_NORMALIZERS for step in normalizers)
            and first_pre_tokenizer in _WORDWISE_SPLITTERS
            and all(
                step["type"] == "ByteLevel" and not step["add_prefix_space"]
                for step in other_pre_tokenizers
            )
            and all(
                token["content"].split() == [token["content"]] for token in added_tokens
            )
            and not any(
                token["single_word"]
                or token["normalized"]
                or token["content"].isalpha()
                for token in added_tokens
            )
            and not config["model"].get("dropout")
        )
        special_tokens = [token["content"].encode() for token in added_tokens]
        splitter = WordCutter(
            special_tokens,
            _LOWERCASE in normalizers,
            first_pre_tokenizer == _CHARACTER_CLASS_SPLITTER,
        )
        return splitter if can_encode_by_word else None

    def on_executors(self, spark: SparkSession) -> Callable[[pa.Array], Encoded]:
        """Return a batch encoding function for executors. With a `word_cutter`, only uncached words are tokenized."""
        splitter = self.word_cutter
        if splitter is None:
            get_encoder = broadcast_with_worker_cache(
                spark, self.source, _json_encoder if self.is_json else _model_encoder
            )
            return lambda texts: _flatten_ids(get_encoder()(texts.to_pylist()))
        get_cache = broadcast_with_worker_cache(
            spark, self.source, lambda source: ChunkCache(_word_encoder(source))
        )
        return lambda texts: get_cache().encode(splitter.cut(texts))


class WordCutter:
    """Splits texts at pre-tokenizer boundaries, normalizing what the tokenizer ignores to minimize distinct chunks."""

    def __init__(
        self,
        special_tokens: Sequence[bytes],
        ignore_case: bool,
        split_char_classes: bool,
    ) -> None:
        self._specials = special_tokens
        self._ignores_case = ignore_case
        space, letters, digits, punctuation = (
            list(chars.encode())
            for chars in (" ", string.ascii_letters, string.digits, string.punctuation)
        )
        self._is_cut = np.zeros((256, 256), bool)
        self._is_cut[:, space] = True
        if split_char_classes:
            self._is_cut[:, digits] = self._is_cut[
                np.ix_(letters + digits, punctuation)
            ] = True
        for token in special_tokens:
            for pair in pairwise(token):
                self._is_cut[pair] = False

    def cut(self, texts: pa.Array) -> Chunks:
        """Normalize a batch of texts and split it into chunks."""
        data, offsets = get_text_buffers(texts)
        normalized = data.tobytes().translate(
            bytes.maketrans(b"\x09\x0a\x0b\x0c\x0d", b"     ")
        )
        data = np.frombuffer(normalized, np.uint8)
        lowercased = bytearray(normalized).lower()
        # The tokenizer matches special tokens and composes letters with combining marks before lowercasing, so both
        # must keep their case. No combining mark has a UTF-8 lead byte below 0xCC.
        if self._ignores_case and not any(
            token.lower() in lowercased for token in self._specials
        ):
            keep_case_indices = np.flatnonzero(data[1:] >= 0xCC)
            case_folded = np.frombuffer(lowercased, np.uint8)
            case_folded[keep_case_indices] = data[keep_case_indices]
            data = case_folded
        return split_at_byte_pairs(data, offsets, self._is_cut)


class ChunkCache:
    """Encodes chunked texts and caches each chunk's token ids. The cache is cleared once it exceeds `capacity` bytes.

    Lookups use a vectorized binary search over sorted hashes plus an equality check, which is far cheaper than a dict.
    """

    CHUNKS_PER_CALL = 512

    def __init__(self, encode_strings: EncodeStrings, capacity: int = 64 << 20) -> None:
        self._encode_strings = encode_strings
        self._capacity = capacity
        self._forget()

    def encode(self, chunks: Chunks) -> Encoded:
        """Encode each text by concatenating the token ids of its chunks in order."""
        if (
            sum(
                array.nbytes
                for array in (self._chunks, self._ids, self._hashes, self._rows)
            )
            > self._capacity
        ):
            self._forget()
        cache_rows = self._rows_of(chunks.distinct)
        data, offsets = get_text_buffers(
            self._ids.take(cache_rows).cast(pa.large_binary()).take(chunks.codes)
        )
        return data.view(ID_TYPE), offsets[chunks.offsets] // ID_TYPE.itemsize

    def _forget(self) -> None:
        """Clear the cache, leaving an empty sentinel chunk with the maximum hash so searches stay in bounds."""
        self._chunks, self._ids = pa.array([""]), pa.array([b""])
        self._hashes, self._rows = np.array([2**64 - 1], np.uint64), np.zeros(
            1, np.int32
        )

    def _rows_of(self, distinct_chunks: pa.Array) -> np.ndarray:
        hashes = hash_strings(distinct_chunks)
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        cache_rows = np.empty(len(order), np.int32)
        cache_rows[order] = self._rows[positions]
        is_miss = pc.not_equal(self._chunks.take(cache_rows), distinct_chunks).to_numpy(
            zero_copy_only=False
        )[order]
        misses = order[is_miss]
        positions = positions[is_miss]

        cache_rows[misses] = len(self._chunks) + np.arange(len(misses))
        new_chunks = distinct_chunks.take(misses)
        step = self.CHUNKS_PER_CALL
        encoded = (
            self._encode_strings(new_chunks[start : start + step].to_pylist())
            for start in range(0, len(misses), step)
        )
        self._ids = pa.concat_arrays(
            [self._ids, *(to_binary_array(*_flatten_ids(ids)) for ids in encoded)]
        )
        self._chunks = pa.concat_arrays([self._chunks, new_chunks])
        self._hashes = np.insert(self._hashes, positions, hashes[misses])
        self._rows = np.insert(self._rows, positions, cache_rows[misses])
        return cache_rows


def _flatten_ids(ids: list[list[int]]) -> Encoded:
    return np.fromiter(chain.from_iterable(ids), ID_TYPE), sizes_to_offsets(
        np.fromiter(map(len, ids), np.int64)
    )


def load_json_tokenizer(source: bytes) -> tokenizers.Tokenizer:
    """Load a Hugging Face tokenizer from the bytes of a `.json` file, with truncation and padding disabled."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _json_encoder(source: bytes) -> EncodeStrings:
    tokenizer = load_json_tokenizer(source)
    return lambda strings: [
        encoded.ids
        for encoded in tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    ]


def _word_encoder(source: bytes) -> EncodeStrings:
    """Build an encoder for `WordCutter` chunks.

    Words containing only `_PLAIN_LETTERS` take a fast path directly to the tokenizer's model, at a third of the cost.
    """
    tokenizer = load_json_tokenizer(source)
    tokenize = tokenizer.model.tokenize
    char_map = {
        ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
        for letter in _PLAIN_LETTERS
    }

    def encode_word(word: str) -> list[int]:
        if word and not word.strip(_PLAIN_LETTERS):
            return [
                token.id
                for token in tokenize(
                    word if word.isascii() else word.translate(char_map)
                )
            ]
        return tokenizer.encode(word, add_special_tokens=False).ids

    return lambda chunks: [encode_word(chunk.lstrip(" ")) for chunk in chunks]


def _model_encoder(source: bytes) -> EncodeStrings:
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=source)
    return lambda strings: tokenizer.encode(strings, num_threads=1)
