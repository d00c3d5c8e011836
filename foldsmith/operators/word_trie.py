"""Longest-match tokenization for `segmentation`, vectorized over all positions in a batch of texts."""

from collections.abc import Mapping
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CODE_POINT_BITS = 21
# Approximate number of code points tokenized per chunk. A text is never split across chunks.
_POINTS_PER_CUT = 1 << 18


class WordTrie(NamedTuple):
    """An array-backed trie, stored by depth. `steps` encodes each node as its parent's index and its code point.

    `entries` is parallel to `steps` and holds the index into `tags` for nodes that end a word, and -1 otherwise.
    """

    steps: list[np.ndarray]
    entries: list[np.ndarray]
    tags: pa.Array

    @classmethod
    def of(cls, tags: Mapping[str, str | None]) -> Self:
        """Build a trie from a mapping of words to POS tags."""
        levels: list[dict[int, list[int]]] = [
            {} for _ in range(max(map(len, tags), default=0))
        ]
        for entry, word in enumerate(tags):
            node = [0, -1]
            for level, character in zip(levels, word):
                node = level.setdefault(
                    node[0] << _CODE_POINT_BITS | ord(character), [len(level), -1]
                )
            node[1] = entry
        entries = [np.array([entry for _, entry in level.values()]) for level in levels]
        return cls(
            [np.array(list(level)) for level in levels],
            entries,
            pa.array(tags.values(), pa.string()),
        )

    def tokens(self, texts: pa.Array, tagged: bool) -> pa.Array:
        """Tokenize texts into lists of strings, or of `(word, pos_tag)` structs if `tagged`. Texts must be non-null."""
        sizes = pc.utf8_length(texts).to_numpy()
        chunk_bounds = [
            0,
            *np.flatnonzero(np.diff(np.cumsum(sizes) // _POINTS_PER_CUT)) + 1,
            len(texts),
        ]
        chunks = [
            ("".join(texts[start:end].to_pylist()), sizes[start:end])
            for start, end in pairwise(chunk_bounds)
        ]
        return pa.concat_arrays(
            [
                self._cut(chunk, np.append(0, np.cumsum(lengths)), tagged)
                for chunk, lengths in chunks
            ]
        )

    def _cut(self, chunk: str, text_bounds: np.ndarray, tagged: bool) -> pa.Array:
        ends, entries = self._longest(
            np.frombuffer(chunk.encode("utf-32-le"), "<u4"), text_bounds
        )
        token_bounds = _find_token_starts(ends)
        encoded = chunk.encode()
        byte_offsets = np.append(
            np.flatnonzero(np.frombuffer(encoded, np.uint8) >> 6 != 0b10), len(encoded)
        )[token_bounds]
        buffers = pa.py_buffer(byte_offsets.astype(np.int32)), pa.py_buffer(encoded)
        tokens = pa.StringArray.from_buffers(len(token_bounds) - 1, *buffers)
        if tagged:
            tag_indices = entries[token_bounds[:-1]]
            tags = self.tags.take(pa.array(tag_indices, mask=tag_indices < 0))
            tokens = pa.StructArray.from_arrays([tokens, tags], ["word", "pos_tag"])
        return pa.ListArray.from_arrays(
            np.searchsorted(token_bounds, text_bounds).astype(np.int32), tokens
        )

    def _longest(
        self, code_points: np.ndarray, text_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the end offset and entry index of the longest match at each position, within `text_bounds`."""
        is_ascii_alnum = ((code_points | 0x20) - ord("a") < 26) | (
            code_points - ord("0") < 10
        )
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~(is_ascii_alnum[1:] & is_ascii_alnum[:-1])
        is_boundary[text_bounds] = True
        ends = np.flatnonzero(is_boundary)[np.cumsum(is_boundary[:-1])]
        entries = np.full(len(code_points), -1)

        starts = np.arange(len(code_points))
        nodes = np.zeros(len(code_points), np.int64)
        text_ends = np.repeat(text_bounds[1:], np.diff(text_bounds))
        for length, (transitions, node_entries) in enumerate(
            zip(self.steps, self.entries), start=1
        ):
            lookup_keys = nodes << _CODE_POINT_BITS | code_points[starts + (length - 1)]
            children = (
                pc.index_in(lookup_keys, pa.array(transitions)).fill_null(-1).to_numpy()
            )
            starts = starts.compress(children >= 0)
            nodes = children.compress(children >= 0).astype(np.int64)
            matches = np.flatnonzero(node_entries[nodes] >= 0)
            ends[starts[matches]], entries[starts[matches]] = (
                starts[matches] + length,
                node_entries[nodes[matches]],
            )
            can_extend = starts + length < text_ends[starts]
            if not can_extend.any():
                break
            starts = starts.compress(can_extend)
            nodes = nodes.compress(can_extend)
        return ends, entries


def _find_token_starts(ends: np.ndarray) -> np.ndarray:
    """Return the token boundaries reachable from position 0 by repeatedly following `ends`.

    A position that no token spans is always a boundary. The rest are found from those by pointer doubling.
    """
    jumps = np.append(ends, len(ends))
    is_reached = np.append(0, np.maximum.accumulate(ends)) == np.arange(len(jumps))
    while not is_reached[targets := jumps.compress(is_reached)].all():
        is_reached[targets] = True
        jumps = jumps[jumps]
    return np.flatnonzero(is_reached)
