"""Min-max hash signatures (Ji et al., ICDM 2013), parity sketches and exact comparison for word shingle sets.

Text is ASCII-lowercased and split into words on ASCII whitespace. Its shingle set holds the distinct n-grams of
`shingle_words` words. A shorter text yields a single shingle, and a text with no words yields none.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldsmith.llm import arrays

PROFILE_TYPE = (
    "n_shingles bigint, set_digest binary, bands array<bigint>, sketch binary"
)

_MIN_SKETCH_BITS = 1024
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and LSH settings. Two sets are similar if their Jaccard similarity is at least `percent`%.

    The number of bands is chosen so that a pair exactly at the threshold shares no band with probability at most
    `miss_chance`. The false negative rate is far lower for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    band_rows: int = 6
    miss_chance: float = 1e-7
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.percent < 100:
            raise ValueError("the similarity must lie between 0 and 100 percent")

    @property
    def permutations(self) -> int:
        """The number of permutations: half the signature length, since each yields a minimum and a maximum."""
        min_bands = math.log(self.miss_chance) / math.log1p(
            -((self.percent / 100) ** self.band_rows)
        )
        return math.ceil(min_bands / 2) * self.band_rows

    def profile(self, texts: pa.Array) -> pa.Array:
        """Compute a `PROFILE_TYPE` struct per text. Equal sets have equal digests, and an empty set has no bands."""
        shingles, offsets = self.hashed_sets(texts)
        sizes = np.diff(offsets)
        starts = offsets[:-1][sizes > 0]
        non_empty_offsets = arrays.sizes_to_offsets(sizes > 0)
        digests = np.column_stack(
            [
                np.add.reduceat(hashes, starts)
                for hashes in (shingles, arrays.mix_hashes(shingles))
            ]
        )
        bands = self._band_keys(self.signatures(shingles, starts))
        fields = {
            "n_shingles": pa.array(sizes),
            "set_digest": arrays.to_binary_array(
                digests.ravel(), 2 * non_empty_offsets
            ),
            "bands": arrays.to_list_array(
                bands.ravel().view(np.int64), bands.shape[1] * non_empty_offsets
            ),
            "sketch": _parity_sketches(shingles, offsets),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated 64-bit hashes of each text's distinct shingles, and the per-text offsets."""
        words = arrays.split_words(pc.ascii_lower(texts))
        n_pad = self.shingle_words - 1
        n_words = np.diff(words.offsets)
        # Zero-pad each text so that shingles never span two texts and a short text still fills one shingle.
        padded = np.insert(words.hashes(), words.offsets[1:].repeat(n_pad), 0)
        ngram_hashes = np.zeros(max(len(padded) - n_pad, 0), np.uint64)
        for i in range(self.shingle_words):
            ngram_hashes *= _ODD_MULTIPLIER
            ngram_hashes += padded[i : i + len(ngram_hashes)]
        counts = np.maximum(n_words - n_pad, n_words > 0)
        shingles = arrays.mix_hashes(
            ngram_hashes[
                arrays.concat_ranges(
                    words.offsets[:-1] + n_pad * np.arange(len(texts)), counts
                )
            ]
        )

        offsets = arrays.sizes_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_first = shingles != np.roll(shingles, 1)
        is_first[offsets[:-1][counts > 0]] = True
        return shingles[is_first], arrays.sizes_to_offsets(is_first)[offsets]

    def signatures(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one signature row per non-empty set: the minimum under each permutation, followed by the maxima.

        Two sets match at any position with probability equal to their Jaccard similarity. The minimum and maximum are
        sampled without replacement, giving lower variance than two minima at half the hashing cost.
        """
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.permutations, dtype=np.uint32
            )
            | 1
        )
        values = shingles.astype(np.uint32)
        permuted = np.empty_like(values)
        min_max = np.empty((2, self.permutations, len(starts)), np.uint32)
        for i, multiplier in enumerate(multipliers):
            np.multiply(values, multiplier, out=permuted)
            min_max[0, i] = np.minimum.reduceat(permuted, starts)
            min_max[1, i] = np.maximum.reduceat(permuted, starts)
        return min_max.reshape(2 * self.permutations, -1).T

    def allows(self, total_size: np.ndarray, difference_size: np.ndarray) -> np.ndarray:
        """Return whether two sets meet the threshold, given their summed sizes and symmetric difference size."""
        return 100 * (total_size - difference_size) >= self.percent * (
            total_size + difference_size
        )

    def holds(self, left: bytes, right: bytes) -> bool:
        """Return whether two texts meet the threshold, comparing exact shingle sets rather than hashes."""
        left_set = self._full_set(left)
        right_set = self._full_set(right)
        n_shared = len(left_set & right_set)
        return n_shared > 0 and 100 * n_shared >= self.percent * (
            len(left_set) + len(right_set) - n_shared
        )

    def is_equal(self, left: bytes, right: bytes) -> bool:
        """Return whether two texts have exactly the same shingle set."""
        return left == right or self._full_set(left) == self._full_set(right)

    def _full_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[i:] for i in range(min(self.shingle_words, len(words)))))
        )

    def _band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute one hash per LSH band. A band holds only minima or only maxima, so its rows are independent."""
        keys = np.arange(signatures.shape[1] // self.band_rows, dtype=np.uint64) << 32
        for row in range(self.band_rows):
            keys = arrays.mix_hashes(keys + signatures[:, row :: self.band_rows])
        return keys


def fold_sketches(sketches: list[bytes]) -> np.ndarray:
    """XOR-fold sketches to the length of the shortest, returning one row per sketch.

    The Hamming distance between two rows is a lower bound on the size of their sets' symmetric difference.
    """
    width = min(map(len, sketches)) // 8
    return np.array(
        [
            np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint64).reshape(-1, width))
            for sketch in sketches
        ]
    )


def _parity_sketches(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a bitmap per set in which each shingle flips one bit.

    The bitmap size is a power of two, with two to four bits per shingle and a minimum of `_MIN_SKETCH_BITS`.
    """
    sizes = np.diff(offsets)
    n_bits = 1 << np.ceil(np.log2(np.maximum(2 * sizes, _MIN_SKETCH_BITS))).astype(
        np.int64
    )
    bit_offsets = arrays.sizes_to_offsets(n_bits)
    bit_indices = bit_offsets[:-1].repeat(sizes) + (
        (shingles >> 32).view(np.int64) & (n_bits - 1).repeat(sizes)
    )
    flip_counts = np.bincount(bit_indices, minlength=bit_offsets[-1]).astype(np.uint8)
    return arrays.to_binary_array(np.packbits(flip_counts & 1), bit_offsets // 8)
