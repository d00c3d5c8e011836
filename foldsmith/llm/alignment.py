"""Token alignment between two tokenizers, A and B, on the same text, for cross-tokenizer distillation.

Each tokenizer yields a sorted list of token end offsets in bytes. Offsets from the shorter list are looked up in the
longer one by galloping search (Bentley and Yao, 1976). Shared offsets split the tokens into groups that cover the same
bytes, and the search ranks identify overlapping tokens. A link is the pair of A and B tokens that end a group.

Texts are never shuffled. Each task processes whole texts in slices, so its memory use grows only with its longest text.
"""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldsmith.llm import arrays
from foldsmith.llm.corpus import materialize_table
from foldsmith.llm.spelling import TokenBytesEncoder, split_before_spaces
from foldsmith.llm.tokenizer import Encoded, Tokenizer
from foldsmith.operators.lookup import measure_table, check_collect_limit
from foldsmith.session import broadcast_with_worker_cache

ALIGNMENT_FIELDS = (
    "a_ids",
    "b_ids",
    "a_stops",
    "b_stops",
    "byte_stops",
    "overlap_starts",
    "overlap_stops",
)

# Offsets are searched in blocks of this size, vectorized across blocks, so one long text is no slower than
# many short ones.
_GALLOP_STRIDE = 64
# Each slice is encoded in one call to benefit from the word caches, then aligned in batches of about this many A tokens.
_TOKENS_PER_BATCH = 1 << 18


class TokenAligner:
    """Aligns two tokenizers, each a byte-level BPE file or a SentencePiece model. Both encode with a prefix space.

    A text yields no tokens if it is null or empty, or if either tokenization does not round-trip exactly. Every row is
    aligned and counted, including duplicates and rows with a null `doc_id`. Extra columns are ignored regardless of
    their names, and empty input produces empty output.
    """

    def __init__(self, spark: SparkSession, a: Tokenizer, b: Tokenizer) -> None:
        files = [(tokenizer.source, tokenizer.is_json) for tokenizer in (a, b)]
        self._sizes = [len(TokenBytesEncoder(*file).lengths) for file in files]
        self._link_type = np.min_scalar_type(self._sizes[0] * self._sizes[1])
        self._encoders = broadcast_with_worker_cache(
            spark, files, lambda payload: [TokenBytesEncoder(*file) for file in payload]
        )

    def align(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, both tokenizers' token ids, group boundaries and token overlaps for each row.

        `a_stops`, `b_stops` and `byte_stops` hold each group's exclusive end offset in tokens and bytes. A's token `i`
        overlaps B's tokens from `overlap_starts[i]` (inclusive) to `overlap_stops[i]` (exclusive).
        """
        encoders = self._encoders
        schema = ", ".join(f"{name} array<int>" for name in ALIGNMENT_FIELDS)

        def align_slice(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(align_texts(texts, *encoders()))

        aligned = arrays.map_texts(align_slice, schema, F.col("text"))
        return docs.select("doc_id", aligned.alias("aligned")).select(
            "doc_id", "aligned.*"
        )

    def link(self, docs: DataFrame) -> DataFrame:
        """Materialize a summary of the `align` output: `doc_id`, `n_a`, `n_b`, `n_groups`, `groups_sha256`, `links`.

        The digest hashes the groups' ids serialized as `a1,a2|b1;a3|b2,b3`, and is '' for a text with no tokens.
        `links` is a packed binary column consumed by `count_links` and `rate_links`.
        """
        encoders = self._encoders
        b_vocab_size = self._sizes[1]
        link_dtype = self._link_type
        id_strings = broadcast_with_worker_cache(
            docs.sparkSession, max(self._sizes), _build_id_strings
        )

        def summarise_slice(texts: pa.Array) -> pa.Array:
            batches = align_texts(texts, *encoders())
            return pa.concat_arrays(
                _summarise_alignment(batch, id_strings(), b_vocab_size, link_dtype)
                for batch in batches
            )

        schema = "n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, links binary"
        linked_df = docs.select(
            "doc_id",
            arrays.map_texts(summarise_slice, schema, F.col("text")).alias("linked"),
        )
        return materialize_table(linked_df.select("doc_id", "linked.*"))

    def count_links(self, linked_df: DataFrame) -> DataFrame:
        """Return the `count` of each linked `(a_id, b_id)` pair; `is_best` flags the most frequent pairs per `b_id`.

        When two tokens end at the same offset, one is a suffix of the other. The number of pairs is therefore roughly
        bounded by the size of the vocabularies in bytes, regardless of corpus size.
        """
        b_vocab_size = self._sizes[1]
        link_dtype = self._link_type

        def count_per_batch(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                links, counts = np.unique(
                    _unpack_links(batch["links"], link_dtype)[0], return_counts=True
                )
                yield pa.record_batch(
                    [*np.divmod(links.astype(np.int64), b_vocab_size), counts],
                    ["a_id", "b_id", "count"],
                )

        partial_counts = linked_df.select("links").mapInArrow(
            count_per_batch, "a_id bigint, b_id bigint, count bigint"
        )
        counts = partial_counts.groupBy("a_id", "b_id").agg(
            F.sum("count").alias("count")
        )
        return materialize_table(
            counts.withColumn(
                "is_best",
                F.col("count") == F.max("count").over(Window.partitionBy("b_id")),
            )
        )

    def rate_links(self, linked_df: DataFrame) -> DataFrame:
        """Replace `links` with `n_links`, `n_best` and `count_sum`, per-row totals of the `count_links` statistics."""
        counts_df = self.count_links(linked_df)
        link_dtype = self._link_type
        check_collect_limit(measure_table(counts_df).size, "the counts of linked ids")
        a_ids, b_ids, *stats = (
            column.to_numpy() for column in counts_df.toArrow().columns
        )
        pair_keys = (a_ids * self._sizes[1] + b_ids).astype(link_dtype)
        order = np.argsort(pair_keys)
        broadcast = linked_df.sparkSession.sparkContext.broadcast(
            [column[order] for column in (pair_keys, *stats)]
        )

        @F.arrow_udf("n_links bigint, n_best bigint, count_sum bigint")
        def sum_link_stats(packed: pa.Array) -> pa.Array:
            sorted_keys, counts, is_best = broadcast.value
            links, offsets = _unpack_links(packed, link_dtype)
            encoded = pa.array(links).dictionary_encode()
            indices = np.searchsorted(sorted_keys, encoded.dictionary.to_numpy())[
                encoded.indices.to_numpy()
            ]
            sums = [
                np.diff(arrays.sizes_to_offsets(stat[indices])[offsets])
                for stat in (is_best, counts)
            ]
            return pa.StructArray.from_arrays(
                [np.diff(offsets), *sums], ["n_links", "n_best", "count_sum"]
            )

        stats_df = linked_df.withColumn("rated", sum_link_stats("links"))
        return stats_df.select(
            "doc_id", "n_a", "n_b", "n_groups", "rated.*", "groups_sha256"
        )


def align_texts(
    texts: pa.Array, a: TokenBytesEncoder, b: TokenBytesEncoder
) -> Iterator[pa.StructArray]:
    """Align a slice of texts, yielding batches of structs with the `ALIGNMENT_FIELDS`."""
    prefixed = pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
    )
    words = split_before_spaces(prefixed)
    encoded = a.encode(prefixed, words), b.encode(prefixed, words)
    split_points = np.flatnonzero(np.diff(encoded[0][1][:-1] // _TOKENS_PER_BATCH)) + 1
    for start, stop in pairwise([0, *split_points.tolist(), len(texts)]):
        batch = [
            (
                ids[offsets[start] : offsets[stop]],
                offsets[start : stop + 1] - offsets[start],
            )
            for ids, offsets in encoded
        ]
        yield _align_batch(prefixed[start:stop], batch, a, b)


def _align_batch(
    texts: pa.Array, encoded: list[Encoded], a: TokenBytesEncoder, b: TokenBytesEncoder
) -> pa.StructArray:
    is_lossless = a.spells(encoded[0], texts) & b.spells(encoded[1], texts)
    (a_ids, a_offsets), (b_ids, b_offsets) = (
        _mask_encoded(encoding, is_lossless) for encoding in encoded
    )

    # Byte offsets are cumulative across all texts, with B's end offsets appended after A's.
    ends = np.concatenate([np.cumsum(a.lengths[a_ids]), np.cumsum(b.lengths[b_ids])])
    a_bounds = np.array([a_offsets[:-1], a_offsets[1:]])
    b_bounds = np.array([b_offsets[:-1], b_offsets[1:]])
    n_a, n_b = np.diff(a_offsets), np.diff(b_offsets)
    shorter, longer = np.where(
        n_a <= n_b, [a_bounds, b_bounds + len(a_ids)], [b_bounds + len(a_ids), a_bounds]
    )
    query_indices = arrays.concat_ranges(shorter[0], shorter[1] - shorter[0])
    ranks = galloping_search_lists(ends, shorter, longer)[query_indices]

    is_common = ends[ranks] == ends[query_indices]
    link_indices = query_indices[is_common], ranks[is_common]
    a_stops = np.minimum(*link_indices) + 1
    b_stops = np.maximum(*link_indices) + 1 - len(a_ids)
    group_offsets = np.searchsorted(a_stops, a_offsets, "right")
    byte_stops = ends[a_stops - 1]

    # Count the B tokens that end before each A token ends. Where B's offsets were the queries, invert their ranks.
    is_a = query_indices < len(a_ids)
    n_b_before = np.zeros(len(a_ids) + 1, np.int64)
    n_b_before[a_stops] = b_stops
    np.maximum.at(
        n_b_before, (ranks + is_common)[~is_a], query_indices[~is_a] + 1 - len(a_ids)
    )
    n_b_before[query_indices[is_a]] = ranks[is_a] - len(a_ids)
    n_b_before = np.maximum.accumulate(n_b_before[:-1])
    overlap_starts = np.concatenate([[0], n_b_before])
    overlap_starts[a_stops] = b_stops

    fields = [
        arrays.to_list_array(a_ids.view(np.int32), a_offsets),
        arrays.to_list_array(b_ids.view(np.int32), b_offsets),
        _to_relative_positions(a_stops, group_offsets, a_offsets),
        _to_relative_positions(b_stops, group_offsets, b_offsets),
        _to_relative_positions(
            byte_stops, group_offsets, np.concatenate([[0], byte_stops])[group_offsets]
        ),
        _to_relative_positions(overlap_starts[:-1], a_offsets, b_offsets),
        _to_relative_positions(n_b_before + 1, a_offsets, b_offsets),
    ]
    return pa.StructArray.from_arrays(fields, ALIGNMENT_FIELDS)


def galloping_search_lists(
    values: np.ndarray, queries: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return, at each query value's index, the first index in its target list with a value >= it (lower bound).

    `queries` and `targets` hold the starts and stops of paired sorted lists in `values`. Both lists in a pair must end
    with the same value. Each search resumes from the previous result.
    """
    n_blocks = -(-(queries[1] - queries[0]) // _GALLOP_STRIDE)
    indices = (
        np.repeat(queries[0], n_blocks)
        + arrays.concat_ranges(np.zeros_like(n_blocks), n_blocks) * _GALLOP_STRIDE
    )
    stops, cursors, limits = (
        np.repeat(bound, n_blocks) for bound in (queries[1], targets[0], targets[1] - 1)
    )
    ranks = np.zeros(len(values), np.int64)
    for _ in range(_GALLOP_STRIDE):
        is_active = indices < stops
        indices = indices[is_active]
        stops = stops[is_active]
        cursors = cursors[is_active]
        limits = limits[is_active]
        ranks[indices] = cursors = galloping_search(
            values, values[indices], cursors, limits
        )
        indices += 1
    return ranks


def galloping_search(
    values: np.ndarray, keys: np.ndarray, starts: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """For each key, find the first index in `[start, limit]` with a value >= key. Requires `values[limits] >= keys`."""
    lows = starts.copy()
    highs = starts.copy()
    stride = 1
    active = np.flatnonzero(values[highs] < keys)
    while len(active):
        lows[active] = highs[active] + 1
        highs[active] = probes = np.minimum(highs[active] + stride, limits[active])
        active = active[values[probes] < keys[active]]
        stride = 2 * stride
    pending = np.flatnonzero(lows < highs)
    while len(pending):
        mids = (lows[pending] + highs[pending]) // 2
        is_below = values[mids] < keys[pending]
        lows[pending[is_below]], highs[pending[~is_below]] = (
            mids[is_below] + 1,
            mids[~is_below],
        )
        pending = pending[lows[pending] < highs[pending]]
    return highs


def _mask_encoded(encoded: Encoded, keep_mask: np.ndarray) -> Encoded:
    ids, sizes = encoded[0], np.diff(encoded[1])
    return ids[np.repeat(keep_mask, sizes)], arrays.sizes_to_offsets(sizes * keep_mask)


def _to_relative_positions(
    positions: np.ndarray, offsets: np.ndarray, text_starts: np.ndarray
) -> pa.Array:
    """Convert batch-wide positions to one list per text, relative to the start of that text."""
    return arrays.to_list_array(
        (positions - np.repeat(text_starts[:-1], np.diff(offsets))).astype(np.int32),
        offsets,
    )


def _build_id_strings(size: int) -> pa.Array:
    """Build three strings per id, starting at index `3 * id`: mid-group, last A token of a group, and last B token."""
    return pa.array(
        [f"{token_id}{delimiter}" for token_id in range(size) for delimiter in ",|;"],
        pa.large_string(),
    )


def _summarise_alignment(
    aligned: pa.StructArray,
    id_strings: pa.Array,
    b_vocab_size: int,
    link_dtype: np.dtype,
) -> pa.Array:
    (a_ids, a_offsets), (b_ids, b_offsets), (a_stops, group_offsets), (b_stops, _) = (
        (lists.values.to_numpy(), lists.offsets.to_numpy().astype(np.int64))
        for lists in aligned.flatten()[:4]
    )
    n_groups = np.diff(group_offsets)
    a_stops = a_stops + np.repeat(a_offsets[:-1], n_groups)
    b_stops = b_stops + np.repeat(b_offsets[:-1], n_groups)
    links = a_ids[a_stops - 1].astype(link_dtype) * b_vocab_size + b_ids[
        b_stops - 1
    ].astype(link_dtype)

    group_sizes = np.column_stack(
        [np.diff(a_stops, prepend=0), np.diff(b_stops, prepend=0)]
    )
    is_a = np.repeat(np.tile([True, False], len(group_sizes)), group_sizes.ravel())
    string_indices = np.empty(len(is_a), np.int32)
    string_indices[is_a], string_indices[~is_a] = 3 * a_ids, 3 * b_ids
    string_indices[a_stops + b_stops - group_sizes[:, 1] - 1] += 1
    string_indices[a_stops + b_stops - 1] += 2
    serialized, byte_offsets = arrays.get_text_buffers(id_strings.take(string_indices))
    digests = [
        hashlib.sha256(serialized[start : stop - 1]).hexdigest() if stop > start else ""
        for start, stop in pairwise(byte_offsets[a_offsets + b_offsets].tolist())
    ]
    counts = np.diff(a_offsets), np.diff(b_offsets), n_groups
    fields = [
        *counts,
        pa.array(digests, pa.string()),
        arrays.to_binary_array(links, group_offsets),
    ]
    return pa.StructArray.from_arrays(
        fields, ["n_a", "n_b", "n_groups", "groups_sha256", "links"]
    )


def _unpack_links(
    packed: pa.Array, link_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.get_text_buffers(packed.cast(pa.large_binary()))
    return data.view(link_dtype), offsets // link_dtype.itemsize
