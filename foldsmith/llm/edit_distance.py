"""String edit distance using built-in column expressions: join keys, a cheap lower bound and the exact distance."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.functions.binding import constant_array, bind_once

# The band of `2 * max_distance + 1` diagonals plus a carry bit must fit in a signed 64-bit word.
MAX_SUPPORTED_DISTANCE = 30


def segment_keys(text: Column, length: Column, max_distance: int) -> Column:
    """Return the hashes of a string's `max_distance + 1` segments, followed by the hashes of its probe substrings.

    Up to `max_distance` edits leave at least one segment unchanged. A similar string of equal or greater length has it
    at one of a few offsets, determined by the segment index and the length difference (Li et al., VLDB 2012).
    """
    num_segments = max_distance + 1

    def hash_segment(
        source: Column, length_diff: int, index: int, shift: int
    ) -> Column:
        target_length = (length - length_diff).cast("bigint")
        start, stop = _segment_bounds(target_length, F.lit(index), num_segments)
        return F.xxhash64(
            target_length,
            F.lit(index),
            F.substring(source, start + shift + 1, stop - start),
        )

    segments = [(0, index, 0) for index in range(num_segments)]
    probes = [
        offset
        for offset in _probe_offsets(max_distance)
        if offset[0] >= 0 and offset not in segments
    ]
    sources = text.cast("binary"), text
    byte_keys, char_keys = (
        F.array(*[hash_segment(source, *offset) for offset in segments + probes])
        for source in sources
    )
    # Character indexing scans from the start, so index ASCII text by byte instead. Both paths hash the same bytes.
    return F.when(F.octet_length(text) == length, byte_keys).otherwise(char_keys)


def explode_segments(
    df: DataFrame, text: Column, is_probe: Column, max_distance: int
) -> DataFrame:
    """Return one row per segment of `text` or, if `is_probe`, per substring that could match a similar text's segment.

    Adds the substring's zero-based `start`, its `size` and its hash, `segment`.
    """
    num_segments = max_distance + 1
    field_names = ("shorter_by", "part", "shift")
    segments, probes = (
        constant_array(
            [dict(zip(field_names, offset)) for offset in offsets],
            "struct<shorter_by: int, part: int, shift: int>",
        )
        for offsets in (
            [(0, index, 0) for index in range(num_segments)],
            _probe_offsets(max_distance),
        )
    )
    exploded_df = df.withColumn("length", F.length(text)).select(
        "*", F.inline(F.when(is_probe, probes).otherwise(segments))
    )
    target_length = (F.col("length") - F.col("shorter_by")).cast("bigint")
    start, stop = _segment_bounds(target_length, F.col("part"), num_segments)
    start, size = start + F.col("shift"), stop - start
    segment_hash = F.xxhash64(target_length, "part", F.substring(text, start + 1, size))
    in_bounds_df = exploded_df.filter(
        (target_length >= 0) & (start >= 0) & (start + size <= F.col("length"))
    )
    # A text shorter than the segment count has an empty first segment. Every probe matches it, so skip the others.
    pruned_df = in_bounds_df.filter(
        (target_length >= num_segments) | (F.col("part") == 0)
    )
    return pruned_df.select(
        *df.columns,
        start.alias("start"),
        size.alias("size"),
        segment_hash.alias("segment"),
    )


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length in characters of the longest common prefix of two strings, using binary search."""

    def binary_search(left: Column, right: Column, min_length: Column) -> Column:
        def extend_prefix(prefix_length: Column, step: Column) -> Column:
            is_match = F.substring(left, prefix_length + 1, step) == F.substring(
                right, prefix_length + 1, step
            )
            return F.when(
                (step <= min_length - prefix_length) & is_match, prefix_length + step
            ).otherwise(prefix_length)

        powers = F.sequence(F.log2(min_length + 1).cast("int"), F.lit(0))
        return F.aggregate(
            F.transform(powers, lambda power: _bit_mask(power).cast("int")),
            F.lit(0),
            extend_prefix,
        )

    return bind_once(
        binary_search, left, right, F.least(F.length(left), F.length(right))
    )


def bigram_parity(text: Column) -> Column:
    """Return a 64-bit signature in which each character bigram flips one bit. An edit flips at most four bits."""

    def compute_parity(chars: Column) -> Column:
        bits = F.transform(
            chars,
            lambda char, index: F.xxhash64(char, F.get(chars, index + 1)).bitwiseAND(
                63
            ),
        )
        return F.aggregate(
            bits,
            _bigint_literal(0),
            lambda acc, bit: acc.bitwiseXOR(_bit_mask(bit.cast("int"))),
        )

    return bind_once(compute_parity, F.split(text, ""))


def passes_parity_filter(
    left_parity: Column, right_parity: Column, max_distance: int
) -> Column:
    """Return false only if the strings with these bigram parities are more than `max_distance` edits apart."""
    return F.bit_count(left_parity.bitwiseXOR(right_parity)) <= 4 * max_distance


def banded_distance(longer: Column, shorter: Column, max_distance: int) -> Column:
    """Return the Levenshtein distance in code points, or null if it exceeds `max_distance` or `longer` is shorter.

    Only diagonals within `max_distance` of the main diagonal affect the result. Bit vectors hold the deltas between
    vertically adjacent cells in that band, and shift down one row for each character of `shorter` (Hyyrö, 2003).
    The common prefix and suffix need no edits and are skipped.
    """
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"the distance must lie between 0 and {MAX_SUPPORTED_DISTANCE}"
        )
    band_width = 2 * max_distance + 1
    band_mask = (1 << band_width) - 1

    def compute_distance(
        row_chars: Column, column_chars: Column, length_diff: Column
    ) -> Column:
        def build_match_mask(char: Column, index: Column) -> Column:
            matches = [
                F.get(row_chars, index + (bit - max_distance)) == char
                for bit in range(band_width)
            ]
            bits = [
                F.when(is_match, _bigint_literal(1 << bit)).otherwise(
                    _bigint_literal(0)
                )
                for bit, is_match in enumerate(matches)
            ]
            return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

        def advance(state: Column, match_mask: Column) -> Column:
            vert_pos, vert_neg = state["up"], state["down"]

            def build_next_state(diag_zero: Column) -> Column:
                horiz_pos = vert_neg.bitwiseOR(
                    F.bitwise_not(diag_zero.bitwiseOR(vert_pos))
                )
                shifted_diag = F.shiftright(diag_zero, 1)
                return _state_struct(
                    up=diag_zero.bitwiseAND(vert_pos)
                    .bitwiseOR(F.bitwise_not(shifted_diag.bitwiseOR(horiz_pos)))
                    .bitwiseAND(band_mask),
                    down=shifted_diag.bitwiseAND(horiz_pos),
                    edits=state["edits"]
                    + 1
                    - F.bit_get(diag_zero, length_diff + max_distance),
                )

            # `diag_zero` marks cells equal to their upper-left neighbour. Values never decrease along a diagonal.
            diag_zero = (
                (match_mask.bitwiseAND(vert_pos) + vert_pos)
                .bitwiseXOR(vert_pos)
                .bitwiseOR(match_mask)
                .bitwiseOR(vert_neg)
            )
            return F.when(state["edits"] > max_distance, state).otherwise(
                bind_once(build_next_state, diag_zero)
            )

        initial_state = _state_struct(
            up=_bigint_literal(band_mask >> max_distance << max_distance),
            down=_bigint_literal(0),
            edits=length_diff,
        )
        return F.aggregate(
            F.transform(column_chars, build_match_mask),
            initial_state,
            advance,
            lambda state: F.when(state["edits"] <= max_distance, state["edits"]),
        )

    def compute_trimmed_distance(
        longer: Column, shorter: Column, prefix_length: Column, suffix_length: Column
    ) -> Column:
        common_length = F.least(prefix_length + suffix_length, F.length(shorter))
        trimmed = [
            _characters(
                F.substring(text, prefix_length + 1, F.length(text) - common_length)
            )
            for text in (longer, shorter)
        ]
        return bind_once(
            compute_distance, *trimmed, F.length(longer) - F.length(shorter)
        )

    affix_lengths = common_prefix_length(longer, shorter), common_prefix_length(
        F.reverse(longer), F.reverse(shorter)
    )
    is_in_band = (F.length(longer) - F.length(shorter)).between(0, max_distance)
    return F.when(
        is_in_band, bind_once(compute_trimmed_distance, longer, shorter, *affix_lengths)
    )


def _probe_offsets(max_distance: int) -> list[tuple[int, int, int]]:
    """List the (length difference, segment index, shift) probes. A positive difference targets a shorter string."""
    return [
        (length_diff, index, shift)
        for length_diff in range(-max_distance, max_distance + 1)
        for index in range(max_distance + 1)
        for shift in range(-index, index + 1)
        if abs(shift - length_diff) <= max_distance - index
    ]


def _segment_bounds(length: Column, index: Column, num_segments: int) -> list[Column]:
    return [
        F.call_function("div", length * boundary, F.lit(num_segments)).cast("int")
        for boundary in (index, index + 1)
    ]


def _state_struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _characters(text: Column) -> Column:
    return F.array_remove(F.split(text, ""), "")


def _bigint_literal(value: int) -> Column:
    return F.lit(value).cast("bigint")


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", _bigint_literal(1), position)
