"""Similarity self-join that matches each line to all earlier lines within a maximum edit distance.

Each line is indexed by its segments and queries that index with its probes. If a blocking key has few indexed lines,
a probe is compared with all of them. For a hot key, such as one caused by a template, the shared segment is removed
and the remaining text is segmented and joined again. Similar lines share a key at every level until they are compared,
so no match is missed, while lines that share only a template are never paired.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.llm import edit_distance
from foldsmith.llm.corpus import measure_table_size, materialize_table
from foldsmith.operators.lookup import lookup_join

# A key with more indexed lines than this is hot. This many parity checks cost about as much as another level.
HOT_KEY_THRESHOLD = 256

_MEMBER_COLUMNS = ["place", "asks", "variant"]


def find_similar_lines(
    lines: DataFrame, max_distance: int, crowd: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return each line's `place` with every earlier `other` within `max_distance` edits, and their `distance`.

    The lines must be distinct and have a sortable `place`. `crowd` is the hot key threshold.
    """
    lines = materialize_table(
        lines.withColumn("parity", edit_distance.bigram_parity(F.col("line")))
    )
    is_probe = F.explode(F.array(F.lit(True), F.lit(False))).alias("asks")
    members = lines.select(
        "place",
        "parity",
        is_probe,
        F.lit(0).alias("group"),
        F.col("line").alias("rest"),
    )
    matches = []
    while True:
        members = members.withColumn("variant", F.xxhash64("group", "rest"))
        entries = _group_by_blocking_key(members, max_distance, crowd)
        matches.append(
            _verify(_generate_candidates(entries, crowd), lines, max_distance)
        )

        hot_entries = entries.filter("is_crowded")
        if hot_entries.filter("asks").isEmpty():
            # Deduplicate, since lines that share several segments may be compared at several levels.
            return reduce(DataFrame.union, matches).distinct()
        remainder = F.overlay("rest", F.lit(""), F.col("start") + 1, "size").alias(
            "rest"
        )
        shortened = hot_entries.join(
            members.select(*_MEMBER_COLUMNS, "rest"), _MEMBER_COLUMNS
        )
        shortened = shortened.select(
            "place", "parity", "asks", F.col("key").alias("group"), remainder
        )
        members = _strip_common_affixes(materialize_table(shortened.distinct()))


def _group_by_blocking_key(
    members: DataFrame, max_distance: int, crowd: int
) -> DataFrame:
    """Return the entries of each `key` where an indexed line precedes a probe; `first` is the earliest such line."""
    position, is_probe = F.col("place"), F.col("asks")
    entries = edit_distance.explode_segments(
        members, F.col("rest"), is_probe, max_distance
    ).select(
        *_MEMBER_COLUMNS,
        "parity",
        "start",
        "size",
        F.xxhash64("group", "segment").alias("key")
    )
    key_stats = entries.groupBy("key").agg(
        F.count("*").alias("entries"),
        F.count_if(~is_probe).alias("answerers"),
        F.min(F.when(~is_probe, position)).alias("first"),
        F.max(F.when(is_probe, position)).alias("last"),
    )
    keys = measure_table_size(
        materialize_table(key_stats.filter(F.col("first") < F.col("last")).drop("last"))
    )
    matched = lookup_join(entries, keys, ["key"], "inner", frequency="entries").filter(
        ~is_probe | (position > F.col("first"))
    )
    # An empty segment cannot be removed. Its indexed lines differ in at most `max_distance` characters, so are few.
    return materialize_table(
        matched.withColumn(
            "is_crowded", (F.col("answerers") > crowd) & (F.col("size") > 0)
        )
    )


def _generate_candidates(entries: DataFrame, crowd: int) -> DataFrame:
    """Return each probe's `place` and `parity`, with arrays of the candidates (`answers`) to compare at this level."""
    entries = entries.filter(~F.col("is_crowded"))
    is_probe = F.col("asks")
    num_blocks = F.ceil(F.col("answerers") / crowd)
    posting_list = F.collect_list(F.struct("place", "parity")).alias("answers")
    hash_block = F.pmod(F.xxhash64("place"), num_blocks)
    all_blocks = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    postings = materialize_table(
        entries.filter(~is_probe)
        .groupBy("key", hash_block.alias("block"))
        .agg(posting_list)
    )
    probes = entries.filter(is_probe).select(
        "place", "parity", "key", all_blocks.alias("block")
    )
    return lookup_join(
        probes, measure_table_size(postings), ["key", "block"], "inner"
    ).drop("key", "block")


def _verify(candidates: DataFrame, lines: DataFrame, max_distance: int) -> DataFrame:
    """Return the pairs within `max_distance`. Candidates are prefiltered before they are exploded into pairs."""

    def passes_prefilter(candidate: Column) -> Column:
        passes_parity = edit_distance.passes_parity_filter(
            F.col("parity"), candidate["parity"], max_distance
        )
        return passes_parity & (candidate["place"] < F.col("place"))

    other = F.explode(F.filter("answers", passes_prefilter)["place"]).alias("other")
    pairs = materialize_table(candidates.select("place", other).distinct())
    other_lines = measure_table_size(
        lines.select(F.col("place").alias("other"), F.col("line").alias("other_line"))
    )
    line_pairs = lookup_join(pairs, other_lines, ["other"], "inner").join(
        lines, "place"
    )
    sides = [
        F.struct(F.length(name).alias("length"), F.col(name).alias("line"))
        for name in ("line", "other_line")
    ]
    distance = edit_distance.banded_distance(
        F.greatest(*sides)["line"], F.least(*sides)["line"], max_distance
    )
    # Filtering after the write keeps Spark from computing each distance twice.
    return materialize_table(
        line_pairs.select("place", "other", distance.alias("distance"))
    ).dropna()


def _strip_common_affixes(members: DataFrame) -> DataFrame:
    """Keep the groups that still have a probe, and strip the prefix and suffix common to each group's members.

    This preserves edit distances within a group and removes a long template in one step.
    """
    remainder = F.col("rest")
    min_length = F.min(F.length("rest"))
    prefix_len, suffix_len = (
        edit_distance.common_prefix_length(F.min(text), F.max(text))
        for text in (remainder, F.reverse(remainder))
    )
    groups = members.groupBy("group").agg(
        F.count("*").alias("members"),
        F.max("asks").alias("asks"),
        prefix_len.alias("head"),
        F.least(prefix_len + suffix_len, min_length).alias("shared"),
    )
    active_groups = measure_table_size(
        materialize_table(groups.filter("asks").drop("asks"))
    )
    active_members = lookup_join(
        members, active_groups, ["group"], "inner", frequency="members"
    )
    stripped = F.substring(
        remainder, F.col("head") + 1, F.length(remainder) - F.col("shared")
    )
    return materialize_table(
        active_members.withColumn("rest", stripped).drop("head", "shared")
    )
