"""Unsupervised word discovery for scripts without spaces, based on character n-gram statistics.

A word has high pointwise mutual information (PMI) between its parts and high branching entropy on both sides.
Both are derived from n-gram counts, which take two aggregations with partial sums before each shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.functions.text import CHINESE_CHAR_RANGE
from foldsmith.operators.lookup import lookup_join, measure_table
from foldsmith.sources.folders import materialize


@dataclass(frozen=True)
class DiscoverySettings:
    """Word discovery criteria. Candidates are frequent n-grams of 2 to `max_length` `characters` (a regex class).

    A candidate is a word if it meets `min_cohesion` and, on both sides, `min_entropy`. Both thresholds are in nats.
    """

    characters: str = CHINESE_CHAR_RANGE
    max_length: int = 4
    min_occurrences: int = 5
    min_cohesion: float = 5.0
    min_entropy: float = 1.0


def score_candidates(
    texts: DataFrame, settings: DiscoverySettings = DiscoverySettings()
) -> DataFrame:
    """Return `(word, occurrences, cohesion, left_entropy, right_entropy, is_word)` per candidate in the `text` column.

    `cohesion` is the minimum PMI over the word's split points. Each entropy is that of the adjacent character on
    one side of the word. Every occurrence with no adjacent character is treated as having a unique neighbour.
    """
    counts = _count_substrings(texts, settings)
    length = F.length("word")
    n_characters = counts.filter(length == 1).agg(F.sum("occurrences")).first()[0] or 0
    frequent = counts.filter(F.col("occurrences") >= settings.min_occurrences)

    split_point = F.explode(F.sequence(F.lit(1), length - 1))
    splits = (
        _with_entropies(counts, settings)
        .withColumn("cut", split_point)
        .withColumns(
            {
                "head": F.left("word", "cut"),
                "tail": F.right("word", length - F.col("cut")),
            }
        )
    )
    part_counts = measure_table(frequent.filter(length < settings.max_length))
    for side in ("head", "tail"):
        side_counts = part_counts.part(
            F.lit(True),
            [F.col("word").alias(side), F.col("occurrences").alias(f"{side}_count")],
        )
        splits = lookup_join(splits, side_counts, [side], "inner")
    count_product = F.col("head_count").cast("double") * F.col("tail_count")
    cohesion = F.min(
        F.log(float(n_characters) * F.col("occurrences") / count_product)
    ).alias("cohesion")
    scored = splits.groupBy("word", "occurrences", "left_entropy", "right_entropy").agg(
        cohesion
    )

    meets_min_entropy = F.least("left_entropy", "right_entropy") >= settings.min_entropy
    is_word = meets_min_entropy & (F.col("cohesion") >= settings.min_cohesion)
    return scored.select(
        "word",
        "occurrences",
        "cohesion",
        "left_entropy",
        "right_entropy",
        is_word.alias("is_word"),
    )


def _count_substrings(texts: DataFrame, settings: DiscoverySettings) -> DataFrame:
    """Materialize `(word, occurrences)` for n-grams of up to `max_length + 1` characters, including overlaps.

    Each position emits only its longest n-gram. Shorter ones are its prefixes, so their counts are rolled up from it.
    """
    longest_ngrams = F.regexp_extract_all(
        "text",
        F.lit(f"(?=([{settings.characters}]{{1,{settings.max_length + 1}}}))."),
        1,
    )
    window_counts = (
        texts.select(F.explode(longest_ngrams).alias("window"))
        .groupBy("window")
        .count()
    )
    prefixes = window_counts.withColumn(
        "size", F.explode(F.sequence(F.lit(1), F.length("window")))
    )
    counts = prefixes.groupBy(F.left("window", "size").alias("word")).agg(
        F.sum("count").alias("occurrences")
    )
    # Most n-grams occur only once, and those contribute nothing to the entropy sums.
    is_needed = (F.col("occurrences") >= min(settings.min_occurrences, 2)) | (
        F.length("word") == 1
    )
    return materialize(counts.filter(is_needed))


def _with_entropies(counts: DataFrame, settings: DiscoverySettings) -> DataFrame:
    """Return candidates with their entropies: `ln n - sum(c ln c) / n` for `n` occurrences and neighbour counts `c`."""
    word = F.col("word")
    count = F.col("occurrences")
    length = F.length("word")
    entropy_term = count * F.log(count)
    zero = F.lit(0.0)

    def make_contribution(
        ngram: Column, occurrences: Column, left: Column, right: Column
    ) -> Column:
        return F.struct(
            ngram.alias("word"),
            occurrences.alias("occurrences"),
            left.alias("left"),
            right.alias("right"),
        )

    contributions = counts.select(
        F.inline(
            F.array(
                make_contribution(word, count, zero, zero),
                make_contribution(
                    F.right(word, length - 1), F.lit(0), entropy_term, zero
                ),
                make_contribution(
                    F.left(word, length - 1), F.lit(0), zero, entropy_term
                ),
            )
        )
    )
    sums = (
        contributions.filter(length.between(2, settings.max_length))
        .groupBy("word")
        .agg(*[F.sum(name).alias(name) for name in ("occurrences", "left", "right")])
    )
    entropies = [
        F.greatest(F.log(count) - F.col(side) / count, zero).alias(f"{side}_entropy")
        for side in ("left", "right")
    ]
    return sums.filter(count >= settings.min_occurrences).select(
        "word", "occurrences", *entropies
    )
