"""Select keywords that discriminate between the two classes and store them as word lists.

A word-list table has the schema `(list_name, slot, word)`. The slot is the word's feature index, so a saved list
produces the same feature columns on new data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldsmith.functions.labels import is_labelled
from foldsmith.functions.text import find_keywords
from foldsmith.operators.folds import class_sizes
from foldsmith.operators.lookup import collect_small
from foldsmith.operators.metrics import count_labels_by_key
from foldsmith.operators.ordering import top_k_per_group
from foldsmith.sources.folders import materialize

BAD_LIST = "bad"
GOOD_LIST = "good"

# Conventional information value (IV) threshold below which a feature is considered not predictive.
MIN_INFORMATION_VALUE = 0.02


def collect_word_lists(
    table: DataFrame, by: str = "list_name"
) -> dict[object, list[str]]:
    """Collect each word list to the driver, ordered by slot."""
    word_lists: dict[object, list[str]] = {}
    for name, _, word in sorted(
        collect_small(table.select(by, "slot", "word"), "the word lists")
    ):
        word_lists.setdefault(name, []).append(word)
    return word_lists


def count_words(df: DataFrame, words: Column) -> DataFrame:
    """Return `(label, word, occurrences)` for the labelled rows, including repeats within a row."""
    # A non-outer explode would add a filter on the array size, causing Spark to evaluate the array twice.
    exploded = df.filter(is_labelled()).select(
        "label", F.explode_outer(words).alias("word")
    )
    return (
        exploded.dropna(subset="word")
        .groupBy("label", "word")
        .agg(F.count("*").alias("occurrences"))
    )


def select_frequent_words(
    counts: DataFrame, n_bad_words: int = 30, n_common_words: int = 130
) -> DataFrame:
    """Build the 'bad' and 'good' word lists, with each word's `occurrences`.

    'bad' holds the most frequent words for label 1; 'good' holds the most frequent words overall, minus those in 'bad'.
    """
    occurrences = F.col("occurrences")
    totals = materialize(
        counts.groupBy("word").agg(
            F.sum(F.when(F.col("label") == 1, occurrences)).alias("in_bad"),
            F.sum(occurrences).alias("in_all"),
        )
    )

    def select_top_words(count_col: str, k: int) -> DataFrame:
        word_counts = totals.select(
            "word", F.col(count_col).alias("occurrences")
        ).dropna()
        return top_k_per_group(word_counts, k, occurrences, "word", "rank")

    bad = select_top_words("in_bad", n_bad_words).withColumn(
        "list_name", F.lit(BAD_LIST)
    )
    good = (
        select_top_words("in_all", n_common_words)
        .join(bad, "word", "left_anti")
        .withColumn("list_name", F.lit(GOOD_LIST))
    )
    return _with_slots(bad.unionByName(good), "list_name", "rank").select(
        "list_name", "slot", "word", "occurrences"
    )


def select_exclusive_words(top_words: DataFrame) -> DataFrame:
    """Keep words that appear in only one label's list and assign each a new `slot` in `word_rank` order."""
    exclusive = top_words.withColumn(
        "_lists", F.count("*").over(Window.partitionBy("word"))
    ).filter(F.col("_lists") == 1)
    return _with_slots(exclusive, "label", "word_rank").drop("_lists", "word_rank")


def with_information_value(
    df: DataFrame, text: Column, keywords: DataFrame
) -> DataFrame:
    """Add `bad_hits`, `good_hits`, `iv` and `selected` to `keywords`, a small materialized table with a `word` column.

    `iv` is the information value of the binary feature "the text contains the word" over the labelled rows of `df`.
    It is null if either class is missing.
    """
    n_good, n_bad = class_sizes(df)
    words = {row.word for row in collect_small(keywords.select("word"), "the keywords")}
    matched_word = F.explode(find_keywords(text, sorted(words))).alias("word")
    hit_counts = count_labels_by_key(
        df.filter(is_labelled()).select("label", matched_word), ["word"]
    )
    bad_hits = F.coalesce("positives", F.lit(0))
    good_hits = F.coalesce("negatives", F.lit(0))

    def compute_bin_iv(bad_count: Column, good_count: Column) -> Column:
        # Treat a zero count as one to keep the logarithm finite.
        p = F.greatest(bad_count, F.lit(1)) / n_bad
        q = F.greatest(good_count, F.lit(1)) / n_good
        return F.when(bad_count + good_count > 0, (p - q) * F.log(p / q)).otherwise(0.0)

    iv = F.lit(None).cast("double")
    if n_bad and n_good:
        iv = compute_bin_iv(bad_hits, good_hits) + compute_bin_iv(
            n_bad - bad_hits, n_good - good_hits
        )
    return keywords.join(hit_counts, "word", "left").select(
        *keywords.columns,
        bad_hits.alias("bad_hits"),
        good_hits.alias("good_hits"),
        iv.alias("iv"),
        F.coalesce(iv > MIN_INFORMATION_VALUE, F.lit(False)).alias("selected"),
    )


def _with_slots(top_words: DataFrame, by: str, rank_col: str) -> DataFrame:
    return top_words.withColumn(
        "slot", F.row_number().over(Window.partitionBy(by).orderBy(rank_col)) - 1
    )
