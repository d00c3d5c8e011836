"""Report text processing: tokenization, sliding windows, and text overlap between a report and its standard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.functions.lists import WINDOW_STRIDE, join_items, windows
from foldsmith.operators import copying
from foldsmith.plans.reports.inputs import read_lexicon, read_reports

__all__ = [
    "report_tokens",
    "report_token_windows",
    "report_copy_match",
    "report_pair_features",
    "report_content_words",
]


def report_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's tokens and token count, plus the space-delimited text and its word count."""
    tokens_df = tokenized_reports(spark, data_dir).select(
        "id", "tokens", F.size("tokens").alias("token_count")
    )
    return with_segmented_text(tokens_df)


def report_token_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each report into overlapping windows of up to 128 tokens, for models with a maximum sequence length."""
    exploded = F.posexplode(windows(F.col("tokens"))).alias("window_no", "tokens")
    start_token = (F.col("window_no") * WINDOW_STRIDE).alias("start_token")
    return (
        tokenized_reports(spark, data_dir)
        .select("id", exploded)
        .select("id", "window_no", start_token, "tokens")
    )


def report_copy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest common substring of each report and its standard, and its length relative to both texts."""
    overlap_df = copying.with_length_ratios(
        copying.with_longest_common_substring(read_reports(spark, data_dir))
    )
    return overlap_df.select(
        "id",
        "common_text",
        "common_length",
        "content_in_level4",
        "length_diff",
        "length_ratio",
        "common_over_level4",
        "common_over_content",
    )


def report_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 12 text-overlap features for each report and its standard, from substrings, lengths, clauses and words."""
    return copying_features(spark, data_dir).drop("label")


def report_content_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each report's verbs, adverbs and adjectives, excluding those in the passage copied from its standard."""
    return reports_with_non_copied_words(spark, data_dir).select("id", "words")


def tokenized_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reports and tokenize `content` into a `tokens` column."""
    return read_lexicon(spark, data_dir).tokenize(
        read_reports(spark, data_dir), F.col("content"), "tokens"
    )


def copying_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `id`, `label` and the 12 text-overlap features for each report."""
    tokenized_df = copying.with_pair_tokens(
        read_reports(spark, data_dir), read_lexicon(spark, data_dir)
    )
    return copying.with_pair_features(tokenized_df).select(
        "id", "label", *copying.PAIR_FEATURES
    )


def reports_with_non_copied_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reports and add `words`, the content words not copied from the standard."""
    reports_df = read_reports(spark, data_dir)
    tagged_df = read_lexicon(spark, data_dir).tokenize(
        reports_df, F.col("content"), "tagged", tagged=True
    )
    return copying.with_non_copied_words(
        copying.with_longest_common_substring(tagged_df), "tagged"
    )


def with_segmented_text(reports_df: DataFrame) -> DataFrame:
    """Add `content_seg`, the `tokens` joined by spaces, and `content_word_cnt`, its word count when split on spaces."""
    segmented_df = reports_df.withColumn("content_seg", join_items(F.col("tokens")))
    return segmented_df.withColumn(
        "content_word_cnt", F.regexp_count("content_seg", F.lit(" ")) + 1
    )
