"""Text similarity features between a report (`content`) and its inspection standard (`level_4`).

These help detect reports where the inspector pasted the standard or answered with a stock phrase.
Null text is treated as empty. All features are row-level projections of the two text columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldsmith.functions.binding import bind_once
from foldsmith.functions.labels import share
from foldsmith.functions.substrings import longest_common_passage
from foldsmith.functions.text import (
    clause_count,
    has_letter,
    keep_script,
    text_or_empty,
)
from foldsmith.operators.segmentation import Lexicon

PAIR_FEATURES = (
    "content_in_level4",
    "content_level4_sublen",
    "level4_strlen",
    "content_strlen",
    "level4_sent_num",
    "content_sent_num",
    "level4_content_sent_sub",
    "same_word",
    "different_word",
    "same_word_level4",
    "same_word_content",
    "jaccard",
)

# Part-of-speech tags of the words that express a report's finding: verbs, adverbs and adjectives.
CONTENT_TAGS = ("v", "d", "a")


def with_longest_common_substring(reports: DataFrame) -> DataFrame:
    """Add `common_text`, the longest common substring of Chinese characters, and the `content_in_level4` flag.

    Punctuation, digits and Latin letters are removed first, as they are often retyped.
    """
    texts = {
        "_content": keep_script(text_or_empty("content")),
        "_standard": keep_script(text_or_empty("level_4")),
    }
    matched_df = reports.withColumns(texts).withColumn(
        "common_text", longest_common_passage(*map(F.col, texts))
    )
    is_copy = (F.col("common_text") == F.col("_content")).cast("int")
    return matched_df.withColumn("content_in_level4", is_copy).drop(*texts)


def with_length_ratios(reports: DataFrame) -> DataFrame:
    """Add length features to the output of `with_longest_common_substring`. Division by zero returns null."""
    standard_len = F.length(text_or_empty("level_4"))
    report_len = F.length(text_or_empty("content"))
    common_len = F.length("common_text")
    return reports.withColumns(
        {
            "common_length": common_len,
            "length_diff": standard_len - report_len,
            "length_ratio": F.try_divide(standard_len, report_len),
            "common_over_level4": F.try_divide(common_len, standard_len),
            "common_over_content": F.try_divide(common_len, report_len),
        }
    )


def with_pair_tokens(reports: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Tokenize the report into `tokens` and the standard into `standard_tokens`."""
    tokenized_df = lexicon.tokenize(reports, F.col("content"), "tokens")
    return lexicon.tokenize(tokenized_df, F.col("level_4"), "standard_tokens")


def with_pair_features(reports: DataFrame) -> DataFrame:
    """Add `common_text` and the twelve `PAIR_FEATURES` to the output of `with_pair_tokens`."""
    standard = text_or_empty("level_4")
    report = text_or_empty("content")
    counts_df = with_longest_common_substring(reports).withColumns(
        {
            "content_level4_sublen": F.length("common_text"),
            "level4_strlen": F.length(standard),
            "content_strlen": F.length(report),
            "level4_sent_num": clause_count(standard),
            "content_sent_num": clause_count(report),
            "same_word": F.size(F.array_intersect("standard_tokens", "tokens")),
            "_standard_words": F.size(F.array_distinct("standard_tokens")),
            "_report_words": F.size(F.array_distinct("tokens")),
        }
    )
    shared_count = F.col("same_word")
    standard_count = F.col("_standard_words")
    report_count = F.col("_report_words")
    return counts_df.withColumns(
        {
            "level4_content_sent_sub": F.col("level4_sent_num")
            - F.col("content_sent_num"),
            "different_word": report_count - shared_count,
            "same_word_level4": share(shared_count, standard_count),
            "same_word_content": share(shared_count, report_count),
            "jaccard": share(
                shared_count, standard_count + report_count - shared_count
            ),
        }
    ).drop("_standard_words", "_report_words")


def with_non_copied_words(reports: DataFrame, tagged_tokens_col: str) -> DataFrame:
    """Add `words`, the `CONTENT_TAGS` tokens not in `common_text`. Requires `with_longest_common_substring`."""

    def exclude_copied_words(tokens, common_text):
        return F.filter(
            tokens,
            lambda token: token.pos_tag.isin(*CONTENT_TAGS)
            & has_letter(token.word)
            & ~common_text.contains(token.word),
        )["word"]

    return reports.withColumn(
        "words",
        bind_once(exclude_copied_words, F.col(tagged_tokens_col), F.col("common_text")),
    )
